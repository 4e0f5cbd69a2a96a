"""Ingestion queries: the CSV load, deliveries and join key checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit

from celscope.jobs.catalog import load_catalog
from celscope.jobs.deliveries import land_details, load_deliveries
from celscope.operators import deliveries, joins
from celscope.operators.deliveries import DELIVERY_KEY
from celscope.plans import inputs
from celscope.schema import KEY
from celscope.sources.csv_files import read_csv_inputs, write_csv_inputs
from celscope.sources.tables import read_table
from celscope.sources.workspace import (
    new_output_location,
    create_temp_location,
    unit_of_work,
)


def catalog_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the snapshot to CSV, load it back and publish the enriched catalogue."""
    with unit_of_work():
        return load_catalog(
            spark,
            _export_snapshot_csv(spark, data_dir),
            output or new_output_location(spark, "catalog"),
        )


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw rows of both CSV files as the load reads them, tagging each with its ``side``."""
    csv_inputs = zip(
        deliveries.SIDES, read_csv_inputs(spark, _export_snapshot_csv(spark, data_dir))
    )
    return joins.union_all(
        df.select(lit(side).alias("side"), "*") for side, df in csv_inputs
    )


def delivery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation errors for both files of each delivery."""
    return deliveries.summarize_validation(
        deliveries.validate_deliveries(read_table(spark, data_dir, "csv_deliveries"))
    )


def delivery_details_read(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the records of all readable delivered details files to one raw landing table."""
    deliveries_df = read_table(spark, data_dir, "csv_deliveries")
    return land_details(
        deliveries_df, output or new_output_location(spark, "landing")
    ).drop("received_at")


def delivery_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each valid delivery as a separate catalogue and return the main columns."""
    deliveries_df = read_table(spark, data_dir, "csv_deliveries")
    return load_deliveries(
        deliveries_df, output or new_output_location(spark, "deliveries")
    ).select(
        DELIVERY_KEY,
        KEY,
        "has_stats",
        "title",
        "type",
        "score",
        "members",
        "on_hold",
        "total",
        "year_clean",
        "genres_list",
        "primary_studio",
        "completion_ratio",
    )


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles with no matching stats, and orphaned stats rows that the join drops."""
    return joins.find_unmatched_keys(*inputs.read_snapshot(spark, data_dir))


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each feed, with the number of distinct fetches per key."""
    dfs_by_side = dict(zip(deliveries.SIDES, inputs.read_feeds(spark, data_dir)))
    return joins.find_duplicate_keys(
        dfs_by_side, figures=[count_distinct("fetch_id").alias("fetches")]
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the duplicate keys that cause delivered files to be rejected, so the sender can fix them."""
    validated_df = deliveries.validate_deliveries(
        read_table(spark, data_dir, "csv_deliveries")
    )
    dfs_by_side = {
        side: deliveries.extract_keyed_records(validated_df, side)
        for side in deliveries.SIDES
    }
    return joins.find_duplicate_keys(dfs_by_side, [DELIVERY_KEY, KEY])


def _export_snapshot_csv(spark: SparkSession, data_dir: str) -> str:
    csv_dir = create_temp_location(spark, "csv")
    write_csv_inputs(*inputs.read_snapshot(spark, data_dir), csv_dir)
    return csv_dir
