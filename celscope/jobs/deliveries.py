"""Land and load CSV deliveries.

Every stored row is tagged with the number of the run that wrote it, and the ``runs`` table lists the
deliveries in each run. Reprocessing a delivery supersedes all its earlier rows, even if it now
has fewer rows or none, without rewriting any other delivery.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from celscope.operators.deliveries import (
    DELIVERY_KEY,
    get_rejected_deliveries,
    validate_deliveries,
    load_valid_deliveries,
    read_records,
)
from celscope.operators.skew import skew_aware_join
from celscope.sources.incremental import append_batch
from celscope.sources.publication import Publication
from celscope.sources.workspace import materialize

LANDING, UNREADABLE = "landing", "unreadable"
TITLES, QUARANTINE = "titles", "quarantine"
_RUNS_TABLE = "runs"


def land_details(deliveries: DataFrame, output: str) -> DataFrame:
    """Land the raw records of every readable details file, and record unreadable files with the failure reason."""
    validated_df = materialize(
        validate_deliveries(deliveries, ["details"]).drop("details_csv", "stats_csv")
    )
    reason = col("details_problem").alias("reason")
    unreadable_df = validated_df.filter("details_records IS NULL").select(
        DELIVERY_KEY, "received_at", reason
    )
    store = _publish_deliveries(
        validated_df,
        output,
        {LANDING: read_records(validated_df, "details"), UNREADABLE: unreadable_df},
    )
    return read_latest_run_rows(store, LANDING)


def load_deliveries(deliveries: DataFrame, output: str) -> DataFrame:
    """Load each valid delivery as an enriched catalogue, and quarantine each invalid delivery in full."""
    validated_df = materialize(validate_deliveries(deliveries))
    # Sorting enables data skipping when reading one delivery, without partitioning by delivery.
    titles = load_valid_deliveries(validated_df).sortWithinPartitions(DELIVERY_KEY)
    return read_latest_run_rows(
        _publish_deliveries(
            validated_df,
            output,
            {TITLES: titles, QUARANTINE: get_rejected_deliveries(validated_df)},
        ),
        TITLES,
    )


def read_latest_run_rows(store: Publication, table: str) -> DataFrame:
    """Read a table written by either job, keeping only the rows from each delivery's latest run."""
    df = store.read(table)
    if store.version > 1:
        runs = store.read(_RUNS_TABLE).withColumn(
            "latest", F.max("run").over(Window.partitionBy(DELIVERY_KEY))
        )
        superseded_runs = materialize(runs.filter("run < latest").drop("latest"))
        salt_columns = ["record_no" if "record_no" in df.columns else DELIVERY_KEY]
        df = skew_aware_join(
            df, superseded_runs, [DELIVERY_KEY, "run"], "left_anti", salt_columns
        ).select(*df.columns)
    return df.drop("run")


def _publish_deliveries(
    validated_df: DataFrame, output: str, tables: Mapping[str, DataFrame]
) -> Publication:
    store = Publication(validated_df.sparkSession, output)
    with store.release():
        for name, df in {
            **tables,
            _RUNS_TABLE: validated_df.select(DELIVERY_KEY),
        }.items():
            append_batch(store, name, df.withColumn("run", lit(store.version)))
    return store
