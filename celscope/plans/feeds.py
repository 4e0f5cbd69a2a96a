"""Batch queries over the details and stats update feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from celscope.jobs import refresh
from celscope.operators import fetches, sketches
from celscope.operators.joins import union_all
from celscope.plans import inputs
from celscope.schema import COLUMNS_BY_SIDE, KEY
from celscope.sources.publication import publish_table
from celscope.sources.tables import read_table
from celscope.sources.workspace import new_output_location


def details_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the feed's inserts, updates and deletes to the details snapshot and return the stored result."""
    snapshot = read_table(spark, data_dir, "title_details")
    feed = read_table(spark, data_dir, "detail_updates")
    return refresh.upsert_details(
        snapshot, feed, output or new_output_location(spark, "details")
    )


def catalog_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the enriched catalogue from both feeds and return its main columns."""
    tables = (
        *inputs.read_snapshot(spark, data_dir),
        *inputs.read_feeds(spark, data_dir),
    )
    return refresh.refresh_catalog(
        *tables, output or new_output_location(spark, "refresh")
    ).select(
        KEY,
        "details_fetch_id",
        "stats_fetch_id",
        "title",
        "type",
        "score",
        "members",
        "total",
        "year_clean",
        "primary_studio",
        "engagement_ratio",
        "completion_ratio",
        "drop_rate",
    )


def title_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the change history of each title's type, score, episodes and primary studio."""
    versions = fetches.build_title_history(
        read_table(spark, data_dir, "detail_updates")
    )
    return publish_table(
        versions, output or new_output_location(spark, "history"), "history"
    )


def refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the details feed against the snapshot, listing added, removed and changed titles and changed columns."""
    snapshot = read_table(spark, data_dir, "title_details")
    feed = read_table(spark, data_dir, "detail_updates")
    return fetches.detect_snapshot_changes(snapshot, feed)


def audience_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's end-of-day audience and its growth since the previous observed day."""
    return fetches.compute_daily_audience_growth(
        read_table(spark, data_dir, "stats_updates")
    )


def audience_as_of_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stats fetch to the title details as of its fetch time."""
    return fetches.join_stats_as_of_details(
        read_table(spark, data_dir, "title_details"),
        *inputs.read_feeds(spark, data_dir)
    )


def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed's arrival delays and its counts of invalid and redelivered fetches."""
    feeds_by_side = zip(COLUMNS_BY_SIDE, inputs.read_feeds(spark, data_dir))
    return union_all(
        fetches.summarize_feed_delays(feed).select(lit(side).alias("side"), "*")
        for side, feed in feeds_by_side
    )


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily, trailing seven-day and cumulative counts of distinct titles with refreshed stats."""
    return sketches.estimate_distinct_titles_by_day(
        read_table(spark, data_dir, "stats_updates")
    )
