"""Streaming queries that run until all available input in the data directory is processed.

Rerunning a query with the same ``output`` resumes it, processing only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from celscope.schema import KEY
from celscope.sources.publication import Publication
from celscope.sources.tables import read_table, stream_table
from celscope.sources.workspace import new_output_location
from celscope.streaming import daily, enrichment, pairing, upserts


def stream_delivery_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert valid CSV deliveries into one catalogue, keeping the latest record for each title."""
    output = output or new_output_location(spark, "delivery-ingest")
    upserts.start_delivery_ingest(
        stream_table(spark, data_dir, "csv_deliveries"), output
    ).awaitTermination()
    return upserts.DELIVERED_TITLES.read(Publication(spark, output)).select(
        KEY,
        "delivery_id",
        "title",
        "type",
        "score",
        "members",
        "year_clean",
        "completion_ratio",
    )


def stream_enrich_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and enrich the details feed, emitting each fetch exactly once."""
    output = output or new_output_location(spark, "enriched-fetches")
    updates_stream = stream_table(spark, data_dir, "detail_updates")
    stats_df = read_table(spark, data_dir, "title_stats")
    enrichment.start_enrich_updates(updates_stream, stats_df, output).awaitTermination()
    return (
        Publication(spark, output)
        .read(enrichment.ENRICHED_TABLE)
        .select(
            "fetch_id",
            KEY,
            "fetched_at",
            "score",
            "year_clean",
            "release_era",
            "genres_list",
            "primary_studio",
            "engagement_ratio",
            "completion_ratio",
        )
    )


def stream_stats_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the stats feed into the stats table, keeping the latest fetch for each title."""
    output = output or new_output_location(spark, "stats")
    snapshot_df = read_table(spark, data_dir, "title_stats")
    updates_stream = stream_table(spark, data_dir, "stats_updates")
    upserts.start_stats_upsert(snapshot_df, updates_stream, output).awaitTermination()
    return upserts.STATS.read(Publication(spark, output))


def stream_daily_audience(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily completion and drop rates per type, updating past days for late-arriving fetches."""
    output = output or new_output_location(spark, "daily-audience")
    updates_stream = stream_table(spark, data_dir, "stats_updates")
    details_df = read_table(spark, data_dir, "title_details")
    daily.start_daily_audience(updates_stream, details_df, output).awaitTermination()
    metrics_df = Publication(spark, output).read(daily.DAILY_AUDIENCE)
    return metrics_df.select(
        "fetch_day", "type", "fetches", "titles", "avg_completion", "avg_drop"
    )


def stream_top_studios(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the studio ranking after applying title inserts, score and studio updates, and deletes."""
    output = output or new_output_location(spark, "top-studios")
    snapshot_df = read_table(spark, data_dir, "title_details")
    updates_stream = stream_table(spark, data_dir, "detail_updates")
    upserts.start_top_studios(snapshot_df, updates_stream, output).awaitTermination()
    return Publication(spark, output).read(upserts.RANKING_TABLE)


def stream_fetch_pairing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each details fetch to the stats fetch that follows it within ten minutes, if any."""
    output = output or new_output_location(spark, "fetch-pairs")
    update_streams = (
        stream_table(spark, data_dir, name)
        for name in ("detail_updates", "stats_updates")
    )
    pairing.start_fetch_pairing(*update_streams, output).awaitTermination()
    return pairing.PAIRS.read(Publication(spark, output)).selectExpr(
        "fetch_id AS details_fetch_id",
        KEY,
        "fetched_at",
        "score",
        "stats_fetch_id",
        "completion_ratio",
    )


def stream_missing_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the daily missing-value rate for the monitored columns of the details feed."""
    output = output or new_output_location(spark, "missing-monitor")
    daily.start_missing_monitor(
        stream_table(spark, data_dir, "detail_updates"), output
    ).awaitTermination()
    return Publication(spark, output).read(daily.DAILY_MISSING)
