"""Join each details fetch to the next stats fetch for the same title, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from celscope.operators.enrich import clean_columns, enrich_stats
from celscope.operators.fetches import (
    PAIRING_WINDOW,
    pair_with_next_stats,
    filter_valid_fetches,
)
from celscope.operators.joins import union_all
from celscope.schema import FETCH_ORDER, KEY
from celscope.sources.incremental import KeyedTable
from celscope.sources.publication import Publication
from celscope.streaming.runner import prefilter_by_batch_keys, start_merge_stream

# Prefer matched rows over unmatched ones, and earlier stats fetches over later ones.
PAIRS = KeyedTable(
    "pairs", "fetch_id", ["~unix_micros(stats_fetched_at)", "~stats_fetch_id"]
)
STATS_SEEN = KeyedTable("stats_seen", "fetch_id", FETCH_ORDER)

_DETAILS_COLUMNS = (KEY, *FETCH_ORDER, "score")
_STATS_COLUMNS = (KEY, *FETCH_ORDER, "completion_ratio")


def start_fetch_pairing(
    detail_updates: DataFrame,
    stats_updates: DataFrame,
    output: str,
    within: timedelta = PAIRING_WINDOW,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``PAIRS``: each details fetch joined to the title's first stats fetch up to ``within`` after it.

    A details fetch is published immediately, even if unmatched, and is re-evaluated whenever a stats fetch
    with a nearby timestamp arrives. No watermark is used, so no rows are left pending when a stream ends.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        new_details = details = batch_df.filter("is_details").select(*_DETAILS_COLUMNS)
        existing_stats = (
            store.read(STATS_SEEN.name) if store.has(STATS_SEEN.name) else None
        )
        stats = STATS_SEEN.upsert(
            store, batch_df.filter("NOT is_details").select(*_STATS_COLUMNS)
        )
        if existing_stats is not None:
            details = details.unionByName(
                _filter_to_adjacent_time_buckets(
                    store.read(PAIRS.name).select(*_DETAILS_COLUMNS), stats, within
                )
            )
            stats = stats.unionByName(
                _filter_to_adjacent_time_buckets(existing_stats, new_details, within)
            )
        PAIRS.upsert(
            store, pair_with_next_stats(details.distinct(), stats, within), unique=True
        )

    store = Publication(detail_updates.sparkSession, output)
    return start_merge_stream(
        _union_fetch_streams(detail_updates, stats_updates), store, merge_batch, every
    )


def _union_fetch_streams(
    detail_updates: DataFrame, stats_updates: DataFrame
) -> DataFrame:
    details = clean_columns(
        filter_valid_fetches(detail_updates).filter("NOT removed")
    ).select(*_DETAILS_COLUMNS)
    stats = enrich_stats(filter_valid_fetches(stats_updates)).select(*_STATS_COLUMNS)
    return union_all(
        [
            details.withColumn("is_details", lit(True)),
            stats.withColumn("is_details", lit(False)),
        ]
    )


def _filter_to_adjacent_time_buckets(
    stored_fetches: DataFrame, new_fetches: DataFrame, within: timedelta
) -> DataFrame:
    """Return a superset of the stored fetches in the same or an adjacent time bucket as a new fetch of that title."""
    bucket_micros = max(within // timedelta(microseconds=1), 1)
    bucket = expr(f"unix_micros(fetched_at) div {bucket_micros}")
    min_bucket, max_bucket = new_fetches.agg(F.min(bucket), F.max(bucket)).first()
    if min_bucket is None:
        return stored_fetches.limit(0)
    start_time, end_time = (
        timestamp_micros(lit(bound * bucket_micros))
        for bound in (min_bucket - 2, max_bucket + 2)
    )
    bucket_keys = new_fetches.select(
        KEY, explode(sequence(bucket - 1, bucket + 1)).alias("slot")
    )
    in_range_df = stored_fetches.filter(
        col("fetched_at").between(start_time, end_time)
    ).withColumn("slot", bucket)
    return prefilter_by_batch_keys(in_range_df, bucket_keys, [KEY, "slot"]).drop("slot")
