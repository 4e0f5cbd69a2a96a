"""Streaming enrichment of details fetches."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from celscope.functions.numeric import to_utc_date
from celscope.jobs.refresh import DETAILS_QUARANTINE
from celscope.operators.enrich import enrich_details, enrich_stats
from celscope.operators.fetches import filter_invalid_fetches, filter_valid_fetches
from celscope.operators.skew import skew_aware_join
from celscope.schema import KEY
from celscope.sources.publication import Publication
from celscope.streaming.runner import (
    append_sorted_by_day,
    read_candidate_duplicates,
    prefilter_by_batch_keys,
    start_merge_stream,
    deduplicate_fetches,
)

ENRICHED_TABLE = "enriched_fetches"


def start_enrich_updates(
    detail_updates: DataFrame, stats: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append each valid, non-removed fetch to ``ENRICHED_TABLE`` exactly once, with static stats and all features."""

    def merge_batch(batch_df: DataFrame) -> None:
        active_fetches = (
            filter_valid_fetches(batch_df)
            .filter("NOT removed")
            .drop("removed")
            .withColumn("fetch_day", to_utc_date("fetched_at"))
        )
        new_fetches = deduplicate_fetches(
            active_fetches,
            read_candidate_duplicates(
                store, ENRICHED_TABLE, active_fetches, "fetch_day"
            ),
        )
        enriched_stats = enrich_stats(
            prefilter_by_batch_keys(stats, active_fetches, [KEY])
        )
        enriched_fetches = skew_aware_join(
            enrich_details(new_fetches),
            enriched_stats,
            [KEY],
            "left",
            ["fetch_id"],
            active_fetches,
        )
        append_sorted_by_day(store, ENRICHED_TABLE, enriched_fetches, "fetch_day")
        DETAILS_QUARANTINE.upsert(store, filter_invalid_fetches(batch_df))

    store = Publication(stats.sparkSession, output)
    return start_merge_stream(detail_updates, store, merge_batch, every)
