"""Daily aggregates that stay exact with late or duplicate fetches.

A narrow deduplication table tracks which fetches have been counted. Aggregates are stored as sums and
counts, so each batch only adds the deltas from its new fetches to their respective days, including past ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide
from pyspark.sql.streaming import StreamingQuery

from celscope import rules
from celscope.functions.features import fill_unknown
from celscope.functions.numeric import to_utc_date
from celscope.operators.enrich import clean_columns, enrich_details, enrich_stats
from celscope.operators.fetches import filter_valid_fetches
from celscope.operators.quality import missing_profile, add_missing_pct
from celscope.schema import KEY
from celscope.sources.publication import Publication
from celscope.streaming.runner import (
    append_sorted_by_day,
    read_candidate_duplicates,
    prefilter_by_batch_keys,
    start_merge_stream,
    deduplicate_fetches,
)

DAILY_AUDIENCE = "daily_audience"
DAILY_MISSING = "daily_missing"
_COUNTED_FETCHES_TABLE = "counted_fetches"


def start_daily_audience(
    stats_updates: DataFrame, details: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``DAILY_AUDIENCE``: fetch count, distinct titles, and mean completion and drop rate per day and type."""
    ratio_columns = {"completion": "completion_ratio", "drop": "drop_rate"}
    title_types = clean_columns(details).select(KEY, "type")

    def merge_batch(batch_df: DataFrame) -> None:
        counted_fetches = read_candidate_duplicates(
            store, _COUNTED_FETCHES_TABLE, batch_df, "fetch_day", KEY
        )
        new_fetches = append_sorted_by_day(
            store,
            _COUNTED_FETCHES_TABLE,
            deduplicate_fetches(batch_df, counted_fetches),
            "fetch_day",
        )
        title_totals = new_fetches.groupBy("fetch_day", KEY).agg(
            count("*").alias("fetches"),
            *(
                F.sum(column).alias(f"{name}_sum")
                for name, column in ratio_columns.items()
            ),
            *(
                count(column).alias(f"{name}_count")
                for name, column in ratio_columns.items()
            ),
        )
        counted_titles = (
            counted_fetches.select("fetch_day", KEY)
            .distinct()
            .withColumn("titles", lit(0))
        )
        deltas = (
            title_totals.join(counted_titles, ["fetch_day", KEY], "left")
            .join(prefilter_by_batch_keys(title_types, new_fetches, [KEY]), KEY, "left")
            .withColumns(
                {"titles": coalesce("titles", lit(1)), "type": fill_unknown("type")}
            )
        )
        totals = _add_to_stored_totals(
            store, DAILY_AUDIENCE, deltas.drop(KEY), ["fetch_day", "type"]
        )
        avg_columns = {
            f"avg_{name}": try_divide(f"{name}_sum", f"{name}_count")
            for name in ratio_columns
        }
        store.replace(DAILY_AUDIENCE, totals.withColumns(avg_columns))

    store = Publication(details.sparkSession, output)
    fetches = enrich_stats(filter_valid_fetches(stats_updates)).withColumn(
        "fetch_day", to_utc_date("fetched_at")
    )
    return start_merge_stream(
        fetches.select("fetch_id", "fetch_day", KEY, *ratio_columns.values()),
        store,
        merge_batch,
        every,
    )


def start_missing_monitor(
    detail_updates: DataFrame,
    output: str,
    columns: Sequence[str] = rules.PROFILED_COLUMNS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``DAILY_MISSING``: the percentage of fetches with a missing value, per arrival day and column."""

    def merge_batch(batch_df: DataFrame) -> None:
        counted_fetches = read_candidate_duplicates(
            store, _COUNTED_FETCHES_TABLE, batch_df, "received_day"
        )
        new_fetches = append_sorted_by_day(
            store,
            _COUNTED_FETCHES_TABLE,
            deduplicate_fetches(batch_df, counted_fetches),
            "received_day",
        )
        profile = missing_profile(new_fetches, columns, ["received_day"])
        deltas = profile.selectExpr(
            "received_day", "column_name", "rows AS fetches", "missing"
        )
        totals = _add_to_stored_totals(
            store, DAILY_MISSING, deltas, ["received_day", "column_name"]
        )
        store.replace(DAILY_MISSING, add_missing_pct(totals, "fetches"))

    store = Publication(detail_updates.sparkSession, output)
    fetches = enrich_details(detail_updates.filter("NOT removed")).withColumn(
        "received_day", to_utc_date("received_at")
    )
    return start_merge_stream(
        fetches.select("fetch_id", "received_day", *columns), store, merge_batch, every
    )


def _add_to_stored_totals(
    store: Publication, table: str, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union the deltas with the stored totals and sum every non-key column by ``keys``."""
    combined_df = (
        deltas.unionByName(store.read(table).select(*deltas.columns))
        if store.has(table)
        else deltas
    )
    return combined_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in deltas.columns if name not in keys)
    )
