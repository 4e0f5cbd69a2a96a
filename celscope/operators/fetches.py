"""Operators on the update feeds: history, change detection, growth and point-in-time joins.

Each fetch contains the full row for one title. Fetches can arrive arbitrarily late and can be
redelivered as exact duplicates.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    datediff,
    lag,
    lit,
    max_by,
    size,
    struct,
    unix_micros,
    when,
)

from celscope.functions import cells
from celscope.functions.features import band_label, first_match
from celscope.functions.numeric import to_utc_date
from celscope.functions.reuse import built_once
from celscope.operators.enrich import clean_columns, enrich_details, enrich_stats
from celscope.operators.joins import union_all
from celscope.operators.ordered import get_latest_records
from celscope.operators.pushdown import add_pushdown_barrier
from celscope.operators.temporal import as_of_join, collapse_runs
from celscope.rules import Band
from celscope.schema import (
    DETAIL_COLUMNS,
    FETCH_ORDER,
    KEY,
    LIST_COLUMNS,
    NUMERIC_COLUMNS,
)

TRACKED_COLUMNS = ("type", "score", "episodes", "primary_studio")
PAIRING_WINDOW = timedelta(minutes=10)

# Delay between fetched_at and received_at, in seconds.
DELAY_BANDS = (
    Band("early", 0, includes_upper=False),
    Band("within a minute", 60),
    Band("within an hour", 3_600),
    Band("within a day", 86_400),
    Band("within a week", 604_800),
    Band("later"),
)


def filter_valid_fetches(feed: DataFrame) -> DataFrame:
    """Return the fetches with a non-null title key and ``fetched_at``."""
    return feed.filter(_is_valid_fetch())


def filter_invalid_fetches(feed: DataFrame) -> DataFrame:
    """Return the fetches with a null title key or ``fetched_at``, each with a ``reason``."""
    reasons = (when(col(name).isNull(), f"no {name}") for name in (KEY, "fetched_at"))
    return feed.filter(~_is_valid_fetch()).withColumn(
        "reason", concat_ws(", ", *reasons)
    )


def snapshot_to_fetches(snapshot: DataFrame) -> DataFrame:
    """Convert snapshot rows to fetches of non-removed titles. Their null timestamp sorts before any real fetch."""
    return snapshot.withColumns(
        {
            "fetch_id": lit(None).cast("bigint"),
            "fetched_at": lit(None).cast("timestamp"),
            "removed": lit(False),
        }
    )


def summarize_feed_delays(feed: DataFrame) -> DataFrame:
    """Compute the distinct fetch count, duplicate count and maximum delay per delay band ('unusable' if invalid)."""
    delay_seconds = when(
        _is_valid_fetch(),
        (unix_micros("received_at") - unix_micros("fetched_at")) / 1e6,
    )
    fetches = feed.groupBy("fetch_id", delay_seconds.alias("seconds")).agg(
        count("*").alias("rows")
    )
    band = when(col("seconds").isNull(), "unusable").otherwise(
        band_label(col("seconds"), DELAY_BANDS)
    )
    return fetches.groupBy(band.alias("delay")).agg(
        count("*").alias("fetches"),
        F.sum(col("rows") - 1).alias("copies"),
        F.max("seconds").alias("max_seconds"),
    )


def build_title_history(detail_updates: DataFrame) -> DataFrame:
    """Build each title's SCD Type 2 history of type, score, episodes and primary studio, with validity periods."""
    tracked_values = (
        when(~col("removed"), col(name)).alias(name) for name in TRACKED_COLUMNS
    )
    states = enrich_details(filter_valid_fetches(detail_updates)).select(
        KEY, *FETCH_ORDER, "removed", *tracked_values
    )
    observations = get_latest_records(states, [KEY, "fetched_at"], ["fetch_id"])
    versions = collapse_runs(
        observations, KEY, "fetched_at", ["removed", *TRACKED_COLUMNS]
    )
    return versions.withColumnRenamed("observations", "fetches")


def detect_snapshot_changes(
    snapshot: DataFrame, detail_updates: DataFrame
) -> DataFrame:
    """Return the titles added, removed or changed by their latest fetch, ignoring formatting-only differences."""
    details_struct = struct(*DETAIL_COLUMNS)
    latest_fetches = get_latest_records(
        filter_valid_fetches(detail_updates), [KEY], FETCH_ORDER
    ).select(KEY, "removed", details_struct.alias("new"))
    is_removed = col("removed")
    in_snapshot = col("known")
    compared = (
        latest_fetches.join(
            snapshot.select(KEY, details_struct.alias("old")), KEY, "left"
        )
        .withColumn("known", col("old").isNotNull())
        .withColumn(
            "changed_columns",
            when(in_snapshot & ~is_removed, _changed_columns()).otherwise(array()),
        )
    )
    change_kind = first_match(
        [
            (is_removed & in_snapshot, "removed"),
            (~is_removed & ~in_snapshot, "added"),
            (size("changed_columns") > 0, "changed"),
        ]
    )
    changes = add_pushdown_barrier(compared).select(
        KEY, change_kind.alias("change_kind"), "changed_columns"
    )
    return changes.filter(col("change_kind").isNotNull())


def compute_daily_audience_growth(stats_updates: DataFrame) -> DataFrame:
    """Compute each title's end-of-day audience per UTC day, and its change since the previous observed day.

    Fetches are aggregated by day first, so each window partition has at most one row per calendar day.
    """
    fetches = enrich_stats(filter_valid_fetches(stats_updates)).select(
        KEY, *FETCH_ORDER, "total", "completion_ratio"
    )
    latest_values = max_by(struct("total", "completion_ratio"), struct(*FETCH_ORDER))
    daily = (
        fetches.filter(col("total").isNotNull())
        .distinct()
        .groupBy(KEY, to_utc_date("fetched_at").alias("fetch_day"))
        .agg(count("*").alias("fetches"), latest_values.alias("closing"))
        .select(KEY, "fetch_day", "fetches", "closing.*")
    )
    window = Window.partitionBy(KEY).orderBy("fetch_day")
    return daily.withColumns(
        {
            "days_since": datediff("fetch_day", lag("fetch_day").over(window)),
            "total_change": col("total") - lag("total").over(window),
        }
    )


def get_audience_observations(stats_updates: DataFrame) -> DataFrame:
    """Return the valid stats fetches, deduplicated, with their completion ratio."""
    return (
        enrich_stats(filter_valid_fetches(stats_updates))
        .select(KEY, *FETCH_ORDER, "completion_ratio")
        .distinct()
    )


def join_stats_as_of_details(
    snapshot: DataFrame, detail_updates: DataFrame, stats_updates: DataFrame
) -> DataFrame:
    """Join each stats fetch to the title's type and score as of the fetch time, with their ``origin``."""
    columns = (KEY, *FETCH_ORDER, "removed", "type", "score")
    detail_fetches = filter_valid_fetches(detail_updates).select(*columns).distinct()
    versions = clean_columns(
        union_all([snapshot_to_fetches(snapshot).select(*columns), detail_fetches])
    )
    matched = as_of_join(
        get_audience_observations(stats_updates), versions, KEY, *FETCH_ORDER
    )

    match = col("match")
    origin_cases = [
        (match.isNull(), "none"),
        (match["fetch_id"].isNull(), "snapshot"),
        (match["removed"], "removed"),
    ]
    return matched.select(
        "fetch_id",
        KEY,
        "fetched_at",
        first_match(origin_cases, "fetch").alias("origin"),
        match["fetch_id"].alias("details_fetch_id"),
        *(
            when(~match["removed"], match[name]).alias(name)
            for name in ("type", "score")
        ),
        "completion_ratio",
    )


def pair_with_next_stats(
    details: DataFrame, stats: DataFrame, tolerance: timedelta = PAIRING_WINDOW
) -> DataFrame:
    """Join each details fetch to the next row of :func:`get_audience_observations` within ``tolerance``."""
    return as_of_join(
        details, stats, KEY, *FETCH_ORDER, forward=True, tolerance=tolerance
    ).selectExpr(
        *details.columns,
        "match.fetched_at AS stats_fetched_at",
        "match.fetch_id AS stats_fetch_id",
        "match.completion_ratio",
    )


@built_once
def _changed_columns() -> Column:
    """Return the names of the columns whose parsed values differ in ``new`` and ``old``. Equal strings skip parsing."""

    def has_changed(name: str) -> Column:
        parse = (
            cells.number
            if name in NUMERIC_COLUMNS
            else cells.items if name in LIST_COLUMNS else cells.text
        )
        new = col(f"new.{name}")
        old = col(f"old.{name}")
        return ~(new.eqNullSafe(old) | parse(new).eqNullSafe(parse(old)))

    return array_compact(
        array(*(when(has_changed(name), name) for name in sorted(DETAIL_COLUMNS)))
    )


def _is_valid_fetch() -> Column:
    return col(KEY).isNotNull() & col("fetched_at").isNotNull()
