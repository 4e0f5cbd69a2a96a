"""Skew-tolerant as-of joins and run collapsing (gaps and islands) for time series."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    struct,
    unix_micros,
    when,
)

from celscope.operators.ordered import (
    SLICE_COLUMN,
    add_running_aggregate,
    assign_range_slice,
)
from celscope.operators.skew import HotKeys
from celscope.sources.workspace import materialize

_MIN_TIMESTAMP = -(2**63)


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key_col: str,
    time_col: str,
    tiebreak_col: str,
    forward: bool = False,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Join each event to the nearest row of ``versions`` with the same key, added as the struct ``match``.

    The match is the last version at or before the event time or, if ``forward``, the first at or after it,
    ordered by ``time_col`` and then ``tiebreak_col``. Both inputs need the key, time and tiebreak columns.
    A version with a null time is the fallback when no other qualifies. ``match`` is null if there is no
    version within ``tolerance``.

    The inputs are unioned into one timeline and the nearest version is forward-filled. No event is
    paired with more than one version, and a hot key's timeline is split across tasks.
    """

    def apply_direction(value: Column) -> Column:
        return bitwise_not(value) if forward else value

    def to_timeline_rows(df: DataFrame, is_event: bool) -> DataFrame:
        return df.select(
            key_col,
            coalesce(apply_direction(unix_micros(time_col)), lit(_MIN_TIMESTAMP)).alias(
                "instant"
            ),
            lit(is_event).alias("is_event"),
            apply_direction(col(tiebreak_col)).alias("tie"),
            struct(*df.columns).alias("event" if is_event else "version"),
        )

    version_rows = to_timeline_rows(versions, False).withColumn(
        "version", struct("instant", "tie", "version")
    )
    timeline = materialize(
        to_timeline_rows(events, True).unionByName(
            version_rows, allowMissingColumns=True
        )
    )
    matched_df = add_running_aggregate(
        timeline, [key_col], ["instant", "is_event", "tie"], F.max, "version"
    ).filter("is_event")

    match = col("running.version")
    if tolerance is not None:
        min_instant = col("instant") - tolerance // timedelta(microseconds=1)
        match = when(col("running.instant") >= min_instant, match)
    return matched_df.select("event.*", match.alias("match"))


def collapse_runs(
    observations: DataFrame, key_col: str, time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive observations with equal ``state_cols`` into one row per run.

    Each run has ``valid_from``, ``valid_to`` (the start of the next run) and an ``observations`` count.
    The input must be unique by key and time. Hot keys are collapsed per range slice first, after which
    only the first and last run of each slice may still need merging.
    """
    states = materialize(
        observations.select(
            key_col,
            col(time_col).alias("valid_from"),
            struct(*state_cols).alias("state"),
        )
    )
    hot_keys = HotKeys.find(states, [key_col])
    intervals = states.withColumns(
        {
            SLICE_COLUMN: assign_range_slice(states, hot_keys, ["valid_from"]),
            "valid_to": lit(None).cast("timestamp"),
            "observations": lit(1).cast("bigint"),
        }
    )
    runs = _merge_adjacent_runs(intervals, [key_col, SLICE_COLUMN])
    if hot_keys:
        runs = materialize(runs)
        is_boundary_run = col(SLICE_COLUMN).isNotNull() & (
            (col("run") == 1) | col("valid_to").isNull()
        )
        merged_boundary_runs = _merge_adjacent_runs(
            runs.filter(is_boundary_run), [key_col]
        )
        runs = runs.filter(~is_boundary_run).unionByName(
            merged_boundary_runs, allowMissingColumns=True
        )
    return runs.select(key_col, "valid_from", "valid_to", "state.*", "observations")


def _merge_adjacent_runs(
    intervals: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Merge each open-ended interval with the next one in its partition if their states are equal."""
    window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    continues_run = lag("valid_to").over(window).isNull() & lag("state").over(
        window
    ).eqNullSafe(col("state"))
    return (
        intervals.withColumn("starts_run", ~continues_run)
        .withColumn("run", count_if("starts_run").over(window))
        .groupBy(*partition_cols, "run", "state")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            F.sum("observations").alias("observations"),
        )
        .withColumn("valid_to", coalesce("valid_to", lead("valid_from").over(window)))
    )
