"""Approximate aggregations using mergeable sketches, whose size is fixed regardless of input size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    unix_date,
)

from celscope import rules
from celscope.functions.numeric import to_utc_date
from celscope.operators.fetches import filter_valid_fetches
from celscope.operators.skew import estimate_frequent_items, sketch_merge_bucket
from celscope.operators.studios import explode_studio_credits
from celscope.schema import KEY

PERCENTILES = (1, 25, 50, 75, 99)

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The error of a frequent-items sketch is at most 3.5 * items / counters; this leaves a wide margin.
_COUNTERS_PER_UNIT_ERROR = 16
# A KLL sketch of size k has a normalized rank error below 3 / k, with 99% confidence.
_KLL_SIZE_PER_UNIT_ERROR = 3


def estimate_feature_quantiles(
    df: DataFrame,
    features: Sequence[str] = rules.SCALING_FEATURES,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate percentiles of each feature's ``n`` non-null values, within ``rank_error * n`` ranks (99% confidence)."""
    values = df.unpivot([], list(features), "feature", "value").filter(
        "value IS NOT NULL"
    )
    sketch_size = math.ceil(_KLL_SIZE_PER_UNIT_ERROR / rank_error)
    by_bucket = values.select("*", sketch_merge_bucket()).groupBy("feature", "lane")
    sketches = by_bucket.agg(
        count("*").alias("n"),
        kll_sketch_agg_double("value", sketch_size).alias("sketch"),
    )
    merged_sketch = expr(f"kll_merge_agg_double(sketch, {sketch_size})")
    estimates = kll_sketch_get_quantile_double(
        merged_sketch, lit([pct / 100 for pct in percentiles])
    )
    summary = sketches.groupBy("feature").agg(
        F.sum("n").alias("n"), estimates.alias("estimate")
    )
    return (
        summary.withColumn("pct", lit(list(percentiles)))
        .select("feature", "n", inline(arrays_zip("pct", "estimate")))
        .select("feature", "pct", "n", "estimate")
    )


def estimate_distinct_titles_by_day(feed: DataFrame) -> DataFrame:
    """Estimate the distinct titles fetched per UTC day, over a trailing seven-day window, and cumulatively.

    One HLL sketch is built per day. The longer windows union those sketches instead of rescanning the feed.
    """
    daily_sketches = (
        filter_valid_fetches(feed)
        .select(
            KEY, to_utc_date("fetched_at").alias("fetch_day"), sketch_merge_bucket()
        )
        .groupBy("fetch_day", "lane")
        .agg(
            count("*").alias("feed_rows"),
            hll_sketch_agg(KEY, _HLL_PRECISION).alias("sketch"),
        )
        .groupBy("fetch_day")
        .agg(
            F.sum("feed_rows").alias("feed_rows"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )

    def estimate_titles_since(start_offset: int) -> Column:
        window = Window.orderBy(unix_date("fetch_day")).rangeBetween(
            start_offset, Window.currentRow
        )
        return hll_sketch_estimate(hll_union_agg("sketch").over(window))

    return daily_sketches.select(
        "fetch_day",
        "feed_rows",
        hll_sketch_estimate("sketch").alias("titles_day"),
        estimate_titles_since(-6).alias("titles_week"),
        estimate_titles_since(Window.unboundedPreceding).alias("titles_so_far"),
    )


def estimate_frequent_studios(
    catalog: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return every studio with at least ``min_share`` of all credits, and none below ``min_share - error``.

    The error in the estimated ``credits`` is less than ``error * all_credits``. Studio names are
    never shuffled: each task emits one sketch, and the sketches are merged in two stages.
    """
    cutoff = min_share - error / 2
    top_k = math.ceil(1 / (min_share - error))
    num_counters = math.ceil(_COUNTERS_PER_UNIT_ERROR / error)
    return (
        estimate_frequent_items(
            explode_studio_credits(catalog), col("studio"), top_k, num_counters
        )
        .select(
            inline("frequent").alias("studio", "credits"),
            col("total").alias("all_credits"),
        )
        .filter(col("credits") >= cutoff * col("all_credits"))
    )
