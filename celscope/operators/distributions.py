"""Histograms, exact quantiles and box plot summaries.

These operate on value counts, which aggregate duplicate values before the shuffle. Exact quantiles
use a distributed cumulative count, so no single task holds all the values of a group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, when

from celscope import rules
from celscope.functions.numeric import bin_number, round_for_comparison, grid_point
from celscope.operators.joins import add_group_aggregates
from celscope.operators.ordered import add_running_aggregate
from celscope.sources.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_FENCE_IQR_MULTIPLIER = 1.5


def to_unit_frequencies(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each non-null ``value`` with a ``frequency`` of 1, for histograms of high-cardinality columns."""
    return df.select(*by, col(column).alias("value"), lit(1).alias("frequency")).filter(
        "value IS NOT NULL"
    )


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute and materialize the ``frequency`` of each non-null ``value``, as input to the operators below."""
    return materialize(
        to_unit_frequencies(df, column, by)
        .groupBy(*by, "value")
        .agg(count("*").alias("frequency"))
    )


def compute_histogram(
    counts: DataFrame, by: Sequence[str] = (), bins: int = rules.HISTOGRAM_BINS
) -> DataFrame:
    """Count values in ``bins`` equal-width bins between each group's minimum and maximum, omitting empty bins."""
    bounds = counts.groupBy(*by).agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    lo = col("lo")
    hi = col("hi")
    bin_index = col("bin")
    return (
        add_group_aggregates(counts, bounds, by, ["value"])
        .groupBy(*by, lo, hi, bin_number(col("value"), lo, hi, bins).alias("bin"))
        .agg(F.sum("frequency").alias("titles"))
        .select(
            *by,
            bin_index,
            grid_point(bin_index - 1, lo, hi, bins).alias("bin_lo"),
            grid_point(bin_index, lo, hi, bins).alias("bin_hi"),
            "titles",
        )
    )


def compute_exact_quantiles(
    counts: DataFrame, probabilities: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute one column per named probability p, interpolated at position p * (n - 1) of the n sorted values."""
    cumulative = add_running_aggregate(counts, by, ["value"], F.sum, "frequency")

    def quantile(probability: float) -> Column:
        position = probability * (col("overall") - 1)
        lower, upper = (
            F.min(when(col("running") > index, col("value")))
            for index in (floor(position), ceil(position))
        )
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative.groupBy(*by).agg(
        *(
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )


def compute_box_fences(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the quartiles and the Tukey fences, 1.5 * IQR below Q1 and above Q3."""
    fence_offset = _FENCE_IQR_MULTIPLIER * (col("q3") - col("q1"))
    fences = {
        "fence_lo": round_for_comparison(col("q1") - fence_offset),
        "fence_hi": round_for_comparison(col("q3") + fence_offset),
    }
    return compute_exact_quantiles(counts, QUARTILES, by).withColumns(fences)


def compute_box_summary(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count. Groups with no values produce no row."""
    within_fences = col("value").between(col("fence_lo"), col("fence_hi"))
    return (
        add_group_aggregates(counts, compute_box_fences(counts, by), by, ["value"])
        .groupBy(*by)
        .agg(
            F.sum("frequency").alias("n"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(when(within_fences, col("value"))).alias("whisker_lo"),
            F.max(when(within_fences, col("value"))).alias("whisker_hi"),
            F.sum(when(within_fences, 0).otherwise(col("frequency"))).alias(
                "n_outliers"
            ),
        )
        .filter("n > 0")
    )


def find_outliers(df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose value is strictly outside the fences, with the ``side`` and the ``fence`` crossed."""
    with_fences = add_group_aggregates(df, compute_box_fences(value_counts(df, column)))
    is_low = col(column) < col("fence_lo")
    is_high = col(column) > col("fence_hi")
    return with_fences.filter(is_low | is_high).select(
        *df.columns,
        when(is_low, "low").otherwise("high").alias("side"),
        when(is_low, col("fence_lo")).otherwise(col("fence_hi")).alias("fence"),
    )
