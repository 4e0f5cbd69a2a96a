"""Min-max normalisation and z-score standardisation, with reports to validate them.

Input rows must have no null features (see ``filter_complete_cases``). One aggregation computes the
statistics for all features and a second pass applies them. A constant feature scales to 0.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    stddev_samp,
    struct,
    var_samp,
    when,
)

from celscope import rules
from celscope.functions.numeric import (
    bin_number,
    round_for_display,
    grid_point,
    safe_divide,
)
from celscope.operators.joins import add_group_aggregates

ORIGINAL = "Original"
MIN_MAX = "Min-Max"
Z_SCORE = "Z-Score"


class Scale(NamedTuple):
    """Columns holding one feature's minimum, maximum, mean and sample standard deviation."""

    lo: Column
    hi: Column
    mean: Column
    deviation: Column

    @classmethod
    def of(cls, feature: str) -> "Scale":
        """Reference the columns that :func:`compute_scaling_stats` produces for this feature."""
        return cls(*(col(f"{feature}_{stat}") for stat in cls._fields))

    def unless_constant(self, scaled: Column) -> Column:
        """Return ``scaled``, or 0 if it is null or the feature is constant.

        Compares the minimum and maximum, since floating-point error can make a constant
        feature's standard deviation slightly non-zero.
        """
        return coalesce(when(self.lo < self.hi, scaled), lit(0.0))

    def min_max(self, value: Column) -> Column:
        """Scale the value so that the minimum maps to 0 and the maximum to 1."""
        return self.unless_constant(safe_divide(value - self.lo, self.hi - self.lo))

    def z_score(self, value: Column) -> Column:
        """Express the value in standard deviations from the mean."""
        return self.unless_constant(safe_divide(value - self.mean, self.deviation))


_SCALING_AGGREGATES = dict(zip(Scale._fields, (F.min, F.max, avg, stddev_samp)))


def compute_scaling_stats(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row with ``<feature>_lo``, ``_hi``, ``_mean`` and ``_deviation`` for each feature."""
    agg_exprs = (
        agg_func(name).alias(f"{name}_{stat}")
        for name in features
        for stat, agg_func in _SCALING_AGGREGATES.items()
    )
    return df.agg(*agg_exprs)


def scale_features(
    df: DataFrame,
    features: Sequence[str] = rules.SCALING_FEATURES,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Add ``<feature>_minmax`` and ``<feature>_zscore``, using ``stats`` if given or computing them from ``df``."""
    scaled_columns = []
    for name in features:
        scale, value = Scale.of(name), col(name)
        scaled_columns += [
            scale.min_max(value).alias(f"{name}_minmax"),
            scale.z_score(value).alias(f"{name}_zscore"),
        ]
    stats = compute_scaling_stats(df, features) if stats is None else stats
    return add_group_aggregates(df, stats).select(*df.columns, *scaled_columns)


def summarize_scaling(
    df: DataFrame, features: Sequence[str] = rules.SCALING_FEATURES
) -> DataFrame:
    """Return the mean and sample variance of each feature's original, min-max and z-score values, to four decimals."""
    moments = df.agg(*(scaled_moments(col(name)).alias(name) for name in features))
    return moments.unpivot([], None, "feature", "versions").select(
        "feature", inline("versions")
    )


def scaled_moments(value: Column) -> Column:
    """Aggregate to a ``version``, ``mean`` and ``variance`` struct per version, or null if there are no values.

    Both scalings are linear, so their moments are derived from the original ones without a second pass.
    """
    scale = Scale(*(agg_func(value) for agg_func in _SCALING_AGGREGATES.values()))
    variance = var_samp(value)
    versions = {
        ORIGINAL: (scale.mean, variance),
        MIN_MAX: (
            scale.min_max(scale.mean),
            scale.unless_constant(safe_divide(variance, (scale.hi - scale.lo) ** 2)),
        ),
        Z_SCORE: (
            scale.z_score(scale.mean),
            scale.unless_constant(safe_divide(variance, variance)),
        ),
    }
    moments = (
        struct(
            lit(version).alias("version"),
            round_for_display(mean, 4).alias("mean"),
            round_for_display(when(variance.isNotNull(), scaled_variance), 4).alias(
                "variance"
            ),
        )
        for version, (mean, scaled_variance) in versions.items()
    )
    return when(scale.mean.isNotNull(), array(*moments))


def compute_scaled_histograms(
    df: DataFrame,
    features: Sequence[str] = rules.SCALING_FEATURES,
    bins: int = rules.HISTOGRAM_BINS,
) -> DataFrame:
    """Compute histograms of each feature's original, min-max and z-score values.

    Scaling preserves order and relative spacing, so values are counted once and only the bin edges differ.
    """
    scale, bin_col = Scale.of("value"), col("bin")
    counts = (
        _unpivot_features(df, features)
        .groupBy(
            "feature",
            *scale,
            bin_number(col("value"), scale.lo, scale.hi, bins).alias("bin"),
        )
        .agg(count("*").alias("titles"))
    )

    def get_bin_edges(edge_index: Column) -> dict[str, Column]:
        original = grid_point(edge_index, scale.lo, scale.hi, bins)
        return {
            ORIGINAL: original,
            MIN_MAX: scale.unless_constant(edge_index / bins),
            Z_SCORE: scale.z_score(original),
        }

    lower = get_bin_edges(bin_col - 1)
    upper = get_bin_edges(bin_col)
    versions = (
        struct(
            lit(name).alias("version"),
            bin_col,
            lower[name].alias("bin_lo"),
            upper[name].alias("bin_hi"),
        )
        for name in lower
    )
    return counts.select("feature", inline(array(*versions)), "titles")


def _unpivot_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot to one row per input row and ``feature``, with its ``value`` and the ``Scale.of("value")`` columns."""
    suffixes = ["", *(f"_{stat}" for stat in Scale._fields)]
    feature_structs = (
        struct(
            lit(name).alias("feature"),
            *(col(name + suffix).alias("value" + suffix) for suffix in suffixes),
        )
        for name in features
    )
    return add_group_aggregates(df, compute_scaling_stats(df, features)).select(
        inline(array(*feature_structs))
    )
