"""Correlation reports in long format: column eligibility, the Pearson matrix and Spearman's rho."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    floor,
    greatest,
    inline,
    lit,
    struct,
)

from celscope import rules
from celscope.functions.numeric import round_for_display
from celscope.operators.pearson import compute_pearson
from celscope.operators.ranks import replace_with_average_ranks


def min_valid(title_count: Column) -> Column:
    """Return the non-null count a column needs to be correlated: 10% of the titles, and at least 25."""
    relative_minimum = floor(title_count * rules.MIN_CORRELATION_PERCENT / 100)
    return greatest(relative_minimum, lit(rules.MIN_CORRELATION_VALUES))


def count_non_null_values(
    df: DataFrame,
    columns: Sequence[str] = rules.CORRELATED_COLUMNS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count each group's rows as ``titles``, and each column's non-null values under that column's name."""
    return df.groupBy(*by).agg(
        count("*").alias("titles"), *(count(name).alias(name) for name in columns)
    )


def compute_column_coverage(
    non_null_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the output of :func:`count_non_null_values` to one row per column, with an ``eligible`` flag."""
    return (
        non_null_counts.unpivot([*by, "titles"], None, "column_name", "non_null")
        .select(
            *by,
            "column_name",
            "titles",
            "non_null",
            min_valid(col("titles")).alias("min_valid")
        )
        .withColumn("eligible", col("non_null") >= col("min_valid"))
    )


def compute_eligible_correlations(
    df: DataFrame,
    columns: Sequence[str] = rules.CORRELATED_COLUMNS,
    by: Sequence[str] = (),
    diagonal: bool = False,
) -> DataFrame:
    """Compute the upper triangle of correlations, to two decimals, for columns with enough non-null values."""
    pairs = (combinations_with_replacement if diagonal else combinations)(columns, 2)
    eligible = compute_pearson(df, pairs, by).filter(
        col("non_null") >= min_valid(col("titles"))
    )
    return eligible.select(
        *by, "col_x", "col_y", "n", round_for_display("r", 2).alias("r")
    )


def compute_correlation_matrix(
    df: DataFrame,
    columns: Sequence[str] = rules.CORRELATED_COLUMNS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the full symmetric matrix for the eligible columns; empty if fewer than two are eligible."""
    upper_triangle = compute_eligible_correlations(df, columns, by, diagonal=True)
    swapped_pair = struct(col("col_y").alias("col_x"), col("col_x").alias("col_y"))
    return (
        upper_triangle.withColumn("cells", count("*").over(Window.partitionBy(*by)))
        .filter("cells > 1")
        .select(
            *by,
            inline(array_distinct(array(struct("col_x", "col_y"), swapped_pair))),
            "n",
            "r"
        )
    )


def compute_spearman(
    df: DataFrame, features: Sequence[str] = rules.SCALING_FEATURES
) -> DataFrame:
    """Compute the rank correlation ``rho`` for every pair of features, using complete cases only."""
    pairs = list(combinations(features, 2))
    correlations = compute_pearson(replace_with_average_ranks(df, features), pairs)
    pair_structs = (
        struct(lit(x).alias("col_x"), lit(y).alias("col_y")) for x, y in pairs
    )
    all_pairs = df.sparkSession.range(1).select(inline(array(*pair_structs)))
    return all_pairs.join(correlations, ["col_x", "col_y"], "left").selectExpr(
        "col_x AS feature_x", "col_y AS feature_y", "coalesce(n, 0) AS n", "r AS rho"
    )
