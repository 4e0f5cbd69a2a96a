"""Exact global ranks without a single-partition sort.

Distinct values are ranked with a distributed cumulative count and joined back, so even a value shared
by a third of all titles is only one row during ranking.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from celscope.operators.distributions import value_counts
from celscope.operators.ordered import add_running_aggregate
from celscope.operators.skew import skew_aware_join
from celscope.schema import KEY
from celscope.sources.workspace import materialize


def compute_value_ranks(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute two ranks for each ``feature`` and distinct ``value``.

    ``top_rank`` is one plus the number of rows with a greater value. ``average_rank`` is the mean
    ascending position of the tied rows.
    """
    counts = value_counts(
        df.unpivot([], list(features), "feature", "value"), "value", ["feature"]
    )
    cumulative = add_running_aggregate(
        counts, ["feature"], ["value"], F.sum, "frequency"
    )
    return materialize(
        cumulative.selectExpr(
            "feature",
            "value",
            "overall - running + 1 AS top_rank",
            "running - (frequency - 1) / 2 AS average_rank",
        )
    )


def replace_with_average_ranks(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace each title's feature values with their average ranks."""
    values = df.unpivot(KEY, list(features), "feature", "value")
    ranked = skew_aware_join(
        values,
        compute_value_ranks(df, features).drop("top_rank"),
        ["feature", "value"],
        "left",
        [KEY],
    )
    rank_columns = (
        F.max(when(col("feature") == name, col("average_rank"))).alias(name)
        for name in features
    )
    return ranked.groupBy(KEY).agg(*rank_columns)


def recompute_ranks(catalog: DataFrame) -> DataFrame:
    """Rank each title by score and by members, and compute how far the reported ranks differ."""
    titles = catalog.select(KEY, "score", "members", "rank", "popularity")
    ranks = compute_value_ranks(titles, ["score", "members"])
    ranked = titles
    for name in ("score", "members"):
        rank_lookup = ranks.filter(col("feature") == name).selectExpr(
            f"value AS {name}", f"top_rank AS {name}_rank"
        )
        ranked = skew_aware_join(
            ranked, rank_lookup, [name], "left", [KEY], keys_like=titles
        )
    return ranked.selectExpr(
        KEY,
        "score_rank",
        "members_rank",
        "rank - score_rank AS rank_shift",
        "popularity - members_rank AS popularity_shift",
    )
