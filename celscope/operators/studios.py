"""Studio aggregations over all credited titles, not only those where the studio is primary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    count_if,
    max_by,
    try_divide,
    when,
)

from celscope import rules
from celscope.operators.distributions import compute_exact_quantiles
from celscope.operators.pushdown import unnest
from celscope.schema import KEY
from celscope.sources.workspace import materialize


def credited_studios() -> Column:
    """Return a title's distinct studios, excluding the 'Unknown' placeholder."""
    return array_remove(array_distinct("studios_list"), rules.UNKNOWN)


def explode_studio_credits(catalog: DataFrame) -> DataFrame:
    """Explode the catalogue to one row per title and credited ``studio``."""
    return unnest(catalog, credited_studios(), "studio")


def build_studio_scorecard(catalog: DataFrame) -> DataFrame:
    """Compute each studio's title counts, active years, mean, median and vote-weighted score, and best title.

    Credits are pre-aggregated to one row per studio and score, and every metric is derived from that.
    """
    by_score = materialize(
        explode_studio_credits(catalog)
        .groupBy("studio", col("score").alias("value"))
        .agg(
            count("*").alias("frequency"),
            count_if(col("studio") == col("primary_studio")).alias("led"),
            F.min("year_clean").alias("first_year"),
            F.max("year_clean").alias("last_year"),
            F.sum(when(col("scored_by") > 0, col("scored_by"))).alias("votes"),
            F.min(KEY).alias(KEY),
        )
    )
    is_scored = col("value").isNotNull()

    def weighted_mean_score(weight_col: str) -> Column:
        return try_divide(
            F.sum(col("value") * col(weight_col)),
            F.sum(when(is_scored, col(weight_col))),
        )

    totals = by_score.groupBy("studio").agg(
        F.sum("frequency").alias("titles"),
        F.sum("led").alias("led_titles"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        weighted_mean_score("frequency").alias("avg_score"),
        weighted_mean_score("votes").alias("weighted_score"),
        max_by(KEY, "value").alias("best_title_id"),
    )
    score_counts = by_score.filter(is_scored).select("studio", "value", "frequency")
    medians = compute_exact_quantiles(score_counts, {"median_score": 0.5}, ["studio"])
    return totals.join(medians, "studio", "left").select(
        *totals.columns[:-2], "median_score", *totals.columns[-2:]
    )
