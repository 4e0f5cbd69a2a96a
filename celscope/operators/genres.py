"""Reports by genre. A title counts once for each distinct genre it lists.

Several reports need totals across titles as well as per-genre metrics. Adding an extra null genre
to every title produces both from a single aggregation, without a second scan or a join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    col,
    count,
    explode,
    lit,
    size,
    try_divide,
    when,
)

from celscope import rules
from celscope.functions.features import fill_unknown
from celscope.operators.breakdowns import (
    mean_columns,
    title_count,
    with_moving_averages,
    yearly_stats,
)
from celscope.operators.distributions import compute_box_summary, value_counts
from celscope.operators.ordered import get_top_n_per_group
from celscope.operators.pushdown import unnest
from celscope.schema import KEY


def build_catalog_cube(catalog: DataFrame) -> DataFrame:
    """Build a cube of title counts, scores and members over type, era and genre; null marks a subtotal."""
    exploded = catalog.withColumns(
        {
            "type": fill_unknown("type"),
            "genres_list": when(size("genres_list") > 0, col("genres_list")).otherwise(
                lit([rules.UNKNOWN])
            ),
        }
    ).withColumn("genre", _explode_with_total("genres_list"))
    base_aggregates = exploded.groupBy("type", "release_era", "genre").agg(
        title_count(),
        count("score").alias("scored"),
        F.sum("score").alias("score"),
        F.sum("members").alias("members"),
    )
    grouping_sets = [
        ("type", "release_era", "genre"),
        ("type", "genre"),
        ("release_era", "genre"),
        ("genre",),
    ]
    return base_aggregates.groupingSets(
        grouping_sets, "type", "release_era", "genre"
    ).agg(
        F.sum("titles").alias("titles"),
        F.sum("scored").alias("scored_titles"),
        try_divide(F.sum("score"), F.sum("scored")).alias("avg_score"),
        F.sum("members").alias("total_members"),
    )


def compute_genre_year_trend(selection: DataFrame) -> DataFrame:
    """Compute each genre's yearly title count, mean score, share of the year's titles and moving averages."""
    yearly = yearly_stats(
        selection.withColumn("genre", _explode_with_total("genres_list")), ["genre"]
    )
    with_shares = yearly.withColumn(
        "year_share",
        col("titles") / _get_total_row_value("titles", "genre", "year_clean"),
    )
    return with_moving_averages(with_shares.filter(col("genre").isNotNull()), ["genre"])


def compute_genre_theme_affinity(selection: DataFrame) -> DataFrame:
    """Compute the title count, mean score and ``lift`` for each co-occurring genre and theme."""
    pair_stats = (
        selection.select(
            "score", "themes_list", _explode_with_total("genres_list").alias("genre")
        )
        .withColumn("theme", _explode_with_total("themes_list"))
        .groupBy("genre", "theme")
        .agg(title_count(), *mean_columns("score"))
        .withColumn("of_genre", _get_total_row_value("titles", "theme", "genre"))
        .withColumn("of_theme", _get_total_row_value("titles", "genre", "theme"))
        .withColumn("of_all", _get_total_row_value("of_genre", "genre", "theme"))
    )
    lift = "double(titles) * of_all / (double(of_genre) * of_theme) AS lift"
    return pair_stats.dropna(subset=["genre", "theme"]).selectExpr(
        "genre", "theme", "titles", "avg_score", lift
    )


def compute_genre_members_box_summary(selection: DataFrame) -> DataFrame:
    """Compute an exact box plot summary of members for each genre."""
    return compute_box_summary(
        value_counts(_explode_genres(selection), "members", ["genre"]), ["genre"]
    )


def get_top_titles_by_genre(
    selection: DataFrame, top_n: int = rules.TOP_N
) -> DataFrame:
    """Return the top titles in each genre by members per year since release."""
    members_per_year = col("popularity_to_age_ratio")
    candidates = _explode_genres(selection.filter(members_per_year.isNotNull())).select(
        "genre", KEY, "title", members_per_year
    )
    return get_top_n_per_group(
        candidates, ["genre"], [members_per_year.desc()], KEY, top_n
    )


def _explode_genres(titles: DataFrame) -> DataFrame:
    return unnest(titles, array_distinct("genres_list"), "genre")


def _explode_with_total(array_col: str) -> Column:
    """Explode to one row per distinct element, plus a null row that counts the title towards the total."""
    return explode(array_union(array_col, array(lit(None).cast("string"))))


def _get_total_row_value(
    metric_col: str, dimension_col: str, partition_col: str
) -> Column:
    """Return ``metric_col`` from the total row (null ``dimension_col``) in each ``partition_col`` partition."""
    return F.max(when(col(dimension_col).isNull(), col(metric_col))).over(
        Window.partitionBy(partition_col)
    )
