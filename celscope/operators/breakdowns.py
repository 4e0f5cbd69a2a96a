"""Summary metrics, breakdowns, rankings and yearly trends for a selection of titles.

Each is a grouped aggregation, so partial aggregation reduces a skewed type, genre or studio before
the shuffle. Window functions only process one row per label or year.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    posexplode_outer,
    when,
)

from celscope import rules
from celscope.functions.features import era_order, fill_unknown
from celscope.functions.numeric import round_for_comparison, floor_log2
from celscope.operators.ordered import moving_average, add_position, get_top_n_per_group
from celscope.operators.pushdown import unnest
from celscope.operators.selection import Filters, get_distinct_genres

_SCORE_BAND_WIDTH = 0.25


def title_count(name: str = "titles") -> Column:
    """Return an expression that counts the rows in a group."""
    return count("*").alias(name)


def mean_columns(*columns: str) -> list[Column]:
    """Return the mean of each column as ``avg_<column>``, ignoring nulls."""
    return [avg(name).alias(f"avg_{name}") for name in columns]


def headline_metrics(selection: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the title count and the mean score, episodes and members."""
    return selection.groupBy(*by).agg(
        title_count(), *mean_columns("score", "episodes", "members")
    )


def distinct_genre_count(catalog: DataFrame) -> Column:
    """Return the number of distinct genres in the catalogue as a scalar subquery."""
    return get_distinct_genres(catalog).agg(count("*")).scalar()


def kpi_summary(catalog: DataFrame, filters: Filters = Filters()) -> DataFrame:
    """Compute the selection's KPIs and the catalogue's title and genre counts; empty if no title is selected.

    The catalogue is grouped by genre in a single pass. To avoid double counting, each title
    contributes to the metrics under its first genre only.
    """
    measures = ("score", "episodes", "members")
    flagged = catalog.withColumn(
        "selected", reduce(and_, filters.resolved(catalog).conditions().values())
    )
    exploded = flagged.select(
        "selected", *measures, posexplode_outer("genres_list").alias("place", "genre")
    )
    is_first_genre = coalesce("place", lit(0)) == 0
    selected_values = {
        name: when(is_first_genre & col("selected"), col(name)) for name in measures
    }
    per_genre = exploded.groupBy("genre").agg(
        count_if(is_first_genre).alias("catalog_titles"),
        count_if(is_first_genre & col("selected")).alias("titles"),
        *(F.sum(value).alias(f"{name}_sum") for name, value in selected_values.items()),
        *(
            count(value).alias(f"{name}_count")
            for name, value in selected_values.items()
        ),
    )
    return per_genre.selectExpr(
        "sum(titles) AS titles",
        *(
            f"try_divide(sum({name}_sum), sum({name}_count)) AS avg_{name}"
            for name in measures
        ),
        "sum(catalog_titles) AS catalog_titles",
        "count(genre) AS available_genres",
    ).filter("titles > 0")


def type_counts(selection: DataFrame) -> DataFrame:
    """Count titles per exact type, ranked by descending count. A missing type counts as 'Unknown'."""
    counts = selection.groupBy(fill_unknown("type").alias("type")).agg(title_count())
    return add_position(counts, [], [desc("titles"), "type"])


def source_stats(selection: DataFrame) -> DataFrame:
    """Compute the title count and mean score per source class, ranked by descending count."""
    per_source = selection.groupBy("source_class").agg(
        title_count(), *mean_columns("score")
    )
    return add_position(per_source, [], [desc("titles"), "source_class"])


def era_stats(selection: DataFrame) -> DataFrame:
    """Compute the title count, mean score and mean members per release era, with a chronological sort key."""
    per_era = selection.groupBy("release_era").agg(
        title_count(), *mean_columns("score", "members")
    )
    return per_era.select(
        "release_era", era_order("release_era").alias("era_order"), *per_era.columns[1:]
    )


def yearly_stats(selection: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the title count and mean score per observed release year, excluding titles with no year."""
    with_year = selection.filter(col("year_clean").isNotNull())
    return with_year.groupBy(*by, "year_clean").agg(
        title_count(), *mean_columns("score")
    )


def with_moving_averages(yearly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add unweighted moving averages of ``titles`` and ``avg_score`` over three observed years, ignoring gaps."""
    return yearly.withColumns(
        {
            f"{name}_ma3": moving_average(name, by, "year_clean")
            for name in ("titles", "avg_score")
        }
    )


def yearly_trend(selection: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the yearly statistics and their moving averages."""
    return with_moving_averages(yearly_stats(selection, by), by)


def top_genres(
    selection: DataFrame, top_n: Column | int = rules.TOP_N, by: Sequence[str] = ()
) -> DataFrame:
    """The genres listed most often. One that a title repeats counts each time."""
    mentions = (
        unnest(selection, "genres_list", "genre")
        .groupBy(*by, "genre")
        .agg(title_count("mentions"))
    )
    return get_top_n_per_group(mentions, by, [desc("mentions")], "genre", top_n)


def top_studios(
    selection: DataFrame,
    top_n: Column | int = rules.TOP_N,
    by: Sequence[str] = (),
    min_scored: int = rules.MIN_SCORED_TITLES,
) -> DataFrame:
    """Return the primary studios with the highest mean score, among those with enough scored titles."""
    studio_stats = selection.groupBy(*by, "primary_studio").agg(
        count("score").alias("scored_titles"), *mean_columns("score")
    )
    return rank_studios(studio_stats, top_n, by, min_scored)


def rank_studios(
    studio_stats: DataFrame,
    top_n: Column | int,
    by: Sequence[str] = (),
    min_scored: int = rules.MIN_SCORED_TITLES,
) -> DataFrame:
    """Rank eligible studios from pre-aggregated ``primary_studio``, ``scored_titles`` and ``avg_score`` rows."""
    eligible = studio_stats.filter(
        is_rankable_studio(col("primary_studio"), col("scored_titles"), min_scored)
    )
    return get_top_n_per_group(
        eligible,
        by,
        [round_for_comparison("avg_score").desc()],
        "primary_studio",
        top_n,
    )


def is_rankable_studio(
    studio: Column, scored_titles: Column, min_scored: int = rules.MIN_SCORED_TITLES
) -> Column:
    """Return whether a studio is known and has enough scored titles to be ranked.

    A single predicate is evaluated after the aggregation. If it were split in two, the name filter
    would be pushed down below the aggregation and parse every studio list a second time.
    """
    return when(studio != rules.UNKNOWN, scored_titles >= min_scored)


def summarize_top_tier_by_era(selection: DataFrame) -> DataFrame:
    """Compare titles from top-tier studios with all others, including each group's share of its era."""
    tier_stats = selection.groupBy("release_era", "top_tier_studio_flag").agg(
        title_count(),
        *mean_columns("score", "members"),
        avg("engagement_ratio").alias("avg_engagement"),
    )
    share = col("titles") / F.sum("titles").over(Window.partitionBy("release_era"))
    return tier_stats.select(
        *tier_stats.columns[:3], share.alias("era_share"), *tier_stats.columns[3:]
    )


def summarize_retention_by_watch_time(selection: DataFrame) -> DataFrame:
    """Compute the mean completion, backlog and drop ratios per watch time band."""
    return selection.groupBy("binge_category").agg(
        title_count(),
        avg("completion_ratio").alias("avg_completion"),
        avg("backlog_ratio").alias("avg_backlog"),
        avg("drop_rate").alias("avg_drop"),
    )


def compute_score_members_density(selection: DataFrame) -> DataFrame:
    """Count titles per type in a 2D histogram of score (0.25-point bins) and members (log2 bins)."""
    return (
        selection.filter("members > 0")
        .groupBy(
            fill_unknown("type").alias("type"),
            floor_log2(col("members")).alias("members_band"),
            (floor(col("score") / _SCORE_BAND_WIDTH) * _SCORE_BAND_WIDTH).alias(
                "score_band"
            ),
        )
        .agg(title_count())
    )
