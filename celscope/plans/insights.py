"""Analytical queries on genres, studios, retention and ranks."""

from pyspark.sql import DataFrame, SparkSession

from celscope.operators import (
    breakdowns,
    genres,
    network,
    ranks,
    sketches,
    studios,
    trends,
)
from celscope.operators.selection import Filters
from celscope.plans import inputs
from celscope.sources.publication import publish_table
from celscope.sources.workspace import new_output_location


def catalog_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and publish a cube over type, era and genre, including all subtotals."""
    cube_df = genres.build_catalog_cube(inputs.load_titles(spark, data_dir))
    return publish_table(cube_df, output or new_output_location(spark, "cube"), "cube")


def genre_year_trend(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Compute the title count, share of releases and smoothed mean score per genre and year."""
    return genres.compute_genre_year_trend(
        inputs.load_selected_titles(spark, data_dir, filters)
    )


def genre_theme_affinity(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Measure how often genres and themes co-occur relative to chance, and how each pair scores."""
    return genres.compute_genre_theme_affinity(
        inputs.load_selected_titles(spark, data_dir, filters)
    )


def genre_members_box(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Compute exact box plot statistics of the heavy-tailed member count for each genre."""
    return genres.compute_genre_members_box_summary(
        inputs.load_selected_titles(spark, data_dir, filters)
    )


def genre_top_titles(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Return the top 12 titles in each genre by members per year of age."""
    return genres.get_top_titles_by_genre(
        inputs.load_selected_titles(spark, data_dir, filters)
    )


def top_tier_by_era(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Compare titles from top-tier studios with all other titles, by era."""
    return breakdowns.summarize_top_tier_by_era(
        inputs.load_selected_titles(spark, data_dir, filters)
    )


def binge_retention(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Summarise completion, backlog and drop rates by total watch time."""
    return breakdowns.summarize_retention_by_watch_time(
        inputs.load_selected_catalog(spark, data_dir, filters)
    )


def trend_outperformers(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Return the 12 titles of each type that score furthest above the trend for their audience size."""
    return trends.find_trend_outperformers(
        inputs.load_selected_titles(spark, data_dir, filters)
    )


def rank_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute catalogue-wide ranks by score and by members, and compare them with the reported ranks."""
    return ranks.recompute_ranks(inputs.load_titles(spark, data_dir))


def studio_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics for each studio over all titles it is credited on."""
    return studios.build_studio_scorecard(inputs.load_titles(spark, data_dir))


def approx_frequent_studios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the studios with at least 0.5% of all credits, with approximate counts."""
    return sketches.estimate_frequent_studios(inputs.load_titles(spark, data_dir))


def studio_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the studio co-production graph."""
    return network.find_studio_components(inputs.load_titles(spark, data_dir))


def studio_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each studio's PageRank in the co-production graph."""
    return network.compute_studio_pagerank(inputs.load_titles(spark, data_dir))
