"""Individual enrichment, filtering and statistics steps, each returned alongside its inputs.

Use these queries to trace how a title's value was derived or to see the effect of one filter in isolation.
"""

from pyspark.sql import DataFrame, SparkSession

from celscope import rules
from celscope.operators import (
    breakdowns,
    correlation,
    distributions,
    joins,
    quality,
    scaling,
    selection,
)
from celscope.operators.enrich import clean_columns
from celscope.operators.selection import Filters
from celscope.plans import inputs
from celscope.plans.exploration import EXAMPLE_SEARCH, WELL_RATED_MOVIES
from celscope.schema import CATALOG_COLUMNS, KEY, LIST_COLUMNS, STATS_COLUMNS
from celscope.sources.tables import read_table

RECENT_SERIES = Filters(
    score_lo=7.0, year_lo=2011, selected_type="TV", selected_genres=("Drama", "Comedy")
)


def join_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw details to raw stats after validating that the join key is unique on both sides."""
    return joins.join_one_to_one(*inputs.read_snapshot(spark, data_dir))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the count columns of the stats feed as numbers."""
    return clean_columns(read_table(spark, data_dir, "stats_updates")).select(
        "fetch_id", KEY, *STATS_COLUMNS
    )


def resolve_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved release year with the source year and the fallback start date."""
    return inputs.load_titles(spark, data_dir).select(
        KEY, "year", "start_date", "year_clean"
    )


def normalize_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed genre, studio and theme arrays with their raw strings."""
    return inputs.load_titles(spark, data_dir).select(
        KEY, *LIST_COLUMNS, *(f"{name}_list" for name in LIST_COLUMNS)
    )


def genre_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre count, including duplicates, with the raw genres string."""
    return inputs.load_titles(spark, data_dir).select(KEY, "genres", "genre_count")


def primary_studio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary studio with the raw studios string."""
    return inputs.load_titles(spark, data_dir).select(KEY, "studios", "primary_studio")


def top_studio_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether any credited studio is top tier, with the raw studios string."""
    return inputs.load_titles(spark, data_dir).select(
        KEY, "studios", "top_tier_studio_flag"
    )


def release_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release era with the release year."""
    return inputs.load_titles(spark, data_dir).select(KEY, "year_clean", "release_era")


def age_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age in years with the release year."""
    return inputs.load_titles(spark, data_dir).select(KEY, "year_clean", "age_years")


def popularity_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members per year of age with the member count and age."""
    return inputs.load_titles(spark, data_dir).select(
        KEY, "members", "age_years", "popularity_to_age_ratio"
    )


def source_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct source material value with its class and title count."""
    return (
        inputs.load_titles(spark, data_dir)
        .groupBy("source", "source_class")
        .agg(breakdowns.title_count())
    )


def duration_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated minutes per episode with the title type."""
    return inputs.load_titles(spark, data_dir).select(KEY, "type", "est_duration_min")


def watch_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total watch hours with the episode count and episode duration."""
    return inputs.load_titles(spark, data_dir).select(
        KEY, "episodes", "est_duration_min", "total_watch_time_hours"
    )


def binge_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watch time category with the total watch hours."""
    return inputs.load_titles(spark, data_dir).select(
        KEY, "total_watch_time_hours", "binge_category"
    )


def enrich_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 41 columns of the enriched catalogue from the snapshot, without publishing."""
    return inputs.catalog(spark, data_dir)


def filter_score(
    spark: SparkSession, data_dir: str, filters: Filters = WELL_RATED_MOVIES
) -> DataFrame:
    """Filter titles by score range only."""
    return _apply_single_filter(
        inputs.load_titles(spark, data_dir), filters, "score"
    ).select(KEY, "score")


def filter_year(
    spark: SparkSession, data_dir: str, filters: Filters = RECENT_SERIES
) -> DataFrame:
    """Filter titles by year range only."""
    return _apply_single_filter(
        inputs.load_titles(spark, data_dir), filters, "year"
    ).select(KEY, "year_clean")


def filter_type(
    spark: SparkSession, data_dir: str, filters: Filters = WELL_RATED_MOVIES
) -> DataFrame:
    """Filter titles by type only."""
    title_type = filters.selected_type
    return (
        inputs.load_titles(spark, data_dir, title_type)
        .filter(selection.matches_type(title_type))
        .select(KEY, "type")
    )


def filter_genres(
    spark: SparkSession, data_dir: str, filters: Filters = WELL_RATED_MOVIES
) -> DataFrame:
    """Filter titles by genre only."""
    return _apply_single_filter(
        inputs.load_titles(spark, data_dir), filters, "genres"
    ).select(KEY, "genres")


def apply_filters(
    spark: SparkSession, data_dir: str, filters: Filters = RECENT_SERIES
) -> DataFrame:
    """Apply all four filters. Unset range bounds default to the catalogue's bounds."""
    return inputs.load_selected_titles(spark, data_dir, filters).select(
        KEY, "score", "year_clean", "type", "genres"
    )


def complete_cases(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Return the selected titles with no missing values in the seven scaling features."""
    return inputs.load_complete_features(spark, data_dir, filters)


def search_title(
    spark: SparkSession,
    data_dir: str,
    pattern: str = EXAMPLE_SEARCH,
    filters: Filters = Filters(),
) -> DataFrame:
    """Return the selected titles that match the search pattern."""
    return selection.search_titles(
        inputs.load_selected_titles(spark, data_dir, filters), pattern
    ).select(KEY, "title")


def explore(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Return the explorer's initial view: all selected titles with the default columns."""
    return selection.search_and_select_columns(
        inputs.load_selected_catalog(spark, data_dir, filters)
    )


def type_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's distinct types, sorted by code point."""
    return selection.get_distinct_types(inputs.load_titles(spark, data_dir)).orderBy(
        "type"
    )


def genre_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's distinct genres, sorted by code point."""
    return selection.get_distinct_genres(inputs.load_titles(spark, data_dir)).orderBy(
        "genre"
    )


def dataset_shape(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Return the title counts before and after filtering, and the catalogue's column count."""
    selected_df = inputs.load_selected_titles(spark, data_dir, filters)
    return quality.compute_dataset_shape(
        selected_df, inputs.load_titles(spark, data_dir), len(CATALOG_COLUMNS)
    )


def yearly_stats(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Compute the unsmoothed title count and mean score per release year, oldest first."""
    return breakdowns.yearly_stats(
        inputs.load_selected_titles(spark, data_dir, filters)
    ).orderBy("year_clean")


def yearly_count_ma3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly release counts and their moving average over the full catalogue, including unscored titles."""
    return breakdowns.yearly_trend(inputs.load_titles(spark, data_dir)).select(
        "year_clean", "titles", "titles_ma3"
    )


def yearly_score_ma3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly mean scores over the full catalogue, with a moving average that ignores null scores."""
    return breakdowns.yearly_trend(inputs.load_titles(spark, data_dir)).select(
        "year_clean", "avg_score", "avg_score_ma3"
    )


def scale_minmax(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Min-max scale the seven features to the range [0, 1]."""
    scaled_df = scaling.scale_features(
        inputs.materialize_complete_features(spark, data_dir, filters)
    )
    return scaled_df.select(KEY, *(f"{name}_minmax" for name in rules.SCALING_FEATURES))


def scale_zscore(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Standardise the seven features to z-scores."""
    scaled_df = scaling.scale_features(
        inputs.materialize_complete_features(spark, data_dir, filters)
    )
    return scaled_df.select(KEY, *(f"{name}_zscore" for name in rules.SCALING_FEATURES))


def histogram(
    spark: SparkSession,
    data_dir: str,
    column: str = "total_watch_time_hours",
    filters: Filters = Filters(),
) -> DataFrame:
    """Compute a histogram of a numeric column of the selected titles (total watch time by default)."""
    values_df = inputs.load_selected_measure(spark, data_dir, column, filters)
    return distributions.compute_histogram(
        distributions.to_unit_frequencies(values_df, column)
    )


def box_summary(
    spark: SparkSession,
    data_dir: str,
    column: str = "favorites",
    filters: Filters = Filters(),
) -> DataFrame:
    """Compute box plot statistics for a numeric column of the selected titles (``favorites`` by default)."""
    values_df = inputs.load_selected_measure(spark, data_dir, column, filters)
    return distributions.compute_box_summary(
        distributions.value_counts(values_df, column)
    )


def corr_eligible_columns(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Report which measures have enough non-null values in the selection to be correlated."""
    return correlation.compute_column_coverage(
        correlation.count_non_null_values(
            inputs.load_selected_catalog(spark, data_dir, filters)
        )
    )


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the full catalogue, including titles with no score or year."""
    return correlation.compute_correlation_matrix(inputs.catalog(spark, data_dir))


def _apply_single_filter(
    titles: DataFrame, filters: Filters, filter_name: str
) -> DataFrame:
    return titles.filter(filters.resolved(titles).conditions()[filter_name])
