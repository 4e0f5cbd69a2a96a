"""Queries for exploring the selected titles: filters, breakdowns, rankings, samples and search."""

from pyspark.sql import DataFrame, SparkSession

from celscope import rules
from celscope.jobs import reports
from celscope.operators import breakdowns, sampling, selection
from celscope.operators.selection import Filters
from celscope.plans import inputs
from celscope.schema import KEY
from celscope.sources.workspace import new_output_location

WELL_RATED_MOVIES = Filters(
    score_lo=6.5,
    score_hi=8.5,
    year_lo=2000,
    year_hi=2020,
    include_unscored=True,
    include_unknown_year=True,
    selected_type="Movie",
    selected_genres=("Action", "Sci-Fi", "Children's"),
)
EXAMPLE_SEARCH = "dr.|étoile"


def filter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available score and year ranges, which are also the filter defaults."""
    return selection.compute_filter_bounds(inputs.load_titles(spark, data_dir))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and genre filter options in display order."""
    return selection.get_filter_options(inputs.load_titles(spark, data_dir))


def default_selection(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Return the titles that reports include under the default filters."""
    return inputs.load_selected_titles(spark, data_dir, filters).select(
        KEY, "score", "year_clean"
    )


def selection_funnel(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Count the titles and members excluded by the filters, by reason. Even the defaults exclude some."""
    return selection.compute_selection_funnel(
        inputs.load_titles(spark, data_dir), filters
    )


def custom_selection(
    spark: SparkSession, data_dir: str, filters: Filters = WELL_RATED_MOVIES
) -> DataFrame:
    """Return the titles that match the combined score, year, type and genre filters."""
    return inputs.load_selected_titles(spark, data_dir, filters).select(
        KEY, "score", "year_clean", "genres_list"
    )


def kpi_summary(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Compute the KPIs: title count, mean score, episodes and members, and available genres."""
    return breakdowns.kpi_summary(inputs.load_titles(spark, data_dir), filters)


def type_counts(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Count the selected titles by type, most frequent first."""
    return breakdowns.type_counts(inputs.load_selected_titles(spark, data_dir, filters))


def source_stats(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Compute the title count and mean score per source class."""
    return breakdowns.source_stats(
        inputs.load_selected_titles(spark, data_dir, filters)
    )


def top_genres(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = Filters(),
    top_n: int = rules.TOP_N,
) -> DataFrame:
    """The twelve genres listed most often."""
    return breakdowns.top_genres(
        inputs.load_selected_titles(spark, data_dir, filters), top_n
    )


def top_studios(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = Filters(),
    top_n: int = rules.TOP_N,
) -> DataFrame:
    """Return the top studios by mean score (twelve by default) among those with at least ten scored titles."""
    return breakdowns.top_studios(
        inputs.load_selected_titles(spark, data_dir, filters), top_n
    )


def yearly_trend(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Compute the title count and mean score per release year, each with a moving average."""
    return breakdowns.yearly_trend(
        inputs.load_selected_titles(spark, data_dir, filters)
    )


def era_stats(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Compute the title count, mean score and mean members per release era, oldest first."""
    return breakdowns.era_stats(
        inputs.load_selected_titles(spark, data_dir, filters)
    ).orderBy("era_order")


def sample_score_members(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Return a deterministic sample of titles for the scatter plot of score against members."""
    return sampling.sample_for_scatter_plot(
        inputs.load_selected_titles(spark, data_dir, filters), "members", log_axis=True
    )


def sample_score_completion(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Return a deterministic sample of titles for the scatter plot of score against completion ratio."""
    return sampling.sample_for_scatter_plot(
        inputs.load_selected_catalog(spark, data_dir, filters), "completion_ratio"
    )


def score_members_density(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Bin all selected titles into a 2D histogram of score and members, for when a sample loses too much detail."""
    return breakdowns.compute_score_members_density(
        inputs.load_selected_titles(spark, data_dir, filters)
    )


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    filters: Filters = Filters(),
    top_n: int = rules.TOP_N,
) -> DataFrame:
    """Publish the KPIs, breakdowns, rankings and yearly trend as one report."""
    titles = inputs.load_titles(spark, data_dir)
    filters = inputs.resolved(spark, data_dir, filters)
    return reports.exploration_report(
        titles, output or new_output_location(spark, "exploration"), filters, top_n
    ).rows


def explorer_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pattern: str = EXAMPLE_SEARCH,
    filters: Filters = Filters(),
) -> DataFrame:
    """Export all selected titles that match a search pattern, with the default explorer columns."""
    catalog = inputs.catalog(spark, data_dir)
    filters = inputs.resolved(spark, data_dir, filters)
    return reports.export_titles(
        catalog, output or new_output_location(spark, "export"), filters, pattern
    )
