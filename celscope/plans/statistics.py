"""Statistics queries on the selected titles: scaling, distributions, correlations and trends."""

from pyspark.sql import DataFrame, SparkSession

from celscope.jobs import reports
from celscope.operators import correlation, distributions, scaling, sketches, trends
from celscope.operators.selection import Filters
from celscope.plans import inputs
from celscope.schema import KEY
from celscope.sources.workspace import new_output_location


def scaled_features(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Return the seven features with their min-max and z-score scaled values, for complete cases only."""
    return scaling.scale_features(
        inputs.materialize_complete_features(spark, data_dir, filters)
    )


def scaling_summary(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Compute the mean and variance of each feature's original, min-max and z-score values to verify scaling."""
    return scaling.summarize_scaling(
        inputs.load_complete_features(spark, data_dir, filters)
    )


def scaled_histograms(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Compute histograms of each feature's original, min-max and z-score values."""
    return scaling.compute_scaled_histograms(
        inputs.materialize_complete_features(spark, data_dir, filters)
    )


def score_histogram(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Compute a histogram of scores with 40 equal-width bins."""
    selected_df = inputs.load_selected_titles(spark, data_dir, filters)
    return distributions.compute_histogram(
        distributions.value_counts(selected_df, "score")
    )


def score_box_summary(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Compute the exact quartiles, whiskers and outlier count of the scores."""
    selected_df = inputs.load_selected_titles(spark, data_dir, filters)
    return distributions.compute_box_summary(
        distributions.value_counts(selected_df, "score")
    )


def score_outliers(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Return the titles whose score falls outside the box plot whiskers."""
    selected_df = inputs.load_selected_titles(spark, data_dir, filters)
    return distributions.find_outliers(
        selected_df.select(KEY, "title", "score"), "score"
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Estimate the quartiles and tail percentiles of the seven features in a single pass."""
    return sketches.estimate_feature_quantiles(
        inputs.load_selected_catalog(spark, data_dir, filters)
    )


def correlation_matrix(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Compute pairwise-complete Pearson correlations between measures with enough non-null values."""
    return correlation.compute_correlation_matrix(
        inputs.load_selected_catalog(spark, data_dir, filters)
    )


def rank_correlation(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Compute Spearman correlations between the seven features; these are more robust to heavy tails."""
    return correlation.compute_spearman(
        inputs.materialize_complete_features(spark, data_dir, filters)
    )


def linear_trend(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Fit a linear trend of score against completion ratio."""
    return trends.linear_trend(
        inputs.load_selected_catalog(spark, data_dir, filters),
        "completion_ratio",
        "score",
    )


def log_trend(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Fit a logarithmic trend of score against members."""
    return trends.log_trend(
        inputs.load_selected_titles(spark, data_dir, filters), "members", "score"
    )


def robust_log_trend(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Fit a logarithmic trend of score against members that is robust to score outliers."""
    return trends.robust_log_trend(
        inputs.load_selected_titles(spark, data_dir, filters), "members", "score"
    )


def statistics_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    filters: Filters = Filters(),
) -> DataFrame:
    """Publish dataset shape, missing values, distributions, scaling summary and correlations as one report."""
    catalog_df = inputs.catalog(spark, data_dir)
    filters = inputs.resolved(spark, data_dir, filters)
    return reports.statistics_report(
        catalog_df, output or new_output_location(spark, "statistics"), filters
    ).rows
