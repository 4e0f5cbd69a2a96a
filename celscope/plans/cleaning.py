"""Queries for cleaned columns, derived features and raw data quality."""

from pyspark.sql import DataFrame, SparkSession

from celscope.operators import quality
from celscope.plans import inputs
from celscope.schema import KEY, NUMERIC_COLUMNS


def numeric_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's fourteen numeric columns, with invalid values set to null."""
    return inputs.catalog(spark, data_dir).select(KEY, *NUMERIC_COLUMNS)


def list_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genres, studios and themes as arrays, with the genre count, primary studio and top-tier flag."""
    return inputs.load_titles(spark, data_dir).select(
        KEY,
        "genres_list",
        "studios_list",
        "themes_list",
        "genre_count",
        "primary_studio",
        "top_tier_studio_flag",
    )


def audience_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's engagement, scoring, completion, backlog and drop ratios."""
    return inputs.catalog(spark, data_dir).select(
        KEY,
        "engagement_ratio",
        "hype_vs_action_ratio",
        "completion_ratio",
        "backlog_ratio",
        "drop_rate",
    )


def release_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's release year, era, age and members per year of age."""
    return inputs.load_titles(spark, data_dir).select(
        KEY, "year_clean", "release_era", "age_years", "popularity_to_age_ratio"
    )


def source_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's free-text source material and its source class."""
    return inputs.load_titles(spark, data_dir).select(KEY, "source", "source_class")


def watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's estimated episode duration, total watch hours and binge category."""
    return inputs.load_titles(spark, data_dir).select(
        KEY, "est_duration_min", "total_watch_time_hours", "binge_category"
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing-value rate of the six main columns across the full catalogue."""
    return quality.missing_profile(inputs.load_titles(spark, data_dir)).drop("rows")


def cell_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning sets to null in each column, with the most common invalid value."""
    return quality.profile_parse_quality(
        dict(
            zip(("title_details", "title_stats"), inputs.read_snapshot(spark, data_dir))
        )
    )


def audience_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles with inconsistent audience counts, which distort the ratios."""
    return quality.audit_audience_counts(inputs.catalog(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find types, genres, themes and studios that differ from a more common label only in case or whitespace."""
    return quality.find_spelling_variants(inputs.load_titles(spark, data_dir))
