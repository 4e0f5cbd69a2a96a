"""Batch reports across all saved filter presets."""

from pyspark.sql import DataFrame, SparkSession

from celscope.jobs.preset_reports import run_preset_reports
from celscope.operators import breakdowns, correlation, presets
from celscope.operators.presets import PRESET_KEY
from celscope.plans import inputs
from celscope.sources.tables import read_table
from celscope.sources.workspace import new_output_location


def preset_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the filter ranges and KPIs for each preset."""
    return presets.compute_kpis(
        inputs.load_titles(spark, data_dir), _load_presets(spark, data_dir)
    )


def preset_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent genres for each preset, limited to its ``top_n``."""
    return presets.get_top_genres(
        inputs.load_titles(spark, data_dir), _load_presets(spark, data_dir)
    )


def preset_top_studios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring studios for each preset, limited to its ``top_n``."""
    return presets.get_top_studios(
        inputs.load_titles(spark, data_dir), _load_presets(spark, data_dir)
    )


def preset_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly title counts, mean scores and moving averages for each preset."""
    selections_df = presets.select_for_presets(
        inputs.load_titles(spark, data_dir), _load_presets(spark, data_dir)
    )
    return breakdowns.yearly_trend(selections_df, [PRESET_KEY])


def preset_title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the matches for each saved title search within its preset's selection."""
    return presets.summarize_title_searches(
        inputs.load_titles(spark, data_dir), _load_presets(spark, data_dir)
    )


def preset_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute facet counts per preset: the number of titles each alternative type or genre would select."""
    return presets.compute_facet_counts(
        inputs.load_titles(spark, data_dir), _load_presets(spark, data_dir)
    )


def preset_correlation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per preset, which measures have enough non-null values for the correlation matrix."""
    return presets.compute_correlation_coverage(
        inputs.catalog(spark, data_dir), _load_presets(spark, data_dir)
    )


def preset_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations for each preset, once per pair of eligible measures."""
    selections_df = presets.select_for_presets(
        inputs.catalog(spark, data_dir), _load_presets(spark, data_dir)
    )
    return correlation.compute_eligible_correlations(selections_df, by=[PRESET_KEY])


def preset_report_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the full report for each preset and return the run manifest."""
    presets_df = read_table(spark, data_dir, "filter_presets")
    return run_preset_reports(
        inputs.catalog(spark, data_dir),
        presets_df,
        output or new_output_location(spark, "preset-reports"),
    )


def _load_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    return presets.resolve_presets(
        read_table(spark, data_dir, "filter_presets"),
        inputs.load_titles(spark, data_dir),
    )
