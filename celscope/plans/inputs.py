"""Input loaders shared by the queries.

The snapshot tables were validated on ingestion, so their keys are known to be unique and non-null.
"""

from pyspark.sql import DataFrame, SparkSession

from celscope import rules
from celscope.errors import InputError
from celscope.operators.enrich import enrich_catalog, enrich_details, enrich_stats
from celscope.operators.joins import join_one_to_one
from celscope.operators.selection import (
    Filters,
    filter_complete_cases,
    select_titles,
    matches_type,
)
from celscope.schema import KEY
from celscope.sources.tables import read_table
from celscope.sources.workspace import materialize


def read_snapshot(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw details and stats snapshot tables."""
    return read_table(spark, data_dir, "title_details"), read_table(
        spark, data_dir, "title_stats"
    )


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw details and stats update feeds."""
    return read_table(spark, data_dir, "detail_updates"), read_table(
        spark, data_dir, "stats_updates"
    )


def load_titles(
    spark: SparkSession, data_dir: str, title_type: str = rules.ALL_TYPES
) -> DataFrame:
    """Load titles with the features derived from details alone, without joining stats.

    The type filter is applied to the raw column, before any parsing, to allow predicate pushdown.
    """
    return enrich_details(
        read_table(spark, data_dir, "title_details").filter(matches_type(title_type))
    )


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full enriched catalogue."""
    return enrich_catalog(
        *read_snapshot(spark, data_dir), validate=False, null_keys=False
    )


def resolved(spark: SparkSession, data_dir: str, filters: Filters) -> Filters:
    """Return the filters with unset range bounds filled in. Only the details table is needed."""
    return filters.resolved(load_titles(spark, data_dir))


def load_selected_titles(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Load the titles that match the filters, without stats."""
    return select_titles(
        load_titles(spark, data_dir, filters.selected_type),
        resolved(spark, data_dir, filters),
    )


def load_selected_catalog(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Load the titles that match the filters, joined with their stats and derived ratios."""
    return _join_stats(load_selected_titles(spark, data_dir, filters), data_dir)


def load_selected_measure(
    spark: SparkSession, data_dir: str, column: str, filters: Filters = Filters()
) -> DataFrame:
    """Load one numeric column of the selected titles, joining stats only if it is not in the details."""
    selected_df = load_selected_titles(spark, data_dir, filters)
    if column not in selected_df.columns:
        selected_df = _join_stats(selected_df, data_dir)
    if dict(selected_df.dtypes).get(column) not in ("double", "int", "bigint"):
        raise InputError(f"the catalogue has no numeric column {column}")
    return selected_df.select(selected_df[column].cast("double"))


def load_complete_features(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Load the seven scaling features of the selected titles, dropping rows with missing values."""
    features_df = load_selected_catalog(spark, data_dir, filters).select(
        KEY, *rules.SCALING_FEATURES
    )
    return filter_complete_cases(features_df, rules.SCALING_FEATURES)


def materialize_complete_features(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Materialise ``load_complete_features`` so that multi-pass queries parse and join only once."""
    return materialize(load_complete_features(spark, data_dir, filters))


def _join_stats(selected_df: DataFrame, data_dir: str) -> DataFrame:
    stats_df = enrich_stats(
        read_table(selected_df.sparkSession, data_dir, "title_stats")
    )
    return join_one_to_one(selected_df, stats_df, validate=False, null_keys=False)
