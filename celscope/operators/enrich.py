"""Build the enriched catalogue from raw details and stats: clean the columns, join, and derive features.

Every step except the join is a projection, so Spark reads and parses only the columns a query uses.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size
from pyspark.sql.types import ArrayType

from celscope.functions import cells, features
from celscope.functions.names import quoted
from celscope.functions.numeric import safe_divide
from celscope.functions.reuse import built_once
from celscope.operators.joins import LEFT_SUFFIX, RIGHT_SUFFIX, join_one_to_one
from celscope.operators.pushdown import add_pushdown_barrier
from celscope.rules import ERAS, DEFAULT_FEATURE_RULES, FeatureRules
from celscope.schema import (
    CATALOG_COLUMNS,
    DETAIL_COLUMNS,
    LIST_COLUMNS,
    NUMERIC_COLUMNS,
    STATS_COLUMNS,
)


def clean_columns(
    raw: DataFrame, columns: Sequence[str] = (*DETAIL_COLUMNS, *STATS_COLUMNS)
) -> DataFrame:
    """Clean the given columns where present: parse numeric columns as doubles and missing markers as null."""
    scalar_columns = set(raw.columns) - _get_array_columns(raw)
    return add_pushdown_barrier(
        raw.withColumns(
            {name: _clean_column(name) for name in columns if name in scalar_columns}
        )
    )


def add_title_features(
    details: DataFrame, rules: FeatureRules = DEFAULT_FEATURE_RULES
) -> DataFrame:
    """Add the 16 features that depend only on cleaned details."""
    return _add_other_features(_add_release_year(details, rules), rules)


def add_retention_ratios(stats: DataFrame) -> DataFrame:
    """Add the completed, plan-to-watch and dropped counts as fractions of the reported ``total``."""
    return stats.withColumns(_retention_ratios())


def enrich_details(
    details: DataFrame, rules: FeatureRules = DEFAULT_FEATURE_RULES
) -> DataFrame:
    """Clean raw details rows and add the title features."""
    return add_title_features(clean_columns(details), rules)


def enrich_stats(stats: DataFrame) -> DataFrame:
    """Clean raw stats rows and add the retention ratios."""
    return add_retention_ratios(clean_columns(stats))


def enrich_catalog(
    details: DataFrame,
    stats: DataFrame,
    validate: bool = True,
    null_keys: bool = True,
    rules: FeatureRules = DEFAULT_FEATURE_RULES,
) -> DataFrame:
    """Return one row per raw details row: the 22 cleaned inputs, the 19 features, then any extra columns.

    If a declared column also occurs in the other input, both versions are kept with suffixes, and the
    unsuffixed column takes its value from the input that declares it. ``validate`` and ``null_keys``
    are passed to ``join_one_to_one``.
    """
    details = _add_release_year(clean_columns(details, DETAIL_COLUMNS), rules)
    stats = clean_columns(stats, STATS_COLUMNS).drop("year_clean")
    joined = join_one_to_one(details, stats, validate=validate, null_keys=null_keys)
    shared_columns = set(details.columns) & set(stats.columns)
    unsuffixed_columns = {
        name: col(name + suffix)
        for names, suffix in (
            (DETAIL_COLUMNS, LEFT_SUFFIX),
            (STATS_COLUMNS, RIGHT_SUFFIX),
        )
        for name in names
        if name in shared_columns
    }
    catalog = add_retention_ratios(
        _add_other_features(joined.withColumns(unsuffixed_columns), rules)
    )
    declared_columns = [name for name in CATALOG_COLUMNS if name in catalog.columns]
    extra_columns = [name for name in catalog.columns if name not in CATALOG_COLUMNS]
    return catalog.selectExpr(*map(quoted, declared_columns + extra_columns))


def _add_release_year(details: DataFrame, rules: FeatureRules) -> DataFrame:
    """Add ``year_clean`` behind a pushdown barrier.

    Nearly every query filters on the year, and each comparison would otherwise parse the date again.
    """
    return add_pushdown_barrier(details.withColumn("year_clean", _release_year(rules)))


def _add_other_features(details: DataFrame, rules: FeatureRules) -> DataFrame:
    for layer in _build_title_feature_layers(rules, _get_array_columns(details)):
        details = details.withColumns(layer)
    return details


def _get_array_columns(df: DataFrame) -> frozenset[str]:
    """Return the list columns that already have an array type and need no parsing."""
    return frozenset(
        f.name
        for f in df.schema
        if f.name in LIST_COLUMNS and isinstance(f.dataType, ArrayType)
    )


@built_once
def _clean_column(name: str) -> Column:
    return cells.number(name) if name in NUMERIC_COLUMNS else cells.text(name)


@built_once
def _release_year(rules: FeatureRules) -> Column:
    return features.release_year(col("year"), col("start_date"), rules.date_formats)


@built_once
def _retention_ratios() -> dict[str, Column]:
    return {
        "completion_ratio": safe_divide("completed", "total"),
        "backlog_ratio": safe_divide("plan_to_watch", "total"),
        "drop_rate": safe_divide("dropped", "total"),
    }


@built_once
def _build_title_feature_layers(
    rules: FeatureRules, arrays: frozenset[str]
) -> tuple[dict[str, Column], ...]:
    """Build the feature expressions in layers, each using only input columns, the year and earlier layers."""
    from_inputs = {
        **{
            f"{name}_list": (cells.trimmed_items if name in arrays else cells.items)(
                name
            )
            for name in LIST_COLUMNS
        },
        "engagement_ratio": safe_divide("favorites", "members"),
        "hype_vs_action_ratio": safe_divide("scored_by", "members"),
        "source_class": features.source_class(col("source"), rules.source_keywords),
        "est_duration_min": features.episode_minutes(
            col("type"), rules.episode_minutes
        ),
    }
    from_year_and_lists = {
        "genre_count": size("genres_list"),
        "primary_studio": features.primary_studio(col("studios_list")),
        "top_tier_studio_flag": features.top_tier_flag(
            col("studios_list"), rules.top_tier_studios
        ),
        "release_era": features.band_label(col("year_clean"), ERAS),
        "age_years": features.age_in_years(col("year_clean"), rules.current_year),
        "total_watch_time_hours": features.watch_hours(
            col("episodes"), col("est_duration_min")
        ),
    }
    from_age_and_hours = {
        "popularity_to_age_ratio": safe_divide("members", "age_years"),
        "binge_category": features.band_label(
            col("total_watch_time_hours"), rules.binge_bands
        ),
    }
    return from_inputs, from_year_and_lists, from_age_and_hours
