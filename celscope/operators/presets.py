"""Saved filter presets, all evaluated in one pass over the catalogue.

Presets are joined to titles with the selected type as the join key, and the other filters form the rest
of the join condition. The matches are aggregated by preset directly, so they are never materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    when,
)

from celscope import rules
from celscope.functions.features import first_match
from celscope.functions.search import PLAIN_FLAGS, contains_match, get_pattern_error
from celscope.operators import breakdowns, correlation, selection
from celscope.operators.pushdown import unnest
from celscope.operators.skew import skew_aware_join
from celscope.schema import KEY

PRESET_KEY = "preset_id"


def resolve_presets(presets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fill null preset settings with their defaults."""
    defaults = selection.Filters().resolved(catalog)
    fallbacks = {
        "score_lo": lit(defaults.score_lo),
        "score_hi": lit(defaults.score_hi),
        "year_lo": lit(defaults.year_lo).cast("bigint"),
        "year_hi": lit(defaults.year_hi).cast("bigint"),
        "include_unscored": lit(defaults.include_unscored),
        "include_unknown_year": lit(defaults.include_unknown_year),
        "selected_type": lit(defaults.selected_type),
        "selected_genres": array(),
        "top_n": lit(rules.TOP_N),
        "search_text": lit(""),
        "statistics_view": lit(False),
    }
    return presets.withColumns(
        {name: coalesce(name, fallback) for name, fallback in fallbacks.items()}
    )


def select_for_presets(catalog: DataFrame, presets: DataFrame) -> DataFrame:
    """Return one row per resolved preset and matching title, with the columns of both."""
    type_keys = array_distinct(array(lit(rules.ALL_TYPES), "type"))
    keyed_titles = catalog.drop(*presets.columns).withColumn(
        "selected_type", explode(type_keys)
    )
    return skew_aware_join(
        keyed_titles, presets, ["selected_type"], "inner", [KEY]
    ).filter(
        selection.matches_score_range(
            col("score_lo"), col("score_hi"), col("include_unscored")
        )
        & selection.matches_year_range(
            col("year_lo"), col("year_hi"), col("include_unknown_year")
        )
        & selection.matches_any_genre(col("selected_genres"))
    )


def compute_kpis(catalog: DataFrame, presets: DataFrame) -> DataFrame:
    """Compute each preset's effective filter ranges and KPIs, including presets that match no titles."""
    kpis = breakdowns.headline_metrics(
        select_for_presets(catalog, presets), [PRESET_KEY]
    )
    return (
        presets.select(PRESET_KEY, *selection.DEFAULT_BOUNDS)
        .join(kpis, PRESET_KEY, "left")
        .fillna({"titles": 0})
    )


def get_top_genres(catalog: DataFrame, presets: DataFrame) -> DataFrame:
    """Return each preset's most frequent genres, limited to its ``top_n``."""
    return breakdowns.top_genres(
        select_for_presets(catalog, presets), col("top_n"), [PRESET_KEY, "top_n"]
    ).drop("top_n")


def get_top_studios(catalog: DataFrame, presets: DataFrame) -> DataFrame:
    """Return each preset's highest-scoring studios, limited to its ``top_n``."""
    return breakdowns.top_studios(
        select_for_presets(catalog, presets), col("top_n"), [PRESET_KEY, "top_n"]
    ).drop("top_n")


def compute_correlation_coverage(catalog: DataFrame, presets: DataFrame) -> DataFrame:
    """Report which columns have enough non-null values to correlate for each preset, even if it has no matches."""
    counts = correlation.count_non_null_values(
        select_for_presets(catalog, presets), by=[PRESET_KEY]
    )
    return correlation.compute_column_coverage(
        presets.select(PRESET_KEY).join(counts, PRESET_KEY, "left").fillna(0),
        [PRESET_KEY],
    )


def compute_facet_counts(catalog: DataFrame, presets: DataFrame) -> DataFrame:
    """Count the titles that each type or genre facet value would match, given the preset's other filters."""
    is_type = col("control") == "type"
    relaxed_presets = presets.withColumn(
        "control", explode(lit(["type", "genre"]))
    ).withColumns(
        {
            "selected_type": when(is_type, rules.ALL_TYPES).otherwise(
                col("selected_type")
            ),
            "selected_genres": when(is_type, col("selected_genres")).otherwise(array()),
        }
    )
    titles = catalog.withColumn("genres_list", array_distinct("genres_list"))
    facet_values = when(is_type, array("type")).otherwise(col("genres_list"))
    matches = unnest(select_for_presets(titles, relaxed_presets), facet_values, "value")
    return matches.groupBy(PRESET_KEY, "control", "value").agg(breakdowns.title_count())


def summarize_title_searches(catalog: DataFrame, presets: DataFrame) -> DataFrame:
    """Return each preset's search ``status``, selected ``titles`` and ``hits`` (null for an invalid pattern)."""
    pattern = col("search_text")
    status = col("status")
    invalid_patterns = _find_invalid_patterns(presets)
    presets_with_status = presets.withColumn(
        "status",
        first_match(
            [(pattern == "", "off"), (pattern.isin(invalid_patterns), "invalid")],
            "searched",
        ),
    )
    is_hit = when(
        status == "searched", contains_match(col("title"), pattern, PLAIN_FLAGS)
    ).otherwise(True)
    counts = (
        select_for_presets(catalog, presets_with_status)
        .groupBy(PRESET_KEY)
        .agg(breakdowns.title_count(), count_if(is_hit).alias("hits"))
    )
    report = (
        presets_with_status.select(PRESET_KEY, status)
        .join(counts, PRESET_KEY, "left")
        .fillna(0)
    )
    return report.withColumn("hits", when(status != "invalid", col("hits")))


def _find_invalid_patterns(presets: DataFrame) -> list[str]:
    """Return the search patterns that fail to compile.

    Only the JVM's regex compiler can validate them, so the distinct patterns are streamed to the
    driver and only the invalid ones are retained.
    """
    patterns = (
        presets.select("search_text")
        .filter("search_text <> ''")
        .distinct()
        .toLocalIterator()
    )
    return [
        pattern
        for (pattern,) in patterns
        if get_pattern_error(presets.sparkSession, pattern, PLAIN_FLAGS)
    ]
