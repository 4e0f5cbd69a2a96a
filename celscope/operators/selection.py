"""Report filters: bounds and options, title selection, and title search."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, coalesce, col, count, lit, size, when

from celscope import rules
from celscope.errors import InputError, InvalidPatternError
from celscope.functions.features import first_match
from celscope.functions.names import quoted
from celscope.functions.numeric import truncate_to_bigint
from celscope.functions.search import contains_match, get_pattern_error
from celscope.operators.ordered import add_running_aggregate
from celscope.operators.pushdown import add_pushdown_barrier, unnest
from celscope.schema import KEY
from celscope.sources.workspace import materialize

# Maps each filter bound to the catalogue bound used when it is unset.
DEFAULT_BOUNDS = {
    "score_lo": "score_min",
    "score_hi": "score_max",
    "year_lo": "year_min",
    "year_hi": "year_max",
}


@dataclass(frozen=True)
class Filters:
    """Filter settings for a report. Ranges are inclusive, and a None bound defaults to the catalogue's bound.

    The defaults do not select every title: titles with a null score or year are excluded, and the
    default score range is rounded to one decimal, which can exclude the extremes.
    """

    score_lo: float | None = None
    score_hi: float | None = None
    year_lo: int | None = None
    year_hi: int | None = None
    include_unscored: bool = False
    include_unknown_year: bool = False
    selected_type: str = rules.ALL_TYPES
    selected_genres: Sequence[str] = ()

    def resolved(self, catalog: DataFrame) -> "Filters":
        """Return these filters with every bound set. The catalogue is scanned only if a bound is unset."""
        unset_fields = [
            field for field in DEFAULT_BOUNDS if getattr(self, field) is None
        ]
        if not unset_fields:
            return self
        bounds = compute_filter_bounds(catalog).first()
        return replace(
            self, **{field: bounds[DEFAULT_BOUNDS[field]] for field in unset_fields}
        )

    def conditions(self) -> dict[str, Column]:
        """Return the four filter predicates, cheapest first. The filters must already be resolved."""
        return {
            "type": matches_type(self.selected_type),
            "score": matches_score_range(
                self.score_lo, self.score_hi, self.include_unscored
            ),
            "year": matches_year_range(
                self.year_lo, self.year_hi, self.include_unknown_year
            ),
            "genres": matches_any_genre(self.selected_genres),
        }


def matches_score_range(
    lo: Column | float, hi: Column | float, include_unscored: Column | bool = False
) -> Column:
    """Check whether the score is in range. Null scores match only if ``include_unscored`` is set."""
    return _is_in_range(col("score"), lo, hi, include_unscored)


def matches_year_range(
    lo: Column | int, hi: Column | int, include_unknown: Column | bool = False
) -> Column:
    """Check whether the release year is in range. Null years match only if ``include_unknown`` is set."""
    return _is_in_range(col("year_clean"), lo, hi, include_unknown)


def matches_type(title_type: Column | str) -> Column:
    """Check whether the type equals ``title_type``. 'All' matches every title, including null types."""
    return (lit(title_type) == rules.ALL_TYPES) | (col("type") == title_type)


def matches_any_genre(genres: Column | Sequence[str]) -> Column:
    """Check whether the title has an exact match for any of ``genres``. An empty list matches every title."""
    if not isinstance(genres, Column):
        genres = lit(list(genres)).cast("array<string>")
    return (size(genres) == 0) | arrays_overlap("genres_list", genres)


def select_titles(catalog: DataFrame, filters: Filters = Filters()) -> DataFrame:
    """Return the titles that match all of the type, score, year and genre filters."""
    *cheap_predicates, has_genre = filters.resolved(catalog).conditions().values()
    filtered_df = catalog.filter(reduce(and_, cheap_predicates))
    return (
        add_pushdown_barrier(filtered_df).filter(has_genre)
        if filters.selected_genres
        else filtered_df
    )


def compute_selection_funnel(
    catalog: DataFrame, filters: Filters = Filters()
) -> DataFrame:
    """Count titles and sum members by filter outcome: selected, or the reason for exclusion.

    An excluded title is counted under the first reason that applies.
    """
    passes = {
        name: coalesce(cond, lit(False))
        for name, cond in filters.resolved(catalog).conditions().items()
    }
    exclusion_reasons = [
        (~passes["type"], "other type"),
        (
            ~passes["score"],
            when(col("score").isNull(), "unscored").otherwise("score out of range"),
        ),
        (
            ~passes["year"],
            when(col("year_clean").isNull(), "undated").otherwise("year out of range"),
        ),
        (~passes["genres"], "other genres"),
    ]
    by_outcome = catalog.groupBy(
        first_match(exclusion_reasons, "selected").alias("outcome")
    )
    return by_outcome.agg(
        count("*").alias("titles"), F.sum("members").alias("total_members")
    )


def compute_filter_bounds(catalog: DataFrame) -> DataFrame:
    """Return one row with the min and max score, rounded to one decimal, and the min and max integer year."""
    aggregates = (("min", F.min), ("max", F.max))
    score_bounds = (
        F.round(coalesce(agg_func("score"), lit(fallback)), 1).alias(f"score_{suffix}")
        for (suffix, agg_func), fallback in zip(aggregates, rules.FALLBACK_SCORE_RANGE)
    )
    year_bounds = (
        truncate_to_bigint(coalesce(agg_func("year_clean"), lit(fallback))).alias(
            f"year_{suffix}"
        )
        for (suffix, agg_func), fallback in zip(aggregates, rules.FALLBACK_YEAR_RANGE)
    )
    return catalog.agg(*score_bounds, *year_bounds)


def get_distinct_types(catalog: DataFrame) -> DataFrame:
    """Return the distinct non-null types."""
    return catalog.select("type").dropna().distinct()


def get_distinct_genres(catalog: DataFrame) -> DataFrame:
    """Return the distinct genres across all genre lists."""
    return unnest(catalog, "genres_list", "genre").select("genre").distinct()


def get_filter_options(catalog: DataFrame) -> DataFrame:
    """Return the type and genre filter options, numbered in code point order within each control."""
    options = materialize(
        get_distinct_types(catalog)
        .selectExpr("'type' AS control", "type AS value")
        .union(get_distinct_genres(catalog).selectExpr("'genre'", "genre"))
    )
    numbered_df = add_running_aggregate(
        options.withColumn("one", lit(1)), ["control"], ["value"], F.sum, "one"
    )
    return numbered_df.select(
        "control", "value", col("running").cast("int").alias("position")
    )


def filter_complete_cases(
    df: DataFrame, columns: Sequence[str], positive: Sequence[str] = ()
) -> DataFrame:
    """Keep rows with no missing values in ``columns`` and values above zero in all ``positive`` columns."""
    df = df.dropna(subset=list(columns))
    for name in positive:
        df = df.filter(col(name) > 0)
    return df


def search_titles(df: DataFrame, pattern: str) -> DataFrame:
    """Keep rows whose title contains a match for ``pattern``. An empty pattern keeps all rows, even null titles."""
    if not pattern:
        return df
    if error := get_pattern_error(df.sparkSession, pattern):
        raise InvalidPatternError(f"cannot search for {pattern!r}: {error}")
    return df.filter(contains_match(col("title"), pattern))


def search_and_select_columns(
    df: DataFrame, pattern: str = "", columns: Sequence[str] = rules.EXPLORER_COLUMNS
) -> DataFrame:
    """Search titles and select the key plus ``columns``, or all columns if ``columns`` is empty."""
    unknown_columns = [name for name in columns if name not in df.columns]
    if unknown_columns:
        raise InputError(f"the catalogue has no column {', '.join(unknown_columns)}")
    matches = search_titles(df, pattern)
    return (
        matches.selectExpr(*map(quoted, dict.fromkeys([KEY, *columns])))
        if columns
        else matches
    )


def _is_in_range(
    value: Column, lo: Column | float, hi: Column | float, include_null: Column | bool
) -> Column:
    return value.between(lo, hi) | (value.isNull() & lit(include_null))
