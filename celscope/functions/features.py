"""Column expressions that derive title features from cleaned columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_overlap,
    coalesce,
    get,
    lit,
    lower,
    transform,
    when,
)

from celscope import rules
from celscope.functions.cells import calendar_date
from celscope.functions.names import column
from celscope.functions.numeric import finite_or_null


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, value)`` pairs and a default."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def fill_unknown(label: Column | str) -> Column:
    """Replace a null label with 'Unknown'."""
    return coalesce(label, lit(rules.UNKNOWN))


def band_label(value: Column, bands: Sequence[rules.Band]) -> Column:
    """Return the label of the first band whose upper bound covers the value, or 'Unknown' for null."""
    conditions = (
        value <= band.upper if band.includes_upper else value < band.upper
        for band in bands
    )
    return first_match(zip(conditions, (band.label for band in bands)), rules.UNKNOWN)


def era_order(era: Column | str) -> Column:
    """Return the era's 1-based chronological position, with 'Unknown' last."""
    labels = [*(band.label for band in rules.ERAS), rules.UNKNOWN]
    return array_position(lit(labels), column(era)).cast("int")


def release_year(
    year: Column, start_date: Column, date_formats: Sequence[str] = ()
) -> Column:
    """Return ``year``, falling back to the year of ``start_date``. ``year`` takes precedence if they conflict."""
    return coalesce(
        year, F.year(calendar_date(start_date, date_formats)).cast("double")
    )


def age_in_years(year: Column, current_year: int = rules.CURRENT_YEAR) -> Column:
    """Return the years since release, or null for titles from the current year or later."""
    age = current_year - year
    return when(age > 0, age)


def source_class(
    source: Column, keywords: Mapping[str, Sequence[str]] = rules.SOURCE_KEYWORDS
) -> Column:
    """Return the first class with a keyword contained in the source, ignoring case."""
    source_lower = lower(source)
    cases = [
        (reduce(or_, map(source_lower.contains, words)), label)
        for label, words in keywords.items()
    ]
    return first_match([(source.isNull(), rules.UNKNOWN), *cases], rules.OTHER_SOURCE)


def primary_studio(studios: Column) -> Column:
    """Return the first listed studio, or 'Unknown'."""
    return fill_unknown(get(studios, 0))


def top_tier_flag(
    studios: Column, top_tier_studios: Sequence[str] = rules.TOP_TIER_STUDIOS
) -> Column:
    """Return 1 if any listed studio is in ``top_tier_studios``, ignoring case, and 0 otherwise."""
    studios_lower = transform(studios, lambda studio: lower(studio))
    return arrays_overlap(
        studios_lower, lit([name.lower() for name in top_tier_studios])
    ).cast("int")


def episode_minutes(
    title_type: Column, minutes_by_type: Mapping[str, float] = rules.EPISODE_MINUTES
) -> Column:
    """Look up the typical episode length in minutes by exact match on the title type."""
    cases = (
        (title_type == name, float(minutes))
        for name, minutes in minutes_by_type.items()
    )
    return first_match(cases, float(rules.DEFAULT_EPISODE_MINUTES))


def watch_hours(episodes: Column, minutes: Column) -> Column:
    """Compute total viewing hours. Multiplying first keeps whole hours exact, which matters at band boundaries."""
    return finite_or_null(episodes * minutes / 60)
