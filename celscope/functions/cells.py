"""Lenient parsers for raw CSV cells. Invalid values become null or an empty array and never fail a job.

Repeated groups in the patterns are possessive, so matching takes linear time and constant stack
space regardless of cell length.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    try_to_date,
    when,
)

from celscope.functions.names import column
from celscope.functions.numeric import finite_or_null
from celscope.rules import MISSING_MARKERS

# Spark's cast also accepts '12d' and '0x1p3'. Allowing only these characters restricts it to decimal numbers.
_NUMBER_CHARACTERS = r"\A[0123456789.eE+\- \t\n\x0b\f\r]+\z"
_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]|\z)"

# Unicode whitespace and the four ASCII separators, for use inside a character class.
_WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
_PADDING = rf"[{_WHITESPACE_CHARS}]*+"
_TRIMMED = rf"[^{_WHITESPACE_CHARS}]++(?:{_PADDING}[^{_WHITESPACE_CHARS}]++)*+"
_PLAIN_ITEM = rf"[^,{_WHITESPACE_CHARS}]++(?:{_PADDING}[^,{_WHITESPACE_CHARS}]++)*+"

_QUOTED = r"""(?:'(?:[^'\\\n]++|\\[^\n])*+'|"(?:[^"\\\n]++|\\[^\n])*+")"""
_BRACKETED_LIST = (
    rf"\A{_PADDING}\[\s*+(?:{_QUOTED}(?:\s*+,\s*+{_QUOTED})*+)?+\s*+\]{_PADDING}\z"
)
_QUOTED_WORD = rf"""(?:[^'"\\{_WHITESPACE_CHARS}]++|\\[^\n]|(?!\1)['"])"""
_QUOTED_ITEM = rf"""(['"]){_PADDING}((?:{_PADDING}{_QUOTED_WORD})*+){_PADDING}\1"""
_ESCAPE = r"""\\(['"\\])"""

# Fast path: most lists look exactly like ['A', 'B']. They need no trimming or unescaping and parse twice as fast.
_CANONICAL_LIST = r"\A\[(?:'\w[^'\\\n]*+(?<=[!-~])'(?:, (?=')|\]\z))++\z"


def text(cell: Column | str) -> Column:
    """Return the cell as an unmodified string, or null if it is a missing-value marker."""
    cell = column(cell).cast("string")
    return when(~cell.isin(*MISSING_MARKERS), cell)


def number(cell: Column | str) -> Column:
    """Parse the cell as a finite double: optional sign, ASCII digits, optional decimal point and exponent."""
    cell = column(cell).cast("string")
    return when(cell.rlike(_NUMBER_CHARACTERS), finite_or_null(cell.try_cast("double")))


def calendar_date(cell: Column | str, formats: Sequence[str] = ()) -> Column:
    """Parse the cell as a valid ``YYYY-MM-DD`` date, falling back to the given ``formats``.

    A trailing time or UTC offset never shifts the date.
    """
    cell = column(cell).cast("string")
    fallback_dates = (try_to_date(cell, pattern) for pattern in formats)
    return coalesce(when(cell.rlike(_DATE), cell.try_cast("date")), *fallback_dates)


def items(cell: Column | str) -> Column:
    """Parse the cell into a non-null array of trimmed, non-empty items, preserving order and duplicates.

    A list literal such as ``['A', "B, C"]`` yields its quoted items. Any other text is split on
    every comma, keeping its brackets and quotes.
    """
    cell = column(cell)
    canonical_items = split(
        replace(substring(cell, 3, length(cell) - 4), lit("', '"), lit("'")), "'"
    )
    escaped_items = array_remove(regexp_extract_all(cell, lit(_QUOTED_ITEM), 2), "")
    unescaped_items = transform(
        escaped_items, lambda item: regexp_replace(item, _ESCAPE, "$1")
    )
    return (
        when(cell.rlike(_CANONICAL_LIST), canonical_items)
        .when(
            cell.isNull() | cell.isin("[]", *MISSING_MARKERS),
            F.array().cast("array<string>"),
        )
        .when(cell.rlike(_BRACKETED_LIST), unescaped_items)
        .otherwise(regexp_extract_all(cell, lit(_PLAIN_ITEM), 0))
    )


def trimmed_items(array: Column | str) -> Column:
    """Trim the items of an array column and drop null or empty ones, as :func:`items` does for strings."""
    non_null_items = array_compact(
        coalesce(column(array).cast("array<string>"), F.array())
    )
    return array_remove(
        transform(non_null_items, lambda item: regexp_extract(item, _TRIMMED, 0)), ""
    )
