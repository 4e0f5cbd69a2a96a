"""Parse CSV text stored in a column into records and fields.

Spark's CSV reader uses one header for all its input and silently repairs malformed quoting. Delivered
files each have their own header and must be rejected when malformed, so they are parsed with regexes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    when,
)

_QUOTED_CONTENT = r'(?>[^"]*)(?>""[^"]*)*+'
_UNQUOTED_TEXT = r"(?>[^,\r\n]*)"

# A field is quoted only if it starts with a quote. An unclosed quote consumes the rest of the text.
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED_TEXT}'
_CLOSED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_TEXT}'
_FIELDS = rf"{_FIELD}(?:,{_FIELD})*+"
_RECORD_START = r"(?=[^\r\n])"
_QUOTED_FIELD = rf'\A"({_QUOTED_CONTENT})"'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def strip_bom(file_text: Column) -> Column:
    """Remove a leading byte-order mark. The other functions in this module expect text without one."""
    return when(
        file_text.startswith(_BYTE_ORDER_MARK), substr(file_text, lit(2))
    ).otherwise(file_text)


def extract_header(file_text: Column) -> Column:
    """Return the header record, or null if the file has no records."""
    return nullif(regexp_extract(file_text, _RECORD_START + _FIELDS, 0), lit(""))


def split_records(file_text: Column) -> Column:
    """Split the file into records, including the header and skipping empty lines."""
    return regexp_extract_all(file_text, lit(_RECORD_START + _FIELDS), 0)


def extract_field_per_record(file_text: Column, index: Column) -> Column:
    """Extract the raw field at ``index`` from each record of :func:`split_records`; empty if the record is too short."""
    pattern = format_string(
        rf"{_RECORD_START}(?:(?:{_FIELD},){{%d}}+({_FIELD}))?+{_FIELDS}", index
    )
    return regexp_extract_all(file_text, pattern, 1)


def is_well_formed(file_text: Column, max_fields: Column) -> Column:
    """Check that all quotes are closed and no record has more than ``max_fields`` fields."""
    record_pattern = rf"{_CLOSED_FIELD}(?:,{_CLOSED_FIELD}){{0,%1$d}}+"
    return (
        regexp_count(
            file_text,
            format_string(
                rf"\A{record_pattern}(?:[\r\n]++{record_pattern})*+\z", max_fields - 1
            ),
        )
        > 0
    )


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, keeping their quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def unquoted(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes."""
    unescaped = replace(regexp_replace(field, _QUOTED_FIELD, "$1"), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
