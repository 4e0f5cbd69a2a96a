"""Validation and parsing of deliveries: pairs of CSV files, each stored as a single string value.

Each file is validated and split into records without a shuffle, so an invalid file only affects
its own row. This takes a few linear scans of the string. All further processing is per record,
and records are first redistributed across the cluster, regardless of the size of a delivery.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    floor,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from celscope.functions import cells, csv_text
from celscope.functions.features import first_match
from celscope.operators.enrich import add_retention_ratios, enrich_details
from celscope.operators.joins import join_one_to_one
from celscope.operators.pushdown import add_pushdown_barrier
from celscope.schema import CATALOG_COLUMNS, COLUMNS_BY_SIDE, KEY, required_columns

DELIVERY_KEY = "delivery_id"
SIDES = tuple(COLUMNS_BY_SIDE)
ABSENT = "absent"
MALFORMED = "malformed"
BAD_HEADER = "bad_header"
REPEATED_KEY = "repeated_key"

_KEY_FIELD_PATTERN = r'\A("?)\d{1,18}\1\z'
_RECORDS_PER_CHUNK = 5000


def validate_deliveries(
    deliveries: DataFrame, sides: Sequence[str] = SIDES
) -> DataFrame:
    """Add each delivery's validation result, and the columns needed to parse each side's file.

    ``<side>_problem`` is the file's first validation error, and ``sound`` is true if no side has one.
    ``<side>_header`` holds the column names. ``<side>_lines`` and ``<side>_keys`` hold the data records
    and their keys, and ``<side>_records`` their count; these are null unless the file is readable.
    """
    for side in sides:
        deliveries = _validate_file(deliveries, side)
    return add_pushdown_barrier(deliveries).withColumn(
        "sound", coalesce(*(f"{side}_problem" for side in sides)).isNull()
    )


def summarize_validation(validated: DataFrame) -> DataFrame:
    """Return one row per delivery with each file's validation error and record count."""
    summary_columns = (
        f"{side}_{suffix}" for suffix in ("problem", "records") for side in SIDES
    )
    return validated.select(DELIVERY_KEY, *summary_columns, "sound")


def get_rejected_deliveries(validated: DataFrame) -> DataFrame:
    """Return the deliveries to quarantine, with both raw files and their validation errors."""
    output_columns = (
        f"{side}_{suffix}" for suffix in ("problem", "csv") for side in SIDES
    )
    return validated.filter("NOT sound").select(
        DELIVERY_KEY, "received_at", *output_columns
    )


def extract_keyed_records(validated: DataFrame, side: str) -> DataFrame:
    """Explode the side's readable files into one row per record, with its record number and key.

    The column named after the side is a struct of the raw record and each column's index in the file header.
    """
    header = col(f"{side}_header")
    column_indices = transform(
        lit(list(COLUMNS_BY_SIDE[side])), lambda name: _find_column_index(header, name)
    )
    exploded_records = posexplode(
        arrays_zip(col(f"{side}_lines").alias("line"), col(f"{side}_keys").alias(KEY))
    )
    return (
        validated.withColumn("places", column_indices)
        .select(
            DELIVERY_KEY,
            "received_at",
            "places",
            exploded_records.alias("index", "record"),
        )
        .selectExpr(
            DELIVERY_KEY,
            "received_at",
            "index + 1L AS record_no",
            f"record.{KEY}",
            f"struct(record.line, places) AS {side}",
        )
    )


def parse_record_fields(records: DataFrame, side: str) -> DataFrame:
    """Expand the side's struct from :func:`extract_keyed_records` into raw columns, with missing markers as null."""
    selected_fields = transform(
        f"{side}.places", lambda index: csv_text.unquoted(get("fields", index))
    )
    with_fields = add_pushdown_barrier(
        records.withColumn("fields", csv_text.split_fields(col(f"{side}.line")))
    )
    return with_fields.withColumn(
        "cells", transform(selected_fields, cells.text)
    ).selectExpr(
        *records.drop(side).columns,
        *(
            f"cells[{index}] AS {name}"
            for index, name in enumerate(COLUMNS_BY_SIDE[side])
        ),
    )


def read_records(validated: DataFrame, side: str) -> DataFrame:
    """Parse the side's readable files into raw records, resolving columns by each file's own header."""
    repartitioned = extract_keyed_records(validated, side).repartition(
        DELIVERY_KEY, floor(col("record_no") / _RECORDS_PER_CHUNK)
    )
    return parse_record_fields(repartitioned, side)


def load_valid_deliveries(validated: DataFrame) -> DataFrame:
    """Load each valid delivery as a separate enriched catalogue; ``has_stats`` flags titles with matching stats."""
    details, stats = (
        extract_keyed_records(validated.filter("sound"), side) for side in SIDES
    )
    joined = join_one_to_one(
        details,
        stats.select(DELIVERY_KEY, KEY, "stats"),
        [DELIVERY_KEY, KEY],
        validate=False,
    )
    raw = parse_record_fields(
        parse_record_fields(
            joined.withColumn("has_stats", col("stats").isNotNull()), "details"
        ),
        "stats",
    )
    enriched = add_retention_ratios(enrich_details(raw))
    return enriched.selectExpr(
        DELIVERY_KEY, "received_at", "record_no", "has_stats", *CATALOG_COLUMNS
    )


def _validate_file(deliveries: DataFrame, side: str) -> DataFrame:
    header_col, error_col, lines_col, keys_col, count_col = (
        f"{side}_{suffix}"
        for suffix in ("header", "problem", "lines", "keys", "records")
    )
    text = col("text")

    column_names = transform(
        csv_text.split_fields(csv_text.extract_header(text)), csv_text.unquoted
    )
    parse_error = first_match(
        [
            (text.isNull(), ABSENT),
            (col(header_col).isNull(), BAD_HEADER),
            (~csv_text.is_well_formed(text, size(header_col)), MALFORMED),
            (
                size(array_except(lit(required_columns(side)), header_col)) > 0,
                BAD_HEADER,
            ),
        ]
    )
    key_fields = when(
        col(error_col).isNull(),
        csv_text.extract_field_per_record(
            text, _find_column_index(col(header_col), KEY)
        ),
    )
    duplicate_key_error = when(
        size(array_distinct(keys_col)) < col(count_col), REPEATED_KEY
    )

    def skip_header(entries: Column | str) -> Column:
        return when(
            col(error_col).isNull(), F.slice(entries, 2, col(count_col).cast("int"))
        )

    return (
        deliveries.withColumn("text", csv_text.strip_bom(col(f"{side}_csv")))
        .withColumn(header_col, column_names)
        .withColumn(error_col, parse_error)
        .withColumn(keys_col, transform(key_fields, _parse_key))
        .withColumn(count_col, array_size(keys_col).cast("bigint") - 1)
        .withColumns(
            {
                keys_col: skip_header(keys_col),
                lines_col: skip_header(csv_text.split_records(text)),
            }
        )
        .withColumn(error_col, coalesce(error_col, duplicate_key_error))
        .drop("text")
    )


def _find_column_index(header: Column, name: Column | str) -> Column:
    """Return the zero-based index of the first column with this name, or -1, which reads as null in every record."""
    return (array_position(header, name) - 1).cast("int")


def _parse_key(field: Column) -> Column:
    return when(
        field.rlike(_KEY_FIELD_PATTERN), btrim(field, lit('"')).try_cast("bigint")
    )
