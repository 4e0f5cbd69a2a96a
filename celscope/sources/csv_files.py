"""Read and write a catalogue as two CSV inputs with headers, ``details.csv`` and ``stats.csv``.

Each input is a file or a directory of files, each with its own header. A file that contains quoted line
breaks is not splittable, so a large input should be provided as many files.

Spark's CSV reader silently repairs malformed files and applies a single header to all of them. A plain text
scan therefore first finds each file's header and checks that its quotes are balanced. The files are then
parsed once and materialized as a table for all downstream steps.
"""

import re
from functools import partial
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    size,
    split,
    substring_index,
    when,
    xxhash64,
)

from celscope.errors import MalformedInputError, MissingInputError
from celscope.functions import cells, csv_text
from celscope.functions.features import first_match
from celscope.functions.names import quoted
from celscope.operators.joins import union_all
from celscope.schema import COLUMNS_BY_SIDE, KEY, required_columns
from celscope.sources.concurrency import run_concurrently
from celscope.sources.filesystem import Folder
from celscope.sources.workspace import materialize

_RECORDS_PER_FILE = 500_000
_RAGGED_RECORD = "_ragged_record"
_OVERLONG_IN = "_overlong_in"

# Quotes are escaped by doubling, there is no other escape character, and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv_inputs(
    spark: SparkSession, input_dir: str, multiline: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Read details and stats, matching columns by header name. Fail fast, listing all missing inputs.

    The declared columns come first, as a bigint key and string columns, followed by any extra columns.
    Missing-value markers become null. Malformed quoting or a record with too many fields raises an error
    that names the file, as does a quoted line break if ``multiline`` is false or the file mixes LF and CRLF.
    """
    folder = Folder(spark, input_dir)
    missing_inputs = [
        f"{side}.csv" for side in COLUMNS_BY_SIDE if not folder.exists(f"{side}.csv")
    ]
    if missing_inputs:
        raise MissingInputError(
            f"{folder.location} lacks {' and '.join(missing_inputs)}"
        )

    file_profiles = materialize(
        union_all(_profile_files(spark, folder, side) for side in COLUMNS_BY_SIDE)
    )
    has_unclosed_quote = col("unbalanced" if multiline else "breaks_in_quotes")
    has_mixed_endings = expr(
        "breaks_in_quotes AND if(crlf, has_lf_record, has_crlf_record)"
    )
    error_reason = first_match(
        [
            (has_unclosed_quote, " leaves a quote open"),
            (has_mixed_endings, " mixes line endings"),
        ]
    )
    layouts = (
        file_profiles.groupBy("side", "header", "crlf")
        .agg(
            F.max("breaks_in_quotes").alias("breaks_in_quotes"),
            F.min(concat("file", error_reason)).alias("fault"),
        )
        .collect()
    )
    if error_messages := [layout.fault for layout in layouts if layout.fault]:
        raise MalformedInputError(unquote(min(error_messages)))

    def read_side(side: str) -> DataFrame:
        path = folder.path(f"{side}.csv")
        side_layouts = sorted(layout for layout in layouts if layout.side == side)
        if not side_layouts:
            raise MissingInputError(f"{path} holds no file with a header")
        file_groups = sorted(
            (
                (
                    [path]
                    if len(side_layouts) == 1
                    else _get_paths_for_layout(file_profiles, layout)
                ),
                layout,
            )
            for layout in side_layouts
        )
        return _materialize_records(
            union_all(
                _read_files_with_layout(spark, paths, layout)
                for paths, layout in file_groups
            )
        )

    details, stats = run_concurrently(
        spark, (partial(read_side, side) for side in ("details", "stats"))
    )
    return details, stats


def write_csv_inputs(details: DataFrame, stats: DataFrame, output_dir: str) -> None:
    """Write the raw details and stats tables, unchanged, as new inputs for :func:`read_csv_inputs`."""

    def write_side(df: DataFrame, side: str) -> None:
        df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE).csv(
            f"{output_dir}/{side}.csv"
        )

    run_concurrently(
        details.sparkSession,
        [partial(write_side, details, "details"), partial(write_side, stats, "stats")],
    )


def _profile_files(spark: SparkSession, folder: Folder, side: str) -> DataFrame:
    """Profile each file: its header hash, its line endings, and whether it or any of its lines ends inside quotes.

    Once escaped (doubled) quotes are removed, a quote at the start of a field toggles the in-quotes state,
    and any other quote resets it to unquoted. Only the toggles after the last reset therefore matter.
    """
    line = concat(lit(","), csv_text.strip_bom(col("value")))
    marked_line = replace(replace(line, lit('""')), lit(',"'), lit("\n"))
    toggle_count = size(split(substring_index("marked", '"', -1), "\n")) - 1
    line_profiles = (
        spark.read.text(folder.path(f"{side}.csv"), lineSep="\n")
        .filter(~col("value").isin("", "\r"))
        .select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("line"),
            xxhash64("value").alias("header"),
            col("value").endswith("\r").alias("crlf"),
            marked_line.alias("marked"),
        )
        .withColumns(
            {
                "settles": col("marked").contains('"'),
                "unbalanced": toggle_count % 2 == 1,
            }
        )
        .selectExpr(
            "*",
            "unbalanced AS breaks_in_quotes",
            "settles AND NOT unbalanced AND crlf AS has_crlf_record",
            "settles AND NOT unbalanced AND NOT crlf AS has_lf_record",
        )
    )
    return _merge_chunk_profiles(
        _merge_chunk_profiles(line_profiles, ["file", "split"], "line"),
        ["file"],
        "split",
    ).withColumn("side", lit(side))


def _merge_chunk_profiles(
    chunk_profiles: DataFrame, group_cols: list[str], order_col: str
) -> DataFrame:
    """Merge chunk profiles, in ``order_col`` order, into one profile per ``group_cols`` group."""
    return (
        chunk_profiles.groupBy(*group_cols)
        .agg(
            *(min_by(name, order_col).alias(name) for name in ("header", "crlf")),
            *(
                F.max(name).alias(name)
                for name in ("breaks_in_quotes", "has_crlf_record", "has_lf_record")
            ),
            F.max(when(col("settles"), col(order_col)).otherwise(-1)).alias(
                "settled_at"
            ),
            collect_list(when(col("unbalanced"), col(order_col))).alias("switches"),
        )
        .selectExpr(
            "* EXCEPT (settled_at, switches)",
            "settled_at >= 0 AS settles",
            "size(filter(switches, place -> place >= settled_at)) % 2 = 1 AS unbalanced",
        )
    )


def _get_paths_for_layout(file_profiles: DataFrame, layout: Row) -> list[str]:
    """Collect the paths of the files that share the layout's side and header.

    Only needed when an input's headers differ. The result is no larger than Spark's own file listing.
    """
    matching_files = file_profiles.filter(
        (col("side") == layout.side) & (col("header") == layout.header)
    )
    return sorted(unquote(row.file) for row in matching_files.select("file").collect())


def _materialize_records(records: DataFrame) -> DataFrame:
    try:
        materialized_df = materialize(records)
    except Py4JJavaError as error:
        if "TextParsingException" in str(error) and (
            file_match := re.search(r"reading file (\S+)\.\s", str(error))
        ):
            raise MalformedInputError(
                f"{unquote(file_match[1])} has text after a closing quote"
            ) from error
        raise
    if malformed_file := materialized_df.agg(F.min(_OVERLONG_IN)).first()[0]:
        raise MalformedInputError(
            f"{unquote(malformed_file)} has a record with more fields than its header"
        )
    return materialized_df.drop(_OVERLONG_IN)


def _read_files_with_layout(
    spark: SparkSession, paths: list[str], layout: Row
) -> DataFrame:
    side = layout.side
    options = _CSV_OPTIONS | {"enforceSchema": False}
    if layout.breaks_in_quotes:
        # An explicit lineSep stops the parser from normalizing line endings inside quoted fields.
        options |= {"multiLine": True, "lineSep": "\r\n" if layout.crlf else "\n"}
    header_schema = spark.read.options(**options).csv(paths).schema
    num_columns = len(header_schema)
    raw_df = spark.read.options(**options, unescapedQuoteHandling="RAISE_ERROR").csv(
        paths,
        header_schema.add(_RAGGED_RECORD, "string"),
        columnNameOfCorruptRecord=_RAGGED_RECORD,
    )
    missing_columns = [
        name for name in required_columns(side) if name not in raw_df.columns
    ]
    if missing_columns:
        raise MissingInputError(
            f"{paths[0]} lacks the columns {', '.join(missing_columns)}"
        )

    declared_columns = COLUMNS_BY_SIDE[side]
    extra_columns = [
        name
        for name in raw_df.columns
        if name not in (KEY, *declared_columns, _RAGGED_RECORD)
    ]
    has_extra_fields = (
        size(csv_text.split_fields(csv_text.extract_header(col(_RAGGED_RECORD))))
        > num_columns
    )
    return raw_df.select(
        col(KEY).try_cast("bigint"),
        *(
            (
                cells.text(quoted(name))
                if name in raw_df.columns
                else lit(None).cast("string")
            ).alias(name)
            for name in (*declared_columns, *extra_columns)
        ),
        when(
            col(_RAGGED_RECORD).isNotNull() & has_extra_fields,
            col("_metadata.file_path"),
        ).alias(_OVERLONG_IN),
    )
