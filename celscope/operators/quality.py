"""Data quality checks: missing values, values discarded by lenient parsing, and inconsistent counts."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    lower,
    min_by,
    regexp_replace,
    struct,
    try_divide,
    when,
)

from celscope import rules
from celscope.functions import cells
from celscope.operators.joins import union_all
from celscope.operators.pushdown import unnest
from celscope.schema import KEY, NUMERIC_COLUMNS, STATUS_COLUMNS
from celscope.sources.workspace import materialize

_COLUMN_PARSERS = {"start_date": cells.calendar_date} | dict.fromkeys(
    NUMERIC_COLUMNS, cells.number
)
_TOTAL_TOLERANCE = 0.5


def compute_dataset_shape(
    selection: DataFrame, titles: DataFrame, column_count: int
) -> DataFrame:
    """Return one row with the title counts before and after filtering, and the catalogue's column count."""
    return titles.agg(count("*").alias("rows")).withColumns(
        {
            "filtered_rows": selection.agg(count("*")).scalar(),
            "columns": lit(column_count),
        }
    )


def missing_profile(
    df: DataFrame,
    columns: Sequence[str] = rules.PROFILED_COLUMNS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each column's row count (``rows``), null count (``missing``) and null percentage."""
    null_counts = (count_if(col(name).isNull()).alias(name) for name in columns)
    counts = df.groupBy(*by).agg(count("*").alias("rows"), *null_counts)
    return add_missing_pct(
        counts.unpivot([*by, "rows"], list(columns), "column_name", "missing"), "rows"
    )


def add_missing_pct(counts: DataFrame, total_col: str) -> DataFrame:
    """Add ``missing_pct``, which is ``missing`` as a percentage of ``total_col``, or null if the total is zero."""
    return counts.withColumn(
        "missing_pct", try_divide(100.0 * col("missing"), total_col)
    )


def profile_parse_quality(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count parse outcomes per raw date or numeric column, and report the most frequent unparseable value."""
    parse_results = union_all(
        _unpivot_parse_results(name, table) for name, table in raw_tables.items()
    )
    counts = parse_results.groupBy(
        "table_name", "column_name", "is_readable", "junk"
    ).agg(F.sum("n").alias("n"))

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    invalid_text = col("junk")
    return counts.groupBy("table_name", "column_name").agg(
        count_where(~col("is_readable") & invalid_text.isNull()).alias("missing"),
        count_where(invalid_text.isNotNull()).alias("unreadable"),
        count_where(col("is_readable")).alias("readable"),
        min_by(
            invalid_text,
            when(invalid_text.isNotNull(), struct(-col("n"), invalid_text)),
        ).alias("top_unreadable"),
    )


def audit_audience_counts(catalog: DataFrame) -> DataFrame:
    """Return one row per title and violated rule, with the actual and expected values."""
    total, members = col("total"), col("members")
    status_sum = reduce(add, map(col, STATUS_COLUMNS))
    min_count = least(*STATUS_COLUMNS, "total", "scored_by", "members", "favorites")
    checks = (
        (
            "total_mismatch",
            total,
            status_sum,
            F.abs(total - status_sum) >= _TOTAL_TOLERANCE,
        ),
        (
            "scored_by_over_members",
            col("scored_by"),
            members,
            col("scored_by") > members,
        ),
        (
            "favorites_over_members",
            col("favorites"),
            members,
            col("favorites") > members,
        ),
        ("negative_count", min_count, lit(0.0), min_count < 0),
    )
    violations = (
        when(
            is_violated,
            struct(
                lit(rule).alias("rule_name"),
                actual.alias("actual"),
                expected.alias("expected"),
            ),
        )
        for rule, actual, expected, is_violated in checks
    )
    return catalog.select(KEY, inline(F.array(*violations))).filter(
        col("rule_name").isNotNull()
    )


def find_spelling_variants(catalog: DataFrame) -> DataFrame:
    """Find types, genres, themes and studios that differ from a more frequent label only in case or whitespace.

    Reports match labels exactly, so a ``variant``'s ``titles`` are not counted under the ``usual`` label.
    """
    label_arrays = {"type": F.array("type")} | {
        kind: array_distinct(f"{kind}s_list") for kind in ("genre", "theme", "studio")
    }
    labels = catalog.select(
        *(array.alias(kind) for kind, array in label_arrays.items())
    ).unpivot([], None, "kind", "labels")
    spellings = materialize(
        unnest(labels, "labels", "variant")
        .groupBy("kind", "variant")
        .agg(count("*").alias("titles"))
        .withColumn("folded", lower(regexp_replace("variant", r"[\s\p{Z}]", "")))
    )
    most_frequent = min_by("variant", struct(-col("titles"), "variant"))
    canonical = spellings.groupBy("kind", "folded").agg(
        most_frequent.alias("usual"), F.max("titles").alias("usual_titles")
    )
    return (
        spellings.join(canonical, ["kind", "folded"])
        .filter("variant <> usual")
        .drop("folded")
    )


def _unpivot_parse_results(table_name: str, table: DataFrame) -> DataFrame:
    """Return one row per cell (``n = 1``), plus a placeholder per column (``n = 0``) so empty tables are reported."""
    columns = [name for name in table.columns if name in _COLUMN_PARSERS]
    result_structs = (
        struct(
            lit(name).alias("column_name"),
            _COLUMN_PARSERS[name](name).isNotNull().alias("is_readable"),
            col(name).cast("string").alias("cell"),
        )
        for name in columns
    )
    parse_results = table.select(inline(F.array(*result_structs))).select(
        "column_name",
        "is_readable",
        when(~col("is_readable"), cells.text("cell")).alias("junk"),
        lit(1).alias("n"),
    )
    placeholders = table.sparkSession.range(1).select(
        explode(lit(columns)).alias("column_name"),
        lit(True).alias("is_readable"),
        lit(0).alias("n"),
    )
    return union_all([parse_results, placeholders]).withColumn(
        "table_name", lit(table_name)
    )
