"""Test helpers for building small input tables and comparing results."""

import math
import random
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from celscope.operators.enrich import enrich_catalog
from celscope.plans.equivalent_sql import build_equivalent_sql
from celscope.schema import DETAIL_COLUMNS, KEY, STATS_COLUMNS, TABLE_SCHEMAS

FEED_START_TIME = datetime(2026, 1, 5, tzinfo=UTC)
DETAILS_HEADER = ",".join([KEY, *DETAIL_COLUMNS])
STATS_HEADER = ",".join([KEY, *STATS_COLUMNS])

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


class Stop(Exception):
    """Raised by tests to simulate a job failing mid-run."""


def timestamp_at(**offset) -> datetime:
    """Return the timestamp at the given offset from ``FEED_START_TIME``."""
    return FEED_START_TIME + timedelta(**offset)


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(","))
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(TABLE_SCHEMAS.get(schema, schema), rows)
    )


def make_catalog(spark: SparkSession, titles: Iterable[Mapping]) -> DataFrame:
    """Build an enriched catalog with IDs starting at 0, using the stringified values as both details and stats."""
    rows = [
        {name: str(value) for name, value in title.items() if value is not None}
        | {KEY: key}
        for key, title in enumerate(titles)
    ]
    return enrich_catalog(
        make_df(spark, "title_details", rows),
        make_df(spark, "title_stats", rows),
        validate=False,
    )


def make_delivery(
    delivery_id: int, details: Sequence[str] = (), stats: Sequence[str] = ()
) -> dict:
    """Build a delivery row whose CSV files contain the standard headers followed by the given lines."""
    files = {
        "details_csv": "\n".join([DETAILS_HEADER, *details]),
        "stats_csv": "\n".join([STATS_HEADER, *stats]),
    }
    return {"delivery_id": delivery_id, "received_at": FEED_START_TIME} | files


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[str], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("place", column_fn("value").alias("result"))
        )
    ]


def generate_random_texts(
    count: int, fragments: Sequence[str], longest: int
) -> list[str]:
    """Generate reproducible random strings, each made of up to ``longest`` fragments."""
    rng = random.Random(count)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, longest))) for _ in range(count)
    ]


def append_input_file(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append the rows to an input table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS[table_name], rows),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``data_dir`` and return its path. Unspecified tables are written empty."""
    for name in TABLE_SCHEMAS:
        append_input_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    rows = zip(
        *(arrow_table[name].to_pylist() for name in columns or arrow_table.column_names)
    )
    return sorted(rows, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring order. Doubles are compared with a tolerance."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    columns = actual.column_names
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual, *columns), collect_sorted_rows(expected, *columns)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}\n     got {actual_row}\nexpected {expected_row}"


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(conn.sql(sql))


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: Path | str) -> None:
    """Assert that ``df`` matches the result of running the query's equivalent SQL on ``data_dir``."""
    assert_same_rows(df, run_sql(data_dir, build_equivalent_sql(query_name)))


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(plan) -> int:
        node_type = plan.getClass().getSimpleName()
        children = plan.children()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(plan.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(plan.plan())
        records_written = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _get_column_types(table: pa.Table) -> dict[str, str]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"array<{normalize_type(data_type.value_type)}>"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return {field.name: normalize_type(field.type) for field in table.schema}


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, then by rounded floats, so floating-point error cannot reorder rows."""
    non_float_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return non_float_key, [
        (1, float(f"{value:.9g}")) if isinstance(value, float) else (0,)
        for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
