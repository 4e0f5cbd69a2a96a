"""The one-to-one join of details and stats, join key diagnostics, and joins of rows to group aggregates."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from celscope.errors import DuplicateKeyError
from celscope.functions import cells
from celscope.operators.skew import skew_aware_join
from celscope.schema import KEY
from celscope.sources.workspace import materialize

LEFT_SUFFIX, RIGHT_SUFFIX = "_x", "_y"
_MAX_ERROR_EXAMPLES = 5


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def find_duplicate_keys(
    sides: Mapping[str, DataFrame],
    keys: Sequence[str] = (KEY,),
    figures: Sequence[Column] = (),
) -> DataFrame:
    """Return the duplicate keys of each named side with their row count ``n``. Null counts as a key value."""
    combined = union_all(df.withColumn("side", lit(side)) for side, df in sides.items())
    return (
        combined.groupBy("side", *keys)
        .agg(count("*").alias("n"), *figures)
        .filter("n > 1")
    )


def require_unique_keys(
    sides: Mapping[str, DataFrame], keys: Sequence[str] = (KEY,)
) -> None:
    """Raise :class:`DuplicateKeyError`, with a few examples, if any side has duplicate keys."""
    duplicates = find_duplicate_keys(
        {side: df.select(*keys) for side, df in sides.items()}, keys
    )
    examples = duplicates.orderBy("side", *keys).take(_MAX_ERROR_EXAMPLES)
    if examples:
        messages = (
            f"{side} has {', '.join(map(str, key))} in {n} rows"
            for side, *key, n in examples
        )
        raise DuplicateKeyError(
            f"{', '.join(keys)} must be unique, but {'; '.join(messages)}"
        )


def join_one_to_one(
    details: DataFrame,
    stats: DataFrame,
    keys: Sequence[str] = (KEY,),
    validate: bool = True,
    null_keys: bool = True,
) -> DataFrame:
    """Left join details to stats. Non-key columns present on both sides get the suffixes _x and _y.

    ``validate`` raises on a duplicate key on either side, matched or not, and ``null_keys`` makes the
    join null-safe. Both add overhead and can be disabled for keys known to be unique and non-null.
    """
    if validate:
        require_unique_keys({"details": details, "stats": stats}, keys)
    shared_columns = [
        name for name in details.columns if name in stats.columns and name not in keys
    ]
    stats_key_aliases = {key: f"_stats_{key}" for key in keys}
    left = details.withColumnsRenamed(
        {name: name + LEFT_SUFFIX for name in shared_columns}
    )
    right = stats.withColumnsRenamed(
        {name: name + RIGHT_SUFFIX for name in shared_columns} | stats_key_aliases
    )
    equality_op = "<=>" if null_keys else "="
    join_conditions = [
        expr(f"{key} {equality_op} {alias}") for key, alias in stats_key_aliases.items()
    ]
    return left.join(right, join_conditions, "left").drop(*stats_key_aliases.values())


def find_unmatched_keys(details: DataFrame, stats: DataFrame) -> DataFrame:
    """Return the keys present on only one side, with the audience size reported by the raw row."""
    left = details.select(KEY, lit(True).alias("in_details"), "members")
    right = stats.select(KEY, lit(True).alias("in_stats"), "total")
    return (
        left.join(right, KEY, "full")
        .filter("in_details IS NULL OR in_stats IS NULL")
        .select(
            KEY,
            when(col("in_details"), "details_only")
            .otherwise("stats_only")
            .alias("side"),
            cells.number(coalesce("members", "total")).alias("audience"),
        )
    )


def add_group_aggregates(
    df: DataFrame,
    figures: DataFrame,
    by: Sequence[str] = (),
    salt_by: Sequence[str] = (KEY,),
) -> DataFrame:
    """Add each group's aggregates from ``figures`` to its rows, without using a window function.

    With no grouping columns, ``figures`` is a single row whose values are added as literals.
    """
    if by:
        # Struct equality treats null fields as equal, so rows with a null group key are not dropped.
        group_key = struct(*by)
        aggregates = materialize(figures.withColumn("_group", group_key).drop(*by))
        return skew_aware_join(
            df.withColumn("_group", group_key), aggregates, ["_group"], "inner", salt_by
        ).drop("_group")
    constants = zip(figures.schema, figures.first())
    return df.withColumns(
        {field.name: lit(value).cast(field.dataType) for field, value in constants}
    )
