"""Order-dependent operations that scale to large or skewed groups.

A plain window sorts a whole group in one task. These operators either reduce a group before the
shuffle or range-partition it into ordered slices that separate tasks can process.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    first,
    floor,
    from_json,
    get,
    lit,
    log2,
    max_by,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from celscope.operators.skew import HotKeys, get_split_count

SLICE_COLUMN = "_slice"
_SAMPLES_PER_BOUNDARY = 8
_MOVING_AVERAGE_ROWS = 3
_HASH_BITS = 64
# The default of spark.sql.optimizer.windowGroupLimitThreshold.
_MAX_PUSHDOWN_LIMIT = 1000


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that is greatest in ``order``. Nulls sort lowest.

    This uses an aggregate, so each task reduces its own rows before the shuffle.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(max_by(values, struct(*order)).alias("_row"))
    return latest.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def take_lowest_hashes(
    df: DataFrame, row_hash: Column, size: int, tie_break: str
) -> DataFrame:
    """Return up to ``size`` rows with the lowest ``row_hash``, which must be a uniform 64-bit hash.

    A plain top-k sends ``size`` rows from every task to a single one. To avoid that, the hashes are
    first counted in log2 buckets, and only the required buckets, with at most about twice ``size``
    rows, are passed to the top-k.
    """
    bucket = floor(log2(row_hash / 2 + 2.0**62 + 1))
    counts = sorted(df.groupBy(bucket).count().collect())
    cumulative_counts = accumulate(count for _, count in counts)
    max_bucket = next(
        (
            bucket_id
            for (bucket_id, _), total in zip(counts, cumulative_counts)
            if total >= size
        ),
        _HASH_BITS,
    )
    return df.filter(bucket <= max_bucket).orderBy(row_hash, tie_break).limit(size)


def add_position(
    summary: DataFrame, by: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, to a summary with one row per label."""
    return summary.withColumn(
        "position", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )


def get_top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    tie_break: str,
    limit: Column | int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``position``.

    Spark applies a small, constant limit within each task, before the shuffle. Any other limit is first
    applied to salted subgroups. A column ``limit`` may differ between groups, and null means no limit.
    """
    order = [*order, col(tie_break)]
    if isinstance(limit, int) and limit < _MAX_PUSHDOWN_LIMIT:
        return add_position(df, by, order).filter(col("position") <= limit)
    limit = lit(limit)
    within_limit = limit.isNull() | (col("position") <= limit)
    salt = pmod(xxhash64(tie_break), lit(get_split_count(df.sparkSession)))
    candidates = add_position(df, [*by, salt], order).filter(within_limit)
    return add_position(candidates, by, order).filter(within_limit)


def moving_average(value: str, by: Sequence[str], order: str) -> Column:
    """Return the mean of the current row and up to two preceding rows of a yearly series.

    Nulls count towards the window frame but are excluded from the mean.
    """
    frame = (
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(1 - _MOVING_AVERAGE_ROWS, Window.currentRow)
    )
    return avg(value).over(frame)


def assign_range_slice(
    df: DataFrame, hot_keys: HotKeys, order: Sequence[str]
) -> Column:
    """Return a slice ID, non-decreasing in ``order``, that range-partitions the rows of hot keys evenly.

    The ID is null for all other rows. Boundaries are sampled from the data, so dense ranges and ties
    are split as well. They are literals in the plan, so a retried task assigns the same slices.
    """
    if not hot_keys:
        return lit(None).cast("int")
    sort_key = struct(*order)
    boundaries = _compute_range_boundaries(df, hot_keys, order)
    strides = lit([2**power for power in reversed(range(hot_keys.pieces.bit_length()))])
    binary_search = aggregate(
        strides,
        lit(0),
        lambda offset, stride: when(
            get(boundaries, offset + stride - 1) < sort_key, offset + stride
        ).otherwise(offset),
    )
    return when(hot_keys.matches, binary_search)


def add_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[str], Column],
    value: str,
) -> DataFrame:
    """Add the cumulative (``running``) and full (``overall``) sum or maximum of ``value`` per key.

    A hot key is range-partitioned into slices, each seeded with an extra row that holds the aggregate
    of the preceding slices. The first ``order`` column must not be null. The input is scanned several
    times, so materialize it if it is expensive to compute.
    """
    hot_keys = HotKeys.find(df, keys)
    window = Window.partitionBy(*keys, *([SLICE_COLUMN] if hot_keys else [])).orderBy(
        *order
    )
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    result_columns = {
        "running": agg_func(value).over(running_frame),
        "overall": agg_func(value).over(full_frame),
    }
    if not hot_keys:
        return df.withColumns(result_columns)

    sliced = df.withColumn(SLICE_COLUMN, assign_range_slice(df, hot_keys, order))
    all_slices = Window.partitionBy(*keys)
    preceding_slices = all_slices.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    seed_rows = (
        sliced.filter(hot_keys.matches)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(agg_func(value).alias(value))
        .withColumns(
            {
                value: agg_func(value).over(preceding_slices),
                "overall": agg_func(value).over(all_slices),
            }
        )
    )
    result_columns["overall"] = coalesce(
        first("overall").over(running_frame), result_columns["overall"]
    )
    return (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(result_columns)
        .filter(col(order[0]).isNotNull())
        .drop(SLICE_COLUMN)
    )


def _compute_range_boundaries(
    df: DataFrame, hot_keys: HotKeys, order: Sequence[str]
) -> Column:
    """Return a constant, sorted array of up to ``hot_keys.pieces`` boundaries spread evenly over the hot-key rows."""
    sample_size = hot_keys.pieces * _SAMPLES_PER_BOUNDARY
    unit_hash = F.abs(xxhash64(*hot_keys.keys, *order) / 2.0**63)
    sampled = df.filter(
        hot_keys.matches & (unit_hash <= 2 * sample_size / hot_keys.rows)
    )
    candidates = (
        sampled.orderBy(unit_hash)
        .limit(sample_size)
        .select(struct(*order).alias("place"))
    )
    boundaries = F.filter(
        sort_array(collect_list("place")),
        lambda _, index: index % _SAMPLES_PER_BOUNDARY == 0,
    )
    boundaries_json = candidates.agg(to_json(boundaries)).first()[0]
    return from_json(
        lit(boundaries_json), ArrayType(candidates.schema["place"].dataType)
    )
