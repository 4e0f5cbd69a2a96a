"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from celscope.functions.names import unique_column_name

# A key with fewer rows than this is never worth splitting, regardless of its share of the data.
MIN_HOT_ROWS = 20_000

_SPLITS_PER_TASK = 4
_MAX_SPLITS = 4096
_COUNTERS_PER_SPLIT = 16
# The square root of a million scan tasks, so that both merge stages have the same fan-in at 100 TB.
_NUM_MERGE_BUCKETS = 1024


def get_split_count(spark: SparkSession) -> int:
    """Return the number of splits needed to use the whole cluster."""
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return min(_SPLITS_PER_TASK * num_tasks, _MAX_SPLITS)


def sketch_merge_bucket() -> Column:
    """Return a grouping key for a two-stage sketch merge, so no task receives a sketch from every scan task.

    All rows in a partition share a bucket, so each task still builds a single sketch.
    """
    return (spark_partition_id() % _NUM_MERGE_BUCKETS).alias("lane")


def estimate_frequent_items(
    rows: DataFrame, item: Column, top_k: int, num_counters: int
) -> DataFrame:
    """Return one row with the exact ``total`` and estimated ``top_k`` counts in ``frequent``; no row if empty."""
    by_bucket = rows.select(sketch_merge_bucket(), item.alias("item")).groupBy("lane")
    sketch = expr(f"approx_top_k_accumulate(item, {num_counters})")
    frequent = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    # Group by a constant: Spark cannot combine zero sketches, which a global aggregate attempts on an empty partition.
    single_group = by_bucket.agg(
        F.count("*").alias("total"), sketch.alias("sketch")
    ).groupBy(lit("all"))
    return single_group.agg(
        F.sum("total").alias("total"), frequent.alias("frequent")
    ).select("total", "frequent")


@dataclass(frozen=True)
class HotKeys:
    """Hashes of up to ``pieces`` hot keys, each with over ``1 / pieces`` of the data, totalling about ``rows`` rows.

    Hot keys only affect how work is partitioned. False positives and false negatives do not change results.
    """

    keys: Sequence[str]
    hashes: Sequence[int]
    rows: int
    pieces: int

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys in one scan with a frequent-items sketch. Empty ``keys`` treats all rows as one group."""
        num_splits = get_split_count(rows.sparkSession)
        result = estimate_frequent_items(
            rows, _hash_keys(keys), num_splits, num_splits * _COUNTERS_PER_SPLIT
        ).collect()
        total, frequent = result[0] if result else (0, [])
        hot_counts = {
            item: count
            for item, count in frequent
            if count > max(total / num_splits, MIN_HOT_ROWS)
        }
        return cls(keys, list(hot_counts), sum(hot_counts.values()), num_splits)

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def matches(self) -> Column:
        """Predicate that is true for rows with a hot key."""
        return _hash_keys(self.keys).isin(*self.hashes)

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str, spread_by: Sequence[str]
    ) -> DataFrame:
        """Join on the keys, salting hot keys in ``rows`` and replicating their ``lookup_df`` rows for each salt.

        The salt is a hash of ``spread_by`` rather than a random number, so task retries are deterministic.
        """
        if not self:
            return rows.join(lookup_df, list(self.keys), how)
        salt_col = unique_column_name("_salt", rows, lookup_df)
        num_salts = when(self.matches, self.pieces).otherwise(1).cast("bigint")
        salted_df = rows.withColumn(salt_col, pmod(xxhash64(*spread_by), num_salts))
        replicated_df = lookup_df.withColumn(
            salt_col, explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [*self.keys, salt_col], how).drop(salt_col)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from input file sizes. Does not trigger a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Whether the table's size is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates hot keys in ``rows``.

    ``lookup_df`` should be file-backed so that its size is known. It is broadcast if small enough;
    otherwise both sides are shuffled, with the hot keys salted by ``spread_by``. Hot keys are
    detected in ``rows``, or in ``keys_like`` if given, which should have the same keys and be cheaper to scan.
    """
    if can_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    return HotKeys.find(rows if keys_like is None else keys_like, keys).join(
        rows, lookup_df, how, spread_by
    )


def _hash_keys(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)
