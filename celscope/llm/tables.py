"""Helpers for reading corpus tables and joining narrow tables to documents, avoiding text shuffles where possible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, lit, xxhash64

from celscope.functions.names import unique_column_name
from celscope.operators.ordered import take_lowest_hashes
from celscope.operators.skew import HotKeys
from celscope.sources.workspace import materialize

# Each row holds a key and a few numeric columns, so the broadcast stays under 100 MB.
MAX_BROADCAST_KEYS = 1_000_000
MAX_EXAMPLES = 20_000


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def join_key_table(
    rows: DataFrame,
    keys: DataFrame,
    on: list[str],
    how: str,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` to a materialized table of fixed-width ``keys`` with an inner, left, semi or anti join.

    Shuffling text costs far more than broadcasting keys, so tables of up to ``MAX_BROADCAST_KEYS`` rows are
    broadcast. Larger ones use a shuffle hash join, with hot keys salted by the ``spread_by`` columns if given.
    """
    if keys.count() <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(keys), on, how)
    keys = keys.hint("shuffle_hash")
    return (
        HotKeys.find(rows, on).join(rows, keys, how, spread_by)
        if spread_by
        else rows.join(keys, on, how)
    )


def with_membership_flag(
    rows: DataFrame,
    ids_df: DataFrame,
    flag_col: str,
    spread_by: Sequence[str] = ("text",),
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's ``doc_id`` is in ``ids_df``; false for null ids.

    Each block of 64 consecutive ids is packed into one bitmask, so up to 64 times as many ids can be broadcast.
    """
    block_col = unique_column_name("block", rows)
    mask_col = unique_column_name("mask", rows)
    block_id = expr("shiftright(bigint(doc_id), 6)")
    id_bit = expr("shiftleft(1L, int(bigint(doc_id) & 63))")
    masks_df = materialize(
        ids_df.groupBy(block_id.alias(block_col)).agg(bit_or(id_bit).alias(mask_col))
    )
    joined_df = join_key_table(
        rows.withColumn(block_col, block_id), masks_df, [block_col], "left", spread_by
    )
    is_member = coalesce(col(mask_col).bitwiseAND(id_bit) != 0, lit(False))
    return joined_df.withColumn(flag_col, is_member).drop(block_col, mask_col)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the label columns for up to ``max_examples`` labelled documents.

    Documents are sampled by a hash of ``doc_id``. Duplicate labels or texts for an id resolve to the maximum value.
    """
    label_aggs = [
        F.max(name).alias(name) for name in labels.columns if name != "doc_id"
    ]
    deduped_labels_df = (
        labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(*label_aggs)
    )
    sampled_labels_df = materialize(
        take_lowest_hashes(
            deduped_labels_df, xxhash64("doc_id"), max_examples, "doc_id"
        )
    )
    examples_df = join_key_table(
        docs.select("doc_id", col("text").cast("string")),
        sampled_labels_df,
        ["doc_id"],
        "inner",
    )
    return examples_df.groupBy("doc_id").agg(F.max("text").alias("text"), *label_aggs)
