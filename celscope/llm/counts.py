"""Corpus-wide feature counts, aggregated into a fixed-size array."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from celscope.llm.text import Ragged, iter_chunked_batches


def count_features(
    texts: DataFrame,
    extract_features: Callable[[pa.Array], list[Ragged]],
    num_features: int,
) -> np.ndarray:
    """Return a ``(2, num_features)`` array of feature counts: first over ``is_target`` rows, then over all rows.

    Counts are pre-aggregated within each partition, so frequent features do not skew the shuffle.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, num_features), np.int64)
        for batch in iter_chunked_batches(batches):
            is_target = batch["is_target"].to_numpy(zero_copy_only=False)
            for features in extract_features(batch["text"]):
                np.add.at(
                    counts[0], features.values[np.repeat(is_target, features.sizes)], 1
                )
                np.add.at(counts[1], features.values, 1)
        nonzero_idx = np.flatnonzero(counts[1])
        yield pa.record_batch(
            [nonzero_idx, counts[0, nonzero_idx], counts[1, nonzero_idx]],
            ["slot", "target", "all"],
        )

    partial_counts = texts.select("text", "is_target").mapInArrow(
        count_partition, "slot bigint, target bigint, all bigint"
    )
    feature_idx, *totals = (
        partial_counts.groupBy("slot")
        .agg(F.sum("target"), F.sum("all"))
        .toArrow()
        .columns
    )
    counts = np.zeros((2, num_features), np.int64)
    counts[:, feature_idx.to_numpy()] = [total.to_numpy() for total in totals]
    return counts


def select_texts_with_target_flag(docs: DataFrame, target_col: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and a boolean ``is_target`` from ``target_col``, treating null as false."""
    is_target = coalesce(col(target_col).cast("boolean"), lit(False))
    return docs.select(
        col("doc_id").cast("bigint"),
        col("text").cast("string"),
        is_target.alias("is_target"),
    )
