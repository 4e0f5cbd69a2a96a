"""Data selection by importance resampling (DSIR: Xie, Santurkar, Ma and Liang, 2023).

Two bag-of-n-grams models are fitted over hashed unigrams and bigrams, one on the target documents and one
on the whole raw corpus. A document's importance weight is its likelihood ratio under the two models. Adding
Gumbel noise to the log weights and taking the top ``k`` samples ``k`` documents without replacement, in
proportion to their weights. The texts are read twice and never shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, shiftrightunsigned, xxhash64

from celscope.llm.counts import count_features, select_texts_with_target_flag
from celscope.llm.text import (
    Ragged,
    ngrams,
    text_as_string,
    with_computed_columns,
    tokenize_with_punctuation,
)
from celscope.operators.ordered import add_running_aggregate
from celscope.sources.workspace import materialize

NUM_BUCKETS = 10_000


def fit_log_ratios(
    docs: DataFrame, target_col: str, num_buckets: int = NUM_BUCKETS
) -> np.ndarray:
    """Return each hash bucket's log probability ratio between rows where ``target_col`` is true and all rows.

    The target model is smoothed towards the raw model, so with no target rows every ratio is 1 (log ratio 0).
    """
    target_counts, raw_counts = count_features(
        select_texts_with_target_flag(docs, target_col),
        lambda texts: _hash_ngrams_to_buckets(texts, num_buckets),
        num_buckets,
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    return np.log(
        (target_counts + num_buckets * raw_probs)
        / (target_counts.sum() + num_buckets)
        / raw_probs
    )


def add_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add the n-gram count ``n_features`` and ``log_weight``, computed over the full text. Both are 0 for null text."""

    def compute_weights(texts: pa.Array) -> list[np.ndarray]:
        features_by_order = _hash_ngrams_to_buckets(texts, len(log_ratios))
        return [
            sum(features.sizes for features in features_by_order),
            sum(
                features.sums(log_ratios[features.values])
                for features in features_by_order
            ),
        ]

    return with_computed_columns(
        docs,
        text_as_string(docs),
        compute_weights,
        "n_features bigint, log_weight double",
    )


def resample(
    docs: DataFrame, log_ratios: np.ndarray, k: int, seed: int = 0
) -> DataFrame:
    """Return each row's ``doc_id``, weight, Gumbel-perturbed ``key``, ``rank`` by key and ``selected`` flag.

    Exactly ``k`` rows are selected unless fewer than ``k`` have tokens; rows without tokens rank last and are
    never selected. The noise is derived from a hash of the id and text, so task retries are deterministic and
    duplicate rows get consecutive ranks. Ties are broken by the smaller id. Ranking is partitioned, so ``k``
    can be arbitrarily large.
    """
    uniform_noise = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    weighted_df = materialize(
        add_importance_weights(docs.select("doc_id", "text"), log_ratios).select(
            "doc_id",
            "n_features",
            "log_weight",
            (col("log_weight") - log(-log(uniform_noise))).alias("key"),
        )
    )
    with_sort_keys = weighted_df.selectExpr(
        "*", "n_features = 0 AS blank", "-key AS descent", "1 AS one"
    )
    ranked_df = add_running_aggregate(
        with_sort_keys, [], ["blank", "descent", "doc_id"], F.sum, "one"
    )
    return ranked_df.selectExpr(
        *weighted_df.columns,
        "running AS rank",
        f"running <= {k} AND NOT blank AS selected",
    )


def _hash_ngrams_to_buckets(texts: pa.Array, num_buckets: int) -> list[Ragged]:
    words = tokenize_with_punctuation(texts)
    return [
        Ragged((hashes.values % num_buckets).astype(np.int64), hashes.offsets)
        for hashes in (words, ngrams(words, 2))
    ]
