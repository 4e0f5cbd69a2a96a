"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

One bigram model is fitted on the target documents and a background model on the whole corpus. Both use
the target vocabulary, and the corpus counts are scaled to the target size so that smoothing has the same
weight in each. A document's score is its mean per-token loss under the target model minus that under the
background model; lower means more similar to the target. Scoring is leave-one-out: a document's own bigrams
are subtracted from both models, since target documents would otherwise be favoured just for being training data.

The numbers of words and bigrams are not capped, so their tables grow with the corpus. Each bigram is scored
in one of three ways, all of which give the same result:

* Common bigrams are counted into a fixed-size array and scored map-side.
* Rare bigrams are shuffled by bigram as packed records (see ``parcels``), one per document. Each bucket (the
  ``lane`` column) is counted and scored as one group. Excluding common bigrams keeps the buckets balanced.
* If the vocabulary does not fit in a task, bigrams with a pending word (one outside the broadcast vocabulary)
  are shuffled by document. They are joined first to the word totals, which determine whether those words are
  in the vocabulary, and then to the bigram totals.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from celscope.llm.bigrams import (
    BOUNDARY,
    NATS_PER_UNIT,
    UNKNOWN,
    BigramModelPair,
    Vocabulary,
)
from celscope.llm.counts import count_features, select_texts_with_target_flag
from celscope.llm.parcels import (
    PACKED_SCHEMA,
    pack_by_key,
    get_num_buckets,
    unpack_records,
    coalesce_batches,
    to_record_array,
    map_with_key_totals,
)
from celscope.llm.text import (
    Ragged,
    mix64,
    iter_chunked_batches,
    tokenize_with_punctuation,
)
from celscope.sources.workspace import materialize, unit_of_work

MIN_WORD_COUNT = 2
MAX_BROADCAST_WORDS = 1 << 20
MAX_COMMON_BIGRAMS = 1 << 18

_BIGRAM_SAMPLE_DOCS = 8000
_PAIR_HASH_SEED = 0x5851F42D4C957F2D
_LOSS_COLUMNS = ("doc_id", "n_tokens", "target_loss", "background_loss")
_LOSS_SCHEMA = ", ".join(f"{name} bigint" for name in _LOSS_COLUMNS)
_DOC_KEY_FIELDS = [("doc_id", np.int64), ("unnamed", bool)]
_DOC_FIELDS = [*_DOC_KEY_FIELDS, ("is_target", bool)]
_LOSS_DTYPE = np.dtype(
    [*_DOC_KEY_FIELDS, *((name, np.int64) for name in _LOSS_COLUMNS[1:])]
)
_POSTING_DTYPE = np.dtype([*_DOC_FIELDS, ("bigram", np.int64), ("uses", np.uint32)])
_PENDING_DTYPE = np.dtype(
    [*_DOC_FIELDS, ("row", np.int64), ("context", np.int64), ("word", np.int64)]
)


def cross_entropy_difference(
    docs: DataFrame,
    target_col: str,
    min_word_count: int = MIN_WORD_COUNT,
    resident_words: int = MAX_BROADCAST_WORDS,
    common_bigrams: int = MAX_COMMON_BIGRAMS,
) -> DataFrame:
    """Return ``n_tokens``, ``target_entropy``, ``background_entropy`` and their difference ``score`` per ``doc_id``.

    Entropies are in nats. Target rows are those where ``target_col`` is true. The vocabulary is every word that
    occurs at least ``min_word_count`` times in them; all other words map to a single unknown token.
    ``resident_words`` and ``common_bigrams`` only limit per-task memory. End of text counts as a token, so null
    or empty text has one token. Rows with the same ``doc_id``, including null, are scored together. If there
    are no target rows, every score is 0.
    """
    texts = select_texts_with_target_flag(docs, target_col)
    word_counts = _count_items(texts.where("is_target"), _hash_words, min_word_count)
    vocabulary = Vocabulary(
        _get_most_frequent_items(word_counts, resident_words), word_counts.count()
    )
    common_index = _find_common_bigrams(texts, vocabulary, common_bigrams)

    def extract_features(text_array: pa.Array) -> list[Ragged]:
        """Map texts to feature indices: one per word, one shared by all rare bigrams, and one per common bigram."""
        bigrams = vocabulary.bigrams(text_array)
        feature_indices = (
            bigrams.values % vocabulary.size,
            vocabulary.size + 1 + common_index.get_indexer(bigrams.values),
        )
        return [Ragged(values, bigrams.offsets) for values in feature_indices]

    counts = count_features(
        texts, extract_features, vocabulary.size + 1 + len(common_index)
    )
    models = BigramModelPair(counts[:, : vocabulary.size], vocabulary.n_words)
    num_buckets = get_num_buckets(
        docs.sparkSession, counts[1, vocabulary.size] + counts[1, BOUNDARY]
    )
    partial_losses = _compute_known_word_losses(
        texts,
        vocabulary,
        models,
        common_index,
        counts[:, vocabulary.size + 1 :].copy(),
        num_buckets,
    )
    if vocabulary.is_partial:
        num_buckets = get_num_buckets(docs.sparkSession, 2 * counts[1, UNKNOWN])
        pending_df = _resolve_pending_words(
            _extract_pending_bigrams(texts, vocabulary, num_buckets),
            min_word_count,
            num_buckets,
        )
        partial_losses = partial_losses.union(
            _compute_pending_losses(pending_df, models, num_buckets)
        )
    entropies = (
        (F.sum(f"{model}_loss") * NATS_PER_UNIT / F.sum("n_tokens")).alias(
            f"{model}_entropy"
        )
        for model in ("target", "background")
    )
    scored_df = partial_losses.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), *entropies
    )
    return scored_df.withColumn(
        "score", col("target_entropy") - col("background_entropy")
    )


def _compute_known_word_losses(
    texts: DataFrame,
    vocabulary: Vocabulary,
    models: BigramModelPair,
    common_index: pd.Index,
    common_counts: np.ndarray,
    num_buckets: int,
) -> DataFrame:
    """Compute each document's token count and the losses of its non-pending bigrams and contexts.

    A single pass over the texts produces both the map-side losses and the rare-bigram postings. They share
    one shuffle, with the losses in separate, negative buckets. A rare bigram is scored map-side as if no other
    row contained it, so its bucket only emits a correction when another row does. Losses are negated for the
    shuffle so that corrections are small positive numbers, which compress well.
    """

    def compute_losses_and_postings(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray]:
        doc_fields = _extract_doc_fields(batch)
        rows, bigrams, counts = vocabulary.postings(batch["text"])
        own_counts = counts * _model_membership_mask(doc_fields[2][rows])
        lookup_idx = common_index.get_indexer(bigrams)
        common_positions = np.flatnonzero(lookup_idx >= 0)
        other_counts = common_counts.take(
            lookup_idx[common_positions], axis=1
        ) - own_counts.take(common_positions, axis=1)
        common_losses = counts[common_positions] * models.settled_word_loss(
            bigrams[common_positions], other_counts
        )

        contexts = bigrams // vocabulary.size
        context_starts = np.flatnonzero(
            np.diff(rows * vocabulary.size + contexts, prepend=-1)
        )
        contexts = contexts[context_starts]
        own_counts = _segment_sums(own_counts, context_starts)
        resolved_counts = np.where(vocabulary.is_pending(contexts), 0, own_counts[1])
        context_losses = resolved_counts * models.context_loss(
            models.word_counts.take(contexts, axis=1) - own_counts
        )

        def sum_by_row(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
            return _segment_sums(
                values, np.searchsorted(rows[positions], np.arange(len(batch)))
            )

        rare_positions = np.flatnonzero(
            (lookup_idx < 0) & vocabulary.is_settled(bigrams)
        )
        rare_losses = counts[rare_positions] * models.settled_word_loss(
            bigrams[rare_positions], 0
        )
        losses = (
            sum_by_row(common_losses, common_positions)
            + sum_by_row(context_losses, context_starts)
            + sum_by_row(rare_losses, rare_positions)
        )
        rare_rows = rows[rare_positions]
        postings = to_record_array(
            _POSTING_DTYPE,
            *(column[rare_rows] for column in doc_fields),
            bigrams[rare_positions],
            counts[rare_positions],
        )
        return (
            to_record_array(
                _LOSS_DTYPE,
                *doc_fields[:2],
                sum_by_row(own_counts, context_starts)[1],
                *-losses,
            ),
            postings,
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for losses, postings in coalesce_batches(
            map(compute_losses_and_postings, iter_chunked_batches(batches))
        ):
            yield pack_by_key(losses, "doc_id", num_buckets, first_lane=-num_buckets)
            yield pack_by_key(postings, "bigram", num_buckets)

    def score_bucket(bucket: pa.Table) -> pa.Table:
        if bucket["lane"][0].as_py() < 0:
            losses = unpack_records(bucket, _LOSS_DTYPE).values
            doc_totals = _sum_by_document(
                losses, *(losses[name] for name in _LOSS_COLUMNS[1:])
            )
        else:
            postings = unpack_records(bucket, _POSTING_DTYPE).values
            bigrams = postings["bigram"].copy()
            counts = postings["uses"].astype(np.int64)
            own_counts = counts * _model_membership_mask(postings["is_target"])
            group_ids = pd.factorize(bigrams)[0]
            other_counts = (
                np.stack(
                    [
                        np.bincount(group_ids, weights)[group_ids]
                        for weights in own_counts
                    ]
                )
                - own_counts
            )
            shared_idx = np.flatnonzero(other_counts[1])
            assumed_loss, actual_loss = (
                models.settled_word_loss(bigrams[shared_idx], n)
                for n in (0, other_counts.take(shared_idx, axis=1))
            )
            doc_totals = _sum_by_document(
                postings.take(shared_idx),
                np.zeros_like(shared_idx),
                *(counts[shared_idx] * (assumed_loss - actual_loss)),
            )
        return pa.table(pack_by_key(doc_totals, "doc_id", num_buckets))

    def aggregate_losses(bucket: pa.Table) -> pa.Table:
        losses = unpack_records(bucket, _LOSS_DTYPE).values
        return _losses_to_arrow(
            _sum_by_document(
                losses,
                losses["n_tokens"],
                *(-losses[name] for name in _LOSS_COLUMNS[2:]),
            )
        )

    scored_df = (
        texts.mapInArrow(pack_partition, PACKED_SCHEMA)
        .groupBy("lane")
        .applyInArrow(score_bucket, PACKED_SCHEMA)
    )
    return scored_df.groupBy("lane").applyInArrow(aggregate_losses, _LOSS_SCHEMA)


def _extract_pending_bigrams(
    texts: DataFrame, vocabulary: Vocabulary, num_buckets: int
) -> DataFrame:
    """Return a packed record for each occurrence of a bigram with a pending word, bucketed by source row."""

    def extract_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunked_batches(batches):
            rows, contexts, next_words = vocabulary.pending_bigrams(batch["text"])
            word_pairs = Ragged(
                np.column_stack([contexts, next_words]).ravel(),
                2 * rows.searchsorted(range(len(batch) + 1)),
            )
            yield batch.select(["row", "doc_id", "is_target"]).append_column(
                "ends", word_pairs.pack()
            )

    def explode_bigrams(batch: pa.RecordBatch) -> list[np.ndarray]:
        word_pairs = Ragged.unpack(batch["ends"], np.int64)
        doc_fields = (
            np.repeat(column, word_pairs.sizes // 2)
            for column in (*_extract_doc_fields(batch), batch["row"].to_numpy())
        )
        return [
            to_record_array(
                _PENDING_DTYPE,
                *doc_fields,
                word_pairs.values[::2],
                word_pairs.values[1::2],
            )
        ]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pack_by_key(records, "row", num_buckets)
            for [records] in coalesce_batches(
                map(explode_bigrams, iter_chunked_batches(batches, "ends"))
            )
        )

    # Row ids are assigned and materialized in the same task, so a retry cannot mix ids from different attempts.
    schema = "row bigint, doc_id bigint, is_target boolean, ends binary"
    bigrams_df = materialize(
        texts.withColumn("row", monotonically_increasing_id()).mapInArrow(
            extract_bigrams, schema
        )
    )
    return bigrams_df.mapInArrow(pack_partition, PACKED_SCHEMA)


def _resolve_pending_words(
    pending_df: DataFrame, min_word_count: int, num_buckets: int
) -> DataFrame:
    """Replace pending words whose target count is below ``min_word_count`` with ``UNKNOWN`` in the packed records."""

    def emit_counts(records: np.ndarray) -> list[np.ndarray]:
        word_pairs = np.stack([records["context"], records["word"]])
        target_counts = np.stack([np.zeros(len(records), bool), records["is_target"]])
        return [word_pairs[word_pairs < 0], target_counts[word_pairs < 0]]

    def replace_rare_words(records: np.ndarray, totals: np.ndarray) -> pa.Table:
        word_pairs = np.stack([records["context"], records["word"]])
        word_pairs[word_pairs < 0] = np.where(
            totals[0] >= max(min_word_count, 1), word_pairs[word_pairs < 0], UNKNOWN
        )
        records["context"], records["word"] = word_pairs
        return pa.table(pack_by_key(records, "row", num_buckets))

    return map_with_key_totals(
        pending_df,
        _PENDING_DTYPE,
        num_buckets,
        emit_counts,
        [np.add],
        replace_rare_words,
        PACKED_SCHEMA,
    )


def _compute_pending_losses(
    pending_df: DataFrame, models: BigramModelPair, num_buckets: int
) -> DataFrame:
    """Compute the word losses of the resolved bigrams, plus the context losses of their pending words."""

    def emit_counts(records: np.ndarray) -> list[np.ndarray]:
        """Return keys and per-model counts for every bigram, followed by every predicted word that was pending."""
        was_pending = records["word"] <= UNKNOWN
        keys = np.concatenate(
            [
                _hash_pairs(records["context"], records["word"]),
                records["word"][was_pending],
            ]
        )
        return [
            keys,
            *_model_membership_mask(
                np.concatenate(
                    [records["is_target"], records["is_target"][was_pending]]
                )
            ),
        ]

    def score_bucket(records: np.ndarray, totals: np.ndarray) -> pa.Table:
        words = records["word"]
        was_pending = records["word"] <= UNKNOWN
        keys, *model_masks = emit_counts(records)
        group_ids = pd.factorize(
            _hash_pairs(
                np.concatenate([records["row"], records["row"][was_pending]]), keys
            )
        )[0]
        other_counts = (
            totals - np.stack(model_masks) * np.bincount(group_ids)[group_ids]
        )
        word_counts = models.word_counts.take(np.maximum(words, UNKNOWN), axis=1)
        word_counts[:, was_pending] = totals[:, len(records) :]
        losses = models.word_loss(word_counts, other_counts[:, : len(records)])
        losses[:, was_pending] += models.context_loss(other_counts[:, len(records) :])
        return _losses_to_arrow(
            _sum_by_document(records, np.zeros_like(words), *losses)
        )

    return map_with_key_totals(
        pending_df,
        _PENDING_DTYPE,
        num_buckets,
        emit_counts,
        [np.add, np.add],
        score_bucket,
        _LOSS_SCHEMA,
    )


def _extract_doc_fields(batch: pa.RecordBatch) -> list[np.ndarray]:
    columns = (
        batch["doc_id"].fill_null(0),
        batch["doc_id"].is_null(),
        batch["is_target"],
    )
    return [column.to_numpy(zero_copy_only=False) for column in columns]


def _model_membership_mask(is_target: np.ndarray) -> np.ndarray:
    return np.stack([is_target, np.ones_like(is_target)])


def _hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each pair to 64 bits, the same width as a word hash."""
    return mix64(mix64(first ^ _PAIR_HASH_SEED) + second.astype(np.uint64)).view(
        np.int64
    )


def _segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum each row of ``values`` over the segments beginning at ``starts``. Segments may be empty."""
    prefix_sums = np.zeros((len(values), values.shape[1] + 1), np.int64)
    np.cumsum(values, axis=1, out=prefix_sums[:, 1:])
    return np.diff(prefix_sums.take(np.append(starts, values.shape[1]), axis=1))


def _sum_by_document(records: np.ndarray, *value_columns: np.ndarray) -> np.ndarray:
    """Sum token counts and losses by ``doc_id``, returning one record per document."""
    group_ids, doc_ids = pd.factorize(records["doc_id"])
    group_ids[records["unnamed"]] = len(doc_ids)
    sums = np.zeros((len(value_columns), len(doc_ids) + 1), np.int64)
    for total, values in zip(sums, value_columns):
        np.add.at(total, group_ids, np.ascontiguousarray(values))
    doc_totals = to_record_array(
        _LOSS_DTYPE,
        np.append(doc_ids, 0),
        np.arange(len(doc_ids) + 1) == len(doc_ids),
        *sums,
    )
    return doc_totals.take(np.flatnonzero(np.bincount(group_ids)))


def _losses_to_arrow(losses: np.ndarray) -> pa.Table:
    doc_id = pa.array(losses["doc_id"].copy(), mask=losses["unnamed"].copy())
    return pa.table(
        [doc_id, *(losses[name].copy() for name in _LOSS_COLUMNS[1:])], _LOSS_COLUMNS
    )


def _hash_words(texts: pa.Array) -> np.ndarray:
    return tokenize_with_punctuation(texts).values.view(np.int64)


def _find_common_bigrams(
    texts: DataFrame, vocabulary: Vocabulary, max_bigrams: int
) -> pd.Index:
    """Return the bigrams with the highest document frequency in a sample.

    A bigram present in 0.1% of all documents is almost certain to appear at least twice in the sample.
    """

    def extract_resolved_bigrams(text_array: pa.Array) -> np.ndarray:
        _, bigrams, _ = vocabulary.postings(text_array)
        return bigrams[vocabulary.is_settled(bigrams)]

    sample_df = texts.sample(
        min(_BIGRAM_SAMPLE_DOCS / max(texts.count(), 1), 1.0), seed=0
    )
    with unit_of_work():
        return _get_most_frequent_items(
            _count_items(sample_df, extract_resolved_bigrams, 2), max_bigrams
        )


def _count_items(
    texts: DataFrame, extract_items: Callable[[pa.Array], np.ndarray], min_count: int
) -> DataFrame:
    """Materialize the count (``uses``) of each ``item`` that occurs at least ``min_count`` times."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for [items] in coalesce_batches(
            [extract_items(batch["text"])] for batch in iter_chunked_batches(batches)
        ):
            yield pa.record_batch(
                list(np.unique(items, return_counts=True)), ["item", "uses"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "item bigint, uses bigint"
    )
    return materialize(
        partial_counts.groupBy("item")
        .agg(F.sum("uses").alias("uses"))
        .where(col("uses") >= min_count)
    )


def _get_most_frequent_items(item_counts: DataFrame, max_items: int) -> pd.Index:
    """Return up to ``max_items`` of the most frequent items, dropping all ties that straddle the cutoff."""
    # Safe to collect: there is one row per distinct count, so fewer than sqrt(2 * total tokens) rows.
    histogram = (
        item_counts.groupBy("uses").count().toArrow().sort_by([("uses", "descending")])
    )
    excluded_counts = histogram["uses"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > max_items
    ]
    top_items = (
        item_counts.where(col("uses") > int(excluded_counts.max(initial=0)))
        .select("item")
        .toArrow()
    )
    return pd.Index(np.sort(top_items["item"].to_numpy()))
