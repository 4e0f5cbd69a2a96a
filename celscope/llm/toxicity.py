"""Toxicity classification with a chain of linear classifiers (Read, Pfahringer, Holmes and Frank, 2011).

Each classifier predicts one category from a text's words and the probabilities of the preceding classifiers.
Training uses out-of-fold probabilities, so a later classifier learns how reliable an earlier one is on
unseen text. The chain is fitted on a bounded sample and then applied to the full text of every document
in a single pass, without a shuffle.

Word weights are non-negative and are not normalised by text length, so padding an abusive passage with
harmless text does not hide it.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from celscope.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from celscope.llm.tables import MAX_EXAMPLES, sample_labelled_docs
from celscope.llm.text import (
    Ragged,
    text_as_string,
    with_computed_columns,
    tokenize_with_stems,
)
from celscope.sources.workspace import materialize, unit_of_work

# Seed keywords that assign texts already labelled toxic to subcategories. They never label a text as toxic.
CATEGORY_SEEDS = {
    "insult": (
        "clown",
        "cretin",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "degradation": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "subhuman",
        "trash",
        "vermin",
        "worthless",
    ),
}
NUM_FOLDS = 3
STEM_BYTES = 4
MAX_WORDS_PER_CLASSIFIER = 20_000
REJECTION_THRESHOLD = 0.5

# A classifier uses a few thousand words, so with 32-bit hashes about one word in a million collides with one of them.
_WORD_HASH_DTYPE = np.uint32
_L1, _L2 = 0.2, 0.002
# Words are selected with a G-test. This is the critical value at p = 0.001.
_MIN_EVIDENCE = 10.8
_CANDIDATE_LIFT, _MIN_LIFT = 2, 3


@dataclass(frozen=True)
class CategoryClassifier:
    """A logistic regression model with ``weights`` for its ``words``, followed by those for the preceding classifiers."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def predict(self, texts: Ragged, previous_probs: np.ndarray) -> np.ndarray:
        return sigmoid(
            _build_features(texts, self.words, previous_probs).times(self.weights)
            + self.bias
        )


@dataclass(frozen=True)
class ToxicityChain:
    """One classifier per category, in chain order. The last one determines whether a text is rejected."""

    links: Mapping[str, CategoryClassifier]

    def predict(self, texts: Ragged) -> np.ndarray:
        """Return a probability matrix with one row per word set and one column per category."""
        probs = np.empty((len(texts), 0))
        for classifier in self.links.values():
            probs = np.column_stack([probs, classifier.predict(texts, probs)])
        return probs


def extract_word_sets(texts: pa.Array) -> Ragged:
    """Return the distinct word hashes of each text. Stems are included to cover word forms unseen in training."""
    words = tokenize_with_stems(texts, STEM_BYTES)
    return Ragged(words.values.astype(_WORD_HASH_DTYPE), words.offsets).distinct()


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS,
    max_examples: int = MAX_EXAMPLES,
    num_folds: int = NUM_FOLDS,
) -> ToxicityChain:
    """Fit a chain on at most ``max_examples`` documents that have a row in ``labels``.

    ``categories`` are 0/1 columns of ``labels``, with the overall category last; a null label excludes a document
    from that classifier only. Each entry in ``seeds`` prepends a subcategory whose positives are the overall
    category's positives that contain one of its keywords. A chain trained on no examples rejects nothing.
    """
    examples = sample_labelled_docs(
        docs, labels.select("doc_id", *categories), max_examples
    )
    overall_label = col(categories[-1]).cast("double")
    targets = {
        name: overall_label * col("text").rlike(_build_keyword_regex(words)).cast("int")
        for name, words in seeds.items()
    }
    targets |= {name: col(name).cast("double") for name in categories}
    fold = pmod(xxhash64("text"), lit(num_folds))

    with unit_of_work():
        labelled_df = examples.withColumns({**targets, "fold": fold})
        tokenized_df = with_computed_columns(
            labelled_df,
            col("text"),
            lambda texts: [extract_word_sets(texts).lists()],
            "words array<int>",
        )
        training_df = materialize(tokenized_df.drop("text"))
        candidates = _select_candidate_words(training_df, list(targets))

        def filter_to_candidates(word_lists: pa.Array) -> list[pa.Array]:
            words = Ragged.of_sizes(
                word_lists.flatten().to_numpy(), word_lists.value_lengths().to_numpy()
            )
            match_indices = np.flatnonzero(candidates.get_indexer(words.values) >= 0)
            return [
                Ragged(
                    words.values[match_indices],
                    np.searchsorted(match_indices, words.offsets),
                ).pack()
            ]

        sample = (
            with_computed_columns(
                training_df, col("words"), filter_to_candidates, "words binary"
            )
            .toArrow()
            .sort_by("doc_id")
        )
    texts = Ragged.unpack(sample["words"], _WORD_HASH_DTYPE)
    return fit_chain(
        texts,
        {name: sample[name].to_numpy() for name in targets},
        sample["fold"].to_numpy(),
    )


def fit_chain(
    texts: Ragged, targets: Mapping[str, np.ndarray], fold: np.ndarray
) -> ToxicityChain:
    """Fit each classifier on the out-of-fold probabilities of the preceding ones. Duplicate texts should share a fold."""
    word_ids, vocabulary = pd.factorize(texts.values)
    sizes = texts.sizes

    def fit_classifier(
        target: np.ndarray, previous_probs: np.ndarray
    ) -> CategoryClassifier:
        counts = [
            np.bincount(
                word_ids[np.repeat(target == label, sizes)], minlength=len(vocabulary)
            )
            for label in (1, 0)
        ]
        words = vocabulary[
            _select_discriminative_words(
                *counts, np.sum(target == 1), np.sum(target == 0)
            )
        ]
        lower_bounds = np.repeat([0, -np.inf], [len(words), previous_probs.shape[1]])
        return CategoryClassifier(
            words,
            *fit_logistic(
                _build_features(texts, words, previous_probs),
                target,
                _L1,
                _L2,
                lower_bounds,
            ),
        )

    classifiers, previous_probs = {}, np.empty((len(texts), 0))
    for name, target in targets.items():
        classifiers[name] = fit_classifier(target, previous_probs)
        if len(classifiers) < len(targets):
            oof_probs = np.empty(len(texts))
            for held_out in (fold == fold_id for fold_id in np.unique(fold)):
                oof_probs[held_out] = fit_classifier(
                    np.where(held_out, np.nan, target), previous_probs
                ).predict(texts, previous_probs)[held_out]
            previous_probs = np.column_stack([previous_probs, oof_probs])
    return ToxicityChain(classifiers)


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = REJECTION_THRESHOLD
) -> DataFrame:
    """Add ``p_<category>`` for each classifier, and ``rejected``, true when the last probability exceeds ``threshold``.

    Each row is scored independently, using only its text. A null or empty text has no words
    and gets the chain's base rates.
    """

    def score_batch(texts):
        probs = chain.predict(extract_word_sets(texts))
        return [*probs.T, probs[:, -1] > threshold]

    prob_schema = "".join(f"p_{name} double, " for name in chain.links)
    return with_computed_columns(
        docs, text_as_string(docs), score_batch, prob_schema + "rejected boolean"
    )


def drop_toxic(
    docs: DataFrame, chain: ToxicityChain, threshold: float = REJECTION_THRESHOLD
) -> DataFrame:
    """Filter out rejected rows, preserving the input columns."""
    packed_df = docs.select(struct("*").alias("row"), "text")
    return (
        score_toxicity(packed_df, chain, threshold)
        .where("NOT rejected")
        .select("row.*")
    )


def _build_keyword_regex(words: Sequence[str]) -> str:
    return rf"(?iu)\b(?:{'|'.join(map(re.escape, words))})\b"


def _select_candidate_words(examples: DataFrame, categories: Sequence[str]) -> pd.Index:
    """Return the words positively associated with any category, so only a few per example are collected to the driver.

    This prefilter is looser than the feature selection each classifier then runs on its own examples.
    """
    count_exprs = [
        count_if(col(name) == label).alias(f"{name}_{label}")
        for name in categories
        for label in (0, 1)
    ]
    class_totals = examples.agg(*count_exprs).first()
    word_counts = (
        examples.select(*categories, explode("words").alias("word"))
        .groupBy("word")
        .agg(*count_exprs)
    )

    def support(name: str) -> Column:
        positive = col(f"{name}_1")
        negative = col(f"{name}_0")
        return when(
            positive * class_totals[f"{name}_0"]
            > _CANDIDATE_LIFT * negative * class_totals[f"{name}_1"],
            positive,
        )

    word_support = word_counts.select(
        "word", greatest(lit(0), *map(support, categories)).alias("support")
    )
    top_words = (
        word_support.where("support > 1")
        .orderBy(desc("support"), "word")
        .limit(MAX_WORDS_PER_CLASSIFIER * len(categories))
    )
    return pd.Index(top_words.toArrow()["word"].to_numpy())


def _build_features(
    texts: Ragged, words: np.ndarray, previous_probs: np.ndarray
) -> SparseMatrix:
    """Build a sparse matrix of binary word indicators followed by the preceding classifiers' probabilities."""
    word_cols = pd.Index(words).get_indexer(texts.values)
    match_indices = np.flatnonzero(word_cols >= 0)
    prob_rows, prob_cols = np.indices(previous_probs.shape).reshape(
        2, previous_probs.size
    )
    return SparseMatrix(
        np.concatenate(
            [np.searchsorted(texts.offsets, match_indices, "right") - 1, prob_rows]
        ),
        np.concatenate([word_cols[match_indices], len(words) + prob_cols]),
        np.concatenate([np.ones(len(match_indices)), previous_probs.ravel()]),
        (len(texts), len(words) + previous_probs.shape[1]),
    )


def _select_discriminative_words(
    pos_counts: np.ndarray, neg_counts: np.ndarray, num_pos: int, num_neg: int
) -> np.ndarray:
    """Return the indices of words that pass the lift threshold and the G-test, by descending G statistic."""
    words = np.flatnonzero(pos_counts * num_neg > _MIN_LIFT * neg_counts * num_pos)
    present_counts = np.stack([pos_counts[words], neg_counts[words]])
    class_sizes = np.array([[num_pos], [num_neg]])
    g_statistic = np.zeros(len(words))
    for observed in (present_counts, class_sizes - present_counts):
        expected = observed.sum(axis=0) * class_sizes / max(num_pos + num_neg, 1)
        g_statistic += 2 * np.sum(
            observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-12)),
            axis=0,
        )
    top_indices = np.argsort(-g_statistic, kind="stable")[:MAX_WORDS_PER_CLASSIFIER]
    return words[top_indices[g_statistic[top_indices] >= _MIN_EVIDENCE]]
