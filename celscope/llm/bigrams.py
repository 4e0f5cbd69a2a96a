"""Bigram extraction over a shared vocabulary, and losses under paired target and background models."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from celscope.llm.text import Ragged, tokenize_with_punctuation

# Dirichlet smoothing: the weight, in tokens, of the unigram prior added to each context's counts.
SMOOTHING = 100.0
# Losses are summed as integer multiples of this unit, so scores do not depend on summation order.
NATS_PER_UNIT = 1e-6
UNKNOWN, BOUNDARY, FIRST_WORD = 0, 1, 2
SIGN_BIT = -(1 << 63)


@dataclass(frozen=True)
class Vocabulary:
    """A task's in-memory part of a vocabulary of ``n_words``. ``resident`` holds the most frequent words' hashes.

    A bigram is encoded as ``context * size + word``. Non-resident words get the ID ``UNKNOWN`` and, unless the
    whole vocabulary is resident, are pending: only their total counts can determine whether they are in it.
    """

    resident: pd.Index
    n_words: int

    @property
    def size(self) -> int:
        return FIRST_WORD + len(self.resident)

    @property
    def is_partial(self) -> bool:
        return len(self.resident) < self.n_words

    def is_pending(self, word_ids: np.ndarray) -> np.ndarray:
        return (word_ids == UNKNOWN) & self.is_partial

    def is_settled(self, bigrams: np.ndarray) -> np.ndarray:
        """Return a mask of the bigrams in which neither word is pending."""
        contexts = bigrams // self.size
        return ~(
            self.is_pending(contexts) | self.is_pending(bigrams - contexts * self.size)
        )

    def bigrams(self, texts: pa.Array) -> Ragged:
        """Return the encoded bigram ending at each token of each text, including the end-of-text token."""
        tokens = self._tokens(tokenize_with_punctuation(texts), UNKNOWN)
        return Ragged(
            np.roll(tokens.values, 1) * self.size + tokens.values, tokens.offsets
        )

    def postings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, encoded bigram and count for each distinct bigram in each text."""
        bigrams = self.bigrams(texts)
        posting_keys, counts = np.unique(
            bigrams.rows * self.size**2 + bigrams.values, return_counts=True
        )
        return *np.divmod(posting_keys, self.size**2), counts

    def pending_bigrams(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, context and word of each bigram that contains a pending word.

        A pending word is represented by its hash with the sign bit set.
        """
        words = tokenize_with_punctuation(texts)
        tokens = self._tokens(words, words.values.view(np.int64) | SIGN_BIT)
        contexts = np.roll(tokens.values, 1)
        pending_mask = (contexts < 0) | (tokens.values < 0)
        return (
            tokens.rows[pending_mask],
            contexts[pending_mask],
            tokens.values[pending_mask],
        )

    def _tokens(self, words: Ragged, fallback_ids: np.ndarray | int) -> Ragged:
        indices = self.resident.get_indexer(words.values.view(np.int64))
        token_ids = np.where(indices < 0, fallback_ids, indices + FIRST_WORD)
        return Ragged.of_sizes(
            np.insert(token_ids, words.offsets[1:], BOUNDARY), words.sizes + 1
        )


class BigramModelPair:
    """Target and background bigram models. Losses, resident ``word_counts`` and other counts have one row per model.

    ``P(word | context)`` is ``(bigram count + SMOOTHING * P(word)) / (context count + SMOOTHING)``, so a loss
    is the sum of a word term and a context term. Every token occurs once as a word and once as a context, with
    the end-of-text token doubling as the start token, so the word counts are also the context counts.
    """

    def __init__(self, word_counts: np.ndarray, n_words: int):
        self.word_counts = np.ascontiguousarray(word_counts)
        self.n_kinds = FIRST_WORD + n_words
        self.target_tokens, background_tokens = word_counts.sum(axis=1)
        self.scale = np.array([[1], [self.target_tokens / max(background_tokens, 1)]])

    def word_loss(
        self, word_counts: np.ndarray, bigram_counts: np.ndarray
    ) -> np.ndarray:
        unigram_prob = (self.scale * word_counts + 1) / (
            self.target_tokens + self.n_kinds
        )
        return -_fixed_point_log(self.scale * bigram_counts + SMOOTHING * unigram_prob)

    def settled_word_loss(
        self, bigrams: np.ndarray, bigram_counts: np.ndarray
    ) -> np.ndarray:
        return self.word_loss(
            self.word_counts.take(bigrams % self.word_counts.shape[1], axis=1),
            bigram_counts,
        )

    def context_loss(self, context_counts: np.ndarray) -> np.ndarray:
        return _fixed_point_log(self.scale * context_counts + SMOOTHING)


def _fixed_point_log(values: np.ndarray) -> np.ndarray:
    return np.rint(np.log(values) / NATS_PER_UNIT).astype(np.int64)
