"""PII detection and redaction using weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

No hand-labelled spans are needed. Regex, gazetteer and context labelers vote on every candidate span in the
corpus, and Spark counts the distinct vote patterns, of which there are at most ``3 ** len(LABELERS)``.
Expectation-maximisation on those counts estimates each labeler's reliability. The resulting probabilities
are the soft labels for a logistic span classifier, which also uses span shape and context features.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from celscope.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from celscope.llm.span_labelers import (
    BASE_TRIGGER,
    KINDS,
    LABELERS,
    LOOSE_PATTERNS,
    CandidateSpan,
    Gazetteer,
    find_candidate_spans,
)
from celscope.llm.text import (
    iter_chunked_batches,
    text_as_string,
    with_computed_columns,
)
from celscope.operators.ordered import take_lowest_hashes
from celscope.sources.workspace import materialize, unit_of_work

MAX_TRAINING_SPANS = 20_000
FEATURE_BUCKETS = 1 << 14

# Prior pseudo-counts: each labeler starts with 16 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
# Labelers are designed to be better than chance, but are too correlated for any to be treated as certain.
_RELIABILITY_RANGE = (0.6, 0.99)
_EM_TOLERANCE = 1e-9
_L2_PENALTY = 1.0
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "base": pa.bool_(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class SpanModel:
    """A trained span classifier, with ``reliabilities`` for the ``LABELERS`` and ``weights`` for hashed features."""

    gazetteer: Gazetteer
    reliabilities: np.ndarray
    weights: np.ndarray

    def spans(self, texts: pa.Array) -> Iterator[list[dict]]:
        """Yield each text's base spans and the accepted spans that do not overlap them, sorted by start and kind."""
        vote_weights = _log_odds(self.reliabilities)
        for candidates in _find_candidates_per_text(texts):
            base_mask = np.zeros(
                max((span.end for span in candidates), default=0), bool
            )
            for span in candidates:
                base_mask[span.start : span.end] |= span.is_base
            accepted = {}
            for span in candidates:
                logit = (
                    vote_weights @ _apply_labelers(span, self.gazetteer)
                    + self.weights[_extract_features(span)].sum()
                )
                if span.is_base or (
                    logit > 0 and not base_mask[span.start : span.end].any()
                ):
                    values = (
                        span.kind,
                        span.start,
                        span.end,
                        span.is_base,
                        sigmoid(logit),
                    )
                    accepted[span.start, KINDS.index(span.kind), span.end] = dict(
                        zip(_SPAN_TYPE.names, values)
                    )
            yield [accepted[key] for key in sorted(accepted)]


def train_span_model(
    docs: DataFrame,
    gazetteer: Gazetteer = Gazetteer(),
    max_training_spans: int = MAX_TRAINING_SPANS,
) -> SpanModel:
    """Estimate labeler reliabilities from all texts, and fit the classifier on up to ``max_training_spans`` spans.

    Examples are deduplicated and then sampled by hash, so a frequently repeated span counts once. The
    classifier uses the weighted vote as its baseline, and reduces to it if the corpus has no candidates.
    """

    def extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunked_batches(batches):
            spans = [
                span
                for candidates in _find_candidates_per_text(batch["text"])
                for span in candidates
            ]
            columns = {
                "votes": [_apply_labelers(span, gazetteer) for span in spans],
                "features": list(map(_extract_features, spans)),
            }
            yield pa.record_batch(
                columns, schema=pa.schema(dict.fromkeys(columns, pa.list_(pa.int32())))
            )

    with unit_of_work():
        examples_df = docs.select(text_as_string(docs)).mapInArrow(
            extract_examples, "votes array<int>, features array<int>"
        )
        example_counts_df = materialize(
            examples_df.groupBy("votes", "features").count()
        )
        pattern_counts = sorted(
            example_counts_df.groupBy("votes").sum("count").collect()
        )
        sample = take_lowest_hashes(
            example_counts_df,
            xxhash64("votes", "features"),
            max_training_spans,
            "features",
        ).collect()

    def to_vote_matrix(rows: list) -> np.ndarray:
        return np.array([row.votes for row in rows]).reshape(-1, len(LABELERS))

    reliabilities = estimate_reliabilities(
        to_vote_matrix(pattern_counts), np.array([count for _, count in pattern_counts])
    )
    weighted_votes = to_vote_matrix(sample) @ _log_odds(reliabilities)
    row_indices = np.repeat(
        np.arange(len(sample)), [len(row.features) for row in sample]
    )
    col_indices = np.array([bucket for row in sample for bucket in row.features], int)
    features = SparseMatrix(
        row_indices,
        col_indices,
        np.ones(len(row_indices)),
        (len(sample), FEATURE_BUCKETS),
    )
    weights, _ = fit_logistic(
        features, sigmoid(weighted_votes), l2=_L2_PENALTY, with_bias=False
    )
    return SpanModel(gazetteer, reliabilities, weights)


def estimate_reliabilities(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, using EM on the vote pattern counts.

    Assumes a uniform class prior, under which patterns with a single vote are uninformative and are ignored.
    """
    counts = counts * (np.count_nonzero(patterns, axis=1) > 1)
    reliabilities = np.full(patterns.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    while True:
        pii_probs = sigmoid(patterns @ _log_odds(reliabilities))[:, None]
        expected_correct = counts @ (
            (patterns > 0) * pii_probs + (patterns < 0) * (1 - pii_probs)
        )
        updated = np.clip(
            (expected_correct + _PRIOR_RIGHT)
            / (counts @ np.abs(patterns) + _PRIOR_VOTES),
            *_RELIABILITY_RANGE,
        )
        if np.abs(updated - reliabilities).max() < _EM_TOLERANCE:
            return updated
        reliabilities = updated


def find_personal_data(
    docs: DataFrame, model: SpanModel, redact: bool = False
) -> DataFrame:
    """Add the PII ``spans`` found in the full ``text`` and, if ``redact`` is set, a ``redacted`` column.

    Each span has a ``kind``, ``start`` and exclusive ``end`` in code points, the classifier's ``score``, and
    a ``base`` flag for valid matches of a strict format, which are kept regardless of score. Redaction replaces
    each span with ``<KIND>``. Null text is treated as empty and has no spans. Rows are processed independently.
    """

    def detect_spans(texts: pa.Array) -> list[pa.Array]:
        spans = list(model.spans(texts))
        redacted = (
            [
                pa.array(
                    map(_redact_spans, texts.fill_null("").to_pylist(), spans),
                    pa.string(),
                )
            ]
            if redact
            else []
        )
        return [pa.array(spans, pa.list_(_SPAN_TYPE)), *redacted]

    schema = "spans array<struct<kind string, start int, end int, base boolean, score double>>"
    return with_computed_columns(
        docs, text_as_string(docs), detect_spans, schema + ", redacted string" * redact
    )


def _find_candidates_per_text(texts: pa.Array) -> Iterator[list[CandidateSpan]]:
    """Yield each text's candidate spans, prefiltering with Arrow's linear-time regex engine to skip patterns."""
    triggers = (BASE_TRIGGER, *(trigger for _, trigger, _ in LOOSE_PATTERNS))
    matches = (
        pc.match_substring_regex(texts, trigger).to_pylist() for trigger in triggers
    )
    for text, base_match, *loose_matches in zip(texts, *matches):
        yield (
            list(find_candidate_spans(text.as_py(), base_match, loose_matches))
            if base_match or any(loose_matches)
            else []
        )


def _apply_labelers(span: CandidateSpan, gazetteer: Gazetteer) -> list[int]:
    return [labeler(span, gazetteer) for labeler in LABELERS.values()]


def _extract_features(span: CandidateSpan) -> list[int]:
    """Hash a span's kind, shape, length and adjacent words into feature buckets. Votes are not used as features."""
    shape = re.sub(
        "[a-z]+", "a", re.sub("[A-Z]+", "A", re.sub("[0-9]+", "9", span.value))
    )
    prev_word = span.before.split()[-1:]
    next_word = span.after.split()[:1]
    features = (
        "",
        shape,
        len(span.value).bit_length(),
        len(span.digits),
        prev_word,
        next_word,
    )
    return [
        zlib.crc32(f"{span.kind} {i} {feature}".encode()) % FEATURE_BUCKETS
        for i, feature in enumerate(features)
    ]


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _redact_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
