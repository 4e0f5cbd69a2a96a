"""Tests for PII detection and redaction. All names, addresses, numbers and credentials here are synthetic."""

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from celscope.llm import personal_data, queries
from celscope.llm.tables import read_corpus
from tests.llm.support import make_corpus_df
from tests.support import generate_random_texts, collect_sorted_rows

CARD_NUMBER = "4111 1111 1111 1111"


def find_reference_base_spans(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def passes_luhn(value):
        reversed_digits = extract_digits(value)[::-1]
        return (
            sum(reversed_digits[::2])
            + sum(
                sum(extract_digits(str(2 * digit))) for digit in reversed_digits[1::2]
            )
        ) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, data_root):
    return personal_data.train_span_model(read_corpus(spark, str(data_root / "sf0.01")))


def test_base_spans_match_reference_regexes(model):
    fragments = [
        *"a@.+- (😀1",
        "a@b.c",
        "0255",
        "256",
        "1.2.",
        "1.2.3.4",
        "+1 555",
        "5550100",
        CARD_NUMBER,
    ]
    texts = generate_random_texts(8000, fragments, longest=9)
    for text, spans in zip(texts, model.spans(pa.array(texts))):
        assert [
            (span["kind"], span["start"], span["end"]) for span in spans if span["base"]
        ] == find_reference_base_spans(text)


def test_classifier_adds_spans_without_false_positives(spark, model):
    redactions = {
        "write to jo [at] example [dot] org now": "write to <EMAIL> now",
        "please call (212) 555-0100.": "please call <PHONE>.",
        "SSN 123-45-6789": "SSN <NATIONAL_ID>",
        "password=tr0ub4dor3x ok": "password=<SECRET> ok",
        "ask Dr. Maria Okafor": "ask Dr. <PERSON>",
        "who lives at 12 Elm Street, upstairs": "who lives at <ADDRESS>, upstairs",
        f"😀 {CARD_NUMBER} 1.2.3.4@example.com": "😀 <CARD> <EMAIL>",
    }
    non_pii_texts = [
        "order 1234 5678 9012 3456",
        "on 2024-05-17",
        "the Apache License",
        "password: changeme",
        "999.1.1.1",
    ]
    redactions |= {text: text for text in non_pii_texts}
    result_df = personal_data.find_personal_data(
        make_corpus_df(spark, enumerate(redactions)), model, redact=True
    )
    assert dict(collect_sorted_rows(result_df, "text", "redacted")) == redactions


def test_estimates_reliabilities_from_unlabeled_votes():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.65])
    labels = rng.choice([-1, 1], size=(50_000, 1))
    votes = (
        labels
        * np.where(rng.random((50_000, 4)) < true_reliabilities, 1, -1)
        * (rng.random((50_000, 4)) < 0.6)
    )
    estimated = personal_data.estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert estimated == pytest.approx(true_reliabilities, abs=0.015)


def test_edge_case_rows_and_long_character_runs(spark):
    long_text = "a" * 500_000 + " " + "7" * 500_000 + " x@y.org"
    docs = make_corpus_df(
        spark,
        [
            (1, None),
            (2, ""),
            (None, "8.8.8.8"),
            (3, "8.8.8.8"),
            (3, "8.8.8.8"),
            (4, long_text),
        ],
    )
    result_df = personal_data.find_personal_data(
        docs.withColumn("spans", docs.text), personal_data.train_span_model(docs)
    )
    assert collect_sorted_rows(result_df.selectExpr("doc_id", "spans.start")) == [
        (None, [0]),
        (1, []),
        (2, []),
        (3, [0]),
        (3, [0]),
        (4, [1_000_002]),
    ]
    assert (
        collect_sorted_rows(
            personal_data.find_personal_data(
                docs.limit(0), personal_data.train_span_model(docs.limit(0))
            )
        )
        == []
    )


def test_query_includes_base_spans_and_does_not_flag_clean_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = dict(collect_sorted_rows(read_corpus(spark, data_dir), "doc_id", "text"))
    rows = collect_sorted_rows(queries.personal_data_spans(spark, data_dir))
    assert [row[0] for row in rows] == list(texts)
    for doc_id, *counts, digest, spans in rows:
        base_spans = find_reference_base_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert counts == [
            sum(span[0] == kind for span in base_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(","))
        assert bool(spans) == bool(
            base_spans or re.search("AKIA|password=|token = ", texts[doc_id])
        )
