import random

import numpy as np
import pyarrow as pa
import pytest

from celscope.llm import toxicity
from celscope.llm.tables import sample_labelled_docs, read_corpus
from tests.llm.support import make_corpus_df, generate_text
from tests.support import assert_same_rows, make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic toxic vocabulary: two seed words, and one that can only be learned from the labels.
TOXIC_WORDS = ("idiot", "scum", "zorgle")


@pytest.fixture(scope="module")
def chain(spark):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 30, vocabulary=200)
        + (f" {TOXIC_WORDS[n % 3]}" if n % 4 == 0 else "")
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (None, 1),
        (0, 0),
        (1, None),
        (400, None),
        (999, 1),
    ]
    return toxicity.train_chain(
        make_corpus_df(spark, [*enumerate([*texts, None]), (None, "")]),
        make_df(spark, LABELS_SCHEMA, labels),
    )


def test_detects_toxic_words_at_any_position_in_edge_case_rows(spark, chain):
    filler = generate_text(random.Random(2), 300_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, filler),
        (None, "w1 w2"),
        (4, "w1"),
        (4, "w1"),
    ]
    toxic_rows = [(5, f"{filler} zorgle"), (6, "“IDIOT”"), (7, "w3, scum!")]
    docs = make_corpus_df(spark, clean_rows + toxic_rows)
    scored_df = toxicity.score_toxicity(docs.withColumn("rejected", docs.text), chain)
    flags_df = scored_df.where("rejected").selectExpr(
        "doc_id", "p_insult > 0.5", "p_degradation > 0.5"
    )
    assert collect_sorted_rows(flags_df) == [
        (5, False, False),
        (6, True, False),
        (7, False, True),
    ]
    assert_same_rows(
        toxicity.drop_toxic(docs, chain), make_corpus_df(spark, clean_rows)
    )


def test_downstream_classifiers_train_on_out_of_fold_probabilities(monkeypatch):
    """Each text is a unique word repeated in eight rows, so the first classifier can only memorise its labels."""
    word_sets = toxicity.extract_word_sets(pa.array([f"{n % 60}x" for n in range(480)]))
    target = (np.arange(480) % 3 == 0).astype(float)
    original_fit = toxicity.fit_logistic
    captured_features = []
    monkeypatch.setattr(
        toxicity,
        "fit_logistic",
        lambda features, *args: captured_features.append(features)
        or original_fit(features, *args),
    )
    model = toxicity.fit_chain(
        word_sets, {"first": target, "second": target}, fold=np.arange(480) % 4
    )
    assert model.predict(word_sets)[target == 1, 0].min() > 0.9
    assert captured_features[-1].values[-480:].max() < 0.5


def test_held_out_accuracy(spark, data_root):
    docs, labels = (
        read_corpus(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = toxicity.train_chain(docs, labels.where("doc_id % 5 > 0"))
    holdout_df = toxicity.score_toxicity(
        docs.join(labels.where("doc_id % 5 = 0"), "doc_id"), model
    )
    false_positive_rate, recall = (
        holdout_df.select("toxic", "rejected")
        .toPandas()
        .groupby("toxic")
        .rejected.mean()
    )
    assert false_positive_rate < 0.01
    assert recall > 0.8


def test_labelled_sample_respects_max_examples(spark):
    docs = make_corpus_df(spark, [(n // 2, "x") for n in range(200)])
    labels = make_df(spark, LABELS_SCHEMA, [(n, 1) for n in range(100)])
    assert sample_labelled_docs(docs, labels, max_examples=7).count() == 7


def test_rejects_nothing_without_training_data(spark):
    untrained_model = toxicity.train_chain(
        make_corpus_df(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert collect_sorted_rows(
        toxicity.drop_toxic(make_corpus_df(spark, [(1, "idiot")]), untrained_model),
        "doc_id",
    ) == [(1,)]
    assert (
        collect_sorted_rows(
            toxicity.score_toxicity(make_corpus_df(spark, []), untrained_model)
        )
        == []
    )
