import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from celscope.llm.bigrams import SMOOTHING
from celscope.llm.cross_entropy import cross_entropy_difference
from celscope.llm.tables import read_corpus
from tests.llm.support import make_corpus_df, generate_text, compute_roc_auc
from tests.support import count_shuffled_rows, collect_sorted_rows

LABELED_DOCS_SCHEMA = "doc_id bigint, text string, good boolean"


def brute_force_cross_entropy(rows):
    target_counts = Counter(
        word for _, text, good in rows if good for word in (text or "").split()
    )
    vocabulary = {word for word, n in target_counts.items() if n >= 2}
    tokens = [
        [
            "<end>",
            *(w if w in vocabulary else "<unk>" for w in (text or "").split()),
            "<end>",
        ]
        for _, text, _ in rows
    ]
    bigrams = [Counter(pairwise(row)) for row in tokens]
    training_sets = [{n for n, row in enumerate(rows) if row[2]}, set(range(len(rows)))]
    unigrams = [
        Counter(word for n in training_set for word in tokens[n][1:])
        for training_set in training_sets
    ]

    def leave_one_out_loss(n, training_set, word_counts):
        scale = unigrams[0].total() / word_counts.total()
        other_bigrams = sum((bigrams[other] for other in training_set - {n}), Counter())
        loss = 0
        for (context, word), count in bigrams[n].items():
            unigram_prob = (scale * word_counts[word] + 1) / (
                unigrams[0].total() + len(vocabulary) + 2
            )
            context_count = sum(
                frequency
                for (first, _), frequency in other_bigrams.items()
                if first == context
            )
            probability = (
                scale * other_bigrams[context, word] + SMOOTHING * unigram_prob
            ) / (scale * context_count + SMOOTHING)
            loss -= count * math.log(probability)
        return loss

    totals = defaultdict(int)
    for n, (doc_id, *_) in enumerate(rows):
        totals[doc_id] += np.array(
            [
                bigrams[n].total(),
                *(
                    leave_one_out_loss(n, *model)
                    for model in zip(training_sets, unigrams)
                ),
            ]
        )
    return {
        key: pytest.approx([n, a / n, b / n, (a - b) / n], abs=1e-5)
        for key, (n, a, b) in totals.items()
    }


def assert_edge_cases_match_brute_force(spark, **limits):
    rng = random.Random(1)
    rows = [
        (
            n,
            generate_text(rng, n, vocabulary=(6, 10, 60, 300)[n % 4]),
            (True, False, None)[n % 3],
        )
        for n in range(40)
    ]
    rows += [
        (40, None, True),
        (None, "w1 w2", True),
        (None, "w3", None),
        rows[9],
        (41, "w1 w2 w9 " * 150_000, False),
    ]
    scored_df = cross_entropy_difference(
        make_corpus_df(spark, rows, LABELED_DOCS_SCHEMA), "good", **limits
    )
    assert {
        doc_id: metrics for doc_id, *metrics in collect_sorted_rows(scored_df)
    } == brute_force_cross_entropy(rows)


@pytest.mark.parametrize(
    ("common_bigrams", "resident_words"), [(0, 1000), (30, 1000), (30, 8)]
)
def test_scores_match_brute_force_across_word_and_bigram_limits(
    spark, common_bigrams, resident_words
):
    assert_edge_cases_match_brute_force(
        spark, common_bigrams=common_bigrams, resident_words=resident_words
    )


def test_scores_match_brute_force_when_hot_words_use_joins(spark, as_if_large):
    assert_edge_cases_match_brute_force(spark, resident_words=0)


def test_rare_bigrams_and_non_resident_words_are_not_shuffled_individually(spark):
    rng = random.Random(1)
    docs = make_corpus_df(
        spark,
        [
            (n, generate_text(rng, 2000, vocabulary=20_000), n % 2 == 0)
            for n in range(40)
        ],
        LABELED_DOCS_SCHEMA,
    )
    fully_resident_df, partly_resident_df = (
        cross_entropy_difference(docs, "good", resident_words=limit)
        for limit in (20_000, 2000)
    )
    assert count_shuffled_rows(fully_resident_df) < 2000
    assert count_shuffled_rows(partly_resident_df) < 2000
    assert collect_sorted_rows(partly_resident_df) == collect_sorted_rows(
        fully_resident_df
    )


def test_no_target_documents_and_empty_input(spark):
    docs = make_corpus_df(spark, [(1, "a b", False)], LABELED_DOCS_SCHEMA)
    assert collect_sorted_rows(
        cross_entropy_difference(docs, "good"), "n_tokens", "score"
    ) == [(3, 0)]
    assert collect_sorted_rows(cross_entropy_difference(docs.limit(0), "good")) == []


def test_low_quality_documents_score_higher_without_training_leakage(spark, data_root):
    docs, labels = (
        read_corpus(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    labels = labels.selectExpr(
        "doc_id", "if(quality = 0, 'junk', if(doc_id % 4 = 0, 'held', 'seen')) AS role"
    )
    labeled_df = docs.join(labels, "doc_id", "left").selectExpr(
        "*", "role = 'seen' AS good"
    )
    scored_pdf = (
        cross_entropy_difference(labeled_df, "good").join(labels, "doc_id").toPandas()
    )
    scores = dict(list(scored_pdf.groupby("role").score))
    assert compute_roc_auc(scores["junk"], scores["held"]) > 0.8
    assert compute_roc_auc(scores["held"], scores["seen"]) == pytest.approx(
        0.5, abs=0.2
    )
