import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from celscope.llm import importance
from celscope.llm.tables import read_corpus
from tests.llm.support import make_corpus_df, generate_text, compute_roc_auc
from tests.support import collect_sorted_rows

LABELED_DOCS_SCHEMA = "doc_id bigint, text string, good boolean"


def test_weights_match_brute_force(spark):
    rng, num_buckets = random.Random(1), 1 << 18
    rows = [
        (n, generate_text(rng, n % 9, vocabulary=3 + n % 3), (True, False, None)[n % 3])
        for n in range(60)
    ]
    rows += [(60, None, True), (61, "w0 w4 " * 100_000, False)]
    features = [
        [*(text or "").split(), *pairwise((text or "").split())] for _, text, _ in rows
    ]
    raw_counts = Counter(feature for row in features for feature in row)
    target_counts = Counter(
        feature for row, (*_, good) in zip(features, rows) if good for feature in row
    )
    p_raw = {
        feature: (count + 1) / (raw_counts.total() + num_buckets)
        for feature, count in raw_counts.items()
    }
    ratios = {
        feature: (target_counts[feature] / p + num_buckets)
        / (target_counts.total() + num_buckets)
        for feature, p in p_raw.items()
    }
    expected = [
        (n, len(row), pytest.approx(sum(math.log(ratios[f]) for f in row)))
        for n, row in enumerate(features)
    ]

    docs = make_corpus_df(spark, rows, LABELED_DOCS_SCHEMA)
    weighted_df = importance.add_importance_weights(
        docs, importance.fit_log_ratios(docs, "good", num_buckets)
    )
    assert (
        collect_sorted_rows(weighted_df, "doc_id", "n_features", "log_weight")
        == expected
    )


def test_samples_exactly_k_rows_in_proportion_to_weight(spark, as_if_large):
    """With a single bucket of ratio 2, a one-word text has weight 2 and a two-word text has weight 8."""
    docs = make_corpus_df(spark, [(n, "a b" if n % 2 else "a") for n in range(20_000)])
    ranked_pdf = (
        importance.resample(docs, np.log([2.0]), k=1000).toPandas().sort_values("rank")
    )
    assert ranked_pdf["rank"].tolist() == list(range(1, 20_001))
    assert ranked_pdf.key.is_monotonic_decreasing
    assert ranked_pdf.selected.tolist() == [True] * 1000 + [False] * 19_000
    assert (ranked_pdf.doc_id[ranked_pdf.selected] % 2).mean() == pytest.approx(
        0.8, abs=0.04
    )


def test_edge_case_rows_and_no_target_documents(spark):
    docs = make_corpus_df(
        spark,
        [(1, None, None), (2, " ", None), *[(None, "same", None)] * 3],
        LABELED_DOCS_SCHEMA,
    )
    log_ratios = importance.fit_log_ratios(docs, "good")
    assert np.allclose(log_ratios, 0)
    for k in (2, 5):
        ranked_rows = collect_sorted_rows(
            importance.resample(docs, log_ratios, k), "rank", "selected"
        )
        assert ranked_rows == [(rank, rank <= min(k, 3)) for rank in range(1, 6)]
    assert (
        collect_sorted_rows(
            importance.resample(
                docs.limit(0), importance.fit_log_ratios(docs.limit(0), "good"), 1
            )
        )
        == []
    )


def test_held_out_high_quality_documents_get_higher_weights(spark, data_root):
    docs, labels = (
        read_corpus(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    docs = docs.join(labels, "doc_id", "left").selectExpr(
        "*", "quality = 1 AND doc_id % 4 > 0 AS good"
    )
    held_out_df = importance.add_importance_weights(
        docs.where("doc_id % 4 = 0"), importance.fit_log_ratios(docs, "good")
    )
    weights = (
        held_out_df.select("quality", "log_weight")
        .toPandas()
        .groupby("quality")
        .log_weight
    )
    assert compute_roc_auc(weights.get_group(1), weights.get_group(0)) > 0.85
