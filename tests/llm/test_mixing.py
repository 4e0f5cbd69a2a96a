import random
import re

import numpy as np
import pyarrow as pa
import pytest

from celscope.errors import InputError
from celscope.llm import mixing
from tests.llm.support import make_corpus_df, generate_text
from tests.support import assert_same_rows, make_df

LABELS_SCHEMA = "doc_id bigint, domain string"


def compute_expected_tokens(rates_pdf):
    return (
        rates_pdf.rate * rates_pdf.n_tokens * rates_pdf.n_rows
    ).to_numpy() @ np.stack(rates_pdf.posterior)


def test_classifies_domains_and_resamples_to_target_weights(spark, as_if_large):
    rng = random.Random(1)
    target_weights = {"web": 2, "books": 1, "code": 1, "never seen": 5}
    domains = rng.choices(["web", "books", "code"], [8, 1, 1], k=1500)
    rows = [
        (n, generate_text(rng, rng.randint(10, 40), domain, 50))
        for n, domain in enumerate(domains)
    ]
    edge_case_rows = [
        (-1, "web1 code1 " * 5),
        (-2, None),
        (-3, " "),
        (None, "books1"),
        (-4, "code1 code2"),
        (-4, "code1 code2"),
    ]
    docs = make_corpus_df(spark, rows + edge_case_rows)
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [*enumerate(domains[:500]), (None, "web"), (0, None), (1, "unlisted")],
    )
    rates_df = mixing.compute_mixing_rates(docs, labels, target_weights, budget=0.8)

    rates_pdf = rates_df.toPandas().set_index("doc_id")
    assert [
        list(target_weights)[np.argmax(rates_pdf.posterior[n])]
        for n in range(500, 1500)
    ] == domains[500:]
    assert rates_pdf.posterior[-1] == pytest.approx([0.5, 0, 0.5, 0], abs=0.01)
    assert rates_pdf.posterior[-2] == pytest.approx([1 / 3, 1 / 3, 1 / 3, 0])
    assert rates_pdf.loc[[-2, -3, -4], ["n_rows", "n_tokens"]].to_numpy().tolist() == [
        [1, 0],
        [1, 0],
        [2, 2],
    ]
    target_tokens = (
        0.8
        * sum(len((text or "").split()) for _, text in rows + edge_case_rows)
        * np.array([0.5, 0.25, 0.25, 0])
    )
    assert compute_expected_tokens(rates_pdf) == pytest.approx(target_tokens, rel=1e-3)

    resampled = mixing.resample(docs, rates_df).toArrow()
    sampled_text = " ".join(filter(None, resampled["text"].to_pylist()))
    assert resampled.column_names == docs.columns
    assert len(resampled) == (rates_pdf.copies * rates_pdf.n_rows).sum()
    assert [sampled_text.count(domain) for domain in target_weights] == pytest.approx(
        target_tokens, rel=0.1
    )


def fit_mixing_rates(spark, first_domain_posteriors, weights):
    columns = {
        "posterior": [[p, 1 - p] for p in first_domain_posteriors],
        "n_tokens": [10] * len(first_domain_posteriors),
    }
    df = (
        spark.createDataFrame(pa.table(columns))
        .coalesce(1)
        .selectExpr("*", "1 AS n_rows")
    )
    return mixing.fit_sampling_rates(df, weights, tolerance=1e-3)


def test_soft_memberships_meet_targets_without_negative_rates(spark):
    """Without the projection step, gradient descent would converge with the first rate at -0.25."""
    rates_pdf = fit_mixing_rates(spark, np.linspace(0, 1, 11), [0.75, 0.25]).toPandas()
    assert compute_expected_tokens(rates_pdf) == pytest.approx([82.5, 27.5], rel=0.02)
    assert rates_pdf.rate.min() >= 0


def test_infeasible_targets_yield_least_squares_rates(spark):
    """Only the first document contributes, and (0.8 r - 2) ** 2 + (0.2 r) ** 2 is minimized at r = 1.6 / 0.68."""
    assert fit_mixing_rates(
        spark, [0.8, 0.2], [1, 0]
    ).toPandas().rate.tolist() == pytest.approx([1.6 / 0.68, 0], abs=0.01)


def test_filter_on_rate_does_not_inline_gradient_steps(spark, capsys):
    fit_mixing_rates(spark, [0.0, 1.0], [3, 1]).where("rate > 1").explain()
    assert not re.search("Filter.*greatest", capsys.readouterr().out)


def test_corpus_is_unchanged_without_labels(spark):
    docs = make_corpus_df(spark, [(1, "long " * 300_000), (None, None)])
    labels = make_df(spark, LABELS_SCHEMA, [])
    assert_same_rows(
        mixing.resample(docs, mixing.compute_mixing_rates(docs, labels, {"web": 1})),
        docs,
    )
    with pytest.raises(InputError):
        mixing.compute_mixing_rates(docs, labels, {"web": 0})
