from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from celscope.operators import correlation, distributions, scaling, trends
from celscope.operators.pearson import compute_pearson
from tests.support import make_df, collect_sorted_rows


def make_numeric_df(spark, **columns):
    schema = ", ".join(["title_id bigint", *(f"{name} double" for name in columns)])
    column_values = (
        [None if value is None or np.isnan(value) else float(value) for value in values]
        for values in columns.values()
    )
    return make_df(
        spark,
        schema,
        ((title_id, *row) for title_id, row in enumerate(zip(*column_values))),
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 2, 3], [(0, -1), (0.5, 0), (1, 1)]),
        ([0.1] * 3, [(0, 0)] * 3),
        ([5], [(0, 0)]),
        ([], []),
    ],
)
def test_scaling(spark, values, expected):
    assert (
        collect_sorted_rows(
            scaling.scale_features(make_numeric_df(spark, x=values), ["x"]),
            "x_minmax",
            "x_zscore",
        )
        == expected
    )


def test_scaling_summary(spark):
    assert collect_sorted_rows(
        scaling.summarize_scaling(
            make_numeric_df(spark, x=[1, 2, 3], flat=[4, 4, 4]), ["x", "flat"]
        )
    ) == [
        ("flat", "Min-Max", 0, 0),
        ("flat", "Original", 4, 0),
        ("flat", "Z-Score", 0, 0),
        ("x", "Min-Max", 0.5, 0.25),
        ("x", "Original", 2, 1),
        ("x", "Z-Score", 0, 1),
    ]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0, 5, 10, None], [(1, 0, 5, 1), (2, 5, 10, 2)]),
        ([3, 3], [(1, 3, 3, 2)]),
        ([None], []),
    ],
)
def test_histogram(spark, values, expected):
    assert (
        collect_sorted_rows(
            distributions.compute_histogram(
                distributions.value_counts(make_numeric_df(spark, x=values), "x"),
                bins=2,
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 2, 3, 4, 100], [(5, 2, 3, 4, 1, 4, 1)]),
        ([-1, 2, 3, 4, 7], [(5, 2, 3, 4, -1, 7, 0)]),
        ([], []),
    ],
)
def test_box_summary(spark, values, expected):
    assert (
        collect_sorted_rows(
            distributions.compute_box_summary(
                distributions.value_counts(make_numeric_df(spark, x=values), "x")
            )
        )
        == expected
    )


def test_box_summary_keeps_null_group_key(spark, either_path):
    df = make_numeric_df(spark, group=[None, None, 1], x=[1, 3, 5])
    summary_df = distributions.compute_box_summary(
        distributions.value_counts(df, "x", ["group"]), ["group"]
    )
    assert collect_sorted_rows(summary_df, "group", "n", "median") == [
        (1, 1, 5),
        (None, 2, 2),
    ]


def test_outliers_report_the_exceeded_iqr_fence(spark):
    df = make_numeric_df(spark, x=[-50, 2, 3, 4, 100])
    assert collect_sorted_rows(distributions.find_outliers(df, "x")) == [
        (0, -50, "low", -1),
        (4, 100, "high", 7),
    ]


def test_quantiles_are_exact_across_partitions(spark, as_if_large):
    values = np.concatenate(
        [np.random.default_rng(1).lognormal(size=2000), np.ones(1000)]
    )
    probabilities = {"low": 0.0, "p33": 0.33, "median": 0.5, "p99": 0.99, "high": 1.0}
    (row,) = collect_sorted_rows(
        distributions.compute_exact_quantiles(
            distributions.value_counts(make_numeric_df(spark, x=values), "x"),
            probabilities,
        )
    )
    assert row == pytest.approx(
        np.quantile(values, list(probabilities.values())), rel=1e-12
    )


@pytest.mark.parametrize("offset", [0, 1e9])
def test_pearson_drops_nulls_pairwise_and_is_shift_invariant(spark, offset):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        rng.normal(size=(400, 3)) + rng.normal(size=(400, 1)), columns=list("abc")
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.3)
    df = make_numeric_df(spark, a=pdf.a + offset, b=pdf.b, c=pdf.c)
    actual = collect_sorted_rows(
        compute_pearson(df, combinations("abc", 2)), "col_x", "col_y", "n", "r"
    )
    assert actual == [
        (x, y, len(pdf[[x, y]].dropna()), pytest.approx(pdf[x].corr(pdf[y]), abs=1e-6))
        for x, y in combinations("abc", 2)
    ]


def test_pearson_is_null_when_column_is_constant_within_pair(spark):
    df = make_numeric_df(
        spark, a=[0.1] * 30 + [5], b=[*range(30), None], c=[None] * 30 + [1]
    )
    actual = collect_sorted_rows(
        compute_pearson(df, combinations("abc", 2)), "col_x", "col_y", "n", "r"
    )
    assert actual == [("a", "b", 30, None), ("a", "c", 1, None), ("b", "c", 0, None)]


@pytest.mark.parametrize(("titles", "needed"), [(100, 25), (1009, 100)])
def test_coverage_threshold(spark, titles, needed):
    def make_column(non_null_count):
        return [*range(non_null_count), *[None] * (titles - non_null_count)]

    df = make_numeric_df(
        spark,
        few=make_column(needed - 1),
        enough=make_column(needed),
        full=make_column(titles),
    )
    coverage_df = correlation.compute_column_coverage(
        correlation.count_non_null_values(df, ["few", "enough"])
    )
    assert collect_sorted_rows(coverage_df, "column_name", "min_valid", "eligible") == [
        ("enough", needed, True),
        ("few", needed, False),
    ]
    assert (
        collect_sorted_rows(
            correlation.compute_correlation_matrix(df, ["few", "enough"])
        )
        == []
    )
    assert collect_sorted_rows(
        correlation.compute_correlation_matrix(df, ["few", "enough", "full"])
    ) == [
        ("enough", "enough", needed, 1),
        ("enough", "full", needed, 1),
        ("full", "enough", needed, 1),
        ("full", "full", titles, 1),
    ]


def test_spearman_averages_tied_ranks(spark, as_if_large):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"a": rng.integers(0, 4, 500), "b": rng.normal(size=500)})
    pdf["b"] += pdf.a
    df = make_numeric_df(spark, a=pdf.a, b=np.exp(pdf.b))
    assert collect_sorted_rows(correlation.compute_spearman(df, ["a", "b"])) == [
        ("a", "b", 500, pytest.approx(pdf.rank().corr().a.b))
    ]


def test_trend_lines(spark):
    linear_df = trends.linear_trend(
        make_numeric_df(spark, x=[0, 2, None], y=[1, 5, 9]), "x", "y", points=3
    )
    log_df = trends.log_trend(
        make_numeric_df(spark, x=[0, 1, 100], y=[9, 1, 5]), "x", "y", points=3
    )
    assert collect_sorted_rows(linear_df) == [(0, 0, 1), (1, 1, 3), (2, 2, 5)]
    assert collect_sorted_rows(log_df) == [(0, 1, 1), (1, 10, 3), (2, 100, 5)]


@pytest.mark.parametrize(
    "fit", [trends.linear_trend, trends.log_trend, trends.robust_log_trend]
)
@pytest.mark.parametrize("xs", [[], [3], [0.3] * 50])
def test_trend_is_empty_without_two_distinct_x_values(spark, fit, xs):
    assert (
        collect_sorted_rows(
            fit(make_numeric_df(spark, x=xs, y=range(len(xs))), "x", "y")
        )
        == []
    )


@pytest.mark.parametrize(
    ("size", "noise", "blunder"),
    [(2000, 0.4, 0), (7, 30.0, 0), (2, 1.0, 0), (100, 0.4, 1e300)],
)
def test_robust_fit_is_a_stationary_point_of_the_huber_loss(
    spark, size, noise, blunder
):
    rng = np.random.default_rng(4)
    log_x = rng.uniform(0, 6, size)
    y = 5 + 0.4 * log_x + noise * rng.standard_t(2, size)
    y[0] += blunder
    ((n, intercept, slope),) = collect_sorted_rows(
        trends.robust_log_trend(make_numeric_df(spark, x=10**log_x, y=y), "x", "y")
    )
    clipped_residuals = np.clip(y - intercept - slope * log_x, -0.5, 0.5)
    assert n == size
    assert (
        clipped_residuals.mean(),
        (clipped_residuals * log_x).mean(),
    ) == pytest.approx((0, 0), abs=1e-7)
