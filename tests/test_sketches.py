"""Compare sketch estimates with exact counts on inputs that exceed the sketches' capacity."""

import numpy as np
import pytest

from celscope.operators import sketches
from tests.support import collect_sorted_rows


def test_quantile_estimates_are_within_rank_error(spark):
    df = spark.range(200_000).selectExpr(
        "exp(hash(id) / 2e8) AS tailed",
        "if(id % 4 = 0, NULL, double(id % 3)) AS tied",
        "double(NULL) AS absent",
    )
    values_pdf = df.toPandas()
    estimates = collect_sorted_rows(sketches.estimate_feature_quantiles(df, df.columns))
    assert [row[:2] for row in estimates] == [
        (feature, pct) for feature in ("tailed", "tied") for pct in sketches.PERCENTILES
    ]
    for feature, pct, n, estimate in estimates:
        assert n == values_pdf[feature].count()
        assert (values_pdf[feature] == estimate).any()
        assert (values_pdf[feature] < estimate).sum() <= (pct / 100 + 0.001) * n
        assert (values_pdf[feature] <= estimate).sum() >= (pct / 100 - 0.001) * n


def test_distinct_title_estimates_handle_gaps_in_calendar_days(spark):
    feed_df = spark.range(300_000).selectExpr(
        "array(0, 1, 6, 7, 20, NULL)[id % 6] AS day",
        "if(id % 50 = 0, NULL, day * 9000 + abs(hash(id)) % 30000) AS title_id",
        "timestamp_seconds(day * 86400 + id % 86400) AS fetched_at",
    )
    fetches_pdf = feed_df.drop("fetched_at").toPandas().dropna()
    estimates = collect_sorted_rows(sketches.estimate_distinct_titles_by_day(feed_df))
    assert len(estimates) == 5
    for day, (_, row_count, *estimated_counts) in zip([0, 1, 6, 7, 20], estimates):
        assert row_count == (fetches_pdf.day == day).sum()
        exact_counts = [
            fetches_pdf.title_id[fetches_pdf.day.between(start_day, day)].nunique()
            for start_day in (day, day - 6, 0)
        ]
        assert estimated_counts == pytest.approx(exact_counts, rel=0.03)


def test_finds_frequent_studios_in_high_cardinality_input(spark):
    num_titles = 300_000
    shares = {"Giant": 1 / 3, "Just in": 0.005, "Just out": 0.0039, "Unknown": 0.1}
    total_credits = num_titles / (1 + shares["Unknown"])
    upper_bounds = np.ceil(np.cumsum(list(shares.values())) * total_credits)
    when_clauses = " ".join(
        f"WHEN place < {bound} THEN '{name}'"
        for name, bound in zip(shares, upper_bounds)
    )
    catalog = spark.range(num_titles).selectExpr(
        f"id * 7919 % {num_titles} AS place",
        f"CASE {when_clauses} ELSE string(id) END AS name",
        "array(name, name) AS studios_list",
    )
    assert collect_sorted_rows(sketches.estimate_frequent_studios(catalog)) == [
        (
            name,
            pytest.approx(shares[name] * total_credits, abs=0.001 * total_credits),
            pytest.approx(total_credits, abs=1),
        )
        for name in ("Giant", "Just in")
    ]
    assert (
        collect_sorted_rows(sketches.estimate_frequent_studios(catalog.limit(0))) == []
    )
