import statistics

import pytest
from pyspark.sql.functions import desc, lit

from celscope.errors import InputError, InvalidPatternError
from celscope.operators import breakdowns, presets, sampling, selection
from celscope.operators.selection import Filters
from celscope.plans import exploration, inputs
from tests.support import make_catalog, make_df, collect_sorted_rows


def keys(df):
    return [title_id for (title_id,) in collect_sorted_rows(df, "title_id")]


def test_rounded_default_score_range_can_exclude_extreme_scores(spark):
    catalog = make_catalog(
        spark, [{"score": score, "year": 2000} for score in (1.86, 5.0, 9.34, None)]
    )
    assert collect_sorted_rows(selection.compute_filter_bounds(catalog)) == [
        (1.9, 9.3, 2000, 2000)
    ]
    assert keys(selection.select_titles(catalog)) == [1]


@pytest.mark.parametrize(
    ("rows", "bounds"),
    [
        ([{}], (0, 10, 1960, 2026)),
        (
            [{"score": 1.85}, {"score": 8.35}, {"year": -1.5}, {"year": 2020.9}],
            (1.9, 8.4, -1, 2020),
        ),
        ([{"year": 1e300}, {"year": 1}], (0, 10, 1, 2**63 - 1024)),
    ],
)
def test_compute_filter_bounds(spark, rows, bounds):
    assert collect_sorted_rows(
        selection.compute_filter_bounds(make_catalog(spark, rows))
    ) == [bounds]


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        (Filters(), [0, 1, 2]),
        (Filters(score_lo=7, score_hi=8), [1, 2]),
        (Filters(year_hi=2005, include_unscored=True), [0, 1, 3]),
        (Filters(year_lo=2010, include_unknown_year=True), [2, 4]),
        (Filters(score_lo=8, score_hi=6, include_unscored=True), [3]),
        (Filters(selected_type="TV"), [0]),
        (Filters(selected_genres=["B", "C", "B"]), [0]),
    ],
)
def test_select_titles_applies_filters(spark, filters, expected):
    rows = [
        {"score": 6, "year": 2000, "type": "TV", "genres": ["A", "B", "C"]},
        {"score": 7, "year": 2005, "type": "tv", "genres": ["b"]},
        {"score": 8, "year": 2010},
        {"year": 2001},
        {"score": 7},
    ]
    assert keys(selection.select_titles(make_catalog(spark, rows), filters)) == expected


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("dr.", [0, 1]),
        ("étoile", [2]),
        ("ЗВЕЗДА", [4]),
        ("^moon|star$", []),
        (r"^\w+$", [1, 2, 3, 4]),
        ("", [0, 1, 2, 3, 4, 5, 6]),
    ],
)
def test_search_titles_matches_case_insensitive_regex(spark, pattern, expected):
    titles = ["Dr. Moon", "Drum", "ÉTOILE", "etoile", "Звезда", "star\nmoon", None]
    catalog = make_catalog(spark, [{"title": title} for title in titles])
    assert keys(selection.search_titles(catalog, pattern)) == expected


def test_search_selects_requested_columns_and_rejects_invalid_input(spark):
    catalog = make_catalog(spark, [{}])
    assert selection.search_and_select_columns(
        catalog, columns=["score", "title_id"]
    ).columns == ["title_id", "score"]
    assert (
        selection.search_and_select_columns(catalog, columns=[]).columns
        == catalog.columns
    )
    with pytest.raises(InputError, match="no column nope"):
        selection.search_and_select_columns(catalog, columns=["nope"])
    with pytest.raises(InvalidPatternError, match="Unclosed group"):
        selection.search_and_select_columns(catalog, "(recap")


def test_saved_searches_use_standard_java_regex_semantics(spark):
    titles = ["Dr\r\nx", "moon\r\n", "\N{FULLWIDTH DIGIT ONE}", "ÉTOILE"]
    catalog = make_catalog(
        spark, [{"title": title, "score": 5, "year": 2000} for title in titles]
    )
    preset_rows = [
        {"preset_id": n, "search_text": text}
        for n, text in enumerate(["dr.", "moon$", r"\d", "étoile"])
    ]
    resolved_df = presets.resolve_presets(
        make_df(spark, "filter_presets", preset_rows), catalog
    )
    assert collect_sorted_rows(
        presets.summarize_title_searches(catalog, resolved_df), "preset_id", "hits"
    ) == [(0, 0), (1, 1), (2, 0), (3, 1)]


def test_search_summary_handles_many_saved_searches(spark):
    catalog = make_catalog(
        spark,
        [{"title": "a" * length, "score": 7, "year": 2000} for length in range(1, 101)],
    )
    catalog = catalog.withColumn("status", lit("an extra column of the input"))
    preset_rows = [
        {"preset_id": length, "search_text": f"A{{{length}}}"}
        for length in range(1, 101)
    ]
    resolved_df = presets.resolve_presets(
        make_df(
            spark,
            "filter_presets",
            [{"preset_id": 0, "search_text": "*"}, *preset_rows],
        ),
        catalog,
    )
    expected = [
        (0, "invalid", 100, None),
        *((length, "searched", 100, 101 - length) for length in range(1, 101)),
    ]
    assert (
        collect_sorted_rows(presets.summarize_title_searches(catalog, resolved_df))
        == expected
    )


def test_top_studios_requires_ten_scored_titles_as_primary_studio(spark):
    rows = [
        *[{"studios": ["Ten", "Second"], "score": 5}] * 10,
        *[{"studios": ["Nine"], "score": score} for score in [9] * 9 + [None]],
        *[{"studios": ["Unknown"], "score": 9}] * 10,
    ]
    assert collect_sorted_rows(breakdowns.top_studios(make_catalog(spark, rows))) == [
        ("Ten", 10, 5, 1)
    ]


def test_top_genres_counts_duplicates_and_breaks_ties_by_name(spark):
    catalog = make_catalog(spark, [{"genres": ["Z", "Z"]}, {"genres": ["a", "B"]}, {}])
    assert collect_sorted_rows(breakdowns.top_genres(catalog, top_n=2)) == [
        ("B", 1, 2),
        ("Z", 2, 1),
    ]


def test_moving_average_spans_observed_years_and_skips_nulls(spark):
    rows = [
        {"year": year, "score": score}
        for year, score in [(1990, 6), (1991, None), (1995, 8), (2000, 10), (None, 1)]
    ]
    trend_df = breakdowns.yearly_trend(make_catalog(spark, rows))
    assert collect_sorted_rows(trend_df, "year_clean", "avg_score_ma3") == [
        (1990, 6),
        (1991, 6),
        (1995, 7),
        (2000, 9),
    ]


def test_density_bins_are_exact_at_powers_of_two(spark):
    rows = [
        {"members": members, "score": 7.25} for members in (0.5, 8, 2**29, 2**52 - 1, 0)
    ]
    density_df = breakdowns.compute_score_members_density(make_catalog(spark, rows))
    assert collect_sorted_rows(density_df, "members_band", "score_band") == [
        (-1, 7.25),
        (3, 7.25),
        (29, 7.25),
        (51, 7.25),
    ]


def test_sample_depends_on_seed_but_not_on_partitioning_or_row_order(spark):
    titles_df = spark.range(5000).toDF("title_id")
    sampled_ids = keys(sampling.sample_titles(titles_df, 100))
    assert len(set(sampled_ids)) == 100
    assert (
        keys(
            sampling.sample_titles(
                titles_df.orderBy(desc("title_id")).repartition(7), 100
            )
        )
        == sampled_ids
    )
    assert keys(sampling.sample_titles(titles_df, 100, seed=1)) != sampled_ids


def test_sample_of_small_selection_returns_all_eligible_rows(spark):
    catalog = make_catalog(
        spark, [{"score": 5, "members": members} for members in (0, 1, 2, None)]
    )
    assert keys(
        sampling.sample_for_scatter_plot(catalog, "members", log_axis=True)
    ) == [1, 2]


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        (exploration.sample_score_members, "members > 0"),
        (exploration.sample_score_completion, "completion_ratio IS NOT NULL"),
    ],
)
def test_samples_are_representative_of_eligible_titles(
    spark, data_root, query, condition
):
    data_dir = str(data_root / "sf0.01")
    sample_df = query(spark, data_dir)
    sampled_rows = collect_sorted_rows(sample_df)
    eligible_rows = collect_sorted_rows(
        inputs.load_selected_catalog(spark, data_dir)
        .filter(condition)
        .select(sample_df.columns)
    )
    assert len(set(sampled_rows)) == 2000
    assert set(sampled_rows) <= set(eligible_rows)
    scores = [row[-1] for row in eligible_rows]
    assert abs(
        statistics.mean(row[-1] for row in sampled_rows) - statistics.mean(scores)
    ) < 0.08 * statistics.stdev(scores)
