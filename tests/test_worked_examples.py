"""Small test cases with expected results computed by hand, independently of both the code and the SQL statements."""

from datetime import date

import pytest

from celscope.operators import (
    breakdowns,
    fetches,
    genres,
    joins,
    presets,
    quality,
    ranks,
    selection,
    studios,
    trends,
)
from celscope.operators.selection import Filters
from tests.support import timestamp_at, make_catalog, make_df, collect_sorted_rows

CLASSIC = "Classic (Pre-2000)"
MODERN = "Modern (2011-2020)"


def make_fetch(fetch_id, title_id, hours, **overrides):
    timestamps = {
        "fetched_at": None if hours is None else timestamp_at(hours=hours),
        "received_at": timestamp_at(days=30),
    }
    return (
        {"fetch_id": fetch_id, "title_id": title_id, "removed": False}
        | timestamps
        | overrides
    )


def test_detect_snapshot_changes(spark):
    base_fields = {"title": "T", "score": "7.5", "genres": "A, B"}
    snapshot_df = make_df(
        spark,
        "title_details",
        [{"title_id": title_id} | base_fields for title_id in (1, 2, 3, 4)],
    )
    updates = [
        make_fetch(1, 1, 1, title="superseded"),
        make_fetch(2, 1, 2, title="T", score="7.50", genres="['A', 'B']", type="N/A"),
        make_fetch(3, 2, 1, title="T ", score="7.5", genres="B, A"),
        make_fetch(4, 3, 1, removed=True),
        make_fetch(5, 4, None, title="unusable"),
        make_fetch(6, 5, 1),
        make_fetch(7, 6, 1, removed=True),
    ]
    assert collect_sorted_rows(
        fetches.detect_snapshot_changes(
            snapshot_df, make_df(spark, "detail_updates", updates)
        )
    ) == [(2, "changed", ["genres", "title"]), (3, "removed", []), (5, "added", [])]


def test_daily_audience_growth(spark):
    updates = [
        make_fetch(9, 1, 1, total="10"),
        *[make_fetch(2, 1, 23, total="20", completed="5")] * 2,
        make_fetch(3, 1, 24, total="junk"),
        make_fetch(4, 1, 72, total="99"),
        make_fetch(5, 1, 72, total="0", completed="0"),
    ]
    assert collect_sorted_rows(
        fetches.compute_daily_audience_growth(make_df(spark, "stats_updates", updates))
    ) == [
        (1, date(2026, 1, 5), 2, 20, 0.25, None, None),
        (1, date(2026, 1, 8), 2, 0, None, 3, -20),
    ]


def test_feed_delays(spark):
    updates = [
        make_fetch(fetch_id, 1, 0, received_at=timestamp_at(seconds=delay))
        for fetch_id, delay in enumerate([-1, 0, 60, 61, 700_000])
    ]
    assert collect_sorted_rows(
        fetches.summarize_feed_delays(
            make_df(
                spark, "stats_updates", [*updates, updates[1], make_fetch(9, None, 0)]
            )
        )
    ) == [
        ("early", 1, 0, -1),
        ("later", 1, 0, 700_000),
        ("unusable", 1, 0, None),
        ("within a minute", 2, 1, 60),
        ("within an hour", 1, 0, 61),
    ]


def test_unmatched_keys(spark):
    details_df = make_df(
        spark, "title_details", [{"title_id": 1, "members": "1e2"}, {"title_id": 2}]
    )
    stats_df = make_df(
        spark,
        "title_stats",
        [{"title_id": 2}, {"title_id": 3, "total": "7"}, {"title_id": 4, "total": "?"}],
    )
    assert collect_sorted_rows(joins.find_unmatched_keys(details_df, stats_df)) == [
        (1, "details_only", 100),
        (3, "stats_only", 7),
        (4, "stats_only", None),
    ]


def test_catalog_cube_counts_each_title_once_when_rolling_up_genres(spark):
    titles = [
        {"type": "TV", "year": 1990, "genres": "A, B, A", "score": 6, "members": 10},
        {"year": 1990, "members": 5},
    ]
    tv_metrics = (1, 1, 6, 10)
    unknown_metrics = (1, 0, None, 5)
    total_metrics = (2, 1, 6, 15)
    expected_cells = {
        ("TV", "A"): tv_metrics,
        ("TV", "B"): tv_metrics,
        ("TV", None): tv_metrics,
        (None, "A"): tv_metrics,
        (None, "B"): tv_metrics,
        ("Unknown", "Unknown"): unknown_metrics,
        ("Unknown", None): unknown_metrics,
        (None, "Unknown"): unknown_metrics,
        (None, None): total_metrics,
    }
    cube_rows = collect_sorted_rows(
        genres.build_catalog_cube(make_catalog(spark, titles))
    )
    assert len(cube_rows) == 18
    assert set(cube_rows) == {
        (title_type, era, genre, *metrics)
        for (title_type, genre), metrics in expected_cells.items()
        for era in (CLASSIC, None)
    }


def test_genre_year_trend(spark):
    rows = [
        (1990, "A, A", 4),
        (1990, "A", 6),
        (1990, None, 9),
        (1990, "B", 1),
        (2000, "A", 8),
    ]
    catalog_df = make_catalog(
        spark, [dict(zip(("year", "genres", "score"), row)) for row in rows]
    )
    assert set(collect_sorted_rows(genres.compute_genre_year_trend(catalog_df))) == {
        ("A", 1990, 2, 5, 0.5, 2, 5),
        ("A", 2000, 1, 8, 1, 1.5, 6.5),
        ("B", 1990, 1, 1, 0.25, 1, 1),
    }


def test_genre_theme_affinity(spark):
    """Of the five titles, two have genre A, two have genre B and four have theme X."""
    rows = [
        ("A, A", "X", 6),
        ("A, B", "X, X", 8),
        ("B", None, 1),
        (None, "X", 1),
        (None, "X", 1),
    ]
    catalog_df = make_catalog(
        spark, [dict(zip(("genres", "themes", "score"), row)) for row in rows]
    )
    assert collect_sorted_rows(genres.compute_genre_theme_affinity(catalog_df)) == [
        ("A", "X", 2, 7, 10 / 8),
        ("B", "X", 1, 8, 5 / 8),
    ]


def test_studio_scorecard(spark):
    rows = [
        ("A, A", 2001, 9, 1),
        ("B, A", 1999, 9, 0),
        ("A", None, 5, 3),
        ("A", 2005, 1, None),
    ]
    rows += [("Unknown, C", 2010, None, 7)]
    catalog_df = make_catalog(
        spark,
        [dict(zip(("studios", "year", "score", "scored_by"), row)) for row in rows],
    )
    assert collect_sorted_rows(studios.build_studio_scorecard(catalog_df)) == [
        ("A", 4, 3, 1999, 2005, 6, 7, 6, 0),
        ("B", 1, 1, 1999, 1999, 9, 9, None, 1),
        ("C", 1, 0, 2010, 2010, None, None, None, None),
    ]


def test_recompute_ranks_gives_ties_equal_rank_and_leaves_gaps(spark):
    rows = [
        ("7.5", 1, 10, None),
        ("7.50", 5, None, 1),
        ("6", 1, 30, 4),
        (None, 2, 20, 1),
    ]
    catalog_df = make_catalog(
        spark,
        [dict(zip(("score", "rank", "members", "popularity"), row)) for row in rows],
    )
    assert collect_sorted_rows(ranks.recompute_ranks(catalog_df)) == [
        (0, 1, 3, 0, None),
        (1, 1, None, 4, None),
        (2, 3, 1, -2, 3),
        (3, None, 2, None, -1),
    ]


def test_trend_outperformers(spark):
    """The fit passes through the mean scores: 5 at 10 members and 7 at 1,000. Nine movies are too few to fit a trend."""
    points = (
        [(10, score) for score in (3, 4, 5, 5, 8)]
        + [(1000, score) for score in (4, 7, 7, 8, 9)]
        + [(0, 10)]
    )
    tv_titles = [
        {"type": "TV", "members": members, "score": score} for members, score in points
    ]
    movies = [title | {"type": "Movie"} for title in tv_titles[:9]]
    ranked_df = trends.find_trend_outperformers(
        make_catalog(spark, tv_titles + movies), top_n=4
    )
    expected_low = pytest.approx(5)
    expected_high = pytest.approx(7)
    assert collect_sorted_rows(ranked_df, "position", "title_id", "expected_score") == [
        (1, 4, expected_low),
        (2, 9, expected_high),
        (3, 8, expected_high),
        (4, 2, expected_low),
    ]


def test_facet_counts_exclude_only_their_own_filter(spark):
    rows = [
        ("TV", "A, A", 8),
        ("TV", "B", 8),
        ("Movie", "A", 8),
        ("Movie", "B", 8),
        (None, "A", 8),
        ("TV", "A", 2),
    ]
    catalog_df = make_catalog(
        spark, [dict(zip(("type", "genres", "score"), row), year=2000) for row in rows]
    )
    preset = {
        "preset_id": 1,
        "score_lo": 5,
        "selected_type": "TV",
        "selected_genres": ["A"],
    }
    presets_df = make_df(spark, "filter_presets", [preset])
    assert collect_sorted_rows(
        presets.compute_facet_counts(
            catalog_df, presets.resolve_presets(presets_df, catalog_df)
        )
    ) == [
        (1, "genre", "A", 1),
        (1, "genre", "B", 1),
        (1, "type", "Movie", 1),
        (1, "type", "TV", 1),
    ]


def test_top_tier_by_era(spark):
    rows = [
        (1990, "X, BONES", 8, 100, 25),
        *[(1990, "Bones 2", 5, 10, 5)] * 2,
        (1990, None, 2, 0, 1),
    ]
    rows += [(2011, None, 3, None, 1)]
    catalog_df = make_catalog(
        spark,
        [
            dict(zip(("year", "studios", "score", "members", "favorites"), row))
            for row in rows
        ],
    )
    assert collect_sorted_rows(breakdowns.summarize_top_tier_by_era(catalog_df)) == [
        (CLASSIC, 0, 3, 0.75, 4, 20 / 3, 0.5),
        (CLASSIC, 1, 1, 0.25, 8, 100, 0.25),
        (MODERN, 0, 1, 1, 3, None, None),
    ]


def test_retention_by_watch_time(spark):
    """Five TV episodes total exactly two hours of watch time, and two movie episodes total three hours."""
    titles = [
        {
            "type": "TV",
            "episodes": 5,
            "completed": 2,
            "plan_to_watch": 1,
            "dropped": 1,
            "total": 4,
        },
        {"type": "Movie", "episodes": 1, "completed": 8, "dropped": 0, "total": 8},
        {"type": "Movie", "episodes": 2, "completed": 1, "total": 0},
        {"episodes": 0, "completed": 3, "total": 2},
    ]
    assert collect_sorted_rows(
        breakdowns.summarize_retention_by_watch_time(make_catalog(spark, titles))
    ) == [
        ("Quick Watch (< 2h)", 2, 0.75, 0.25, 0.125),
        ("Unknown", 1, 1.5, None, None),
        ("Weekend Watch (2-5h)", 1, None, None, None),
    ]


def test_spelling_variants(spark):
    titles = [
        {"type": "tv", "genres": "Sci Fi, scifi, scifi"},
        {"type": "tv", "studios": "TV"},
        {"type": "TV"},
    ]
    variants_df = quality.find_spelling_variants(make_catalog(spark, titles))
    assert collect_sorted_rows(
        variants_df, "kind", "variant", "titles", "usual", "usual_titles"
    ) == [("genre", "scifi", 1, "Sci Fi", 1), ("type", "TV", 1, "tv", 2)]


def test_selection_funnel_counts_each_title_under_its_first_failed_filter(spark):
    passing_title = {"type": "TV", "score": 7, "year": 2005, "genres": "A"}
    overrides = [
        {},
        {"type": None, "score": 1},
        {"score": None},
        {"score": 1, "year": 1},
    ]
    overrides += [{"year": None}, {"year": 1}, {"genres": "a"}, {}]
    catalog_df = make_catalog(
        spark,
        [
            passing_title | override | {"members": 2**n}
            for n, override in enumerate(overrides)
        ],
    )
    filters = Filters(
        score_lo=5, year_lo=2000, selected_type="TV", selected_genres=["A"]
    )
    assert collect_sorted_rows(
        selection.compute_selection_funnel(catalog_df, filters)
    ) == [
        ("other genres", 1, 64),
        ("other type", 1, 2),
        ("score out of range", 1, 8),
        ("selected", 2, 129),
        ("undated", 1, 16),
        ("unscored", 1, 4),
        ("year out of range", 1, 32),
    ]
