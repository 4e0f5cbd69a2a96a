import pytest
from pyspark.sql.functions import lit

from celscope.errors import DuplicateKeyError
from celscope.operators import joins, quality
from celscope.operators.enrich import enrich_catalog, enrich_details
from celscope.rules import FeatureRules
from celscope.schema import CATALOG_COLUMNS
from tests.support import make_catalog, make_df, collect_sorted_rows


def collect_derived_columns(spark, rows, *columns):
    return [
        row[1:] if len(columns) > 1 else row[1]
        for row in collect_sorted_rows(make_catalog(spark, rows), "title_id", *columns)
    ]


def test_catalog_columns_match_declared_schema(spark):
    assert tuple(make_catalog(spark, [{}]).columns) == CATALOG_COLUMNS
    assert len(CATALOG_COLUMNS) == 41


def test_year_takes_precedence_over_start_date(spark):
    rows = [
        {"year": 2005, "start_date": "1999-01-01"},
        {"year": "?", "start_date": "1999-01-01"},
        {"start_date": "2001-02-30"},
    ]
    assert collect_derived_columns(spark, rows, "year_clean") == [2005, 1999, None]


def test_era_and_age_boundary_values(spark):
    rows = [
        {"year": year, "members": 52}
        for year in (1999.5, 2000, 2010, 2010.5, 2020, 2025, 2026, None)
    ]
    assert collect_derived_columns(
        spark, rows, "release_era", "age_years", "popularity_to_age_ratio"
    ) == [
        ("Classic (Pre-2000)", 26.5, 52 / 26.5),
        ("Golden Age (2000-2010)", 26, 2),
        ("Golden Age (2000-2010)", 16, 3.25),
        ("Modern (2011-2020)", 15.5, 52 / 15.5),
        ("Modern (2011-2020)", 6, 52 / 6),
        ("Current (2021+)", 1, 52),
        ("Current (2021+)", None, None),
        ("Unknown", None, None),
    ]


def test_feature_rules_can_be_overridden(spark):
    title = {
        "title_id": 1,
        "start_date": "Apr 3, 2026",
        "source": "Visual novel",
        "type": "TV",
        "studios": "Ours",
    }
    rules = FeatureRules(
        current_year=2030,
        date_formats=["MMM d, yyyy"],
        top_tier_studios=["OURS"],
        source_keywords={"Game": ["visual novel"]},
        episode_minutes={"TV": 45},
    )
    enriched_df = enrich_details(make_df(spark, "title_details", [title]), rules)
    columns = ("age_years", "top_tier_studio_flag", "source_class", "est_duration_min")
    assert collect_sorted_rows(enriched_df, *columns) == [(4, 1, "Game", 45)]


def test_ratios_are_unclamped_and_null_unless_finite(spark):
    cases = [
        (5, 10),
        (0, 10),
        (20, 10),
        (-1, 10),
        (5, 0),
        (0, 0),
        (5, None),
        (1e308, 1e-308),
    ]
    rows = [
        {
            "favorites": numerator,
            "members": denominator,
            "dropped": numerator,
            "total": denominator,
        }
        for numerator, denominator in cases
    ]
    expected = [0.5, 0, 2, -0.1, None, None, None, None]
    assert collect_derived_columns(
        spark, rows, "engagement_ratio", "drop_rate"
    ) == list(zip(expected, expected))


def test_source_class_uses_first_matching_rule(spark):
    cases = {
        "Visual novel": "Printed Text",
        "Picture book": "Printed Text",
        "Original game": "Digital/Game",
        " ORIGINAL ": "Original",
        "Radioplay": "Other Media",
        "Unknown": "Other",
        "N/A": "Unknown",
    }
    assert collect_derived_columns(
        spark, [{"source": source} for source in cases], "source_class"
    ) == list(cases.values())


def test_primary_studio_and_top_tier_flag(spark):
    rows = [
        {"studios": studios} for studios in (["X", "mappa"], ["Bones Film"], [], None)
    ]
    expected = [("X", 1), ("Bones Film", 0), ("Unknown", 0), ("Unknown", 0)]
    assert (
        collect_derived_columns(spark, rows, "primary_studio", "top_tier_studio_flag")
        == expected
    )


def test_watch_time_buckets_include_upper_bound(spark):
    cases = [
        ("TV", 5),
        ("OVA", 12),
        ("Special", 39),
        ("TV", 125),
        ("movie", 130),
        ("Movie", 0),
        (None, -5),
        ("TV", 1e308),
    ]
    rows = [
        {"type": title_type, "episodes": episodes} for title_type, episodes in cases
    ]
    assert collect_derived_columns(
        spark, rows, "total_watch_time_hours", "binge_category"
    ) == [
        (2, "Quick Watch (< 2h)"),
        (5, "Weekend Watch (2-5h)"),
        (13, "Week Binge (5-13h)"),
        (50, "Standard Series (13-50h)"),
        (52, "Long Commitment (50+ h)"),
        (0, "Unknown"),
        (-2, "Unknown"),
        (None, "Unknown"),
    ]


def test_accepts_already_typed_columns(spark):
    typed_columns = {
        "score": lit(float("nan")),
        "members": lit(10**7),
        "genres": lit([" A, B ", ""]),
    }
    details_df = make_df(spark, "title_details", [{"title_id": 1}]).withColumns(
        typed_columns
    )
    assert collect_sorted_rows(
        enrich_details(details_df), "score", "members", "genres_list"
    ) == [(None, 1e7, ["A, B"])]


def test_join_keeps_all_details_and_matches_null_keys(spark):
    details_df = make_df(
        spark, "title_id bigint, note string", [(1, "one"), (2, "two"), (None, "none")]
    )
    stats_df = make_df(
        spark, "title_id bigint, note string", [(1, "a"), (3, "b"), (None, "c")]
    )
    joined_df = joins.join_one_to_one(details_df, stats_df)
    assert joined_df.columns == ["title_id", "note_x", "note_y"]
    assert collect_sorted_rows(joined_df) == [
        (None, "none", "c"),
        (1, "one", "a"),
        (2, "two", None),
    ]


@pytest.mark.parametrize(
    ("left", "right", "message"),
    [
        ([1, 1], [1], "details has 1 in 2 rows"),
        ([1], [9, 9], "stats has 9 in 2"),
        ([None, None], [], "details has None"),
    ],
)
def test_duplicate_join_key_raises_even_if_unmatched(spark, left, right, message):
    details_df = make_df(spark, "title_details", [{"title_id": key} for key in left])
    stats_df = make_df(spark, "title_stats", [{"title_id": key} for key in right])
    with pytest.raises(DuplicateKeyError, match=message):
        enrich_catalog(details_df, stats_df)


def test_parse_quality_breaks_ties_by_code_point_and_includes_empty_tables(spark):
    # Synthetic data with intentionally unparseable values.
    populated_df = make_df(
        spark,
        "total string",
        [(value,) for value in ("b", "a", "b", "a", "B", "N/A", None, "3")],
    )
    report_df = quality.profile_parse_quality(
        {"full": populated_df, "empty": populated_df.limit(0)}
    )
    assert collect_sorted_rows(report_df) == [
        ("empty", "total", 0, 0, 0, None),
        ("full", "total", 2, 5, 1, "a"),
    ]


def test_audit_skips_rules_with_null_operands(spark):
    status_counts = {
        "watching": 1,
        "completed": 1,
        "on_hold": 1,
        "dropped": 1,
        "plan_to_watch": 1,
    }
    rows = [
        status_counts | {"total": 5.25},
        status_counts | {"total": 5.5},
        status_counts | {"total": 9, "on_hold": None, "scored_by": 4},
        {"members": -2, "favorites": -1},
    ]
    assert collect_sorted_rows(
        quality.audit_audience_counts(make_catalog(spark, rows))
    ) == [
        (1, "total_mismatch", 5.5, 5),
        (3, "favorites_over_members", -1, -2),
        (3, "negative_count", -2, 0),
    ]
