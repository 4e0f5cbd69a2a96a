"""Column names and schema definitions for the input tables and the enriched catalogue."""

from collections.abc import Iterable

KEY = "title_id"

# Raw string columns of the two inputs, in file order.
DETAIL_COLUMNS = (
    "title",
    "type",
    "source",
    "start_date",
    "year",
    "score",
    "scored_by",
    "members",
    "favorites",
    "rank",
    "popularity",
    "episodes",
    "genres",
    "studios",
    "themes",
)
STATUS_COLUMNS = ("watching", "completed", "on_hold", "dropped", "plan_to_watch")
STATS_COLUMNS = (*STATUS_COLUMNS, "total")
COLUMNS_BY_SIDE = {"details": DETAIL_COLUMNS, "stats": STATS_COLUMNS}

# No feature depends on these columns, so input files may omit them.
OPTIONAL_COLUMNS = ("on_hold",)

# Columns parsed as arrays or numbers. All others remain strings.
LIST_COLUMNS = ("genres", "studios", "themes")
DETAIL_NUMERIC_COLUMNS = (
    "score",
    "scored_by",
    "rank",
    "popularity",
    "members",
    "favorites",
    "episodes",
    "year",
)
NUMERIC_COLUMNS = (*DETAIL_NUMERIC_COLUMNS, *STATS_COLUMNS)

DERIVED_COLUMNS = (
    "year_clean",
    "genres_list",
    "studios_list",
    "themes_list",
    "genre_count",
    "primary_studio",
    "engagement_ratio",
    "hype_vs_action_ratio",
    "completion_ratio",
    "backlog_ratio",
    "drop_rate",
    "release_era",
    "age_years",
    "popularity_to_age_ratio",
    "source_class",
    "top_tier_studio_flag",
    "est_duration_min",
    "total_watch_time_hours",
    "binge_category",
)
CATALOG_COLUMNS = (KEY, *DETAIL_COLUMNS, *STATS_COLUMNS, *DERIVED_COLUMNS)

# Sort key for a title's fetches. The greatest value identifies the latest fetch.
FETCH_ORDER = ("fetched_at", "fetch_id")


def _string_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


_FETCH_COLUMNS_DDL = (
    f"fetch_id bigint, {KEY} bigint, fetched_at timestamp, received_at timestamp"
)

TABLE_SCHEMAS = {
    "title_details": f"{KEY} bigint, {_string_columns_ddl(DETAIL_COLUMNS)}",
    "title_stats": f"{KEY} bigint, {_string_columns_ddl(STATS_COLUMNS)}",
    "detail_updates": f"{_FETCH_COLUMNS_DDL}, removed boolean, {_string_columns_ddl(DETAIL_COLUMNS)}",
    "stats_updates": f"{_FETCH_COLUMNS_DDL}, {_string_columns_ddl(STATS_COLUMNS)}",
    "csv_deliveries": "delivery_id bigint, received_at timestamp, details_csv string, stats_csv string",
    "filter_presets": (
        "preset_id bigint, score_lo double, score_hi double, year_lo int, year_hi int, "
        "include_unscored boolean, include_unknown_year boolean, selected_type string, "
        "selected_genres array<string>, top_n int, search_text string, statistics_view boolean"
    ),
}


def required_columns(side: str) -> list[str]:
    """Return the required header columns for a details or stats file."""
    return [
        KEY,
        *(name for name in COLUMNS_BY_SIDE[side] if name not in OPTIONAL_COLUMNS),
    ]
