"""DuckDB SQL equivalents of the queries, written independently of the Spark code.

They serve as executable documentation and as reference implementations for the tests. No job depends on them.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

# Shared CTEs in dependency order. Each maps to the file under ``shared`` that defines it
# and the table substituted for the ``input_rows`` placeholder in that file.
_SHARED_CTES = {
    "missing_markers": ("missing_markers", None),
    "delivered_files": ("delivered_files", None),
    "delivered_records": ("delivered_records", None),
    "delivery_verdicts": ("delivery_verdicts", None),
    "delivered_details": ("enriched_details", "delivered_records"),
    "delivered_stats": ("enriched_stats", "delivered_records"),
    "delivered_catalog": ("delivered_catalog", None),
    "all_titles": ("enriched_details", "title_details"),
    "all_stats": ("enriched_stats", "title_stats"),
    "detail_feed": ("enriched_details", "detail_updates"),
    "stats_feed": ("enriched_stats", "stats_updates"),
    "detail_fetches": ("usable_fetches", "detail_feed"),
    "stats_fetches": ("usable_fetches", "stats_feed"),
    "current_details": ("current_details", None),
    "current_stats": ("current_stats", None),
    "whole_catalog": ("whole_catalog", None),
    "default_bounds": ("default_bounds", None),
    "selected_titles": ("selected_titles", None),
    "complete_features": ("complete_features", None),
    "scaled_values": ("scaled_values", None),
    "resolved_presets": ("resolved_presets", None),
    "preset_titles": ("preset_titles", None),
    "missing_shares": ("missing_shares", None),
    "selected_values": ("selected_values", None),
    "genre_members": ("genre_members", None),
    "selected_histograms": ("histograms", "selected_values"),
    "selected_boxes": ("boxes", "selected_values"),
    "genre_boxes": ("boxes", "genre_members"),
    "measured_values": ("measured_values", None),
    "measure_coverage": ("measure_coverage", None),
    "measure_correlations": ("measure_correlations", None),
}


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL equivalent."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def build_equivalent_sql(query_name: str) -> str:
    """Build a self-contained SQL statement. The input tables must be registered as views under their own names."""
    body = _read_sql_file(query_name)
    ctes = []
    for name, (file, source_table) in reversed(_SHARED_CTES.items()):
        if re.search(rf"\b{name}\b", "\n".join([body, *ctes])):
            ctes.insert(
                0,
                f"{name} AS (\n{_read_sql_file(f'shared/{file}').replace('input_rows', source_table or '')})",
            )
    with_clause = "WITH " + ",\n".join(ctes) if ctes else ""
    return f"{with_clause}\nSELECT * FROM (\n{body})"


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
