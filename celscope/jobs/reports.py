"""Publish the exploration report, statistics report and explorer export for one set of filters."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from celscope import rules
from celscope.errors import InputError
from celscope.operators import sections
from celscope.operators.selection import (
    Filters,
    search_and_select_columns,
    select_titles,
)
from celscope.sources.publication import Publication, publish_table
from celscope.sources.workspace import materialize

REPORT, EXPORT = "report", "export"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A published report and the names of any sections skipped for insufficient data."""

    rows: DataFrame
    skipped: Sequence[str]
    empty_selection: bool


def exploration_report(
    catalog: DataFrame,
    output: str,
    filters: Filters = Filters(),
    top_n: int = rules.TOP_N,
) -> Report:
    """Publish the selection's KPIs, breakdowns, rankings and yearly trend."""
    filters = filters.resolved(catalog)
    report_df = sections.build_exploration_sections(
        select_titles(catalog, filters), catalog, top_n
    )
    return _publish_report(
        report_df,
        output,
        sections.EXPLORATION_SECTIONS,
        asdict(filters) | {"top_n": top_n},
    )


def statistics_report(
    catalog: DataFrame,
    output: str,
    filters: Filters = Filters(),
    scaling_feature: str = "score",
) -> Report:
    """Publish the shape, missing values, score distribution, scaling check and correlations."""
    if scaling_feature not in rules.SCALING_FEATURES:
        raise InputError(
            f"the scaling feature must be one of {', '.join(rules.SCALING_FEATURES)}"
        )
    filters = filters.resolved(catalog)
    selection = materialize(
        select_titles(catalog, filters).select(*sections.STATISTICS_COLUMNS)
    )
    report_df = sections.build_statistics_sections(
        selection, sections.profile_catalog(catalog), scaling_feature
    )
    return _publish_report(
        report_df,
        output,
        sections.STATISTICS_SECTIONS,
        asdict(filters) | {"scaling_feature": scaling_feature},
    )


def export_titles(
    catalog: DataFrame,
    output: str,
    filters: Filters = Filters(),
    pattern: str = "",
    columns: Sequence[str] = rules.EXPLORER_COLUMNS,
) -> DataFrame:
    """Publish every selected title that matches the pattern. An invalid pattern or column fails before writing."""
    return publish_table(
        search_and_select_columns(select_titles(catalog, filters), pattern, columns),
        output,
        EXPORT,
    )


def _publish_report(
    report_df: DataFrame, output: str, expected_sections: Sequence[str], settings: dict
) -> Report:
    """Overwrite the report, partitioned by section, and record its settings and skipped sections as metadata."""
    store = Publication(report_df.sparkSession, output)
    with store.release():
        written_df = store.replace(REPORT, report_df, partition_by=["section"])
        written_sections = {
            row.section for row in written_df.select("section").distinct().collect()
        }
        skipped_sections = [
            name for name in expected_sections if name not in written_sections
        ]
        store.notes = {
            "settings": settings,
            "skipped_sections": skipped_sections,
            "empty_selection": not written_sections,
        }
    if not written_sections:
        _log.warning("No title passes the filters; the report at %s is empty", output)
    elif skipped_sections:
        _log.warning(
            "Too little data for these sections of %s: %s",
            output,
            ", ".join(skipped_sections),
        )
    return Report(written_df, skipped_sections, empty_selection=not written_sections)
