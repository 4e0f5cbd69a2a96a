"""Resumable job that builds the full report for every saved preset.

The output contains the ``catalog`` snapshot used by the run, the ``exploration`` and
``statistics`` tables partitioned by preset, and the ``manifest`` of completed presets.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    when,
)

from celscope.jobs.catalog import CATALOG
from celscope.operators import sections
from celscope.operators.presets import PRESET_KEY, resolve_presets, select_for_presets
from celscope.sources.incremental import append_batch
from celscope.sources.publication import Publication
from celscope.sources.workspace import unit_of_work

EXPLORATION = "exploration"
STATISTICS = "statistics"
MANIFEST = "manifest"
PROFILE_TABLE = "catalog_profile"
PRESETS_PER_BATCH = 32

_MANIFEST_SCHEMA = f"{PRESET_KEY} bigint, view_name string, titles bigint, status string, has_scaling boolean, has_correlation boolean"


def run_preset_reports(
    catalog: DataFrame,
    presets: DataFrame,
    output: str,
    presets_per_wave: int = PRESETS_PER_BATCH,
) -> DataFrame:
    """Publish a report for each preset not yet in the manifest, and return the manifest.

    The catalogue is computed and stored once, so a restart reports on the same data. Presets for the
    same view are processed in batches (waves) that share catalogue scans. Each batch's reports and
    manifest rows are published atomically.
    """
    if presets_per_wave < 1:
        raise ValueError("a wave needs at least one preset")
    store = Publication(catalog.sparkSession, output)
    if not store.has(MANIFEST):
        with store.release():
            store.notes[PROFILE_TABLE] = sections.profile_catalog(
                store.replace(CATALOG, catalog)
            )
            store.declare(MANIFEST, _MANIFEST_SCHEMA)
    catalog = store.read(CATALOG)
    presets = resolve_presets(presets, catalog)

    report_builders = {
        EXPLORATION: _build_exploration_reports,
        STATISTICS: partial(_build_statistics_reports, store.notes[PROFILE_TABLE]),
    }
    for view, build_reports in report_builders.items():
        view_presets = presets.filter(col("statistics_view") == (view == STATISTICS))
        while pending_ids := _get_pending_preset_ids(
            store, view_presets, presets_per_wave
        ):
            wave = view_presets.filter(col(PRESET_KEY).isin(pending_ids))
            with unit_of_work(), store.release():
                written_df = store.append(
                    view, build_reports(catalog, wave), partition_by=[PRESET_KEY]
                )
                append_batch(store, MANIFEST, _manifest(wave, view, written_df))
    return store.read(MANIFEST)


def _get_pending_preset_ids(
    store: Publication, presets: DataFrame, limit: int
) -> list[int]:
    pending_df = presets.select(PRESET_KEY).join(
        store.read(MANIFEST), PRESET_KEY, "left_anti"
    )
    return [row[PRESET_KEY] for row in pending_df.orderBy(PRESET_KEY).take(limit)]


def _build_exploration_reports(catalog: DataFrame, wave: DataFrame) -> DataFrame:
    selections = select_for_presets(catalog, wave)
    return sections.build_exploration_sections(
        selections, catalog, col("top_n"), [PRESET_KEY, "top_n"]
    ).drop("top_n")


def _build_statistics_reports(
    profile: dict, catalog: DataFrame, wave: DataFrame
) -> DataFrame:
    # Recomputing the selections from the stored catalogue on each pass is cheaper than materializing them.
    selections = select_for_presets(catalog, wave).select(
        PRESET_KEY, *sections.STATISTICS_COLUMNS
    )
    return sections.build_statistics_sections(selections, profile, by=[PRESET_KEY])


def _manifest(wave: DataFrame, view: str, reports: DataFrame) -> DataFrame:
    """Build one manifest row per preset from the report rows that were actually written."""
    title_count_expr = (
        "if(section = 'kpi', n, 0)"
        if view == EXPLORATION
        else "if(metric = 'filtered_rows', value, 0)"
    )
    summary_df = reports.groupBy(PRESET_KEY).agg(
        F.max(expr(title_count_expr)).cast("bigint").alias("titles"),
        collect_set("section").alias("sections"),
    )

    def has_section(section: str) -> Column:
        return when(col("statistics_view"), array_contains("sections", section)).alias(
            f"has_{section}"
        )

    return wave.join(summary_df, PRESET_KEY, "left").select(
        PRESET_KEY,
        lit(view).alias("view_name"),
        coalesce("titles", lit(0)).alias("titles"),
        when(col("titles") > 0, "written").otherwise("empty").alias("status"),
        has_section("scaling"),
        has_section("correlation"),
    )
