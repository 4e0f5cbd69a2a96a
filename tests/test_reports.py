from dataclasses import asdict

import pytest
from pyspark.sql.functions import udf

from celscope.errors import InputError, InvalidPatternError
from celscope.jobs import preset_reports, reports
from celscope.operators import sections
from celscope.operators.selection import Filters
from celscope.sources.publication import Publication
from celscope.sources.workspace import materialize
from tests.support import (
    Stop,
    assert_same_rows,
    make_catalog,
    make_df,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [
        {
            "title": f"Title {n}" if n % 10 else None,
            "type": "Movie" if n < 10 else "TV",
            "score": 5 + n % 37 / 10 if n % 8 else None,
            "year": 1995 + n % 30,
            "members": 10 + n * n,
            "favorites": n % 7,
            "episodes": None if n < 10 else 1 + n % 13,
            "genres": [f"G{n % 4}", f"G{n % 7}"],
            "studios": [f"S{n % 5}"],
            "completed": n,
            "dropped": n % 3,
            "total": 200,
        }
        for n in range(120)
    ]
    return materialize(make_catalog(spark, rows))


def test_rerun_overwrites_entire_exploration_report(spark, catalog, output):
    full_report = reports.exploration_report(catalog, output, top_n=3)
    assert (full_report.skipped, full_report.empty_selection) == ([], False)
    assert collect_sorted_rows(full_report.rows.groupBy("section").count()) == [
        ("era", 4),
        ("genre", 3),
        ("kpi", 1),
        ("source", 1),
        ("studio", 3),
        ("type", 2),
        ("year", 30),
    ]

    movie_report = reports.exploration_report(
        catalog, output, Filters(selected_type="Movie", include_unscored=True)
    )
    published_df = Publication(spark, output).read(reports.REPORT)
    assert movie_report.skipped == ["studio"]
    assert collect_sorted_rows(
        published_df.filter("section IN ('kpi', 'studio')"),
        "label",
        "n",
        "available_genres",
    ) == [("All", 10, 7)]


def test_statistics_report_records_and_logs_skipped_sections(
    spark, catalog, output, caplog
):
    report = reports.statistics_report(catalog, output, Filters(selected_type="Movie"))
    assert (
        report.skipped
        == Publication(spark, output).notes["skipped_sections"]
        == ["scaling", "correlation"]
    )
    assert "scaling, correlation" in caplog.text
    assert collect_sorted_rows(
        report.rows.filter("section = 'shape'"), "metric", "value"
    ) == [("columns", 41), ("filtered_rows", 8), ("rows", 120)]


def test_statistics_report_uses_and_validates_scaling_feature(catalog, output):
    report = reports.statistics_report(catalog, output, scaling_feature="drop_rate")
    ((mean,),) = collect_sorted_rows(
        report.rows.filter("item = 'Original' AND metric = 'mean'"), "value"
    )
    assert mean == pytest.approx(0.005, abs=0.0003)
    with pytest.raises(InputError):
        reports.statistics_report(catalog, output, scaling_feature="title")


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (reports.exploration_report, sections.EXPLORATION_SECTIONS),
        (reports.statistics_report, sections.STATISTICS_SECTIONS),
    ],
)
def test_empty_selection_is_reported_and_does_not_fail(catalog, output, job, expected):
    report = job(catalog, output, Filters(selected_genres=["Western"]))
    assert (report.empty_selection, report.skipped, report.rows.count()) == (
        True,
        list(expected),
        0,
    )


def test_export_validates_pattern_and_writes_matching_titles(catalog, tmp_path, output):
    with pytest.raises(InvalidPatternError):
        reports.export_titles(catalog, output, pattern="(")
    assert not list(tmp_path.iterdir())

    match_all_filters = Filters(include_unscored=True)
    assert_same_rows(
        reports.export_titles(catalog, output, match_all_filters, columns=[]), catalog
    )
    assert collect_sorted_rows(
        reports.export_titles(catalog, output, match_all_filters, "TLE 11?$", ["title"])
    ) == [(1, "Title 1"), (11, "Title 11")]


def test_preset_run_resumes_after_failure_and_matches_standalone_reports(
    spark, catalog, tmp_path, output, monkeypatch
):
    exploration_filters = Filters(
        score_lo=6.0, include_unscored=True, selected_genres=["G1", "G2"]
    )
    statistics_filters = Filters(year_lo=2001, selected_type="TV")
    presets_df = make_df(
        spark,
        "filter_presets",
        [
            asdict(exploration_filters) | {"preset_id": 1, "top_n": 2},
            {"preset_id": 2, "selected_type": "OVA", "statistics_view": True},
            {"preset_id": 3, "selected_type": "Movie", "statistics_view": True},
            asdict(statistics_filters) | {"preset_id": 4, "statistics_view": True},
        ],
    )
    build_manifest = preset_reports._manifest

    def fail_on_last_batch(batch_df, view, written):
        if collect_sorted_rows(batch_df, "preset_id") == [(4,)]:
            raise Stop
        return build_manifest(batch_df, view, written)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(preset_reports, "_manifest", fail_on_last_batch)
        preset_reports.run_preset_reports(
            catalog, presets_df, output, presets_per_wave=2
        )
    partial_store = Publication(spark, output)
    assert collect_sorted_rows(
        partial_store.read(preset_reports.MANIFEST), "preset_id"
    ) == [(1,), (2,), (3,)]
    assert (
        partial_store.read(preset_reports.STATISTICS).filter("preset_id = 4").isEmpty()
    )

    manifest_df = preset_reports.run_preset_reports(
        catalog.limit(0), presets_df, output, presets_per_wave=2
    )
    assert collect_sorted_rows(manifest_df.drop("titles")) == [
        (1, "exploration", "written", None, None),
        (2, "statistics", "empty", None, None),
        (3, "statistics", "written", False, False),
        (4, "statistics", "written", True, True),
    ]
    final_store = Publication(spark, output)
    assert final_store.parts(preset_reports.EXPLORATION) == partial_store.parts(
        preset_reports.EXPLORATION
    )
    assert_same_rows(
        final_store.read(preset_reports.EXPLORATION).drop("preset_id"),
        reports.exploration_report(
            catalog, str(tmp_path / "one"), exploration_filters, top_n=2
        ).rows,
    )
    assert_same_rows(
        final_store.read(preset_reports.STATISTICS)
        .filter("preset_id = 4")
        .drop("preset_id"),
        reports.statistics_report(
            catalog, str(tmp_path / "four"), statistics_filters
        ).rows,
    )


def test_statistics_sections_scan_the_selection_three_times(spark):
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = udf(
        lambda _: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    column_exprs = (
        f"double(hash(id, '{name}')) AS {name}" for name in sections.STATISTICS_COLUMNS
    )
    selection_df = (
        spark.range(50, numPartitions=1)
        .filter(count_rows_udf("id"))
        .selectExpr(*column_exprs)
    )
    sections.build_statistics_sections(
        selection_df, {"rows": 50, "columns": 41, "missing": {}}
    ).collect()
    assert rows_read.value == 3 * 50
