import pytest

from celscope.errors import DuplicateKeyError
from celscope.jobs import refresh
from celscope.jobs.catalog import read_catalog
from celscope.operators.enrich import enrich_catalog
from celscope.plans import inputs
from celscope.plans.equivalent_sql import build_equivalent_sql
from celscope.schema import FETCH_ORDER
from celscope.sources.publication import Publication
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    make_df,
    run_sql,
    collect_sorted_rows,
)


def inject_failure_after_first_batch(patch, merge_name):
    """Patch the merge function to fail after the second batch is written but before it is published."""
    original_merge = getattr(refresh, merge_name)
    calls = []

    def failing_merge(*args):
        calls.append(original_merge(*args))
        if len(calls) == 2:
            raise Stop

    patch.setattr(refresh, merge_name, failing_merge)


def get_invalid_fetch_ids(data_dir, feed_table):
    return collect_sorted_rows(
        run_sql(
            data_dir,
            f"SELECT DISTINCT fetch_id FROM {feed_table} WHERE title_id IS NULL OR fetched_at IS NULL",
        )
    )


def test_late_fetch_does_not_overwrite_newer_rows_or_restore_deleted_rows(
    spark, output
):
    def make_fetch(fetch_id, title_id, fetched_day, received_day, title=None):
        timestamps = {
            "fetched_at": timestamp_at(days=fetched_day),
            "received_at": timestamp_at(days=received_day),
        }
        return {
            "fetch_id": fetch_id,
            "title_id": title_id,
            "removed": title is None,
            "title": title,
        } | timestamps

    snapshot_df = make_df(
        spark,
        "title_details",
        [
            {"title_id": title_id, "title": "snapshot", "score": "N/A"}
            for title_id in (1, 2, 3)
        ],
    )
    initial_fetches = [
        make_fetch(1, 1, 5, 5, "new"),
        make_fetch(2, 2, 5, 5),
        make_fetch(3, 99, 5, 5),
    ]
    late_fetches = [
        make_fetch(4, 1, 1, 9, "old"),
        make_fetch(5, 2, 1, 9, "revived"),
        make_fetch(6, 4, 1, 9, "added"),
    ]
    refresh.upsert_details(
        snapshot_df, make_df(spark, "detail_updates", initial_fetches), output
    )
    upserted_df = refresh.upsert_details(
        snapshot_df,
        make_df(spark, "detail_updates", initial_fetches + late_fetches),
        output,
    )
    expected = [
        (1, 1, "new", None),
        (3, None, "snapshot", "N/A"),
        (4, 6, "added", None),
    ]
    assert (
        collect_sorted_rows(upserted_df, "title_id", "fetch_id", "title", "score")
        == expected
    )

    store = Publication(spark, output)
    with store.release():
        refresh.merge_details(store, make_df(spark, "detail_updates", late_fetches))
    assert_same_rows(refresh.read_active_details(store), upserted_df)


def test_details_upsert_resumes_after_last_committed_batch(
    spark, awkward_dir, output, monkeypatch
):
    snapshot_df = inputs.read_snapshot(spark, awkward_dir)[0]
    feed_df = inputs.read_feeds(spark, awkward_dir)[0]
    with monkeypatch.context() as patch, pytest.raises(Stop):
        inject_failure_after_first_batch(patch, "merge_details")
        refresh.upsert_details(snapshot_df, feed_df, output)
    committed_parts = Publication(spark, output).parts(refresh.DETAILS.name)

    assert_matches_sql(
        refresh.upsert_details(snapshot_df, feed_df, output, batches=1),
        "details_upsert",
        awkward_dir,
    )
    refresh.upsert_details(snapshot_df, feed_df, output)
    store = Publication(spark, output)
    assert store.parts(refresh.DETAILS.name)[:-1] == committed_parts
    assert collect_sorted_rows(
        refresh.DETAILS_QUARANTINE.read(store), "fetch_id"
    ) == get_invalid_fetch_ids(awkward_dir, "detail_updates")


def test_restarted_refresh_matches_full_rebuild(
    spark, awkward_dir, output, monkeypatch
):
    input_dfs = (
        *inputs.read_snapshot(spark, awkward_dir),
        *inputs.read_feeds(spark, awkward_dir),
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        inject_failure_after_first_batch(patch, "merge_into_catalog")
        refresh.refresh_catalog(*input_dfs, output)
    refresh.refresh_catalog(*input_dfs, output, batches=1)

    details_df, stats_df = (
        spark.createDataFrame(run_sql(awkward_dir, build_equivalent_sql(query))).drop(
            *FETCH_ORDER
        )
        for query in ("details_upsert", "stream_stats_upsert")
    )
    assert_same_rows(read_catalog(spark, output), enrich_catalog(details_df, stats_df))
    quarantine_df = refresh.STATS_QUARANTINE.read(Publication(spark, output))
    assert collect_sorted_rows(quarantine_df, "fetch_id") == get_invalid_fetch_ids(
        awkward_dir, "stats_updates"
    )


def test_refresh_publishes_nothing_on_duplicate_title_id(spark, output):
    details_df = make_df(spark, "title_details", [{"title_id": 1}, {"title_id": 1}])
    empty_dfs = (
        make_df(spark, name, [])
        for name in ("title_stats", "detail_updates", "stats_updates")
    )
    with pytest.raises(DuplicateKeyError):
        refresh.refresh_catalog(details_df, *empty_dfs, output)
    assert Publication(spark, output).version == 0


def test_incremental_refresh_merges_new_fetches_regardless_of_arrival_time(
    spark, output
):
    """Cover a lagging stats feed and new fetches received at or before the time of the last merged fetch."""

    def make_fetch(fetch_id, title_id, received_day, **fields):
        timestamps = {
            "fetched_at": timestamp_at(days=1),
            "received_at": timestamp_at(days=received_day),
        }
        return (
            {"fetch_id": fetch_id, "title_id": title_id, "removed": False}
            | timestamps
            | fields
        )

    def run_refresh(detail_updates, stats_updates):
        snapshot_dfs = (
            make_df(spark, "title_details", []),
            make_df(spark, "title_stats", [{"title_id": 1, "total": "1"}]),
        )
        feed_dfs = (
            make_df(spark, "detail_updates", detail_updates),
            make_df(spark, "stats_updates", stats_updates),
        )
        return refresh.refresh_catalog(*snapshot_dfs, *feed_dfs, output, batches=1)

    run_refresh([make_fetch(7, 1, 5)], [])
    catalog = run_refresh(
        [make_fetch(7, 1, 5), make_fetch(2, 2, 5), make_fetch(3, 3, 2)],
        [make_fetch(7, 1, 4, total="99")],
    )
    assert collect_sorted_rows(catalog, "title_id", "stats_fetch_id", "total") == [
        (1, 7, 99),
        (2, None, None),
        (3, None, None),
    ]
