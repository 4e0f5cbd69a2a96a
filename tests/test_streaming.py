import pytest
from pyspark.errors import StreamingQueryException

from celscope.jobs.refresh import STATS_QUARANTINE
from celscope.plans import streams
from celscope.plans.index import get_all_queries
from celscope.sources.filesystem import Folder
from celscope.sources.publication import Publication
from celscope.sources.tables import stream_table
from celscope.streaming import upserts
from tests.awkward import generate_edge_case_tables
from tests.support import (
    Stop,
    append_input_file,
    assert_matches_sql,
    timestamp_at,
    make_delivery,
    make_df,
    collect_sorted_rows,
    write_tables,
)

STREAMING_TABLES = ("detail_updates", "stats_updates", "csv_deliveries")
STREAMING_QUERIES = [
    name
    for name, query in get_all_queries().items()
    if query.__module__ == streams.__name__
]


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_matches_sql_after_out_of_order_batches_and_replay(
    spark, tmp_path, output, monkeypatch, name
):
    """Rows arrive out of order in two batches, and the job fails after publishing a batch but before committing offsets."""
    query = getattr(streams, name)
    tables = generate_edge_case_tables()
    data_dir = tmp_path / "data"
    write_tables(
        data_dir,
        **{
            table: rows[::2] if table in STREAMING_TABLES else rows
            for table, rows in tables.items()
        }
    )
    query(spark, str(data_dir), output)

    for table in STREAMING_TABLES:
        append_input_file(data_dir, table, tables[table][1::2])
    original_create_text = Folder.create_text

    def publish_then_fail(*args):
        original_create_text(*args)
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "create_text", publish_then_fail)
        query(spark, str(data_dir), output)
    version_before_replay = Publication(spark, output).version

    assert_matches_sql(query(spark, str(data_dir), output), name, data_dir)
    assert Publication(spark, output).version == version_before_replay + 1


def test_fetch_pairing_is_updated_when_earlier_match_arrives_late(
    spark, tmp_path, output
):
    def build_update_row(fetch_id, **offset):
        return {
            "fetch_id": fetch_id,
            "title_id": 1,
            "fetched_at": timestamp_at(**offset),
            "received_at": timestamp_at(days=60),
            "removed": False,
        }

    def append_stats_and_collect_pairs(*stats_rows):
        append_input_file(tmp_path, "stats_updates", stats_rows)
        return collect_sorted_rows(
            streams.stream_fetch_pairing(spark, str(tmp_path), output),
            "details_fetch_id",
            "stats_fetch_id",
        )

    append_input_file(tmp_path, "detail_updates", [build_update_row(1, seconds=0)])
    assert append_stats_and_collect_pairs(
        build_update_row(1, microseconds=-1),
        build_update_row(2, seconds=600, microseconds=1),
    ) == [(1, None)]
    assert append_stats_and_collect_pairs(build_update_row(3, seconds=600)) == [(1, 3)]
    assert append_stats_and_collect_pairs(
        build_update_row(9, seconds=0), build_update_row(8, seconds=0)
    ) == [(1, 8)]


def test_invalid_deliveries_and_records_without_keys_are_quarantined(
    spark, tmp_path, output
):
    append_input_file(
        tmp_path,
        "csv_deliveries",
        [
            make_delivery(1, ["5,Kept", "x,Keyless"], ["?,3"]),
            make_delivery(2, ["6,Lost"], ["6", "6"]),
        ],
    )
    assert collect_sorted_rows(
        streams.stream_delivery_ingest(spark, str(tmp_path), output),
        "title_id",
        "title",
    ) == [(5, "Kept")]
    publication = Publication(spark, output)
    assert collect_sorted_rows(
        upserts.FAULTY_DELIVERIES.read(publication),
        "delivery_id",
        "details_problem",
        "stats_problem",
    ) == [(2, None, "repeated_key")]
    assert collect_sorted_rows(
        upserts.KEYLESS_RECORDS.read(publication), "side", "title", "watching"
    ) == [("details", "Keyless", None), ("stats", None, "3")]


def test_running_stream_publishes_after_each_batch(spark, tmp_path, output):
    for fetch_id, title_id in enumerate([1, None]):
        append_input_file(
            tmp_path,
            "stats_updates",
            [
                {
                    "fetch_id": fetch_id,
                    "title_id": title_id,
                    "fetched_at": timestamp_at(),
                    "received_at": timestamp_at(),
                    "total": "4",
                }
            ],
        )
    snapshot_df = make_df(
        spark, "title_stats", [{"title_id": 1, "watching": "9", "total": "9"}]
    )
    updates_df = stream_table(spark, str(tmp_path), "stats_updates", files_per_batch=1)
    streaming_query = upserts.start_stats_upsert(
        snapshot_df, updates_df, output, every="100 milliseconds"
    )
    try:
        streaming_query.processAllAvailable()
        assert streaming_query.isActive
    finally:
        streaming_query.stop()
    publication = Publication(spark, output)
    assert publication.version == 3
    assert collect_sorted_rows(
        upserts.STATS.read(publication), "title_id", "watching", "total"
    ) == [(1, None, 4)]
    assert collect_sorted_rows(
        STATS_QUARANTINE.read(publication), "fetch_id", "reason"
    ) == [(1, "no title_id")]


def test_ranking_updates_only_affected_studios_and_retracts_outlier_score(
    spark, tmp_path, output
):
    def append_update_and_collect_ranking(fetch_id, **overrides):
        metadata = {
            "fetch_id": fetch_id,
            "fetched_at": timestamp_at(days=fetch_id),
            "received_at": timestamp_at(days=9),
            "removed": False,
        }
        append_input_file(
            tmp_path, "detail_updates", [titles[0] | metadata | overrides]
        )
        return collect_sorted_rows(
            streams.stream_top_studios(spark, str(tmp_path), output)
        )

    titles = [
        {"title_id": title_id, "studios": "AB"[title_id % 2], "score": "7.25"}
        for title_id in range(20)
    ]
    append_input_file(tmp_path, "title_details", titles)
    assert append_update_and_collect_ranking(1, score="-1e300") == [
        ("A", 10, pytest.approx(-1e299), 2),
        ("B", 10, 7.25, 1),
    ]
    assert append_update_and_collect_ranking(2, score="0") == [
        ("A", 10, 6.525, 2),
        ("B", 10, 7.25, 1),
    ]
    publication = Publication(spark, output)
    table_name = upserts.STUDIO_TALLIES.name
    assert set(
        collect_sorted_rows(
            publication.read(table_name, publication.parts(table_name)[1:]).select(
                "tally.primary_studio"
            )
        )
    ) == {("A",)}
