"""Tests that skew handling spreads hot keys across slices without changing results."""

import random
from datetime import timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from celscope.operators.ordered import (
    get_latest_records,
    add_running_aggregate,
    assign_range_slice,
    get_top_n_per_group,
)
from celscope.operators.skew import HotKeys, skew_aware_join, can_broadcast
from celscope.operators.temporal import as_of_join, collapse_runs
from celscope.sources.workspace import materialize
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    settings,
    collect_sorted_rows,
)


def generate_skewed_keys(rng, count):
    return [rng.choice([0, rng.randint(1, 200)]) for _ in range(count)]


def test_hot_key_is_detected_and_sliced_evenly_despite_tied_timestamps(spark):
    df = spark.range(150_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "if(id % 2 = 0, 5, id) AS instant", "id"
    )
    hot_keys = HotKeys.find(df, ["key"])
    assert collect_sorted_rows(
        df.filter(hot_keys.matches).select("key").distinct()
    ) == [(-1,)]
    slice_sizes = dict(
        collect_sorted_rows(
            df.groupBy(
                assign_range_slice(df, hot_keys, ["instant", "id"]).alias("slice")
            ).count()
        )
    )
    assert slice_sizes.pop(None) == 100_000
    assert max(slice_sizes.values()) < 3 * 50_000 / hot_keys.pieces


def test_uniform_or_small_tables_have_no_hot_keys(spark):
    assert not HotKeys.find(spark.range(150_000), ["id"])
    assert not HotKeys.find(spark.range(100), [])


def test_can_broadcast_compares_table_size_to_threshold(spark):
    df = materialize(spark.range(10_000))
    assert can_broadcast(df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert not can_broadcast(df)


def test_salted_join_avoids_salt_column_name_collisions(spark, as_if_large):
    left_df = spark.range(100).selectExpr("id", "0L AS key", "'left' AS _salt")
    right_df = spark.range(1).selectExpr("id AS key", "'right' AS __SALT")
    assert_same_rows(
        skew_aware_join(left_df, right_df, ["key"], "inner", ["id"]),
        left_df.join(right_df, "key"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, as_if_large, how):
    left_df = make_df(
        spark,
        "id bigint, key bigint",
        enumerate(
            [None] * 50 + [-5] * 50 + generate_skewed_keys(random.Random(1), 400)
        ),
    )
    right_df = make_df(
        spark,
        "key bigint, label string",
        [(0, "again"), (None, "null"), *((key, str(key)) for key in range(0, 200, 2))],
    )
    assert_same_rows(
        skew_aware_join(left_df, right_df, ["key"], how, ["id"]),
        left_df.join(right_df, "key", how),
    )


def test_running_total(spark, either_path):
    rng = random.Random(2)
    rows = sorted(
        (key, position, rng.randint(-5, 9))
        for position, key in enumerate(generate_skewed_keys(rng, 900))
    )
    expected = []
    for _, group_iter in groupby(rows, key=lambda row: row[0]):
        group = list(group_iter)
        totals = list(accumulate(value for *_, value in group))
        expected += [(*row, total, totals[-1]) for row, total in zip(group, totals)]
    df = make_df(spark, "key bigint, place bigint, value bigint", rows)
    assert (
        collect_sorted_rows(
            add_running_aggregate(df, ["key"], ["place"], F.sum, "value"),
            *df.columns,
            "running",
            "overall",
        )
        == expected
    )


def test_top_n_with_per_group_limit(spark):
    limits = {"none": 0, "two": 2, "all": None}
    df = make_df(
        spark,
        "name string, size int, id int",
        [(*group, n) for group in limits.items() for n in range(100)],
    )
    top_df = get_top_n_per_group(
        df, ["name"], [(col("id") % 10).desc()], "id", col("size")
    )
    assert collect_sorted_rows(
        top_df.filter("name <> 'all'"), "name", "id", "position"
    ) == [("two", 9, 1), ("two", 19, 2)]
    assert top_df.filter("name = 'all'").count() == 100


def test_top_n_with_large_limit_is_not_truncated(spark):
    top_df = get_top_n_per_group(spark.range(5000), [], [desc("id")], "id", 1500)
    assert collect_sorted_rows(top_df, "position", "id") == [
        (position, 5000 - position) for position in range(1, 1501)
    ]


def test_get_latest_records_keeps_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        "key int, stamp int, value string",
        [(1, None, "old"), (1, 2, None), (1, 1, "mid"), (2, None, "only")],
    )
    assert collect_sorted_rows(get_latest_records(df, ["key"], ["stamp"])) == [
        (1, 2, None),
        (2, None, "only"),
    ]


@pytest.mark.parametrize(
    ("forward", "tolerance"), [(False, None), (True, timedelta(seconds=2))]
)
def test_as_of_join(spark, either_path, forward, tolerance):
    rng = random.Random(3)
    events, versions = (
        [
            (key, timestamp_at(seconds=rng.randint(0, 150)), index - 20)
            for index, key in enumerate(generate_skewed_keys(rng, count))
        ]
        for count in (600, 200)
    )

    def find_nearest_version_id(key, time):
        candidates = [
            (
                (version_time - time) if forward else (time - version_time),
                version_id if forward else -version_id,
                version_id,
            )
            for version_key, version_time, version_id in versions
            if version_key == key
        ]
        return min(
            (
                candidate
                for candidate in candidates
                if timedelta(0) <= candidate[0] <= (tolerance or timedelta.max)
            ),
            default=[None],
        )[-1]

    schema = "key bigint, time timestamp, id bigint"
    joined_df = as_of_join(
        make_df(spark, schema, events),
        make_df(spark, schema, versions),
        "key",
        "time",
        "id",
        forward,
        tolerance,
    )
    assert collect_sorted_rows(joined_df.selectExpr("id", "match.id AS partner")) == [
        (event_id, find_nearest_version_id(key, time)) for key, time, event_id in events
    ]


@pytest.mark.parametrize("steadiness", [0.0, 0.97])
def test_collapse_runs_merges_across_slice_boundaries(spark, either_path, steadiness):
    rng = random.Random(4)
    rows = sorted(
        (
            key,
            timestamp_at(seconds=second),
            None if rng.random() < steadiness else rng.choice(["a", None]),
        )
        for second, key in enumerate(generate_skewed_keys(rng, 900))
    )
    runs = [list(run) for _, run in groupby(rows, key=lambda row: (row[0], row[2]))]
    expected = [
        (
            key,
            start,
            next_run[0][1] if next_run and next_run[0][0] == key else None,
            state,
            1 + len(rest),
        )
        for ((key, start, state), *rest), next_run in zip(runs, [*runs[1:], None])
    ]
    observations_df = make_df(spark, "key bigint, time timestamp, state string", rows)
    assert (
        collect_sorted_rows(collapse_runs(observations_df, "key", "time", ["state"]))
        == expected
    )
