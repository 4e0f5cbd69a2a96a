import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from celscope.errors import InputError
from celscope.sources import incremental
from celscope.sources.incremental import KeyedTable
from celscope.sources.publication import Publication, publish_table
from celscope.sources.workspace import materialize, get_checkpoint_dir, unit_of_work
from tests.support import Stop, make_df, collect_sorted_rows


def test_release_is_not_visible_until_committed(spark, output):
    publish_table(spark.range(1), output, "a")
    store = Publication(spark, output)
    with store.release():
        store.replace("a", spark.range(2))
        store.replace("b", spark.range(3))
        store.notes["done"] = True
        reader = Publication(spark, output)
        assert (reader.read("a").count(), reader.has("b"), reader.notes) == (
            1,
            False,
            {},
        )
    latest = Publication(spark, output)
    assert (latest.read("a").count(), latest.read("b").count(), latest.notes) == (
        2,
        3,
        {"done": True},
    )
    assert reader.read("a").count() == 1


def test_failed_release_is_rolled_back(spark, output):
    publish_table(spark.range(1), output, "a")
    store = Publication(spark, output)
    with pytest.raises(Stop), store.release():
        store.append("a", spark.range(5, 6))
        raise Stop
    with store.release():
        store.append("a", spark.range(7, 8))
    assert collect_sorted_rows(Publication(spark, output).read("a")) == [(0,), (7,)]


def test_write_outside_a_release_is_rejected(spark, output):
    with pytest.raises(RuntimeError, match="inside a release"):
        Publication(spark, output).append("a", spark.range(1))


def test_publication_loads_latest_version(spark, output):
    for version in range(10):
        store = Publication(spark, output)
        assert store.version == store.notes.get("count", 0) == version
        with store.release():
            store.notes["count"] = version + 1


def test_concurrent_writer_is_rejected(spark, output):
    stale_store = Publication(spark, output)
    publish_table(spark.range(1), output, "a")
    with pytest.raises(FileExistsError), stale_store.release():
        stale_store.replace("a", spark.range(2))
    assert Publication(spark, output).read("a").count() == 1


def test_empty_partitioned_table_keeps_its_schema(spark, output):
    empty_df = spark.range(0).withColumn("label", lit("x"))
    store = Publication(spark, output)
    with store.release():
        store.replace("a", empty_df, partition_by=["id"])
    assert Publication(spark, output).read("a").dtypes == empty_df.dtypes


def test_keyed_table_keeps_latest_row_per_key_after_compaction(
    spark, output, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_PARTS", 3)
    table = KeyedTable("t", "key", ["stamp"])
    store = Publication(spark, output)
    rng = random.Random(1)
    latest_by_key = dict.fromkeys(range(20_000), 500)
    with store.release():
        table.create(store, make_df(spark, "key int, stamp int", latest_by_key.items()))
    (base_part,) = store.parts("t")
    for _ in range(6):
        batch = [(rng.randint(-10, 10), rng.randint(0, 1000)) for _ in range(15)]
        with store.release():
            table.upsert(store, make_df(spark, "key int, stamp int", batch))
        for key, timestamp in batch:
            latest_by_key[key] = max(timestamp, latest_by_key.get(key, timestamp))
    assert collect_sorted_rows(table.read(store)) == sorted(latest_by_key.items())
    assert len(store.parts("t")) <= 3
    assert store.parts("t")[0] == base_part


def test_materialized_tables_stay_in_checkpoint_dir_until_their_unit_of_work_ends(
    spark,
):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with unit_of_work():
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert scoped_file.exists()
    assert unscoped_file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
    assert (unscoped_file.exists(), scoped_file.exists()) == (True, False)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(stub_session)
