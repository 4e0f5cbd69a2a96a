import numpy as np
import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from celscope.llm.parcels import (
    LANE_RECORDS,
    PACKED_SCHEMA,
    pack_by_key,
    get_num_buckets,
    unpack_records,
    coalesce_batches,
    to_record_array,
    map_with_key_totals,
)
from tests.support import collect_sorted_rows

PAIR_DTYPE = np.dtype([("id", np.int64), ("key", np.int64)])


def test_each_record_is_packed_once_and_bucketed_by_key():
    ids = np.arange(2 * LANE_RECORDS)
    batches = list(
        coalesce_batches(
            [chunk]
            for chunk in np.array_split(
                to_record_array(PAIR_DTYPE, ids, ids % 1000 - 500), 7
            )
        )
    )
    packed = pa.Table.from_batches(
        [pack_by_key(records, "key", 300) for [records] in batches]
    )
    unpacked = unpack_records(packed, PAIR_DTYPE)
    bucket_ids = np.repeat(packed["lane"].to_numpy(), unpacked.sizes)
    assert len(batches) == 2
    assert np.array_equal(np.sort(unpacked.values["id"]), ids)
    assert len(np.unique(unpacked.values["key"] * 300 + bucket_ids)) == 1000
    assert len(pack_by_key(np.empty(0, PAIR_DTYPE), "key", 300)) == 0


def test_bucket_count_scales_with_record_count(spark):
    assert get_num_buckets(spark, 10**6 * LANE_RECORDS) >= 10**6


def test_key_totals_match_window_aggregates_with_hot_key(spark):
    df = spark.range(5000).selectExpr("id", "if(id % 2 = 0, -1, id % 701) AS key")

    def pack_batches(batches):
        return (
            pack_by_key(
                to_record_array(PAIR_DTYPE, batch["id"], batch["key"]), "id", 11
            )
            for batch in batches
        )

    def extract_key_and_values(records):
        return [records["key"], np.ones(len(records), bool), records["id"]]

    def attach_totals(records, totals):
        return pa.table([records["id"].copy(), *totals], ["id", "uses", "least"])

    schema = "id bigint, uses bigint, least bigint"
    key_window = Window.partitionBy("key")
    result_df = map_with_key_totals(
        df.mapInArrow(pack_batches, PACKED_SCHEMA),
        PAIR_DTYPE,
        11,
        extract_key_and_values,
        [np.add, np.minimum],
        attach_totals,
        schema,
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        df.select(
            "id",
            count("*").over(key_window).alias("uses"),
            F.min("id").over(key_window),
        )
    )
