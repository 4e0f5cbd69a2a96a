"""Group small numeric records by key efficiently, when every text yields hundreds of them.

Per-row shuffle overhead far exceeds the size of such a record. Keys are therefore hashed into buckets (the ``lane``
column), each task packs its records for a bucket into one binary row, and Spark groups the packed rows by bucket.
The bucket count keeps each group to about ``LANE_RECORDS`` records. A record's bucket depends only on its key, so
partitioning is deterministic across task retries.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from celscope.llm.text import Ragged, mix64

PACKED_SCHEMA = "lane bigint, records binary"
LANE_RECORDS = 1 << 19


def get_num_buckets(spark: SparkSession, records: int | None) -> int:
    """Return the bucket count for ``records`` records, and at least the number of shuffle partitions.

    ``records`` may be ``None``, as returned by a sum over no rows.
    """
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(records or 0) // LANE_RECORDS + 1,
    )


def to_record_array(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Combine the columns into a structured array. Any column but the first may be a scalar."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def joined(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays as raw bytes, which NumPy copies much faster than field by field."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


def coalesce_batches(
    parts: Iterable[Sequence[np.ndarray]],
) -> Iterator[list[np.ndarray]]:
    """Merge parts (one array per record type) into batches of about ``LANE_RECORDS`` records, to avoid tiny packed rows."""
    buffer, num_records = [], 0
    for part in parts:
        buffer.append(part)
        num_records += sum(map(len, part))
        if num_records >= LANE_RECORDS:
            batch = list(map(joined, zip(*buffer)))
            buffer = []
            num_records = 0
            yield batch
    if num_records:
        yield list(map(joined, zip(*buffer)))


def pack_by_key(
    records: np.ndarray, key: str, num_buckets: int, first_lane: int = 0
) -> pa.RecordBatch:
    """Hash-partition the records by the field ``key``, and pack each bucket into one ``PACKED_SCHEMA`` row."""
    bucket_ids = _hash_to_bucket(mix64(records[key]), num_buckets)
    order = np.argsort(bucket_ids, kind="stable")
    nonempty_buckets, payloads = _split_by_bucket(
        records.take(order), bucket_ids[order]
    )
    return pa.record_batch(
        [nonempty_buckets + first_lane, payloads], ["lane", "records"]
    )


def unpack_records(packed: pa.Table, dtype: np.dtype) -> Ragged:
    """Deserialise the records of each packed row."""
    payloads = Ragged.unpack(packed["records"], np.uint8)
    decoded = Ragged(np.empty_like(payloads.values), payloads.offsets)
    for payload, records in zip(payloads, decoded):
        records.reshape(-1, dtype.itemsize)[:] = payload.reshape(dtype.itemsize, -1).T
    return Ragged(decoded.values.view(dtype), decoded.offsets // dtype.itemsize)


def map_with_key_totals(
    packed: DataFrame,
    dtype: np.dtype,
    num_buckets: int,
    extract_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    reducers: Sequence[np.ufunc],
    map_fn: Callable[[np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each bucket's records and the totals of their keys across all buckets.

    ``extract_fn`` returns the records' 64-bit keys and one value column per reducer. ``map_fn`` receives one row of
    totals per reducer, aligned with those keys. Each bucket pre-aggregates its keys, which avoids skew from hot keys.
    """
    value_fields = [(f"amount{n}", np.int64) for n in range(len(reducers))]
    subtotal_dtype = np.dtype([("key", np.uint64), *value_fields])
    total_dtype = np.dtype(value_fields)

    def reduce_by_key(
        keys: np.ndarray, *columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return the sorted distinct keys, each input key's index among them, and the aggregated columns."""
        order = np.argsort(keys)
        inverse = np.empty(len(keys), np.int64)
        runs = _group_equal_values(keys[order])
        inverse[order], starts = runs.rows, runs.offsets[:-1]
        aggregates = [
            reducer.reduceat(column[order], starts, dtype=np.int64)
            for reducer, column in zip(reducers, columns)
        ]
        return runs.values[starts], inverse, aggregates

    def compute_subtotals(bucket: pa.Table) -> pa.Table:
        keys, *columns = extract_fn(unpack_records(bucket, dtype).values)
        keys, _, columns = reduce_by_key(mix64(keys), *columns)
        nonempty_buckets, payloads = _split_by_bucket(
            to_record_array(subtotal_dtype, keys, *columns),
            _hash_to_bucket(keys, num_buckets),
        )
        return pa.table(
            {
                "origin": pa.repeat(bucket["lane"][0], len(nonempty_buckets)),
                "keys": nonempty_buckets,
                "records": payloads,
            }
        )

    def merge_subtotals(packed_subtotals: pa.Table) -> pa.Table:
        subtotals = unpack_records(packed_subtotals, subtotal_dtype)
        _, inverse, columns = reduce_by_key(
            *(subtotals.values[name] for name in subtotal_dtype.names)
        )
        totals = Ragged(
            to_record_array(total_dtype, *columns).take(inverse), subtotals.offsets
        )
        return packed_subtotals.select(["origin", "keys"]).append_column(
            "records", _serialize_byte_shuffled(totals)
        )

    def map_bucket(bucket: pa.Table, packed_totals: pa.Table) -> pa.Table:
        records = unpack_records(bucket, dtype).values
        _, inverse, _ = reduce_by_key(mix64(extract_fn(records)[0]))
        # Buckets are contiguous hash ranges, so the totals align with the sorted keys and the keys need not be sent back.
        totals = unpack_records(packed_totals.sort_by("keys"), total_dtype).values
        return map_fn(
            records, np.stack([totals[name][inverse] for name in total_dtype.names])
        )

    shuffle_schema = "origin bigint, keys bigint, records binary"
    key_totals = (
        packed.groupBy("lane")
        .applyInArrow(compute_subtotals, shuffle_schema)
        .groupBy("keys")
        .applyInArrow(merge_subtotals, shuffle_schema)
    )
    return (
        packed.groupBy("lane")
        .cogroup(key_totals.groupBy("origin"))
        .applyInArrow(map_bucket, schema)
    )


def _hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(
        np.min_scalar_type(num_buckets)
    )


def _group_equal_values(sorted_values: np.ndarray) -> Ragged:
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return Ragged(sorted_values, np.flatnonzero(is_boundary))


def _split_by_bucket(
    records: np.ndarray, sorted_bucket_ids: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    offsets = _group_equal_values(sorted_bucket_ids).offsets
    return sorted_bucket_ids[offsets[:-1]].astype(np.int64), _serialize_byte_shuffled(
        Ragged(records, offsets)
    )


def _serialize_byte_shuffled(parts: Ragged) -> pa.Array:
    """Serialise each part's records byte-shuffled (all first bytes, then all second bytes, etc.) for better compression."""
    as_bytes = Ragged(
        parts.values.view(np.uint8).reshape(-1, parts.values.itemsize), parts.offsets
    )
    return pa.array([part.T.tobytes() for part in as_bytes], pa.binary())
