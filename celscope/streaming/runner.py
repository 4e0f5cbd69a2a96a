"""Shared streaming helpers: committing one release per micro-batch and deduplicating across batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col
from pyspark.sql.streaming import StreamingQuery

from celscope.operators.skew import can_broadcast
from celscope.sources.incremental import append_batch
from celscope.sources.publication import Publication
from celscope.sources.workspace import materialize, unit_of_work


def start_merge_stream(
    stream_df: DataFrame,
    store: Publication,
    merge_batch: Callable[[DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Run ``merge_batch`` on each micro-batch in its own release. The checkpoint is stored alongside the output."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with unit_of_work(), store.release():
            merge_batch(batch_df)

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", store.folder.path("_progress")
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def prefilter_by_batch_keys(
    df: DataFrame, batch_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows in ``df`` that match the batch on ``join_keys``.

    If the batch's keys are small enough to broadcast, a semi join drops all other rows during the scan, so
    that a small batch never shuffles a large table. Otherwise ``df`` is returned unfiltered.
    """
    batch_keys = materialize(batch_df.select(*join_keys).distinct())
    return (
        df.join(broadcast(batch_keys), list(join_keys), "left_semi")
        if can_broadcast(batch_keys)
        else df
    )


def read_candidate_duplicates(
    store: Publication,
    table: str,
    batch_df: DataFrame,
    day_col: str,
    key: str = "fetch_id",
) -> DataFrame:
    """Return a superset of the stored fetches that share a day and a ``key`` with the batch, as any duplicate must.

    The table must have the batch's columns. Only the batch's distinct dates are collected to the driver.
    """
    if not store.has(table):
        return batch_df.limit(0)
    days = [row[day_col] for row in batch_df.select(day_col).distinct().collect()]
    return prefilter_by_batch_keys(
        store.read(table).filter(col(day_col).isin(days)), batch_df, [key]
    )


def deduplicate_fetches(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Deduplicate the batch by ``fetch_id`` and drop the fetches already in ``existing_df``."""
    return batch_df.dropDuplicates(["fetch_id"]).join(
        existing_df.select("fetch_id"), "fetch_id", "left_anti"
    )


def append_sorted_by_day(
    store: Publication, table: str, df: DataFrame, day_col: str
) -> DataFrame:
    """Append the rows sorted by day within partitions, so that :func:`read_candidate_duplicates` can skip most data."""

    def sort_by_day(unsorted_df: DataFrame) -> DataFrame:
        return unsorted_df.sortWithinPartitions(day_col)

    return append_batch(store, table, sort_by_day(df), compact=sort_by_day)
