"""Incremental appends and upserts to published tables, at a cost that scales with batch size, not table size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, expr, row_number

from celscope.operators.ordered import get_latest_records
from celscope.operators.skew import can_broadcast
from celscope.sources.publication import Publication

MAX_PARTS = 16


def append_batch(
    store: Publication,
    table: str,
    rows: DataFrame,
    compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Append the rows as a new part and read them back, compacting to keep the number of parts bounded.

    Above ``MAX_PARTS``, the newest parts are passed through ``compact`` and rewritten as one. An older part
    is included only if it is at most twice their combined size, so a large table is rarely rewritten.
    """
    written_df = store.append(table, rows)
    parts = store.parts(table)
    if len(parts) > MAX_PARTS:
        part_sizes = [store.folder.size(part) for part in parts]
        start = len(parts) - 2
        while start > 0 and part_sizes[start - 1] <= 2 * sum(part_sizes[start:]):
            start -= 1
        store.replace(
            table, compact(store.read(table, parts[start:])), keep=parts[:start]
        )
    return written_df


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that exposes, per key, the row ranked highest by the SQL expressions in ``order``.

    Upserts are append-only and rows are deduplicated at read time. The result is therefore independent
    of batching, arrival order and replays.
    """

    name: str
    key: str
    order: Sequence[str]

    def create(self, store: Publication, rows: DataFrame) -> DataFrame:
        """Initialize the table from rows that have unique keys."""
        return store.replace(self.name, rows)

    def upsert(
        self, store: Publication, rows: DataFrame, unique: bool = False
    ) -> DataFrame:
        """Upsert the rows and read back those written. Set ``unique`` if they are already deduplicated by key."""
        updates_df = (
            rows
            if unique
            else get_latest_records(
                rows, [self.key], [expr(order_expr) for order_expr in self.order]
            )
        )
        return append_batch(store, self.name, updates_df, compact=self._winners)

    def read(self, store: Publication) -> DataFrame:
        """Return one row per key. If the upserted keys can be broadcast, the rest of the table is not shuffled."""
        parts = store.parts(self.name)
        if len(parts) < 2:
            return store.read(self.name)
        base_df = store.read(self.name, parts[:1])
        updates_df = store.read(self.name, parts[1:])
        updated_keys = updates_df.select(self.key)
        if not can_broadcast(updated_keys):
            return self._winners(base_df.unionByName(updates_df))
        matched_df, unmatched_df = (
            base_df.join(broadcast(updated_keys), self.key, how)
            for how in ("left_semi", "left_anti")
        )
        return self._winners(updates_df.unionByName(matched_df)).unionByName(
            unmatched_df
        )

    def versions_of(self, store: Publication, keys: DataFrame) -> DataFrame:
        """Return all stored rows for the given keys, including superseded versions."""
        return store.read(self.name).join(keys.select(self.key), self.key, "left_semi")

    def _winners(self, df: DataFrame) -> DataFrame:
        """Keep the highest-ranked row per key. A key has at most one row per part, which bounds the window size."""
        window = Window.partitionBy(self.key).orderBy(
            *(expr(order_expr).desc() for order_expr in self.order)
        )
        return (
            df.withColumn("_age", row_number().over(window))
            .filter("_age = 1")
            .drop("_age")
        )
