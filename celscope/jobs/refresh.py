"""Incrementally merge fetch feeds into stored tables, batch by batch in arrival order.

Every stored row keeps the version of its source fetch, and a removed title is kept as a tombstone.
A late-arriving older fetch therefore cannot overwrite a newer one or restore a removed title. Each batch
is published atomically with a ledger of its fetch IDs. Later runs merge any fetch missing from the
ledgers, however early its ``received_at`` is.
"""

from collections.abc import Callable, Mapping
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    max_by,
    percentile_approx,
    struct,
    unix_micros,
)

from celscope.operators.enrich import (
    add_retention_ratios,
    add_title_features,
    clean_columns,
)
from celscope.operators.fetches import (
    snapshot_to_fetches,
    filter_invalid_fetches,
    filter_valid_fetches,
)
from celscope.operators.joins import require_unique_keys, union_all
from celscope.operators.ordered import get_latest_records
from celscope.schema import (
    CATALOG_COLUMNS,
    DETAIL_COLUMNS,
    FETCH_ORDER,
    KEY,
    STATS_COLUMNS,
)
from celscope.sources.incremental import KeyedTable, append_batch
from celscope.sources.publication import Publication
from celscope.sources.workspace import materialize, unit_of_work

DETAILS = KeyedTable("details", KEY, FETCH_ORDER)
CATALOG_STATE = KeyedTable("catalog_state", KEY, ["revision"])
DETAILS_QUARANTINE = KeyedTable("details_quarantine", "fetch_id", ["received_at"])
STATS_QUARANTINE = KeyedTable("stats_quarantine", "fetch_id", ["received_at"])
DETAILS_LEDGER = "merged_detail_fetches"
STATS_LEDGER = "merged_stats_fetches"

DEFAULT_NUM_BATCHES = 3

# The columns that a fetch from each feed overwrites as a unit.
_FEED_COLUMNS = {"details": ("removed", *DETAIL_COLUMNS), "stats": STATS_COLUMNS}


def upsert_details(
    snapshot: DataFrame,
    detail_updates: DataFrame,
    output: str,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Upsert updates into the raw details table, seeded from the snapshot, and return the active titles."""
    store = Publication(snapshot.sparkSession, output)
    if not store.has(DETAILS.name):
        with store.release():
            DETAILS.create(store, _select_detail_columns(snapshot_to_fetches(snapshot)))
    _merge_new_fetches(store, {DETAILS_LEDGER: detail_updates}, merge_details, batches)
    return read_active_details(store)


def merge_details(store: Publication, batch: DataFrame) -> None:
    """Idempotently merge a batch of details fetches into the details table. Call within ``store.release()``."""
    DETAILS.upsert(store, _select_detail_columns(filter_valid_fetches(batch)))
    DETAILS_QUARANTINE.upsert(store, filter_invalid_fetches(batch))


def read_active_details(store: Publication) -> DataFrame:
    """Read the stored details, excluding removed titles."""
    return DETAILS.read(store).filter("NOT removed").drop("removed")


def refresh_catalog(
    details: DataFrame,
    stats: DataFrame,
    detail_updates: DataFrame,
    stats_updates: DataFrame,
    output: str,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally update the enriched catalogue from both feeds, seeding it from the snapshot on the first run."""
    store = Publication(details.sparkSession, output)
    if not store.has(CATALOG_STATE.name):
        with store.release():
            _upsert_titles(
                store,
                _join_details_and_stats(
                    snapshot_to_fetches(details), snapshot_to_fetches(stats)
                ),
            )
    feeds = {DETAILS_LEDGER: detail_updates, STATS_LEDGER: stats_updates}
    _merge_new_fetches(store, feeds, merge_into_catalog, batches)
    return read_refreshed_catalog(store)


def merge_into_catalog(
    store: Publication, detail_batch: DataFrame, stats_batch: DataFrame
) -> None:
    """Recompute and upsert only the titles affected by these fetches. Call within ``store.release()``."""
    details, stats = (
        get_latest_records(filter_valid_fetches(batch), [KEY], FETCH_ORDER)
        for batch in (detail_batch, stats_batch)
    )
    updates_df = materialize(_join_details_and_stats(details, stats))
    candidates_df = union_all(
        [
            updates_df,
            CATALOG_STATE.versions_of(store, updates_df).select(
                *updates_df.columns, "revision"
            ),
        ]
    )
    # Break ties on revision so stored snapshot values take precedence when the batch has no fetch for that side.
    latest_per_side = (
        max_by(
            struct(*_version_columns(side), *columns),
            struct(*_version_columns(side), "revision"),
        ).alias(side)
        for side, columns in _FEED_COLUMNS.items()
    )
    _upsert_titles(
        store,
        candidates_df.groupBy(KEY)
        .agg(*latest_per_side)
        .select(KEY, "details.*", "stats.*"),
    )
    DETAILS_QUARANTINE.upsert(store, filter_invalid_fetches(detail_batch))
    STATS_QUARANTINE.upsert(store, filter_invalid_fetches(stats_batch))


def read_refreshed_catalog(store: Publication) -> DataFrame:
    """Read the enriched catalogue with each row's source fetch IDs. Titles with stats but no details yet are excluded."""
    return (
        CATALOG_STATE.read(store)
        .filter("NOT removed")
        .select(*CATALOG_COLUMNS, "details_fetch_id", "stats_fetch_id")
    )


def _merge_new_fetches(
    store: Publication,
    feeds: Mapping[str, DataFrame],
    merge_fn: Callable[..., None],
    batches: int,
) -> None:
    """Split fetches missing from their feed's ledger into similarly sized batches, and publish them in arrival order."""
    if batches < 1:
        raise ValueError("at least one batch is needed")

    def get_unmerged_fetches(ledger: str, feed: DataFrame) -> DataFrame:
        return (
            materialize(feed.join(store.read(ledger), "fetch_id", "left_anti"))
            if store.has(ledger)
            else feed
        )

    arrival_micros = coalesce(unix_micros("received_at"), lit(0))
    with unit_of_work():
        pending_feeds = {
            ledger: get_unmerged_fetches(ledger, feed) for ledger, feed in feeds.items()
        }
        quantiles = percentile_approx(
            arrival_micros,
            [step / batches for step in range(1, batches + 1)],
            100 * batches,
        )
        arrivals_df = union_all(
            feed.select("received_at") for feed in pending_feeds.values()
        )
        min_arrival, boundaries, max_arrival = arrivals_df.agg(
            F.min(arrival_micros), quantiles, F.max(arrival_micros)
        ).first()
        if max_arrival is None:
            return
        for lower, upper in pairwise(
            sorted({min_arrival - 1, *boundaries[:-1], max_arrival})
        ):
            batch = {
                ledger: feed.filter(
                    (arrival_micros > lower) & (arrival_micros <= upper)
                )
                for ledger, feed in pending_feeds.items()
            }
            with unit_of_work(), store.release():
                merge_fn(store, *batch.values())
                for ledger, fetches in batch.items():
                    append_batch(
                        store,
                        ledger,
                        fetches.select("fetch_id"),
                        compact=lambda ids: ids.distinct(),
                    )


def _select_detail_columns(fetches: DataFrame) -> DataFrame:
    return fetches.select(KEY, "fetch_id", "fetched_at", *_FEED_COLUMNS["details"])


def _version_columns(side: str) -> list[str]:
    return [f"{side}_{name}" for name in FETCH_ORDER]


def _join_details_and_stats(details: DataFrame, stats: DataFrame) -> DataFrame:
    """Clean and full outer join details and stats into one row per title, keeping each side's version columns."""

    def prepare_side(fetches: DataFrame, side: str) -> DataFrame:
        renamed_df = clean_columns(fetches).withColumnsRenamed(
            dict(zip(FETCH_ORDER, _version_columns(side)))
        )
        return renamed_df.select(KEY, *_version_columns(side), *_FEED_COLUMNS[side])

    return prepare_side(details, "details").join(
        prepare_side(stats, "stats"), KEY, "full"
    )


def _upsert_titles(store: Publication, titles: DataFrame) -> None:
    enriched_df = add_retention_ratios(add_title_features(titles)).withColumn(
        "revision", lit(store.version)
    )
    require_unique_keys(
        {"the catalogue": CATALOG_STATE.upsert(store, enriched_df, unique=True)}
    )
