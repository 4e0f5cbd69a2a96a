"""Streaming upserts that maintain the latest row for each title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from celscope import rules
from celscope.jobs.refresh import STATS_QUARANTINE
from celscope.operators.breakdowns import rank_studios
from celscope.operators.deliveries import (
    DELIVERY_KEY,
    SIDES,
    get_rejected_deliveries,
    validate_deliveries,
    extract_keyed_records,
    load_valid_deliveries,
    parse_record_fields,
)
from celscope.operators.enrich import clean_columns, enrich_details
from celscope.operators.fetches import (
    snapshot_to_fetches,
    filter_invalid_fetches,
    filter_valid_fetches,
)
from celscope.operators.joins import union_all
from celscope.operators.ordered import get_latest_records
from celscope.schema import FETCH_ORDER, KEY, STATS_COLUMNS
from celscope.sources.incremental import KeyedTable
from celscope.sources.publication import Publication
from celscope.sources.workspace import materialize
from celscope.streaming.runner import start_merge_stream

STATS = KeyedTable("stats", KEY, FETCH_ORDER)

DELIVERED_TITLES = KeyedTable("titles", KEY, ["received_at", DELIVERY_KEY])
FAULTY_DELIVERIES = KeyedTable("faulty_deliveries", DELIVERY_KEY, ["received_at"])
KEYLESS_RECORDS = KeyedTable("keyless_records", "record", ["received_at"])

TITLE_SCORES = KeyedTable("title_scores", KEY, FETCH_ORDER)
STUDIO_TALLIES = KeyedTable("studio_tallies", "tally", ["revision"])
RANKING_TABLE = "ranking"

# Every double is an integer multiple of 2 raised to this exponent, and that integer fits in a bigint.
_SCORE_EXPONENT_SQL = "int(greatest(floor(log2(abs(score))) - 54, -1074))"


def start_stats_upsert(
    snapshot: DataFrame, stats_updates: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Initialize ``STATS`` from the snapshot, upsert each title's latest fetch, and quarantine invalid fetches."""

    def select_stats(fetches: DataFrame) -> DataFrame:
        return clean_columns(fetches).select(
            KEY, "fetch_id", "fetched_at", *STATS_COLUMNS
        )

    def merge_batch(batch_df: DataFrame) -> None:
        STATS.upsert(store, select_stats(filter_valid_fetches(batch_df)))
        STATS_QUARANTINE.upsert(store, filter_invalid_fetches(batch_df))

    store = Publication(snapshot.sparkSession, output)
    if not store.has(STATS.name):
        with store.release():
            STATS.create(store, select_stats(snapshot_to_fetches(snapshot)))
    return start_merge_stream(stats_updates, store, merge_batch, every)


def start_delivery_ingest(
    deliveries: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``DELIVERED_TITLES``: each title's enriched row from the latest valid delivery that contains it.

    Invalid deliveries are quarantined in full. Records with a null key in valid deliveries are also quarantined.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        validated_df = materialize(validate_deliveries(batch_df))
        DELIVERED_TITLES.upsert(
            store, load_valid_deliveries(validated_df).filter(col(KEY).isNotNull())
        )
        FAULTY_DELIVERIES.upsert(store, get_rejected_deliveries(validated_df))
        KEYLESS_RECORDS.upsert(
            store,
            union_all(_extract_keyless_records(validated_df, side) for side in SIDES),
        )

    store = Publication(deliveries.sparkSession, output)
    return start_merge_stream(deliveries, store, merge_batch, every)


def start_top_studios(
    snapshot: DataFrame,
    detail_updates: DataFrame,
    output: str,
    top_n: int = rules.TOP_N,
    every: str | None = None,
) -> StreamingQuery:
    """Publish the studio ranking to ``RANKING_TABLE`` after each batch of inserted, updated and removed titles.

    Each batch retracts the old scores of the affected titles from their studios' tallies and adds the new
    ones. Scores are summed as integers per binary exponent, so retractions are exact and leave no
    floating-point error. Titles and tallies are committed atomically, so replaying a batch is idempotent.
    """

    def select_scores(fetches: DataFrame) -> DataFrame:
        score = when(~col("removed"), col("score")).alias("score")
        return enrich_details(fetches).select(
            KEY, *FETCH_ORDER, "primary_studio", score
        )

    def update_tallies_and_ranking(partial_tallies: DataFrame) -> None:
        STUDIO_TALLIES.upsert(
            store,
            _sum_by_tally(partial_tallies).withColumn("revision", lit(store.version)),
            unique=True,
        )
        studio_scores = (
            STUDIO_TALLIES.read(store)
            .groupBy("tally.primary_studio")
            .agg(
                F.sum("titles").alias("scored_titles"),
                expr(
                    "try_divide(sum(double(units) * pow(2, tally.exponent)), sum(titles)) AS avg_score"
                ),
            )
        )
        store.replace(RANKING_TABLE, rank_studios(studio_scores, top_n))

    def merge_batch(batch_df: DataFrame) -> None:
        updates_df = materialize(get_latest_records(batch_df, [KEY], FETCH_ORDER))
        old_scores = materialize(
            get_latest_records(
                TITLE_SCORES.versions_of(store, updates_df), [KEY], FETCH_ORDER
            )
        )
        new_scores = TITLE_SCORES.upsert(store, updates_df.unionByName(old_scores))
        deltas = materialize(
            _sum_by_tally(
                _compute_tally_deltas(new_scores, 1).union(
                    _compute_tally_deltas(old_scores, -1)
                )
            )
        )
        old_tallies = get_latest_records(
            STUDIO_TALLIES.versions_of(store, deltas), ["tally"], ["revision"]
        )
        update_tallies_and_ranking(deltas.unionByName(old_tallies.drop("revision")))

    store = Publication(snapshot.sparkSession, output)
    if not store.has(TITLE_SCORES.name):
        with store.release():
            update_tallies_and_ranking(
                _compute_tally_deltas(
                    TITLE_SCORES.create(
                        store, select_scores(snapshot_to_fetches(snapshot))
                    ),
                    1,
                )
            )
    return start_merge_stream(
        select_scores(filter_valid_fetches(detail_updates)), store, merge_batch, every
    )


def _compute_tally_deltas(titles: DataFrame, sign: int) -> DataFrame:
    """Compute each scored title's delta to its (studio, exponent) ``tally``. A ``sign`` of 1 adds and -1 retracts."""
    return titles.filter("score IS NOT NULL").selectExpr(
        f"struct(primary_studio, {_SCORE_EXPONENT_SQL} AS exponent) AS tally",
        f"{sign} AS titles",
        f"CAST({sign} * bigint(score / pow(2, {_SCORE_EXPONENT_SQL})) AS decimal(38, 0)) AS units",
    )


def _sum_by_tally(partial_tallies: DataFrame) -> DataFrame:
    return partial_tallies.groupBy("tally").agg(
        F.sum("titles").alias("titles"), F.sum("units").alias("units")
    )


def _extract_keyless_records(validated_df: DataFrame, side: str) -> DataFrame:
    keyless_df = extract_keyed_records(validated_df.filter("sound"), side).filter(
        col(KEY).isNull()
    )
    record_id = concat_ws("/", DELIVERY_KEY, lit(side), "record_no")
    return parse_record_fields(keyless_df, side).withColumns(
        {"side": lit(side), "record": record_id}
    )
