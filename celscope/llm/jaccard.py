"""An exact Jaccard self-join on word shingles, by pigeonholing parity sketches (see ``parity``).

1. Every text is sketched, and identical sets are merged under one representative.
2. Each set sends just enough blocks into a count to meet any partner. Most share none and are done.
3. The rest are sketched again and rank their blocks by rarity, so that blocks made of boilerplate
   are not joined on while a set has enough others. A block's first holder is its pivot, and the sets that
   join on any block of one pivot are a neighbourhood. Every similar pair lies in some neighbourhood,
   but not once for each of the hundreds of blocks that it shares.
4. Neighbourhoods are cut into tiles of bounded size, in which candidates are filtered by Hamming
   distance and verified on their shingles. Only verified links leave a task.

A document's set holds its distinct shingles of ``words`` words, as 64-bit hashes. Words are the runs
between ASCII white space, with A-Z in lower case. A text of fewer words is one shingle. A null or blank
text has none and is linked with nothing, and so is a row without ``doc_id``. Rows that share a
``doc_id`` are one document with several texts. Other columns are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    every,
    expr,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from celscope.llm.parcels import (
    PACKED_SCHEMA,
    pack_by_key,
    get_num_buckets,
    coalesce_batches,
    to_record_array,
    map_with_key_totals,
)
from celscope.llm.parity import Threshold, build_bit_sketches, find_similar_sets
from celscope.llm.tables import join_key_table, with_membership_flag
from celscope.llm.text import (
    Ragged,
    ngrams,
    concat_ranges,
    iter_chunked_batches,
    tokenize_on_whitespace,
    text_as_string,
    with_computed_columns,
)
from celscope.operators.components import connected_components
from celscope.sources.workspace import materialize, unit_of_work

SHINGLE_SIZE = 5
SIMILARITY_THRESHOLD = 0.8
# Comparing is quadratic within a tile, so the tiles that need only connect a group are kept small.
CONNECTING_TILE_SETS = 128
TILE_SETS = 512
SHINGLES_PER_TILE = 1 << 19

_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()})
_KEY_POSTING_DTYPE = np.dtype(
    [("key", np.int64), ("text_id", np.int64), ("doc_id", np.int64)]
)
_BLOCK_DTYPE = np.dtype(
    [("key", np.uint64), ("set_id", np.int64), ("band", np.int8), ("needed", np.int32)]
)


@dataclass(frozen=True)
class SimilarPairs:
    """``links`` (``a`` < ``b``, ``similarity``) between representatives, and the ``members`` they stand for.

    ``members`` has ``doc_id``, ``n_shingles`` and ``representative``, the least id with the same set.
    """

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame, similarity: float = SIMILARITY_THRESHOLD, words: int = SHINGLE_SIZE
) -> SimilarPairs:
    """Every pair of different sets with at least this similarity.

    A group of near copies has quadratically many such pairs. ``similar_groups`` never lists them.
    """
    threshold = Threshold.of(similarity)
    members, sets, seats = _build_candidate_buckets(docs, threshold, words)
    links = _verify_candidates(
        _crossed_tiles(seats.withColumn("probes", lit(True))),
        sets,
        threshold,
        spanning=False,
    )
    return SimilarPairs(
        members,
        materialize(
            links.groupBy("a", "b").agg(F.max("similarity").alias("similarity"))
        ),
    )


def find_similar_groups(
    docs: DataFrame, similarity: float = SIMILARITY_THRESHOLD, words: int = SHINGLE_SIZE
) -> DataFrame:
    """For every row: ``doc_id``, ``n_shingles`` and ``component_id``, the least id that its links reach.

    Sets that are known to be connected are not compared. At first each set sits only in the neighbourhood
    of its least pivot, and a large one is dealt into small tiles in two different ways. That connects a
    group of near copies of any size in linear time. In any neighbourhood that this has not settled, the sets
    outside its largest component are then compared with all the others, so no link that matters is missed.
    """
    threshold = Threshold.of(similarity)
    with unit_of_work():
        members, sets, seats = _build_candidate_buckets(docs, threshold, words)
        tiles = _tile_count(col("is_first"), CONNECTING_TILE_SETS)
        seats = _with_bucket_stats(
            seats, tiles.alias("tiles"), every("is_first").alias("all_first")
        )
        links = _verify_candidates(
            _split_into_tiles(seats.where("is_first")), sets, threshold, spanning=True
        )
        merges = connected_components(
            links.drop("similarity").union(members.select("doc_id", "representative"))
        )
        groups = _relabel_components(
            members.selectExpr("doc_id", "n_shingles", "doc_id AS component"),
            merges,
            "doc_id",
        )

        unsettled = _mark_probe_sets(
            _relabel_components(
                seats.where("tiles > 1 OR NOT all_first"), merges, "set_id"
            )
        )
        if not unsettled.isEmpty():
            links = _verify_candidates(
                _crossed_tiles(_merge_overlapping_buckets(unsettled)),
                sets,
                threshold,
                spanning=True,
            )
            groups = _relabel_components(groups, connected_components(links), "doc_id")
        return materialize(
            groups.selectExpr("doc_id", "n_shingles", "component AS component_id"),
            outlive_unit=True,
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY_THRESHOLD, words: int = SHINGLE_SIZE
) -> DataFrame:
    """The rows of the least ``doc_id`` of each group, and those without an id, with their columns as they were."""
    surplus = (
        find_similar_groups(docs, similarity, words)
        .where("doc_id <> component_id")
        .select("doc_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    return (
        with_membership_flag(rows, surplus, "surplus", spread_by=["row.text"])
        .where("NOT surplus")
        .select("row.*")
    )


def _build_candidate_buckets(
    docs: DataFrame, threshold: Threshold, words: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The members, the sets that may have a partner, and their seats, whose ``component`` starts as their id."""
    texts = docs.select(col("doc_id").cast("bigint"), text_as_string(docs))

    def shingle_sets(cells: pa.Array) -> Ragged:
        return ngrams(
            tokenize_on_whitespace(cells), words, whole_if_short=True
        ).distinct()

    def sketch(cells: pa.Array) -> list:
        sets = shingle_sets(cells)
        blocks = threshold.blocks(sets, all_filled=False)
        keys = Ragged(
            blocks.keys.values,
            blocks.keys.offsets[
                np.searchsorted(blocks.owners, np.arange(len(sets) + 1))
            ],
        )
        return [
            sets.sizes,
            pa.array(map(xxhash.xxh128_digest, sets), pa.binary()),
            keys.sizes,
            keys.pack(),
        ]

    with unit_of_work():
        schema = "n_shingles bigint, digest binary, n_keys bigint, keys binary"
        sketches = with_computed_columns(texts, col("text"), sketch, schema).drop(
            "text"
        )
        sketched = materialize(
            sketches.withColumn("text_id", monotonically_increasing_id())
        )
        members = materialize(
            _assign_representatives(sketched.drop("text_id", "keys")), outlive_unit=True
        )
        suspects = with_membership_flag(
            texts, _find_sets_with_shared_keys(sketched, members), "suspect"
        ).where("suspect")
        shingled = with_computed_columns(
            suspects,
            col("text"),
            lambda cells: [shingle_sets(cells).pack()],
            "shingles binary",
        )
        numbered = shingled.selectExpr(
            "monotonically_increasing_id() AS set_id",
            "doc_id",
            "length(shingles) div 8 AS size",
            "shingles",
        )
        sets = materialize(numbered, outlive_unit=True)
        seats = _assign_buckets(sets, threshold).join(
            sets.selectExpr("set_id", "size", "doc_id AS component"), "set_id"
        )
        return members.drop("n_keys"), sets, materialize(seats, outlive_unit=True)


def _assign_representatives(sketched: DataFrame) -> DataFrame:
    takes_part = expr("n_shingles > 0 AND doc_id IS NOT NULL")
    extremes = (F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    classes = materialize(
        sketched.where(takes_part)
        .groupBy("digest")
        .agg(*extremes)
        .where("first < last")
    )
    classed = join_key_table(
        sketched, classes, ["digest"], "left", spread_by=["doc_id"]
    )
    representative = coalesce(when(takes_part, col("first")), "doc_id")
    return classed.select(
        "doc_id", "n_shingles", representative.alias("representative"), "n_keys"
    )


def _find_sets_with_shared_keys(sketched: DataFrame, members: DataFrame) -> DataFrame:
    """The representatives that do not have all their keys to themselves, at most once for each of their texts.

    A near copy shares keys in ever more lanes as the corpus grows. So it is not reported where its keys meet,
    but in a lane of its own, to which their counts come back.
    """
    lanes = get_num_buckets(
        members.sparkSession, members.agg(F.sum("n_keys")).first()[0]
    )

    def holdings(batch: pa.RecordBatch) -> list[np.ndarray]:
        keys = Ragged.unpack(batch["keys"], np.int64)
        holders = (
            np.repeat(batch[name].to_numpy(), keys.sizes)
            for name in ("text_id", "doc_id")
        )
        return [to_record_array(_KEY_POSTING_DTYPE, keys.values, *holders)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for [held] in coalesce_batches(
            map(holdings, iter_chunked_batches(batches, "keys"))
        ):
            yield pack_by_key(held, "text_id", lanes)

    def tally(held: np.ndarray) -> list[np.ndarray]:
        return [held["key"], np.ones(len(held), np.int8)]

    def sharers(held: np.ndarray, totals: np.ndarray) -> pa.Table:
        return pa.table({"doc_id": pd.unique(held["doc_id"][totals[0] > 1])})

    parcels = (
        sketched.where("doc_id IS NOT NULL")
        .select("text_id", "doc_id", "keys")
        .mapInArrow(deal, PACKED_SCHEMA)
    )
    sharing = map_with_key_totals(
        parcels, _KEY_POSTING_DTYPE, lanes, tally, (np.add,), sharers, "doc_id bigint"
    )
    return sharing.join(
        members.where("doc_id = representative").select("doc_id").distinct(),
        "doc_id",
        "left_semi",
    )


def _assign_buckets(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """The ``pivot`` of each shared block that is among the ``slack + 1`` rarest of a ``set_id`` in some band.

    That is so if it and the commoner ones, which are all shared too, are as many as ``needed`` to agree.
    The seat at a set's least pivot ``is_first``.
    """
    lanes = get_num_buckets(sets.sparkSession, sets.agg(F.sum("size")).first()[0])

    def blocks_of(batch: pa.RecordBatch) -> list[np.ndarray]:
        blocks = threshold.blocks(
            Ragged.unpack(batch["shingles"], np.uint64), all_filled=True
        )
        columns = (
            batch["set_id"].to_numpy()[blocks.owners],
            blocks.bands,
            blocks.keys.sizes - blocks.slack,
        )
        return [
            to_record_array(
                _BLOCK_DTYPE,
                blocks.keys.values,
                *(np.repeat(column, blocks.keys.sizes) for column in columns),
            )
        ]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for [blocks] in coalesce_batches(
            map(blocks_of, iter_chunked_batches(batches, "shingles"))
        ):
            yield pack_by_key(blocks, "set_id", lanes)

    def tally(blocks: np.ndarray) -> list[np.ndarray]:
        return [blocks["key"], np.ones(len(blocks), np.int8), blocks["set_id"]]

    def seat(blocks: np.ndarray, totals: np.ndarray) -> pa.Table:
        shared = np.flatnonzero(totals[0] > 1)
        blocks, (holders, pivots) = blocks.take(shared), totals[:, shared]
        sketches = pd.factorize(
            pd.factorize(blocks["set_id"])[0] << 8 | blocks["band"]
        )[0]
        commonest_first = np.lexsort((-pivots, -holders, sketches))
        sizes = np.bincount(sketches)
        rare = commonest_first[
            concat_ranges(np.ones_like(sizes), sizes)
            >= blocks["needed"][commonest_first]
        ]
        seats = pd.DataFrame(
            {"pivot": pivots[rare], "set_id": blocks["set_id"][rare]}
        ).drop_duplicates()
        is_first = seats["pivot"] == seats.groupby("set_id")["pivot"].transform("min")
        return pa.Table.from_pandas(
            seats.assign(is_first=is_first), preserve_index=False, nthreads=1
        )

    parcels = sets.select("set_id", "shingles").mapInArrow(deal, PACKED_SCHEMA)
    schema = "pivot bigint, set_id bigint, is_first boolean"
    return map_with_key_totals(
        parcels, _BLOCK_DTYPE, lanes, tally, (np.add, np.minimum), seat, schema
    )


def _relabel_components(rows: DataFrame, merges: DataFrame, row_key: str) -> DataFrame:
    merged = join_key_table(
        rows,
        merges.toDF("component", "merged"),
        ["component"],
        "left",
        spread_by=[row_key],
    )
    return merged.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _with_bucket_stats(seats: DataFrame, *figures: Column) -> DataFrame:
    """Add aggregates of each seat's neighbourhood, and leave out the neighbourhoods of a single set."""
    summary = (
        seats.groupBy("pivot")
        .agg(count("*").alias("seats"), *figures)
        .where("seats > 1")
        .drop("seats")
    )
    return join_key_table(
        seats, materialize(summary), ["pivot"], "inner", spread_by=["set_id"]
    )


def _mark_probe_sets(seats: DataFrame) -> DataFrame:
    """The neighbourhoods of several components, in which every set outside the largest, the ``main``, ``probes``."""
    parts = seats.groupBy("pivot", "component").count().groupBy("pivot")
    main = max_by("component", struct("count", "component"))
    largest = parts.agg(count("*").alias("parts"), main.alias("main"))
    marked = join_key_table(
        seats,
        materialize(largest.where("parts > 1")),
        ["pivot"],
        "inner",
        spread_by=["set_id"],
    )
    return materialize(
        marked.selectExpr(
            "pivot",
            "set_id",
            "size",
            "component",
            "main",
            "component <> main AS probes",
        )
    )


def _merge_overlapping_buckets(seats: DataFrame) -> DataFrame:
    """Make one neighbourhood of all that have the same ``main`` component, where that leaves fewer pairs.

    A loose crowd of near copies fills dozens of them with much the same sets, which would meet in each.
    """
    pairs = (count_if("probes").cast("double") * count("*")).alias("pairs")
    each = seats.groupBy("main", "pivot").agg(pairs)
    apart = each.groupBy("main").agg(
        F.sum("pairs").alias("pairs_apart"), F.min("pivot").alias("joint")
    )
    together = (
        seats.select("main", "set_id", "probes").distinct().groupBy("main").agg(pairs)
    )
    cheaper = materialize(
        apart.join(together, "main")
        .where("pairs < pairs_apart")
        .select("main", "joint")
    )
    merged = join_key_table(seats, cheaper, ["main"], "left", spread_by=["set_id"])
    return materialize(
        merged.withColumn("pivot", coalesce("joint", "pivot"))
        .drop("main", "joint")
        .distinct()
    )


def _tile_count(counted: Column, most_sets: int) -> Column:
    load = greatest(
        lit(1 / most_sets), least(col("size") / SHINGLES_PER_TILE, lit(0.5))
    )
    return ceil(F.sum(when(counted, load)))


def _hash_to_tile(seed: Column | str, tiles: str) -> Column:
    return pmod(xxhash64(seed, "pivot", "set_id"), col(tiles))


def _split_into_tiles(seats: DataFrame) -> DataFrame:
    """A small neighbourhood as one tile, and a large one dealt into tiles twice over."""
    dealt = seats.withColumn("row", expr("explode(sequence(1, least(tiles, 2)))"))
    return dealt.withColumns(
        {
            "column": _hash_to_tile("row", "tiles"),
            "probes": lit(True),
            "answers": lit(True),
        }
    )


def _crossed_tiles(seats: DataFrame) -> DataFrame:
    """A grid of tiles for each neighbourhood, in which each set that ``probes`` meets every other set."""
    height, width = (
        _tile_count(counted, TILE_SETS) for counted in (col("probes"), lit(True))
    )
    grid = _with_bucket_stats(seats, height.alias("rows"), width.alias("columns"))

    def side(rows: DataFrame, own: str, other: str) -> DataFrame:
        roles = {"probes": lit(own == "row"), "answers": lit(own == "column")}
        spread = rows.withColumn(other, expr(f"explode(sequence(0, {other}s - 1))"))
        return spread.withColumns({own: _hash_to_tile(lit(0), f"{own}s"), **roles})

    return side(grid.where("probes"), "row", "column").unionByName(
        side(grid, "column", "row")
    )


def _verify_candidates(
    tiles: DataFrame, sets: DataFrame, threshold: Threshold, spanning: bool
) -> DataFrame:
    """In each tile, the links from the sets that probe to those that answer, with their components for ends.

    If ``spanning``, only links that connect something new are looked for.
    """
    place = ("pivot", "row", "column")
    roles = ("component", "probes", "answers")

    def links_in(
        shingles: Ragged, component: np.ndarray, probes: np.ndarray, answers: np.ndarray
    ) -> Iterator[tuple]:
        sketches = build_bit_sketches(shingles)
        ids = component.copy()
        for probe in np.flatnonzero(probes):
            answers[probe] = False
            open_ones = answers & (
                component != component[probe] if spanning else ids > ids[probe]
            )
            linked, similarity = find_similar_sets(
                shingles, sketches, probe, np.flatnonzero(open_ones), threshold
            )
            if spanning and len(linked):
                reached, first = np.unique(component[linked], return_index=True)
                linked = linked[first]
                similarity = similarity[first]
                component[np.isin(component, reached)] = component[probe]
            yield np.full(len(linked), ids[probe]), ids[linked], similarity

    def links_in_lane(lane: pa.Table) -> pa.Table:
        """Most tiles hold two or three sets, too few to be worth a group of their own."""
        shingles = Ragged.unpack(lane["shingles"], np.uint64)
        tile_of = np.stack([lane[name] for name in place])
        columns = [lane[name].to_numpy() for name in roles]
        order = np.lexsort((columns[0], *tile_of))
        found = [(order[:0], order[:0], np.empty(0))]
        for tile in np.split(
            order, np.flatnonzero(np.diff(tile_of[:, order]).any(axis=0)) + 1
        ):
            found.extend(
                links_in(shingles.take(tile), *(column[tile] for column in columns))
            )
        return pa.table(list(map(np.concatenate, zip(*found))), _EDGE_SCHEMA)

    places = materialize(tiles.select("set_id", "size", *place, *roles))
    lanes = get_num_buckets(places.sparkSession, places.agg(F.sum("size")).first()[0])
    filled = join_key_table(
        sets.select("set_id", "shingles"), places.drop("size"), ["set_id"], "inner"
    )
    by_lane = filled.withColumn("lane", pmod(xxhash64(*place), lit(lanes))).groupBy(
        "lane"
    )
    return by_lane.applyInArrow(links_in_lane, "a bigint, b bigint, similarity double")
