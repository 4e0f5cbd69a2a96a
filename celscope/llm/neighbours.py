"""Approximate nearest neighbour search by inner product, over a sharded Spark index (see ``projection``).

The top levels of the kd-tree are fitted on a bounded sample and partition the projected space into cells.
Every vector is assigned to a cell, and oversized cells are hashed into several shards. A query first searches
one shard of its own cell. The k-th best score there sets its chi-square radius, and it is then routed only to
the other shards whose cells intersect that radius. A task holds one shard and one block of queries at a time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from celscope.llm.kdtree import KdTree
from celscope.llm.projection import Projection, ShardSearch
from celscope.llm.text import Ragged
from celscope.operators.ordered import take_lowest_hashes, get_top_n_per_group
from celscope.sources.workspace import materialize

PROJECTED_DIMENSIONS = 12
CONFIDENCE = 0.99
MAX_SAMPLE_SIZE = 1 << 16
ROWS_PER_SHARD = 1 << 13
QUERIES_PER_BLOCK = 1 << 11

_DISTANCES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class NeighbourIndex:
    """A sharded vector index. ``rows`` has each vector and its ``cell``, and ``cells`` has each cell's shard count.

    There are fewer cells than sampled vectors, so tables with one row per cell are safe to broadcast.
    """

    projection: Projection
    tree: KdTree
    rows: DataFrame
    cells: DataFrame


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and ``length`` (L2 norm), dropping null ids and null, zero or non-finite vectors.

    Duplicate ids are resolved by keeping the lexicographically greatest vector.
    """
    norm = sqrt(
        aggregate("embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    with_norm = vectors.select(
        col("vec_id").cast("bigint"), "embedding", norm.alias("length")
    )
    valid = with_norm.filter(
        "vec_id IS NOT NULL AND length > 0 AND length < double('infinity')"
    )
    return (
        valid.groupBy("vec_id")
        .agg(F.max(struct("embedding", "length")).alias("own"))
        .select("vec_id", "own.*")
    )


def build_index(
    vectors: DataFrame,
    projected_dims: int = PROJECTED_DIMENSIONS,
    confidence: float = CONFIDENCE,
    max_sample: int = MAX_SAMPLE_SIZE,
    shard_rows: int = ROWS_PER_SHARD,
    seed: int = 0,
) -> NeighbourIndex:
    """Index all valid vectors. The cells, which only partition the work, are fitted on at most ``max_sample`` of them.

    ``confidence`` is the minimum probability of finding any given true neighbour. Shorter vectors are zero-padded.
    """
    valid_vectors = materialize(filter_valid_vectors(vectors))
    count, dimensions, max_norm = valid_vectors.agg(
        F.count("*"), F.max(size("embedding")), F.max("length")
    ).first()
    projection = Projection.draw(
        dimensions or 1, max_norm or 1.0, projected_dims, confidence, seed
    )

    def project(embeddings: pa.Array) -> pa.Array:
        points = projection.of_vectors(projection.dense(embeddings))
        return Ragged.of_sizes(
            points.ravel(), np.full(len(points), projected_dims)
        ).pack()

    sampled_vectors = take_lowest_hashes(
        valid_vectors, xxhash64("vec_id"), max_sample, "vec_id"
    )
    packed = (
        sampled_vectors.select(arrow_udf(project, "binary")("embedding"))
        .toArrow()
        .column(0)
    )
    sample = Ragged.unpack(packed, np.float64).values.reshape(-1, projected_dims)
    tree, _ = KdTree.build(sample, shard_rows * len(sample) / max(count, 1))

    def assign_cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            tree.leaf_of(projection.of_vectors(projection.dense(embeddings)))
        )

    indexed_vectors = materialize(
        valid_vectors.select(
            "vec_id",
            "embedding",
            arrow_udf(assign_cells, "bigint")("embedding").alias("cell"),
        )
    )
    cells = materialize(
        indexed_vectors.groupBy("cell").agg(
            ceil(F.count("*") / shard_rows).alias("shards")
        )
    )
    return NeighbourIndex(projection, tree, indexed_vectors, cells)


def find_nearest_neighbours(
    index: NeighbourIndex, queries: DataFrame, k: int
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each valid vector in ``queries``, excluding the query's own id.

    Rows have ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product summed in double
    precision. Ties are broken by the smaller id. A query with ``k`` candidates or fewer returns them all, and
    one with no candidates returns no rows. Other input columns are ignored.
    """
    projection, tree = index.projection, index.tree
    truncated_query = F.slice("embedding", 1, len(projection.matrix) - 1).alias("query")
    valid_queries = filter_valid_vectors(queries).select(
        col("vec_id").alias("query_id"), truncated_query
    )

    def assign_home_cells(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(projection.of_queries(projection.dense(vectors))))

    def find_cells_in_radius(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_size = math.ceil(_DISTANCES_PER_BATCH / len(tree))
        for batch in (
            input_batch.slice(start, batch_size)
            for input_batch in batches
            for start in range(0, len(input_batch), batch_size)
        ):
            vectors = projection.dense(batch["query"])
            radius = projection.radius(
                np.linalg.norm(vectors, axis=1), batch["floor"].to_numpy()
            )
            in_radius = tree.gaps(projection.of_queries(vectors)) <= radius[:, None]
            cells = Ragged.of_sizes(
                np.flatnonzero(in_radius) % len(tree), in_radius.sum(axis=1)
            )
            yield batch.append_column("cells", cells.lists())

    assigned_queries = materialize(
        valid_queries.withColumn(
            "home", arrow_udf(assign_home_cells, "bigint")("query")
        )
    )
    home_shard = pmod(xxhash64("query_id"), col("shards"))
    home_probes = assigned_queries.withColumn("cell", col("home")).join(
        broadcast(index.cells), "cell"
    )
    home_hits = materialize(
        _search_shards(
            index,
            home_probes.withColumns({"shard": home_shard, "floor": lit(-math.inf)}),
            k,
        )
    )

    score_thresholds = home_hits.groupBy("query_id").agg(
        when(F.count("*") == k, F.min("score")).alias("floor")
    )
    bounded_queries = assigned_queries.join(
        score_thresholds, "query_id", "left"
    ).fillna({"floor": -math.inf})
    routes = materialize(
        bounded_queries.mapInArrow(
            find_cells_in_radius,
            f"{bounded_queries.schema.toDDL()}, cells array<bigint>",
        )
    )
    remaining_probes = (
        routes.withColumn("cell", explode("cells"))
        .join(broadcast(index.cells), "cell")
        .withColumn("shard", expr("explode(sequence(0, shards - 1))"))
        .filter((col("cell") != col("home")) | (col("shard") != home_shard))
    )
    top_k = get_top_n_per_group(
        home_hits.union(_search_shards(index, remaining_probes, k)),
        ["query_id"],
        [desc("score")],
        "vec_id",
        k,
    )
    return top_k.selectExpr("query_id", "position AS rank", "vec_id", "score")


def _search_shards(index: NeighbourIndex, visits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits for each (query, shard) pair in ``visits``. Shards are replicated once per query block."""
    projection = index.projection

    def search(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        if len(query_block) and len(shard):
            shard = shard.sort_by("vec_id")
            queries = (
                query_block["query_id"].to_numpy(),
                projection.dense(query_block["query"]),
                query_block["floor"].to_numpy(),
            )
            candidates = (
                shard["vec_id"].to_numpy(),
                projection.dense(shard["embedding"]),
            )
            hits = ShardSearch(projection, k, *queries).run(*candidates)
        return pa.table(list(hits), ["query_id", "vec_id", "score"])

    block_count = ceil(F.count("*") / col("shards") / QUERIES_PER_BLOCK).alias("blocks")
    blocks_per_cell = broadcast(
        materialize(visits.groupBy("cell", "shards").agg(block_count))
    )
    group_cols = ("cell", "shard", "block")
    query_blocks = (
        visits.drop("shards")
        .join(blocks_per_cell, "cell")
        .withColumn("block", expr("pmod(xxhash64(1, query_id), blocks)"))
    )
    shards = (
        index.rows.join(blocks_per_cell, "cell")
        .selectExpr(
            "*",
            "pmod(xxhash64(vec_id), shards) AS shard",
            "explode(sequence(0, blocks - 1)) AS block",
        )
        .select(*group_cols, "vec_id", "embedding")
    )
    grouped = (
        query_blocks.select(*group_cols, "query_id", "query", "floor")
        .groupBy(*group_cols)
        .cogroup(shards.groupBy(*group_cols))
    )
    return grouped.applyInArrow(search, "query_id bigint, vec_id bigint, score double")
