import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from celscope.llm import neighbours, queries
from celscope.llm.kdtree import KdTree
from celscope.llm.projection import Projection, ShardSearch, chi_square_quantile
from celscope.llm.tables import read_corpus
from tests.support import collect_sorted_rows


def make_vector_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.coalesce(2).withColumns(
        dict.fromkeys(["length", "cell", "score", "query_id"], lit("extra"))
    )


def compute_recall(results, vectors, query_ids, k):
    """Return recall@k against a brute-force search, asserting that the returned ranks and scores are exact."""
    hits = 0
    for query_id in query_ids:
        scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        result_ids = [row[2] for row in results if row[0] == query_id]
        expected_ranks = enumerate(
            (vec_id for vec_id in exact_ranking if vec_id in result_ids), 1
        )
        assert len(result_ids) == k
        assert [row[1:] for row in results if row[0] == query_id] == [
            (rank, vec_id, scores[vec_id]) for rank, vec_id in expected_ranks
        ]
        hits += len(set(result_ids) & set(exact_ranking[:k]))
    return hits / (k * len(query_ids))


def test_recall_across_shards_and_blocks_with_varied_norms_and_duplicate_vectors(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    vectors = (
        rng.standard_normal((3000, 32)) * rng.lognormal(0, 0.5, (3000, 1))
    ).astype(np.float32)
    vectors[::3] = vectors[0]
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 50)
    vectors_df = make_vector_df(spark, enumerate(vectors))
    index = neighbours.build_index(vectors_df, max_sample=500, shard_rows=400)
    assert index.rows.count() == 3000
    assert max(num_shards for _, num_shards in collect_sorted_rows(index.cells)) >= 3
    results = collect_sorted_rows(
        neighbours.find_nearest_neighbours(
            index, vectors_df.filter("vec_id % 20 = 0"), k=10
        )
    )
    assert compute_recall(results, vectors, range(0, 3000, 20), k=10) > 0.95


def test_query_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = np.array(
        [
            row[1]
            for row in collect_sorted_rows(read_corpus(spark, data_dir, "embeddings"))
        ]
    )
    assert (
        compute_recall(
            collect_sorted_rows(queries.nearest_vectors(spark, data_dir)),
            vectors,
            range(0, len(vectors), 20),
            k=20,
        )
        > 0.95
    )


def test_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0, 0]),
        (8, [1, None]),
        (9, [math.nan, 1]),
        (10, [math.inf, 1]),
    ]
    invalid_rows += [(None, [9, 9])]
    vectors_df = make_vector_df(
        spark,
        [(0, [1, 2]), (1, [-1, 0]), (3, [2]), (2, [0, 1]), (2, [0, 1]), *invalid_rows],
    )
    queries_df = vectors_df.filter("vec_id NOT IN (1, 2, 3)")
    result_df = neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors_df), queries_df, k=20
    )
    assert collect_sorted_rows(result_df) == [(0, 1, 2, 2), (0, 2, 3, 2), (0, 3, 1, -1)]
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        collect_sorted_rows(
            neighbours.find_nearest_neighbours(
                neighbours.build_index(vectors_df.limit(0)), queries_df, k=20
            )
        )
        == []
    )


def test_early_termination_skips_most_of_a_clustered_shard():
    rng = np.random.default_rng(1)
    vectors = np.repeat(
        rng.standard_normal((100, 64)), 80, axis=0
    ) + 0.1 * rng.standard_normal((8000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(8000)
    search = ShardSearch(
        Projection.draw(64, 1.0, 12, 0.99, 0),
        10,
        ids[::80],
        vectors[::80],
        np.full(100, -np.inf),
    )
    query_ids, neighbour_ids, _ = search.run(ids, vectors)
    assert (neighbour_ids // 80 == query_ids // 80).sum() == 1000
    assert search.verified < 0.05 * 100 * 8000


def test_gaps_are_lower_bounds_on_squared_distances_to_leaf_points():
    points, query_points = np.split(
        np.random.default_rng(1).standard_normal((550, 4)), [500]
    )
    tree, leaves = KdTree.build(points, leaf_size=20)
    for leaf_id, (leaf, lower_bounds) in enumerate(
        zip(leaves, tree.gaps(query_points).T)
    ):
        assert (tree.leaf_of(points[leaf]) == leaf_id).all()
        assert (
            lower_bounds
            <= ((query_points[:, None] - points[leaf]) ** 2).sum(axis=2).min(axis=1)
        ).all()


def test_chi_square_quantiles():
    assert [
        chi_square_quantile(0.95, 1),
        chi_square_quantile(0.99, 12),
    ] == pytest.approx([3.8415, 26.2170], abs=1e-4)
