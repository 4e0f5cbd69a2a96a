"""Approximate search within a vector shard using 2-stable projections (SRS: Sun, Wang, Qin, Zhang and Lin, 2014).

A Gaussian projection to ``m`` dimensions multiplies a squared distance by a chi-square variable with ``m``
degrees of freedom. If a query's current k-th best neighbour is at squared distance ``d``, then with
probability ``confidence`` a better one has a squared projected distance within ``d`` times that distribution's
``confidence`` quantile. The search visits the kd-tree leaves of the projected points nearest first, verifies
the points within this radius against their original vectors, and stops when the next leaf is outside it.

Maximum inner product search is reduced to nearest neighbour search by appending a coordinate that gives all
vectors the same norm (Bachrach et al., 2014). Queries are scaled to that norm and have 0 in that coordinate.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from celscope.llm.kdtree import KdTree

LEAF_SIZE = 128

# Matrix products may round differently from a sequential sum, so scores this close to the k-th are recomputed.
_ROUNDING_TOLERANCE = 1e-12
_PAIRS_PER_SUM = 1 << 14


@dataclass(frozen=True)
class Projection:
    """A Gaussian projection ``matrix``, the maximum vector norm (``length``) and the early-stopping ``quantile``."""

    matrix: np.ndarray
    length: float
    quantile: float

    @classmethod
    def draw(
        cls,
        input_dim: int,
        max_norm: float,
        projected_dim: int,
        confidence: float,
        seed: int,
    ) -> "Projection":
        matrix = np.random.default_rng(seed).standard_normal(
            (input_dim + 1, projected_dim)
        )
        return cls(matrix, max_norm, chi_square_quantile(confidence, projected_dim))

    def dense(self, lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert an Arrow list array to a dense float64 matrix, zero-padding shorter vectors."""
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        vectors = np.zeros((len(lists), len(self.matrix) - 1))
        vectors[
            np.arange(vectors.shape[1]) < lists.value_lengths().to_numpy()[:, None]
        ] = lists.flatten().to_numpy()
        return vectors

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.length
        return (
            np.column_stack(
                [scaled, np.sqrt(np.maximum(1 - np.sum(scaled**2, axis=1), 0))]
            )
            @ self.matrix
        )

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        return (
            queries / np.linalg.norm(queries, axis=1, keepdims=True) @ self.matrix[:-1]
        )

    def radius(self, query_norms: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the squared projected distance beyond which a vector is unlikely to reach each query's score."""
        return self.quantile * (
            2 - 2 * scores / (query_norms * self.length) + _ROUNDING_TOLERANCE
        )


class ShardSearch:
    """Top-``k`` search of one shard for a batch of queries, where ``floor`` is each query's minimum score."""

    def __init__(
        self,
        projection: Projection,
        k: int,
        query_ids: np.ndarray,
        queries: np.ndarray,
        floor: np.ndarray,
    ):
        self.projection = projection
        self.k = k
        self.query_ids = query_ids
        self.queries = queries
        self.projected = projection.of_queries(queries)
        self.lengths = np.linalg.norm(queries, axis=1)
        self.floor = floor.copy()
        self.best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        self.verified = 0

    def run(
        self, ids: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search the shard and return the query id, vector id and score of each hit.

        Each query visits leaves in order of increasing distance. Queries advance together in rounds that
        double in size, so a leaf is read once per round for all the queries that have reached it.
        """
        points = self.projection.of_vectors(vectors)
        tree, leaves = KdTree.build(points, LEAF_SIZE)
        leaf_distances = tree.gaps(self.projected)
        leaf_rounds = np.frexp(
            leaf_distances.argsort(axis=1, kind="stable").argsort(axis=1)
        )[1]
        for round_idx in range(leaf_rounds.max() + 1):
            visit_mask = (leaf_rounds == round_idx) & (
                leaf_distances
                <= self.projection.radius(self.lengths, self.floor)[:, None]
            )
            if not visit_mask.any():
                break
            visits = (
                (np.flatnonzero(mask), leaf)
                for mask, leaf in zip(visit_mask.T, leaves)
                if mask.any()
            )
            self._keep_best(
                [
                    self._verify(query_idx, ids[leaf], vectors[leaf], points[leaf])
                    for query_idx, leaf in visits
                ]
            )
        return self.query_ids[self.best[0]], *self.best[1:]

    def _verify(
        self,
        query_idx: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        points: np.ndarray,
    ) -> tuple:
        """Score one leaf's points that are within the radius of the given queries, and return the top hits."""
        query_points = self.projected[query_idx]
        distances = (
            np.sum(query_points**2, axis=1)[:, None]
            + np.sum(points**2, axis=1)
            - 2 * query_points @ points.T
        )
        is_candidate = (
            distances
            <= self.projection.radius(self.lengths[query_idx], self.floor[query_idx])[
                :, None
            ]
        )
        is_candidate &= self.query_ids[query_idx, None] != ids
        self.verified += np.count_nonzero(is_candidate)

        scores = np.where(is_candidate, self.queries[query_idx] @ vectors.T, -np.inf)
        min_scores = self.floor[query_idx]
        if len(ids) > self.k and np.isinf(min_scores).any():
            min_scores = np.maximum(
                min_scores, np.partition(scores, -self.k, axis=1)[:, -self.k]
            )
        margin = _ROUNDING_TOLERANCE * self.lengths[query_idx] * self.projection.length
        rows, cols = np.nonzero(
            is_candidate & (scores >= (min_scores - margin)[:, None])
        )
        exact_scores = np.empty(len(rows))
        for start in range(0, len(rows), _PAIRS_PER_SUM):
            batch = slice(start, start + _PAIRS_PER_SUM)
            exact_scores[batch] = np.cumsum(
                self.queries[query_idx[rows[batch]]] * vectors[cols[batch]], axis=1
            )[:, -1]
        return _top_k_per_query(query_idx[rows], ids[cols], exact_scores, self.k)

    def _keep_best(self, hits: list[tuple]) -> None:
        query_idx, _, scores = self.best = _top_k_per_query(
            *map(np.concatenate, zip(self.best, *hits)), self.k
        )
        is_kth = (
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
            == self.k - 1
        )
        self.floor[query_idx[is_kth]] = np.maximum(
            self.floor[query_idx[is_kth]], scores[is_kth]
        )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute a chi-square quantile by bisection, using the series expansion of the incomplete gamma function."""

    def cdf(value: float) -> float:
        powers = (dof / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _top_k_per_query(
    query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple:
    """Return each query's top ``k`` hits by descending score, breaking ties by smaller id."""
    order = np.lexsort((ids, -scores, query_idx))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return query_idx[top_k], ids[top_k], scores[top_k]
