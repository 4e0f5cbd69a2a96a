"""A kd-tree over low-dimensional points, with vectorised batch queries."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """A complete tree in heap order: node ``n`` splits on ``axes[n]`` at ``cuts[n]`` into ``2n`` and ``2n + 1``.

    ``lows`` and ``highs`` hold each leaf's bounding box. Together the boxes cover the whole space.
    """

    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, leaf_size: float
    ) -> tuple["KdTree", list[np.ndarray]]:
        """Median-split on the highest-variance axis down to ``leaf_size``. Return the tree and each leaf's point indices."""
        axes = [0]
        cuts = [0.0]
        leaves = [np.arange(len(points))]
        highs = np.full((1, points.shape[1]), np.inf)
        lows = -highs
        while len(points) / len(leaves) > max(leaf_size, 2):
            lows = np.repeat(lows, 2, axis=0)
            highs = np.repeat(highs, 2, axis=0)
            children = []
            for indices in leaves:
                axis = points[indices].var(axis=0).argmax()
                left, right = np.array_split(
                    indices[np.argsort(points[indices, axis], kind="stable")], 2
                )
                highs[len(children), axis] = lows[len(children) + 1, axis] = points[
                    right[0], axis
                ]
                axes.append(axis)
                cuts.append(points[right[0], axis])
                children += [left, right]
            leaves = children
        return cls(np.array(axes), np.array(cuts), lows, highs), leaves

    def __len__(self) -> int:
        return len(self.lows)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(len(self).bit_length() - 1):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self.axes[nodes]] >= self.cuts[nodes]
            )
        return nodes - len(self)

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's bounding box."""
        squared_distances = np.zeros((len(points), len(self)))
        for coords, low, high in zip(points.T[:, :, None], self.lows.T, self.highs.T):
            squared_distances += (coords - np.clip(coords, low, high)) ** 2
        return squared_distances
