"""Random projection forest for approximate nearest neighbour search within one shard."""

import heapq
import itertools
import math
from collections.abc import Iterator

import numpy as np

_QUERIES_PER_BATCH = 256


class ProjectionForest:
    """Complete binary trees that split each node along the direction between two random points.

    Median splits keep the leaves balanced even with many duplicate vectors. An extra coordinate
    gives all vectors the same norm (Bachrach et al., RecSys 2014), which reduces maximum inner
    product search to nearest neighbour search. Nodes are 1-indexed, with children 2n and 2n + 1.
    """

    def __init__(self, vectors: np.ndarray, n_trees: int, leaf_size: int, seed: int):
        points = _project_to_sphere(vectors)
        depth = max(math.ceil(math.log2(len(points) / leaf_size)), 0)
        self._n_leaves = 2**depth
        self._cuts = [
            leaf * len(points) // self._n_leaves for leaf in range(self._n_leaves + 1)
        ]
        self._normals = np.zeros(
            (n_trees, self._n_leaves, vectors.shape[1]), np.float32
        )
        self._offsets = np.zeros((n_trees, self._n_leaves), np.float32)
        self._rows = np.tile(np.arange(len(points)), (n_trees, 1))
        rng = np.random.default_rng(seed)
        for tree, node in itertools.product(range(n_trees), range(1, self._n_leaves)):
            self._split(points, tree, node, rng)

    def candidates(self, queries: np.ndarray, budget: int) -> Iterator[np.ndarray]:
        """Yield distinct row indices per query from about `budget` entries in its nearest leaves."""
        directions = _l2_normalize(
            queries / np.abs(queries).max(axis=1, keepdims=True)
        ).astype(np.float32)
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = directions[start : start + _QUERIES_PER_BATCH]
            for margins in np.tensordot(batch, self._normals, (1, 2)) - self._offsets:
                seen = np.zeros(self._rows.shape[1], bool)
                seen[np.concatenate(list(self._nearest_leaves(margins, budget)))] = True
                yield np.flatnonzero(seen)

    def _split(
        self, points: np.ndarray, tree: int, node: int, rng: np.random.Generator
    ) -> None:
        width = self._n_leaves >> (node.bit_length() - 1)
        first_leaf = node * width - self._n_leaves
        start, middle, end = (
            self._cuts[first_leaf + step] for step in (0, width // 2, width)
        )
        rows = self._rows[tree, start:end]
        point_a, point_b = points[rows[rng.integers(len(rows), size=2)]]
        normal = _l2_normalize(
            point_a
            - point_b
            + np.float32(1e-6) * rng.standard_normal(len(point_a), "f4")
        )
        projections = points[rows] @ normal
        order = np.argpartition(projections, middle - start)
        self._normals[tree, node] = normal[:-1]
        self._offsets[tree, node] = projections[order[middle - start]]
        rows[:] = rows[order]

    def _nearest_leaves(self, margins: np.ndarray, budget: int) -> Iterator[np.ndarray]:
        """Search all trees best-first, ordered by the summed squared margins of crossed splits."""
        queue = [(0.0, tree, 1) for tree in range(len(margins))]
        while queue and budget > 0:
            cost, tree, node = heapq.heappop(queue)
            while node < self._n_leaves:
                margin = margins.item(tree, node)
                node = 2 * node + (margin >= 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            leaf = node - self._n_leaves
            budget -= self._cuts[leaf + 1] - self._cuts[leaf]
            yield self._rows[tree, self._cuts[leaf] : self._cuts[leaf + 1]]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _project_to_sphere(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max()
    sq_norms = np.square(vectors).sum(axis=1)
    return _l2_normalize(
        np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
    ).astype(np.float32)
