"""A vantage-point tree (Yianilos, 1993) over 64-bit fingerprints, stored in two arrays.

Each node partitions its points by Hamming distance to a vantage point: those within the node's radius go to the
inner child, the rest to the outer child. By the triangle inequality, two points at most ``k`` bits apart differ by
at most ``k`` in that distance, so a search visits a child only if the query is within ``k`` of its distance range.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from cartferry.llm.blocks import expand_ranges

BITS = 64
LEAF_SIZE = 16
VANTAGE_CANDIDATES = 6
# Approximate limit on the branches or comparisons a search holds in memory at once.
MAX_FRONTIER = 1 << 17


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int16)


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree: node 1 is the root, and node ``n`` has children ``2n`` (inner) and ``2n + 1`` (outer)."""

    vantage: np.ndarray
    radius: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int, max_distance: int) -> VantageTree:
        """Build the tree level by level, giving each node the sampled vantage point with the lowest search cost."""
        tree = cls(np.zeros(1 << depth, np.int64), np.full(1 << depth, BITS, np.int16))
        node = np.ones(len(points), np.int64)
        rng = np.random.default_rng(0)
        for level in range(depth):
            width = 1 << level
            best_cost = np.full(width, np.inf)
            for _ in range(VANTAGE_CANDIDATES):
                candidate = np.zeros(width, np.int64)
                shuffled = rng.permutation(len(points))
                candidate[node[shuffled] - width] = points[shuffled]
                distances = hamming_distance(points, candidate[node - width])
                radius, cost = _median_splits(
                    node - width, distances, width, max_distance
                )
                improved = np.flatnonzero(cost < best_cost)
                tree.vantage[width + improved], tree.radius[width + improved] = (
                    candidate[improved],
                    radius[improved],
                )
                best_cost[improved] = cost[improved]
            node = tree._child(node, points)
        return tree

    @property
    def leaves(self) -> int:
        return len(self.vantage)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf each point belongs to."""
        node = np.ones(len(points), np.int64)
        for _ in range(self.leaves.bit_length() - 1):
            node = self._child(node, points)
        return node - self.leaves

    def reach(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, leaf) pairs for every leaf that may contain a point within ``max_distance``."""
        stack = [(queries, np.ones(len(queries), np.int64))] if len(queries) else []
        while stack:
            queries, node = stack.pop()
            if len(queries) > MAX_FRONTIER:
                stack += zip(np.array_split(queries, 2), np.array_split(node, 2))
            elif node[0] >= self.leaves:
                yield queries, node - self.leaves
            else:
                signed_distance = (
                    hamming_distance(queries, self.vantage[node]) - self.radius[node]
                )
                visit_inner = signed_distance <= max_distance
                visit_outer = signed_distance > -max_distance
                children = np.concatenate(
                    [2 * node[visit_inner], 2 * node[visit_outer] + 1]
                )
                stack.append(
                    (
                        np.concatenate([queries[visit_inner], queries[visit_outer]]),
                        children,
                    )
                )

    def _child(self, node: np.ndarray, points: np.ndarray) -> np.ndarray:
        return 2 * node + (
            hamming_distance(points, self.vantage[node]) > self.radius[node]
        )


class NeighbourIndex:
    """Range search index that fits a vantage-point tree to its points and stores them sorted by leaf."""

    def __init__(self, points: np.ndarray, max_distance: int):
        self._max_distance = max_distance
        self._tree = VantageTree.fit(
            points, (len(points) // LEAF_SIZE).bit_length(), max_distance
        )
        leaf = self._tree.home(points)
        order = np.argsort(leaf)
        self._points, self._offsets = points[order], np.searchsorted(
            leaf[order], np.arange(self._tree.leaves + 1)
        )

    def neighbours(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of all (query, point) pairs within ``max_distance``. The search is exact."""
        for query_batch, leaf in self._tree.reach(queries, self._max_distance):
            starts = self._offsets[leaf]
            ends = self._offsets[leaf + 1]
            split_indices = (
                np.flatnonzero(np.diff(np.cumsum(ends - starts) // MAX_FRONTIER)) + 1
            )
            for chunk in np.split(np.arange(len(leaf)), split_indices):
                query_idx, point_idx = expand_ranges(starts[chunk], ends[chunk])
                left = query_batch[chunk][query_idx]
                right = self._points[point_idx]
                is_neighbour = hamming_distance(left, right) <= self._max_distance
                yield left[is_neighbour], right[is_neighbour]


def _median_splits(
    node: np.ndarray, distances: np.ndarray, n_nodes: int, margin: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's most balanced split radius and its cost, the number of candidate pairs left to compare."""
    histogram = np.bincount(
        node * (BITS + 1) + distances, minlength=n_nodes * (BITS + 1)
    ).reshape(n_nodes, BITS + 1)
    cumsum = histogram.cumsum(axis=1)
    total = cumsum[:, -1]
    radius = np.abs(2 * cumsum - total[:, None]).argmin(axis=1)
    n_low, n_inner, n_high = (
        cumsum[np.arange(n_nodes), np.clip(radius + d, 0, BITS)]
        for d in (-margin, 0, margin)
    )
    return radius, n_inner * n_high + (total - n_inner) * (total - n_low)
