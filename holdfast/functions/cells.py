"""K-d tree partitioning of low-dimensional space, and executor-side k-NN search within a cell."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Squared distances that are equal when rounded to this many decimals count as ties.
DISTANCE_DECIMALS = 12

_POINTS_PER_LEAF = 64
_QUERY_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class KDTree:
    """A k-d tree stored in heap order: node ``i`` has children ``2i`` and ``2i + 1``."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, leaf_size: int, min_leaf_size: int) -> KDTree:
        """Build a tree by splitting at medians until leaves hold about ``leaf_size`` points.

        Every split leaves at least ``min_leaf_size`` points on each side.
        """
        num_leaves = 2 ** max(math.ceil(math.log2(max(len(points), 1) / leaf_size)), 0)
        axes = np.zeros(num_leaves, np.intp)
        cuts = np.zeros(num_leaves)
        pending = {1: points}
        for node in range(1, num_leaves):
            node_points = pending.pop(node)
            axes[node], cuts[node] = _find_median_split(node_points, min_leaf_size)
            is_right = node_points[:, axes[node]] > cuts[node]
            pending[2 * node], pending[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )
        return cls(axes, cuts)

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, cell ID) pairs for the cells that may be within each point's radius.

        A radius of 0 matches exactly one cell.
        """
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.intp)
        for _ in range(len(self.cuts).bit_length() - 1):
            cuts = self.cuts[nodes]
            offsets = points[rows, self.axes[nodes]] - cuts
            left = offsets <= radii[rows]
            right = (offsets > -radii[rows]) & np.isfinite(cuts)
            rows = np.concatenate([rows[left], rows[right]])
            nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
        return rows, nodes

    def visitors(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Group the pairs from :meth:`within` by cell, as (cell ID, point indices)."""
        rows, cells = self.within(points, radii)
        order = np.argsort(cells)
        cell_ids, starts = np.unique(cells[order], return_index=True)
        return zip(cell_ids, np.split(rows[order], starts[1:]))


def find_nearest_neighbors(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the squared distances and indices of each query's ``k`` nearest points.

    Ties are broken by lowest index. As in the global search across cells, the neighbors in a
    query's own leaf give an upper bound on its search radius.
    """
    if not (len(queries) and k):
        return np.empty((len(queries), k)), np.empty((len(queries), k), np.intp)
    tree = KDTree.fit(points, max(_POINTS_PER_LEAF, 4 * k), k)
    indices_by_leaf = dict(tree.visitors(points, np.zeros(len(points))))

    def search_leaves(batch: np.ndarray, radii: np.ndarray) -> np.ndarray:
        # Complex numbers sort by real then imaginary part, which orders by distance then index.
        top_k = np.full((len(batch), k), complex(np.inf, 0))
        for leaf, rows in tree.visitors(batch, radii):
            diffs = batch[rows, None, :] - points[indices_by_leaf[leaf]]
            sq_distances = np.einsum("ijk,ijk->ij", diffs, diffs).round(
                DISTANCE_DECIMALS
            )
            candidates = np.hstack(
                [top_k[rows], sq_distances + 1j * indices_by_leaf[leaf]]
            )
            top_k[rows] = np.partition(candidates, k - 1, axis=1)[:, :k]
        return np.sort(top_k, axis=1)

    results = []
    for batch in np.array_split(queries, math.ceil(len(queries) / _QUERY_BATCH_SIZE)):
        upper_bounds = search_leaves(batch, np.zeros(len(batch)))[:, -1].real
        results.append(
            search_leaves(batch, np.sqrt(upper_bounds + 10.0**-DISTANCE_DECIMALS))
        )
    neighbors = np.vstack(results)
    return neighbors.real, neighbors.imag.astype(np.intp)


def _find_median_split(points: np.ndarray, min_leaf_size: int) -> tuple[int, float]:
    """Return the highest-variance axis with a valid median split, and that median.

    A valid split leaves at least ``min_leaf_size`` points on each side. If there is none, the
    threshold is infinite, which sends all points to the left child.
    """
    if len(points) >= 2 * min_leaf_size:
        for axis in np.argsort(-points.std(axis=0)):
            median = np.median(points[:, axis])
            if (
                min_leaf_size
                <= np.sum(points[:, axis] > median)
                <= len(points) - min_leaf_size
            ):
                return axis, median
    return 0, math.inf
