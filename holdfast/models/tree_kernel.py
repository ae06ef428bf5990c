"""Vectorized tree evaluation and Shapley values for a single Arrow batch.

Written as nested CASE expressions, a few thousand nodes exceed Spark's code generation limits.
Instead, each distinct split is evaluated once per batch and the trees combine the results.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

# A subtree's Shapley values are precomputed for every outcome of up to eight splits, so each row
# only needs a lookup. Each lookup table takes at most 16 KB.
_SPLITS_PER_TABLE = 8
_MAX_TABLES = 4_096


class Split(NamedTuple):
    """A split condition: rows go left if ``feature`` is at most ``cut``, or is in ``codes``."""

    feature: int
    cut: float | None
    codes: tuple[int, ...]

    def goes_left(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return 1 for each row that goes left and 0 otherwise."""
        values = features[self.feature]
        left_mask = (
            np.isin(values, self.codes, kind="sort")
            if self.cut is None
            else values <= self.cut
        )
        return left_mask.view(np.uint8)


class Branch(NamedTuple):
    """An internal node whose children are branches or leaf values.

    ``left_share`` is the fraction of the node's training rows that go left.
    """

    split: int
    left: Branch | float
    right: Branch | float
    left_share: float


@dataclass(frozen=True)
class TreeKernel:
    """An evaluator for shallow trees over indexed features, given one array per feature."""

    splits: Sequence[Split]
    trees: Sequence[Branch | float]
    _tables: dict[Branch, dict[int, np.ndarray]] = field(default_factory=dict)

    def leaf_values(self, features: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield one array per tree with the leaf value for each row."""
        goes_left = [split.goes_left(features) for split in self.splits]
        for tree in self.trees:
            values: list[float] = []
            leaf_indices = _compute_leaf_indices(tree, goes_left, values)
            yield (
                np.take(values, leaf_indices)
                if leaf_indices.ndim
                else np.full(len(features[0]), tree)
            )

    def shapley_values(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Compute exact Shapley values for each feature and row (Lundberg et al., 2018).

        When a feature is excluded, a row follows both branches of its splits, weighted by cover
        fraction. The values are additive over leaves, so trees can be decomposed into subtrees.
        """
        goes_left = dict(enumerate(split.goes_left(features) for split in self.splits))
        result = np.zeros((len(features), len(features[0])))
        for subtree in (
            subtree for tree in self.trees for subtree in _decompose_tree(tree)
        ):
            split_ids = sorted(_collect_split_ids(subtree))
            if len(split_ids) <= _SPLITS_PER_TABLE and len(self._tables) < _MAX_TABLES:
                self._tabulate(subtree, split_ids)
            if split_ids and (table := self._tables.get(subtree)) is not None:
                index = sum(
                    goes_left[split] * (1 << n) for n, split in enumerate(split_ids)
                ).astype(int)
                contributions = (
                    (feature, values.take(index)) for feature, values in table.items()
                )
            else:
                contributions = self._parts(subtree, goes_left, {}, _downcast_uint(0))
            for feature, values in contributions:
                result[feature] += values
        return result

    def expected_value(self) -> float:
        """Return the ensemble's expected output when no feature is known."""

        def weighted_mean(node: Branch | float) -> float:
            if not isinstance(node, Branch):
                return node
            return node.left_share * weighted_mean(node.left) + (
                1 - node.left_share
            ) * weighted_mean(node.right)

        return sum(map(weighted_mean, self.trees))

    def _tabulate(self, subtree: Branch, split_ids: Sequence[int]) -> None:
        if subtree not in self._tables:
            index = np.arange(1 << len(split_ids)).astype(np.uint8)
            outcomes = {split: index >> n & 1 for n, split in enumerate(split_ids)}
            table = self._tables[subtree] = {}
            for feature, values in self._parts(
                subtree, outcomes, {}, _downcast_uint(0)
            ):
                table[feature] = table.get(feature, 0) + values

    def _parts(
        self,
        node: Branch | float,
        goes_left: Mapping[int, np.ndarray],
        cover_fractions: dict[int, float],
        off_path_mask: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf's per-row contribution to each feature on its path.

        The contribution depends only on which of those features route the row off the path, which
        ``off_path_mask`` tracks with one bit per feature.
        """
        if isinstance(node, Branch):
            feature = self.splits[node.split].feature
            left = goes_left[node.split]
            feature_bit = _downcast_uint(
                1 << [*cover_fractions, feature].index(feature)
            )
            children = (node.left, node.left_share, left ^ 1), (
                node.right,
                1 - node.left_share,
                left,
            )
            for child, fraction, is_off_path in children:
                child_fractions = {
                    **cover_fractions,
                    feature: cover_fractions.get(feature, 1.0) * fraction,
                }
                yield from self._parts(
                    child,
                    goes_left,
                    child_fractions,
                    off_path_mask | is_off_path * feature_bit,
                )
        elif node and cover_fractions:
            if 1 << len(cover_fractions) <= len(off_path_mask):
                patterns = np.arange(1 << len(cover_fractions))
                pattern_indices = off_path_mask
            else:
                patterns, pattern_indices = np.unique(
                    off_path_mask, return_inverse=True
                )
            values = node * _compute_path_shapley(
                list(cover_fractions.values()), patterns
            )
            yield from zip(cover_fractions, values.take(pattern_indices, axis=1))


def _compute_leaf_indices(
    node: Branch | float, goes_left: Sequence[np.ndarray], values: list[float]
) -> np.ndarray:
    """Append the leaf values under ``node`` to ``values`` and return each row's leaf index.

    Defined at module level because a recursive closure would create a reference cycle and keep
    each batch's split results in memory.
    """
    if not isinstance(node, Branch):
        values.append(node)
        return _downcast_uint(len(values) - 1)
    left = _compute_leaf_indices(node.left, goes_left, values)
    right = _compute_leaf_indices(node.right, goes_left, values)
    return right - goes_left[node.split] * (right - left)


def _downcast_uint(value: int) -> np.unsignedinteger:
    """Cast to uint8 if the value fits, otherwise uint32, to keep derived arrays small."""
    return np.uint8(value) if value < 256 else np.uint32(value)


def _collect_split_ids(node: Branch | float) -> set[int]:
    if not isinstance(node, Branch):
        return set()
    return {node.split} | _collect_split_ids(node.left) | _collect_split_ids(node.right)


def _decompose_tree(
    node: Branch | float, ancestor_splits: frozenset[int] = frozenset()
) -> Iterator[Branch | float]:
    """Decompose a tree into subtrees whose outputs sum to the original.

    Each subtree has at most ``_SPLITS_PER_TABLE`` distinct splits, unless its path is too long.
    """
    fits_in_table = len(ancestor_splits | _collect_split_ids(node)) <= _SPLITS_PER_TABLE
    if fits_in_table or len(ancestor_splits) >= _SPLITS_PER_TABLE:
        yield node
        return
    path = ancestor_splits | {node.split}
    yield from (
        node._replace(left=subtree, right=0.0)
        for subtree in _decompose_tree(node.left, path)
    )
    yield from (
        node._replace(left=0.0, right=subtree)
        for subtree in _decompose_tree(node.right, path)
    )


def _compute_path_shapley(
    cover_fractions: Sequence[float], patterns: np.ndarray
) -> np.ndarray:
    """Compute the Shapley values of a unit-valued leaf for each path feature and bit pattern.

    The leaf's weight is a product with one factor per feature, which goes from the feature's cover
    fraction to 1 or 0 as the feature becomes known. A Shapley value is the integral of the
    product's partial derivative as all factors vary together (Owen, 1972). The integrand is a
    low-degree polynomial, so Gauss-Legendre quadrature is exact.
    """
    base_factors = np.array(cover_fractions)[:, None]
    deltas = (
        1 - base_factors - (patterns >> np.arange(len(cover_fractions))[:, None] & 1)
    )
    points, weights = _QUADRATURE[(len(cover_fractions) + 1) // 2]
    factors = base_factors[:, :, None] + deltas[:, :, None] * ((points + 1) / 2)
    return deltas * (factors.prod(axis=0) / (factors + (factors == 0)) @ weights) / 2


_QUADRATURE = {
    num_points: np.polynomial.legendre.leggauss(num_points)
    for num_points in range(1, 17)
}
