"""Tree ensembles represented as node tables, the registry's storage format for boosted models."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.functions.arrays import from_matrix, coalesce_batches
from holdfast.models.base import with_probability
from holdfast.models.tree_kernel import Branch, Split, TreeKernel
from holdfast.operators.encoding import category_code
from holdfast.schema import PREPARED_FEATURES, PREPARED_CATEGORICALS
from holdfast.sources.store import Workspace


class Node(NamedTuple):
    """A tree node, which is a leaf if ``feature`` is None.

    Otherwise, rows go left if their value is at most ``cut`` or is in ``categories``.
    """

    tree_no: int
    node_no: int
    feature: str | None
    cut: float | None
    categories: Sequence[str] | None
    left_no: int | None
    right_no: int | None
    leaf_value: float | None
    cover: int


@dataclass(frozen=True)
class CategoryIndexer:
    """Indexes the categories used by a set of trees and encodes prepared rows as their input."""

    categories: Mapping[str, Sequence[str]]

    @classmethod
    def listed_in(cls, nodes: Iterable[Node]) -> CategoryIndexer:
        """Build an indexer from the categories referenced by ``nodes``."""
        categories_by_feature: dict[str, set[str]] = {}
        for node in nodes:
            if node.feature is not None and node.cut is None:
                categories_by_feature.setdefault(node.feature, set()).update(
                    node.categories
                )
        return cls(
            {name: sorted(values) for name, values in categories_by_feature.items()}
        )

    def split(self, node: Node) -> Split:
        """Convert an internal node's condition to use a feature index and category codes."""
        vocabulary = self.categories.get(node.feature, [])
        left_categories = set(node.categories or ())
        codes = tuple(
            code
            for code, category in enumerate(vocabulary)
            if category in left_categories
        )
        return Split(PREPARED_FEATURES.index(node.feature), node.cut, codes)

    def with_output(
        self,
        prepared_df: DataFrame,
        output_col: str,
        dtype: str,
        batch_fn: Callable[[Sequence[np.ndarray]], pa.Array],
        rows_per_call: int = 1,
    ) -> DataFrame:
        """Add ``output_col`` by applying ``batch_fn`` to batches coalesced to ``rows_per_call``.

        Transferring one value to Python costs about as much as evaluating twenty trees, so the
        category codes are bit-packed into a few integer columns.
        """
        numeric_cols = [
            feature
            for feature in PREPARED_FEATURES
            if feature not in PREPARED_CATEGORICALS
        ]
        codes = {
            f: category_code(f, vocabulary, len(vocabulary))
            for f, vocabulary in self.categories.items()
        }
        bit_width = max([1, *map(len, self.categories.values())]).bit_length()
        bit_layout = {
            feature: divmod(index, 63 // bit_width)
            for index, feature in enumerate(codes)
        }
        packed_cols = {"_codes_0": "0L"}
        for feature, (word, position) in bit_layout.items():
            bit_field = f"shiftleft(bigint({codes[feature]}), {position * bit_width})"
            packed_cols[f"_codes_{word}"] = (
                f"{packed_cols.get(f'_codes_{word}', '0L')} | {bit_field}"
            )

        def process_batch(*columns: pa.Array) -> pa.Array:
            arrays = [column.to_numpy(zero_copy_only=False) for column in columns]
            features = dict(zip(numeric_cols, arrays[len(packed_cols) :]))
            for feature, (word, position) in bit_layout.items():
                features[feature] = (arrays[word] >> (position * bit_width)) % (
                    1 << bit_width
                )
            return batch_fn(
                [features.get(feature, arrays[0]) for feature in PREPARED_FEATURES]
            )

        def process_batches(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            record_batches = (
                pa.record_batch(list(columns), [*packed_cols, *numeric_cols])
                for columns in batches
            )
            return (
                process_batch(*batch.columns)
                for batch in coalesce_batches(record_batches, rows_per_call)
            )

        output = F.arrow_udf(process_batches, dtype)(*packed_cols, *numeric_cols)
        return (
            sql.with_columns_no_pushdown(prepared_df, packed_cols)
            .withColumn(output_col, output)
            .drop(*packed_cols)
        )


@dataclass(frozen=True)
class TreeModel:
    """A boosted ensemble whose margin is the intercept plus one leaf value from each tree.

    Trees are numbered from 1, and each tree's root is node 0.
    """

    intercept: float
    nodes: Sequence[Node]
    kind: ClassVar[str] = "boosted"

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> TreeModel:
        """Deserialize a model from a registry record."""
        return cls(record["intercept"], [Node(*node) for node in record["nodes"]])

    def to_record(self, workspace: Workspace) -> dict[str, Any]:
        """Serialize the model to its registry columns."""
        return {"intercept": self.intercept, "nodes": list(map(tuple, self.nodes))}

    @property
    def tree_count(self) -> int:
        """The number of trees."""
        return len({node.tree_no for node in self.nodes})

    def truncated(self, num_trees: int) -> TreeModel:
        """Return a model with only the first ``num_trees`` trees."""
        return TreeModel(
            self.intercept, [node for node in self.nodes if node.tree_no <= num_trees]
        )

    def score(self, prepared_df: DataFrame) -> DataFrame:
        """Add the ``margin`` and ``probability`` columns."""
        kernel, intercept = self._kernel, self.intercept

        def compute_margins(features: Sequence[np.ndarray]) -> pa.Array:
            total = np.full(len(features[0]), intercept)
            for values in kernel.leaf_values(features):
                total += values
            return pa.array(total)

        return with_probability(
            self._codes.with_output(prepared_df, "margin", "double", compute_margins)
        )

    def with_staged_margins(self, prepared_df: DataFrame) -> DataFrame:
        """Add ``margins``, an array of each row's cumulative margin after each tree."""
        kernel, intercept = self._kernel, self.intercept

        def compute_staged_margins(features: Sequence[np.ndarray]) -> pa.Array:
            return from_matrix(
                intercept + np.cumsum(list(kernel.leaf_values(features)), axis=0).T
            )

        return self._codes.with_output(
            prepared_df, "margins", "array<double>", compute_staged_margins
        )

    def explain(self, prepared_df: DataFrame, background_df: DataFrame) -> DataFrame:
        """Add exact Shapley values, using node cover counts instead of ``background_df``."""
        kernel = self._kernel

        def explain_batch(features: Sequence[np.ndarray]) -> pa.Array:
            return from_matrix(kernel.shapley_values(features).T)

        base_value_df = prepared_df.withColumn(
            "base_value", F.lit(self.intercept + kernel.expected_value())
        )
        return self._codes.with_output(
            base_value_df, "contributions", "array<double>", explain_batch
        )

    @cached_property
    def _codes(self) -> CategoryIndexer:
        return CategoryIndexer.listed_in(self.nodes)

    @cached_property
    def _kernel(self) -> TreeKernel:
        return kernel_of(self.nodes, self._codes)


def kernel_of(nodes: Iterable[Node], codes: CategoryIndexer) -> TreeKernel:
    """Build a kernel from the nodes of complete trees, deduplicating their split conditions."""
    nodes_by_id = {(node.tree_no, node.node_no): node for node in nodes}
    split_ids: dict[Split, int] = {}

    def build_subtree(node: Node) -> Branch | float:
        if node.feature is None:
            return node.leaf_value
        split_id = split_ids.setdefault(codes.split(node), len(split_ids))
        left = nodes_by_id[node.tree_no, node.left_no]
        right = nodes_by_id[node.tree_no, node.right_no]
        cover = left.cover + right.cover
        return Branch(
            split_id,
            build_subtree(left),
            build_subtree(right),
            left.cover / cover if cover else 0.5,
        )

    trees = [
        build_subtree(nodes_by_id[key]) for key in sorted(nodes_by_id) if key[1] == 0
    ]
    return TreeKernel(list(split_ids), trees)
