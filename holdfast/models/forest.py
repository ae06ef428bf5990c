"""Random forests trained by Spark jobs, stored as Parquet files, and scored one file at a time.

MLlib builds every node on the driver and ships the partial trees with each job, which is too slow
for millions of nodes. Here the executors build and write the nodes. For scoring, each task reads
one bounded group of trees at a time from shared storage and accumulates its predictions, so the
forest can be any size and is never collected to the driver.

Categories are ordered once by churn rate and then split as numeric features (Wright and König,
2019). This avoids a bin per category, so features of any cardinality are handled the same way.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any, ClassVar
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.functions.arrays import from_matrix
from holdfast.functions.numbers import seeded_hash, seeded_uniform
from holdfast.models.blocks import to_cached_blocks
from holdfast.models.forest_growth import Lot, as_lot, grow_trees
from holdfast.models.gini import BINS, LEAF, NODE, Splitter
from holdfast.models.training_set import TrainingSet
from holdfast.models.trees import CategoryIndexer, Node, kernel_of
from holdfast.operators.encoding import category_code
from holdfast.runtime import new_shared_path, create_small_df
from holdfast.schema import KEY, LABEL, PREPARED_FEATURES, PREPARED_CATEGORICALS, SEED
from holdfast.sources.store import Workspace
from holdfast.sources.zone import FileZone

# Target number of nodes per file. A tree is never split across files.
NODES_PER_GROUP = 250_000

# Categories with fewer rows than this are ranked by the overall churn rate.
_MIN_RATE_ROWS = 5
# Approximate sample size for computing bin edges. The edges are then applied to all rows.
_BINNING_SAMPLE_ROWS = 10_000
# Rows a task processes at a time. Large blocks mean fewer reads of the forest files when scoring.
_ROWS_PER_BLOCK = 100_000
# Batch size for tree traversal, small enough for the rows to stay in the CPU cache.
_PREDICTION_BATCH_ROWS = 4_000
# A node's position is encoded with one bit per level, which limits the depth.
_MAX_DEPTH = 60

_TRAVERSAL_COLUMNS = ["feature", "node_no", "cut", "left_no", "right_no", "leaf_value"]
_NODE_COLUMNS = """tree_no int, node_no int, feature string, cut double, categories array<string>,
    left_no int, right_no int, leaf_value double, cover bigint, gain double"""


@dataclass(frozen=True)
class ForestModel:
    """A fitted forest whose leaf values sum to a probability, which is also used as the margin.

    ``folder`` holds the ``nodes`` table and the ``categories`` table, which gives the category
    order that the split thresholds refer to.
    """

    folder: Workspace
    kind: ClassVar[str] = "forest"

    @classmethod
    def store(
        cls, folder: Workspace, nodes: DataFrame, categories: DataFrame
    ) -> ForestModel:
        """Write a forest to ``folder``, repartitioned so that each file holds complete trees."""
        partitioned_df = nodes.repartition(
            nodes.count() // NODES_PER_GROUP + 1, "tree_no"
        )
        sorted_df = partitioned_df.sortWithinPartitions("tree_no", "node_no")
        folder.publish_all(nodes=sorted_df, categories=categories)
        return cls(folder)

    @classmethod
    def from_record(cls, spark: SparkSession, record: Mapping[str, Any]) -> ForestModel:
        """Load the model from the artifact path in a registry record."""
        return cls(Workspace(spark, record["artifact_path"]))

    def to_record(self, workspace: Workspace) -> dict[str, Any]:
        """Copy the forest to ``workspace`` and return its path, as it is too large for a row."""
        folder = workspace.below(f"forest-{uuid.uuid4().hex[:8]}")
        self.store(folder, self.folder.read("nodes"), self.folder.read("categories"))
        return {"artifact_path": folder.root}

    def score(self, prepared_df: DataFrame) -> DataFrame:
        """Add the ``margin`` and ``probability`` columns."""
        files = self._files

        def predict_batch(features: Sequence[np.ndarray]) -> pa.Array:
            rows = np.column_stack(features)
            groups = _read_tree_groups(files, _TRAVERSAL_COLUMNS)
            return pa.array(
                sum(_sum_leaf_values(group, rows) for group in groups).clip(0, 1)
            )

        scored_df = self._codes.with_output(
            prepared_df, "margin", "double", predict_batch, _ROWS_PER_BLOCK
        )
        return scored_df.withColumn("probability", F.col("margin"))

    def explain(self, prepared_df: DataFrame, background_df: DataFrame) -> DataFrame:
        """Add exact Shapley values for the probability, summed over the tree groups."""
        files = self._files

        def explain_batch(features: Sequence[np.ndarray]) -> pa.Array:
            contributions = np.zeros((1 + len(features), len(features[0])))
            for group in _read_tree_groups(files):
                kernel = kernel_of(
                    [Node(**node) for node in group.to_pylist()], CategoryIndexer({})
                )
                contributions[0] += kernel.expected_value()
                contributions[1:] += kernel.shapley_values(features)
            return from_matrix(contributions.T)

        output_field = "contributions", "array<double>"
        explained_df = self._codes.with_output(
            prepared_df, *output_field, explain_batch, _ROWS_PER_BLOCK
        )
        contributions = F.col("contributions")
        return explained_df.withColumns(
            {
                "base_value": contributions[0],
                "contributions": F.slice(contributions, 2, len(PREPARED_FEATURES)),
            }
        )

    @cached_property
    def _files(self) -> list[str]:
        return sorted(map(unquote, self.folder.read("nodes").inputFiles()))

    @cached_property
    def _codes(self) -> CategoryIndexer:
        return CategoryIndexer(dict(sorted(self.folder.read("categories").collect())))


@dataclass(frozen=True)
class RandomForest:
    """A random forest learner using bootstrap samples and sqrt(n) candidate features per node."""

    trees: int = 300
    max_depth: int = 16
    min_leaf_rows: int = 2
    balanced: bool = True
    seed: int = SEED

    def fit(
        self, training: TrainingSet, validation: DataFrame | None = None
    ) -> ForestModel:
        """Fit the forest and write its nodes to shared storage."""
        spark = training.rows.sparkSession
        nodes = self._grow(training).drop("gain")
        schema = "feature string, values array<string>"
        categories_df = create_small_df(
            spark, _order_categories(training).items(), schema
        )
        folder = Workspace(spark, new_shared_path(spark, "forest"))
        folder.publish_all(nodes=nodes, categories=categories_df)
        return ForestModel(folder)

    def importances(self, training: TrainingSet) -> dict[str, float]:
        """Fit a temporary forest and return each feature's fraction of the total split gain."""
        splits_df = self._grow(training).filter(F.isnotnull("feature"))
        gains = dict(splits_df.groupBy("feature").sum("gain").collect())
        total_gain = math.fsum(gains.values()) or 1.0
        return {name: gains.get(name, 0.0) / total_gain for name in training.features}

    def shortened(self, steps: int) -> RandomForest:
        """Return a copy of this learner with ``steps`` trees."""
        return replace(self, trees=steps)

    def _grow(self, training: TrainingSet) -> DataFrame:
        """Grow the trees and return their ordered nodes with ``gain``, partitioned by tree."""
        if self.trees < 1 or not 0 <= self.max_depth <= _MAX_DEPTH:
            raise ValueError(
                f"A forest needs a tree, and a depth from 0 to {_MAX_DEPTH}"
            )
        bin_edges, blocks = training.shared(
            "forest rows", lambda: _bin_features(training)
        )
        feature_names = list(training.features)
        weights = training.class_weights(self.balanced)
        bin_counts = [len(edges) + 1 for edges in bin_edges]
        num_trees = self.trees
        splitter = Splitter(
            bin_counts, weights, self.max_depth, self.min_leaf_rows, self.seed
        )
        thresholds = np.array(
            [np.pad(edges, (0, BINS - len(edges))) for edges in bin_edges]
        )

        def assemble_tree(fragments: pa.Table) -> pa.Table:
            nodes = np.frombuffer(b"".join(fragments["nodes"].to_pylist()), NODE)
            order = nodes["place"].argsort()
            position, feature, split_bin, gain, counts = (
                nodes[name][order] for name in NODE.names
            )
            is_leaf = feature == LEAF
            left = np.searchsorted(position, 2 * position).astype(np.int32)
            leaf_value = (
                counts[:, 1]
                * weights[1]
                / np.maximum(counts @ weights, weights.min())
                / num_trees
            )
            columns = {
                "tree_no": pa.repeat(fragments["tree_no"][0], len(nodes)),
                "node_no": np.arange(len(nodes), dtype=np.int32),
                "feature": pa.array(feature_names).take(
                    pa.array(feature, mask=is_leaf)
                ),
                "cut": pa.array(thresholds[feature, split_bin], mask=is_leaf),
                "categories": pa.nulls(len(nodes), pa.list_(pa.string())),
                "left_no": pa.array(left, mask=is_leaf),
                "right_no": pa.array(left + 1, mask=is_leaf),
                "leaf_value": pa.array(leaf_value, mask=~is_leaf),
                "cover": counts.sum(axis=1).astype(np.int64),
                "gain": gain,
            }
            return pa.table(columns)

        fragments_df = grow_trees(
            training.rows.sparkSession, blocks, training.size, splitter, num_trees
        )
        num_nodes = (
            fragments_df.agg(F.sum(F.length("nodes"))).first()[0] // NODE.itemsize
        )
        partitioned_df = fragments_df.repartition(
            num_nodes // NODES_PER_GROUP + 1, "tree_no"
        )
        return partitioned_df.groupBy("tree_no").applyInArrow(
            assemble_tree, _NODE_COLUMNS
        )


def _order_categories(training: TrainingSet) -> Mapping[str, Sequence[str]]:
    """Order each feature's categories by descending churn rate. Unseen categories rank last."""

    def compute_orders() -> dict[str, list[str]]:
        unpivot_expr = sql.inline_records(
            {"feature": sql.literal(name), "value": f"string({name})"}
            for name in PREPARED_CATEGORICALS
        )
        overall_rate = training.class_sizes[1] / training.size
        churn_rate = F.when(F.count("*") >= _MIN_RATE_ROWS, F.avg(LABEL)).otherwise(
            overall_rate
        )
        non_null_df = training.rows.selectExpr(LABEL, unpivot_expr).dropna()
        rates_df = non_null_df.groupBy("feature", "value").agg(churn_rate)
        category_orders = {name: [] for name in PREPARED_CATEGORICALS}
        for feature, value, _ in sorted(
            rates_df.collect(), key=lambda row: (-row[2], row[1])
        ):
            category_orders[feature].append(value)
        return category_orders

    return training.shared("category orders", compute_orders)


def _bin_features(training: TrainingSet) -> tuple[list[np.ndarray], RDD[Lot]]:
    """Return each feature's bin edges and the binned rows (unscaled, with categories encoded)."""
    category_orders = _order_categories(training)
    feature_names = list(training.features)
    feature_exprs = {
        name: (
            category_code(name, category_orders[name])
            if name in category_orders
            else f"coalesce({name}, 0)"
        )
        for name in feature_names
    }
    rows = training.rows.selectExpr(KEY, LABEL, *sql.alias_expressions(feature_exprs))
    fraction = _BINNING_SAMPLE_ROWS / training.size
    sample = (
        rows.filter(seeded_uniform(SEED, "borders", KEY) < fraction)
        .select(feature_names)
        .toArrow()
    )
    bin_edges = [
        _candidate_splits(sample[name].to_numpy().astype(float))
        for name in feature_names
    ]

    def bin_rows(batch: pa.RecordBatch) -> Lot:
        bins = [
            np.uint8(np.searchsorted(edges, batch[name]))
            for name, edges in zip(feature_names, bin_edges)
        ]
        labels = np.uint8(batch[LABEL])
        row_seeds = batch["draw"].to_numpy().astype(np.uint64)
        return as_lot(
            np.column_stack(bins),
            labels,
            row_seeds,
            [len(edges) + 1 for edges in bin_edges],
        )

    # Rows with duplicate keys, such as synthetic rows, must still be sampled independently.
    row_number = F.row_number().over(
        Window.partitionBy(KEY).orderBy(LABEL, *feature_names)
    )
    partitioned_df = rows.repartition(training.rows.rdd.getNumPartitions(), KEY)
    seeded_df = partitioned_df.withColumn(
        "draw", seeded_hash(SEED, "bootstrap", KEY, row_number)
    ).drop(KEY)
    return bin_edges, to_cached_blocks(seeded_df, bin_rows, _ROWS_PER_BLOCK)


def _candidate_splits(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, reduced to quantiles if too many."""
    distinct_values, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    midpoints = (distinct_values[:-1] + distinct_values[1:]) / 2
    if len(distinct_values) <= BINS:
        return midpoints
    quantile_indices = np.searchsorted(
        counts.cumsum(), np.arange(1, BINS) * counts.sum() / BINS
    )
    return np.unique(midpoints.take(quantile_indices, mode="clip"))


def _read_tree_groups(
    files: Sequence[str], columns: Sequence[str] | None = None
) -> Iterator[pa.Table]:
    for folder, _, name in (file.rpartition("/") for file in files):
        with FileZone(folder).open(name) as stream:
            yield pq.ParquetFile(pa.BufferReader(stream.read())).read(
                columns, use_threads=False
            )


def _sum_leaf_values(group: pa.Table, rows: np.ndarray) -> np.ndarray:
    """Return the sum of each row's leaf values over a group of trees."""
    columns = ("node_no", "cut", "left_no", "right_no", "leaf_value")
    node_no, thresholds, left, right, leaf_values = (
        group[name].fill_null(0).to_numpy() for name in columns
    )
    feature_ids = (
        pc.index_in(group["feature"], pa.array(PREPARED_FEATURES))
        .fill_null(0)
        .to_numpy()
    )
    # Store each node's (right, left) children as indices into the group. Leaves point to themselves.
    tree_offsets = np.arange(len(group)) - node_no
    children = (tree_offsets + np.where(left > 0, [right, left], node_no)).T.ravel()
    feature_ids = feature_ids.astype(np.intp)
    roots = np.flatnonzero(node_no == 0)
    total = np.zeros(len(rows))
    for start in range(0, len(rows), _PREDICTION_BATCH_ROWS):
        row_offsets = (
            np.arange(start, min(start + _PREDICTION_BATCH_ROWS, len(rows)))
            * rows.shape[1]
        )
        for root in roots:
            prev_nodes = None
            nodes = np.full(len(row_offsets), root)
            while not np.array_equal(prev_nodes, nodes):
                goes_left = rows.take(
                    row_offsets + feature_ids.take(nodes)
                ) <= thresholds.take(nodes)
                prev_nodes = nodes
                nodes = children.take(2 * nodes + goes_left)
            total[start : start + _PREDICTION_BATCH_ROWS] += leaf_values.take(nodes)
    return total
