"""Connected components by repeated contraction, after Bögeholz, Brand and Todor (2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.skew import salted_join
from holdfast.runtime import materialize

EDGE_SCHEMA = "node long, other long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to every node in the ``(node, other)`` edges, ignoring self-loops.

    The label is the id of some node in the component. Each iteration relabels every node with the
    id of a neighbour, which shrinks the graph by a constant factor on average. Every iteration is
    checkpointed, and no step collects a whole component or neighbourhood in one place.
    """
    edges = materialize(edges.filter("node != other"))
    label_maps = []
    while not edges.isEmpty():
        label_maps.append(materialize(_select_neighbors(edges, len(label_maps))))
        edges = materialize(_contract_edges(edges, label_maps[-1]))
    labels = (
        label_maps.pop() if label_maps else edges.selectExpr("node", "other AS label")
    )
    for label_map in reversed(label_maps):
        final_labels = labels.selectExpr("node AS label", "label AS final")
        joined = salted_join(label_map, final_labels, ["label"], "left")
        labels = materialize(
            joined.selectExpr("node", "coalesce(final, label) AS label")
        )
    return labels


def reduce_to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce a batch of edges to one edge from each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = nodes[root] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "other": nodes[root[is_leaf]]})


def _select_neighbors(edges: DataFrame, iteration: int) -> DataFrame:
    """Select each node's new label from among its neighbours and itself.

    Even iterations pick the smallest id, which collapses a star in one step. Odd iterations pick
    the smallest hash, which shortens chains regardless of how their nodes are numbered.
    """
    endpoints = F.explode(F.array("node", "other"))
    neighbours = edges.select(endpoints.alias("end"), "*").select(
        "end", endpoints.alias("neighbour")
    )
    sort_key = (
        F.xxhash64("neighbour", F.lit(iteration))
        if iteration % 2
        else F.col("neighbour")
    )
    label = F.min_by("neighbour", sort_key).alias("label")
    return neighbours.groupBy(F.col("end").alias("node")).agg(label)


def _contract_edges(edges: DataFrame, label_map: DataFrame) -> DataFrame:
    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield reduce_to_star_edges(*(column.to_numpy() for column in batch.columns))

    node_labeled = salted_join(edges, label_map, ["node"])
    both_labeled = salted_join(
        node_labeled, label_map.toDF("other", "other_label"), ["other"], keys_like=edges
    )
    contracted = (
        both_labeled.select("label", "other_label")
        .filter("label != other_label")
        .distinct()
    )
    return contracted.mapInArrow(reduce_batches, EDGE_SCHEMA)
