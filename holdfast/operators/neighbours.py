"""Exact k-nearest-neighbour search for low-dimensional numeric data, without a cross join.

A k-d tree partitions the space into cells with similar point counts. Each query first searches its
own cell, which gives an upper bound on the distance to its k-th neighbour, and then only the cells
within that bound. Duplicate points are collapsed beforehand, so they cannot skew a cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.functions.arrays import to_list_array, to_matrix
from holdfast.functions.cells import DISTANCE_DECIMALS, KDTree, find_nearest_neighbors
from holdfast.operators.ordering import top_k_per_group
from holdfast.operators.skew import salted_join
from holdfast.runtime import materialize, get_shuffle_partitions

_POINTS_PER_CELL = 200_000
_SAMPLE_PER_CELL = 32
_MAX_CELLS = 2**16


def find_nearest_neighbours(
    queries_df: DataFrame, candidates_df: DataFrame, k: int
) -> DataFrame:
    """Find each query's ``k`` nearest candidates, excluding itself; ties go to the smaller id.

    Both inputs need a unique string ``id`` and a ``point``, an array of doubles. Returns the queries
    with a ``neighbours`` array, sorted nearest first. Each element is a struct of
    ``squared_distance`` and the candidate's columns except ``point``.
    """
    # Only the k + 1 smallest ids at one point can be among the k + 1 nearest rows of any point.
    pruned_df = top_k_per_group(candidates_df, ["point"], ["id"], k + 1, "_copy")
    candidate_struct = F.struct(
        "id", *(c for c in candidates_df.columns if c not in ("id", "point"))
    )
    pool_df = materialize(
        pruned_df.select("point", candidate_struct.alias("candidate"))
    )
    nearest_df = _find_nearest_to_points(
        queries_df.select("point").distinct(), pool_df, k + 1
    )
    field_names = pool_df.schema["candidate"].dataType.names
    field_exprs = ", ".join(f"found.candidate.{name}" for name in field_names)
    neighbours_expr = (
        f"transform(nearest, found -> struct(found.squared_distance, {field_exprs}))"
    )
    exclude_self_expr = (
        f"slice(filter({neighbours_expr}, neighbour -> neighbour.id != id), 1, {k})"
    )
    return salted_join(queries_df, nearest_df, ["point"]).select(
        *queries_df.columns, F.expr(exclude_self_expr).alias("neighbours")
    )


def _find_nearest_to_points(
    points_df: DataFrame, pool_df: DataFrame, k: int
) -> DataFrame:
    tree = _fit_spatial_partitions(pool_df, k)
    num_partitions = get_shuffle_partitions(pool_df.sparkSession)
    candidates_df = _replicate_to_cells(
        pool_df.withColumn("radius", F.lit(0.0)), tree
    ).repartition(num_partitions, "cell")
    candidate_type = pool_df.schema["candidate"].dataType.simpleString()
    nearest_type = (
        f"array<struct<squared_distance: double, candidate: {candidate_type}>>"
    )
    schema = StructType.fromDDL(
        f"point array<double>, searched bigint, nearest {nearest_type}"
    )
    arrow_schema = to_arrow_schema(schema)

    def search_cells(queries_df: DataFrame) -> DataFrame:
        grouped = (
            queries_df.select("cell", "point")
            .repartition(num_partitions, "cell")
            .groupBy("cell")
        )
        return grouped.cogroup(candidates_df.groupBy("cell")).applyInArrow(
            lambda left, right: _search_cell(left, right, k).cast(arrow_schema), schema
        )

    first_pass_df = materialize(
        search_cells(
            _replicate_to_cells(points_df.withColumn("radius", F.lit(0.0)), tree)
        )
    )
    squared_radius = (
        F.get("nearest", k - 1)["squared_distance"] + 10.0**-DISTANCE_DECIMALS
    )
    radius = F.coalesce(F.sqrt(squared_radius), F.lit(math.inf)).alias("radius")
    replicated_df = _replicate_to_cells(
        first_pass_df.select("point", "searched", radius), tree
    )
    matches_df = first_pass_df.union(
        search_cells(replicated_df.where("cell != searched"))
    )
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("nearest"))), 1, k)
    return matches_df.groupBy("point").agg(top_k.alias("nearest"))


def _fit_spatial_partitions(pool_df: DataFrame, k: int) -> KDTree:
    """Fit a k-d tree on a bounded sample. Sampling affects partition balance, never the result."""
    row_count = pool_df.count()
    target_cells = max(
        get_shuffle_partitions(pool_df.sparkSession), row_count / _POINTS_PER_CELL
    )
    samples_per_cell = max(_SAMPLE_PER_CELL, 4 * k)
    fraction = min(
        1.0, min(target_cells, _MAX_CELLS) * samples_per_cell / max(row_count, 1)
    )
    sample = pool_df.select("point").sample(fraction, seed=0).toArrow()
    return KDTree.fit(to_matrix(sample["point"]), samples_per_cell, k)


def _replicate_to_cells(df: DataFrame, tree: KDTree) -> DataFrame:
    """Replicate each row to every ``cell`` within ``radius`` of its ``point``."""

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, cell_ids = tree.within(
                to_matrix(batch["point"]), batch["radius"].to_numpy()
            )
            yield batch.take(row_indices).append_column(
                "cell", pa.array(cell_ids, pa.int64())
            )

    return df.mapInArrow(assign_cells, StructType([*df.schema]).add("cell", "long"))


def _search_cell(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.take(
        pc.sort_indices(pc.struct_field(candidates["candidate"], "id"))
    )
    query_points = to_matrix(queries["point"])
    candidate_points = to_matrix(candidates["point"])
    distances, indices = find_nearest_neighbors(
        query_points, candidate_points, min(k, len(candidate_points))
    )
    matches = pa.StructArray.from_arrays(
        [
            pa.array(distances.ravel()),
            candidates["candidate"].combine_chunks().take(indices.ravel()),
        ],
        ["squared_distance", "candidate"],
    )
    nearest = to_list_array(matches, *indices.shape)
    return pa.table(
        {"point": queries["point"], "searched": queries["cell"], "nearest": nearest}
    )
