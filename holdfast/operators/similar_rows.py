"""Approximate nearest neighbour search over mixed categorical and numeric features.

Rows are sorted in several random orderings that each tend to keep similar rows close: by a random
permutation of the categorical features, then along a randomly shifted Z-order curve over the
numeric features. Each ordering is split into fixed-size blocks, and rows are compared only within
their block. The number of comparisons is therefore linear in the row count, and duplicate rows are
spread across blocks without causing skew.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.arrays import to_list_array, to_matrix
from holdfast.operators.ordering import global_rank
from holdfast.runtime import get_shuffle_partitions
from holdfast.schema import SEED

_BITS_PER_NUMBER = 16
# The Z-order curve spans this many units per dimension; values outside it wrap around.
_CURVE_SPAN = 16.0


def find_approx_neighbours(
    df: DataFrame,
    categorical_cols: Sequence[str],
    k: int,
    num_orderings: int = 8,
    block_size: int = 512,
    seed: int = SEED,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each row, excluding the row itself.

    ``df`` must have a unique string ``id``, the categorical columns and a ``point`` array of
    standardised numeric features. The result has ``id``, ``neighbour_no``, ``neighbour_id`` and
    ``distance``. The squared distance is the squared Euclidean distance between points plus the
    Hamming distance between categories. Raising ``num_orderings`` or ``block_size`` improves recall.
    """
    if block_size <= k:
        raise ValueError("A block must hold a row and all its neighbours")

    def compute_sort_key(
        order_no: pa.Array, categories: pa.Array, point: pa.Array
    ) -> pa.Array:
        return _z_order_keys(
            order_no.to_numpy(), to_matrix(categories), to_matrix(point), seed
        )

    replicated = df.select(
        "id",
        "point",
        F.array(*map(F.xxhash64, categorical_cols)).alias("categories"),
        F.explode(F.sequence(F.lit(0), F.lit(num_orderings - 1))).alias("order_no"),
    ).withColumn(
        "key",
        F.arrow_udf(compute_sort_key, "binary")("order_no", "categories", "point"),
    )
    row_count = f"(place_total DIV {num_orderings})"
    last_block_id = f"greatest({row_count} DIV {block_size} - 1, 0)"
    block_id = F.expr(
        f"least(pmod(place - 1, {row_count}) DIV {block_size}, {last_block_id})"
    )
    blocks = global_rank(replicated, ["order_no", "key", "id"], "place").withColumn(
        "block", block_id
    )
    candidates = (
        blocks.select("order_no", "block", "id", "categories", "point")
        .repartition(get_shuffle_partitions(df.sparkSession), "order_no", "block")
        .groupBy("order_no", "block")
        .applyInArrow(
            lambda table: _search_block(table, k),
            "id string, found array<struct<distance: double, neighbour_id: string>>",
        )
    )
    nearest = F.slice(
        F.array_distinct(F.sort_array(F.flatten(F.collect_list("found")))), 1, k
    )
    return (
        candidates.groupBy("id")
        .agg(nearest.alias("nearest"))
        .select("id", F.posexplode("nearest"))
        .selectExpr("id", "pos + 1 AS neighbour_no", "col.neighbour_id", "col.distance")
    )


def _z_order_keys(
    order_nos: np.ndarray, categories: np.ndarray, points: np.ndarray, seed: int
) -> pa.Array:
    """Build binary sort keys.

    Each key has one hash byte per category, permuted per ordering, followed by the point's
    interleaved bits.
    """
    key_length = categories.shape[1] + points.shape[1] * _BITS_PER_NUMBER // 8
    keys = np.empty((len(order_nos), key_length), np.uint8)
    bit_shifts = np.arange(_BITS_PER_NUMBER - 1, -1, -1)[:, None]
    for order_no in np.unique(order_nos):
        mask = order_nos == order_no
        rng = np.random.default_rng([seed, order_no])
        permuted = categories[mask][:, rng.permutation(categories.shape[1])]
        shifted = points[mask] / _CURVE_SPAN + rng.random(points.shape[1])
        quantized = (shifted % 1.0 * 2**_BITS_PER_NUMBER).astype(np.int64)
        bits = (quantized[:, None, :] >> bit_shifts & 1).reshape(len(quantized), -1)
        category_bytes = (permuted >> rng.integers(56)).astype(np.uint8)
        keys[mask] = np.hstack([category_bytes, np.packbits(bits, axis=1)])
    return pa.array([key.tobytes() for key in keys], pa.binary())


def _search_block(block: pa.Table, k: int) -> pa.Table:
    block = block.sort_by("id")
    num_rows = block.num_rows
    k = min(k, num_rows - 1)
    hamming_distances = np.zeros((num_rows, num_rows), np.uint8)
    for values in to_matrix(block["categories"]).T:
        codes = np.unique(values, return_inverse=True)[1].astype(np.int16)
        if codes.any():
            hamming_distances += codes[:, None] != codes
    squared_distances = hamming_distances.astype(float)
    for values in to_matrix(block["point"]).T.copy():
        squared_distances += np.square(values[:, None] - values)
    np.fill_diagonal(squared_distances, np.inf)
    nearest_indices = np.argpartition(squared_distances, k - 1, axis=1)[:, :k]
    distances = np.sqrt(np.take_along_axis(squared_distances, nearest_indices, axis=1))
    ids = block["id"].combine_chunks()
    neighbours = pa.StructArray.from_arrays(
        [pa.array(distances.ravel()), ids.take(nearest_indices.ravel())],
        ["distance", "neighbour_id"],
    )
    return pa.table({"id": ids, "found": to_list_array(neighbours, num_rows, k)})
