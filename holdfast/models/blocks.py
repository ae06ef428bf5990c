"""Training data as an RDD of NumPy blocks, for iterative algorithms that make hundreds of passes.

Spark caches, checkpoints and aggregates the blocks, so no pass does per-row work in Python.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from holdfast.functions.arrays import coalesce_batches

Block = TypeVar("Block")

_FAN_IN = 16
# Nonzero because the interpreter may freeze a few hundred objects on its own.
_GC_FREEZE_THRESHOLD = 1_000


def to_cached_blocks(
    df: DataFrame, convert: Callable[[pa.RecordBatch], Block], rows_per_block: int = 1
) -> RDD[Block]:
    """Convert materialized rows to cached blocks, coalescing batches up to ``rows_per_block``."""

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coalesced = coalesce_batches(batches, rows_per_block)
        return (
            pa.record_batch({"block": [pickle.dumps(convert(batch))]})
            for batch in coalesced
        )

    blocks = df.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )
    return blocks.persist(StorageLevel.MEMORY_AND_DISK)


def tree_sum(
    blocks: RDD[Block], compute_stats: Callable[[Block], Sequence[np.ndarray]]
) -> Sequence[np.ndarray]:
    """Compute arrays for each block and sum them element-wise with ``treeReduce``."""
    depth = 1 + int(math.log(blocks.getNumPartitions(), _FAN_IN))
    return blocks.map(compute_stats).treeReduce(
        lambda a, b: list(map(np.add, a, b)), depth
    )


def freeze_gc_once() -> None:
    """Exclude already loaded objects from cyclic garbage collection, once per Python worker.

    Workers run garbage collection after every task, and traversing pandas and Arrow objects each
    time takes longer than a short task itself. Reference counting still frees frozen objects.
    """
    if gc.get_freeze_count() < _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()
