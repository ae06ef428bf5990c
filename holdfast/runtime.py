"""Spark runtime helpers for shared storage, checkpointing, concurrency and small DataFrames."""

from __future__ import annotations

import atexit
import os
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Hashable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 100_000
MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's folder below ``spark.checkpoint.dir``, or else in the warehouse.

    Only a single-machine session may name neither. It gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(
            CHECKPOINT_SETTING, None
        ) or _get_warehouse_path(spark, "_checkpoints")
        if checkpoint_dir is None and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        if checkpoint_dir is None:
            checkpoint_dir = tempfile.mkdtemp(prefix="holdfast-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession) -> str:
    """Return a unique output path for a job, under the warehouse if one is configured."""
    return _get_warehouse_path(spark, f"run-{uuid.uuid4().hex}") or new_shared_path(
        spark, "run"
    )


def _get_warehouse_path(spark: SparkSession, name: str) -> str | None:
    """Return a path in the warehouse, or None for Spark's default, which is local to the driver."""
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir", "").rstrip("/")
    is_default = unquote(warehouse_dir) in (
        "",
        f"file:{os.path.abspath('spark-warehouse')}",
    )
    return None if is_default else f"{warehouse_dir}/holdfast/{name}"


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path on shared storage, prefixed with ``purpose``."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which operators use as a proxy for cluster size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that short jobs keep the cluster utilized."""
    with_thread_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(with_thread_context(action), item) for item in items]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


class SharedResultCache:
    """Thread-safe cache in which the first caller computes a result while the others block."""

    def __init__(self) -> None:
        self._locks: dict[Hashable, threading.Lock] = {}
        self._results: dict[Hashable, Any] = {}

    def get(self, name: Hashable, compute: Callable[[], Result]) -> Result:
        """Return the result for ``name``, computing it on a cache miss under a per-name lock."""
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._results:
                self._results[name] = compute()
            return self._results[name]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a DataFrame with DDL ``columns`` from a few Python rows, such as model parameters."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def try_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame | None:
    """Collect ``df`` and return it with a broadcast hint, or None if it exceeds the row limit."""
    limit = MAX_BROADCAST_ROWS if max_rows is None else max_rows
    arrow_table = df.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit:
        return None
    return F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))
