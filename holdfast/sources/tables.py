"""Readers for input tables, each a Parquet file or directory at ``<data_dir>/<table>.parquet``.

A table of the same name that a job has published to ``data_dir`` takes precedence, so jobs can be
chained by using the same directory for input and output.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.features import encode_target
from holdfast.schema import LABEL, SNAPSHOT_HISTORY_COLUMNS
from holdfast.session import apply_runtime_defaults
from holdfast.sources import storage
from holdfast.sources.files import to_listing
from holdfast.sources.store import Workspace
from holdfast.sources.zone import FileZone

# Spark's minimum split size when dividing a file among tasks.
_MIN_TASK_BYTES = 4 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, preferring a published version over the plain Parquet input."""
    published_table = Workspace(apply_runtime_defaults(spark), data_dir).table(name)
    if published_table.exists():
        return published_table.read()
    return spark.read.parquet(table_path(data_dir, name))


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether :func:`read_table` would find the table."""
    parquet_exists = storage.exists(spark, table_path(data_dir, name))
    return parquet_exists or Workspace(spark, data_dir).table(name).exists()


def has_low_read_parallelism(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` have too few splits to use half of the cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = 0
    for uri in df.inputFiles():
        size_bytes, num_row_groups = storage.get_parquet_layout(df.sparkSession, uri)
        num_splits += max(
            min(num_row_groups, math.ceil(size_bytes / _MIN_TASK_BYTES)), 1
        )
        if 2 * num_splits >= num_cores:
            return False
    return num_splits > 0


def spread(df: DataFrame, files_like: DataFrame | None = None) -> DataFrame:
    """Repartition an input with low read parallelism across all cores before costly per-row work.

    Rows are hash-partitioned by the first column. An input that already has enough parallelism, as
    any large one does, is returned without a shuffle. For a stream, parallelism is estimated from
    the input files of the batch DataFrame ``files_like``.
    """
    if has_low_read_parallelism(df if files_like is None else files_like):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, df.columns[0]
        )
    return df


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer snapshot, dropping any lineage columns added by a refresh."""
    return read_table(spark, data_dir, "subscribers").drop(*SNAPSHOT_HISTORY_COLUMNS)


def read_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer snapshot with the target encoded as ``churned`` (null if unknown)."""
    return read_snapshot(spark, data_dir).withColumn(LABEL, F.expr(encode_target()))


def labelled(customers_df: DataFrame) -> DataFrame:
    """Return the customers with a non-null label."""
    return customers_df.filter(F.col(LABEL).isNotNull())


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot's customers that have a non-null label."""
    return labelled(read_subscribers(spark, data_dir))


def read_predictions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the deduplicated prediction log, shuffling only ``prediction_id`` and ``columns``."""
    predictions_df = read_table(spark, data_dir, "prediction_log")
    return predictions_df.selectExpr("prediction_id", *columns).distinct()


def read_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated hold-out scores that have both a label and a probability."""
    scores_df = read_table(spark, data_dir, "candidate_scores")
    return scores_df.filter(
        f"{LABEL} IS NOT NULL AND probability IS NOT NULL"
    ).distinct()


def read_listing(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read the raw zone's file listing from ``folder`` if given, or else the ``raw_files`` table."""
    if folder is not None:
        return FileZone(storage.qualify_path(spark, folder)).listing(spark)
    return to_listing(read_table(spark, data_dir, "raw_files"))
