"""Helpers for reading tables as streams and writing streams to tables with exactly-once semantics.

A micro-batch replayed after a restart keeps its batch ID. Every sink uses that ID as the write
version, and tables skip versions that are already committed, so writes are idempotent.

The jobs accept arbitrarily late data, so they set no watermark and their state never expires.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from holdfast.session import JSON_SETTINGS, STREAM_SETTINGS, apply_default_settings
from holdfast.sources import storage
from holdfast.sources.store import StoredTable, Workspace
from holdfast.sources.tables import read_table, spread, table_path

Sink = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger mode for a streaming query.

    By default, the query stops after processing all available files. With an ``interval`` such as
    ``"1 minute"``, it polls for new files until it is stopped.
    """

    files_per_batch: int = 1_000
    interval: str | None = None


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    trigger_config: TriggerConfig,
    costly_rows: bool = False,
) -> DataFrame:
    """Read a table, which may be a directory or a single file, as a file stream.

    For a published table, the stream includes the writes already committed when it starts.
    Set ``costly_rows`` to repartition expensive rows when there are too few files to use all cores.
    """
    path = storage.escape_glob(table_path(data_dir, table_name))
    if (published_table := Workspace(spark, data_dir).table(table_name)).exists():
        path = published_table.folder_pattern()
    elif not storage.is_folder(spark, table_path(data_dir, table_name)):
        # The file source only accepts directories and globs, so turn the file name into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    static_df = read_table(spark, data_dir, table_name)
    apply_default_settings(spark, STREAM_SETTINGS | JSON_SETTINGS)
    reader = spark.readStream.option(
        "maxFilesPerTrigger", trigger_config.files_per_batch
    )
    stream_df = reader.schema(static_df.schema).parquet(path)
    return spread(stream_df, files_like=static_df) if costly_rows else stream_df


def run_stream(
    stream_df: DataFrame,
    sink: Sink,
    workspace: Workspace,
    trigger_config: TriggerConfig,
) -> None:
    """Pass each micro-batch's new and updated rows to ``sink``, resuming from the workspace's checkpoint."""
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(sink)
        .outputMode("update")
        .option("checkpointLocation", workspace.path("stream_checkpoint"))
        .trigger(**trigger_kwargs)
    )
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    stream_df: DataFrame,
    table: StoredTable,
    workspace: Workspace,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Upsert a streaming aggregation's updated rows into ``table`` and return the table's contents."""
    run_stream(stream_df, table.upsert, workspace, trigger_config)
    return table.read()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across multiple writes, and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
