"""Versioned Parquet output tables with atomic writes.

Each write goes to a new subdirectory of the table and is committed by Spark's ``_SUCCESS`` marker.
Nothing is ever deleted, so an interrupted run leaves the previous version readable and a rerun
creates no duplicates. Directories older than the latest snapshot are not needed to read the current
version and may be expired by a storage lifecycle policy.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.runtime import map_concurrently, new_output_path
from holdfast.sources import storage
from holdfast.sources.zone import FileZone

# A keyed table is compacted into a snapshot after this many upserts, which bounds the read cost.
CHANGES_PER_SNAPSHOT = 32

_CHANGES, _SNAPSHOT = "changes", "snapshot"
_VERSION, _REMOVED = "_version", "_removed"

_log = logging.getLogger(__name__)


class _Write(NamedTuple):
    version: int
    kind: str
    path: str


class StoredTable:
    """A versioned output table that supports upserts if it has a ``key``, and appends otherwise."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)

    def exists(self) -> bool:
        """Return whether the table has any committed write."""
        return any(self._newest_first())

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at its latest version, or at version ``as_of`` if given."""
        writes = self._live_writes(as_of)
        if not writes:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        df = self.spark.read.parquet(
            *(storage.escape_glob(write.path) for write in writes)
        )
        if _VERSION not in df.columns:
            return df
        if len(writes) > 1:
            key_columns = df.schema[_VERSION].metadata["key"]
            latest_record = F.max_by(F.struct(*df.columns), _VERSION).alias("latest")
            df = df.groupBy(*key_columns).agg(latest_record).select("latest.*")
        return df.filter(~F.col(_REMOVED)).drop(_VERSION, _REMOVED)

    def folder_pattern(self) -> str:
        """Return a glob pattern matching the directories of the current table version."""
        dir_names = ",".join(
            write.path.rpartition("/")[2] for write in self._live_writes()
        )
        return f"{storage.escape_glob(self.path)}/{{{dir_names}}}"

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``rows`` and return them read back from storage."""
        version = self._next_version()
        snapshot_df = self._versioned(rows, version) if self.key else rows
        path = self._write(snapshot_df, version, _SNAPSHOT, partition_by)
        written_df = self.spark.read.schema(rows.schema).parquet(
            storage.escape_glob(path)
        )
        return written_df.select(*rows.columns) if partition_by else written_df

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append rows. An already committed ``version`` is skipped, so replays are idempotent.

        Skipped rows are still evaluated, because that is when a streaming query commits its state.
        """
        next_version = self._next_version()
        if version is None or version >= next_version:
            self._write(rows, next_version if version is None else version, _CHANGES)
        else:
            rows.write.format("noop").mode("append").save()

    def upsert(
        self, rows: DataFrame, version: int | None = None, remove: Column | None = None
    ) -> None:
        """Insert or update one row per key, or delete the key where ``remove`` is true.

        Only the changed rows are written. ``version`` works as in :meth:`append`.
        """
        if not self.key:
            raise ValueError(f"The table at {self.path} needs a key to take upserts")
        version = self._next_version() if version is None else version
        self.append(self._versioned(rows, version, remove), version)
        if len(self._live_writes()) > CHANGES_PER_SNAPSHOT:
            self._write(
                self._versioned(self.read(version), version), version, _SNAPSHOT
            )

    def _versioned(
        self, rows: DataFrame, version: int, remove: Column | None = None
    ) -> DataFrame:
        return rows.select(
            "*",
            F.lit(version).cast("bigint").alias(_VERSION, metadata={"key": self.key}),
            (F.lit(False) if remove is None else remove).alias(_REMOVED),
        )

    def _write(
        self, rows: DataFrame, version: int, kind: str, partition_by: Sequence[str] = ()
    ) -> str:
        path = f"{self.path}/{version:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_by).parquet(path)
        return path

    def _newest_first(self) -> Iterator[_Write]:
        """Yield committed writes, newest first, checking each ``_SUCCESS`` marker lazily."""
        pattern = f"{storage.escape_glob(self.path)}/[0-9]*-*-*"
        last_seen = None
        for dir_name in storage.list_names_descending(self.spark, pattern):
            version, kind, _ = dir_name.split("-", 2)
            path = f"{self.path}/{dir_name}"
            if (version, kind) != last_seen and storage.exists(
                self.spark, f"{path}/_SUCCESS"
            ):
                last_seen = version, kind
                yield _Write(int(version), kind, path)

    def _live_writes(self, as_of: int | None = None) -> list[_Write]:
        live_writes = []
        for write in self._newest_first():
            if as_of is None or write.version <= as_of:
                live_writes.append(write)
                if write.kind == _SNAPSHOT:
                    break
        return live_writes[::-1]

    def _next_version(self) -> int:
        return next((write.version + 1 for write in self._newest_first()), 0)


class Workspace:
    """A job's output directory. If ``root`` is omitted, a new one on shared storage is used."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_output_path(spark)
        if not root:
            _log.info("No output folder was given; writing to %s", self.root)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def below(self, name: str) -> Workspace:
        """Return a nested workspace in the subdirectory ``name``."""
        return Workspace(self.spark, self.path(name))

    def table(self, name: str, key: Sequence[str] = ()) -> StoredTable:
        """Return a handle to an output table, which may not exist yet."""
        return StoredTable(self.spark, self.path(name), key)

    def zone(self, name: str) -> FileZone:
        """Return a handle to a directory of plain files, which may not exist yet."""
        return FileZone(storage.qualify_path(self.spark, self.path(name)))

    def read(self, name: str) -> DataFrame:
        """Read the latest version of an output table."""
        return self.table(name).read()

    def publish(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite an output table and return its rows read back from storage."""
        return self.table(name).replace(rows, partition_by)

    def publish_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Overwrite independent tables concurrently and return the stored DataFrames in order."""
        return map_concurrently(
            self.spark, lambda item: self.publish(*item), tables.items()
        )
