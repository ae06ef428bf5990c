"""File storage zone: a directory on shared storage that Spark tasks list, read and write directly."""

from __future__ import annotations

import contextlib
import errno
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from os.path import abspath
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.runtime import materialize, get_shuffle_partitions, create_small_df
from holdfast.sources.rows import flat_map_rows

_CHUNK_BYTES = 1024 * 1024
_STAGING_FOLDER = "_partial"
# Errors caused by the path itself. Other errors may be transient and are left to Spark's task retries.
_PATH_ERRORS = {
    errno.EEXIST,
    errno.EISDIR,
    errno.ENOTDIR,
    errno.ENOTEMPTY,
    errno.ENAMETOOLONG,
}

_connections: dict[str, tuple[fs.FileSystem, str]] = {}


class UnwritablePathError(Exception):
    """Raised when a path is outside the zone or cannot be used for a file or directory."""


class StorageError(Exception):
    """Raised when a read fails in the storage layer. It does not imply that the file is corrupt."""


class _StorageReader(io.RawIOBase):
    """Reader that distinguishes storage failures from corrupt files, for which codecs also raise OSError."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._file.tell(), self._file.size())[whence]
        if position < 0:
            raise OSError(errno.EINVAL, "Cannot seek before the start of a file")
        return self._file.seek(min(position, self._file.size()))

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error


def read_chunks(stream: BinaryIO) -> Iterator[bytes]:
    """Iterate over a stream in bounded-size chunks until EOF."""
    return iter(lambda: stream.read(_CHUNK_BYTES), b"")


def normalize_path(path: str) -> str | None:
    """Resolve empty, ``.`` and ``..`` segments. Return None if the path is absolute or escapes its root."""
    if path.startswith("/"):
        return None
    resolved: list[str] = []
    for segment in path.split("/"):
        if segment == "..":
            if not resolved:
                return None
            resolved.pop()
        elif segment not in ("", "."):
            resolved.append(segment)
    return "/".join(resolved)


@dataclass(frozen=True)
class FileZone:
    """File store under ``root``, which is a local path or a ``file``, ``hdfs``, ``s3`` or ``gs`` URI."""

    root: str

    def __post_init__(self) -> None:
        root = re.sub(r"^file:/+", "/", re.sub(r"^s3[an]:", "s3:", str(self.root)))
        object.__setattr__(
            self, "root", root.rstrip("/") if "://" in root else abspath(root)
        )

    def exists(self) -> bool:
        """Return whether the zone's root directory exists."""
        filesystem, root = self._connect()
        return filesystem.get_file_info(root).type == fs.FileType.Directory

    def write(self, path: str, chunks: Iterable[bytes]) -> tuple[int, str]:
        """Write a file and return its size and SHA-256 digest.

        Data is written to a staging path and moved into place once complete. Concurrent or retried
        tasks therefore leave one complete copy, and an interrupted task leaves no partial file at ``path``.
        """
        filesystem, root = self._connect()
        staging_path = f"{root}/{_STAGING_FOLDER}/{uuid.uuid4().hex}"
        digest, size = hashlib.sha256(), 0
        with self._inside(path) as target_path:
            filesystem.create_dir(f"{root}/{_STAGING_FOLDER}")
            try:
                with filesystem.open_output_stream(staging_path) as stream:
                    for chunk in chunks:
                        digest.update(chunk)
                        size += stream.write(chunk)
                filesystem.create_dir(target_path.rpartition("/")[0])
                filesystem.move(staging_path, target_path)
            except BaseException:
                with contextlib.suppress(OSError):
                    filesystem.delete_file(staging_path)
                raise
        return size, digest.hexdigest()

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        with self._inside(path) as target_path:
            self._connect()[0].create_dir(target_path)

    def open(self, path: str) -> BinaryIO:
        """Open a file as a seekable binary stream."""
        filesystem, root = self._connect()
        return io.BufferedReader(
            _StorageReader(filesystem.open_input_file(f"{root}/{normalize_path(path)}"))
        )

    def listing(self, spark: SparkSession) -> DataFrame:
        """List the zone's files and directories using the listing schema from ``sources.files``.

        Tasks traverse the tree breadth-first, one level at a time. Spark's ``binaryFile`` source
        is unsuitable because it skips directories, empty files and hidden files.
        """
        num_partitions = get_shuffle_partitions(spark)
        folders_df = create_small_df(spark, [("",)], "folder string")
        schema = "file_path string, is_dir boolean, size_bytes bigint"
        level_dfs = []
        while not folders_df.isEmpty():
            level_df = flat_map_rows(
                folders_df.repartition(num_partitions),
                self._children,
                ["folder"],
                schema,
                [],
            )
            level_dfs.append(materialize(level_df))
            folders_df = (
                level_dfs[-1]
                .filter("is_dir")
                .select(F.col("file_path").alias("folder"))
            )
        entries_df = reduce(DataFrame.union, level_dfs).repartition(
            num_partitions, "file_path"
        )
        root_col = F.when(~F.col("is_dir"), self.root)
        return entries_df.withColumns(
            {"file_bytes": F.lit(None).cast("binary"), "zone_root": root_col}
        )

    def _children(self, folder: str) -> Iterator[tuple[str, bool, int | None]]:
        filesystem, root = self._connect()
        for info in filesystem.get_file_info(
            fs.FileSelector(f"{root}/{folder}", allow_not_found=True)
        ):
            path = f"{folder}/{info.base_name}".removeprefix("/")
            if path != _STAGING_FOLDER:
                yield path, info.type == fs.FileType.Directory, info.size

    def _connect(self) -> tuple[fs.FileSystem, str]:
        if "://" not in self.root:
            return fs.LocalFileSystem(), self.root
        if self.root not in _connections:
            _connections[self.root] = fs.FileSystem.from_uri(self.root)
        return _connections[self.root]

    @contextlib.contextmanager
    def _inside(self, path: str) -> Iterator[str]:
        resolved = normalize_path(path)
        if not resolved or "\0" in resolved:
            raise UnwritablePathError(f"{path!r} is not a path inside the zone")
        try:
            yield f"{self._connect()[1]}/{resolved}"
        except OSError as error:
            if error.errno in _PATH_ERRORS:
                raise UnwritablePathError(
                    f"{path!r}: {errno.errorcode[error.errno]}"
                ) from error
            raise
