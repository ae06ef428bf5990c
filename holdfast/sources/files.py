"""File listings: DataFrames with one row per file, with content stored inline or in a directory.

A listing has the columns ``(file_path, is_dir, size_bytes, file_bytes, zone_root)``. A file with a
``zone_root`` has no ``file_bytes``. Tasks stream its content from that directory on demand, so it
can be any size and is never shuffled or broadcast.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions import paths
from holdfast.runtime import materialize
from holdfast.sources.rows import flat_map_rows
from holdfast.sources.zone import FileZone, UnwritablePathError, read_chunks

_BUILT_IN_DIGESTS = {
    "md5": F.md5,
    "sha1": F.sha1,
    **{f"sha{bits}": partial(F.sha2, numBits=bits) for bits in (224, 256, 384, 512)},
}


class ListedFile(NamedTuple):
    """Executor-side representation of a listing row."""

    file_path: str
    file_bytes: bytes | None = None
    zone_root: str | None = None

    def open(self) -> BinaryIO:
        """Open the file's content as a seekable stream, which is empty for a directory."""
        if self.zone_root is None:
            return io.BytesIO(self.file_bytes or b"")
        return FileZone(self.zone_root).open(self.file_path)


def to_listing(raw_files_df: DataFrame) -> DataFrame:
    """Convert ``(file_path, is_dir, file_bytes)`` rows to a listing. Null bytes mean empty files."""
    content_expr = "if(is_dir, NULL, coalesce(file_bytes, X''))"
    return raw_files_df.selectExpr(
        "file_path",
        "is_dir",
        f"bigint(length({content_expr})) AS size_bytes",
        f"{content_expr} AS file_bytes",
        "string(NULL) AS zone_root",
    )


def filter_files(listing_df: DataFrame) -> DataFrame:
    """Return the files in a listing, excluding directories."""
    return listing_df.filter(~F.col("is_dir"))


def filter_zip_files(listing_df: DataFrame) -> DataFrame:
    """Return the files with a ZIP extension."""
    return filter_files(listing_df).filter(paths.is_zip_name("file_path"))


def csv_files(listing_df: DataFrame) -> DataFrame:
    """Return the files with a CSV extension."""
    return filter_files(listing_df).filter(paths.is_csv_name("file_path"))


def flat_map_files(
    files_df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    output_ddl: str,
    passthrough_columns: Sequence[str] = ("file_path",),
    arguments: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`flat_map_rows`, passing each row's :class:`ListedFile` as the first argument."""

    def call_with_file(
        path: str, content: bytes | None, root: str | None, *args: object
    ) -> Iterable:
        return func(ListedFile(path, content, root), *args)

    return flat_map_rows(
        files_df,
        call_with_file,
        [*ListedFile._fields, *arguments],
        output_ddl,
        passthrough_columns,
    )


def write_missing_entries(listing_df: DataFrame, zone: FileZone) -> DataFrame:
    """Write the entries missing from ``zone`` and return an error row for each unwritable path."""

    def write_entry(file: ListedFile, is_dir: bool) -> Iterable[tuple]:
        try:
            if is_dir:
                zone.make_folder(file.file_path)
            else:
                zone.write(file.file_path, read_chunks(file.open()))
        except UnwritablePathError as error:
            yield (str(error),)

    if zone.exists():
        listing_df = listing_df.join(
            zone.listing(listing_df.sparkSession), "file_path", "left_anti"
        )
    return materialize(
        flat_map_files(listing_df, write_entry, "error string", arguments=["is_dir"])
    )


def checksum(algorithm: str = "sha256") -> Column:
    """Return each file's lowercase hex digest, using any fixed-length ``hashlib`` algorithm."""
    if not hashlib.new(algorithm).digest_size:
        raise ValueError(f"{algorithm} has no fixed digest length")

    def hash_file(file: ListedFile) -> str | None:
        if file.file_bytes is None and file.zone_root is None:
            return None
        with file.open() as stream:
            return hashlib.file_digest(stream, algorithm).hexdigest()

    def hash_batch(*columns: pa.Array) -> pa.Array:
        files = map(ListedFile, *(column.to_pylist() for column in columns))
        return pa.array(map(hash_file, files), pa.string())

    digest_udf = F.arrow_udf(hash_batch, "string")
    if algorithm not in _BUILT_IN_DIGESTS:
        return digest_udf(*ListedFile._fields)
    # For a fully table-backed listing, Catalyst's constant folding removes the UDF branch.
    streamed_digest = digest_udf("file_path", F.lit(None).cast("binary"), "zone_root")
    inline_digest = _BUILT_IN_DIGESTS[algorithm]("file_bytes")
    return F.when(F.isnull("zone_root"), inline_digest).otherwise(streamed_digest)
