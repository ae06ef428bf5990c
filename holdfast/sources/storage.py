"""File metadata lookups via the Hadoop FileSystem API, for any storage that Spark can access."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that tasks do not treat a shared path as a local one."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the names that match a Hadoop glob pattern, in descending order."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    sorted_statuses = file_system.globStatus(hadoop_path) or ()
    return (
        sorted_statuses[i].getPath().getName()
        for i in reversed(range(len(sorted_statuses)))
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def get_parquet_layout(spark: SparkSession, uri: str) -> tuple[int, int]:
    """Return the byte size and row group count for a Parquet URI from ``DataFrame.inputFiles``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri))
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(reader_class.open(file_system.getConf(), hadoop_path)) as reader:
        return file_system.getFileStatus(hadoop_path).getLen(), len(
            reader.getRowGroups()
        )
