"""Column expressions and DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.runtime import new_shared_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(name: str = "text") -> Column:
    """Return a string column with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def text_key() -> Column:
    """Return a hash of ``text`` that distinguishes rows sharing a ``doc_id``."""
    return F.xxhash64(text_or_empty()).alias("text_key")


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all matches of a Java regular expression, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark re-evaluates an expression inside a lambda for every element, which makes indexing a
    computed array quadratic. Binding the value as the accumulator of an aggregate over an empty
    array avoids this: the accumulator is only read, never copied.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def shingle_starts(words: Column, size: int) -> Column:
    """Return the first word of each shingle of ``size`` words."""
    return F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0)))


def shingles(words: Column, size: int) -> Column:
    """Return all space-joined shingles of ``size`` words. Bind ``words`` with :func:`let` first."""
    return F.transform(
        shingle_starts(words, size),
        lambda word, i: F.concat_ws(" ", word, *(words[i + k] for k in range(1, size))),
    )


def concat_bytes(chunks: Column) -> Column:
    """Concatenate an array of binary values. The casts reinterpret the bytes without validation."""
    return F.concat_ws("", chunks.cast("array<string>")).cast("binary")


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema, for tasks that build record batches."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing any of the same name.

    The struct goes through a generator, so Catalyst cannot inline it into later filters or lambdas.
    """
    temp_col = unique_column_name(df, "record")
    with_struct = df.select("*", F.explode(F.array(struct_expr)).alias(temp_col))
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.drop(*fields).select("*", f"{temp_col}.*").drop(temp_col)


def join_by_document(
    docs: DataFrame, results: DataFrame, name: str, how: str
) -> DataFrame:
    """Join ``results`` on ``doc_id`` and ``text_key``, as a single struct column ``name``."""
    condition = F.col("doc_id").eqNullSafe(F.col(name).doc_id) & (
        text_key() == F.col(name).text_key
    )
    return docs.join(results.select(F.struct("*").alias(name)), condition, how)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, letting Spark clean up its shuffle files."""
    return _materialize_to_parquet(df, new_shared_path(df.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`stored` that writes to a temporary directory deleted on exit."""
    scratch_dir = new_shared_path(spark, "scratch")
    table_ids = count()
    try:
        yield lambda df: _materialize_to_parquet(df, f"{scratch_dir}/{next(table_ids)}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(df.schema).parquet(path)
