"""Row-wise Python flat map for per-file processing that Spark has no built-in expression for."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 10_000


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    arguments: Sequence[str],
    output_ddl: str,
    passthrough_columns: Sequence[str],
    num_threads: int = 1,
) -> DataFrame:
    """Call ``func`` on the ``arguments`` columns of each row and emit one row per yielded tuple.

    The result has ``passthrough_columns`` followed by the columns in ``output_ddl``. Output is
    emitted in bounded batches, so the rows of a large file need not all fit in memory. Set
    ``num_threads`` above 1 to run network-bound calls concurrently.
    """
    output_schema = StructType.fromDDL(output_ddl)
    output_types = to_arrow_schema(output_schema).types
    result_schema = StructType(
        [*(df.schema[name] for name in passthrough_columns), *output_schema]
    )

    def generate_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        input_arrays = [batch.column(name) for name in arguments]

        def apply_to_row(row_index: int) -> Iterable[tuple]:
            return func(*(column[row_index].as_py() for column in input_arrays))

        row_indices = range(batch.num_rows)
        with ThreadPoolExecutor(num_threads) as pool:
            results = (
                pool.map(apply_to_row, row_indices)
                if num_threads > 1
                else map(apply_to_row, row_indices)
            )
            for row_index, outputs in enumerate(results):
                yield from ((row_index, *output) for output in outputs)

    def flat_map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_rows = generate_rows(batch)
            while chunk := list(islice(output_rows, _ROWS_PER_BATCH)):
                source_indices, *values = zip(*chunk)
                passthrough_arrays = (
                    batch.select(list(passthrough_columns))
                    .take(pa.array(source_indices))
                    .columns
                )
                output_arrays = [
                    pa.array(column, dtype)
                    for column, dtype in zip(values, output_types)
                ]
                yield pa.RecordBatch.from_arrays(
                    [*passthrough_arrays, *output_arrays], names=result_schema.names
                )

    return df.select(*dict.fromkeys([*passthrough_columns, *arguments])).mapInArrow(
        flat_map_batches, result_schema
    )
