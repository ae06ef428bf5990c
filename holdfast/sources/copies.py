"""Removal of exact duplicates caused by at-least-once log delivery."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame. Rows with the same ``key`` must be identical.

    Most duplicates are dropped before the shuffle, so a heavily repeated row cannot cause skew.
    For batch queries, Spark's partial aggregation handles this. The stateful streaming operator has
    no such step, so each Arrow batch is deduplicated first.
    """
    if not df.isStreaming:
        return df.distinct()

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])
