"""Detect documents that contain benchmark items, verbatim or lightly edited.

The benchmark is indexed in blocks that tasks write to shared storage. A single corpus scan then
searches one block at a time using q-gram filtering and banded alignment, and emits only the matches.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import split_by_weight
from holdfast.llm.frames import (
    join_by_document,
    stored,
    text_key,
    text_or_empty,
    unique_column_name,
)
from holdfast.llm.qgram_search import (
    PassageIndex,
    MatchTolerance,
    build_passage_index,
    search,
)
from holdfast.runtime import new_shared_path, try_broadcast
from holdfast.sources import storage
from holdfast.sources.zone import FileZone

# Items are hash-partitioned into blocks. At this mean size, a block's index is at most about 100 MB.
BLOCK_CHARS = 1_000_000
UNKNOWN_ITEM_ID = -1

_SCAN_BATCH_BYTES = 1 << 19
_MATCH_SCHEMA = (
    "doc_id long, text_key long, item_id long, start long, end long, edits long"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return ``(doc_id, text_key, item_id, start, end, edits)`` for each matched benchmark passage.

    ``[start, end)`` is a code point range in the document's text. Case, punctuation and whitespace
    are ignored, and a match never spans documents. Null and empty texts match nothing. Items with
    identical text are deduplicated to the smallest id, and a null ``item_id`` is reported as -1.
    Overlapping passages of an item are merged into one row with the lowest edit count.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), text_key(), text_or_empty().alias("text")
    )
    spark = docs.sparkSession
    zone = FileZone(storage.qualify_path(spark, new_shared_path(spark, "benchmark")))
    return _scan_for_matches(
        texts, zone, _write_index_blocks(benchmark, tolerance, block_chars, zone)
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids``, and the best match's ``fewest_edits``."""
    by_document = find_contamination(docs, benchmark, tolerance).groupBy(
        "doc_id", "text_key"
    )
    matches = by_document.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.min("edits").alias("edits"),
    )
    matches = stored(matches, "leaks")
    match_col = unique_column_name(docs, "leak")
    flags = {
        "contaminated": F.col(match_col).isNotNull(),
        "item_ids": F.coalesce(F.col(match_col).item_ids, F.array()),
        "fewest_edits": F.col(match_col).edits,
    }
    joined = join_by_document(
        docs, try_broadcast(matches) or matches, match_col, "left"
    )
    return joined.withColumns(flags).drop(match_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop the rows matched by :func:`find_contamination`, leaving the columns unchanged."""
    matches = (
        find_contamination(docs, benchmark, tolerance)
        .select("doc_id", "text_key")
        .distinct()
    )
    matches = stored(matches, "leaks")
    match_col = unique_column_name(docs, "leak")
    return join_by_document(
        docs, try_broadcast(matches) or matches, match_col, "left_anti"
    )


def _write_index_blocks(
    benchmark: DataFrame, tolerance: MatchTolerance, block_chars: int, zone: FileZone
) -> list[str]:
    """Write one index file per block of items and return the file names."""

    def write_block(items: pa.Table) -> pa.Table:
        index = build_passage_index(
            items["item_id"].to_pylist(), items["text"].to_pylist(), tolerance
        )
        file = f"{items['block'][0].as_py()}.npz"
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **index._asdict())
        zone.write(file, [buffer.getvalue()])
        return pa.table({"file": [file]})

    item_id = F.coalesce(F.min("item_id"), F.lit(UNKNOWN_ITEM_ID)).alias("item_id")
    items = benchmark.groupBy(text_or_empty().alias("text")).agg(item_id)
    n_blocks = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 1) / block_chars
    )
    blocks = items.withColumn(
        "block", F.pmod(F.xxhash64("text"), F.lit(n_blocks))
    ).groupBy("block")
    return [
        row.file for row in blocks.applyInArrow(write_block, "file string").collect()
    ]


def _scan_for_matches(
    texts: DataFrame, zone: FileZone, index_files: Sequence[str]
) -> DataFrame:
    def load_index(file: str) -> PassageIndex:
        with zone.open(file) as stream, np.load(stream) as arrays:
            return PassageIndex(**{**arrays, "q": int(arrays["q"])})

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_index = lru_cache(1)(load_index)
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for file, chunk in product(
                index_files, split_by_weight(sizes, _SCAN_BATCH_BYTES)
            ):
                row_indices, *match_columns = search(
                    get_index(file), batch["text"][chunk].to_pylist()
                ).T
                keys = batch[chunk].drop_columns("text").take(row_indices)
                names = [*keys.column_names, "item_id", "start", "end", "edits"]
                yield pa.record_batch([*keys.columns, *match_columns], names=names)

    return texts.mapInArrow(scan_partition, _MATCH_SCHEMA)
