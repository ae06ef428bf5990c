"""Exact substring deduplication with a suffix array built by distributed string merge sort.

Tasks sort their suffixes into runs, range-partition them by shared splitters and shuffle them
front-coded. Each key range is then merged with LCP loser trees, producing its partition of the suffix
array and the LCP array. Adjacent suffixes that share ``min_length`` bytes are occurrences of the same
substring, so comparisons stop at that length. Ranges are processed in enough passes to keep each
shuffle smaller than the corpus, however repetitive the corpus is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm import string_runs
from holdfast.llm.arrays import (
    expand_ranges,
    flatten_binary_column,
    flatten_list_column,
    mix64,
    group_start_mask,
    transform_groups,
    split_by_weight,
    sliding_uint64_view,
)
from holdfast.llm.frames import (
    with_struct_fields,
    concat_bytes,
    join_by_document,
    let,
    scratch_tables,
    stored,
    text_key,
    text_or_empty,
    unique_column_name,
)
from holdfast.llm.suffix_choice import select_suffixes
from holdfast.runtime import get_shuffle_partitions

MIN_LENGTH = 50
# Number of suffixes a task sorts or merges at once.
SUFFIXES_PER_RUN = 300_000
# Their product bounds the splitter sample. Beyond MAX_RANGES, ranges are subpartitioned by hash.
MAX_RANGES, SAMPLES_PER_RANGE = 2_048, 48

_MIN_LENGTH_LIMIT = 4_096
# Before encoding, the strings in one pass take at most the corpus size plus this many bytes.
_MIN_PASS_BYTES = 256 << 20
_ORIGIN_DTYPE = np.dtype([("doc_id", "<i8"), ("text_key", "<i8"), ("start", "<i4")])
_RUN_SCHEMA = "part long, lcps binary, tails binary, origins binary, repeats binary"
_REPEAT_SCHEMA = "doc_id long, text_key long, start int"


def find_repeated_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, run_suffixes: int = SUFFIXES_PER_RUN
) -> DataFrame:
    """Return ``(doc_id, text_key, spans)`` for each text that repeats part of an earlier document.

    ``spans`` are the maximal UTF-8 byte ranges ``[start, end)`` covered by substrings of
    ``min_length`` bytes that also occur in a document with a smaller ``doc_id``.
    """
    if not 1 <= min_length <= _MIN_LENGTH_LIMIT:
        raise ValueError(f"min_length must be between 1 and {_MIN_LENGTH_LIMIT}")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        text_key(),
        text_or_empty().cast("binary").alias("bytes"),
    ).filter(F.col("doc_id").isNotNull() & (F.length("bytes") >= min_length))
    starts = F.sort_array(F.collect_list("start"))
    spans = let(starts, lambda offsets: _merge_windows(offsets, min_length)).alias(
        "spans"
    )
    with scratch_tables(docs.sparkSession) as store:
        repeats = _find_repeated_substrings(texts, min_length, run_suffixes, store)
        by_text = repeats.repartition("doc_id", "text_key").groupBy(
            "doc_id", "text_key"
        )
        return stored(by_text.agg(spans), "repeats")


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, run_suffixes: int = SUFFIXES_PER_RUN
) -> DataFrame:
    """Add ``removed_spans``, ``kept_bytes`` (the remaining bytes) and ``kept_text`` to every row.

    Substrings are matched against the original input and never cross document boundaries.
    ``kept_text`` also drops characters split by a span boundary, so it is valid UTF-8. Repeats within
    a document or among rows with the same ``doc_id`` are kept. Rows with a null ``doc_id`` are
    excluded from matching, both as duplicates and as originals. Null text is treated as empty.
    """
    temp_col = unique_column_name(docs, "found")
    joined = join_by_document(
        docs, find_repeated_spans(docs, min_length, run_suffixes), temp_col, "left"
    )
    spans = F.coalesce(F.col(temp_col).spans, F.array())

    def remove_spans(raw: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            return F.substring(raw, start + 1, end - start)

        def slice_whole_chars(start: Column, end: Column) -> Column:
            return slice_bytes(
                _snap_to_char_boundary(raw, start, 1),
                _snap_to_char_boundary(raw, end, -1),
            )

        gaps = F.array_prepend(spans["end"], 0), F.array_append(
            spans["start"], F.length(raw)
        )
        return F.struct(
            spans.alias("removed_spans"),
            concat_bytes(F.zip_with(*gaps, slice_bytes)).alias("kept_bytes"),
            concat_bytes(F.zip_with(*gaps, slice_whole_chars))
            .cast("string")
            .alias("kept_text"),
        )

    return with_struct_fields(
        joined, let(text_or_empty().cast("binary"), remove_spans)
    ).drop(temp_col)


def strip_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove repeated passages from ``text`` and drop rows that become blank as a result.

    Rows without repeats, including those with null text, and all other columns are unchanged.
    """
    cleaned = remove_repeats(
        docs.select("doc_id", "text", F.struct("*").alias("row")), min_length
    )
    is_unchanged = F.size("removed_spans") == 0
    text = F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text"))
    remaining = cleaned.filter(is_unchanged | F.col("kept_text").rlike(r"\S"))
    return remaining.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _find_repeated_substrings(
    texts: DataFrame,
    length: int,
    run_suffixes: int,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return offsets of selected suffixes whose first ``length`` bytes occur in an earlier document."""
    n_bytes = texts.agg(F.sum(F.length("bytes"))).first()[0] or 0
    selected = store(select_suffixes(texts, length, n_bytes))
    n_suffixes = selected.agg(F.sum("count")).first()[0] or 0
    by_document = selected.repartition("doc_id").groupBy("doc_id")
    # collect_set bounds the array size by the text length, however many rows share a doc_id.
    ranges = by_document.agg(F.collect_set(F.struct("start", "count")).alias("ranges"))
    ranges = ranges.select("doc_id", "ranges.start", "ranges.count")
    texts_with_ranges = store(texts.join(ranges.hint("shuffle_hash"), "doc_id"))
    sorter = _plan_sort(texts_with_ranges, n_suffixes, length, run_suffixes)
    n_passes = n_suffixes * length // (n_bytes + _MIN_PASS_BYTES) + 1

    def run_sort_pass(number: int) -> DataFrame:
        runs = texts_with_ranges.mapInArrow(
            lambda batches: sorter.runs(batches, number, n_passes), _RUN_SCHEMA
        )
        return store(
            runs.groupBy("part").applyInArrow(
                lambda group: sorter.merge(group), _REPEAT_SCHEMA
            )
        )

    return reduce(DataFrame.union, map(run_sort_pass, range(n_passes)))


@dataclass(frozen=True)
class _DistributedMergeSort:
    """The map side (``runs``) and reduce side (``merge``) of the distributed suffix sort."""

    length: int
    run_suffixes: int
    splitters: np.ndarray
    parts_per_range: int

    def runs(
        self, batches: Iterator[pa.RecordBatch], number: int, n_passes: int
    ) -> Iterator[pa.RecordBatch]:
        """Sort a task's selected suffixes for pass ``number``, ``run_suffixes`` at a time."""
        n_partitions = (len(self.splitters) + 1) * self.parts_per_range
        start = n_partitions * number // n_passes
        end = n_partitions * (number + 1) // n_passes
        buffer, n_buffered = [], 0
        for batch in batches:
            for strings, origins in self._suffixes(
                batch, *self._head_bounds(start, end)
            ):
                partition_ids = self._parts(strings)
                in_pass = np.flatnonzero(
                    (start <= partition_ids) & (partition_ids < end)
                )
                buffer.append(
                    [
                        array.take(in_pass, axis=0)
                        for array in (strings, origins, partition_ids)
                    ]
                )
                if (n_buffered := n_buffered + len(in_pass)) >= self.run_suffixes:
                    yield self._sorted_runs(buffer)
                    buffer, n_buffered = [], 0
        if n_buffered:
            yield self._sorted_runs(buffer)

    def merge(self, runs: pa.Table) -> pa.Table:
        """Merge the runs of one partition and return the start offsets of repeated substrings."""
        run_lcps = _decompress_arrays(runs["lcps"], np.int16)
        lcps = np.concatenate(run_lcps)
        tails = np.concatenate(_decompress_arrays(runs["tails"], np.uint8))
        strings = string_runs.front_decode(tails, lcps, self.length)
        order, lcps = string_runs.merge_runs(
            strings, lcps, np.cumsum([0, *map(len, run_lcps)])
        )
        suffix_array = _concatenate(
            _decompress_arrays(runs["origins"], _ORIGIN_DTYPE)
        ).take(order)

        new_repeats = suffix_array.compress(
            self._is_repeat(suffix_array["doc_id"], lcps)
        )
        repeats = _concatenate(
            [new_repeats, *_decompress_arrays(runs["repeats"], _ORIGIN_DTYPE)]
        )
        doc_order = np.argsort(repeats["doc_id"])
        return pa.table(
            {name: repeats[name].take(doc_order) for name in _ORIGIN_DTYPE.names}
        )

    def _is_repeat(self, doc_ids: np.ndarray, lcps: np.ndarray) -> np.ndarray:
        return doc_ids > transform_groups(np.minimum, doc_ids, lcps < self.length)

    def _head_bounds(self, start: int, end: int) -> tuple[int, int]:
        """Return inclusive bounds on the 8-byte prefix of suffixes in partitions ``[start, end)``."""
        bounds = [b"", *self.splitters.tolist(), b""]
        low = bounds[start // self.parts_per_range]
        high = bounds[(end - 1) // self.parts_per_range + 1]
        return int.from_bytes(low[:8].ljust(8, b"\0")), int.from_bytes(
            high[:8].ljust(8, b"\xff")
        )

    def _suffixes(
        self, batch: pa.RecordBatch, low: int, high: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the selected suffixes with an 8-byte prefix in ``[low, high]``, and their origins."""
        data, doc_offsets = flatten_binary_column(batch["bytes"])
        data = np.pad(data, (0, 7))
        windows = np.ndarray(
            len(data) - self.length + 1, f"V{self.length}", data, strides=(1,)
        )
        words = sliding_uint64_view(data)
        (starts, n_ranges), (counts, _) = flatten_list_column(
            batch["start"]
        ), flatten_list_column(batch["count"])
        rows = np.repeat(np.arange(len(batch)), n_ranges)
        # Rows that share a doc_id also get each other's ranges, which may extend past their text.
        counts = np.clip(
            np.diff(doc_offsets)[rows] - self.length + 1 - starts, 0, counts
        )
        starts, rows, counts = (values[counts > 0] for values in (starts, rows, counts))
        for chunk in split_by_weight(counts, self.run_suffixes // 4 + 1):
            row_idx = np.repeat(rows[chunk], counts[chunk])
            positions = expand_ranges(
                doc_offsets[rows[chunk]] + starts[chunk], counts[chunk]
            )
            prefixes = words[positions].byteswap()
            in_range = np.flatnonzero((low <= prefixes) & (prefixes <= high))
            row_idx = row_idx.take(in_range)
            positions = positions.take(in_range)
            origins = np.empty(len(in_range), _ORIGIN_DTYPE)
            origins["doc_id"] = batch["doc_id"].to_numpy().take(row_idx)
            origins["text_key"] = batch["text_key"].to_numpy().take(row_idx)
            origins["start"] = positions - doc_offsets.take(row_idx)
            yield windows[positions].view(np.uint8).reshape(-1, self.length), origins

    def _sorted_runs(self, suffixes: list[list[np.ndarray]]) -> pa.RecordBatch:
        """Build one sorted, front-coded run per partition.

        Among equal strings, only those from the earliest document enter a run, so frequent strings
        do not cause partition skew. The rest are already known to be repeats, so only their origins
        are shuffled, spread evenly across partitions.
        """
        strings, origins, partition_ids = map(_concatenate, zip(*suffixes, strict=True))
        order = string_runs.argsort_strings(strings)
        lcps = string_runs.common_prefixes(strings.take(order, axis=0))
        is_repeat = self._is_repeat(origins["doc_id"].take(order), lcps)
        repeats = origins.take(np.sort(order[is_repeat]))
        order = order[~is_repeat]

        order = order[np.argsort(partition_ids[order], kind="stable")]
        offsets = [*np.flatnonzero(group_start_mask(partition_ids[order])), len(order)]
        rows = []
        compress = zstandard.ZstdCompressor(level=3).compress
        for (low, high), known_repeats in zip(
            pairwise(offsets), np.array_split(repeats, len(offsets) - 1)
        ):
            run = strings.take(order[low:high], axis=0)
            lcps = string_runs.common_prefixes(run)
            rows.append(
                {
                    "part": int(partition_ids[order[low]]),
                    "lcps": compress(lcps.tobytes()),
                    "tails": compress(string_runs.front_encode(run, lcps).tobytes()),
                    "origins": compress(origins.take(order[low:high]).tobytes()),
                    "repeats": compress(known_repeats.tobytes()),
                }
            )
        return pa.RecordBatch.from_pylist(rows)

    def _parts(self, strings: np.ndarray) -> np.ndarray:
        range_ids = np.searchsorted(self.splitters, string_runs.as_sort_keys(strings))
        if self.parts_per_range == 1:
            return range_ids
        hashes = np.zeros(len(strings), np.uint64)
        for word in np.pad(strings, ((0, 0), (0, -self.length % 8))).view(np.uint64).T:
            hashes = mix64(hashes ^ word)
        salts = (hashes >> np.uint64(32)).astype(np.int64) % self.parts_per_range
        return range_ids * self.parts_per_range + salts


def _plan_sort(
    texts_with_ranges: DataFrame, n_suffixes: int, length: int, run_suffixes: int
) -> _DistributedMergeSort:
    """Choose splitters that give each partition about ``run_suffixes`` of the selected suffixes."""
    n_partitions = max(
        -(-n_suffixes // run_suffixes),
        get_shuffle_partitions(texts_with_ranges.sparkSession),
    )
    n_ranges = min(n_partitions, MAX_RANGES)
    stride = n_suffixes // (n_ranges * SAMPLES_PER_RANGE) + 1

    def sample_suffix(start: Column, count: Column) -> Column:
        offset = F.pmod(F.xxhash64("doc_id", start), F.lit(stride))
        return F.when(
            offset < count,
            F.substring("bytes", (start + offset + 1).cast("int"), length),
        )

    sample = texts_with_ranges.select(
        F.explode(F.array_compact(F.zip_with("start", "count", sample_suffix)))
    )
    sample = sample.distinct().limit(2 * n_ranges * SAMPLES_PER_RANGE)
    keys = np.sort(np.array(sample.toArrow()[0].to_pylist(), f"S{length}"))
    splitters = (
        keys[np.arange(1, n_ranges) * len(keys) // n_ranges] if len(keys) else keys
    )
    return _DistributedMergeSort(
        length, run_suffixes, splitters, -(-n_partitions // n_ranges)
    )


def _concatenate(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate contiguous arrays as raw bytes, since NumPy would copy records field by field."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def _decompress_arrays(column: pa.ChunkedArray, dtype: np.dtype) -> list[np.ndarray]:
    return [
        np.frombuffer(zstandard.decompress(blob), dtype) for blob in column.to_pylist()
    ]


def _merge_windows(starts: Column, length: int) -> Column:
    """Merge overlapping or adjacent windows at the sorted ``starts`` into maximal spans."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(right - left > length, F.lit(True))

    first_starts = F.filter(
        starts, lambda start, at: has_gap(F.get(starts, at - 1), start)
    )
    last_starts = F.filter(
        starts, lambda start, at: has_gap(start, F.get(starts, at + 1))
    )
    return F.zip_with(
        first_starts,
        last_starts,
        lambda a, b: F.struct(a.alias("start"), (b + length).alias("end")),
    )


def _snap_to_char_boundary(raw: Column, at: Column, direction: int) -> Column:
    """Return the nearest offset from ``at`` in ``direction`` that is a UTF-8 character boundary."""
    boundary = at + 3 * direction
    for steps in (2, 1, 0):
        candidate = at + steps * direction
        is_continuation = F.substring(raw, candidate + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )
        boundary = F.when(is_continuation, boundary).otherwise(candidate)
    return boundary
