"""Select the candidate suffixes to sort when searching for repeated substrings.

Shuffling every suffix would move dozens of times the corpus size. As in Bingmann, Sanders and
Schimek (2020), fingerprints are shuffled first to prune suffixes that cannot affect the result.

A *window* is the first ``length`` bytes of a suffix, and its *anchor* (minimizer) is the substring
of about half that length with the smallest hash. Equal windows have equal anchors. A *segment* is a
run of consecutive windows with the same anchor; its *content* extends to the end of the next window.

- If an anchor occurs in only one document, no window with that anchor repeats in another.
- If an earlier document has the same content, the first windows of this segment and the next both
  repeat and together cover all of its bytes, so only the segment's first suffix is needed.
- The earliest segment with a given content contributes all of its suffixes if its anchor also occurs
  with other contents. Otherwise it contributes only the first, for later duplicates to match.

Text is never removed based on a hash match alone. An anchor collision only adds candidates; a
collision of 64-bit content hashes under the same anchor could hide the boundary of a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_binary_column,
    mix64,
    group_start_mask,
    transform_groups,
    split_by_weight,
    sliding_uint64_view,
)
from holdfast.runtime import get_shuffle_partitions

# Bytes of text per map-side combine, and the approximate bytes of text per anchor group.
BLOCK_BYTES = 4 << 20

_TILE_BYTES = 1 << 15
_POSITION_MASK = np.uint64(2 * _TILE_BYTES - 1)
_SEGMENT_FIELDS = {
    "anchor": "int",
    "content": "long",
    "doc_id": "long",
    "start": "int",
    "count": "short",
}
_SELECTION_COLUMNS = ("doc_id", "start", "count")


def select_suffixes(texts: DataFrame, length: int, n_bytes: int) -> DataFrame:
    """Return the ``(doc_id, start, count)`` ranges of suffixes to sort.

    ``texts`` has ``(doc_id, bytes)`` rows with a total size of ``n_bytes``.
    """
    n_groups = max(n_bytes // BLOCK_BYTES, get_shuffle_partitions(texts.sparkSession))

    def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_by_weight(
                np.diff(flatten_binary_column(batch["bytes"])[1]), BLOCK_BYTES
            ):
                selected, undecided = _select_locally(
                    _extract_segments(batch[chunk], length)
                )
                yield _partition_by_hash(
                    selected,
                    mix64(_column_as_uint64(selected, "doc_id")),
                    n_groups,
                    decided=True,
                )
                yield _partition_by_hash(
                    undecided,
                    _column_as_uint64(undecided, "anchor"),
                    n_groups,
                    decided=False,
                )

    def reduce_group(group: pa.Table) -> pa.Table:
        def get_segments(decided: bool) -> pa.Table:
            rows = group.filter(group["decided"].to_numpy() == decided)
            return pa.table(
                {
                    name: rows[name].combine_chunks().flatten()
                    for name in _SEGMENT_FIELDS
                }
            )

        selected = pa.concat_tables(
            [get_segments(True), _select_locally(get_segments(False))[0]]
        )
        return selected.select(_SELECTION_COLUMNS).sort_by(
            [("doc_id", "ascending"), ("start", "ascending")]
        )

    array_fields = ", ".join(
        f"{name} array<{sql_type}>" for name, sql_type in _SEGMENT_FIELDS.items()
    )
    schema = f"at long, decided boolean, {array_fields}"
    partitioned = texts.select("doc_id", "bytes").mapInArrow(combine_batches, schema)
    return partitioned.groupBy("at").applyInArrow(
        reduce_group, "doc_id long, start int, count short"
    )


def _column_as_uint64(segments: pa.Table, name: str) -> np.ndarray:
    return segments[name].to_numpy().view(np.uint64)


def _extract_segments(texts: pa.RecordBatch, length: int) -> pa.Table:
    """Return all segments in a batch of documents.

    Splitting a segment does not affect correctness, so tiles are processed independently.
    """
    data, doc_offsets = flatten_binary_column(texts["bytes"])
    size = len(data)
    anchor_bytes = max((length - 1) // 2, 1)
    data = np.pad(data, (0, length + 8))
    # A document's last window is its own segment, so that every other segment has a next window.
    split_points = np.sort(
        np.concatenate([doc_offsets, doc_offsets - length, doc_offsets - length + 1])
    )
    doc_ids, tiles = texts["doc_id"].to_numpy(), []
    for tile_start in range(0, size, _TILE_BYTES):
        n_windows = min(_TILE_BYTES, size - tile_start)
        hashes = _substring_hashes(
            data[tile_start : tile_start + n_windows + length + 7], anchor_bytes
        )
        anchors = _compute_minimizers(hashes, length - anchor_bytes + 1)[:n_windows]
        is_start = group_start_mask(anchors)
        is_start[
            split_points[
                slice(
                    *np.searchsorted(split_points, [tile_start, tile_start + n_windows])
                )
            ]
            - tile_start
        ] = True
        starts = np.flatnonzero(is_start)
        counts = np.diff(starts, append=n_windows)
        doc_idx = np.searchsorted(doc_offsets, starts + tile_start, "right") - 1
        remaining = doc_offsets[doc_idx + 1] - starts - tile_start
        starts, counts, doc_idx, remaining = (
            a[remaining >= length] for a in (starts, counts, doc_idx, remaining)
        )

        max_offset = np.minimum(counts + length, remaining) - anchor_bytes
        content_hash = max_offset.astype(np.uint64)
        for offset in range(0, 2 * length - anchor_bytes + 1, anchor_bytes):
            content_hash = mix64(
                content_hash ^ hashes[starts + np.minimum(offset, max_offset)]
            )
        tile = {
            "anchor": mix64(hashes[anchors[starts] & _POSITION_MASK]).view(np.int64),
            "content": content_hash.view(np.int64),
            "doc_id": doc_ids[doc_idx],
            "start": (starts + tile_start - doc_offsets[doc_idx]).astype(np.int32),
            "count": counts.astype(np.int16),
        }
        tiles.append(pa.record_batch(tile))
    return pa.Table.from_batches(tiles).combine_chunks()


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every substring of ``size`` bytes, excluding the 7 padding bytes that end ``data``."""
    words = mix64(sliding_uint64_view(data) & np.uint64((1 << 8 * min(size, 8)) - 1))
    count = len(words) - size + 1
    hashes = words[:count]
    for offset in range(8, size, 8):
        hashes = hashes * GOLDEN_RATIO_64 + words[min(offset, size - 8) :][:count]
    return hashes


def _compute_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the sliding minimum over ``width`` hashes, with its position in the low bits."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima


def _select_locally(segments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the segments selected from local data alone, and those to forward to the shuffle.

    For a frequent anchor, only one document's segments are forwarded, or a single marker segment
    with ``count`` 0 that means "multiple contents in multiple documents".
    """
    anchor, content_hash, doc_id, _, count = (
        column.to_numpy() for column in segments.columns
    )
    order = np.argsort(anchor)
    is_start = group_start_mask(anchor[order])
    order = order[~(is_start & np.roll(is_start, -1))]
    order = order[np.lexsort((content_hash[order], anchor[order]))]
    is_new_anchor = group_start_mask(anchor[order])
    sorted_doc_id = doc_id[order]
    is_new_content = group_start_mask(anchor[order], content_hash[order])

    def varies_within_anchor(changed: np.ndarray) -> np.ndarray:
        return transform_groups(
            np.logical_or,
            (changed & ~is_new_anchor) | (count[order] == 0),
            is_new_anchor,
        )

    is_duplicate = sorted_doc_id > transform_groups(
        np.minimum, sorted_doc_id, is_new_content
    )
    is_shared = varies_within_anchor(group_start_mask(sorted_doc_id))
    is_ambiguous = is_shared & varies_within_anchor(is_new_content)

    selected_counts = np.zeros_like(count)
    forwarded_counts = count.copy()
    selected_counts[order] = np.where(
        is_ambiguous & ~is_duplicate, count[order], np.minimum(count[order], is_shared)
    )
    forwarded_counts[order[is_duplicate | is_ambiguous]] = -1
    forwarded_counts[order[is_ambiguous & is_new_anchor]] = 0
    without_counts = segments.drop_columns("count")
    return (
        without_counts.append_column("count", pa.array(selected_counts)).filter(
            selected_counts > 0
        ),
        without_counts.append_column("count", pa.array(forwarded_counts)).filter(
            forwarded_counts >= 0
        ),
    )


def _partition_by_hash(
    segments: pa.Table, hashes: np.ndarray, n_groups: int, decided: bool
) -> pa.RecordBatch:
    """Hash-partition segments into one row of list columns per group.

    The high 32 bits of the hash determine the group; anchors are truncated to their low 32 bits.
    """
    group = ((hashes >> np.uint64(32)) % np.uint64(n_groups)).astype(
        np.min_scalar_type(n_groups)
    )
    order = np.argsort(group, kind="stable")
    group_starts = np.flatnonzero(group_start_mask(group[order]))
    offsets = pa.array(np.append(group_starts, len(order)), pa.int32())
    columns = {name: segments[name].to_numpy()[order] for name in _SEGMENT_FIELDS}
    columns["anchor"] = columns["anchor"].astype(np.int32)
    return pa.record_batch(
        {
            "at": group[order[group_starts]].astype(np.int64),
            "decided": np.full(len(group_starts), decided),
            **{
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in columns.items()
            },
        }
    )
