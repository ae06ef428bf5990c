"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# An odd 64-bit multiplier derived from the fractional part of the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing hash to unsigned 64-bit values."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    return mixed


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = np.cumsum(counts, dtype=np.int64) - counts
    return np.repeat(starts - offsets, counts) + np.arange(counts.sum())


def group_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each group in the sorted keys."""
    is_start = np.zeros(len(keys[0]), dtype=bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def transform_groups(
    ufunc: np.ufunc, values: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Reduce each group with ``ufunc`` and broadcast the result back to the group's elements."""
    return ufunc.reduceat(values, np.flatnonzero(is_start))[np.cumsum(is_start) - 1]


def split_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Split items into slices that exceed ``target_weight`` by at most their last item's weight."""
    chunk_ids = (np.cumsum(weights, dtype=np.int64) - weights) // target_weight
    boundaries = [*np.flatnonzero(group_start_mask(chunk_ids)).tolist(), len(weights)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View contiguous bytes as overlapping little-endian 64-bit words, one per byte offset."""
    return np.ndarray((max(data.size - 7, 0),), "<u8", data, strides=(1,))


def flatten_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary column that has no nulls."""
    column = column.cast(pa.large_binary())
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_list_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a numeric list column that has no nulls."""
    return column.flatten().to_numpy(), column.value_lengths().to_numpy()


def segment_sum(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values`` with the given lengths. Empty segments sum to 0."""
    sums = np.zeros(len(lengths), values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(values, (np.cumsum(lengths) - lengths)[non_empty])
    return sums
