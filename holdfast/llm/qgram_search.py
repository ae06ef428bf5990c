"""Approximate string matching of many passages against a batch of texts, within a single task.

By the q-gram lemma, a passage of ``m`` characters that aligns with at most ``k`` edits keeps at
least ``m + 1 - (k + 1) q`` of its q-grams, and they lie on ``k + 1`` adjacent diagonals. As in
Rasmussen, Stoye and Myers (2006), shared q-grams are counted in overlapping diagonal bands, using
a sliding window over the item, and only passages that reach this threshold are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import expand_ranges, group_start_mask, split_by_weight

_SPACE, _GAP = ord(" "), 0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HITS_AT_ONCE, _BANDS_AT_ONCE = 1 << 20, 4_096


class MatchTolerance(NamedTuple):
    """Thresholds for a contamination match, in characters of normalized text.

    Every substring of ``passage_chars`` characters in an item is a passage. A shorter item is a
    single passage, and items below ``min_chars`` are skipped as too short to indicate a leak.
    The edit budget is ``error_rate`` times the passage length, capped so that at least one q-gram
    stays intact.
    """

    q: int = 8
    passage_chars: int = 100
    min_chars: int = 24
    error_rate: float = 0.1


class TextBuffer(NamedTuple):
    """Normalized texts in one array, separated by padding too long for an alignment to cross."""

    codes: np.ndarray
    origins: np.ndarray
    text_starts: np.ndarray


class PassageIndex(NamedTuple):
    """Items concatenated in ``codes``, with an inverted index from q-gram hash to positions.

    ``owners`` maps each position to its item. ``lengths`` and ``budgets`` give each item's passage
    length and edit budget.
    """

    item_ids: np.ndarray
    item_starts: np.ndarray
    codes: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray
    is_listed: np.ndarray
    list_starts: np.ndarray
    places: np.ndarray
    q: int


def normalize(texts: Sequence[str], gap: int) -> TextBuffer:
    """Lowercase the texts and collapse each run of non-alphanumeric characters to one space."""
    raw = np.frombuffer(
        "".join(text + " " * gap for text in texts).encode("utf-32-le"), np.uint32
    )
    char_map = np.full(max(raw.max(initial=0), 127) + 1, _SPACE, np.uint32)
    for code in (*range(128), *np.unique(raw[raw > 127]).tolist()):
        if chr(code).isalnum():
            char_map[code] = ord(chr(code).lower()[0])
    codes = char_map.take(raw)
    text_starts = np.cumsum([0, *(len(text) + gap for text in texts)])
    codes[text_starts[1:, None] - np.arange(1, gap + 1)] = _GAP
    keep_mask = codes != _SPACE
    keep_mask[1:] |= codes[:-1] != _SPACE
    source_offsets = np.flatnonzero(keep_mask)
    return TextBuffer(codes.take(source_offsets), source_offsets, text_starts)


def build_passage_index(
    item_ids: Sequence[int], texts: Sequence[str], tolerance: MatchTolerance
) -> PassageIndex:
    """Build an inverted index of every q-gram in the items."""
    q, passage_chars, min_chars, error_rate = tolerance
    indexed_ids, item_codes = [], []
    for item_id, text in zip(item_ids, texts, strict=True):
        codes = normalize([text], 0).codes
        non_space = np.flatnonzero(codes != _SPACE)
        codes = codes[non_space.min(initial=len(codes)) : non_space.max(initial=0) + 1]
        if len(codes) >= max(min_chars, q):
            indexed_ids.append(item_id)
            item_codes.append(codes)
    codes = np.concatenate([np.empty(0, np.uint32), *item_codes])
    item_starts = np.cumsum([0, *map(len, item_codes)])
    pos_to_item = np.repeat(
        np.arange(len(item_codes), dtype=np.int32), np.diff(item_starts)
    )
    lengths = np.minimum(np.diff(item_starts), passage_chars)
    budgets = np.minimum(
        np.floor(lengths * error_rate + 1e-9).astype(int), lengths // q - 1
    )

    positions = np.flatnonzero(
        np.arange(len(codes)) + q <= item_starts[pos_to_item + 1]
    )
    n_buckets = 8 << len(positions).bit_length()
    buckets = _hash_qgrams(codes, q, n_buckets)[positions]
    bucket_sizes = np.bincount(buckets, minlength=n_buckets)
    bucket_starts = np.append(0, np.cumsum(bucket_sizes)).astype(np.int32)
    positions = positions[np.argsort(buckets, kind="stable")].astype(np.int32)
    item_fields = (
        np.array(indexed_ids, np.int64),
        item_starts,
        codes,
        pos_to_item,
        lengths,
        budgets,
    )
    return PassageIndex(*item_fields, bucket_sizes > 0, bucket_starts, positions, q)


def search(index: PassageIndex, texts: Sequence[str]) -> np.ndarray:
    """Return matches as rows of text index, item id, start, end and edit distance.

    Start and end are code point offsets into the original text. Overlapping matches of the same
    item in a text are merged into one row with the minimum edit distance.
    """
    max_edits = int(index.budgets.max(initial=0))
    buffer = normalize(texts, max_edits + 1)
    half_band = 1 << max_edits.bit_length()
    matches = [np.empty((0, 5), np.int64)]
    for index_pos, band_start, start in _find_candidate_passages(
        index, buffer.codes, half_band
    ):
        item = index.owners[index_pos]
        alignments = np.stack(
            [start, start + index.lengths[item], np.zeros_like(start)]
        )
        if (inexact := ~_is_exact_match(index, buffer.codes, index_pos, start)).any():
            alignments[:, inexact] = _align_banded(
                index,
                buffer.codes,
                index_pos[inexact],
                band_start[inexact] - max_edits,
                2 * (half_band + max_edits),
            )
        within_budget = alignments[2] <= index.budgets[item]
        start, end, edits = alignments[:, within_budget]
        first, middle, last = buffer.origins.take(
            [start, (start + end) // 2, end - 1], mode="clip"
        )
        text_idx = np.searchsorted(buffer.text_starts, middle, "right") - 1
        text_length = np.diff(buffer.text_starts)[text_idx] - (max_edits + 1)
        span = np.clip([first, last + 1] - buffer.text_starts[text_idx], 0, text_length)
        rows = np.stack(
            [text_idx, index.item_ids[item[within_budget]], *span, edits], axis=1
        )
        matches.append(_merge_overlaps(rows))
    return _merge_overlaps(np.concatenate(matches))


def _hash_qgrams(codes: np.ndarray, q: int, n_buckets: int) -> np.ndarray:
    """Hash each q-gram to a bucket. Collisions only add hits, so they cause no false negatives."""
    hashes = np.zeros(max(len(codes) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes >> (33 - n_buckets.bit_length())


def _find_candidate_passages(
    index: PassageIndex, codes: np.ndarray, half_band: int
) -> Iterator[np.ndarray]:
    """Yield batches of candidate passages with enough distinct q-gram hits in a band.

    Each batch has three rows: the passage's position in the index, its start in the text on the
    band's lowest diagonal, and its start on the diagonal of one of those hits.
    """
    index_size = len(index.codes)
    band_width = 2 * half_band
    max_length = int(index.lengths.max(initial=0))
    buckets = _hash_qgrams(codes, index.q, len(index.is_listed))
    text_pos = np.flatnonzero(index.is_listed.take(buckets))
    bucket_starts = index.list_starts[buckets[text_pos]]
    bucket_sizes = index.list_starts[buckets[text_pos] + 1] - bucket_starts
    for chunk in split_by_weight(bucket_sizes, _HITS_AT_ONCE):
        chunk = slice(chunk.start, chunk.stop + 2 * max_length)
        index_pos = index.places[
            expand_ranges(bucket_starts[chunk], bucket_sizes[chunk])
        ]
        diagonal = (
            np.repeat(text_pos[chunk], bucket_sizes[chunk]) - index_pos + index_size
        )
        band_idx, band_offset = np.divmod(diagonal, half_band)
        hits = (band_idx * index_size + index_pos) * band_width + band_offset
        # Each hit falls in the lower half of one band and the upper half of the previous band.
        hits = np.sort(
            np.concatenate([hits, hits - index_size * band_width + half_band])
        )
        hits = hits[group_start_mask(hits // band_width)]
        windows, seed_idx = _find_candidate_windows(index, hits // band_width)
        band_idx, index_pos = np.divmod(windows, index_size)
        band_start = band_idx * half_band - index_size + index_pos
        candidates = np.stack(
            [index_pos, band_start, band_start + hits[seed_idx] % band_width]
        )
        for batch_start in range(0, len(index_pos), _BANDS_AT_ONCE):
            yield candidates[:, batch_start : batch_start + _BANDS_AT_ONCE]


def _find_candidate_windows(
    index: PassageIndex, hits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each passage that meets its hit threshold, and the index of one hit.

    ``hits`` must be sorted and distinct. Both hits and starts are encoded as
    ``band_idx * len(index.codes) + index_pos``.
    """
    min_hits = index.lengths + 1 - (index.budgets + 1) * index.q
    lookahead = hits[min_hits.min() - 1 :]
    first = np.flatnonzero(lookahead - hits[: len(lookahead)] < index.lengths.max())
    index_pos = hits[first] % len(index.codes)
    last = first + min_hits[index.owners[index_pos]] - 1
    first, last, index_pos = (
        values[last < len(hits)] for values in (first, last, index_pos)
    )
    item = index.owners[index_pos]
    base = hits[first] - index_pos
    low = np.maximum(
        hits[last] + index.q - index.lengths[item], base + index.item_starts[item]
    )
    high = (
        np.minimum(
            hits[first], base + index.item_starts[item + 1] - index.lengths[item]
        )
        + 1
    )
    first, low, high = (values[low < high] for values in (first, low, high))
    low[1:] = np.maximum(low[1:], high[:-1])
    return expand_ranges(low, high - low), np.repeat(first, high - low)


def _is_exact_match(
    index: PassageIndex, codes: np.ndarray, index_pos: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Check whether each passage matches exactly at ``start``, so alignment can be skipped."""
    lengths = index.lengths[index.owners[index_pos]]
    offsets = np.minimum(np.arange(lengths.max()), lengths[:, None] - 1)
    text = _codes_at(codes, start[:, None] + offsets)
    return (text == index.codes[index_pos[:, None] + offsets]).all(axis=1)


def _align_banded(
    index: PassageIndex,
    codes: np.ndarray,
    index_pos: np.ndarray,
    diagonal: np.ndarray,
    band_width: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and edit distance of each passage's best alignment within its band.

    Each DP cell stores its edit count times ``band_width`` plus the diagonal its path started on.
    """
    lengths = index.lengths[index.owners[index_pos]]
    dtype = np.min_scalar_type((lengths.max() + band_width + 1) * band_width).type
    text = _codes_at(codes, diagonal + np.arange(band_width + lengths.max())[:, None])
    cells = np.repeat(
        np.arange(band_width, dtype=dtype)[:, None], len(index_pos), axis=1
    )
    for i in range(lengths.max()):
        mismatch = text[i : i + band_width] != index.codes.take(
            index_pos + i, mode="clip"
        )
        row = cells + mismatch * dtype(band_width)
        np.minimum(row[:-1], cells[1:] + band_width, out=row[:-1])
        # Any run of insertions decomposes into runs whose lengths are powers of two.
        for run in (1 << power for power in range((band_width - 1).bit_length())):
            np.minimum(row[run:], row[:-run] + run * band_width, out=row[run:])
        cells = row if i < lengths.min() else np.where(i < lengths, row, cells)
    edits, start_offset = np.divmod(cells.min(axis=0).astype(np.int64), band_width)
    return diagonal + start_offset, diagonal + cells.argmin(axis=0) + lengths, edits


def _codes_at(codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.where(positions >= 0, codes.take(positions, mode="clip"), _GAP)


def _merge_overlaps(rows: np.ndarray) -> np.ndarray:
    text_idx, item_id, start, end, edits = rows[np.lexsort(rows.T[::-1])].T
    group_offset = np.cumsum(group_start_mask(text_idx, item_id)) * (
        end.max(initial=0) + 1
    )
    prev_max_end = np.maximum.accumulate(np.append(0, end + group_offset))[:-1]
    first_idx = np.flatnonzero(start + group_offset >= prev_max_end)
    merged = np.maximum.reduceat(end, first_idx), np.minimum.reduceat(edits, first_idx)
    return np.stack(
        [text_idx[first_idx], item_id[first_idx], start[first_idx], *merged], axis=1
    )
