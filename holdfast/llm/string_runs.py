"""Front coding and LCP loser tree merging for sorted runs of fixed-length byte strings.

Strings are the rows of a byte matrix. A run's ``lcps`` hold the length of each row's longest common
prefix (LCP) with the previous row. The loser tree follows Bingmann, Eberle and Sanders (2017). To
vectorize it with NumPy, a merge is split into key ranges (lanes) whose trees advance in lockstep.
"""

from __future__ import annotations

import numpy as np

from holdfast.llm.arrays import group_start_mask, transform_groups

FAN_IN = 16
_STRINGS_PER_LANE = 96
_SAMPLES_PER_LANE = 12
# Sentinel LCP for an exhausted run; it loses every comparison against a string.
_EXHAUSTED = -1


def as_sort_keys(strings: np.ndarray) -> np.ndarray:
    """Return a view of the rows that NumPy sorts and searches in byte order."""
    return np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()


def argsort_strings(strings: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows.

    Presorting by the leading bytes as integers reduces the number of full string comparisons.
    """
    prefixes = np.zeros((len(strings), 8), np.uint8)
    prefixes[:, : strings.shape[1]] = strings[:, :8]
    index_mask = np.uint64((1 << len(strings).bit_length()) - 1)
    packed_keys = prefixes.view(">u8").ravel() & ~index_mask | np.arange(
        len(strings), dtype=np.uint64
    )
    prefix_order = (np.sort(packed_keys) & index_mask).view(np.int64)
    return prefix_order.take(
        np.argsort(as_sort_keys(strings.take(prefix_order, axis=0)), kind="stable")
    )


def common_prefixes(strings: np.ndarray) -> np.ndarray:
    """Return each row's LCP length with the previous row, or 0 for the first row."""
    differs = np.ones((len(strings), strings.shape[1] + 1), bool)
    differs[1:, :-1] = strings[1:] != strings[:-1]
    return differs.argmax(axis=1).astype(np.int16)


def front_encode(strings: np.ndarray, lcps: np.ndarray) -> np.ndarray:
    """Strip each row's common prefix and concatenate the remaining bytes."""
    return strings[np.arange(strings.shape[1], dtype=np.int16) >= lcps[:, None]]


def front_decode(tails: np.ndarray, lcps: np.ndarray, length: int) -> np.ndarray:
    """Decode the output of :func:`front_encode` for one run or several concatenated runs."""
    strings = np.empty((len(lcps), length), np.uint8)
    strings[np.arange(length, dtype=np.int16) >= lcps[:, None]] = tails
    fill_rows = np.arange(len(lcps))
    for column in range(length):
        fill_rows = fill_rows[lcps[fill_rows] > column]
        source_rows = (
            transform_groups(
                np.minimum,
                fill_rows,
                group_start_mask(fill_rows - np.arange(len(fill_rows))),
            )
            - 1
        )
        strings[fill_rows, column] = strings[source_rows, column]
    return strings


def merge_runs(
    strings: np.ndarray, lcps: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the runs delimited by ``offsets`` and return the sort order and its LCP array."""
    order = np.arange(len(strings))
    while len(offsets) > 2:
        fan_in = min(FAN_IN, 1 << (len(offsets) - 2).bit_length())
        groups = [
            offsets[i : i + fan_in + 1] for i in range(0, len(offsets) - 1, fan_in)
        ]
        current = strings.take(order, axis=0)
        lanes = [
            _partition_lanes(as_sort_keys(current), group, fan_in) for group in groups
        ]
        merged, lcps = _LoserTrees(
            current, lcps, *np.concatenate(lanes, axis=1)
        ).drain()
        order, offsets = order.take(merged), np.append(offsets[:-1:fan_in], offsets[-1])
    return order, lcps


def _partition_lanes(keys: np.ndarray, offsets: np.ndarray, fan_in: int) -> np.ndarray:
    """Return each lane's start and end in up to ``fan_in`` runs, with shape (2, lanes, fan_in).

    Ties are broken by row index, so a frequent string is spread across several lanes.
    """
    sample = np.arange(offsets[0], offsets[-1], _STRINGS_PER_LANE // _SAMPLES_PER_LANE)
    splitter_rows = sample[np.argsort(keys[sample], kind="stable")][
        _SAMPLES_PER_LANE::_SAMPLES_PER_LANE
    ]
    splitters = keys[splitter_rows]
    bounds = np.zeros((len(splitters) + 2, fan_in), np.int64)
    for run, (start, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        bounds[0, run], bounds[-1, run] = start, end
        low, high = (
            keys[start:end].searchsorted(splitters, side) for side in ("left", "right")
        )
        bounds[1:-1, run] = splitter_rows.clip(start + low, start + high)
    return np.stack([bounds[:-1], bounds[1:]])


class _LoserTrees:
    """Vectorized LCP loser trees, one per lane.

    Each node stores the losing row and its LCP with the winning row. Along the previous winner's
    path, all LCPs are relative to that winner, so the row with the longer LCP wins without a string
    comparison. On a tie, the comparison starts after the common prefix.
    """

    def __init__(
        self,
        strings: np.ndarray,
        lcps: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        # Comparing big-endian words is equivalent to comparing their bytes lexicographically.
        self.length = strings.shape[1]
        self.stride = -(-strings.shape[1] // 8)
        padded = np.pad(strings, ((0, 0), (0, -self.length % 8)))
        self.words = padded.view("<u8").byteswap(inplace=True).ravel()
        self.fan_in = starts.shape[1]

        # Sort lanes by descending size so that the active lanes always form a prefix.
        sizes = (ends - starts).sum(axis=1)
        by_size = np.argsort(-sizes, kind="stable")
        self.sizes = sizes[by_size]
        self.outputs = (np.cumsum(sizes) - sizes)[by_size]
        starts, ends = starts[by_size], ends[by_size]
        non_empty = starts < ends

        self.next_lcp = np.append(lcps[1:], np.int16(_EXHAUSTED))
        self.next_lcp[ends[non_empty] - 1] = _EXHAUSTED
        by_start = np.argsort(starts[non_empty])
        self.leaf = np.repeat(
            np.nonzero(non_empty)[1][by_start], (ends - starts)[non_empty][by_start]
        )

        losers = np.zeros(starts.shape, np.int64)
        loser_lcps = np.zeros(starts.shape, np.int16)
        rows = starts.ravel()
        row_lcps = np.where(non_empty, 0, _EXHAUSTED).astype(np.int16).ravel()
        while n_nodes := len(rows) // len(sizes) // 2:
            rows, row_lcps, level_losers, level_lcps = self._play(
                rows[::2], row_lcps[::2], rows[1::2], row_lcps[1::2]
            )
            losers[:, n_nodes : 2 * n_nodes] = level_losers.reshape(-1, n_nodes)
            loser_lcps[:, n_nodes : 2 * n_nodes] = level_lcps.reshape(-1, n_nodes)
        self.losers = losers.ravel()
        self.loser_lcps = loser_lcps.ravel()
        self.winners = rows

    def drain(self) -> tuple[np.ndarray, np.ndarray]:
        """Pop winners until all runs are exhausted and return the sort order and its LCP array."""
        order = np.empty(len(self.leaf), np.int64)
        lcps = np.empty(len(self.leaf), np.int16)
        rows = self.winners
        row_lcps = np.zeros(len(self.winners), np.int16)
        tree_offsets = np.arange(len(rows)) * self.fan_in
        for step in range(self.sizes[0]):
            n_active = np.count_nonzero(self.sizes > step)
            rows = rows[:n_active]
            tree_offsets = tree_offsets[:n_active]
            positions = self.outputs[:n_active] + step
            order[positions], lcps[positions] = rows, row_lcps[:n_active]
            node = self.leaf[rows] + self.fan_in
            row_lcps = self.next_lcp[rows]
            rows = rows + 1
            for _ in range(self.fan_in.bit_length() - 1):
                node >>= 1
                idx = tree_offsets + node
                rows, row_lcps, self.losers[idx], self.loser_lcps[idx] = self._play(
                    rows, row_lcps, self.losers[idx], self.loser_lcps[idx]
                )
        lane_starts = self.outputs[(self.sizes > 0) & (self.outputs > 0)]
        lcps[lane_starts] = self._compare(
            order[lane_starts - 1], order[lane_starts], lcps[lane_starts]
        )[0]
        return order, lcps

    def _play(
        self,
        left: np.ndarray,
        left_lcp: np.ndarray,
        right: np.ndarray,
        right_lcp: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each pair's winner, its input LCP, the loser, and the LCP between the two."""
        right_wins = right_lcp > left_lcp
        pair_lcp = np.minimum(left_lcp, right_lcp)
        tied = np.flatnonzero((left_lcp == right_lcp) & (left_lcp != _EXHAUSTED))
        if len(tied):
            pair_lcp[tied], right_wins[tied] = self._compare(
                left[tied], right[tied], pair_lcp[tied]
            )
        swap_delta = (right - left) * right_wins
        return (
            left + swap_delta,
            np.maximum(left_lcp, right_lcp),
            right - swap_delta,
            pair_lcp,
        )

    def _compare(
        self, left: np.ndarray, right: np.ndarray, known_lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the LCP of each pair of rows and whether the right row is smaller.

        The comparison starts at the word containing the first byte after ``known_lcp``.
        """
        word_idx = np.minimum(known_lcp >> 3, self.stride - 1)
        left = left * self.stride
        right = right * self.stride
        left_word = self.words[left + word_idx]
        right_word = self.words[right + word_idx]
        tied = np.flatnonzero(left_word == right_word)
        while len(tied := tied[word_idx[tied] < self.stride - 1]):
            word_idx[tied] = next_idx = word_idx[tied] + 1
            left_word[tied] = a = self.words[left[tied] + next_idx]
            right_word[tied] = b = self.words[right[tied] + next_idx]
            tied = tied[a == b]
        diff_bits = (left_word ^ right_word).byteswap()
        n_equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        return (
            np.minimum(8 * word_idx + n_equal_bytes, self.length),
            right_word < left_word,
        )
