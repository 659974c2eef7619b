"""K-way merge of sorted runs of byte strings using LCP-aware loser trees (Bingmann et al., 2017).

Each node stores the loser of its comparison and the length of its longest common prefix (LCP) with the winner. Of two
candidates, the one with the longer LCP with the last output string is smaller. Bytes are compared only when the LCPs
are equal, starting at that offset. The key space is range-partitioned, and the trees of all ranges advance in lockstep.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from strainloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    run_starts,
)

STRINGS_PER_RANGE = 256
OVERSAMPLING = 16
PAIRS_PER_BATCH = 1 << 13
EXHAUSTED = -1


class PaddedStrings:
    """Byte strings stored as zero-padded matrix rows along with their lengths, which must be below 256."""

    def __init__(self, matrix: np.ndarray, lengths: np.ndarray):
        self.count, self.width = matrix.shape
        self.lengths = lengths.astype(np.int64)
        self._flat = np.zeros((self.count + 2) * (self.width + 1), np.uint8)
        self._rows = self._flat.reshape(-1, self.width + 1)[: self.count]
        self._rows[:, :-1], self._rows[:, -1] = matrix, lengths
        self._tails = sliding_window_view(self._flat, self.width + 1)

    def keys(
        self, before: np.ndarray | None = None, after: np.ndarray | None = None
    ) -> np.ndarray:
        """Build sort keys for the strings, with an optional integer prefix (`before`) and tiebreaker (`after`)."""
        before, after = (
            [] if n is None else [n.astype(">u4").view(np.uint8).reshape(-1, 4)]
            for n in (before, after)
        )
        key_bytes = np.hstack([*before, self._rows, *after])
        return key_bytes.view(f"S{key_bytes.shape[1]}").ravel()

    def compare(
        self, left: np.ndarray, right: np.ndarray, known_lcp: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's LCP length and whether the right string is smaller. The first `known_lcp` bytes must match."""
        left_start = left * (self.width + 1)
        right_start = right * (self.width + 1)
        differs = (
            self._tails[left_start + known_lcp] != self._tails[right_start + known_lcp]
        )
        differs[:, -1] = True
        left_length = self.lengths[left]
        right_length = self.lengths[right]
        lcp = np.minimum(
            known_lcp + differs.argmax(axis=1), np.minimum(left_length, right_length)
        )
        is_smaller = (lcp == right_length) | (
            self._flat[right_start + lcp] < self._flat[left_start + lcp]
        )
        return lcp, is_smaller & (lcp < left_length)

    def common_prefixes(self, order: np.ndarray) -> np.ndarray:
        """Return the LCP length of each string with its predecessor in the given order."""
        batches = (
            order[start : start + PAIRS_PER_BATCH + 1]
            for start in range(0, len(order), PAIRS_PER_BATCH)
        )
        return np.concatenate(
            [[0], *(self.compare(batch[:-1], batch[1:], 0)[0] for batch in batches)]
        )[: len(order)]


def _assign_key_ranges(strings: PaddedStrings) -> np.ndarray:
    """Assign each string to a key range. Splitters include the row index so that duplicates spread across ranges."""
    keys = strings.keys(after=np.arange(strings.count))
    return np.searchsorted(
        np.sort(keys[:: STRINGS_PER_RANGE // OVERSAMPLING])[OVERSAMPLING::OVERSAMPLING],
        keys,
    )


class _LoserTrees:
    """One loser tree per key range. Node n is stored at `base + n` with children 2n and 2n + 1; slot 0 never wins."""

    def __init__(
        self, strings: PaddedStrings, first_rows: np.ndarray, n_leaves: np.ndarray
    ):
        self.strings = strings
        self.bases = lengths_to_offsets(2 * n_leaves)[:-1]
        self.leaf_nodes = concat_ranges(n_leaves, n_leaves)
        winners, self.losers = np.zeros((2, 2 * len(first_rows)), np.int64)
        self.shared = np.full(len(winners), EXHAUSTED)
        winners[np.repeat(self.bases, n_leaves) + self.leaf_nodes] = first_rows
        nodes = concat_ranges(1, n_leaves - 1)
        bases = np.repeat(self.bases, n_leaves - 1)
        levels = np.frexp(nodes)[1]
        for level in np.unique(levels)[::-1]:
            node = nodes[levels == level]
            base = bases[levels == level]
            left = winners[base + 2 * node]
            right = winners[base + 2 * node + 1]
            self.shared[base + node], right_wins = strings.compare(left, right, 0)
            winners[base + node], self.losers[base + node] = np.where(
                right_wins, (right, left), (left, right)
            )
        self.first_winners = winners[self.bases + 1]

    def replay(
        self, bases: np.ndarray, nodes: np.ndarray, rows: np.ndarray, lcp: np.ndarray
    ) -> tuple:
        """Replay new candidates from leaf to root. Return the winners and their LCPs with the previous winners."""
        while (nodes := nodes >> 1).any():
            slots = bases + nodes
            stored_rows = self.losers[slots]
            stored_lcp = self.shared[slots]
            loses = stored_lcp > lcp
            loser_lcp = np.minimum(lcp, stored_lcp)
            tied = np.flatnonzero((stored_lcp == lcp) & (lcp != EXHAUSTED))
            loser_lcp[tied], loses[tied] = self.strings.compare(
                rows[tied], stored_rows[tied], lcp[tied]
            )
            self.losers[slots], self.shared[slots] = (
                np.where(loses, rows, stored_rows),
                loser_lcp,
            )
            rows = np.where(loses, stored_rows, rows)
            lcp = np.maximum(lcp, stored_lcp)
        return rows, lcp


def merge_runs(
    strings: PaddedStrings, run_lcp: np.ndarray, run_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs and return the sort order and its LCP array. Requires at least one string.

    `run_ids` identifies each string's run, and `run_lcp` holds its LCP length with its predecessor in that run.
    """
    key_ranges = _assign_key_ranges(strings)
    offsets = run_offsets(run_starts(run_ids, key_ranges))
    range_order = np.argsort(key_ranges[offsets[:-1]], kind="stable")
    first_rows = offsets[range_order]
    trees = _LoserTrees(
        strings, first_rows, np.diff(run_offsets(run_starts(key_ranges[first_rows])))
    )
    leaf_by_row = np.repeat(trees.leaf_nodes[np.argsort(range_order)], np.diff(offsets))
    next_lcp = np.roll(run_lcp, -1).astype(np.int64)
    next_lcp[offsets[1:] - 1] = EXHAUSTED

    range_sizes = np.bincount(key_ranges)
    positions = starts = lengths_to_offsets(range_sizes[range_sizes > 0])[:-1]
    order, merged_lcp = np.zeros((2, strings.count), np.int64)
    bases = trees.bases
    rows = trees.first_winners
    lcp = 0
    while len(rows):
        order[positions], merged_lcp[positions] = rows, lcp
        rows, lcp = trees.replay(bases, leaf_by_row[rows], rows + 1, next_lcp[rows])
        is_active = lcp != EXHAUSTED
        bases = bases[is_active]
        rows = rows[is_active]
        lcp = lcp[is_active]
        positions = positions[is_active] + 1
    merged_lcp[starts[1:]] = strings.compare(
        order[starts[1:] - 1], order[starts[1:]], 0
    )[0]
    return order, merged_lcp
