"""Task-local routines for near-duplicate detection: shingling, MinHash signatures, neighbour search and verification."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from strainloom.llm.arrays import (
    odd_multipliers,
    lengths_to_offsets,
    run_offsets,
    run_starts,
)
from strainloom.llm.shingles import shingle_sets

# A document's label in each tree is eight 16-bit MinHash values: four in its `head` and four in its `tail`.
HEAD_DEPTH, DEPTH = 4, 8
CACHED_SHINGLES = 1 << 16


@dataclass(frozen=True)
class LshForest:
    """LSH forest that links documents whose `words`-word shingle sets have a Jaccard similarity of at least `percent`.

    The probability that two such documents share no head in any tree is (1 - similarity^4)^trees, or five in a
    million with the defaults. Buckets with more than `region_size` entries are split on longer label prefixes.
    """

    words: int = 5
    percent: int = 75
    trees: int = 32
    region_size: int = 4

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        return shingle_sets(texts, self.words)

    def labels(self, hash_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Compute the MinHash label heads and tails, with one row per shingle set and one column per tree."""
        hash_sets = [
            hashes if len(hashes) else np.zeros(1, np.uint64) for hashes in hash_sets
        ]
        hashes = np.concatenate(hash_sets).astype(np.uint32)
        offsets = lengths_to_offsets(list(map(len, hash_sets)))
        multipliers = odd_multipliers(self.trees * DEPTH).astype(np.uint32)
        min_hashes = np.empty((len(multipliers), len(hash_sets)), np.uint32)
        chunk_bounds = run_offsets(run_starts(offsets[:-1] // CACHED_SHINGLES))
        for start, end in zip(chunk_bounds[:-1], chunk_bounds[1:]):
            chunk = hashes[offsets[start] : offsets[end]]
            set_starts = offsets[start:end] - offsets[start]
            for multiplier, row in zip(multipliers, min_hashes):
                np.minimum.reduceat(chunk * multiplier, set_starts, out=row[start:end])
        packed_labels = (
            np.ascontiguousarray(min_hashes.T, ">u2").view(">i8").astype(np.int64)
        )
        return packed_labels[:, 0::2], packed_labels[:, 1::2]

    def neighbours(
        self, heads: np.ndarray, tails: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the neighbour index, shared prefix depth and centre index for entries sorted by label.

        `ranks` must be a permutation; the highest-ranked entry in a bucket is its leader. An entry's centre is the
        leader of its head bucket. Its neighbour is the leader of its deepest bucket that has another entry as leader.
        """
        tail_diffs = (
            (tails ^ np.roll(tails, 1))
            .astype(">i8")
            .view(">u2")
            .reshape(len(tails), -1)
        )
        prefix_lengths = np.where(
            run_starts(heads),
            0,
            HEAD_DEPTH + np.cumprod(tail_diffs == 0, axis=1).sum(axis=1),
        )
        rows = np.arange(len(heads))
        rank_order = np.argsort(ranks)
        neighbours = rows.copy()
        depths = np.zeros_like(rows)
        is_active = np.ones(len(rows), bool)
        for depth in range(HEAD_DEPTH, DEPTH + 1):
            bucket_bounds = run_offsets(prefix_lengths < depth)
            bucket_sizes = np.diff(bucket_bounds)
            leaders = np.repeat(
                rank_order[np.maximum.reduceat(ranks, bucket_bounds[:-1])], bucket_sizes
            )
            if depth == HEAD_DEPTH:
                centres = leaders
            update_mask = is_active & (leaders != rows)
            neighbours[update_mask], depths[update_mask] = leaders[update_mask], depth
            is_active &= np.repeat(bucket_sizes > self.region_size, bucket_sizes)
        return neighbours, depths, centres

    def are_linked(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Check which pairs of sets meet the Jaccard threshold, given their intersection sizes and summed sizes."""
        return 100 * intersection_sizes >= self.percent * (
            size_sums - intersection_sizes
        )

    def confirm(self, left_texts: pa.Array, right_texts: pa.Array) -> np.ndarray:
        """Check which text pairs meet the Jaccard threshold on their full shingle sets. Texts must contain words."""
        pairs = list(zip(self.shingle_sets(left_texts), self.shingle_sets(right_texts)))
        intersection_sizes = [
            len(np.intersect1d(left, right, assume_unique=True))
            for left, right in pairs
        ]
        return self.are_linked(
            np.array(intersection_sizes),
            np.array([len(left) + len(right) for left, right in pairs]),
        )
