"""Latent semantic retrieval of benchmark passages in a corpus.

The TF-IDF matrix has one row per corpus or benchmark passage, with both datasets given equal total weight, and its
columns are the benchmark terms. The matrix is never materialised. Its top singular vectors are computed with a
randomised SVD (Halko, Martinsson and Tropp, 2011): each task multiplies its passages by a thin matrix and Spark sums
the partial products.

The index is partitioned by key term. A corpus passage is compared only with the benchmark passages indexed under one
of its words, so the cost per text does not scale with the full benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strainloom.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    slice_by_weight,
    concat_ranges,
    run_offsets,
    run_starts,
    unpack_sequences,
)
from strainloom.llm.reduction import sum_over_blocks

# Term ids start at 1 in descending order of frequency. Id 0 marks padding and words not in the benchmark vocabulary.
# This many terms get a dedicated column, and all rarer terms are hashed into the same number of shared columns.
DEDICATED_COLUMNS = 1 << 13
# The model is fitted on passages of two strides. Search compares passages of one stride, or the whole item if shorter.
STRIDE = 16
CACHED_ROWS = 512
HITS_PER_BATCH = 1 << 12
OVERSAMPLING = 16


def term_column_indices(terms: np.ndarray) -> np.ndarray:
    """Map each term id to its column in the TF-IDF matrix."""
    return np.minimum(
        terms, (terms & DEDICATED_COLUMNS - 1) + DEDICATED_COLUMNS
    ).astype(np.uint16)


class Passages(NamedTuple):
    """Passages stored as pairs of consecutive `strides`. `firsts` holds the index of each passage's first stride."""

    strides: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, offsets: np.ndarray) -> Passages:
        """Split texts into overlapping passages that cover every word."""
        lengths = np.diff(offsets)
        passage_counts = np.maximum(-(-lengths // STRIDE) - 1, lengths > 0)
        stride_offsets = lengths_to_offsets(passage_counts + 1)
        strides = np.zeros(stride_offsets[-1] * STRIDE, terms.dtype)
        strides[concat_ranges(stride_offsets[:-1] * STRIDE, lengths)] = terms
        return cls(
            strides.reshape(-1, STRIDE),
            concat_ranges(stride_offsets[:-1], passage_counts),
        )

    def terms(self) -> np.ndarray:
        """Return one row of term ids per passage."""
        return np.hstack([self.strides[self.firsts], self.strides[self.firsts + 1]])

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the passage-term count matrix by `matrix`, which has one row per term."""
        stride_sums = _row_sums(self.strides, matrix)
        return stride_sums[self.firsts] + stride_sums[self.firsts + 1]

    def transposed_times(self, matrix: np.ndarray, n_terms: int) -> np.ndarray:
        """Multiply the transposed passage-term count matrix by `matrix`, which has one row per passage."""
        stride_sums = np.zeros((len(self.strides), matrix.shape[1]), np.float32)
        stride_sums[self.firsts] = matrix
        stride_sums[self.firsts + 1] += matrix
        return _term_sums(self.strides, stride_sums, n_terms)


def _row_sums(indices: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Sum the matrix rows selected by each row of `indices`."""
    result = np.zeros((len(indices), matrix.shape[1]), np.float32)
    for start in range(0, len(indices), CACHED_ROWS):
        batch_sums = result[start : start + CACHED_ROWS]
        for column in indices[start : start + CACHED_ROWS].T:
            batch_sums += matrix.take(column, axis=0)
    return result


def _term_sums(terms: np.ndarray, matrix: np.ndarray, n_terms: int) -> np.ndarray:
    """For each nonzero term, sum the matrix rows where it occurs in `terms`, reducing `STRIDE` rows at a time."""
    result = np.zeros((n_terms, matrix.shape[1]), np.float32)
    flat_terms = terms.ravel()
    order = np.argsort(flat_terms, kind="stable")[np.count_nonzero(flat_terms == 0) :]
    flat_terms = flat_terms[order]
    rows = order // terms.shape[1]
    while len(flat_terms):
        term_offsets = run_offsets(run_starts(flat_terms))
        group_counts = -(-np.diff(term_offsets) // STRIDE)
        indices = np.full(group_counts.sum() * STRIDE, len(matrix))
        indices[
            concat_ranges(
                lengths_to_offsets(group_counts)[:-1] * STRIDE, np.diff(term_offsets)
            )
        ] = rows
        matrix = _row_sums(
            indices.reshape(-1, STRIDE), np.pad(matrix, ((0, 1), (0, 0)))
        )
        flat_terms = np.repeat(flat_terms[term_offsets[:-1]], group_counts)
        done = np.repeat(group_counts == 1, group_counts)
        result[flat_terms[done]] = matrix[done]
        flat_terms = flat_terms[~done]
        rows = np.flatnonzero(~done)
    return result


def context_bounds(
    positions: np.ndarray, before: np.ndarray, after: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start and end of a window around each position, clipped to the boundaries of its text."""
    next_text = np.searchsorted(offsets, positions, "right")
    return np.maximum(positions - before, offsets[next_text - 1]), np.minimum(
        positions + after, offsets[next_text]
    )


class LatentSpace(NamedTuple):
    """The IDF-weighted latent vector of each column, and the number of passages containing each term."""

    column_vectors: np.ndarray
    frequencies: np.ndarray

    def directions(
        self, terms: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Embed passages as unit vectors. Identical passages have cosine similarity 1 even if all terms are unknown."""
        positions = np.arange(STRIDE)
        passages = terms.take(starts[:, None] + positions, mode="clip") * (
            positions < lengths[:, None]
        )
        vectors = _row_sums(term_column_indices(passages), self.column_vectors)
        vectors += np.float32(1e-6)
        vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
        return vectors


class Postings:
    """An inverted index from terms to entry ids, where each entry is indexed under one term."""

    def __init__(self, terms: np.ndarray, n_terms: int):
        self._counts = np.bincount(terms, minlength=n_terms).astype(np.int32)
        self._entries, self._starts = np.argsort(
            terms, kind="stable"
        ), lengths_to_offsets(self._counts)

    def hits(self, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches that pair each position in `terms` with every entry indexed under its term."""
        positions = np.flatnonzero(self._counts.take(terms))
        counts = self._counts[terms[positions]]
        for batch in slice_by_weight(counts, HITS_PER_BATCH):
            posting_indices = concat_ranges(
                self._starts[terms[positions[batch]]], counts[batch]
            )
            yield np.repeat(positions[batch], counts[batch]), self._entries[
                posting_indices
            ]


class LatentIndex:
    """An index of item passages with 50% overlap. Each key position in `terms` indexes the passage around it."""

    def __init__(
        self,
        space: LatentSpace,
        terms: np.ndarray,
        offsets: np.ndarray,
        key_positions: np.ndarray,
    ):
        lengths, step = np.diff(offsets), STRIDE // 2
        max_starts = np.maximum(lengths - STRIDE, 0)
        counts = 1 - (-max_starts // step)
        self._space = space
        self._firsts = lengths_to_offsets(counts)
        self._items = segment_ids(self._firsts)
        starts = offsets[self._items] + np.minimum(
            concat_ranges(0, counts) * step, max_starts[self._items]
        )
        self._lengths = np.minimum(lengths, STRIDE)[self._items]
        self._vectors = space.directions(terms, starts, self._lengths)

        items = np.searchsorted(offsets, key_positions, "right") - 1
        self._filed = self._firsts[items] + np.clip(
            (key_positions - offsets[items] - step // 2) // step, 0, counts[items] - 1
        )
        self._leads = key_positions - starts[self._filed]
        self._postings = Postings(terms[key_positions], len(space.frequencies))

    def search(
        self, terms: np.ndarray, offsets: np.ndarray, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (key term positions, items, cosine similarities) for passages that reach `min_cosine`.

        Each query passage is aligned with the indexed passage on the key term and truncated to the same length.
        """
        for positions, key_ids in self._postings.hits(terms):
            passage_ids = self._filed[key_ids]
            key_offsets = self._leads[key_ids]
            starts, ends = context_bounds(
                positions,
                key_offsets,
                self._lengths[passage_ids] - key_offsets,
                offsets,
            )
            spans, query_ids = np.unique(
                starts * (STRIDE + 1) + ends - starts, return_inverse=True
            )
            queries = self._space.directions(terms, *np.divmod(spans, STRIDE + 1))
            cosines = np.einsum(
                "ij,ij->i",
                queries.take(query_ids, axis=0),
                self._vectors.take(passage_ids, axis=0),
            )
            if len(matches := np.flatnonzero(cosines >= min_cosine)):
                yield positions[matches], self._items[passage_ids[matches]], cosines[
                    matches
                ]

    def best_cosine(self, item: int, terms: np.ndarray) -> float:
        """Return the maximum cosine similarity between any passage of the item and any passage of the text."""
        item_passages = slice(*self._firsts[item : item + 2])
        starts = np.arange(len(terms))
        lengths = np.minimum(self._lengths[item_passages][0], len(terms) - starts)
        batches = slice_by_weight(lengths, CACHED_ROWS * STRIDE)
        query_batches = (
            self._space.directions(terms, starts[batch], lengths[batch])
            for batch in batches
        )
        return max(
            float((queries @ self._vectors[item_passages].T).max())
            for queries in query_batches
        )


def _passage_frequencies(passages: np.ndarray, n_terms: int) -> np.ndarray:
    """Count the passages containing each term. Index 0 holds the total number of passages."""
    sorted_terms = np.sort(passages, axis=1, kind="stable")
    sorted_terms[:, 1:] *= sorted_terms[:, 1:] != sorted_terms[:, :-1]
    return np.append(
        len(passages), np.bincount(sorted_terms.ravel(), minlength=n_terms)[1:]
    )


def _right_singular_vectors(gram: np.ndarray, product: np.ndarray) -> np.ndarray:
    """Compute the right singular vectors of Q'A from Y'Y and A'Y; Q is an orthonormal basis of the sampled range Y."""
    eigvals, eigvecs = np.linalg.eigh(gram)
    is_nonzero = eigvals > 1e-7 * eigvals[-1]
    return np.linalg.svd(
        product @ (eigvecs[:, is_nonzero] / np.sqrt(eigvals[is_nonzero])),
        full_matrices=False,
    ).U


def fit_latent_space(
    corpus: DataFrame, terms: np.ndarray, offsets: np.ndarray, rank: int
) -> LatentSpace:
    """Fit the benchmark's latent space in two full corpus passes. The `terms` column must use the same encoding."""
    n_terms = int(terms.max()) + 1
    term_dtype = terms.dtype
    benchmark_passages = Passages.of(term_column_indices(terms), offsets)
    columns = term_column_indices(np.arange(n_terms))

    def count_frequencies(_: None, block: pa.RecordBatch) -> np.ndarray:
        return _passage_frequencies(
            Passages.of(*unpack_sequences(block["terms"], term_dtype)).terms(), n_terms
        )

    def compute_sketch(
        weighted_probes: np.ndarray, block: pa.RecordBatch
    ) -> np.ndarray:
        block_terms, block_offsets = unpack_sequences(block["terms"], term_dtype)
        passages = Passages.of(term_column_indices(block_terms), block_offsets)
        return passages.transposed_times(
            passages.times(weighted_probes), len(weighted_probes)
        )

    frequencies = sum_over_blocks(corpus, None, count_frequencies, (n_terms,), "terms")
    corpus_weight = len(benchmark_passages.firsts) / max(frequencies[0], 1)
    frequencies += _passage_frequencies(Passages.of(terms, offsets).terms(), n_terms)
    mean_frequencies = np.bincount(columns, frequencies) / np.bincount(columns)
    idf = np.append(0, np.log((1 + frequencies[0]) / mean_frequencies[1:])).astype(
        np.float32
    )[:, None]

    probes = idf * np.random.default_rng(0).standard_normal(
        (len(idf), min(rank + OVERSAMPLING, len(idf))), np.float32
    )
    sketch = corpus_weight * sum_over_blocks(
        corpus, probes, compute_sketch, probes.shape, "terms"
    )
    sketch += benchmark_passages.transposed_times(
        benchmark_passages.times(probes), len(probes)
    )
    singular_vectors = _right_singular_vectors(probes.T @ sketch, idf * sketch)[
        :, :rank
    ]
    return LatentSpace(idf * singular_vectors.astype(np.float32), frequencies)
