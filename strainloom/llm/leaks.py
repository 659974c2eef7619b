"""Criteria for benchmark leakage, and word-level verification of candidate matches."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from strainloom.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    slice_by_weight,
    concat_ranges,
    segment_sums,
)
from strainloom.llm.words import (
    UNSPACED_SCRIPT_RANGES,
    TokenizedTexts,
    normalize_characters,
    split_words,
)

TERMS_PER_STEP = 1 << 16


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for retrieving candidates and confirming them as leaks.

    A word is a case-insensitive run of letters and digits, or a single character in scripts without spaces. A window is
    any span of a document up to `stretch` times the length of an item's question. It leaks the item if it contains

    - at least the fraction `min_overlap` of the question's words in order, or
    - at least `min_overlap_with_answer`, and is within its own length plus `answer_gap` words of the exact answer, or
    - `min_run` consecutive words of the question, or `min_unspaced_run` if the question is mostly in unspaced scripts.

    A question shorter than `min_words` words is too generic on its own, so if it has an answer, that must match too.
    If no answer is given and the question has more than twice `answer_words` words, its last `answer_words` words are
    used as the answer. An answer without a question is treated as the question. Benchmarks are indexed in shards of
    about `shard_bytes`.
    """

    rank: int = 128
    min_cosine: float = 0.3
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_run: int = 13
    min_unspaced_run: int = 26
    stretch: float = 2.5
    answer_gap: int = 16
    min_words: int = 4
    answer_words: int = 4
    shard_bytes: int = 16_000_000


def _is_unspaced(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, f"[{UNSPACED_SCRIPT_RANGES}]").to_numpy(
        False
    )


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into words as defined by `LeakCriteria`, so that matching ignores punctuation and layout."""
    words = split_words(normalized := normalize_characters(texts, "LMN"))
    if _is_unspaced(words.vocabulary).any():
        return split_words(
            pc.replace_substring_regex(
                normalized, f"[{UNSPACED_SCRIPT_RANGES}]", r" \0 "
            )
        )
    return words


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Compute the longest common subsequence (LCS) length with bit-parallel dynamic programming."""
    match_masks = defaultdict(int)
    for i, term in enumerate(left):
        match_masks[term] |= 1 << i
    row = full_mask = (1 << len(left)) - 1
    for term in filter(match_masks.__contains__, right):
        matched = row & match_masks[term]
        row = (row + matched | row - matched) & full_mask
    return len(left) - row.bit_count()


def max_window_lcs(
    question: Sequence[int], terms: Sequence[int], width: int, min_length: int
) -> int:
    """Return the maximum LCS length between the question and any window of `width` terms, or 0 if below `min_length`.

    Uses branch and bound over ranges of window starts. The LCS with the union of a range's windows is an upper bound
    for each of them, so the range with the highest bound is bisected until it contains a single start.
    """

    def make_heap_entry(start: int, slack: int) -> tuple[int, int, int]:
        return -lcs_length(question, terms[start : start + slack + width]), slack, start

    heap = [make_heap_entry(0, max(len(terms) - width, 0))]
    while -heap[0][0] >= min_length:
        neg_bound, slack, start = heapq.heappop(heap)
        if not slack:
            return -neg_bound
        heapq.heappush(heap, make_heap_entry(start, slack // 2))
        heapq.heappush(heap, make_heap_entry(start + slack // 2 + 1, (slack - 1) // 2))
    return 0


def _iter_ngrams(terms: Sequence[int], length: int) -> Iterator[tuple[int, ...]]:
    return zip(*(terms[start:] for start in range(length)))


def _min_match_counts(lengths: np.ndarray, ratio: float) -> np.ndarray:
    return np.maximum(np.ceil(np.round(lengths * ratio, 6)), 1).astype(np.int64)


class CuePhrases(NamedTuple):
    """Spans of benchmark terms, each with its item and the offset of its rarest term within the span (`leads`)."""

    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    leads: np.ndarray


class BenchmarkItems:
    """A benchmark shard encoded as term ids. `terms` holds all questions, delimited by `offsets`, then all answers."""

    def __init__(self, table: pa.Table, criteria: LeakCriteria):
        questions, answers = (
            table[name].combine_chunks() for name in ("text", "answer")
        )
        has_question = np.diff(split_terms(questions).offsets) > 0
        words = split_terms(
            pa.concat_arrays(
                [
                    pc.if_else(has_question, questions, answers),
                    pc.if_else(has_question, answers, ""),
                ]
            )
        )
        self.test = criteria
        self.ids = table["item_id"].to_pylist()
        self.vocabulary = words.vocabulary.take(
            np.argsort(-np.bincount(words.codes), kind="stable")
        )
        self.terms = self.numbered(words, self.vocabulary)
        self.all_offsets = words.offsets
        self.offsets = words.offsets[: len(table) + 1]
        self.lengths, raw_answer_lengths = np.diff(words.offsets).reshape(2, -1)

        is_implicit = (raw_answer_lengths == 0) & (
            self.lengths > 2 * criteria.answer_words
        )
        self.answer_lengths = np.where(
            is_implicit, criteria.answer_words, raw_answer_lengths
        )
        self.answer_starts = np.where(
            is_implicit,
            self.offsets[1:] - criteria.answer_words,
            words.offsets[len(table) : -1],
        )
        needs_answer = (raw_answer_lengths > 0) & (self.lengths < criteria.min_words)
        self.needed = np.where(
            needs_answer,
            self.lengths + 1,
            _min_match_counts(self.lengths, criteria.min_overlap),
        )
        self.needed_with_answer = _min_match_counts(
            self.lengths, criteria.min_overlap_with_answer
        )
        unspaced_counts = segment_sums(
            _is_unspaced(words.vocabulary)[words.codes], words.offsets
        )[: len(table)]
        self.runs = np.where(
            2 * unspaced_counts > self.lengths,
            criteria.min_unspaced_run,
            criteria.min_run,
        )
        self.shortest_run = min(criteria.min_run, criteria.min_unspaced_run)
        self.widths = _min_match_counts(self.lengths, criteria.stretch)
        self.reaches = self.widths + criteria.answer_gap

    @staticmethod
    def numbered(words: TokenizedTexts, vocabulary: pa.Array) -> np.ndarray:
        """Encode words as 1-based vocabulary ids, with 0 for out-of-vocabulary words."""
        term_ids = (
            pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy() + 1
        )
        return term_ids.astype("<u2" if len(vocabulary) < 1 << 16 else "<u4").take(
            words.codes
        )

    def _rarity_ranks(self, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the item of each question term and its 0-based rank within that item by ascending frequency."""
        items = segment_ids(self.offsets)
        ranks = np.empty(self.offsets[-1], np.int32)
        ranks[np.lexsort((frequencies[self.terms[: len(items)]], items))] = (
            concat_ranges(0, self.lengths)
        )
        return items, ranks

    def key_places(self, frequencies: np.ndarray, extra_keys: int = 1) -> np.ndarray:
        """Return the positions of each question's rarest terms, enough that every question-only leak contains one.

        A leak either omits a bounded number of terms or contains a consecutive run, whose rarest term is also a key.
        Long questions get `extra_keys` additional keys.
        """
        (items, ranks), min_run = self._rarity_ranks(frequencies), self.shortest_run
        is_key = (
            ranks
            <= (self.lengths - self.needed + extra_keys * (self.lengths >= min_run))[
                items
            ]
        )
        rarest = np.arange(len(ranks)) + sliding_window_view(
            np.pad(ranks, (0, min_run - 1)), min_run
        ).argmin(axis=1)
        is_key[rarest[np.arange(len(ranks)) + min_run <= self.offsets[items + 1]]] = (
            True
        )
        return np.flatnonzero(is_key)

    def answer_cues(self, frequencies: np.ndarray) -> CuePhrases:
        """Select cue phrases such that every leak with an answer contains at least one.

        The cue is the answer itself, unless it is so short and common that the question's rare terms are more selective.
        """
        items, ranks = self._rarity_ranks(frequencies)
        is_rare = (ranks <= (self.lengths - self.needed_with_answer)[items]) & (
            self.answer_lengths > 0
        )[items]
        question_hits = segment_sums(
            frequencies[self.terms[: len(items)]] * is_rare, self.offsets
        )

        answered_items = np.flatnonzero(self.answer_lengths)
        starts = self.answer_starts[answered_items]
        lengths = self.answer_lengths[answered_items]
        positions = concat_ranges(starts, lengths)
        offsets = lengths_to_offsets(lengths)
        rarest = positions[
            np.lexsort((frequencies[self.terms[positions]], segment_ids(offsets)))[
                offsets[:-1]
            ]
        ]
        is_selective = (lengths > 2) | (
            frequencies[self.terms[rarest]] <= question_hits[answered_items]
        )
        unigrams = np.flatnonzero(
            is_rare & ~np.isin(items, answered_items[is_selective])
        )
        phrases = np.stack([answered_items, starts, lengths, rarest - starts])[
            :, is_selective
        ]
        return CuePhrases(
            *np.hstack(
                [
                    phrases,
                    [
                        items[unigrams],
                        unigrams,
                        np.ones_like(unigrams),
                        np.zeros_like(unigrams),
                    ],
                ]
            )
        )

    def could_leak(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        min_matches: np.ndarray,
    ) -> np.ndarray:
        """Flag regions that may contain `min_matches` of their item's terms, or all terms of a run, in any order.

        Other regions cannot leak. Each region gets a small hash bitmap, where collisions only cause false positives.
        """
        is_candidate = np.zeros(len(items), bool)
        min_run = self.shortest_run
        for batch in slice_by_weight(
            ends - starts + self.lengths[items], TERMS_PER_STEP
        ):
            widths = ends[batch] - starts[batch]
            lengths = self.lengths[items[batch]]
            sizes = 4 << np.log2(2 * widths + 1).astype(np.int64)
            bitmap_offsets = lengths_to_offsets(sizes)
            item_offsets = lengths_to_offsets(lengths)
            region_terms = terms[concat_ranges(starts[batch], widths)]
            item_terms = self.terms[concat_ranges(self.offsets[items[batch]], lengths)]
            bitmaps = np.zeros(bitmap_offsets[-1], bool)
            bitmaps[
                bitmap_offsets[:-1].repeat(widths)
                + (region_terms & (sizes - 1).repeat(widths))
            ] = True
            cum_hits = lengths_to_offsets(
                bitmaps[
                    bitmap_offsets[:-1].repeat(lengths)
                    + (item_terms & (sizes - 1).repeat(lengths))
                ]
            )
            is_candidate[batch] = np.diff(cum_hits[item_offsets]) >= min_matches[batch]
            is_candidate[batch][
                segment_ids(item_offsets)[
                    np.flatnonzero(cum_hits[min_run:] - cum_hits[:-min_run] == min_run)
                ]
            ] = True
        return is_candidate

    def _is_answered(
        self, item: int, question: list[int], text: np.ndarray, start: int, end: int
    ) -> bool:
        answer = self.terms[self.answer_starts[item] :][
            : self.answer_lengths[item]
        ].tolist()
        width, min_matches, radius = (
            int(limits[item])
            for limits in (self.widths, self.needed_with_answer, self.reaches)
        )
        context = text[
            (context_start := max(start - radius - len(answer), 0)) : end
            + radius
            + len(answer)
        ].tolist()
        candidate_starts = (i for i, term in enumerate(context) if term == answer[0])
        answer_positions = (
            context_start + i
            for i in candidate_starts
            if context[i : i + len(answer)] == answer
        )
        regions = (
            text[max(pos - radius, 0) : pos + len(answer) + radius].tolist()
            for pos in answer_positions
        )
        return any(
            max_window_lcs(question, region, width, min_matches) for region in regions
        )

    def check(
        self, item: int, text: np.ndarray, start: int, end: int
    ) -> tuple[float, bool] | None:
        """Return (overlap ratio, answer found) if a window in `text[start:end]` leaks the item, otherwise None."""
        question = self.terms[self.offsets[item] : self.offsets[item + 1]].tolist()
        region = text[start:end].tolist()
        min_matches = self.needed[item]
        min_with_answer = self.needed_with_answer[item]
        min_run = self.runs[item]
        lcs = max_window_lcs(
            question,
            region,
            int(self.widths[item]),
            min(min_matches, min_with_answer, min_run),
        )
        if (
            lcs >= min_with_answer
            and self.answer_lengths[item]
            and self._is_answered(item, question, text, start, end)
        ):
            return lcs / len(question), True
        if lcs >= min_matches or (
            lcs >= min_run
            and not set(_iter_ngrams(question, min_run)).isdisjoint(
                _iter_ngrams(region, min_run)
            )
        ):
            return lcs / len(question), False
        return None
