"""Exact token counts for every prefix of a text, for SentencePiece BPE vocabularies.

A piece sequence matches the encoder's output if and only if every adjacent pair is compatible, i.e. encodes to the
same two pieces in isolation. The last piece of a prefix is therefore the only piece ending there that is compatible
with the last piece of the preceding prefix, and `count[i] = count[i - len(piece)] + 1`. One pass fills this dynamic
programming table, after which any token budget is a lookup.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from strainloom.llm.arrays import (
    decode_code_points,
    flatten_bytes,
    to_list_array,
    pack_sequences,
    pick,
    concat_ranges,
    run_offsets,
)
from strainloom.llm.corpus import map_blocks, select_texts

WORD_MARK = "▁"
# Placeholders for out-of-vocabulary characters, one per UTF-8 length. Byte fallback uses one token per byte.
FALLBACKS = ("\ud801", "\ud802", "\ud803", "\ud804")
# Below this many unfinished words, a step in plain Python is faster than one in NumPy.
MIN_LANES = 64
CACHE_BITS = 21


def _merge_steps(
    text: str, costs: Mapping[str, float]
) -> Iterator[tuple[list[str], float]]:
    """Yield each BPE state of a short text with the cost of its next merge (lowest cost first, leftmost on ties)."""
    symbols = list(text)
    while True:
        pair_costs = [
            costs.get(left + right, math.inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        cost = min(pair_costs, default=math.inf)
        yield symbols, cost
        if cost == math.inf:
            return
        pos = pair_costs.index(cost)
        symbols = [*symbols[:pos], symbols[pos] + symbols[pos + 1], *symbols[pos + 2 :]]


class PrefixCounter:
    """Lookup tables for token counting, built from each piece's merge cost. Pieces use spaces, not `WORD_MARK`."""

    def __init__(self, costs: Mapping[str, float]):
        self.costs = dict(costs) | dict.fromkeys(FALLBACKS, math.inf)
        self.pieces = list(self.costs)
        ids = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        self.size = len(self.pieces)
        self.lengths = np.array([len(piece) for piece in self.pieces])
        self.tokens = np.array([1] * len(costs) + [1, 2, 3, 4], np.int32)
        utf8_length = np.searchsorted(
            [0x80, 0x800, 0x10000], np.arange(sys.maxunicode + 1), "right"
        )
        self.symbols = (len(costs) + utf8_length).astype(np.int32)
        for piece in (piece for piece in costs if len(piece) == 1):
            self.symbols[ord(piece)] = ids[piece]

        merge_costs = {
            ids[piece[:split]] * self.size + ids[piece[split:]]: cost
            for piece, cost in costs.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self.joins = pd.Index(list(merge_costs), np.int64)
        self.join_costs = np.array([*merge_costs.values(), math.inf])

        histories = [list(_merge_steps(piece, self.costs)) for piece in self.pieces]
        steps = [
            (ids[symbols[0]], ids[symbols[-1]], cost)
            for history in histories
            for symbols, cost in history
        ]
        self.step_first, self.step_last, self.step_cost = map(np.array, zip(*steps))
        self.first_step = np.cumsum([0, *map(len, histories)])

        reachable = {
            piece: ids[piece]
            for piece, history in zip(self.pieces, histories)
            if history[-1][0] == [piece]
        }
        suffixes = list(
            dict.fromkeys(
                [
                    *self.pieces,
                    *(piece[start:] for piece in costs for start in range(len(piece))),
                ]
            )
        )
        node_ids = {suffix: node_id for node_id, suffix in enumerate(suffixes)}
        # Reverse trie. A node's key packs its parent (the suffix minus its first character, or -1) and that character.
        self.endings = pd.Index(
            [
                node_ids.get(suffix[1:], -1) * self.size + ids[suffix[0]]
                for suffix in suffixes
            ]
        )

        def find_longest_piece(text: str) -> int:
            return next(
                (
                    reachable[text[start:]]
                    for start in range(len(text))
                    if text[start:] in reachable
                ),
                -1,
            )

        self.longest = np.array([find_longest_piece(suffix) for suffix in suffixes])
        self.shorter = np.array(
            [find_longest_piece(piece[1:]) for piece in self.pieces]
        )
        self.verdicts = None

    def _longest_pieces(
        self, symbols: np.ndarray, char_indices: np.ndarray
    ) -> np.ndarray:
        """Return the longest piece ending at each character. `char_indices` holds each one's index in its word."""
        nodes = symbols.astype(np.int64)
        pos = np.flatnonzero(char_indices)
        lookback = 1
        while len(pos):
            children = self.endings.get_indexer(
                nodes[pos] * self.size + symbols[pos - lookback]
            )
            pos = pos[children >= 0]
            children = children[children >= 0]
            nodes[pos] = children
            pos = pos[char_indices[pos] > lookback]
            lookback = lookback + 1
        return self.longest[nodes]

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair is compatible: both pieces form before any merge crosses their boundary."""
        is_compatible = np.zeros(len(left), bool)
        pending_pairs = np.arange(len(left))
        left = self.first_step[left]
        right = self.first_step[right]
        while len(pending_pairs):
            boundary_cost = self.join_costs[
                self.joins.get_indexer(
                    self.step_last[left] * self.size + self.step_first[right]
                )
            ]
            left_cost = self.step_cost[left]
            right_cost = self.step_cost[right]
            boundary_intact = (boundary_cost >= left_cost) | (
                boundary_cost > right_cost
            )
            unfinished = np.minimum(left_cost, right_cost) < math.inf
            is_compatible[pending_pairs[boundary_intact & ~unfinished]] = True
            active = boundary_intact & unfinished
            advance_left = left_cost <= right_cost
            pending_pairs = pending_pairs[active]
            left = (left + advance_left)[active]
            right = (right + ~advance_left)[active]
        return is_compatible

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Memoize `_replay` in a fixed-size cache. Each entry holds a pair's key, with the result in the lowest bit."""
        if self.verdicts is None:
            self.verdicts = np.full(1 << CACHE_BITS, -1)
        keys = left * self.size + right
        slots = (keys * 0x2545F4914F6CDD1D >> 40) & (len(self.verdicts) - 1)
        entries = self.verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != keys)
        entries[misses] = self.verdicts[slots[misses]] = keys[
            misses
        ] << 1 | self._replay(left[misses], right[misses])
        return entries & 1 == 1

    def _finish_word(
        self, last_pieces: np.ndarray, counts: np.ndarray, start: int
    ) -> None:
        """Fill in the rest of one long word's table in place, from character index `start`."""
        lengths = self.lengths.data
        shorter = self.shorter.data
        tokens = self.tokens.data
        last_pieces = last_pieces.data
        counts = counts.data
        is_compatible = {}
        for pos in range(start, len(last_pieces)):
            piece = last_pieces[pos]
            while (prev_pos := pos - lengths[piece]) >= 0 and shorter[piece] >= 0:
                pair = self.pieces[last_pieces[prev_pos]], self.pieces[piece]
                if pair not in is_compatible:
                    *_, (symbols, _) = _merge_steps("".join(pair), self.costs)
                    is_compatible[pair] = tuple(symbols) == pair
                if is_compatible[pair]:
                    break
                piece = shorter[piece]
            last_pieces[pos], counts[pos] = piece, tokens[piece] + (
                counts[prev_pos] if prev_pos >= 0 else 0
            )

    def _count_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count after each character of each word, and the word offsets. Vectorised across words."""
        code_points, offsets = decode_code_points(*flatten_bytes(words))
        last_pieces = self._longest_pieces(
            self.symbols.take(code_points), concat_ranges(0, np.diff(offsets))
        )
        counts = np.zeros(len(code_points), np.int32)
        starts = offsets[:-1]
        ends = offsets[1:]
        char_index = 0
        while len(starts) >= MIN_LANES:
            pos = pending = starts + char_index
            while len(pending):
                length = self.lengths[last_pieces[pending]]
                needs_check = (length > 1) & (length <= char_index)
                pending = pending[needs_check]
                length = length[needs_check]
                pending = pending[
                    ~self._fit(last_pieces[pending - length], last_pieces[pending])
                ]
                last_pieces[pending] = self.shorter[last_pieces[pending]]
            length = self.lengths[last_pieces[pos]]
            counts[pos] = self.tokens[last_pieces[pos]] + np.where(
                length <= char_index, counts[pos - length], 0
            )
            starts = starts[pos + 1 < ends]
            ends = ends[pos + 1 < ends]
            char_index = char_index + 1
        for start, end in zip(starts, ends):
            self._finish_word(last_pieces[start:end], counts[start:end], char_index)
        return counts, offsets

    def prefix_counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token counts of each text's prefixes (lengths 0, 1, 2, ...) and the per-text offsets.

        The encoder prepends a space to each text, and its slot is used here for the empty prefix. Pieces never
        span a word boundary, so each distinct word is counted only once.
        """
        normalized = pc.binary_join_element_wise(
            " ", pc.replace_substring(texts, WORD_MARK, " "), ""
        )
        data, byte_offsets = flatten_bytes(normalized)
        is_word_start = (data == ord(" ")) & (np.roll(data, 1) != ord(" "))
        is_word_start[byte_offsets[:-1]] = True
        bounds = run_offsets(is_word_start)
        words = pack_sequences(data, bounds).dictionary_encode()
        word_prefix_counts, word_offsets = pick(
            *self._count_words(words.dictionary), words.indices.to_numpy()
        )
        word_totals = word_prefix_counts[word_offsets[1:] - 1]
        first_words = np.searchsorted(bounds, byte_offsets)
        preceding_tokens = np.cumsum(word_totals, dtype=np.int32) - word_totals
        preceding_tokens -= np.repeat(
            preceding_tokens[first_words[:-1]], np.diff(first_words)
        )
        counts = word_prefix_counts + np.repeat(preceding_tokens, np.diff(word_offsets))
        offsets = word_offsets[first_words].astype(np.int64)
        counts[offsets[:-1]] = 0
        return counts, offsets


def load_prefix_counter(path: str) -> PrefixCounter:
    """Load a SentencePiece BPE model with byte fallback and no normalization. Raise `ValueError` for other models."""
    model = SentencePieceProcessor(model_file=path)
    piece_ids = range(model.get_piece_size())
    regular_ids = [
        n
        for n in piece_ids
        if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n))
    ]
    costs = {
        model.id_to_piece(n).replace(WORD_MARK, " "): -model.get_score(n)
        for n in regular_ids
    }
    if (
        model.normalize("A  ﬁ ") != " A  ﬁ ".replace(" ", WORD_MARK)
        or sum(map(model.is_byte, piece_ids)) != 256
        or any(map(model.is_unused, piece_ids))
        or not all(cost.is_integer() for cost in costs.values())
        or not costs.keys() >= set("".join(costs))
        or any(" " in piece.lstrip(" ") for piece in costs)
    ):
        raise ValueError(
            f"{path} is not a word-wise BPE model with byte fallback and without normalization"
        )
    return PrefixCounter(costs)


def prefix_token_counts(docs: DataFrame, counter: PrefixCounter) -> DataFrame:
    """Return `doc_id` and `prefix_tokens`, where element k (0-based) is the token count of the first k characters."""

    def count_prefixes(task_counter: PrefixCounter, block: pa.RecordBatch) -> dict:
        return {
            "doc_id": block["doc_id"],
            "prefix_tokens": to_list_array(*task_counter.prefix_counts(block["text"])),
        }

    return map_blocks(
        select_texts(docs),
        counter,
        count_prefixes,
        "doc_id long, prefix_tokens array<int>",
    )


def max_prefix_length(prefix_tokens: Column | str, max_tokens: Column | int) -> Column:
    """Return the character length of the longest prefix within `max_tokens`, using precomputed prefix counts."""
    return F.array_max(
        F.transform(
            prefix_tokens,
            lambda n_tokens, length: F.when(n_tokens <= max_tokens, length),
        )
    )


def count_tokens(
    docs: DataFrame, counter: PrefixCounter, budget: int, truncate: bool = False
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens`, `over_limit` and the longest prefix within `budget` for each row.

    That prefix has `fit_chars` characters and `fit_tokens` tokens, and is returned as `text` if `truncate` is set.
    Counts are not monotonic, since completing a word can lower them, so the longest of all prefixes within budget is
    used. BOS and EOS tokens are not counted. Null text is treated as empty (zero tokens), texts of any length are
    counted in full, and rows with a null or duplicate `doc_id` are processed normally. Other columns are ignored,
    and empty input produces empty output.
    """
    if budget < 0:
        raise ValueError("budget must not be negative")

    def count_block_tokens(task_counter: PrefixCounter, block: pa.RecordBatch) -> dict:
        counts, offsets = task_counter.prefix_counts(block["text"])
        within_budget = np.flatnonzero(counts <= budget)
        prefix_ends = within_budget[np.searchsorted(within_budget, offsets[1:]) - 1]
        columns = {
            "doc_id": block["doc_id"],
            "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
            "n_tokens": counts[offsets[1:] - 1].astype(np.int64),
            "over_limit": counts[offsets[1:] - 1] > budget,
            "fit_chars": prefix_ends - offsets[:-1],
            "fit_tokens": counts[prefix_ends].astype(np.int64),
        }
        if truncate:
            columns["text"] = [
                text[:length]
                for text, length in zip(block["text"].to_pylist(), columns["fit_chars"])
            ]
        return columns

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_chars long, fit_tokens long"
    return map_blocks(
        select_texts(docs),
        counter,
        count_block_tokens,
        schema + (", text string" if truncate else ""),
    )
