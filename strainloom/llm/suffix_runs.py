"""Sorted runs of a sparse suffix array that finds every duplicate text window.

Each window is anchored at its minimizer: the seed (a short substring) with the lowest hash. Identical windows select
the same offset and adjacent windows usually share an anchor, so only about one suffix in twenty has to be sorted. Each
suffix stores the bytes its windows cover on both sides of the anchor. Matches are decided on those bytes, not hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from strainloom.llm.arrays import (
    odd_multipliers,
    lengths_to_offsets,
    segment_ids,
    pack_sequences,
    run_offsets,
    run_starts,
    splitmix64,
)
from strainloom.llm.loser_trees import PaddedStrings, merge_runs

CHUNK_BYTES = 1 << 16
HOT_SEED_HASH_BITS = 24
HOT_SEED_FLAG = np.uint32(1 << 31)
# A suffix stores `lead` bytes before `position` and `length` bytes from it. `shared` is the length of its longest
# common prefix (LCP) with the previous suffix. `echoed` marks a suffix that also represents duplicates in its text.
SUFFIX_HEADER_DTYPE = np.dtype(
    {
        "names": [
            "doc",
            "variant",
            "position",
            "lead",
            "length",
            "shared",
            "crowded",
            "echoed",
        ],
        "formats": ["<i8", "<i8", "<i4", "u1", "u1", "u1", "?", "?"],
    }
)


class Suffixes(NamedTuple):
    """Suffix headers and bytes, with rows aligned at the anchor and zero-padded on both sides."""

    heads: np.ndarray
    text: np.ndarray

    def take(self, indices: np.ndarray) -> Suffixes:
        """Return the suffixes at the given row indices."""
        return Suffixes(self.heads.take(indices), self.text.take(indices, axis=0))


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes. Only the high bits are well distributed."""
    count = max(len(data) - length + 1, 0)
    words = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    ).copy()
    hashes = np.zeros(count, np.uint64)
    for start, multiplier in zip(range(0, length, 8), odd_multipliers(32)):
        hashes += (
            words[start : start + count] & np.uint64(256 ** min(8, length - start) - 1)
        ) * multiplier
    return hashes


def find_occurrences(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return every position whose `length`-byte window matches the window at one of `starts`."""
    hashes = substring_hashes(data, length)
    windows = sliding_window_view(data, length).view(f"V{length}")[:, 0]
    patterns = np.unique(windows[starts])
    candidates = np.flatnonzero(
        pc.is_in(hashes, pa.array(hashes[starts])).to_numpy(zero_copy_only=False)
    )
    chunks = (
        (pos, windows[pos])
        for pos in np.array_split(candidates, len(candidates) // CHUNK_BYTES + 1)
    )
    return np.concatenate(
        [
            pos[patterns.take(patterns.searchsorted(values), mode="clip") == values]
            for pos, values in chunks
        ]
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _occurs_in_earlier_doc(codes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose code also occurs in a document with a lower ID."""
    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _pack_headers(headers: np.ndarray) -> bytes:
    return zstandard.compress(
        headers.view(np.uint8).reshape(-1, SUFFIX_HEADER_DTYPE.itemsize).T.tobytes(), 1
    )


def unpack_heads(stored: bytes) -> np.ndarray:
    """Decompress the headers of one run and undo their byte-plane transposition."""
    return (
        np.frombuffer(zstandard.decompress(stored), np.uint8)
        .reshape(SUFFIX_HEADER_DTYPE.itemsize, -1)
        .T.copy()
        .view(SUFFIX_HEADER_DTYPE)
        .ravel()
    )


@dataclass(frozen=True)
class AnchoredWindows:
    """Windows of `length` bytes, anchored at seeds of `seed` bytes.

    `crowded` is a mask of hot seeds, which would anchor too many distinct suffixes, indexed by their high hash bits.
    Hot seeds are chosen last. A window with only hot seeds becomes its own suffix and is partitioned by all its bytes.
    """

    length: int
    seed: int
    crowded: np.ndarray | None = None

    @property
    def reach(self) -> int:
        """The maximum distance from the start of a window to its anchor."""
        return self.length - self.seed

    def _choices(self, data: np.ndarray) -> np.ndarray:
        """Return the rank of each window's minimizer, with its offset in the window packed into the lowest byte."""
        buckets = (
            substring_hashes(data, self.seed) >> (64 - HOT_SEED_HASH_BITS)
        ).astype(np.uint32)
        ranks, span = buckets >> 1 << 8, 1
        if self.crowded is not None:
            ranks |= self.crowded.take(buckets) * HOT_SEED_FLAG
        while step := min(span, self.reach + 1 - span):
            ranks = np.minimum(ranks[:-step], ranks[step:] + np.uint32(step))
            span = span + step
        return ranks

    def _stored(self, headers: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes to store, excluding padding and the prefix shared with the previous suffix."""
        left_offsets = np.arange(self.reach, 0, -1, dtype=np.uint8)
        right_offsets = np.arange(self.length, dtype=np.uint8)
        lead, length, lcp = (
            headers[name][:, None] for name in ("lead", "length", "shared")
        )
        return np.hstack(
            [left_offsets <= lead, (right_offsets >= lcp) & (right_offsets < length)]
        )

    def anchored(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        variants: np.ndarray,
    ) -> Iterator[Suffixes]:
        """Yield the suffixes that cover every window of the given texts, in batches of a few thousand."""
        for start in range(0, len(data) - self.length + 1, CHUNK_BYTES):
            chunk = data[start : start + CHUNK_BYTES + self.length - 1]
            minimizers = self._choices(chunk)
            is_hot = minimizers >= HOT_SEED_FLAG
            anchors = (
                np.arange(len(minimizers), dtype=np.uint32)
                + (minimizers & 0xFF) * ~is_hot
            )
            is_run_start = run_starts(anchors, is_hot)
            text_bounds = np.concatenate([offsets, offsets - self.length + 1]) - start
            is_run_start[
                text_bounds[(text_bounds >= 0) & (text_bounds < len(minimizers))]
            ] = True
            bounds = run_offsets(is_run_start)
            text_ids = np.searchsorted(offsets, start + bounds[:-1], "right") - 1
            in_bounds = start + bounds[:-1] + self.length <= offsets[text_ids + 1]
            first = bounds[:-1][in_bounds]
            last = bounds[1:][in_bounds] - 1
            text_ids = text_ids[in_bounds]

            anchors = anchors[first].astype(np.int64)
            headers = np.zeros(len(first), SUFFIX_HEADER_DTYPE)
            headers["doc"], headers["variant"] = doc_ids[text_ids], variants[text_ids]
            headers["position"], headers["crowded"] = (
                start + anchors - offsets[text_ids],
                is_hot[first],
            )
            headers["lead"], headers["length"] = (
                anchors - first,
                last + self.length - anchors,
            )
            rows = sliding_window_view(
                np.pad(chunk, self.reach), self.reach + self.length
            )[anchors]
            yield Suffixes(headers, rows * self._stored(headers))

    def strings(self, suffixes: Suffixes) -> PaddedStrings:
        """Return the suffix strings without their left context."""
        return PaddedStrings(suffixes.text[:, self.reach :], suffixes.heads["length"])

    def sort(self, batches: Sequence[Suffixes]) -> Suffixes:
        """Concatenate the batches and sort them into a single run."""
        suffixes = Suffixes(*map(np.concatenate, zip(*batches)))
        return suffixes.take(np.argsort(self.strings(suffixes).keys(), kind="stable"))

    def routes(self, suffixes: Suffixes) -> np.ndarray:
        """Return non-negative partitioning hashes that are equal for any two suffixes with an identical window."""
        text = suffixes.text[:, self.reach :]
        is_hot = suffixes.heads["crowded"]
        weights = odd_multipliers(self.length)
        hashes = np.einsum("ij,j->i", text[:, : self.seed], weights[: self.seed])
        hashes[is_hot] = np.einsum("ij,j->i", text[is_hot], weights)
        return (splitmix64(hashes) >> 1).astype(np.int64)

    def _classes(self, run: Suffixes) -> np.ndarray:
        """Return a class ID (a row index) for each suffix of a sorted run. Byte-identical suffixes share an ID."""
        class_ids = np.arange(len(run.heads))
        equals_previous = (
            self.strings(run).common_prefixes(class_ids) == run.heads["length"]
        )
        headers, text = run.take(
            rows := np.flatnonzero(equals_previous | np.roll(equals_previous, -1))
        )
        keys = np.column_stack([text, headers["lead"], headers["length"]])
        class_ids[rows] = rows[
            _dictionary_encode(
                pack_sequences(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])
            )
        ]
        return class_ids

    def deal(self, run: Suffixes, partition_ids: np.ndarray) -> pa.RecordBatch:
        """Split a sorted run into one front-coded run per target partition.

        Suffixes with identical bytes and context are deduplicated within each text. A suffix that also occurs in
        an earlier document of the run is a known duplicate, so only its header is sent, in `settled`. This keeps
        duplicate documents and periodic text from skewing a partition.
        """
        class_ids = self._classes(run)
        is_duplicate = _occurs_in_earlier_doc(class_ids, run.heads["doc"])
        class_order = np.argsort(class_ids, kind="stable")
        is_first = run_starts(
            class_ids[class_order],
            run.heads["doc"][class_order],
            run.heads["variant"][class_order],
        )
        unique_rows = class_order[is_first]
        run.heads["echoed"][unique_rows] |= ~np.roll(is_first, -1)[is_first]
        unique_rows.sort()
        order = unique_rows[
            np.lexsort((is_duplicate[unique_rows], partition_ids[unique_rows]))
        ]
        run = run.take(order)
        partition_ids = partition_ids[order]
        is_duplicate = is_duplicate[order]
        is_partition_start = run_starts(partition_ids)
        run.heads["shared"] = self.strings(run).common_prefixes(
            np.arange(len(order))
        ) * ~(is_partition_start | is_duplicate)
        byte_mask = self._stored(run.heads)
        bounds = run_offsets(is_partition_start)
        encoded_runs = []
        for start, end in zip(bounds[:-1], bounds[1:]):
            split = end - np.count_nonzero(is_duplicate[start:end])
            text = zstandard.compress(
                run.text[start:split][byte_mask[start:split]].tobytes(), 1
            )
            encoded_runs.append(
                (
                    partition_ids[start],
                    _pack_headers(run.heads[start:split]),
                    text,
                    _pack_headers(run.heads[split:end]),
                )
            )
        return pa.record_batch(
            list(map(pa.array, zip(*encoded_runs))),
            ["node", "heads", "text", "settled"],
        )

    def merge(self, encoded_runs: pa.Table) -> Suffixes:
        """Merge the runs that `deal` produced for one partition into a single sorted run with exact LCP values."""
        runs = [unpack_heads(packed.as_py()) for packed in encoded_runs["heads"]]
        headers = np.concatenate(runs)
        text = np.zeros((len(headers), self.reach + self.length), np.uint8)
        text[self._stored(headers)] = np.frombuffer(
            b"".join(map(zstandard.decompress, encoded_runs["text"].to_pylist())), "u1"
        )
        rows = np.flatnonzero(headers["shared"])
        for column in range(headers["shared"].max()):
            rows = rows[headers["shared"][rows] > column]
            source_rows = (
                np.maximum.accumulate(rows * run_starts(rows - np.arange(len(rows))))
                - 1
            )
            text[rows, self.reach + column] = text[source_rows, self.reach + column]
        suffixes = Suffixes(headers, text)
        order, lcp = merge_runs(
            self.strings(suffixes),
            headers["shared"],
            segment_ids(lengths_to_offsets(list(map(len, runs)))),
        )
        merged = suffixes.take(order)
        merged.heads["shared"] = lcp
        return merged

    def repeats(self, run: Suffixes) -> np.ndarray:
        """Return the headers of suffixes with windows that occur in an earlier document, trimmed to those windows.

        Windows that start d bytes before their anchors are equal if the suffixes share `length - d` bytes and their
        reversed left contexts share d. Each condition corresponds to an LCP interval in one sort order.
        """
        shares_seed = run.heads["shared"] >= self.seed
        headers, text = run.take(np.flatnonzero(shares_seed | np.roll(shares_seed, -1)))
        suffix_lcp = headers["shared"].astype(np.int16)
        doc_ids = headers["doc"].copy()
        contexts = PaddedStrings(text[:, : self.reach][:, ::-1], headers["lead"])
        order = np.argsort(
            contexts.keys(before=np.cumsum(suffix_lcp < self.seed)), kind="stable"
        )
        context_lcp = contexts.common_prefixes(order).astype(np.int16)
        context_ranks = np.argsort(order)

        min_lead = self.length - np.maximum(suffix_lcp, np.roll(suffix_lcp, -1))
        max_lead = np.maximum(context_lcp, np.roll(context_lcp, -1))[context_ranks]
        min_match_lead = np.full(len(headers), self.reach)
        max_match_lead = np.full(len(headers), -1)
        for lead in range(self.reach + 1):
            rows = np.flatnonzero((min_lead <= lead) & (lead <= max_lead))
            interval_keys = (
                np.cumsum(suffix_lcp < self.length - lead)[rows] << 32
                | np.cumsum(context_lcp < lead)[context_ranks[rows]]
            )
            rows = rows[
                _occurs_in_earlier_doc(
                    _dictionary_encode(pa.array(interval_keys)), doc_ids[rows]
                )
            ]
            min_match_lead[rows], max_match_lead[rows] = (
                np.minimum(min_match_lead[rows], lead),
                lead,
            )
        headers["lead"], headers["length"] = (
            max_match_lead,
            self.length - min_match_lead,
        )
        return headers[max_match_lead >= 0]
