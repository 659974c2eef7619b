"""Exact substring deduplication against earlier documents, using a distributed merge sort of suffixes.

Tasks sort the anchored suffixes of their texts and shuffle them as front-coded runs. Each receiving node merges
its runs with loser trees and detects repeats from the common prefixes. The node count scales with the corpus so
that each node holds about one run. If a run would be split into too many fragments, it is routed through several
exchanges, each setting one digit of the node id, and is merged and pruned between them. In that case the suffixes
are processed in as many waves as there are exchanges, so disk usage never exceeds one copy of all suffixes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainloom.llm.arrays import (
    flatten_bytes,
    to_list_array,
    pack_sequences,
    run_starts,
    segment_sums,
)
from strainloom.llm.corpus import iter_blocks, map_blocks, broadcast_model, stage
from strainloom.llm.suffix_runs import (
    HOT_SEED_HASH_BITS,
    Suffixes,
    AnchoredWindows,
    find_occurrences,
    substring_hashes,
    unpack_heads,
)
from strainloom.operators.frames import union_all
from strainloom.operators.joins import join_skewed

EXCHANGE_SCHEMA = "node long, heads binary, text binary, settled binary"
# A seed is considered hot if it appears in at least this many distinct windows in the sample.
SAMPLE_HITS = 32


class _MergeNetwork(NamedTuple):
    """The routing topology for the `base ** levels` merge nodes of one wave."""

    base: int
    levels: int
    wave: int

    def admitted(self, windows: AnchoredWindows, suffixes: Suffixes) -> Suffixes:
        """Return the suffixes assigned to this wave."""
        if self.levels == 1:
            return suffixes
        return suffixes.take(
            np.flatnonzero((windows.routes(suffixes) >> 48) % self.levels == self.wave)
        )

    def targets(self, node: int, routes: np.ndarray, level: int) -> np.ndarray:
        """Return each suffix's destination node by replacing digit `level` of the node id with that of its route."""
        place_value = self.base**level
        return (
            node % self.base**self.levels
            + (routes // place_value % self.base - node // place_value % self.base)
            * place_value
        )


def _find_hot_seeds(
    texts: DataFrame, windows: AnchoredWindows, threshold: int
) -> np.ndarray | None:
    """Return a hash-slot mask of seeds in more than about `threshold` distinct windows, or None if there are none.

    The mask only affects load balancing, never the result.
    """

    def count_seeds(window_spec: AnchoredWindows, block: pa.RecordBatch) -> dict:
        data, _ = flatten_bytes(block["text"])
        _, first_starts = np.unique(
            substring_hashes(data, window_spec.length), return_index=True
        )
        seeds, counts = np.unique(
            substring_hashes(data, window_spec.seed)[
                first_starts + window_spec.reach // 2
            ],
            return_counts=True,
        )
        return {"seed": seeds.view(np.int64), "hits": counts}

    hot_slots = (
        map_blocks(
            texts.sample(min(1.0, SAMPLE_HITS / threshold), seed=0),
            windows,
            count_seeds,
            "seed long, hits long",
        )
        .groupBy("seed")
        .agg(F.sum("hits").alias("hits"))
        .filter(F.col("hits") >= SAMPLE_HITS)
        .select(F.shiftrightunsigned("seed", 64 - HOT_SEED_HASH_BITS).alias("slot"))
        .distinct()
        .toArrow()["slot"]
    )
    hot_mask = np.zeros(1 << HOT_SEED_HASH_BITS, bool)
    hot_mask[hot_slots.to_numpy()] = True
    return hot_mask if len(hot_slots) else None


def _first_exchange(
    texts: DataFrame,
    load_windows: Callable[[], AnchoredWindows],
    network: _MergeNetwork,
    suffixes_per_run: int,
) -> DataFrame:
    def sort_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = load_windows()
        buffer = []
        n_buffered = 0

        def flush() -> pa.RecordBatch:
            run = windows.sort(buffer)
            buffer.clear()
            return windows.deal(
                run,
                network.targets(partition_id * network.base, windows.routes(run), 0),
            )

        for block in iter_blocks(batches):
            partition_id, doc_ids, variants = (
                block["source"][0].as_py(),
                block["doc"].to_numpy(),
                block["variant"].to_numpy(),
            )
            for suffixes in windows.anchored(
                *flatten_bytes(block["text"]), doc_ids, variants
            ):
                buffer.append(network.admitted(windows, suffixes))
                if (
                    n_buffered := n_buffered + len(buffer[-1].heads)
                ) >= suffixes_per_run:
                    n_buffered = 0
                    yield flush()
        if n_buffered:
            yield flush()

    # Routing depends only on a suffix's partition and bytes, so a retried task loses no data even if row order changes.
    return texts.withColumn("source", F.spark_partition_id()).mapInArrow(
        sort_runs, EXCHANGE_SCHEMA
    )


def _merge_node_runs(windows: AnchoredWindows, fragments: pa.Table) -> list[Suffixes]:
    """Merge a node's fragments into one run, or return an empty list if they only forward resolved repeats."""
    fragments = fragments.filter(fragments["heads"].is_valid())
    return [windows.merge(fragments)] if len(fragments) else []


def _next_exchange(
    fragments: DataFrame,
    load_windows: Callable[[], AnchoredWindows],
    network: _MergeNetwork,
    level: int,
) -> DataFrame:
    def merge_and_forward(node_fragments: pa.Table) -> pa.Table:
        windows = load_windows()
        node = node_fragments["node"][0].as_py()
        outputs = [node_fragments.select(["node", "settled"])]
        for run in _merge_node_runs(windows, node_fragments):
            outputs.append(
                pa.table(
                    windows.deal(run, network.targets(node, windows.routes(run), level))
                )
            )
        return pa.concat_tables(
            [node_fragments[:0], *outputs], promote_options="default"
        )

    return fragments.groupBy("node").applyInArrow(merge_and_forward, EXCHANGE_SCHEMA)


def _find_repeated_spans(
    texts: DataFrame, n_bytes: int, length: int, suffixes_per_run: int, fan_out: int
) -> DataFrame:
    """Return `doc`, `variant` and possibly overlapping `spans`, packed as `start * 2^32 + end`.

    A span is negated if it has the `echoed` flag, which marks it for expansion by `_expand_repeated_spans`.
    """
    # Scale the seed length with the corpus size so that few unrelated suffixes share a seed.
    window_spec = AnchoredWindows(
        length, min(length, max(12, round(math.log2(n_bytes + 1) / 2) - 3))
    )
    load_windows = broadcast_model(
        texts.sparkSession,
        AnchoredWindows(
            length,
            window_spec.seed,
            _find_hot_seeds(texts, window_spec, suffixes_per_run // 4 + 1),
        ),
    )
    n_nodes = 1 + 2 * n_bytes // (window_spec.reach + 2) // suffixes_per_run
    n_levels = max(1, math.ceil(math.log(n_nodes, fan_out)))

    def resolve_spans(node_fragments: pa.Table) -> pa.Table:
        windows = load_windows()
        resolved_heads = map(unpack_heads, node_fragments["settled"].to_pylist())
        heads = np.concatenate(
            [
                *resolved_heads,
                *map(windows.repeats, _merge_node_runs(windows, node_fragments)),
            ]
        )
        positions = heads["position"].astype(np.int64)
        packed_spans = (positions - heads["lead"]) << 32 | (positions + heads["length"])
        packed_spans[heads["echoed"]] *= -1
        return pa.table(
            {
                "doc": heads["doc"].copy(),
                "variant": heads["variant"].copy(),
                "span": packed_spans,
            }
        )

    def find_wave_spans(wave: int) -> DataFrame:
        network = _MergeNetwork(
            math.ceil((n_nodes / n_levels) ** (1 / n_levels)), n_levels, wave
        )
        fragments = _first_exchange(texts, load_windows, network, suffixes_per_run)
        for level in range(1, n_levels):
            fragments = _next_exchange(fragments, load_windows, network, level)
        spans = fragments.groupBy("node").applyInArrow(
            resolve_spans, "doc long, variant long, span long"
        )
        return stage(
            spans.groupBy("doc", "variant").agg(F.collect_list("span").alias("spans"))
        )

    grouped_spans = union_all(map(find_wave_spans, range(n_levels))).groupBy(
        "doc", "variant"
    )
    return grouped_spans.agg(F.flatten(F.collect_list("spans")).alias("spans"))


def _expand_repeated_spans(
    data: np.ndarray, spans: np.ndarray, length: int
) -> np.ndarray:
    """Unpack a text's spans into starts and ends, adding all occurrences of a negated span's first or last window."""
    bounds = np.array(np.divmod(np.abs(spans), 1 << 32))
    if not (needs_expansion := spans < 0).any():
        return bounds
    starts = find_occurrences(
        data,
        np.append(bounds[0, needs_expansion], bounds[1, needs_expansion] - length),
        length,
    )
    return np.hstack([bounds, [starts, starts + length]])


def _remove_spans(block: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = flatten_bytes(block["text"])
    texts = zip(offsets, offsets[1:], block["spans"].to_numpy(zero_copy_only=False))
    starts, ends = np.sort(
        np.hstack(
            [
                start + _expand_repeated_spans(data[start:end], spans, length)
                for start, end, spans in texts
            ]
        )
    )
    row_ids = np.searchsorted(offsets, starts, "right") - 1
    is_new_span = run_starts(row_ids) | (starts > np.roll(ends, 1))
    row_ids = row_ids[is_new_span]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]

    segment_lengths = np.diff(
        np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    )
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_offsets = np.searchsorted(row_ids, np.arange(len(offsets)))
    n_removed = segment_sums(ends - starts, span_offsets)
    bounds = pa.StructArray.from_arrays(
        [starts - offsets[row_ids], ends - offsets[row_ids]], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": n_removed,
            "spans": to_list_array(bounds, span_offsets),
            "kept": pack_sequences(
                kept_bytes, offsets - np.append(0, np.cumsum(n_removed))
            ),
        }
    )


def remove_repeats(
    docs: DataFrame,
    length: int = 50,
    suffixes_per_run: int = 1 << 18,
    fan_out: int = 1024,
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that also occurs in a document with a smaller `doc_id`.

    Returns `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` and the `kept` UTF-8 bytes for every input
    row; a span boundary can split a multi-byte character. Repeats are detected on the original input and never cross
    document boundaries. A null text is treated as empty, and texts are never truncated. Rows with the same id are not
    deduplicated against each other, and a null id sorts last. Other columns are ignored, and empty input produces
    empty output.

    Each task buffers about `suffixes_per_run` suffixes at a time and splits a run into at most `fan_out` fragments.
    """
    if not 0 < length < 256:
        raise ValueError("length must be between 1 and 255 bytes")
    doc_id = F.col("doc_id").cast("long")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = docs.select(
        doc_id.alias("doc_id"),
        F.coalesce(doc_id, F.lit(2**63 - 1)).alias("doc"),
        text.alias("text"),
    )
    doc_stats = texts.groupBy("doc").agg(
        F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes")
    )
    max_rows_per_id, n_bytes = (
        doc_stats.agg(F.max("rows"), F.sum("bytes")).fillna(0).first()
    )
    # With duplicate ids, each suffix also needs a text hash to identify which text it came from.
    texts = texts.withColumn(
        "variant", F.xxhash64("text") if max_rows_per_id > 1 else F.lit(0).cast("long")
    )
    distinct_texts = (
        texts.drop("doc_id").distinct() if max_rows_per_id > 1 else texts.drop("doc_id")
    )

    spans = _find_repeated_spans(
        distinct_texts, n_bytes, length, suffixes_per_run, fan_out
    )
    return (
        join_skewed(texts, spans, ["doc", "variant"], "left")
        .select("doc_id", "text", F.coalesce("spans", F.array()).alias("spans"))
        .mapInArrow(
            lambda batches: (
                _remove_spans(block, length) for block in iter_blocks(batches)
            ),
            "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary",
        )
    )
