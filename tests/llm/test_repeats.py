"""Tests for substring deduplication against a brute-force window index, and for k-way merging against a full sort."""

import hashlib
import math
import os
import random
import re

import numpy as np
import pytest

from strainloom.llm.loser_trees import PaddedStrings, merge_runs
from strainloom.llm.queries import repeated_bytes
from strainloom.llm.repeats import remove_repeats
from strainloom.llm.suffix_runs import HOT_SEED_HASH_BITS, AnchoredWindows, unpack_heads
from tests.comparison import sort_rows, collect_sorted, query_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text


def brute_force_repeats(rows: list[tuple], length: int) -> list[tuple]:
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window, results = {}, []
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - length + 1):
            min_rank_by_window.setdefault(data[start : start + length], rank)
    for doc_id, rank, data in docs:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank:
                repeat_mask[start : start + length] = b"\x01" * length
        spans = [match.span() for match in re.finditer(b"\x01+", repeat_mask)]
        results.append(
            (
                doc_id,
                len(data),
                sum(repeat_mask),
                spans,
                bytes(b for b, is_repeat in zip(data, repeat_mask) if not is_repeat),
            )
        )
    return sort_rows(results)


def make_sorted_runs(
    runs: list[list[bytes]], strings_cls: type[PaddedStrings] = PaddedStrings
) -> tuple:
    values = [value for run in runs for value in sorted(run)]
    matrix = np.array([list(value.ljust(12, b"\0")) for value in values], np.uint8)
    lcp_lengths = np.array(
        [len(os.path.commonprefix(pair)) for pair in zip([b"", *values], values)]
    )
    return (
        values,
        strings_cls(matrix, np.array(list(map(len, values)))),
        lcp_lengths,
        np.repeat(range(len(runs)), list(map(len, runs))),
    )


@pytest.mark.parametrize(("n_runs", "longest"), [(1, 1), (2, 900), (13, 300), (700, 3)])
def test_loser_trees_merge_in_order_with_exact_common_prefixes(n_runs, longest):
    rng = random.Random(n_runs)
    runs = [
        [
            bytes(rng.choices(b"\0a\xff", k=rng.randrange(13)))
            for _ in range(rng.randint(1, longest))
        ]
        for _ in range(n_runs)
    ]
    values, *merge_args = make_sorted_runs(runs)
    order, lcp_lengths = merge_runs(*merge_args)
    merged = [values[i] for i in order]
    assert merged == sorted(values) and sorted(order) == list(range(len(values)))
    assert lcp_lengths.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


def test_merge_skips_known_common_prefixes():
    matched_byte_counts = []

    class InstrumentedStrings(PaddedStrings):
        def compare(self, left, right, known_lcp):
            lcp, is_smaller = super().compare(left, right, known_lcp)
            matched_byte_counts.append((lcp - known_lcp).sum())
            return lcp, is_smaller

    rng = random.Random(1)
    runs = [[b"same start" + rng.randbytes(2) for _ in range(30)] for _ in range(8)]
    _, strings, input_lcp, run_ids = make_sorted_runs(runs, InstrumentedStrings)
    _, merged_lcp = merge_runs(strings, input_lcp, run_ids)
    assert (
        sum(matched_byte_counts)
        == merged_lcp.sum() - input_lcp[np.append(False, np.diff(run_ids) == 0)].sum()
    )


@pytest.mark.parametrize(
    ("length", "run_suffixes", "fan_out"),
    [(50, 1 << 18, 1024), (20, 100, 4), (7, 2000, 8)],
)
def test_overlapping_and_periodic_repeats(spark, length, run_suffixes, fan_out):
    rng = random.Random(length)
    source_texts = [generate_text(n, 25) for n in range(4)] + [
        "ab" * 60,
        "\0" * 90,
        "é日" * 30,
        "a phrase that crowds " * 2,
    ]

    def sample_excerpt() -> str:
        source = rng.choice(source_texts)
        return source[rng.randrange(20) :][: rng.randrange(120)] + generate_text(
            rng.random(), rng.randrange(3)
        )

    rows = [
        (doc_id, "".join(sample_excerpt() for _ in range(rng.randrange(6))))
        for doc_id in rng.sample(range(-99, 999), 150)
    ]
    deduplicated_df = remove_repeats(
        make_documents_df(spark, rows), length, run_suffixes, fan_out
    )
    assert collect_sorted(deduplicated_df) == brute_force_repeats(rows, length)


def test_handles_edge_case_rows(spark):
    shared_text = generate_text("shared", 30)
    rows = [
        *make_edge_case_rows(),
        (9007, shared_text),
        (9007, shared_text + "!"),
        (None, shared_text),
        (1, shared_text[:49]),
        (2, "x" * 50),
    ]
    assert collect_sorted(
        remove_repeats(make_documents_df(spark, rows))
    ) == brute_force_repeats(rows, 50)
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_duplicate_and_periodic_windows_are_shuffled_once_and_hot_seeds_are_distributed():
    def build_sorted_run(windows: AnchoredWindows, texts: list[bytes]):
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = np.cumsum([0, *map(len, texts)])
        return windows.sort(
            list(
                windows.anchored(
                    data, offsets, np.arange(len(texts)), np.zeros(len(texts))
                )
            )
        )

    baseline = AnchoredWindows(50, 12)
    skew_aware = AnchoredWindows(50, 12, np.ones(1 << HOT_SEED_HASH_BITS, bool))
    duplicate_run = build_sorted_run(baseline, [generate_text(1, 40).encode()] * 100)
    (chunk,) = baseline.deal(
        duplicate_run, np.zeros(len(duplicate_run.heads), np.int64)
    ).to_pylist()
    assert set(unpack_heads(chunk["heads"])["doc"]) == {0}
    periodic_run = build_sorted_run(baseline, [b"-" * 10_000])
    (chunk,) = baseline.deal(periodic_run, baseline.routes(periodic_run)).to_pylist()
    assert unpack_heads(chunk["heads"])["echoed"].tolist() == [True]
    variants = [
        b"%04d and then the very same forty-six bytes, again" % i for i in range(500)
    ]
    assert (
        np.unique_counts(
            baseline.routes(build_sorted_run(baseline, variants))
        ).counts.max()
        > 250
    )
    assert (
        np.unique_counts(
            skew_aware.routes(build_sorted_run(skew_aware, variants))
        ).counts.max()
        == 1
    )


def test_repeated_bytes_report_matches_reference(spark, small_sample):
    rows = query_rows("SELECT doc_id, text FROM documents", small_sample)
    deduplicated_rows = brute_force_repeats(rows, 50)
    expected = [
        (*counts, len(spans), hashlib.sha256(retained_bytes).hexdigest())
        for *counts, spans, retained_bytes in deduplicated_rows
    ]
    assert collect_sorted(repeated_bytes(spark, small_sample)) == expected
