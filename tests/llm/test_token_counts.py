"""Tests for prefix token counts against encoding each prefix with the reference tokenizer."""

import random
import string

import pyarrow as pa
import pytest

from strainloom.llm.queries import token_counts
from strainloom.llm.token_counts import (
    count_tokens,
    max_prefix_length,
    prefix_token_counts,
)
from tests.comparison import sort_rows, collect_sorted, query_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

FRAGMENTS = [
    "the",
    "inter",
    "nation",
    "al",
    "s",
    " ",
    "   ",
    "▁",
    "\n",
    "12",
    "é",
    "日本",
    "🦜",
    "\x00",
    "<s>",
    "==",
    "-",
]


@pytest.mark.parametrize("n_texts", [3, 1500])
def test_prefix_counts_match_reference_tokenizer(counter, piece_library, n_texts):
    rng = random.Random(n_texts)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) for _ in range(n_texts)
    ]
    texts += [
        "a" * 150,
        " " * 150 + "x",
        "".join(rng.choices(string.ascii_lowercase, k=300)),
    ]
    counts, offsets = counter.prefix_counts(pa.array(texts))
    for i, text in enumerate(texts):
        expected = [
            len(piece_library.encode(text[:end])) for end in range(len(text) + 1)
        ]
        assert counts[offsets[i] : offsets[i + 1]].tolist() == expected, text


@pytest.mark.parametrize("budget", [0, 1, 7])
def test_truncation_keeps_longest_prefix_within_token_budget(
    spark, counter, piece_library, budget
):
    rows = [
        (1, "internationalization of everything"),
        (2, generate_text(2, 12)),
        (3, "🦜🦜🦜"),
        (4, ""),
    ]
    expected = [
        (
            doc_id,
            max(
                text[:end]
                for end in range(len(text) + 1)
                if len(piece_library.encode(text[:end])) <= budget
            ),
        )
        for doc_id, text in rows
    ]
    docs_df = make_documents_df(spark, rows)
    assert (
        collect_sorted(
            count_tokens(docs_df, counter, budget, truncate=True).select(
                "doc_id", "text"
            )
        )
        == expected
    )
    prefix_lengths_df = prefix_token_counts(docs_df, counter).select(
        "doc_id", max_prefix_length("prefix_tokens", budget)
    )
    assert collect_sorted(prefix_lengths_df) == [
        (doc_id, len(text)) for doc_id, text in expected
    ]


def test_counts_tokens_for_edge_case_rows(spark, counter, piece_library):
    rows = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    counts_df = count_tokens(
        make_documents_df(spark, make_edge_case_rows()), counter, 100
    ).select("doc_id", "n_bytes", "n_tokens")
    assert collect_sorted(counts_df) == sort_rows(
        (doc_id, len(text.encode()), len(piece_library.encode(text)))
        for doc_id, text in rows
    )
    assert count_tokens(make_documents_df(spark, []), counter, 100).collect() == []


def test_report_flags_documents_over_token_limit(spark, small_sample, piece_library):
    rows = query_rows("SELECT doc_id, text FROM documents ORDER BY 1", small_sample)
    expected = [
        (doc_id, n_tokens := len(piece_library.encode(text)), n_tokens > 4096)
        for doc_id, text in rows
    ]
    assert (
        collect_sorted(
            token_counts(spark, small_sample).select("doc_id", "n_tokens", "over_limit")
        )
        == expected
    )
