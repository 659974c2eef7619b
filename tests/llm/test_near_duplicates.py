"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from strainloom.llm.linking import find_connected_components
from strainloom.llm.minhash import LshForest
from strainloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.comparison import make_df, collect_sorted
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text
from tests.llm.similar_texts import (
    brute_force_components,
    make_similarity_edge_cases,
    make_templated_pages,
)


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    return [
        (doc_id, size, component, doc_id == component)
        for doc_id, size, component in brute_force_components(rows, 75)
    ]


def test_star_chain_and_dense_clusters_at_similarity_threshold(spark):
    rows = make_similarity_edge_cases()
    assert collect_sorted(
        find_near_duplicates(make_documents_df(spark, rows), block_shingles=6000)
    ) == brute_force_near_duplicates(rows)


@pytest.mark.parametrize("values", [30, 10**9])
def test_templated_pages_just_below_similarity_threshold(spark, values):
    rows = list(enumerate(make_templated_pages(400, 200, values)))
    assert collect_sorted(
        find_near_duplicates(make_documents_df(spark, rows))
    ) == brute_force_near_duplicates(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicates(make_documents_df(spark, [])).collect()
        == drop_near_duplicates(make_documents_df(spark, [])).collect()
        == []
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "ONE\n"),
        (2, "one two"),
        (3, "É a b"),
        (4, "é a b"),
        (5, ""),
        (6, generate_text("another version", 70)),
        (9999, generate_text("one version", 71)),
        (7, generate_text("long", 59_000)),
        (8, generate_text("no id", 70)),
    ]
    assert collect_sorted(
        find_near_duplicates(make_documents_df(spark, rows))
    ) == brute_force_near_duplicates(rows)


def test_lsh_forest_splits_oversized_regions_at_greater_depth():
    heads = np.array([1, 1, 2, 2, 2, 2, 3])
    tails = np.array([0, 0, 1 << 48, 1 << 48, 2 << 48, 2 << 48 | 5, 0])
    neighbours, depths, centres = LshForest(region_size=2).neighbours(
        heads, tails, np.arange(7)
    )
    assert neighbours.tolist() == [1, 1, 3, 5, 5, 5, 6]
    assert depths.tolist() == [4, 0, 5, 4, 5, 0, 0]
    assert centres.tolist() == [1, 1, 5, 5, 5, 5, 6]


def test_connected_components_span_multiple_edge_groups(spark):
    path = random.Random(1).sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((node, 1200) for node in range(1000, 1200))]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in range(1001, 1201)
    ]
    assert (
        collect_sorted(
            find_connected_components(
                make_df(spark, "one long, other long", edges), group_links=100
            )
        )
        == expected
    )
