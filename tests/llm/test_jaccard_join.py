"""Test the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from strainloom.llm.corpus import stage
from strainloom.llm.group_join import GroupJoin
from strainloom.llm.jaccard_join import JaccardJoin
from strainloom.llm.linking import find_connected_components, with_component
from strainloom.llm.queries import jaccard_components
from strainloom.llm.shingles import find_shared_shingles, shingle_sets, text_digest
from strainloom.llm.sql import JACCARD_COMPONENTS
from tests.comparison import assert_matches_sql, sort_rows, collect_sorted
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text
from tests.llm.similar_texts import (
    brute_force_components,
    apply_random_edits,
    make_similarity_edge_cases,
    get_shingles,
    make_templated_pages,
)


@pytest.mark.parametrize(
    ("percent", "block_shingles"), [(80, 4000), (80, 1 << 17), (50, 9000)]
)
def test_components_match_brute_force_near_threshold(spark, percent, block_shingles):
    rows = make_similarity_edge_cases()
    join = JaccardJoin(
        make_documents_df(spark, rows),
        join=GroupJoin(percent, block_shingles),
        lot_bytes=50_000,
    )
    assert collect_sorted(join.components().drop("class_id")) == brute_force_components(
        rows, percent
    )


@pytest.mark.parametrize(("percent", "words"), [(80, 5), (60, 1), (100, 1)])
def test_returns_each_similar_pair_of_distinct_texts_once(spark, percent, words):
    rng = random.Random(percent)
    rows = make_similarity_edge_cases() + [
        (6000 + n, " ".join(rng.choices("abcdefghij", k=rng.randrange(12))))
        for n in range(200)
    ]
    class_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    class_shingles = sorted(
        (class_id, get_shingles(text, words))
        for text, class_id in class_id_by_text.items()
        if text
    )
    pair_sizes = (
        (left_id, right_id, len(a & b), len(a | b))
        for (left_id, a), (right_id, b) in itertools.combinations(class_shingles, 2)
    )
    expected = [
        (left_id, right_id, overlap / union)
        for left_id, right_id, overlap, union in pair_sizes
        if 100 * overlap >= percent * union
    ]
    join = JaccardJoin(
        make_documents_df(spark, rows), words, GroupJoin(percent, 20_000)
    )
    assert collect_sorted(join.pairs()) == expected
    expected_classes = sorted(
        (doc_id, class_id_by_text[text] if text else doc_id) for doc_id, text in rows
    )
    assert collect_sorted(join.classes().drop("n_shingles")) == expected_classes


@pytest.mark.parametrize("block_shingles", [4000, 1 << 17])
def test_link_counts_include_duplicates_of_similar_texts(spark, block_shingles):
    rows = [
        *make_similarity_edge_cases(),
        *make_edge_case_rows(),
        (8000, generate_text("no id", 70)),
        (8001, ""),
    ]
    rows += [(7000 + n, text) for n, (_, text) in enumerate(rows[:30] * 3)]
    doc_shingles = [
        set() if doc_id is None else get_shingles(text) for doc_id, text in rows
    ]
    link_counts = Counter()
    for (i, a), (j, b) in itertools.combinations(enumerate(doc_shingles), 2):
        if (overlap := len(a & b)) and 100 * overlap >= 80 * (
            len(a) + len(b) - overlap
        ):
            link_counts.update((i, j))
    join = JaccardJoin(
        make_documents_df(spark, rows), join=GroupJoin(80, block_shingles)
    )
    assert collect_sorted(join.link_counts()) == sort_rows(
        (doc_id, link_counts[i]) for i, (doc_id, _) in enumerate(rows)
    )


def test_shared_shingles_are_ordered_by_frequency(spark):
    texts = [generate_text(n, 30, "ba de ki") for n in range(40)]
    doc_shingles = shingle_sets(pa.array(texts), 2)
    counts = Counter(np.concatenate(doc_shingles).tolist())
    ranked_shingles = [
        sorted(
            (counts[shingle], shingle)
            for shingle in shingles.tolist()
            if counts[shingle] > 1
        )
        for shingles in doc_shingles
    ]
    docs = make_documents_df(spark, enumerate(texts * 2)).select("text", text_digest())
    actual = find_shared_shingles(
        docs, 10_000, words=2, percent=1, lot_bytes=2000
    ).collect()
    expected = sorted(
        [shingle for _, shingle in entries] for entries in ranked_shingles
    )
    assert (
        sorted(np.frombuffer(row.shared, "<u8").tolist() for row in actual) == expected
    )


@pytest.mark.parametrize("crowd", ["near copies", "template"])
def test_dense_cluster_is_grouped_to_avoid_pairwise_comparison(spark, crowd):
    rng = random.Random(1)
    group_join = GroupJoin(80, 20_000)
    texts = (
        make_templated_pages(1500, 260)
        if crowd == "template"
        else [apply_random_edits(generate_text(1, 200), 1, rng) for _ in range(1500)]
    )
    join = JaccardJoin(make_documents_df(spark, enumerate(texts)), join=group_join)
    assert 0 < join._sets.select("group").distinct().count() < 150
    components_df = find_connected_components(
        stage(group_join.first_links(join._sets, join._index))
    )
    assert components_df.count() == (0 if crowd == "template" else 1499)
    sets_df = with_component(
        join._sets.withColumnRenamed("component", "node"), components_df
    )
    assert group_join._candidate_tiles(sets_df, join._index).isEmpty()


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "ONE\n"),
        (2, "one two"),
        (3, "É a b"),
        (4, "é a b"),
        (5, ""),
        (8, generate_text("no id", 70)),
    ]
    rows += [
        (6, generate_text("another version", 70)),
        (9999, generate_text("one version", 71)),
        (7, generate_text("long", 59_000)),
    ]
    rows += [
        (20, generate_text("bridge", 84)),
        (None, generate_text("bridge", 100)),
        (21, generate_text("bridge", 120)),
    ]
    components_df = JaccardJoin(make_documents_df(spark, rows)).components()
    assert collect_sorted(components_df.drop("class_id")) == brute_force_components(
        rows, 80
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_table_and_blank_texts(spark, rows):
    join = JaccardJoin(make_documents_df(spark, rows))
    assert collect_sorted(join.components()) == [
        (doc_id, 0, doc_id, doc_id) for doc_id, _ in rows
    ]
    assert collect_sorted(join.link_counts()) == [(doc_id, 0) for doc_id, _ in rows]


def test_report_matches_reference_sql(spark, small_sample):
    assert (
        assert_matches_sql(
            jaccard_components(spark, small_sample), JACCARD_COMPONENTS, small_sample
        )
        > 0
    )
