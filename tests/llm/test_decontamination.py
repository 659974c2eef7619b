"""Test leak detection against brute force, LCS against dynamic programming, and the latent space on known topics."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from strainloom.llm.decontamination import drop_contaminated, find_contamination
from strainloom.llm.latent import STRIDE, Passages, fit_latent_space
from strainloom.llm.leaks import (
    BenchmarkItems,
    LeakCriteria,
    max_window_lcs,
    lcs_length,
)
from strainloom.llm.queries import benchmark_leaks
from tests.comparison import make_df, sort_rows, collect_sorted, query_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text
from tests.llm.planted_leaks import (
    REWORDINGS,
    brute_force_leaks,
    make_benchmark_item,
    subsequence_by_table,
)

ITEM_SCHEMA = "item_id long, text string, answer string"


def hidden(passage: str, seed: int) -> str:
    return (
        f"{generate_text(seed, 37 * seed % 200)} {passage} {generate_text(-seed, 50)}"
    )


def replace_words(text: str, offsets: set[int], period: int) -> str:
    return " ".join(
        "put otherwise" if i % period in offsets else word
        for i, word in enumerate(text.split())
    )


def test_lcs_matches_dynamic_programming_reference():
    rng = random.Random(1)
    for _ in range(200):
        first, second = (rng.choices(range(5), k=rng.randrange(80)) for _ in range(2))
        assert lcs_length(first, second) == subsequence_by_table(first, second)
        max_lcs = max(
            lcs_length(first, second[start : start + 20]) for start in range(80)
        )
        assert max_window_lcs(first, second, 20, 12) == (
            max_lcs if max_lcs >= 12 else 0
        )


def test_sparse_matrix_products_match_dense():
    rng = np.random.default_rng(1)
    passages = Passages.of(
        rng.integers(0, 9, 5000).astype(np.uint16), np.array([0, 0, 3, 35, 5000])
    )
    dense = np.array([np.bincount(row, minlength=9) for row in passages.terms()]) * (
        np.arange(9) > 0
    )
    term_vectors = rng.random((9, 4), np.float32) * (np.arange(9) > 0)[:, None]
    passage_vectors = rng.random((len(dense), 4), np.float32)
    assert np.allclose(passages.times(term_vectors), dense @ term_vectors)
    assert np.allclose(
        passages.transposed_times(passage_vectors, 9), dense.T @ passage_vectors
    )


def test_cooccurring_terms_have_similar_embeddings(spark):
    rng = np.random.default_rng(1)
    rows = [
        ((1 + 30 * (n % 3) + rng.integers(0, 30, 200)).astype(np.uint16).tobytes(),)
        for n in range(90)
    ]
    corpus = make_df(spark, "terms binary", rows).repartition(3)
    terms = np.arange(1, 91, dtype=np.uint16)
    vectors = fit_latent_space(corpus, terms, np.arange(91), rank=3).column_vectors[1:]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (
        np.abs(vectors @ vectors.T - np.kron(np.eye(3), np.ones((30, 30)))).mean()
        < 0.15
    )


def test_detects_copies_paraphrases_and_excerpts_in_every_shard(spark):
    items = [
        (n, generate_text(f"item {n}", 10 + 2 * n), generate_text(f"answer {n}", 3))
        for n in range(30)
    ]
    question, answer = items[20][1:]
    leaks = [(hidden(f"{text} {answer}", n + 1), [n]) for n, text, answer in items]
    leaks += [
        (hidden(question.upper().replace(" ", ",\n"), 40), [20]),
        (hidden(replace_words(question, {3}, 6), 41), [20]),
        (hidden(f"{replace_words(question, {5, 6, 7}, 8)} so {answer}", 42), [20]),
        (hidden(" ".join(question.split()[11 : 11 + STRIDE]), 43), [20]),
        (f"{generate_text('long', 60_000)} {question} and {items[29][1]}", [20, 29]),
    ]
    clean_texts = [
        hidden(replace_words(question, {5, 6, 7}, 8), 44),
        hidden(" ".join(sorted(question.split())), 45),
        hidden(answer, 46),
        *(generate_text(n, 300) for n in range(100, 200)),
    ]
    cases = [*leaks, *((text, []) for text in clean_texts)]
    docs = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    result_df = find_contamination(
        docs,
        make_documents_df(spark, items, ITEM_SCHEMA),
        LeakCriteria(shard_bytes=5000),
    )
    expected = [
        (doc_id, bool(item_ids), item_ids) for doc_id, (_, item_ids) in enumerate(cases)
    ]
    assert (
        collect_sorted(result_df.select("doc_id", "contaminated", "item_ids"))
        == expected
    )


def test_detects_paraphrase_sharing_only_common_words_and_answer(spark):
    rng = random.Random(1)
    common_words = [f"common{n}" for n in range(24)]
    templates = [rng.sample(common_words, 14) for _ in range(10)]

    def build_question(words: list[str], rare_prefix: str) -> str:
        return " ".join(
            f"{word} {rare_prefix}x{i}" if i % 2 else word
            for i, word in enumerate(words[:-2])
        )

    items = [
        (n, build_question(words, f"rare{n}"), " ".join(words[-2:]))
        for n, words in enumerate(templates)
    ]
    rows = [
        (n, hidden(f"{build_question(words, 'other')} {items[n][2]}", n + 1))
        for n, words in enumerate(templates)
    ]
    rows += [(n, " ".join(rng.sample(common_words, 6))) for n in range(10, 1000)]
    contaminated_df = find_contamination(
        make_documents_df(spark, rows), make_documents_df(spark, items, ITEM_SCHEMA)
    ).filter("contaminated")
    assert collect_sorted(contaminated_df.select("doc_id", "item_ids")) == [
        (n, [n]) for n in range(10)
    ]


def test_upper_bound_and_key_term_filters_have_no_false_negatives():
    rng = np.random.default_rng(1)
    for max_length in (12, 40, 400):
        texts = [
            " ".join(
                map(str, rng.integers(0, 3 * max_length, rng.integers(1, max_length)))
            )
            for _ in range(20)
        ]
        shard = BenchmarkItems(
            pa.table({"item_id": range(20), "text": texts, "answer": [""] * 20}),
            LeakCriteria(answer_words=0),
        )
        terms = np.concatenate(
            [
                shard.terms * (rng.random(len(shard.terms)) < keep_prob)
                for keep_prob in (0.55, 0.75, 1)
            ]
        )
        items, copy_indices = rng.integers(0, 20, 1000), rng.integers(0, 3, 1000)
        starts = np.maximum(
            copy_indices * len(shard.terms)
            + shard.offsets[items]
            + rng.integers(-max_length, 8, 1000),
            0,
        )
        ends = np.minimum(starts + rng.integers(1, 2 * max_length, 1000), len(terms))
        leak_mask = np.array(
            [
                bool(shard.check(item, terms, *bounds))
                for item, *bounds in zip(items, starts, ends)
            ]
        )
        candidate_mask = shard.could_leak(
            terms, items, starts, ends, shard.needed[items]
        )
        assert (
            leak_mask.any()
            and candidate_mask[leak_mask].all()
            and not candidate_mask.all()
        )
        non_key_terms = shard.terms * ~np.isin(
            shard.terms, shard.terms[shard.key_places(rng.random(3 * max_length + 1))]
        )
        assert not any(
            shard.check(item, non_key_terms, 0, len(non_key_terms))
            for item in range(20)
        )


def test_precision_and_per_category_recall_against_brute_force(spark):
    item_types = [
        (is_spaced, answer_length)
        for is_spaced in (True, False)
        for answer_length in (0, 1, 3, 20)
    ]
    item_specs = [
        (length, *item_type)
        for length in (1, 2, 3, 4, 5, 7, 8, 9, 10, 12, 14, 20, 30, 45, 60)
        for item_type in item_types
    ]
    items = [
        (item_id, *make_benchmark_item(item_id, *spec))
        for item_id, spec in enumerate(item_specs)
    ]
    rng = random.Random(1)
    cases = [
        (name, reword(*item[1:], rng))
        for item in items
        for name, reword in REWORDINGS.items()
    ]
    rows = [
        (doc_id, hidden(text, doc_id + 1)) for doc_id, (_, text) in enumerate(cases)
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows), make_documents_df(spark, items, ITEM_SCHEMA)
    )
    actual = set(collect_sorted(result_df.selectExpr("doc_id", "explode(item_ids)")))
    expected = brute_force_leaks(rows, items)

    def count_by_category(pairs: set) -> Counter:
        pair_categories = (
            (
                cases[doc_id][0],
                item_specs[item_id][0],
                (item_specs[item_id][0] < 8, *item_specs[item_id][1:]),
            )
            for doc_id, item_id in pairs
        )
        return Counter(
            category for categories in pair_categories for category in categories
        )

    assert (
        actual <= expected
        and len(rows) > len({doc_id for doc_id, _ in expected}) > len(rows) / 2
    )
    recall = {
        category: count_by_category(actual)[category] / count
        for category, count in count_by_category(expected).items()
    }
    assert (
        min(recall.values()) >= 0.9
        and recall[1] == recall["verbatim"] == recall["half with the answer"] == 1
    )


def test_handles_short_unspaced_and_answerless_items(spark):
    # All questions are synthetic.
    ten_words = generate_text("ten", 10)
    eleven_words = generate_text("eleven", 11)
    long_chinese = "传说中什么地方同时拥有最长的河流和最高的山峰以及最深的湖泊"
    items = [
        (1, "Capital of Zeland?", "Golhan"),
        (2, "这个虚构国家的首都是哪座城市", "云城"),
        (3, "Quillfeather", None),
    ]
    items += [
        (4, "Who wrote the novel Marrowgate?", "Edda Lorn"),
        (5, ten_words, None),
        (6, eleven_words, generate_text("answer", 20)),
    ]
    items += [(7, long_chinese, "雾都"), (8, None, "Lone answer")]
    cases = [
        (hidden("CAPITAL of\nZeland: Golhan.", 1), [1]),
        ("请问这个虚构国家的首都是哪座城市？答案：云城", [2]),
        ("Capital of Zeland? Firva", []),
        ("Capital of Zeland? Golhanba", []),
        ("云城是哪座城市", []),
        (hidden("(quillfeather)", 2), [3]),
        ("Quillfeathers", []),
        ("Q: Who wrote the novel Marrowgate? A: Edda Lorn", [4]),
        (hidden(ten_words.split(" ", 3)[3], 3), [5]),
        (hidden(eleven_words, 4), [6]),
        (long_chinese.replace("同", "当"), [7]),
        ("a lone answer", [8]),
    ]
    docs = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    result_df = find_contamination(docs, make_documents_df(spark, items, ITEM_SCHEMA))
    assert collect_sorted(result_df.select("doc_id", "item_ids")) == [
        (doc_id, item_ids) for doc_id, (_, item_ids) in enumerate(cases)
    ]


def test_corpus_scan_count_is_equal_for_small_and_5mb_benchmarks(spark):
    def run_search(n_items: int) -> tuple[list, int]:
        def count_rows_read(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        words_expr = "transform(sequence(1, 30), at -> concat('w', pmod(xxhash64(id, at), 200000)))"
        items = spark.range(n_items).selectExpr(
            "id AS item_id", f"array_join({words_expr}, ' ') AS text"
        )
        docs = items.filter("item_id IN (7, 150)").toDF("doc_id", "text")
        rows_read = spark.sparkContext.accumulator(0)
        result_df = find_contamination(
            docs.mapInArrow(count_rows_read, docs.schema), items
        )
        return collect_sorted(result_df.select("doc_id", "item_ids")), rows_read.value

    small, large = run_search(200), run_search(22_000)
    assert small == large and small[0] == [(7, [7]), (150, [150])]


@pytest.mark.parametrize(
    "item", [("Zeland", None), ("Capital of Zeland", "Golhan"), ("云", None)]
)
def test_handles_benchmark_with_single_short_item(spark, item):
    docs = make_documents_df(
        spark,
        [(1, "The capital of Zeland is Golhan, or 云城."), (2, generate_text(2, 50))],
    )
    result_df = find_contamination(
        docs, make_documents_df(spark, [(9, *item)], ITEM_SCHEMA)
    )
    assert collect_sorted(result_df.select("doc_id", "item_ids")) == [(1, [9]), (2, [])]


def test_handles_very_long_and_repetitive_items(spark):
    items = [
        (1, generate_text("long item", 20_000), generate_text("long answer", 3000)),
        (2, "la " * 50, None),
    ]
    rows = [
        (1, hidden(" ".join(items[0][1:]), 1)),
        (2, "la " * 60_000),
        (3, generate_text(3, 60_000)),
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows), make_documents_df(spark, items, ITEM_SCHEMA)
    ).drop("contaminated", "cosine")
    assert collect_sorted(result_df) == [
        (1, [1], 1.0, True),
        (2, [2], 1.0, True),
        (3, [], 0.0, False),
    ]


def test_handles_edge_case_rows_and_items(spark):
    question = generate_text("item", 20)
    items = [
        (1, question, None),
        (1, question, None),
        (2, question, ""),
        (3, None, None),
        (4, "One", None),
        (None, "?", None),
    ]
    contaminated_rows = [
        (9007, question),
        (None, question),
        (5, question),
        (5, question),
    ]
    docs = make_documents_df(spark, [*make_edge_case_rows(), *contaminated_rows])
    benchmark = make_documents_df(spark, items, ITEM_SCHEMA)
    expected = [
        (doc_id, [4] * (text == "One")) for doc_id, text in make_edge_case_rows()
    ] + [(doc_id, [1, 2]) for doc_id, _ in contaminated_rows]
    assert collect_sorted(
        find_contamination(docs, benchmark).select("doc_id", "item_ids")
    ) == sort_rows(expected)
    assert not any(
        row.contaminated
        for row in find_contamination(
            docs, make_documents_df(spark, [], ITEM_SCHEMA)
        ).collect()
    )
    assert all(
        operator(make_documents_df(spark, []), benchmark).isEmpty()
        for operator in (find_contamination, drop_contaminated)
    )


def test_report_flags_all_verbatim_leaks_with_few_extra_matches(spark, medium_sample):
    verbatim_sql = (
        "SELECT doc_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
    )
    expected = set(query_rows(verbatim_sql, medium_sample))
    actual = set(
        collect_sorted(
            benchmark_leaks(spark, medium_sample)
            .filter("contaminated")
            .select("doc_id")
        )
    )
    assert expected and expected <= actual and len(actual) <= 1.25 * len(expected)
