"""Test cross-parsing language identification against greedy substring search and on held-out documents."""

import math
import random
import re

import pyarrow as pa
import pytest

from strainloom.llm.arrays import flatten_bytes
from strainloom.llm.language_id import (
    build_automaton,
    count_phrases,
    identify_languages,
    learn_languages,
)
from strainloom.llm.queries import language_predictions
from tests.comparison import collect_sorted, query_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    write_table,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "ba de ki lo mu na",
    "bb": "ba de sch ung ö eit",
    "cc": "да не ко ли мы",
}


def count_greedy_phrases(text: bytes, sample: bytes) -> int:
    n_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


def test_phrase_counts_match_greedy_substring_search():
    rng = random.Random(1)
    samples = [
        bytes(rng.choices(b"abc", k=2560)),
        b"aaaaab",
        b"",
        generate_text(1, 900, "да не ко 日 本 😀").encode(),
    ]
    texts = [
        bytes(rng.choices(b"aaabbcd", k=rng.randrange(700))) for _ in range(40)
    ] + [b"", b"a" * 3001]
    texts += [
        samples[0],
        samples[0][700:1900] * 3,
        generate_text(2, 500, "да не ли 日 本 😀").encode() + samples[3],
    ]
    phrase_counts = count_phrases(
        [build_automaton(sample) for sample in samples], *flatten_bytes(pa.array(texts))
    )
    assert phrase_counts.tolist() == [
        [count_greedy_phrases(text, sample) for sample in samples] for text in texts
    ]


def test_predictions_match_greedy_substring_search(spark):
    samples = {
        lang: generate_text(lang, 100 * n, syllables).encode()
        for n, (lang, syllables) in enumerate(SYLLABLES.items(), 1)
    }
    rows = [
        (
            n,
            f"{generate_text(n, n, SYLLABLES['aa']).title()}, 1. {generate_text(n, 60 - n, SYLLABLES['bb'])}",
        )
        for n in range(60)
    ]
    automata = {lang: build_automaton(sample) for lang, sample in samples.items()}
    for (_, text), (_, *actual) in zip(
        rows,
        collect_sorted(identify_languages(make_documents_df(spark, rows), automata)),
        strict=True,
    ):
        normalized = re.sub(r"[\W\d]+", " ", f" {text.lower()} ").encode()
        bit_costs = {
            lang: count_greedy_phrases(normalized, sample)
            * math.log2(len(sample) + 256)
            for lang, sample in samples.items()
        }
        best_lang = min(bit_costs, key=bit_costs.get)
        score = 1 / sum(
            2 ** (bit_costs[best_lang] - cost) for cost in bit_costs.values()
        )
        assert actual == [
            best_lang,
            pytest.approx(score),
            pytest.approx(bit_costs[best_lang] / len(normalized)),
        ]


def test_automaton_is_compact_for_cjk_and_size_limit_is_enforced(spark):
    rng = random.Random(1)
    sample = "".join(
        chr(0x4E00 + int(3000 ** rng.random())) for _ in range(20_000)
    ).encode()
    assert build_automaton(sample).moves.nbytes < 16 * len(sample)
    with pytest.raises(ValueError, match="too large"):
        learn_languages(
            make_documents_df(
                spark, [(1, generate_text(1, 80), "aa")], LABELLED_SCHEMA
            ),
            max_bytes=1000,
        )


def test_classifies_unseen_documents_using_full_text(spark):
    train_rows = [
        (n, generate_text(n, 80, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 8)
    ]
    train_rows += [
        (90, None, "dd"),
        (91, "123 !!", "dd"),
        (92, "unlabelled", None),
        train_rows[0],
    ]
    automata = learn_languages(
        make_documents_df(spark, train_rows, LABELLED_SCHEMA), passages=10
    )
    assert sorted(automata) == sorted(SYLLABLES)
    test_rows = [
        (n, generate_text(-n, 12, SYLLABLES[lang]).upper(), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    test_rows.append(
        (
            99,
            generate_text(1, 500, SYLLABLES["aa"])
            + " "
            + generate_text(2, 5000, SYLLABLES["bb"]),
            "bb",
        )
    )
    predictions_df = identify_languages(
        make_documents_df(spark, [row[:2] for row in test_rows]), automata
    )
    assert collect_sorted(predictions_df.select("doc_id", "lang_pred")) == [
        (doc_id, lang) for doc_id, _, lang in test_rows
    ]


def test_handles_edge_case_rows_ties_and_empty_tables(spark):
    identical_automata = dict.fromkeys(
        ("yy", "xx"), build_automaton(generate_text(1, 200).encode())
    )
    docs = make_documents_df(spark, [*make_edge_case_rows(), (1, "12 + 34 = 46")])
    predictions = identify_languages(docs, identical_automata).collect()
    assert len(predictions) == len(make_edge_case_rows()) + 1
    for row in predictions:
        assert (row.lang_pred, row.score) == (
            ("und", 0) if row.doc_id in (1, 9000, 9001, 9002) else ("xx", 0.5)
        )
    empty_automata = learn_languages(make_documents_df(spark, [], LABELLED_SCHEMA))
    assert {
        row.lang_pred for row in identify_languages(docs, empty_automata).collect()
    } == {"und"}
    assert (
        identify_languages(make_documents_df(spark, []), identical_automata).collect()
        == []
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, small_sample, tmp_path
):
    source_rows = query_rows(
        "SELECT doc_id, text, lang FROM documents ORDER BY 1", small_sample
    )
    predictions = collect_sorted(language_predictions(spark, small_sample))
    is_correct = [
        row[2] == lang for row, (_, _, lang) in zip(predictions, source_rows) if row[1]
    ]
    assert len(is_correct) > 30 and sum(is_correct) >= 0.95 * len(is_correct)
    relabelled_rows = [
        (doc_id, text, "zz" if row[1] else lang)
        for row, (doc_id, text, lang) in zip(predictions, source_rows)
    ]
    assert (
        collect_sorted(
            language_predictions(
                spark,
                write_table(tmp_path, "documents", LABELLED_SCHEMA, relabelled_rows),
            )
        )
        == predictions
    )
