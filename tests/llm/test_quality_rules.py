"""Tests for quality metrics against a Python reference, and for rule ordering and short-circuiting."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strainloom.llm.quality import (
    RULES,
    TOO_SHORT,
    WORD_PATTERN,
    Measure,
    RuleProfile,
    Rule,
    filter_quality,
    evaluate_quality,
    order_rules,
    plan_cascade,
    word_list_rule,
)
from strainloom.llm.queries import quality_verdicts
from tests.comparison import sort_rows, physical_plan, collect_sorted, query_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
    write_table,
)

STRICT_RULES = (
    *RULES,
    word_list_rule("abusive", ["idiot", "moron", "stupid", "trash"]),
)


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def make_letter_rule(letter: str, cost_factor: int = 1) -> Rule:
    """Build a rule that rejects texts containing `letter`, with an evaluation cost that scales with `cost_factor`."""
    measure = Measure(
        letter,
        lambda text, _: F.regexp_count(F.repeat(text, cost_factor), F.lit(letter)),
    )
    return Rule(letter, measure, lambda count, _: count > 0)


def test_quality_metrics_match_reference(spark, tmp_path):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A\n", "a\n", "\n", " \r\n", "#😀 ", "\xa0", "<\t"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(120))))
        for doc_id in range(200)
    ] + make_edge_case_rows()
    quality_df = quality_verdicts(
        spark, write_table(tmp_path, "documents", "doc_id long, text string", rows)
    )
    actual = collect_sorted(quality_df)
    assert [row[:7] for row in actual] == sort_rows(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )
    assert not any(base_failed and kept for *_, base_failed, kept in actual)
    assert not re.search("Python|Pandas|Arrow", physical_plan(quality_df))


def test_each_rule_rejects_matching_low_quality_text(spark):
    # Synthetic text, deliberately degraded to trigger each rule.
    words = generate_text(1, 100).split()
    text_by_rule = {
        "too_short": " ".join(words[:49]),
        "repetitive": " ".join(words[:40] * 2),
        "odd_word_length": " ".join(word * 4 for word in words),
        "symbols": " | ".join(word * 2 for word in words),
        "repeated_lines": "".join(
            f"{word}\nsubscribe\n" for word in dict.fromkeys(words)
        ),
        "shouting": " ".join(words).upper(),
        "numbers": " ".join(f"{word}{i}" for i, word in enumerate(words)),
        "abusive": " ".join([*words, "Stupid", "moron!"]),
    }
    rows = list(
        enumerate(
            [*text_by_rule.values(), " ".join(words[:50]), " ".join([*words, "trash"])]
        )
    )
    for rules in (STRICT_RULES, STRICT_RULES[::-1]):
        quality_df = evaluate_quality(make_documents_df(spark, rows), rules)
        assert [row[1:] for row in collect_sorted(quality_df)] == [
            (False, name) for name in text_by_rule
        ] + [(True, None)] * 2


def test_abusive_rule_uses_term_density_across_document_lengths(spark):
    # The abusive text is synthetic test data.
    cases = [
        (100, 1, None),
        (100, 4, "abusive"),
        (5000, 5, None),
        (5000, 6, "abusive"),
        (25_000, 50, "abusive"),
    ]
    rows = [
        (n, generate_text(n, n_words) + " Idiot!" * n_insults)
        for n, (n_words, n_insults, _) in enumerate(cases)
    ]
    quality_df = evaluate_quality(make_documents_df(spark, rows), STRICT_RULES).select(
        "doc_id", "failed_rule"
    )
    assert collect_sorted(quality_df) == [
        (n, failed_rule) for n, (*_, failed_rule) in enumerate(cases)
    ]


def test_no_word_blocklist_is_applied_by_default(spark):
    text = f"The council collects trash weekly. {generate_text(1, 100)} Trash bins are provided."
    assert filter_quality(make_documents_df(spark, [(1, text)])).count() == 1


@pytest.mark.parametrize("condition", ["kept", "NOT base_failed", "n_repeat_words > 0"])
def test_downstream_filter_does_not_recompute_metrics(spark, tmp_path, condition):
    data_dir = write_table(
        tmp_path,
        "documents",
        "doc_id long, text string",
        [(1, generate_text(1, 60_000)), (2, None)],
    )
    quality_df = quality_verdicts(spark, data_dir).where(condition)
    assert physical_plan(quality_df).count(WORD_PATTERN) == 1 and [
        row.doc_id for row in quality_df.collect()
    ] == [1]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [make_letter_rule(letter) for letter in "dcba"]
    costs = [100, 1, 2, 1]
    doc_counts = {"ab": 50, "c": 10, "d": 30, "": 10}
    profiles = [
        RuleProfile([rule.name in text for rule in rules], n_docs, costs)
        for text, n_docs in doc_counts.items()
    ]
    assert [rule.name for rule in order_rules(rules, profiles)] == ["a", "c", "d", "b"]
    assert order_rules(rules, profiles, known=[rules[0].measure])[0].name == "d"


def test_slow_rule_runs_last_despite_higher_rejection_rate(spark):
    docs_df = make_documents_df(
        spark, enumerate(["s---"] * 50 + ["f---"] * 20 + ["----"] * 30)
    )
    assert [
        rule.name
        for rule in plan_cascade(
            docs_df, [make_letter_rule("s", 20_000), make_letter_rule("f")]
        )
    ] == ["f", "s"]


def test_cascade_short_circuits_on_first_failed_rule(spark, monkeypatch):
    raising_measure = Measure(
        "fragile",
        lambda _, words: F.when(F.size(words) < 50, F.raise_error("reached")).otherwise(
            0
        ),
    )
    cascade = [TOO_SHORT, Rule("fragile", raising_measure, lambda count, _: count > 0)]
    monkeypatch.setattr("strainloom.llm.quality.plan_cascade", lambda *_: cascade)
    docs_df = make_documents_df(spark, [(1, "short"), (2, generate_text(2, 60))])
    assert [row.doc_id for row in filter_quality(docs_df, cascade).collect()] == [2]


def test_filter_preserves_columns_and_handles_empty_input(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    filtered_df = filter_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted(filtered_df)] == [
        None,
        9004,
        9006,
        9006,
        9007,
        9007,
    ]
    assert (
        filter_quality(make_documents_df(spark, [])).collect()
        == evaluate_quality(make_documents_df(spark, [])).collect()
        == []
    )


def test_accuracy_on_labelled_sample(spark, medium_sample):
    results = {
        row.doc_id: row for row in quality_verdicts(spark, medium_sample).collect()
    }
    labels = query_rows("SELECT doc_id, quality, toxic FROM labels", medium_sample)
    clean_passed = [
        results[doc_id].kept
        for doc_id, is_high_quality, is_toxic in labels
        if is_high_quality and not is_toxic and not results[doc_id].base_failed
    ]
    low_quality_passed = [
        results[doc_id].kept
        for doc_id, is_high_quality, _ in labels
        if not is_high_quality
    ]
    assert sum(clean_passed) >= 0.99 * len(clean_passed) and sum(
        low_quality_passed
    ) <= 0.05 * len(low_quality_passed)
