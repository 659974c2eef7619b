"""Heuristic quality rules, evaluated as a short-circuit cascade of built-in expressions.

Rules are profiled on a sample and ordered by rejections per unit of runtime. Evaluation of a document stops at
its first failing rule. Rule order never affects which documents are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainloom.llm.corpus import select_texts, sanitize_text
from strainloom.llm.expressions import let, total

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Measure:
    """A named count computed from a text and its array of words."""

    name: str
    count: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Rule:
    """A quality rule that rejects a document based on a measure's value and the document's word count."""

    name: str
    measure: Measure
    rejects: Callable[[Column, Column], Column]


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must also sort their keys."""

    def keep_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            ),
        )

    return let(F.sort_array(items), keep_duplicates)


def _count_repeated_words(_: Column, words: Column, width: int = 3) -> Column:
    """Count the words covered by n-grams of length `width` that occur more than once.

    Candidates are found cheaply by sorting integers that pack an n-gram's hash in the high bits and its position in
    the low bits. Only those candidates are then compared as text.
    """

    def ngram_at(position: Column) -> list[Column]:
        return [F.get(words, position + offset) for offset in range(width)]

    def count_covered_words(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(width)),
            )
        )

    start_words = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(0)))
    packed_hashes = F.transform(
        start_words, lambda _, i: F.shiftleft(F.xxhash64(*ngram_at(i)), 32).bitwiseOR(i)
    )
    candidate_starts = F.transform(
        _filter_duplicate_keys(packed_hashes, lambda packed: F.shiftright(packed, 32)),
        lambda packed: packed.bitwiseAND(0x7FFFFFFF).cast("int"),
    )
    ngrams = F.transform(
        candidate_starts,
        lambda i: F.struct(F.concat_ws(" ", *ngram_at(i)).alias("text"), i.alias("at")),
    )
    return let(
        F.sort_array(_filter_duplicate_keys(ngrams, lambda ngram: ngram["text"])["at"]),
        count_covered_words,
    )


def _measure_duplicate_lines(
    text: Column, size_fn: Callable[[Column], Column]
) -> Column:
    """Return the reduction in size, as measured by `size_fn`, from deduplicating the non-blank lines."""
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != ""
    )
    return let(
        lines,
        lambda non_blank: size_fn(non_blank) - size_fn(F.array_distinct(non_blank)),
    )


def _dup_line_percent(text: Column, _: Column) -> Column:
    duplicate_bytes = _measure_duplicate_lines(
        text, lambda lines: F.octet_length(F.array_join(lines, ""))
    )
    return F.floor(duplicate_bytes / (F.octet_length(text) + 1) * 100)


def regex_count_measure(name: str, pattern: str) -> Measure:
    """Build a measure that counts the matches of a regular expression."""
    return Measure(name, lambda text, _: F.regexp_count(text, F.lit(pattern)))


def word_list_measure(name: str, terms: Collection[str]) -> Measure:
    """Build a measure that counts occurrences of the lowercase `terms`, ignoring case and adjacent punctuation."""

    def count_terms(text: Column, _: Column) -> Column:
        return F.size(
            F.filter(
                F.split(F.lower(text), r"\P{L}+"), lambda word: word.isin(sorted(terms))
            )
        )

    return Measure(name, count_terms)


N_WORDS = Measure("n_words", lambda _, words: F.size(words))
WORD_CHARS = Measure("word_chars", lambda _, words: F.length(F.array_join(words, "")))
N_SYMBOLS = regex_count_measure("n_symbols", "[#*$%&|<>]")
N_DUP_LINES = Measure(
    "n_dup_lines", lambda text, _: _measure_duplicate_lines(text, F.size)
)
DUP_LINE_PERCENT = Measure("dup_line_percent", _dup_line_percent)
N_REPEAT_WORDS = Measure("n_repeat_words", _count_repeated_words)

TOO_SHORT = Rule("too_short", N_WORDS, lambda count, _: count < 50)
REPETITIVE = Rule(
    "repetitive", N_REPEAT_WORDS, lambda count, n_words: 2 * count > n_words
)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "odd_word_length",
        WORD_CHARS,
        lambda count, n_words: ~count.between(3 * n_words, 12 * n_words),
    ),
    Rule("symbols", N_SYMBOLS, lambda count, n_words: 10 * count > n_words),
    Rule("repeated_lines", DUP_LINE_PERCENT, lambda percent, _: percent >= 30),
    Rule(
        "shouting",
        regex_count_measure("n_shouted", r"\p{Lu}{3,}"),
        lambda count, n_words: 3 * count > n_words,
    ),
    Rule(
        "numbers",
        regex_count_measure("n_numbers", "[0-9]+"),
        lambda count, n_words: 2 * count > n_words,
    ),
)


def word_list_rule(name: str, terms: Collection[str], per_thousand: float = 1) -> Rule:
    """Build a rule that rejects texts where the lowercase `terms` occur more than once and too frequently.

    The limit is `per_thousand` occurrences per 1,000 words. Blocklists of abusive or unwanted words depend on the
    language and use case, so `RULES` does not include one.
    """
    measure = word_list_measure(f"n_{name}", terms)
    return Rule(
        name,
        measure,
        lambda count, n_words: (count > 1) & (1000 * count > per_thousand * n_words),
    )


class RuleProfile(NamedTuple):
    """Rejection flags, document count and per-rule median runtime for sampled documents that fail the same rules."""

    rejected: Sequence[bool]
    docs: int
    nanoseconds: Sequence[float]


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 2000
) -> list[RuleProfile]:
    """Evaluate every rule on about `sample_rows` documents, timing each evaluation with the JVM clock."""
    text = F.col("text")
    words = F.col("words")
    nano_time = F.expr("bigint(reflect('java.lang.System', 'nanoTime'))")
    trials = [
        F.struct(
            nano_time.alias("start"),
            _fails_rule(rule, text, words).alias("rejected"),
            nano_time.alias("end"),
        )
        for rule in rules
    ]
    medians = [
        F.expr(f"percentile_approx(trials[{i}].end - trials[{i}].start, 0.5)")
        for i in range(len(rules))
    ]
    sample_df = select_texts(docs).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    trials_df = sample_df.withColumn("words", _extract_words(text)).select(
        F.array(*trials).alias("trials")
    )
    return [
        RuleProfile(*row)
        for row in trials_df.groupBy("trials.rejected")
        .agg(F.count("*"), F.array(*medians))
        .collect()
    ]


def order_rules(
    rules: Sequence[Rule],
    profiles: Sequence[RuleProfile],
    known: Collection[Measure] = (),
) -> list[Rule]:
    """Greedily order the rules by rejections per unit of cost, highest first.

    Each rule is scored only on the documents that pass the earlier rules, so overlapping rejections are not double
    counted. Measures in `known` are computed anyway and add no cost. Ties are broken by lowest cost, then by
    input order.
    """

    def score_rule(index: int) -> tuple[float, float]:
        total_ns = sum(
            profile.docs * profile.nanoseconds[index] for profile in profiles
        )
        cost = 1 + (0 if rules[index].measure in known else total_ns)
        return (
            sum(profile.docs for profile in profiles if profile.rejected[index]) / cost,
            -cost,
        )

    remaining, cascade = list(range(len(rules))), []
    while remaining:
        remaining.remove(best := max(remaining, key=score_rule))
        cascade.append(rules[best])
        profiles = [profile for profile in profiles if not profile.rejected[best]]
    return cascade


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, known: Collection[Measure] = ()
) -> list[Rule]:
    """Profile the rules on a sample of `docs` and return them in evaluation order."""
    return order_rules(rules, profile_rules(docs, rules), known) if rules else []


def _fails_rule(
    rule: Rule, text: Column, words: Column, value: Column | None = None
) -> Column:
    value = rule.measure.count(text, words).cast("long") if value is None else value
    return let(value, lambda count: rule.rejects(count, F.size(words).cast("long")))


def _first_failure(
    cascade: Sequence[Rule], text: Column, words: Column, known: dict[Measure, Column]
) -> Column:
    """Return the name of the first failing rule, or null. Spark short-circuits the remaining branches."""
    failed_rule = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in cascade:
        failed_rule = failed_rule.when(
            _fails_rule(rule, text, words, known.get(rule.measure)), rule.name
        )
    return failed_rule


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, report: Sequence[Measure] = ()
) -> DataFrame:
    """Return `doc_id`, the measures in `report`, `kept` and `failed_rule` for every input row.

    `failed_rule` is the first failure in the planned order, so it can vary between runs when several rules fail.
    Words are split on ASCII whitespace. A null text has no words and fails as too short. Texts are never truncated.
    A count exactly at a threshold passes unless the rule specifies otherwise. Rows with a null or duplicate `doc_id`
    are evaluated normally. Other columns are ignored, and empty input produces empty output.

    Each row's metrics come from a single generator expression. Spark cannot inline it into a downstream filter, so
    the metrics are computed only once.
    """
    cascade = plan_cascade(docs, rules, report)
    text = F.col("text")

    def compute_metrics(words: Column) -> Column:
        def build_result(counts: Column) -> Column:
            known = {measure: counts[i] for i, measure in enumerate(report)}
            report_cols = (
                count.alias(measure.name) for measure, count in known.items()
            )
            return F.struct(
                *report_cols,
                _first_failure(cascade, text, words, known).alias("failed_rule"),
            )

        return let(
            F.array(*(measure.count(text, words).cast("long") for measure in report)),
            build_result,
        )

    metrics_df = select_texts(docs).select(
        "doc_id", F.inline(F.transform(F.array(_extract_words(text)), compute_metrics))
    )
    return metrics_df.select(
        *metrics_df.columns[:-1], F.isnull("failed_rule").alias("kept"), "failed_rule"
    )


def filter_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as kept, preserving all input columns."""
    cascade = plan_cascade(docs, rules)
    failed_rule = let(
        sanitize_text(),
        lambda text: let(
            _extract_words(text), lambda words: _first_failure(cascade, text, words, {})
        ),
    )
    return docs.filter(failed_rule.isNull())
