"""Synthetic benchmark items, paraphrasing strategies and a brute-force reference for leak detection."""

import math
import random
import re
from fractions import Fraction

from tests.llm.corpora import generate_text

HAN_RANGE = "一-鿿"


def terms_of(text: str | None) -> list[str]:
    return re.findall(rf"[{HAN_RANGE}]|[^\W_{HAN_RANGE}]+", (text or "").lower())


def join_terms(terms: list[str]) -> str:
    return re.sub(f"(?<=[{HAN_RANGE}]) (?=[{HAN_RANGE}])", "", " ".join(terms))


def make_benchmark_item(
    seed: int, question_length: int, is_spaced: bool, answer_length: int
) -> tuple[str, str | None]:
    rng = random.Random(seed)
    n_terms = question_length + answer_length
    characters = [chr(0x4E00 + int(3000 ** rng.random())) for _ in range(n_terms)]
    terms = generate_text(f"item {seed}", n_terms).split() if is_spaced else characters
    return (
        join_terms(terms[:question_length]),
        join_terms(terms[question_length:]) or None,
    )


def keep_term_fraction(question: str, fraction: str, rng: random.Random) -> str:
    terms = terms_of(question)
    kept_indices = rng.sample(
        range(len(terms)), math.ceil(len(terms) * Fraction(fraction))
    )
    return join_terms(
        [term if i in kept_indices else "otherwise" for i, term in enumerate(terms)]
    )


REWORDINGS = {
    "verbatim": lambda question, answer, _: f"Q: {question}? A: {answer or ''}",
    "seven tenths": lambda question, _, rng: keep_term_fraction(question, "0.7", rng),
    "half": lambda question, _, rng: keep_term_fraction(question, "0.5", rng),
    "half with the answer": lambda question, answer, rng: f"{answer or ''}, since {keep_term_fraction(question, '0.5', rng)}",
    "filler": lambda question, *_: " um ".join(terms_of(question)),
    "excerpt": lambda question, *_: join_terms(
        terms_of(question)[3:][: 13 if " " in question else 26]
    ),
}


def subsequence_by_table(first: list, second: list) -> int:
    row = [0] * (len(second) + 1)
    for term in first:
        prev_row = row[:]
        for i, other_term in enumerate(second):
            row[i + 1] = (
                prev_row[i] + 1 if term == other_term else max(row[i], prev_row[i + 1])
            )
    return row[-1]


def is_leak(text: list[str], question: list[str], answer: list[str]) -> bool:
    """Check by brute force whether the text leaks the item under the default leak criteria."""
    length = len(question)
    window_size = math.ceil(2.5 * len(question))
    question_terms = set(question)
    ngram_size = (
        26 if 2 * len(re.findall(f"[{HAN_RANGE}]", "".join(question))) > length else 13
    )
    if any(
        f" {' '.join(question[i : i + ngram_size])} " in f" {' '.join(text)} "
        for i in range(length - ngram_size + 1)
    ):
        return True
    can_match_without_answer, answer = length >= 4 or not answer, answer or question[
        -4:
    ] * (length > 8)
    answer_offsets = [
        i for i in range(len(text)) if answer and text[i : i + len(answer)] == answer
    ]
    regions = [
        (text[max(i - window_size - 16, 0) : i + len(answer) + window_size + 16], 5)
        for i in answer_offsets
    ]
    windows = {
        (
            tuple(
                term
                for term in region[start : start + window_size]
                if term in question_terms
            ),
            min_tenths,
        )
        for region, min_tenths in regions + [(text, 7)] * can_match_without_answer
        for start in range(len(region))
    }
    return any(
        10 * subsequence_by_table(question, terms) >= min_tenths * length
        for terms, min_tenths in windows
    )


def brute_force_leaks(rows: list[tuple], items: list[tuple]) -> set[tuple]:
    """Return (doc_id, item_id) for every leak, skipping documents with too few of the question's terms to match."""
    tokenized_docs = [
        (doc_id, terms, set(terms))
        for doc_id, text in rows
        for terms in [terms_of(text)]
    ]
    return {
        (doc_id, item_id)
        for item_id, question, answer in (
            (item_id, *map(terms_of, fields)) for item_id, *fields in items
        )
        for doc_id, text, term_set in tokenized_docs
        if sum(map(term_set.__contains__, question)) >= min(len(question) / 2, 13)
        and is_leak(text, question, answer)
    }
