"""Tests for PII redaction against Python regexes and worked examples. All addresses and numbers are fictitious."""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest

from strainloom.llm.privacy import (
    DisclosureThresholds,
    find_personal_data,
    mask_personal_data,
)
from strainloom.llm.queries import personal_data
from tests.comparison import sort_rows, physical_plan, collect_sorted
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    write_table,
)


def passes_luhn(match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    return (
        14 <= len(digits) <= 19
        and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= sum(map(str.isdigit, match)) <= 15,
    ),
}


def redact_with_reference_patterns(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), priority, match.end(), kind)
        for priority, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = [sum(span[3] == kind for span in spans) for kind in REFERENCE_PATTERNS]
    return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_detected_entities_match_reference_patterns(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "a@b.example",
        "_x",
        "@",
        ".",
        "1.2.",
        "255",
        "0000000000007",
        "256",
        "+1",
        " ",
        "-",
        "😀",
        "\n",
    ]
    fragments += ["4111 1111 1111 1111", "+1 (202) 555-0147", "10.0.0.1"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(14))))
        for doc_id in range(1500)
    ]
    rows += [
        *make_edge_case_rows(),
        (-1, "1" * 9000),
        (-2, "1 " * 50_000),
        (-3, "x@y" + ".z" * 50_000),
        (-4, "é a@b.c " * 4000),
    ]
    pii_df = personal_data(
        spark, write_table(tmp_path, "documents", "doc_id long, text string", rows)
    )
    assert collect_sorted(pii_df.drop("spans")) == sort_rows(
        (doc_id, *redact_with_reference_patterns(text)) for doc_id, text in rows
    )
    assert not re.search("Python|Pandas|Arrow", physical_plan(pii_df))


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_quasi_identifiers_are_generalised_or_removed(spark, max_broadcast):
    rows = [(n, f"write to {generate_text(n, 20)}") for n in range(300)]
    rows += [
        (300 + n, f"a{n} write b{n} Quillfeather c{n} Marrow d{n} QF@mail.example e{n}")
        for n in range(4)
    ]
    rows += [(400, "😀 The Marrow inn.")]
    rows += [
        (500 + n, f"Copies say lone@mail.example {generate_text('passage', 40)} {n}")
        for n in range(5)
    ]
    thresholds = DisclosureThresholds(max_broadcast=max_broadcast)
    actual = {
        row.doc_id: row
        for row in find_personal_data(
            make_documents_df(spark, rows), thresholds
        ).collect()
    }
    assert actual[300].text == "a0 write b0  c0 [NAME] d0 [EMAIL] e0"
    assert actual[300].spans == [
        (12, 24, "removed"),
        (28, 34, "generalised"),
        (38, 53, "email"),
    ]
    assert actual[400].text == "😀 The [NAME] inn."
    assert actual[500].text == f"Copies say [EMAIL] {generate_text('passage', 40)} 0"
    assert all(
        actual[doc_id].text == text and not actual[doc_id].spans
        for doc_id, text in rows[:300]
    )


def test_masks_name_in_frequently_repeated_signature(spark):
    # The signature is fictitious.
    rows = [
        (n, f"{generate_text(n, 30)}. Contact Jane Quillfeather at qf@mail.example")
        for n in range(100)
    ]
    rows += [
        (100 + n, f"Contact Jane at noon. {generate_text(n, 30)}") for n in range(100)
    ]
    rows += [(200 + n, f"The Quillfeather inn, page {n}") for n in range(100)]
    actual = {
        row.doc_id: row.text
        for row in find_personal_data(make_documents_df(spark, rows)).collect()
    }
    assert all(
        actual[n] == f"{generate_text(n, 30)}. Contact Jane [NAME] at [EMAIL]"
        for n in range(100)
    )
    assert all(actual[doc_id] == text for doc_id, text in rows[100:200])
    assert actual[200] == "The [NAME] inn, page 0"


def test_masks_overlapping_spans_and_preserves_other_data(spark):
    rows = [
        (1, "\ufeffé 1.2.3.4@a.example, +1 202.555.0.147."),
        (2, "+3056 9309 0259 04"),
        (3, "😀 a@b.c, " * 3000),
    ]
    docs_df = make_documents_df(spark, [*rows, *make_edge_case_rows()])
    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    expected = [
        (1, "\ufeffé [EMAIL], [PHONE]."),
        (2, "[PHONE]"),
        (3, "😀 [EMAIL], " * 3000),
        *make_edge_case_rows(),
    ]
    assert collect_sorted(masked_df.select("doc_id", "text", "spans")) == sort_rows(
        (*row, "extra") for row in expected
    )


def compute_disclosure_scores(
    texts: set[str], thresholds: DisclosureThresholds
) -> dict[str, float]:
    """Return each term's maximum disclosure score across email addresses, using co-occurrence counts."""
    docs_by_term = defaultdict(set)
    docs_by_entity = defaultdict(set)
    cooccurrences = defaultdict(set)
    for text in texts:
        for word in re.finditer(r"\w+", text):
            docs_by_term[word[0]].add(text)
            for entity in re.finditer(REFERENCE_PATTERNS["email"][0], text):
                docs_by_entity[entity[0]].add(text)
                if (
                    0 < entity.start() - word.start() < thresholds.window
                    or 0 < word.end() - entity.end() < thresholds.window
                ):
                    cooccurrences[word[0], entity[0]].add(text)
    max_scores = defaultdict(float)
    for (term, entity), shared_docs in cooccurrences.items():
        if len(shared_docs) >= thresholds.min_evidence:
            information_content = math.log(
                (len(texts) + 1) / len(docs_by_entity[entity])
            )
            max_scores[term] = max(
                max_scores[term],
                1
                + math.log(len(shared_docs) / len(docs_by_term[term]))
                / information_content,
            )
    return max_scores


def test_masked_terms_match_reference_disclosure_scores(spark):
    rng = random.Random(1)
    thresholds = DisclosureThresholds(generalise_at=0.7, remove_at=0.9, window=30)

    def text(seed: int) -> str:
        person_id = rng.randrange(30)
        mentioned_id = int(30 ** rng.random())
        contact = (
            f"name{person_id} {generate_text(-seed, rng.randrange(6))} p{person_id}@mail.example "
            * (seed % 2)
        )
        return f"{generate_text(seed, 8)} {contact}{generate_text(f'after {seed}', rng.randrange(9))} name{mentioned_id}"

    rows = list(enumerate([*map(text, range(500))] * 2))
    scores, expected = (
        compute_disclosure_scores({text for _, text in rows}, thresholds),
        [],
    )
    for doc_id, text in rows:
        words = (
            word
            for word in re.finditer(r"(?<!\S)\w+(?!\S)", text)
            if scores[word[0]] >= thresholds.generalise_at
        )
        expected += [
            (
                doc_id,
                *word.span(),
                "generalised" if scores[word[0]] < 0.9 else "removed",
            )
            for word in words
        ]
    spans_df = find_personal_data(
        make_documents_df(spark, rows), thresholds
    ).selectExpr("doc_id", "inline(spans)")
    assert (
        collect_sorted(spans_df.where("kind <> 'email'")) == expected
        and len({row[-1] for row in expected}) == 2
    )


def test_masks_name_in_unsegmented_cjk_text(spark):
    def generate_filler(seed: int) -> str:
        return "".join(random.Random(str(seed)).choices("的一是在不了有和人这", k=12))

    # The name is fictitious.
    rows = [
        (n, f"{generate_filler(n)}羽翎笙{generate_filler(-n)}qf@mail.example")
        for n in range(1, 19)
    ]
    rows += [(n, generate_filler(n) + generate_filler(-n)) for n in range(100, 900)] + [
        (0, "😀昨天羽翎笙来过")
    ]
    actual = dict(
        collect_sorted(
            mask_personal_data(make_documents_df(spark, rows)).select("doc_id", "text")
        )
    )
    assert (
        not set("羽翎笙") & set("".join(actual.values()))
        and actual[0] == "😀昨天[TERM]来过"
    )
    assert all(actual[doc_id] == text for doc_id, text in rows if doc_id >= 100)


def test_handles_downstream_filters_and_empty_input(spark, tmp_path):
    rows = [
        (1, f"{generate_text(1, 60_000)} a@b.example " + "10.0.0.1 x " * 2000),
        (2, "clean"),
    ]
    pii_df = personal_data(
        spark, write_table(tmp_path, "documents", "doc_id long, text string", rows)
    )
    assert collect_sorted(
        pii_df.where("n_ip > 0 AND spans LIKE '%email%'").select("doc_id", "n_ip")
    ) == [(1, 2000)]
    assert all(
        transform(make_documents_df(spark, [])).isEmpty()
        for transform in (find_personal_data, mask_personal_data)
    )
