"""Synthetic near-duplicate texts and an all-pairs reference for their connected components."""

import itertools
import random

from tests.comparison import sort_rows
from tests.llm.corpora import split_lowercase_words, generate_text


def get_shingles(text: str | None, shingle_size: int = 5) -> set[tuple]:
    words = split_lowercase_words(text)
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_components(rows: list[tuple], threshold_percent: int) -> list[tuple]:
    """Return each row's ID, shingle count and connected component, using all-pairs Jaccard similarity."""
    doc_shingles, components = [
        (doc_id, get_shingles(text)) for doc_id, text in rows
    ], {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in itertools.combinations(doc_shingles, 2):
        overlap = len(left & right)
        if (
            None not in (left_id, right_id)
            and overlap
            and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
        ):
            low, high = sorted((components[left_id], components[right_id]))
            if low < high:
                components = {
                    doc_id: low if component == high else component
                    for doc_id, component in components.items()
                }
    return sort_rows(
        (doc_id, len(shingles), components[doc_id]) for doc_id, shingles in doc_shingles
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def make_templated_pages(n_pages: int, n_words: int, values: int = 10**9) -> list[str]:
    """Generate pages from a template with eight slots, each filled at random from `values` possible values."""
    rng = random.Random(n_pages)
    words = generate_text("template", n_words).split()
    step = n_words // 9
    slots = range(step, 9 * step, step)
    return [
        " ".join(
            f"slot{rng.randrange(values)}" if i in slots else word
            for i, word in enumerate(words)
        )
        for _ in range(n_pages)
    ]


def make_similarity_edge_cases() -> list[tuple[int, str]]:
    """Build star, chain, dense and templated clusters near common thresholds, pairs exactly at them, and duplicates."""
    rng = random.Random(1)
    chain_words = generate_text("chain", 700).split()
    texts = [
        generate_text("star", 150),
        *(
            apply_random_edits(generate_text("star", 150), rng.randint(2, 6), rng)
            for _ in range(80)
        ),
    ]
    texts += [
        apply_random_edits(generate_text("crowd without a centre", 130), 2 + n % 2, rng)
        for n in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 13)]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(n, 6 + n)}" for n in range(40)
    ]
    texts += [
        " ".join(f"w{n}.{i}" for i in range(size))
        for n in range(20)
        for size in (34 - n % 2, 44)
    ]
    texts += [
        " ".join(f"v{n}.{i}" for i in range(size))
        for n in range(10)
        for size in (36 - n % 2, 44)
    ]
    texts += [
        *make_templated_pages(60, 120, values=4),
        texts[3],
        texts[3].upper(),
        texts[90].replace(" ", "\n "),
    ]
    return list(zip(rng.sample(range(5000), len(texts)), texts))
