"""Tests for the attention model and unigram baseline against reference implementations."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strainloom.llm import language_model
from strainloom.llm.attention import Architecture, AttentionModel
from strainloom.llm.language_model import score_documents
from strainloom.llm.queries import in_fold
from tests.comparison import session_with_settings, sort_rows, collect_sorted
from tests.llm.corpora import (
    make_documents_df,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
)

SMALL_ARCHITECTURE = Architecture(
    context=6, stride=4, width=3, hidden=5, classes=4, embedded=6
)


def make_small_model() -> AttentionModel:
    model = AttentionModel(np.arange(10.0), SMALL_ARCHITECTURE)
    model.parameters = np.random.default_rng(1).standard_normal(len(model.parameters))
    return model


def score_token_by_token(model: AttentionModel, token_ids: list[int]) -> float:
    weights = model.named(model.parameters.astype(np.float64))
    stride = model.sizes.stride
    padding = model.sizes.context + 1 - stride
    log_prob = 0
    for pos, target in enumerate([*token_ids, model.end]):
        context = [*[model.end] * padding, *token_ids][
            pos - pos % stride : pos + padding
        ]
        inputs = (
            weights["embedding"][model.rows[context]]
            + weights["position"][: len(context)]
        )
        attention = 2 ** (
            inputs @ (inputs[-1] @ weights["query"])
            + weights["recency"][pos % stride, : len(context)]
        )
        hidden = weights["from_token"] @ inputs[-1] + weights["from_read"] @ (
            attention @ inputs / attention.sum()
        )
        exp_logits = 2 ** (weights["output"] @ np.append(np.maximum(hidden, 0), 1))
        log_prob += (
            math.log10(exp_logits[model.classes[target]] / exp_logits.sum())
            + model.within[target]
        )
    return log_prob


def test_batched_scores_match_token_by_token_causal_scores():
    model, rng = make_small_model(), random.Random(1)
    sequences = [rng.choices(range(9), k=length) for length in (0, 1, 3, 4, 5, 8, 5000)]
    scores = model.score(
        np.array(sum(sequences, [])), np.cumsum([0, *map(len, sequences)])
    )
    assert scores == pytest.approx(
        [score_token_by_token(model, ids) for ids in sequences]
    )


def test_probabilities_sum_to_one_and_float32_approximates_float64():
    model = make_small_model()
    windows = np.array([[1, 2, 3, 4, 5, 6, target] for target in range(10)])
    probs64 = 10 ** model.log_probabilities(windows, np.full(10, 4))[:, -1]
    model.parameters = model.parameters.astype(np.float32)
    probs32 = 10 ** model.log_probabilities(windows, np.full(10, 4))[:, -1]
    assert [probs64.sum(), probs32.sum()] == pytest.approx(
        [1, 1]
    ) and probs32 == pytest.approx(probs64, rel=1e-4)


def test_gradient_matches_finite_differences():
    model = make_small_model()
    windows, target_counts, _ = model.windows(
        np.random.default_rng(2).integers(0, 9, 40), np.array([0, 9, 40])
    )

    def compute_loss() -> float:
        return (
            -model.log_probabilities(windows, target_counts).sum()
            / math.log10(2)
            / target_counts.sum()
        )

    gradient = model.gradient(windows, target_counts)
    initial_loss = compute_loss()
    for i, derivative in enumerate(gradient):
        model.parameters[i] += 1e-6
        assert (compute_loss() - initial_loss) / 1e-6 == pytest.approx(
            derivative, abs=1e-4
        )
        model.parameters[i] -= 1e-6


def test_attention_learns_non_adjacent_token_dependency():
    def make_dependent_tokens(seed: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        first_tokens = np.random.default_rng(seed).integers(0, 4, count)
        return np.column_stack(
            [first_tokens, np.full(count, 8), first_tokens + 4]
        ).ravel(), np.array([0, 3 * count])

    model = AttentionModel(
        np.bincount(make_dependent_tokens(1, 1000)[0], minlength=10), Architecture()
    )
    assert model.train([make_dependent_tokens(1, 300_000)], 0.02) == 900_001
    assert -model.score(*make_dependent_tokens(2, 1000))[0] / math.log10(2) / 1000 < 2.2


@pytest.mark.parametrize("frequent_words", [300, 1 << 21])
def test_baseline_matches_reference_unigram_model(spark, byte_bpe, frequent_words):
    rows = [
        (n, generate_text(n, 3 * n).title() + f" only{n}") for n in range(40)
    ] + make_edge_case_rows()
    tokenized_docs = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1,
            [*split_lowercase_words(text), None],
        )
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = sort_rows(
        (
            doc_id,
            held_out,
            len(tokens),
            sum(t in counts for t in tokens),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),)
        for doc_id, held_out, tokens in tokenized_docs
    )
    actual = collect_sorted(
        score_documents(
            make_documents_df(spark, rows),
            byte_bpe,
            in_fold(1, 5),
            frequent_words=frequent_words,
        )
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
    assert all(-math.inf < row[6] < 0 for row in actual)


def test_held_out_text_scores_higher_than_reversed_text(spark, byte_bpe):
    sentence = "the quick brown fox jumps over a lazy dog and runs home"
    rows = [(n, " ".join([sentence] * 300)) for n in range(200)]
    rows += [(-1, sentence), (-2, " ".join(reversed(sentence.split())))]
    scored_df = score_documents(
        make_documents_df(spark, rows), byte_bpe, F.col("doc_id") < 0
    )
    reversed_row, original_row = collect_sorted(scored_df.filter("held_out"))
    assert (
        original_row[5] == pytest.approx(reversed_row[5])
        and original_row[6] > reversed_row[6] + 5
    )


def test_scores_match_reference_regardless_of_partitioning(
    spark, byte_bpe, byte_library, monkeypatch
):
    def train_and_capture(*args) -> AttentionModel:
        models.append(train(*args))
        return models[-1]

    models = []
    train = language_model._trained_model
    rows = [(n, generate_text(n, 2 * n)) for n in range(60)]
    monkeypatch.setattr(language_model, "_trained_model", train_and_capture)
    sequences = [
        byte_library.encode("".join(f" {word}" for word in text.split())).ids
        for _, text in rows
    ]
    for n_partitions in (1, 16):
        settings = {
            f"spark.sql.{name}": n_partitions
            for name in ("shuffle.partitions", "execution.arrow.maxRecordsPerBatch")
        }
        docs_df = make_documents_df(
            session_with_settings(spark, settings), rows
        ).repartition(n_partitions)
        scores = [
            row[6]
            for row in collect_sorted(
                score_documents(docs_df, byte_bpe, in_fold(1, 5), shard_tokens=1000)
            )
        ]
        assert scores == pytest.approx(
            [score_token_by_token(models[0], ids) for ids in sequences], rel=1e-5
        )


def test_handles_empty_training_set(spark, byte_bpe):
    ((*counts, base_score, score, _),) = collect_sorted(
        score_documents(make_documents_df(spark, [(1, "a b")]), byte_bpe, F.lit(True))
    )
    assert counts == [1, True, 3, 0, 0] and base_score == pytest.approx(0) and score < 0
    assert score_documents(make_documents_df(spark, []), byte_bpe).collect() == []
