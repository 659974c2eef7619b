"""Document scoring with a self-attention language model and a word unigram baseline.

Both models use every training document. The attention model is trained with local SGD: shards start from the same
parameters, each makes one pass over its share of a phase's documents, and the results are averaged, weighted by token
count. Each document's hash determines its phase, shard and sort order, so the model is independent of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainloom.llm.arrays import (
    flatten_bytes,
    to_list_array,
    pack_sequences,
    segment_sums,
    unpack_sequences,
)
from strainloom.llm.attention import Architecture, AttentionModel
from strainloom.llm.bpe import ByteBpe
from strainloom.llm.corpus import (
    BLOCK_BYTES,
    iter_blocks,
    map_blocks,
    stage,
    select_texts,
)
from strainloom.llm.reduction import sum_over_blocks, sum_over_tasks
from strainloom.llm.words import split_words
from strainloom.operators.joins import join_skewed
from strainloom.session import shuffle_partitions

# End of each training phase, in sixteenths of the documents. Averaging early keeps the shard models from diverging.
PHASE_ENDS = (1, 3, 8, 16)
# The batch size increases and the learning rate decays with each phase.
FIRST_BATCH_TOKENS = 2048
# Larger than the default block size, so fewer words are counted and encoded repeatedly across blocks.
WORD_BLOCK_BYTES = 6 << 20
MAX_FREQUENT_BYTES = 32


def _count_words(texts: DataFrame) -> DataFrame:
    """Return `word` and `count`. Map-side aggregation shuffles each word once per task, regardless of frequency."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, max_bytes=2 * WORD_BLOCK_BYTES):
            words = split_words(block["text"])
            yield pa.record_batch(
                {"word": words.vocabulary, "count": np.bincount(words.codes)}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _token_id_dtype(vocabulary: ByteBpe) -> str:
    return "<u2" if vocabulary.size <= 1 << 16 else "<u4"


def _encode_words(bpe: ByteBpe, words: pa.Array) -> pa.Array:
    """Encode each word, prefixed with a space, as packed token ids."""
    ids, offsets = bpe.encode_words(pc.binary_join_element_wise("", words, " "))
    return pack_sequences(ids.astype(_token_id_dtype(bpe)), offsets)


def _encode_documents(
    texts: DataFrame, vocabulary: ByteBpe, frequent: DataFrame
) -> DataFrame:
    """Encode each text as subword `ids`, with the baseline log-count sum of its frequent words and its `rare` words.

    Frequent words are encoded once and shared by all tasks.
    """

    def encode_frequent(bpe: ByteBpe, block: pa.RecordBatch) -> dict:
        return {
            "word": block["word"],
            "count": block["count"],
            "ids": _encode_words(bpe, block["word"]),
        }

    def encode_block(model: tuple[ByteBpe, pa.Table], block: pa.RecordBatch) -> dict:
        (bpe, word_table), (codes, offsets, words) = model, split_words(block["text"])
        entries = word_table.select(["count", "ids"]).take(
            pc.index_in(words, word_table["word"])
        )
        counts = entries["count"].fill_null(0).to_numpy()
        encodings = entries["ids"].combine_chunks()
        encodings = pc.replace_with_mask(
            encodings, counts == 0, _encode_words(bpe, words.filter(counts == 0))
        )
        ids, word_offsets = flatten_bytes(encodings.take(codes))
        rare_idx = np.flatnonzero((counts == 0).take(codes))
        return {name: block[name] for name in ("doc_id", "held_out", "draw")} | {
            "n_words": np.diff(offsets),
            "frequent_logs": segment_sums(
                (np.log10(counts + 0.5) * (counts > 0)).take(codes), offsets
            ),
            "rare": to_list_array(
                words.take(codes[rare_idx]), np.searchsorted(rare_idx, offsets)
            ),
            "ids": pack_sequences(ids, word_offsets[offsets]),
        }

    schema = f"{texts.drop('text').schema.toDDL()}, n_words long, frequent_logs double, rare array<string>, ids binary"
    lookup = map_blocks(
        frequent,
        vocabulary,
        encode_frequent,
        "word string, count long, ids binary",
        "word",
    ).toArrow()
    return map_blocks(
        texts,
        (vocabulary, lookup.combine_chunks()),
        encode_block,
        schema,
        max_bytes=WORD_BLOCK_BYTES,
    )


def _in_blocks(
    texts: Iterable[bytes], id_dtype: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield packed texts as blocks of ids and offsets. Block boundaries are independent of input batching."""
    block, n_bytes = [], 0
    for text in texts:
        if n_bytes > BLOCK_BYTES:
            yield unpack_sequences(pa.array(block), id_dtype)
            block, n_bytes = [], 0
        block.append(text)
        n_bytes += len(text) + 16
    yield unpack_sequences(pa.array(block), id_dtype)


def _trained_model(
    training: DataFrame, vocabulary: ByteBpe, sizes: Architecture, shard_tokens: int
) -> AttentionModel:
    id_dtype = _token_id_dtype(vocabulary)
    vocab_size = vocabulary.size

    def count_tokens(_: None, block: pa.RecordBatch) -> np.ndarray:
        return np.append(
            np.bincount(
                unpack_sequences(block["ids"], id_dtype)[0], minlength=vocab_size
            ),
            len(block),
        )

    def train_partition(
        state: tuple[AttentionModel, int], batches: Iterable[pa.RecordBatch]
    ) -> np.ndarray:
        (local_model, phase), rows = state, (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        initial_params = local_model.parameters.copy()
        weighted_sum = np.zeros(len(local_model.parameters) + 1)
        for _, shard in groupby(rows, itemgetter(0)):
            local_model.parameters[:], texts = initial_params, _in_blocks(
                map(itemgetter(1), shard), id_dtype
            )
            n_tokens = local_model.train(
                texts,
                sizes.learning_rate / math.sqrt(phase),
                FIRST_BATCH_TOKENS * phase,
            )
            weighted_sum += n_tokens * np.append(
                local_model.parameters.astype(np.float64), 1
            )
        return weighted_sum

    counts = sum_over_blocks(training, None, count_tokens, (vocab_size + 1,), "ids")
    model = AttentionModel(counts, sizes)
    for phase, (start, end) in enumerate(zip((0, *PHASE_ENDS), PHASE_ENDS), 1):
        n_shards = 1 + int(counts.sum()) * (end - start) // (
            PHASE_ENDS[-1] * shard_tokens
        )
        rows = training.filter(
            F.pmod("draw", F.lit(PHASE_ENDS[-1])).between(start, end - 1)
        )
        sharded = rows.select(
            F.pmod(F.xxhash64("draw"), F.lit(n_shards)).cast("int").alias("shard"),
            "ids",
            "draw",
        )
        n_partitions = min(n_shards, shuffle_partitions(training.sparkSession))
        ordered = (
            sharded.repartitionById(n_partitions, "shard")
            .sortWithinPartitions("shard", "draw")
            .drop("draw")
        )
        weighted_sum = sum_over_tasks(
            ordered, (model, phase), train_partition, (len(model.parameters) + 1,)
        )
        if weighted_sum[-1]:
            model.parameters[:] = weighted_sum[:-1] / weighted_sum[-1]
    return model


def score_documents(
    docs: DataFrame,
    vocabulary: ByteBpe,
    held_out: Column | None = None,
    sizes: Architecture = Architecture(),
    frequent_words: int = 1 << 21,
    shard_tokens: int = 1 << 21,
) -> DataFrame:
    """Train on the rows that are not `held_out`, and score every input row.

    Tokens are words split on ASCII whitespace with A-Z lowercased, plus one end-of-text token. `score` is the attention
    model's log10 probability of the text's `n_subwords` subwords. `base_score` is the log10 probability under a unigram
    model with add-0.5 smoothing. `n_known` is how many of the text's `n_tokens` tokens were seen in training, and
    `train_tokens` is the total number of training tokens.

    Null texts are treated as empty and have only the end-of-text token. Texts are never truncated. Rows with a null or
    duplicate `doc_id` are included, and a null `held_out` is treated as false. Without training rows the models are
    untrained and every base score is 0. Other columns are ignored, and empty input produces empty output.

    Words with a relative frequency above `1 / frequent_words` are broadcast, so hot keys stay out of the shuffle join
    used for the rest. There are fewer than `frequent_words` such words. Each training shard has about `shard_tokens`
    subwords.
    """
    held_out = F.coalesce(F.lit(held_out), F.lit(False)).alias("held_out")
    texts = select_texts(docs, held_out).withColumn(
        "draw", F.xxhash64("doc_id", "text")
    )
    counts = stage(_count_words(texts.filter("NOT held_out")))
    n_eos = texts.filter("NOT held_out").count()
    n_words, n_distinct = counts.agg(F.sum("count"), F.count("*")).first()
    n_tokens = (n_words or 0) + n_eos
    n_distinct = n_distinct + (n_eos > 0)

    is_frequent = (F.col("count") > n_tokens // frequent_words) & (
        F.octet_length("word") <= MAX_FREQUENT_BYTES
    )
    encoded = _encode_documents(texts, vocabulary, counts.filter(is_frequent))
    encoded = stage(encoded.withColumn("row", F.monotonically_increasing_id()))
    rare_stats = (
        join_skewed(
            encoded.select("row", F.explode("rare").alias("word")), counts, "word"
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 0.5)).alias("rare_logs"),
        )
    )
    id_dtype = _token_id_dtype(vocabulary)

    def score(model: AttentionModel, block: pa.RecordBatch) -> dict:
        ids, offsets = unpack_sequences(block["ids"], id_dtype)
        return {
            "row": block["row"],
            "score": model.score(ids, offsets),
            "n_subwords": np.diff(offsets) + 1,
        }

    model = _trained_model(
        encoded.filter("NOT held_out"), vocabulary, sizes, shard_tokens
    )
    scores = map_blocks(
        encoded.select("row", "ids"),
        model,
        score,
        "row long, score double, n_subwords long",
        "ids",
    )
    scored = (
        encoded.withColumn("rare", F.size("rare"))
        .join(scores, "row")
        .join(rare_stats, "row", "left")
    )

    length = F.col("n_words") + 1
    n_unknown = F.col("rare") - F.col("rare_known")
    log_counts = (
        F.col("frequent_logs")
        + F.col("rare_logs")
        + n_unknown * math.log10(0.5)
        + math.log10(n_eos + 0.5)
    )
    return scored.fillna(0, ["rare_known", "rare_logs"]).select(
        "doc_id",
        "held_out",
        length.alias("n_tokens"),
        (length - n_unknown - int(n_eos == 0)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (log_counts - length * math.log10(n_tokens + 0.5 * (n_distinct + 1))).alias(
            "base_score"
        ),
        "score",
        "n_subwords",
    )
