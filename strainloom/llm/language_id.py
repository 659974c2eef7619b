"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in a language's sample, using a suffix automaton that
takes one step per byte. Cross entropy is estimated as the phrase count times the log of the sample length, divided by
the text length in bytes. The language with the lowest estimate is predicted.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strainloom.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from strainloom.llm.corpus import map_blocks, stage, select_texts, sanitize_text
from strainloom.llm.words import normalize_characters
from strainloom.operators.frames import total

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_MODEL_BYTES = 512 << 20
# Texts are split into chunks parsed in lockstep. The bytes just before a chunk almost always determine its start state.
STRETCH_BYTES, RUN_UP_BYTES = 256, 64
# Sentinel bytes that never occur in valid UTF-8.
NO_EDGE, PADDING = 0xFE, 0xFF


class Automaton(NamedTuple):
    """Suffix automaton with a packed transition table (Tarjan and Yao, 1979), about 12 bytes per sample byte.

    A state is an offset into the table. If it has a transition for a byte, `moves[state + byte]` holds
    `next_state << 8 | byte`. Otherwise a new phrase starts from `restarts[byte]`. State 0 has no transitions.
    """

    moves: np.ndarray
    restarts: np.ndarray
    sample_bytes: int

    def walk_together(
        self, steps: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Parse all columns of bytes in lockstep, returning the final state and new phrase count of each."""
        n_phrases = np.zeros(len(states), np.int32)
        for step in steps:
            entries = self.moves.take(states + step)
            is_mismatch = entries.astype(np.uint8) != step
            entries += (self.restarts.take(step) - entries) * is_mismatch
            states = entries >> 8
            n_phrases += is_mismatch
        return states, n_phrases

    def walk(self, text: bytes, state: int) -> tuple[int, int]:
        """Parse a single chunk, returning the final state and new phrase count."""
        moves = self.moves.data
        restarts = self.restarts.data
        n_phrases = 0
        for byte in text:
            if (entry := moves[state + byte]) & 0xFF != byte:
                entry, n_phrases = restarts[byte], n_phrases + 1
            state = entry >> 8
        return state, n_phrases


def _pack_transitions(edges: list[dict[int, int]]) -> list[int]:
    """Assign a unique positive offset to each state with edges so that no edges collide, highest out-degree first."""
    size = 2 * sum(map(len, edges)) + 1024
    offsets, is_state, is_occupied, slot, width = (
        [0] * len(edges),
        bytearray(size),
        bytearray(size),
        0,
        0,
    )
    for state in sorted(
        filter(edges.__getitem__, range(len(edges))),
        key=lambda state: -len(edges[state]),
    ):
        first, *rest = edges[state]
        slot = slot if width == len(rest) else 256
        width = len(rest)
        while True:
            slot = is_occupied.index(0, max(slot, 256))
            if slot + 1024 > len(is_occupied):
                is_state, is_occupied = is_state + bytes(size), is_occupied + bytes(
                    size
                )
            if not is_state[offset := slot - first] and not any(
                is_occupied[offset + byte] for byte in rest
            ):
                break
            slot += 1
        offsets[state], is_state[offset] = offset, True
        for byte in edges[state]:
            is_occupied[offset + byte] = True
    return offsets


def build_automaton(sample: bytes) -> Automaton:
    """Build the suffix automaton of a sample."""
    edges = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0
    for byte in sample:
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = edges[state][byte]
        if depths[target] > depths[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_links.append(suffix_links[target])
            depths.append(depths[state] + 1)
            suffix_links[last] = suffix_links[target] = clone
            while state >= 0 and edges[state].get(byte) == target:
                edges[state][byte] = clone
                state = suffix_links[state]

    offsets = _pack_transitions(edges)
    moves = np.full(
        max(offsets) + 256, NO_EDGE, np.int32 if max(offsets) < 1 << 23 else np.int64
    )
    for offset, state_edges in zip(offsets, edges):
        for byte, target in state_edges.items():
            moves[offset + byte] = offsets[target] << 8 | byte
    restarts = [
        offsets[edges[0][byte]] << 8 if byte in edges[0] else 0 for byte in range(256)
    ]
    return Automaton(moves, np.array(restarts, moves.dtype), len(sample))


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words with a single space on either side, returning bytes and offsets."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise("", normalize_characters(texts, "LM"), "", " ")
    )
    is_extra_space = (data == ord(" ")) & (np.roll(data, 1) == ord(" "))
    is_extra_space[offsets[:-1]] = False
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def count_phrases(
    automata: list[Automaton], data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Count the phrases in each text (rows) under each automaton (columns). Phrases can span chunk boundaries.

    Each chunk's start state is predicted from the preceding bytes. If the previous chunk ends in a different state,
    as happens inside a long match, the chunk is reparsed from that state.
    """
    lengths = np.diff(offsets)
    n_chunks = -(-lengths // STRETCH_BYTES)
    chunk_idx = concat_ranges(0, n_chunks)
    chunks = np.full((len(chunk_idx), STRETCH_BYTES), PADDING, np.uint8)
    chunks[
        np.arange(STRETCH_BYTES)
        < (np.repeat(lengths, n_chunks) - chunk_idx * STRETCH_BYTES)[:, None]
    ] = data
    steps = np.ascontiguousarray(chunks.T)
    has_previous = chunk_idx > 0
    counts = []
    for automaton in automata:
        predicted_states, _ = automaton.walk_together(
            steps[-RUN_UP_BYTES:], np.zeros(len(chunk_idx), np.int32)
        )
        start_states = np.roll(predicted_states, 1) * has_previous
        end_states, n_phrases = automaton.walk_together(steps, start_states)
        for i in np.flatnonzero(
            has_previous & (start_states != np.roll(end_states, 1))
        ).tolist():
            while (
                i < len(chunk_idx)
                and has_previous[i]
                and start_states[i] != end_states[i - 1]
            ):
                start_states[i] = end_states[i - 1]
                end_states[i], n_phrases[i] = automaton.walk(
                    chunks[i].tobytes(), int(start_states[i])
                )
                i += 1
        counts.append(
            segment_sums(n_phrases, lengths_to_offsets(n_chunks))
            - (n_chunks * STRETCH_BYTES - lengths)
        )
    return np.stack(counts, axis=1)


def learn_languages(
    labelled: DataFrame,
    passages: int = 200,
    passage_chars: int = 250,
    max_bytes: int = MAX_MODEL_BYTES,
) -> dict[str, Automaton]:
    """Build an automaton per `lang` from a sample of `passages` distinct passages of up to `passage_chars` characters.

    Passages are sampled by hash from all parts of all labelled texts, so the sample is independent of partitioning and
    duplicate rows. Rows with a null `lang` or no letters are ignored. Each task keeps only its lowest-hash passages per
    language before the shuffle, and one task per language builds the automaton. The automata are collected to the
    driver only after checking that their total size is at most `max_bytes`.
    """
    chunks = F.regexp_extract_all(
        sanitize_text(), F.lit(f"(?s).{{1,{passage_chars}}}"), 0
    )
    exploded = labelled.dropna(subset="lang").select(
        F.col("lang").cast("string"), F.explode(chunks).alias("text")
    )
    hashed = exploded.where(F.col("text").rlike(LETTER)).withColumn(
        "draw", F.xxhash64("text")
    )

    def sample_partition(batches):
        sample = None
        for batch in batches:
            sample = pa.concat_tables(
                [pa.table(batch), *([] if sample is None else [sample])]
            )
            keys = sample.select(["lang", "draw"]).to_pandas().drop_duplicates()
            sample = sample.take(
                keys.sort_values("draw").groupby("lang").head(passages).index.to_numpy()
            )
        yield from [] if sample is None else sample.to_batches()

    def build_model(rows: pa.Table) -> pa.Table:
        automaton = build_automaton(
            _normalize_texts(rows.sort_by("draw")["text"].combine_chunks())[0].tobytes()
        )
        serialized = pickle.dumps(tuple(automaton))
        return pa.table(
            {"lang": rows["lang"][:1], "size": [len(serialized)], "data": [serialized]}
        )

    models = stage(
        hashed.mapInArrow(sample_partition, hashed.schema)
        .distinct()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(F.col("place") <= passages)
        .groupBy("lang")
        .applyInArrow(build_model, "lang string, size long, data binary")
    )
    n_languages, n_bytes = models.agg(F.count("*"), total("size")).first()
    if n_bytes > max_bytes:
        raise ValueError(
            f"the automata of {n_languages} languages are too large to broadcast; use fewer passages"
        )
    return {row.lang: Automaton(*pickle.loads(row.data)) for row in models.collect()}


def identify_languages(docs: DataFrame, automata: Mapping[str, Automaton]) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `bits_per_byte` for each input row, based only on its full text.

    The score is the predicted language's probability, with each language weighted by `2 ** -bits`. Ties go to the
    language that sorts first. Null texts, texts without letters, and all texts when `automata` is empty are labelled
    `und` with score 0 and null bits. Rows with a null or duplicate `doc_id` are classified normally. Other columns are
    ignored, and empty input produces empty output.
    """
    languages = sorted(automata)

    def classify_block(models: list[Automaton], block: pa.RecordBatch) -> dict:
        data, offsets = _normalize_texts(block["text"])
        bits = count_phrases(models, data, offsets) * [
            math.log2(model.sample_bytes + 256) for model in models
        ]
        min_bits = bits.min(axis=1)
        return {
            "doc_id": block["doc_id"],
            "known": block["known"],
            "winner": pa.array(languages or [UNDETERMINED]).take(bits.argmin(axis=1)),
            "score": 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "bits": min_bits / np.diff(offsets),
        }

    def if_known(column: str, default: object) -> Column:
        return F.when(F.col("known"), F.col(column)).otherwise(default)

    texts = select_texts(docs).withColumn(
        "known", F.col("text").rlike(LETTER) & F.lit(bool(languages))
    )
    models = [automata[lang] for lang in languages] or [build_automaton(b"")]
    predictions = map_blocks(
        texts,
        models,
        classify_block,
        "doc_id long, known boolean, winner string, score double, bits double",
    )
    return predictions.select(
        "doc_id",
        if_known("winner", UNDETERMINED).alias("lang_pred"),
        if_known("score", 0.0).alias("score"),
        if_known("bits", None).alias("bits_per_byte"),
    )
