"""Detect documents that leak benchmark items, either verbatim or paraphrased.

All documents are searched by cosine similarity against a latent semantic index of the benchmark. A paraphrase that
omits an item's rare words can score low, so possible answer occurrences are also candidates. Each candidate is then
verified lexically, by its longest common subsequence with the question and its proximity to the answer.

Each benchmark shard, regardless of size, takes one scan of the corpus and three scans of its encoded term ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strainloom.llm.arrays import pack_sequences, run_starts, unpack_sequences
from strainloom.llm.corpus import (
    iter_blocks,
    map_blocks,
    broadcast_model,
    stage,
    materialize_and_cleanup,
    select_texts,
    sanitize_text,
)
from strainloom.llm.latent import (
    LatentIndex,
    LatentSpace,
    Postings,
    context_bounds,
    fit_latent_space,
)
from strainloom.llm.leaks import BenchmarkItems, LeakCriteria, split_terms
from strainloom.operators.frames import create_literal_df, total, union_all
from strainloom.operators.joins import join_skewed

LEAKS_SCHEMA = (
    "key string, item_id long, cosine double, overlap double, has_answer boolean"
)
NO_COSINE = -2.0


class _CandidateRegions(NamedTuple):
    """Spans of a term block that may leak a benchmark item, each with its highest cosine similarity."""

    items: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    cosines: np.ndarray

    def take(self, selection: np.ndarray) -> _CandidateRegions:
        return _CandidateRegions(*(column[selection] for column in self))

    def united(self, bucket_sizes: np.ndarray | None = None) -> _CandidateRegions:
        """Merge each item's overlapping regions. With `bucket_sizes`, merge only those starting in the same bucket."""
        items, starts, ends, cosines = self.take(np.lexsort((self.starts, self.items)))
        keys = items.astype(np.int64) << 32
        is_first = run_starts(
            items, items if bucket_sizes is None else starts // bucket_sizes[items]
        )
        is_first[1:] |= (keys | starts)[1:] >= np.maximum.accumulate(keys | ends)[:-1]
        first_idx = np.flatnonzero(is_first)
        return _CandidateRegions(
            items[is_first],
            starts[is_first],
            *(np.maximum.reduceat(col, first_idx) for col in (ends, cosines)),
        )


class _LeakSearcher:
    """Task-local search indexes over a benchmark."""

    def __init__(self, items: BenchmarkItems, space: LatentSpace):
        self.items = items
        self.grains = items.widths // 4 + 1
        self.index = LatentIndex(
            space, items.terms, items.offsets, items.key_places(space.frequencies)
        )
        self.cues = items.answer_cues(space.frequencies)
        self.cue_postings = Postings(
            items.terms[self.cues.starts + self.cues.leads], len(space.frequencies)
        )

    def _similar(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[_CandidateRegions]:
        for pos, items, cosines in self.index.search(
            terms, offsets, self.items.test.min_cosine
        ):
            widths = self.items.widths[items]
            yield _CandidateRegions(
                items, *context_bounds(pos, widths, widths, offsets), cosines
            )

    def _cued(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[_CandidateRegions]:
        for pos, cue_ids in self.cue_postings.hits(terms):
            items, starts, lengths, anchor_offsets = (
                column[cue_ids] for column in self.cues
            )
            matches, i = np.arange(len(pos)), 0
            while (pending := lengths[matches] > i).any():
                actual = terms.take(
                    pos[matches] - anchor_offsets[matches] + i, mode="clip"
                )
                matches = matches[
                    ~pending
                    | (
                        actual
                        == self.items.terms.take(starts[matches] + i, mode="clip")
                    )
                ]
                i = i + 1
            items, radii = (
                items[matches],
                self.items.reaches[items[matches]] + lengths[matches],
            )
            yield _CandidateRegions(
                items,
                *context_bounds(pos[matches], radii, radii, offsets),
                np.full(len(items), NO_COSINE),
            )

    def candidates(self, terms: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield (item, start, end, cosine) for each region of `terms` that contains enough of its item's terms."""
        items, filtered = self.items, []
        for search, min_terms in (
            (self._similar, items.needed),
            (self._cued, items.needed_with_answer),
        ):
            for regions in (
                hits.united(self.grains) for hits in search(terms, offsets)
            ):
                filtered.append(
                    regions.take(
                        items.could_leak(terms, *regions[:3], min_terms[regions.items])
                    ).united()
                )
        if filtered:
            yield from zip(
                *(
                    column.tolist()
                    for column in _CandidateRegions(
                        *map(np.concatenate, zip(*filtered))
                    ).united()
                )
            )

    def leaks(self, block: pa.RecordBatch) -> Iterator[tuple]:
        """Yield a `LEAKS_SCHEMA` row for each leak in a block with `key` and packed `terms` columns."""
        terms, offsets = unpack_sequences(block["terms"], self.items.terms.dtype)
        for item, start, end, cosine in self.candidates(terms, offsets):
            row = np.searchsorted(offsets, start, "right") - 1
            doc_start = int(offsets[row])
            doc_terms = terms[offsets[row] : offsets[row + 1]]
            if match := self.items.check(
                item, doc_terms, start - doc_start, end - doc_start
            ):
                cosine = (
                    self.index.best_cosine(item, terms[start:end])
                    if cosine == NO_COSINE
                    else cosine
                )
                yield block["key"][row].as_py(), self.items.ids[item], min(
                    cosine, 1.0
                ), *match


def _iter_benchmark_shards(
    benchmark: DataFrame, test: LeakCriteria
) -> Iterator[BenchmarkItems]:
    """Hash-partition the benchmark into shards sized by `test.shard_bytes`, and collect them one at a time."""
    answer = sanitize_text("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("long"),
        sanitize_text().alias("text"),
        answer.alias("answer"),
    )
    (n_bytes,) = items.agg(
        total(F.octet_length("text") + F.octet_length("answer") + 8)
    ).first()
    n_shards = 1 + n_bytes // test.shard_bytes
    for shard_id in range(n_shards):
        table = (
            items.where(F.pmod(F.xxhash64(*items.columns), F.lit(n_shards)) == shard_id)
            .distinct()
            .toArrow()
        )
        shard = BenchmarkItems(
            table.sort_by([(name, "ascending") for name in items.columns]), test
        )
        if len(shard.terms):
            yield shard


def _find_shard_leaks(texts: DataFrame, items: BenchmarkItems) -> DataFrame:
    def encode_terms(vocabulary: pa.Array, block: pa.RecordBatch) -> dict:
        words = split_terms(block["text"])
        return {
            "key": block["key"],
            "terms": pack_sequences(
                BenchmarkItems.numbered(words, vocabulary), words.offsets
            ),
        }

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = _LeakSearcher(*load_model())
        for block in iter_blocks(batches, "terms"):
            yield pa.RecordBatch.from_struct_array(
                pa.array(list(set(searcher.leaks(block))), row_type)
            )

    corpus = stage(
        map_blocks(texts, items.vocabulary, encode_terms, "key string, terms binary")
    )
    space = fit_latent_space(corpus, items.terms, items.all_offsets, items.test.rank)
    load_model = broadcast_model(texts.sparkSession, (items, space))
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(LEAKS_SCHEMA)))
    return corpus.mapInArrow(search_partition, LEAKS_SCHEMA)


def _key() -> Column:
    """Build a join key from `doc_id` and a hash of the text, to distinguish rows with null or duplicate ids."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.hex(F.xxhash64(sanitize_text()))
    )


def _find_all_leaks(
    docs: DataFrame, benchmark: DataFrame, test: LeakCriteria
) -> DataFrame:
    texts = docs.select(_key().alias("key"), sanitize_text().alias("text"))
    shard_leaks = (
        materialize_and_cleanup(
            docs.sparkSession, partial(_find_shard_leaks, texts, shard)
        )
        for shard in _iter_benchmark_shards(benchmark, test)
    )
    return union_all(
        [create_literal_df(docs.sparkSession, [], LEAKS_SCHEMA), *shard_leaks]
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, test: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `item_ids`, and the highest leak `cosine` and `overlap` for each input row.

    `has_answer` indicates whether an answer is leaked. The benchmark has `item_id`, `text` and optionally `answer`,
    with null strings treated as empty. Items with no words and empty benchmarks match nothing. Duplicate items are all
    listed. Null or empty texts are clean, texts are never truncated, and rows with a null or duplicate `doc_id` are
    each evaluated on their own text. Other columns are ignored, and empty input produces empty output.

    Verbatim copies of a question, even a single-word one, and leaks that include the answer are always detected. Other
    paraphrases must meet the cosine similarity threshold.
    """
    leaks_df = (
        _find_all_leaks(docs, benchmark, test)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            *(F.max(name).alias(name) for name in ("cosine", "overlap", "has_answer")),
        )
    )
    joined_df = join_skewed(
        select_texts(docs).select("doc_id", _key().alias("key")),
        leaks_df,
        "key",
        "left",
    )
    return joined_df.fillna(
        {"cosine": 0.0, "overlap": 0.0, "has_answer": False}
    ).select(
        "doc_id",
        F.isnotnull("item_ids").alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "cosine",
        "overlap",
        "has_answer",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, test: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, preserving all columns."""
    keyed_df = docs.select(_key().alias("key"), F.struct("*").alias("row"))
    return join_skewed(
        keyed_df,
        _find_all_leaks(docs, benchmark, test).select("key"),
        "key",
        "left_anti",
    ).select("row.*")
