"""Convert texts to sets of hashed word n-grams (shingles) and reduce each set to its shared shingles, rarest first."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainloom.llm.arrays import (
    odd_multipliers,
    lengths_to_offsets,
    segment_ids,
    pack_sequences,
    concat_ranges,
    run_offsets,
    run_starts,
    splitmix64,
    segment_sums,
    unpack_sequences,
)
from strainloom.llm.corpus import iter_blocks
from strainloom.llm.words import split_words
from strainloom.session import shuffle_partitions

BUCKET_BYTES = 8 << 20
MAX_SEEN_DIGESTS = 1 << 18
SHINGLE_COUNTS_SCHEMA = "lot long, counter long, marks binary, counts binary"
SHARED_SHINGLES_SCHEMA = "digest binary, size long, typicality double, shared binary"


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    A text with at least one word but fewer than `words` produces a single shingle.
    """
    word_ids, offsets, vocabulary = split_words(texts)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )
    lengths = np.diff(offsets)
    starts = lengths_to_offsets(lengths + words)
    padded_hashes = np.zeros(starts[-1] + words, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], lengths)] = word_hashes.take(word_ids)
    weighted = (
        padded_hashes[i : i + starts[-1]] * weight
        for i, weight in enumerate(odd_multipliers(words))
    )
    shingles = splitmix64(sum(weighted))
    counts = np.maximum(lengths - words + 1, lengths > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + count]) for start, count in zip(starts, counts)
    )
    return [
        values[np.append(True, values[1:] != values[:-1])[: len(values)]]
        for values in sorted_shingles
    ]


def text_digest() -> Column:
    """Return a 128-bit digest of `text`, used to identify exact duplicates."""
    return F.substring(F.unhex(F.sha2("text", 256)), 1, 16).alias("digest")


def _deduplicate_batches(
    batches: Iterable[pa.RecordBatch], max_seen: float = np.inf
) -> Iterator[pa.RecordBatch]:
    """Keep one row per `digest`. The seen set is reset once it reaches `max_seen` entries, so duplicates may remain."""
    seen = set()
    for batch in batches:
        seen = seen if len(seen) < max_seen else set()
        new_rows = {
            digest: i
            for i, digest in enumerate(batch["digest"].to_pylist())
            if digest not in seen
        }
        seen.update(new_rows)
        yield batch.take(pa.array(new_rows.values(), pa.int64()))


def find_shared_shingles(
    texts: DataFrame,
    n_bytes: int,
    words: int,
    percent: int,
    lot_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return the shingle set `size` and the shared shingles for each distinct `digest`.

    `n_bytes` is the approximate total size of `text`. `shared` packs the shingles that also occur in another text,
    sorted by ascending frequency and then by value. It is empty if they make up less than `percent` percent of the
    set, since no other set can then reach that similarity. `typicality` is the mean shingle frequency.

    Texts are hash-partitioned into buckets (`lot`). Each bucket sends partial shingle counts to reducers (`counter`),
    which return the totals of shingles that occur at least twice. A shingle present in every text therefore costs one
    entry per bucket, and no ids are shuffled with it. Within a reducer, a shingle is identified by a fingerprint of 32
    further hash bits. Colliding shingles are counted together, which can make one appear shared or more frequent, but
    the ordering stays consistent across texts and no shared shingle is missed.
    """
    n_buckets = max(
        n_bytes // lot_bytes + 1,
        min(shuffle_partitions(texts.sparkSession), 64 * n_bytes // lot_bytes),
    )

    def extract_shingles(bucket: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        deduplicated_blocks = list(
            iter_blocks(_deduplicate_batches(bucket.to_batches()))
        )
        sets = [
            values
            for block in deduplicated_blocks
            for values in shingle_sets(block["text"], words)
        ]
        digests = pa.concat_arrays([block["digest"] for block in deduplicated_blocks])
        return digests, np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))

    def to_count_keys(shingles: np.ndarray) -> np.ndarray:
        return (
            (shingles >> 32) % np.uint64(n_buckets) << 32 | shingles & 0xFFFFFFFF
        ).view(np.int64)

    def pack_counts(
        bucket_ids: np.ndarray,
        reducer_ids: np.ndarray,
        fingerprints: np.ndarray,
        counts: np.ndarray,
    ) -> pa.Table:
        bounds = run_offsets(run_starts(bucket_ids, reducer_ids))
        payloads = (
            pack_sequences(values.astype("<u4"), bounds)
            for values in (fingerprints, np.minimum(counts, 0xFFFFFFFF))
        )
        return pa.table(
            [bucket_ids[bounds[:-1]], reducer_ids[bounds[:-1]], *payloads],
            ["lot", "counter", "marks", "counts"],
        )

    def unpack_counts(
        packed: pa.Table, source_col: str
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        packed = packed.sort_by(source_col)
        (fingerprints, bounds), (counts, _) = (
            unpack_sequences(packed[name].combine_chunks(), "<u4")
            for name in ("marks", "counts")
        )
        return (
            np.repeat(packed[source_col].to_numpy(), np.diff(bounds)),
            fingerprints,
            counts,
        )

    def count_shingles(key: tuple[pa.Scalar], bucket: pa.Table) -> pa.Table:
        count_keys, counts = np.unique(
            to_count_keys(extract_shingles(bucket)[1]), return_counts=True
        )
        return pack_counts(
            np.full(len(count_keys), key[0].as_py()),
            count_keys >> 32,
            count_keys,
            counts,
        )

    def merge_counts(key: tuple[pa.Scalar], partial_counts: pa.Table) -> pa.Table:
        bucket_ids, fingerprints, counts = unpack_counts(partial_counts, "lot")
        group_ids = np.unique(fingerprints, return_inverse=True)[1]
        totals = np.bincount(group_ids, counts).astype(np.int64)[group_ids]
        shared_idx = np.flatnonzero(totals > 1)
        return pack_counts(
            bucket_ids[shared_idx],
            np.full(len(shared_idx), key[0].as_py()),
            fingerprints[shared_idx],
            totals[shared_idx],
        )

    def rank_shared_shingles(bucket: pa.Table, global_counts: pa.Table) -> pa.Table:
        (digests, shingles, offsets), (reducer_ids, fingerprints, totals) = (
            extract_shingles(bucket),
            unpack_counts(global_counts, "counter"),
        )
        shared_keys = np.append(reducer_ids << 32 | fingerprints, n_buckets << 32)
        lookup_keys = to_count_keys(shingles)
        sizes = np.diff(offsets)
        positions = np.searchsorted(shared_keys, lookup_keys)
        frequencies = np.append(totals, 0)[positions] * (
            shared_keys[positions] == lookup_keys
        )
        row_ids = segment_ids(offsets)
        n_shared = segment_sums(frequencies > 0, offsets)
        n_shared *= 100 * n_shared >= percent * sizes
        shared_idx = np.flatnonzero((frequencies > 0) & (n_shared > 0)[row_ids])
        shared_idx = shared_idx[
            np.lexsort((frequencies[shared_idx], row_ids[shared_idx]))
        ]
        mean_frequencies = segment_sums(frequencies, offsets) / np.maximum(sizes, 1)
        shared_shingles = shingles[shared_idx]
        columns = [
            digests,
            sizes,
            mean_frequencies,
            pack_sequences(shared_shingles, lengths_to_offsets(n_shared)),
        ]
        return pa.table(columns, ["digest", "size", "typicality", "shared"])

    texts = texts.select("digest", "text")
    locally_deduplicated_df = texts.mapInArrow(
        lambda batches: _deduplicate_batches(batches, MAX_SEEN_DIGESTS), texts.schema
    )
    buckets = locally_deduplicated_df.withColumn(
        "lot", F.pmod(F.xxhash64("digest"), F.lit(n_buckets))
    ).groupBy("lot")
    counts_df = (
        buckets.applyInArrow(count_shingles, SHINGLE_COUNTS_SCHEMA)
        .groupBy("counter")
        .applyInArrow(merge_counts, SHINGLE_COUNTS_SCHEMA)
    )
    return buckets.cogroup(counts_df.groupBy("lot")).applyInArrow(
        rank_shared_shingles, SHARED_SHINGLES_SCHEMA
    )
