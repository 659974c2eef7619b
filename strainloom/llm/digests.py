"""Compute digests of lists that may be too large to fit in a single column value."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strainloom.llm.arrays import to_list_array, run_offsets, run_starts

DIGESTS_PER_BATCH = 10_000
IDS_PER_CHUNK = 256


def id_list_digests(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return each group's keys and `sha256`, the digest of its ids as comma-separated decimals in ascending order.

    Keys and ids must be non-null 64-bit integers. Sorting and serializing a long list is distributed across tasks.
    SHA-256 is sequential, so a single task then hashes the group's chunks, holding one batch in memory at a time.
    """
    key_schema = df.select(*keys).schema.toDDL()

    def serialize_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = run_starts(*(batch[key].to_numpy() for key in keys))
            starts[::IDS_PER_CHUNK] = True
            chunks = pc.binary_join(
                to_list_array(batch[id_col].cast(pa.string()), run_offsets(starts)), ","
            )
            yield batch.filter(starts).append_column("piece", chunks.cast(pa.binary()))

    def hash_groups(chunks: Iterable[tuple]) -> Iterator[tuple]:
        for key, group in groupby(chunks, lambda row: row[:-1]):
            digest = hashlib.sha256(next(group)[-1])
            for *_, chunk in group:
                digest.update(b"," + chunk)
            yield *key, digest.hexdigest()

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for digest_rows in batched(hash_groups(chunks), DIGESTS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*digest_rows))), [*keys, "sha256"])

    chunks_df = (
        df.select(*keys, id_col)
        .sort(*keys, id_col)
        .mapInArrow(serialize_ids, f"{key_schema}, {id_col} long, piece binary")
    )
    sorted_df = (
        chunks_df.repartition(*keys).sortWithinPartitions(*keys, id_col).drop(id_col)
    )
    return sorted_df.mapInArrow(hash_partition, f"{key_schema}, sha256 string")
