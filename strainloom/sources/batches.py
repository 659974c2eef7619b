"""Parquet tables written incrementally in numbered batches.

Batch writes are atomic, and rewriting a batch ID replaces that batch. A job that derives each batch only
from earlier batches is therefore idempotent and can be rerun after a failure at any point.

Lookup tables are sorted by key and stored in small pages, so that `KeyFilter` reads about one page
per key.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from strainloom.functions import quoted
from strainloom.operators.frames import union_all
from strainloom.operators.joins import join_skewed
from strainloom.operators.updates import update_by_key
from strainloom.sources.pruning import KeyFilter
from strainloom.sources.storage import Storage
from strainloom.sources.tables import list_folder_numbers

BATCH = "batch"
REMOVED = "is_removed"
SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 200,
    "parquet.block.size": 32 << 20,
    "compression": "zstd",
}
# Dictionary filtering would decode a row group's entire dictionary again for every lookup key.
LOOKUP_OPTIONS = {"parquet.filter.dictionary.enabled": False}


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**LOOKUP_OPTIONS)


def _write_lookup_table(df: DataFrame, path: str) -> None:
    with Storage(df.sparkSession).staged(path) as staging_path:
        df.write.options(**SMALL_PAGE_OPTIONS).parquet(staging_path)


def get_or_create_lookup_table(
    spark: SparkSession, path: str, build_sorted_df: Callable[[], DataFrame]
) -> DataFrame:
    """Read the lookup table at `path`, first creating it from key-sorted rows if it does not exist."""
    if not Storage(spark).exists(path):
        _write_lookup_table(build_sorted_df(), path)
    return _reader(spark).parquet(path)


def _with_batch_column(schema: StructType | str) -> StructType:
    base_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return StructType([*base_schema, StructField(BATCH, LongType())])


class AppendTable:
    """An output table with one `batch=N` partition per batch, subpartitioned by any `partition_cols`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        partition_cols: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root
        self.schema = _with_batch_column(schema)
        self.partitions = list(partition_cols)

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write `df` as the given batch."""
        with Storage(self.spark).staged(
            f"{self.root}/{BATCH}={batch_id}"
        ) as staging_path:
            df.select(self.schema.fieldNames()[:-1]).write.parquet(
                staging_path, partitionBy=self.partitions
            )

    def read(self) -> DataFrame:
        """Read all committed batches, including the `batch` column."""
        batch_ids = list_folder_numbers(Storage(self.spark), self.root, f"{BATCH}=")
        paths = [f"{self.root}/{BATCH}={n}" for n in batch_ids]
        reader = self.spark.read.schema(self.schema)
        return (
            reader.option("basePath", self.root).parquet(*paths)
            if paths
            else reader.parquet()
        )


class _Segment(NamedTuple):
    """A directory holding batches `first` through `last` at compaction level `level`."""

    last: int
    level: int
    first: int

    def __str__(self) -> str:
        return f"batches_{self.first}_to_{self.last}_level_{self.level}"


class BatchHistory:
    """A log of all batches, stored for lookups by `key` and maintained by tiered compaction.

    Once a level has `fan_in` segments, they are merged through `compact_fn` into one segment at the next level.
    Both the segments opened per lookup and the rewrites per row therefore grow logarithmically with the batch count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        key: str,
        fan_in: int = 8,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = spark
        self._root = root
        self._schema = _with_batch_column(schema)
        self._key = key
        self._fan_in = fan_in
        self._condense = compact_fn

    def _segments(self, before: int | None) -> list[_Segment]:
        """Return the fewest segments that cover all batches earlier than `before`, newest first."""
        names = Storage(self._spark).children(self._root)
        matches = (
            re.fullmatch(r"batches_(\d+)_to_(\d+)_level_(\d+)", name) for name in names
        )
        selected = []
        for segment in sorted(
            (_Segment(*map(int, match.group(2, 3, 1))) for match in matches if match),
            reverse=True,
        ):
            if before is None or segment.last < before:
                selected.append(segment)
                before = segment.first
        return selected

    def _read(
        self, segments: Sequence[_Segment], key_filter: KeyFilter | None = None
    ) -> DataFrame:
        df = (
            _reader(self._spark)
            .schema(self._schema)
            .parquet(*(f"{self._root}/{segment}" for segment in segments))
        )
        if not segments:
            return df.limit(0)
        df = key_filter.pick(df) if key_filter else df
        return self._condense(df) if len(segments) > 1 else df

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if there are no batches."""
        return next((segment.last for segment in self._segments(None)), None)

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write `df` as the given batch and return it as read back from storage. Batch IDs start at 0."""
        latest = appended = _Segment(batch_id, 0, batch_id)
        df = df.withColumn(BATCH, F.lit(batch_id).cast("long")).select(
            *map(quoted, self._schema.fieldNames())
        )
        _write_lookup_table(
            df.sortWithinPartitions(self._key), f"{self._root}/{appended}"
        )
        for segments in batched(self._segments(before=batch_id), self._fan_in - 1):
            if [segment.level for segment in segments] != [latest.level] * (
                self._fan_in - 1
            ):
                break
            # The row hash is a secondary sort key that lets the sort spread a hot key across partitions.
            merged_df = self._read([latest, *segments]).sort(
                self._key, F.xxhash64(*map(quoted, df.columns))
            )
            latest = _Segment(batch_id, latest.level + 1, segments[-1].first)
            _write_lookup_table(merged_df, f"{self._root}/{latest}")
        return self._read([appended]).drop(BATCH)

    def read(
        self, key_filter: KeyFilter | None = None, before: int | None = None
    ) -> DataFrame:
        """Read rows with their `batch` column, optionally filtered by key and to batches earlier than `before`."""
        return self._read(self._segments(before), key_filter)


class KeyedTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    A batch writes only those keys, and readers apply the `BatchHistory` on top of the initial snapshot.
    """

    def __init__(
        self, spark: SparkSession, root: str, keys: Sequence[str], fan_in: int = 8
    ):
        self.spark = spark
        self.root = root
        self.keys = list(keys)
        self.fan_in = fan_in

    def is_seeded(self) -> bool:
        """Return whether the initial snapshot exists."""
        return Storage(self.spark).exists(f"{self.root}/initial")

    def seed(self, df: DataFrame, is_sorted: bool = False) -> None:
        """Write the initial snapshot, which defines the table's schema, unless it already exists."""
        if not self.is_seeded():
            _write_lookup_table(
                df if is_sorted else df.sort(self.keys), f"{self.root}/initial"
            )

    @cached_property
    def initial(self) -> DataFrame:
        """The initial snapshot, before any batch is applied."""
        return _reader(self.spark).parquet(f"{self.root}/initial")

    @cached_property
    def _changes(self) -> BatchHistory:
        schema = StructType([*self.initial.schema, StructField(REMOVED, BooleanType())])
        return BatchHistory(
            self.spark,
            f"{self.root}/changes",
            schema,
            self.keys[0],
            self.fan_in,
            self._newest,
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        latest_batch_per_key = changes.groupBy(*self.keys).agg(
            F.max(BATCH).alias(BATCH)
        )
        return join_skewed(
            changes, latest_batch_per_key, [*self.keys, BATCH], "left_semi"
        )

    def next_batch(self) -> int:
        """Return the ID following the latest committed batch, or 0 if there are no batches."""
        last_batch_id = self._changes.last_batch()
        return 0 if last_batch_id is None else last_batch_id + 1

    def upsert(
        self, batch_id: int, df: DataFrame, removed: DataFrame | None = None
    ) -> DataFrame:
        """Replace all rows whose key is in `df` or `removed` with `df`, and return the upserted rows as read back."""
        change_dfs = [df.withColumn(REMOVED, F.lit(False))]
        if removed is not None:
            change_dfs.append(removed.select(*self.keys, F.lit(True).alias(REMOVED)))
        return (
            self._changes.append(batch_id, union_all(change_dfs))
            .filter(~F.col(REMOVED))
            .drop(REMOVED)
        )

    def update(self, batch_id: int, updates: DataFrame) -> DataFrame:
        """Apply the column values in `updates` to all rows that match on the first key column.

        `updates` must be materialized and unique on that column. Only matching rows are read and rewritten, and they
        are returned as read back. Unmatched updates are ignored.
        """
        existing_df = self.read(KeyFilter(updates, self.keys[0]), before=batch_id)
        return self.upsert(
            batch_id, update_by_key(existing_df, updates, self.keys[0], hot_keys=True)
        )

    def read(
        self, key_filter: KeyFilter | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current state, or the state just prior to batch `before`, optionally filtered by key."""
        changes = self._changes.read(key_filter, before)
        unchanged = join_skewed(
            key_filter.pick(self.initial) if key_filter else self.initial,
            changes,
            self.keys,
            "left_anti",
        )
        return unchanged.unionByName(
            changes.filter(~F.col(REMOVED)).drop(REMOVED, BATCH)
        )

    def changed(self, since: int = 0) -> tuple[DataFrame, DataFrame]:
        """Return the keys upserted or deleted in batch `since` or later, and their current rows."""
        changes = self._changes.read().filter(F.col(BATCH) >= since)
        return changes.select(self.keys).distinct(), changes.filter(
            ~F.col(REMOVED)
        ).drop(REMOVED, BATCH)
