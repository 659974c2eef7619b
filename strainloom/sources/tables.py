"""Atomic table writes: full overwrites, new versions and daily snapshots."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from strainloom.session import map_in_parallel
from strainloom.sources.storage import Storage

DATE_COLUMN = "snapshot_date"
# After a run of short values, Parquet would buffer 10,000 rows before checking the page size again. Links also
# contain repetitive markup, which Zstandard compresses much better than the default codec.
LONG_TEXT_OPTIONS = {
    "parquet.page.size.row.check.min": 4,
    "parquet.page.size.row.check.max": 32,
    "compression": "zstd",
}


def _normalize_uri(uri: str) -> str:
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path).rstrip('/')}/"


def check_no_input_overwrite(target: str, df: DataFrame) -> None:
    """Raise `ValueError` if `target` is an input file of `df` or a directory that contains one."""
    storage = Storage(df.sparkSession)
    if storage.exists(target):
        target_uri = _normalize_uri(storage.uri(target))
        if any(_normalize_uri(file).startswith(target_uri) for file in df.inputFiles()):
            raise ValueError(f"target {target} would overwrite the input")


def write_table(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite the table at `path` through a staged write, and return it as read back from storage."""
    spark = df.sparkSession
    check_no_input_overwrite(path, df)
    with Storage(spark).staged(path) as staging_path:
        df.write.format(file_format).save(staging_path)
    return (
        spark.read.format(file_format)
        .schema(df.schema)
        .option("mode", "FAILFAST")
        .load(path)
    )


@dataclass(frozen=True)
class BucketSpec:
    """A table layout with `count` hash buckets, which lets joins on `keys` read the table without a shuffle."""

    keys: Sequence[str]
    count: int

    @staticmethod
    @contextmanager
    def _external_table(spark: SparkSession, path: str) -> Iterator[tuple[str, str]]:
        """Yield a name and location for a temporary external table, since Spark only buckets named tables.

        The table is dropped on exit, which leaves its files in place.
        """
        table_name = f"buckets_{uuid.uuid4().hex}"
        try:
            yield table_name, unquote(Storage(spark).uri(path))
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition `df` into one partition per bucket."""
        return df.repartition(self.count, *self.keys)

    def write(self, df: DataFrame, path: str) -> None:
        """Write a bucketed table to a new path. Calling `arrange` first produces one file per bucket."""
        with self._external_table(df.sparkSession, path) as (table_name, location):
            writer = df.write.options(**LONG_TEXT_OPTIONS).bucketBy(
                self.count, *self.keys
            )
            writer.saveAsTable(table_name, "parquet", path=location)
        storage = Storage(df.sparkSession)
        if not any(name.startswith("part-") for name in storage.children(path)):
            # Spark writes no bucket files for empty input. Preserve the schema in an empty file named as bucket 0.
            df.limit(0).write.parquet(path, mode="append")
            (empty_file,) = (
                name for name in storage.children(path) if name.startswith("part-")
            )
            storage.move(f"{path}/{empty_file}", f"{path}/part-00000_00000.parquet")

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a bucketed table written by `write`."""
        schema_ddl = spark.read.parquet(path).schema.toDDL()
        bucket_cols = ", ".join(self.keys)
        with self._external_table(spark, path) as (table_name, location):
            escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
            layout_ddl = f"CLUSTERED BY ({bucket_cols}) INTO {self.count} BUCKETS LOCATION '{escaped_location}'"
            spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {layout_ddl}"
            )
            return spark.table(table_name)


def list_folder_numbers(storage: Storage, root: str, prefix: str) -> list[int]:
    """Return the sorted numeric suffixes of the entries in `root` named `<prefix><number>`."""
    matches = (
        re.fullmatch(rf"{re.escape(prefix)}(-?[0-9]+)", name)
        for name in storage.children(root)
    )
    return sorted(int(match[1]) for match in matches if match)


@dataclass(frozen=True)
class StagedVersion:
    """A version that is staged in `folder` and will be committed to `path`."""

    spark: SparkSession
    folder: str
    path: str

    def write(self, **tables: DataFrame) -> list[DataFrame]:
        """Write tables in parallel as `NAME.parquet` and read them back. The results are valid only while staged."""

        def write_and_reload(name: str) -> DataFrame:
            tables[name].write.parquet(f"{self.folder}/{name}.parquet")
            return self.spark.read.schema(tables[name].schema).parquet(
                f"{self.folder}/{name}.parquet"
            )

        return map_in_parallel(self.spark, write_and_reload, tables)


class VersionStore:
    """Immutable version directories (`root/v1`, `root/v2`, ...), each committed atomically by a single rename.

    A multi-table version has the same layout as a catalog, so it can be the source of a downstream job.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._storage = spark, Storage(spark)
        self.root = root

    def paths(self) -> list[str]:
        """Return the paths of all versions, oldest first."""
        return [
            f"{self.root}/v{version}"
            for version in list_folder_numbers(self._storage, self.root, "v")
        ]

    def latest(self) -> str | None:
        """Return the path of the latest version, or None if there are no versions."""
        return next(reversed(self.paths()), None)

    @contextmanager
    def adding(self) -> Iterator[StagedVersion]:
        """Stage the next version, and commit it if the block succeeds and no concurrent writer has taken its number.

        Raise `ValueError` if the root contains anything other than versions, as an input table or catalog would.
        """
        if not all(
            re.fullmatch(r"v[0-9]+|[_.].*", name)
            for name in self._storage.children(self.root)
        ):
            raise ValueError(
                f"target {self.root} is not a folder of versions and could overwrite the input"
            )
        path = f"{self.root}/v{max(list_folder_numbers(self._storage, self.root, 'v'), default=0) + 1}"
        with self._storage.own_folder(self.root, "_staging") as staging_dir:
            yield StagedVersion(self._spark, f"{staging_dir}/output", path)
            self._storage.move(f"{staging_dir}/output", path)


class VersionedTable(VersionStore):
    """A version store in which each version is a full copy of a single table."""

    def save(self, df: DataFrame, bucket_spec: BucketSpec | None = None) -> str:
        """Write a new version and return its path. `df` may be derived from an earlier version."""
        with self.adding() as staged_version:
            if bucket_spec:
                bucket_spec.write(df, staged_version.folder)
            else:
                df.write.options(**LONG_TEXT_OPTIONS).parquet(staged_version.folder)
        return staged_version.path


def write_updated_table(df: DataFrame, target: str) -> DataFrame:
    """Write `df` as the next version under `target`, and return it as read back from storage."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(VersionedTable(spark, target).save(df))


def collect_snapshot_dates(df: DataFrame) -> list[date]:
    """Return the sorted distinct snapshot dates. There is at most one per day, so they are safe to collect."""
    return sorted(row[0] for row in df.select(DATE_COLUMN).distinct().collect())


class SnapshotTable:
    """A date-partitioned Parquet table in which each partition is overwritten independently.

    Unlike with dynamic partition overwrite, a date with no rows is also recorded, and replaces any
    existing rows for that date.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        date_column: str = DATE_COLUMN,
    ):
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._fields = [field for field in parsed_schema if field.name != date_column]
        self._storage = Storage(spark)
        self._date_column = date_column
        self.spark = spark
        self.root = root

    def _path(self, snapshot_date: date) -> str:
        return f"{self.root}/{self._date_column}={snapshot_date.isoformat()}"

    def dates(self) -> list[date]:
        """Return the sorted dates of all committed partitions, including empty ones."""
        name_parts = (name.partition("=") for name in self._storage.children(self.root))
        return [
            date.fromisoformat(value)
            for column, _, value in name_parts
            if column == self._date_column
        ]

    def write(self, df: DataFrame, dates: Iterable[date] = ()) -> None:
        """Overwrite the partitions present in `df` in one pass. Any other `dates` become empty partitions."""
        with self._storage.own_folder(self.root, "_staging") as staging_dir:
            staging_table = SnapshotTable(
                self.spark, f"{staging_dir}/output", df.schema, self._date_column
            )
            df.write.partitionBy(self._date_column).parquet(staging_table.root)
            for snapshot_date in sorted({*staging_table.dates(), *dates}):
                self._storage.make_folder(staging_table._path(snapshot_date))
                self._storage.promote(
                    staging_table._path(snapshot_date), self._path(snapshot_date)
                )

    def write_snapshot(self, df: DataFrame, snapshot_date: date) -> None:
        """Overwrite the snapshot for one date with `df`, even if it is empty."""
        self.write(
            df.withColumn(self._date_column, F.lit(snapshot_date)), [snapshot_date]
        )

    def edition(self, snapshot_date: date) -> str:
        """Return a fingerprint of a partition's file names, which changes each time the partition is rewritten."""
        return hashlib.sha256(
            "/".join(self._storage.children(self._path(snapshot_date))).encode()
        ).hexdigest()

    def retire(self, snapshot_date: date) -> None:
        """Soft-delete a date's partition by moving its files to `_retired`."""
        self._storage.retire(self._path(snapshot_date))

    def read(self) -> DataFrame:
        """Read all snapshots. Filtering on the date column prunes partitions."""
        if not self.dates():
            self._storage.make_folder(self.root)
        schema = StructType([StructField(self._date_column, DateType()), *self._fields])
        return (
            self.spark.read.schema(schema)
            .parquet(self.root)
            .select(schema.fieldNames())
        )
