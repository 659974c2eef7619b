"""Catalogue patches: the difference between two catalogue states, stored as one delta per changed table.

A patch contains both old and new rows, so it can be applied in either direction and can detect conflicts. It tracks
every stored column, whether or not it is declared in the schema, except those rebuilt by the nightly jobs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom.functions import quoted
from strainloom.operators import deltas
from strainloom.operators.deltas import COPIES_COLUMN
from strainloom.operators.frames import create_literal_df, union_all
from strainloom.plans.changes.capture import CaptureError
from strainloom.session import map_in_parallel
from strainloom.sources.catalog import Catalog
from strainloom.sources.pruning import KeyFilter
from strainloom.sources.schemas import CATALOG_TABLES, DERIVED_VALUES, PRIMARY_KEYS
from strainloom.sources.storage import Storage
from strainloom.sources.tables import StagedVersion, VersionStore
from strainloom.sources.workspace import materialize

UNTRACKED_COLUMNS = {"strains": tuple(DERIVED_VALUES)}
# Subfolder of a saved version that stores the patch that produced it.
CHANGES_FOLDER = "changes"
CHANGED_ROWS_SCHEMA = "table_name string, row_key string, change_kind string, changed_columns string, copies long"
CONFLICTS_SCHEMA = "table_name string, row_key string, conflict string"


class ConflictError(ValueError):
    """Raised when a patch cannot be applied because its target rows have conflicting changes."""


def select_tracked_columns(catalog: Catalog, table: str) -> DataFrame:
    """Return a table with only the columns tracked by patches."""
    return catalog.whole(table).drop(*UNTRACKED_COLUMNS.get(table, ()))


def compute_fingerprints(tables: Mapping[str, DataFrame]) -> dict[str, list[int]]:
    """Compute the row count and hash sum of each catalogue table from rows with signed counts.

    Both are additive: a table's fingerprint after a delta is its previous fingerprint plus that of the delta.
    """
    fingerprints = {table: [0, 0] for table in CATALOG_TABLES}
    if tables:
        hashed = union_all(
            df.select(
                F.lit(table).alias("name"),
                COPIES_COLUMN,
                deltas.row_hash(df).cast("decimal(19)").alias("hash"),
            )
            for table, df in tables.items()
        )
        totals = hashed.groupBy("name").agg(
            F.sum(COPIES_COLUMN), F.sum(F.col(COPIES_COLUMN) * F.col("hash"))
        )
        fingerprints |= {
            table: [row_count, int(hash_sum)]
            for table, row_count, hash_sum in totals.collect()
        }
    return fingerprints


def _row_identifier_columns(table: str) -> list[Column]:
    """Return the columns that identify a row in reports: its table and primary key, or both foreign keys for a link."""
    key_columns = (
        [PRIMARY_KEYS[table]]
        if table in PRIMARY_KEYS
        else CATALOG_TABLES[table].fieldNames()
    )
    row_key = F.array_join(
        F.array(*(F.col(name).cast("string") for name in key_columns)), "/", ""
    )
    return [F.lit(table).alias("table_name"), row_key.alias("row_key")]


def _classify_changed_rows(table: str, delta: DataFrame) -> DataFrame:
    copies = F.col(COPIES_COLUMN)
    if table not in PRIMARY_KEYS:
        change_kind = F.when(copies > 0, "I").otherwise("D")
        return delta.select(
            *_row_identifier_columns(table),
            change_kind.alias("change_kind"),
            F.abs(copies).alias("copies"),
        )
    value_columns = sorted(deltas.value_columns(delta))
    values = F.struct(*map(quoted, value_columns))
    paired = delta.groupBy(PRIMARY_KEYS[table]).agg(
        F.min_by(values, copies).alias("old"),
        F.max_by(values, copies).alias("new"),
        F.sum(copies).alias(COPIES_COLUMN),
    )
    changed_columns = (
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in value_columns
    )
    return paired.select(
        *_row_identifier_columns(table),
        F.when(copies > 0, "I")
        .when(copies < 0, "D")
        .otherwise("U")
        .alias("change_kind"),
        F.when(copies == 0, F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        F.lit(1).cast("long").alias("copies"),
    )


@dataclass(frozen=True)
class Patch:
    """A set of materialized deltas, one per changed table."""

    spark: SparkSession
    tables: Mapping[str, DataFrame]

    @classmethod
    def between(
        cls,
        old_catalog: Catalog,
        new_catalog: Catalog,
        tables: Sequence[str] = tuple(CATALOG_TABLES),
    ) -> Patch:
        """Diff two catalogues. For tables with a primary key, only rows whose hashes differ are compared by value."""

        def diff_table(table: str) -> DataFrame | None:
            old = select_tracked_columns(old_catalog, table)
            new = select_tracked_columns(new_catalog, table)
            key = PRIMARY_KEYS.get(table)
            if deltas.have_equal_rows(old, new) and (
                not key or deltas.has_unique_key(new, key)
            ):
                return None
            if key:
                changed_keys = materialize(deltas.find_changed_keys(old, new, key))
                changed_count, invalid_count = changed_keys.agg(
                    F.count("*"), F.count_if("is_invalid")
                ).first()
                if invalid_count:
                    raise CaptureError(f"table {table} has a null or repeated {key}")
                if not changed_count:
                    return None
                old, new = map(KeyFilter(changed_keys, key).pick, (old, new))
            delta = materialize(deltas.compute_delta(old, new))
            return delta if key or not delta.isEmpty() else None

        table_deltas = zip(
            tables, map_in_parallel(new_catalog.spark, diff_table, tables)
        )
        return cls(
            new_catalog.spark,
            {table: delta for table, delta in table_deltas if delta is not None},
        )

    @classmethod
    def load(cls, spark: SparkSession, *folders: str) -> Patch:
        """Load the patches saved in `folders` and combine them into a single net patch."""
        listings = {folder: Storage(spark).children(folder) for folder in folders}
        paths = {}
        for table in CATALOG_TABLES:
            if matching_folders := [
                folder
                for folder, names in listings.items()
                if f"{table}.parquet" in names
            ]:
                paths[table] = [
                    f"{folder}/{table}.parquet" for folder in matching_folders
                ]

        def read_delta(table: str) -> DataFrame:
            delta = spark.read.parquet(*paths[table], mergeSchema=len(paths[table]) > 1)
            return (
                materialize(deltas.consolidate_deltas(delta))
                if len(paths[table]) > 1
                else delta
            )

        return cls(spark, dict(zip(paths, map_in_parallel(spark, read_delta, paths))))

    def save(self, folder: str) -> None:
        """Write the deltas to a new folder, which is created even if the patch is empty."""
        Storage(self.spark).make_folder(folder)
        StagedVersion(self.spark, folder, folder).write(**self.tables)

    def reversed(self) -> Patch:
        """Return the inverse of this patch."""
        return Patch(
            self.spark,
            {table: deltas.invert_delta(delta) for table, delta in self.tables.items()},
        )

    def changed_rows(self) -> DataFrame:
        """Report inserted, updated and deleted rows, with `changed_columns` for updates and `copies` for links."""
        reports = (
            _classify_changed_rows(table, delta) for table, delta in self.tables.items()
        )
        return union_all(
            [create_literal_df(self.spark, [], CHANGED_ROWS_SCHEMA), *reports]
        )

    def conflicts(self, catalog: Catalog) -> DataFrame:
        """Report conflicts with a catalogue: "missing" if an expected row is absent, "taken" if a key is in use."""
        reports = [create_literal_df(self.spark, [], CONFLICTS_SCHEMA)]
        for table, delta in self.tables.items():
            table_conflicts = deltas.find_conflicts(
                select_tracked_columns(catalog, table), delta, PRIMARY_KEYS.get(table)
            )
            reports.append(
                table_conflicts.select(*_row_identifier_columns(table), "conflict")
            )
        return union_all(reports)

    def applied_to(self, catalog: Catalog) -> Catalog:
        """Return the patched catalogue without checking for conflicts or writing any data."""
        patched = {
            table: deltas.apply_delta(
                catalog.whole(table),
                delta,
                PRIMARY_KEYS.get(table),
                UNTRACKED_COLUMNS.get(table, ()),
            )
            for table, delta in self.tables.items()
        }
        return catalog.replacing(**patched)

    def commit(self, catalog: Catalog, target: str) -> str:
        """Save the changed tables and the patch as the next version under `target`, and return its path.

        A conflict in any table aborts the entire commit.
        """
        if sample_conflicts := self.conflicts(catalog).take(5):
            raise ConflictError(
                "; ".join(
                    "row {1} of {0} is {2}".format(*conflict)
                    for conflict in sample_conflicts
                )
            )
        patched = self.applied_to(catalog)
        with VersionStore(self.spark, target).adding() as staged:
            staged.write(**{table: patched.whole(table) for table in self.tables})
            self.save(f"{staged.folder}/{CHANGES_FOLDER}")
        return staged.path


def load_patch(spark: SparkSession, version_path: str) -> Patch:
    """Load the patch that produced a saved version."""
    if not Storage(spark).exists(folder := f"{version_path}/{CHANGES_FOLDER}"):
        raise FileNotFoundError(f"no changes have been saved in {version_path}")
    return Patch.load(spark, folder)
