"""The catalog of named input tables for all jobs. Each is validated against its declared schema on first use."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from strainloom.functions.visibility import DEFAULT_POLICY, Policy
from strainloom.operators.skew import HotKeys, find_hot_keys
from strainloom.session import map_in_parallel
from strainloom.sources.schemas import SCHEMAS, SchemaError, check_schema
from strainloom.sources.storage import Storage


def scan_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet data as the named input table, keeping any undeclared columns.

    The stored schema is validated rather than overridden, because Spark would fill a missing column
    with nulls and the jobs would then publish empty fields.
    """
    Storage(spark).recover(path)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        raise SchemaError(f"table {table} cannot be read at {path}") from error
    check_schema(table, df.schema)
    return df


class Catalog:
    """Input tables from a single source, with the policy that jobs use to interpret their codes.

    `catalog["strains"]` selects only the declared columns, so extra columns cannot collide with those a job adds.
    Jobs that write a table back use `whole` to preserve all its columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        load_table: Callable[[str], DataFrame],
        tables: Mapping[str, DataFrame] | None = None,
        policy: Policy = DEFAULT_POLICY,
    ):
        self.spark = spark
        self.policy = policy
        self._read = load_table
        self._tables = dict(tables or {})
        self._hot_keys: dict[tuple[str, str], HotKeys] = {}

    def whole(self, table: str) -> DataFrame:
        """Return a table with all its stored columns, including undeclared ones."""
        if table not in self._tables:
            self._tables[table] = self._read(table)
        return self._tables[table]

    def __getitem__(self, table: str) -> DataFrame:
        df = self.whole(table)
        declared_cols = SCHEMAS[table].fieldNames()
        return df if df.columns == declared_cols else df.select(declared_cols)

    def require(self, *tables: str) -> list[DataFrame]:
        """Open the tables eagerly, so that an invalid one fails the job before it writes any output."""
        map_in_parallel(
            self.spark,
            self.whole,
            [table for table in tables if table not in self._tables],
        )
        return [self[table] for table in tables]

    def hot_keys(self, table: str, column: str) -> HotKeys:
        """Return the skewed values of a join key. Detection scans only that column, and the result is cached."""
        if (table, column) not in self._hot_keys:
            self._hot_keys[table, column] = find_hot_keys(self.whole(table), column)
        return self._hot_keys[table, column]

    def replacing(self, **overrides: DataFrame) -> Catalog:
        """Return a copy of the catalog with the given tables overridden, e.g. by an upstream job's output."""
        for table, df in overrides.items():
            check_schema(table, df.schema)
        return Catalog(self.spark, self.whole, overrides, self.policy)

    def overlaid(self, folder: str) -> Catalog:
        """Return a copy of the catalog overridden by the tables in `folder`, e.g. a saved version."""
        names = Storage(self.spark).children(folder)
        if not (tables := [table for table in SCHEMAS if f"{table}.parquet" in names]):
            raise SchemaError(f"no table lies in {folder}")
        return self.replacing(
            **{
                table: scan_table(self.spark, f"{folder}/{table}.parquet", table)
                for table in tables
            }
        )

    def under(self, policy: Policy) -> Catalog:
        """Return a catalog with the same tables and the given policy."""
        return Catalog(self.spark, self.whole, policy=policy)


Source = str | os.PathLike | Catalog


def open_catalog(
    spark: SparkSession, source: Source, policy: Policy | None = None
) -> Catalog:
    """Open a directory of `NAME.parquet` tables or reuse an existing catalog, optionally overriding its policy."""
    if policy:
        return open_catalog(spark, source).under(policy)
    if isinstance(source, Catalog):
        return source
    return Catalog(
        spark,
        lambda table: scan_table(spark, f"{os.fspath(source)}/{table}.parquet", table),
    )
