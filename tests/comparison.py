"""Test helpers for building small inputs and verifying results, including against DuckDB on the same tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def connect(catalog_dir: str | Path):
    """Open a DuckDB connection with a view for each table in `catalog_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(catalog_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def query_rows(sql: str, catalog_dir: str | Path) -> list[tuple]:
    """Run a DuckDB query over the tables in `catalog_dir` and return its rows."""
    return connect(catalog_dir).sql(sql).fetchall()


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows using a null-safe key, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(df: DataFrame, sql: str, catalog_dir: str | Path) -> int:
    """Assert that schemas and rows match, ignoring row order (1e-9 relative tolerance for doubles); return row count."""
    connection = connect(catalog_dir)
    connection.register("collected", df.toArrow())
    select_exprs = [
        f"{name}::TIMESTAMP AS {name}" if dtype == "timestamp" else name
        for name, dtype in df.dtypes
    ]
    connection.execute(
        f"CREATE TABLE actual AS SELECT {', '.join(select_exprs)} FROM collected"
    )
    connection.execute(f"CREATE TABLE expected AS {sql}")

    def query_both_tables(query: str) -> list[list[tuple]]:
        pairs = (("actual", "expected"), ("expected", "actual"))
        return [
            connection.sql(query.format(this=this, other=other)).fetchall()
            for this, other in pairs
        ]

    actual_schema, expected_schema = query_both_tables(
        "SELECT column_name, column_type FROM (DESCRIBE {this})"
    )
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} should be {expected_schema}"
    double_cols = ", ".join(name for name, dtype in df.dtypes if dtype == "double")
    exact_cols = ", ".join(name for name, dtype in df.dtypes if dtype != "double")
    unexpected, missing = query_both_tables(
        f"SELECT {exact_cols} FROM {{this}} EXCEPT ALL SELECT {exact_cols} FROM {{other}} LIMIT 3"
    )
    assert (
        not unexpected and not missing
    ), f"surplus {str(unexpected)[:600]}, missing {str(missing)[:600]}"
    if double_cols:
        for actual, expected in zip(
            *query_both_tables(
                f"SELECT {double_cols} FROM {{this}} ORDER BY {exact_cols}"
            )
        ):
            assert all(
                a == e or math.isclose(a, e, rel_tol=1e-9)
                for a, e in zip(actual, expected)
            ), (actual, expected)
    return connection.sql("SELECT count(*) FROM actual").fetchall()[0][0]


def session_with_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> SparkSession:
    """Create an isolated session with config overrides that do not affect other tests."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def evaluate_column_function(
    spark: SparkSession, function: Callable[[str], Column], texts: Iterable[str | None]
) -> list:
    """Apply a column function to each string and return the results in input order."""
    return [
        row[0]
        for row in make_df(spark, "text string", zip(texts))
        .select(function("text"))
        .collect()
    ]


def written_bytes(path: str | Path) -> bytes:
    """Read the bytes of a text file, or of a directory's part files concatenated in order."""
    part_files = (
        sorted(Path(path).glob("part-*")) if Path(path).is_dir() else [Path(path)]
    )
    return b"".join(part_file.read_bytes() for part_file in part_files)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After a `collect`, this shows the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def plan_nodes(df: DataFrame) -> list:
    """Return all nodes of a non-adaptive physical plan."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return nodes
