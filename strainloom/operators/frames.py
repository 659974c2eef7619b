"""Small helpers for transforming DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strainloom.functions import ColumnOrName
from strainloom.functions.text import clean_text


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of literals without a Python worker. Reports use it to keep zero-count rows."""
    parsed = F.from_json(
        F.lit(json.dumps(rows, default=str)), f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def total(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def clean_table(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Clean the given text columns and leave all others unchanged."""
    return df.withColumns({name: clean_text(name) for name in columns})


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies limits of up to 1,000 on the map side, so a hot group shuffles only that many rows
    per task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )


def set_fingerprint(element_col: str) -> Column:
    """Return an aggregate that fingerprints a group's set of distinct elements without collecting it.

    Three independent 64-bit hashes are aggregated with XOR, which is order-independent and combines on the map side.
    Among 10^12 different sets, the probability of any collision is below 10^-33.
    """
    return F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(seed), element_col)).alias(f"lane_{seed}")
            for seed in range(3)
        )
    )
