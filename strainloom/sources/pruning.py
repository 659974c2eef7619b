"""Data skipping for key lookups on tables sorted by key.

The keys become a predicate that Spark pushes down to Parquet, which uses statistics to skip files, row groups and
pages. Keys are enumerated in IN lists while they fit in a query plan; larger sets use ranges around key clusters.
Ranges over scattered keys match nearly all rows, so a Bloom filter is applied before any join shuffles them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType

from strainloom.operators.joins import join_skewed, bloom_filter_join

# Spark pushes down individual values for IN lists up to this threshold, and only the min/max range for longer lists.
IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
MAX_IN_LISTS = 256
MAX_RANGES = 256
# A gap is not worth an extra predicate if the next range is at least this many times as wide.
WIDTH_PER_GAP = 8


def _literal(value: int | str | date) -> str:
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    return f"DATE '{value}'" if isinstance(value, date) else f"{value}L"


def _any_of(predicates: Sequence[str]) -> str:
    """Combine predicates with OR in a balanced tree, since Spark and Parquet traverse it recursively."""
    if len(predicates) < 2:
        return predicates[0] if predicates else "false"
    mid = len(predicates) // 2
    return f"({_any_of(predicates[:mid])} OR {_any_of(predicates[mid:])})"


def _merge_nearby_ranges(ranges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges separated by small gaps, since every scanned row is tested against all remaining ranges."""
    merged = []
    for low, high in ranges:
        should_merge = merged and (low - merged[-1][1]) * WIDTH_PER_GAP <= high - low
        merged.append((merged.pop()[0] if should_merge else low, high))
    return merged


class KeyFilter:
    """A filter that selects the rows of a larger table whose keys appear in a materialized batch.

    Scans are pruned on the first key column, which must have an integral, string or date type.
    """

    def __init__(self, df: DataFrame, *columns: str):
        self.columns = list(columns)
        self._type = df.schema[columns[0]].dataType
        if not isinstance(self._type, IntegralType | StringType | DateType):
            raise TypeError(f"cannot look rows up by a {self._type.simpleString()}")
        self._rows = df.select(*columns).distinct()
        self._values = df.select(F.col(columns[0]).alias("key")).dropna()
        self._per_list = max(
            int(df.sparkSession.conf.get(IN_FILTER_THRESHOLD_SETTING)), 1
        )

    @cached_property
    def _listed(self) -> list | None:
        """The sorted distinct values of the first key column, or None if there are too many for IN lists."""
        rows = self._values.distinct().take(MAX_IN_LISTS * self._per_list + 1)
        return (
            sorted(value for (value,) in rows)
            if len(rows) <= MAX_IN_LISTS * self._per_list
            else None
        )

    def _buckets(self) -> list[str]:
        """Return SQL expressions that bucket adjacent keys, from finest to coarsest (one or two buckets)."""
        if isinstance(self._type, StringType):
            return [f"left(key, {length})" for length in reversed(range(24))]
        numeric_key = "unix_date(key)" if isinstance(self._type, DateType) else "key"
        return [
            f"shiftright(bigint({numeric_key}), {bits})" for bits in range(3, 64, 3)
        ]

    def _ranges(self) -> list[tuple]:
        """Return the min and max key per bucket, at the finest granularity with about `MAX_RANGES` buckets or fewer."""
        counts = self._values.selectExpr(
            *(f"approx_count_distinct({expr})" for expr in self._buckets())
        ).first()
        bucket_expr = next(
            expr for expr, count in zip(self._buckets(), counts) if count <= MAX_RANGES
        )
        bounds_df = self._values.groupBy(F.expr(bucket_expr)).agg(
            F.min("key"), F.max("key")
        )
        ranges = sorted(row[1:] for row in bounds_df.collect())
        return (
            _merge_nearby_ranges(ranges)
            if isinstance(self._type, IntegralType)
            else ranges
        )

    @cached_property
    def _condition(self) -> Column:
        if self._listed is None:
            clauses = (
                f">= {_literal(lo)} AND `{self.columns[0]}` <= {_literal(hi)}"
                for lo, hi in self._ranges()
            )
        else:
            clauses = (
                f"IN ({', '.join(map(_literal, chunk))})"
                for chunk in batched(self._listed, self._per_list)
            )
        return F.expr(
            _any_of([f"(`{self.columns[0]}` {clause})" for clause in clauses])
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter `df` at scan time. The result may still contain non-matching rows."""
        pruned_df = df.filter(self._condition)
        if self._listed is not None:
            return pruned_df
        return bloom_filter_join(
            pruned_df, self._values.toDF(self.columns[0]), self.columns[0]
        )

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` that match any of the keys."""
        if len(self.columns) == 1 and self._listed is not None:
            return self.narrow(df)
        return join_skewed(self.narrow(df), self._rows, self.columns, "left_semi")
