"""Running totals and nearest non-null values within groups of any size.

A window function sorts each group in a single task. This module range-partitions oversized groups into
blocks at sampled boundaries. Windows run within each block, and one summary row per block propagates
the result across boundaries. When no group is large, the plan is an ordinary window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from strainloom.functions import ColumnOrName, as_column
from strainloom.operators.joins import join_skewed
from strainloom.session import shuffle_partitions
from strainloom.sources.workspace import materialize

MIN_BLOCK_ROWS_SETTING = "spark.strainloom.minBlockRows"
DEFAULT_MIN_BLOCK_ROWS = 100_000
BLOCKS_PER_PARTITION = 4
SAMPLES_PER_BLOCK = 32


def _build_window_frame(
    keys: Sequence[str], order_by: Sequence[str], after: bool
) -> WindowSpec:
    """Build a window frame over the rows before the current one, or after it if `after` is set.

    The latter reverses the sort order, because Spark evaluates only a growing frame in linear time.
    """
    direction = F.desc if after else F.asc
    return (
        Window.partitionBy(*keys)
        .orderBy(*map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class RunningSum:
    """The sum of a value over the rows before the current one, or after it; 0 if there are none."""

    value: ColumnOrName
    after: bool = False

    def of_block(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def over(self, value: ColumnOrName, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    def merge(self, in_block: Column, from_other_blocks: Column) -> Column:
        return in_block + F.coalesce(from_other_blocks, F.lit(0))


@dataclass(frozen=True)
class NearestNonNull:
    """The closest non-null value before the current row, or after it; null if there is none."""

    value: ColumnOrName
    after: bool = False

    def of_block(self, sort_key: Column) -> Column:
        agg_func = F.min_by if self.after else F.max_by
        return agg_func(self.value, F.when(as_column(self.value).isNotNull(), sort_key))

    def over(self, value: ColumnOrName, window: WindowSpec) -> Column:
        return F.last(value, ignorenulls=True).over(window)

    def merge(self, in_block: Column, from_other_blocks: Column) -> Column:
        return F.coalesce(in_block, from_other_blocks)


class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order_by` (ascending, nulls first), with reusable block boundaries.

    `df` is used only to sample the boundaries once, so it can be a cheaper proxy for the data scanned later,
    such as the same rows before a filter. Results are exact regardless of where the boundaries fall.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        self._fences, self._most_fences = None, 0
        spark, row_count = df.sparkSession, df.count()
        min_block_rows = int(
            spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(DEFAULT_MIN_BLOCK_ROWS))
        )
        block_rows = max(
            min_block_rows,
            row_count // (BLOCKS_PER_PARTITION * shuffle_partitions(spark)),
        )
        if row_count > 2 * block_rows:
            self._fences = materialize(self._sample_fences(df, block_rows))
            self._most_fences = (
                self._fences.agg(F.max(F.size("_fences"))).first()[0] or 0
            )

    def scan(
        self, df: DataFrame, **aggregates: RunningSum | NearestNonNull
    ) -> DataFrame:
        """Add a column for each named aggregate. Sort keys must be unique within a group."""
        if not self._most_fences:
            return df.withColumns(self._windows(aggregates, self._keys))
        block_keys = [*self._keys, "_block"]
        with_blocks = self._with_blocks(df)
        sort_key = F.struct(*self._order)
        summaries = (
            with_blocks.filter("_is_split")
            .groupBy(*block_keys)
            .agg(
                *(
                    agg.of_block(sort_key).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        cross_block_cols = [
            agg.over(
                name, _build_window_frame(self._keys, ["_block"], agg.after)
            ).alias(name)
            for name, agg in aggregates.items()
        ]
        carryover = summaries.select(
            *block_keys, F.struct(*cross_block_cols).alias("_carried")
        )
        scanned = join_skewed(
            with_blocks.withColumns(self._windows(aggregates, block_keys)),
            F.broadcast(carryover),
            block_keys,
            "left",
        )
        merged_cols = {
            name: agg.merge(F.col(name), F.col("_carried")[name])
            for name, agg in aggregates.items()
        }
        return scanned.withColumns(merged_cols).drop("_block", "_is_split", "_carried")

    def _windows(
        self, aggregates: dict[str, RunningSum | NearestNonNull], keys: Sequence[str]
    ) -> dict[str, Column]:
        return {
            name: agg.over(agg.value, _build_window_frame(keys, self._order, agg.after))
            for name, agg in aggregates.items()
        }

    def _sample_fences(self, df: DataFrame, block_rows: int) -> DataFrame:
        """Sample about one block boundary per `block_rows` rows of each group. Small groups get none.

        Block size scales with the table. That limits the boundaries and block summaries to a few per shuffle
        partition regardless of row count, which makes both safe to broadcast.
        """
        stride = min(SAMPLES_PER_BLOCK, block_rows)
        columns = [*self._keys, *self._order]
        sample = (
            df.select(columns)
            .filter(F.pmod(F.xxhash64(*columns), block_rows // stride) == 0)
            .distinct()
        )
        rank = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(*self._order)
        )
        boundaries = sample.withColumn("_rank", rank).filter(
            F.col("_rank") % stride == 0
        )
        return boundaries.groupBy(*self._keys).agg(
            F.sort_array(F.collect_list(F.struct(*self._order))).alias("_fences")
        )

    def _with_blocks(self, df: DataFrame) -> DataFrame:
        """Assign each row a block index by binary search over its group's boundaries."""
        df = join_skewed(df, F.broadcast(self._fences), self._keys, "left").withColumn(
            "_block", F.lit(0)
        )
        block = F.col("_block")
        sort_key = F.struct(*self._order)
        for bit in reversed(range(self._most_fences.bit_length())):
            candidate_block = block + 2**bit
            reaches_boundary = F.get("_fences", candidate_block - 1) <= sort_key
            df = df.withColumn(
                "_block", F.when(reaches_boundary, candidate_block).otherwise(block)
            )
        return df.withColumn("_is_split", F.col("_fences").isNotNull()).drop("_fences")


def add_member_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningSum | NearestNonNull,
) -> DataFrame:
    """Add each row's 1-based `member_pos`, its group's `member_count` and any additional named aggregates."""
    one = F.lit(1)
    scanned = OrderedGroups(df, keys, order_by).scan(
        df, _before=RunningSum(one), _after=RunningSum(one, after=True), **aggregates
    )
    position = F.col("_before") + 1
    with_counts = scanned.withColumns(
        {"member_pos": position, "member_count": position + F.col("_after")}
    )
    return with_counts.drop("_before", "_after")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add global 1-based row numbers in the given order. Tied rows get consecutive numbers."""
    df = materialize(df.withColumn("_all", F.lit(0)))
    numbered = OrderedGroups(df, ["_all"], order_by).scan(
        df, _before=RunningSum(F.lit(1))
    )
    return numbered.withColumn(output_col, F.col("_before") + 1).drop("_all", "_before")
