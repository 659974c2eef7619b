"""Split long sequences into consecutive chunks, closing each chunk when it reaches a total weight.

A chunk boundary depends on every preceding row, but the computation is still parallel. The only state a range of
rows needs is the fill level of the open chunk, which is one of `capacity` values. Each range is summarized by
the progress it makes from every possible fill level, and these summaries are combined in a tree (a prefix scan).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strainloom.operators.joins import join_skewed

FAN_IN = 64


def _apply_summaries(progress: Column, summaries: Column, capacity: int) -> Column:
    """Apply summaries in order. Progress is the closed chunk count times `capacity`, plus the open chunk's weight."""

    def apply_summary(acc: Column, increments: Column) -> Column:
        return acc + F.get(increments, (acc % capacity).cast("int"))

    return F.aggregate(summaries, progress, apply_summary)


def _with_progress(
    nodes: DataFrame, keys: Sequence[str], span: int, capacity: int
) -> DataFrame:
    """Add the cumulative `_progress` before each tree node. A group's `_position` values differ by at most `span`."""
    if span <= FAN_IN:
        nodes = nodes.withColumns(
            {"_parent": F.lit(0), "_start": F.lit(0).cast("long")}
        )
    else:
        nodes = nodes.withColumn("_parent", F.expr(f"_position div {FAN_IN}"))
        children = F.sort_array(F.collect_list(F.struct("_position", "_gains")))[
            "_gains"
        ]
        increments = F.transform(
            _fill_levels(capacity),
            lambda fill: _apply_summaries(fill, F.col("children"), capacity) - fill,
        )
        parents = nodes.groupBy(*keys, "_parent").agg(children.alias("children"))
        parents = parents.select(
            *keys, F.col("_parent").alias("_position"), increments.alias("_gains")
        )
        parent_offsets = _with_progress(parents, keys, span // FAN_IN + 1, capacity)
        parent_offsets = parent_offsets.selectExpr(
            *keys, "_position AS _parent", "_progress AS _start"
        )
        nodes = join_skewed(nodes, parent_offsets, [*keys, "_parent"])
    sibling_window = (
        Window.partitionBy(*keys, "_parent")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    progress = _apply_summaries(
        F.col("_start"), F.collect_list("_gains").over(sibling_window), capacity
    )
    return nodes.withColumn("_progress", progress).drop("_parent", "_start")


def _fill_levels(capacity: int) -> Column:
    return F.expr(f"sequence(0L, {capacity - 1:d}L)")


def pack_in_order(
    df: DataFrame, keys: Sequence[str], position: str, weight_col: str, capacity: int
) -> DataFrame:
    """Add `piece`, a 0-based chunk index per group. A chunk ends with the row that brings its weight to `capacity`.

    Positions must be non-negative and unique within a group, and weights must be non-negative integers. The input
    is read once per tree level, so pass a materialized DataFrame.
    """
    spans = df.groupBy(*keys).agg((F.max(position) - F.min(position)).alias("span"))
    max_span = spans.agg(F.max("span")).first()[0] or 0
    increments = F.transform(
        _fill_levels(capacity), lambda fill: F.least(F.col(weight_col), capacity - fill)
    )
    nodes = _with_progress(
        df.withColumns({"_position": F.col(position), "_gains": increments}),
        keys,
        max_span,
        capacity,
    )
    return nodes.withColumn("piece", F.expr(f"_progress div {capacity:d}")).drop(
        "_position", "_gains", "_progress"
    )
