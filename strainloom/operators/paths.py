"""Shortest distances to the nearest source in a membership graph, where sharing a group is one hop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainloom.operators.joins import join_skewed
from strainloom.sources.workspace import iterate, materialize, scratch_path


def _expand_frontier(state: DataFrame) -> DataFrame:
    """Replace the frontier (rows with a non-null `source`) with its unvisited neighbours."""
    group_sources = (
        state.filter("source IS NOT NULL")
        .groupBy("group")
        .agg(F.min("source").alias("source"))
    )
    unvisited = state.filter("source IS NULL").drop("source")
    next_frontier = (
        join_skewed(unvisited, group_sources, "group")
        .groupBy("member")
        .agg(F.min("source").alias("source"))
    )
    return join_skewed(unvisited, next_frontier, "member", "left")


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest `source` and its distance in `hops` for each reachable `member`.

    Runs a multi-source breadth-first search over the unvisited members, one hop per iteration, until the
    frontier is empty. Ties are broken by the smallest `source`.
    """
    spark = memberships.sparkSession
    levels_path = scratch_path(spark, "levels")

    def run_bfs_step(state: DataFrame, iteration: int) -> DataFrame | None:
        frontier = state.filter("source IS NOT NULL")
        frontier.select("member", "source").write.parquet(
            f"{levels_path}/hops={iteration - 1}"
        )
        return None if frontier.isEmpty() else _expand_frontier(state)

    sources = sources.selectExpr("member", "member AS source").distinct()
    iterate(
        materialize(join_skewed(memberships, sources, "member", "left")), run_bfs_step
    )
    sources = sources.withColumn("hops", F.lit(0).cast("long"))
    return (
        spark.read.schema(sources.schema)
        .parquet(levels_path)
        .unionByName(sources)
        .distinct()
    )
