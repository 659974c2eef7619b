"""PageRank on a membership graph, without generating pairwise edges between a group's members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainloom.operators.joins import join_skewed, never_broadcast
from strainloom.operators.memberships import in_shared_groups
from strainloom.session import shuffle_partitions
from strainloom.sources.tables import BucketSpec
from strainloom.sources.workspace import iterate, materialize, scratch_path

NEIGHBOURS_PER_ROW = 1_024


def _chunk_count(degree_col: str) -> Column:
    return F.ceil(F.col(degree_col) / NEIGHBOURS_PER_ROW)


def _materialize_bucketed(df: DataFrame, *keys: str) -> DataFrame:
    """Materialize a DataFrame already partitioned by `keys` as a bucketed table, so iterations do not shuffle it."""
    spark = df.sparkSession
    bucket_spec = BucketSpec(keys, shuffle_partitions(spark))
    path = scratch_path(spark, "buckets")
    bucket_spec.write(df, path)
    return bucket_spec.read(spark, path)


def _build_adjacency_lists(
    edges: DataFrame, keys: Sequence[str], degree_col: str, neighbour_col: str
) -> DataFrame:
    """Collect each node's `neighbours` in chunks of bounded length. The first of the bucket `keys` is the node ID."""
    chunked = edges.withColumn(
        "chunk", F.pmod(F.xxhash64(neighbour_col), _chunk_count(degree_col))
    )
    grouped = chunked.repartition(
        shuffle_partitions(edges.sparkSession), *keys
    ).groupBy(keys[0], "chunk", degree_col)
    return _materialize_bucketed(
        grouped.agg(F.collect_list(neighbour_col).alias("neighbours")), *keys
    )


def rank_members(memberships: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank `score` of each `member` that shares a group, from materialized, deduplicated memberships.

    A member splits its score equally among its shared groups, and each contribution equally among that group's
    other members, so the scores sum to 1. Contributions are summed per group, and each member then subtracts
    `own_share`, the fraction of its own score that those sums would return to it. Scores stay bucketed, so only
    the contributions and group totals are shuffled.
    """
    shared = materialize(in_shared_groups(memberships))
    members = shared.groupBy("member").agg(
        F.count("*").alias("group_count"),
        F.expr("avg(1 / (group_size - 1))").alias("own_share"),
    )
    members = _materialize_bucketed(
        members.repartition(shuffle_partitions(shared.sparkSession), "member"), "member"
    )
    edges = shared.withColumn(
        "address", F.struct("group", _chunk_count("group_size").alias("chunks"))
    )
    groups_by_member = _build_adjacency_lists(
        join_skewed(edges, members, "member"), ["member"], "group_count", "address"
    )
    members_by_group = _build_adjacency_lists(
        shared, ["group", "chunk"], "group_size", "member"
    )
    uniform_score = 1 / max(members.count(), 1)

    def propagate_scores(scores: DataFrame, iteration: int) -> DataFrame | None:
        if iteration > iterations:
            return None
        scored_members = never_broadcast(groups_by_member).join(
            scores.select("member", "score"), "member"
        )
        outgoing_contribs = scored_members.selectExpr(
            "inline(neighbours)", "score / group_count AS amount"
        )
        group_totals = outgoing_contribs.groupBy("group", "chunks").agg(
            F.sum("amount").alias("amount")
        )
        replicated_totals = group_totals.selectExpr(
            "group", "amount", "explode(sequence(0L, chunks - 1)) AS chunk"
        )
        incoming_contribs = members_by_group.join(
            replicated_totals, ["group", "chunk"]
        ).selectExpr(
            "explode(neighbours) AS member", "amount / (group_size - 1) AS amount"
        )
        member_totals = never_broadcast(scores).join(
            incoming_contribs.groupBy("member").agg(F.sum("amount").alias("amount")),
            "member",
        )
        score = (1 - damping) * uniform_score + damping * F.expr(
            "amount - own_share * score"
        )
        return member_totals.select("member", "own_share", score.alias("score"))

    initial_scores = members.withColumn("score", F.lit(uniform_score))
    return iterate(
        initial_scores,
        propagate_scores,
        lambda scores: _materialize_bucketed(scores, "member"),
    ).select("member", "score")
