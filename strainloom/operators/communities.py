"""Community detection on a membership graph by bipartite modularity optimization (Barber, 2007).

Members and groups both have a community label. With one side's labels fixed, each node on the other side can
select its best label independently, using two aggregations. Label propagation alone stalls at very small
communities, so between rounds whole communities are merged where that increases modularity.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strainloom.operators.frames import total, union_all
from strainloom.operators.joins import join_skewed
from strainloom.operators.memberships import in_shared_groups
from strainloom.sources.workspace import iterate, materialize


def _propagate_labels(
    edges: DataFrame,
    node_col: str,
    labels: DataFrame,
    neighbour_col: str,
    null_model_scale: float,
) -> DataFrame:
    """Assign each node on one side the `label` with the highest modularity gain (observed minus expected weight).

    In `labels` and the result, `strength` is a node's weighted degree. The result has one row per node and adjacent
    label (`partner`), with the total edge `weight` between them. `null_model_scale` is the expected edge weight
    between two nodes of strength 1.
    """
    volumes = labels.groupBy("label").agg(F.sum("strength").alias("volume"))
    neighbour_labels = join_skewed(labels, volumes, "label").selectExpr(
        f"`{neighbour_col}`", "label AS partner", "volume"
    )
    labelled_edges = join_skewed(edges, neighbour_labels, neighbour_col)
    # Members have few edges, so one shuffle serves all steps. Groups have many, so they rely on map-side aggregation.
    labelled_edges = (
        labelled_edges.repartition(node_col) if node_col == "member" else labelled_edges
    )
    votes = labelled_edges.groupBy(node_col, "partner", "volume").agg(
        F.sum("weight").alias("weight")
    )
    node_window = Window.partitionBy(node_col)
    gain = F.col("weight") - F.lit(null_model_scale) * F.col("strength") * F.col(
        "volume"
    )
    best_label = F.max(F.struct(gain, F.xxhash64("partner"), "partner")).over(
        node_window
    )["partner"]
    votes_with_strength = votes.withColumn(
        "strength", F.sum("weight").over(node_window)
    )
    return materialize(
        votes_with_strength.withColumn("label", best_label).drop("volume")
    )


def _select_node_labels(votes: DataFrame) -> DataFrame:
    """Return one row per node, with its intra-community edge weight as `inside`."""
    return (
        votes.filter("partner = label")
        .withColumnRenamed("weight", "inside")
        .drop("partner")
    )


def _community_volumes(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return, per `label`, the total strength of its `members` and `groups` and its internal edge weight (`inside`)."""
    sides = [
        members.selectExpr("label", "strength AS members", "inside"),
        groups.selectExpr("label", "strength AS groups"),
    ]
    return (
        union_all(sides)
        .groupBy("label")
        .agg(*(total(name).alias(name) for name in ("members", "groups", "inside")))
    )


def _find_best_merge_partners(
    votes: DataFrame, volumes: DataFrame, null_model_scale: float
) -> DataFrame:
    """Return the merge `partner` with the highest modularity gain for each `label` that has a positive gain.

    The member votes already contain the edge weights between labels, and the gain is symmetric.
    """
    endpoints = [
        F.least("label", "partner").alias("label"),
        F.greatest("label", "partner").alias("partner"),
    ]
    pairs = (
        votes.filter("label <> partner")
        .groupBy(*endpoints)
        .agg(F.sum("weight").alias("weight"))
    )
    for join_key in ("label", "partner"):
        pairs = join_skewed(
            pairs,
            volumes.drop("inside").toDF(
                join_key, f"{join_key}_members", f"{join_key}_groups"
            ),
            join_key,
        )
    expected_weight = null_model_scale * F.expr(
        "double(label_members) * partner_groups + double(label_groups) * partner_members"
    )
    gains = pairs.withColumn("gain", F.col("weight") - expected_weight).filter(
        "gain > 0"
    )
    symmetric_gains = gains.selectExpr(
        "stack(2, label, partner, partner, label) AS (label, partner)", "gain"
    )
    best_partner = F.expr("max_by(partner, struct(gain, xxhash64(label ^ partner)))")
    return materialize(
        symmetric_gains.groupBy("label").agg(best_partner.alias("partner"))
    )


def _merge_communities(groups: DataFrame, merge_partners: DataFrame) -> DataFrame:
    """Merge communities by relabelling their groups. Merge targets keep their label to prevent chained merges."""
    partner_targets = merge_partners.selectExpr("label AS partner", "partner AS reply")
    candidates = join_skewed(merge_partners, partner_targets, "partner").filter(
        "reply <> label OR label > partner"
    )
    merges = candidates.join(
        candidates.selectExpr("partner AS label").distinct(), "label", "left_anti"
    )
    groups_with_target = join_skewed(groups, merges, "label", "left")
    return materialize(
        groups_with_target.selectExpr(
            "group", "strength", "coalesce(partner, label) AS label"
        )
    )


def find_communities(memberships: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return `member`, `label` and `cohesion` (intra-community share of edge weight) for each connected member.

    Sharing a small group is a stronger signal than sharing a large one, so edges are weighted by 1 / log2(group size).
    Weights are scaled to integers so that sums, and therefore the result, are independent of partitioning. Merging
    continues while modularity increases, and a higher `resolution` produces smaller communities.
    """
    edges = materialize(
        in_shared_groups(memberships).withColumn(
            "weight", F.expr("bigint(1000 / log2(group_size))")
        )
    )
    null_model_scale = resolution / (edges.agg(F.sum("weight")).first()[0] or 1)
    group_strengths = materialize(
        edges.selectExpr("group", "weight * group_size AS strength").distinct()
    )
    modularity = -math.inf

    def compute_state(groups: DataFrame) -> list[DataFrame]:
        votes = _propagate_labels(edges, "member", groups, "group", null_model_scale)
        return [
            votes,
            groups,
            materialize(_community_volumes(_select_node_labels(votes), groups)),
        ]

    state = compute_state(group_strengths.withColumn("label", F.xxhash64("group")))

    def merge_once(*_: object) -> DataFrame | None:
        nonlocal modularity, state
        votes, groups, volumes = state
        votes, groups, volumes = state = compute_state(
            _merge_communities(
                groups, _find_best_merge_partners(votes, volumes, null_model_scale)
            )
        )
        volume_product_expr = F.sum(
            F.col("members").cast("decimal(19, 0)")
            * F.col("groups").cast("decimal(18, 0)")
        )
        internal_weight, volume_product_sum = (
            volumes.agg(F.sum("inside"), volume_product_expr).fillna(0).first()
        )
        prev_modularity, modularity = (
            modularity,
            internal_weight - null_model_scale * int(volume_product_sum),
        )
        return _select_node_labels(votes) if modularity > prev_modularity else None

    members = iterate(_select_node_labels(state[0]), merge_once, store=lambda df: df)
    groups = _select_node_labels(
        _propagate_labels(edges, "group", members, "member", null_model_scale)
    )
    members = _select_node_labels(
        _propagate_labels(edges, "member", groups, "group", null_model_scale)
    )
    return members.selectExpr("member", "label", "inside / strength AS cohesion")
