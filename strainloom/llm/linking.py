"""Connected components of a graph given as edges between integer ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainloom.llm.corpus import stage
from strainloom.operators.joins import join_skewed


def contract_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Contract edges into stars that map each non-root `node` to the smallest id in its `component`."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots, (src, dst) = np.arange(len(nodes)), endpoints.reshape(2, -1)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    is_non_root = nodes != nodes[roots]
    return pa.table(
        {"node": nodes[is_non_root], "component": nodes[roots[is_non_root]]}
    )


def find_connected_components(
    edges: DataFrame, group_links: int = 1 << 19
) -> DataFrame:
    """Return `node` and `component` for each id connected to a smaller id. `edges` has two columns and is read twice.

    Alternates in-memory contraction of groups of about `group_links` edges with pointer jumping, until every node
    points to a single root. Edges are grouped by the first column, so put high-degree nodes in the second to avoid skew.
    """
    edges = edges.toDF("node", "component")
    n_groups = 1 + edges.count() // group_links

    def contract_group(group: pa.Table) -> pa.Table:
        return contract_edges(group["node"].to_numpy(), group["component"].to_numpy())

    while True:
        grouped = edges.withColumn(
            "part", F.pmod(F.xxhash64("node"), F.lit(n_groups))
        ).groupBy("part")
        stars = stage(grouped.applyInArrow(contract_group, "node long, component long"))
        labels = stars.select(
            F.explode(F.array("node", "component")).alias("node"), "component"
        ).groupBy("node")
        if (
            n_groups == 1
            or labels.agg((F.min("component") < F.max("component")).alias("torn"))
            .filter("torn")
            .isEmpty()
        ):
            return stars
        parents = (
            stars.groupBy("node").agg(F.min("component")).toDF("component", "above")
        )
        edges = join_skewed(stars, parents, "component", "left")
        edges = edges.select(
            "node", F.coalesce("above", "component").alias("component")
        )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`, defaulting to the node itself if it is connected to no smaller id."""
    return join_skewed(df, components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
