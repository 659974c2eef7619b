"""Near-duplicate detection using an LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

1. Documents with identical shingle sets are deduplicated into one node.
2. Each tree sorts the nodes by label. A node is compared with its longest-common-prefix neighbour and with its
   bucket centre, so a cluster of n near-duplicates needs about n comparisons instead of n squared.
3. Buckets that still span several components are resolved exactly, using a prefix filter on each node's rarest
   shingles. The filter prunes pages built from one template, which collide in many buckets but never match.

Any two nodes that collide in a tree and meet the similarity threshold therefore end up in the same component, and
every link is verified on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainloom.llm.arrays import to_list_array
from strainloom.llm.corpus import map_blocks, stage, select_texts
from strainloom.llm.group_join import BLOCK_SHINGLES, GroupJoin
from strainloom.llm.jaccard_join import JaccardJoin
from strainloom.llm.linking import find_connected_components, with_component
from strainloom.llm.minhash import LshForest
from strainloom.operators.joins import join_skewed


def _compute_signatures(docs: DataFrame, forest: LshForest) -> DataFrame:
    def hash_batch(model: LshForest, batch: pa.RecordBatch) -> dict:
        hash_sets = model.shingle_sets(batch["text"])
        heads, tails = (
            to_list_array(part.ravel(), np.arange(len(hash_sets) + 1) * model.trees)
            for part in model.labels(hash_sets)
        )
        sizes = list(map(len, hash_sets))
        digests = list(map(xxhash.xxh3_128_digest, hash_sets))
        return {
            "node": batch["doc_id"],
            "size": sizes,
            "digest": digests,
            "head": heads,
            "tail": tails,
        }

    schema = "node long, size long, digest binary, head array<long>, tail array<long>"
    return map_blocks(select_texts(docs), forest, hash_batch, schema)


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return `node`, `size`, `head`, `tail` and `crowd` (bucket size) for labels whose head has at least two nodes.

    Each tree uses different hash functions, so a single table sorted by label holds the sort order of every tree.
    """
    entries = nodes.select("node", "size", F.inline(F.arrays_zip("head", "tail")))
    return join_skewed(
        entries,
        entries.groupBy("head").agg(F.count("*").alias("crowd")).filter("crowd > 1"),
        "head",
    )


def _generate_candidate_pairs(collisions: DataFrame, forest: LshForest) -> DataFrame:
    """Return candidate (`node`, `partner`) pairs.

    Nodes in large buckets across many trees are representative of their cluster, so they are chosen as bucket leaders.
    """

    def find_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails, nodes, weights = (
                column.to_numpy() for column in batch.columns
            )
            neighbours, depths, centres = forest.neighbours(
                heads, tails, np.argsort(np.lexsort((nodes, weights)))
            )
            columns = [
                nodes,
                depths,
                nodes[neighbours],
                weights[centres],
                nodes[centres],
            ]
            yield pa.record_batch(
                columns, ["node", "depth", "near", "weight", "centre"]
            ).filter(depths > 0)

    return (
        collisions.join(
            collisions.groupBy("node").agg(F.sum("crowd").alias("weight")), "node"
        )
        .select("head", "tail", "node", "weight")
        .sort("head", "tail", "node")
        .mapInArrow(
            find_neighbours,
            "node long, depth long, near long, weight long, centre long",
        )
        .groupBy("node")
        .agg(
            F.array(F.max_by("near", "depth"), F.max_by("centre", "weight")).alias(
                "partners"
            )
        )
        .select("node", F.explode(F.array_distinct("partners")).alias("partner"))
    )


def _verify_candidate_pairs(
    candidates: DataFrame, texts: DataFrame, forest: LshForest
) -> DataFrame:
    def verify_batch(model: LshForest, batch: pa.RecordBatch) -> dict:
        is_match = model.confirm(batch["text"], batch["other"])
        return {name: batch[name].filter(is_match) for name in ("node", "partner")}

    pairs = join_skewed(
        candidates.join(texts, "node"), texts.toDF("partner", "other"), "partner"
    )
    return map_blocks(pairs, forest, verify_batch, "node long, partner long")


def _find_remaining_links(
    bucket_members: DataFrame, texts: DataFrame, forest: LshForest, block_shingles: int
) -> DataFrame:
    """Find the links between components needed to connect every matching pair of nodes that share a bucket."""
    buckets = bucket_members.groupBy("head").agg(
        (F.min("component") < F.max("component")).alias("is_open")
    )
    unresolved_nodes = stage(
        join_skewed(bucket_members, buckets.filter("is_open"), "head")
        .select("node", "component")
        .distinct()
    )
    if unresolved_nodes.isEmpty():
        return unresolved_nodes
    component_texts = stage(
        texts.join(unresolved_nodes, "node").selectExpr("component AS doc_id", "text")
    )
    return JaccardJoin(
        component_texts, forest.words, GroupJoin(forest.percent, block_shingles)
    ).connecting_links()


def find_near_duplicates(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept` for each input row.

    Text is tokenised on ASCII whitespace, ignoring case for A to Z. The similarity threshold is inclusive. Null texts
    and texts without words have no shingles or links, and texts are never truncated. Rows with the same id are versions
    of one document and share its component. Rows with a null id cannot be referenced, so they get a null component and
    are kept. Other columns are ignored, and empty input produces empty output.
    """
    signatures = stage(_compute_signatures(docs, forest))
    valid_signatures = signatures.filter("size > 0 AND node IS NOT NULL")
    canonical_nodes = valid_signatures.groupBy("digest").agg(
        F.min("node").alias("partner"), F.count("*").alias("rows")
    )
    duplicates = join_skewed(
        valid_signatures, canonical_nodes.filter("rows > 1"), "digest"
    ).filter("node != partner")
    duplicates = stage(duplicates.select("node", "digest", "partner"))
    nodes = valid_signatures.join(
        duplicates, ["node", "digest"], "left_anti"
    ).dropDuplicates(["node", "digest"])

    collisions = stage(_find_bucket_collisions(nodes))
    texts = stage(
        select_texts(docs)
        .toDF("node", "text")
        .join(collisions.select("node").distinct(), "node")
        .distinct()
    )
    components = find_connected_components(
        stage(
            _verify_candidate_pairs(
                stage(_generate_candidate_pairs(collisions, forest)), texts, forest
            )
        )
    )
    bucket_members = with_component(
        collisions.select("head", "node", "size"), components
    )
    links = components.union(
        _find_remaining_links(bucket_members, texts, forest, block_shingles)
    ).union(duplicates.drop("digest"))

    return with_component(
        signatures.select("node", "size"), find_connected_components(links)
    ).selectExpr(
        "node AS doc_id",
        "size AS n_shingles",
        "component AS component_id",
        "node <=> component AS kept",
    )


def drop_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Keep the full row with the smallest id in each component, plus all rows with a null id.

    If several rows share that id, the one whose text sorts last is kept, so non-null text takes precedence over null.
    """
    kept_ids = find_near_duplicates(docs, forest).filter("kept").select("doc_id")
    kept_rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        kept_ids, "doc_id", "left_semi"
    )
    deduplicated = kept_rows.groupBy("doc_id").agg(
        F.max_by("row", F.struct("row.text")).alias("row")
    )
    return deduplicated.select("row.*").union(docs.filter(F.col("doc_id").isNull()))
