"""A Merkle manifest of a dataset: a root hash that commits to every row, and a short inclusion proof per row.

Each source has a tree over its rows, and the roots of these trees (subroots) are the leaves of a top-level tree. Each
level is built with one group-by whose conditional aggregates pivot a parent's children into one column per slot.
Hashing the concatenated columns gives the parent, and omitting a child's column gives its siblings. Proofs propagate
top-down through the internal nodes, so full per-row proofs exist only in the last stage and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strainloom.functions import ColumnOrName, as_column
from strainloom.llm.corpus import stage
from strainloom.operators.deltas import COPIES_COLUMN, compute_delta
from strainloom.operators.frames import union_all
from strainloom.sources.pruning import KeyFilter
from strainloom.sources.storage import Storage
from strainloom.sources.tables import list_folder_numbers, check_no_input_overwrite
from strainloom.sources.workspace import scratch_path, scratch_scope

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF_TYPE = "array<struct<left: string, right: string>>"


def leaf_hash(fields: Sequence[ColumnOrName] = DOCUMENT_FIELDS) -> Column:
    """Compute the SHA-256 of the fields, each encoded as `<byte length>:<text>`, or as `-` if null."""
    texts = [as_column(field).cast("string") for field in fields]
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    )
    return F.sha2(F.concat(*encoded), 256)


def compute_root_from_proof(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Recompute the root hash from a leaf hash and the sibling hashes in its proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["left"], acc, step["right"]), 256),
    )


def proof_digest(proof: ColumnOrName) -> Column:
    """Compute the SHA-256 of a proof's sibling hashes, concatenated bottom-up and left to right."""
    return F.sha2(
        F.concat_ws(
            "", F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
        ),
        256,
    )


def _assign_leaf_positions(leaves: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each leaf's 0-based `position` in its `tree` and the tree's leaf count as `width`. Expects staged input.

    The range sort splits large trees across partitions, so positions are derived from one offset per partition and tree.
    """
    sorted_df = leaves.withColumn("_place", F.spark_partition_id()).sort(
        "tree", *order_by, "_place"
    )
    staged_df = stage(
        sorted_df.withColumns(
            {"_place": F.monotonically_increasing_id(), "_part": F.spark_partition_id()}
        )
    )
    partition_stats = staged_df.groupBy("tree", "_part").agg(
        F.count("*").alias("rows"), F.min("_place").alias("first")
    )
    tree_window = Window.partitionBy("tree")
    offset = (
        F.sum("rows").over(tree_window.orderBy("_part"))
        - F.col("rows")
        - F.col("first")
    )
    partition_stats = stage(
        partition_stats.select(
            "tree",
            "_part",
            offset.alias("_shift"),
            F.sum("rows").over(tree_window).alias("width"),
        )
    )
    indexed_df = staged_df.join(partition_stats, ["tree", "_part"]).withColumn(
        "position", F.col("_place") + F.col("_shift")
    )
    return indexed_df.drop("_place", "_part", "_shift")


@dataclass(frozen=True)
class _MerkleTrees:
    """Merkle trees stored in a folder as a `leaves` table and one table of pivoted parents per level (`level_1`, ...).

    Each node has a `tree`, a `position` among the `width` nodes of its level, and a `hash`. A single-leaf tree still
    gets a parent node, which reuses the leaf's hash.
    """

    spark: SparkSession
    folder: str
    fanout: int

    @property
    def slots(self) -> list[str]:
        return [f"slot_{slot}" for slot in range(self.fanout)]

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def levels(self) -> dict[int, DataFrame]:
        heights = list_folder_numbers(Storage(self.spark), self.folder, "level_")
        return {height: self.table(f"level_{height}") for height in heights}

    def _saved(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def _pivot(self, nodes: DataFrame) -> DataFrame:
        slot = F.col("position") % self.fanout
        children = (
            F.max(F.when(slot == i, F.col("hash"))).alias(name)
            for i, name in enumerate(self.slots)
        )
        parents = nodes.groupBy(
            "tree", "width", F.expr(f"position div {self.fanout}").alias("position")
        ).agg(*children)
        is_singleton = F.col("width") == 1
        parent_hash = F.when(is_singleton, F.col("slot_0")).otherwise(
            F.sha2(F.concat_ws("", *self.slots), 256)
        )
        width = F.expr(f"(width - 1) div {self.fanout} + 1")
        return parents.withColumns(
            {"hash": parent_hash, "is_lone": is_singleton, "width": width}
        )

    def grow(self, leaves: DataFrame, order_by: Sequence[str]) -> None:
        """Build the trees from staged rows with `tree` and `hash` columns, writing the leaves and every parent level."""
        nodes = self._saved(_assign_leaf_positions(leaves, order_by), "leaves")
        max_width = nodes.agg(F.max("width")).first()[0] or 0
        height = 0
        while not height or self.fanout**height < max_width:
            height += 1
            nodes = self._saved(self._pivot(nodes), f"level_{height}").filter(
                "width > 1"
            )

    def tops(self) -> DataFrame:
        """Return the `height` and root `hash` of each `tree`."""
        return union_all(
            parents.filter("width = 1").select(
                "tree", F.lit(height).alias("height"), "hash"
            )
            for height, parents in self.levels().items()
        )

    def _extended(self, slot: Column) -> Column:
        """Build the proof for the child in `slot` by prepending its siblings to the parent's proof."""
        children = F.array(*self.slots)
        left, right = (
            F.concat_ws("", F.slice(children, *span))
            for span in ((1, slot), (slot + 2, self.fanout))
        )
        siblings = F.array(F.struct(left.alias("left"), right.alias("right")))
        return F.when(F.col("is_lone"), F.col("proof")).otherwise(
            F.concat(siblings, "proof")
        )

    def prove(self, leaves: DataFrame, roots: DataFrame) -> DataFrame:
        """Add each leaf's `proof`, which ends with its root's proof, along with any extra columns of `roots`."""
        inherited_cols = [
            name for name in roots.columns if name not in ("height", "proof")
        ]
        inherited_proofs = []
        for height, parents in reversed(self.levels().items()):
            level_roots = roots.filter(F.col("height") == height).select(
                *inherited_cols, "proof", F.lit(0).alias("position")
            )
            parent_proofs = parents.drop("hash", "width").join(
                union_all([level_roots, *inherited_proofs]), ["tree", "position"]
            )
            children = parent_proofs.select(
                "*",
                F.posexplode(F.array_compact(F.array(*self.slots))).alias(
                    "slot", "child"
                ),
            )
            position = (F.col("position") * self.fanout + F.col("slot")).alias(
                "position"
            )
            inherited_proofs = [
                children.select(
                    *inherited_cols,
                    self._extended(F.col("slot")).alias("proof"),
                    position,
                )
            ]
        keyed_leaves = leaves.withColumn(
            "_parent", F.expr(f"position div {self.fanout}")
        )
        joined_df = keyed_leaves.join(
            parent_proofs.withColumnRenamed("position", "_parent").hint("merge"),
            ["tree", "_parent"],
        )
        proof = self._extended((F.col("position") % self.fanout).cast("int"))
        return joined_df.withColumn("proof", proof).drop(
            "_parent", "is_lone", "position", "width", *self.slots
        )


def _find_discrepancies(expected: DataFrame, actual: DataFrame) -> DataFrame:
    delta = compute_delta(
        expected.select("doc_id", "leaf"), actual.select("doc_id", "leaf")
    )
    finding = (
        F.when(F.max(COPIES_COLUMN) < 0, "missing")
        .when(F.min(COPIES_COLUMN) > 0, "added")
        .otherwise("altered")
    )
    return delta.groupBy("doc_id").agg(finding.alias("finding"))


class Manifest:
    """A manifest written to a folder by `build_manifest`. Its `root` is None if the dataset is empty."""

    def __init__(self, spark: SparkSession, folder: str):
        metadata = Storage(spark).read_record(f"{folder}/manifest.json")
        self.root = metadata["root"]
        self.fields = metadata["fields"]
        fanout = metadata["fanout"]
        self._rows, self._sources = (
            _MerkleTrees(spark, f"{folder}/{name}", fanout)
            for name in ("rows", "sources")
        )

    def leaves(self) -> DataFrame:
        """Return each row's `doc_id`, `source`, `leaf` hash, passthrough columns and tree position."""
        return self._rows.table("leaves").withColumnRenamed("hash", "leaf")

    def prove(self, leaves: DataFrame | None = None) -> DataFrame:
        """Add `subroot`, `root` and `proof` (`left` and `right` siblings per level) to `leaves`, by default all leaves."""
        root_df = self._sources.tops().select(
            "tree", "height", F.array().cast(PROOF_TYPE).alias("proof")
        )
        source_proofs = self._sources.prove(self._sources.table("leaves"), root_df)
        subroots = source_proofs.selectExpr(
            "source_tree AS tree", "height", "proof", "hash AS subroot"
        )
        leaf_proofs = self._rows.prove(
            self.leaves() if leaves is None else leaves, subroots
        )
        return leaf_proofs.drop("tree").withColumn(
            "root", F.lit(self.root).cast("string")
        )

    def verify(self, leaves: DataFrame, hash_col: str) -> DataFrame:
        """Like `prove`, but also recompute `folded_root` from `hash_col` and set `verified` if it matches the root."""
        recomputed_df = self.prove(leaves).withColumn(
            "folded_root", compute_root_from_proof(hash_col, "proof")
        )
        return recomputed_df.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.col("root"))
        )

    def audit(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `finding` (missing, added or altered) for each id where `docs` differs from the manifest."""
        return _find_discrepancies(
            self.leaves(), docs.select("doc_id", leaf_hash(self.fields).alias("leaf"))
        )

    def differing_leaves(self, other: Manifest) -> tuple[DataFrame, DataFrame]:
        """Return the `leaves` of both manifests, pruning those whose subroot or parent is identical in both."""
        if (self.fields, self._rows.fanout) != (other.fields, other._rows.fanout):
            raise ValueError(
                "manifests with other fields or another fanout have no digest in common"
            )
        sides = (self._rows, other._rows)
        key_cols = ["tree", "position"]
        changed_trees = stage(
            compute_delta(*(side.tops() for side in sides)).select("tree").distinct()
        )
        parents = (
            KeyFilter(changed_trees, "tree")
            .pick(side.table("level_1"))
            .select(*key_cols, "hash")
            for side in sides
        )
        changed_parents = stage(
            compute_delta(*parents).select(key_cols).distinct().toDF("tree", "_parent")
        )
        key_filter = KeyFilter(changed_parents, "tree", "_parent")
        parent = F.expr(f"position div {self._rows.fanout}")
        return tuple(
            key_filter.pick(side.leaves().withColumn("_parent", parent)).drop("_parent")
            for side in (self, other)
        )

    def compare(self, other: Manifest) -> DataFrame:
        """Return the `audit` findings for another manifest's dataset, using only `differing_leaves`."""
        return _find_discrepancies(*self.differing_leaves(other))


def build_manifest(
    docs: DataFrame,
    output_path: str | None = None,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    fanout: int = 16,
    carry: Sequence[Column] = (),
) -> Manifest:
    """Build and atomically write a manifest for rows with `doc_id`, `source` and `fields`. Texts are read once.

    Leaves are sorted by `doc_id` within each source. Each group of `fanout` consecutive nodes (the last may be smaller)
    is replaced by the SHA-256 of their hex digests until one node remains. The subroots are sorted bytewise by source
    and combined into the root in the same way. The named columns in `carry` are stored with the leaves but not hashed.

    Nulls sort first, a null source is treated as a separate source, and null and empty fields hash differently. Texts
    are hashed in full regardless of length. Ties on `doc_id` are broken by leaf hash, and duplicate rows each get a
    leaf. Other columns are ignored, and empty input produces no leaves and no root.
    """
    if fanout < 2:
        raise ValueError("a tree needs a fanout of 2 or more")
    spark = docs.sparkSession
    storage = Storage(docs.sparkSession)
    output_path = output_path or scratch_path(spark, "manifest")
    check_no_input_overwrite(output_path, docs)
    tree_key = F.coalesce(
        F.concat(F.lit(":"), F.col("source").cast("string")), F.lit("")
    )
    leaves = docs.select(
        "doc_id",
        "source",
        tree_key.alias("tree"),
        leaf_hash(fields).alias("hash"),
        *carry,
    )
    with storage.staged(output_path) as folder, scratch_scope(spark):
        row_trees, top_tree = (
            _MerkleTrees(spark, f"{folder}/{name}", fanout)
            for name in ("rows", "sources")
        )
        row_trees.grow(stage(leaves), ["doc_id", "hash"])
        top_tree.grow(
            row_trees.tops().selectExpr(
                "'' AS tree", "tree AS source_tree", "height", "hash"
            ),
            ["source_tree"],
        )
        root = next((row.hash for row in top_tree.tops().collect()), None)
        storage.write_record(
            f"{folder}/manifest.json",
            {"root": root, "fanout": fanout, "fields": list(fields)},
        )
    return Manifest(spark, output_path)
