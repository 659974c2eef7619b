"""Exact Jaccard similarity join of documents on their word n-grams, using the grouped prefix join in `group_join`.

Words are split on ASCII whitespace and are case-insensitive for A-Z. A text shorter than the shingle size has a single
shingle made of all its words. Shingles are compared by 64-bit hash and texts by 128-bit hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainloom.llm.corpus import stage, select_texts
from strainloom.llm.group_join import GroupJoin
from strainloom.llm.linking import find_connected_components, with_component
from strainloom.llm.shingles import BUCKET_BYTES, find_shared_shingles, text_digest
from strainloom.operators.frames import total
from strainloom.operators.skew import find_hot_keys, join_salted

ROW_BYTES = 128


class JaccardJoin:
    """Self-join that links documents whose `words`-word shingles have a similarity of at least `join.percent`.

    The threshold is inclusive. Null texts and texts without words have no shingles and no links. Texts are never
    truncated. Rows sharing an id are versions of one document, which gets the links of all its versions. Rows with a
    null id cannot be referenced, so they have no links and a null class and component. Other columns are ignored, and
    empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        words: int = 5,
        join: GroupJoin = GroupJoin(80),
        lot_bytes: int = BUCKET_BYTES,
    ):
        texts = select_texts(docs).select(
            F.col("doc_id").alias("node"), "text", text_digest()
        )
        rows = stage(
            texts.select("node", "digest", F.octet_length("text").alias("bytes"))
        )
        (n_bytes,) = rows.agg(total(F.col("bytes").cast("long") + ROW_BYTES)).first()
        classes = rows.groupBy("digest").agg(F.min("node").alias("component"))
        sets = stage(
            find_shared_shingles(texts, n_bytes, words, join.percent, lot_bytes)
        ).join(classes, "digest")
        class_id = F.expr(
            "IF(size > 0 AND node IS NOT NULL, component, node) AS class_id"
        )
        self._rows = rows
        self._hot = find_hot_keys(rows, "digest")
        members = join_salted(rows, sets, "digest", self._hot, "node")
        self._members = stage(members.select("node", "size", class_id))
        self._worded = sets.filter("size > 0").select("digest")
        self._join = join
        self._sets = join.grouped(sets.dropna(subset="component"))
        self._index = join.prefix_index(self._sets)

    def classes(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `class_id` (the minimum id among exact duplicates) for each input row."""
        return self._members.toDF("doc_id", "n_shingles", "class_id")

    def pairs(self) -> DataFrame:
        """Return each pair of similar `classes` as `class_id`, the larger `other_class_id`, and `similarity`.

        A cluster of n near-duplicates produces O(n^2) pairs. `components` avoids enumerating them.
        """
        links = (
            self._join.all_links(self._sets, self._index)
            .groupBy("one", "other")
            .agg(F.max("similarity"))
        )
        return links.toDF("class_id", "other_class_id", "similarity")

    def link_counts(self) -> DataFrame:
        """Return `doc_id` and `n_links` (the number of other matching rows, including duplicates) for each input row.

        As in `pairs`, every candidate pair of distinct texts is verified, but only counts are shuffled.
        """
        weights = stage(
            self._rows.groupBy("digest").agg(F.count("node").alias("copies"))
        )
        counts = weights.join(self._worded, "digest")
        counts = counts.join(
            self._join.link_counts(self._sets, self._index, weights), "digest", "left"
        )
        rows = join_salted(
            self._rows, stage(counts), "digest", self._hot, "node", "left"
        )
        n_links = "IF(node IS NULL, 0, coalesce(copies - 1, 0) + coalesce(links, 0)) AS n_links"
        return rows.selectExpr("node AS doc_id", n_links)

    def connecting_links(self) -> DataFrame:
        """Return id pairs with the same connectivity as the full join, without comparing already connected sets."""
        components = find_connected_components(
            stage(self._join.first_links(self._sets, self._index))
        )
        sets = with_component(
            self._sets.withColumnRenamed("component", "node"), components
        )
        duplicates = self._members.filter("node <> class_id").select("node", "class_id")
        return components.union(
            stage(self._join.remaining_links(sets, self._index))
        ).union(duplicates)

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` (the component's minimum id) and `class_id` for each row."""
        return with_component(
            self._members, find_connected_components(self.connecting_links())
        ).selectExpr(
            "node AS doc_id",
            "size AS n_shingles",
            "component AS component_id",
            "class_id",
        )
