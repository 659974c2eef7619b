"""Exact similarity join of shingle sets using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

With shingles in a global order, rarest first, two similar sets must share a shingle in their prefixes. Shingles unique
to one set cannot match, so they act as placeholders. Sets with the same size and prefix then form one group. Group
pairs are filtered by prefix, length and position, and only the remaining candidates are expanded and verified.

Sets are partitioned into blocks of bounded weight that co-locate similar sets. A tile is a pair of blocks. A group is
shuffled to a tile at most once, and only if it has a candidate in the other block. Candidate pairs are never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainloom.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    slice_by_weight,
    concat_ranges,
    unpack_sequences,
)
from strainloom.llm.corpus import map_blocks, stage
from strainloom.llm.linking import contract_edges
from strainloom.operators.joins import join_skewed
from strainloom.session import shuffle_partitions

BLOCK_SHINGLES = 1 << 18
# Minimum weight of a set, in shingles, when sizing blocks. This also bounds the number of rows per block.
MIN_WEIGHT = 256
# Blocks shrink by up to this factor when that adds no shuffle volume, or is needed to give every task a tile.
MAX_SPLIT_FACTOR = 16
VALUES_PER_STEP = 1 << 18
LINKS_SCHEMA = "node long, component long"


def intersection_sizes(
    values: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of distinct sets, using bitsets over the repeated values."""
    if not len(left):
        return left
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = (counts > 1)[codes]
    width = np.count_nonzero(counts > 1) // 64 + 1
    columns = (np.cumsum(counts > 1) - 1)[codes[is_shared]]
    bitsets = np.zeros((len(offsets) - 1, width), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (segment_ids(offsets)[is_shared], columns // 64),
        1 << (columns % 64).astype(np.uint64),
    )
    overlap = np.empty(len(left), np.int64)
    step = VALUES_PER_STEP // width + 1
    for start in range(0, len(left), step):
        chunk = slice(start, start + step)
        overlap[chunk] = np.bitwise_count(
            bitsets[left[chunk]] & bitsets[right[chunk]]
        ).sum(axis=1)
    return overlap


@dataclass(frozen=True)
class GroupJoin:
    """Links sets with a Jaccard similarity of at least `percent`, in blocks of up to about `block_shingles` shingles.

    The input is the output of `find_shared_shingles` plus a `component` column. Sets in the same component are already
    connected and are never compared.
    """

    percent: int
    block_shingles: int = BLOCK_SHINGLES

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError(
                "the similarity has to lie above 0 and at most at 100 percent"
            )

    @property
    def _least_overlap(self) -> str:
        """SQL expression for the minimum number of shingles a set must share with any similar set."""
        return f"({self.percent} * size + 99) div 100"

    def grouped(self, sets: DataFrame) -> DataFrame:
        """Materialize the sets that have shared shingles, adding `group`, `prefix` and `anchor` (minimum shingle)."""

        def add_anchor(_: None, block: pa.RecordBatch) -> dict:
            shingles, offsets = unpack_sequences(block["shared"], "<i8")
            return dict(
                zip(block.column_names, block.columns),
                anchor=np.minimum.reduceat(shingles, offsets[:-1]),
            )

        sets = sets.filter(F.length("shared") > 0)
        sets = map_blocks(
            sets, None, add_anchor, f"{sets.schema.toDDL()}, anchor long", "shared"
        )
        prefix = F.expr(
            f"substring(shared, 1, 8 * int(n_shared + 1 - {self._least_overlap}))"
        )
        sets = sets.withColumn("n_shared", F.expr("length(shared) div 8")).withColumn(
            "prefix", prefix
        )
        return stage(
            sets.withColumn("group", F.concat_ws(":", "size", F.sha2("prefix", 256)))
        )

    def filter_groups(
        self,
        prefixes: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        side_masks: list[np.ndarray],
    ) -> np.ndarray:
        """Return a mask of the left (row) and right (column) group pairs that pass the prefix and position filters."""
        groups = segment_ids(offsets)
        candidates = np.zeros((len(sizes), len(sizes)), bool)
        size = sizes[groups]
        remaining = offsets[groups + 1] - 1 - np.arange(len(groups))
        max_size = (remaining + (self.percent * size + 99) // 100) * (
            100 + self.percent
        ) // self.percent - size
        probe, build = (
            np.flatnonzero(mask[groups] & (max_size >= sizes.min()))
            for mask in side_masks
        )
        build = build[np.argsort(prefixes[build])]
        starts, ends = (
            np.searchsorted(prefixes[build], prefixes[probe], side)
            for side in ("left", "right")
        )
        for chunk in slice_by_weight(counts := ends - starts, VALUES_PER_STEP):
            left = np.repeat(probe[chunk], counts[chunk])
            right = build[concat_ranges(starts[chunk], counts[chunk])]
            is_candidate = (max_size[left] >= size[right]) & (
                max_size[right] >= size[left]
            )
            candidates[groups[left[is_candidate]], groups[right[is_candidate]]] = True
        return candidates

    def join_tile(self, tile: pa.Table) -> pa.Table:
        """Join a tile's `left` and `right` sets, returning components `one` and `other` and their `similarity`."""
        sizes, components, left, right = (
            tile[name].to_numpy() for name in ("size", "component", "left", "right")
        )
        shingles, offsets = unpack_sequences(tile["shared"].combine_chunks(), "<i8")
        groups = tile["group"].combine_chunks().dictionary_encode().indices.to_numpy()

        first_idx = np.unique(groups, return_index=True)[1]
        lengths = (np.diff(offsets) + 1 - (self.percent * sizes + 99) // 100)[first_idx]
        prefixes = shingles[
            concat_ranges(offsets[first_idx], lengths)
        ], lengths_to_offsets(lengths)
        mask = self.filter_groups(
            *prefixes,
            sizes[first_idx],
            [np.bincount(groups, s) > 0 for s in (left, right)],
        )

        candidates = mask[groups][:, groups] & np.outer(left, right)
        src, dst = np.nonzero(
            (candidates | candidates.T) & np.less.outer(components, components)
        )
        overlap = intersection_sizes(shingles, offsets, src, dst)
        size_sum = sizes[src] + sizes[dst]
        links = {
            "one": components[src],
            "other": components[dst],
            "similarity": overlap / (size_sum - overlap),
        }
        return pa.table(links).filter(
            100 * overlap >= self.percent * (size_sum - overlap)
        )

    def _connect_tile(self, tile: pa.Table) -> pa.Table:
        links = self.join_tile(tile)
        return contract_edges(links["one"].to_numpy(), links["other"].to_numpy())

    def _count_tile(self, tile: pa.Table) -> pa.Table:
        links = self.join_tile(tile)
        components = tile["component"].to_numpy()
        copies = tile["copies"].to_numpy()
        order = np.argsort(components)
        src, dst = (
            order[np.searchsorted(components[order], links[name].to_numpy())]
            for name in ("one", "other")
        )
        degrees = np.bincount(src, copies[dst], len(tile)) + np.bincount(
            dst, copies[src], len(tile)
        )
        return pa.table(
            {"digest": tile["digest"], "links": degrees.astype(np.int64)}
        ).filter(degrees > 0)

    def _in_blocks(self, sets: DataFrame, target_blocks: float) -> DataFrame:
        """Assign sets to blocks, returning `digest`, `group`, `component` and `block`.

        Sets are partitioned by anchor, but large components get their own blocks. A hot key is split into
        `target_blocks` blocks, subject to the minimum and maximum block weight.
        """

        def with_block_count(df: DataFrame, key: str) -> DataFrame:
            minimum = (
                F.sum(F.greatest("n_shared", F.lit(MIN_WEIGHT))) / self.block_shingles
            )
            n = F.ceil(
                F.greatest(
                    minimum, F.least(F.lit(target_blocks), MAX_SPLIT_FACTOR * minimum)
                )
            ).alias("blocks")
            hot_keys = df.groupBy(key).agg(n).filter("blocks > 1")
            return join_skewed(df, hot_keys, key, "left").fillna(1, "blocks")

        df = with_block_count(
            sets.select("digest", "group", "component", "anchor", "n_shared"),
            "component",
        )
        df = df.withColumn("home", F.expr("IF(blocks > 1, component, anchor)")).drop(
            "blocks"
        )
        block = F.xxhash64("home", F.pmod(F.xxhash64("digest"), "blocks")).alias(
            "block"
        )
        return stage(
            with_block_count(df, "home").select("digest", "group", "component", block)
        )

    def prefix_index(self, sets: DataFrame) -> DataFrame:
        """Materialize an inverted index with one row per `group` and prefix `shingle`.

        `is_end` marks the first and last shingle of a prefix. `reach` is the maximum size of a set that the group can
        match if this is their first common shingle.
        """

        def explode_prefixes(_: None, block: pa.RecordBatch) -> dict:
            shingles, offsets = unpack_sequences(block["prefix"], "<i8")
            rows = block.select(["group", "size"]).take(segment_ids(offsets))
            later = np.repeat(offsets[1:] - 1, np.diff(offsets)) - np.arange(
                len(shingles)
            )
            is_end = (later == 0) | (np.roll(later, 1) == 0)
            return {
                "group": rows["group"],
                "size": rows["size"],
                "shingle": shingles,
                "later": later,
                "is_end": is_end,
            }

        groups = sets.select("group", "size", "prefix").distinct()
        ddl = "group string, size long, shingle long, later long, is_end boolean"
        reach = F.expr(
            f"(later + {self._least_overlap}) * {100 + self.percent} div {self.percent} - size"
        )
        return stage(
            map_blocks(groups, None, explode_prefixes, ddl, "prefix")
            .withColumn("reach", reach)
            .drop("later")
        )

    def _tiles(self, sets: DataFrame, assignments: DataFrame) -> DataFrame:
        return join_skewed(
            assignments,
            sets.select("digest", "group", "component", "size", "shared"),
            "digest",
        )

    def first_links(self, sets: DataFrame, index: DataFrame) -> DataFrame:
        """Find initial links that connect most similar sets, at a cost linear in the number of sets.

        Each block is joined with itself and with a few representatives: for the first and last shingle of each group's
        prefix, the most typical set with that shingle in its own prefix. Representatives connect clusters of
        near-duplicates that span several blocks.
        """
        blocks = self._in_blocks(sets, math.inf)
        group_reps = sets.groupBy("group").agg(
            F.max(F.struct("typicality", "digest", "size")).alias("guest")
        )
        shingle_reps = (
            index.join(group_reps, "group")
            .groupBy("shingle")
            .agg(F.max("guest").alias("guest"))
        )
        candidates = join_skewed(index.filter("is_end"), shingle_reps, "shingle")
        candidates = candidates.filter(
            self.percent * F.col("guest.size") <= 100 * F.col("size")
        ).select("group", "guest")
        block_reps = join_skewed(blocks, candidates, "group").select(
            "block", "guest.digest"
        )
        assignments = block_reps.union(blocks.select("block", "digest")).distinct()
        tiles = self._tiles(sets, assignments).withColumns(
            {"left": F.lit(True), "right": F.lit(True)}
        )
        return tiles.groupBy("block").applyInArrow(
            lambda tile: self._connect_tile(tile), LINKS_SCHEMA
        )

    def _open_entries(self, block_groups: DataFrame, index: DataFrame) -> DataFrame:
        """Return index entries that may match another component. `main` flags a shingle's most frequent component."""
        entries = join_skewed(block_groups, index.drop("is_end"), "group")
        component_stats = entries.groupBy("shingle", "component").agg(
            F.count("*").alias("entries"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        shingles = component_stats.groupBy("shingle").agg(
            F.count("*").alias("parties"),
            F.max(F.struct("entries", "component")).alias("most"),
            *_filter_bounds(),
        )
        candidates = join_skewed(
            entries, shingles.filter("parties > 1"), "shingle"
        ).filter(_passes_candidate_filters())
        return stage(
            candidates.select(
                *entries.columns, F.expr("component = most.component AS main")
            )
        )

    def _candidate_tiles(self, sets: DataFrame, index: DataFrame) -> DataFrame:
        """Assign sets to each tile (`low`, `high`) where their group passes the filters against another component.

        Entries are compared with per-block summaries. A shingle's main component skips its own summaries, so the cost
        of a large connected cluster depends only on the few sets outside it.
        """
        keys = ["block", "component", "group"]
        n_partitions = shuffle_partitions(sets.sparkSession)
        blocks = self._in_blocks(sets, math.sqrt(2 * n_partitions))
        entries = self._open_entries(blocks.select(keys).distinct(), index)
        summaries = entries.groupBy(
            "shingle", F.col("main").alias("side"), F.col("block").alias("other")
        ).agg(
            F.min("component").alias("first"),
            F.max("component").alias("last"),
            *_filter_bounds(),
        )
        sides = F.when(F.col("main"), F.lit([False])).otherwise(F.lit([False, True]))
        exploded = entries.repartition(n_partitions, *keys).withColumn(
            "side", F.explode(sides)
        )
        joined = join_skewed(exploded, summaries, ["shingle", "side"])
        candidates = joined.filter(
            _passes_candidate_filters()
            & F.expr("component <> first OR component <> last")
        ).select(*keys, "other")
        assignments = join_skewed(candidates.distinct(), blocks, keys).selectExpr(
            "digest",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "block <= other AS left",
            "block >= other AS right",
        )
        return self._tiles(sets, assignments)

    def remaining_links(self, sets: DataFrame, index: DataFrame) -> DataFrame:
        """Return enough links between components to transitively connect every pair of similar sets."""
        tiles = self._candidate_tiles(sets, index).groupBy("low", "high")
        return tiles.applyInArrow(lambda tile: self._connect_tile(tile), LINKS_SCHEMA)

    def all_links(self, sets: DataFrame, index: DataFrame) -> DataFrame:
        """Return `one`, `other` and `similarity` once per pair of similar sets in different components."""
        tiles = self._candidate_tiles(sets, index).groupBy("low", "high")
        return tiles.applyInArrow(
            lambda tile: self.join_tile(tile), "one long, other long, similarity double"
        )

    def link_counts(
        self, sets: DataFrame, index: DataFrame, weights: DataFrame
    ) -> DataFrame:
        """Return each linked `digest` with `links`, the sum of `copies` (from `weights`) over all similar sets.

        Existing components are ignored. Links are pre-aggregated per set within each tile, so pairs are never shuffled.
        """
        tiles = self._candidate_tiles(
            sets.withColumn("component", F.xxhash64("digest")), index
        )
        weighted = join_skewed(tiles, weights, "digest").groupBy("low", "high")
        counts = weighted.applyInArrow(
            lambda tile: self._count_tile(tile), "digest binary, links long"
        )
        return counts.groupBy("digest").agg(F.sum("links").alias("links"))


def _filter_bounds() -> tuple[Column, Column]:
    return F.min("size").alias("smallest"), F.max("reach").alias("widest")


def _passes_candidate_filters() -> Column:
    """Build the length and position filters that compare an entry with the `_filter_bounds` of other entries."""
    return (F.col("reach") >= F.col("smallest")) & (F.col("size") <= F.col("widest"))
