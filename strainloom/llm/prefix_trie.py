"""Prefix trie over conversation turns, built as a burst trie (Heinz, Zobel and Williams, 2002).

1. Each turn is hashed to a 128-bit id to avoid shuffling text. All conversations start in the root container.
2. A container with too many turns bursts: its root becomes a head node, and its suffixes are split into new containers
   by next turn id. Head nodes are computed with plain aggregations, so common prefixes, heavily duplicated
   conversations and very long conversations are never collected into a single task.
3. The remaining containers are hash-partitioned into shards, where their suffixes are sorted and scanned into nodes.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from strainloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    run_starts,
    segment_sums,
    unpack_sequences,
)
from strainloom.llm.corpus import stage
from strainloom.operators.frames import union_all
from strainloom.operators.joins import join_skewed
from strainloom.operators.ordered import OrderedGroups, RunningSum
from strainloom.operators.skew import HotKeys, find_hot_keys, join_salted
from strainloom.session import shuffle_partitions

ID_BYTES = 16
SHARD_TURNS = 1 << 18
NODE_STAT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "n_ends",
)
CONTAINER_NODES_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in NODE_STAT_COLUMNS),
        "turn_id binary",
        "parent binary",
        "ends array<long>",
    ]
)


class PrefixTrie(NamedTuple):
    """A prefix trie whose nodes are keyed by `conv_id` (the smallest member conversation id) and `depth`.

    `nodes` holds the `NODE_STAT_COLUMNS` and last `turn_id` of each node. `ends` maps each `member` conversation to
    its terminal node. `turns` maps each `turn_id` to its `role` and `text`.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame

    def with_texts(self) -> DataFrame:
        """Join each node to the `role` and `text` of its last turn, giving the conversations with prefixes deduplicated."""
        return join_skewed(self.nodes, self.turns, "turn_id", "left")

    def conversations(self) -> DataFrame:
        """Return each `conv_id` with `n_turns` and the prefix length (`shared_turns`) shared with a smaller id (`shares_with`).

        `is_contained` marks a prefix of a longer conversation or a duplicate of one with a smaller id. Nodes beyond the
        shared prefix are keyed by the conversation's own id, which avoids a skewed join on widely shared nodes.
        """
        owned_node_stats = self.nodes.groupBy(F.col("conv_id").alias("member")).agg(
            F.count_if(F.col("depth") > 0).alias("own_turns"),
            F.min_by("parent_conv_id", "depth").alias("branches_from"),
            F.bool_or(F.col("n_children") == 0).alias("has_leaf"),
        )
        conv_stats = self.ends.join(owned_node_stats, "member", "left").fillna(
            {"own_turns": 0, "has_leaf": False}
        )
        shared_turns = F.col("depth") - F.col("own_turns")
        return conv_stats.select(
            F.col("member").alias("conv_id"),
            F.col("depth").alias("n_turns"),
            shared_turns.alias("shared_turns"),
            F.when(shared_turns > 0, F.coalesce("branches_from", "conv_id")).alias(
                "shares_with"
            ),
            (~F.col("has_leaf")).alias("is_contained"),
        )


@dataclass(frozen=True)
class _PrefixXor:
    """Running XOR of a value over the preceding rows, excluding the current row, for use with `OrderedGroups.scan`."""

    value: Column
    after: bool = False

    def of_block(self, position: Column) -> Column:
        return F.bit_xor(self.value)

    def over(self, value: Column, frame: WindowSpec) -> Column:
        return F.coalesce(F.bit_xor(value).over(frame), F.lit(0))

    def merge(self, in_block: Column, from_other_blocks: Column) -> Column:
        return in_block.bitwiseXOR(F.coalesce(from_other_blocks, F.lit(0)))


def _with_turn_ids(turns: DataFrame, tokens: Column | None) -> DataFrame:
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    digest = F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256))
    return turns.dropna(subset="conv_id").select(
        F.col("conv_id").cast("long").alias("member"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        F.substring(digest, 1, ID_BYTES).alias("turn_id"),
        F.coalesce(F.octet_length(text) if tokens is None else tokens, F.lit(0))
        .cast("long")
        .alias("tokens"),
    )


def _with_tiebreakers(turns: DataFrame) -> DataFrame:
    """Materialise the turns, keeping `role` and `text` only where they break ties between equal turn numbers."""
    turns = turns.withColumn("place", F.struct("member", "turn"))
    pruned_turns = stage(turns.select("place", "turn_id", "tokens"))
    duplicate_keys = (
        pruned_turns.groupBy("place").agg(F.count("*").alias("rows")).filter("rows > 1")
    )
    if not (duplicate_keys := stage(duplicate_keys.select("place"))).isEmpty():
        tied_turns = stage(
            join_skewed(
                turns.drop("member", "turn"), duplicate_keys, "place", "left_semi"
            )
        )
        pruned_turns = union_all(
            [
                join_skewed(pruned_turns, duplicate_keys, "place", "left_anti"),
                tied_turns,
            ]
        )
    return pruned_turns.select("place.*", "*").drop("place")


def _build_trie_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per `member` and zero-based `depth`, with its `node`, `parent` and remaining turn count (`left`).

    A node's key is the XOR of the (depth, turn id) hashes on its path, so a scan computes it without collecting the path.
    """
    turns = _with_tiebreakers(turns)
    extra_ids = (
        []
        if conversations is None
        else [conversations.selectExpr("bigint(conv_id) AS member").dropna()]
    )
    roots = union_all([turns.select("member"), *extra_ids]).distinct()
    roots = roots.withColumns(
        {"turn_id": F.lit(bytes(ID_BYTES)), "tokens": F.lit(0), "is_turn": F.lit(False)}
    )
    paths = union_all([turns.withColumn("is_turn", F.lit(True)), roots])
    order_cols = [
        name for name in ("is_turn", "turn", "role", "text") if name in paths.columns
    ]
    groups = OrderedGroups(paths.filter("is_turn"), ["member"], order_cols)
    paths = groups.scan(paths, depth=RunningSum(F.lit(1))).select(
        "member", "depth", "turn_id", "tokens"
    )
    paths = stage(paths)

    hashes = {
        f"lane_{lane}": F.xxhash64(F.lit(lane), "depth", "turn_id") for lane in range(2)
    }
    prefix_xors = {name: _PrefixXor(value) for name, value in hashes.items()}
    paths = OrderedGroups(paths, ["member"], ["depth"]).scan(
        paths, left=RunningSum(F.lit(1), after=True), **prefix_xors
    )

    def pack_key(halves: list[Column]) -> Column:
        return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves)))

    node_key = pack_key(
        [F.col(name).bitwiseXOR(value) for name, value in hashes.items()]
    )
    parent_key = F.when(F.col("depth") > 0, pack_key([F.col(name) for name in hashes]))
    return stage(
        paths.withColumns({"node": node_key, "parent": parent_key}).drop(*hashes)
    )


def _burst_containers(
    paths: DataFrame, container_turns: int, hot_keys: HotKeys
) -> DataFrame:
    """Return the head nodes: the roots of all containers that would exceed `container_turns` turns.

    Each pass processes only the suffixes still in an oversized container and doubles the total depth covered, so the
    number of passes is logarithmic in the length of a shared prefix.
    """
    heads = []
    suffixes = paths
    min_depth = 0
    max_depth = 3
    while True:
        containers = suffixes.filter(
            F.col("depth").between(min_depth, max_depth)
        ).groupBy("node", "parent", "depth", "turn_id")
        container_stats = containers.agg(
            F.sum(F.col("left") + 1).alias("load"),
            F.min("member").alias("conv_id"),
            F.min_by("tokens", "member").alias("tokens"),
            F.count("*").alias("n_convs"),
            F.count_if(F.col("left") == 0).alias("n_ends"),
        )
        heads.append(stage(container_stats.filter(F.col("load") > container_turns)))
        frontier = heads[-1].filter(F.col("depth") == max_depth).select("node")
        if frontier.isEmpty():
            return union_all(heads)
        active_members = join_salted(
            paths.filter(F.col("depth") == max_depth),
            frontier,
            "node",
            hot_keys,
            "member",
        ).select("member")
        suffixes = join_skewed(paths, active_members, "member", "left_semi")
        min_depth = max_depth + 1
        max_depth = 2 * max_depth + 1


def sweep(shard: pa.Table) -> pa.Table:
    """Build the trie nodes for the containers in one shard.

    A container's root has its head node as `parent`; its `parent_conv_id` is filled in later.

    In sorted order, each suffix creates a node at every level beyond its common prefix with the previous suffix, and
    belongs to the most recently created node at each of its levels. Node statistics are then sums over its members.
    """
    shard = shard.sort_by(
        [("container", "ascending"), ("suffix", "ascending")]
    ).combine_chunks()
    columns = {name: shard[name].chunk(0) for name in shard.column_names}
    turn_ids, offsets = unpack_sequences(columns["suffix"], f"V{ID_BYTES}")
    members = columns["member"].to_numpy()
    tokens = columns["tokens"].flatten().to_numpy()
    lengths = np.diff(offsets)
    rows = segment_ids(offsets)
    levels = concat_ranges(0, lengths)

    prev_lengths = np.where(
        run_starts(unpack_sequences(columns["container"], f"V{ID_BYTES}")[0]),
        0,
        np.roll(lengths, 1),
    )[rows]
    is_mismatch = (levels >= prev_lengths) | (
        turn_ids != turn_ids[np.arange(len(turn_ids)) - prev_lengths]
    )
    prefix_lengths = np.minimum.reduceat(
        np.where(is_mismatch, levels, lengths[rows]), offsets[:-1]
    )
    level_order = np.argsort(levels, kind="stable")
    node_bounds = run_offsets((levels >= prefix_lengths[rows])[level_order])
    node_ids = np.empty(len(turn_ids), np.int64)
    node_starts = level_order[node_bounds[:-1]]
    node_ids[level_order] = segment_ids(node_bounds)

    min_members = np.minimum.reduceat(members[rows[level_order]], node_bounds[:-1])
    is_root = levels[node_starts] == 0
    saved_cumsum = lengths_to_offsets(
        np.where(
            members[rows] == min_members[node_ids],
            (np.diff(node_bounds)[node_ids] - 1) * tokens,
            0,
        )
    )
    is_leaf = np.roll(prefix_lengths, -1) < lengths
    parents = node_ids[node_starts - 1]
    terminal_nodes = node_ids[offsets[1:] - 1]
    n_ends = np.bincount(terminal_nodes, minlength=len(node_starts))
    node_columns = {
        "conv_id": min_members,
        "depth": columns["depth"].to_numpy()[rows[node_starts]] + levels[node_starts],
        "parent_conv_id": pa.array(min_members[parents], mask=is_root),
        "n_convs": np.diff(node_bounds),
        "n_children": np.bincount(parents[~is_root], minlength=len(node_starts)),
        "n_leaves": segment_sums(is_leaf[rows[level_order]], node_bounds),
        "saved_tokens": segment_sums(
            (saved_cumsum[offsets[rows + 1]] - saved_cumsum[:-1])[level_order],
            node_bounds,
        ),
        "n_ends": n_ends,
        "turn_id": pa.array(turn_ids[node_starts].tolist(), pa.binary()),
        "parent": columns["parent"].take(pa.array(rows[node_starts], mask=~is_root)),
        "ends": to_list_array(
            members[np.argsort(terminal_nodes)], lengths_to_offsets(n_ends)
        ),
    }
    return pa.table(node_columns)


def _build_container_nodes(paths: DataFrame, num_shards: int) -> DataFrame:
    """Build the nodes below the head nodes. Each collected suffix is bounded by the container size."""
    suffixes = paths.groupBy("member").agg(
        F.sort_array(F.collect_list(F.struct("depth", "turn_id", "tokens"))).alias(
            "turns"
        ),
        F.min(F.struct("depth", F.col("node").alias("container"), "parent")).alias(
            "top"
        ),
    )
    suffix = F.unhex(
        F.array_join(F.transform("turns.turn_id", lambda turn_id: F.hex(turn_id)), "")
    )
    shard = F.pmod(F.xxhash64("top.container"), F.lit(num_shards))
    sharded_suffixes = suffixes.select(
        shard.alias("shard"), "top.*", "member", suffix.alias("suffix"), "turns.tokens"
    )
    return sharded_suffixes.groupBy("shard").applyInArrow(sweep, CONTAINER_NODES_SCHEMA)


def _aggregate_head_stats(
    heads: DataFrame, container_roots: DataFrame, paths: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add subtree statistics to the head nodes, given the `container_roots` below them.

    Each container and head node attributes its contribution to its smallest member. A subtree's total is the sum of its
    root's members' contributions at that depth or deeper, which takes a single pass regardless of head depth.
    """
    is_leaf = F.expr("bigint(n_ends = n_convs)")
    saved_tokens = F.expr("(n_convs - 1) * tokens")
    head_stats = heads.select(
        "node", "conv_id", is_leaf.alias("n_leaves"), saved_tokens.alias("saved_tokens")
    )
    stat_cols = ("n_leaves", "saved_tokens")
    is_min_member = F.expr("bigint(member = conv_id)")
    head_paths = join_salted(
        paths.select("member", "depth", "node"), head_stats, "node", hot_keys, "member"
    )
    head_paths = head_paths.withColumns(
        {name: F.col(name) * is_min_member for name in stat_cols}
    ).drop("conv_id")
    contributions = union_all(
        [
            head_paths,
            container_roots.select(
                F.col("conv_id").alias("member"), "depth", *stat_cols
            ),
        ]
    )
    descendant_sums = {
        f"{name}_below": RunningSum(name, after=True) for name in stat_cols
    }
    subtree_stats = (
        OrderedGroups(paths, ["member"], ["depth"])
        .scan(contributions, **descendant_sums)
        .groupBy("node")
        .agg(
            *(
                F.sum(F.col(name) + F.col(f"{name}_below")).alias(name)
                for name in stat_cols
            )
        )
    )
    children = union_all(
        df.selectExpr("parent AS node") for df in (heads, container_roots)
    )
    children = children.groupBy("node").agg(F.count("*").alias("n_children"))
    return (
        heads.join(subtree_stats, "node")
        .join(children, "node", "left")
        .fillna(0, "n_children")
    )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    container_turns: int = 256,
) -> PrefixTrie:
    """Build a trie with one node per distinct conversation prefix from `conv_id`, `turn`, `role` and `text` rows.

    Each node counts the conversations that start with its prefix (`n_convs`), those that end there (`n_ends`) and its
    children (`n_children`). `n_leaves` and `saved_tokens` cover its subtree, including the node itself. `saved_tokens`
    is what a prefix cache would save: each node's last turn, counted `n_convs - 1` times. `tokens` gives the size of a
    turn (by default, its text length in UTF-8 bytes), and each node uses the value from its smallest member. The root
    has depth 0, no text and no parent. A `conv_id` found only in `conversations` has no turns and ends at the root.

    Turns are ordered by `turn`, nulls first, with ties broken by role and text. A null role or text is treated as empty,
    texts are never truncated, and duplicate rows count as separate turns. Rows with a null `conv_id` and any other
    columns are ignored. If there are no conversations, the trie has no nodes.
    """
    turns = _with_turn_ids(turns, tokens)
    paths = _build_trie_paths(turns, conversations)
    hot_keys = find_hot_keys(paths, "node")
    heads = _burst_containers(paths, container_turns, hot_keys)
    num_shards = max(
        shuffle_partitions(turns.sparkSession), paths.count() // SHARD_TURNS
    )
    container_paths = join_salted(
        paths, heads.select("node"), "node", hot_keys, "member", "left_anti"
    )
    container_nodes = stage(_build_container_nodes(container_paths, num_shards))

    container_roots = container_nodes.filter("parent_conv_id IS NULL").drop(
        "parent_conv_id"
    )
    parents = heads.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    upper_nodes = union_all(
        [
            _aggregate_head_stats(heads, container_roots, paths, hot_keys),
            container_roots,
        ]
    )
    upper_nodes = join_salted(
        upper_nodes, parents, "parent", hot_keys, "conv_id", "left"
    )
    nodes = union_all(
        [upper_nodes, container_nodes.filter("parent_conv_id IS NOT NULL")]
    ).select(*NODE_STAT_COLUMNS, "turn_id")

    head_ends = join_salted(
        paths.filter("left = 0"),
        heads.select("node", "conv_id"),
        "node",
        hot_keys,
        "member",
    )
    ends = union_all(
        [head_ends, container_nodes.withColumn("member", F.explode("ends"))]
    ).select("member", "conv_id", "depth")
    return PrefixTrie(
        nodes, ends, turns.select("turn_id", "role", "text").dropDuplicates(["turn_id"])
    )


def drop_contained_conversations(
    turns: DataFrame, container_turns: int = 256
) -> DataFrame:
    """Keep the turns of the smallest set of conversations that covers every trie node, preserving all columns.

    This drops duplicates and prefixes of longer conversations, such as earlier snapshots of a chat. Turns are interpreted
    as in `build_prefix_trie`. Rows with a null `conv_id` are kept, and empty input produces empty output.
    """
    conv_stats = build_prefix_trie(
        turns, container_turns=container_turns
    ).conversations()
    contained_ids = stage(conv_stats.filter("is_contained").select("conv_id"))
    return join_skewed(turns, contained_ids, "conv_id", "left_anti")
