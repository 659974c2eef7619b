"""Tests for the burst trie against a brute-force prefix index. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from strainloom.llm.digests import id_list_digests
from strainloom.llm.prefix_trie import (
    NODE_STAT_COLUMNS,
    _burst_containers,
    _with_turn_ids,
    _build_trie_paths,
    build_prefix_trie,
    drop_contained_conversations,
)
from strainloom.llm.queries import shared_openings
from strainloom.operators.skew import HotKeys
from tests.comparison import session_with_settings, make_df, sort_rows, collect_sorted
from tests.llm.corpora import make_documents_df, generate_text

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def members_by_prefix(
    rows: list[tuple], empty_conv_ids: tuple = ()
) -> tuple[dict, dict]:
    turns_by_conv = {conv_id: [] for conv_id in empty_conv_ids}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv.setdefault(conv_id, []).append(
                (turn is not None, turn, (role or "").encode(), (text or "").encode())
            )
    paths = {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }
    members = defaultdict(list)
    for conv_id in sorted(paths):
        for depth in range(len(paths[conv_id]) + 1):
            members[paths[conv_id][:depth]].append(conv_id)
    return paths, members


def brute_force_trie(rows: list[tuple], empty_conv_ids: tuple = ()) -> list[tuple]:
    """Return each node's statistics, followed by the IDs of the conversations that end at that node."""
    (paths, members), nodes = members_by_prefix(rows, empty_conv_ids), []
    child_counts = {
        prefix: sum(other[:-1] == prefix for other in members if other)
        for prefix in members
    }
    for prefix, conv_ids in members.items():
        subtree = [other for other in members if other[: len(prefix)] == prefix]
        n_leaves = sum(not child_counts[other] for other in subtree)
        saved_tokens = sum(
            (len(members[other]) - 1) * len(other[-1][1]) for other in subtree if other
        )
        parent = members[prefix[:-1]][0] if prefix else None
        terminal_ids = [conv_id for conv_id in conv_ids if paths[conv_id] == prefix]
        nodes.append(
            (
                conv_ids[0],
                len(prefix),
                parent,
                len(conv_ids),
                child_counts[prefix],
                n_leaves,
                saved_tokens,
                terminal_ids,
            )
        )
    return sort_rows(nodes)


def brute_force_prefix_overlaps(
    rows: list[tuple], empty_conv_ids: tuple = ()
) -> list[tuple]:
    """Return each conversation's turn count, longest prefix match among lower IDs, and whether another contains it."""
    paths = members_by_prefix(rows, empty_conv_ids)[0]
    results = []
    for conv_id, path in sorted(paths.items()):
        overlaps = (
            (len(commonprefix([path, paths[other_id]])), -other_id)
            for other_id in paths
            if other_id < conv_id
        )
        shared_turns, negated_id = max(overlaps, default=(0, 0))
        is_contained = any(
            other_path[: len(path)] == path
            and (other_path != path or other_id < conv_id)
            for other_id, other_path in paths.items()
        )
        results.append(
            (
                conv_id,
                len(path),
                shared_turns,
                -negated_id if shared_turns else None,
                is_contained,
            )
        )
    return results


def make_branching_conversations(count: int) -> list[tuple]:
    rng = random.Random(count)
    return [
        (
            conv_id,
            10 * turn,
            rng.choice(["user", "user", "user", "bot"]),
            rng.choice(["a", "a", "a", "é😀", ""]),
        )
        for conv_id in rng.sample(range(-500, 500), count)
        for turn in range(rng.randrange(1, 9))
    ]


def hash_ids(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


@pytest.mark.parametrize("container_turns", [0, 25, 10_000])
def test_trie_matches_reference_regardless_of_burst_threshold(spark, container_turns):
    rows = make_branching_conversations(150)
    empty_conv_ids = (-900, 900)
    conv_ids_df = make_df(
        spark, "conv_id long", zip([*empty_conv_ids, rows[0][0], None])
    )
    trie = build_prefix_trie(
        make_documents_df(spark, rows, TURN_SCHEMA),
        conv_ids_df,
        container_turns=container_turns,
    )
    expected = brute_force_trie(rows, empty_conv_ids)
    assert collect_sorted(trie.nodes.select(*NODE_STAT_COLUMNS)) == [
        (*node[:-1], len(node[-1])) for node in expected
    ]
    assert collect_sorted(trie.ends) == sorted(
        (conv_id, *node[:2]) for node in expected for conv_id in node[-1]
    )
    assert collect_sorted(trie.conversations()) == brute_force_prefix_overlaps(
        rows, empty_conv_ids
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *make_branching_conversations(80),
            (None, 0, "user", "a"),
            (900, None, None, None),
        ]
        * 2,
    ],
)
def test_drops_duplicates_and_prefixes_of_other_conversations(spark, rows):
    contained_ids = {
        conv_id
        for conv_id, *_, is_contained in brute_force_prefix_overlaps(rows)
        if is_contained
    }
    deduplicated_df = drop_contained_conversations(
        turns_df := make_documents_df(spark, rows, TURN_SCHEMA)
    )
    assert deduplicated_df.columns == turns_df.columns and bool(contained_ids) == bool(
        rows
    )
    assert collect_sorted(deduplicated_df.select(turns_df.columns[:4])) == sort_rows(
        row for row in rows if row[0] not in contained_ids
    )


def test_bursts_all_oversized_containers_on_skewed_input(spark):
    rows = [(1, turn, "user", f"long {turn % 7}") for turn in range(300)]
    rows += [
        (10 + n, turn, "user", "spine" if turn < n else "tooth")
        for n in range(20)
        for turn in range(n + 1)
    ]
    rows += [
        (100 + n, turn, "user", f"copy {turn}") for n in range(90) for turn in range(3)
    ]
    turns_df = make_documents_df(
        session_with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}),
        rows,
        TURN_SCHEMA,
    )
    nodes_df = build_prefix_trie(turns_df, container_turns=30).nodes.select(
        *NODE_STAT_COLUMNS[:-1]
    )
    assert collect_sorted(nodes_df) == [node[:-1] for node in brute_force_trie(rows)]

    paths, members = members_by_prefix(rows)
    container_sizes = {
        (conv_ids[0], len(prefix)): sum(
            len(paths[conv_id]) + 1 - len(prefix) for conv_id in conv_ids
        )
        for prefix, conv_ids in members.items()
    }
    burst_nodes_df = _burst_containers(
        _build_trie_paths(_with_turn_ids(turns_df, None), None), 30, HotKeys({})
    ).select("conv_id", "depth")
    assert collect_sorted(burst_nodes_df) == sorted(
        node for node, size in container_sizes.items() if size > 30
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = generate_text("long", 60_000)
    rows = [
        (1, None, None, None),
        (1, 0, "user", long_text),
        (2, -5, "", ""),
        (2, 7, "user", long_text + "!"),
    ]
    rows += [
        (3, 0, "me", "b"),
        (3, 0, "me", "a"),
        (3, 0, "bot", "z"),
        (4, None, "bot", "z"),
        (4, None, "me", "a"),
    ]
    rows += [
        (5, 0, "ab", "c"),
        (5, 0, "ab", "c"),
        (6, 0, "a", "bc"),
        (None, 0, "me", "lost"),
        (-(2**63), 1, "ab", "c"),
    ]
    rows += [
        (7, 0, "x", "\uffff"),
        (7, 0, "x", "😀"),
        (8, 0, "x", "\uffff"),
        (10, 3, "x", "\uffff"),
    ]
    expected = [
        (*node[:-1], hash_ids(node[-1]), len(node[-1]))
        for node in brute_force_trie(rows)
    ]
    assert (
        collect_sorted(shared_openings(make_documents_df(spark, rows, TURN_SCHEMA)))
        == expected
    )


def test_empty_input_returns_no_nodes(spark):
    assert shared_openings(make_documents_df(spark, [], TURN_SCHEMA)).collect() == []


def test_nodes_include_text_and_support_custom_token_counts(spark):
    rows = [
        (1, 0, "system", "be brief"),
        (1, 1, "user", "hi"),
        (2, 0, "system", "be brief"),
    ]
    trie = build_prefix_trie(
        make_documents_df(spark, rows, TURN_SCHEMA), tokens=F.size(F.split("text", " "))
    )
    actual = collect_sorted(
        trie.with_texts().select("depth", "role", "text", "saved_tokens")
    )
    assert actual == [
        (0, None, None, 2),
        (1, "system", "be brief", 2),
        (2, "user", "hi", 0),
    ]


def test_long_id_list_is_hashed_in_order_across_tasks_and_batches(spark):
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 30,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    id_lists = {
        0: random.Random(1).sample(range(-(10**12), 10**12), 5000),
        1: [7],
        2: [10, 9, -1],
    }
    ids_df = make_df(
        session_with_settings(spark, settings),
        "list long, id long",
        [(key, n) for key, ids in id_lists.items() for n in ids],
    )
    assert collect_sorted(id_list_digests(ids_df, ["list"], "id")) == [
        (key, hash_ids(ids)) for key, ids in id_lists.items()
    ]
