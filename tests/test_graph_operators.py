"""Tests comparing graph and similarity operators with brute force, using low thresholds to cover every code path."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from strainloom.operators.communities import find_communities
from strainloom.operators.itemsets import find_frequent_itemsets
from strainloom.operators.joins import pairs_within_groups
from strainloom.operators.overlap import Overlaps
from strainloom.operators.paths import find_nearest_sources
from tests import brute_force
from tests.comparison import make_df, collect_sorted

MEMBERSHIP_SCHEMA = "member long, group long"


def make_chain_memberships(members):
    """Return (member, group) rows that link each member to the next, forming a path graph."""
    return [
        (member, members[index])
        for index in range(len(members) - 1)
        for member in members[index : index + 2]
    ]


def make_mixed_memberships(spark):
    """Generate low- and high-degree members, members with identical groups, and a hub in every shared group."""
    rng = random.Random(5)
    weights = [1 / (group + 1) for group in range(60)]
    groups_by_member = {
        member: set(rng.choices(range(60), weights, k=rng.choice([1, 1, 2, 3, 9])))
        for member in range(120)
    }
    groups_by_member |= dict.fromkeys(range(200, 210), set(range(0, 60, 7))) | {
        -1: set(range(60)),
        300: {99},
    }
    return groups_by_member, make_df(
        spark,
        MEMBERSHIP_SCHEMA,
        [
            (member, group)
            for member, groups in groups_by_member.items()
            for group in groups
        ],
    )


def test_nearest_sources_along_long_chains(spark):
    rows = (
        make_chain_memberships(range(41))
        + make_chain_memberships(range(1_000, 1_020))
        + make_chain_memberships(range(2_000, 2_010))
    )
    sources = [0, 40, 1_000, 5_000]
    result_df = find_nearest_sources(
        make_df(spark, MEMBERSHIP_SCHEMA, rows),
        make_df(spark, "member long", zip(sources)),
    )
    expected = sorted(
        (member, *nearest)
        for member, nearest in brute_force.nearest_sources(rows, sources).items()
    )
    assert collect_sorted(result_df.select("member", "hops", "source")) == expected


def test_overlaps_match_all_pairs_comparison(spark):
    groups_by_member, memberships_df = make_mixed_memberships(spark)
    peers_by_member = defaultdict(list)
    for member, groups in groups_by_member.items():
        for peer, peer_groups in groups_by_member.items():
            if peer != member and groups & peer_groups:
                peers_by_member[member].append((-len(groups & peer_groups), peer))
    overlaps = Overlaps(memberships_df, small_group=6, narrow_profile=3)
    assert collect_sorted(overlaps.peer_counts()) == sorted(
        (member, len(peers)) for member, peers in peers_by_member.items()
    )
    expected_top_peers = [
        (member, peer, -neg_overlap, rank)
        for member, peers in peers_by_member.items()
        for rank, (neg_overlap, peer) in enumerate(sorted(peers)[:4], 1)
    ]
    assert collect_sorted(overlaps.closest_peers(4)) == sorted(expected_top_peers)


def test_frequent_itemsets_match_brute_force_counts(spark):
    groups_by_member, memberships_df = make_mixed_memberships(spark)
    counts = Counter(
        items
        for groups in groups_by_member.values()
        for size in (2, 3)
        for items in combinations(sorted(groups), size)
    )
    result_df = find_frequent_itemsets(memberships_df, 3, narrow_member=4).selectExpr(
        "sort_array(items.group)", "member_count"
    )
    assert collect_sorted(result_df) == sorted(
        (list(items), count) for items, count in counts.items() if count >= 3
    )


def test_recovers_planted_communities_despite_cross_community_group(spark):
    rng = random.Random(7)
    rows = {
        (member, member // 12 * 10 + group)
        for member in range(240)
        for group in rng.sample(range(4), 3)
    }
    rows |= {(member, -1) for member in range(0, 240, 3)}
    labels = dict(
        collect_sorted(
            find_communities(make_df(spark, MEMBERSHIP_SCHEMA, sorted(rows))).drop(
                "cohesion"
            )
        )
    )
    predicted_pairs = {
        (a, b) for a, b in combinations(range(240), 2) if labels[a] == labels[b]
    }
    true_pairs = {(a, b) for a, b in combinations(range(240), 2) if a // 12 == b // 12}
    assert predicted_pairs <= true_pairs
    assert len(predicted_pairs) >= 0.9 * len(true_pairs)


def test_community_detection_converges_when_many_merges_are_needed(spark):
    rows = make_chain_memberships(range(150)) + make_chain_memberships(
        range(1_000, 1_150)
    )
    labels = dict(
        collect_sorted(
            find_communities(
                make_df(spark, MEMBERSHIP_SCHEMA, rows), resolution=0.001
            ).drop("cohesion")
        )
    )
    assert sorted(Counter(labels.values()).values()) == [150, 150]


def test_pair_generation_for_hot_key_is_split_across_partitions(spark):
    skewed_df = make_df(
        spark,
        "member long, item long, width long",
        [(1, item, 1_500) for item in range(1_500)],
    )
    partition_counts_df = (
        pairs_within_groups(skewed_df, ["member"], "item", "width")
        .groupBy(F.spark_partition_id())
        .count()
    )
    counts = [count for _, count in partition_counts_df.collect()]
    assert sum(counts) == 1_500 * 1_499 // 2 and max(counts) < 0.4 * sum(counts)
