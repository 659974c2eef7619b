"""Tests that distributed operators on large groups match their single-task equivalents."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strainloom.operators import lists, packing
from strainloom.operators.frames import top_n_per_group
from strainloom.operators.joins import join_skewed
from strainloom.operators.ordered import (
    MIN_BLOCK_ROWS_SETTING,
    NearestNonNull,
    OrderedGroups,
    RunningSum,
)
from strainloom.operators.updates import get_latest_by_key, update_by_key
from tests.comparison import (
    session_with_settings,
    make_df,
    sort_rows,
    physical_plan,
    collect_sorted,
)


@pytest.mark.parametrize("block_rows", [10, 100_000])
def test_scans_match_sequential_loop_over_sorted_groups(spark, block_rows):
    spark = session_with_settings(spark, {MIN_BLOCK_ROWS_SETTING: block_rows})
    rng = random.Random(2)
    keys = rng.choices(
        ["hot", "warm", None, *map(str, range(40))], [60, 10, 5, *[1] * 40], k=1_500
    )
    tiers = [None, "a", "b"]
    sparse_values = [3, *[None] * 80]
    rows = [
        (key, rng.choice(tiers), position, rng.choice(sparse_values))
        for position, key in enumerate(keys)
    ]
    groups, expected = defaultdict(list), []
    for row in sort_rows(rows):
        groups[row[0]].append(row)
    for group in groups.values():
        for index, row in enumerate(group):
            preceding, following = (
                [other[2] for other in frame if other[3]]
                for frame in (group[:index], group[index + 1 :])
            )
            expected.append(
                (
                    *row,
                    3 * len(preceding),
                    3 * len(following),
                    (preceding or [None])[-1],
                    (following or [None])[0],
                )
            )

    df = make_df(spark, "key string, tier string, place long, value long", rows)
    non_null_position = F.when(F.isnotnull("value"), F.col("place"))
    result_df = OrderedGroups(df, ["key"], ["tier", "place"]).scan(
        df,
        a=RunningSum("value"),
        b=RunningSum("value", after=True),
        c=NearestNonNull(non_null_position),
        d=NearestNonNull(non_null_position, after=True),
    )
    assert collect_sorted(result_df) == sort_rows(expected)


def test_large_group_scan_is_split_across_partitions(spark):
    spark = session_with_settings(
        spark,
        {
            MIN_BLOCK_ROWS_SETTING: 100,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    )
    df = spark.range(40_000).withColumn("key", F.expr("id div 40000"))
    result_df = OrderedGroups(df, ["key"], ["id"]).scan(df, before=RunningSum(F.lit(1)))
    partition_counts = (
        result_df.filter("before = id")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(count for _, count in partition_counts) == 40_000
    assert max(count for _, count in partition_counts) < 14_000


@pytest.mark.parametrize(
    "key", ["IF(id % 3 = 0, 0, id)", "string(IF(id % 3 = 0, 0, id))"]
)
def test_joining_hot_key_to_its_aggregate_uses_skew_join(spark, key):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    spark = session_with_settings(spark, settings)
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS payload", f"{key} AS key"
    )
    result_df = (
        join_skewed(df, df.groupBy("key").count(), "key")
        .groupBy("key", "count")
        .agg(F.max("payload"))
    )
    assert len(result_df.collect()) == 20_001
    assert "skew=true" in physical_plan(result_df)


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).withColumn("key", F.col("id") % 2), ["key"], [F.desc("id")], 2
    )
    assert collect_sorted(top_df) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
    assert "Partial" in physical_plan(top_df)


@pytest.mark.parametrize(
    ("max_bytes", "id_list", "fitting"),
    [(8, "aa,bb,cc", 3), (7, "aa,bb,c", 2), (6, "aa,bb,", 2)],
)
def test_group_concat_truncates_at_byte_limit(spark, max_bytes, id_list, fitting):
    members_df = make_df(
        spark,
        "key long, value string",
        [(1, "cc"), (1, None), (1, "aa"), (1, "bb"), (2, None)],
    )
    result_df = lists.capped_group_concat(members_df, ["key"], "value", max_bytes)
    actual_df = result_df.select(
        "key", "member_count", "full_bytes", "id_list", "fitting_count"
    )
    assert collect_sorted(actual_df) == [
        (1, 4, 8, id_list, fitting),
        (2, 1, 0, None, 0),
    ]


def test_multilevel_merge_of_salted_lists_matches_truncated_full_list(
    spark, monkeypatch
):
    monkeypatch.setattr(lists, "MERGE_FAN_IN", 2)
    rng = random.Random(3)
    values = [
        rng.choice([None, f"é{rng.randrange(900)}", f"{rng.randrange(900)}€"])
        for _ in range(3_000)
    ]
    values.append("")
    members_df = make_df(
        spark, "key long, value string", [(1, value) for value in values]
    ).repartition(8)
    full_concat = ",".join(
        sorted(value for value in values if value is not None)
    ).encode()
    result_df = lists.capped_group_concat(members_df, ["key"], "value", 201).select(
        "member_count", "full_bytes", "id_list"
    )
    assert collect_sorted(result_df) == [
        (len(values), len(full_concat), full_concat[:201].decode(errors="ignore"))
    ]


def test_packing_long_sequence_matches_single_pass(spark, monkeypatch):
    monkeypatch.setattr(packing, "FAN_IN", 8)
    rng, expected = random.Random(4), []
    for key, length in enumerate([700, 9, 1]):
        bin_id = bin_weight = 0
        for position in range(5, 5 + length):
            weight = rng.choice([0, 0, 1, 3, 10])
            expected.append((key, position, weight, bin_id))
            bin_id, bin_weight = (
                (bin_id + 1, 0)
                if bin_weight + weight >= 11
                else (bin_id, bin_weight + weight)
            )
    df = make_df(spark, "key long, position long, weight int", expected)
    packed_df = packing.pack_in_order(df, ["key"], "position", "weight", 11)
    assert collect_sorted(packed_df) == expected


def test_updates_apply_to_all_matching_rows_and_can_set_null(spark):
    target_df = make_df(
        spark,
        "key string, value string",
        [("a", "old"), ("a", "old"), ("b", "kept"), (None, "kept")],
    )
    update_rows = [("a", None, 2), ("a", "x", 1), (None, "x", 1), ("z", "x", 1)]
    updates_df = make_df(spark, "key string, value string, at long", update_rows)
    result_df = update_by_key(
        target_df, get_latest_by_key(updates_df, ["key"], ["at"]), "key"
    )
    assert collect_sorted(result_df) == [
        (None, "kept", None),
        ("a", None, 2),
        ("a", None, 2),
        ("b", "kept", None),
    ]
