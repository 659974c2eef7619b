"""Lookups and updates by key scan a small fraction of a large stored table, regardless of key distribution."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from strainloom import open_catalog
from strainloom.plans.protocols.sql import SAVED_STRAINS
from strainloom.plans.protocols.stored import update_stored_protocols
from strainloom.sources.batches import KeyedTable
from strainloom.sources.pruning import IN_FILTER_THRESHOLD_SETTING, KeyFilter
from tests.comparison import (
    assert_matches_sql,
    session_with_settings,
    make_df,
    plan_nodes,
    collect_sorted,
)

STORED_ROW_COUNT = 3_000_000


def count_scanned_rows(df) -> int:
    scans = (
        node for node in plan_nodes(df) if node.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_scattered_and_clustered_key_lookups_scan_few_rows(spark, tmp_path):
    spark = session_with_settings(spark, {"spark.sql.adaptive.enabled": False})
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.seed(spark.range(STORED_ROW_COUNT), is_sorted=True)
    scattered = random.Random(1).sample(range(STORED_ROW_COUNT), 1000)
    clustered = [
        key
        for start in range(0, STORED_ROW_COUNT, 100_000)
        for key in range(start, start + 3000, 3)
    ]
    for lookup_keys in (scattered, clustered):
        key_filter = KeyFilter(make_df(spark, "id long", zip(lookup_keys)), "id")
        pruned_df = key_filter.narrow(table.initial)
        assert set(lookup_keys) <= {key for (key,) in pruned_df.collect()}
        assert (
            len(lookup_keys) <= count_scanned_rows(pruned_df) < 0.07 * STORED_ROW_COUNT
        )
        assert collect_sorted(table.read(key_filter)) == sorted(zip(lookup_keys))


@pytest.mark.parametrize("count", [0, 40, 700])
@pytest.mark.parametrize("kind", ["long", "string", "date"])
def test_in_list_and_bucketed_filters_match_rows_for_each_key_type(spark, kind, count):
    spark = session_with_settings(spark, {IN_FILTER_THRESHOLD_SETTING: 2})
    values = {
        "long": [-(2**63), 2**63 - 1, *range(-500, 500)],
        "string": [
            "",
            "it's \\ ${x} 😀\n",
            *(f"EM:{number}" for number in range(1000)),
        ],
        "date": [date(1969, 1, 1) + timedelta(days) for days in range(1000)],
    }[kind]
    lookup_keys = values[:2][:count] + random.Random(1).sample(values[2:], count)
    key_filter = KeyFilter(
        make_df(spark, f"key {kind}", zip([*lookup_keys, *lookup_keys, None])), "key"
    )
    assert collect_sorted(
        key_filter.pick(make_df(spark, f"key {kind}", zip([*values, None])))
    ) == sorted(zip(lookup_keys))


def test_update_is_idempotent_and_sets_all_matching_rows_without_inserting(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key", "part"])
    table.seed(
        make_df(
            spark,
            "key long, part long, value string",
            [(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (3, 1, "d")],
        )
    )
    for _ in range(2):
        table.update(
            0,
            make_df(
                spark,
                "key long, value string",
                [(1, None), (3, "e"), (4, "f"), (None, "g")],
            ),
        )
    assert collect_sorted(table.read()) == [
        (1, 1, None),
        (1, 2, None),
        (2, 1, "c"),
        (3, 1, "e"),
    ]


def test_stored_protocols_sync_with_folder_and_rewrite_only_changed_strains(
    spark, example, tmp_path
):
    catalog = open_catalog(spark, example)
    catalog = catalog.replacing(
        strains=catalog["strains"].withColumn("room.`no`", F.lit(7))
    )
    earlier = catalog.replacing(
        protocol_files=catalog["protocol_files"].filter(
            F.col("file_name") != "E2_geno.pdf"
        )
    )
    for source, expected_count in ((earlier, 10), (catalog, 1), (catalog, 0)):
        assert (
            update_stored_protocols(spark, source, str(tmp_path)).count()
            == expected_count
        )
    stored = KeyedTable(spark, str(tmp_path), ["id_str"]).read()
    assert {row["room.`no`"] for row in stored.collect()} == {7}
    assert_matches_sql(
        stored.select(catalog["strains"].columns), SAVED_STRAINS, example
    )
