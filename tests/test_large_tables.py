"""Tests for optimizations that limit memory and disk use at scale, run on small tables with auto-broadcast disabled."""

import os
import random
import re
import uuid
from datetime import date
from itertools import combinations, groupby
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strainloom import open_catalog
from strainloom.functions.links import (
    LinkTemplate,
    concat_peer_links,
    encode_link_ids,
    render_encoded_links,
)
from strainloom.operators.communities import find_communities
from strainloom.operators.deltas import apply_delta, to_delta
from strainloom.operators.joins import bloom_filter_join
from strainloom.operators.ranking import rank_members
from strainloom.plans.changes.capture import CaptureError, capture_strain_changes
from strainloom.plans.changes.incremental import IncrementalOwnerLinks
from strainloom.plans.changes.merge import merge_changes
from strainloom.plans.changes.patch import Patch
from strainloom.plans.feed.records import PreparedFeed
from strainloom.plans.protocols.reconcile import match_files
from strainloom.plans.quality.integrity import catalog_integrity_audit
from strainloom.plans.quality.text import catalog_column_profile
from strainloom.plans.reports.summaries import feed_cube
from strainloom.plans.xrefs.links import (
    LinkOptions,
    owner_xrefs_corrected,
    rebuild_links,
)
from strainloom.sources.pruning import IN_FILTER_THRESHOLD_SETTING, KeyFilter
from strainloom.sources.storage import Storage
from strainloom.sources.tables import BucketSpec
from strainloom.sources.workspace import scratch_scope
from tests.catalogs import make_genotype_tables, make_change, strain, write_catalog
from tests.comparison import (
    session_with_settings,
    make_df,
    physical_plan,
    plan_nodes,
    collect_sorted,
)

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


def run_and_collect_stages(spark, action) -> tuple:
    """Run an action and return its result along with the metrics of its Spark stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        result = action()
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return result, [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def write_shared_id_catalog(folder) -> str:
    """Write a catalog of 200 owners and alleles with four strains each, one of which has the placeholder public ID."""
    keys = range(800)
    strains = [
        strain(key, 20_000 + key // 4, public_id=None if key % 4 else "N/A")
        for key in keys
    ]
    tables = make_genotype_tables({key: [key // 4] for key in keys}) | {
        "strains": strains,
        "people": zip(range(20_000, 20_200)),
    }
    return write_catalog(folder, **tables)


@pytest.mark.parametrize("column", ["mutation_xref", "owner_xref"])
def test_long_link_lists_for_shared_id_are_spread_across_partitions(
    spark, tmp_path, column
):
    catalog = open_catalog(
        session_with_settings(spark, LARGE_TABLE_SETTINGS),
        write_shared_id_catalog(tmp_path),
    )
    rebuilt = rebuild_links(catalog, [column], LinkOptions(corrected=True))
    rows = rebuilt.select(
        F.spark_partition_id(), F.regexp_count(column, F.lit("</a>"))
    ).collect()
    assert sorted(peer_count for _, peer_count in rows) == [3] * 600 + [600] * 200
    assert max(rows.count((partition, 600)) for partition in range(8)) < 80
    assert (
        max(
            len(list(run))
            for (_, peer_count), run in groupby(rows)
            if peer_count == 600
        )
        < 30
    )


def get_compression_codecs(folder) -> set[str]:
    """Return the compression codecs used by the Parquet files under a folder."""
    footers = (pq.read_metadata(path) for path in folder.rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_row_groups
    }


def test_rendering_encoded_ids_matches_per_id_rendering(spark):
    template = LinkTemplate(r"https://example.org/$1\<x>", escaped=True)
    df = make_df(
        spark,
        "ids array<string>",
        zip([None, [], ["a"], ["<b>, <c>", '"&', "$0\\", "é\n😀"]]),
    )
    results = df.select(
        render_encoded_links(encode_link_ids("ids"), template),
        concat_peer_links("ids", template),
    ).collect()
    assert all(actual == expected for actual, expected in results)


def test_community_detection_shuffles_edges_twice_per_label_update(spark):
    edges = [
        (member, member // 40 * 40 + group)
        for member in range(80)
        for group in range(40)
    ]
    memberships = make_df(
        session_with_settings(spark, LARGE_TABLE_SETTINGS),
        "member long, group long",
        edges,
    )
    members, stages = run_and_collect_stages(
        spark, lambda: find_communities(memberships).collect()
    )
    label_updates = sum(stage.outputRecords() > 0 for stage in stages) / 4 + 2
    assert len({row.label for row in members}) == 2
    assert (
        sum(stage.shuffleWriteRecords() == len(edges) for stage in stages)
        <= 2 * label_updates + 1
    )


def test_key_filter_selects_many_sparse_keys_without_shuffling_table(spark):
    spark = session_with_settings(
        spark, LARGE_TABLE_SETTINGS | {IN_FILTER_THRESHOLD_SETTING: 1}
    )
    key_filter = KeyFilter(
        spark.range(0, 50_000, 100).selectExpr("int(id) AS id"), "id"
    )
    rows, stages = run_and_collect_stages(
        spark, lambda: collect_sorted(key_filter.pick(spark.range(50_000)))
    )
    assert rows == list(zip(range(0, 50_000, 100)))
    assert max(stage.shuffleWriteRecords() for stage in stages) < 600


def test_bloom_filter_join_splits_rows_without_false_negatives(spark):
    df, keys_df = (
        make_df(spark, "key string", zip(values))
        for values in (["a", "a", "b", "", None], ["a", None, "c"])
    )
    assert collect_sorted(bloom_filter_join(df, keys_df, "key")) == [
        (None,),
        ("a",),
        ("a",),
    ]
    assert collect_sorted(bloom_filter_join(df, keys_df, "key", "left_anti")) == [
        ("",),
        ("b",),
    ]
    assert bloom_filter_join(df, keys_df.limit(0), "key", "left_anti").count() == 5


def test_unchanged_tables_are_detected_without_shuffling_rows(spark, tmp_path):
    spark, links = session_with_settings(spark, LARGE_TABLE_SETTINGS), [
        (key, key % 7) for key in range(500)
    ]
    earlier, reordered, duplicated = (
        open_catalog(
            spark,
            write_catalog(
                tmp_path / str(index), mutations_strains=rows, people=[(1,), (1,)]
            ),
        )
        for index, rows in enumerate([links, links[::-1], links + links[:1] * 2])
    )
    patch, stages = run_and_collect_stages(
        spark, lambda: Patch.between(earlier, reordered, ["mutations_strains"])
    )
    assert (
        not patch.tables and sum(stage.shuffleWriteRecords() for stage in stages) < 50
    )
    assert collect_sorted(
        Patch.between(earlier, duplicated, ["mutations_strains"]).tables[
            "mutations_strains"
        ]
    ) == [(0, 0, 2)]
    with pytest.raises(CaptureError, match="repeated id_per"):
        Patch.between(earlier, reordered, ["people"])


def test_large_batch_shuffles_prepared_records_only_for_publishable_strains(
    spark, tmp_path
):
    spark = session_with_settings(
        spark, LARGE_TABLE_SETTINGS | {IN_FILTER_THRESHOLD_SETTING: 1}
    )
    catalog = open_catalog(
        spark,
        write_catalog(
            tmp_path / "source",
            **make_genotype_tables({key: [key] for key in range(3_000)}),
        ),
    )
    prepared = PreparedFeed(catalog, str(tmp_path / "prepared"))
    batch = catalog["strains"].withColumn(
        "str_access", F.expr("IF(id_str % 10 = 0, 'P', 'R')")
    )
    records, stages = run_and_collect_stages(
        spark, lambda: prepared.records(batch).collect()
    )
    assert sorted(record.id_str for record in records) == list(range(0, 3_000, 10))
    assert max(stage.shuffleWriteRecords() for stage in stages) < 400


def is_in_hash_order(folder) -> bool:
    fd = os.open(folder, os.O_RDONLY)
    try:
        return os.lseek(fd, 0, os.SEEK_END) == 2**63 - 1
    except OSError:
        return False
    finally:
        os.close(fd)


def get_operator_columns(df, operator_name: str) -> set[str]:
    """Return the output columns of all plan nodes with the given operator name."""
    outputs = (
        node.output().toString()
        for node in plan_nodes(df)
        if node.nodeName() == operator_name
    )
    return set(re.findall(r"(\w+)#", " ".join(outputs)))


def test_protocols_join_bucketed_strains_without_sorting_links(
    spark, example, tmp_path
):
    strains, listing = open_catalog(
        session_with_settings(spark, LARGE_TABLE_SETTINGS), example
    ).require("strains", "protocol_files")
    bucket_spec = BucketSpec(["id_str"], 8)
    path = tmp_path / "strains"
    bucket_spec.write(bucket_spec.arrange(strains), str(path))
    matched = match_files(
        bucket_spec.read(strains.sparkSession, str(path)), listing, is_bucketed=True
    )
    assert "owner_xref" not in get_operator_columns(
        matched, "Sort"
    ) | get_operator_columns(matched, "Exchange")
    assert collect_sorted(matched) == collect_sorted(
        match_files(strains, listing)
    ) and get_compression_codecs(path) == {"ZSTD"}


def test_merge_and_capture_do_not_shuffle_names_of_unchanged_strains(spark, tmp_path):
    spark, rng = session_with_settings(spark, LARGE_TABLE_SETTINGS), random.Random(10)
    strains = [strain(key, name=rng.randbytes(500).hex()) for key in range(500)]
    change_log = [
        make_change(1, key=3, day=1),
        make_change(2, key=4, day=1, status=None),
        make_change(3, key=900, day=1),
    ]
    catalog = open_catalog(
        spark,
        write_catalog(tmp_path / "source", strains=strains, strain_changes=change_log),
    )
    extracts = catalog["strains"], merge_changes(
        *catalog.require("strains", "strain_changes")
    )
    day = date(2024, 2, 1)
    root = str(tmp_path / "log")
    captured, stages = run_and_collect_stages(
        spark, lambda: capture_strain_changes(spark, *extracts, day, root)
    )
    assert collect_sorted(captured.select("id_str", "change_kind")) == [
        (3, "U"),
        (4, "D"),
        (900, "I"),
    ]
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 250 * len(strains)


@pytest.mark.parametrize("key", ["id", None])
def test_apply_delta_does_not_shuffle_unchanged_rows(spark, key):
    spark = session_with_settings(spark, LARGE_TABLE_SETTINGS)
    updated_df = apply_delta(
        spark.range(5_000), to_delta(spark.range(0, 5_000, 50), -1), key
    )
    rows, stages = run_and_collect_stages(spark, lambda: collect_sorted(updated_df))
    assert rows == [(number,) for number in range(5_000) if number % 50]
    assert max(stage.shuffleWriteRecords() for stage in stages) < 300


def test_evenly_spaced_keys_need_few_range_predicates(spark):
    spark = session_with_settings(
        spark, LARGE_TABLE_SETTINGS | {IN_FILTER_THRESHOLD_SETTING: 1}
    )
    pruned_df = KeyFilter(spark.range(0, 100_000, 10), "id").narrow(
        spark.range(200_000)
    )
    assert physical_plan(pruned_df).count(" <= ") <= 2
    assert {key for (key,) in pruned_df.collect()} >= set(range(0, 100_000, 10))


def test_ranking_shuffles_each_member_once_per_iteration(spark):
    memberships = (
        session_with_settings(spark, LARGE_TABLE_SETTINGS)
        .range(3_000)
        .selectExpr("id AS member", "id % 2 AS group")
    )
    _, one_iter_stages = run_and_collect_stages(
        spark, lambda: rank_members(memberships, 1, 0.85).collect()
    )
    scores, two_iter_stages = run_and_collect_stages(
        spark, lambda: rank_members(memberships, 2, 0.85).collect()
    )
    before, after = (
        sum(stage.shuffleWriteRecords() for stage in stages)
        for stages in (one_iter_stages, two_iter_stages)
    )
    assert [score for _, score in scores] == pytest.approx([1 / 3_000] * 3_000)
    assert after - before < 3_100


def test_refreshed_links_are_rendered_and_hashed_once(spark, tmp_path):
    source = write_catalog(
        tmp_path / "source",
        **make_genotype_tables({1: [], 2: []}),
        strain_changes=[make_change(1, key=3, day=1)],
    )
    catalog = open_catalog(spark, source)
    store = IncrementalOwnerLinks(catalog, str(tmp_path / "store"))
    store.links.upsert = Mock()
    store.apply(catalog["strain_changes"])
    _, updates = store.links.upsert.call_args.args
    plan = updates._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sha2(") == plan.count("overlay(") == 1
