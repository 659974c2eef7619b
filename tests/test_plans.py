"""Tests for the shuffle behavior of the daily jobs when no table is small enough to broadcast."""

import re
from datetime import date

import pytest

from strainloom import open_catalog
from strainloom.plans.feed.records import strain_feed
from strainloom.plans.operations.nightly import NightlyRun
from strainloom.plans.protocols.reconcile import match_files
from strainloom.plans.xrefs.links import LinkOptions, rebuild_links
from strainloom.plans.xrefs.sql import OWNER_LINKS
from strainloom.sources.text_files import read_lines
from tests.comparison import assert_matches_sql, session_with_settings, plan_nodes

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


def get_shuffled_columns(df) -> list[set[str]]:
    """Return the output columns of each shuffle in the DataFrame's plan."""
    shuffles = (node for node in plan_nodes(df) if node.nodeName() == "Exchange")
    return [set(re.findall(r"(\w+)#", node.output().toString())) for node in shuffles]


def test_feed_shuffles_unjoined_strains_once(spark, example):
    shuffles = get_shuffled_columns(
        strain_feed(session_with_settings(spark, LARGE_TABLE_SETTINGS), example)
    )
    assert len(shuffles) == 9
    assert (
        sum(
            "designation" in columns and "mut_id" not in columns for columns in shuffles
        )
        == 1
    )


def test_matching_protocols_shuffles_each_side_once(spark, example):
    tables = open_catalog(
        session_with_settings(spark, LARGE_TABLE_SETTINGS), example
    ).require("strains", "protocol_files")
    assert len(get_shuffled_columns(match_files(*tables))) == 2


def test_id_list_is_shuffled_once_per_group_not_per_member(spark, example):
    catalog = open_catalog(session_with_settings(spark, LARGE_TABLE_SETTINGS), example)
    shuffles = get_shuffled_columns(
        rebuild_links(catalog, ["mutation_xref"], LinkOptions())
    )
    assert len(shuffles) == 5
    large_columns = {"id_list", "_id_list", "rendered", "_rendered", "mutation_xref"}
    assert [columns for columns in shuffles if columns & large_columns] == [
        {"group_id", "id_list"}
    ]


def test_nightly_run_never_shuffles_rendered_links(spark, example, tmp_path):
    catalog = open_catalog(session_with_settings(spark, LARGE_TABLE_SETTINGS), example)
    nightly_run = NightlyRun(
        catalog.spark, catalog, str(tmp_path / "the night's output"), date(2024, 7, 1)
    )
    nightly_run.run(until="links")
    (shuffle,) = get_shuffled_columns(
        match_files(nightly_run.linked_strains(), catalog["protocol_files"])
    )
    assert "owner_xref" not in shuffle and nightly_run.linked_strains().count() == 10


def test_line_numbering_does_not_shuffle_line_text(spark, tmp_path):
    (tmp_path / "feed.dat").write_text("a\nb\n")
    shuffles = get_shuffled_columns(
        read_lines(
            session_with_settings(spark, LARGE_TABLE_SETTINGS),
            str(tmp_path / "feed.dat"),
        )
    )
    assert not any("line_text" in columns for columns in shuffles)


@pytest.mark.parametrize("columns", [["owner_xref"], ["owner_xref", "mutation_xref"]])
def test_id_lists_are_rendered_after_last_shuffle_and_before_final_join(
    spark, awkward, columns
):
    rebuilt = rebuild_links(
        open_catalog(session_with_settings(spark, LARGE_TABLE_SETTINGS), awkward),
        columns,
        LinkOptions(),
    )
    assert not any(
        "rendered" in name
        for shuffle in get_shuffled_columns(rebuilt)
        for name in shuffle
    )
    post_join_plan = plan_nodes(rebuilt)[0].toString().partition("Join")[0]
    assert "overlay(" in post_join_plan and ("href" in post_join_plan) == (
        len(columns) > 1
    )
    assert_matches_sql(
        rebuilt.select("id_str", "public_id", "owner_xref"), OWNER_LINKS, awkward
    )
