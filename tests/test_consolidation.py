"""Tests for cascading deduplication from genes to strain links: single-run convergence, atomic commits and rollback."""

import os

import pytest
from pyspark.sql import functions as F

from strainloom import open_catalog
from strainloom.plans.changes.journal import undo_changes
from strainloom.plans.changes.patch import load_patch
from strainloom.plans.curation.consolidation import (
    CONSOLIDATED_TABLES,
    consolidate_catalog,
)
from strainloom.plans.curation.sql import CHAINED_MERGES, CONSOLIDATION
from tests.catalogs import write_catalog
from tests.comparison import assert_matches_sql, session_with_settings, collect_sorted

# Synthetic data with intentionally inconsistent formatting.
TABLES_WITH_DUPLICATES = {
    "genes": [
        (1, "N/A", "MGI:05", "Abc"),
        (2, "7", "5", ' "Abc"'),
        (3, "7", "5", "abc"),
        (4, "1", "?", "Abc"),
    ],
    "alleles": [
        (1, 1, "9", "Abc<tm1>"),
        (2, 2, "09", "Abc{tm1}"),
        (3, 3, "8", "Abc<tm1>"),
    ],
    "mutations": [
        (1, 1, "TM"),
        (2, 2, " TM", "-"),
        (3, 2, "TM", "GT"),
        (4, None, "TM"),
        (5, None, "TM"),
    ],
    "mutations_strains": [(1, 1), (1, 2), (2, 2), (2, 3), (None, 4), (None, 4)],
}


def test_merges_cascade_and_undo_restores_all_rows(spark, tmp_path):
    source = write_catalog(tmp_path / "source", **TABLES_WITH_DUPLICATES)
    target = f"{tmp_path}/versions"
    base_catalog = open_catalog(spark, source)
    catalog = base_catalog.replacing(
        **{
            name: base_catalog[name].withColumn("a `note`", F.lit("x"))
            for name in CONSOLIDATED_TABLES
        }
    )
    merges_df = consolidate_catalog(spark, catalog, target)
    assert collect_sorted(merges_df) == [
        ("alleles", 2, 1, 2),
        ("genes", 1, 2, 1),
        ("mutations", 2, 1, 2),
    ]
    assert_matches_sql(merges_df, CHAINED_MERGES, source)

    merged_catalog = catalog.overlaid(f"{target}/v1")
    assert collect_sorted(
        merged_catalog["alleles"].select("id_allel", "gen_id_gene")
    ) == [(1, 2), (3, 3)]
    assert collect_sorted(merged_catalog.whole("mutations_strains")) == [
        (None, 4, "x"),
        (1, 1, "x"),
        (2, 1, "x"),
        (2, 3, "x"),
    ]
    assert (
        consolidate_catalog(spark, merged_catalog, target).isEmpty()
        and not load_patch(spark, f"{target}/v2").tables
    )

    undo_changes(spark, merged_catalog, f"{target}/v1", target)
    restored_catalog = merged_catalog.overlaid(f"{target}/v3")
    assert all(
        collect_sorted(restored_catalog.whole(table))
        == collect_sorted(catalog.whole(table))
        for table in CONSOLIDATED_TABLES
    )


def test_output_tables_match_sql_when_hot_keys_are_salted(spark, tmp_path, awkward):
    session = session_with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    consolidate_catalog(session, awkward, str(tmp_path))
    output_catalog = open_catalog(session, f"{tmp_path}/v1")
    for table in CONSOLIDATED_TABLES:
        assert (
            assert_matches_sql(
                output_catalog[table],
                f"WITH {CONSOLIDATION} FROM merged_{table}",
                awkward,
            )
            > 0
        )


def test_failed_table_write_commits_no_tables(spark, tmp_path):
    catalog = open_catalog(
        spark, write_catalog(tmp_path / "source", **TABLES_WITH_DUPLICATES)
    )
    failing_df = catalog["genes"].withColumn(
        "name", F.raise_error("broken").cast("string")
    )
    with pytest.raises(Exception, match="broken"):
        consolidate_catalog(
            spark, catalog.replacing(genes=failing_df), f"{tmp_path}/versions"
        )
    assert os.listdir(tmp_path / "versions") == []
