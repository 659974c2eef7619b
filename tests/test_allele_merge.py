"""Tests for allele deduplication: survivor selection, the merge log and atomic multi-table commits."""

import os

import pytest
from pyspark.sql import functions as F

from strainloom import cli, open_catalog
from strainloom.plans.curation.alleles import (
    allele_merge_dry_run,
    allele_merge_log,
    merge_duplicate_alleles,
)
from strainloom.plans.xrefs.links import mutation_xrefs
from strainloom.sources.tables import VersionStore
from tests.catalogs import strain, write_catalog
from tests.comparison import collect_sorted

ALLELES = [
    (1, 99, "7", "Abc<tm1>", "oldest, but its gene is gone"),
    (2, 1, ' "mgi:MGI:007" ', "Abc<SUP>tm1</sup>", "kept"),
    (3, 2, "MGI:7", "Abc{tm1}", "filed under another gene"),
    (4, 1, "7", "abc<tm1>", "another symbol"),
    (5, None, "8", "Def x", "kept without a gene"),
    (6, 99, "08", "Def x", None),
    *((key, 1, "000", "zeros", None) for key in (7, 8)),
    *((key, 1, "9", "N/A", None) for key in (9, 10)),
    *((key, 1, "７", "wide digit", None) for key in (11, 12)),
    *((key, 1, '"7\n"', "line feed", None) for key in (13, 14)),
]
REFERENCES = [*range(1, 15), None, 404]


def write_duplicate_allele_catalog(base_dir) -> str:
    return write_catalog(
        base_dir / "source",
        strains=[strain(1), strain(2)],
        mutations_strains=[(1, 0), (2, 2)],
        mutations=[
            (mutation_id, allele_id, "TM", " x")
            for mutation_id, allele_id in enumerate(REFERENCES)
        ],
        alleles=ALLELES,
        genes=[(1,), (2,)],
    )


def test_merge_keeps_oldest_allele_with_gene_and_is_idempotent(spark, tmp_path):
    catalog, target = open_catalog(
        spark, write_duplicate_allele_catalog(tmp_path)
    ), str(tmp_path / "merged")
    annotated_tables = {
        table: catalog[table].withColumn("curator's `note`", F.lit("kept"))
        for table in ("alleles", "mutations")
    }
    catalog, survivor_by_id = catalog.replacing(**annotated_tables), {1: 2, 3: 2, 6: 5}
    assert collect_sorted(allele_merge_dry_run(spark, catalog)) == [
        (1, 2, "7", "Abc<tm1>", True, 1),
        (3, 2, "7", "Abc<tm1>", True, 1),
        (6, 5, "8", "Def x", False, 1),
    ]
    expected = [
        (
            i,
            survivor_by_id.get(old_id, old_id),
            "TM",
            " x",
            old_id if old_id in survivor_by_id else None,
        )
        for i, old_id in enumerate(REFERENCES)
    ]
    assert collect_sorted(merge_duplicate_alleles(spark, catalog, target)) == expected

    merged_catalog = catalog.overlaid(f"{target}/v1")
    assert collect_sorted(merged_catalog.whole("alleles")) == [
        (*row, "kept") for row in ALLELES if row[0] not in survivor_by_id
    ]
    assert merged_catalog.whole("mutations").columns == [
        *annotated_tables["mutations"].columns,
        "merged_from",
    ]
    assert [
        mutation_xrefs(spark, source).dropna().count()
        for source in (catalog, merged_catalog)
    ] == [0, 2]
    assert collect_sorted(merge_duplicate_alleles(spark, merged_catalog, target)) == [
        (*row[:4], None) for row in expected
    ]
    expected_log = [
        (*row, "kept", survivor_by_id[row[0]], "v1")
        for row in ALLELES
        if row[0] in survivor_by_id
    ]
    assert collect_sorted(allele_merge_log(spark, target)) == expected_log


def test_failed_table_write_commits_no_tables(spark, tmp_path):
    catalog = open_catalog(spark, write_duplicate_allele_catalog(tmp_path))
    target = tmp_path / "merged"
    failing_df = catalog["mutations"].withColumn(
        "sub_type", F.raise_error("broken").cast("string")
    )
    with pytest.raises(Exception, match="broken"):
        merge_duplicate_alleles(
            spark, catalog.replacing(mutations=failing_df), str(target)
        )
    assert os.listdir(target) == []
    with pytest.raises(ValueError, match="overwrite the input"):
        merge_duplicate_alleles(spark, catalog, str(tmp_path / "source"))
    assert collect_sorted(catalog["alleles"]) == ALLELES


def test_uncommitted_version_is_invisible_and_fails_on_commit_conflict(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    with pytest.raises(OSError, match="cannot move"), store.adding() as slow_writer:
        slow_writer.write(first=spark.range(1))
        assert store.latest() is None
        with store.adding() as fast_writer:
            fast_writer.write(first=spark.range(2), second=spark.range(3))
    assert sorted(os.listdir(fast_writer.path)) == [
        "first.parquet",
        "second.parquet",
    ] and os.listdir(tmp_path) == ["v1"]


def test_cli_reads_committed_version_as_overlay(spark, tmp_path):
    source_arg = f"--source={write_duplicate_allele_catalog(tmp_path)}"
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "merge-duplicate-alleles",
            source_arg,
            f"--target={tmp_path}/merged",
            f"--result={result_path}",
        ]
    )
    cli.main(
        [
            "allele-merge-dry-run",
            source_arg,
            f"--overlay={tmp_path}/merged/v1",
            f"--result={result_path}",
        ]
    )
    assert spark.read.parquet(result_path).isEmpty()
