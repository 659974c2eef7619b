"""Tests for the jobs that rebuild columns of `strains` and save the table as a new version."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strainloom import open_catalog
from strainloom.functions.links import extract_link_ids
from strainloom.plans.changes.merge import (
    merge_strain_changes,
    update_status_by_public_id,
)
from strainloom.plans.operations.nightly import nightly_catalog_run
from strainloom.plans.protocols.reconcile import genotype_file_dry_run, genotype_files
from strainloom.plans.xrefs.links import (
    LinkOptions,
    mutation_xrefs_corrected,
    rebuild_links,
    rebuild_strain_xrefs,
)
from strainloom.sources.catalog import scan_table
from tests.catalogs import (
    WORKED_EXAMPLE,
    make_genotype_tables,
    make_change,
    strain,
    write_catalog,
)
from tests.comparison import collect_sorted


def get_linked_ids(strains, column):
    """Map each strain with a non-null `column` to the IDs it links to."""
    return dict(
        strains.filter(f"{column} IS NOT NULL")
        .select("id_str", extract_link_ids(column))
        .collect()
    )


def test_xref_rebuild_matches_worked_example_and_is_idempotent(
    spark, example, tmp_path
):
    first_run = rebuild_strain_xrefs(spark, example, str(tmp_path))
    saved = scan_table(spark, str(tmp_path / "v1"), "strains")
    id1 = "EM:00001"
    id2 = "EM:00002"
    id3 = "EM:00003"
    id5 = "EM:00005"
    assert get_linked_ids(saved, "owner_xref") == {
        1: [id2, id3],
        2: [id1, id3],
        3: [id1, id2],
        9: [],
    }
    assert get_linked_ids(saved, "mutation_xref") == {
        1: [id2],
        2: [id3],
        3: [id2],
        5: [id5],
    }
    second_run = rebuild_strain_xrefs(
        spark, open_catalog(spark, example).replacing(strains=saved), str(tmp_path)
    )
    assert collect_sorted(second_run) == collect_sorted(first_run)


def test_byte_limit_leaves_partial_ids_only_in_uncorrected_links(spark, tmp_path):
    strains = [strain(1), strain(2), strain(3), strain(4, owner=None, public_id="EM:0")]
    catalog = open_catalog(
        spark, write_catalog(tmp_path, strains=strains, people=[(1,)])
    )
    uncorrected = rebuild_links(catalog, ["owner_xref"], LinkOptions(max_bytes=22))
    expected = {
        1: ["EM:00002", "EM:0"],
        2: ["EM:00001", "EM:0"],
        4: ["EM:00001", "EM:00002"],
    }
    assert get_linked_ids(uncorrected, "owner_xref") == expected
    corrected = rebuild_links(
        catalog, ["owner_xref"], LinkOptions(max_bytes=22, corrected=True)
    )
    assert get_linked_ids(corrected, "owner_xref") == {1: ["EM:00002"], 2: ["EM:00001"]}


def test_corrected_links_combine_all_alleles_and_respect_options(spark, tmp_path):
    catalog = open_catalog(
        spark,
        write_catalog(
            tmp_path, **make_genotype_tables({1: [10], 2: [10, 10, 11], 3: [11]})
        ),
    )
    options = LinkOptions(
        address="https://example.com/find", excluded_owners=[1], corrected=True
    )
    rebuilt = (
        rebuild_links(catalog, ["owner_xref", "mutation_xref"], options)
        .filter("id_str = 2")
        .first()
    )
    anchor_template = (
        '<a href="https://example.com/find?keyword={0}"  target="_blank">{0}</a>'
    )
    anchors = map(anchor_template.format, ["EM:00001", "EM:00003"])
    assert (rebuilt.owner_xref, rebuilt.mutation_xref) == (None, ", ".join(anchors))


@pytest.mark.parametrize("inside", ["", "/strains.parquet"])
def test_rejects_target_that_overlaps_input(spark, tmp_path, inside):
    source = write_catalog(tmp_path, **WORKED_EXAMPLE)
    before = {path: path.read_bytes() for path in tmp_path.iterdir()}
    with pytest.raises(ValueError, match="overwrite the input"):
        genotype_files(spark, source, source + inside)
    assert {path: path.read_bytes() for path in tmp_path.iterdir()} == before


def test_dry_run_is_empty_after_reconciling_protocols_from_folder(
    spark, example, tmp_path
):
    folder = tmp_path / "protocols"
    target = str(tmp_path / "strains")
    with pytest.raises(FileNotFoundError):
        genotype_files(spark, example, target, folder=str(folder))
    assert not Path(target).exists()

    (folder / "EM7_geno.pdf").mkdir(parents=True)
    for name, *_ in WORKED_EXAMPLE["protocol_files"]:
        (folder / name).touch()
    result = (
        genotype_files(spark, example, target, folder=str(folder))
        .select("id_str", "genotype_file")
        .dropna()
    )
    assert collect_sorted(result) == [
        (1, "EM1_geno.pdf"),
        (2, "E2_geno.pdf"),
        (6, "EMM6_geno.pdf"),
    ]
    updated = open_catalog(spark, example).replacing(
        strains=scan_table(spark, f"{target}/v1", "strains")
    )
    assert genotype_file_dry_run(spark, updated).isEmpty()


@pytest.mark.parametrize("corrected", [False, True])
def test_all_peers_are_linked_without_byte_limit(spark, tmp_path, corrected):
    ids = [f"EM:{key:0200d}" for key in range(80)]
    strains = [strain(key, public_id=public_id) for key, public_id in enumerate(ids)]
    catalog = open_catalog(
        spark, write_catalog(tmp_path, strains=strains, people=[(1,)])
    )
    rebuilt = rebuild_links(
        catalog, ["owner_xref"], LinkOptions(max_bytes=None, corrected=corrected)
    )
    assert get_linked_ids(rebuilt, "owner_xref") == {
        key: ids[:key] + ids[key + 1 :] for key in range(80)
    }


def nightly(spark, catalog, target):
    return nightly_catalog_run(
        spark, catalog, str(Path(target).parent), date(2024, 7, 1)
    )


@pytest.mark.parametrize(
    "job",
    [
        genotype_files,
        rebuild_strain_xrefs,
        mutation_xrefs_corrected,
        merge_strain_changes,
        update_status_by_public_id,
        nightly,
    ],
)
def test_undeclared_columns_are_saved_but_not_returned(spark, tmp_path, job):
    source = write_catalog(
        tmp_path / "source",
        **WORKED_EXAMPLE,
        strain_changes=[make_change(1, key=2, day=1)],
    )
    catalog = open_catalog(spark, source)
    extra_columns = ["curator note", "change_id", "group_id", "state", "mut_id"]
    extended_df = catalog["strains"].withColumns(
        {name: F.concat(F.lit(name), "id_str") for name in extra_columns}
    )
    extended_df.write.parquet(str(tmp_path / "wider"))
    catalog = catalog.replacing(
        strains=scan_table(spark, str(tmp_path / "wider"), "strains")
    )
    assert "curator note" not in job(spark, catalog, str(tmp_path / "strains")).columns
    saved = spark.read.parquet(str(max((tmp_path / "strains").glob("v*"))))
    assert saved.columns[: len(extended_df.columns)] == extended_df.columns
    assert collect_sorted(saved.select("id_str", *extra_columns)) == collect_sorted(
        extended_df.select("id_str", *extra_columns)
    )
