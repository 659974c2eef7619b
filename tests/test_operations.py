"""Tests for the nightly run, the CLI, and data exchange with an in-process database."""

import uuid
from datetime import date

import pytest

from strainloom import cli
from strainloom.plans.operations import nightly
from strainloom.plans.operations.sql import NIGHTLY_TOTALS
from strainloom.plans.protocols.sql import MATCHED_STRAINS
from strainloom.plans.xrefs.sql import ALLELE_LINKS, OWNER_LINKS
from strainloom.sources.schemas import CATALOG_TABLES
from tests.catalogs import WORKED_EXAMPLE, write_rows
from tests.comparison import assert_matches_sql


def test_nightly_run_stops_on_failure_and_skips_completed_stages_on_restart(
    spark, example, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("disk full")

    run_date = date(2024, 7, 1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(nightly, "match_files", fail)
        nightly.nightly_catalog_run(
            spark, example, str(tmp_path), run_date, import_archive=True
        )
    assert not (tmp_path / "feed").exists()

    monkeypatch.setattr(nightly, "rebuild_links", fail)
    totals = nightly.nightly_catalog_run(
        spark, example, str(tmp_path), run_date, import_archive=True
    )
    assert_matches_sql(totals, NIGHTLY_TOTALS, example)
    assert sorted(path.name for path in (tmp_path / "strains").iterdir()) == [
        "v1",
        "v2",
    ]


def test_nightly_run_uses_catalog_tables_protocol_folder_and_custom_settings(
    spark, tmp_path
):
    for table in CATALOG_TABLES:
        write_rows(
            tmp_path / "source" / f"{table}.parquet", table, WORKED_EXAMPLE[table]
        )
    (tmp_path / "protocol-folder").mkdir()
    (tmp_path / "protocol-folder" / "EM1_geno.pdf").touch()
    (tmp_path / "policy").write_text('{"public_access": ["R"]}')
    path_args = [
        f"--{name}={tmp_path / name}"
        for name in ("source", "root", "protocol-folder", "policy", "result")
    ]
    settings = [
        "--address=https://mice.example/find",
        "--max-bytes=none",
        "--single-file",
    ]
    cli.main(["nightly-catalog-run", "--run-date=2024-07-01", *path_args, *settings])

    saved = (
        spark.read.parquet(str(tmp_path / "root" / "strains" / "v2"))
        .filter("id_str = 1")
        .first()
    )
    assert saved.genotype_file == "EM1_geno.pdf"
    for links in (saved.owner_xref, saved.mutation_xref):
        assert links.startswith('<a href="https://mice.example/find?')
    (line,) = (
        (tmp_path / "root" / "feed" / "files" / "em_2024_07_01.dat")
        .read_text()
        .splitlines()
    )
    assert line.startswith("EM:00006\trestricted")


def test_cli_chains_jobs_through_saved_versions(spark, example, tmp_path, capsys):
    cli.main(
        ["genotype-files", "--source", example, "--target", str(tmp_path / "strains")]
    )
    assert "EMM6_geno.pdf" in capsys.readouterr().out
    table_override = f"strains={tmp_path / 'strains' / 'v1'}"
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "genotype-file-dry-run",
            "--source",
            example,
            "--table",
            table_override,
            "--result",
            result_path,
        ]
    )
    assert spark.read.parquet(result_path).isEmpty()


def test_cli_parses_typed_options():
    parser = cli.build_parser()
    options = parser.parse_args(
        [
            "backfill-feed-snapshots",
            "--source",
            "a",
            "--store",
            "b",
            "--dates",
            "2024-02-01",
        ]
    )
    assert (options.dates, options.rebuild) == ([date(2024, 2, 1)], False)
    options = parser.parse_args(
        [
            "rebuild-strain-xrefs",
            "--source",
            "a",
            "--max-bytes",
            "99",
            "--excluded-owners",
        ]
    )
    assert (options.max_bytes, options.excluded_owners) == (99, [])
    assert "stream-strain-upserts" in parser.format_help()
