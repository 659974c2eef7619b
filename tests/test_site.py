"""Tests for runs with site-specific settings and for the public catalog release."""

import hashlib
import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strainloom import open_catalog, rules
from strainloom.functions.links import extract_link_ids
from strainloom.functions.visibility import Policy
from strainloom.plans.feed.records import strain_feed
from strainloom.plans.feed.sql import STRAIN_FEED
from strainloom.plans.operations.release import public_catalog_release
from strainloom.plans.operations.sql import RELEASE_CONTENTS
from strainloom.plans.selections import filter_linkable
from strainloom.plans.xrefs.links import LinkOptions
from strainloom.sources import text_files
from strainloom.sources.schemas import CATALOG_TABLES
from tests.catalogs import make_genotype_tables, write_rows
from tests.comparison import (
    assert_matches_sql,
    session_with_settings,
    physical_plan,
    collect_sorted,
)

DAY = date(2024, 7, 1)
LINKS = LinkOptions(address="https://mice.example/fínd")
POLICY = Policy(
    unlisted_status=(*rules.UNLISTED_STATUS, "HOLD"),
    early_release_phrases=("not yet", "ZORVA"),
    case_sensitive=True,
)
# Each strain's public ID, name, access code and status.
STRAINS = [
    ("\ufeffa", "archived", "P", "ARCHD"),
    ("\ufeffb", "ZORVA line", "P", "ARRD"),
    ("c", "zorva line", "P", "ARRD"),
    ("d", "lower-case public", "p", "ARCHD"),
    ("e", "lower-case withheld", "c", "ARCHD"),
    ("f", "withheld", "C", "ARCHD"),
    ("g", "on hold", "P", "HOLD"),
]


def set_up_site(spark, site_dir):
    strains = [
        (key, public_id, name, "MSR", *codes, 1)
        for key, (public_id, name, *codes) in enumerate(STRAINS)
    ]
    tables = make_genotype_tables(dict.fromkeys(range(len(STRAINS)), [10])) | {
        "strains": strains,
        "alleles": [(10, 1, "5", "nod")],
    }
    for table in CATALOG_TABLES:
        write_rows(
            site_dir / "source" / f"{table}.parquet", table, tables.get(table, ())
        )
    (site_dir / "protocols" / "EM2_geno.pdf").mkdir(parents=True)
    (site_dir / "protocols" / "EM1_geno.pdf").touch()
    return (
        open_catalog(spark, site_dir / "source"),
        str(site_dir / "protocols"),
        str(site_dir / "out"),
    )


def test_cluster_reads_feed_in_place_with_stable_partitions_as_parallelism_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "is_local", lambda _: False)
    lines = [f"\ufeffline {i}" for i in range(900)]
    (feed_path := tmp_path / "feed.dat").write_bytes(
        "".join(f"{line}\n" for line in lines).encode()
    )
    spark = session_with_settings(spark, {"spark.sql.files.openCostInBytes": 1})
    lines_df = text_files.read_lines(spark, str(feed_path))
    assert lines_df.sparkSession is spark and lines_df.inputFiles() == [
        feed_path.as_uri()
    ]
    num_partitions = lines_df.select("*").rdd.getNumPartitions()
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", 3 * num_partitions)
    assert lines_df.select("*").rdd.getNumPartitions() == num_partitions
    assert collect_sorted(lines_df) == list(enumerate(lines, 1))


def test_case_sensitive_code_filter_is_pushed_down(spark, example):
    strains_df = open_catalog(
        session_with_settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}),
        example,
    )["strains"]
    assert "Not(In(str_access, [C,N,R]))" in physical_plan(
        filter_linkable(strains_df, POLICY)
    )


def test_release_preserves_feed_and_is_idempotent(spark, awkward, tmp_path):
    catalog = open_catalog(spark, awkward)
    annotated_tables = {
        table: catalog[table].withColumn("a.`note`", F.lit("kept"))
        for table in CATALOG_TABLES
    }
    public_catalog_release(spark, catalog.replacing(**annotated_tables), str(tmp_path))
    release = open_catalog(spark, tmp_path / "v1")
    assert all(
        release.whole(table).columns == df.columns
        for table, df in annotated_tables.items()
    )
    assert_matches_sql(strain_feed(spark, release), STRAIN_FEED, awkward)
    assert_matches_sql(
        public_catalog_release(spark, release, str(tmp_path)), RELEASE_CONTENTS, awkward
    )


def test_release_applies_settings_and_is_not_published_on_failure(spark, tmp_path):
    catalog, _, output_dir = set_up_site(spark, tmp_path)
    public_catalog_release(spark, catalog, output_dir, LINKS, POLICY)
    strains_df = open_catalog(spark, f"{output_dir}/v1")["strains"].filter(
        F.col("owner_xref").contains(LINKS.address)
    )
    assert collect_sorted(
        strains_df.select("id_str", extract_link_ids("mutation_xref"))
    ) == [(0, ["\ufeffb"]), (1, ["\ufeffa"])]
    failing_df = catalog["genes"].withColumn(
        "name", F.raise_error("broken").cast("string")
    )
    with pytest.raises(Exception, match="broken"):
        public_catalog_release(spark, catalog.replacing(genes=failing_df), output_dir)
    assert os.listdir(output_dir) == ["v1"]
