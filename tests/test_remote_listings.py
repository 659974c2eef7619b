"""Tests for listing object store folders from an inventory report or with pagination."""

from datetime import datetime

import pytest

from strainloom.plans.archive.retention import expired_exports
from strainloom.plans.protocols.reconcile import genotype_files
from tests.catalogs import NEW_YEAR
from tests.comparison import make_df, collect_sorted

INVENTORY_SCHEMA = """bucket string, key string, size long, is_latest boolean, is_delete_marker boolean,
    last_modified_date timestamp"""
OBJECTS = [
    ("mice", "dépôt/", 0, True, False),
    ("mice", "dépôt/EM1_geno.pdf", 5, True, False),
    ("mice", "dépôt/EM1_geno.pdf", 5, True, False),
    ("mice", "dépôt/EM1_geno.pdf", 9, False, False),
    ("mice", "dépôt/EM2_geno.pdf", None, True, True),
    ("mice", "dépôt/EM2_geno.pdf", 9, False, False),
    ("mice", "dépôt/EM3_geno.pdf/deep/em_old.dat", 3, None, None),
    ("mice", "dépôt/_a:b %20", 0, True, False),
    ("mice", "dépôt/_a:b %20/hidden", 1, True, False),
    ("mice", "dépôt/empty/", 0, True, False),
    ("mice", "dépôt2/EM4_geno.pdf", 1, True, False),
    ("rats", "dépôt/EM5_geno.pdf", 1, True, False),
]


def report(spark, folder) -> str:
    make_df(spark, INVENTORY_SCHEMA, [(*row, NEW_YEAR) for row in OBJECTS]).repartition(
        3
    ).write.parquet(f"{folder}/report")
    return f"{folder}/report"


def test_jobs_read_folder_listing_from_inventory_report(spark, example, tmp_path):
    listing_options = {
        "folder": "s3a://mice/dépôt",
        "inventory": report(spark, tmp_path),
    }
    assert collect_sorted(
        genotype_files(spark, example, **listing_options).dropna()
    ) == [(1, "EM:00001", "EM1_geno.pdf")]
    expired = expired_exports(
        spark, example, datetime.fromisoformat("2024-07-01T00:00Z"), **listing_options
    )
    assert collect_sorted(expired.select("file_name", "age_days")) == [
        ("em_old.dat", 182)
    ]
