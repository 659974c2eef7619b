"""Tests for the cleaned tables and quarantine records that the data quality jobs write alongside their reports."""

import json

import pytest

from strainloom.plans.quality import sql
from strainloom.plans.quality.integrity import catalog_integrity_audit
from strainloom.plans.quality.text import clean_catalog_text
from tests.catalogs import strain, write_catalog
from tests.comparison import assert_matches_sql, collect_sorted


def test_text_cleaning_preserves_all_rows_and_never_overwrites_source(
    spark, awkward, tmp_path
):
    with pytest.raises(ValueError, match="overwrite the input"):
        clean_catalog_text(spark, awkward, awkward)
    clean_catalog_text(spark, awkward, str(tmp_path))
    assert sorted(path.stem for path in tmp_path.iterdir()) == [
        "alleles",
        "genes",
        "mutations",
        "strains",
    ]
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "strains.parquet")),
        sql.CLEANED_STRAINS,
        awkward,
    )


def test_quarantine_records_each_invalid_key_with_source_row(spark, tmp_path):
    source = write_catalog(
        tmp_path / "source",
        strains=[strain(1)],
        people=[(1,)],
        mutations_strains=[(9, None)],
    )
    catalog_integrity_audit(spark, source, str(tmp_path / "quarantine"))
    quarantine = collect_sorted(spark.read.parquet(str(tmp_path / "quarantine")))
    assert [row[:4] for row in quarantine] == [
        ("mutations_strains", "mut_id", "null", None),
        ("mutations_strains", "str_id_str", "dangling", 9),
    ]
    assert json.loads(quarantine[0][4]) == {"str_id_str": 9, "mut_id": None}
