"""Tests for feed records and output files, using the example catalog with manually computed expected results."""

from datetime import date

import pytest

from strainloom import open_catalog
from strainloom.plans.feed.availability import compute_strain_states
from strainloom.plans.feed.records import strain_feed
from strainloom.plans.feed.validation import feed_validation
from tests.catalogs import write_catalog
from tests.comparison import (
    session_with_settings,
    physical_plan,
    collect_sorted,
    written_bytes,
)

DAY = date(2024, 7, 1)

EXAMPLE_FEED = """\
EM:00001|B6-Abc<tm1>|MSR|LM,SP|MGI:500|Abc<tm1>|targeted 1|GT|11|MGI:900|Abc|abc gene
EM:00002|Def<tm1a(EUCOMM)>||EM|MGI:500|Abc<tm1>|targeted 1|GT|11|MGI:900|Abc|abc gene
EM:00002|Def<tm1a(EUCOMM)>|CON|EM|MGI:|Def<x>||OTH||MGI:||
EM:00004|Not Yet named|MSR|EM|MGI:502|NOD||RAD|11|MGI:900|Abc|abc gene
EM:00005||MSR|EM,|MGI:MGI:503|Ghi|unknown|TP|11|MGI:900|Abc|abc gene
EM:00005||MSR|EM,|MGI:MGI:503|Ghi|unknown|SM|11|MGI:900|Abc|abc gene
""".replace("|", "\t").encode()


@pytest.mark.parametrize("small_vocabulary", [0, 48])
def test_states_aggregate_codes_in_vocabulary_order(spark, tmp_path, small_vocabulary):
    vocabulary = ["T", "L", "R", "X", "E", "S", None, "l"]
    cases = [
        (["L", "R", "S"], "LM,SP", "LM,EM,SP"),
        (["L", "L"], "LM,LM", "LM"),
        (["T", "S"], "SP", "SP"),
        (["S", "X", "L"], "LM,,SP", "LM,SP"),
        (["L", None], "LM,", "LM"),
        (["R", "E"], "EM", "EM"),
        (["l"], "", ""),
    ]
    availabilities = [
        (key, vocabulary.index(code))
        for key, case in enumerate(cases)
        for code in case[0]
    ]
    codes = [(key, code, 1) for key, code in enumerate(vocabulary)]
    catalog = open_catalog(
        spark,
        write_catalog(
            tmp_path, availabilities_strains=availabilities, cv_availabilities=codes
        ),
    )
    for corrected in (False, True):
        expected = [
            (key, len(case[0]), case[1 + corrected]) for key, case in enumerate(cases)
        ]
        assert (
            collect_sorted(compute_strain_states(catalog, corrected, small_vocabulary))
            == expected
        )


def test_validation_splits_feed_into_valid_and_quarantined_records(
    spark, example, tmp_path
):
    feed_validation(spark, example, str(tmp_path))
    lines = EXAMPLE_FEED.splitlines(keepends=True)
    assert written_bytes(tmp_path / "valid.dat") == lines[0] + lines[1] + lines[3]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "id_str", "mut_id", "broken_rules"
    )
    violated_rules = ["no_designation", "bad_state", "bad_accession"]
    assert collect_sorted(quarantine_df) == [
        (2, 21, ["bad_accession"]),
        (5, 23, violated_rules),
        (5, 24, violated_rules),
    ]


def test_feed_plan_avoids_python_udfs_and_uses_pushdown_and_column_pruning(
    spark, example
):
    spark = session_with_settings(spark, {"spark.sql.maxMetadataStringLength": 1_000})
    plan = physical_plan(strain_feed(spark, example))
    assert "In(str_access, [P,p])" in plan
    assert not any(
        token in plan
        for token in (
            "Python",
            "Cartesian",
            "NestedLoop",
            "owner_xref",
            "SinglePartition",
        )
    )
