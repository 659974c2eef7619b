"""Tests for loading, repairing and expiring archived exports. The malformed lines are synthetic."""

import os
from datetime import date
from itertools import groupby

from strainloom.functions.times import utc_midnight
from strainloom.plans.archive.retention import expired_exports
from strainloom.plans.archive.snapshots import (
    latest_snapshot,
    load_feed_archive,
    repair_broken_records,
)
from tests.catalogs import make_edge_case_tables, write_catalog
from tests.comparison import collect_sorted, written_bytes

FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)


def test_reload_overwrites_only_selected_date_in_records_and_quarantine(
    spark, tmp_path
):
    def make_record(strain_id):
        return strain_id + "\t" * 11

    target = str(tmp_path / "target")
    initial_rows = [
        (FIRST, 1, make_record("a")),
        (FIRST, 2, "x\ty"),
        (SECOND, 1, make_record("b")),
        (SECOND, 2, ""),
    ]
    load_feed_archive(
        spark, write_catalog(tmp_path / "old", feed_archive=initial_rows), target
    )
    new_source = write_catalog(
        tmp_path / "new",
        feed_archive=[
            (FIRST, 1, make_record("ignored")),
            (SECOND, 1, make_record("c")),
        ],
    )
    records_df = load_feed_archive(spark, new_source, target, dates=[SECOND])
    assert collect_sorted(
        records_df.select("snapshot_date", "strain_id", "gene_name")
    ) == [(FIRST, "a", ""), (SECOND, "c", "")]
    assert collect_sorted(spark.read.parquet(f"{target}/quarantine")) == [
        (2, "x\ty", 2, FIRST)
    ]


def test_latest_snapshot_writes_most_recent_export_in_line_order(spark, tmp_path):
    archive = [
        (SECOND, 10, "last"),
        (FIRST, 1, "old"),
        (SECOND, 2, "first"),
        (SECOND, 9, ""),
    ]
    latest_snapshot(
        spark,
        write_catalog(tmp_path / "source", feed_archive=archive),
        str(tmp_path / "latest.dat"),
    )
    assert written_bytes(tmp_path / "latest.dat") == b"first\n\nlast\n"


def test_repair_matches_sequential_scan_of_each_export(spark, awkward):
    expected = []
    lines = sorted(make_edge_case_tables()["feed_archive"])
    for (snapshot_date, is_fragment), run in groupby(
        lines, key=lambda line: (line[0], line[2].count("\t") < 11)
    ):
        run, fragments = list(run), []
        for line in run if is_fragment else []:
            fragments.append(line)
            text = " ".join(fragment[2] for fragment in fragments)
            if text.count("\t") >= 11 or line is run[-1]:
                expected.append(
                    (
                        snapshot_date,
                        fragments[0][1],
                        line[1],
                        len(fragments),
                        text,
                        text.count("\t") == 11,
                    )
                )
                fragments = []
    assert any(row[-1] for row in expected)
    assert collect_sorted(repair_broken_records(spark, awkward)) == expected


def test_retention_uses_file_age_in_whole_days_and_deletes_nothing(
    spark, empty, tmp_path
):
    as_of = utc_midnight(date(2024, 7, 1))
    file_ages = {
        "a/em_due": 91 * 86_400,
        "a/em_almost": 91 * 86_400 - 1,
        "em_old/log": 200 * 86_400,
    }
    for name, age_seconds in file_ages.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).touch()
        os.utime(tmp_path / name, (0, as_of.timestamp() - age_seconds))
    assert collect_sorted(
        expired_exports(spark, empty, as_of, folder=str(tmp_path))
    ) == [("a/em_due", "em_due", 91, 0)]
    assert all((tmp_path / name).exists() for name in file_ages)
