"""Tests for change data capture (CDC) from extracts: log replay, idempotent daily capture and downstream jobs."""

import os
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from strainloom import open_catalog
from strainloom.functions.times import utc_midnight
from strainloom.plans.changes.capture import (
    COMPARED_COLUMNS,
    CaptureError,
    capture_new_extracts,
    capture_strain_changes,
)
from strainloom.plans.changes.incremental import incremental_feed_refresh
from strainloom.plans.changes.merge import merge_changes
from strainloom.plans.changes.sql import FEED_DIFFERENCE
from strainloom.sources.catalog import scan_table
from strainloom.sources.storage import Storage
from strainloom.streaming.strains import StrainUpserts
from tests.catalogs import LARGEST_KEY, strain, write_catalog, write_rows
from tests.comparison import (
    assert_matches_sql,
    session_with_settings,
    sort_rows,
    collect_sorted,
)

DAYS = [date(2024, month, 1) for month in range(1, 8)]


def write_extract(base_dir, name: object, rows: list[tuple]) -> str:
    write_rows(base_dir / "extracts" / str(name) / "part.parquet", "strains", rows)
    return str(base_dir / "extracts" / str(name))


def test_replaying_change_log_rebuilds_every_extract(spark, tmp_path):
    spark = session_with_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"})
    rng = random.Random(1)
    texts = [None, None, None, None, "", "a", "A", "a "]
    keys = [-LARGEST_KEY - 1, *range(150), LARGEST_KEY]
    extracts = [
        [
            (key, rng.choice(texts), *[None] * 4, rng.choice([None, None, 0]))
            for key in rng.sample(keys, size)
        ]
        for size in (100, 140, 140, 0, 90, 152, 120)
    ]
    for index, (day, rows) in enumerate(zip(DAYS, extracts)):
        write_extract(tmp_path, day, [(*row, f"links of {day}") for row in rows])
        if index in (0, 3, 6):
            log_df = capture_new_extracts(
                spark, str(tmp_path / "extracts"), str(tmp_path / "log")
            )
    initial_df = spark.read.parquet(str(tmp_path / "extracts" / str(DAYS[0])))
    for day, previous_rows, rows in zip(DAYS[1:], extracts, extracts[1:]):
        replayed_df = merge_changes(
            initial_df, log_df.filter(F.col("changed_at") <= utc_midnight(day))
        )
        assert collect_sorted(replayed_df.select(*COMPARED_COLUMNS)) == sort_rows(rows)
        changes_df = log_df.filter(
            (F.col("changed_at") == utc_midnight(day))
            & (F.col("received_at") == utc_midnight(day))
        )
        assert collect_sorted(changes_df.select("id_str")) == sorted(
            {row[:1] for row in set(previous_rows) ^ set(rows)}
        )
    assert log_df.select("change_id").distinct().count() == log_df.count()


def test_capture_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    old_extract = write_extract(tmp_path, "earlier", [strain(1), strain(2), strain(3)])
    new_extract = write_extract(
        tmp_path, "later", [strain(2, owner=None), strain(3), (4,)]
    )
    log_path = str(tmp_path / "log")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Storage, "move", raise_disk_full)
        capture_strain_changes(spark, old_extract, new_extract, DAYS[1], log_path)
    assert os.listdir(log_path) == []

    changes_df = capture_strain_changes(
        spark, old_extract, new_extract, DAYS[1], log_path
    )
    expected = [
        ("D", 1, *[None] * 6),
        ("I", 4, *[None] * 6),
        ("U", *strain(2, owner=None)),
    ]
    assert (
        collect_sorted(changes_df.select("change_kind", *COMPARED_COLUMNS)) == expected
    )
    assert (
        capture_strain_changes(
            spark, old_extract, new_extract, DAYS[1], log_path
        ).inputFiles()
        == changes_df.inputFiles()
    )


def test_rejects_extracts_that_would_corrupt_change_log(spark, tmp_path):
    full = write_extract(tmp_path, "full", list(map(strain, range(10))))
    truncated = write_extract(tmp_path, "cut", [strain(0)])
    duplicated = write_extract(
        tmp_path, "doubled", [strain(0, name="a"), strain(0, name="b")]
    )
    log_path = str(tmp_path / "log")
    assert capture_strain_changes(spark, full, full, DAYS[2], log_path).isEmpty()
    cases = [
        (truncated, 1, "has reached"),
        (truncated, 2, "other changes"),
        (truncated, 3, "broken off"),
        (duplicated, 3, "repeated"),
    ]
    for new_extract, day_index, message in cases:
        with pytest.raises(CaptureError, match=message):
            capture_strain_changes(
                spark,
                full,
                new_extract,
                DAYS[day_index],
                log_path,
                max_deleted_share=0.5,
            )
    assert os.listdir(log_path) == [f"extract_date={DAYS[2]}"]


def test_incremental_feed_refresh_from_captured_log_matches_sql(
    spark, awkward, tmp_path
):
    catalog = open_catalog(spark, awkward)
    log_path = str(tmp_path / "log")
    strains_df, source_log_df = catalog.require("strains", "strain_changes")
    intermediate_df = merge_changes(
        strains_df, source_log_df.filter(F.col("changed_at") < utc_midnight(DAYS[2]))
    )
    capture_strain_changes(spark, strains_df, intermediate_df, DAYS[2], log_path)
    capture_strain_changes(
        spark,
        intermediate_df,
        merge_changes(strains_df, source_log_df),
        DAYS[6],
        log_path,
    )
    cdc_catalog = catalog.replacing(
        strain_changes=scan_table(spark, log_path, "strain_changes")
    )
    assert (
        assert_matches_sql(
            incremental_feed_refresh(spark, cdc_catalog), FEED_DIFFERENCE, awkward
        )
        > 0
    )


def test_captured_log_works_as_streaming_source(spark, tmp_path):
    source = write_catalog(tmp_path / "source", strains=[strain(1), strain(2)])
    new_extract = write_extract(tmp_path, "later", [strain(2), strain(3)])
    input_dir = tmp_path / "inbox"
    capture_strain_changes(
        spark,
        f"{source}/strains.parquet",
        new_extract,
        DAYS[1],
        str(input_dir / "strain_changes"),
    )
    stream = StrainUpserts(spark, source, str(input_dir), str(tmp_path / "store"))
    stream.catch_up()
    assert collect_sorted(stream.result().select("id_str", "is_deleted")) == [
        (1, True),
        (2, False),
        (3, False),
    ]
