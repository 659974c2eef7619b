"""Output stays readable after a crash at any step, and single-file writes behave the same on every storage backend."""

import itertools
import random
from contextlib import suppress
from datetime import date

import pytest

from strainloom.sources import storage as storage_module
from strainloom.sources.storage import Storage
from strainloom.sources.tables import SnapshotTable
from strainloom.sources.text_files import read_lines, write_lines
from tests.comparison import make_df, collect_sorted, written_bytes
from tests.faults import SimulatedCrash, to_remote_uri, stopping


@pytest.mark.parametrize("single_file", [False, True])
@pytest.mark.parametrize("can_swap", [True, False])
def test_crash_at_any_step_leaves_old_or_new_output(
    spark, tmp_path, monkeypatch, can_swap, single_file
):
    def write(path, text: str) -> None:
        write_lines(
            make_df(spark, "line_text string", [(text,)]), str(path), single_file
        )

    if not can_swap:
        monkeypatch.setattr(storage_module, "_exchange", lambda *_: False)
    for steps in itertools.count():
        path, is_finished = tmp_path / str(steps) / "latest.dat", False
        write(path, "old")
        with suppress(SimulatedCrash), stopping(monkeypatch, after=steps):
            write(path, "new")
            is_finished = True
        if can_swap:
            assert written_bytes(path) in (b"old\n", b"new\n")
        assert collect_sorted(read_lines(spark, str(path))) in (
            [(1, "new")],
            [(1, "new" if is_finished else "old")],
        )
        write(path, "next")
        assert collect_sorted(read_lines(spark, str(path))) == [(1, "next")]
        assert b"old\n" in map(
            written_bytes, (path.parent / "_replaced").glob("latest*")
        )
        if is_finished:
            break
    assert steps >= 2


def test_snapshot_missing_after_crash_is_recovered_on_read(
    spark, tmp_path, monkeypatch
):
    table = SnapshotTable(spark, to_remote_uri(spark, tmp_path), "id long")
    snapshot_date = date(2024, 1, 1)
    table.write_snapshot(spark.range(1), snapshot_date)
    with pytest.raises(SimulatedCrash), stopping(monkeypatch, after=2):
        table.write_snapshot(spark.range(5, 6), snapshot_date)
    assert not (tmp_path / f"snapshot_date={snapshot_date}").exists()
    assert collect_sorted(table.read()) == [(snapshot_date, 5)]


def test_uncommitted_overwrite_does_not_restore_retired_snapshot(
    spark, tmp_path, monkeypatch
):
    table = SnapshotTable(spark, to_remote_uri(spark, tmp_path), "id long")
    snapshot_date = date(2024, 1, 1)
    table.write_snapshot(spark.range(1), snapshot_date)
    with pytest.raises(SimulatedCrash), stopping(monkeypatch, after=1):
        table.write_snapshot(spark.range(5, 6), snapshot_date)
    table.retire(snapshot_date)
    assert table.dates() == []


def test_overwritten_record_is_not_verified_against_stale_checksum(spark, tmp_path):
    storage = Storage(spark)
    path = str(tmp_path / "the record, 100%")
    for number in range(3):
        storage.write_record(path, {"number": number})
        assert storage.read_record(path) == {"number": number}
