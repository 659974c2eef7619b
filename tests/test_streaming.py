"""Each streaming job's final table matches its reference SQL, even after a crash in the middle of a micro-batch."""

import random
from collections import defaultdict
from pathlib import Path

import pytest

from strainloom import open_catalog
from strainloom.functions.files import export_name
from strainloom.functions.visibility import Policy
from strainloom.streaming import sql
from strainloom.streaming.archive import ArchiveIngest
from strainloom.streaming.protocols import GenotypeFiles, ProtocolFollowUp
from strainloom.streaming.publication import FeedRecords, PublicationEvents
from strainloom.streaming.strains import DailyActivity, OwnerGroupSizes, StrainUpserts
from tests.catalogs import (
    make_edge_case_tables,
    make_change,
    make_protocol_file_row,
    write_rows,
)
from tests.comparison import assert_matches_sql, collect_sorted

SQL_BY_JOB = {
    StrainUpserts: sql.LIVE_STRAINS,
    OwnerGroupSizes: sql.OWNER_GROUP_SIZES,
    DailyActivity: sql.DAILY_ACTIVITY,
    FeedRecords: sql.RECORDS_PER_CHANGE,
    PublicationEvents: sql.PUBLICATION_EVENTS,
    GenotypeFiles: sql.ATTACHED_PROTOCOLS,
    ProtocolFollowUp: sql.PROTOCOL_FOLLOW_UPS,
    ArchiveIngest: sql.INGESTED_EXPORTS,
}
DELIVERY_COUNT = 3


def deliver(inbox: Path, index: int) -> None:
    """Write one third of each streaming source table to the inbox directory."""
    tables = make_edge_case_tables()
    for table in ("strain_changes", "protocol_files"):
        rows = random.Random(8).sample(tables[table], len(tables[table]))
        batch_rows = rows[
            index
            * len(rows)
            // DELIVERY_COUNT : (index + 1)
            * len(rows)
            // DELIVERY_COUNT
        ]
        write_rows(inbox / table / f"{index}.parquet", table, batch_rows)
    exports = defaultdict(str, {"notes.txt": "not an export\n"})
    for day, _, line in tables["feed_archive"]:
        exports[export_name(day)] += f"{line}\n"
    (inbox / "exports").mkdir(exist_ok=True)
    for name in sorted(exports, reverse=True)[index::DELIVERY_COUNT]:
        (inbox / "exports" / name).write_bytes(exports[name].encode())


def delete_last_commit(store: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in store.glob("progress/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_output_is_exactly_once_across_restarts(spark, awkward, tmp_path, job):
    inbox = tmp_path / "inbox"
    store = tmp_path / "store"
    for index in range(DELIVERY_COUNT):
        deliver(inbox, index)
        if index == DELIVERY_COUNT - 1:
            delete_last_commit(store)
        job_instance = job(spark, awkward, str(inbox), str(store))
        job_instance.catch_up()
    assert assert_matches_sql(job_instance.result(), SQL_BY_JOB[job], awkward) > 0


def test_changes_over_two_weeks_late_are_quarantined_once(spark, empty, tmp_path):
    rows = [
        make_change(1, key=1, day=0, delay=14),
        *[make_change(2, key=1, day=0, delay=15)] * 2,
    ]
    write_rows(
        tmp_path / "inbox" / "strain_changes" / "0.parquet", "strain_changes", rows
    )
    job = DailyActivity(spark, empty, str(tmp_path / "inbox"), str(tmp_path / "store"))
    job.catch_up()
    assert collect_sorted(job.set_aside.read().select("change_id")) == [(2,)]
    assert collect_sorted(job.result().select("change_count", "max_delay_seconds")) == [
        (1, 14 * 86_400)
    ]


def test_daily_counts_do_not_depend_on_file_order_or_batching(spark, empty, tmp_path):
    late_duplicate = make_change(9, key=1, day=5, delay=20)
    for index, day in enumerate([90, 10, 50]):
        rows = [
            make_change(index, key=1, day=day),
            make_change(0, key=1, day=90),
            late_duplicate,
        ]
        write_rows(
            tmp_path / "inbox" / "strain_changes" / f"{index}.parquet",
            "strain_changes",
            rows,
        )
    jobs = [
        DailyActivity(
            spark,
            empty,
            str(tmp_path / "inbox"),
            str(tmp_path / str(batch_size)),
            batch_size,
        )
        for batch_size in (1, 99)
    ]
    for job in jobs:
        job.catch_up()
        assert [row.change_count for row in job.result().collect()] == [1, 1, 1]
        assert collect_sorted(job.set_aside.read().select("change_id")) == [(9,)]
    assert collect_sorted(jobs[0].result()) == collect_sorted(jobs[1].result())


def test_archive_ingest_preserves_leading_bom_in_first_strain_id(
    spark, empty, tmp_path
):
    exports_dir = tmp_path / "inbox" / "exports"
    empty_fields = "\t" * 11
    exports_dir.mkdir(parents=True)
    (exports_dir / "em_2024_03_01.dat").write_bytes(
        f"\ufeffEM:1{empty_fields}\nEM:1{empty_fields}".encode()
    )
    (exports_dir / "em_2024_03_02.dat").write_bytes(f"EM:2{empty_fields}".encode())
    job = ArchiveIngest(spark, empty, str(tmp_path / "inbox"), str(tmp_path / "store"))
    job.catch_up()
    assert collect_sorted(job.records.read().select("strain_id")) == [
        ("EM:1",),
        ("EM:2",),
        ("\ufeffEM:1",),
    ]


def test_protocol_follow_up_uses_archived_statuses_from_policy(
    spark, example, tmp_path
):
    changes = [
        make_change(1, 1, 0, status="ARCHD"),
        make_change(2, 1, 0, status="FROZEN"),
    ]
    write_rows(tmp_path / "inbox/strain_changes/0.parquet", "strain_changes", changes)
    write_rows(
        tmp_path / "inbox/protocol_files/0.parquet",
        "protocol_files",
        [make_protocol_file_row("EM1_geno.pdf", day=1)],
    )
    catalog = open_catalog(spark, example, Policy(archived_status=["FROZEN"]))
    job = ProtocolFollowUp(
        spark, catalog, str(tmp_path / "inbox"), str(tmp_path / "store")
    )
    job.catch_up()
    assert collect_sorted(job.result().select("change_id", "file_count")) == [(2, 1)]
