"""Tests for the catalog journal: change capture, time travel, undo, and feed deltas checked against plain row counts."""

import os
import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from strainloom import cli, open_catalog
from strainloom.operators import deltas
from strainloom.plans.changes.capture import CaptureError
from strainloom.plans.changes.impact import (
    feed_changes_since,
    compute_feed_delta,
    find_affected_strains,
)
from strainloom.plans.changes.journal import (
    Journal,
    capture_catalog_changes,
    restore_catalog_to_date,
    undo_changes,
    undo_conflicts,
)
from strainloom.plans.changes.patch import ConflictError, Patch, select_tracked_columns
from strainloom.plans.feed.sql import CORRECTED_FEED, STRAIN_FEED
from strainloom.sources.schemas import CATALOG_TABLES, PRIMARY_KEYS
from tests.catalogs import (
    make_edge_case_tables,
    make_genotype_tables,
    strain,
    write_catalog,
)
from tests.comparison import session_with_settings, make_df, collect_sorted, query_rows

DAYS = [date(2024, 3, day) for day in (1, 5, 9, 12)]
SMALL_CATALOG = make_genotype_tables({1: [1, 2], 2: [2], 3: [3]}) | {
    "availabilities_strains": [(3, 1)],
    "cv_availabilities": [(1, "L", 1)],
}


def edition(seed: int) -> dict[str, list[tuple]]:
    """Return the edge-case catalog with rows of each table randomly dropped, duplicated or given another row's value."""
    rng, tables = random.Random(seed), {}
    for table, rows in make_edge_case_tables().items():
        tables[table] = []
        for row in rows if table in CATALOG_TABLES else ():
            col_idx, roll = rng.randrange(len(row)), rng.random()
            if roll < 0.08 and (col_idx or table not in PRIMARY_KEYS):
                row = (
                    *row[:col_idx],
                    rng.choice(
                        [other[col_idx] for other in rows if len(other) > col_idx]
                    ),
                    *row[col_idx + 1 :],
                )
            tables[table] += [row] * (
                0
                if roll > 0.95
                else 3 if roll > 0.9 and table not in PRIMARY_KEYS else 1
            )
    return tables


def capture_snapshots(spark, folder, *snapshots: dict) -> tuple[list[str], str]:
    extracts = [
        write_catalog(folder / str(day), **tables)
        for day, tables in zip(DAYS, snapshots)
    ]
    for earlier, later, day in zip(extracts, extracts[1:], DAYS[1:]):
        capture_catalog_changes(spark, later, earlier, day, f"{folder}/journal")
    return extracts, f"{folder}/journal"


def collect_tracked_tables(spark, source) -> dict[str, list[tuple]]:
    catalog = open_catalog(spark, source)
    return {
        table: collect_sorted(select_tracked_columns(catalog, table))
        for table in CATALOG_TABLES
    }


def diff_feeds(sql: str, earlier: str, later: str) -> list[tuple]:
    row_counts = Counter(query_rows(sql, later))
    row_counts.subtract(query_rows(sql, earlier))
    return sorted((*record, count) for record, count in row_counts.items() if count)


def test_journal_restores_in_both_directions_and_reports_feed_changes(spark, tmp_path):
    extracts, journal = capture_snapshots(spark, tmp_path, *map(edition, range(3)))
    for version, (source_idx, target_idx, day) in enumerate(
        [(2, 0, date(2020, 1, 1)), (0, 1, date(2024, 3, 8))], 1
    ):
        restore_catalog_to_date(
            spark, extracts[source_idx], journal, day, f"{tmp_path}/restored"
        )
        assert collect_tracked_tables(
            spark, f"{tmp_path}/restored/v{version}"
        ) == collect_tracked_tables(spark, extracts[target_idx])
    expected = diff_feeds(STRAIN_FEED, extracts[0], extracts[2])
    assert (
        expected
        and collect_sorted(feed_changes_since(spark, extracts[2], journal, DAYS[0]))
        == expected
    )


def test_corrected_feed_delta_matches_sql_when_hot_keys_are_salted(spark, tmp_path):
    session = session_with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    folders = [write_catalog(tmp_path / str(seed), **edition(seed)) for seed in (3, 4)]
    earlier, later = (open_catalog(session, folder) for folder in folders)
    feed_delta = compute_feed_delta(
        earlier, Patch.between(earlier, later), corrected=True
    )
    assert collect_sorted(feed_delta) == diff_feeds(CORRECTED_FEED, *folders) != []


@pytest.mark.parametrize(
    ("table", "rows", "reached"),
    [
        (
            "alleles",
            [
                SMALL_CATALOG["alleles"][0],
                (2, 1, "2", "renamed"),
                SMALL_CATALOG["alleles"][2],
            ],
            [1, 2],
        ),
        ("cv_availabilities", [(1, "L", 0)], [3]),
        ("people", [(2,)], []),
    ],
)
def test_change_affects_only_dependent_strains(spark, tmp_path, table, rows, reached):
    snapshots = {"earlier": SMALL_CATALOG, "later": SMALL_CATALOG | {table: rows}}
    earlier, later = (
        open_catalog(spark, write_catalog(tmp_path / name, **tables))
        for name, tables in snapshots.items()
    )
    assert collect_sorted(
        find_affected_strains(later, Patch.between(earlier, later, [table]))
    ) == list(zip(reached))


def test_capture_reports_changes_idempotently_and_rejects_inconsistent_history(
    spark, tmp_path
):
    edits = {
        "strains": [
            (*strain(1), "rebuilt links"),
            strain(2, owner=None, name="line "),
            strain(4),
        ],
        "mutations_strains": [(1, 1), (1, 1), (1, 1), (1, 2), (2, 2), (None, 3)],
    }
    (first, second), journal = capture_snapshots(
        spark, tmp_path, SMALL_CATALOG, SMALL_CATALOG | edits
    )
    assert collect_sorted(
        capture_catalog_changes(spark, second, first, DAYS[1], journal).drop(
            "extract_date"
        )
    ) == [
        ("mutations_strains", "/3", "I", None, 1),
        ("mutations_strains", "1/1", "I", None, 2),
        ("mutations_strains", "3/3", "D", None, 1),
        ("strains", "2", "U", "name,per_id_per", 1),
        ("strains", "3", "D", None, 1),
        ("strains", "4", "I", None, 1),
    ]
    truncated_extract = write_catalog(
        tmp_path / "cut",
        **SMALL_CATALOG | edits | {"alleles": SMALL_CATALOG["alleles"][:1]},
    )
    duplicate_key_extract = write_catalog(
        tmp_path / "repeating", **SMALL_CATALOG | edits | {"people": [(1,), (1,)]}
    )
    for later, earlier, day, message in [
        (first, first, DAYS[1], "already been captured"),
        (first, second, DAYS[0], "cannot take an extract"),
        (second, first, DAYS[2], "is not that of 2024-03-05"),
        (truncated_extract, second, DAYS[2], "alleles has lost 2 of 3 rows"),
        (duplicate_key_extract, second, DAYS[2], "null or repeated id_per"),
    ]:
        with pytest.raises(CaptureError, match=message):
            capture_catalog_changes(
                spark, later, earlier, day, journal, max_lost_share=0.5
            )
    with pytest.raises(CaptureError, match="no state that the journal knows"):
        feed_changes_since(spark, truncated_extract, journal, DAYS[0])
    assert os.listdir(journal) == ["2024-03-05"]


def test_undo_preserves_later_edits_and_rejects_conflicts(spark, tmp_path):
    bad_snapshot = SMALL_CATALOG | {
        "strains": [strain(1, name="typo"), strain(2)],
        "mutations_strains": [(1, 1), (2, 2), (2, 3)],
    }
    _, journal = capture_snapshots(spark, tmp_path, SMALL_CATALOG, bad_snapshot)
    version_path = Journal(spark, journal).path(DAYS[1])
    target = tmp_path / "undone"

    edits = {
        "strains": [strain(1, name="mended"), strain(3, name="other")],
        "mutations_strains": [(1, 1)],
    }
    conflicting_source = write_catalog(tmp_path / "clashing", **bad_snapshot | edits)
    conflicts = [
        ("mutations_strains", "2/3", "missing"),
        ("strains", "1", "missing"),
        ("strains", "3", "taken"),
    ]
    assert (
        collect_sorted(undo_conflicts(spark, conflicting_source, version_path))
        == conflicts
    )
    with pytest.raises(ConflictError, match="row 3 of strains is taken"):
        undo_changes(spark, conflicting_source, version_path, str(target))
    assert not target.exists()

    edits = {"strains": [(*strain(1, name="typo"), "links"), strain(2, name="renamed")]}
    source = write_catalog(tmp_path / "since", **bad_snapshot | edits)
    cli.main(
        [
            "undo-changes",
            f"--source={source}",
            f"--version={version_path}",
            f"--target={target}",
            f"--result={target}_log",
        ]
    )
    reverted = open_catalog(spark, source).overlaid(f"{target}/v1")
    expected = [(1, "line", "links"), (2, "renamed", None), (3, "line", None)]
    assert (
        collect_sorted(reverted["strains"].select("id_str", "name", "owner_xref"))
        == expected
    )
    assert (
        collect_sorted(reverted["mutations_strains"])
        == SMALL_CATALOG["mutations_strains"]
    )


def test_undeclared_columns_are_tracked_from_first_appearance(spark, tmp_path):
    base = open_catalog(spark, write_catalog(tmp_path / "source", **SMALL_CATALOG))
    journal = f"{tmp_path}/journal"
    note_exprs = {
        "genes": "'seen'",
        "mutations_strains": "IF(mut_id = 2, 'seen', NULL)",
    }
    annotated = {
        table: base[table].withColumn("curator's `a.b`", F.expr(expr))
        for table, expr in note_exprs.items()
    }
    changes = capture_catalog_changes(
        spark, base.replacing(**annotated), base, DAYS[1], journal
    )
    assert changes.count() == 5 and collect_sorted(
        changes.select("changed_columns").dropna()
    ) == [("curator's `a.b`",)]
    restore_catalog_to_date(spark, base, journal, DAYS[1], f"{tmp_path}/restored")
    assert collect_tracked_tables(
        spark, f"{tmp_path}/restored/v1"
    ) == collect_tracked_tables(spark, base.replacing(**annotated))


def test_restore_from_corrupt_journal_fails_without_output(spark, tmp_path):
    (_, later), journal = capture_snapshots(
        spark, tmp_path, SMALL_CATALOG, SMALL_CATALOG | {"people": [(2,)]}
    )
    invalid_delta = deltas.to_delta(make_df(spark, "id_per long", [(7,)]), -1)
    invalid_delta.write.parquet(
        f"{journal}/{DAYS[1]}/changes/people.parquet", mode="append"
    )
    with pytest.raises(CaptureError, match="damaged"):
        restore_catalog_to_date(spark, later, journal, DAYS[0], f"{tmp_path}/restored")
    assert os.listdir(tmp_path / "restored") == []


def test_empty_catalogs_produce_journal_entry_without_changes(spark, tmp_path, empty):
    assert capture_catalog_changes(
        spark, empty, empty, DAYS[1], str(tmp_path)
    ).isEmpty()
    assert Journal(spark, str(tmp_path)).dates() == [DAYS[1]]
    assert feed_changes_since(spark, empty, str(tmp_path), DAYS[0]).isEmpty()


def test_delta_round_trips_when_duplicate_count_exceeds_chunk_size(spark):
    count = 2 * deltas.COPIES_PER_CHUNK + 1
    duplicates_df, single_df = (
        spark.range(size).selectExpr("1L AS left", "bigint(NULL) AS right")
        for size in (count, 1)
    )
    delta = deltas.compute_delta(duplicates_df, single_df)
    assert collect_sorted(delta) == [(1, None, 1 - count)] and collect_sorted(
        deltas.apply_delta(duplicates_df, delta)
    ) == [(1, None)]
    assert deltas.apply_delta(single_df, deltas.invert_delta(delta)).count() == count
