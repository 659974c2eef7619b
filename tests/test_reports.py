"""Tests for reports, including ties and thresholds, on inputs small enough to verify by hand."""

from datetime import date

from pyspark.sql import functions as F

from strainloom.plans.archive.history import (
    export_volume_check,
    snapshot_diff,
    strain_listing_history,
)
from strainloom.plans.changes.history import (
    status_transition_times,
    strain_status_history,
)
from strainloom.plans.reports.summaries import (
    feed_cube,
    gene_resource_summary,
    owner_portfolio,
)
from tests.catalogs import NEW_YEAR, make_change, strain, write_catalog
from tests.comparison import collect_sorted

DAYS = [date(2024, 3, day) for day in (1, 2, 9, 10, 11, 12, 13)]
DAY_SECONDS = 86_400


def make_record(strain_id, designation="line", state="EM", allele="a"):
    return "\t".join([strain_id, designation, "MSR", state, allele, *[""] * 7])


def write_archive_catalog(directory, *exports):
    lines = [
        (day, line_number, line)
        for day, export in zip(DAYS, exports)
        for line_number, line in enumerate(export)
    ]
    return write_catalog(directory, feed_archive=lines)


def test_feed_cube_counts_distinct_strains_per_cell(spark, example):
    cube_df = (
        feed_cube(spark, example)
        .filter("cell_level IN ('total', 'c', 's', 'cs')")
        .drop("mutation_type")
    )
    assert collect_sorted(cube_df) == [
        ("c", "", None, 1, 1, 1),
        ("c", "11", None, 5, 4, 1),
        ("cs", "", "CON", 1, 1, 1),
        ("cs", "11", "", 1, 1, 1),
        ("cs", "11", "MSR", 4, 3, 1),
        ("s", None, "", 1, 1, 1),
        ("s", None, "CON", 1, 1, 1),
        ("s", None, "MSR", 4, 3, 1),
        ("total", None, None, 6, 4, 2),
    ]


def test_gene_summary_counts_distinct_carriers_and_only_orderable_forms(spark, example):
    assert collect_sorted(gene_resource_summary(spark, example)) == [
        (100, "Abc", 3, 6, 4, 1, 1, 1, 0, 0),
        (101, "", 1, 2, 1, 0, 0, 0, 0, 0),
    ]


def test_owner_portfolio_counts_strain_with_two_protocols_once(spark, example):
    assert collect_sorted(owner_portfolio(spark, example)) == [
        (1, 4, 2, 2, 0, 1.0),
        (2, 2, 1, 0, 1, 0.0),
        (3, 2, 0, 0, 0, None),
        (8, 2, 2, 0, 1, 0.0),
    ]


def test_snapshot_diff_compares_exports_as_multisets(spark, tmp_path):
    first = [
        make_record("A"),
        make_record("A"),
        make_record("B"),
        make_record("C"),
        make_record("C", allele="b"),
        make_record(""),
    ]
    second = [
        make_record("C", allele="b"),
        make_record("C"),
        make_record("A"),
        make_record("B", "renamed"),
        make_record("D"),
        "broken",
    ]
    assert collect_sorted(
        snapshot_diff(spark, write_archive_catalog(tmp_path, first, second))
    ) == [
        (DAYS[1], DAYS[0], "", "removed", 0, 1),
        (DAYS[1], DAYS[0], "A", "changed", 0, 1),
        (DAYS[1], DAYS[0], "B", "changed", 1, 1),
        (DAYS[1], DAYS[0], "D", "added", 1, 0),
    ]


def test_listing_ends_when_missing_from_export_but_spans_days_without_export(
    spark, tmp_path
):
    record_a = make_record("A")
    live_record_a = make_record("A", state="LM")
    record_b = make_record("B")
    source = write_archive_catalog(
        tmp_path,
        [record_a, record_a, record_b, make_record("")],
        [record_a, live_record_a],
        [record_a, record_b],
        ["broken"],
    )
    assert collect_sorted(strain_listing_history(spark, source)) == [
        ("A", "line", "EM", DAYS[0], DAYS[2], 3, DAYS[3]),
        ("A", "line", "LM", DAYS[1], DAYS[1], 1, DAYS[2]),
        ("B", "line", "EM", DAYS[0], DAYS[0], 1, DAYS[1]),
        ("B", "line", "EM", DAYS[2], DAYS[2], 1, DAYS[3]),
    ]


def test_volume_check_passes_at_exact_thresholds(spark, tmp_path):
    sizes = [(100, 5), (80, 5), (72, 0), (63, 63), (200, 0), (200, 0), (64, 0)]
    exports = [
        [make_record("A")] * (total - malformed) + [""] * malformed
        for total, malformed in sizes
    ]
    result_df = export_volume_check(
        spark, write_archive_catalog(tmp_path, *exports)
    ).drop("volume_ratio")
    assert [row[1:] for row in collect_sorted(result_df)] == [
        (100, 5, None, "ok"),
        (80, 5, 100, "malformed"),
        (72, 0, 90, "ok"),
        (63, 63, 80, "shrunk"),
        (200, 0, 76, "ok"),
        (200, 0, 80, "ok"),
        (64, 0, 80, "ok"),
    ]


def test_status_history_handles_tied_timestamps_duplicates_and_deletes(spark, tmp_path):
    events = [
        (5, 1, "ARCHD"),
        (7, 2, "ARRD"),
        (6, 2, "EVAL"),
        (6, 2, "EVAL"),
        (1, 3, None),
        (2, 5, "ARRD"),
    ]
    changes = [
        make_change(change_id, 1, day, status) for change_id, day, status in events
    ]
    history_df = strain_status_history(
        spark,
        write_catalog(tmp_path, strains=[strain(1), strain(2)], strain_changes=changes),
    )
    day_offsets = [
        (F.unix_seconds(column) - NEW_YEAR.timestamp()) / DAY_SECONDS
        for column in ("valid_from", "valid_to")
    ]
    assert collect_sorted(
        history_df.select("id_str", "version_no", "str_status", *day_offsets)
    ) == [
        (1, 1, "ARCHD", None, 2),
        (1, 2, "EVAL", 2, 2),
        (1, 3, "ARRD", 2, 3),
        (1, 4, "ARRD", 5, None),
        (2, 1, "ARCHD", None, None),
    ]


def test_status_duration_percentiles_use_nearest_rank(spark, tmp_path):
    changes = [make_change(key, key, 0, "eval") for key in range(1, 11)] + [
        make_change(50, 10, 3, "EVAL")
    ]
    changes += [make_change(100 + key, key, key, "ARRD") for key in range(1, 11)] + [
        make_change(200, 1, 1, None)
    ] * 2
    assert collect_sorted(
        status_transition_times(spark, write_catalog(tmp_path, strain_changes=changes))
    ) == [
        ("ARRD", "(deleted)", 1, 0, 0, 0.0),
        ("EVAL", "ARRD", 10, 5 * DAY_SECONDS, 9 * DAY_SECONDS, 5.5 * DAY_SECONDS),
    ]
