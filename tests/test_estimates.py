"""Tests that approximate aggregates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from strainloom.plans.archive.history import approx_archive_reach
from strainloom.plans.archive.sql import EXACT_ARCHIVE_DISTINCT_COUNTS
from strainloom.plans.reports.estimates import (
    approx_chromosome_reach,
    approx_group_size_quantiles,
    approx_hot_groups,
)
from strainloom.plans.reports.sql import (
    EXACT_CHROMOSOME_DISTINCT_COUNTS,
    EXACT_GROUP_ROWS,
)
from strainloom.plans.xrefs.sql import GROUP_SIZES
from tests.catalogs import write_catalog
from tests.comparison import collect_sorted, query_rows

parametrize_catalogs = pytest.mark.parametrize(
    "catalog", ["medium_sample", "awkward", "empty"]
)


@parametrize_catalogs
@pytest.mark.parametrize(
    ("job", "exact"),
    [
        (approx_chromosome_reach, EXACT_CHROMOSOME_DISTINCT_COUNTS),
        (approx_archive_reach, EXACT_ARCHIVE_DISTINCT_COUNTS),
    ],
    ids=["chromosomes", "exports"],
)
def test_distinct_counts_are_within_five_percent(spark, folders, catalog, job, exact):
    source = folders[catalog]
    for approx_row, exact_row in zip(
        collect_sorted(job(spark, source)),
        sorted(query_rows(exact, source)),
        strict=True,
    ):
        assert approx_row[:-3] == exact_row[:-3]
        assert approx_row[-3:] == pytest.approx(exact_row[-3:], rel=0.05, abs=2)


def test_cumulative_count_includes_strains_from_expired_exports(spark, tmp_path):
    for day, strain_ids in [(date(2024, 1, 1), "abc"), (date(2024, 6, 1), "cd")]:
        archive = [
            (day, line_no, strain_id + "\t" * 11)
            for line_no, strain_id in enumerate(strain_ids)
        ]
        source = write_catalog(tmp_path / str(day), feed_archive=archive)
        counts_df = approx_archive_reach(spark, source, str(tmp_path / "store"))
    assert collect_sorted(counts_df)[-1] == (date(2024, 6, 1), 2, 2, 2, 4)


@parametrize_catalogs
def test_group_size_percentiles_are_within_rank_error(spark, folders, catalog):
    source = folders[catalog]
    groups = query_rows(GROUP_SIZES, source)
    quantiles = collect_sorted(approx_group_size_quantiles(spark, source))
    assert len(quantiles) == 5 * len({group[0] for group in groups})
    for kind, percentile, count, max_size, estimate in quantiles:
        sizes = sorted(group[-1] for group in groups if group[0] == kind)
        tolerance = 0.002 * count + 1
        assert (count, max_size) == (len(sizes), sizes[-1]) and estimate in sizes
        min_rank = bisect_left(sizes, estimate) + 1
        max_rank = bisect_right(sizes, estimate)
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


@parametrize_catalogs
def test_reports_all_heavy_hitters_and_no_infrequent_groups(spark, folders, catalog):
    source = folders[catalog]
    heavy_hitters = {
        row[:2]: row[2:] for row in collect_sorted(approx_hot_groups(spark, source))
    }
    for kind, group, row_count, total_rows in query_rows(EXACT_GROUP_ROWS, source):
        if (kind, group) in heavy_hitters:
            assert row_count >= 0.005 * total_rows
            assert heavy_hitters.pop((kind, group)) == (
                pytest.approx(row_count, abs=max(0.0025 * total_rows, 1)),
                total_rows,
            )
        else:
            assert row_count < 0.01 * total_rows
    assert not heavy_hitters
