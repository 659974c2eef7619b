"""Incrementally updated stores match a full rebuild, regardless of interruptions."""

from datetime import date
from unittest.mock import Mock

import pytest

from strainloom import open_catalog
from strainloom.plans.changes.backfill import backfill_feed_snapshots
from strainloom.plans.changes.incremental import (
    IncrementalFeed,
    IncrementalOwnerLinks,
    incremental_feed_refresh,
    incremental_owner_xrefs,
)
from strainloom.plans.changes.sql import CURRENT_STRAINS
from strainloom.plans.xrefs.links import LinkOptions, rebuild_links
from strainloom.plans.xrefs.sql import owner_links_sql
from strainloom.sources.schemas import SCHEMAS
from tests.catalogs import make_genotype_tables, make_change, write_catalog
from tests.comparison import assert_matches_sql, make_df, collect_sorted


def changes(spark, *rows):
    return make_df(spark, SCHEMAS["strain_changes"].toDDL(), rows)


def test_feed_resumes_interrupted_batch_and_ignores_late_and_duplicate_changes(
    spark, tmp_path
):
    catalog = open_catalog(
        spark,
        write_catalog(
            tmp_path / "source", **make_genotype_tables({1: [10], 2: [10, 11], 3: [11]})
        ),
    )
    store = str(tmp_path / "store")
    deletion = changes(spark, make_change(1, key=2, day=20, status=None))
    feed = IncrementalFeed(catalog, store)
    feed.records.upsert = Mock(side_effect=OSError("disk full"))
    with pytest.raises(OSError, match="disk full"):
        feed.apply(deletion)

    feed = IncrementalFeed(catalog, store)
    assert feed.pending(deletion).count() == 1
    feed.apply(deletion)
    assert feed.pending(deletion).isEmpty()
    feed.apply(
        deletion.unionByName(changes(spark, make_change(3, key=2, day=10, delay=30)))
    )
    assert collect_sorted(feed.records.read().select("strain_id")) == [
        ("EM:00001",),
        ("EM:00003",),
    ]
    assert (
        collect_sorted(feed.difference().select("strain_id", "copies_delta"))
        == [("EM:00002", -1)] * 2
    )


def test_owner_links_match_full_rebuild_after_out_of_order_batches(
    spark, awkward, tmp_path
):
    catalog = open_catalog(spark, awkward)
    for batch in range(2):
        owner_links = IncrementalOwnerLinks(catalog, str(tmp_path))
        owner_links.apply(
            catalog["strain_changes"].filter(f"pmod(change_id, 2) = {batch}")
        )
    rebuild_sql = f"SELECT id_str, owner_xref FROM ({owner_links_sql(CURRENT_STRAINS)})"
    assert_matches_sql(
        owner_links.links.read().select("id_str", "owner_xref"), rebuild_sql, awkward
    )


def test_links_reflect_changes_on_both_sides_of_truncation_limit(spark, tmp_path):
    catalog = open_catalog(
        spark,
        write_catalog(
            tmp_path / "source",
            **make_genotype_tables({key: [] for key in range(1, 7)}),
        ),
    )
    options = LinkOptions(max_bytes=25)
    change_log = [make_change(key, key=key, day=1, status=None) for key in (4, 2)]
    owner_links = IncrementalOwnerLinks(catalog, str(tmp_path / "store"), options)
    for deletion in change_log:
        owner_links.apply(changes(spark, deletion))
    remaining = catalog.replacing(
        strains=catalog["strains"].filter("id_str NOT IN (2, 4)")
    )
    rebuilt = rebuild_links(remaining, ["owner_xref"], options).select(
        "id_str", "owner_xref"
    )
    assert collect_sorted(
        owner_links.links.read().select("id_str", "owner_xref")
    ) == collect_sorted(rebuilt)


def test_backfill_skips_completed_dates_and_applies_only_earlier_changes(
    spark, tmp_path
):
    change_log = [
        make_change(1, key=1, day=31, status="EVAL"),
        make_change(2, key=2, day=30.9, status=None, delay=90),
    ]
    source = write_catalog(
        tmp_path / "source",
        **make_genotype_tables({1: [10], 2: [10]}),
        strain_changes=change_log,
    )
    store = tmp_path / "store"
    february = date(2024, 2, 1)
    march = date(2024, 3, 1)
    backfill_feed_snapshots(spark, source, str(store), [february])
    files = list((store / "snapshot_date=2024-02-01").iterdir())
    result = backfill_feed_snapshots(spark, source, str(store), [february, march])
    assert collect_sorted(result.select("snapshot_date", "record_count")) == [
        (february, 1),
        (march, 0),
    ]
    assert files and all(file.exists() for file in files)
