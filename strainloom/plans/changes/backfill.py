"""Backfill lost or missed exports by rebuilding the feed as of past dates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strainloom.functions.lines import format_feed_line
from strainloom.functions.text import byte_length
from strainloom.functions.times import utc_day
from strainloom.operators.frames import create_literal_df, total, union_all
from strainloom.operators.updates import get_latest_by_key
from strainloom.plans.changes.log import CHANGE_ORDER, as_versions, as_initial_versions
from strainloom.plans.feed.records import FEED_SCHEMA, FEED_TABLES, build_strain_records
from strainloom.rules import FEED_COLUMNS
from strainloom.sources.catalog import Catalog, Source, open_catalog
from strainloom.sources.tables import SnapshotTable


def build_historical_feeds(catalog: Catalog, dates: Sequence[date]) -> DataFrame:
    """Build the feed as of 00:00 UTC on each date, with a `snapshot_date` column.

    Each strain version is joined and cleaned once, regardless of how many dates it is valid for. Versions not
    valid on any requested date are dropped first, leaving at most one per strain and date.
    """
    snapshot_dates = F.lit(sorted(dates))
    changes = as_versions(catalog["strain_changes"]).withColumn(
        "day", utc_day("changed_at")
    )
    valid_from = F.get(F.filter(snapshot_dates, lambda day: day > F.col("day")), 0)
    changes = (
        changes.filter(F.col("day") < max(dates))
        .withColumn("seen_from", valid_from)
        .drop("day")
    )
    initial_versions = as_initial_versions(catalog["strains"]).withColumn(
        "seen_from", F.lit(min(dates))
    )
    versions = initial_versions.unionByName(
        get_latest_by_key(changes, ["id_str", "seen_from"], CHANGE_ORDER)
    )
    strain_window = Window.partitionBy("id_str").orderBy(*CHANGE_ORDER)
    versions = versions.withColumn("gone_from", F.lead("seen_from").over(strain_window))
    valid_dates = F.filter(
        snapshot_dates,
        lambda day: (day >= F.col("seen_from"))
        & (F.isnull("gone_from") | (day < F.col("gone_from"))),
    )
    records = build_strain_records(
        catalog, versions.withColumn("seen_on", valid_dates), keep=["seen_on"]
    )
    return records.select(F.explode("seen_on").alias("snapshot_date"), *FEED_COLUMNS)


def backfill_feed_snapshots(
    spark: SparkSession,
    source: Source,
    store: str,
    dates: Sequence[date],
    rebuild: bool = False,
) -> DataFrame:
    """Write a feed snapshot for each past date, and return each saved snapshot's record, strain and byte counts.

    Dates already in the store are skipped, unless `rebuild` is set.
    """
    catalog = open_catalog(spark, source)
    catalog.require("strain_changes", *FEED_TABLES)
    snapshots = SnapshotTable(spark, store, FEED_SCHEMA)
    pending_dates = sorted(
        set(dates) if rebuild else set(dates) - set(snapshots.dates())
    )
    if pending_dates:
        snapshots.write(build_historical_feeds(catalog, pending_dates), pending_dates)
    saved = snapshots.read().filter(F.col("snapshot_date").isin(list(dates)))
    records = saved.select(
        "snapshot_date",
        "strain_id",
        (byte_length(format_feed_line()) + 1).alias("bytes"),
    )
    requested_dates = create_literal_df(
        spark, [{"snapshot_date": day} for day in dates], "snapshot_date date"
    )
    return (
        union_all([records, requested_dates])
        .groupBy("snapshot_date")
        .agg(
            F.count("bytes").alias("record_count"),
            F.count_distinct("strain_id").alias("strain_count"),
            total("bytes").alias("feed_bytes"),
        )
    )
