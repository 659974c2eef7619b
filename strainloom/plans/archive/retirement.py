"""Enforce a feed store's retention policy: remove expired snapshots and preserve their lines in its history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom import rules
from strainloom.operators.frames import union_all
from strainloom.plans.archive.line_history import as_periods
from strainloom.plans.feed.publication import FeedStore


def retire(
    feed_store: FeedStore, run_date: date, retention_days: int = rules.RETENTION_DAYS
) -> None:
    """Retire the snapshots dated more than `retention_days` before `run_date`.

    They are first committed to the history atomically, then removed from the store one by one. If the job fails between
    these steps, a rerun finds them in the history and only removes them, unless they have since been rewritten.
    """
    expired_dates = [
        day
        for day in feed_store.snapshots.dates()
        if (run_date - day).days > retention_days
    ]
    versions = {day: feed_store.snapshots.edition(day) for day in expired_dates}
    if pending_versions := dict(
        versions.items() - feed_store.history.covered().items()
    ):
        feed_store.history.add(feed_store.snapshots.read(), pending_versions)
    for day in expired_dates:
        feed_store.retire(day)


def retire_expired_snapshots(
    spark: SparkSession,
    store: str,
    run_date: date,
    retention_days: int = rules.RETENTION_DAYS,
) -> DataFrame:
    """Move expired snapshots into the history, and return line validity periods from both history and snapshots.

    The snapshots and their feed files are moved to `_retired` directories, which this job never cleans up.
    """
    feed_store = FeedStore(spark, store)
    retire(feed_store, run_date, retention_days)
    periods_by_location = {
        "history": feed_store.history.read(),
        "snapshot": as_periods(feed_store.snapshots.read()),
    }
    return union_all(
        df.select(F.lit(location).alias("place"), "*")
        for location, df in periods_by_location.items()
    )


def published_lines(spark: SparkSession, store: str, snapshot_date: date) -> DataFrame:
    """Return the lines published on a date, unordered, from its snapshot or else restored from the history."""
    feed_store = FeedStore(spark, store)
    if snapshot_date not in feed_store.snapshots.dates():
        return feed_store.history.restore(snapshot_date)
    return (
        feed_store.snapshots.read()
        .filter(F.col("snapshot_date") == snapshot_date)
        .select("line_text")
    )
