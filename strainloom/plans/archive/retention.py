"""Housekeeping reports on the export store. They only list files and dates; nothing is deleted."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strainloom import rules
from strainloom.functions.files import (
    base_name,
    export_name_column,
    export_date,
    folder_name,
)
from strainloom.functions.times import DAY, elapsed, utc_day
from strainloom.sources.catalog import Source, open_catalog
from strainloom.sources.folders import scan_file_tree


def _load_export_listing(
    spark: SparkSession, source: Source, folder: str | None, inventory: str | None
) -> DataFrame:
    return (
        scan_file_tree(spark, folder, inventory)
        if folder
        else open_catalog(spark, source)["export_files"]
    )


def expired_exports(
    spark: SparkSession,
    source: Source,
    as_of: datetime,
    retention_days: int = rules.RETENTION_DAYS,
    folder: str | None = None,
    inventory: str | None = None,
) -> DataFrame:
    """Return the export files, at any depth, last modified more than `retention_days` whole days before `as_of`.

    If `folder` is given, files are listed from it, using its storage `inventory` when provided. Otherwise they are read
    from the `export_files` table.
    """
    files = _load_export_listing(spark, source, folder, inventory).select(
        "file_path",
        base_name("file_path").alias("file_name"),
        elapsed("modified_at", F.lit(as_of), DAY).alias("age_days"),
        "size_bytes",
    )
    return files.filter(
        F.col("file_name").startswith(rules.EXPORT_PREFIX)
        & (F.col("age_days") > retention_days)
    )


def export_calendar_gaps(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    inventory: str | None = None,
) -> DataFrame:
    """Return the date ranges in which a folder's daily export is missing or empty.

    A folder has at most one export file name per day, so each window partition is bounded by the number of days.
    """
    files = _load_export_listing(spark, source, folder, inventory).filter(
        "size_bytes > 0"
    )
    days = files.select(
        folder_name("file_path").alias("folder"), export_date("file_path").alias("day")
    ).dropna()
    gaps = days.withColumn(
        "previous", F.lag("day").over(Window.partitionBy("folder").orderBy("day"))
    ).select(
        "folder",
        F.date_add("previous", 1).alias("first_missing"),
        F.date_sub("day", 1).alias("last_missing"),
        (F.datediff("day", "previous") - 1).cast("long").alias("missing_days"),
    )
    return gaps.filter("missing_days > 0")


def misdated_exports(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    inventory: str | None = None,
) -> DataFrame:
    """Return exports whose UTC modification date differs from their file name's date, which shifts their expiry."""
    exports = _load_export_listing(spark, source, folder, inventory).filter(
        export_date("file_path").isNotNull()
    )
    expected_names = exports.select(
        "file_path",
        export_name_column(utc_day("modified_at")).alias("name_when_written"),
    )
    return expected_names.filter(base_name("file_path") != F.col("name_when_written"))
