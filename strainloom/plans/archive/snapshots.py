"""Parse the raw lines of archived exports into tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom.functions.files import export_name_column
from strainloom.functions.lines import (
    TABS_PER_RECORD,
    is_record,
    record_fields,
    tab_count,
)
from strainloom.operators.ordered import OrderedGroups, RunningSum
from strainloom.operators.packing import pack_in_order
from strainloom.sources.catalog import Source, open_catalog
from strainloom.sources.tables import (
    SnapshotTable,
    collect_snapshot_dates,
    check_no_input_overwrite,
)
from strainloom.sources.text_files import sort_lines, write_lines
from strainloom.sources.workspace import materialize, scratch_path


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse the well-formed lines, replacing `line_text` with the twelve feed fields."""
    return (
        lines.filter(is_record("line_text"))
        .select("*", *record_fields("line_text"))
        .drop("line_text")
    )


def filter_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines with their `field_count`."""
    return lines.filter(~is_record("line_text")).withColumn(
        "field_count", (tab_count("line_text") + 1).cast("long")
    )


def filter_latest_export(archive: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot date. The date is collected first so the filter can be pushed down."""
    latest_date = archive.agg(F.max("snapshot_date")).first()[0]
    return archive.filter(F.col("snapshot_date") == F.lit(latest_date).cast("date"))


def load_feed_archive(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    dates: Sequence[date] = (),
) -> DataFrame:
    """Parse archived lines into `records`, write malformed lines to `quarantine`, and return the `records` table.

    Loads the given dates, or all dates by default. Each date overwrites its own partition in both tables.
    """
    target = target or scratch_path(spark, "feed-snapshots")
    lines = open_catalog(spark, source)["feed_archive"]
    if dates:
        lines = lines.filter(F.col("snapshot_date").isin(list(dates)))
    dates = dates or collect_snapshot_dates(lines)
    records = parse_records(lines)
    malformed = filter_malformed_lines(lines)
    SnapshotTable(spark, f"{target}/quarantine", malformed.schema).write(
        malformed, dates
    )
    snapshots = SnapshotTable(spark, f"{target}/records", records.schema)
    snapshots.write(records, dates)
    return snapshots.read()


def latest_snapshot(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the latest archived export to `target` for internal consumers, and return its lines."""
    target = target or scratch_path(spark, "latest")
    lines = filter_latest_export(open_catalog(spark, source)["feed_archive"])
    check_no_input_overwrite(target, lines)
    write_lines(sort_lines(lines, ["line_no"]), target)
    return lines.select(
        "snapshot_date",
        export_name_column("snapshot_date").alias("file_name"),
        "line_no",
        "line_text",
    )


def _find_line_fragments(archive: DataFrame) -> DataFrame:
    """Return lines with too few tabs. Adjacent fragments share a `run`, and `position` numbers them consecutively."""
    is_fragment = F.col("tabs") < TABS_PER_RECORD
    lines = archive.withColumn("tabs", tab_count("line_text"))
    lines = lines.withColumn("line_text", F.when(is_fragment, F.col("line_text")))
    numbered_lines = OrderedGroups(archive, ["snapshot_date"], ["line_no"]).scan(
        lines,
        run=RunningSum((~is_fragment).cast("long")),
        position=RunningSum(is_fragment.cast("long")),
    )
    return numbered_lines.filter(is_fragment)


def repair_broken_records(spark: SparkSession, source: Source) -> DataFrame:
    """Reassemble archived records that were split across lines by a newline embedded in a field.

    Adjacent fragments are merged until they reach a full record's tab count. A group that exceeds that count, or
    is still incomplete at the end of its run, is also returned, with `is_repaired` set to false.
    """
    run_keys = ["snapshot_date", "run"]
    fragments = materialize(
        _find_line_fragments(open_catalog(spark, source)["feed_archive"])
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    merged_records = (
        pack_in_order(fragments, run_keys, "position", "tabs", TABS_PER_RECORD)
        .groupBy(*run_keys, "piece")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.count("*").alias("fragment_count"),
            F.array_join(sorted_texts, " ").alias("record_text"),
            (F.sum("tabs") == TABS_PER_RECORD).alias("is_repaired"),
        )
    )
    return merged_records.drop("run", "piece")
