"""Streaming ingestion of dated feed files into the snapshot table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainloom.functions.files import export_name_column, export_date
from strainloom.operators.frames import union_all
from strainloom.plans.archive.snapshots import filter_malformed_lines, parse_records
from strainloom.plans.feed.records import FEED_SCHEMA
from strainloom.sources.batches import AppendTable
from strainloom.sources.text_files import (
    restore_exact_lines,
    scan_lines,
    with_read_order,
)
from strainloom.streaming.job import MicroBatchJob


def _export_date() -> Column:
    return export_date("split.file_path", in_pieces=True)


class ArchiveIngest(MicroBatchJob):
    """Watch `inbox/exports` and append each line to `records` or `quarantine`, partitioned by export date.

    A replayed batch overwrites its own output, so each line is loaded exactly once. Files are ignored unless
    they match the export naming pattern or are part files in a directory that does.
    """

    def open_tables(self) -> None:
        self.records, self.quarantine = (
            AppendTable(
                self.spark,
                f"{self.store}/{name}",
                f"snapshot_date date, {schema}",
                ["snapshot_date"],
            )
            for name, schema in (
                ("records", FEED_SCHEMA),
                ("quarantine", "line_text string, field_count long"),
            )
        )

    def stream(self) -> DataFrame:
        return scan_lines(self.reader(), f"{self.inbox}/exports").filter(
            _export_date().isNotNull()
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        lines = restore_exact_lines(self.land(with_read_order(batch_df))).select(
            _export_date().alias("snapshot_date"), "line_text"
        )
        self.records.append(batch_id, parse_records(lines))
        self.quarantine.append(batch_id, filter_malformed_lines(lines))

    def result(self) -> DataFrame:
        lines_by_date = union_all(
            [self.records.read(), self.quarantine.read()]
        ).groupBy("snapshot_date")
        return lines_by_date.agg(
            export_name_column("snapshot_date").alias("file_name"),
            F.count("strain_id").alias("record_count"),
            F.count("field_count").alias("quarantined_count"),
            F.count_distinct(F.nullif("strain_id", F.lit(""))).alias("strain_count"),
        )
