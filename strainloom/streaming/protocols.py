"""Streaming jobs that process new protocol files incrementally instead of relisting the directory."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainloom.functions.times import add_duration
from strainloom.functions.visibility import is_archived
from strainloom.operators.frames import create_literal_df, union_all
from strainloom.operators.ordered import NearestNonNull, OrderedGroups, RunningSum
from strainloom.plans.changes.log import is_deletion
from strainloom.plans.protocols.reconcile import extract_protocol_keys
from strainloom.sources.batches import (
    BATCH,
    BatchHistory,
    KeyedTable,
    get_or_create_lookup_table,
)
from strainloom.sources.pruning import KeyFilter
from strainloom.streaming.job import MicroBatchJob

FOLLOW_UP_WINDOW = timedelta(days=14)

# Tie-break order for a strain's events with the same timestamp. It makes both follow-up window bounds inclusive.
WAIT_BEGINS, FILE_ARRIVES, WAIT_ENDS = range(3)


class GenotypeFiles(MicroBatchJob):
    """Maintain each strain's protocol file name, protocol count and latest modification time."""

    output_mode = "update"

    def open_tables(self) -> None:
        strain_ids = self.catalog["strains"].select("id_str")
        self.strains = get_or_create_lookup_table(
            self.spark, f"{self.store}/strains", lambda: strain_ids.sort("id_str")
        )
        self.files = KeyedTable(self.spark, f"{self.store}/files", ["id_str"])
        schema = "id_str long, genotype_file string, file_count long, last_modified_at timestamp"
        self.files.seed(create_literal_df(self.spark, [], schema))

    def stream(self) -> DataFrame:
        return (
            extract_protocol_keys(self.arrivals("protocol_files"))
            .groupBy("id_str")
            .agg(
                F.max("file_name").alias("genotype_file"),
                F.count("*").alias("file_count"),
                F.max("modified_at").alias("last_modified_at"),
            )
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        files = self.land(batch_df)
        self.files.upsert(
            batch_id,
            KeyFilter(files, "id_str").narrow(self.strains).join(files, "id_str"),
        )

    def result(self) -> DataFrame:
        return self.files.read()


class ProtocolFollowUp(MicroBatchJob):
    """Track the protocol files modified within two weeks after each change to an archived strain.

    Both streams are unioned into one timeline per strain. The difference in the running file count between a
    window's start and end gives its file count without a range join of changes to files. Unlike a watermarked
    stream-stream join, this emits each change immediately and never drops late data.
    """

    order = ("at", "event", "file_name", "change_id")

    def open_tables(self) -> None:
        event_schema = (
            "id_str long, at timestamp, event int, file_name string, change_id long"
        )
        self.timeline = BatchHistory(
            self.spark, f"{self.store}/timeline", event_schema, "id_str"
        )
        self.follow_ups = KeyedTable(self.spark, f"{self.store}/follow_ups", ["id_str"])
        follow_up_schema = "change_id long, id_str long, changed_at timestamp, file_count long, first_file string"
        self.follow_ups.seed(create_literal_df(self.spark, [], follow_up_schema))

    def stream(self) -> DataFrame:
        changes = self.arrivals("strain_changes").filter(
            ~is_deletion() & is_archived(self.catalog.policy)
        )
        window_bounds = F.create_map(
            F.lit(WAIT_BEGINS),
            "changed_at",
            F.lit(WAIT_ENDS),
            add_duration("changed_at", FOLLOW_UP_WINDOW),
        )
        boundary_events = changes.select(
            "id_str", "change_id", F.explode(window_bounds).alias("event", "at")
        )
        file_events = extract_protocol_keys(self.arrivals("protocol_files")).select(
            "id_str",
            "file_name",
            F.lit(FILE_ARRIVES).alias("event"),
            F.col("modified_at").alias("at"),
        )
        return union_all([boundary_events, file_events])

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        key_filter = KeyFilter(self.timeline.append(batch_id, batch_df), "id_str")
        timeline = self.land(self.timeline.read(key_filter).drop(BATCH).distinct())
        with_running_counts = OrderedGroups(timeline, ["id_str"], self.order).scan(
            timeline,
            files_so_far=RunningSum((F.col("event") == FILE_ARRIVES).cast("long")),
            next_file=NearestNonNull("file_name", after=True),
        )
        file_count = F.max("files_so_far") - F.min("files_so_far")
        bounds_by_change = with_running_counts.filter("change_id IS NOT NULL").groupBy(
            "change_id", "id_str"
        )
        follow_ups = bounds_by_change.agg(
            F.min("at").alias("changed_at"),
            file_count.alias("file_count"),
            F.when(file_count > 0, F.min_by("next_file", "event")).alias("first_file"),
        )
        self.follow_ups.upsert(batch_id, follow_ups)

    def result(self) -> DataFrame:
        return self.follow_ups.read()
