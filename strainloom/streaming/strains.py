"""Streaming jobs that maintain the live strains table, owner group sizes and daily activity from the change stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainloom import rules
from strainloom.functions.times import SECOND, elapsed, utc_day
from strainloom.functions.visibility import Policy
from strainloom.operators.frames import create_literal_df, total, union_all
from strainloom.operators.lists import list_byte_length, list_item_bytes
from strainloom.plans.changes.log import (
    LatestStrainVersions,
    as_initial_versions,
    get_latest_versions,
)
from strainloom.plans.selections import filter_linkable
from strainloom.sources.batches import AppendTable, BatchHistory, KeyedTable
from strainloom.sources.pruning import KeyFilter
from strainloom.sources.schemas import SCHEMAS, STRAIN_VALUES
from strainloom.streaming.job import MicroBatchJob

LATE_THRESHOLD = timedelta(hours=1)
QUARANTINE_THRESHOLD = timedelta(days=14)


class StrainUpserts(MicroBatchJob):
    """Maintain a live copy of `strains`, retaining deleted strains as tombstones.

    The state store holds the latest change for each changed strain, so a batch never reads the stored table.
    """

    output_mode = "update"

    def open_tables(self) -> None:
        self.strains = KeyedTable(self.spark, f"{self.store}/strains", ["id_str"])
        self.strains.seed(as_initial_versions(self.catalog["strains"]))

    def stream(self) -> DataFrame:
        return get_latest_versions(self.arrivals("strain_changes"))

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        self.strains.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.strains.read().selectExpr(
            "id_str", *STRAIN_VALUES, "change_id AS last_change_id", "is_deleted"
        )


def _compute_owner_deltas(strains: DataFrame, policy: Policy, sign: int) -> DataFrame:
    """Return each linkable strain's delta to its owner's totals. `sign` is 1 to add or -1 to retract."""
    return filter_linkable(strains.filter("per_id_per IS NOT NULL"), policy).select(
        F.col("per_id_per").alias("id_per"),
        F.lit(sign).cast("long").alias("member_count"),
        (sign * list_item_bytes("public_id")).alias("listed"),
    )


def _aggregate_owner_totals(*contributions: DataFrame) -> DataFrame:
    sum_exprs = [total(name).alias(name) for name in ("member_count", "listed")]
    return union_all(contributions).groupBy("id_per").agg(*sum_exprs)


class OwnerGroupSizes(MicroBatchJob):
    """Maintain each owner's count of linkable strains, and flag owners whose ID list exceeds the byte limit.

    Each batch retracts its strains' previous contributions and adds their new ones, so even the largest
    owner never needs a full recount.
    """

    def open_tables(self) -> None:
        strains, self.people = self.catalog.require("strains", "people")
        self.strains = LatestStrainVersions(self.spark, f"{self.store}/strains")
        self.strains.seed(strains)
        self.totals = KeyedTable(self.spark, f"{self.store}/totals", ["id_per"])
        self.totals.seed(
            _aggregate_owner_totals(
                _compute_owner_deltas(strains, self.catalog.policy, 1)
            )
        )

    def stream(self) -> DataFrame:
        return self.arrivals("strain_changes")

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        updates = self.strains.apply(batch_id, self.land(batch_df))
        policy = self.catalog.policy
        deltas = union_all(
            [
                _compute_owner_deltas(updates, policy, 1),
                _compute_owner_deltas(updates.select("before.*"), policy, -1),
            ]
        )
        previous_totals = self.totals.read(KeyFilter(deltas, "id_per"), before=batch_id)
        self.totals.upsert(batch_id, _aggregate_owner_totals(previous_totals, deltas))

    def result(self) -> DataFrame:
        owners = (
            self.totals.read()
            .filter("member_count > 0")
            .join(self.people, "id_per", "left_semi")
        )
        list_bytes = list_byte_length(F.col("listed"))
        is_over_limit = list_bytes > rules.LIST_LIMIT_BYTES
        return owners.select(
            "id_per",
            "member_count",
            list_bytes.alias("list_bytes"),
            is_over_limit.alias("over_limit"),
        )


class DailyActivity(MicroBatchJob):
    """Aggregate change counts and delivery delays per day, and quarantine excessively late changes in `set_aside`.

    Changes are deduplicated against a stored table of previously seen IDs. A watermark would bound that table, but
    would also drop out-of-order changes.
    """

    keys = ("change_day", "change_kind")

    def open_tables(self) -> None:
        schema = "change_day date, change_kind string, change_count long, late_count long, max_delay_seconds long"
        self.counts = KeyedTable(self.spark, f"{self.store}/counts", self.keys)
        self.counts.seed(create_literal_df(self.spark, [], schema))
        self.set_aside = AppendTable(
            self.spark, f"{self.store}/set_aside", SCHEMAS["strain_changes"]
        )
        self.seen = BatchHistory(
            self.spark, f"{self.store}/seen", "change_id long", "change_id"
        )

    def stream(self) -> DataFrame:
        return self.arrivals("strain_changes")

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        raw_changes = self.land(batch_df)
        seen_ids = self.seen.read(KeyFilter(raw_changes, "change_id"), before=batch_id)
        new_changes = self.land(
            raw_changes.dropDuplicates(["change_id"]).join(
                seen_ids, "change_id", "left_anti"
            )
        )
        self.seen.append(batch_id, new_changes)
        delay_seconds = elapsed("changed_at", "received_at", SECOND)
        is_within_threshold = delay_seconds <= QUARANTINE_THRESHOLD // SECOND
        self.set_aside.append(batch_id, new_changes.filter(~is_within_threshold))
        increments = new_changes.filter(is_within_threshold).select(
            utc_day("changed_at").alias("change_day"),
            "change_kind",
            F.lit(1).cast("long").alias("change_count"),
            (delay_seconds > LATE_THRESHOLD // SECOND).cast("long").alias("late_count"),
            delay_seconds.alias("max_delay_seconds"),
        )
        grouped = union_all(
            [
                self.counts.read(KeyFilter(increments, *self.keys), before=batch_id),
                increments,
            ]
        ).groupBy(*self.keys)
        sum_exprs = [F.sum(name).alias(name) for name in ("change_count", "late_count")]
        self.counts.upsert(
            batch_id,
            grouped.agg(
                *sum_exprs, F.max("max_delay_seconds").alias("max_delay_seconds")
            ),
        )

    def result(self) -> DataFrame:
        return self.counts.read()
