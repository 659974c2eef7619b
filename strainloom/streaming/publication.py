"""Streaming jobs that publish changes for the registry as they arrive, without waiting for the daily export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainloom.functions.nulls import null_as_false
from strainloom.functions.visibility import Policy, is_publishable
from strainloom.operators.frames import create_literal_df
from strainloom.operators.ordered import NearestNonNull, OrderedGroups
from strainloom.plans.changes.log import (
    CHANGE_ORDER,
    as_versions,
    as_initial_versions,
    is_deletion,
)
from strainloom.plans.feed.records import FEED_SCHEMA, PreparedFeed
from strainloom.plans.selections import filter_publishable
from strainloom.sources.batches import (
    BATCH,
    AppendTable,
    BatchHistory,
    KeyedTable,
    get_or_create_lookup_table,
)
from strainloom.sources.pruning import KeyFilter
from strainloom.streaming.job import MicroBatchJob


class FeedRecords(MicroBatchJob):
    """Append the registry records for every publishable change, deduplicating changes by `change_id`.

    Duplicates can arrive arbitrarily late, so the IDs of publishable changes stay in the state store indefinitely.
    """

    def open_tables(self) -> None:
        self.prepared = PreparedFeed(self.catalog, f"{self.store}/prepared")
        self.records = AppendTable(
            self.spark,
            f"{self.store}/records",
            f"change_id long, id_str long, {FEED_SCHEMA}",
        )

    def stream(self) -> DataFrame:
        changes = self.arrivals("strain_changes").filter(~is_deletion())
        return filter_publishable(changes, self.catalog.policy).dropDuplicates(
            ["change_id"]
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        self.records.append(
            batch_id, self.prepared.records(self.land(batch_df), keep=["change_id"])
        )

    def result(self) -> DataFrame:
        return self.records.read().drop(BATCH)


def _select_visibility(versions: DataFrame, policy: Policy) -> DataFrame:
    return versions.select(
        "id_str",
        *CHANGE_ORDER,
        null_as_false(is_publishable(policy)).alias("is_public"),
    )


class PublicationEvents(MicroBatchJob):
    """Track the changes at which a strain transitions into or out of the publishable state.

    A late-arriving change can invalidate or add subsequent events. The visibility after each change is therefore
    stored, and each batch recomputes all events for the strains it affects.
    """

    def open_tables(self) -> None:
        initial_visibility = _select_visibility(
            as_initial_versions(self.catalog["strains"]), self.catalog.policy
        )
        self.first = get_or_create_lookup_table(
            self.spark,
            f"{self.store}/first",
            lambda: initial_visibility.filter("is_public").sort("id_str"),
        )
        change_schema = "change_id long, id_str long, changed_at timestamp"
        self.outcomes = BatchHistory(
            self.spark,
            f"{self.store}/outcomes",
            f"{change_schema}, is_public boolean",
            "id_str",
        )
        self.events = KeyedTable(self.spark, f"{self.store}/events", ["id_str"])
        self.events.seed(
            create_literal_df(self.spark, [], f"{change_schema}, event_kind string")
        )

    def stream(self) -> DataFrame:
        return _select_visibility(
            as_versions(self.arrivals("strain_changes")), self.catalog.policy
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        affected_keys = (
            self.outcomes.append(batch_id, batch_df).select("id_str").distinct()
        )
        key_filter = KeyFilter(affected_keys, "id_str")
        history = self.land(
            self.outcomes.read(key_filter)
            .drop(BATCH)
            .unionByName(key_filter.pick(self.first))
            .distinct()
        )
        with_previous = OrderedGroups(history, ["id_str"], CHANGE_ORDER).scan(
            history, was_public=NearestNonNull("is_public")
        )
        transitions = with_previous.filter(
            F.isnotnull("change_id")
            & (F.col("is_public") != null_as_false("was_public"))
        )
        events = transitions.withColumn(
            "event_kind", F.when(F.col("is_public"), "published").otherwise("withdrawn")
        )
        self.events.upsert(batch_id, events, removed=affected_keys)

    def result(self) -> DataFrame:
        return self.events.read()
