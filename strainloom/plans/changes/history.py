"""Strain status history and transition times, derived from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom.functions.text import fill_nulls
from strainloom.functions.times import SECOND, elapsed
from strainloom.operators.ordered import NearestNonNull, OrderedGroups, RunningSum
from strainloom.plans.changes.log import (
    CHANGE_ORDER,
    as_versions,
    as_initial_versions,
    is_deletion,
)
from strainloom.sources.catalog import Source, open_catalog
from strainloom.sources.tables import write_table
from strainloom.sources.workspace import materialize, scratch_path

DELETED_STATUS = "(deleted)"


def find_run_starts(
    groups: OrderedGroups, entries: DataFrame, state_column: str
) -> DataFrame:
    """Return entries whose non-null `state_column` differs from the preceding value, which is added as `previous`."""
    return groups.scan(entries, previous=NearestNonNull(state_column)).filter(
        f"previous IS DISTINCT FROM {state_column}"
    )


def strain_status_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each strain's access and status for point-in-time queries."""
    strains, changes = open_catalog(spark, source).require("strains", "strain_changes")
    columns = [
        "id_str",
        *CHANGE_ORDER,
        "struct(is_deleted, str_access, str_status) AS standing",
    ]
    initial_versions = as_initial_versions(strains).selectExpr(columns)
    log_versions = as_versions(changes).selectExpr(columns)
    by_strain = OrderedGroups(changes, ["id_str"], CHANGE_ORDER)
    run_starts = find_run_starts(
        by_strain, initial_versions.unionByName(log_versions.distinct()), "standing"
    )
    exists = ~F.col("standing.is_deleted")
    periods = by_strain.scan(
        run_starts,
        earlier=RunningSum(exists.cast("long")),
        valid_to=NearestNonNull("changed_at", after=True),
    )
    history = periods.filter(exists).selectExpr(
        "id_str",
        "earlier + 1 AS version_no",
        "standing.str_access",
        "standing.str_status",
        "changed_at AS valid_from",
        "valid_to",
    )
    return write_table(history, target or scratch_path(spark, "status-history"))


def _get_status_transitions(changes: DataFrame) -> DataFrame:
    """Return one row per status transition: `from_status`, `to_status` and the `seconds` spent in `from_status`."""
    status = F.when(is_deletion(), DELETED_STATUS).otherwise(
        F.upper(fill_nulls("str_status"))
    )
    entries = changes.select(
        "id_str", *CHANGE_ORDER, status.alias("to_status")
    ).distinct()
    by_strain = OrderedGroups(changes, ["id_str"], CHANGE_ORDER)
    run_starts = by_strain.scan(
        find_run_starts(by_strain, entries, "to_status"),
        since=NearestNonNull("changed_at"),
    )
    return run_starts.filter("previous IS NOT NULL").select(
        F.col("previous").alias("from_status"),
        "to_status",
        elapsed("since", "changed_at", SECOND).alias("seconds"),
    )


def status_transition_times(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the time spent in a status before each transition, to identify archiving bottlenecks.

    Percentiles are exact and are computed from a cumulative count over the distinct durations.
    """
    transition_keys = ["from_status", "to_status"]
    transitions = _get_status_transitions(open_catalog(spark, source)["strain_changes"])
    durations = materialize(transitions.groupBy(*transition_keys, "seconds").count())
    ranked = OrderedGroups(durations, transition_keys, ["seconds"]).scan(
        durations, shorter=RunningSum("count"), longer=RunningSum("count", after=True)
    )
    cumulative_count = F.col("shorter") + F.col("count")
    total_count = cumulative_count + F.col("longer")
    total_seconds = F.sum(
        F.col("seconds").cast("decimal(19, 0)") * F.col("count")
    ).cast("double")
    return ranked.groupBy(*transition_keys).agg(
        F.sum("count").alias("transition_count"),
        F.min(F.when(2 * cumulative_count >= total_count, F.col("seconds"))).alias(
            "median_seconds"
        ),
        F.min(F.when(10 * cumulative_count >= 9 * total_count, F.col("seconds"))).alias(
            "p90_seconds"
        ),
        (total_seconds / F.sum("count")).alias("mean_seconds"),
    )
