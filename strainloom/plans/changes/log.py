"""Change log semantics and a persisted copy of `strains` maintained from the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom.operators.updates import get_latest_by_key
from strainloom.sources.batches import KeyedTable
from strainloom.sources.pruning import KeyFilter
from strainloom.sources.schemas import STRAIN_VALUES

# Changes are applied in event-time order, regardless of arrival time.
CHANGE_ORDER = ("changed_at", "change_id")


def is_deletion() -> Column:
    """Return a predicate matching deletes. Every other change kind upserts all of the strain's values."""
    return F.col("change_kind") == "D"


def as_versions(changes: DataFrame) -> DataFrame:
    """Convert each change to the resulting strain version. Deletes become tombstones with null values."""
    values = [
        F.expr(f"IF(is_deleted, NULL, {name})").alias(name) for name in STRAIN_VALUES
    ]
    return changes.withColumn("is_deleted", is_deletion()).select(
        "id_str", *values, *CHANGE_ORDER, "is_deleted"
    )


def as_initial_versions(strains: DataFrame) -> DataFrame:
    """Convert stored strains to the `as_versions` schema. Their null timestamps sort before every change."""
    return strains.selectExpr(
        "id_str",
        *STRAIN_VALUES,
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS change_id",
        "false AS is_deleted",
    )


def get_latest_versions(changes: DataFrame) -> DataFrame:
    """Return the latest version of each strain in a log or stream. Handles late and duplicate changes."""
    return get_latest_by_key(as_versions(changes), ["id_str"], CHANGE_ORDER)


class LatestStrainVersions:
    """Latest version of every strain. Tombstones are retained so an older change cannot restore a deleted strain."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = KeyedTable(spark, root, ["id_str"])

    def seed(self, strains: DataFrame) -> None:
        """Initialize the table from the stored strains, unless it is already seeded."""
        null_struct = F.when(F.lit(False), F.struct(*STRAIN_VALUES))
        self._table.seed(as_initial_versions(strains).withColumn("before", null_struct))

    def apply(self, batch_id: int, changes: DataFrame) -> DataFrame:
        """Upsert a batch of changes and return the applied versions, with their previous values in `before`."""
        stored = self._table.read(KeyFilter(changes, "id_str"), before=batch_id).select(
            "id_str",
            F.struct(*CHANGE_ORDER).alias("stored_order"),
            F.struct(*STRAIN_VALUES).alias("before"),
        )
        is_newer = F.isnull("stored_order") | (
            F.struct(*CHANGE_ORDER) > F.col("stored_order")
        )
        newer_versions = (
            get_latest_versions(changes).join(stored, "id_str", "left").filter(is_newer)
        )
        return self._table.upsert(batch_id, newer_versions.drop("stored_order"))
