"""Merge the change log into the `strains` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom.functions.nulls import null_as_false
from strainloom.operators.frames import union_all
from strainloom.operators.joins import bloom_filter_join
from strainloom.operators.updates import get_latest_by_key, update_by_key
from strainloom.plans.changes.log import CHANGE_ORDER, is_deletion, get_latest_versions
from strainloom.sources.catalog import Source, open_catalog
from strainloom.sources.schemas import STRAIN_VALUES
from strainloom.sources.tables import write_updated_table
from strainloom.sources.workspace import materialize, scratch_path


def merge_changes(strains: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into `strains` and add `last_change_id`. Columns not in the log keep their values.

    Strains ruled out by the Bloom filter bypass the join and are not shuffled.
    """
    latest = get_latest_versions(changes).select("id_str", F.struct("*").alias("_new"))
    values = {
        name: F.expr(f"IF(_new IS NULL, {name}, _new.{name})") for name in STRAIN_VALUES
    }
    candidates, unaffected = (
        bloom_filter_join(strains, changes, "id_str", how)
        for how in ("left_semi", "left_anti")
    )
    merged = candidates.join(latest, "id_str", "full").filter(
        ~null_as_false("_new.is_deleted")
    )
    return union_all(
        [
            merged.withColumns(
                values | {"last_change_id": F.col("_new.change_id")}
            ).drop("_new"),
            unaffected,
        ]
    )


def merge_strain_changes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply the log's inserts, updates and deletes to `strains` and save the table as a new version."""
    catalog = open_catalog(spark, source)
    merged = merge_changes(catalog.whole("strains"), catalog["strain_changes"])
    saved = write_updated_table(merged, target or scratch_path(spark, "strains"))
    return saved.select("id_str", *STRAIN_VALUES, "genotype_file", "last_change_id")


def get_status_corrections(changes: DataFrame) -> DataFrame:
    """Return the latest logged `str_status` and its `change_id` for each public ID."""
    updates = changes.filter(~is_deletion() & F.isnotnull("public_id")).select(
        "public_id", "str_status", *CHANGE_ORDER
    )
    return get_latest_by_key(updates, ["public_id"], CHANGE_ORDER).drop("changed_at")


def update_status_by_public_id(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update statuses by public ID, without inserting or deleting strains, and save a new version."""
    catalog = open_catalog(spark, source)
    strains, changes = catalog.require("strains", "strain_changes")
    corrections = materialize(get_status_corrections(changes))
    full_table = update_by_key(
        catalog.whole("strains"),
        corrections.drop("change_id"),
        "public_id",
        hot_keys=True,
    )
    write_updated_table(full_table, target or scratch_path(spark, "strains"))
    stored = strains.withColumn("stored_status", F.col("str_status"))
    updated = update_by_key(stored, corrections, "public_id", hot_keys=True)
    return updated.selectExpr(
        "id_str",
        "public_id",
        "str_status",
        "change_id",
        "str_status IS DISTINCT FROM stored_status AS is_changed",
    )
