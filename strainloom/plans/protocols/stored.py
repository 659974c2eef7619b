"""Incremental updates of the protocol file names in a stored strains table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom.plans.protocols.reconcile import find_file_changes
from strainloom.sources.batches import KeyedTable
from strainloom.sources.catalog import Source, open_catalog
from strainloom.sources.folders import scan_file_manifest
from strainloom.sources.workspace import materialize, scratch_path


def update_stored_protocols(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    folder: str | None = None,
    inventory: str | None = None,
) -> DataFrame:
    """Reconcile a stored copy of the strains with the protocol files, and return the updated rows with all columns.

    The first run seeds the store from the source. Each run compares two narrow columns with the file manifest, then
    reads and writes only the strains whose file name changed, skipping the large link text of all other rows. The
    manifest is built from `folder` and the optional `inventory`, and defaults to the `protocol_files` table.
    """
    catalog = open_catalog(spark, source)
    manifest = (
        scan_file_manifest(spark, folder, inventory)
        if folder
        else catalog["protocol_files"]
    )
    strains = KeyedTable(
        spark, store or scratch_path(spark, "stored-strains"), ["id_str"]
    )
    strains.seed(catalog.whole("strains"))
    updates = find_file_changes(strains.read(), manifest).select(
        "id_str", F.col("new_file").alias("genotype_file")
    )
    return strains.update(strains.next_batch(), materialize(updates))
