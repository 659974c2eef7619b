"""Individual steps of the protocol file reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strainloom.functions.files import extract_file_key
from strainloom.operators.updates import update_by_key
from strainloom.plans.protocols.reconcile import (
    deduplicate_protocols,
    filter_file_names,
    match_files,
)
from strainloom.sources.catalog import Source, open_catalog
from strainloom.sources.tables import write_updated_table
from strainloom.sources.workspace import scratch_path


def get_protocol_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Return the manifest entries that match the protocol file name pattern."""
    return filter_file_names(open_catalog(spark, source)["protocol_files"]).select(
        "file_name", "size_bytes"
    )


def get_entry_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the strain key, if any, from each file name in the manifest."""
    manifest = open_catalog(spark, source)["protocol_files"]
    return manifest.select("file_name", extract_file_key("file_name").alias("id_str"))


def get_selected_protocols(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the protocol files to one per strain key, whether or not the strain exists."""
    return deduplicate_protocols(open_catalog(spark, source)["protocol_files"])


def get_matched_strains(spark: SparkSession, source: Source) -> DataFrame:
    """Return every strain with the protocol file name that reconciliation would store."""
    matched = match_files(
        *open_catalog(spark, source).require("strains", "protocol_files")
    )
    return matched.select("id_str", "genotype_file")


def get_strain_protocols_with_fallback(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Return each strain's protocol file, falling back to the stored name to support partial manifests."""
    strains, manifest = open_catalog(spark, source).require("strains", "protocol_files")
    return update_by_key(strains, deduplicate_protocols(manifest), "id_str").select(
        "id_str", "genotype_file"
    )


def get_saved_strains(spark: SparkSession, source: Source) -> DataFrame:
    """Write the reconciled strains to a scratch path and return all columns, to verify that nothing else changes."""
    catalog = open_catalog(spark, source)
    matched = match_files(catalog.whole("strains"), catalog["protocol_files"])
    return write_updated_table(matched, scratch_path(spark, "strains"))
