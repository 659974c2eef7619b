"""Reconcile each strain's protocol file name with the file listing, and build audit reports for curators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom import rules
from strainloom.functions.files import extract_file_key
from strainloom.functions.nulls import classify_change, null_as_false
from strainloom.operators.joins import join_skewed
from strainloom.operators.updates import get_latest_by_key, reset_columns, update_by_key
from strainloom.sources.catalog import Source, open_catalog
from strainloom.sources.folders import scan_file_manifest
from strainloom.sources.tables import write_updated_table
from strainloom.sources.workspace import scratch_path


def filter_file_names(
    listing: DataFrame, pattern: str = rules.PROTOCOL_NAME
) -> DataFrame:
    """Return the non-directory entries whose name matches `pattern`, including empty files."""
    return listing.filter(~F.col("is_dir") & F.col("file_name").rlike(pattern))


def extract_protocol_keys(
    listing: DataFrame, pattern: str = rules.PROTOCOL_NAME
) -> DataFrame:
    """Return the protocol files in a batch or streaming listing, with `id_str` parsed from the file name."""
    keyed_files = filter_file_names(listing, pattern).withColumn(
        "id_str", extract_file_key("file_name", pattern)
    )
    return keyed_files.filter("id_str IS NOT NULL")


def deduplicate_protocols(
    listing: DataFrame, pattern: str = rules.PROTOCOL_NAME
) -> DataFrame:
    """Keep the lexicographically greatest `genotype_file` per `id_str`, regardless of listing order."""
    file_names = extract_protocol_keys(listing, pattern).selectExpr(
        "id_str", "file_name AS genotype_file"
    )
    return get_latest_by_key(file_names, ["id_str"], ["genotype_file"])


def match_files(
    strains: DataFrame,
    listing: DataFrame,
    pattern: str = rules.PROTOCOL_NAME,
    is_bucketed: bool = False,
) -> DataFrame:
    """Return the strains with `genotype_file` rebuilt from the listing. Files with no matching strain are ignored.

    Strains bucketed by key use a shuffle hash join with the file names as the build side, to avoid sorting their links.
    """
    protocols = deduplicate_protocols(listing, pattern)
    protocols = protocols.hint("shuffle_hash") if is_bucketed else protocols
    return update_by_key(reset_columns(strains, ["genotype_file"]), protocols, "id_str")


def find_file_changes(strains: DataFrame, listing: DataFrame) -> DataFrame:
    """Return `id_str`, `old_file` and `new_file` for strains whose stored protocol is out of date."""
    stored = strains.select(
        "id_str", "genotype_file", F.col("genotype_file").alias("old_file")
    )
    matched = match_files(stored, listing).selectExpr(
        "id_str", "old_file", "genotype_file AS new_file"
    )
    return matched.filter("old_file IS DISTINCT FROM new_file")


def genotype_files(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    folder: str | None = None,
    pattern: str = rules.PROTOCOL_NAME,
    inventory: str | None = None,
) -> DataFrame:
    """Rebuild every strain's protocol file name and save the table as a new version.

    File names are listed from `folder` if given (using the storage `inventory`, if any), and otherwise from the
    `protocol_files` table.
    """
    catalog = open_catalog(spark, source)
    listing = (
        scan_file_manifest(spark, folder, inventory)
        if folder
        else catalog["protocol_files"]
    )
    updated_strains = match_files(catalog.whole("strains"), listing, pattern)
    saved_strains = write_updated_table(
        updated_strains, target or scratch_path(spark, "strains")
    )
    return saved_strains.select("id_str", "public_id", "genotype_file")


def scan_protocol_folder(
    spark: SparkSession, folder: str, inventory: str | None = None
) -> DataFrame:
    """List a folder's files non-recursively, parsing the strain key from protocol file names. No file is opened."""
    files = scan_file_manifest(spark, folder, inventory).filter("NOT is_dir")
    return files.select(
        "file_name",
        F.expr("size_bytes = 0").alias("is_empty"),
        extract_file_key("file_name").alias("id_str"),
    )


def genotype_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each protocol folder entry as attached, superseded, orphan, misnamed, folder or other."""
    listing, strains = open_catalog(spark, source).require("protocol_files", "strains")
    attached_files = deduplicate_protocols(listing).join(strains, "id_str", "left_semi")
    attached_files = attached_files.selectExpr(
        "id_str AS file_key", "id_str", "genotype_file AS attached_file"
    )
    entries = listing.withColumn(
        "file_key", F.when(~F.col("is_dir"), extract_file_key("file_name"))
    )
    file_name = F.col("file_name")
    outcome = (
        F.when(F.col("is_dir"), "folder")
        .when(file_name == F.col("attached_file"), "attached")
        .when(F.col("attached_file").isNotNull(), "superseded")
        .when(file_name.rlike(rules.PROTOCOL_NAME), "orphan")
        .when(file_name.rlike("(?i)_geno"), "misnamed")
        .otherwise("other")
    )
    return join_skewed(entries, attached_files, "file_key", "left").select(
        "file_name",
        outcome.alias("outcome"),
        "id_str",
        "attached_file",
        F.expr("size_bytes = 0").alias("is_empty"),
    )


def genotype_file_dry_run(spark: SparkSession, source: Source) -> DataFrame:
    """Report the strains that reconciliation would change, and whether their old file is still in the folder."""
    listing, strains = open_catalog(spark, source).require("protocol_files", "strains")
    listed_files = listing.filter("NOT is_dir").selectExpr(
        "file_name AS old_file", "true AS is_listed"
    )
    changes = join_skewed(
        find_file_changes(strains, listing), listed_files, "old_file", "left"
    )
    return changes.select(
        "id_str",
        "old_file",
        "new_file",
        classify_change("old_file", "new_file").alias("effect"),
        null_as_false("is_listed").alias("old_file_listed"),
    )
