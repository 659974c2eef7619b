"""Checks for foreign key violations, duplicate identifiers and missing links, which silently drop or mismatch rows."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom import rules
from strainloom.functions.text import ascii_upper, clean_text
from strainloom.operators.frames import create_literal_df, total, union_all
from strainloom.operators.joins import join_skewed
from strainloom.plans.selections import get_strain_allele_pairs, get_cleaned_table
from strainloom.sources.catalog import Catalog, Source, open_catalog
from strainloom.sources.schemas import CATALOG_TABLES, FOREIGN_KEYS, PRIMARY_KEYS
from strainloom.sources.tables import write_table
from strainloom.sources.workspace import (
    materialize_in_small_partitions,
    materialize,
    scratch_path,
)

# Entity -> (table, identifier column, identifier prefix, label column).
IDENTIFIERS = {
    "strain": ("strains", "public_id", rules.STRAIN_ID_PREFIX, "name"),
    "allele": ("alleles", "mgi_ref", rules.ACCESSION_PREFIX, "alls_form"),
    "gene": ("genes", "mgi_ref", rules.ACCESSION_PREFIX, "symbol"),
}

# Matches candidate allele symbols in a strain name: from the start, a space or a hyphen to the next space or slash.
# Symbols can contain hyphens, so matches may overlap. The minimum length avoids false positives.
MENTION_PATTERN = r"(?<![^ -])(?=([^ /]{5,}))"


def _label_columns(table: str, column: str) -> list[Column]:
    return [F.lit(table).alias("table_name"), F.lit(column).alias("column_name")]


def _find_foreign_key_violations(
    catalog: Catalog, table: str, column: str, parent: str
) -> DataFrame:
    parent_keys = catalog[parent].select(F.col(PRIMARY_KEYS[parent]).alias(column))
    return join_skewed(catalog[table], parent_keys, column, "left_anti").select(
        *_label_columns(table, column),
        F.when(F.isnull(column), "null").otherwise("dangling").alias("problem"),
        F.col(column).alias("parent_id"),
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row_json"),
    )


def _get_key_usage(catalog: Catalog, table: str, column: str, parent: str) -> DataFrame:
    child_keys = catalog[table].select(
        F.col(column).alias("key"), F.lit(True).alias("child")
    )
    parent_keys = catalog[parent].select(
        F.col(PRIMARY_KEYS[parent]).alias("key"), F.lit(True).alias("parent")
    )
    return union_all([child_keys, parent_keys]).select(
        *_label_columns(table, column), "*"
    )


def catalog_integrity_audit(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count the null and dangling values of each foreign key, and write their rows to a quarantine table."""
    catalog = open_catalog(spark, source)
    catalog.require(*CATALOG_TABLES)
    violations = union_all(
        _find_foreign_key_violations(catalog, *fk) for fk in FOREIGN_KEYS
    )
    write_table(violations, target or scratch_path(spark, "broken-keys"))

    group_cols = ["table_name", "column_name"]
    fk_labels = create_literal_df(
        spark,
        [dict(zip(group_cols, fk)) for fk in FOREIGN_KEYS],
        "table_name string, column_name string",
    )
    key_usage = materialize_in_small_partitions(
        union_all([*(_get_key_usage(catalog, *fk) for fk in FOREIGN_KEYS), fk_labels])
    )
    key_counts = key_usage.groupBy(*group_cols, "key").agg(
        F.count("child").alias("uses"), (F.count("parent") > 0).alias("exists")
    )
    ref_count = F.col("uses")
    parent_exists = F.col("exists")
    is_null = F.isnull("key")
    stats = key_counts.groupBy(*group_cols).agg(
        total(ref_count).alias("row_count"),
        total(F.when(is_null, ref_count)).alias("null_rows"),
        total(F.when(~is_null & ~parent_exists, ref_count)).alias("dangling_rows"),
        F.count_if(~is_null & ~parent_exists).alias("dangling_ids"),
        F.count_if(parent_exists & (ref_count == 0)).alias("unused_parents"),
        F.max(F.when(parent_exists, ref_count).otherwise(0)).alias(
            "max_rows_per_parent"
        ),
    )
    return materialize(stats, spark)


def identifier_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate public IDs and accessions, ignoring case, prefixes and padding."""
    catalog = open_catalog(spark, source)
    catalog.require("strains", "alleles", "genes")
    normalized_ids = union_all(
        get_cleaned_table(catalog, table).select(
            F.lit(entity).alias("entity"),
            F.regexp_replace(
                ascii_upper(id_col), rf"\A(?:{re.escape(prefix)})*+0*", ""
            ).alias("identifier"),
            F.col(PRIMARY_KEYS[table]).alias("key"),
            F.col(label_col).alias("label"),
        )
        for entity, (table, id_col, prefix, label_col) in IDENTIFIERS.items()
    )
    id_stats = normalized_ids.groupBy("entity", "identifier").agg(
        F.count_if(F.col("identifier") != "").alias("row_count"),
        F.min("key").alias("first_id"),
        F.max("key").alias("last_id"),
        F.count_distinct(F.nullif("label", F.lit(""))).alias("label_count"),
    )
    return id_stats.filter("row_count > 1")


def suggest_allele_links(spark: SparkSession, source: Source) -> DataFrame:
    """Find alleles mentioned in a strain's name but not linked to that strain. Ambiguous symbols are excluded.

    Names are tokenized into a few candidate symbols so that the search can use an equi-join.
    """
    catalog = open_catalog(spark, source)
    strains, alleles, *_ = catalog.require(
        "strains", "alleles", "mutations", "mutations_strains"
    )
    unique_symbols = (
        alleles.groupBy(clean_text("alls_form").alias("allele_symbol"))
        .agg(F.min("id_allel").alias("id_allel"), F.count("*").alias("holders"))
        .filter("holders = 1")
    )
    candidate_symbols = F.array_distinct(
        F.regexp_extract_all(clean_text("name"), F.lit(MENTION_PATTERN), 1)
    )
    mentions = strains.select(
        "id_str", F.explode(candidate_symbols).alias("allele_symbol")
    )
    existing_links = get_strain_allele_pairs(catalog, strains, alleles)
    allele_counts = existing_links.groupBy("id_str").agg(
        F.count("*").alias("carried_count")
    )
    missing_links = join_skewed(mentions, unique_symbols, "allele_symbol").join(
        existing_links, ["id_str", "id_allel"], "left_anti"
    )
    return missing_links.join(allele_counts, "id_str", "left").select(
        "id_str",
        "id_allel",
        "allele_symbol",
        F.coalesce("carried_count", F.lit(0)).alias("carried_count"),
    )
