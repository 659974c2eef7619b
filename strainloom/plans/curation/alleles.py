"""Deduplicate alleles so that all strains carrying the same allele belong to one link group."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom import rules
from strainloom.functions.text import clean_text
from strainloom.operators.frames import union_all
from strainloom.operators.skew import find_hot_keys, join_salted
from strainloom.plans.selections import nullify_dangling_references
from strainloom.sources.catalog import Catalog, Source, open_catalog
from strainloom.sources.tables import VersionStore
from strainloom.sources.workspace import materialize, scratch_path

MERGE_TABLES = ("alleles", "genes", "mutations")


def parse_accession_number(column: str) -> Column:
    """Clean an accession and strip its prefixes (case-insensitive) and leading zeros; null unless only digits remain."""
    pattern = rf"\A(?i:{re.escape(rules.ACCESSION_PREFIX)})*+0*+([0-9]++)\z"
    return F.nullif(F.regexp_extract(clean_text(column), pattern, 1), F.lit(""))


def find_copies(catalog: Catalog) -> DataFrame:
    """Return the duplicate alleles to remove, each with its survivor (`merged_into`) and the valid gene IDs of both.

    Duplicates share an `accession` number and a cleaned, non-empty `symbol`. The survivor is the oldest allele that has
    a gene, falling back to the oldest overall, so that no mutation drops out of the feed.
    """
    dedup_key = F.concat(
        parse_accession_number("mgi_ref"),
        F.lit(" "),
        F.nullif(clean_text("alls_form"), F.lit("")),
    )
    alleles = catalog["alleles"].select(
        "id_allel", "gen_id_gene", dedup_key.alias("identity")
    )
    alleles = materialize(
        nullify_dangling_references(catalog, alleles, "gen_id_gene")
    ).filter("identity IS NOT NULL")
    id_with_gene = F.when(F.isnotnull("gen_id_gene"), F.col("id_allel"))
    survivors = alleles.groupBy("identity").agg(
        F.coalesce(F.min(id_with_gene), F.min("id_allel")).alias("merged_into"),
        F.min_by("gen_id_gene", id_with_gene).alias("kept_gene"),
        F.count("*").alias("copies"),
    )
    duplicates = join_salted(
        alleles,
        survivors.filter("copies > 1"),
        "identity",
        find_hot_keys(alleles, "identity"),
        "id_allel",
    )
    accession, symbol = (F.split("identity", " ", 2)[index] for index in range(2))
    return duplicates.filter("id_allel <> merged_into").select(
        "id_allel",
        "merged_into",
        accession.alias("accession"),
        symbol.alias("symbol"),
        "gen_id_gene",
        "kept_gene",
    )


def build_merged_tables(catalog: Catalog) -> dict[str, DataFrame]:
    """Build the deduplicated `alleles`, all `mutations` with `merged_from`, and a `merge_log` of removed alleles."""
    catalog.require(*MERGE_TABLES)
    duplicates = materialize(find_copies(catalog).select("id_allel", "merged_into"))
    alleles = catalog.whole("alleles")
    key_mapping = duplicates.toDF("alls_id_allel", "_kept")
    hot_keys = catalog.hot_keys("mutations", "alls_id_allel")
    mutations = join_salted(
        catalog.whole("mutations"), key_mapping, "alls_id_allel", hot_keys, "id", "left"
    )
    remapped_columns = {
        "alls_id_allel": F.coalesce("_kept", "alls_id_allel"),
        "merged_from": F.when(F.isnotnull("_kept"), F.col("alls_id_allel")),
    }
    return {
        "alleles": alleles.join(
            duplicates.toDF("_removed", "_kept"),
            F.expr("id_allel = _removed"),
            "left_anti",
        ),
        "mutations": mutations.withColumns(remapped_columns).drop("_kept"),
        "merge_log": alleles.drop("merged_into").join(duplicates, "id_allel"),
    }


def merge_duplicate_alleles(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge duplicate alleles and return the saved mutations.

    The deduplicated alleles, remapped mutations and log of removed rows are committed atomically as the next version
    under `target`. To use the result downstream, overlay the source with that version.
    """
    tables = build_merged_tables(open_catalog(spark, source))
    with VersionStore(
        spark, target or scratch_path(spark, "merged-alleles")
    ).adding() as staged:
        staged.write(**tables)
    saved_mutations = open_catalog(spark, staged.path).whole("mutations")
    return saved_mutations.select(
        "id", "alls_id_allel", "main_type", "sub_type", "merged_from"
    )


def allele_merge_dry_run(spark: SparkSession, source: Source) -> DataFrame:
    """Report each allele a merge would remove, the number of mutations to remap, and whether their gene changes."""
    catalog = open_catalog(spark, source)
    *_, mutations = catalog.require(*MERGE_TABLES)
    counts = mutations.groupBy(F.col("alls_id_allel").alias("id_allel")).agg(
        F.count("*").alias("mutation_count")
    )
    duplicates = find_copies(catalog).withColumn(
        "changes_gene", F.expr("gen_id_gene IS DISTINCT FROM kept_gene")
    )
    return (
        duplicates.drop("gen_id_gene", "kept_gene")
        .join(counts, "id_allel", "left")
        .fillna(0, "mutation_count")
    )


def allele_merge_log(spark: SparkSession, target: str) -> DataFrame:
    """Return the full row of every allele removed by the merges under `target`, with `merged_into` and `version`."""
    if not (paths := VersionStore(spark, target).paths()):
        raise FileNotFoundError(f"no merge has been saved under {target}")
    return union_all(
        spark.read.parquet(f"{path}/merge_log.parquet").withColumn(
            "version", F.lit(path.rpartition("/")[2])
        )
        for path in paths
    )
