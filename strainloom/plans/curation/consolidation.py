"""Deduplicate genes, alleles, mutations and strain links in a single reversible version.

Merges cascade: merging two alleles can create duplicate mutations, and merging those can create duplicate strain links.
Tables are therefore processed in dependency order, so a single run removes all duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom.functions import quoted
from strainloom.functions.text import clean_text
from strainloom.operators.frames import union_all
from strainloom.operators.joins import join_skewed
from strainloom.operators.skew import find_hot_keys, join_salted
from strainloom.plans.changes.patch import CHANGES_FOLDER, Patch
from strainloom.plans.curation.alleles import parse_accession_number, find_copies
from strainloom.sources.catalog import Catalog, Source, open_catalog
from strainloom.sources.schemas import PRIMARY_KEYS
from strainloom.sources.tables import VersionStore
from strainloom.sources.workspace import materialize, scratch_path, scratch_scope

CONSOLIDATED_TABLES = ("genes", "alleles", "mutations", "mutations_strains")


def _find_duplicate_rows(
    df: DataFrame, key: str, dedup_key: Column, is_preferred: Column
) -> DataFrame:
    """Map each duplicate to its survivor (`merged_into`): the oldest preferred row per `dedup_key`, else the oldest."""
    keyed = df.select(
        key,
        dedup_key.alias("identity"),
        F.when(is_preferred, F.col(key)).alias("preferred"),
    )
    keyed = materialize(keyed).filter("identity IS NOT NULL")
    survivor_key = F.coalesce(F.min("preferred"), F.min(key)).alias("merged_into")
    survivors = (
        keyed.groupBy("identity")
        .agg(survivor_key, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = join_salted(
        keyed, survivors, "identity", find_hot_keys(keyed, "identity"), key
    )
    return duplicates.filter(F.col(key) != F.col("merged_into"))


def gene_copies(catalog: Catalog) -> DataFrame:
    """Find duplicate genes by accession number and cleaned, non-empty symbol, preferring survivors with a chromosome."""
    dedup_key = F.concat(
        parse_accession_number("mgi_ref"),
        F.lit(" "),
        F.nullif(clean_text("symbol"), F.lit("")),
    )
    return _find_duplicate_rows(
        catalog["genes"], "id_gene", dedup_key, clean_text("chromosome") != ""
    )


def mutation_copies(catalog: Catalog) -> DataFrame:
    """Find duplicate mutations by allele and cleaned type and subtype. These produce identical feed records."""
    dedup_key = F.struct(
        "alls_id_allel",
        *(clean_text(name).alias(name) for name in ("main_type", "sub_type")),
    )
    return _find_duplicate_rows(
        catalog["mutations"],
        "id",
        F.when(F.isnotnull("alls_id_allel"), dedup_key),
        F.lit(True),
    )


# Each step is (table to deduplicate, duplicate finder, referencing table, foreign key column).
MERGE_STEPS = (
    ("genes", gene_copies, "alleles", "gen_id_gene"),
    ("alleles", find_copies, "mutations", "alls_id_allel"),
    ("mutations", mutation_copies, "mutations_strains", "mut_id"),
)


def _remap_foreign_key(
    catalog: Catalog, table: str, foreign_key: str, duplicates: DataFrame
) -> DataFrame:
    df = catalog.whole(table)
    key_mapping = duplicates.toDF(foreign_key, "_kept")
    salt_column = PRIMARY_KEYS.get(table, "str_id_str")
    joined = join_salted(
        df,
        key_mapping,
        foreign_key,
        catalog.hot_keys(table, foreign_key),
        salt_column,
        "left",
    )
    return joined.withColumn(foreign_key, F.coalesce("_kept", foreign_key)).select(
        *map(quoted, df.columns)
    )


def consolidate(catalog: Catalog) -> tuple[Catalog, DataFrame]:
    """Run all merge steps, drop exact duplicate links, and return the resulting catalogue and the merge log."""
    catalog.require(*CONSOLIDATED_TABLES)
    merge_logs = []
    for table, find_duplicates, child_table, foreign_key in MERGE_STEPS:
        key = PRIMARY_KEYS[table]
        duplicates = materialize(
            find_duplicates(catalog).select(
                F.col(key).alias("removed_key"), "merged_into"
            )
        )
        ref_counts = (
            catalog[child_table]
            .groupBy(F.col(foreign_key).alias("removed_key"))
            .agg(F.count("*").alias("repointed"))
        )
        merge_logs.append(
            duplicates.join(ref_counts, "removed_key", "left").select(
                F.lit(table).alias("table_name"), "*"
            )
        )
        deduplicated = join_skewed(
            catalog.whole(table), duplicates.toDF(key, "_kept"), key, "left_anti"
        )
        remapped = materialize(
            _remap_foreign_key(catalog, child_table, foreign_key, duplicates)
        )
        catalog = catalog.replacing(**{table: deduplicated, child_table: remapped})
    links = catalog.whole("mutations_strains").distinct()
    return catalog.replacing(mutations_strains=links), union_all(merge_logs).fillna(
        0, "repointed"
    )


def consolidate_catalog(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Deduplicate genes, alleles, mutations and links, and return each merge with its `repointed` reference count.

    The four tables, the merge log and a patch of all changed rows are committed atomically as the next version under
    `target`. Overlay the source with that version to use it downstream, or pass it to `undo_changes` to roll it back.
    """
    catalog = open_catalog(spark, source)
    store = VersionStore(spark, target or scratch_path(spark, "consolidated"))
    with scratch_scope(spark), store.adding() as staged:
        merged, merge_log = consolidate(catalog)
        staged.write(
            merges=merge_log,
            **{table: merged.whole(table) for table in CONSOLIDATED_TABLES},
        )
        patch = Patch.between(
            catalog, open_catalog(spark, staged.folder), CONSOLIDATED_TABLES
        )
        patch.save(f"{staged.folder}/{CHANGES_FOLDER}")
    return spark.read.parquet(f"{staged.path}/merges.parquet")
