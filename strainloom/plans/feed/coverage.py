"""Report why strains are excluded from the feed and which are about to be withdrawn from the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom.functions.lines import first_field, is_record
from strainloom.functions.nulls import null_as_false
from strainloom.functions.text import clean_text
from strainloom.functions.visibility import (
    has_public_access,
    is_archived,
    is_arriving,
    is_publishable,
)
from strainloom.plans.archive.snapshots import filter_latest_export
from strainloom.plans.feed.records import CHAIN_TABLES
from strainloom.plans.selections import get_mutation_links
from strainloom.sources.catalog import Catalog, Source, open_catalog


def _strains_with_link_counts(catalog: Catalog) -> DataFrame:
    """Return each strain with its total link count and how many links resolve to a mutation, an allele and a gene."""
    strains, _, mutations, alleles, genes = catalog.require("strains", *CHAIN_TABLES)
    alleles = alleles.join(
        genes.select("id_gene"), F.expr("gen_id_gene = id_gene"), "left"
    )
    mutations = mutations.join(alleles, F.expr("alls_id_allel = id_allel"), "left")
    links = get_mutation_links(catalog).join(mutations, F.expr("mut_id = id"), "left")
    count_columns = {
        "link_count": "*",
        "mutation_count": "id",
        "allele_count": "id_allel",
        "complete_count": "id_gene",
    }
    counts = links.groupBy("id_str").agg(
        *(F.count(column).alias(name) for name, column in count_columns.items())
    )
    return strains.join(counts, "id_str", "left").fillna(0, list(count_columns))


def feed_exclusion_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first feed condition that each strain fails, or `listed` if it passes all of them."""
    catalog = open_catalog(spark, source)
    reason = (
        F.when(~null_as_false(has_public_access(catalog.policy)), "access")
        .when(
            ~null_as_false(is_archived(catalog.policy) | is_arriving(catalog.policy)),
            "status",
        )
        .when(~null_as_false(is_publishable(catalog.policy)), "name")
        .when(F.col("link_count") == 0, "no_link")
        .when(F.col("mutation_count") == 0, "no_mutation")
        .when(F.col("allele_count") == 0, "no_allele")
        .when(F.col("complete_count") == 0, "no_gene")
        .otherwise("listed")
    )
    strains = _strains_with_link_counts(catalog)
    return strains.select(
        "id_str", reason.alias("reason"), "link_count", "complete_count"
    )


def registry_withdrawals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the strain IDs in the latest archived export that the current feed would drop, with the reason."""
    catalog = open_catalog(spark, source)
    archived = (
        filter_latest_export(catalog["feed_archive"])
        .filter(is_record("line_text"))
        .groupBy(first_field("line_text").alias("strain_id"))
        .agg(F.count("*").alias("archived_records"))
        .filter("strain_id <> ''")
    )
    is_public = null_as_false(is_publishable(catalog.policy))
    current = (
        _strains_with_link_counts(catalog)
        .groupBy(clean_text("public_id").alias("strain_id"))
        .agg(
            F.bool_or(is_public).alias("is_public"),
            F.bool_or(is_public & (F.col("complete_count") > 0)).alias("is_listed"),
        )
    )
    reason = (
        F.when(F.col("is_public").isNull(), "unknown_id")
        .when(F.col("is_public"), "incomplete_chain")
        .otherwise("not_publishable")
    )
    dropped = archived.join(current, "strain_id", "left").filter(
        ~null_as_false("is_listed")
    )
    return dropped.select("strain_id", reason.alias("reason"), "archived_records")
