"""Exact summaries by chromosome, gene and owner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom.functions.nulls import null_as_false
from strainloom.functions.text import clean_text
from strainloom.functions.visibility import is_publishable
from strainloom.operators.frames import (
    create_literal_df,
    top_n_per_group,
    total,
    union_all,
)
from strainloom.plans.feed.records import (
    AVAILABILITY_TABLES,
    CHAIN_TABLES,
    FEED_TABLES,
    combine_fields,
    select_strain_fields,
)
from strainloom.plans.protocols.reconcile import extract_protocol_keys
from strainloom.plans.selections import (
    get_distributable_forms,
    filter_publishable,
    join_catalog,
    join_mutation_chains,
)
from strainloom.sources.catalog import Catalog, Source, open_catalog
from strainloom.sources.workspace import materialize_in_small_partitions, materialize

CUBE_LETTERS = {"chromosome": "c", "mutation_type": "m", "strain_type": "s"}
FORM_COUNT_COLUMNS = {
    "L": "live_count",
    "E": "embryo_count",
    "S": "sperm_count",
    "O": "ovary_count",
    "C": "cell_count",
}


def feed_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Count feed records, strains and genes by chromosome, mutation type and strain type, with all subtotals.

    Rows are pre-aggregated per entity (strain or gene) and cube cell, then repartitioned by entity before the cube
    expansion. All cells of an entity are in the same partition, so the exploded rows are never shuffled.
    """
    catalog = open_catalog(spark, source)
    strains, *_ = catalog.require("strains", *CHAIN_TABLES)
    records = combine_fields(catalog, select_strain_fields(strains, catalog.policy))
    dimensions = list(CUBE_LETTERS)
    entity_cols = ["is_strain", "id"]
    unpivoted = records.selectExpr(
        *dimensions, "stack(2, true, id_str, false, id_gene) AS (is_strain, id)"
    )
    cells = (
        materialize_in_small_partitions(unpivoted, growth=2 ** len(dimensions))
        .groupBy(*dimensions, *entity_cols)
        .count()
    )
    cells = cells.repartition(*entity_cols)
    for dimension in dimensions:
        cells = cells.withColumn(dimension, F.explode(F.array(dimension, F.lit(None))))
    entity_counts = cells.groupBy(*dimensions, *entity_cols).agg(
        F.sum("count").alias("records")
    )
    default_total = create_literal_df(spark, [{"records": 0}], "records bigint")
    is_strain = F.col("is_strain")
    cube = (
        union_all([entity_counts, default_total])
        .groupBy(*dimensions)
        .agg(
            total(F.when(is_strain, F.col("records"))).alias("record_count"),
            F.count_if(is_strain).alias("strain_count"),
            F.count_if(~is_strain).alias("gene_count"),
        )
    )
    level = F.concat_ws(
        "",
        *(F.when(F.isnotnull(name), letter) for name, letter in CUBE_LETTERS.items()),
    )
    return materialize(
        cube.select(
            F.when(level == "", "total").otherwise(level).alias("cell_level"), "*"
        ),
        spark,
    )


def _get_gene_carriers(catalog: Catalog, strains: DataFrame) -> DataFrame:
    """Return distinct (gene, strain) pairs with the strain's columns."""
    genes = join_mutation_chains(catalog).select("mut_id", "id_gene")
    return join_catalog(catalog, strains, genes).drop("mut_id").distinct()


def gene_resource_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count each gene's alleles, strains and public strains, with public strains broken down by distributable form."""
    catalog = open_catalog(spark, source)
    catalog.require(*FEED_TABLES)
    form_flags = [
        F.bool_or(F.col("code") == code).alias(name)
        for code, name in FORM_COUNT_COLUMNS.items()
    ]
    forms = get_distributable_forms(catalog).groupBy("id_str").agg(*form_flags)
    strains = catalog["strains"].select(
        "id_str", is_publishable(catalog.policy).alias("is_public")
    )
    strain_counts = (
        _get_gene_carriers(catalog, strains.join(forms, "id_str", "left"))
        .groupBy("id_gene")
        .agg(
            F.count("*").alias("strain_count"),
            F.count_if("is_public").alias("public_count"),
            *(
                F.count_if(F.expr(f"is_public AND {name}")).alias(name)
                for name in FORM_COUNT_COLUMNS.values()
            ),
        )
    )
    allele_counts = (
        catalog["alleles"]
        .groupBy(F.col("gen_id_gene").alias("id_gene"))
        .agg(F.count("*").alias("allele_count"))
    )
    genes = catalog["genes"].select(
        "id_gene", clean_text("symbol").alias("gene_symbol")
    )
    return (
        genes.join(allele_counts, "id_gene", "left")
        .join(strain_counts, "id_gene", "left")
        .fillna(0)
    )


def top_genes_per_chromosome(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """Return the top genes per chromosome by published strain count, with their share of the chromosome total."""
    catalog = open_catalog(spark, source)
    strains, *_ = catalog.require("strains", *CHAIN_TABLES)
    carriers = _get_gene_carriers(
        catalog, filter_publishable(strains, catalog.policy).select("id_str")
    )
    strain_counts = (
        carriers.groupBy("id_gene")
        .agg(F.count("*").alias("strain_count"))
        .join(catalog["genes"], "id_gene")
    )
    genes = materialize(
        strain_counts.select(
            clean_text("chromosome").alias("chromosome"),
            "id_gene",
            "symbol",
            "strain_count",
        )
    )
    totals = genes.groupBy("chromosome").agg(
        F.sum("strain_count").alias("chromosome_total")
    )
    top_genes = top_n_per_group(
        genes, ["chromosome"], [F.desc("strain_count"), "id_gene"], limit, "gene_rank"
    )
    return top_genes.join(totals, "chromosome").select(
        "chromosome",
        "gene_rank",
        "id_gene",
        clean_text("symbol").alias("gene_symbol"),
        "strain_count",
        F.expr("strain_count / chromosome_total").alias("strain_share"),
    )


def owner_portfolio(spark: SparkSession, source: Source) -> DataFrame:
    """Count each owner's strains, including how many public strains have a protocol or lack a distributable form."""
    catalog = open_catalog(spark, source)
    people, strains, manifest, *_ = catalog.require(
        "people", "strains", "protocol_files", *AVAILABILITY_TABLES
    )
    protocols = extract_protocol_keys(manifest).selectExpr(
        "id_str", "true AS has_protocol"
    )
    forms = get_distributable_forms(catalog).selectExpr("id_str", "true AS has_form")
    flags = [F.bool_or(name).alias(name) for name in ("has_protocol", "has_form")]
    resources = union_all([protocols, forms]).groupBy("id_str").agg(*flags)
    is_public = F.col("is_public")
    counts = (
        strains.select(
            "id_str",
            F.col("per_id_per").alias("id_per"),
            is_publishable(catalog.policy).alias("is_public"),
        )
        .join(resources, "id_str", "left")
        .groupBy("id_per")
        .agg(
            F.count("*").alias("strain_count"),
            F.count_if(is_public).alias("public_count"),
            F.count_if(is_public & null_as_false("has_protocol")).alias(
                "with_protocol"
            ),
            F.count_if(is_public & ~null_as_false("has_form")).alias("without_form"),
        )
    )
    owners = people.join(counts, "id_per", "left").fillna(0)
    return owners.withColumn(
        "protocol_share", F.try_divide("with_protocol", "public_count")
    )
