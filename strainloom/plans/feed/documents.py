"""Build nested strain documents for a catalogue site or a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom.functions.codes import recode_availability
from strainloom.operators.joins import join_skewed
from strainloom.plans.feed.records import FEED_TABLES, select_strain_fields
from strainloom.plans.selections import (
    get_strain_allele_pairs,
    get_cleaned_table,
    get_distributable_forms,
)
from strainloom.sources.catalog import Source, open_catalog
from strainloom.sources.tables import write_table
from strainloom.sources.workspace import scratch_path


def strain_documents(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write one JSON line per publishable strain, with its alleles and forms, then read back and return the output.

    Links are deduplicated before aggregation, so each collected list holds only the entries in the final document.
    """
    catalog = open_catalog(spark, source)
    catalog.require(*FEED_TABLES)
    strains = select_strain_fields(catalog["strains"], catalog.policy)

    genes = get_cleaned_table(catalog, "genes").selectExpr(
        "id_gene AS gen_id_gene", "symbol AS gene_symbol", "chromosome"
    )
    alleles = (
        get_cleaned_table(catalog, "alleles")
        .join(genes, "gen_id_gene", "left")
        .fillna("")
    )
    alleles = alleles.selectExpr(
        "id_allel",
        "struct(id_allel, alls_form AS allele_symbol, gene_symbol, chromosome) AS allele",
    )
    strain_alleles = join_skewed(
        get_strain_allele_pairs(catalog, strains, catalog["alleles"]),
        alleles,
        "id_allel",
    )
    allele_lists = strain_alleles.groupBy("id_str").agg(
        F.sort_array(F.collect_list("allele")).alias("alleles")
    )
    forms = F.sort_array(F.collect_set(recode_availability("code")))
    form_lists = (
        get_distributable_forms(catalog).groupBy("id_str").agg(forms.alias("forms"))
    )

    documents = strains.join(allele_lists, "id_str", "left").join(
        form_lists, "id_str", "left"
    )
    array_columns = [
        F.coalesce(name, F.array()).alias(name) for name in ("alleles", "forms")
    ]
    documents = documents.select("id_str", "strain_id", "designation", *array_columns)
    return write_table(
        documents, target or scratch_path(spark, "strain-documents"), "json"
    )
