"""Intermediate steps of the feed pipeline, for tracing the lineage of a published value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom.functions import codes
from strainloom.functions.lines import format_feed_line, is_record
from strainloom.operators.ordered import add_row_numbers
from strainloom.plans import selections
from strainloom.plans.feed.availability import attach_state, compute_strain_states
from strainloom.plans.feed.export import write_feed
from strainloom.plans.feed.records import (
    SOURCE_KEYS,
    combine_fields,
    build_feed_records,
    project_feed,
    select_strain_fields,
)
from strainloom.sources.catalog import Source, open_catalog
from strainloom.sources.text_files import read_lines
from strainloom.sources.workspace import scratch_path


def get_stored_strains(spark: SparkSession, source: Source) -> DataFrame:
    """Return the strains table as the jobs read it, after schema validation."""
    return open_catalog(spark, source)["strains"]


def get_publishable_strains(spark: SparkSession, source: Source) -> DataFrame:
    """Return the strains eligible for the registry, with the columns that determine eligibility."""
    catalog = open_catalog(spark, source)
    strains = selections.filter_publishable(catalog["strains"], catalog.policy)
    return strains.select("id_str", "public_id", "name", "str_access", "str_status")


def get_complete_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Return the join keys of every complete strain-mutation-allele-gene chain, including non-public strains."""
    catalog = open_catalog(spark, source)
    chains = selections.join_catalog(
        catalog, catalog["strains"], selections.join_mutation_chains(catalog)
    )
    return chains.select("id_str", "mut_id", "id_allel", "id_gene")


def get_source_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Return the thirteen raw source fields of each feed record, before cleaning."""
    catalog = open_catalog(spark, source)
    strains = selections.filter_publishable(catalog["strains"], catalog.policy)
    strains = strains.select("id_str", "public_id", "name", "str_type")
    records = selections.join_catalog(
        catalog, strains, selections.join_mutation_chains(catalog)
    )
    return records.drop("mut_id", "id_allel", "id_gene")


def get_availability_forms(spark: SparkSession, source: Source) -> DataFrame:
    """Return each strain's availability forms and their codes."""
    return selections.join_availability(open_catalog(spark, source))


def get_orderable_forms(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distributable availability forms."""
    return selections.get_distributable_forms(open_catalog(spark, source)).drop(
        "to_distr"
    )


def get_translated_forms(spark: SparkSession, source: Source) -> DataFrame:
    """Return the orderable forms with their registry code, which is null for unmapped forms."""
    return get_orderable_forms(spark, source).withColumn(
        "registry_code", codes.recode_availability("code")
    )


def get_recorded_states(spark: SparkSession, source: Source) -> DataFrame:
    """Return the state of each strain key with an orderable form, before and after applying the default."""
    states = compute_strain_states(open_catalog(spark, source))
    return states.select(
        "id_str",
        F.col("state").alias("recorded_state"),
        codes.default_state("state").alias("state"),
    )


def get_published_states(spark: SparkSession, source: Source) -> DataFrame:
    """Return the availability state used in each publishable strain's feed records."""
    catalog = open_catalog(spark, source)
    strains = attach_state(
        select_strain_fields(catalog["strains"], catalog.policy),
        compute_strain_states(catalog),
    )
    return strains.select("id_str", "strain_id", "state")


def get_translated_mutations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each mutation's cleaned type and subtype, with the registry type they map to."""
    mutations = selections.get_cleaned_table(
        open_catalog(spark, source), "mutations"
    ).drop("alls_id_allel")
    return mutations.withColumn(
        "mutation_type", codes.recode_mutation_type("main_type", "sub_type")
    )


def get_record_strain_types(spark: SparkSession, source: Source) -> DataFrame:
    """Return each record's source and published strain types, which differ for congenic mutations."""
    catalog = open_catalog(spark, source)
    strains = select_strain_fields(catalog["strains"], catalog.policy).withColumn(
        "own_type", F.col("strain_type")
    )
    return combine_fields(catalog, strains).select(
        "id_str", "mut_id", "main_type", "own_type", "strain_type"
    )


def get_gene_chromosomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each gene's chromosome as it appears in the standard and corrected feeds."""
    genes = selections.get_cleaned_table(open_catalog(spark, source), "genes")
    return genes.select(
        "id_gene", "chromosome", codes.default_unknown("chromosome").alias("corrected")
    )


def get_allele_accessions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each allele's accession as it appears in the standard and corrected feeds."""
    return selections.get_cleaned_table(open_catalog(spark, source), "alleles").select(
        "id_allel",
        codes.prefix_accession("mgi_ref").alias("accession"),
        codes.prefix_accession("mgi_ref", corrected=True).alias("corrected"),
    )


def get_corrected_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Return the twelve fields of the corrected feed without writing it."""
    return project_feed(build_feed_records(open_catalog(spark, source), corrected=True))


def get_record_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each record's serialized text and source keys."""
    records = build_feed_records(open_catalog(spark, source))
    return records.select("id_str", "mut_id", format_feed_line().alias("record_text"))


def get_record_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return each record's sort keys and position in the feed file."""
    return add_row_numbers(
        build_feed_records(open_catalog(spark, source)).select(*SOURCE_KEYS),
        SOURCE_KEYS,
        "record_no",
    )


def find_malformed_feed_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Write the feed to a scratch path and return the lines that cannot be parsed as records."""
    path = scratch_path(spark, "trial-feed")
    write_feed(build_feed_records(open_catalog(spark, source)), path)
    return read_lines(spark, path).select("line_text").filter(~is_record("line_text"))
