"""Validate the feed against the registry's rules before submission."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom import rules
from strainloom.functions.text import has_separator, is_prefixed_number
from strainloom.plans.feed.export import write_feed
from strainloom.plans.feed.records import build_feed_records
from strainloom.sources.catalog import Source, open_catalog
from strainloom.sources.tables import write_table
from strainloom.sources.workspace import materialize, scratch_path

REGISTRY_MUTATION_TYPES = sorted(
    {
        code
        for mapping in (rules.MUTATION_TYPES, *rules.MUTATION_SUBTYPES.values())
        for code in mapping.values()
    }
)


def broken_rules() -> Column:
    """Return an array column with the names of the rules that each feed record violates."""
    violations = {
        "bad_strain_id": ~is_prefixed_number("strain_id", rules.STRAIN_ID_PREFIX),
        "no_designation": F.col("designation") == "",
        "bad_state": F.col("state").rlike(r",(?:,|\z)"),
        "bad_accession": ~(
            is_prefixed_number("allele_accession", rules.ACCESSION_PREFIX)
            & is_prefixed_number("gene_accession", rules.ACCESSION_PREFIX)
        ),
        "unknown_mutation_type": ~F.col("mutation_type").isin(REGISTRY_MUTATION_TYPES),
        "separator_in_field": has_separator(F.concat(*rules.FEED_COLUMNS)),
    }
    return F.array_compact(
        F.array(
            *(F.when(is_violated, name) for name, is_violated in violations.items())
        )
    )


def feed_validation(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Split the feed into `valid.dat` and a `quarantine` table, and count violations per strain, mutation and rule."""
    target = target or scratch_path(spark, "validated-feed")
    records = materialize(
        build_feed_records(open_catalog(spark, source)).withColumn(
            "broken_rules", broken_rules()
        )
    )
    is_valid = F.size("broken_rules") == 0
    quarantine = write_table(records.filter(~is_valid), f"{target}/quarantine")
    write_feed(records.filter(is_valid), f"{target}/valid.dat")
    violations = quarantine.select(
        "id_str", "mut_id", F.explode("broken_rules").alias("rule_name")
    )
    return violations.groupBy("id_str", "mut_id", "rule_name").agg(
        F.count("*").alias("record_count")
    )
