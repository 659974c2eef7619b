"""Build feed records: one per link from a publishable strain to a mutation with an allele and a gene."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom.functions.codes import (
    default_state,
    default_unknown,
    override_strain_type,
    prefix_accession,
    recode_mutation_type,
)
from strainloom.functions.text import clean_text, flatten_separators, has_separator
from strainloom.functions.visibility import Policy
from strainloom.operators.joins import join_skewed
from strainloom.operators.skew import join_salted
from strainloom.plans.feed.availability import attach_state, compute_strain_states
from strainloom.plans.selections import (
    filter_publishable,
    join_catalog,
    join_mutation_chains,
    get_mutation_links,
)
from strainloom.rules import FEED_COLUMNS
from strainloom.sources.batches import get_or_create_lookup_table
from strainloom.sources.catalog import Catalog, Source, open_catalog
from strainloom.sources.pruning import KeyFilter

CHAIN_TABLES = ("mutations_strains", "mutations", "alleles", "genes")
AVAILABILITY_TABLES = ("availabilities_strains", "cv_availabilities")
FEED_TABLES = ("strains", *CHAIN_TABLES, *AVAILABILITY_TABLES)
FEED_SCHEMA = ", ".join(f"{name} string" for name in FEED_COLUMNS)

# Keys of a record's source rows. Their order is also the feed file's sort order: raw ID as a string, nulls first.
SOURCE_KEYS = ("public_id", "id_str", "mut_id")


def select_strain_fields(
    strains: DataFrame, policy: Policy, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the cleaned fields of publishable strains, keeping the raw `public_id` as the sort key."""
    return filter_publishable(strains, policy).select(
        "id_str",
        "public_id",
        *keep,
        clean_text("public_id").alias("strain_id"),
        clean_text("name").alias("designation"),
        clean_text("str_type").alias("strain_type"),
    )


def select_mutation_fields(catalog: Catalog, corrected: bool = False) -> DataFrame:
    """Select the cleaned and recoded feed fields for each mutation."""
    fields = {
        name: prefix_accession(name, corrected)
        for name in ("allele_accession", "gene_accession")
    }
    fields["mutation_type"] = recode_mutation_type("main_type", "sub_type")
    if corrected:
        fields["chromosome"] = default_unknown("chromosome")
    return join_mutation_chains(catalog, clean=True).withColumns(fields)


def _resolve_strain_type(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "strain_type", override_strain_type("strain_type", "main_type")
    )


def combine_fields(
    catalog: Catalog, strains: DataFrame, corrected: bool = False
) -> DataFrame:
    """Join strain fields to their mutation fields and resolve the strain type, which depends on both."""
    return _resolve_strain_type(
        join_catalog(catalog, strains, select_mutation_fields(catalog, corrected))
    )


def _replace_tabs_and_newlines(records: DataFrame) -> DataFrame:
    """Replace tabs and line breaks. A single check per record skips the twelve replacements for nearly all records."""
    has_breaks = F.col("breaks")
    replacements = {
        name: F.coalesce(F.when(has_breaks, flatten_separators(name)), name)
        for name in FEED_COLUMNS
    }
    return records.withColumn(
        "breaks", has_separator(F.concat(*FEED_COLUMNS))
    ).withColumns(replacements)


def build_strain_records(
    catalog: Catalog,
    strains: DataFrame,
    corrected: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build feed records for the given strains, with `SOURCE_KEYS` and the `keep` columns before the feed columns."""
    with_state = attach_state(
        select_strain_fields(strains, catalog.policy, keep),
        compute_strain_states(catalog, corrected),
    )
    records = combine_fields(catalog, with_state, corrected)
    if corrected:
        records = _replace_tabs_and_newlines(
            records.withColumn("strain_type", default_unknown("strain_type"))
        )
    return records.select(*SOURCE_KEYS, *keep, *FEED_COLUMNS)


def build_feed_records(catalog: Catalog, corrected: bool = False) -> DataFrame:
    """Build the full feed with its `SOURCE_KEYS`. With `corrected`, use the intended rules instead of the legacy ones."""
    strains, *_ = catalog.require(*FEED_TABLES)
    return build_strain_records(catalog, strains, corrected)


class PreparedFeed:
    """Lookup table of all feed fields that do not come from `strains`, joined and cleaned once and saved at `path`.

    The table is sorted by strain, so a small batch needs only one join that reads a few data pages.
    """

    def __init__(self, catalog: Catalog, path: str):
        def build_lookup_table() -> DataFrame:
            catalog.require(*CHAIN_TABLES, *AVAILABILITY_TABLES)
            links = join_skewed(
                get_mutation_links(catalog),
                compute_strain_states(catalog),
                "id_str",
                "left",
            )
            links = links.select(
                "id_str", "mut_id", default_state("state").alias("state")
            )
            hot_keys = catalog.hot_keys("mutations_strains", "mut_id")
            return join_salted(
                links, select_mutation_fields(catalog), "mut_id", hot_keys, "id_str"
            ).sort("id_str", "mut_id")

        self._links = get_or_create_lookup_table(
            catalog.spark, path, build_lookup_table
        )
        self._policy = catalog.policy

    def records(self, strains: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the same records as `build_strain_records`, for materialized strain rows."""
        links = KeyFilter(filter_publishable(strains, self._policy), "id_str").narrow(
            self._links
        )
        records = _resolve_strain_type(
            join_skewed(
                links, select_strain_fields(strains, self._policy, keep), "id_str"
            )
        )
        return records.select(*SOURCE_KEYS, *keep, *FEED_COLUMNS)


def project_feed(records: DataFrame) -> DataFrame:
    """Select the twelve feed columns in the order the registry expects."""
    return records.select(*FEED_COLUMNS)


def strain_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Build the registry feed: publishable strains with their alleles, genes and forms, mapped to registry codes."""
    return project_feed(build_feed_records(open_catalog(spark, source)))
