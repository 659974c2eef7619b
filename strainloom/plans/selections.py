"""Filters and joins shared across jobs. Filters operate on raw source values, before cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainloom import rules
from strainloom.functions.text import is_one_of
from strainloom.functions.visibility import (
    DEFAULT_POLICY,
    Policy,
    is_linkable,
    is_publishable,
)
from strainloom.operators.frames import clean_table
from strainloom.operators.joins import join_skewed
from strainloom.operators.skew import HotKeys, join_salted
from strainloom.sources.catalog import Catalog
from strainloom.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS

# Manually entered columns of each table that are cleaned before export to the registry.
CLEANED_COLUMNS = {
    "strains": ("public_id", "name", "str_type"),
    "mutations": ("main_type", "sub_type"),
    "alleles": ("mgi_ref", "alls_form", "name"),
    "genes": ("chromosome", "mgi_ref", "symbol", "name"),
}


def get_cleaned_table(catalog: Catalog, table: str) -> DataFrame:
    """Return a catalogue table with its manually entered text columns cleaned."""
    return clean_table(catalog[table], CLEANED_COLUMNS[table])


def filter_publishable(
    strains: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the strains that can be published to the registry."""
    return strains.filter(is_publishable(policy))


def filter_linkable(strains: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the strains that other strains may link to."""
    return strains.filter(is_linkable(policy))


def exclude_owners(
    strains: DataFrame, owner_ids: Sequence[int] = rules.EXCLUDED_OWNERS
) -> DataFrame:
    """Filter out strains whose owner is null or in `owner_ids`."""
    owner_id = F.col("per_id_per")
    return strains.filter(owner_id.isNotNull() & ~owner_id.isin(list(owner_ids)))


def exclude_allele_form(
    alleles: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the alleles that have a symbol other than the genetic background marker."""
    return alleles.filter(
        ~is_one_of("alls_form", [policy.background_allele], policy.case_sensitive)
    )


def filter_distributable(forms: DataFrame) -> DataFrame:
    """Return the availability rows whose form is flagged for distribution."""
    return forms.filter("to_distr = 1")


def join_availability(catalog: Catalog) -> DataFrame:
    """Join availability rows to their vocabulary, returning `id_str`, `avail_id`, `code` and `to_distr`."""
    availability = catalog["availabilities_strains"].withColumnRenamed(
        "str_id_str", "id_str"
    )
    vocabulary = catalog["cv_availabilities"].withColumnRenamed("id", "avail_id")
    return join_skewed(availability, vocabulary, "avail_id")


def get_distributable_forms(catalog: Catalog) -> DataFrame:
    """Return the forms in which strains can be ordered, including duplicates."""
    return filter_distributable(join_availability(catalog))


def join_owners(
    strains: DataFrame, people: DataFrame, hot_keys: HotKeys = HotKeys({})
) -> DataFrame:
    """Semi-join to `people`, keeping the strains whose owner exists."""
    owners = people.withColumnRenamed("id_per", "per_id_per")
    return join_salted(strains, owners, "per_id_per", hot_keys, "id_str", "left_semi")


def nullify_dangling_references(
    catalog: Catalog, df: DataFrame, fk_col: str
) -> DataFrame:
    """Set a foreign key of strains, mutations or alleles to null where the parent row does not exist."""
    table, parent = next(
        (table, parent) for table, column, parent in FOREIGN_KEYS if column == fk_col
    )
    parent_keys = catalog[parent].select(
        F.col(PRIMARY_KEYS[parent]).alias(fk_col), F.lit(True).alias("_exists")
    )
    joined = join_salted(
        df,
        parent_keys,
        fk_col,
        catalog.hot_keys(table, fk_col),
        PRIMARY_KEYS[table],
        "left",
    )
    return joined.withColumn(fk_col, F.when(F.col("_exists"), F.col(fk_col))).drop(
        "_exists"
    )


def get_mutation_links(catalog: Catalog) -> DataFrame:
    """Return the strain-mutation links as `id_str` and `mut_id`, including duplicates."""
    return catalog["mutations_strains"].withColumnRenamed("str_id_str", "id_str")


def join_mutation_chains(catalog: Catalog, clean: bool = False) -> DataFrame:
    """Inner-join mutations, alleles and genes, returning one row per mutation with the text columns of all three.

    If `clean` is set, text is cleaned before the joins: once per gene rather than once per joined record.
    """
    mutations, alleles, genes = (
        get_cleaned_table(catalog, table) if clean else catalog[table]
        for table in ("mutations", "alleles", "genes")
    )
    mutations = mutations.selectExpr(
        "id AS mut_id", "alls_id_allel AS id_allel", "main_type", "sub_type"
    )
    alleles = alleles.selectExpr(
        "id_allel",
        "gen_id_gene AS id_gene",
        "mgi_ref AS allele_accession",
        "alls_form AS allele_symbol",
        "name AS allele_name",
    )
    genes = genes.selectExpr(
        "id_gene",
        "chromosome",
        "mgi_ref AS gene_accession",
        "symbol AS gene_symbol",
        "name AS gene_name",
    )
    alleles = join_salted(
        alleles,
        genes,
        "id_gene",
        catalog.hot_keys("alleles", "gen_id_gene"),
        "id_allel",
    )
    return join_salted(
        mutations,
        alleles,
        "id_allel",
        catalog.hot_keys("mutations", "alls_id_allel"),
        "mut_id",
    )


def join_catalog(
    catalog: Catalog, strains: DataFrame, mutations: DataFrame
) -> DataFrame:
    """Join strains to mutations through the link table, returning one row per link, including duplicates.

    The first join is salted only if there are hot strain keys, as a plain join can reuse the partitioning of `strains`.
    """
    links = get_mutation_links(catalog)
    hot_keys = catalog.hot_keys("mutations_strains", "str_id_str")
    links = (
        join_salted(links, strains, "id_str", hot_keys, "mut_id")
        if hot_keys
        else links.join(strains, "id_str")
    )
    return join_salted(
        links,
        mutations,
        "mut_id",
        catalog.hot_keys("mutations_strains", "mut_id"),
        "id_str",
    )


def join_strain_alleles(
    catalog: Catalog, strains: DataFrame, alleles: DataFrame
) -> DataFrame:
    """Return one row per link between `strains` and `alleles`, with the strain's columns and `id_allel`."""
    mutations = catalog["mutations"].selectExpr(
        "id AS mut_id", "alls_id_allel AS id_allel"
    )
    hot_keys = catalog.hot_keys("mutations", "alls_id_allel")
    return join_catalog(
        catalog,
        strains,
        join_salted(mutations, alleles, "id_allel", hot_keys, "mut_id", "left_semi"),
    )


def get_strain_allele_pairs(
    catalog: Catalog, strains: DataFrame, alleles: DataFrame
) -> DataFrame:
    """Return the distinct (`id_str`, `id_allel`) pairs linking the given strains and alleles."""
    return (
        join_strain_alleles(catalog, strains.select("id_str"), alleles)
        .select("id_str", "id_allel")
        .distinct()
    )
