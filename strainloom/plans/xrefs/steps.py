"""Individual steps of the link rebuild, for debugging how a strain's links are derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strainloom import rules
from strainloom.functions.links import LinkTemplate, concat_peer_links, render_link
from strainloom.operators import lists
from strainloom.operators.ordered import add_member_position, add_row_numbers
from strainloom.operators.updates import reset_columns
from strainloom.plans import selections
from strainloom.plans.xrefs.groups import (
    get_all_members,
    get_allele_members,
    get_owner_members,
)
from strainloom.plans.xrefs.links import (
    LINK_ATTRIBUTE_SEPARATORS,
    resolve_list_positions,
    get_peers_at,
    build_ranked_lists,
    with_lists,
)
from strainloom.sources.catalog import Source, open_catalog
from strainloom.sources.workspace import materialize


def get_linkable_strains(spark: SparkSession, source: Source) -> DataFrame:
    """Return the linkable strains, with the access and status codes used to filter them."""
    catalog = open_catalog(spark, source)
    strains = selections.filter_linkable(catalog["strains"], catalog.policy)
    return strains.select("id_str", "public_id", "str_access", "str_status")


def get_strains_of_non_excluded_owners(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Return the strains whose owner is not excluded from owner links."""
    return selections.exclude_owners(open_catalog(spark, source)["strains"]).select(
        "id_str", "per_id_per"
    )


def get_strains_of_known_owners(spark: SparkSession, source: Source) -> DataFrame:
    """Return the strains whose owner exists in `people`."""
    owned_strains = selections.join_owners(
        *open_catalog(spark, source).require("strains", "people")
    )
    return owned_strains.select("id_str", "per_id_per")


def get_linkable_alleles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the alleles that are eligible for linking."""
    catalog = open_catalog(spark, source)
    return selections.exclude_allele_form(catalog["alleles"], catalog.policy).select(
        "id_allel", "alls_form"
    )


def get_allele_links(spark: SparkSession, source: Source) -> DataFrame:
    """Return all strain-allele associations. Unlike the feed, this includes alleles without a gene."""
    catalog = open_catalog(spark, source)
    return selections.join_strain_alleles(
        catalog, catalog["strains"].select("id_str", "public_id"), catalog["alleles"]
    )


def compute_group_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the member count and untruncated id list size of each owner or allele group with multiple members."""
    return lists.summarize_shared_groups(
        get_all_members(open_catalog(spark, source)),
        ["group_kind", "group_id"],
        "public_id",
    )


def build_untruncated_owner_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Build each owner's complete id list, split into chunks of roughly `LIST_LIMIT_BYTES`."""
    members = get_owner_members(open_catalog(spark, source))
    return lists.group_concat(
        members, ["group_id"], "public_id", "id_str", rules.LIST_LIMIT_BYTES
    )


def compute_carrier_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each linkable strain's position among the carriers of each of its alleles, ordered by `id_str`."""
    carriers = materialize(
        get_allele_members(open_catalog(spark, source))
        .select("group_id", "id_str")
        .distinct()
    )
    return add_member_position(carriers, ["group_id"], ["id_str"])


def build_allele_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Build the byte-limited id list of each shared allele."""
    return build_ranked_lists(
        get_allele_members(open_catalog(spark, source)), rules.LIST_LIMIT_BYTES
    )


def rank_shared_alleles(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the shared alleles. A strain with several takes its links from the highest-ranked one."""
    return add_row_numbers(
        build_allele_lists(spark, source).drop("id_list"),
        ["first_id", "group_id"],
        "precedence",
    )


def get_allele_list_items(spark: SparkSession, source: Source) -> DataFrame:
    """Explode the allele lists into one row per item, including ids truncated by the byte limit."""
    return lists.split_members(build_allele_lists(spark, source)).selectExpr(
        "group_id", "bigint(member_pos) AS member_pos", "member_id"
    )


def get_owner_peers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the array of peer ids for each public id in an owner's list."""
    ranked = materialize(
        build_ranked_lists(
            get_owner_members(open_catalog(spark, source)), rules.LIST_LIMIT_BYTES
        )
    )
    positions = with_lists(resolve_list_positions(ranked), "place", ranked, "public_id")
    return positions.select(
        "public_id", get_peers_at(positions["place"]).alias("peers")
    )


def build_owner_link_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Render the owner links for each public id, before they are joined back to the strains."""
    return get_owner_peers(spark, source).select(
        "public_id", concat_peer_links("peers", LinkTemplate()).alias("links")
    )


def build_strain_anchors(spark: SparkSession, source: Source) -> DataFrame:
    """Render the HTML anchor that links to each strain."""
    strains = open_catalog(spark, source)["strains"]
    return strains.select(
        "id_str", render_link("public_id", LinkTemplate()).alias("anchor")
    )


def clear_strain_links(spark: SparkSession, source: Source) -> DataFrame:
    """Return the strains table with both link columns set to null, the default for strains in no group."""
    return reset_columns(
        open_catalog(spark, source)["strains"], LINK_ATTRIBUTE_SEPARATORS
    )
