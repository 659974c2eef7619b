"""Owner and allele groups used to build links, and reports on the truncation of their id lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom import rules
from strainloom.functions.nulls import null_as_false
from strainloom.functions.text import byte_length
from strainloom.functions.visibility import Policy
from strainloom.operators import lists
from strainloom.operators.frames import union_all
from strainloom.operators.ordered import RunningSum, add_member_position
from strainloom.plans.selections import (
    exclude_allele_form,
    exclude_owners,
    filter_linkable,
    join_owners,
    join_strain_alleles,
)
from strainloom.sources.catalog import Catalog, Source, open_catalog

XREF_TABLES = ("strains", "people", "mutations_strains", "mutations", "alleles")


def filter_owned_strains(
    strains: DataFrame, policy: Policy, excluded_owners: Sequence[int]
) -> DataFrame:
    """Return `per_id_per`, `id_str` and `public_id` for linkable strains with a non-null, non-excluded owner."""
    return exclude_owners(filter_linkable(strains, policy), excluded_owners).select(
        "per_id_per", "id_str", "public_id"
    )


def get_owner_members(
    catalog: Catalog, excluded_owners: Sequence[int] = rules.EXCLUDED_OWNERS
) -> DataFrame:
    """Return the `filter_owned_strains` rows whose owner exists in `people`, with the owner id as `group_id`."""
    strains, people = catalog.require("strains", "people")
    owned_strains = filter_owned_strains(strains, catalog.policy, excluded_owners)
    members = join_owners(
        owned_strains, people, catalog.hot_keys("strains", "per_id_per")
    )
    return members.withColumnRenamed("per_id_per", "group_id")


def get_allele_members(catalog: Catalog) -> DataFrame:
    """Return `group_id`, `id_str` and `public_id` for each association between a linkable strain and an allele."""
    strains, alleles, *_ = catalog.require(
        "strains", "alleles", "mutations", "mutations_strains"
    )
    linkable_strains = filter_linkable(strains, catalog.policy)
    linkable_alleles = exclude_allele_form(alleles, catalog.policy)
    members = join_strain_alleles(catalog, linkable_strains, linkable_alleles)
    return members.selectExpr("id_allel AS group_id", "id_str", "public_id")


def get_all_members(catalog: Catalog) -> DataFrame:
    """Union the owner and allele group members, tagging each row with its `group_kind`."""
    catalog.require(*XREF_TABLES)
    members_by_kind = {
        "owner": get_owner_members(catalog),
        "allele": get_allele_members(catalog),
    }
    return union_all(
        members.withColumn("group_kind", F.lit(kind))
        for kind, members in members_by_kind.items()
    )


def build_shared_lists(
    members: DataFrame, max_bytes: int | None, keys: Sequence[str] = ("group_id",)
) -> DataFrame:
    """Build the byte-limited id list of each group with multiple members, counting members with a null id."""
    return lists.capped_group_concat(members, keys, "public_id", max_bytes).filter(
        "member_count > 1"
    )


def peer_group_lists(
    spark: SparkSession, source: Source, max_bytes: int = rules.LIST_LIMIT_BYTES
) -> DataFrame:
    """Return the id list of each shared owner and allele, with the number of ids lost to truncation."""
    keys = ("group_kind", "group_id")
    groups = build_shared_lists(
        get_all_members(open_catalog(spark, source)), max_bytes, keys
    )
    return groups.selectExpr(
        *keys,
        "member_count",
        "full_bytes",
        "id_list",
        "value_count - fitting_count AS ids_lost",
    )


def peer_member_positions(
    spark: SparkSession, source: Source, max_bytes: int = rules.LIST_LIMIT_BYTES
) -> DataFrame:
    """Return each strain's position in its owner's untruncated list. Strains past the byte limit get no links."""
    members = get_owner_members(open_catalog(spark, source)).withColumn(
        "lacks_id", F.isnull("public_id")
    )
    positions = add_member_position(
        members,
        ["group_id"],
        ["lacks_id", "public_id", "id_str"],
        start=RunningSum(lists.list_item_bytes("public_id")),
    )
    end_byte = F.col("start") + byte_length("public_id")
    return positions.select(
        "id_str",
        F.col("group_id").alias("per_id_per"),
        "member_pos",
        "member_count",
        end_byte.alias("end_byte"),
        null_as_false(end_byte <= max_bytes).alias("fits_list"),
    )


def peer_pairs(
    spark: SparkSession, source: Source, max_bytes: int = rules.LIST_LIMIT_BYTES
) -> DataFrame:
    """Explode each allele's byte-limited id list into one cross-reference row per (member, peer) pair."""
    groups = build_shared_lists(
        get_allele_members(open_catalog(spark, source)), max_bytes
    )
    return lists.explode_peer_pairs(
        groups.withColumnRenamed("group_id", "id_allel"), ["id_allel"]
    )
