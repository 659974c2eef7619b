"""Graph analysis of linkable strains: connected components, shortest paths, centrality and community detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom import rules
from strainloom.operators.communities import find_communities
from strainloom.operators.components import connected_components
from strainloom.operators.joins import join_skewed
from strainloom.operators.paths import find_nearest_sources
from strainloom.operators.ranking import rank_members
from strainloom.plans.feed.records import AVAILABILITY_TABLES
from strainloom.plans.network.genotypes import GENOTYPE_TABLES, allele_memberships
from strainloom.plans.selections import get_distributable_forms, filter_linkable
from strainloom.plans.xrefs.groups import get_all_members
from strainloom.sources.catalog import Catalog, Source, open_catalog
from strainloom.sources.workspace import materialize


def _join_to_linkable_strains(catalog: Catalog, members: DataFrame) -> DataFrame:
    """Left join the linkable strains to `members`, returning one row per strain."""
    strains = filter_linkable(catalog["strains"], catalog.policy).select("id_str")
    return strains.join(members.withColumnRenamed("member", "id_str"), "id_str", "left")


def strain_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group strains into families (connected components) by shared alleles. An isolated strain is its own family."""
    catalog = open_catalog(spark, source)
    memberships = allele_memberships(catalog)
    # All carriers of an allele are in one family, so assign it to the lowest carrier ID to count it exactly once.
    allele_counts = (
        memberships.groupBy("group")
        .agg(F.min("member").alias("id_str"))
        .groupBy("id_str")
        .count()
    )
    strains = _join_to_linkable_strains(
        catalog, connected_components(memberships)
    ).join(allele_counts, "id_str", "left")
    strains = materialize(
        strains.selectExpr(
            "id_str", "coalesce(component, id_str) AS family_id", "count"
        )
    )
    families = strains.fillna(0).groupBy("family_id")
    family_stats = families.agg(
        F.count("*").alias("family_size"), F.sum("count").alias("family_alleles")
    )
    return join_skewed(strains.drop("count"), family_stats, "family_id")


def hops_to_live_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return the nearest strain orderable as live mice and its hop count for each strain, or nulls if unreachable."""
    catalog = open_catalog(spark, source)
    catalog.require(*GENOTYPE_TABLES, *AVAILABILITY_TABLES)
    live_strains = (
        get_distributable_forms(catalog)
        .filter(F.col("code") == rules.LIVE_FORM)
        .selectExpr("id_str AS member")
    )
    nearest_sources = find_nearest_sources(allele_memberships(catalog), live_strains)
    return _join_to_linkable_strains(catalog, nearest_sources).selectExpr(
        "id_str", "hops", "source AS live_id_str"
    )


def strain_link_rank(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the centrality of each strain with a shared allele, to rank search results and prioritize curation."""
    scores = rank_members(
        allele_memberships(open_catalog(spark, source)), iterations, damping
    )
    return scores.withColumnRenamed("member", "id_str")


def strain_communities(
    spark: SparkSession, source: Source, resolution: float = 1.0
) -> DataFrame:
    """Detect communities in the graph of owner and allele links, to group strains for browsing.

    Returns one row per linkable strain. `community_id` is the community's smallest `id_str`, and `cohesion` is the
    fraction of the strain's edges within it. An isolated strain forms a singleton community with null cohesion.
    """
    catalog = open_catalog(spark, source)
    memberships = get_all_members(catalog).selectExpr(
        "id_str AS member", "xxhash64(group_kind, group_id) AS group"
    )
    members = find_communities(materialize(memberships.distinct()), resolution)
    communities = members.groupBy("label").agg(
        F.min("member").alias("first"), F.count("*").alias("size")
    )
    return _join_to_linkable_strains(
        catalog, join_skewed(members, communities, "label")
    ).selectExpr(
        "id_str",
        "coalesce(first, id_str) AS community_id",
        "coalesce(size, 1) AS community_size",
        "cohesion",
    )
