"""Audit the currently stored links before a rebuild overwrites them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom.functions.links import extract_link_ids
from strainloom.functions.nulls import classify_change, null_as_false
from strainloom.functions.visibility import is_linkable
from strainloom.operators.joins import join_skewed
from strainloom.plans.xrefs.links import (
    LINK_ATTRIBUTE_SEPARATORS,
    LinkOptions,
    rebuild_with_stored_digests,
)
from strainloom.sources.catalog import Source, open_catalog


def stored_xref_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per stored link, classifying its target as `self`, `missing`, `withheld` or `ok`."""
    catalog = open_catalog(spark, source)
    strains = catalog["strains"]
    unpivoted = strains.unpivot(
        ["id_str", "public_id"], ["owner_xref", "mutation_xref"], "column_name", "links"
    )
    links = unpivoted.select(
        "id_str",
        "public_id",
        "column_name",
        F.posexplode(extract_link_ids("links")).alias("index", "target_id"),
    )
    targets = strains.groupBy(F.col("public_id").alias("target_id")).agg(
        F.bool_or(null_as_false(is_linkable(catalog.policy))).alias("is_linkable")
    )
    link_status = (
        F.when(F.col("target_id") == F.col("public_id"), "self")
        .when(F.col("is_linkable").isNull(), "missing")
        .when(F.col("is_linkable"), "ok")
        .otherwise("withheld")
    )
    return join_skewed(links, targets, "target_id", "left").select(
        "id_str",
        "column_name",
        F.expr("index + 1L").alias("link_pos"),
        "target_id",
        link_status.alias("verdict"),
    )


def xref_rebuild_dry_run(
    spark: SparkSession, source: Source, links: LinkOptions = LinkOptions()
) -> DataFrame:
    """Report which link values a rebuild would add, clear or replace, without writing the table."""
    rebuilt = rebuild_with_stored_digests(open_catalog(spark, source), links)
    exprs = [
        f"struct('{name}' AS column_name, stored_{name} AS old, sha2({name}, 256) AS new)"
        for name in LINK_ATTRIBUTE_SEPARATORS
    ]
    changes = rebuilt.select("id_str", F.inline(F.array(*map(F.expr, exprs)))).filter(
        "old IS DISTINCT FROM new"
    )
    return changes.select(
        "id_str", "column_name", classify_change("old", "new").alias("effect")
    )
