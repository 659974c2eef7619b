"""Approximate aggregations using mergeable sketches, which shuffle a few kilobytes per task instead of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom.operators.frames import create_literal_df, total, union_all
from strainloom.operators.lists import summarize_shared_groups
from strainloom.plans.archive.history import SKETCH_PRECISION
from strainloom.plans.feed.records import CHAIN_TABLES
from strainloom.plans.selections import (
    filter_publishable,
    join_catalog,
    join_mutation_chains,
)
from strainloom.plans.xrefs.groups import get_all_members
from strainloom.sources.catalog import Source, open_catalog

DISTINCT_COUNT_COLUMNS = {
    "approx_strains": "id_str",
    "approx_owners": "per_id_per",
    "approx_alleles": "id_allel",
}

PERCENTILES = (50, 75, 90, 95, 99)
# Limits the rank error of each quantile to 1/5,000 of the group count.
QUANTILE_ACCURACY = 5_000

# Sketch error is under 0.1% of rows, so a 0.75% threshold finds every group with at least 1% and none below 0.5%.
HOT_GROUP_MIN_FRACTION = 0.0075
TRACKED_GROUPS = 4_096


def approx_chromosome_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct counts of strains, owners and alleles in the feed, per chromosome and overall."""
    catalog = open_catalog(spark, source)
    strains, *_ = catalog.require("strains", *CHAIN_TABLES)
    published = filter_publishable(strains, catalog.policy)
    records = join_catalog(
        catalog, published, join_mutation_chains(catalog, clean=True)
    )
    sketches = records.groupBy("chromosome").agg(
        F.count("*").alias("records"),
        *(
            F.hll_sketch_agg(key, SKETCH_PRECISION).alias(name)
            for name, key in DISTINCT_COUNT_COLUMNS.items()
        ),
    )
    rollup_sketches = sketches.selectExpr(
        "stack(2, false, chromosome, true, '') AS (is_total, chromosome)",
        "records",
        *DISTINCT_COUNT_COLUMNS,
    )
    default_total = create_literal_df(
        spark,
        [{"is_total": True, "chromosome": ""}],
        "is_total boolean, chromosome string",
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)
        for name in DISTINCT_COUNT_COLUMNS
    ]
    grouped = union_all([rollup_sketches, default_total]).groupBy(
        "is_total", "chromosome"
    )
    return grouped.agg(total("records").alias("record_count"), *estimates)


def approx_group_size_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of the untruncated owner and allele list sizes, to help tune the byte limit."""
    groups = summarize_shared_groups(
        get_all_members(open_catalog(spark, source)),
        ["group_kind", "group_id"],
        "public_id",
    )
    sizes = F.percentile_approx(
        "full_bytes",
        [percentile / 100 for percentile in PERCENTILES],
        QUANTILE_ACCURACY,
    )
    stats_by_kind = groups.groupBy("group_kind").agg(
        F.count("*").alias("group_count"),
        F.max("full_bytes").alias("max_bytes"),
        sizes.alias("sizes"),
    )
    size_by_percentile = F.map_from_arrays(
        F.lit(list(PERCENTILES)).cast("array<bigint>"), "sizes"
    )
    quantiles = stats_by_kind.select(
        "*", F.explode(size_by_percentile).alias("percentile", "approx_bytes")
    )
    return quantiles.select(
        "group_kind", "percentile", "group_count", "max_bytes", "approx_bytes"
    )


def _find_frequent_groups(group_kind: str, df: DataFrame, column: str) -> DataFrame:
    top_k = F.expr(
        f"approx_top_k({column}, {int(1 / HOT_GROUP_MIN_FRACTION) + 1}, {TRACKED_GROUPS})"
    )
    summary = df.filter(F.isnotnull(column)).agg(
        top_k.alias("top"), F.count("*").alias("total_rows")
    )
    groups = summary.select(
        F.lit(group_kind).alias("group_kind"),
        F.inline("top").alias("group_id", "approx_rows"),
        "total_rows",
    )
    return groups.filter(
        F.col("approx_rows") >= F.col("total_rows") * HOT_GROUP_MIN_FRACTION
    )


def approx_hot_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find owners and alleles with about 1% of all rows or more, as candidates for the link exclusion lists."""
    strains, links, mutations = open_catalog(spark, source).require(
        "strains", "mutations_strains", "mutations"
    )
    hot_owners = _find_frequent_groups("owner", strains, "per_id_per")
    hot_alleles = _find_frequent_groups(
        "allele", links.join(mutations, F.expr("mut_id = id")), "alls_id_allel"
    )
    return hot_owners.unionByName(hot_alleles)
