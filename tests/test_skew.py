"""Hot join keys are detected and distributed across tasks without adaptive execution, leaving results unchanged."""

import pytest

from strainloom import open_catalog
from strainloom.operators.skew import find_hot_keys, join_salted
from strainloom.plans.feed.records import strain_feed
from strainloom.plans.feed.sql import STRAIN_FEED
from strainloom.plans.xrefs.groups import get_allele_members, get_owner_members
from strainloom.plans.xrefs.links import (
    LINK_ATTRIBUTE_SEPARATORS,
    LinkOptions,
    rebuild_links,
)
from strainloom.plans.xrefs.sql import ALLELE_MEMBERS
from tests.catalogs import strain, write_catalog
from tests.comparison import (
    assert_matches_sql,
    session_with_settings,
    plan_nodes,
    collect_sorted,
)

STATIC_PLAN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
    "spark.sql.shuffle.partitions": 16,
}


def measure_shuffle_skew(df) -> list[float]:
    """Return the fraction of rows in the largest partition for each shuffle of more than 1,000 rows in the plan."""
    shuffle_rdds = [
        node.execute().toJavaRDD()
        for node in plan_nodes(df)
        if node.nodeName() == "Exchange"
    ]
    partition_sizes = [
        [
            len(partition)
            for partition in rdd.collectPartitions(get_partition_ids(df, rdd))
        ]
        for rdd in shuffle_rdds
    ]
    return [max(sizes) / sum(sizes) for sizes in partition_sizes if sum(sizes) > 1000]


def get_partition_ids(df, rdd):
    return df.sparkSession._jvm.java.util.stream.IntStream.range(
        0, rdd.getNumPartitions()
    ).toArray()


def test_shuffles_stay_balanced_with_hot_owner_public_id_strain_mutation_allele_and_gene_keys(
    spark, tmp_path
):
    def skew_key(key: int, hot_remainder: int = 0) -> int:
        return 0 if key % 3 == hot_remainder else key

    keys = range(3000)
    source = write_catalog(
        tmp_path,
        strains=[
            strain(key, skew_key(key), public_id=f"EM:{skew_key(key, 2)}")
            for key in keys
        ],
        people=zip(keys),
        mutations_strains=[(skew_key(key, 1), skew_key(key)) for key in keys],
        mutations=[(key, skew_key(key), "TM") for key in keys],
        alleles=[(key, skew_key(key), str(key), "Abc") for key in keys],
        genes=[(key, "1") for key in keys],
    )
    catalog = open_catalog(session_with_settings(spark, STATIC_PLAN_SETTINGS), source)
    feed_df = strain_feed(catalog.spark, catalog)
    members_df = get_allele_members(catalog)
    for df in (feed_df, members_df, get_owner_members(catalog)):
        assert max(measure_shuffle_skew(df)) < 0.15
    columns = list(LINK_ATTRIBUTE_SEPARATORS)
    link_options = LinkOptions(max_bytes=50)
    assert (
        max(
            measure_shuffle_skew(
                links_df := rebuild_links(catalog, columns, link_options)
            )
        )
        < 0.15
    )
    assert collect_sorted(links_df) == collect_sorted(
        rebuild_links(open_catalog(spark, source), columns, link_options)
    )
    assert (
        assert_matches_sql(feed_df, STRAIN_FEED, source)
        == assert_matches_sql(members_df, ALLELE_MEMBERS, source)
        == 3000
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    spark = session_with_settings(spark, STATIC_PLAN_SETTINGS)
    key_expr = "CASE id % 4 WHEN 0 THEN 'hot' WHEN 1 THEN NULL WHEN 2 THEN 'hot and dangling' ELSE string(id) END AS key"
    skewed_df = spark.range(800).selectExpr("id", key_expr)
    lookup_df = spark.range(100).selectExpr(
        "IF(id < 2, 'hot', nullif(string(id), '5')) AS key", "id AS value"
    )
    hot_keys = find_hot_keys(skewed_df, "key")
    assert sum(map(len, hot_keys.hashes.values())) == 3
    salted_df = join_salted(skewed_df, lookup_df, "key", hot_keys, "id", how)
    assert collect_sorted(salted_df) == collect_sorted(
        skewed_df.join(lookup_df, "key", how).select(salted_df.columns)
    )


def test_uniform_small_and_empty_tables_have_no_hot_keys(spark):
    assert not find_hot_keys(spark.range(1000).selectExpr("0 AS key"), "key")
    for row_count in (0, 50_000):
        assert not find_hot_keys(
            session_with_settings(spark, STATIC_PLAN_SETTINGS).range(row_count), "id"
        )


def test_salted_join_matches_hot_key_to_narrower_lookup_key_type(spark):
    spark = session_with_settings(spark, STATIC_PLAN_SETTINGS)
    skewed_df = spark.range(500).selectExpr("id", "7L AS key")
    lookup_df = spark.range(9).selectExpr("int(id) AS key")
    assert (
        join_salted(
            skewed_df, lookup_df, "key", find_hot_keys(skewed_df, "key"), "id"
        ).count()
        == 500
    )
