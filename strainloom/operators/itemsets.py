"""Exact frequent itemset mining for pairs and triples, with members as baskets and groups as items.

MLlib's FP-growth has no itemset length limit, so three members sharing 25 groups would make it enumerate 2^25 sets.
This module builds itemsets level by level and extends only the frequent ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strainloom.operators.frames import top_n_per_group
from strainloom.operators.joins import join_skewed, pairs_within_groups
from strainloom.operators.memberships import in_shared_groups
from strainloom.sources.workspace import materialize

MAX_SMALL_BASKET_ITEMS = 64


def _small_basket_pairs(items: DataFrame) -> DataFrame:
    """Enumerate all item pairs for members with small baskets."""
    baskets = items.groupBy("member").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    first_items = baskets.select("*", F.posexplode("items").alias("index", "first"))
    return first_items.selectExpr(
        "member", "first", "explode(slice(items, index + 2, size(items))) AS second"
    )


def _wide_pairs(
    items: DataFrame, small_basket_pairs: DataFrame, min_support: int
) -> DataFrame:
    """Find potentially frequent item pairs in large baskets by probing candidates instead of enumerating all pairs.

    A frequent pair occurs either in a small basket or in at least `min_support` large ones. The smallest of those is
    not among the `min_support - 1` largest baskets containing either item, so candidate generation can skip these.
    """
    largest_baskets = top_n_per_group(
        items, ["item"], [F.desc("width"), "member"], min_support - 1
    )
    pruned_items = items.join(largest_baskets, ["member", "item"], "left_anti")
    large_basket_pairs = pairs_within_groups(
        pruned_items, ["member"], "item", "width"
    ).toDF("member", "first", "second")
    candidates = (
        large_basket_pairs.unionByName(small_basket_pairs)
        .select("first", "second")
        .distinct()
    )
    first_matches = join_skewed(
        candidates, items.selectExpr("member", "item AS first"), "first"
    )
    return first_matches.join(
        items.selectExpr("member", "item AS second"), ["member", "second"], "left_semi"
    )


def find_frequent_itemsets(
    memberships: DataFrame,
    min_support: int,
    narrow_member: int = MAX_SMALL_BASKET_ITEMS,
) -> DataFrame:
    """Return the sets of two or three groups that have at least `min_support` members in common.

    `memberships` must be materialized and deduplicated. In the result, `items` is an array of (`group_size`, `group`)
    structs and `member_count` is the number of members in all of those groups.
    Items are sorted by ascending frequency, so an itemset grows from its rarest item and hot groups are added last.
    """
    items = in_shared_groups(memberships, min_support).selectExpr(
        "member", "struct(group_size, group) AS item"
    )
    basket_sizes = (
        items.groupBy("member").agg(F.count("*").alias("width")).filter("width > 1")
    )
    items = materialize(join_skewed(items, basket_sizes, "member"))
    is_small_basket = F.col("width") <= narrow_member
    basket_pairs = _small_basket_pairs(items.filter(is_small_basket))
    if not items.filter(~is_small_basket).isEmpty():
        basket_pairs = materialize(
            basket_pairs.unionByName(
                _wide_pairs(items.filter(~is_small_basket), basket_pairs, min_support)
            )
        )

    member_count = F.count("*").alias("member_count")
    is_frequent = F.col("member_count") >= min_support
    pair_counts = (
        basket_pairs.groupBy("first", "second").agg(member_count).filter(is_frequent)
    )
    basket_pairs = materialize(
        join_skewed(basket_pairs, pair_counts, ["first", "second"])
    )
    with_counts = basket_pairs.withColumn(
        "seconds", F.count("*").over(Window.partitionBy("member", "first"))
    )
    candidate_triples = pairs_within_groups(
        with_counts.filter("seconds > 1"), ["member", "first"], "second", "seconds"
    )
    triples = candidate_triples.groupBy(F.array("first", "low", "high").alias("items"))
    frequent_pairs = basket_pairs.selectExpr(
        "array(first, second) AS items", "member_count"
    ).distinct()
    return frequent_pairs.unionByName(triples.agg(member_count).filter(is_frequent))
