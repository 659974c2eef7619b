"""Comma-separated lists of a group's values in byte order, built without collecting a large group."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strainloom.functions import ColumnOrName
from strainloom.functions.links import list_items
from strainloom.functions.text import byte_length, truncate_to_bytes
from strainloom.operators.frames import total
from strainloom.operators.ordered import OrderedGroups, RunningSum
from strainloom.session import shuffle_partitions

LARGEST_VALUE = 2**31
MERGE_FAN_IN = 256
MEMBERS_PER_TILE = 128
TOTAL_COLUMNS = ("member_count", "value_count", "listed")


def list_item_bytes(value: ColumnOrName) -> Column:
    """Return the bytes a value adds to a list: its UTF-8 length plus a comma. Lists omit null values."""
    return byte_length(value) + 1


def list_byte_length(total_item_bytes: Column) -> Column:
    """Return a list's byte length from the sum of its `list_item_bytes`, excluding the trailing comma."""
    return F.greatest(total_item_bytes - 1, F.lit(0))


def summarize_shared_groups(
    members: DataFrame, keys: Sequence[str], value_col: str, min_rows: int = 2
) -> DataFrame:
    """Return `member_count` and the list length `full_bytes` for each group with at least `min_rows` rows."""
    sizes = members.groupBy(*keys).agg(
        F.count("*").alias("member_count"),
        list_byte_length(total(list_item_bytes(value_col))).alias("full_bytes"),
    )
    return sizes.filter(F.col("member_count") >= min_rows)


def _count_values_within_limit(values: ColumnOrName, max_bytes: int) -> Column:
    """Count the leading values that fit within `max_bytes` when joined by commas."""

    def accumulate(acc: Column, value: Column) -> Column:
        end_offset = acc["end"] + list_item_bytes(value)
        return F.struct(
            end_offset.alias("end"),
            (acc["count"] + (end_offset <= max_bytes).cast("int")).alias("count"),
        )

    return F.aggregate(values, F.expr("struct(-1L AS end, 0 AS count)"), accumulate)[
        "count"
    ]


def _drop_values_past_limit(
    members: DataFrame, part: Sequence[str], value_col: str, max_bytes: int
) -> DataFrame:
    """In each window partition, drop values that start past `max_bytes` and sum `TOTAL_COLUMNS` into the first row."""
    window = Window.partitionBy(*part).orderBy(value_col)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = F.count("*").over(preceding_frame) == 0
    starts_within_limit = (
        F.coalesce(F.sum(list_item_bytes(value_col)).over(preceding_frame), F.lit(0))
        <= max_bytes
    )
    columns = {
        name: F.when(is_first, F.sum(name).over(full_frame)) for name in TOTAL_COLUMNS
    }
    columns["is_kept"] = is_first | (F.isnotnull(value_col) & starts_within_limit)
    return members.withColumns(columns).filter("is_kept")


def collect_list_prefixes(
    members: DataFrame, keys: Sequence[str], value_col: str, max_bytes: int | None
) -> DataFrame:
    """Return one row per group with a prefix of its list and exact statistics for the full list.

    `head` holds the `fitting_count` values that fit within `max_bytes` and the first one that does not.
    `member_count` counts all rows, `value_count` counts non-null values, and `full_bytes` is the length of
    the untruncated list.

    Groups are salted, which is safe because a value past the limit in a subset is also past it in the full group.
    The pruned salt buckets are merged with a bounded fan-in and collected only in the final merge. Without a
    limit, each group becomes a single value, which Spark caps at 2 GB; `group_concat` has no such cap.
    """
    max_bytes = LARGEST_VALUE if max_bytes is None else max_bytes
    num_salts = shuffle_partitions(members.sparkSession)
    initial_totals = (
        F.lit(1),
        F.isnotnull(value_col).cast("int"),
        list_item_bytes(value_col),
    )
    # Include the partition ID so that even a group of identical values is spread across salts.
    salt = F.pmod(F.xxhash64(value_col, F.spark_partition_id()), num_salts)
    members = members.select(*keys, value_col, salt, *initial_totals).toDF(
        *keys, value_col, "salt", *TOTAL_COLUMNS
    )
    while True:
        members = _drop_values_past_limit(
            members.withColumn("salt", F.col("salt") % num_salts),
            [*keys, "salt"],
            value_col,
            max_bytes,
        )
        if num_salts <= MERGE_FAN_IN:
            break
        num_salts = math.ceil(num_salts / MERGE_FAN_IN)
    groups = members.groupBy(*keys).agg(
        F.sum("member_count").alias("member_count"),
        F.sum("value_count").alias("value_count"),
        list_byte_length(total("listed")).alias("full_bytes"),
        F.sort_array(F.collect_list(value_col)).alias("head"),
    )
    fitting_count = F.when(F.col("full_bytes") <= max_bytes, F.size("head")).otherwise(
        _count_values_within_limit("head", max_bytes)
    )
    return groups.withColumn("fitting_count", fitting_count).withColumn(
        "head", F.expr("slice(head, 1, fitting_count + 1)")
    )


def capped_group_concat(
    members: DataFrame, keys: Sequence[str], value_col: str, max_bytes: int | None
) -> DataFrame:
    """Return the output of `collect_list_prefixes` plus the comma-separated `id_list`.

    The list is truncated to `max_bytes` if set, even mid-value, and is null for groups with no values.
    """
    concatenated = F.when(F.col("value_count") > 0, F.array_join("head", ","))
    lists = collect_list_prefixes(members, keys, value_col, max_bytes).withColumn(
        "id_list", concatenated
    )
    return (
        lists
        if max_bytes is None
        else lists.withColumn("id_list", truncate_to_bytes("id_list", max_bytes))
    )


def group_concat(
    members: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tiebreaker_col: str,
    chunk_bytes: int,
) -> DataFrame:
    """Return each group's full list in chunks of about `chunk_bytes`, so row size does not grow with group size.

    Joining a group's `id_list` values with commas in `start_byte` order gives the untruncated list.
    """
    non_null = members.filter(F.col(value_col).isNotNull())
    with_offsets = OrderedGroups(non_null, keys, [value_col, tiebreaker_col]).scan(
        non_null, start=RunningSum(list_item_bytes(value_col))
    )
    chunks = with_offsets.groupBy(
        *keys, F.expr(f"start div {chunk_bytes:d}").alias("piece")
    ).agg(
        F.min("start").alias("start_byte"),
        F.array_join(F.sort_array(F.collect_list(value_col)), ",").alias("id_list"),
    )
    return chunks.drop("piece")


def split_members(lists: DataFrame, column: str = "id_list") -> DataFrame:
    """Explode a list column into one row per item, with `member_id` and its 1-based `member_pos`."""
    items = lists.select(
        "*", F.posexplode(list_items(column)).alias("member_pos", "member_id")
    )
    return items.withColumn("member_pos", F.col("member_pos") + 1)


def explode_peer_pairs(
    lists: DataFrame, keys: Sequence[str], column: str = "id_list"
) -> DataFrame:
    """Pair each item of a byte-limited list with the item at every other position in that list.

    The byte limit bounds the rows per list. Lists are repartitioned in tiles of a few members before they are
    exploded, which balances the load and avoids shuffling the pairs themselves.
    """
    tile_starts = F.sequence(F.lit(1), F.size("items"), F.lit(MEMBERS_PER_TILE))
    tiles = (
        lists.select(*keys, list_items(column).alias("items"))
        .filter(F.size("items") > 1)
        .withColumn("tile", F.explode(tile_starts))
        .repartition(shuffle_partitions(lists.sparkSession), *keys, "tile")
    )
    members = tiles.select(
        "*",
        F.posexplode(F.slice("items", "tile", MEMBERS_PER_TILE)).alias(
            "place", "member_id"
        ),
    )
    pairs = members.select(
        "*", F.posexplode("items").alias("peer_index", "peer_id")
    ).select(
        *keys,
        (F.col("tile") + F.col("place")).cast("long").alias("member_pos"),
        (F.col("peer_index") + 1).cast("long").alias("peer_pos"),
        "member_id",
        "peer_id",
    )
    return pairs.filter("member_pos <> peer_pos")
