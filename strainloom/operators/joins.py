"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from strainloom.functions import quoted
from strainloom.session import shuffle_partitions

# The Bloom filter has at most 2^18 rows of four 64-bit words, regardless of the number of keys.
BLOOM_BLOCK_BITS = 18
BLOOM_WORDS = 4


def join_skewed(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join a DataFrame with hot keys to a lookup table so that adaptive execution can split skewed partitions.

    Spark spreads a hot key over many tasks only if both sides of the join come directly from a shuffle and
    no downstream step relies on its partitioning. That fails in the most common case, where the lookup is an
    aggregate by the same key. Comparing the first join key through an equivalent expression, which matches no
    aggregation's partitioning, forces dedicated shuffles for the join.
    """
    first_key, *other_keys = join_keys = [on] if isinstance(on, str) else on
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    if isinstance(lookup.schema[first_key].dataType, IntegralType):
        first_condition = f"~`{first_key}` = ~`{aliases[first_key]}`"
    else:
        first_condition = f"`{first_key}` <=> `{aliases[first_key]}` AND `{aliases[first_key]}` IS NOT NULL"
    condition = F.expr(
        " AND ".join(
            [first_condition, *(f"`{key}` = `{aliases[key]}`" for key in other_keys)]
        )
    )
    return df.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def bloom_filter_join(
    df: DataFrame, keys_df: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose key may be in `keys_df`, or all other rows for "left_anti", without shuffling `df`.

    The keys, including null, are broadcast as a blocked Bloom filter. It has no false negatives and gives the same
    result for rows with equal keys. The false positive rate stays low until it holds many millions of keys.
    """
    key_types = [side.schema[key].dataType for side in (df, keys_df)]
    common_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in key_types)
        else key_types[0].simpleString()
    )
    key_hash = f"xxhash64(try_cast({quoted(key)} AS {common_type}))"
    block = f"shiftrightunsigned({key_hash}, {64 - BLOOM_BLOCK_BITS})"
    masks = {
        f"_word_{word}": f"shiftleft(1L, int({key_hash} >> {6 * word} & 63))"
        for word in range(BLOOM_WORDS)
    }
    words = [F.expr(f"bit_or({mask})").alias(name) for name, mask in masks.items()]
    condition = " AND ".join(
        [
            f"{block} = _block",
            *(f"({name} & {mask}) <> 0" for name, mask in masks.items()),
        ]
    )
    return df.join(
        F.broadcast(keys_df.groupBy(F.expr(block).alias("_block")).agg(*words)),
        F.expr(condition),
        how,
    )


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that is much larger than Spark estimates, such as after an explode."""
    return df.hint("merge")


def pairs_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    size_col: str,
    rows_per_salt: int = 64,
) -> DataFrame:
    """Return the keys and every pair of values in their group, as `low` and `high`.

    `size_col` is an upper bound on the group's row count. Each group is salted into buckets of about
    `rows_per_salt` rows, so that no single task generates all of its pairs.
    """
    num_salts = F.ceil(F.col(size_col) / rows_per_salt)
    low = df.select(
        *keys,
        F.col(value_col).alias("low"),
        F.pmod(F.xxhash64(value_col), num_salts).alias("_strip"),
    )
    high = df.select(
        *keys,
        F.col(value_col).alias("high"),
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_strip"),
    )
    low = low.repartition(shuffle_partitions(df.sparkSession), *keys, "_strip")
    return (
        low.join(never_broadcast(high), [*keys, "_strip"])
        .filter("low < high")
        .drop("_strip")
    )
