"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) splits a skewed partition only after the shuffle write, and does not apply to streaming
queries or when disabled. Salting has neither limitation.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from strainloom.functions import quoted
from strainloom.operators.joins import join_skewed
from strainloom.session import shuffle_partitions

# A key is hot, and gets salted, if it has more rows than one share (1 / SHARES_PER_PARTITION) of an average partition.
SHARES_PER_PARTITION = 4
SAMPLES_PER_SHARE = 64


@dataclass(frozen=True)
class HotKeys:
    """Hot key hashes, grouped by their number of salt buckets (a power of two)."""

    hashes: Mapping[int, Sequence[int]]

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def ways(self, key_field: StructField) -> Column:
        """Return the number of salt buckets for each row's key, which is 1 unless the key is hot.

        Hashes depend on the data type, so use the same `key_field` for both sides of a join.
        """
        hash_expr = f"xxhash64(try_cast({quoted(key_field.name)} AS {key_field.dataType.simpleString()}))"
        bucket_cases = (
            F.when(
                F.expr(
                    f"{hash_expr} IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"
                ),
                num_buckets,
            )
            for num_buckets, hashes in self.hashes.items()
        )
        return F.coalesce(*bucket_cases, F.lit(1)).cast("long")


def fits_broadcast(df: DataFrame, growth_factor: int = 1) -> bool:
    """Return whether Spark's size estimate for `df`, times `growth_factor`, is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        growth_factor * df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= threshold
    )


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Detect a column's hot keys, including null, by sampling. This affects join performance, never join results.

    There are at most a few hot keys per shuffle partition, regardless of row count. A table small enough to
    broadcast cannot overload a task, so it is not sampled.
    """
    if fits_broadcast(df) or not (row_count := df.count()):
        return HotKeys({})
    num_shares = SHARES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    sample_size = min(row_count, SAMPLES_PER_SHARE * num_shares)
    counts = (
        df.select(F.xxhash64(key).alias("hash"))
        .sample(sample_size / row_count, seed=0)
        .groupBy("hash")
        .count()
    )
    hashes = defaultdict(list)
    for key_hash, count in counts.filter(F.col("count") > SAMPLES_PER_SHARE).collect():
        hashes[2 ** math.ceil(math.log2(2 * num_shares * count / sample_size))].append(
            key_hash
        )
    return HotKeys(dict(hashes))


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: HotKeys,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting `hot_keys` to distribute their rows across tasks.

    The salt is a hash of the `salt_by` column, so it is deterministic across task retries. Only lookup rows with
    a hot key are replicated, once per salt bucket.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of lookup rows")
    if not hot_keys:
        return join_skewed(df, lookup, key, how)
    num_buckets = hot_keys.ways(df.schema[key])
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), num_buckets))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return join_skewed(salted, replicated_lookup, [key, "_salt"], how).drop("_salt")
