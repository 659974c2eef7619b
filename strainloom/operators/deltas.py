"""Table differences represented as signed row counts, which can be summed, inverted and applied.

A delta has a table's columns plus `_copies`, the change in the row's occurrence count. An update is the old row
with -1 and the new row with +1, so tables with no key or with duplicate rows need no special handling. A column
missing from one side is treated as null. Identical rows are pre-aggregated before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainloom.functions import quoted
from strainloom.operators.frames import union_all
from strainloom.operators.joins import join_skewed, bloom_filter_join

COPIES_COLUMN = "_copies"
COPIES_PER_CHUNK = 10_000


def value_columns(df: DataFrame) -> list[str]:
    """Return the column names of a delta or table, excluding `_copies`."""
    return [name for name in df.columns if name != COPIES_COLUMN]


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Return a 64-bit hash of the names and values of a row's non-null columns.

    Column order does not affect the result. Different seeds give independent hashes.
    """
    hash_inputs = [F.lit(seed)]
    for name in sorted(value_columns(df)):
        hash_inputs += [F.when(F.isnotnull(quoted(name)), name), F.col(quoted(name))]
    return F.xxhash64(*hash_inputs)


def to_delta(df: DataFrame, sign: int = 1) -> DataFrame:
    """Return a delta that inserts the rows, or deletes them if `sign` is -1."""
    return df.withColumn(COPIES_COLUMN, F.lit(sign).cast("long"))


def invert_delta(delta: DataFrame) -> DataFrame:
    """Return the delta that reverts the given one."""
    return delta.withColumn(COPIES_COLUMN, -F.col(COPIES_COLUMN))


def consolidate_deltas(*deltas: DataFrame) -> DataFrame:
    """Sum the deltas' counts per distinct row and drop rows whose net count is zero."""
    df = union_all(deltas)
    return (
        df.groupBy(*map(quoted, value_columns(df)))
        .agg(F.sum(COPIES_COLUMN).alias(COPIES_COLUMN))
        .filter(F.col(COPIES_COLUMN) != 0)
    )


def compute_delta(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the delta that transforms `old_df` into `new_df`."""
    return consolidate_deltas(to_delta(new_df), to_delta(old_df, -1))


def have_equal_rows(old_df: DataFrame, new_df: DataFrame) -> bool:
    """Check whether two tables are equal as multisets by summing 128-bit row hashes, without shuffling rows."""
    signed_hashes = union_all(
        to_delta(
            df.select(row_hash(df, 0).alias("low"), row_hash(df, 1).alias("high")), sign
        )
        for df, sign in ((old_df, -1), (new_df, 1))
    )
    checksum_terms = [
        "1",
        "low >> 32",
        "low << 32 >> 32",
        "high >> 32",
        "high << 32 >> 32",
    ]
    return not any(
        signed_hashes.selectExpr(
            *(f"sum({COPIES_COLUMN} * ({term}))" for term in checksum_terms)
        ).first()
    )


def has_unique_key(df: DataFrame, key: str) -> bool:
    """Check whether every key is unique and non-null."""
    row_count, distinct_key_count = df.agg(F.count("*"), F.count_distinct(key)).first()
    return row_count == distinct_key_count


def find_changed_keys(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows differ, plus null or duplicate keys, which are flagged by `is_invalid`.

    Only the key and a 128-bit hash are shuffled, regardless of row width.
    """
    signed_hashes = union_all(
        to_delta(
            df.select(key, row_hash(df, 0).alias("low"), row_hash(df, 1).alias("high")),
            sign,
        )
        for df, sign in ((old_df, -1), (new_df, 1))
    )
    is_duplicate = F.count("*") + F.abs(F.sum(COPIES_COLUMN)) > 2
    compared = signed_hashes.groupBy(key).agg(
        F.expr("bit_xor(low) <> 0 OR bit_xor(high) <> 0").alias("differs"),
        (F.isnull(key) | is_duplicate).alias("is_invalid"),
    )
    return compared.filter("differs OR is_invalid").drop("differs")


def _filter_affected_rows(
    df: DataFrame, delta: DataFrame, key: str | None, how: str = "left_semi"
) -> DataFrame:
    """Return the rows that a delta could delete or conflict with, or all other rows for an anti join."""
    if not key:
        deleted_hashes = delta.filter(F.col(COPIES_COLUMN) < 0).select(
            row_hash(delta).alias("_hash")
        )
        return _filter_affected_rows(
            df.withColumn("_hash", row_hash(df)), deleted_hashes, "_hash", how
        ).drop("_hash")
    joined = join_skewed(bloom_filter_join(df, delta, key), delta.select(key), key, how)
    return (
        joined.union(bloom_filter_join(df, delta, key, how))
        if how == "left_anti"
        else joined
    )


def _explode_copies(row_counts: DataFrame) -> DataFrame:
    """Repeat each row `_copies` times. Large counts are split into chunks and distributed across tasks."""
    chunk_starts = F.sequence(
        F.lit(0), F.col(COPIES_COLUMN) - 1, F.lit(COPIES_PER_CHUNK)
    )
    chunks = row_counts.filter(F.col(COPIES_COLUMN) > 0).withColumn(
        "_start", F.explode(chunk_starts)
    )
    copy_indices = F.sequence(
        F.lit(1),
        F.least(F.col(COPIES_COLUMN) - F.col("_start"), F.lit(COPIES_PER_CHUNK)),
    )
    return (
        chunks.repartition(row_hash(chunks))
        .withColumn("_start", F.explode(copy_indices))
        .drop("_start", COPIES_COLUMN)
    )


def find_conflicts(
    df: DataFrame, delta: DataFrame, key: str | None = None
) -> DataFrame:
    """Return the keys where a delta conflicts with a table, or the full rows if there is no key.

    `conflict` is "missing" if a row to delete has no exact match in the table, and "taken" if a key would be duplicated.
    """
    net_counts = consolidate_deltas(
        to_delta(_filter_affected_rows(df, delta, key)), delta
    )
    if not key:
        return (
            net_counts.filter(F.col(COPIES_COLUMN) < 0)
            .drop(COPIES_COLUMN)
            .withColumn("conflict", F.lit("missing"))
        )
    conflict = F.when(F.min(COPIES_COLUMN) < 0, "missing").when(
        F.sum(COPIES_COLUMN) > 1, "taken"
    )
    return (
        net_counts.groupBy(key)
        .agg(conflict.alias("conflict"))
        .dropna(subset="conflict")
    )


def apply_delta(
    df: DataFrame,
    delta: DataFrame,
    key: str | None = None,
    untracked_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply a consolidated delta (see `consolidate_deltas`) to a table. Deleting a missing row is a no-op.

    `untracked_cols` are absent from the delta: existing keys keep their values and new keys get null. Unaffected
    rows are pre-filtered with a Bloom filter, so even a large delta shuffles few of them.
    """
    affected = _filter_affected_rows(df, delta, key)
    net_counts = consolidate_deltas(to_delta(affected.drop(*untracked_cols)), delta)
    if key:
        updated = net_counts.filter(F.col(COPIES_COLUMN) > 0).drop(COPIES_COLUMN)
        updated = (
            updated.join(affected.select(key, *untracked_cols), key, "left")
            if untracked_cols
            else updated
        )
    else:
        updated = _explode_copies(net_counts)
    result = union_all([_filter_affected_rows(df, delta, key, "left_anti"), updated])
    return result.select(*map(quoted, dict.fromkeys([*df.columns, *result.columns])))
