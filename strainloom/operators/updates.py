"""Table updates as transformations: each takes a DataFrame and returns the updated one."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainloom.functions import quoted
from strainloom.operators.joins import join_skewed


def get_latest_by_key(
    updates: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `order_by`. Partial aggregation deduplicates before the shuffle."""
    value_columns = [name for name in updates.columns if name not in keys]
    if len(value_columns) == 1 and value_columns == list(order_by):
        return updates.groupBy(*keys).agg(F.max(*value_columns).alias(*value_columns))
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return (
        updates.groupBy(*keys).agg(latest.alias("_winner")).select(*keys, "_winner.*")
    )


def reset_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Set the given columns to null on every row."""
    return df.withColumns(
        {name: F.lit(None).cast(df.schema[name].dataType) for name in columns}
    )


def update_by_key(
    df: DataFrame, updates: DataFrame, key: str, hot_keys: bool = False
) -> DataFrame:
    """Overwrite each row's values with those of the update matching its key, including null values.

    `updates` has one row per key and the columns to set. No rows are inserted or deleted, null keys never
    match, and columns missing from `df` are added, with null on unmatched rows. Set `hot_keys` if the join
    key is skewed: the join then gets dedicated shuffles whose partitions Spark can split.
    """
    columns = [name for name in updates.columns if name != key]
    update_structs = updates.filter(F.col(key).isNotNull()).select(
        key, F.struct(*columns).alias("_update")
    )
    update = F.col("_update")
    assignments = {
        name: F.when(update.isNotNull(), update[name]).otherwise(
            F.col(name) if name in df.columns else None
        )
        for name in columns
    }
    joined = (
        join_skewed(df, update_structs, key, "left")
        if hot_keys
        else df.join(update_structs, key, "left")
    )
    return joined.withColumns(assignments).select(
        *map(quoted, dict.fromkeys([*df.columns, *columns]))
    )
