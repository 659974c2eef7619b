"""Cleaning and profiling of manually entered text across the catalogue, including unpublished rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom.functions.text import clean_text, has_separator
from strainloom.operators.frames import create_literal_df, total, union_all
from strainloom.plans.selections import CLEANED_COLUMNS, get_cleaned_table
from strainloom.session import map_in_parallel
from strainloom.sources.catalog import Catalog, Source, open_catalog
from strainloom.sources.schemas import PRIMARY_KEYS
from strainloom.sources.tables import check_no_input_overwrite, write_table
from strainloom.sources.workspace import (
    materialize_in_small_partitions,
    materialize,
    scratch_path,
)

PROFILED_COLUMNS = CLEANED_COLUMNS | {
    "strains": (*CLEANED_COLUMNS["strains"], "str_access", "str_status")
}


def unpivot_text_columns(
    catalog: Catalog, columns: Mapping[str, Sequence[str]] = CLEANED_COLUMNS
) -> DataFrame:
    """Unpivot the text columns to one row per value: `table_name`, `row_id`, `column_name` and `raw_value`."""
    return union_all(
        df.select(
            F.lit(table).alias("table_name"),
            F.col(PRIMARY_KEYS[table]).alias("row_id"),
            *columns[table],
        ).unpivot(
            ["table_name", "row_id"], list(columns[table]), "column_name", "raw_value"
        )
        for table, df in zip(columns, catalog.require(*columns))
    )


def clean_catalog_text(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write cleaned copies of the four tables with text columns, and return every changed value."""
    catalog = open_catalog(spark, source)
    target = target or scratch_path(spark, "clean-catalog")
    raw_values = unpivot_text_columns(catalog)
    check_no_input_overwrite(target, raw_values)
    map_in_parallel(
        spark,
        lambda table: write_table(
            get_cleaned_table(catalog, table), f"{target}/{table}.parquet"
        ),
        CLEANED_COLUMNS,
    )
    return raw_values.withColumn("clean_value", clean_text("raw_value")).filter(
        "raw_value IS DISTINCT FROM clean_value"
    )


def catalog_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each exported text column: nulls, placeholders, separators, maximum length and most frequent value.

    Values are pre-aggregated, so each distinct value is cleaned once and frequent values collapse to one row each.
    """
    group_cols = ["table_name", "column_name"]
    raw_values = materialize_in_small_partitions(
        unpivot_text_columns(open_catalog(spark, source), PROFILED_COLUMNS).drop(
            "row_id"
        )
    )
    value_counts = raw_values.groupBy(*group_cols, "raw_value").count()
    labels = [
        dict(zip(group_cols, (table, column)))
        for table, columns in PROFILED_COLUMNS.items()
        for column in columns
    ]
    value_counts = union_all(
        [
            value_counts,
            create_literal_df(spark, labels, "table_name string, column_name string"),
        ]
    )
    row_count = F.col("count")
    is_not_null = F.col("raw_value").isNotNull()
    profile = (
        value_counts.withColumn("clean_value", clean_text("raw_value"))
        .groupBy(*group_cols)
        .agg(
            total(row_count).alias("row_count"),
            total(F.when(~is_not_null, row_count)).alias("null_count"),
            total(F.when(is_not_null & (F.col("clean_value") == ""), row_count)).alias(
                "blank_count"
            ),
            total(F.when(has_separator("clean_value"), row_count)).alias(
                "separator_count"
            ),
            F.count("raw_value").alias("distinct_count"),
            F.max(F.length("raw_value")).cast("long").alias("max_length"),
            F.min(F.when(is_not_null, F.struct(-row_count, "raw_value")))[
                "raw_value"
            ].alias("top_value"),
            F.max(F.when(is_not_null, row_count).otherwise(0)).alias("top_count"),
        )
    )
    return materialize(profile, spark)
