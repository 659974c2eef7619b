"""Individual cleaning steps, each applied to all catalogue text in isolation to show which values it changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from strainloom.functions import text
from strainloom.plans.quality.text import unpivot_text_columns
from strainloom.plans.selections import get_cleaned_table
from strainloom.sources.catalog import Source, open_catalog


def _find_values_changed_by(
    transform: Callable[[str], Column], spark: SparkSession, source: Source
) -> DataFrame:
    values = unpivot_text_columns(open_catalog(spark, source)).withColumn(
        "new_value", transform("raw_value")
    )
    return values.filter("raw_value IS DISTINCT FROM new_value")


def find_padded_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return values with leading or trailing whitespace, before and after trimming."""
    return _find_values_changed_by(text.trim_whitespace, spark, source)


def find_quoted_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return values with leading or trailing double quotes, before and after stripping."""
    return _find_values_changed_by(text.strip_quotes, spark, source)


def find_superscript_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return values with superscript tags, before and after conversion to angle brackets."""
    return _find_values_changed_by(text.normalize_superscripts, spark, source)


def find_braced_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return values with braces, before and after conversion to angle brackets."""
    return _find_values_changed_by(text.normalize_braces, spark, source)


def find_placeholder_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return values that consist only of a placeholder."""
    return _find_values_changed_by(text.blank_placeholders, spark, source)


def find_null_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return null values, which are published as empty strings."""
    return _find_values_changed_by(text.fill_nulls, spark, source)


def get_cleaned_strains(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full strains table with all cleaning steps applied."""
    return get_cleaned_table(open_catalog(spark, source), "strains")
