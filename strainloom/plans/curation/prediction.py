"""Predict mutation and strain types with text classifiers trained on records that have a known type."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom import rules
from strainloom.operators.classification import predict_types
from strainloom.plans.selections import get_cleaned_table
from strainloom.sources.catalog import Source, open_catalog
from strainloom.sources.workspace import scratch_path

# Every fifth key is held out of training and used to measure accuracy.
HOLDOUT_INTERVAL = 5


def _known_type_or_null(column: str, valid_types: Iterable[str]) -> Column:
    return F.when(F.col(column).isin(list(valid_types)), F.col(column))


def predict_mutation_type(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Predict every mutation's main type from its allele's symbol and name.

    The holdout split is grouped by allele to prevent test text from leaking into the training set.
    """
    catalog = open_catalog(spark, source)
    catalog.require("mutations", "alleles")
    text_columns = ["alls_form", "name"]
    valid_types = [
        code for code in rules.MUTATION_TYPES if code != rules.UNDEFINED_MUTATION
    ]
    mutations = get_cleaned_table(catalog, "mutations").withColumn(
        "known_type", _known_type_or_null("main_type", valid_types)
    )
    df = mutations.join(
        get_cleaned_table(catalog, "alleles"),
        F.expr("alls_id_allel = id_allel"),
        "left",
    ).fillna("", text_columns)
    is_held_out = F.col("alls_id_allel") % HOLDOUT_INTERVAL == 0
    return predict_types(
        df,
        "id",
        text_columns,
        is_held_out,
        target or scratch_path(spark, "mutation-types"),
    )


def predict_strain_type(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Predict every strain's type from its designation, whose punctuation encodes the breeding method."""
    strains = get_cleaned_table(open_catalog(spark, source), "strains")
    df = strains.withColumn(
        "known_type", _known_type_or_null("str_type", rules.STRAIN_TYPES)
    )
    is_held_out = F.col("id_str") % HOLDOUT_INTERVAL == 0
    return predict_types(
        df,
        "id_str",
        ["name"],
        is_held_out,
        target or scratch_path(spark, "strain-types"),
    )
