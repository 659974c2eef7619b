"""Reports on the codes used in the catalogue and how they map to the controlled vocabularies."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom import rules
from strainloom.functions.codes import recode_mutation_type
from strainloom.functions.text import clean_text, fill_nulls
from strainloom.operators.frames import total, union_all
from strainloom.plans.selections import get_cleaned_table, get_distributable_forms
from strainloom.sources.catalog import Source, open_catalog


def mutation_type_crosswalk(spark: SparkSession, source: Source) -> DataFrame:
    """Map each (type, subtype) pair in use to its recoded mutation type, with mutation and link counts."""
    catalog = open_catalog(spark, source)
    link_counts = (
        catalog["mutations_strains"].groupBy(F.col("mut_id").alias("id")).count()
    )
    type_counts = (
        get_cleaned_table(catalog, "mutations")
        .join(link_counts, "id", "left")
        .groupBy("main_type", "sub_type")
        .agg(F.count("*").alias("mutation_count"), total("count").alias("link_count"))
    )
    return type_counts.select(
        "main_type",
        "sub_type",
        recode_mutation_type("main_type", "sub_type").alias("mutation_type"),
        F.col("main_type").isin(list(rules.MUTATION_TYPES)).alias("has_rule"),
        (F.col("main_type") == rules.CONGENIC_MUTATION).alias("forces_con"),
        "mutation_count",
        "link_count",
    )


def _count_unknown_codes(
    vocabulary: str,
    df: DataFrame,
    column: str,
    normalize: Callable[[str], Column],
    known_codes: Iterable[str],
) -> DataFrame:
    """Count rows per unknown code, pre-aggregating by raw value so that each is normalized only once."""
    raw_counts = df.groupBy(column).count()
    codes = raw_counts.groupBy(fill_nulls(normalize(column)).alias("code")).agg(
        F.sum("count").alias("row_count")
    )
    return codes.filter(~F.col("code").isin(list(known_codes))).select(
        F.lit(vocabulary).alias("vocabulary"), "*"
    )


def unknown_code_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report codes missing from their vocabulary. These bypass filters or reach the registry unmapped."""
    catalog = open_catalog(spark, source)
    strains, mutations, *_ = catalog.require(
        "strains", "mutations", "availabilities_strains", "cv_availabilities"
    )
    statuses = rules.ARCHIVED_STATUS + rules.ARRIVING_STATUS + rules.UNLISTED_STATUS
    forms = [*rules.FORMS, rules.REDERIVED_FORM]
    return union_all(
        [
            _count_unknown_codes(
                "access",
                strains,
                "str_access",
                F.upper,
                rules.PUBLIC_ACCESS + rules.WITHHELD_ACCESS,
            ),
            _count_unknown_codes("status", strains, "str_status", F.upper, statuses),
            _count_unknown_codes(
                "main_type", mutations, "main_type", clean_text, rules.MUTATION_TYPES
            ),
            _count_unknown_codes(
                "availability", get_distributable_forms(catalog), "code", F.col, forms
            ),
        ]
    )
