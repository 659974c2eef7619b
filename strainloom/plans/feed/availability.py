"""Compute the registry's `state` field, which lists the forms in which a strain can be ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom import rules
from strainloom.functions.codes import default_state, recode_availability
from strainloom.functions.text import fill_nulls
from strainloom.operators.joins import join_skewed
from strainloom.plans.selections import filter_distributable
from strainloom.sources.catalog import Catalog, Source, open_catalog

SMALL_VOCABULARY_THRESHOLD = 48


def _collect_slots(
    availabilities: DataFrame, slots: DataFrame, vocab_threshold: int
) -> DataFrame:
    """Aggregate `form_count` and `slots` per strain, concatenating one `slot` per matching row in vocabulary order.

    A small vocabulary uses one conditional count per entry, which needs no join and only one shuffle. For a larger
    one, duplicates are pre-aggregated so that each strain's collected list is bounded by the vocabulary size.
    """
    entries = sorted(slots.take(vocab_threshold + 1))
    if 0 < len(entries) <= vocab_threshold:
        repeat_sql = ", ".join(
            f"repeat('{slot}', int(count_if(avail_id = {key})))"
            for key, slot in entries
        )
        grouped = availabilities.filter(
            F.col("avail_id").isin([key for key, _ in entries])
        ).groupBy("id_str")
        return grouped.agg(
            F.count("*").alias("form_count"),
            F.expr(f"concat({repeat_sql})").alias("slots"),
        )
    counts = join_skewed(
        availabilities.groupBy("id_str", "avail_id").count(), slots, "avail_id"
    )
    sorted_slots = F.expr(
        "sort_array(collect_list(struct(avail_id, repeat(slot, int(count)) AS text))).text"
    )
    return counts.groupBy("id_str").agg(
        F.sum("count").alias("form_count"),
        F.array_join(sorted_slots, "").alias("slots"),
    )


def compute_strain_states(
    catalog: Catalog,
    corrected: bool = False,
    vocab_threshold: int = SMALL_VOCABULARY_THRESHOLD,
) -> DataFrame:
    """Compute `form_count` and `state` for each strain with a distributable form, without applying the default state.

    The legacy format gives every form except "rederived" a slot, in vocabulary order: duplicates are kept, and an
    unknown form after a known one leaves an extra comma. With `corrected`, each known form is listed once.
    """
    if corrected:
        slot = F.concat(F.lit(","), recode_availability("code", corrected=True))
        state = F.expr(
            "array_join(array_distinct(split(substring(slots, 2), ',')), ',')"
        )
    else:
        has_slot = ~F.col("code").eqNullSafe(rules.REDERIVED_FORM)
        slot = F.when(
            has_slot, F.concat(F.lit(","), fill_nulls(recode_availability("code")))
        )
        state = F.ltrim("slots", F.lit(","))
    slots = (
        filter_distributable(catalog["cv_availabilities"])
        .select("id", fill_nulls(slot))
        .toDF("avail_id", "slot")
    )
    availabilities = (
        catalog["availabilities_strains"]
        .withColumnRenamed("str_id_str", "id_str")
        .filter("id_str IS NOT NULL")
    )
    return _collect_slots(availabilities, slots, vocab_threshold).select(
        "id_str", "form_count", state.alias("state")
    )


def attach_state(strains: DataFrame, states: DataFrame) -> DataFrame:
    """Add `state`, with the default applied, without dropping or duplicating rows."""
    return strains.join(states.select("id_str", "state"), "id_str", "left").withColumn(
        "state", default_state("state")
    )


def availability_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return each strain's registry state and whether it is the default rather than a recorded form."""
    catalog = open_catalog(spark, source)
    strains = catalog["strains"].join(compute_strain_states(catalog), "id_str", "left")
    return strains.select(
        "id_str",
        F.coalesce("form_count", F.lit(0)).alias("form_count"),
        default_state("state").alias("state"),
        (fill_nulls("state") == "").alias("is_default"),
    )
