"""Compute the impact of changes to any catalog table on the feed, processing only the affected strains.

Foreign keys are traversed backwards from the changed rows to their strains, then forwards to every row those strains'
records depend on. The regular feed logic then runs on that subset, with and without the changes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom.operators.deltas import COPIES_COLUMN, invert_delta, compute_delta
from strainloom.operators.frames import union_all
from strainloom.operators.skew import join_salted
from strainloom.plans.changes.journal import Journal
from strainloom.plans.changes.patch import Patch
from strainloom.plans.feed.records import FEED_TABLES, build_feed_records, project_feed
from strainloom.sources.catalog import Catalog, Source, open_catalog
from strainloom.sources.pruning import KeyFilter
from strainloom.sources.schemas import DERIVED_VALUES, FOREIGN_KEYS, PRIMARY_KEYS
from strainloom.sources.workspace import materialize, materialize_all

LINK_TABLES = ("mutations_strains", "availabilities_strains")
# Maps each table to its (foreign key, parent table), excluding relationships that involve `strains`.
PARENT_REFERENCES = {
    table: (foreign_key, parent)
    for table, foreign_key, parent in FOREIGN_KEYS
    if "strains" not in (table, parent)
}


def _filter_referencing_rows(
    catalog: Catalog, table: str, foreign_key: str, keys: DataFrame
) -> DataFrame:
    """Return rows whose foreign key is in the materialized `keys`. Hot keys are salted to mitigate skew."""
    keys = keys.toDF(foreign_key)
    salt_column = next(name for name in catalog[table].columns if name != foreign_key)
    pruned = KeyFilter(keys, foreign_key).narrow(catalog.whole(table))
    return join_salted(
        pruned,
        keys,
        foreign_key,
        catalog.hot_keys(table, foreign_key),
        salt_column,
        "left_semi",
    )


def _find_affected_rows(
    catalog: Catalog, patch: Patch, table: str, column: str
) -> list[DataFrame]:
    """Select `column` from the rows of a table that changed or that transitively reference a changed row."""
    affected_dfs = [patch.tables[table]] if table in patch.tables else []
    if table in PARENT_REFERENCES:
        foreign_key, parent = PARENT_REFERENCES[table]
        if parent_key_dfs := _find_affected_rows(
            catalog, patch, parent, PRIMARY_KEYS[parent]
        ):
            affected_dfs.append(
                _filter_referencing_rows(
                    catalog,
                    table,
                    foreign_key,
                    materialize(union_all(parent_key_dfs).distinct()),
                )
            )
    return [df.select(column) for df in affected_dfs]


def find_affected_strains(catalog: Catalog, patch: Patch) -> DataFrame:
    """Return the `id_str` of every strain whose records a patch could affect.

    The catalog can be from before or after the patch, because the rows linking a strain to its nearest changed row
    are the same in both states.
    """
    id_dfs = [
        catalog["strains"].select("id_str").limit(0),
        *_find_affected_rows(catalog, patch, "strains", "id_str"),
    ]
    id_dfs += [
        df.toDF("id_str")
        for table in LINK_TABLES
        for df in _find_affected_rows(catalog, patch, table, "str_id_str")
    ]
    return materialize(union_all(id_dfs).dropna().distinct())


def _subset_catalog(catalog: Catalog, patch: Patch, strain_ids: DataFrame) -> Catalog:
    """Restrict the catalog to the rows needed to build the given strains' records before and after the patch."""
    strains = KeyFilter(strain_ids, "id_str").pick(catalog.whole("strains"))
    strains = strains.withColumns(
        {name: F.lit(None).cast("string") for name in DERIVED_VALUES}
    )
    links = (
        _filter_referencing_rows(catalog, table, "str_id_str", strain_ids)
        for table in LINK_TABLES
    )
    tables = dict(zip(("strains", *LINK_TABLES), materialize_all(strains, *links)))
    for table in ("mutations_strains", "mutations", "alleles"):
        foreign_key, parent = PARENT_REFERENCES[table]
        parent_keys = union_all(
            dfs[table].select(foreign_key)
            for dfs in (tables, patch.tables)
            if table in dfs
        )
        key = PRIMARY_KEYS[parent]
        tables[parent] = materialize(
            KeyFilter(parent_keys.toDF(key).distinct(), key).pick(catalog.whole(parent))
        )
    return catalog.replacing(**tables)


def compute_feed_delta(
    catalog: Catalog, patch: Patch, corrected: bool = False
) -> DataFrame:
    """Compute the feed delta that results from applying a patch to the catalog."""
    catalog.require(*FEED_TABLES)
    patch = Patch(
        patch.spark,
        {table: delta for table, delta in patch.tables.items() if table in FEED_TABLES},
    )
    before = _subset_catalog(catalog, patch, find_affected_strains(catalog, patch))
    after = patch.applied_to(before)
    if patch.tables:
        after = after.replacing(
            **dict(zip(patch.tables, materialize_all(*map(after.whole, patch.tables))))
        )
    return compute_delta(
        *(
            project_feed(build_feed_records(snapshot, corrected))
            for snapshot in (before, after)
        )
    )


def feed_changes_since(
    spark: SparkSession,
    source: Source,
    journal: str,
    since: date,
    corrected: bool = False,
) -> DataFrame:
    """Return the records to add and remove for a registry that last received the feed on `since`.

    `copies_delta` is the net change in each record's count since that date. The source must be a captured extract.
    """
    catalog = open_catalog(spark, source)
    reverse_delta = compute_feed_delta(
        catalog, Journal(spark, journal).patch_to(catalog, since), corrected
    )
    return invert_delta(reverse_delta).withColumnRenamed(COPIES_COLUMN, "copies_delta")
