"""Build a self-contained public release of the catalogue, with no references to withheld strains or missing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom.functions.visibility import Policy
from strainloom.operators.frames import union_all
from strainloom.operators.skew import join_salted
from strainloom.plans.selections import (
    filter_distributable,
    filter_publishable,
    nullify_dangling_references,
)
from strainloom.plans.xrefs.links import (
    LINK_ATTRIBUTE_SEPARATORS,
    LinkOptions,
    rebuild_links,
)
from strainloom.sources.catalog import Catalog, Source, open_catalog
from strainloom.sources.schemas import CATALOG_TABLES, FOREIGN_KEYS, PRIMARY_KEYS
from strainloom.sources.tables import StagedVersion, VersionStore
from strainloom.sources.workspace import scratch_path


def _filter_links_by_keys(
    catalog: Catalog, table: str, strains: DataFrame, related_df: DataFrame
) -> DataFrame:
    """Semi-join a link table to the first columns of `strains` and `related_df`, preserving duplicate rows."""
    links_df = catalog.whole(table)
    key_columns = CATALOG_TABLES[table].fieldNames()
    for join_key, salt_column, parent_df in zip(
        key_columns, reversed(key_columns), (strains, related_df)
    ):
        keys = parent_df.select(parent_df[0].alias(join_key))
        links_df = join_salted(
            links_df,
            keys,
            join_key,
            catalog.hot_keys(table, join_key),
            salt_column,
            "left_semi",
        )
    return links_df


def _filter_referenced_rows(
    catalog: Catalog, parent_table: str, child_df: DataFrame
) -> DataFrame:
    """Return the rows of `parent_table` referenced by the foreign key in `child_df`."""
    (foreign_key,) = (
        column for _, column, table in FOREIGN_KEYS if table == parent_table
    )
    keys = child_df.select(F.col(foreign_key).alias("_key")).distinct()
    return catalog.whole(parent_table).join(
        keys, F.col(PRIMARY_KEYS[parent_table]) == F.col("_key"), "left_semi"
    )


def _write_release(catalog: Catalog, staged: StagedVersion, links: LinkOptions) -> None:
    """Write the release by following foreign keys from the public strains. Each step reads the prior step's output."""
    public_strains = filter_publishable(catalog["strains"], catalog.policy)
    orderable_forms = filter_distributable(catalog["cv_availabilities"])
    mutation_links, availability_links, _ = staged.write(
        mutations_strains=_filter_links_by_keys(
            catalog, "mutations_strains", public_strains, catalog["mutations"]
        ),
        availabilities_strains=_filter_links_by_keys(
            catalog, "availabilities_strains", public_strains, orderable_forms
        ),
        people=_filter_referenced_rows(catalog, "people", public_strains),
    )
    mutations, _ = staged.write(
        mutations=nullify_dangling_references(
            catalog,
            _filter_referenced_rows(catalog, "mutations", mutation_links),
            "alls_id_allel",
        ),
        cv_availabilities=_filter_referenced_rows(
            catalog, "cv_availabilities", availability_links
        ),
    )
    staged.write(
        alleles=nullify_dangling_references(
            catalog,
            _filter_referenced_rows(catalog, "alleles", mutations),
            "gen_id_gene",
        )
    )
    release_catalog = catalog.overlaid(staged.folder).replacing(strains=public_strains)
    strains = nullify_dangling_references(
        catalog,
        filter_publishable(catalog.whole("strains"), catalog.policy),
        "per_id_per",
    )
    linked_strains = rebuild_links(
        release_catalog, list(LINK_ATTRIBUTE_SEPARATORS), links, onto=strains
    )
    staged.write(
        strains=linked_strains,
        genes=_filter_referenced_rows(catalog, "genes", release_catalog["alleles"]),
    )


def summarize_release(release: Catalog) -> DataFrame:
    """Return the key, foreign key and `copies` count of each table's distinct rows, plus link digests for strains."""
    foreign_keys = {table: column for table, column, _ in FOREIGN_KEYS}

    def summarize_table(table: str, df: DataFrame) -> DataFrame:
        foreign_key = (
            F.col(foreign_keys[table])
            if table in foreign_keys
            else F.lit(None).cast("long")
        )
        keys = [
            F.lit(table).alias("table_name"),
            df[0].alias("row_id"),
            foreign_key.alias("ref_id"),
        ]
        if table not in PRIMARY_KEYS:
            return df.groupBy(*keys).agg(F.count("*").alias("copies"))
        digests = (
            F.sha2(column, 256).alias(f"{column}_sha256")
            for column in LINK_ATTRIBUTE_SEPARATORS
            if column in df.columns
        )
        return df.select(*keys, F.lit(1).cast("long").alias("copies"), *digests)

    return union_all(
        map(summarize_table, CATALOG_TABLES, release.require(*CATALOG_TABLES))
    )


def public_catalog_release(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    links: LinkOptions = LinkOptions(),
    policy: Policy | None = None,
) -> DataFrame:
    """Save the publishable strains and all rows they reference as one version of eight tables, and return a summary.

    Only distributable forms are kept, dangling references are set to null, and links are rebuilt among the released
    strains. The version can be read as a regular source and produces the same feed as the full catalogue.
    """
    catalog = open_catalog(spark, source, policy)
    catalog.require(*CATALOG_TABLES)
    with VersionStore(
        spark, target or scratch_path(spark, "releases")
    ).adding() as staged:
        _write_release(catalog, staged, links)
    return summarize_release(open_catalog(spark, staged.path))
