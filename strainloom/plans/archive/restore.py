"""Normalize flat exports back into catalog tables, to recover a lost catalog or import another collection."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom import rules
from strainloom.functions.codes import recode
from strainloom.functions.lines import first_field, is_record
from strainloom.operators.frames import create_literal_df
from strainloom.operators.joins import join_skewed
from strainloom.operators.ordered import add_row_numbers
from strainloom.operators.skew import find_hot_keys, join_salted
from strainloom.plans.archive.snapshots import parse_records
from strainloom.plans.feed.records import FEED_TABLES
from strainloom.plans.selections import (
    get_distributable_forms,
    join_catalog,
    join_mutation_chains,
)
from strainloom.session import map_in_parallel
from strainloom.sources.catalog import Catalog, Source, open_catalog
from strainloom.sources.schemas import CATALOG_TABLES, PRIMARY_KEYS
from strainloom.sources.tables import VersionStore
from strainloom.sources.workspace import materialize, scratch_path

# The record fields that form each table's natural key. Surrogate keys are assigned in natural key order.
GENE_COLUMNS = ("chromosome", "gene_accession", "gene_symbol", "gene_name")
ALLELE_COLUMNS = (*GENE_COLUMNS, "allele_accession", "allele_symbol", "allele_name")
NATURAL_KEYS = {
    "genes": GENE_COLUMNS,
    "alleles": ALLELE_COLUMNS,
    "mutations": (*ALLELE_COLUMNS, "main_type", "sub_type"),
    "strains": ("strain_id", "designation", "state"),
}
# Target-to-source column mapping for each restored table. Columns that keep their name are omitted.
SOURCE_COLUMN_MAP = {
    "strains": {"public_id": "strain_id", "name": "designation"},
    "mutations_strains": {"str_id_str": "id_str", "mut_id": "id"},
    "mutations": {"alls_id_allel": "id_allel"},
    "alleles": {
        "gen_id_gene": "id_gene",
        "mgi_ref": "allele_accession",
        "alls_form": "allele_symbol",
        "name": "allele_name",
    },
    "genes": {
        "mgi_ref": "gene_accession",
        "symbol": "gene_symbol",
        "name": "gene_name",
    },
    "availabilities_strains": {"str_id_str": "id_str"},
}


def to_catalog_mutation_type(
    mutation_type: Column, strain_type: Column
) -> dict[str, Column]:
    """Map a feed record's mutation type back to the catalog's `main_type` and `sub_type`."""
    subtypes = {
        code: (main, sub)
        for main, codes in rules.MUTATION_SUBTYPES.items()
        for sub, code in codes.items()
    }
    main_types = {
        code: main
        for main, code in rules.MUTATION_TYPES.items()
        if main != rules.CONGENIC_MUTATION
    }
    main_types |= {code: main for code, (main, _) in subtypes.items()}
    is_other = mutation_type == rules.MUTATION_TYPES[rules.CONGENIC_MUTATION]
    congenic = F.when(
        is_other & (strain_type == rules.CONGENIC_STRAIN), rules.CONGENIC_MUTATION
    )
    return {
        "main_type": F.coalesce(
            congenic, recode(mutation_type, main_types), mutation_type
        ),
        "sub_type": recode(
            mutation_type, {code: sub for code, (_, sub) in subtypes.items()}
        ),
    }


def get_latest_records(archive: DataFrame) -> DataFrame:
    """Return the records of each non-empty `strain_id` from its latest export, with catalog mutation types."""
    records = parse_records(archive).filter("strain_id <> ''")
    latest_dates = records.groupBy("strain_id").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    latest_records = join_skewed(
        records, latest_dates, ["strain_id", "snapshot_date"], "left_semi"
    )
    return latest_records.withColumns(
        to_catalog_mutation_type(F.col("mutation_type"), F.col("strain_type"))
    )


def find_unusable_lines(archive: DataFrame) -> DataFrame:
    """Return the lines that no strain can be restored from, with a rejection `reason`."""
    reason = F.when(~is_record("line_text"), "malformed").when(
        first_field("line_text") == "", "no_strain_id"
    )
    return archive.withColumn("reason", reason).dropna(subset="reason")


def _assign_surrogate_keys(records: DataFrame, table: str) -> DataFrame:
    """Materialize a table's distinct `NATURAL_KEYS` with surrogate keys, plus type and last export date for strains."""
    key_columns = NATURAL_KEYS[table]
    df = records.select(*key_columns).distinct()
    if table == "strains":
        congenic = F.lit(rules.CONGENIC_STRAIN)
        str_type = F.coalesce(F.min(F.nullif("strain_type", congenic)), congenic)
        df = records.groupBy(*key_columns).agg(
            str_type.alias("str_type"), F.max("snapshot_date").alias("snapshot_date")
        )
    return materialize(add_row_numbers(df, key_columns, PRIMARY_KEYS[table]))


def _with_parent_key(
    df: DataFrame, parent_table: str, parent_df: DataFrame, salt_by: str
) -> DataFrame:
    """Add a foreign key to a materialized `df` by joining on a hash of the parent's tab-free natural key fields."""
    key_hash = F.unhex(
        F.sha2(F.concat_ws("\t", *NATURAL_KEYS[parent_table]), 256)
    ).alias("identity")
    df = df.select("*", key_hash)
    parent_keys = parent_df.select(key_hash, PRIMARY_KEYS[parent_table])
    return join_salted(
        df, parent_keys, "identity", find_hot_keys(df, "identity"), salt_by
    ).drop("identity")


def _conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Conform `df` to a catalog table's schema, mapping columns via `SOURCE_COLUMN_MAP` or by name, else to null."""

    def resolve_column(column: str) -> Column:
        source_column = SOURCE_COLUMN_MAP.get(table, {}).get(column, column)
        if column == "mgi_ref":
            return F.regexp_replace(
                source_column, rf"\A\Q{rules.ACCESSION_PREFIX}\E", ""
            )
        return F.col(source_column) if source_column in df.columns else F.lit(None)

    return df.select(
        *(
            resolve_column(field.name).cast(field.dataType).alias(field.name)
            for field in CATALOG_TABLES[table]
        )
    )


def _build_availability_tables(strains: DataFrame) -> dict[str, DataFrame]:
    """Build the lookup table of distributable forms, and link each strain to the distinct known forms in its state."""
    form_ids = {code: key for key, code in enumerate(rules.FORMS, 1)}
    vocabulary = [
        {"id": key, "code": code, "to_distr": 1} for code, key in form_ids.items()
    ]
    forms = strains.select(
        "id_str", F.explode(F.array_distinct(F.split("state", ","))).alias("form")
    )
    links = forms.withColumn(
        "avail_id",
        recode("form", {rules.FORMS[code]: key for code, key in form_ids.items()}),
    )
    return {
        "cv_availabilities": create_literal_df(
            strains.sparkSession, vocabulary, "id long, code string, to_distr long"
        ),
        "availabilities_strains": links.dropna(),
    }


def normalize(archive: DataFrame) -> dict[str, DataFrame]:
    """Rebuild the feed's seven source tables, with surrogate keys from 1 that depend only on the exports' contents.

    Strains in the latest export are marked public and archived. All others get null access and status.
    """
    records = materialize(get_latest_records(archive))
    genes, alleles, mutations, strains = map_in_parallel(
        archive.sparkSession, partial(_assign_surrogate_keys, records), NATURAL_KEYS
    )
    links = _with_parent_key(records, "mutations", mutations, "line_no").select(
        "id", "line_no", *NATURAL_KEYS["strains"]
    )
    is_current = F.col("snapshot_date") == F.lit(
        archive.agg(F.max("snapshot_date")).first()[0]
    ).cast("date")
    status_codes = {
        "str_access": rules.PUBLIC_ACCESS[0],
        "str_status": rules.ARCHIVED_STATUS[0],
    }
    tables = {
        "strains": strains.withColumns(
            {column: F.when(is_current, code) for column, code in status_codes.items()}
        ),
        "mutations_strains": _with_parent_key(
            materialize(links), "strains", strains, "line_no"
        ),
        "mutations": _with_parent_key(mutations, "alleles", alleles, "id"),
        "alleles": _with_parent_key(alleles, "genes", genes, "id_allel"),
        "genes": genes,
    }
    return {
        table: _conform_to_schema(table, df)
        for table, df in (tables | _build_availability_tables(strains)).items()
    }


def denormalize_restored_links(catalog: Catalog) -> DataFrame:
    """Return one row per strain-mutation link, with its joined keys and values and the strain's sorted form `codes`."""
    strains, *_ = catalog.require(*FEED_TABLES)
    codes = (
        get_distributable_forms(catalog)
        .groupBy("id_str")
        .agg(F.sort_array(F.collect_set("code")).alias("codes"))
    )
    return join_catalog(
        catalog, strains.join(codes, "id_str", "left"), join_mutation_chains(catalog)
    ).selectExpr(
        *("id_str", "mut_id", "id_allel", "id_gene"),
        *(
            "public_id AS strain_id",
            "name AS designation",
            "str_type AS strain_type",
            "str_access",
            "str_status",
        ),
        *("coalesce(codes, array()) AS codes", "main_type", "sub_type"),
        *("allele_accession AS allele_mgi_ref", "allele_symbol", "allele_name"),
        *("chromosome", "gene_accession AS gene_mgi_ref", "gene_symbol", "gene_name"),
    )


def restore_catalog_from_exports(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Restore catalog tables from the exports in `feed_archive`, and return the saved links, denormalized.

    The seven tables and a `quarantine` table of unusable lines are committed atomically as the next version under
    `target`. That version can be used as the feed's source.
    """
    archive = open_catalog(spark, source)["feed_archive"]
    with VersionStore(
        spark, target or scratch_path(spark, "restored")
    ).adding() as staged_version:
        staged_version.write(
            **normalize(archive), quarantine=find_unusable_lines(archive)
        )
    return denormalize_restored_links(open_catalog(spark, staged_version.path))
