"""DuckDB SQL reference queries for the database extract, nightly run and public release reports."""

from strainloom.plans.feed.sql import FEED_FILE_LINES, PUBLISHED_SNAPSHOTS
from strainloom.plans.protocols.sql import STRAIN_PROTOCOLS
from strainloom.plans.sql import IS_PUBLISHABLE
from strainloom.plans.xrefs.sql import (
    ALLELE_LINKS,
    OWNER_LINKS,
    STRAINS_WITH_LINK_DIGESTS,
)
from strainloom.sources.schemas import CATALOG_TABLES, TEXT

COLUMN_TOTALS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column.name}' AS column_name, count(*) AS row_count,
        count(*) - count({column.name}) AS null_count, count(DISTINCT {column.name}) AS distinct_count,
        {f"coalesce(sum(strlen({column.name})), 0)" if column.dataType == TEXT else "NULL"}::BIGINT AS text_bytes
    FROM {table}""" for table, schema in CATALOG_TABLES.items() for column in schema)

NIGHTLY_TOTALS = f"""
    SELECT 'strains' AS measure, count(*) AS total FROM strains
    UNION ALL SELECT 'owner_xref', count(owner_xref) FROM ({OWNER_LINKS})
    UNION ALL SELECT 'mutation_xref', count(mutation_xref) FROM ({ALLELE_LINKS})
    UNION ALL SELECT 'genotype_file', count(genotype_file) FROM ({STRAIN_PROTOCOLS})
    UNION ALL SELECT 'feed_lines', count(*) FROM ({FEED_FILE_LINES})
    UNION ALL SELECT 'snapshots', count(*) FROM ({PUBLISHED_SNAPSHOTS})
    UNION ALL SELECT 'expired_snapshots', count(*) FROM ({PUBLISHED_SNAPSHOTS}) WHERE is_expired"""

RELEASE_CONTENTS = f"""
    WITH public AS MATERIALIZED (
        SELECT s.* REPLACE (id_per AS per_id_per) FROM strains s LEFT JOIN people ON id_per = per_id_per
        WHERE {IS_PUBLISHABLE}),
    carried AS (FROM mutations_strains SEMI JOIN public ON id_str = str_id_str SEMI JOIN mutations ON id = mut_id),
    held AS (
        FROM availabilities_strains SEMI JOIN public ON id_str = str_id_str
        SEMI JOIN cv_availabilities ON id = avail_id AND to_distr = 1),
    chains AS (
        SELECT id, id_allel, id_gene FROM mutations SEMI JOIN carried ON mut_id = id
        LEFT JOIN alleles ON id_allel = alls_id_allel LEFT JOIN genes ON id_gene = gen_id_gene),
    others(table_name, row_id, ref_id) AS (
        SELECT 'mutations_strains', str_id_str, mut_id FROM carried
        UNION ALL SELECT 'availabilities_strains', str_id_str, avail_id FROM held
        UNION ALL SELECT DISTINCT 'cv_availabilities', avail_id, NULL FROM held
        UNION ALL SELECT DISTINCT 'people', per_id_per, NULL FROM public
        UNION ALL SELECT 'mutations', id, id_allel FROM chains
        UNION ALL SELECT DISTINCT 'alleles', id_allel, id_gene FROM chains
        UNION ALL SELECT DISTINCT 'genes', id_gene, NULL FROM chains)
    SELECT 'strains' AS table_name, id_str AS row_id, per_id_per AS ref_id, 1::BIGINT AS copies,
        owner_xref_sha256, mutation_xref_sha256
    FROM (WITH strains AS (FROM public) {STRAINS_WITH_LINK_DIGESTS})
    UNION ALL SELECT *, count(*), NULL, NULL FROM others WHERE row_id IS NOT NULL GROUP BY 1, 2, 3"""
