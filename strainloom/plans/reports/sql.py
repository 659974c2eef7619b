"""DuckDB SQL reference queries for the summary reports, and exact baselines for the estimates."""

from strainloom.plans.feed.sql import FEED_RECORDS
from strainloom.plans.sql import (
    ORDERABLE_FORMS,
    PROTOCOLS,
    IS_PUBLISHABLE,
    JOIN_TO_GENES,
    clean_sql,
)

FEED_CUBE = f"""
    SELECT ['cms', 'cm', 'cs', 'c', 'ms', 'm', 's', 'total'][grouping(chromosome, mutation_type, strain_type) + 1]
            AS cell_level,
        chromosome, mutation_type, strain_type,
        count(*) AS record_count, count(DISTINCT id_str) AS strain_count, count(DISTINCT id_gene) AS gene_count
    FROM ({FEED_RECORDS}) GROUP BY CUBE (chromosome, mutation_type, strain_type)"""

GENE_RESOURCES = f"""
    WITH carriers AS (
        SELECT id_gene, s.id_str, {IS_PUBLISHABLE} AS is_public, code
        FROM strains s {JOIN_TO_GENES} LEFT JOIN ({ORDERABLE_FORMS}) f ON f.id_str = s.id_str)
    SELECT id_gene, {clean_sql("symbol")} AS gene_symbol,
        (SELECT count(*) FROM alleles WHERE gen_id_gene = id_gene) AS allele_count,
        count(DISTINCT id_str) AS strain_count,
        count(DISTINCT id_str) FILTER (is_public) AS public_count,
        count(DISTINCT id_str) FILTER (is_public AND code = 'L') AS live_count,
        count(DISTINCT id_str) FILTER (is_public AND code = 'E') AS embryo_count,
        count(DISTINCT id_str) FILTER (is_public AND code = 'S') AS sperm_count,
        count(DISTINCT id_str) FILTER (is_public AND code = 'O') AS ovary_count,
        count(DISTINCT id_str) FILTER (is_public AND code = 'C') AS cell_count
    FROM genes LEFT JOIN carriers USING (id_gene) GROUP BY id_gene, symbol"""

TOP_GENES = f"""
    SELECT chromosome, row_number() OVER (PARTITION BY chromosome ORDER BY strain_count DESC, id_gene) AS gene_rank,
        id_gene, gene_symbol, strain_count,
        strain_count / sum(strain_count) OVER (PARTITION BY chromosome) AS strain_share
    FROM (
        SELECT id_gene, {clean_sql("chromosome")} AS chromosome, {clean_sql("symbol")} AS gene_symbol,
            count(DISTINCT id_str) AS strain_count
        FROM strains s {JOIN_TO_GENES} WHERE {IS_PUBLISHABLE} GROUP BY 1, 2, 3)
    QUALIFY gene_rank <= 10"""

OWNER_PORTFOLIOS = f"""
    SELECT *, with_protocol / nullif(public_count, 0) AS protocol_share FROM (
        SELECT id_per, count(id_str) AS strain_count, count(*) FILTER (is_public) AS public_count,
            count(*) FILTER (is_public AND has_protocol) AS with_protocol,
            count(*) FILTER (is_public AND NOT has_form) AS without_form
        FROM people LEFT JOIN (
            SELECT id_str, per_id_per, {IS_PUBLISHABLE} AS is_public,
                EXISTS (FROM ({PROTOCOLS}) p WHERE p.id_str = s.id_str) AS has_protocol,
                EXISTS (FROM ({ORDERABLE_FORMS}) f WHERE f.id_str = s.id_str) AS has_form
            FROM strains s) ON per_id_per = id_per
        GROUP BY id_per)"""

EXACT_CHROMOSOME_DISTINCT_COUNTS = f"""
    SELECT grouping(cleaned) = 1 AS is_total, coalesce(cleaned, '') AS chromosome, count(*) AS record_count,
        count(DISTINCT id_str) AS strains, count(DISTINCT per_id_per) AS owners, count(DISTINCT id_allel) AS alleles
    FROM (SELECT id_str, per_id_per, id_allel, {clean_sql("chromosome")} AS cleaned
        FROM strains s {JOIN_TO_GENES} WHERE {IS_PUBLISHABLE})
    GROUP BY ROLLUP (cleaned)"""

EXACT_GROUP_ROWS = """
    SELECT group_kind, group_id, count(*) AS group_rows,
        (sum(count(*)) OVER (PARTITION BY group_kind))::BIGINT AS total_rows
    FROM (
        SELECT 'owner' AS group_kind, per_id_per AS group_id FROM strains
        UNION ALL SELECT 'allele', alls_id_allel FROM mutations_strains JOIN mutations ON id = mut_id)
    WHERE group_id IS NOT NULL GROUP BY 1, 2"""
