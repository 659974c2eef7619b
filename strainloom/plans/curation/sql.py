"""DuckDB SQL equivalents of the merge and name similarity jobs. All name pairs that share a trigram are compared."""

from strainloom.plans.sql import clean_sql


def _normalize_sql(column: str) -> str:
    return f"translate({clean_sql(column)}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


NORMALIZED_VALUES = f"""
    SELECT id_str, {_normalize_sql("public_id")} AS public_id, {_normalize_sql("name")} AS name FROM strains"""

SIMILAR_NAMES = f"""
    WITH designations AS (
        SELECT min(id_str) AS id_str,
            list_distinct(list_transform(range(1, length(name) - 1), lambda start: substring(name, start, 3)))
                AS trigrams
        FROM ({NORMALIZED_VALUES}) WHERE contains(name, '/') AND length(name) >= 10 GROUP BY name),
    parts AS MATERIALIZED (SELECT id_str, len(trigrams) AS size, unnest(trigrams) AS trigram FROM designations)
    SELECT a.id_str AS id_str_a, b.id_str AS id_str_b, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM parts a JOIN parts b ON a.trigram = b.trigram AND a.id_str < b.id_str
        AND 20 * a.size >= 17 * b.size AND 20 * b.size >= 17 * a.size
    GROUP BY a.id_str, b.id_str, a.size, b.size HAVING similarity >= 0.85"""

_DUPLICATE_ALLELES = f"""
    WITH named AS (
        SELECT id_allel, id_gene, {clean_sql("alls_form")} AS symbol,
            ltrim(regexp_replace({clean_sql("a.mgi_ref")}, '^([Mm][Gg][Ii]:)+', ''), '0') AS accession
        FROM alleles a LEFT JOIN genes ON id_gene = gen_id_gene)
    SELECT id_allel, first_value(id_allel) OVER copies AS merged_into, accession, symbol,
        id_gene IS DISTINCT FROM first_value(id_gene) OVER copies AS changes_gene
    FROM named WHERE symbol <> '' AND regexp_full_match(accession, '[0-9]+')
    WINDOW copies AS (PARTITION BY accession, symbol ORDER BY id_gene IS NULL, id_allel)
    QUALIFY id_allel <> merged_into"""

REMAPPED_MUTATIONS = f"""
    SELECT id, coalesce(merged_into, alls_id_allel) AS alls_id_allel, main_type, sub_type, id_allel AS merged_from
    FROM mutations LEFT JOIN ({_DUPLICATE_ALLELES}) ON id_allel = alls_id_allel"""

PENDING_ALLELE_MERGES = f"""
    SELECT *, (SELECT count(*) FROM mutations WHERE alls_id_allel = id_allel) AS mutation_count
    FROM ({_DUPLICATE_ALLELES})"""


# Common table expressions that produce the four consolidated tables (`merged_genes`, etc.).
CONSOLIDATION = f"""
    gene_merges AS MATERIALIZED (
        SELECT id_gene AS removed_key,
            first_value(id_gene) OVER (PARTITION BY accession, symbol ORDER BY chromosome = '', id_gene) AS merged_into
        FROM (SELECT id_gene, {clean_sql("symbol")} AS symbol, {clean_sql("chromosome")} AS chromosome,
            ltrim(regexp_replace({clean_sql("mgi_ref")}, '^([Mm][Gg][Ii]:)+', ''), '0') AS accession FROM genes)
        WHERE symbol <> '' AND regexp_full_match(accession, '[0-9]+') QUALIFY removed_key <> merged_into),
    allele_merges AS MATERIALIZED (SELECT id_allel AS removed_key, merged_into FROM ({_DUPLICATE_ALLELES})),
    repointed_mutations AS MATERIALIZED (SELECT * EXCLUDE (merged_from) FROM ({REMAPPED_MUTATIONS})),
    mutation_merges AS MATERIALIZED (
        SELECT id AS removed_key,
            min(id) OVER (PARTITION BY alls_id_allel, {clean_sql("main_type")}, {clean_sql("sub_type")}) AS merged_into
        FROM repointed_mutations WHERE alls_id_allel IS NOT NULL QUALIFY removed_key <> merged_into),
    merged_genes AS MATERIALIZED (FROM genes ANTI JOIN gene_merges ON id_gene = removed_key),
    merged_alleles AS MATERIALIZED (
        SELECT a.* REPLACE (coalesce(merged_into, gen_id_gene) AS gen_id_gene)
        FROM (FROM alleles ANTI JOIN allele_merges ON id_allel = removed_key) a
        LEFT JOIN gene_merges ON gen_id_gene = removed_key),
    merged_mutations AS MATERIALIZED (FROM repointed_mutations ANTI JOIN mutation_merges ON id = removed_key),
    merged_mutations_strains AS MATERIALIZED (
        SELECT DISTINCT str_id_str, coalesce(merged_into, mut_id) AS mut_id
        FROM mutations_strains LEFT JOIN mutation_merges ON mut_id = removed_key)"""

CHAINED_MERGES = f"""
    WITH {CONSOLIDATION}
    SELECT 'genes' AS table_name, *, (SELECT count(*) FROM alleles WHERE gen_id_gene = removed_key) AS repointed
    FROM gene_merges
    UNION ALL SELECT 'alleles', *, (SELECT count(*) FROM mutations WHERE alls_id_allel = removed_key) FROM allele_merges
    UNION ALL SELECT 'mutations', *, (SELECT count(*) FROM mutations_strains WHERE mut_id = removed_key)
    FROM mutation_merges"""
