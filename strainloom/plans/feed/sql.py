"""DuckDB SQL reference queries for the feed jobs."""

from strainloom.plans.sql import (
    FEED_FIELDS,
    ORDERABLE_FORMS,
    IS_PUBLISHABLE,
    REGISTRY_FORM,
    JOIN_TO_ALLELES,
    JOIN_TO_GENES,
    clean_sql,
    export_name_sql,
)

_AGGREGATED_FORMS = f"""
    SELECT id_str, count(*) AS form_count, list_reduce(
        list_prepend('', list(coalesce(code, '?') ORDER BY avail_id)),
        lambda so_far, code: so_far || CASE WHEN so_far <> '' AND code <> 'R' THEN ',' ELSE '' END
            || coalesce({REGISTRY_FORM}, '')) AS folded
    FROM ({ORDERABLE_FORMS}) WHERE id_str IS NOT NULL GROUP BY id_str"""
_STATE = "coalesce(nullif(folded, ''), 'EM')"

TRANSLATED_MUTATIONS = f"""
    SELECT *, CASE
        WHEN main_type = 'SP' THEN 'SM'
        WHEN main_type = 'TM' AND sub_type = 'GT' THEN 'GT'
        WHEN main_type = 'IN' THEN CASE sub_type WHEN 'CH' THEN 'CI' ELSE 'RAD' END
        WHEN main_type = 'CH' AND sub_type = 'TRL' THEN 'TP'
        WHEN main_type = 'CH' AND sub_type = 'DUP' THEN 'DP'
        WHEN main_type = 'CH' AND sub_type IN ('INS', 'INV', 'DEL') THEN sub_type
        WHEN main_type IN ('CG', 'XX') THEN 'OTH'
        ELSE main_type END AS mutation_type
    FROM (SELECT id, {clean_sql("main_type")} AS main_type, {clean_sql("sub_type")} AS sub_type FROM mutations)"""


def feed_records_sql(strains_relation: str, keep: str = "s.public_id") -> str:
    """Build the feed records query for a strains table or subquery, including source keys and the `keep` columns."""
    return f"""
    SELECT s.id_str, l.mut_id, g.id_gene, {keep},
        {clean_sql("s.public_id")} AS strain_id,
        {clean_sql("s.name")} AS designation,
        CASE t.main_type WHEN 'CG' THEN 'CON' ELSE {clean_sql("s.str_type")} END AS strain_type,
        {_STATE} AS state,
        'MGI:' || {clean_sql("a.mgi_ref")} AS allele_accession,
        {clean_sql("a.alls_form")} AS allele_symbol,
        {clean_sql("a.name")} AS allele_name,
        t.mutation_type,
        {clean_sql("g.chromosome")} AS chromosome,
        'MGI:' || {clean_sql("g.mgi_ref")} AS gene_accession,
        {clean_sql("g.symbol")} AS gene_symbol,
        {clean_sql("g.name")} AS gene_name
    FROM {strains_relation} s {JOIN_TO_GENES} JOIN ({TRANSLATED_MUTATIONS}) t ON t.id = m.id
    LEFT JOIN ({_AGGREGATED_FORMS}) f ON f.id_str = s.id_str WHERE {IS_PUBLISHABLE}"""


def _normalize_accession_sql(accession: str) -> str:
    return f"coalesce('MGI:' || nullif(regexp_replace({accession}, '^(MGI:)+', ''), ''), '')"


FEED_RECORDS = feed_records_sql("strains")
RECORD_TEXT = f"concat_ws(chr(9), {FEED_FIELDS})"

STRAIN_FEED = f"SELECT {FEED_FIELDS} FROM ({FEED_RECORDS})"

CORRECTED_FEED = rf"""
    WITH firsts AS (
        SELECT id_str, CASE code WHEN 'R' THEN 'EM' ELSE {REGISTRY_FORM} END AS form, min(avail_id) AS first_id
        FROM ({ORDERABLE_FORMS}) GROUP BY ALL),
    tidy AS (SELECT id_str, string_agg(form, ',' ORDER BY first_id) AS forms FROM firsts GROUP BY id_str),
    corrected AS (
        SELECT r.* REPLACE (
            coalesce(nullif(strain_type, ''), 'UN') AS strain_type,
            coalesce(nullif(chromosome, ''), 'UN') AS chromosome,
            {_normalize_accession_sql("allele_accession")} AS allele_accession,
            {_normalize_accession_sql("gene_accession")} AS gene_accession,
            coalesce(forms, 'EM') AS state)
        FROM ({FEED_RECORDS}) r LEFT JOIN tidy USING (id_str))
    SELECT regexp_replace(COLUMNS(*), '[\t\n\r]', ' ', 'g') FROM (SELECT {FEED_FIELDS} FROM corrected)"""

FEED_FILE_LINES = f"""
    WITH records AS (
        SELECT row_number() OVER (ORDER BY public_id NULLS FIRST, id_str, mut_id) AS record_no,
            string_split({RECORD_TEXT}, chr(10)) AS parts
        FROM ({FEED_RECORDS})),
    lines AS (SELECT record_no, generate_subscripts(parts, 1) AS part_no, unnest(parts) AS line_text FROM records)
    SELECT 'em_2024_07_01.dat' AS file_name, row_number() OVER (ORDER BY record_no, part_no) AS line_no, line_text
    FROM lines"""

PUBLISHED_SNAPSHOTS = f"""
    SELECT snapshot_date, {export_name_sql("snapshot_date")} AS file_name, line_count,
        snapshot_date = DATE '2024-07-01' AS is_latest, DATE '2024-07-01' - snapshot_date > 90 AS is_expired
    FROM (
        SELECT snapshot_date, count(*) AS line_count
        FROM feed_archive WHERE snapshot_date < DATE '2024-07-01' GROUP BY 1
        UNION ALL SELECT DATE '2024-07-01', count(*) FROM ({FEED_FILE_LINES}))"""

EXPIRED_SNAPSHOTS = f"SELECT snapshot_date, file_name, line_count FROM ({PUBLISHED_SNAPSHOTS}) WHERE is_expired"
FEED_SNAPSHOT = f"SELECT DATE '2024-07-01' AS snapshot_date, * FROM ({STRAIN_FEED})"
MALFORMED_FEED_LINES = f"SELECT line_text FROM ({FEED_FILE_LINES}) WHERE len(string_split(line_text, chr(9))) <> 12"

AVAILABILITY_STATES = f"""
    SELECT id_str, coalesce(form_count, 0) AS form_count, {_STATE} AS state, coalesce(folded, '') = '' AS is_default
    FROM strains LEFT JOIN ({_AGGREGATED_FORMS}) USING (id_str)"""

# Unless the records are materialized first, DuckDB 2.0 can fail with an internal error on 16 threads or more.
RULE_VIOLATIONS = rf"""
    WITH records AS MATERIALIZED ({FEED_RECORDS})
    SELECT id_str, mut_id, rule_name, count(*) AS record_count FROM (
        SELECT id_str, mut_id, unnest([
            CASE WHEN NOT regexp_full_match(strain_id, 'EM:[0-9]+') THEN 'bad_strain_id' END,
            CASE WHEN designation = '' THEN 'no_designation' END,
            CASE WHEN state LIKE '%,' OR state LIKE '%,,%' THEN 'bad_state' END,
            CASE WHEN NOT regexp_full_match(allele_accession, 'MGI:[0-9]+')
                OR NOT regexp_full_match(gene_accession, 'MGI:[0-9]+') THEN 'bad_accession' END,
            CASE WHEN mutation_type NOT IN ('SM', 'GT', 'TM', 'CI', 'RAD', 'TG', 'TP', 'INS', 'INV', 'DEL', 'DP', 'CH',
                'OTH') THEN 'unknown_mutation_type' END,
            CASE WHEN regexp_matches(concat({FEED_FIELDS}), '[\t\n\r]') THEN 'separator_in_field' END]) AS rule_name
        FROM records)
    WHERE rule_name IS NOT NULL GROUP BY ALL"""

STRAIN_DOCUMENTS = f"""
    WITH carried AS (
        SELECT DISTINCT s.id_str, a.id_allel, {clean_sql("a.alls_form")} AS allele_symbol,
            {clean_sql("g.symbol")} AS gene_symbol, {clean_sql("g.chromosome")} AS chromosome
        FROM strains s {JOIN_TO_ALLELES} LEFT JOIN genes g ON g.id_gene = a.gen_id_gene),
    allele_lists AS (
        SELECT id_str, list(struct_pack(id_allel, allele_symbol, gene_symbol, chromosome) ORDER BY id_allel) AS items
        FROM carried GROUP BY id_str),
    form_lists AS (
        SELECT id_str, list_sort(list_distinct(list({REGISTRY_FORM}))) AS codes
        FROM ({ORDERABLE_FORMS}) GROUP BY id_str)
    SELECT id_str, {clean_sql("public_id")} AS strain_id, {clean_sql("name")} AS designation,
        coalesce(items, []) AS alleles, coalesce(codes, []) AS forms
    FROM strains s LEFT JOIN allele_lists USING (id_str) LEFT JOIN form_lists USING (id_str) WHERE {IS_PUBLISHABLE}"""

EXCLUSION_REASONS = f"""
    SELECT s.id_str, CASE
            WHEN upper(s.str_access) IS DISTINCT FROM 'P' THEN 'access'
            WHEN coalesce(upper(s.str_status), '') NOT IN ('ARCHD', 'ARRD', 'ARING') THEN 'status'
            WHEN NOT {IS_PUBLISHABLE} THEN 'name'
            WHEN count(l.str_id_str) = 0 THEN 'no_link'
            WHEN count(m.id) = 0 THEN 'no_mutation'
            WHEN count(a.id_allel) = 0 THEN 'no_allele'
            WHEN count(g.id_gene) = 0 THEN 'no_gene'
            ELSE 'listed' END AS reason,
        count(l.str_id_str) AS link_count, count(g.id_gene) AS complete_count
    FROM strains s {JOIN_TO_GENES.replace("JOIN", "LEFT JOIN")} GROUP BY s.id_str, s.str_access, s.str_status, s.name"""

REGISTRY_WITHDRAWALS = f"""
    WITH archived AS (
        SELECT split_part(line_text, chr(9), 1) AS strain_id, count(*) AS archived_records FROM feed_archive
        WHERE snapshot_date = (SELECT max(snapshot_date)
        FROM feed_archive) AND len(string_split(line_text, chr(9))) = 12
        GROUP BY 1),
    known AS (SELECT {clean_sql("public_id")} AS strain_id, {IS_PUBLISHABLE} AS is_public FROM strains s)
    SELECT strain_id, CASE
            WHEN strain_id NOT IN (SELECT strain_id FROM known) THEN 'unknown_id'
            WHEN strain_id NOT IN (SELECT strain_id FROM known WHERE is_public) THEN 'not_publishable'
            ELSE 'incomplete_chain' END AS reason,
        archived_records
    FROM archived WHERE strain_id <> '' AND strain_id NOT IN (SELECT strain_id FROM ({FEED_RECORDS}))"""

STORED_STRAINS = "SELECT * FROM strains"
PUBLISHABLE_STRAINS = f"SELECT id_str, public_id, name, str_access, str_status FROM strains s WHERE {IS_PUBLISHABLE}"
COMPLETE_CHAINS = (
    f"SELECT id_str, mut_id, id_allel, id_gene FROM strains s {JOIN_TO_GENES}"
)
SOURCE_FIELDS = f"""
    SELECT id_str, public_id, s.name, str_type, main_type, sub_type, a.mgi_ref AS allele_accession,
        alls_form AS allele_symbol, a.name AS allele_name, chromosome, g.mgi_ref AS gene_accession,
        symbol AS gene_symbol, g.name AS gene_name
    FROM strains s {JOIN_TO_GENES} WHERE {IS_PUBLISHABLE}"""
AVAILABILITY_FORMS = """
    SELECT str_id_str AS id_str, avail_id, code, to_distr
    FROM availabilities_strains JOIN cv_availabilities ON id = avail_id"""
TRANSLATED_FORMS = (
    f"SELECT *, {REGISTRY_FORM} AS registry_code FROM ({ORDERABLE_FORMS})"
)
RECORDED_STATES = f"SELECT id_str, folded AS recorded_state, {_STATE} AS state FROM ({_AGGREGATED_FORMS})"
PUBLISHED_STATES = f"""
    SELECT id_str, {clean_sql("public_id")} AS strain_id, state
    FROM strains s JOIN ({AVAILABILITY_STATES}) USING (id_str) WHERE {IS_PUBLISHABLE}"""
RECORD_STRAIN_TYPES = f"""
    SELECT id_str, mut_id, main_type, {clean_sql("str_type")} AS own_type, strain_type
    FROM ({feed_records_sql("strains", keep="t.main_type, s.str_type")})"""
GENE_CHROMOSOMES = f"""
    SELECT *, coalesce(nullif(chromosome, ''), 'UN') AS corrected
    FROM (SELECT id_gene, {clean_sql("chromosome")} AS chromosome FROM genes)"""
ALLELE_ACCESSIONS = f"""
    SELECT *, {_normalize_accession_sql("accession")} AS corrected
    FROM (SELECT id_allel, 'MGI:' || {clean_sql("mgi_ref")} AS accession FROM alleles)"""
RECORD_TEXTS = (
    f"SELECT id_str, mut_id, {RECORD_TEXT} AS record_text FROM ({FEED_RECORDS})"
)
RECORD_ORDER = f"""
    SELECT public_id, id_str, mut_id, row_number() OVER (ORDER BY public_id NULLS FIRST, id_str, mut_id) AS record_no
    FROM ({FEED_RECORDS})"""
