"""DuckDB SQL reference queries for the data quality jobs."""

from strainloom.plans.feed.sql import TRANSLATED_MUTATIONS
from strainloom.plans.sql import (
    ORDERABLE_FORMS,
    JOIN_TO_ALLELES,
    clean_sql,
    remove_placeholder_sql,
)

_TEXT_COLUMNS = [
    *(("strains", "id_str", column) for column in ("public_id", "name", "str_type")),
    *(("mutations", "id", column) for column in ("main_type", "sub_type")),
    *(("alleles", "id_allel", column) for column in ("mgi_ref", "alls_form", "name")),
    *(
        ("genes", "id_gene", column)
        for column in ("chromosome", "mgi_ref", "symbol", "name")
    ),
]
_TEXTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {key} AS row_id, '{column}' AS column_name, {column} AS raw_value FROM {table}"
    for table, key, column in _TEXT_COLUMNS
)


def _column_profile_sql(table: str, column: str) -> str:
    return rf"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count(raw_value) AS null_count, count(raw_value) FILTER (clean_value = '') AS blank_count,
        count(*) FILTER (regexp_matches(clean_value, '[\t\n\r]')) AS separator_count,
        count(DISTINCT raw_value) AS distinct_count, max(length(raw_value)) AS max_length,
        first(raw_value ORDER BY copies DESC, raw_value) AS top_value, coalesce(max(copies), 0) AS top_count
    FROM (
        SELECT {column} AS raw_value, {clean_sql(column)} AS clean_value,
            count({column}) OVER (PARTITION BY {column}) AS copies
        FROM {table})"""


def _changed_values_sql(expression: str, alias: str = "new_value") -> str:
    return f"SELECT *, {expression} AS {alias} FROM ({_TEXTS}) WHERE raw_value IS DISTINCT FROM {alias}"


def _key_stats_sql(table: str, column: str, parent: str, parent_key: str) -> str:
    is_dangling = (
        f"{column} IS NOT NULL AND {column} NOT IN (SELECT {parent_key} FROM {parent})"
    )
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
        (SELECT count(*) FROM {table}) AS row_count,
        (SELECT count(*) FROM {table} WHERE {column} IS NULL) AS null_rows,
        (SELECT count(*) FROM {table} WHERE {is_dangling}) AS dangling_rows,
        (SELECT count(DISTINCT {column}) FROM {table} WHERE {is_dangling}) AS dangling_ids,
        (SELECT count(*) FROM {parent} ANTI JOIN {table} ON {column} = {parent_key}) AS unused_parents,
        (SELECT coalesce(max(uses), 0) FROM (
            SELECT count(*) AS uses
            FROM {table} JOIN {parent} ON {column} = {parent_key} GROUP BY {parent_key})) AS max_rows_per_parent"""


def _duplicate_identifiers_sql(
    entity: str, table: str, key: str, id_col: str, prefix: str, label_col: str
) -> str:
    upper_expr = f"translate({clean_sql(id_col)}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    return f"""
    SELECT '{entity}' AS entity, identifier, count(*) AS row_count, min({key}) AS first_id, max({key}) AS last_id,
        count(DISTINCT nullif({clean_sql(label_col)}, '')) AS label_count
    FROM (SELECT *, ltrim(regexp_replace({upper_expr}, '^({prefix})+', ''), '0') AS identifier FROM {table})
    WHERE identifier <> '' GROUP BY identifier HAVING count(*) > 1"""


CLEANING_LOG = _changed_values_sql(clean_sql("raw_value"), "clean_value")

COLUMN_PROFILE = " UNION ALL ".join(
    [
        *(_column_profile_sql(table, column) for table, _, column in _TEXT_COLUMNS),
        *(
            _column_profile_sql("strains", column)
            for column in ("str_access", "str_status")
        ),
    ]
)

TYPE_CROSSWALK = f"""
    SELECT main_type, sub_type, mutation_type, main_type IN ('SP', 'TM', 'IN', 'TG', 'CH', 'CG', 'XX') AS has_rule,
        main_type = 'CG' AS forces_con, count(DISTINCT id) AS mutation_count, count(mut_id) AS link_count
    FROM ({TRANSLATED_MUTATIONS}) LEFT JOIN mutations_strains ON mut_id = id GROUP BY 1, 2, 3"""

UNKNOWN_CODES = f"""
    SELECT vocabulary, code, count(*) AS row_count FROM (
        SELECT 'access' AS vocabulary, coalesce(upper(str_access), '') AS code, ['P', 'R', 'N', 'C'] AS known
        FROM strains
        UNION ALL SELECT 'status', coalesce(upper(str_status), ''),
            ['ARCHD', 'ARRD', 'ARING', 'ACCD', 'EVAL', 'RJCTD', 'TNA'] FROM strains
        UNION ALL SELECT 'main_type', {clean_sql("main_type")}, ['SP', 'TM', 'IN', 'TG', 'CH', 'CG', 'XX'] FROM mutations
        UNION ALL SELECT 'availability', coalesce(code, ''), ['L', 'E', 'S', 'O', 'C', 'R'] FROM ({ORDERABLE_FORMS}))
    WHERE NOT list_contains(known, code) GROUP BY 1, 2"""

KEY_STATS = " UNION ALL ".join(
    [
        _key_stats_sql("strains", "per_id_per", "people", "id_per"),
        _key_stats_sql("mutations_strains", "str_id_str", "strains", "id_str"),
        _key_stats_sql("mutations_strains", "mut_id", "mutations", "id"),
        _key_stats_sql("mutations", "alls_id_allel", "alleles", "id_allel"),
        _key_stats_sql("alleles", "gen_id_gene", "genes", "id_gene"),
        _key_stats_sql("availabilities_strains", "str_id_str", "strains", "id_str"),
        _key_stats_sql("availabilities_strains", "avail_id", "cv_availabilities", "id"),
    ]
)

DUPLICATE_IDENTIFIERS = " UNION ALL ".join(
    [
        _duplicate_identifiers_sql(
            "strain", "strains", "id_str", "public_id", "EM:", "name"
        ),
        _duplicate_identifiers_sql(
            "allele", "alleles", "id_allel", "mgi_ref", "MGI:", "alls_form"
        ),
        _duplicate_identifiers_sql(
            "gene", "genes", "id_gene", "mgi_ref", "MGI:", "symbol"
        ),
    ]
)

UNLINKED_MENTIONS = f"""
    WITH symbols AS MATERIALIZED (
        SELECT {clean_sql("alls_form")} AS allele_symbol, min(id_allel) AS id_allel FROM alleles GROUP BY 1
        HAVING count(*) = 1 AND length(allele_symbol) >= 5 AND NOT regexp_matches(allele_symbol, '[ /]')),
    designations AS MATERIALIZED (SELECT id_str, ' ' || {clean_sql("name")} || ' ' AS padded FROM strains),
    carried AS (SELECT DISTINCT id_str, id_allel FROM strains s {JOIN_TO_ALLELES}),
    contained AS MATERIALIZED (SELECT * FROM designations JOIN symbols ON contains(padded, allele_symbol))
    SELECT id_str, id_allel, allele_symbol, (SELECT count(*) FROM carried c WHERE c.id_str = n.id_str) AS carried_count
    FROM contained n ANTI JOIN carried USING (id_str, id_allel)
    WHERE contains(padded, ' ' || allele_symbol || ' ') OR contains(padded, ' ' || allele_symbol || '/')
        OR contains(padded, '-' || allele_symbol || ' ') OR contains(padded, '-' || allele_symbol || '/')"""

PADDED_VALUES = _changed_values_sql(
    r"regexp_replace(raw_value, '^[\s\v]+|[\s\v]+$', '', 'g')"
)
QUOTED_VALUES = _changed_values_sql("""trim(raw_value, '"')""")
SUPERSCRIPT_VALUES = _changed_values_sql(
    "regexp_replace(regexp_replace(raw_value, '<sup>', '<', 'gi'), '</sup>', '>', 'gi')"
)
BRACED_VALUES = _changed_values_sql("translate(raw_value, '{}', '<>')")
PLACEHOLDER_VALUES = _changed_values_sql(remove_placeholder_sql("raw_value"))
NULL_VALUES = _changed_values_sql("coalesce(raw_value, '')")
CLEANED_STRAINS = f"""
    SELECT * REPLACE ({clean_sql("public_id")} AS public_id, {clean_sql("name")} AS name, {clean_sql("str_type")} AS str_type)
    FROM strains"""
