"""Pieces of DuckDB SQL that the packages' `sql` modules share.

The SQL spells every rule out in the plainest way and imports nothing from the jobs, so that the two can
only agree by both being right. It is not written to scale.
"""

FEED_FIELDS = """strain_id, designation, strain_type, state, allele_accession, allele_symbol, allele_name,
    mutation_type, chromosome, gene_accession, gene_symbol, gene_name"""

# Conditions on a strain row `s`.
IS_PUBLISHABLE = """coalesce(upper(s.str_access) = 'P' AND (upper(s.str_status) = 'ARCHD'
    OR (upper(s.str_status) IN ('ARRD', 'ARING') AND (s.name ILIKE '%EUCOMM%' OR s.name ILIKE '%not yet%'))), false)"""
IS_LINKABLE = """coalesce(upper(s.str_access) NOT IN ('R', 'N', 'C')
    AND upper(s.str_status) NOT IN ('ACCD', 'EVAL', 'RJCTD', 'TNA'), false)"""
IS_INCLUDED_OWNER = "s.per_id_per NOT IN (8, 1196, 7786, 7787, 7858, 8137, 8374, 8560, 8579, 8597, 9060)"

# Joins from a strain row `s` through links `l` and mutations `m` to alleles `a`, and on to genes `g`.
JOIN_TO_ALLELES = """JOIN mutations_strains l ON l.str_id_str = s.id_str JOIN mutations m ON m.id = l.mut_id
    JOIN alleles a ON a.id_allel = m.alls_id_allel"""
JOIN_TO_GENES = f"{JOIN_TO_ALLELES} JOIN genes g ON g.id_gene = a.gen_id_gene"

ORDERABLE_FORMS = """SELECT str_id_str AS id_str, avail_id, code
    FROM availabilities_strains JOIN cv_availabilities ON id = avail_id WHERE to_distr = 1"""
REGISTRY_FORM = """CASE code
    WHEN 'L' THEN 'LM' WHEN 'E' THEN 'EM' WHEN 'S' THEN 'SP' WHEN 'O' THEN 'OV' WHEN 'C' THEN 'ES' END"""

IS_PROTOCOL_NAME = r"regexp_full_match(file_name, 'EM*[0-9]+_geno\.pdf')"
FILE_KEY = f"CASE WHEN {IS_PROTOCOL_NAME} THEN TRY_CAST(regexp_extract(file_name, '[0-9]+') AS BIGINT) END"
PROTOCOLS = f"SELECT *, {FILE_KEY} AS id_str FROM protocol_files WHERE NOT is_dir AND id_str IS NOT NULL"


def clean_sql(value: str) -> str:
    """The SQL expression for a cleaned text."""
    text = f"""trim(trim({value}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '"')"""
    text = f"regexp_replace(regexp_replace({text}, '<[sS][uU][pP]>', '<', 'g'), '</[sS][uU][pP]>', '>', 'g')"
    text = f"translate({text}, '{{}}', '<>')"
    return f"coalesce({remove_placeholder_sql(text)}, '')"


def remove_placeholder_sql(value: str) -> str:
    """The SQL expression that empties a placeholder."""
    return rf"regexp_replace({value}, '^(Unknown[\s\v]at[\s\v]present|N/A|[?/-])(\n?)$', '\2')"


def export_name_sql(day: str) -> str:
    """The SQL expression for the name of a day's export."""
    return f"strftime({day}, 'em_%Y_%m_%d.dat')"
