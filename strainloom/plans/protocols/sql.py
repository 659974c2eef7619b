"""DuckDB SQL reference queries for the protocol jobs."""

from strainloom.plans.sql import FILE_KEY, IS_PROTOCOL_NAME, PROTOCOLS

SELECTED_PROTOCOLS = (
    f"SELECT id_str, max(file_name) AS genotype_file FROM ({PROTOCOLS}) GROUP BY id_str"
)

STRAIN_PROTOCOLS = f"""
    SELECT id_str, public_id, w.genotype_file FROM strains LEFT JOIN ({SELECTED_PROTOCOLS}) w USING (id_str)"""

ENTRY_OUTCOMES = f"""
    SELECT file_name, CASE
            WHEN is_dir THEN 'folder'
            WHEN NOT {IS_PROTOCOL_NAME} AND regexp_matches(file_name, '_[gG][eE][nN][oO]') THEN 'misnamed'
            WHEN NOT {IS_PROTOCOL_NAME} THEN 'other'
            WHEN id_str IS NULL THEN 'orphan'
            WHEN file_name = genotype_file THEN 'attached'
            ELSE 'superseded' END AS outcome,
        id_str, genotype_file AS attached_file, size_bytes = 0 AS is_empty
    FROM protocol_files LEFT JOIN ({STRAIN_PROTOCOLS}) ON id_str = CASE WHEN NOT is_dir THEN {FILE_KEY} END"""

PENDING_FILE_CHANGES = f"""
    SELECT id_str, s.genotype_file AS old_file, w.genotype_file AS new_file,
        CASE WHEN s.genotype_file IS NULL THEN 'added' WHEN w.genotype_file IS NULL THEN 'cleared'
            ELSE 'replaced' END AS effect,
        EXISTS (FROM protocol_files WHERE file_name = s.genotype_file AND NOT is_dir) AS old_file_listed
    FROM strains s LEFT JOIN ({SELECTED_PROTOCOLS}) w USING (id_str)
    WHERE s.genotype_file IS DISTINCT FROM w.genotype_file"""

PROTOCOL_ENTRIES = f"SELECT file_name, size_bytes FROM protocol_files WHERE NOT is_dir AND {IS_PROTOCOL_NAME}"
ENTRY_KEYS = f"SELECT file_name, {FILE_KEY} AS id_str FROM protocol_files"
MATCHED_STRAINS = f"SELECT id_str, genotype_file FROM ({STRAIN_PROTOCOLS})"
STRAIN_PROTOCOLS_WITH_FALLBACK = f"""
    SELECT id_str, coalesce(w.genotype_file, s.genotype_file) AS genotype_file
    FROM strains s LEFT JOIN ({SELECTED_PROTOCOLS}) w USING (id_str)"""
SAVED_STRAINS = f"""
    SELECT s.* EXCLUDE (genotype_file), w.genotype_file
    FROM strains s LEFT JOIN ({SELECTED_PROTOCOLS}) w USING (id_str)"""
REWRITTEN_STRAINS = (
    f"SELECT * FROM ({SAVED_STRAINS}) SEMI JOIN ({PENDING_FILE_CHANGES}) USING (id_str)"
)
