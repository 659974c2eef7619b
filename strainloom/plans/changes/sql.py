"""DuckDB SQL equivalents of the change log jobs, written as full rebuilds."""

from strainloom.plans.feed.sql import FEED_RECORDS, RECORD_TEXT, feed_records_sql
from strainloom.plans.sql import FEED_FIELDS
from strainloom.plans.xrefs.sql import OWNER_LINKS, owner_links_sql

STRAIN_VALUES = "public_id, name, str_type, str_access, str_status, per_id_per"

# Full version history of each strain: its base row plus one row per change.
VERSIONS = f"""
    SELECT DISTINCT id_str, {STRAIN_VALUES}, changed_at, change_id, change_kind = 'D' AS is_deleted FROM strain_changes
    UNION ALL SELECT id_str, {STRAIN_VALUES}, NULL, NULL, false FROM strains"""
VERSION_WINDOW = "PARTITION BY id_str ORDER BY changed_at NULLS FIRST, change_id"
_NEWEST_FIRST = "ORDER BY changed_at DESC NULLS LAST, change_id DESC"

LATEST_VERSIONS = f"SELECT * FROM ({VERSIONS}) QUALIFY row_number() OVER (PARTITION BY id_str {_NEWEST_FIRST}) = 1"
CURRENT_STRAINS = f"(SELECT * FROM ({LATEST_VERSIONS}) WHERE NOT is_deleted)"

MERGED_STRAINS = f"""
    SELECT id_str, {STRAIN_VALUES}, genotype_file, change_id AS last_change_id
    FROM {CURRENT_STRAINS} LEFT JOIN (SELECT id_str, genotype_file FROM strains) USING (id_str)"""

CORRECTED_STATUSES = f"""
    WITH winners AS (
        SELECT * FROM strain_changes WHERE change_kind <> 'D'
        QUALIFY row_number() OVER (PARTITION BY public_id {_NEWEST_FIRST}) = 1)
    SELECT s.id_str, s.public_id, CASE WHEN change_id IS NULL THEN s.str_status ELSE w.str_status END AS str_status,
        change_id, change_id IS NOT NULL AND w.str_status IS DISTINCT FROM s.str_status AS is_changed
    FROM strains s LEFT JOIN winners w ON w.public_id = s.public_id"""

STATUS_PERIODS = f"""
    WITH starts AS (
        SELECT * FROM ({VERSIONS}) WINDOW course AS ({VERSION_WINDOW})
        QUALIFY is_deleted IS DISTINCT FROM lag(is_deleted) OVER course
            OR str_access IS DISTINCT FROM lag(str_access) OVER course
            OR str_status IS DISTINCT FROM lag(str_status) OVER course)
    SELECT id_str, row_number() OVER ({VERSION_WINDOW}) AS version_no, str_access, str_status,
        make_timestamp(epoch_us(changed_at)) AS valid_from, make_timestamp(epoch_us(ended_at)) AS valid_to
    FROM (SELECT *, lead(changed_at) OVER ({VERSION_WINDOW}) AS ended_at FROM starts) WHERE NOT is_deleted"""

TRANSITION_TIMES = f"""
    WITH statuses AS (
        SELECT DISTINCT id_str, changed_at, change_id,
            CASE change_kind WHEN 'D' THEN '(deleted)' ELSE coalesce(upper(str_status), '') END AS status
        FROM strain_changes),
    stays AS (SELECT * FROM statuses QUALIFY status IS DISTINCT FROM lag(status) OVER ({VERSION_WINDOW})),
    moves AS (
        SELECT status AS from_status, lead(status) OVER course AS to_status,
            floor((epoch_us(lead(changed_at) OVER course) - epoch_us(changed_at)) / 1e6)::BIGINT AS duration
        FROM stays WINDOW course AS ({VERSION_WINDOW}))
    SELECT from_status, to_status, count(*) AS transition_count,
        list(duration ORDER BY duration)[(count(*) + 1) // 2] AS median_seconds,
        list(duration ORDER BY duration)[(9 * count(*) + 9) // 10] AS p90_seconds, avg(duration) AS mean_seconds
    FROM moves WHERE to_status IS NOT NULL GROUP BY 1, 2"""

FEED_DIFFERENCE = f"""
    SELECT {FEED_FIELDS}, sum(copies)::BIGINT AS copies_delta
    FROM (SELECT *, 1 AS copies FROM ({feed_records_sql(CURRENT_STRAINS)}) UNION ALL SELECT *, -1 FROM ({FEED_RECORDS}))
    GROUP BY ALL HAVING sum(copies) <> 0"""

OWNER_LINK_UPDATES = f"""
    SELECT id_str,
        CASE WHEN o.owner_xref IS NULL THEN 'added' WHEN n.owner_xref IS NULL THEN 'cleared'
            ELSE 'replaced' END AS effect,
        strlen(n.owner_xref) AS new_bytes, sha256(n.owner_xref) AS new_sha256
    FROM ({owner_links_sql(CURRENT_STRAINS)}) n LEFT JOIN ({OWNER_LINKS}) o USING (id_str)
    WHERE n.owner_xref IS DISTINCT FROM o.owner_xref"""

PAST_FEED_SIZES = f"""
    WITH days AS (SELECT make_date(2024, month_no, 1) AS snapshot_date FROM range(2, 8) months(month_no)),
    past AS (
        SELECT * FROM days JOIN ({VERSIONS}) ON coalesce(make_timestamp(epoch_us(changed_at)) < snapshot_date, true)
        QUALIFY row_number() OVER (PARTITION BY snapshot_date, id_str {_NEWEST_FIRST}) = 1 AND NOT is_deleted)
    SELECT snapshot_date, count(strain_id) AS record_count, count(DISTINCT strain_id) AS strain_count,
        coalesce(sum(strlen({RECORD_TEXT}) + 1) FILTER (strain_id IS NOT NULL), 0)::BIGINT AS feed_bytes
    FROM days LEFT JOIN ({feed_records_sql("past", keep="s.snapshot_date")}) USING (snapshot_date) GROUP BY 1"""
