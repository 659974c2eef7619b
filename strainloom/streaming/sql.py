"""DuckDB reference queries for the expected output of each streaming job once all input is processed."""

from strainloom.plans.archive.sql import SPLIT_LINES
from strainloom.plans.changes.sql import (
    CURRENT_STRAINS,
    VERSION_WINDOW,
    LATEST_VERSIONS,
    STRAIN_VALUES,
    VERSIONS,
)
from strainloom.plans.feed.sql import feed_records_sql
from strainloom.plans.sql import (
    FEED_FIELDS,
    IS_LINKABLE,
    PROTOCOLS,
    IS_PUBLISHABLE,
    export_name_sql,
)

_UPSERTS = "(SELECT DISTINCT * FROM strain_changes WHERE change_kind <> 'D')"

ATTACHED_PROTOCOLS = f"""
    SELECT id_str, max(file_name) AS genotype_file, count(*) AS file_count,
        make_timestamp(epoch_us(max(modified_at))) AS last_modified_at
    FROM ({PROTOCOLS}) SEMI JOIN strains USING (id_str) GROUP BY id_str"""

LIVE_STRAINS = f"""
    SELECT id_str, {STRAIN_VALUES}, change_id AS last_change_id, is_deleted FROM {CURRENT_STRAINS}
    UNION ALL BY NAME SELECT id_str, change_id AS last_change_id, is_deleted FROM ({LATEST_VERSIONS}) WHERE is_deleted"""

RECORDS_PER_CHANGE = f"SELECT change_id, id_str, {FEED_FIELDS} FROM ({feed_records_sql(_UPSERTS, keep='s.change_id')})"

PUBLICATION_EVENTS = f"""
    SELECT change_id, id_str, make_timestamp(epoch_us(changed_at)) AS changed_at,
        CASE WHEN is_public THEN 'published' ELSE 'withdrawn' END AS event_kind
    FROM (
        SELECT *, lag(is_public, 1, false) OVER ({VERSION_WINDOW}) AS was_public
        FROM (SELECT *, NOT is_deleted AND {IS_PUBLISHABLE} AS is_public FROM ({VERSIONS}) s))
    WHERE change_id IS NOT NULL AND is_public <> was_public"""

DAILY_ACTIVITY = """
    SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day, change_kind, count(*) AS change_count,
        count(*) FILTER (delay > 3600) AS late_count, max(delay) AS max_delay_seconds
    FROM (
        SELECT DISTINCT *, floor((epoch_us(received_at) - epoch_us(changed_at)) / 1e6)::BIGINT AS delay
        FROM strain_changes)
    WHERE delay <= 14 * 86400 GROUP BY 1, 2"""

OWNER_GROUP_SIZES = f"""
    SELECT id_per, count(*) AS member_count, coalesce(strlen(string_agg(public_id, ',')), 0) AS list_bytes,
        list_bytes > 10240 AS over_limit
    FROM {CURRENT_STRAINS} s JOIN people ON id_per = per_id_per WHERE {IS_LINKABLE} GROUP BY id_per"""

PROTOCOL_FOLLOW_UPS = f"""
    SELECT change_id, c.id_str, make_timestamp(epoch_us(changed_at)) AS changed_at, count(file_name) AS file_count,
        first(file_name ORDER BY modified_at, file_name) AS first_file
    FROM {_UPSERTS} c LEFT JOIN ({PROTOCOLS}) p ON p.id_str = c.id_str AND modified_at >= changed_at
        AND epoch_us(modified_at) <= epoch_us(changed_at) + 14 * 86400000000
    WHERE upper(str_status) = 'ARCHD' GROUP BY 1, 2, 3"""

INGESTED_EXPORTS = f"""
    SELECT snapshot_date, {export_name_sql("snapshot_date")} AS file_name,
        count(*) FILTER (len(fields) = 12) AS record_count, count(*) FILTER (len(fields) <> 12) AS quarantined_count,
        count(DISTINCT fields[1]) FILTER (len(fields) = 12 AND fields[1] <> '') AS strain_count
    FROM ({SPLIT_LINES}) GROUP BY 1"""
