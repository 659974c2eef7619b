"""DuckDB reference queries for the archive jobs."""

from strainloom.plans.sql import FEED_FIELDS, export_name_sql

SPLIT_LINES = "SELECT *, string_split(line_text, chr(9)) AS fields FROM feed_archive"
_NAMED_FIELDS = ", ".join(
    f"fields[{index}] AS {name.strip()}"
    for index, name in enumerate(FEED_FIELDS.split(","), 1)
)
_CALENDAR = """
    SELECT snapshot_date, row_number() OVER days AS export_no, lag(snapshot_date) OVER days AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM feed_archive) WINDOW days AS (ORDER BY snapshot_date)"""
_NAMED_FILES = (
    "SELECT *, string_split(file_path, '/')[-1] AS file_name FROM export_files"
)
_DATED_FILES = rf"""
    SELECT * FROM (
        SELECT *, TRY_CAST(replace(file_name[4:13], '_', '-') AS DATE) AS export_day FROM ({_NAMED_FILES})
        WHERE regexp_full_match(file_name, 'em_[0-9]{{4}}_[0-9]{{2}}_[0-9]{{2}}\.dat') AND file_name[4:7] <> '0000')
    WHERE export_day IS NOT NULL"""

EXPIRED_EXPORTS = f"""
    SELECT file_path, file_name,
        (epoch_us(TIMESTAMP '2024-07-01') - epoch_us(modified_at)) // 86400000000 AS age_days, size_bytes
    FROM ({_NAMED_FILES}) WHERE starts_with(file_name, 'em_') AND age_days > 90"""

CALENDAR_GAPS = f"""
    WITH days AS (
        SELECT regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder, export_day
        FROM ({_DATED_FILES}) WHERE size_bytes > 0)
    SELECT folder, export_day + 1 AS first_missing, next_day - 1 AS last_missing,
        next_day - export_day - 1 AS missing_days
    FROM (SELECT *, lead(export_day) OVER (PARTITION BY folder ORDER BY export_day) AS next_day FROM days)
    WHERE next_day > export_day + 1"""

MISDATED_EXPORTS = f"""
    SELECT file_path, {export_name_sql("make_timestamp(epoch_us(modified_at))")} AS name_when_written
    FROM ({_DATED_FILES}) WHERE name_when_written <> file_name"""

ARCHIVED_RECORDS = f"SELECT snapshot_date, line_no, {_NAMED_FIELDS} FROM ({SPLIT_LINES}) WHERE len(fields) = 12"

NEWEST_EXPORT = f"""
    SELECT snapshot_date, {export_name_sql("snapshot_date")} AS file_name, line_no, line_text
    FROM feed_archive WHERE snapshot_date = (SELECT max(snapshot_date) FROM feed_archive)"""

EXPORT_DIFFERENCES = f"""
    WITH bags AS (
        SELECT snapshot_date, fields[1] AS strain_id, line_text, count(*) AS copies
        FROM ({SPLIT_LINES}) WHERE len(fields) = 12 GROUP BY ALL),
    calendar AS ({_CALENDAR}),
    earlier AS (
        SELECT c.snapshot_date, strain_id, line_text, copies
        FROM calendar c JOIN bags b ON b.snapshot_date = c.previous_date)
    SELECT snapshot_date, previous_date, strain_id,
        CASE WHEN count(e.copies) = 0 THEN 'added' WHEN count(b.copies) = 0 THEN 'removed' ELSE 'changed' END AS effect,
        sum(greatest(coalesce(b.copies, 0) - coalesce(e.copies, 0), 0))::BIGINT AS records_added,
        sum(greatest(coalesce(e.copies, 0) - coalesce(b.copies, 0), 0))::BIGINT AS records_removed
    FROM bags b FULL JOIN earlier e USING (snapshot_date, strain_id, line_text) JOIN calendar USING (snapshot_date)
    WHERE previous_date IS NOT NULL GROUP BY 1, 2, 3 HAVING records_added + records_removed > 0"""

LISTING_PERIODS = f"""
    WITH present AS (
        SELECT DISTINCT strain_id, designation, state, snapshot_date, export_no
        FROM ({ARCHIVED_RECORDS}) JOIN ({_CALENDAR}) USING (snapshot_date) WHERE strain_id <> ''),
    runs AS (
        SELECT strain_id, designation, state, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
            count(*) AS export_count
        FROM (
            SELECT *, export_no - rank() OVER (PARTITION BY strain_id, designation, state ORDER BY export_no) AS run
            FROM present)
        GROUP BY strain_id, designation, state, run)
    SELECT runs.*, c.snapshot_date AS ended_on FROM runs LEFT JOIN ({_CALENDAR}) c ON c.previous_date = last_date"""

EXPORT_VOLUMES = f"""
    WITH exports AS (
        SELECT snapshot_date, count(*) AS line_count, count(*) FILTER (len(fields) <> 12) AS malformed_count
        FROM ({SPLIT_LINES}) GROUP BY 1)
    SELECT *, line_count / baseline AS volume_ratio, CASE WHEN line_count * 5 < baseline * 4 THEN 'shrunk'
        WHEN malformed_count * 20 > line_count THEN 'malformed' ELSE 'ok' END AS verdict
    FROM (
        SELECT *, median(line_count) OVER (ORDER BY snapshot_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS baseline
        FROM exports)"""

EXACT_ARCHIVE_DISTINCT_COUNTS = f"""
    WITH ids AS (SELECT DISTINCT snapshot_date AS seen_on, strain_id FROM ({ARCHIVED_RECORDS}) WHERE strain_id <> '')
    SELECT snapshot_date, line_count,
        count(DISTINCT strain_id) FILTER (seen_on = snapshot_date) AS strains,
        count(DISTINCT strain_id) FILTER (seen_on >= snapshot_date - 29) AS strains_30_days,
        count(DISTINCT strain_id) AS strains_ever
    FROM ({EXPORT_VOLUMES}) LEFT JOIN ids ON seen_on <= snapshot_date GROUP BY 1, 2"""

_GENE_COLUMNS = "chromosome, gene_accession, gene_symbol, gene_name"
_ALLELE_COLUMNS = f"{_GENE_COLUMNS}, allele_accession, allele_symbol, allele_name"
RESTORED_LINKS = f"""
    WITH records AS (
        SELECT *,
            CASE WHEN mutation_type = 'SM' THEN 'SP' WHEN mutation_type = 'GT' THEN 'TM'
                WHEN mutation_type IN ('CI', 'RAD') THEN 'IN'
                WHEN mutation_type IN ('TP', 'DP', 'INS', 'INV', 'DEL') THEN 'CH'
                WHEN mutation_type = 'OTH' THEN CASE strain_type WHEN 'CON' THEN 'CG' ELSE 'XX' END
                ELSE mutation_type END AS main_type,
            CASE WHEN mutation_type IN ('GT', 'INS', 'INV', 'DEL') THEN mutation_type
                WHEN mutation_type = 'CI' THEN 'CH' WHEN mutation_type = 'TP' THEN 'TRL'
                WHEN mutation_type = 'DP' THEN 'DUP' END AS sub_type,
            snapshot_date = (SELECT max(snapshot_date) FROM feed_archive) AS is_current
        FROM ({ARCHIVED_RECORDS}) WHERE strain_id <> ''
        QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY strain_id))
    SELECT dense_rank() OVER (ORDER BY strain_id, designation, state) AS id_str,
        dense_rank() OVER (ORDER BY {_ALLELE_COLUMNS}, main_type, sub_type NULLS FIRST) AS mut_id,
        dense_rank() OVER (ORDER BY {_ALLELE_COLUMNS}) AS id_allel, dense_rank() OVER (ORDER BY {_GENE_COLUMNS}) AS id_gene,
        strain_id, designation,
        coalesce(min(nullif(strain_type, 'CON')) OVER (PARTITION BY strain_id, designation, state), 'CON')
            AS strain_type,
        CASE WHEN is_current THEN 'P' END AS str_access, CASE WHEN is_current THEN 'ARCHD' END AS str_status,
        [form[1] FOR form IN ['C ES', 'E EM', 'L LM', 'O OV', 'S SP'] IF form[3:] IN string_split(state, ',')] AS codes,
        main_type, sub_type, regexp_replace(allele_accession, '^MGI:', '') AS allele_mgi_ref, allele_symbol,
        allele_name, chromosome, regexp_replace(gene_accession, '^MGI:', '') AS gene_mgi_ref, gene_symbol, gene_name
    FROM records"""


def line_periods_sql(run_date: str) -> str:
    """Build the query for all line validity periods after retiring exports from over 90 days before `run_date`."""
    return f"""
    WITH counted AS (
        SELECT line_text, snapshot_date, export_no, DATE '{run_date}' - snapshot_date > 90 AS is_retired,
            count(*) AS copies
        FROM feed_archive JOIN ({_CALENDAR}) USING (snapshot_date) GROUP BY ALL),
    retired AS (
        SELECT *, export_no - row_number() OVER (PARTITION BY line_text, copies ORDER BY export_no) AS period
        FROM counted WHERE is_retired)
    SELECT 'history' AS place, line_text, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, copies
    FROM retired GROUP BY line_text, copies, period
    UNION ALL SELECT 'snapshot', line_text, snapshot_date, snapshot_date, copies FROM counted WHERE NOT is_retired"""
