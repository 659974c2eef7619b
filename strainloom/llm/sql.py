"""DuckDB queries for the corpus reports that can be expressed in SQL."""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
urls AS (
    SELECT row_number() OVER () AS number, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(rules.verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY number ORDER BY length(rule) DESC) = 1
"""

JACCARD_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, text, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT doc_id, text, list_distinct(list_transform(range(greatest(len(words) - 4, least(len(words), 1))),
        lambda start: array_to_string(words[start + 1:start + 5], ' '))) AS shingles
    FROM worded),
elements AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM elements a JOIN elements b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON one = target)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    CASE WHEN len(shingles) > 0 THEN min(doc_id) OVER (PARTITION BY text) ELSE doc_id END AS class_id
FROM sets JOIN (SELECT doc_id, min(target) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
