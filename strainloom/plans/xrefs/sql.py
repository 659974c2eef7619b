"""DuckDB reference queries for the cross-reference jobs."""

from strainloom.plans.sql import IS_LINKABLE, IS_INCLUDED_OWNER, JOIN_TO_ALLELES


def owner_members_sql(strains: str = "strains") -> str:
    """Return a query for the owner group members in the given strains table or subquery."""
    return f"""SELECT per_id_per AS group_id, id_str, public_id FROM {strains} s JOIN people ON id_per = per_id_per
        WHERE {IS_LINKABLE} AND {IS_INCLUDED_OWNER}"""


ALLELE_MEMBERS = f"""SELECT id_allel AS group_id, id_str, public_id FROM strains s {JOIN_TO_ALLELES}
    WHERE {IS_LINKABLE} AND upper(alls_form) <> 'NOD'"""


def _lists(members: str) -> str:
    return f"""
    SELECT *, CASE WHEN strlen(full_list) <= 10240 THEN full_list ELSE left(full_list,
        list_max(list_filter(range(2560, 10241), lambda n: strlen(left(full_list, n)) <= 10240))) END AS id_list
    FROM (
        SELECT group_id, count(*) AS member_count, min(public_id) AS first_id,
            string_agg(public_id, ',' ORDER BY public_id) AS full_list
        FROM ({members}) GROUP BY group_id HAVING count(*) > 1)"""


def _items(members: str) -> str:
    return f"""
    SELECT group_id, first_id, generate_subscripts(items, 1) AS member_pos, unnest(items) AS member_id
    FROM (SELECT *, string_split(rtrim(id_list, ','), ',') AS items
        FROM ({_lists(members)}) WHERE rtrim(id_list, ',') <> '')"""


def _anchor_sql(value: str, attr_sep: str) -> str:
    return f"""'<a href="https://example.org/strains?keyword=' || {value}
        || '"{attr_sep}target="_blank">' || {value} || '</a>'"""


def _peers_sql(members: str, attr_sep: str) -> str:
    return f"""
    WITH items AS MATERIALIZED ({_items(members)}),
    winners AS (
        SELECT * FROM items
        QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY first_id DESC, group_id DESC, member_pos DESC) = 1)
    SELECT w.member_id AS public_id,
        coalesce(list(p.member_id ORDER BY p.member_pos) FILTER (p.member_id IS NOT NULL), []) AS peers,
        coalesce(string_agg({_anchor_sql("p.member_id", attr_sep)}, ', ' ORDER BY p.member_pos), '') AS links
    FROM winners w LEFT JOIN items p ON p.group_id = w.group_id AND p.member_pos <> w.member_pos GROUP BY w.member_id"""


def owner_links_sql(strains: str) -> str:
    """Return a query that rebuilds the owner links for the given strains table or subquery."""
    return f"""SELECT id_str, public_id, links AS owner_xref
        FROM {strains} LEFT JOIN ({_peers_sql(owner_members_sql(strains), " ")}) USING (public_id)"""


def _corrected_links_sql(members: str, column: str, attr_sep: str) -> str:
    escaped = """replace(replace(replace(replace(peer, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;')"""
    return f"""
    WITH kept AS (
        SELECT * FROM (SELECT DISTINCT group_id, public_id FROM ({members}) WHERE public_id <> '')
        QUALIFY sum(strlen(public_id) + 1) OVER (PARTITION BY group_id ORDER BY public_id) - 1 <= 10240),
    pairs AS (
        SELECT DISTINCT a.public_id, b.public_id AS peer FROM kept a JOIN kept b USING (group_id)
        WHERE a.public_id <> b.public_id)
    SELECT id_str, count(peer) AS peer_count, string_agg({_anchor_sql(escaped, attr_sep)}, ', ' ORDER BY peer) AS {column}
    FROM strains LEFT JOIN pairs USING (public_id) GROUP BY id_str"""


def _group_lists_sql(kind: str, members: str) -> str:
    return f"""
    SELECT '{kind}' AS group_kind, group_id, member_count, coalesce(strlen(full_list), 0)
        AS full_bytes, id_list, ids_lost
    FROM ({_lists(members)}) JOIN (
        SELECT group_id, count(public_id) FILTER (end_byte > 10240) AS ids_lost FROM (
            SELECT *, sum(strlen(public_id) + 1)
                OVER (PARTITION BY group_id ORDER BY public_id ROWS UNBOUNDED PRECEDING) - 1 AS end_byte
            FROM ({members})) GROUP BY group_id) USING (group_id)"""


OWNER_LINKS = owner_links_sql("strains")
ALLELE_LINKS = f"""SELECT id_str, public_id, links AS mutation_xref
    FROM strains LEFT JOIN ({_peers_sql(ALLELE_MEMBERS, "  ")}) USING (public_id)"""
CORRECTED_OWNER_LINKS = _corrected_links_sql(owner_members_sql(), "owner_xref", " ")
CORRECTED_ALLELE_LINKS = _corrected_links_sql(ALLELE_MEMBERS, "mutation_xref", "  ")

STRAINS_WITH_LINK_DIGESTS = f"""
    SELECT s.* EXCLUDE (owner_xref, mutation_xref),
        sha256(o.owner_xref) AS owner_xref_sha256, sha256(m.mutation_xref) AS mutation_xref_sha256
    FROM strains s JOIN ({OWNER_LINKS}) o USING (id_str) JOIN ({ALLELE_LINKS}) m USING (id_str)"""

PENDING_LINK_CHANGES = " UNION ALL ".join(
    f"""
    SELECT id_str, '{column}' AS column_name,
        CASE WHEN s.{column} IS NULL THEN 'added' WHEN r.{column} IS NULL THEN 'cleared' ELSE 'replaced' END AS effect
    FROM strains s JOIN ({rebuilt}) r USING (id_str) WHERE s.{column} IS DISTINCT FROM r.{column}"""
    for column, rebuilt in (
        ("owner_xref", OWNER_LINKS),
        ("mutation_xref", ALLELE_LINKS),
    )
)

GROUP_LISTS = f"{_group_lists_sql('owner', owner_members_sql())} UNION ALL {_group_lists_sql('allele', ALLELE_MEMBERS)}"

OWNER_LIST_POSITIONS = f"""
    SELECT *, coalesce(end_byte <= 10240, false) AS fits_list FROM (
        SELECT id_str, group_id AS per_id_per, row_number() OVER listed AS member_pos,
            count(*) OVER (PARTITION BY group_id) AS member_count,
            CASE WHEN public_id IS NOT NULL THEN sum(strlen(public_id) + 1) OVER listed - 1 END::BIGINT AS end_byte
        FROM ({owner_members_sql()}) WINDOW listed AS (PARTITION BY group_id ORDER BY public_id NULLS LAST, id_str))"""

PEER_PAIRS = f"""
    WITH items AS MATERIALIZED ({_items(ALLELE_MEMBERS)})
    SELECT group_id AS id_allel, a.member_pos, b.member_pos AS peer_pos, a.member_id, b.member_id AS peer_id
    FROM items a JOIN items b USING (group_id) WHERE a.member_pos <> b.member_pos"""

STORED_LINK_VALIDATION = f"""
    WITH texts AS (
        SELECT id_str, public_id, 'owner_xref' AS column_name, owner_xref AS links FROM strains
        UNION ALL SELECT id_str, public_id, 'mutation_xref', mutation_xref FROM strains),
    links AS (
        SELECT id_str, public_id, column_name, generate_subscripts(targets, 1) AS link_pos, unnest(targets) AS target_id
        FROM (SELECT *, regexp_extract_all(links, '(?s)target="_blank">(.*?)</a>', 1) AS targets FROM texts))
    SELECT id_str, column_name, link_pos, target_id, CASE
        WHEN target_id = public_id THEN 'self'
        WHEN NOT EXISTS (FROM strains s WHERE s.public_id = target_id) THEN 'missing'
        WHEN NOT EXISTS (FROM strains s WHERE s.public_id = target_id AND {IS_LINKABLE}) THEN 'withheld'
        ELSE 'ok' END AS verdict
    FROM links"""

LINKABLE_STRAINS = f"SELECT id_str, public_id, str_access, str_status FROM strains s WHERE {IS_LINKABLE}"
STRAINS_WITH_INCLUDED_OWNERS = (
    f"SELECT id_str, per_id_per FROM strains s WHERE {IS_INCLUDED_OWNER}"
)
STRAINS_WITH_KNOWN_OWNERS = (
    "SELECT id_str, per_id_per FROM strains JOIN people ON id_per = per_id_per"
)
LINKING_ALLELES = (
    "SELECT id_allel, alls_form FROM alleles WHERE upper(alls_form) <> 'NOD'"
)
LINKS_TO_ALLELES = (
    f"SELECT id_str, mut_id, public_id, id_allel FROM strains s {JOIN_TO_ALLELES}"
)
GROUP_SIZES = (
    f"SELECT group_kind, group_id, member_count, full_bytes FROM ({GROUP_LISTS})"
)
UNTRUNCATED_OWNER_LISTS = f"""
    SELECT group_id, min(start_byte) AS start_byte, string_agg(public_id, ',' ORDER BY public_id) AS id_list FROM (
        SELECT *, (sum(strlen(public_id) + 1) OVER (PARTITION BY group_id ORDER BY public_id, id_str))::BIGINT
            - strlen(public_id) - 1 AS start_byte
        FROM ({owner_members_sql()}) WHERE public_id IS NOT NULL) placed
    GROUP BY group_id, placed.start_byte // 10240"""
CARRIER_POSITIONS = f"""
    SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY id_str) AS member_pos,
        count(*) OVER (PARTITION BY group_id) AS member_count
    FROM (SELECT DISTINCT group_id, id_str FROM ({ALLELE_MEMBERS}))"""
ALLELE_LISTS = f"SELECT group_id, first_id, id_list FROM ({_lists(ALLELE_MEMBERS)})"
ALLELE_PRECEDENCE = f"""
    SELECT group_id, first_id, row_number() OVER (ORDER BY first_id NULLS FIRST, group_id) AS precedence
    FROM ({ALLELE_LISTS})"""
ALLELE_LIST_ITEMS = (
    f"SELECT group_id, member_pos, member_id FROM ({_items(ALLELE_MEMBERS)})"
)
OWNER_PEERS = f"SELECT public_id, peers FROM ({_peers_sql(owner_members_sql(), ' ')})"
OWNER_LINK_TEXTS = (
    f"SELECT public_id, links FROM ({_peers_sql(owner_members_sql(), ' ')})"
)
STRAIN_ANCHORS = (
    f"SELECT id_str, {_anchor_sql('public_id', ' ')} AS anchor FROM strains"
)
STRAINS_WITHOUT_LINKS = "SELECT * REPLACE (NULL::VARCHAR AS owner_xref, NULL::VARCHAR AS mutation_xref) FROM strains"
