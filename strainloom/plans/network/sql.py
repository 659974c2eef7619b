"""DuckDB SQL reference queries for the genotype comparisons, computed over all pairs of strains."""

from strainloom.plans.sql import IS_LINKABLE, JOIN_TO_ALLELES

_STRAIN_ALLELES = f"SELECT DISTINCT id_str, id_allel FROM strains s {JOIN_TO_ALLELES}"
LINKABLE_CARRIERS = (
    f"{_STRAIN_ALLELES} WHERE {IS_LINKABLE} AND upper(alls_form) <> 'NOD'"
)
_SHARED_ALLELE_COUNTS = f"""
    SELECT a.id_str, b.id_str AS peer_id_str, count(*) AS shared_alleles
    FROM ({LINKABLE_CARRIERS}) a JOIN ({LINKABLE_CARRIERS}) b USING (id_allel)
    WHERE a.id_str <> b.id_str GROUP BY 1, 2"""

SAME_GENOTYPES = f"""
    WITH genotypes AS (SELECT id_str, list(id_allel ORDER BY id_allel) AS genotype FROM ({_STRAIN_ALLELES}) GROUP BY 1)
    SELECT id_str, min(id_str) OVER alike AS first_id_str, count(*) OVER alike AS strain_count,
        len(genotype) AS allele_count, count(DISTINCT per_id_per) OVER alike AS owner_count
    FROM genotypes JOIN strains USING (id_str) WINDOW alike AS (PARTITION BY genotype) QUALIFY strain_count > 1"""

PEER_COUNTS = f"""
    WITH own AS (
        SELECT id_str, count(*) AS allele_count, max(carriers) - 1 AS largest_group_peers
        FROM (SELECT *, count(*) OVER (PARTITION BY id_allel) AS carriers FROM ({LINKABLE_CARRIERS})) GROUP BY 1),
    peers AS (SELECT id_str, count(*) AS peer_count FROM ({_SHARED_ALLELE_COUNTS}) GROUP BY 1)
    SELECT id_str, coalesce(allele_count, 0) AS allele_count, coalesce(peer_count, 0) AS peer_count,
        coalesce(largest_group_peers, 0) AS largest_group_peers
    FROM strains s LEFT JOIN own USING (id_str) LEFT JOIN peers USING (id_str) WHERE {IS_LINKABLE}"""

CLOSEST_RELATIVES = f"""
    SELECT id_str, row_number() OVER (PARTITION BY id_str ORDER BY shared_alleles DESC, peer_id_str) AS peer_rank,
        peer_id_str, shared_alleles
    FROM ({_SHARED_ALLELE_COUNTS}) QUALIFY peer_rank <= 5"""

FREQUENT_ALLELE_SETS = f"""
    WITH carried AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY id_allel) / count(DISTINCT id_str) OVER () AS share,
            count(DISTINCT id_str) OVER () AS carriers
        FROM ({_STRAIN_ALLELES} WHERE upper(alls_form) <> 'NOD')),
    pairs AS (
        SELECT id_str, a.id_allel AS allele_a, b.id_allel AS allele_b, a.carriers * a.share * b.share AS expected
        FROM carried a JOIN carried b USING (id_str) WHERE a.id_allel < b.id_allel)
    SELECT allele_a, allele_b, allele_c, count(*) AS strain_count, count(*) / min(expected) AS lift FROM (
        SELECT allele_a, allele_b, NULL::BIGINT AS allele_c, expected FROM pairs
        UNION ALL SELECT allele_a, allele_b, id_allel, expected * share FROM pairs JOIN carried USING (id_str)
        WHERE allele_b < id_allel)
    GROUP BY 1, 2, 3 HAVING count(*) >= 3"""
