"""Compare the graph jobs with brute-force implementations on the edge-case catalog."""

from collections import Counter

import pytest

from strainloom.plans.network.graph import (
    hops_to_live_stock,
    strain_communities,
    strain_families,
    strain_link_rank,
)
from strainloom.plans.network.sql import LINKABLE_CARRIERS
from strainloom.plans.sql import ORDERABLE_FORMS
from strainloom.plans.xrefs.sql import LINKABLE_STRAINS
from tests import brute_force
from tests.comparison import collect_sorted, query_rows


def load_network(source):
    """Return the (strain, allele) pairs and the sorted keys of all linkable strains."""
    return query_rows(LINKABLE_CARRIERS, source), sorted(
        row[0] for row in query_rows(LINKABLE_STRAINS, source)
    )


def test_families_match_connected_components(spark, awkward):
    carriers, linkable_keys = load_network(awkward)
    components = brute_force.components(carriers)
    expected = []
    for key in linkable_keys:
        family = components.get(key, {key})
        expected.append(
            (
                key,
                min(family),
                len(family),
                len({allele for carrier, allele in carriers if carrier in family}),
            )
        )
    assert collect_sorted(strain_families(spark, awkward)) == expected


def test_hops_find_nearest_live_strain_and_break_ties_by_lowest_key(spark, awkward):
    carriers, linkable_keys = load_network(awkward)
    live_keys = {
        key for key, _, code in query_rows(ORDERABLE_FORMS, awkward) if code == "L"
    } & set(linkable_keys)
    nearest = brute_force.nearest_sources(carriers, live_keys)
    assert any(hops > 0 for hops, _ in nearest.values())
    assert collect_sorted(hops_to_live_stock(spark, awkward)) == [
        (key, *nearest.get(key, (None, None))) for key in linkable_keys
    ]


def test_link_rank_matches_brute_force_pagerank(spark, awkward):
    carriers, _ = load_network(awkward)
    scores = dict(collect_sorted(strain_link_rank(spark, awkward)))
    assert scores == pytest.approx(brute_force.page_rank(carriers), rel=1e-9)
    assert sum(scores.values()) == pytest.approx(1)


def test_every_linkable_strain_is_in_one_community(spark, awkward):
    _, linkable_keys = load_network(awkward)
    rows = collect_sorted(strain_communities(spark, awkward))
    sizes = Counter(row[1] for row in rows)
    assert [row[0] for row in rows] == linkable_keys
    assert 1 < max(sizes.values()) < len(linkable_keys) / 2
    for key, community, size, cohesion in rows:
        assert community <= key and size == sizes[community]
        assert (cohesion is None and size == 1) or 0 < cohesion <= 1


@pytest.mark.parametrize(
    "job", [hops_to_live_stock, strain_communities, strain_link_rank]
)
def test_empty_network_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
