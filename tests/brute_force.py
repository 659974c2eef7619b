"""Brute-force reference implementations of the graph and sequence algorithms, used as test oracles."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

Memberships = Iterable[tuple[int, object]]


def members_by_group(memberships: Memberships) -> dict[object, set[int]]:
    groups = defaultdict(set)
    for member, group in memberships:
        groups[group].add(member)
    return groups


def neighbours(memberships: Memberships) -> dict[int, set[int]]:
    """Build an adjacency map from each member to the other members it shares a group with."""
    adjacency = defaultdict(set)
    for members in members_by_group(memberships).values():
        for member in members:
            adjacency[member] |= members - {member}
    return adjacency


def compute_distances(graph: dict[int, set[int]], start: int) -> dict[int, int]:
    """Return the hop count from `start` to every reachable member, including itself, using breadth-first search."""
    distances, queue = {start: 0}, [start]
    for member in queue:
        for neighbour in graph.get(member, set()) - distances.keys():
            distances[neighbour] = distances[member] + 1
            queue.append(neighbour)
    return distances


def components(memberships: Memberships) -> dict[int, set[int]]:
    """Map each member to its connected component."""
    graph = neighbours(memberships)
    component_by_member = {}
    for member in graph:
        if member not in component_by_member:
            component = set(compute_distances(graph, member))
            component_by_member |= dict.fromkeys(component, component)
    return component_by_member


def nearest_sources(
    memberships: Memberships, sources: Iterable[int]
) -> dict[int, tuple[int, int]]:
    """Map each reachable member to `(hops, source)` for its nearest source, breaking ties by smallest source ID."""
    graph = neighbours(memberships)
    candidates_by_member = defaultdict(list)
    for source in sources:
        for member, hops in compute_distances(graph, source).items():
            candidates_by_member[member].append((hops, source))
    return {
        member: min(candidates) for member, candidates in candidates_by_member.items()
    }


def page_rank(
    memberships: Memberships, iterations: int = 20, damping: float = 0.85
) -> dict[int, float]:
    """Compute PageRank by propagating scores between members through their shared groups."""
    shared_groups = [
        members
        for members in members_by_group(memberships).values()
        if len(members) > 1
    ]
    vertices = set().union(*shared_groups)
    group_counts = {
        member: sum(member in members for members in shared_groups)
        for member in vertices
    }
    scores = dict.fromkeys(vertices, 1 / len(vertices))
    for _ in range(iterations):
        next_scores = dict.fromkeys(vertices, (1 - damping) / len(vertices))
        for members in shared_groups:
            for src in members:
                for dst in members - {src}:
                    next_scores[dst] += (
                        damping * scores[src] / group_counts[src] / (len(members) - 1)
                    )
        scores = next_scores
    return scores
