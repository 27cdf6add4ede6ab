"""Brute-force, in-memory reference implementations of the graph and basket operators."""

from collections import Counter, defaultdict
from itertools import combinations, permutations


def group_members(rows) -> list[set]:
    """Collect (group, member) rows into one set of members per group."""
    members = defaultdict(set)
    for group, member in rows:
        members[group].add(member)
    return list(members.values())


def components(groups) -> set[frozenset]:
    """Find connected components by transitively merging groups that share members."""
    component_by_member = {}
    for group in groups:
        merged = frozenset(group).union(
            *[component_by_member.get(member, ()) for member in group]
        )
        component_by_member |= dict.fromkeys(merged, merged)
    return set(component_by_member.values())


def compute_pagerank(baskets: list[set], iterations: int) -> list[tuple]:
    """Return (item, degree, total weight, PageRank score) rows, using a damping factor of 0.85."""
    weights = defaultdict(Counter)
    for basket in baskets:
        for item, neighbour in permutations(basket, 2):
            weights[item][neighbour] += 1
    totals = {item: edges.total() for item, edges in weights.items()}
    scores = {item: 1 / len(weights) for item in weights}
    for _ in range(iterations):
        contribs = {
            i: sum(scores[n] * w / totals[n] for n, w in weights[i].items())
            for i in weights
        }
        scores = {item: 0.15 / len(weights) + 0.85 * contribs[item] for item in weights}
    return [(item, len(weights[item]), totals[item], scores[item]) for item in weights]


def frequent_sets(
    baskets: list[set], min_baskets: int, max_size: int
) -> dict[tuple, int]:
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, max_size + 1)
        for itemset in combinations(sorted(basket), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_baskets}
