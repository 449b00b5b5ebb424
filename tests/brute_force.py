"""Brute-force reference implementations of the algorithms that cannot be expressed in SQL."""

from collections import defaultdict
from collections.abc import Iterable


def find_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the node set of each connected component."""
    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {nodes for nodes in components if not nodes.isdisjoint(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def first_come(rows: Iterable[tuple]) -> list[tuple]:
    """Greedily accept ``(seq, key_a, key_b)`` rows in order, unless an accepted row already has either key."""
    accepted = []
    for seq, key_a, key_b in sorted(rows):
        if all(
            key_a != accepted_a and key_b != accepted_b
            for _, accepted_a, accepted_b in accepted
        ):
            accepted.append((seq, key_a, key_b))
    return accepted


def stable_matching(pairs: Iterable[tuple], capacities: dict) -> list[tuple]:
    """Compute a stable matching of ``(proposer, receiver, preference, rank)`` pairs by deferred acceptance.

    Rejected pairs are removed until every proposer's top remaining choice fits the receiver's capacity.
    """
    pairs = set(pairs)
    while True:
        top_choices = {
            pair[0]: pair for pair in sorted(pairs, key=lambda pair: -pair[2])
        }
        by_receiver = defaultdict(list)
        for pair in sorted(top_choices.values(), key=lambda pair: (pair[3], pair[2])):
            by_receiver[pair[1]].append(pair)
        rejected = {
            pair
            for receiver, proposals in by_receiver.items()
            for pair in proposals[capacities[receiver] :]
        }
        if not rejected:
            return sorted(top_choices.values())
        pairs -= rejected
