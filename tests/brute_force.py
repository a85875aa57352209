"""Single-machine reference implementations for validating the distributed algorithms and metrics."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable

import numpy as np

Weights = dict[tuple[Hashable, Hashable], float]


def area_under_curve(positives: Iterable[float], negatives: Iterable[float]) -> float:
    """Return the ROC AUC: the probability that a positive outscores a negative, counting ties as half."""
    positives = list(positives)
    negatives = np.sort(list(negatives))
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def root_mean_square(errors: Iterable[float]) -> float:
    return float(np.sqrt(np.mean(np.square(list(errors)))))


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the largest node ID in its connected component."""
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: max(component) for node, component in component_by_node.items()}


def pagerank(nodes: list, edges: Weights, damping: float = 0.85) -> dict:
    index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in edges.items():
        transitions[index[target], index[source]] += weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * transitions / transitions.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
            ),
        )
    )


def modularity(edges: Weights, community: dict) -> float:
    """Compute the modularity of a community assignment. `edges` must contain both directions of each edge."""
    total_weight = sum(edges.values())
    volumes = Counter()
    for (source, _), weight in edges.items():
        volumes[community[source]] += weight
    internal_weight = sum(
        weight
        for (source, target), weight in edges.items()
        if community[source] == community[target]
    )
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


def louvain(edges: Weights) -> dict:
    """Detect communities with the sequential Louvain method. `edges` must contain both directions of each edge."""
    total_weight = sum(edges.values())
    neighbours = defaultdict(dict)
    strength = Counter()
    for (source, target), weight in sorted(edges.items()):
        strength[source] += weight
        if source != target:
            neighbours[source][target] = weight

    community = {node: node for node in strength}
    volume = Counter(strength)
    moved = True
    while moved:
        moved = False
        for node, current_community in community.items():
            weight_by_community = Counter({current_community: 0})
            for neighbour, weight in neighbours[node].items():
                weight_by_community[community[neighbour]] += weight
            volume[current_community] -= strength[node]
            gains = {
                candidate: weight * total_weight - strength[node] * volume[candidate]
                for candidate, weight in weight_by_community.items()
            }
            community[node] = max(gains, key=gains.get)
            volume[community[node]] += strength[node]
            moved |= community[node] != current_community

    if len(set(community.values())) == len(community):
        return community
    coarse_edges = Counter()
    for (source, target), weight in edges.items():
        coarse_edges[community[source], community[target]] += weight
    parent_community = louvain(coarse_edges)
    return {node: parent_community[label] for node, label in community.items()}
