"""Shortest paths in configuration graphs, which are small enough to traverse on the driver."""

from collections import defaultdict, deque
from collections.abc import Hashable, Iterable, Mapping


def build_adjacency_list(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> dict[Hashable, list[Hashable]]:
    """Map each source node to its direct successors."""
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    return dict(adjacency)


def shortest_path_lengths(
    sources: Iterable[Hashable], adjacency: Mapping[Hashable, Iterable[Hashable]]
) -> dict[Hashable, int]:
    """Return the minimum hop count to each node reachable from ``sources``, using breadth-first search."""
    distances = dict.fromkeys(sources, 0)
    queue = deque(distances)
    while queue:
        node = queue.popleft()
        for neighbor in adjacency.get(node, ()):
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances
