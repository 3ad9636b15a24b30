"""Optimal binary labelling of a graph via minimum cut (Greig et al. 1989)."""

from collections.abc import Iterable, Sequence


def _search(
    start: int, capacity: list[dict[int, int]], excess: list[int], excluded: set[int]
) -> tuple[int | None, dict[int, int]]:
    """Search the residual graph breadth-first for the nearest node with capacity to the sink.

    Returns that node, or None, and the parent of each visited node.
    """
    parents, queue = {start: start}, [start]
    for node in queue:
        if excess[node] < 0:
            return node, parents
        for neighbour, residual in capacity[node].items():
            if residual and neighbour not in parents and neighbour not in excluded:
                parents[neighbour] = node
                queue.append(neighbour)
    return None, parents


def min_cut_source_side(
    terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut.

    Ties go to the smallest source side. A positive terminal is the capacity from the source to that
    node, and a negative one the capacity from it to the sink. Edges are undirected
    ``(node, node, capacity)`` tuples. Flow is pushed along shortest augmenting paths. If a node with
    excess has no such path, the nodes it reaches are permanently disconnected from the sink and are
    excluded from later searches.
    """
    excess = list(terminals)
    capacity: list[dict[int, int]] = [{} for _ in excess]
    for a, b, weight in edges:
        capacity[a][b] = capacity[b][a] = capacity[a].get(b, 0) + weight
    source_side: set[int] = set()
    for start in range(len(excess)):
        while excess[start] > 0 and start not in source_side:
            end, parents = _search(start, capacity, excess, source_side)
            if end is None:
                source_side.update(parents)
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(excess[start], -excess[end], *(capacity[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                capacity[a][b] -= flow
                capacity[b][a] += flow
    return [node in source_side for node in range(len(excess))]
