"""Minimum-cost binary labelling of a graph using max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def find_source_side(
    terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is in the smallest source side of a minimum cut.

    A positive terminal is the capacity from the source to the node, and a negative one is the
    capacity from the node to the sink. An edge ``(a, b, capacity)`` is undirected.

    Flow is pushed from each node along shortest augmenting paths, usually only a few edges long.
    When a search cannot reach the sink, every node it visited is assigned to the source side and
    skipped by later searches.
    """
    excess = list(terminals)
    residual = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            end, predecessors = _find_augmenting_path(
                start, excess, residual, on_source_side
            )
            if end is None:
                for node in predecessors:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
            excess[start] -= flow
            excess[end] += flow
    return on_source_side


def _find_augmenting_path(
    start: int, excess: list[int], residual: list[dict], on_source_side: list[bool]
) -> tuple[int | None, dict[int, int]]:
    """Run a breadth-first search for a node with residual capacity to the sink."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not on_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if excess[neighbour] < 0:
                    return neighbour, predecessors
                queue.append(neighbour)
    return None, predecessors
