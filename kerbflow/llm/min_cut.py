"""Max-flow minimum cut for graphs in which every node is connected to the source or the sink."""

from collections import deque
from collections.abc import Iterable, Sequence


def find_source_side(
    terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut, with ties going to the sink.

    A positive terminal is the capacity of an edge from the source, and a negative one gives the
    capacity of an edge to the sink. ``edges`` are undirected ``(u, v, capacity)`` tuples.

    Flow is augmented along shortest paths, from one supply node at a time. If a search can't reach
    the sink, every node it visited is on the source side and is skipped by later searches.
    """
    supply = list(terminals)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    is_source_side = [False] * len(supply)
    for start in range(len(supply)):
        while supply[start] > 0 and not is_source_side[start]:
            end, predecessors = _find_augmenting_path(
                start, supply, residual, is_source_side
            )
            if end is None:
                for node in predecessors:
                    is_source_side[node] = True
            else:
                _augment_flow(start, end, predecessors, supply, residual)
    return is_source_side


def _find_augmenting_path(
    start: int,
    supply: list[int],
    residual: list[dict[int, int]],
    is_source_side: list[bool],
) -> tuple[int | None, dict[int, int]]:
    """Return the nearest node with residual sink capacity (or None) and the BFS predecessor map."""
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        if supply[node] < 0:
            return node, predecessors
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not is_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                queue.append(neighbour)
    return None, predecessors


def _augment_flow(
    start: int,
    end: int,
    predecessors: dict[int, int],
    supply: list[int],
    residual: list[dict[int, int]],
) -> None:
    path, node = [], end
    while node != start:
        path.append((predecessors[node], node))
        node = predecessors[node]
    flow = min(
        supply[start], -supply[end], *(residual[tail][head] for tail, head in path)
    )
    supply[start] -= flow
    supply[end] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
