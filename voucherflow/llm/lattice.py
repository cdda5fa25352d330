"""Shortest path through a layered lattice, using bidirectional Dijkstra.

A node is a (position, state) pair. A layer holds the outgoing edges (steps) of one position, and a
step either advances to the next position or stays at the current one. Ties between shortest paths
are broken lexicographically by label, so a node's outgoing steps must have distinct labels.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

type Node = tuple[int, str]


class Step(NamedTuple):
    label: str | int
    source: str
    target: str
    cost: int
    advance: int = 1


class Layer:
    """Adjacency lists for one position, with steps indexed by source and by target state."""

    def __init__(self, steps: Iterable[Step]):
        self.leaving = defaultdict(list)
        self.entering = defaultdict(list)
        for step in steps:
            self.leaving[step.source].append(step)
            self.entering[step.target, step.advance].append(step)


class _Frontier:
    """One direction of the Dijkstra search. ``settled`` holds the nodes whose cost is final."""

    def __init__(
        self, origin: Node, neighbours: Callable[[Node], Iterator[tuple[Step, Node]]]
    ):
        self.settled: dict[Node, int] = {}
        self._reached = {origin: 0}
        self._heap = [(0, origin)]
        self._neighbours = neighbours

    @property
    def radius(self) -> float:
        """The cost of the nearest unsettled node, or infinity if there is none."""
        return self._heap[0][0] if self._heap else math.inf

    def advance(self, other: "_Frontier") -> float:
        """Settle the nearest node and return the lowest cost of a new path that meets ``other``."""
        cost, node = heapq.heappop(self._heap)
        self.settled[node], best_cost = cost, math.inf
        for step, neighbour in self._neighbours(node):
            new_cost = cost + step.cost
            if new_cost < self._reached.get(neighbour, math.inf):
                self._reached[neighbour] = new_cost
                heapq.heappush(self._heap, (new_cost, neighbour))
                best_cost = min(
                    best_cost, new_cost + other._reached.get(neighbour, math.inf)
                )
        while self._heap and self._heap[0][1] in self.settled:
            heapq.heappop(self._heap)
        return best_cost


def shortest_path(
    layers: Sequence[Layer], start_state: str, end_state: str
) -> list[Step] | None:
    """Return the steps of the shortest path through ``layers``, or None if there is no path.

    The path runs from ``start_state`` before the first layer to ``end_state`` after the last.
    """

    def successors(node: Node) -> Iterator[tuple[Step, Node]]:
        pos, state = node
        for step in layers[pos].leaving[state] if pos < len(layers) else ():
            yield step, (pos + step.advance, step.target)

    def predecessors(node: Node) -> Iterator[tuple[Step, Node]]:
        pos, state = node
        for prev_pos in range(max(pos - 1, 0), min(pos + 1, len(layers))):
            for step in layers[prev_pos].entering[state, pos - prev_pos]:
                yield step, (prev_pos, step.source)

    start = (0, start_state)
    goal = (len(layers), end_state)
    forward = _Frontier(start, successors)
    reverse = _Frontier(goal, predecessors)
    best_cost = min(forward.advance(reverse), reverse.advance(forward))
    # Continue through ties so that every node on any shortest path is settled by one of the sides.
    while (
        lower_bound := forward.radius + reverse.radius
    ) <= best_cost and lower_bound < math.inf:
        nearer, farther = (
            (forward, reverse)
            if 2 * forward.radius <= lower_bound
            else (reverse, forward)
        )
        best_cost = min(best_cost, nearer.advance(farther))
    if best_cost == math.inf:
        return None

    # Compute the cost to the goal for each node on a shortest path. The reverse search has it for
    # the nodes it settled. For the rest, backtrack from the edges where the two searches meet.
    cost_to_goal = dict(reverse.settled)
    cost_from_start = forward.settled
    path_nodes = {
        node
        for node, cost in cost_from_start.items()
        for step, next_node in successors(node)
        if cost_to_goal.get(next_node) == best_cost - cost - step.cost
    }
    stack = list(path_nodes)
    while stack:
        node = stack.pop()
        cost_to_goal[node] = best_cost - cost_from_start[node]
        for step, prev_node in predecessors(node):
            if (
                prev_node not in path_nodes
                and cost_from_start.get(prev_node) == cost_from_start[node] - step.cost
            ):
                path_nodes.add(prev_node)
                stack.append(prev_node)

    path, node = [], start
    while node != goal:
        candidates = [
            (step, dst)
            for step, dst in successors(node)
            if cost_to_goal.get(dst) == cost_to_goal[node] - step.cost
        ]
        step, node = min(candidates)
        path.append(step)
    return path
