"""A reference maximum flow implementation (Ford-Fulkerson) for verifying transfer plans."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping


def max_flow(
    edges: Iterable[tuple[str, str]],
    supply: Mapping[str, int],
    demand: Mapping[str, int],
) -> int:
    residual = Counter()
    for src, dst in edges:
        residual["source", ("from", src)] = residual[("from", src), ("to", dst)] = (
            supply[src]
        )
        residual[("to", dst), "sink"] = demand[dst]

    def augment(node, limit, visited: set) -> int:
        if node == "sink":
            return limit
        visited.add(node)
        for (u, v), capacity in list(residual.items()):
            if (
                u == node
                and capacity
                and v not in visited
                and (flow := augment(v, min(limit, capacity), visited))
            ):
                residual[u, v] -= flow
                residual[v, u] += flow
                return flow
        return 0

    return sum(iter(lambda: augment("source", float("inf"), set()), 0))


def assert_feasible(
    plan: Iterable[tuple[str, str, int]],
    supply: Mapping[str, int],
    demand: Mapping[str, int],
) -> None:
    outflow, inflow = Counter(), Counter()
    for src, dst, units in plan:
        assert units >= 0
        outflow[src] += units
        inflow[dst] += units
    assert outflow <= Counter(supply) and inflow <= Counter(demand)
