"""Minimum-cost flow solver for the transportation problem, using successive shortest paths."""

import numpy as np


def solve_min_cost_flow(
    supplies: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the source-to-sink flow matrix that allocates all supply at minimum total cost.

    ``costs[source, sink]`` is the integer cost per unit. Raises ``ValueError`` if total supply exceeds total capacity.
    """
    remaining_supply = np.array(supplies, np.int64)
    remaining_capacity = np.array(capacities, np.int64)
    if remaining_supply.sum() > remaining_capacity.sum():
        raise ValueError(
            f"A supply of {remaining_supply.sum()} does not fit into a capacity of {remaining_capacity.sum()}"
        )
    flow = np.zeros(costs.shape, np.int64)
    while remaining_supply.any():
        sink_distances, sink_predecessors, source_predecessors = _find_shortest_paths(
            costs, flow, remaining_supply > 0
        )
        is_nearest_sink = (remaining_capacity > 0) & (
            sink_distances == sink_distances[remaining_capacity > 0].min()
        )
        direct_paths = np.argwhere(
            (remaining_supply > 0)[:, None]
            & is_nearest_sink
            & (costs == sink_distances)
        )
        for path in (
            direct_paths
            if len(direct_paths)
            else [
                _trace_augmenting_path(
                    int(is_nearest_sink.argmax()),
                    sink_predecessors,
                    source_predecessors,
                )
            ]
        ):
            if remaining_supply[path[0]] and remaining_capacity[path[-1]]:
                _augment_flow(path, flow, remaining_supply, remaining_capacity)
    return flow


def _find_shortest_paths(
    costs: np.ndarray, flow: np.ndarray, has_supply: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run Bellman-Ford on the residual network. Return sink distances and sink and source predecessors (-1 if none)."""
    source_distances = np.where(has_supply, 0, np.inf)
    source_predecessors = np.full(len(costs), -1)
    sink_distances = np.full(costs.shape[1], np.inf)
    sink_predecessors = np.full(costs.shape[1], -1)
    while True:
        forward = source_distances[:, None] + costs
        improved = forward.min(axis=0) < sink_distances
        if not improved.any():
            return sink_distances, sink_predecessors, source_predecessors
        sink_distances[improved], sink_predecessors[improved] = (
            forward.min(axis=0)[improved],
            forward.argmin(axis=0)[improved],
        )
        backward = np.where(flow > 0, sink_distances - costs, np.inf)
        improved = backward.min(axis=1) < source_distances
        source_distances[improved], source_predecessors[improved] = (
            backward.min(axis=1)[improved],
            backward.argmin(axis=1)[improved],
        )


def _trace_augmenting_path(
    sink: int, sink_predecessors: np.ndarray, source_predecessors: np.ndarray
) -> np.ndarray:
    path = []
    while sink >= 0:
        path = [sink_predecessors[sink], sink, *path]
        sink = source_predecessors[path[0]]
    return np.array(path)


def _augment_flow(
    path: np.ndarray,
    flow: np.ndarray,
    remaining_supply: np.ndarray,
    remaining_capacity: np.ndarray,
) -> None:
    """Push the bottleneck amount along a path of alternating sources and sinks, cancelling flow on backward edges."""
    forward_edges = (path[::2], path[1::2])
    backward_edges = (path[2::2], path[1:-1:2])
    bottleneck = min(
        remaining_supply[path[0]], remaining_capacity[path[-1]], *flow[backward_edges]
    )
    flow[forward_edges] += bottleneck
    flow[backward_edges] -= bottleneck
    remaining_supply[path[0]] -= bottleneck
    remaining_capacity[path[-1]] -= bottleneck
