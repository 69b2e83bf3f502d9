"""Local and distributed algorithms for connected components."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    when,
)

from starsift.operators.joins import broadcast_if_small, broadcast_or_salted_join
from starsift.workspace import store


def find_local_roots(
    num_nodes: int, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest node in each node's component using union-find. Edge batches are streamed, not retained."""
    parent = np.arange(num_nodes)

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        ancestors = parent[nodes]
        while not np.array_equal(next_ancestors := parent[ancestors], ancestors):
            ancestors = parent[nodes] = next_ancestors
        return ancestors

    for left, right in edge_batches:
        while len(left):
            left, right = np.split(find_roots(np.concatenate([left, right])), 2)
            left, right = left[left != right], right[left != right]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
    return find_roots(np.arange(num_nodes))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the smallest node in its component. Edges must have ``root < node``.

    Each iteration hooks every node to its smallest neighbour, halves all paths by pointer jumping (Liu and Tarjan,
    "Simple Concurrent Labeling Algorithms for Connected Components", 2019) and is materialized. The edge count
    never grows and no component is collected into one task: a large one is only a hot key in one salted join.
    """
    edges = store(edges.distinct(), "links")
    while True:
        observation = Observation()
        updated_edges = _hook_and_jump(edges).observe(
            observation, count_if("moved").alias("moved")
        )
        edges = store(updated_edges.drop("moved"), "links")
        if not observation.get["moved"]:
            return edges


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    parents = store(edges.groupBy("node").agg(F.min("root").alias("parent")), "parents")
    with_grandparents = broadcast_or_salted_join(
        edges, parents.toDF("root", "grandparent"), "root", "left"
    )
    with_ancestors = with_grandparents.join(broadcast_if_small(parents), "node")
    is_parent_edge = col("root") == col("parent")
    endpoints = when(is_parent_edge, col("node")).otherwise(col("parent")), coalesce(
        "grandparent", "root"
    )
    has_changed = ~is_parent_edge | col("grandparent").isNotNull()
    return (
        with_ancestors.groupBy(
            greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
        )
        .agg(bool_or(has_changed).alias("moved"))
        .filter("node != root")
    )
