"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from curbcast.llm.runtime import ship_package, materialize

EDGES_PER_TASK = 100_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the edges ``(a, b)``. The component id is one of its nodes.

    Each iteration contracts every node into its lowest-ranked neighbour. Ranking alternates between
    node id, which collapses a star graph in one iteration, and a hash, which shrinks any graph by a constant
    factor on average. Once at most ``edges_per_task`` edges remain, they are resolved in a single task.
    """
    ship_package(edges.sparkSession)
    parent_dfs: list[DataFrame] = []
    while not parent_dfs or edges.count() > edges_per_task:
        parent_dfs.append(
            materialize(_select_parents(edges, len(parent_dfs)), "parents")
        )
        edges = materialize(_contract_edges(edges, parent_dfs[-1]), "edges")
    labels = edges.groupBy(lit(True)).applyInArrow(
        _label_remaining_components, "node bigint, component bigint"
    )
    for parents in reversed(parent_dfs):
        labels = parents.join(
            labels.withColumnRenamed("node", "parent"), "parent", "left"
        ).select("node", coalesce("component", "parent").alias("component"))
        if parents is not parent_dfs[0]:
            labels = materialize(labels, "components")
    return labels


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 of an in-memory graph with the smallest node id in their component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def _select_parents(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(column: str):
        return xxhash64(lit(iteration), column) if iteration % 2 else col(column)

    min_endpoint = when(sort_key("a") < sort_key("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("parent")
    )
    return candidates.groupBy("node").agg(
        min_by("parent", sort_key("parent")).alias("parent")
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(parents.toDF(endpoint, f"parent_{endpoint}"), endpoint)
    parent_cols = ("parent_a", "parent_b")
    return (
        edges.select(least(*parent_cols).alias("a"), greatest(*parent_cols).alias("b"))
        .filter("a <> b")
        .distinct()
    )


def _label_remaining_components(edges: pa.Table) -> pa.Table:
    nodes, indices = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    return pa.table(
        {
            "node": nodes,
            "component": nodes[
                local_connected_components(len(nodes), *np.split(indices, 2))
            ],
        }
    )
