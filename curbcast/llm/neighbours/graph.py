"""Build a k-nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

The graph is initialised randomly. Each iteration combines it with its reverse, shuffles every vector
to its adjacent nodes, and runs a local join that compares each node's neighbours pairwise. Every node
keeps the best neighbours found so far. All nodes form a single graph regardless of the block count,
and a vector is shuffled once per block that needs it, not once per edge. Scores use double
precision, since rounding error would otherwise exceed the differences between near-duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    avg,
    bool_and,
    broadcast,
    col,
    collect_list,
    desc,
    element_at,
    exists,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from curbcast.execution import small_table
from curbcast.llm.arrays import (
    from_list_array,
    from_matrix,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    to_list_array,
    to_matrix,
)
from curbcast.llm.runtime import ship_package, materialize

_NUMBERING_BUCKETS = 4096
_CANDIDATES_PER_NEIGHBOUR = 2
_HUBS_PER_MATMUL = 128
_TARGET_BLOCK_COUNT = 24
_MAX_BLOCK_GROWTH = 6
_CANDIDATES_SCHEMA = "node bigint, neighbours array<bigint>, scores array<double>"
_STATE_SCHEMA = f"{_CANDIDATES_SCHEMA}, fresh array<boolean>, packed binary"


@dataclass(frozen=True)
class GraphSettings:
    """NN-descent settings. Iteration stops once less than ``min_change`` of the ``degree`` edges per node are new.

    Each task processes a block of ``block_size`` nodes, or up to six times as many in a large graph.
    """

    degree: int = 32
    min_change: float = 0.15
    max_iterations: int = 30
    block_size: int = 4096


@dataclass(frozen=True)
class NeighbourGraph:
    """A neighbour graph. ``nodes`` holds each ``node`` id (0 to ``size`` - 1), its ``vector`` and its ``adjacent`` nodes.

    Identical vectors are deduplicated into one node; ``rows`` holds the ``vec_id`` and ``vector`` of every indexed row.
    """

    nodes: DataFrame
    rows: DataFrame
    size: int
    dimension: int
    blocks: int


def select_valid_vectors(rows: DataFrame) -> DataFrame:
    """Select ``vec_id`` and a double-precision ``vector`` from rows with an id and a finite, non-zero ``embedding``."""
    vectors = rows.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )


def build_graph(
    embeddings: DataFrame, settings: GraphSettings = GraphSettings()
) -> NeighbourGraph:
    """Build a neighbour graph over the valid rows of ``embeddings`` (``vec_id``, ``embedding``).

    Rows with a null id are skipped, as are vectors that are null, all zero, contain a null or non-finite
    component, or differ from the most common dimension. Empty input produces an empty graph.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    valid_vectors = select_valid_vectors(embeddings)
    dimension_counts = (
        valid_vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
    )
    dimension = (dimension_counts.first() or [0])[0]
    rows = valid_vectors.filter(F.size("vector") == dimension)
    points, num_nodes = _assign_node_ids(rows.select("vector").distinct())
    num_blocks = _compute_block_count(
        num_nodes, settings.block_size, spark.sparkContext.defaultParallelism
    )
    if num_nodes < 2:
        return NeighbourGraph(
            points.withColumn("adjacent", array("node")),
            rows,
            num_nodes,
            dimension,
            num_blocks,
        )

    degree = min(settings.degree, num_nodes - 1)
    dtype = _choose_lossless_dtype(points)
    state = _init_random_graph(points, num_nodes, degree, dtype)
    for iteration in range(settings.max_iterations):
        state = materialize(
            _run_nn_descent_step(state, degree, num_blocks, iteration, dtype), "graph"
        )
        if (
            state.agg(avg(F.size(array_remove("fresh", False)))).first()[0]
            < settings.min_change * degree
        ):
            break
    top_incoming = _sample_incoming_edges(
        _explode_edges(state), degree, desc("scores")
    ).selectExpr("neighbours AS node", "source")
    reverse_edges = top_incoming.union(
        _build_reachability_edges(state, degree)
    ).groupBy("node")
    nodes = materialize(
        points.join(state, "node")
        .join(
            reverse_edges.agg(collect_list("source").alias("sources")), "node", "left"
        )
        .selectExpr(
            "node",
            "vector",
            "array_union(neighbours, coalesce(sources, array())) AS adjacent",
        ),
        "graph-nodes",
    )
    return NeighbourGraph(nodes, rows, num_nodes, dimension, num_blocks)


def _compute_block_count(num_nodes: int, block_size: int, num_cores: int) -> int:
    """Choose the block count, favouring larger blocks because vectors and queries are replicated to every block they touch."""
    capped_count = min(math.ceil(num_nodes / block_size), _TARGET_BLOCK_COUNT)
    return max(
        capped_count,
        math.ceil(num_nodes / (_MAX_BLOCK_GROWTH * block_size)),
        min(2 * num_cores, num_nodes // 256),
        1,
    )


def _assign_node_ids(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Assign contiguous node ids in hash bucket order, and return the numbered vectors and their count."""
    bucketed = materialize(
        vectors.withColumn("bucket", pmod(xxhash64("vector"), _NUMBERING_BUCKETS)),
        "vectors",
    )
    counts = bucketed.groupBy("bucket").count().toArrow().sort_by("bucket")
    *first_ids, num_nodes = lengths_to_offsets(counts["count"].to_numpy()).tolist()
    bucket_offsets = zip(counts["bucket"].to_pylist(), first_ids, strict=True)
    node_id = (
        col("first")
        + row_number().over(Window.partitionBy("bucket").orderBy("vector"))
        - 1
    )
    with_offsets = bucketed.join(
        broadcast(
            small_table(vectors.sparkSession, bucket_offsets, "bucket long, first long")
        ),
        "bucket",
    )
    return (
        materialize(with_offsets.select(node_id.alias("node"), "vector"), "points"),
        num_nodes,
    )


def _choose_lossless_dtype(points: DataFrame) -> type:
    """Return float32, which halves the shuffled vector bytes, if it represents every component exactly; otherwise float64."""
    fits_float32 = points.agg(
        bool_and(forall("vector", lambda value: value.cast("float") == value))
    ).first()[0]
    return np.float32 if fits_float32 else np.float64


def _init_random_graph(
    points: DataFrame, num_nodes: int, degree: int, dtype: type
) -> DataFrame:
    """Give each node distinct random neighbours, and serialise its vector as ``dtype`` into ``packed``."""
    strata = 1 + np.arange(degree + 1) * (num_nodes - 1) // degree

    def init_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()[:, None]
            vectors = to_matrix(batch["vector"])
            random_values = mix64(
                (nodes * degree + np.arange(degree)).view(np.uint64)
            ).view(np.int64)
            neighbours = (
                nodes + strata[:-1] + random_values % np.diff(strata)
            ) % num_nodes
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "neighbours": from_matrix(neighbours),
                    "scores": from_matrix(np.full(neighbours.shape, -np.inf)),
                    "fresh": from_matrix(np.ones(neighbours.shape, bool)),
                    "packed": _pack_vectors(vectors.astype(dtype)),
                }
            )

    return materialize(points.mapInArrow(init_neighbours, _STATE_SCHEMA), "graph")


def _pack_vectors(matrix: np.ndarray) -> pa.Array:
    """Serialise each matrix row to raw bytes, which Spark can shuffle without per-element processing."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    return pa.Array.from_buffers(
        pa.binary(row_bytes), len(matrix), [None, pa.py_buffer(matrix)]
    ).cast(pa.binary())


def _unpack_vectors(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialise the output of :func:`_pack_vectors` without creating a Python object per row."""
    row_bytes = len(packed[0].as_buffer())
    chunks = packed.cast(pa.binary(row_bytes)).chunks
    buffers = (
        chunk.buffers()[1].slice(chunk.offset * row_bytes, len(chunk) * row_bytes)
        for chunk in chunks
    )
    return np.frombuffer(b"".join(buffers), dtype).reshape(len(packed), -1)


def _explode_edges(state: DataFrame) -> DataFrame:
    return state.select(
        col("node").alias("source"), inline(arrays_zip("neighbours", "scores", "fresh"))
    )


def _sample_incoming_edges(
    edges: DataFrame, degree: int, order_by: Column
) -> DataFrame:
    """Keep up to ``degree`` incoming edges per node. Spark also applies the limit before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("neighbours").orderBy(order_by, "source")
    )
    return edges.withColumn("place", rank).filter(col("place") <= degree)


def _build_reachability_edges(state: DataFrame, degree: int) -> DataFrame:
    """Build one edge from a ``node`` to each ``source``, making it reachable from its nearest neighbour.

    Any number of nodes may share a nearest neighbour. They are arranged in a tree rooted at that neighbour,
    closest first, so no node in the tree has more than ``degree`` children.
    """
    branch_window = Window.partitionBy("hub", "branch").orderBy(desc("score"), "source")
    ranked = state.selectExpr(
        "node AS source",
        "neighbours[0] AS hub",
        "scores[0] AS score",
        f"node % {degree} AS branch",
    ).withColumn("place", row_number().over(branch_window))
    parents = ranked.selectExpr("hub", "branch", "place AS above", "source AS parent")
    return (
        ranked.selectExpr(
            "hub", "branch", f"ceil((place - 1) / {degree}) AS above", "source"
        )
        .join(parents, ["hub", "branch", "above"], "left")
        .selectExpr("coalesce(parent, hub) AS node", "source")
    )


def _run_nn_descent_step(
    state: DataFrame, degree: int, num_blocks: int, iteration: int, dtype: type
) -> DataFrame:
    """Run one iteration, with each node as the ``hub`` of a local join over its neighbours and sampled reverse neighbours."""
    edges = _explode_edges(state)
    reverse_edges = _sample_incoming_edges(
        edges, degree, xxhash64(lit(iteration), "source", "neighbours")
    )
    candidates = (
        edges.selectExpr("neighbours AS node", "source AS hub", "fresh")
        .union(reverse_edges.select("source", "neighbours", "fresh"))
        .groupBy("node", (col("hub") % num_blocks).alias("block"))
        .agg(collect_list(2 * col("hub") + col("fresh").cast("int")).alias("visits"))
        .join(
            state.select("node", "packed", element_at("scores", -1).alias("floor")),
            "node",
        )
        .groupBy("block")
        .applyInArrow(lambda block: _local_join(block, dtype), _CANDIDATES_SCHEMA)
    )
    grouped_state, grouped_candidates = (
        df.withColumn("block", col("node") % num_blocks).groupBy("block")
        for df in (state, candidates)
    )
    return grouped_state.cogroup(grouped_candidates).applyInArrow(
        _merge_top_neighbours, _STATE_SCHEMA
    )


def _local_join(block: pa.Table, dtype: type) -> pa.Table:
    """Find each node's best candidates within each hub's neighbourhood, among pairs where at least one node is new."""
    block = block.sort_by("node")
    nodes, min_scores = (block[name].to_numpy() for name in ("node", "floor"))
    points = _unpack_vectors(block["packed"], dtype)
    members, is_new = _build_neighbourhoods(block)

    pair_keys, pair_scores = [], []
    for start in range(0, len(members), _HUBS_PER_MATMUL):
        batch = members[start : start + _HUBS_PER_MATMUL]
        batch_is_new = is_new[start : start + _HUBS_PER_MATMUL]
        vectors = points[batch].astype(np.float64, copy=False)
        scores = vectors @ vectors.transpose(0, 2, 1)
        pair_mask = (
            (batch_is_new[:, :, None] | batch_is_new[:, None, :])
            & (batch >= 0)[:, None, :]
            & ~np.eye(batch.shape[1], dtype=bool)
        )
        scores = np.where(pair_mask, scores, -np.inf)
        for _ in range(_CANDIDATES_PER_NEIGHBOUR):
            best_idx = scores.argmax(axis=2, keepdims=True)
            best_scores = np.take_along_axis(scores, best_idx, 2)[..., 0]
            np.put_along_axis(scores, best_idx, -np.inf, 2)
            is_better = (best_scores > min_scores[batch]) & (batch >= 0)
            pair_keys.append(
                batch[is_better] * len(nodes)
                + np.take_along_axis(batch, best_idx[..., 0], 1)[is_better]
            )
            pair_scores.append(best_scores[is_better])

    unique_keys, first_idx = np.unique(np.concatenate(pair_keys), return_index=True)
    node_idx, candidate_idx = np.divmod(unique_keys, len(nodes))
    offsets = run_offsets(node_idx)
    list_columns = {
        "neighbours": to_list_array(offsets, nodes[candidate_idx]),
        "scores": to_list_array(offsets, np.concatenate(pair_scores)[first_idx]),
    }
    return pa.table({"node": nodes[node_idx[offsets[:-1]]], **list_columns})


def _build_neighbourhoods(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each hub's member row indices, padded with -1, and a mask of new members (the low bit of ``visits``)."""
    offsets, encoded_hubs = from_list_array(block["visits"])
    hubs, new_flags = np.divmod(encoded_hubs, 2)
    membership_keys, inverse = np.unique(
        hubs * len(block) + offsets_to_segment_ids(offsets), return_inverse=True
    )
    hub_offsets = run_offsets(membership_keys // len(block))
    occupied = np.arange(np.diff(hub_offsets).max()) < np.diff(hub_offsets)[:, None]
    members = np.full(occupied.shape, -1)
    is_new = np.zeros(occupied.shape, bool)
    members[occupied] = membership_keys % len(block)
    is_new[occupied] = np.bincount(inverse, new_flags) > 0
    return members, is_new


def _merge_top_neighbours(state: pa.Table, offers: pa.Table) -> pa.Table:
    state = state.sort_by("node")
    (existing_offsets, existing), (candidate_offsets, candidates) = from_list_array(
        state["neighbours"]
    ), from_list_array(offers["neighbours"])
    target_rows = np.searchsorted(state["node"].to_numpy(), offers["node"].to_numpy())
    rows = np.concatenate(
        [
            offsets_to_segment_ids(existing_offsets),
            target_rows[offsets_to_segment_ids(candidate_offsets)],
        ]
    )
    neighbours = np.concatenate([existing, candidates])
    scores = np.concatenate(
        [from_list_array(table["scores"])[1] for table in (state, offers)]
    )

    # Deduplicate edges, preferring the existing edge over a candidate unless it has not been scored yet.
    edge_keys = rows * (neighbours.max() + 1) + neighbours
    order = np.argsort(
        edge_keys * 3
        + np.where(np.isinf(scores), 2, np.arange(len(edge_keys)) >= len(existing))
    )
    order = order[run_offsets(edge_keys[order])[:-1]]
    order = order[np.lexsort((-scores[order], rows[order]))]
    top_idx = order[
        run_offsets(rows[order])[:-1, None] + np.arange(existing_offsets[1])
    ]
    list_columns = {
        "neighbours": neighbours[top_idx],
        "scores": scores[top_idx],
        "fresh": top_idx >= len(existing),
    }
    passthrough_columns = {name: state[name] for name in ("node", "packed")}
    return pa.table(
        passthrough_columns
        | {name: from_matrix(matrix) for name, matrix in list_columns.items()}
    )
