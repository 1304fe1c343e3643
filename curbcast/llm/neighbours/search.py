"""Batched greedy beam search over a nearest-neighbour graph.

A query's *beam* holds the best-scoring nodes visited so far. Each iteration joins the newly added
nodes (the frontier) to their neighbours, which are scored in the blocks that store their vectors.
If recall is still too low at the maximum beam width, the search falls back to brute force.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from curbcast.llm.arrays import (
    from_list_array,
    offsets_to_segment_ids,
    run_offsets,
    to_list_array,
    to_matrix,
)
from curbcast.llm.neighbours.graph import NeighbourGraph, select_valid_vectors
from curbcast.llm.runtime import prepare_lookup_table, materialize

_BEAM_TYPE = "array<struct<score: double, node: bigint, open: boolean>>"
_QUERIES_PER_TASK = 100_000
_OPEN_PLACES_PER_TASK = 100_000
_QUERIES_PER_SPLIT = 64
_PAIRS_PER_MATMUL = 4096
_QUERIES_PER_TILE = 16_384
_QUERIES_PER_MATMUL = 256


@dataclass(frozen=True)
class SearchSettings:
    """Beam search parameters.

    The search converges once the fraction of new beam entries is at most ``min_change``. Recall is
    then measured against brute force on up to ``probes`` queries. While it is below ``min_recall``,
    the beam ``width`` is doubled and the search continues, up to ``max_width``. If recall is still
    too low, all queries fall back to an exact search, which costs O(queries * nodes).
    """

    width: int = 160
    entry_points: int = 8
    min_change: float = 0.02
    probes: int = 256
    min_recall: float = 0.92
    max_width: int = 5120


def nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each query.

    The result has ``query_id``, ``rank``, ``vec_id``, ``score`` and the measured ``recall``.

    ``queries`` has ``vec_id`` and ``embedding``. Queries need not be in the graph, and a graph row
    with the query's own id is never returned. The score is the inner product of the original vectors
    in double precision, with ties broken by the smaller id. Queries that the graph would not index
    are dropped, both inputs are deduplicated, and the result is empty if either input is empty.
    """
    valid_queries = (
        select_valid_vectors(queries)
        .filter(size("vector") == graph.dimension)
        .distinct()
    )
    starts = materialize(
        valid_queries.select("vector")
        .distinct()
        .join(graph.nodes, "vector", "left")
        .withColumn("query", monotonically_increasing_id()),
        "queries",
    )
    num_queries = starts.count()
    entry_nodes = [
        pmod(xxhash64("vector", lit(n)), max(graph.size, 1))
        for n in range(settings.entry_points)
    ]
    targets = array_compact(
        array_union(array("node", *entry_nodes), coalesce("adjacent", array()))
    )
    beams = starts.select("query", "vector", array().cast(_BEAM_TYPE).alias("beam"))
    candidates = starts.select("query", targets.alias("targets"))

    thresholds = _compute_recall_thresholds(graph, starts, k, settings.probes)
    width = max(settings.width, 2 * k)
    num_open = num_queries
    while True:
        beams = materialize(
            _expand_beams(graph, beams, candidates, width, num_queries, num_open),
            "beams",
        )
        frontier = F.filter("beam", lambda entry: entry["open"])
        num_open, num_entries = (
            total or 0
            for total in beams.agg(F.sum(size(frontier)), F.sum(size("beam"))).first()
        )
        if num_open <= settings.min_change * num_entries:
            recall = _measure_recall(beams, thresholds)
            if recall >= settings.min_recall:
                break
            if width >= min(settings.max_width, graph.size):
                beams = materialize(
                    _compute_exact_beams(graph, starts, k + 1, num_queries), "beams"
                )
                recall = _measure_recall(beams, thresholds)
                break
            width, frontier, num_open = 2 * width, col("beam"), num_entries
        candidates = (
            beams.select("query", explode(frontier["node"]).alias("node"))
            .join(graph.nodes, "node")
            .groupBy("query")
            .agg(flatten(collect_list("adjacent")).alias("targets"))
        )
    return _rank_results(graph, valid_queries, beams, k).withColumn(
        "recall", lit(recall)
    )


def _expand_beams(
    graph: NeighbourGraph,
    beams: DataFrame,
    candidates: DataFrame,
    width: int,
    num_queries: int,
    opened: int,
) -> DataFrame:
    """Score each query's ``targets`` and merge them into its beam, keeping the top ``width`` entries.

    ``opened`` is the total number of frontier entries, across all beams, that produced the targets.
    """
    requests = beams.join(candidates, "query").select(
        "query",
        "vector",
        coalesce(get("beam", width - 1)["score"], lit(-math.inf)).alias("floor"),
        array_except("targets", "beam.node").alias("targets"),
    )
    # Salt the blocks when many queries hit them, replicating each block's vectors to several tasks.
    shards_for_queries = (
        num_queries * min(64 * width / graph.blocks, 1) / _QUERIES_PER_TASK
    )
    num_shards = math.ceil(
        max(shards_for_queries, opened / graph.blocks / _OPEN_PLACES_PER_TASK, 1)
    )
    salted_requests = _split_by_block(requests, graph.blocks).withColumn(
        "share", pmod(F.hash("query"), num_shards)
    )
    replicated_nodes = graph.nodes.selectExpr(
        "node",
        "vector",
        f"node % {graph.blocks} AS block",
        f"explode(sequence(0, {num_shards - 1})) AS share",
    )
    new_entries = (
        salted_requests.groupBy("block", "share")
        .cogroup(replicated_nodes.groupBy("block", "share"))
        .applyInArrow(_score_targets, f"query bigint, found {_BEAM_TYPE}")
        .groupBy("query")
        .agg(flatten(collect_list("found")).alias("found"))
    )
    visited = transform("beam", lambda entry: entry.withField("open", lit(False)))
    merged = sort_array(concat(visited, coalesce("found", array())), asc=False)
    return beams.join(new_entries, "query", "left").select(
        "query", "vector", F.slice(merged, 1, width).alias("beam")
    )


def _split_by_block(requests: DataFrame, num_blocks: int) -> DataFrame:
    """Split each request into one row per target ``block``, containing only that block's targets."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_SPLIT):
                chunk = batch[start : start + _QUERIES_PER_SPLIT]
                offsets, targets = from_list_array(chunk["targets"])
                group_keys = targets % num_blocks * len(chunk) + offsets_to_segment_ids(
                    offsets
                )
                order = np.argsort(group_keys)
                group_offsets = run_offsets(group_keys[order])
                block, row = np.divmod(
                    group_keys[order[group_offsets[:-1]]], len(chunk)
                )
                exploded = chunk.drop_columns("targets").take(row)
                yield exploded.append_column(
                    "targets", to_list_array(group_offsets, targets[order])
                ).append_column("block", block)

    return requests.mapInArrow(
        split_batches,
        "query long, vector array<double>, floor double, targets array<long>, block long",
    )


def _score_targets(requests: pa.Table, held: pa.Table) -> pa.Table:
    held = held.sort_by("node")
    offsets, targets = from_list_array(requests["targets"])
    query_indices = offsets_to_segment_ids(offsets)
    scores = np.empty(len(targets))
    if len(targets):
        query_vectors = to_matrix(requests["vector"])
        node_vectors = to_matrix(held["vector"])
        node_indices = np.searchsorted(held["node"].to_numpy(), targets)
        for start in range(0, len(targets), _PAIRS_PER_MATMUL):
            chunk = slice(start, start + _PAIRS_PER_MATMUL)
            scores[chunk] = np.einsum(
                "ij,ij->i",
                query_vectors[query_indices[chunk]],
                node_vectors[node_indices[chunk]],
            )
    above_floor = scores > requests["floor"].to_numpy()[query_indices]
    query_indices, group_offsets = query_indices[above_floor], run_offsets(
        query_indices[above_floor]
    )
    entries = pa.StructArray.from_arrays(
        [scores[above_floor], targets[above_floor], above_floor[above_floor]],
        ["score", "node", "open"],
    )
    return pa.table(
        {
            "query": requests["query"].take(query_indices[group_offsets[:-1]]),
            "found": to_list_array(group_offsets, entries),
        }
    )


def _compute_exact_beams(
    graph: NeighbourGraph, starts: DataFrame, width: int, num_queries: int
) -> DataFrame:
    """Find each query's top ``width`` nodes by brute force, in tiles of one block by one query shard.

    Ties are broken by the smallest ``vec_id``, so each beam covers the query's top ``width`` rows.
    """

    def select_top_nodes(query_shard: pa.Table, held: pa.Table) -> pa.Table:
        query_indices = [np.empty(0, int)]
        node_indices = [np.empty(0, int)]
        top_scores = [np.empty(0)]
        held = held.sort_by("first_id")
        if len(query_shard) and len(held):
            query_vectors = to_matrix(query_shard["vector"])
            node_vectors = to_matrix(held["vector"])
            top_n = min(width, len(held))
            for start in range(0, len(query_vectors), _QUERIES_PER_MATMUL):
                scores = (
                    query_vectors[start : start + _QUERIES_PER_MATMUL] @ node_vectors.T
                )
                threshold = np.partition(scores, -top_n, axis=1)[:, [-top_n]]
                above = scores > threshold
                tied = scores == threshold
                remaining_slots = top_n - above.sum(axis=1, keepdims=True)
                rows, cols = np.nonzero(
                    above | (tied & (tied.cumsum(axis=1) <= remaining_slots))
                )
                query_indices.append(start + rows)
                node_indices.append(cols)
                top_scores.append(scores[rows, cols])
        top_nodes = held.select(["node", "first_id"]).take(np.concatenate(node_indices))
        top_nodes = top_nodes.append_column(
            "query", query_shard["query"].take(np.concatenate(query_indices))
        )
        return top_nodes.append_column("score", pa.array(np.concatenate(top_scores)))

    num_shards = max(math.ceil(num_queries / _QUERIES_PER_TILE), 1)
    explode_blocks = f"explode(sequence(0L, {graph.blocks - 1})) AS block"
    requests = starts.selectExpr(
        "query", "vector", explode_blocks, f"pmod(hash(query), {num_shards}) AS share"
    )
    first_ids = graph.rows.groupBy("vector").agg(F.min("vec_id").alias("first_id"))
    replicated_nodes = graph.nodes.join(first_ids, "vector").selectExpr(
        "node",
        "first_id",
        "vector",
        f"node % {graph.blocks} AS block",
        f"explode(sequence(0, {num_shards - 1})) AS share",
    )
    return (
        requests.groupBy("block", "share")
        .cogroup(replicated_nodes.groupBy("block", "share"))
        .applyInArrow(
            select_top_nodes, "node bigint, first_id bigint, query bigint, score double"
        )
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("query").orderBy(desc("score"), "first_id")
            ),
        )
        .filter(col("place") <= width)
        .groupBy("query")
        .agg(sort_array(collect_list(struct("score", "node")), asc=False).alias("beam"))
        .join(starts.select("query", "vector"), "query")
    )


def _compute_recall_thresholds(
    graph: NeighbourGraph, starts: DataFrame, k: int, num_probes: int
) -> DataFrame:
    """Compute the ground truth for recall on a sample of queries by brute force.

    ``wanted`` is the number of true top-``k`` neighbours, excluding the query's own node, and ``bar``
    is their lowest score.
    """
    sample = starts.selectExpr("query", "vector", "coalesce(node, -1) AS own").orderBy(
        xxhash64("vector")
    )
    broadcast_sample = starts.sparkSession.sparkContext.broadcast(
        sample.limit(num_probes).toArrow()
    )

    def compute_top_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        query_ids, own_nodes = (
            broadcast_sample.value[name].to_numpy() for name in ("query", "own")
        )
        for batch in batches:
            if len(query_ids):
                scores = (
                    to_matrix(broadcast_sample.value["vector"])
                    @ to_matrix(batch["vector"]).T
                )
                scores[own_nodes[:, None] == batch["node"].to_numpy()] = -np.inf
                top_scores = np.sort(scores, axis=1)[:, -k:]
                rows = np.nonzero(top_scores > -np.inf)[0]
                yield pa.record_batch(
                    {
                        "query": query_ids[rows],
                        "own": own_nodes[rows],
                        "score": top_scores[top_scores > -np.inf],
                    }
                )

    thresholds = (
        graph.nodes.select("node", "vector")
        .mapInArrow(compute_top_scores, "query bigint, own bigint, score double")
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("query").orderBy(desc("score"))),
        )
        .filter(col("place") <= k)
        .groupBy("query", "own")
        .agg(F.min("score").alias("bar"), count("*").alias("wanted"))
    )
    return prepare_lookup_table(thresholds, "exact-scores")


def _measure_recall(beams: DataFrame, thresholds: DataFrame) -> float:
    hits = "size(filter(beam, place -> place.node <> own AND place.score >= bar - 1e-12 * abs(bar)))"
    return (
        beams.join(thresholds, "query")
        .selectExpr(f"coalesce(sum(least({hits}, wanted)) / sum(wanted), 1)")
        .first()[0]
    )


def _rank_results(
    graph: NeighbourGraph, queries: DataFrame, beams: DataFrame, k: int
) -> DataFrame:
    """Map the top nodes back to ranked rows. ``k + 1`` are needed because one may be the query itself."""
    smallest_ids = (
        graph.rows.distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
        )
        .filter(col("place") <= k + 1)
        .join(graph.nodes, "vector")
        .select("node", "vec_id")
    )
    top_entries = expr(
        f"filter(beam, (place, index) -> index <= {k} OR place.score = beam[{k}].score)"
    )
    neighbours = materialize(
        beams.select("query", inline(top_entries))
        .join(smallest_ids, "node")
        .groupBy("query")
        .agg(
            sort_array(collect_list(struct(-col("score"), "vec_id", "score"))).alias(
                "best"
            )
        )
        .join(beams, "query")
        .select("vector", "best"),
        "nearest",
    )
    without_self = F.filter(
        "best", lambda neighbour: neighbour["vec_id"] != col("query_id")
    )
    return (
        queries.withColumnRenamed("vec_id", "query_id")
        .join(neighbours, "vector")
        .select("query_id", posexplode(F.slice(without_self, 1, k)))
        .selectExpr("query_id", "pos + 1 AS rank", "col.vec_id", "col.score")
    )
