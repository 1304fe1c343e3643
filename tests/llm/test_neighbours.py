"""Tests for the nearest neighbour graph and search, validated against brute force."""

import math

import numpy as np
import pytest

from curbcast.execution import small_table
from curbcast.llm import queries
from curbcast.llm.neighbours import search
from curbcast.llm.neighbours.graph import GraphSettings, build_graph
from curbcast.llm.neighbours.search import SearchSettings, nearest_neighbours
from tests.llm.corpus import with_clashing_columns
from tests.support import NAN, to_pandas, run_sql, collect_sorted_tuples

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def validate_and_compute_recall(result_df, query_ids, exact_scores, k):
    """Validate ranks and scores against the ``exact_scores`` matrix and return the mean recall@k."""
    result_pdf = to_pandas(result_df).sort_values(["query_id", "rank"])
    assert result_pdf.query_id.tolist() == np.repeat(query_ids, k).tolist()
    assert result_pdf["rank"].tolist() == list(range(1, k + 1)) * len(query_ids)
    ids, scores = (
        result_pdf[name].to_numpy().reshape(-1, k) for name in ("vec_id", "score")
    )
    np.testing.assert_allclose(
        scores, np.take_along_axis(exact_scores, ids, 1), rtol=1e-12, atol=1e-14
    )
    assert (np.diff(scores) <= 0).all()
    return np.mean(
        [
            np.isin(expected, actual).mean()
            for expected, actual in zip(np.argsort(-exact_scores)[:, :k], ids)
        ]
    )


def test_embedding_neighbours_query_meets_recall_target(spark, sample_dir):
    vectors = np.array(
        run_sql(sample_dir, "FROM embeddings ORDER BY vec_id")["embedding"].to_pylist()
    )
    query_ids = np.arange(0, len(vectors), 20)
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    assert (
        validate_and_compute_recall(
            queries.embedding_neighbours(spark, sample_dir), query_ids, scores, 20
        )
        >= 0.9
    )


def test_out_of_graph_queries_widen_beam_until_min_recall_is_met(spark):
    rng = np.random.default_rng(0)
    vectors = (
        (rng.normal(size=(1240, 12)) * rng.uniform(0.5, 1.5, (1240, 1)))
        .astype(np.float32)
        .astype(float)
    )
    df = small_table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    graph = build_graph(
        df.where("vec_id < 1200"), GraphSettings(degree=8, block_size=200)
    )
    assert graph.blocks == 6
    result_df = nearest_neighbours(
        graph, df.where("vec_id >= 1200"), 5, SearchSettings(width=10, min_recall=0.95)
    )
    recall = validate_and_compute_recall(
        result_df, np.arange(1200, 1240), vectors[1200:] @ vectors[:1200].T, 5
    )
    assert result_df.first().recall == pytest.approx(recall)
    assert recall >= 0.95


def test_finds_neighbours_in_large_near_duplicate_cluster(table):
    # Synthetic data: 2,000 of the 3,000 unit vectors are indistinguishable at half precision.
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 64))
    vectors[:2000] = vectors[0] + 1e-3 * rng.normal(size=(2000, 64))
    vectors = (
        (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        .astype(np.float32)
        .astype(float)
    )
    df = table(enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    query_ids = np.arange(0, 2000, 20)
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf

    graph = build_graph(df)
    result_df = nearest_neighbours(graph, df.where("vec_id < 2000 AND vec_id % 20 = 0"))
    recall = validate_and_compute_recall(result_df, query_ids, scores, 20)
    print(f"recall among near copies: {recall:.4f}")
    assert recall >= SearchSettings().min_recall
    assert result_df.first().recall == pytest.approx(recall, abs=1e-3)

    # The graph edges must be accurate too, or every such search would fall back to brute force.
    id_by_vector = {
        tuple(vector): vec_id for vec_id, vector in enumerate(vectors.tolist())
    }
    nodes = {
        node: (id_by_vector[tuple(vector)], adjacent)
        for node, vector, adjacent in graph.nodes.collect()
    }
    edges = {
        vec_id: [nodes[node][0] for node in adjacent]
        for vec_id, adjacent in nodes.values()
    }
    assert (
        np.mean(
            [
                np.isin(top_k, edges[query_id])
                for query_id, top_k in zip(query_ids, np.argsort(-scores)[:, :20])
            ]
        )
        >= 0.9
    )


def test_all_nodes_are_reachable_when_hubs_dominate_neighbour_lists(table):
    vectors = np.random.default_rng(2).uniform(1, 2, (400, 4))
    vectors[:5] *= 100
    graph = build_graph(
        table(enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA),
        GraphSettings(degree=4, min_change=0.01),
    )
    adjacency = dict(graph.nodes.select("node", "adjacent").collect())
    visited, frontier = set(), {0}
    while frontier:
        frontier = {target for node in frontier for target in adjacency[node]} - visited
        visited |= frontier
    assert len(visited) == 400
    assert max(map(len, adjacency.values())) <= 16


def test_graph_ranks_neighbours_at_double_precision(table):
    df = table(
        [(n, [1 + n * 1e-12, 1.0]) for n in range(12)],
        "vec_id BIGINT, embedding ARRAY<DOUBLE>",
    )
    nodes_by_norm_desc = sorted(
        build_graph(df).nodes.collect(), key=lambda row: row.vector, reverse=True
    )
    for row in nodes_by_norm_desc:
        assert (
            row.adjacent[:2]
            == [other.node for other in nodes_by_norm_desc if other.node != row.node][
                :2
            ]
        )


def test_falls_back_to_exact_search_when_recall_is_low_at_max_beam_width(table):
    # Small integer components produce many ties and duplicates. IDs from 600 up are not in the graph.
    vectors = np.random.default_rng(3).choice([-2.0, -1.0, 1.0, 2.0], (640, 5))
    df = table(enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    query_ids = np.arange(0, 640, 4)
    graph = build_graph(
        df.where("vec_id < 600"),
        GraphSettings(degree=1, max_iterations=1, block_size=100),
    )
    scores = vectors[query_ids] @ vectors[:600].T
    scores[query_ids[:, None] == np.arange(600)] = -np.inf
    result_df = nearest_neighbours(
        graph, df.where("vec_id % 4 = 0"), 5, SearchSettings(width=10, max_width=10)
    )
    assert result_df.first().recall == 1
    assert collect_sorted_tuples(result_df.drop("recall")) == [
        (query_id, rank, vec_id, query_scores[vec_id])
        for query_id, query_scores in zip(query_ids, scores)
        for rank, vec_id in enumerate(np.argsort(-query_scores, kind="stable")[:5], 1)
    ]


def test_handles_invalid_vectors_ties_and_duplicates(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [NAN, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 50),
        (None, [9.0, 9.0]),
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
    ]
    rows += [
        (3, [3.0, 1.0]),
        (7, [2.0, 5.0]),
        (5, [2.0, -5.0]),
        *((n, [1.0, 0.0]) for n in range(100, 400)),
    ]
    df = with_clashing_columns(table(rows, EMBEDDINGS_SCHEMA))
    result_df = nearest_neighbours(
        build_graph(df), df.where("vec_id IN (1, 399) OR vec_id DIV 10 = 5"), 5
    )
    top_neighbours = [(1, 3, 3.0), (2, 5, 2.0), (3, 7, 2.0)]
    assert collect_sorted_tuples(result_df.drop("recall")) == [
        *((1, *row) for row in [*top_neighbours, (4, 100, 1.0), (5, 101, 1.0)]),
        *((399, *row) for row in [*top_neighbours, (4, 1, 1.0), (5, 100, 1.0)]),
    ]


@pytest.mark.parametrize("size", [0, 1, 2])
def test_returns_all_candidates_when_table_has_fewer_than_k_rows(table, size):
    df = table([(0, [1.0]), (1, [-2.0])][:size], EMBEDDINGS_SCHEMA)
    expected = [(0, 1, 1, -2.0, 1.0), (1, 1, 0, -2.0, 1.0)] if size == 2 else []
    assert collect_sorted_tuples(nearest_neighbours(build_graph(df), df)) == expected


def test_large_graph_increases_block_size_and_splits_scoring_across_tasks(
    table, monkeypatch
):
    vectors = (
        np.random.default_rng(4).normal(size=(240, 4)).astype(np.float32).astype(float)
    )
    df = table(enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    query_ids = np.arange(0, 240, 20)
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    graph = build_graph(df, GraphSettings(block_size=2))
    assert graph.blocks == 24
    monkeypatch.setattr(search, "_OPEN_PLACES_PER_TASK", 10)
    assert (
        validate_and_compute_recall(
            nearest_neighbours(graph, df.where("vec_id % 20 = 0"), 5),
            query_ids,
            scores,
            5,
        )
        == 1
    )
