"""Tests for the n-gram Jaccard join and connected components against brute-force references."""

from random import Random

import pytest

from curbcast.llm import jaccard_join as join_module
from curbcast.llm import queries
from curbcast.llm.components import connected_components
from curbcast.llm.jaccard_join import JoinSettings, drop_near_duplicates, jaccard_join
from tests.llm.corpus import (
    DOCS_SCHEMA,
    NO_BROADCAST_CONF,
    assert_clashing_columns_survive,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    run_sql,
    session_settings,
    collect_sorted_tuples,
    write_parquet,
)

LONG_TEXT = generate_text("long", 60_000)
EDGE_CASE_DOCS = [
    (1, None),
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "Too short"),
    (5, "too\nSHORT "),
    (6, "too short too"),
    *[(7, generate_text(7, 30))] * 3,
    (7, generate_text("other", 30)),
    (None, generate_text(8, 30)),
    (8, generate_text(8, 30)),
    (None, generate_text("nameless", 30)),
    (9, LONG_TEXT),
    (10, replace_random_words(LONG_TEXT, 1, 50)),
    (11, LONG_TEXT[: len(LONG_TEXT) // 2]),
]


def test_selects_most_selective_banding_that_meets_target_recall():
    num_bands, rows_per_band = JoinSettings().banding()
    assert (num_bands, rows_per_band) == (24, 5)
    assert (
        1 - (1 - 0.8**rows_per_band) ** num_bands
        >= 0.9999
        > 1 - (1 - 0.8**rows_per_band) ** (num_bands - 1)
    )
    assert 1 - (1 - 0.8**6) ** (128 // 6) < 0.9999
    with pytest.raises(ValueError, match="cannot give"):
        JoinSettings(threshold=0.01).banding()


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries.NEAR_DUPLICATE_CLASSES_SQL)
    assert_same_rows(queries.near_duplicate_classes(spark, sample_dir), expected)


def test_finds_all_links_for_multi_block_groups_chains_ties_and_edge_cases(
    spark, tmp_path
):
    chain_words = generate_text("chain", 500).split()
    tie_words = generate_text("tie", 24).split()
    rows = [
        *EDGE_CASE_DOCS,
        *(
            (100 + n, replace_random_words(generate_text("group", 150), n, n % 4))
            for n in range(120)
        ),
        *((400 - n, " ".join(chain_words[8 * n : 8 * n + 100])) for n in range(40)),
        *((500 + length, " ".join(tie_words[:length])) for length in (16, 20, 24)),
    ]
    docs_df = spark.read.parquet(
        write_parquet(tmp_path / "documents.parquet", rows, DOCS_SCHEMA)
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        actual = jaccard_join(
            with_clashing_columns(docs_df.repartition(3)), JoinSettings(block_size=8)
        ).toArrow()
    assert_same_rows(actual, run_sql(str(tmp_path), queries.NEAR_DUPLICATE_CLASSES_SQL))
    class_by_doc_id = {
        row["doc_id"]: (row["class_id"], row["class_size"])
        for row in actual.to_pylist()
    }
    assert [class_by_doc_id[doc_id] for doc_id in (400, 516, 524)] == [
        (361, 40),
        (516, 1),
        (520, 2),
    ]


def test_drop_near_duplicates_keeps_one_row_per_class(table):
    docs_df = with_clashing_columns(table(EDGE_CASE_DOCS, DOCS_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [1, 1, 2, 4, 6, 7, 7, 8, 9, 11, None]
    assert deduplicated_df.columns == docs_df.columns
    assert_clashing_columns_survive(deduplicated_df)


def test_handles_empty_input(table):
    assert jaccard_join(table([], DOCS_SCHEMA)).collect() == []


def test_finds_connected_components_when_graph_exceeds_edges_per_task(table):
    nodes = Random(0).sample(range(1000, 2000), 60)
    groups = [list(range(40)), nodes]
    edges = [edge for group in groups for edge in zip(group, group[1:])] + [
        (500, leaf) for leaf in range(470, 500)
    ]
    labels = dict(
        connected_components(
            table(edges, "a BIGINT, b BIGINT"), edges_per_task=25
        ).collect()
    )
    components = {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }
    assert components == {*map(frozenset, groups), frozenset(range(470, 501))}


def make_near_duplicate_cluster(seed, first_id, size):
    """Generate ``size`` documents that are all near-duplicates of each other."""
    return [
        (first_id + n, replace_random_words(generate_text(seed, 150), (seed, n), 1))
        for n in range(size)
    ]


def test_pruning_intra_cluster_comparisons_preserves_classes(table):
    # Texts with more edits share LSH buckets with the cluster, and match all, some or none of its members.
    borderline_docs = [
        (200 + n, replace_random_words(text, ("fringe", n), 2 + n % 4))
        for n, text in make_near_duplicate_cluster("first", 0, 40)
    ]
    docs_df = table(
        [
            *make_near_duplicate_cluster("first", 0, 60),
            *make_near_duplicate_cluster("second", 100, 30),
            *borderline_docs,
            (300, None),
            (301, ""),
        ],
        DOCS_SCHEMA,
    )
    settings = JoinSettings(block_size=8)
    class_ids = collect_sorted_tuples(
        jaccard_join(docs_df, settings).select("class_id").distinct()
    )
    assert 10 < len(class_ids) < 40
    assert (
        collect_sorted_tuples(drop_near_duplicates(docs_df, settings), "doc_id")
        == class_ids
    )


def test_deduplicating_large_cluster_shuffles_each_text_twice(table, monkeypatch):
    original_verify = join_module._verify
    shuffle_counts = []

    def verify_spy(docs_df, routes_df, settings):
        shuffle_counts.append(routes_df.selectExpr("explode(partners)").count())
        return original_verify(docs_df, routes_df, settings)

    monkeypatch.setattr(join_module, "_verify", verify_spy)
    deduplicated_df = drop_near_duplicates(
        table(make_near_duplicate_cluster("only", 0, 400), DOCS_SCHEMA),
        JoinSettings(block_size=16),
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [(0,)]
    assert sum(shuffle_counts) == 2 * 400
