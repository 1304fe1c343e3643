"""Tests for uniform random shuffling into shards of exact sizes."""

import zlib
from collections import Counter
from math import comb, prod

import numpy as np
import pyarrow.parquet as pq
import pytest

from curbcast.llm import queries
from curbcast.llm.sharding import (
    CommunicationMatrix,
    sample_without_replacement,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_clashing_columns_survive,
    with_clashing_columns,
)
from tests.support import run_sql, session_settings, collect_sorted_tuples


def expected_shard_positions(num_rows, num_shards):
    return sorted(
        (index % num_shards, index // num_shards) for index in range(num_rows)
    )


def test_samples_follow_multivariate_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    category_sizes = np.array([3, 0, 1, 4])
    outcome_counts = Counter(
        tuple(sample_without_replacement(rng, category_sizes, 3)) for _ in range(8000)
    )
    for outcome, count in outcome_counts.items():
        assert count / 8000 == pytest.approx(
            prod(map(comb, category_sizes, outcome)) / comb(8, 3), abs=0.015
        )


def test_communication_matrix_has_exact_marginals_for_100_billion_rows():
    source_sizes = np.array([4 * 10**10, 0, 7, 6 * 10**10, 123_456_789])
    matrix = CommunicationMatrix(source_sizes, shards=3, slices=5, seed=1)
    counts = np.array([matrix.row(source) for source in range(5)])
    assert counts.min() >= 0
    assert counts.sum(axis=1).tolist() == source_sizes.tolist()
    assert counts.sum(axis=0).tolist() == matrix.slice_rows().ravel().tolist()


def test_all_permutations_are_equally_likely():
    matrices = (
        CommunicationMatrix(np.array([1, 2, 1]), 2, 2, seed) for seed in range(2400)
    )
    permutation_counts = Counter(
        tuple(np.concatenate([matrix.destinations(source) for source in range(3)]))
        for matrix in matrices
    )
    assert len(permutation_counts) == 24
    # 49.7 is the 99.9th percentile of the chi-squared distribution with 23 degrees of freedom.
    assert sum((count - 100) ** 2 / 100 for count in permutation_counts.values()) < 49.7


def test_shuffle_is_random_and_reproducible_across_partition_settings(spark):
    sharded_df = shuffle_into_shards(
        spark.range(0, 20_003, numPartitions=5), shards=7, seed=3
    )
    rows = collect_sorted_tuples(sharded_df)
    assert sorted(row[1:] for row in rows) == expected_shard_positions(20_003, 7)
    assert np.abs(np.corrcoef(np.transpose(rows))[0, 1:]).max() < 0.03
    with session_settings(
        spark,
        {"spark.sql.files.minPartitionNum": "1", "spark.sql.shuffle.partitions": "3"},
    ):
        assert collect_sorted_tuples(sharded_df.select("*")) == rows
    assert (
        collect_sorted_tuples(
            shuffle_into_shards(
                spark.range(0, 20_003, numPartitions=5), shards=7, seed=4
            )
        )
        != rows
    )


def test_assigns_edge_case_rows_to_shards(table):
    rows = [(1, ""), (2, "x" * 3_000_000), (3, "same"), (3, "same"), (None, None)]
    sharded_df = shuffle_into_shards(
        with_clashing_columns(table(rows, DOCS_SCHEMA)).selectExpr(
            "*", "'old' AS shard"
        )
    )
    assert collect_sorted_tuples(sharded_df, "doc_id", "text") == rows
    assert collect_sorted_tuples(
        sharded_df, "shard", "slot"
    ) == expected_shard_positions(5, 16)
    assert_clashing_columns_survive(sharded_df)
    assert shuffle_into_shards(table([], DOCS_SCHEMA)).collect() == []


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(1000), shards=2), str(tmp_path / "shards")
    )
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("shards/shard=1/*.parquet")
    ]
    assert all(slots == sorted(slots) for slots in slots_per_file)
    assert sorted(sum(slots_per_file, [])) == list(range(500))


def test_document_shards_query_includes_every_document(spark, sample_dir):
    result_df = queries.document_shards(spark, sample_dir)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in run_sql(sample_dir, "FROM documents").to_pylist()
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        collect_sorted_tuples(
            result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    assert collect_sorted_tuples(
        result_df, "shard", "slot"
    ) == expected_shard_positions(len(texts), 16)
