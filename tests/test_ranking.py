"""Test distributed ranking and percentiles against reference results sorted in Python."""

from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, spark_partition_id

from curbcast.operators import ranking
from curbcast.operators.percentiles import aggregate_with_percentile
from curbcast.operators.skew import join_group_stats_salted
from tests.support import session_settings, collect_sorted_tuples

SCHEMA = "batch_month STRING, id BIGINT, score DOUBLE"


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span multiple partitions even in small shuffles."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows in which month 'b' is a hot key and a third of all scores are tied."""
    rng = Random(1)
    scores = (rng.choice((1.0, rng.random() * 3, rng.random())) for _ in range(3000))
    return [
        *((rng.choice("abbbbc"), row_id, score) for row_id, score in enumerate(scores)),
        ("d", -1, 0.5),
    ]


def sort_and_group_by_month(rows, key):
    sorted_rows = sorted(rows, key=lambda row: (row[0], key(row)))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def test_row_numbers_are_exact_and_skewed_month_spans_partitions(table, rows):
    rows = [*rows, ("b", -5, None)]
    numbered_df = ranking.add_row_numbers(
        table(rows, SCHEMA), [desc_nulls_last("score"), "id"], "place", total="size"
    )
    groups = sort_and_group_by_month(
        rows, lambda row: (row[2] is None, -(row[2] or 0), row[1])
    )
    expected = [
        (*row, rank, len(group))
        for group in groups
        for rank, row in enumerate(group, start=1)
    ]
    assert numbered_df.collect() == expected
    max_partition_rows = max(
        row["count"]
        for row in numbered_df.groupBy(spark_partition_id()).count().collect()
    )
    assert max_partition_rows < len(rows) / 4


def test_top_k_returns_top_ranked_rows_per_month(table, rows):
    top_k_df = ranking.get_top_k_per_group(
        table(rows, SCHEMA), ["score", "id"], 2, "place"
    )
    groups = sort_and_group_by_month(rows, lambda row: (row[2], row[1]))
    assert collect_sorted_tuples(top_k_df) == sorted(
        (*row, rank) for group in groups for rank, row in enumerate(group[:2], start=1)
    )


def test_running_total_accumulates_across_partitions(table, rows):
    weighted_df = table(rows, SCHEMA).selectExpr("*", "abs(id) % 5 AS weight")
    totals_df = ranking.add_running_total(
        weighted_df, ["batch_month"], ["id"], "weight", "reached"
    )
    groups = sort_and_group_by_month(rows, lambda row: row[1])
    expected = [
        total
        for group in groups
        for total in accumulate(abs(row[1]) % 5 for row in group)
    ]
    assert [row[-1] for row in collect_sorted_tuples(totals_df)] == expected


@pytest.mark.parametrize(
    ("position", "index"),
    [
        ("1", lambda n: 0),
        ("total", lambda n: n - 1),
        ("total * 3 DIV 4", lambda n: n * 3 // 4 - 1),
    ],
)
@pytest.mark.parametrize("max_task_rows", [0, 10_000], ids=["many tasks", "one task"])
def test_find_row_at_position(table, rows, position, index, max_task_rows):
    bucketed_df = table(rows, SCHEMA).selectExpr("*", "floor(score * 4) AS band")
    row_by_month = ranking.find_row_at_position(
        bucketed_df, "band", ["score", "id"], position, max_task_rows
    )
    groups = sort_and_group_by_month(rows, lambda row: (row[2], row[1]))
    expected = [group[index(len(group))] for group in groups if index(len(group)) >= 0]
    assert [row_by_month[month][:3] for month in sorted(row_by_month)] == expected


@pytest.mark.parametrize("max_values", [10, 100_000], ids=["ranked", "in memory"])
def test_both_percentile_methods_interpolate_exactly(table, rows, max_values):
    scores_df = table([*rows, ("a", 0, None)], SCHEMA)
    result_df = aggregate_with_percentile(
        scores_df, ["batch_month"], [F.count("score")], "score", 0.95, "p", max_values
    )
    groups = sort_and_group_by_month(rows, lambda row: row[2])
    expected = [
        (
            group[0][0],
            len(group),
            pytest.approx(np.quantile([row[2] for row in group], 0.95)),
        )
        for group in groups
    ]
    assert collect_sorted_tuples(result_df) == expected


def test_salted_join_matches_plain_join_and_spreads_hot_key_across_partitions(
    spark, table, rows
):
    scores_df = table(rows, SCHEMA)
    group_sizes_df = scores_df.groupBy("batch_month").count()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_group_stats_salted(
            scores_df, group_sizes_df, ["batch_month"], rows_per_salt=20
        )
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            scores_df.join(group_sizes_df, "batch_month")
        )
        assert (
            max(
                count
                for _, count in joined_df.groupBy(spark_partition_id())
                .count()
                .collect()
            )
            < len(rows) / 4
        )
