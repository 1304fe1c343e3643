"""Exact ranking and running totals for groups too large for one task.

A month contains every zone, so ``row_number() OVER (PARTITION BY batch_month ...)`` would sort the
whole month in a single task. These operators range-partition the data and exchange only the
partition sizes. Every ``order_by`` must define a total order within its group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit

from curbcast.columns import MONTH
from curbcast.execution import checkpoint
from curbcast.functions.expressions import literal, named
from curbcast.operators.months import month_lookup_sql

SortOrder = Sequence[str | Column]

MAX_TASK_ROWS = 200_000


def get_top_k_per_group(
    df: DataFrame,
    order_by: SortOrder,
    k: int,
    output_col: str,
    by: Sequence[str] = (MONTH,),
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``output_col``.

    Spark pushes the row number limit below the shuffle, so each task sends at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(f"{output_col} <= {k:d}")


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str, total: str | None = None
) -> DataFrame:
    """Add a 1-based BIGINT row number per month as ``output_col``, and optionally the month's row count as ``total``.

    The sorted rows are checkpointed so that partition sizes and row numbers stay consistent
    even when tasks are retried. The result is sorted.
    """
    sorted_df = checkpoint(
        df.orderBy(MONTH, *order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    # Collects at most one row per partition, plus one per month.
    partition_stats = (
        sorted_df.groupBy("_range", MONTH)
        .agg(*named(first_serial="min(_serial)", size="count(*)"))
        .collect()
    )
    partition_offsets = {}
    month_offsets = {}
    month_sizes = Counter()
    preceding_rows = 0
    for partition_id, month, first_row_id, row_count in sorted(
        partition_stats, key=lambda row: row.first_serial
    ):
        partition_offsets.setdefault(partition_id, preceding_rows - first_row_id)
        month_offsets.setdefault(month, preceding_rows)
        month_sizes[month] += row_count
        preceding_rows += row_count
    offsets = [
        partition_offsets.get(partition_id, 0)
        for partition_id in range(max(partition_offsets, default=0) + 1)
    ]
    output_exprs = [
        f"_serial + {literal(offsets)}[_range] - {month_lookup_sql(month_offsets)} + 1 AS {output_col}"
    ]
    if total:
        output_exprs.append(f"bigint({month_lookup_sql(month_sizes)}) AS {total}")
    return sorted_df.selectExpr(*df.columns, *output_exprs)


def add_running_total(
    df: DataFrame,
    by: Sequence[str],
    order_by: SortOrder,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` within each group, including the current row."""
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order_by).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    # Only a group continuing from the previous partition needs an offset, so there is at most one row per partition.
    partition_offsets = (
        partitioned_df.groupBy(*by, "_range")
        .agg(*named(size=f"sum({value_col})"))
        .selectExpr(
            *by,
            "_range",
            f"sum(size) OVER (PARTITION BY {', '.join(by)} ORDER BY _range) - size AS _carried",
        )
        .filter("_carried != 0")
    )
    partition_running_sum = F.sum(value_col).over(
        Window.partitionBy("_range", *by).orderBy(*order_by)
    )
    return partitioned_df.join(
        broadcast(partition_offsets), [*by, "_range"], "left"
    ).select(
        *df.columns,
        (coalesce("_carried", lit(0)) + partition_running_sum).alias(output_col),
    )


def find_row_at_position(
    df: DataFrame,
    bucket_col: str,
    order_by: SortOrder,
    position_sql: str,
    max_task_rows: int = MAX_TASK_ROWS,
) -> dict[str, Row]:
    """Return each month's row at a 1-based position, if any, ordered by ``bucket_col`` and then ``order_by``.

    ``position_sql`` is a SQL expression over ``total``, the month's row count. ``bucket_col`` is an
    integer or time column with bounded cardinality. Per-bucket counts identify the bucket containing
    the position, and only that bucket is sorted: in a single task up to ``max_task_rows`` rows, and
    with a distributed sort above that.
    """
    target_buckets = (
        df.groupBy(MONTH, bucket_col)
        .agg(*named(size="count(*)"))
        .selectExpr(
            "*",
            f"sum(size) OVER (PARTITION BY {MONTH} ORDER BY {bucket_col}) - size AS earlier",
            f"sum(size) OVER (PARTITION BY {MONTH}) AS total",
        )
        .selectExpr(MONTH, bucket_col, "size", f"({position_sql}) - earlier AS wanted")
        .filter("wanted BETWEEN 1 AND size")
        .collect()
    )
    if not target_buckets:
        return {}
    bucket_by_month = {bucket[MONTH]: bucket[bucket_col] for bucket in target_buckets}
    candidates = df.filter(
        f"{bucket_col} IN ({', '.join(map(literal, bucket_by_month.values()))}) AND {bucket_col} = {month_lookup_sql(bucket_by_month)}"
    )
    if max(bucket.size for bucket in target_buckets) <= max_task_rows:
        ranked_df = candidates.withColumn(
            "_position",
            F.row_number().over(Window.partitionBy(MONTH).orderBy(*order_by)),
        )
    else:
        ranked_df = add_row_numbers(candidates, order_by, "_position")
    position_in_bucket_sql = month_lookup_sql(
        {bucket[MONTH]: bucket.wanted for bucket in target_buckets}
    )
    return {
        row[MONTH]: row
        for row in ranked_df.filter(f"_position = {position_in_bucket_sql}")
        .drop("_position")
        .collect()
    }
