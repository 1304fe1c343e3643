"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, expr

from curbcast.functions.expressions import named
from curbcast.operators.ranking import add_running_total
from curbcast.operators.skew import join_group_stats_salted

MAX_VALUES_IN_MEMORY = 200_000


def aggregate_with_percentile(
    df: DataFrame,
    by: Sequence[str],
    agg_exprs: Sequence[Column],
    value_col: str,
    quantile: float,
    output_col: str,
    max_distinct_values: int = MAX_VALUES_IN_MEMORY,
) -> DataFrame:
    """Compute ``agg_exprs`` and the exact, linearly interpolated percentile of ``value_col`` per group.

    Spark's ``percentile`` keeps a group's distinct values in memory, so cardinality is checked
    first. Low-cardinality columns, such as counts, use a single aggregation. Otherwise the values
    are ranked across tasks.
    """
    if df.agg(approx_count_distinct(value_col)).first()[0] <= max_distinct_values:
        return df.groupBy(*by).agg(
            *agg_exprs, expr(f"percentile({value_col}, {quantile}) AS {output_col}")
        )
    return (
        df.groupBy(*by)
        .agg(*agg_exprs)
        .join(
            compute_percentile_by_rank(df, by, value_col, quantile, output_col),
            list(by),
            "left",
        )
    )


def compute_percentile_by_rank(
    df: DataFrame, by: Sequence[str], value_col: str, quantile: float, output_col: str
) -> DataFrame:
    """Interpolate the value at sorted position ``quantile * (n - 1)`` without shuffling a whole group to one task."""
    value_counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*by, value_col)
        .agg(*named(copies="count(*)"))
    )
    cumulative_counts = add_running_total(
        value_counts, by, [value_col], "copies", "reached"
    )
    target_positions = cumulative_counts.groupBy(*by).agg(
        *named(position=f"{quantile}D * (max(reached) - 1)")
    )
    return (
        join_group_stats_salted(cumulative_counts, target_positions, by)
        .groupBy(*by, "position")
        .agg(
            *named(
                below=f"min({value_col}) FILTER (WHERE reached > floor(position))",
                above=f"min({value_col}) FILTER (WHERE reached > ceil(position))",
            )
        )
        .selectExpr(
            *by,
            f"if(below = above, below, below + (position % 1) * (above - below)) AS {output_col}",
        )
    )
