"""Measure feature drift relative to a model's training data."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from curbcast.columns import MONTH
from curbcast.execution import checkpoint
from curbcast.functions.expressions import named
from curbcast.operators.features import HISTORY_COLUMNS
from curbcast.operators.months import month_lookup_sql
from curbcast.operators.ranking import add_running_total


def compute_input_drift(split: DataFrame, months: Sequence[str]) -> DataFrame:
    """Compare each month's lags and rolling means with the training rows of the previous month in ``months``.

    ``distance`` is the exact Kolmogorov-Smirnov statistic of the non-null values. Rows are first
    counted per distinct value, and the difference between the two empirical CDFs is accumulated over
    range partitions, so no month is sorted in a single task. Months missing either sample are omitted.
    """
    keys = [MONTH, "feature"]
    samples = ("train", "current")
    next_month = dict(pairwise(months))
    feature_stack_args = ", ".join(f"'{name}', {name}" for name in HISTORY_COLUMNS)
    sample_stack_args = (
        f"{MONTH}, 0L, rows, string({month_lookup_sql(next_month)}), trained, 0L"
    )
    value_counts = checkpoint(
        split.selectExpr(
            MONTH,
            "is_test",
            f"stack({len(HISTORY_COLUMNS)}, {feature_stack_args}) AS (feature, value)",
        )
        .groupBy(*keys, "value")
        .agg(*named(rows="count(*)", trained="count_if(NOT is_test)"))
        .selectExpr(
            "feature",
            "value",
            f"stack(2, {sample_stack_args}) AS ({MONTH}, train, current)",
        )
        .groupBy(*keys, "value")
        .agg(*named(train="sum(train)", current="sum(current)"))
    )
    stat_templates = {
        "rows": "sum({0})",
        "missing": "sum(if(value IS NULL, {0}, 0))",
        "mean": "try_divide(sum({0} * value), sum(if(value IS NULL, 0, {0})))",
    }
    stats = (
        value_counts.groupBy(*keys)
        .agg(
            *named(
                **{
                    f"{sample}_{name}": template.format(sample)
                    for name, template in stat_templates.items()
                    for sample in samples
                }
            )
        )
        .filter("train_rows > 0 AND current_rows > 0")
    )
    pmf_diff_sql = (
        " - ".join(
            f"try_divide({sample}, {sample}_rows - {sample}_missing)"
            for sample in samples
        )
        + " AS step"
    )
    pmf_diffs = (
        value_counts.filter("value IS NOT NULL")
        .join(broadcast(stats), keys)
        .selectExpr(*keys, "value", pmf_diff_sql)
    )
    distances = (
        add_running_total(pmf_diffs, keys, ["value"], "step", "gap")
        .groupBy(*keys)
        .agg(*named(gap="max(abs(gap))"))
    )
    previous_month_sql = month_lookup_sql(
        {month: previous for previous, month in next_month.items()}
    )
    return stats.join(distances, keys, "left").selectExpr(
        *keys,
        f"string({previous_month_sql}) AS model_month",
        *stats.columns[2:],
        "if(train_mean + current_mean IS NULL, NULL, least(gap, 1D)) AS distance",
    )
