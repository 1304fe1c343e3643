"""Forecast error diagnostics by area, demand level and time.

Predictions have one row per batch, zone and hour, so window partitions keyed by zone are bounded in size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from curbcast.columns import HOUR, MONTH, SERIES_KEYS, ZONE, ZONE_HOUR_KEYS
from curbcast.functions.clock import hour_number, is_weekend
from curbcast.functions.errors import (
    mae_rmse_aggs,
    pooled_mae_rmse_aggs,
    relative_error,
    row_errors,
)
from curbcast.functions.expressions import named
from curbcast.operators.features import add_lag_features
from curbcast.operators.predictions import drop_unscored
from curbcast.operators.ranking import get_top_k_per_group, add_row_numbers
from curbcast.operators.zones import join_zone_labels


def compute_errors_by_area(predictions: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute error and bias per borough, per service zone and overall. Positive bias means over-forecasting."""
    area_columns = ("borough", "service_zone")
    dimension_sql = """CASE
        WHEN grouping(borough) = 0 THEN 'borough'
        WHEN grouping(service_zone) = 0 THEN 'service_zone'
        ELSE 'all' END"""
    return (
        join_zone_labels(_aggregate_zone_totals(predictions), zones, area_columns)
        .groupingSets(
            [[MONTH, "borough"], [MONTH, "service_zone"], [MONTH]], MONTH, *area_columns
        )
        .agg(
            *named(
                dimension=dimension_sql,
                zones="count(*)",
                n="sum(n)",
                bias="sum(excess) / sum(n)",
            ),
            *pooled_mae_rmse_aggs(),
        )
        .selectExpr(
            MONTH,
            "dimension",
            "coalesce(borough, service_zone) AS label",
            "zones",
            "n",
            "mae",
            "rmse",
            "bias",
        )
    )


def compute_errors_by_demand_tier(
    predictions: DataFrame, num_tiers: int = 10
) -> DataFrame:
    """Bucket zones into equal-sized tiers by mean demand and compute errors per tier. Tier 1 has the lowest demand."""
    zone_totals = _aggregate_zone_totals(predictions).selectExpr(
        "*", "pickups / n AS level"
    )
    return (
        add_row_numbers(zone_totals, ["level", ZONE], "position", total="zone_count")
        .groupBy(
            MONTH,
            *named(tier=f"int(1 + {num_tiers:d} * (position - 1) DIV zone_count)"),
        )
        .agg(
            *named(zones="count(*)", n="sum(n)", avg_pickups="sum(pickups) / sum(n)"),
            *pooled_mae_rmse_aggs(),
        )
        .withColumn("mae_perc_of_avg", relative_error())
    )


def compute_peak_hour_errors(predictions: DataFrame, percentile: int = 95) -> DataFrame:
    """Compute errors for peak and off-peak hours on weekdays and weekends.

    A peak hour has more pickups than at least ``percentile`` percent of its zone's hours that month.
    """
    zone_partition = f"PARTITION BY {MONTH}, {ZONE}"
    is_peak_sql = f"int(100L * (rank() OVER ({zone_partition} ORDER BY pickups) - 1) >= {percentile:d} * count(*) OVER ({zone_partition}))"
    error_share_sql = (
        f"try_divide(n * mae, sum(n * mae) OVER (PARTITION BY {MONTH})) AS error_share"
    )
    return (
        drop_unscored(predictions)
        .select(
            MONTH,
            "pickups",
            "pred",
            *named(is_weekend=is_weekend(HOUR), is_peak=is_peak_sql),
        )
        .groupBy(MONTH, "is_weekend", "is_peak")
        .agg(*named(n="count(*)"), *mae_rmse_aggs())
        .selectExpr("*", error_share_sql)
    )


def get_largest_errors(predictions: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` hours with the largest absolute error per month and zone."""
    errors = drop_unscored(predictions).withColumns(row_errors())
    ranked = get_top_k_per_group(
        errors, [desc("abs_err"), HOUR], k, "miss_rank", by=SERIES_KEYS
    )
    return ranked.selectExpr(
        *ZONE_HOUR_KEYS, "miss_rank", "pickups", "pred", "abs_err", "sq_err"
    )


def compare_forecasts(
    predictions: DataFrame, external_forecasts: DataFrame
) -> DataFrame:
    """Compare MAE per zone with an external model, using only the hours that both models forecast.

    Multiple external forecasts for the same zone and hour are averaged first, so the join is one-to-one.
    """
    external_means = external_forecasts.groupBy(*ZONE_HOUR_KEYS).agg(
        *named(y_pred="avg(y_pred)")
    )
    return (
        drop_unscored(predictions)
        .join(external_means, list(ZONE_HOUR_KEYS))
        .groupBy(*SERIES_KEYS)
        .agg(
            *named(
                n="count(*)",
                model_mae="avg(abs(pickups - pred))",
                external_mae="avg(abs(pickups - y_pred))",
                external_wins="count_if(abs(pickups - y_pred) < abs(pickups - pred))",
            )
        )
    )


def compute_skill_vs_naive(predictions: DataFrame) -> DataFrame:
    """Divide each zone's MAE by that of a naive last-value forecast. A ratio below 1 means the model is better."""
    return (
        drop_unscored(add_lag_features(predictions, [1]))
        .filter("lag_1 IS NOT NULL")
        .groupBy(*SERIES_KEYS)
        .agg(
            *named(
                n="count(*)",
                mae="avg(abs(pickups - pred))",
                naive_mae="avg(abs(pickups - lag_1))",
            )
        )
        .selectExpr("*", "try_divide(mae, naive_mae) AS scaled_error")
    )


def compute_error_drift(predictions: DataFrame) -> DataFrame:
    """Compare each zone's MAE and mean demand with those of its previous scored month."""
    zone_window = f"OVER (PARTITION BY {ZONE} ORDER BY {MONTH})"
    return (
        _aggregate_zone_totals(predictions)
        .selectExpr(*SERIES_KEYS, "mae", "pickups / n AS avg_pickups")
        .selectExpr(
            "*",
            f"lag({MONTH}) {zone_window} AS previous_month",
            f"lag(mae) {zone_window} AS previous_mae",
            f"lag(avg_pickups) {zone_window} AS previous_avg_pickups",
        )
        .selectExpr("*", "try_divide(mae, previous_mae) AS mae_ratio")
    )


def find_bias_runs(predictions: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours that are all over-forecast or all under-forecast.

    Uses gaps and islands: the hour number minus the row number is constant within a run, so it identifies the run.
    """
    run_id_sql = f"hour_number - row_number() OVER (PARTITION BY {MONTH}, {ZONE}, direction ORDER BY {HOUR}) AS run"
    return (
        drop_unscored(predictions)
        .filter("pred != pickups")
        .select(
            "*",
            *named(
                direction="if(pred > pickups, 'over', 'under')",
                hour_number=hour_number(HOUR),
            ),
        )
        .selectExpr("*", run_id_sql)
        .groupBy(*SERIES_KEYS, "direction", "run")
        .agg(
            *named(
                first_hour=f"min({HOUR})",
                last_hour=f"max({HOUR})",
                n="count(*)",
                total_abs_err="sum(abs(pickups - pred))",
            )
        )
        .filter(f"n >= {min_hours:d}")
        .selectExpr(
            *SERIES_KEYS, "first_hour", "last_hour", "direction", "n", "total_abs_err"
        )
    )


def _aggregate_zone_totals(predictions: DataFrame) -> DataFrame:
    total_aggs = named(
        n="count(*)", pickups="sum(pickups)", excess="sum(pred - pickups)"
    )
    return (
        drop_unscored(predictions)
        .groupBy(*SERIES_KEYS)
        .agg(*total_aggs, *mae_rmse_aggs())
    )
