"""Hour-of-week baseline: predict a zone's mean for the same weekday and hour, falling back to its overall mean.

Means are computed over observed hours only; missing hours are not treated as zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc_nulls_last, expr, isnotnull

from curbcast.columns import HOUR, MONTH, SERIES_KEYS, ZONE, ZONE_HOUR_KEYS
from curbcast.functions.clock import hour_of_week, week_start
from curbcast.functions.errors import mae_rmse_aggs, pooled_mae_rmse_aggs
from curbcast.functions.expressions import named
from curbcast.operators.months import filter_to_batch_month
from curbcast.operators.ranking import get_top_k_per_group
from curbcast.operators.splits import TRAIN_FRACTION, split_by_fraction

TOP_ZONES = 10


def fit_seasonal_profile(
    train: DataFrame, by: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Fit the baseline, returning ``n`` and ``pred`` per hour of the week along with the overall ``zone_mean``."""
    zone_window = f"OVER (PARTITION BY {', '.join(by)})"
    return (
        _repartition_by_series(train, by)
        .groupBy(*by, "hour_of_week")
        .agg(*named(n="count(*)", total="sum(pickups)"))
        .selectExpr(
            *by,
            "hour_of_week",
            "n",
            "total / n AS pred",
            f"sum(total) {zone_window} / sum(n) {zone_window} AS zone_mean",
        )
    )


def zone_mean(train: DataFrame, by: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Compute each zone's mean over its training rows, used as the fallback prediction."""
    return train.groupBy(*by).agg(*named(zone_mean="avg(pickups)"))


def join_seasonal_profile(
    rows: DataFrame, profile: DataFrame, by: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Left-join the fitted profile's mean for each row's hour of the week as ``slot_mean``."""
    slot_means = profile.selectExpr(*by, "hour_of_week", "pred AS slot_mean")
    return rows.withColumn("hour_of_week", hour_of_week(HOUR)).join(
        slot_means, [*by, "hour_of_week"], "left"
    )


def join_zone_mean(
    rows: DataFrame, zone_means: DataFrame, by: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Left-join the fitted ``zone_mean``."""
    return rows.join(zone_means, list(by), "left")


def fallback_prediction(rows: DataFrame) -> DataFrame:
    """Coalesce ``slot_mean`` and ``zone_mean`` into ``pred``, recording which was used in ``source``."""
    source_sql = """CASE
        WHEN slot_mean IS NOT NULL THEN 'hour_of_week'
        WHEN zone_mean IS NOT NULL THEN 'zone_mean'
        ELSE 'none' END"""
    return rows.selectExpr(
        "*", "coalesce(slot_mean, zone_mean) AS pred", f"{source_sql} AS source"
    )


def forecast_test_rows(split: DataFrame) -> DataFrame:
    """Fit and apply the baseline in one sorted pass, returning the test rows with ``pred`` and ``source``."""
    train_mean_over = f"avg(if(is_test, NULL, pickups)) OVER (PARTITION BY {', '.join(SERIES_KEYS)} ORDER BY hour_of_week {{}})".format
    slot_mean_sql = train_mean_over("RANGE BETWEEN CURRENT ROW AND CURRENT ROW")
    zone_mean_sql = train_mean_over(
        "RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return (
        split.withColumn("hour_of_week", hour_of_week(HOUR))
        .selectExpr(
            "*", f"{slot_mean_sql} AS slot_mean", f"{zone_mean_sql} AS zone_mean"
        )
        .filter("is_test")
        .transform(fallback_prediction)
    )


def baseline_forecast(pickups: DataFrame, frac: float = TRAIN_FRACTION) -> DataFrame:
    """Train on the first ``frac`` of each month and forecast the rest. ``pred`` is null for zones unseen in training."""
    return forecast_test_rows(split_by_fraction(pickups, frac)).selectExpr(
        *ZONE_HOUR_KEYS, "pickups", "pred"
    )


def baseline_top_zones(forecasts: DataFrame, k: int = TOP_ZONES) -> DataFrame:
    """Return each month's ``k`` zones with the highest MAE, along with the month's overall MAE and RMSE.

    MAE is compared at 9 decimals so that floating-point summation order cannot break ties. The
    monthly total row is ranked ahead of the zones, which makes it available without a second pass.
    """
    zone_errors = forecasts.groupBy(*SERIES_KEYS).agg(
        *named(n="count(pred)"), *mae_rmse_aggs()
    )
    with_totals = zone_errors.groupingSets(
        [list(SERIES_KEYS), [MONTH]], *SERIES_KEYS
    ).agg(*pooled_mae_rmse_aggs())
    order_by = [isnotnull(ZONE), desc_nulls_last(expr("round(mae, 9)")), ZONE]
    month_window = f"OVER (PARTITION BY {MONTH} ORDER BY place)"
    return (
        get_top_k_per_group(with_totals, order_by, k + 1, "place")
        .selectExpr(
            *SERIES_KEYS,
            "place - 1 AS mae_rank",
            "mae",
            f"first(mae) {month_window} AS overall_mae",
            f"first(rmse) {month_window} AS overall_rmse",
        )
        .filter("mae_rank > 0")
    )


def baseline_zone_errors(pickups: DataFrame, frac: float = TRAIN_FRACTION) -> DataFrame:
    """Compute the baseline's error per month and zone, and count the rows that fell back to the zone's mean."""
    return (
        forecast_test_rows(split_by_fraction(pickups, frac))
        .filter("pred IS NOT NULL")
        .groupBy(*SERIES_KEYS)
        .agg(*_accuracy_aggs(), *named(avg_pickups="avg(pickups)"))
    )


def weekly_backtest(pickups: DataFrame) -> DataFrame:
    """Compute the baseline's error per week, forecasting each week from all earlier weeks, across months.

    Expanding-window means refit the baseline for every week in one pass over a zone's history.
    """
    prior_weeks_frame = (
        "ORDER BY week_start RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return (
        _repartition_by_series(filter_to_batch_month(pickups), [ZONE])
        .withColumn("week_start", week_start(HOUR))
        .selectExpr(
            "week_start",
            "pickups",
            f"avg(pickups) OVER (PARTITION BY zone_id, hour_of_week {prior_weeks_frame}) AS slot_mean",
            f"avg(pickups) OVER (PARTITION BY zone_id {prior_weeks_frame}) AS zone_mean",
        )
        .transform(fallback_prediction)
        .groupBy("week_start")
        .agg(*named(row_count="count(*)"), *_accuracy_aggs())
    )


def _repartition_by_series(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition by the series keys and add ``hour_of_week``, so the per-slot and per-zone means share one shuffle."""
    return rows.repartition(*by).withColumn("hour_of_week", hour_of_week(HOUR))


def _accuracy_aggs() -> list[Column]:
    return [
        *named(n="count(pred)", fallback_rows="count_if(source = 'zone_mean')"),
        *mae_rmse_aggs(),
    ]
