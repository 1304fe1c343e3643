"""Queries for the hour-of-week seasonal baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.execution import checkpoint, create_scratch_dir
from curbcast.operators import baseline
from curbcast.operators.demand import hourly_pickups
from curbcast.operators.splits import split_by_fraction, get_train_test_sets
from curbcast.plans.baseline import run_baseline
from curbcast.queries import shared_sql as sql
from curbcast.queries import tables


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last 25% of each month's rows, and write the predictions and a report."""
    return run_baseline(
        spark,
        tables.path(data_dir, "pickup_history"),
        create_scratch_dir(spark, "baseline"),
    )


BASELINE_FORECAST_SQL = f"""
WITH {sql.build_baseline_ctes("pickup_history")}
SELECT batch_month, zone_id, datetime_hour, pickups, pred FROM baseline
"""


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted baseline: mean pickups per zone and hour of week, with the zone mean as a fallback."""
    train, _ = get_train_test_sets(
        split_by_fraction(tables.load_pickup_history(spark, data_dir))
    )
    return baseline.fit_seasonal_profile(train)


SEASONAL_PROFILE_SQL = f"""
WITH {sql.build_baseline_ctes("pickup_history")}
SELECT batch_month, zone_id, hour_of_week, count(*) AS n, avg(pickups) AS pred, max(zone_mean) AS zone_mean
FROM (SELECT *, avg(pickups) OVER (PARTITION BY batch_month, zone_id) AS zone_mean FROM train) GROUP BY ALL
"""


def baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's overall error metrics and the ten zones with the highest MAE per month."""
    return baseline.baseline_top_zones(
        baseline.baseline_forecast(tables.load_pickup_history(spark, data_dir))
    )


BASELINE_REPORT_SQL = f"""
WITH {sql.build_baseline_ctes("pickup_history")},
overall AS (SELECT batch_month, {sql.ERROR_METRICS} FROM baseline GROUP BY ALL),
by_zone AS (SELECT batch_month, zone_id, {sql.ERROR_METRICS} FROM baseline GROUP BY ALL)
SELECT batch_month, zone_id,
    (row_number() OVER (PARTITION BY batch_month ORDER BY round(by_zone.mae, 9) DESC NULLS LAST, zone_id))::INT
        AS mae_rank,
    by_zone.mae, overall.mae AS overall_mae, overall.rmse AS overall_rmse
FROM by_zone JOIN overall USING (batch_month) QUALIFY mae_rank <= 10
"""


def trips_to_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline errors per zone from raw trips, checkpointing the counts so trips are scanned once."""
    return baseline.baseline_zone_errors(
        checkpoint(hourly_pickups(tables.trips(spark, data_dir)))
    )


BASELINE_ZONE_ERRORS_SQL = f"""
WITH {sql.HOURLY_COUNTS_CTE}, {sql.build_baseline_ctes("hourly")}
SELECT batch_month, zone_id, count(*) AS n, count(*) FILTER (by_slot IS NULL) AS fallback_rows, {sql.ERROR_METRICS},
    avg(pickups) AS avg_pickups
FROM baseline WHERE pred IS NOT NULL GROUP BY ALL
"""


def baseline_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly baseline errors from an expanding-window backtest."""
    return baseline.weekly_backtest(tables.load_pickup_history(spark, data_dir))


WEEKLY_BACKTEST_SQL = f"""
WITH {sql.IN_MONTH_CTE},
weekly AS (
    SELECT zone_id, pickups, {sql.HOUR_OF_WEEK} AS slot, date_trunc('week', datetime_hour)::DATE AS week_start
    FROM in_month),
forecasts AS (
    SELECT week_start, pickups,
        (SELECT avg(pickups) FROM weekly past
            WHERE past.zone_id = now.zone_id AND past.week_start < now.week_start AND past.slot = now.slot) AS by_slot,
        (SELECT avg(pickups) FROM weekly past
            WHERE past.zone_id = now.zone_id AND past.week_start < now.week_start) AS by_zone
    FROM weekly now)
SELECT week_start, count(*) AS row_count, count(pred) AS n, count(pred) - count(by_slot) AS fallback_rows, {sql.ERROR_METRICS}
FROM (SELECT *, coalesce(by_slot, by_zone) AS pred FROM forecasts) GROUP BY ALL
"""
