"""Queries for forecast error analysis and uncertainty estimation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.operators import diagnostics, uncertainty
from curbcast.operators.predictions import parse_external_forecasts
from curbcast.queries import shared_sql as sql
from curbcast.queries import tables


def errors_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast error and bias by borough, by service zone and overall."""
    return diagnostics.compute_errors_by_area(
        tables.predictions(spark, data_dir), tables.zones(spark, data_dir)
    )


AREA_ERRORS_SQL = f"""
WITH {sql.SCORED_CTE}, {sql.ZONES_CTE},
areas AS (
    SELECT batch_month, zone_id, pickups, pred, unnest(['borough', 'service_zone', 'all']) AS dimension,
        unnest([zones.borough, service_zone, NULL]) AS label
    FROM scored LEFT JOIN zones USING (zone_id))
SELECT batch_month, dimension, label, count(DISTINCT zone_id) AS zones, count(*) AS n, {sql.ERROR_METRICS},
    avg(pred - pickups) AS bias
FROM areas GROUP BY ALL
"""


def errors_by_demand_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return absolute and relative error by zone demand decile."""
    return diagnostics.compute_errors_by_demand_tier(
        tables.predictions(spark, data_dir)
    )


TIER_ERRORS_SQL = f"""
WITH {sql.ZONE_ERRORS_CTE},
tiers AS (
    SELECT batch_month, zone_id,
        (1 + 10 * (row_number() OVER (PARTITION BY batch_month ORDER BY avg_pickups, zone_id) - 1)
            // count(*) OVER (PARTITION BY batch_month))::INT AS tier
    FROM by_zone)
SELECT *, {sql.RELATIVE_ERROR} AS mae_perc_of_avg FROM (
    SELECT batch_month, tier, count(DISTINCT zone_id) AS zones, count(*) AS n, avg(pickups) AS avg_pickups, {sql.ERROR_METRICS}
    FROM scored JOIN tiers USING (batch_month, zone_id) GROUP BY ALL)
"""


def peak_hour_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics and share of total error for zones' peak and off-peak hours, by weekday and weekend."""
    return diagnostics.compute_peak_hour_errors(tables.predictions(spark, data_dir))


PEAK_ERRORS_SQL = f"""
WITH {sql.SCORED_CTE},
flagged AS (
    SELECT *, ({sql.DAY_OF_WEEK} >= 5)::INT AS is_weekend,
        sum(abs(pickups - pred)) OVER (PARTITION BY batch_month) AS total,
        (count(*) OVER (PARTITION BY batch_month, zone_id ORDER BY pickups
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            >= 0.95 * count(*) OVER (PARTITION BY batch_month, zone_id))::INT AS is_peak
    FROM scored)
SELECT batch_month, is_weekend, is_peak, count(*) AS n, {sql.ERROR_METRICS},
    sum(abs(pickups - pred)) / nullif(max(total), 0) AS error_share
FROM flagged GROUP BY ALL
"""


def worst_misses_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three hours with the largest absolute error per zone and month."""
    return diagnostics.get_largest_errors(tables.predictions(spark, data_dir))


WORST_MISSES_SQL = f"""
WITH {sql.SCORED_CTE}
SELECT batch_month, zone_id, datetime_hour,
    (row_number() OVER (PARTITION BY batch_month, zone_id ORDER BY abs(pickups - pred) DESC, datetime_hour))::INT
        AS miss_rank,
    pickups, pred, abs(pickups - pred) AS abs_err, pow(pickups - pred, 2) AS sq_err
FROM scored QUALIFY miss_rank <= 3
"""


def compare_two_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with the external forecasts per zone, on the hours that both cover."""
    external_forecasts = parse_external_forecasts(
        tables.external_scores(spark, data_dir)
    )
    return diagnostics.compare_forecasts(
        tables.predictions(spark, data_dir), external_forecasts
    )


MODEL_COMPARISON_SQL = f"""
WITH {sql.SCORED_CTE}, {sql.EXTERNAL_SCORES_CTE}
SELECT batch_month, zone_id, count(*) AS n, avg(abs(pickups - pred)) AS model_mae,
    avg(abs(pickups - rival)) AS external_mae,
    count(*) FILTER (abs(pickups - rival) < abs(pickups - pred)) AS external_wins
FROM scored JOIN (SELECT batch_month, zone_id, datetime_hour, avg(y_pred) AS rival FROM outside GROUP BY ALL)
    USING (batch_month, zone_id, datetime_hour)
GROUP BY ALL
"""


def forecast_skill_vs_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's MAE per zone with that of a naive last-value forecast."""
    return diagnostics.compute_skill_vs_naive(tables.predictions(spark, data_dir))


FORECAST_SKILL_SQL = """
SELECT batch_month, zone_id, count(*) AS n, avg(abs(pickups - pred)) AS mae, avg(abs(pickups - naive)) AS naive_mae,
    mae / nullif(naive_mae, 0) AS scaled_error
FROM (SELECT *, lag(pickups) OVER (PARTITION BY batch_month, zone_id ORDER BY datetime_hour) AS naive
    FROM model_predictions)
WHERE naive IS NOT NULL AND NOT isnan(pred) GROUP BY batch_month, zone_id
"""


def zone_error_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's MAE and average demand month over month."""
    return diagnostics.compute_error_drift(tables.predictions(spark, data_dir))


ERROR_DRIFT_SQL = f"""
WITH {sql.ZONE_ERRORS_CTE}
SELECT now.batch_month, now.zone_id, now.mae, now.avg_pickups, past.batch_month AS previous_month,
    past.mae AS previous_mae,
    past.avg_pickups AS previous_avg_pickups, now.mae / nullif(past.mae, 0) AS mae_ratio
FROM by_zone now LEFT JOIN by_zone past ON past.zone_id = now.zone_id AND past.batch_month < now.batch_month
QUALIFY row_number() OVER (PARTITION BY now.batch_month, now.zone_id ORDER BY past.batch_month DESC) = 1
"""


def forecast_bias_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least six consecutive hours of over- or under-forecasting in a zone."""
    return diagnostics.find_bias_runs(tables.predictions(spark, data_dir))


BIAS_RUNS_SQL = f"""
WITH {sql.SCORED_CTE},
directed AS (SELECT *, CASE WHEN pred > pickups THEN 'over' WHEN pred < pickups THEN 'under' END AS direction
    FROM scored),
marked AS (
    SELECT *, (direction = lag(direction) OVER series
        AND datetime_hour = lag(datetime_hour) OVER series + INTERVAL 1 HOUR) IS NOT TRUE AS starts_run
    FROM directed WINDOW series AS (PARTITION BY batch_month, zone_id ORDER BY datetime_hour))
SELECT batch_month, zone_id, min(datetime_hour) AS first_hour, max(datetime_hour) AS last_hour, direction,
    count(*) AS n, sum(abs(pickups - pred)) AS total_abs_err
FROM (SELECT *, sum(starts_run::INT) OVER (PARTITION BY batch_month, zone_id ORDER BY datetime_hour) AS run FROM marked)
GROUP BY batch_month, zone_id, direction, run HAVING n >= 6
"""


def prediction_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate a 90% prediction interval per zone on the previous month's errors, and measure its coverage."""
    return uncertainty.compute_interval_coverage(tables.predictions(spark, data_dir))


_INTERVAL_HALF_WIDTH_EXPR = (
    "list_sort(list(err))[least(ceil(9 * (count(*) + 1) / 10)::BIGINT, count(*))]"
)
INTERVAL_COVERAGE_SQL = f"""
WITH {sql.SCORED_CTE},
errors AS (
    SELECT batch_month, zone_id, abs(pickups - pred) AS err, dense_rank() OVER (ORDER BY batch_month) AS turn
        FROM scored),
own AS (SELECT turn + 1 AS turn, zone_id, {_INTERVAL_HALF_WIDTH_EXPR} AS own_width FROM errors GROUP BY ALL HAVING count(*) >= 9),
common AS (SELECT turn + 1 AS turn, {_INTERVAL_HALF_WIDTH_EXPR} AS common_width FROM errors GROUP BY ALL)
SELECT batch_month, zone_id, own_width IS NULL AS pooled, coalesce(own_width, common_width) AS half_width,
    count(*) AS n,
    avg((err <= coalesce(own_width, common_width))::INT) AS coverage
FROM errors JOIN common USING (turn) LEFT JOIN own USING (turn, zone_id) GROUP BY ALL
"""


def bootstrap_mae_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 95% bootstrap confidence interval for each month's MAE."""
    return uncertainty.bootstrap_mae(tables.predictions(spark, data_dir))
