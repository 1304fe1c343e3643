"""Queries that back the dashboard's selectors, KPI tiles and chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.execution import create_scratch_dir
from curbcast.operators import dashboard
from curbcast.plans import layout
from curbcast.plans.dashboard import load_dataset, load_page, load_zone_chart
from curbcast.plans.evaluation import write_error_reports
from curbcast.queries import shared_sql as sql
from curbcast.queries import tables
from curbcast.queries.evaluation import (
    OVERALL_ERRORS_SQL,
    SEGMENT_ERRORS_SQL,
    TOP_ZONES_SQL,
)
from curbcast.sources.files import join
from curbcast.sources.monthly import write_stage_table


def dashboard_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated predictions with zone lookup labels and each row's position in its time series."""
    return load_dataset(
        spark,
        tables.path(data_dir, "model_predictions"),
        tables.path(data_dir, "zone_lookup"),
    )


LABELLED_SERIES_SQL = f"""
WITH {sql.FORECASTS_CTE}, {sql.ZONES_CTE}
SELECT batch_month, zone_id, datetime_hour, pickups, pred, zones.borough, forecasts.zone_name,
    zones.zone_name AS zone_name_lk, service_zone,
    (row_number() OVER (PARTITION BY batch_month, zone_id ORDER BY datetime_hour))::INT AS series_position
FROM forecasts LEFT JOIN zones USING (zone_id)
"""


def list_prediction_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the month selector."""
    return dashboard.list_months(tables.predictions(spark, data_dir))


PREDICTION_MONTHS_SQL = """
SELECT batch_month, (row_number() OVER (ORDER BY batch_month))::INT AS month_position, count(*) AS row_count
FROM model_predictions GROUP BY batch_month
UNION ALL SELECT '2024-01', 1, 0 WHERE NOT EXISTS (SELECT * FROM model_predictions)
"""


def zone_picker_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the zone selector, with sort positions and display labels."""
    return dashboard.build_zone_options(
        tables.predictions(spark, data_dir), tables.zones(spark, data_dir)
    )


ZONE_OPTIONS_SQL = f"""
WITH {sql.ZONES_CTE},
entries AS (
    SELECT DISTINCT batch_month, zone_id, zones.borough, own.zone_name
    FROM model_predictions own LEFT JOIN zones USING (zone_id))
SELECT batch_month,
    (row_number() OVER (PARTITION BY batch_month ORDER BY borough NULLS LAST, zone_name NULLS LAST, zone_id))::INT
        AS option_position,
    zone_id, borough, zone_name,
    zone_id || ' — ' || coalesce(borough, 'nan') || ' — ' || coalesce(zone_name, 'nan') AS label
FROM entries
"""


def dashboard_zone_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart data for each month's default zone, the first option in the selector."""
    return load_zone_chart(
        spark,
        tables.path(data_dir, "model_predictions"),
        tables.path(data_dir, "zone_lookup"),
    )


ZONE_CHART_SQL = f"""
WITH {sql.FORECASTS_CTE}
SELECT batch_month, zone_id, datetime_hour, unnest(['pickups', 'pred']) AS series,
    unnest([pickups::DOUBLE, pred]) AS value
FROM forecasts JOIN ({ZONE_OPTIONS_SQL}) USING (batch_month, zone_id) WHERE option_position = 1
"""


def zone_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MAE and RMSE for each selectable zone alongside the month's overall metrics."""
    return dashboard.compute_zone_kpis(tables.predictions(spark, data_dir))


ZONE_KPIS_SQL = f"""
WITH {sql.FORECASTS_CTE}
SELECT batch_month, zone_id, overall.mae AS overall_mae, overall.rmse AS overall_rmse, own.mae AS zone_mae,
    own.rmse AS zone_rmse
FROM (SELECT batch_month, zone_id, {sql.ERROR_METRICS} FROM forecasts GROUP BY ALL) own
JOIN (SELECT batch_month, {sql.ERROR_METRICS} FROM forecasts GROUP BY ALL) overall USING (batch_month)
"""


def dashboard_from_stored_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write predictions and error reports as a run's output, then load every dashboard panel from it."""
    predictions = tables.predictions(spark, data_dir)
    output = create_scratch_dir(spark, "dashboard")
    stored = write_stage_table(
        predictions, join(output, layout.PREDICTIONS), predictions
    )
    write_error_reports(stored, tables.zones(spark, data_dir), output, stored)
    return load_page(spark, output, tables.path(data_dir, "zone_lookup"))


DASHBOARD_PAGE_SQL = f"""
WITH {sql.FORECASTS_CTE}, options AS ({ZONE_OPTIONS_SQL}),
chosen AS (FROM forecasts SEMI JOIN (FROM options WHERE option_position = 1) USING (batch_month, zone_id))
SELECT batch_month, panel, position::INT AS position, zone_id, label, datetime_hour, pickups, pred, day_of_week, hour,
    n, mae, rmse
FROM (
    SELECT batch_month, 'month' AS panel, row_number() OVER (ORDER BY batch_month) AS position
    FROM forecasts GROUP BY batch_month
    UNION ALL BY NAME SELECT batch_month, 'picker' AS panel, option_position AS position, zone_id, label FROM options
    UNION ALL BY NAME SELECT batch_month, 'overall' AS panel, 1 AS position, mae, rmse FROM ({OVERALL_ERRORS_SQL})
    UNION ALL BY NAME SELECT batch_month, 'zone' AS panel, 1 AS position, zone_id, {sql.ERROR_METRICS} FROM chosen GROUP BY ALL
    UNION ALL BY NAME SELECT *, 'chart' AS panel,
        row_number() OVER (PARTITION BY batch_month ORDER BY datetime_hour) AS position FROM chosen
    UNION ALL BY NAME SELECT *, 'top_zones' AS panel, mae_rank AS position FROM ({TOP_ZONES_SQL})
    UNION ALL BY NAME SELECT *, 'worst_segments' AS panel, mae_rank AS position
    FROM ({SEGMENT_ERRORS_SQL}) WHERE mae_rank <= 15)
"""
