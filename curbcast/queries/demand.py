"""Queries that aggregate trips into hourly demand and summarize it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.execution import create_scratch_dir
from curbcast.operators import demand, sketches
from curbcast.operators.cleaning import TripLimits
from curbcast.plans import layout, pickups
from curbcast.plans.backfill import backfill
from curbcast.queries import shared_sql as sql
from curbcast.queries import tables
from curbcast.sources import files, schemas
from curbcast.sources.monthly import collect_months, scan_stage_table

RERUN_LIMITS = TripLimits(max_minutes=60)


def build_pickups_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the monthly trip files into pickups per zone and hour, and write the table with zone labels."""
    trips_path = tables.path(data_dir, "trips")
    lookup_path = tables.path(data_dir, "zone_lookup")
    return pickups.build_pickups(
        spark, trips_path, lookup_path, create_scratch_dir(spark, "pickups")
    )


LABELLED_PICKUPS_SQL = f"""
WITH {sql.HOURLY_COUNTS_CTE}, {sql.ZONES_CTE}
SELECT hourly.*, borough, zone_name FROM hourly LEFT JOIN zones USING (zone_id)
"""


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid trips with their duration and pickup hour, and quarantine the rest."""
    return pickups.store_clean_trips(
        spark, tables.path(data_dir, "trips"), create_scratch_dir(spark, "clean-trips")
    )


CLEAN_TRIPS_SQL = f"""
WITH {sql.CLEAN_TRIPS_CTE}
SELECT batch_month, zone_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance,
    {sql.DURATION_MINUTES} AS duration_min, datetime_hour
FROM clean
"""


def rerun_one_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write counts for all months, then reprocess only the latest month with a 60-minute trip duration limit."""
    trips_path = tables.path(data_dir, "trips")
    output = create_scratch_dir(spark, "rerun")
    pickups.write_hourly_counts(spark, trips_path, output)
    rerun_months = collect_months(tables.trips(spark, data_dir))[-1:]
    pickups.write_hourly_counts(spark, trips_path, output, rerun_months, RERUN_LIMITS)
    return scan_stage_table(
        spark, files.join(output, layout.PICKUPS), schemas.HOURLY_COUNTS
    )


RERUN_PICKUPS_SQL = f"""
WITH {sql.CLEAN_TRIPS_CTE}
SELECT batch_month, zone_id, datetime_hour, count(*) AS pickups FROM clean
WHERE {sql.DURATION_MINUTES} < 60 OR batch_month < (SELECT max(batch_month) FROM trips)
GROUP BY ALL
"""


def resume_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the pickups, features and baseline stages, stopping after two steps and resuming in a second run."""
    trips_path = tables.path(data_dir, "trips")
    output = create_scratch_dir(spark, "backfill")
    backfill(spark, trips_path, output, max_steps=2)
    return backfill(spark, trips_path, output)


BACKFILL_SIZES_SQL = f"""
WITH {sql.HOURLY_COUNTS_CTE}, {sql.build_baseline_ctes("hourly")},
staged AS (
    SELECT batch_month, 'pickups' AS stage, pickups FROM hourly
    UNION ALL SELECT batch_month, 'features', pickups FROM hourly
        QUALIFY row_number() OVER (PARTITION BY batch_month, zone_id ORDER BY datetime_hour) > 24
    UNION ALL SELECT batch_month, 'baseline', pickups FROM baseline
    UNION ALL SELECT DISTINCT batch_month, unnest(['pickups', 'features', 'baseline']), NULL FROM trips)
SELECT batch_month, stage, count(pickups) AS row_count, coalesce(sum(pickups), 0)::BIGINT AS pickups_total
FROM staged GROUP BY ALL
"""


def dense_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dense hourly grid per zone and month, zero-filling hours without trips."""
    return demand.dense_month_grid(demand.hourly_pickups(tables.trips(spark, data_dir)))


DENSE_GRID_SQL = f"""
WITH {sql.HOURLY_COUNTS_CTE},
own AS (SELECT * FROM hourly WHERE strftime(datetime_hour, '%Y-%m') = batch_month),
grid AS (
    SELECT batch_month, zone_id,
        unnest(range(first_day, first_day + INTERVAL 1 MONTH, INTERVAL 1 HOUR)) AS datetime_hour
    FROM (SELECT DISTINCT batch_month, zone_id, date_trunc('month', datetime_hour)::TIMESTAMP AS first_day FROM own))
SELECT grid.*, coalesce(pickups, 0) AS pickups FROM grid LEFT JOIN own USING (batch_month, zone_id, datetime_hour)
"""


def borough_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up demand by borough and day, with borough and month subtotals."""
    return demand.borough_rollup(
        tables.trips(spark, data_dir), tables.zones(spark, data_dir)
    )


BOROUGH_ROLLUP_SQL = f"""
WITH {sql.CLEAN_TRIPS_CTE}, {sql.ZONES_CTE},
placed AS (SELECT batch_month, zone_id, borough, pickup_time::DATE AS day FROM clean LEFT JOIN zones USING (zone_id)),
levels AS (
    SELECT batch_month, 'borough_day' AS level, borough, day AS pickup_date, zone_id FROM placed
    UNION ALL SELECT batch_month, 'borough', borough, NULL, zone_id FROM placed
    UNION ALL SELECT batch_month, 'month', NULL, NULL, zone_id FROM placed)
SELECT batch_month, level, borough, pickup_date, count(*) AS pickups, count(DISTINCT zone_id) AS zones
FROM levels GROUP BY ALL
"""


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours with at least 10 pickups and more than twice the zone's median for that hour of week."""
    return demand.spikes(tables.load_pickup_history(spark, data_dir))


DEMAND_SPIKES_SQL = f"""
WITH {sql.IN_MONTH_CTE}
SELECT zone_id, datetime_hour, pickups, count(*) OVER slot AS n, median(pickups::DOUBLE) OVER slot AS usual_pickups
FROM in_month
WINDOW slot AS (PARTITION BY zone_id, {sql.HOUR_OF_WEEK})
QUALIFY pickups >= 10 AND pickups > 2 * usual_pickups
"""


def approx_zone_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's median and peak hourly demand over the full history."""
    return sketches.estimate_zone_percentiles(
        tables.load_pickup_history(spark, data_dir)
    )


def approx_trip_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip duration and distance percentiles, for assessing the cleaning thresholds."""
    return sketches.estimate_trip_percentiles(tables.trips(spark, data_dir))


def approx_active_zone_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active zones and zone-hours, per month and overall, from stored monthly sketches."""
    return pickups.summarize_activity(
        spark, tables.path(data_dir, "trips"), create_scratch_dir(spark, "activity")
    )


def approx_busiest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones with at least 0.1% of each month's demand (heavy hitters), with approximate counts."""
    return sketches.estimate_busiest_zones(tables.trips(spark, data_dir))
