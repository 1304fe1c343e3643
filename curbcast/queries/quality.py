"""Data quality checks for the trip files and the hourly time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.operators import quality
from curbcast.operators.cleaning import standardise_trip_columns
from curbcast.queries import shared_sql as sql
from curbcast.queries import tables
from curbcast.sources.inputs import scan_with_inferred_schema


def profile_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, columns and per-column missing value counts of each monthly trip file."""
    return quality.profile_trips(
        scan_with_inferred_schema(spark, tables.path(data_dir, "trips"))
    )


TRIP_PROFILE_SQL = """
WITH missing AS (
    SELECT batch_month, count(*) AS row_count,
        count_if(coalesce(COLUMNS(* EXCLUDE (batch_month))::VARCHAR, 'nan') IN ('nan', '-nan'))::BIGINT
    FROM trips GROUP BY batch_month)
SELECT batch_month, lower(name) AS column_name, (count(*) OVER (PARTITION BY batch_month))::INT AS column_count,
    row_count, missing_rows
FROM (UNPIVOT missing ON COLUMNS(* EXCLUDE (batch_month, row_count)) INTO NAME name VALUE missing_rows)
"""


def etl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows, clean rows, zone-hours and zones per month."""
    return quality.etl_summary(tables.trips(spark, data_dir))


ETL_SUMMARY_SQL = f"""
WITH {sql.NAMED_TRIPS_CTE}, checked AS (SELECT *, {sql.IS_CLEAN} AS ok FROM named_trips)
SELECT batch_month, count(*) AS raw_rows, count(*) FILTER (ok) AS clean_rows, clean_rows / raw_rows AS share_kept,
    count(DISTINCT (zone_id, datetime_hour)) FILTER (ok) AS zone_hour_rows, count(DISTINCT zone_id) FILTER (ok) AS zones
FROM checked GROUP BY batch_month
"""


def trip_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips rejected by each cleaning rule per zone and month."""
    return quality.count_rejection_reasons(tables.trips(spark, data_dir))


REJECTION_REASONS_SQL = f"""
WITH {sql.NAMED_TRIPS_CTE},
checked AS (
    SELECT batch_month, zone_id, count(*) OVER (PARTITION BY batch_month, zone_id) AS raw_rows,
        CASE WHEN pickup_time IS NULL OR dropoff_time IS NULL OR zone_id IS NULL THEN 'incomplete'
            WHEN {sql.DURATION_MINUTES} <= 0 THEN 'too_short'
            WHEN {sql.DURATION_MINUTES} >= 240 THEN 'too_long'
            WHEN trip_distance IS NULL OR isnan(trip_distance) OR trip_distance <= 0 THEN 'bad_distance' END AS reason
    FROM named_trips)
SELECT batch_month, zone_id, reason, count(*) AS rejected, count(*) / max(raw_rows) AS share
FROM checked WHERE reason IS NOT NULL GROUP BY ALL
"""


def duration_limit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips and zone-hours retained per month under different maximum trip durations."""
    return quality.compare_duration_limits(tables.trips(spark, data_dir))


DURATION_LIMITS_SQL = f"""
WITH {sql.NAMED_TRIPS_CTE},
candidates AS (
    SELECT *, {sql.DURATION_MINUTES} AS minutes, unnest([30, 60, 120, 240, 480, 1440]) AS max_minutes FROM named_trips
    WHERE zone_id IS NOT NULL AND minutes > 0 AND minutes < 1440 AND trip_distance > 0 AND NOT isnan(trip_distance))
SELECT batch_month, max_minutes, count(*) FILTER (minutes < max_minutes) AS clean_rows,
    count(DISTINCT (zone_id, datetime_hour)) FILTER (minutes < max_minutes) AS zone_hour_rows
FROM candidates GROUP BY ALL
"""


def out_of_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize clean trips dated outside their batch month. They stay in the series and can shift the holdout."""
    return quality.summarize_out_of_month_trips(tables.trips(spark, data_dir))


OUT_OF_MONTH_TRIPS_SQL = f"""
WITH {sql.CLEAN_TRIPS_CTE}
SELECT batch_month, strftime(pickup_time, '%Y-%m') AS pickup_month, count(*) AS trip_count,
    count(DISTINCT zone_id) AS zones, count(DISTINCT (zone_id, datetime_hour)) AS zone_hours,
    min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup
FROM clean WHERE pickup_month != batch_month GROUP BY ALL
"""


def duplicate_trip_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone-hours whose pickup counts are inflated by duplicate trip rows."""
    return quality.compute_duplicate_impact(
        standardise_trip_columns(
            scan_with_inferred_schema(spark, tables.path(data_dir, "trips"))
        )
    )


DUPLICATE_IMPACT_SQL = f"""
WITH {sql.HOURLY_COUNTS_CTE}
SELECT batch_month, zone_id, datetime_hour, pickups, count(*) AS distinct_pickups
FROM (SELECT DISTINCT * FROM clean) JOIN hourly USING (batch_month, zone_id, datetime_hour)
GROUP BY ALL HAVING pickups > count(*)
"""


def zone_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lookup coverage, flagging zones missing from the lookup table and entries with no pickups."""
    return quality.compute_lookup_coverage(
        tables.trips(spark, data_dir), tables.zones(spark, data_dir)
    )


LOOKUP_COVERAGE_SQL = f"""
WITH {sql.CLEAN_TRIPS_CTE}
SELECT coalesce(zone_id, locationid) AS zone_id,
    CASE WHEN locationid IS NULL THEN 'unlisted' WHEN pulocationid IS NULL THEN 'idle' ELSE 'matched' END AS status,
    count(pulocationid) AS pickups, count(DISTINCT batch_month) AS active_months, max(pickup_time) AS last_pickup
FROM clean FULL JOIN zone_lookup ON zone_id = locationid GROUP BY 1, 2
"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sparsity of each zone's series and how often a 24-row lag spans exactly 24 hours."""
    return quality.compute_series_gaps(tables.load_pickup_history(spark, data_dir))


SERIES_GAPS_SQL = f"""
WITH {sql.IN_MONTH_CTE},
steps AS (
    SELECT *, date_diff('hour', lag(datetime_hour) OVER series, datetime_hour) AS step,
        date_diff('hour', lag(datetime_hour, 24) OVER series, datetime_hour) AS day_step
    FROM in_month WINDOW series AS (PARTITION BY batch_month, zone_id ORDER BY datetime_hour))
SELECT batch_month, zone_id, count(*) AS observed_hours, count(*) / max(24 * day(last_day(datetime_hour))) AS coverage,
    count(*) FILTER (step > 1) AS gaps, coalesce(max(step - 1), 0) AS longest_gap_hours,
    count(*) FILTER (day_step = 24) AS aligned_rows
FROM steps GROUP BY ALL
"""


def zone_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in a zone's pickups that are too long to be explained by low demand."""
    return quality.detect_outages(tables.load_pickup_history(spark, data_dir))


OUTAGES_SQL = f"""
WITH {sql.IN_MONTH_CTE},
grid AS (
    SELECT batch_month, zone_id,
        unnest(generate_series(min(datetime_hour), max(datetime_hour), INTERVAL 1 HOUR)) AS datetime_hour
    FROM in_month GROUP BY batch_month, zone_id),
slots AS (
    SELECT grid.*, {sql.HOUR_OF_WEEK} AS slot, count(pickups) OVER weekly AS observed, count(*) OVER weekly AS weeks
    FROM grid LEFT JOIN in_month USING (batch_month, zone_id, datetime_hour)
    WINDOW weekly AS (PARTITION BY batch_month, zone_id, {sql.HOUR_OF_WEEK})),
gaps AS (
    SELECT batch_month, zone_id, datetime_hour + INTERVAL 1 HOUR AS first_hour,
        lead(datetime_hour) OVER series - INTERVAL 1 HOUR AS last_hour
    FROM in_month WINDOW series AS (PARTITION BY batch_month, zone_id ORDER BY datetime_hour)),
missed AS (
    SELECT gaps.*,
        observed / (weeks - count(*) OVER (PARTITION BY batch_month, zone_id, first_hour, slot) + 0.25) AS coverage
    FROM gaps JOIN slots USING (batch_month, zone_id)
    WHERE last_hour >= first_hour + INTERVAL 5 HOUR AND datetime_hour BETWEEN first_hour AND last_hour)
SELECT batch_month, zone_id, first_hour, last_hour, count(*) AS hours, avg(coverage) AS usual_coverage
FROM missed GROUP BY ALL HAVING product(1 - coverage) < 1e-6
"""


def lag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each zone's demand at the model's four lags."""
    return quality.compute_lag_correlations(tables.load_pickup_history(spark, data_dir))


LAG_CORRELATIONS_SQL = """
WITH paired AS (
    SELECT *,
        lag(pickups, lag_rows) OVER (PARTITION BY batch_month, zone_id, lag_rows ORDER BY datetime_hour) AS earlier
    FROM (SELECT *, unnest([1, 2, 24, 168]) AS lag_rows FROM pickup_history))
SELECT batch_month, zone_id, lag_rows, count(*) AS pairs,
    CASE WHEN min(pickups) = max(pickups) OR min(earlier) = max(earlier) THEN NULL
        WHEN abs(corr(pickups, earlier)) <= 1e-9 THEN 0 ELSE corr(pickups, earlier) END AS correlation
FROM paired WHERE earlier IS NOT NULL GROUP BY ALL
"""
