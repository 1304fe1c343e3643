"""Feature engineering and holdout split queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.execution import create_scratch_dir
from curbcast.operators import drift, features, splits
from curbcast.plans.features import append_features, build_features
from curbcast.queries import shared_sql as sql
from curbcast.queries import tables
from curbcast.sources.monthly import collect_months


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write calendar, lag and rolling-mean features for each month."""
    return build_features(
        spark,
        tables.path(data_dir, "pickup_history"),
        create_scratch_dir(spark, "features"),
    )


FEATURE_TABLE_SQL = f"""
SELECT batch_month, zone_id, datetime_hour, pickups, borough, zone_name, {sql.CALENDAR_COLUMNS},
    {sql.build_history_columns("batch_month, zone_id")},
    (row_number() OVER series > 168)::INT AS has_lag_168, (row_number() OVER series > 168)::INT AS has_roll_168
FROM pickup_history
WINDOW series AS (PARTITION BY batch_month, zone_id ORDER BY datetime_hour)
QUALIFY row_number() OVER series > 24
"""


def append_continuous_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build a single feature table so that history carries across month boundaries."""
    return append_features(
        spark,
        tables.path(data_dir, "pickup_history"),
        create_scratch_dir(spark, "continuous"),
    )


CONTINUOUS_FEATURES_SQL = f"""
SELECT *, {sql.build_history_columns("zone_id")}
FROM (SELECT zone_id, datetime_hour, sum(pickups)::BIGINT AS pickups FROM pickup_history GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY datetime_hour) > 24
"""


def feature_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and zones before and after dropping warm-up rows, and rows with weekly history."""
    return features.feature_retention(tables.load_pickup_history(spark, data_dir))


FEATURE_RETENTION_SQL = """
SELECT batch_month, count(*) AS rows_before, count(*) FILTER (place > 24) AS rows_after,
    rows_after / rows_before AS share_kept, count(DISTINCT zone_id) AS zones_before,
    count(DISTINCT zone_id) FILTER (place > 24) AS zones_after, count(*) FILTER (place > 168) AS weekly_rows
FROM (SELECT *, row_number() OVER (PARTITION BY batch_month, zone_id ORDER BY datetime_hour) AS place
    FROM pickup_history)
GROUP BY batch_month
"""


def clock_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-based lags and rolling means so that daily and weekly lags stay aligned in sparse zones."""
    return features.clock_features(tables.load_pickup_history(spark, data_dir))


_CLOCK_FEATURE_TEMPLATE = (
    "CASE WHEN datetime_hour - INTERVAL {far} HOUR >= date_trunc('month', datetime_hour) THEN coalesce(sum(pickups) "
    "OVER (series RANGE BETWEEN INTERVAL {far} HOUR PRECEDING AND INTERVAL {near} HOUR PRECEDING), 0)::DOUBLE END"
)
CLOCK_FEATURES_SQL = f"""
WITH {sql.IN_MONTH_CTE}
SELECT batch_month, zone_id, datetime_hour, pickups,
    {", ".join(_CLOCK_FEATURE_TEMPLATE.format(far=k, near=k) + f" AS lag_{k}" for k in (1, 2, 24, 168))},
    {", ".join(_CLOCK_FEATURE_TEMPLATE.format(far=k, near=1) + f" / {k} AS roll_mean_{k}" for k in (3, 6, 24, 168))}
FROM in_month
WINDOW series AS (PARTITION BY batch_month, zone_id ORDER BY datetime_hour)
"""


def next_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for the next unobserved hour for every zone with enough history."""
    return features.build_next_hour_features(
        tables.load_pickup_history(spark, data_dir)
    )


NEXT_HOUR_FEATURES_SQL = f"""
WITH upcoming AS (
    SELECT DISTINCT batch_month, zone_id,
        max(datetime_hour) OVER (PARTITION BY batch_month) + INTERVAL 1 HOUR AS datetime_hour
    FROM pickup_history)
SELECT batch_month, zone_id, datetime_hour, {sql.CALENDAR_COLUMNS}, {sql.build_history_columns("batch_month, zone_id")},
    (row_number() OVER series > 168)::INT AS has_lag_168, (row_number() OVER series > 168)::INT AS has_roll_168
FROM (SELECT * FROM pickup_history UNION ALL BY NAME SELECT * FROM upcoming)
WINDOW series AS (PARTITION BY batch_month, zone_id ORDER BY datetime_hour)
QUALIFY pickups IS NULL AND row_number() OVER series > 24
"""


def holdout_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time bounds and row counts of each month's training set and seven-day holdout."""
    return splits.summarize_split(
        _build_holdout_split(tables.load_pickup_history(spark, data_dir))
    )


SPLIT_SUMMARY_SQL = f"""
WITH {sql.HOLDOUT_CTE}
SELECT batch_month, cutoff, max(datetime_hour) FILTER (NOT is_test) AS train_last_hour,
    min(datetime_hour) FILTER (is_test) AS test_first_hour,
    count(*) FILTER (NOT is_test) AS train_rows, count(*) FILTER (is_test) AS test_rows
FROM holdout GROUP BY ALL
"""


def encode_zone_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode zones as category indices per month. Zones unseen in training get a null code."""
    return splits.build_zone_codes(
        _build_holdout_split(tables.load_pickup_history(spark, data_dir))
    )


ZONE_CODES_SQL = f"""
WITH {sql.HOLDOUT_CTE},
sizes AS (
    SELECT batch_month, zone_id, count(*) FILTER (NOT is_test) AS train_rows, count(*) FILTER (is_test) AS test_rows
    FROM holdout GROUP BY ALL),
codes AS (
    SELECT batch_month, zone_id, (row_number() OVER (PARTITION BY batch_month ORDER BY zone_id) - 1)::INT AS zone_code
    FROM sizes WHERE train_rows > 0)
SELECT batch_month, zone_id, zone_code, train_rows, test_rows FROM sizes LEFT JOIN codes USING (batch_month, zone_id)
"""


def _build_holdout_split(history_df: DataFrame) -> DataFrame:
    post_warmup_df = features.drop_warmup(
        features.add_lag_features(history_df, [features.WARMUP_ROWS])
    )
    return splits.split_last_days(
        post_warmup_df, hours=splits.get_last_feature_hours(history_df)
    )


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each month's lag and rolling-mean features against the previous month's training set."""
    history_df = tables.load_pickup_history(spark, data_dir)
    split_df = splits.split_last_days(
        features.feature_table(history_df),
        hours=splits.get_last_feature_hours(history_df),
    )
    return drift.compute_input_drift(split_df, collect_months(history_df))


INPUT_DRIFT_SQL = f"""
WITH split AS (
    SELECT *, datetime_hour >= max(datetime_hour) OVER (PARTITION BY batch_month) - INTERVAL 7 DAY AS is_test
    FROM ({FEATURE_TABLE_SQL})),
inputs AS MATERIALIZED (
    SELECT batch_month, is_test, unnest({list(features.HISTORY_COLUMNS)}) AS feature,
        unnest([{", ".join(features.HISTORY_COLUMNS)}]) AS value
    FROM split),
months AS (
    SELECT batch_month, lag(batch_month) OVER (ORDER BY batch_month) AS model_month
    FROM pickup_history GROUP BY batch_month),
sides AS (
    SELECT months.*, feature, value, inputs.batch_month = model_month AS trained
    FROM months JOIN inputs
        ON inputs.batch_month = months.batch_month OR inputs.batch_month = model_month AND NOT is_test),
gaps AS (
    SELECT *, count(value) FILTER (trained) OVER up_to / nullif(count(value) FILTER (trained) OVER whole, 0)
        - count(value) FILTER (NOT trained) OVER up_to / nullif(count(value) FILTER (NOT trained) OVER whole, 0) AS gap
    FROM sides WINDOW whole AS (PARTITION BY batch_month, feature), up_to AS (whole ORDER BY value))
SELECT batch_month, feature, model_month,
    count(*) FILTER (trained) AS train_rows, count(*) FILTER (NOT trained) AS current_rows,
    count(*) FILTER (trained AND value IS NULL) AS train_missing,
    count(*) FILTER (NOT trained AND value IS NULL) AS current_missing,
    avg(value) FILTER (trained) AS train_mean, avg(value) FILTER (NOT trained) AS current_mean,
    max(abs(gap)) AS distance
FROM gaps GROUP BY batch_month, feature, model_month HAVING train_rows > 0 AND current_rows > 0
"""
