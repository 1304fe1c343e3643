"""DuckDB SQL fragments shared across queries."""


def parse_timestamp(column: str) -> str:
    """Return SQL that parses a string column as a timestamp, yielding null for invalid values."""
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    is_valid = f"regexp_full_match({column}, '{pattern}') AND {column} NOT LIKE '0000%'"
    return f"CASE WHEN {is_valid} THEN try_cast({column} AS TIMESTAMP) END"


def nan_to_null(column: str) -> str:
    """Return SQL that replaces NaN with null in a double column."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def build_history_columns(partition_keys: str) -> str:
    """Return SQL for the four lag and four rolling-mean columns, partitioned by ``partition_keys``."""
    window_spec = f"PARTITION BY {partition_keys} ORDER BY datetime_hour"
    lags = [
        f"(lag(pickups, {k}) OVER ({window_spec}))::DOUBLE AS lag_{k}"
        for k in (1, 2, 24, 168)
    ]
    rolling_means = [
        f"CASE WHEN row_number() OVER ({window_spec}) > {k} "
        f"THEN avg(pickups) OVER ({window_spec} ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING) END AS roll_mean_{k}"
        for k in (3, 6, 24, 168)
    ]
    return ", ".join(lags + rolling_means)


def build_baseline_ctes(counts_table: str) -> str:
    """Return the ``sided``, ``train`` and ``baseline`` CTEs over the hourly counts in ``counts_table``."""
    return f"""
    sided AS (
        SELECT *, {HOUR_OF_WEEK} AS hour_of_week,
            row_number() OVER (PARTITION BY batch_month ORDER BY datetime_hour, zone_id)
                <= floor(0.75 * count(*) OVER (PARTITION BY batch_month)) AS trains
        FROM {counts_table}),
    train AS (SELECT * FROM sided WHERE trains),
    baseline AS (
        SELECT batch_month, zone_id, datetime_hour, pickups, coalesce(by_slot, by_zone) AS pred, by_slot
        FROM sided
        LEFT JOIN (SELECT batch_month, zone_id, hour_of_week, avg(pickups) AS by_slot FROM train GROUP BY ALL)
            USING (batch_month, zone_id, hour_of_week)
        LEFT JOIN (SELECT batch_month, zone_id, avg(pickups) AS by_zone FROM train GROUP BY ALL)
            USING (batch_month, zone_id)
        WHERE NOT trains)"""


DAY_OF_WEEK = "(isodow(datetime_hour) - 1)::INT"
HOUR_OF_WEEK = f"({DAY_OF_WEEK} * 24 + hour(datetime_hour))::INT"
CALENDAR_COLUMNS = (
    f"hour(datetime_hour)::INT AS hour, {DAY_OF_WEEK} AS day_of_week, "
    f"({DAY_OF_WEEK} >= 5)::INT AS is_weekend, {HOUR_OF_WEEK} AS hour_of_week"
)
DURATION_MINUTES = "(epoch_us(dropoff_time) - epoch_us(pickup_time)) / 6e7"
IS_CLEAN = (
    f"coalesce(zone_id IS NOT NULL AND {DURATION_MINUTES} > 0 AND {DURATION_MINUTES} < 240 "
    "AND trip_distance > 0 AND NOT isnan(trip_distance), false)"
)
LABEL_COLUMNS = ", ".join(
    f"nullif(nullif({name}, 'N/A'), '') AS {name}"
    for name in ("borough", "zone_name", "service_zone")
)
ERROR_METRICS = (
    "avg(abs(pickups - pred)) AS mae, sqrt(avg(pow(pickups - pred, 2))) AS rmse"
)
DEMAND_METRICS = (
    "avg(pickups) AS avg_pickups, quantile_cont(pickups::DOUBLE, 0.95) AS p95_pickups"
)
RELATIVE_ERROR = (
    "CASE WHEN avg_pickups = 0 THEN 'inf'::DOUBLE ELSE mae / avg_pickups END"
)

ZONES_CTE = f"zones AS (SELECT locationid AS zone_id, {LABEL_COLUMNS} FROM zone_lookup)"
NAMED_TRIPS_CTE = """named_trips AS (
    SELECT *, pulocationid AS zone_id, tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS dropoff_time,
        date_trunc('hour', tpep_pickup_datetime) AS datetime_hour
    FROM trips)"""
CLEAN_TRIPS_CTE = (
    f"{NAMED_TRIPS_CTE}, clean AS (SELECT * FROM named_trips WHERE {IS_CLEAN})"
)
HOURLY_COUNTS_CTE = f"{CLEAN_TRIPS_CTE}, hourly AS (SELECT batch_month, zone_id, datetime_hour, count(*) AS pickups FROM clean GROUP BY ALL)"
IN_MONTH_CTE = "in_month AS (SELECT * FROM pickup_history WHERE strftime(datetime_hour, '%Y-%m') = batch_month)"
HOLDOUT_CTE = """
    warm AS (
        SELECT * FROM pickup_history
        QUALIFY row_number() OVER (PARTITION BY batch_month, zone_id ORDER BY datetime_hour) > 24),
    holdout AS (
        SELECT *, max(datetime_hour) OVER (PARTITION BY batch_month) - INTERVAL 7 DAY AS cutoff,
            datetime_hour >= cutoff AS is_test
        FROM warm)"""
MESSAGES_CTE = f"""messages AS (
    SELECT DISTINCT message_id, trip_id, received_at, batch_month, pulocationid AS zone_id,
        {parse_timestamp("tpep_pickup_datetime")} AS pickup_time, {parse_timestamp("tpep_dropoff_datetime")} AS dropoff_time,
        {nan_to_null("trip_distance")} AS trip_distance
    FROM trip_feed)"""
LATEST_MESSAGES_CTE = f"""{MESSAGES_CTE}, latest AS (
    SELECT *, count(*) OVER (PARTITION BY trip_id) AS versions FROM messages
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, message_id DESC) = 1)"""
FEED_HOURLY_CTE = f"""{LATEST_MESSAGES_CTE}, feed_hourly AS (
    SELECT batch_month, zone_id, date_trunc('hour', pickup_time) AS datetime_hour, count(*) AS pickups
    FROM latest WHERE {IS_CLEAN} GROUP BY ALL)"""
FORECASTS_CTE = f"forecasts AS (SELECT * REPLACE ({nan_to_null('pred')} AS pred) FROM model_predictions)"
SCORED_CTE = "scored AS (SELECT * FROM model_predictions WHERE NOT isnan(pred))"
ZONE_ERRORS_CTE = f"""{SCORED_CTE}, by_zone AS (
    SELECT batch_month, zone_id, count(*) AS n, {ERROR_METRICS}, {DEMAND_METRICS} FROM scored GROUP BY ALL)"""
EXTERNAL_SCORES_CTE = f"""outside AS (
    SELECT batch_month, pulocationid AS zone_id, {parse_timestamp("datetime_hour")} AS datetime_hour, y_true, y_pred
    FROM external_scores WHERE pulocationid IS NOT NULL AND NOT isnan(y_pred))"""
