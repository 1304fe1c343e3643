"""Table schemas as DDL strings. Input schemas list only the columns that the jobs use."""

TRIPS = (
    "tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, pulocationid BIGINT, "
    "trip_distance DOUBLE, batch_month STRING"
)
TRIP_FEED = (
    "message_id BIGINT, trip_id BIGINT, received_at TIMESTAMP_NTZ, tpep_pickup_datetime STRING, "
    "tpep_dropoff_datetime STRING, pulocationid BIGINT, trip_distance DOUBLE, batch_month STRING"
)
ZONE_LOOKUP = "locationid BIGINT, borough STRING, zone_name STRING, service_zone STRING"
ZONE_CSV_LINES = "line_id BIGINT, file_name STRING, line_text STRING"
ZONE_REVISIONS = f"revision_id BIGINT, {ZONE_LOOKUP}, published_at TIMESTAMP_NTZ"
EXTERNAL_FORECASTS = (
    "pulocationid BIGINT, datetime_hour STRING, y_pred DOUBLE, batch_month STRING"
)

HOURLY_COUNTS = (
    "batch_month STRING, zone_id BIGINT, datetime_hour TIMESTAMP_NTZ, pickups BIGINT"
)
PICKUPS = f"{HOURLY_COUNTS}, borough STRING, zone_name STRING"
PREDICTIONS = (
    "batch_month STRING, zone_id BIGINT, zone_name STRING, borough STRING, datetime_hour TIMESTAMP_NTZ, "
    "pickups BIGINT, pred DOUBLE"
)
HISTORY_FEATURES = (
    "lag_1 DOUBLE, lag_2 DOUBLE, lag_24 DOUBLE, lag_168 DOUBLE, "
    "roll_mean_3 DOUBLE, roll_mean_6 DOUBLE, roll_mean_24 DOUBLE, roll_mean_168 DOUBLE"
)
DERIVED_FEATURES = (
    f"hour INT, day_of_week INT, is_weekend INT, hour_of_week INT, {HISTORY_FEATURES}, "
    "has_lag_168 INT, has_roll_168 INT"
)
FEATURES = f"{PICKUPS}, {DERIVED_FEATURES}"

ZONE_ERRORS = (
    "batch_month STRING, zone_id BIGINT, n BIGINT, mae DOUBLE, rmse DOUBLE, avg_pickups DOUBLE, "
    "p95_pickups DOUBLE, borough STRING, zone_name STRING, service_zone STRING, mae_perc_of_avg DOUBLE, "
    "mae_rank INT"
)
SEGMENT_ERRORS = "batch_month STRING, day_of_week INT, hour INT, n BIGINT, mae DOUBLE, rmse DOUBLE, mae_rank INT"
