"""Job output paths, relative to the output directory."""

TRIPS = "trips"
CLEAN_TRIPS = "clean_trips"
PICKUPS = "pickups"
FEATURES = "features"
CONTINUOUS_FEATURES = "continuous_features"
BASELINE_PREDICTIONS = "baseline_predictions"
PREDICTIONS = "predictions"
NEXT_MONTH_PREDICTIONS = "next_month_predictions"
NEXT_HOUR_PREDICTIONS = "next_hour_predictions"
FEED_MESSAGES = "feed_messages"
MESSAGE_LOG = "message_log"
CURRENT_TRIPS = "current_trips"
DRAFT_ZONES = "draft_zones"
ZONE_DICTIONARY = "zone_dictionary"
ZONE_LOOKUP = "zone_lookup"
ZONE_HISTORY = "zone_history"
POINT_IN_TIME_PICKUPS = "pickups_as_labelled_then"
EXTERNAL_SCORES = "external_scores"
ACTIVITY_SKETCHES = "activity_sketches"
BACKFILL_PROGRESS = "backfill_progress"

MONTHLY_MODELS = "models/monthly"
TUNED_MODEL = "models/tuned"
LIVE_MODEL = "models/live"
NEXT_HOUR_MODEL = "models/next_hour"
LIVE_BASELINE = "models/baseline"

REJECTED_TRIPS = "quarantine/trips"
REJECTED_ZONE_LINES = "quarantine/zone_lines"

ETL_SUMMARY = "reports/etl_summary"
FEATURE_RETENTION = "reports/feature_retention"
BASELINE_REPORT = "reports/baseline"
SPLIT_REPORT = "reports/split"
MODEL_REPORT = "reports/model"
ZONE_ERRORS = "reports/zone_errors"
SEGMENT_ERRORS = "reports/segment_errors"
ERROR_REPORT = "reports/errors"
LABELLED_ZONE_ERRORS = "reports/labelled_zone_errors"
LABELLED_ERROR_REPORT = "reports/labelled_errors"
LABEL_CHANGES = "reports/label_changes"
