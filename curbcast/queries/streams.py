"""Queries that replay stored tables through the streaming jobs in micro-batches, with a stop and restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.columns import HOUR, ZONE_HOUR_KEYS
from curbcast.execution import create_scratch_dir
from curbcast.models.storage import has_model
from curbcast.plans import layout
from curbcast.plans.baseline import fit_live_baseline
from curbcast.plans.training import fit_live_model
from curbcast.queries import shared_sql as sql
from curbcast.queries import tables
from curbcast.queries.models import get_tree_settings
from curbcast.sources import files
from curbcast.sources.monthly import collect_months, filter_months
from curbcast.streaming.forecasts import BaselineScoring, LagFeatures, ModelScoring
from curbcast.streaming.monitors import ErrorMonitor, ForecastMatching, LateArrivals
from curbcast.streaming.pickups import (
    CorrectedPickups,
    HourlyPickups,
    ProvisionalPickups,
)
from curbcast.streaming.replay import (
    assign_deliveries_by_day_of_month,
    assign_deliveries_by_time,
    replay,
)

# Only hourly windows still open at the end of a micro-batch get a provisional count, so use more micro-batches.
PROVISIONAL_MICRO_BATCHES = 12


def stream_hourly_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all trip files and return the hourly pickup counts with zone labels."""
    job = HourlyPickups(
        spark, *_create_stream_dirs(spark), tables.path(data_dir, "zone_lookup")
    )
    return replay(
        job,
        {
            job.inbox: assign_deliveries_by_day_of_month(
                tables.load_raw_trips(spark, data_dir), "tpep_pickup_datetime"
            )
        },
    )


def stream_corrected_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly pickup counts from a live feed containing duplicate, corrected and voided trips."""
    job = CorrectedPickups(spark, *_create_stream_dirs(spark))
    return replay(
        job,
        {
            job.inbox: assign_deliveries_by_day_of_month(
                tables.feed(spark, data_dir), "received_at"
            )
        },
    )


CORRECTED_PICKUPS_SQL = f"WITH {sql.FEED_HOURLY_CTE} SELECT * FROM feed_hourly"


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure message arrival delay per hour to show when a count is complete enough to forecast from."""
    job = LateArrivals(spark, *_create_stream_dirs(spark))
    return replay(
        job,
        {
            job.inbox: assign_deliveries_by_day_of_month(
                tables.feed(spark, data_dir), "received_at"
            )
        },
    )


LATE_ARRIVALS_SQL = f"""
WITH {sql.MESSAGES_CTE},
delays AS (
    SELECT date_trunc('hour', pickup_time) AS datetime_hour,
        (epoch_us(received_at) - epoch_us(datetime_hour + INTERVAL 1 HOUR)) / 6e7 AS delay
    FROM messages WHERE pickup_time IS NOT NULL)
SELECT datetime_hour, count(*) AS messages, count(*) FILTER (delay > 240) AS late_messages, max(delay) AS max_delay_min
FROM delays GROUP BY ALL
"""


def stream_provisional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provisional counts for open hourly windows, final counts for closed ones, and late-arriving trips."""
    job = ProvisionalPickups(spark, *_create_stream_dirs(spark))
    return replay(
        job,
        {
            job.inbox: assign_deliveries_by_time(
                tables.feed(spark, data_dir), "received_at", PROVISIONAL_MICRO_BATCHES
            )
        },
    )


def stream_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each zone's lag and rolling features incrementally as hourly counts arrive."""
    job = LagFeatures(spark, *_create_stream_dirs(spark))
    return replay(
        job,
        {
            job.inbox: assign_deliveries_by_day_of_month(
                tables.load_pickup_history(spark, data_dir), HOUR
            )
        },
    )


LAG_FEATURES_SQL = f"""
SELECT batch_month, zone_id, datetime_hour, pickups, {sql.build_history_columns("batch_month, zone_id")}
FROM pickup_history QUALIFY row_number() OVER (PARTITION BY batch_month, zone_id ORDER BY datetime_hour) > 24
"""


def stream_baseline_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming hourly counts against a saved baseline fitted on the first month."""
    history_df, (input_dir, output_dir) = tables.load_pickup_history(
        spark, data_dir
    ), _create_stream_dirs(spark)
    job = BaselineScoring(
        spark, input_dir, output_dir, files.join(output_dir, layout.LIVE_BASELINE)
    )
    fit_live_baseline(
        spark,
        tables.path(data_dir, "pickup_history"),
        output_dir,
        collect_months(history_df)[:1],
    )
    return replay(job, {input_dir: assign_deliveries_by_day_of_month(history_df, HOUR)})


BASELINE_SCORES_SQL = f"""
WITH counts AS (
    SELECT *, {sql.HOUR_OF_WEEK} AS slot, batch_month = min(batch_month) OVER () AS fitted FROM pickup_history)
SELECT batch_month, zone_id, datetime_hour, pickups, coalesce(by_slot, by_zone) AS pred,
    CASE WHEN by_slot IS NOT NULL THEN 'hour_of_week'
        WHEN by_zone IS NOT NULL THEN 'zone_mean' ELSE 'none' END AS source,
    abs(pickups - pred) AS abs_err
FROM counts
LEFT JOIN (SELECT zone_id, slot, avg(pickups) AS by_slot FROM counts WHERE fitted GROUP BY ALL) USING (zone_id, slot)
LEFT JOIN (SELECT zone_id, avg(pickups) AS by_zone FROM counts WHERE fitted GROUP BY ALL) USING (zone_id)
WHERE NOT fitted
"""


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's forecast error over 24-hour sliding windows."""
    job = ErrorMonitor(spark, *_create_stream_dirs(spark))
    predictions_df = tables.predictions(spark, data_dir).selectExpr(
        *ZONE_HOUR_KEYS, "pickups", "pred"
    )
    return replay(job, {job.inbox: assign_deliveries_by_time(predictions_df, HOUR)})


SLIDING_ERRORS_SQL = f"""
WITH {sql.SCORED_CTE}
SELECT zone_id, time_bucket(INTERVAL 6 HOUR, datetime_hour) - to_hours(back) AS period_start, count(*) AS n,
    {sql.ERROR_METRICS}
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM scored) GROUP BY ALL
"""


def stream_forecast_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a stream of external forecasts to a stream of actual counts and compute each forecast's error."""
    input_dir, output_dir = _create_stream_dirs(spark)
    job = ForecastMatching(
        spark,
        files.join(input_dir, "forecasts"),
        output_dir,
        files.join(input_dir, "actuals"),
    )
    forecasts_df = tables.external_scores(spark, data_dir)
    actuals_df = tables.predictions(spark, data_dir).selectExpr(
        *ZONE_HOUR_KEYS, "pickups"
    )
    return replay(
        job,
        {
            job.inbox: assign_deliveries_by_time(forecasts_df, HOUR),
            job.actuals_inbox: assign_deliveries_by_time(actuals_df, HOUR),
        },
    )


MATCHED_FORECASTS_SQL = f"""
WITH {sql.EXTERNAL_SCORES_CTE}
SELECT DISTINCT batch_month, zone_id, datetime_hour, y_pred, pickups, abs(pickups - y_pred) AS abs_err
FROM outside JOIN model_predictions USING (batch_month, zone_id, datetime_hour)
"""


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest month's counts as they arrive, using a saved model trained on all earlier months."""
    history_df, (input_dir, output_dir) = tables.load_pickup_history(
        spark, data_dir
    ), _create_stream_dirs(spark)
    months = collect_months(history_df)
    job = ModelScoring(
        spark, input_dir, output_dir, files.join(output_dir, layout.LIVE_MODEL)
    )
    fit_live_model(
        spark,
        tables.path(data_dir, "pickup_history"),
        output_dir,
        months[:-1],
        get_tree_settings(spark),
    )
    if not has_model(spark, job.model_path):
        return job.result()
    return replay(
        job,
        {
            input_dir: assign_deliveries_by_time(
                filter_months(history_df, months[-1:]), HOUR
            )
        },
    )


def _create_stream_dirs(spark: SparkSession) -> tuple[str, str]:
    """Return the input and output paths under a new scratch directory."""
    scratch_dir = create_scratch_dir(spark, "stream")
    return files.join(scratch_dir, "inbox"), files.join(scratch_dir, "output")
