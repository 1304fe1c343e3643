"""Error reports for internal and external forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.columns import ZONE_LABEL_COLUMNS, MONTH, SERIES_KEYS
from curbcast.execution import create_scratch_dir
from curbcast.functions.errors import relative_error
from curbcast.operators import evaluation
from curbcast.operators.predictions import resolve_prediction_columns
from curbcast.operators.zones import join_zone_labels
from curbcast.plans import evaluation as jobs
from curbcast.queries import shared_sql as sql
from curbcast.queries import tables
from curbcast.sources.inputs import scan_with_inferred_schema


def evaluate_zone_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by forecast error, add demand metrics and labels, and write the reports."""
    predictions_path = tables.path(data_dir, "model_predictions")
    lookup_path = tables.path(data_dir, "zone_lookup")
    return jobs.evaluate_predictions(
        spark, predictions_path, lookup_path, create_scratch_dir(spark, "evaluation")
    )


RANKED_ZONE_ERRORS_SQL = f"""
WITH {sql.ZONE_ERRORS_CTE}, {sql.ZONES_CTE}
SELECT by_zone.*, borough, zone_name, service_zone, {sql.RELATIVE_ERROR} AS mae_perc_of_avg,
    (row_number() OVER (PARTITION BY batch_month ORDER BY mae DESC, zone_id))::INT AS mae_rank
FROM by_zone LEFT JOIN zones USING (zone_id)
"""


def labelled_zone_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a simplified per-zone error report, grouped by the labels stored with the predictions."""
    predictions_path = tables.path(data_dir, "model_predictions")
    return jobs.report_labelled_errors(
        spark, predictions_path, create_scratch_dir(spark, "labelled-errors")
    )


LABELLED_ZONE_ERRORS_SQL = f"""
WITH {sql.FORECASTS_CTE}
SELECT *,
    (row_number() OVER (PARTITION BY batch_month ORDER BY mae DESC NULLS LAST, zone_id, borough, zone_name))::INT
        AS mae_rank
FROM (
    SELECT batch_month, zone_id, borough, zone_name, count(*) AS n, {sql.ERROR_METRICS}, {sql.DEMAND_METRICS}
    FROM forecasts WHERE borough IS NOT NULL AND zone_name IS NOT NULL GROUP BY ALL)
"""


def overall_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall forecast error metrics per month."""
    return evaluation.compute_overall_metrics(tables.predictions(spark, data_dir))


OVERALL_ERRORS_SQL = f"""
WITH {sql.FORECASTS_CTE}
SELECT batch_month, count(*) AS row_count, count(pred) AS n, {sql.ERROR_METRICS} FROM forecasts GROUP BY ALL
"""


def errors_by_time_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all (day of week, hour) segments by forecast error and write them as CSV."""
    predictions_df = tables.predictions(spark, data_dir)
    return jobs.write_segment_errors(
        predictions_df, create_scratch_dir(spark, "segment-errors"), predictions_df
    )


_RANKED_SEGMENTS_SQL = f"""
SELECT *, (row_number() OVER (PARTITION BY batch_month ORDER BY mae DESC, day_of_week, hour))::INT AS mae_rank
FROM (
    SELECT batch_month, {sql.DAY_OF_WEEK} AS day_of_week, hour(datetime_hour)::INT AS hour, count(*) AS n, {sql.ERROR_METRICS}
    FROM scored GROUP BY ALL)
"""
SEGMENT_ERRORS_SQL = f"WITH {sql.SCORED_CTE} {_RANKED_SEGMENTS_SQL}"


def top_zones_by_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone error tables, read them back, and return the top 15 zones by MAE per month."""
    predictions_df = tables.predictions(spark, data_dir)
    output_dir = create_scratch_dir(spark, "top-zones")
    jobs.write_zone_errors(
        predictions_df, tables.zones(spark, data_dir), output_dir, predictions_df
    )
    zone_errors_df, _ = jobs.scan_error_reports(spark, output_dir)
    return evaluation.get_top_zones_by_mae(zone_errors_df).selectExpr(
        *SERIES_KEYS,
        "mae_rank",
        "n",
        "mae",
        "rmse",
        "avg_pickups",
        "p95_pickups",
        *ZONE_LABEL_COLUMNS,
        "mae_perc_of_avg",
    )


TOP_ZONES_SQL = f"""
SELECT batch_month, zone_id, mae_rank, * EXCLUDE (batch_month, zone_id, mae_rank)
FROM ({RANKED_ZONE_ERRORS_SQL}) WHERE mae_rank <= 15
"""


def top_zones_by_relative_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 zones per month by MAE relative to average demand."""
    top_zones_df = evaluation.get_top_zones_by_relative_error(
        evaluation.compute_errors_by_zone(tables.predictions(spark, data_dir))
    )
    return join_zone_labels(top_zones_df, tables.zones(spark, data_dir)).selectExpr(
        *SERIES_KEYS,
        "ratio_rank",
        "borough",
        "zone_name",
        "n",
        "mae",
        "avg_pickups",
        "mae_perc_of_avg",
    )


TOP_RELATIVE_ERRORS_SQL = f"""
WITH {sql.ZONE_ERRORS_CTE}, {sql.ZONES_CTE}
SELECT batch_month, zone_id,
    (row_number() OVER (PARTITION BY batch_month ORDER BY mae / avg_pickups DESC, zone_id))::INT AS ratio_rank,
    borough, zone_name, n, mae, avg_pickups, mae / avg_pickups AS mae_perc_of_avg
FROM by_zone LEFT JOIN zones USING (zone_id)
WHERE avg_pickups != 0 AND isfinite(mae) QUALIFY ratio_rank <= 10
"""


def worst_time_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write segment errors for the external scores, read them back, and return the top 15 by MAE per month."""
    scores_df = resolve_prediction_columns(
        scan_with_inferred_schema(spark, tables.path(data_dir, "external_scores"))
    )
    output_dir = create_scratch_dir(spark, "worst-segments")
    jobs.write_segment_errors(scores_df, output_dir, scores_df)
    _, segment_errors_df = jobs.scan_error_reports(spark, output_dir)
    return evaluation.worst_segments(segment_errors_df).selectExpr(
        MONTH, "day_of_week", "hour", "mae_rank", "n", "mae", "rmse"
    )


_EXTERNAL_SCORED_SQL = (
    "SELECT *, y_true AS pickups, y_pred AS pred FROM outside WHERE NOT isnan(y_true)"
)
WORST_SEGMENTS_SQL = f"""
WITH {sql.EXTERNAL_SCORES_CTE}, scored AS ({_EXTERNAL_SCORED_SQL} AND datetime_hour IS NOT NULL)
SELECT batch_month, day_of_week, hour, mae_rank, n, mae, rmse FROM ({_RANKED_SEGMENTS_SQL}) WHERE mae_rank <= 15
"""


def zone_error_display_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format per-zone error metrics as fixed-decimal strings."""
    zone_errors_df = evaluation.compute_errors_by_zone(
        tables.predictions(spark, data_dir)
    )
    return evaluation.format_metrics(
        zone_errors_df.withColumn("mae_perc_of_avg", relative_error())
    )


DISPLAY_TABLE_SQL = f"""
WITH {sql.ZONE_ERRORS_CTE}
SELECT batch_month, zone_id, n, printf('%.3f', mae) AS mae, printf('%.3f', rmse) AS rmse,
    printf('%.2f', avg_pickups) AS avg_pickups, printf('%.2f', p95_pickups) AS p95_pickups,
    printf('%.2f', {sql.RELATIVE_ERROR}) AS mae_perc_of_avg
FROM by_zone
"""


def evaluate_external_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-zone errors for a score file with nonstandard column names, string timestamps and incomplete rows."""
    return jobs.evaluate_scores(spark, tables.path(data_dir, "external_scores"))


EXTERNAL_ZONE_ERRORS_SQL = f"""
WITH {sql.EXTERNAL_SCORES_CTE}
SELECT batch_month, zone_id, count(*) AS n, {sql.ERROR_METRICS}, {sql.DEMAND_METRICS}, count(datetime_hour) AS timed_rows
FROM ({_EXTERNAL_SCORED_SQL}) GROUP BY ALL
"""


def validate_score_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the external scores, rejecting any monthly batch that contains an unparseable timestamp."""
    return jobs.load_score_batches(
        spark,
        tables.path(data_dir, "external_scores"),
        create_scratch_dir(spark, "scores"),
    )


SCORE_BATCHES_SQL = f"""
SELECT batch_month, count(*) AS row_count, count(*) FILTER (coalesce(datetime_hour, '') = '') AS missing_times,
    row_count - missing_times - count({sql.parse_timestamp("datetime_hour")}) AS bad_times,
    count(*) FILTER (pulocationid IS NULL OR coalesce(isnan(y_true) OR isnan(y_pred), true)) AS unscored_rows,
    bad_times = 0 AS accepted, if(accepted, row_count, 0) AS loaded_rows
FROM external_scores GROUP BY batch_month
"""
