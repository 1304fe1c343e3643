"""Normalise internal and external prediction tables to a common schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbcast.columns import HOUR, MONTH, ZONE, ZONE_HOUR_KEYS
from curbcast.functions.clock import parse_time
from curbcast.functions.expressions import named
from curbcast.functions.missing import nan_to_null
from curbcast.operators.skew import join_group_stats_salted
from curbcast.operators.validation import (
    coerce_timestamps,
    resolve_column_name,
    require_columns,
)

# Accepted aliases for each column, in order of precedence.
ZONE_COLUMN_ALIASES = ("zone_id", "pulocationid")
ACTUAL_COLUMN_ALIASES = ("pickups", "y_true", "actual", "target")
FORECAST_COLUMN_ALIASES = ("pred", "y_pred", "prediction")

SCORE_FILE_COLUMNS = (MONTH, "pulocationid", HOUR, "y_true", "y_pred")


def resolve_prediction_columns(df: DataFrame) -> DataFrame:
    """Resolve the zone, actual and forecast column aliases to ``zone_id``, ``pickups`` and ``pred``.

    NaN becomes null. ``datetime_hour`` is optional, and null where missing or unparseable.
    """
    zone_col = resolve_column_name(df, "zone", ZONE_COLUMN_ALIASES)
    actual_col = resolve_column_name(df, "actual", ACTUAL_COLUMN_ALIASES)
    forecast_col = resolve_column_name(df, "forecast", FORECAST_COLUMN_ALIASES)
    has_time_col = HOUR in (col_name.lower() for col_name in df.columns)
    resolved_df = require_columns(df, [MONTH]).select(
        MONTH,
        *named(
            zone_id=f"try_cast({zone_col} AS BIGINT)",
            datetime_hour=HOUR if has_time_col else "CAST(NULL AS TIMESTAMP_NTZ)",
            pickups=nan_to_null(actual_col),
            pred=nan_to_null(forecast_col),
        ),
    )
    return coerce_timestamps(resolved_df, [HOUR])


def drop_unscored(predictions: DataFrame) -> DataFrame:
    """Drop rows whose zone, actual or forecast is null or NaN."""
    return predictions.filter(
        "zone_id IS NOT NULL AND pickups IS NOT NULL AND pred IS NOT NULL AND NOT isnan(pickups) AND NOT isnan(pred)"
    )


def nullify_nan_forecasts(predictions: DataFrame) -> DataFrame:
    """Replace NaN forecasts with null, keeping every row."""
    return predictions.withColumn("pred", nan_to_null("pred"))


def project_predictions(scored_df: DataFrame) -> DataFrame:
    """Select the key, actual and forecast columns, plus any label columns present."""
    label_cols = [
        col_name
        for col_name in ("zone_name", "borough")
        if col_name in scored_df.columns
    ]
    return scored_df.selectExpr(MONTH, ZONE, *label_cols, HOUR, "pickups", "pred")


def parse_external_forecasts(scores: DataFrame) -> DataFrame:
    """Parse an external score file, keeping rows with a zone, valid timestamp and forecast. Supports streaming."""
    parsed_df = scores.select(
        MONTH,
        *named(
            zone_id="pulocationid",
            datetime_hour=parse_time(HOUR),
            y_pred=nan_to_null("y_pred"),
        ),
    )
    return parsed_df.dropna()


def match_new_forecasts_to_actuals(
    arrivals: DataFrame, history: DataFrame
) -> DataFrame:
    """Join distinct forecasts to actuals and return the pairs completed by ``arrivals``, with their absolute error.

    In both inputs a row is either a forecast (``y_pred``) or an actual (``pickups``). An hour may
    have any number of forecasts, so the join is salted.
    """
    combined_df = arrivals.selectExpr("*", "true AS is_new").unionByName(
        history.selectExpr("*", "false AS is_new")
    )
    forecasts = (
        combined_df.filter("y_pred IS NOT NULL")
        .groupBy(*ZONE_HOUR_KEYS, "y_pred")
        .agg(*named(new_forecast="every(is_new)"))
    )
    actuals = combined_df.filter("pickups IS NOT NULL").selectExpr(
        *ZONE_HOUR_KEYS, "pickups", "is_new AS new_actual"
    )
    return (
        join_group_stats_salted(forecasts, actuals, ZONE_HOUR_KEYS)
        .filter("new_forecast OR new_actual")
        .selectExpr(
            *ZONE_HOUR_KEYS, "y_pred", "pickups", "abs(pickups - y_pred) AS abs_err"
        )
    )


def validate_score_batches(scores: DataFrame) -> DataFrame:
    """Count data quality issues per month. A month is ``accepted`` unless it has an unparseable timestamp."""
    require_columns(scores, SCORE_FILE_COLUMNS)
    parsed_df = coerce_timestamps(
        scores.withColumn("has_time", expr(f"coalesce(string({HOUR}) != '', false)")),
        [HOUR],
    )
    is_unscored_sql = " OR ".join(
        f"{col_name} IS NULL OR isnan({col_name})"
        for col_name in ("pulocationid", "y_true", "y_pred")
    )
    return (
        parsed_df.groupBy(MONTH)
        .agg(
            *named(
                row_count="count(*)",
                missing_times="count_if(NOT has_time)",
                bad_times=f"count_if(has_time AND {HOUR} IS NULL)",
                unscored_rows=f"count_if({is_unscored_sql})",
            )
        )
        .selectExpr("*", "bad_times = 0 AS accepted")
    )
