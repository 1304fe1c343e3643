"""Forecast error metrics and rankings: overall, by zone and by hour of week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_last

from curbcast.columns import HOUR, MONTH, SERIES_KEYS, ZONE
from curbcast.functions.clock import HOURS_PER_WEEK, day_of_week, hour_of_day
from curbcast.functions.display import format_fixed_decimals
from curbcast.functions.errors import mae_rmse_aggs, relative_error
from curbcast.functions.expressions import named
from curbcast.operators.percentiles import aggregate_with_percentile
from curbcast.operators.predictions import nullify_nan_forecasts, drop_unscored
from curbcast.operators.ranking import get_top_k_per_group, add_row_numbers
from curbcast.operators.zones import join_zone_labels

# Row limits for the report's top-k tables.
TOP_K_ZONES = 15
TOP_K_RELATIVE_ERRORS = 10
TOP_K_SEGMENTS = 15

PEAK_QUANTILE = 0.95

# Decimal places used for each metric in reports.
METRIC_DECIMALS = {
    "mae": 3,
    "rmse": 3,
    "avg_pickups": 2,
    "p95_pickups": 2,
    "mae_perc_of_avg": 2,
}


def compute_overall_metrics(predictions: DataFrame) -> DataFrame:
    """Compute row count, scored row count, MAE and RMSE per month, weighting scored rows equally."""
    count_aggs = named(row_count="count(*)", n="count(pickups - pred)")
    return (
        nullify_nan_forecasts(predictions)
        .groupBy(MONTH)
        .agg(*count_aggs, *mae_rmse_aggs())
    )


def compute_errors_by_zone(predictions: DataFrame) -> DataFrame:
    """Compute error and demand metrics over each zone's scored rows. Expects one row per zone and hour."""
    return _aggregate_zone_metrics(drop_unscored(predictions), SERIES_KEYS)


def compute_unkeyed_errors_by_zone(scores: DataFrame) -> DataFrame:
    """Like :func:`compute_errors_by_zone`, for tables with no unique key and unbounded rows per zone.

    ``timed_rows`` counts the scored rows with a non-null timestamp.
    """
    agg_exprs = [
        *named(n="count(*)"),
        *mae_rmse_aggs(),
        *named(avg_pickups="avg(pickups)", timed_rows=f"count({HOUR})"),
    ]
    zone_metrics = aggregate_with_percentile(
        drop_unscored(scores),
        SERIES_KEYS,
        agg_exprs,
        "pickups",
        PEAK_QUANTILE,
        "p95_pickups",
    )
    return zone_metrics.selectExpr(
        *SERIES_KEYS, "n", "mae", "rmse", "avg_pickups", "p95_pickups", "timed_rows"
    )


def enrich_zone_errors(errors: DataFrame, zones: DataFrame) -> DataFrame:
    """Add labels from the zone lookup table and MAE relative to average demand."""
    return join_zone_labels(errors, zones).withColumn(
        "mae_perc_of_avg", relative_error()
    )


def build_ranked_zone_errors(predictions: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the full zone table with error and demand metrics, labels, relative error and rank."""
    return rank_errors(
        enrich_zone_errors(compute_errors_by_zone(predictions), zones), ZONE
    )


def compute_errors_by_labelled_zone(predictions: DataFrame) -> DataFrame:
    """Compute ranked errors grouped by zone and any label columns present in ``predictions``.

    Rows with a null zone or label are dropped. Rows without a forecast still count towards
    ``n`` and the demand metrics.
    """
    label_cols = [
        col_name
        for col_name in ("borough", "zone_name")
        if col_name in predictions.columns
    ]
    labelled_df = nullify_nan_forecasts(predictions).dropna(subset=[ZONE, *label_cols])
    return rank_errors(
        _aggregate_zone_metrics(labelled_df, (*SERIES_KEYS, *label_cols)),
        ZONE,
        *label_cols,
    )


def compute_errors_by_segment(predictions: DataFrame) -> DataFrame:
    """Compute ranked errors per month, day of week and hour, excluding rows with a null timestamp."""
    segments = (
        drop_unscored(predictions)
        .groupBy(MONTH, *named(day_of_week=day_of_week(HOUR), hour=hour_of_day(HOUR)))
        .agg(*named(n="count(*)"), *mae_rmse_aggs())
        .filter("hour IS NOT NULL")
    )
    return worst_segments(segments, HOURS_PER_WEEK)


def rank_errors(errors: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add a 1-based ``mae_rank`` per month, ordered by descending MAE (nulls last), then ``tie_breakers``."""
    ranked_df = add_row_numbers(
        errors, [desc_nulls_last("mae"), *tie_breakers], "mae_rank"
    )
    return ranked_df.selectExpr(*errors.columns, "int(mae_rank) AS mae_rank")


def get_top_zones_by_mae(errors: DataFrame, k: int = TOP_K_ZONES) -> DataFrame:
    """Return the ``k`` zones with the highest MAE in each month."""
    return get_top_k_per_group(errors, [desc_nulls_last("mae"), ZONE], k, "mae_rank")


def get_top_zones_by_relative_error(
    errors: DataFrame, k: int = TOP_K_RELATIVE_ERRORS
) -> DataFrame:
    """Return the ``k`` zones with the highest finite ratio of MAE to average demand in each month."""
    finite_errors = errors.withColumn("mae_perc_of_avg", relative_error()).filter(
        "abs(mae_perc_of_avg) < double('Infinity')"
    )
    return get_top_k_per_group(
        finite_errors, [desc("mae_perc_of_avg"), ZONE], k, "ratio_rank"
    )


def worst_segments(segments: DataFrame, k: int = TOP_K_SEGMENTS) -> DataFrame:
    """Return the ``k`` (day of week, hour) segments with the highest MAE in each month."""
    return get_top_k_per_group(
        segments, [desc("mae"), "day_of_week", "hour"], k, "mae_rank"
    )


def format_metrics(errors: DataFrame) -> DataFrame:
    """Format the metric columns present in ``errors`` as fixed-decimal strings. Rank before formatting."""
    formatted_cols = {
        col_name: format_fixed_decimals(col_name, decimals)
        for col_name, decimals in METRIC_DECIMALS.items()
        if col_name in errors.columns
    }
    return errors.withColumns(formatted_cols) if formatted_cols else errors


def _aggregate_zone_metrics(
    predictions: DataFrame, group_keys: tuple[str, ...]
) -> DataFrame:
    demand_aggs = named(
        avg_pickups="avg(pickups)", p95_pickups=f"percentile(pickups, {PEAK_QUANTILE})"
    )
    return predictions.groupBy(*group_keys).agg(
        *named(n="count(*)"), *mae_rmse_aggs(), *demand_aggs
    )
