"""Build the tables for the dashboard's selectors, KPI tiles and chart."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, asc_nulls_last, coalesce, col, lit

from curbcast.columns import HOUR, MONTH, SERIES_KEYS, ZONE, ZONE_HOUR_KEYS
from curbcast.functions.display import zone_label
from curbcast.functions.errors import mae_rmse_aggs, row_errors
from curbcast.functions.expressions import named
from curbcast.operators.evaluation import (
    compute_overall_metrics,
    get_top_zones_by_mae,
    worst_segments,
)
from curbcast.operators.features import series_window_sql
from curbcast.operators.months import join_monthly_stats
from curbcast.operators.predictions import nullify_nan_forecasts
from curbcast.operators.ranking import get_top_k_per_group, add_row_numbers
from curbcast.operators.validation import coerce_timestamps, require_columns

DEFAULT_MONTH = "2024-01"
REQUIRED_COLUMNS = (HOUR, ZONE, "pickups", "pred")
PANELS = ("month", "picker", "overall", "zone", "chart", "top_zones", "worst_segments")


def validate_predictions(predictions: DataFrame) -> DataFrame:
    """Validate and normalise predictions for display. A missing column or unparseable timestamp raises an error."""
    require_columns(predictions, REQUIRED_COLUMNS)
    return nullify_nan_forecasts(coerce_timestamps(predictions, [HOUR], strict=True))


def list_months(predictions: DataFrame, default: str = DEFAULT_MONTH) -> DataFrame:
    """List the months with predictions, numbered in lexicographic order, or only ``default`` if there are none."""
    month_counts = predictions.groupBy(MONTH).agg(*named(row_count="count(*)"))
    sorted_months = month_counts.agg(
        *named(months=f"sort_array(collect_list(struct({MONTH}, row_count)))")
    )
    return sorted_months.selectExpr(
        "posexplode_outer(months) AS (position, month)"
    ).select(
        coalesce(f"month.{MONTH}", lit(default)).alias(MONTH),
        *named(
            month_position="coalesce(position, 0) + 1",
            row_count="coalesce(month.row_count, 0)",
        ),
    )


def enrich_predictions(predictions: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``borough``, ``service_zone`` and the zone's name (as ``zone_name_lk``) from the zone lookup table.

    An existing ``zone_name`` column is preserved; if there is none, it is copied from the lookup table.
    """
    lookup = zones.withColumnRenamed("zone_name", "zone_name_lk")
    joined = predictions.drop("borough", "service_zone", "zone_name_lk").join(
        lookup, ZONE, "left"
    )
    return (
        joined
        if "zone_name" in predictions.columns
        else joined.selectExpr("*", "zone_name_lk AS zone_name")
    )


def build_labelled_series(predictions: DataFrame, zones: DataFrame) -> DataFrame:
    """Return every prediction with its zone labels and its position in the zone's series.

    Repartitioning by zone alone lets the window function and a shuffle join share one shuffle.
    """
    numbered = predictions.repartition(ZONE).selectExpr(
        "*", f"row_number() OVER ({series_window_sql()}) AS series_position"
    )
    return enrich_predictions(numbered, zones).selectExpr(
        *ZONE_HOUR_KEYS,
        "pickups",
        "pred",
        "borough",
        "zone_name",
        "zone_name_lk",
        "service_zone",
        "series_position",
    )


def sort_series(df: DataFrame, by_zone: bool = True) -> DataFrame:
    """Sort each month's rows for output, by zone then hour if ``by_zone``, otherwise by hour then zone."""
    return df.orderBy(MONTH, ZONE, HOUR) if by_zone else df.orderBy(MONTH, HOUR, ZONE)


def build_zone_options(predictions: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the zone selector's options per month, ordered by borough and zone name with nulls last."""
    numbered = add_row_numbers(
        _get_selector_entries(predictions, zones), _get_selector_order(), "position"
    )
    return numbered.withColumn("label", zone_label()).selectExpr(
        MONTH, "int(position) AS option_position", ZONE, "borough", "zone_name", "label"
    )


def filter_zone_series(predictions: DataFrame, zone_id: int) -> DataFrame:
    """Filter to a single zone. The predicate is pushed down to the Parquet scan."""
    return predictions.filter(col(ZONE) == zone_id)


def get_default_zone_series(predictions: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the rows for the first zone in each month's selector."""
    default_zones = get_top_k_per_group(
        _get_selector_entries(predictions, zones), _get_selector_order(), 1, "position"
    )
    return join_monthly_stats(
        predictions,
        default_zones.selectExpr(*SERIES_KEYS),
        on=SERIES_KEYS,
        how="left_semi",
    )


def unpivot_series(predictions: DataFrame) -> DataFrame:
    """Unpivot to long format for charting, with one 'pickups' row and one 'pred' row per zone and hour."""
    return predictions.selectExpr(
        *ZONE_HOUR_KEYS,
        "stack(2, 'pickups', double(pickups), 'pred', pred) AS (series, value)",
    )


def compute_zone_kpis(predictions: DataFrame) -> DataFrame:
    """Compute the four KPIs for every selectable zone: MAE and RMSE for the whole month and for the zone."""
    errors = nullify_nan_forecasts(predictions).withColumns(row_errors())
    zone_totals = errors.groupBy(*SERIES_KEYS).agg(
        *named(n="count(abs_err)", abs_err="sum(abs_err)", sq_err="sum(sq_err)")
    )
    monthly_metrics = zone_totals.groupBy(MONTH).agg(
        *named(
            overall_mae="try_divide(sum(abs_err), sum(n))",
            overall_rmse="sqrt(try_divide(sum(sq_err), sum(n)))",
        )
    )
    return join_monthly_stats(zone_totals, monthly_metrics).selectExpr(
        *SERIES_KEYS,
        "overall_mae",
        "overall_rmse",
        "try_divide(abs_err, n) AS zone_mae",
        "sqrt(try_divide(sq_err, n)) AS zone_rmse",
    )


def page(
    months: DataFrame,
    predictions: DataFrame,
    zones: DataFrame,
    zone_errors: DataFrame,
    segment_errors: DataFrame,
    zone_id: int | None = None,
) -> DataFrame:
    """Union all ``PANELS`` in display order for ``months``, which holds rows from :func:`list_months`.

    Each panel numbers its rows by ``position`` and leaves the other panels' columns null. The selected
    zone is ``zone_id``, defaulting to the first zone in each month's selector.
    """
    selected_series = (
        get_default_zone_series(predictions, zones)
        if zone_id is None
        else filter_zone_series(predictions, zone_id)
    )
    metric_columns = ("n", "mae", "rmse")
    panels = (
        months.selectExpr(MONTH, "month_position AS position"),
        build_zone_options(predictions, zones).selectExpr(
            MONTH, "option_position AS position", ZONE, "label"
        ),
        compute_overall_metrics(predictions).selectExpr(
            MONTH, "1 AS position", "mae", "rmse"
        ),
        selected_series.groupBy(*SERIES_KEYS).agg(
            *named(position="1"), *mae_rmse_aggs()
        ),
        selected_series.selectExpr(
            *ZONE_HOUR_KEYS,
            "pickups",
            "pred",
            f"row_number() OVER ({series_window_sql()}) AS position",
        ),
        get_top_zones_by_mae(zone_errors).selectExpr(
            *SERIES_KEYS, "mae_rank AS position", *metric_columns
        ),
        worst_segments(segment_errors).selectExpr(
            MONTH, "mae_rank AS position", "day_of_week", "hour", *metric_columns
        ),
    )
    labelled_panels = (
        df.withColumn("panel", lit(name))
        for name, df in zip(PANELS, panels, strict=True)
    )
    return (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), labelled_panels
        )
        .select(
            MONTH,
            "panel",
            "position",
            ZONE,
            "label",
            HOUR,
            "pickups",
            "pred",
            "day_of_week",
            "hour",
            *metric_columns,
        )
        .orderBy(MONTH, array_position(lit(list(PANELS)), col("panel")), "position")
    )


def _get_selector_entries(predictions: DataFrame, zones: DataFrame) -> DataFrame:
    available_columns = [
        name for name in (*SERIES_KEYS, "zone_name") if name in predictions.columns
    ]
    entries = enrich_predictions(
        predictions.selectExpr(*available_columns).distinct(), zones
    )
    return entries.selectExpr(*SERIES_KEYS, "borough", "zone_name")


def _get_selector_order() -> list[Column | str]:
    return [asc_nulls_last("borough"), asc_nulls_last("zone_name"), ZONE]
