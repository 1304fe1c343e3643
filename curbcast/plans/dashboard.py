"""Read-only queries that load dashboard data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbcast.exceptions import SettingError
from curbcast.operators import dashboard
from curbcast.operators.zones import normalize_zone_lookup
from curbcast.plans import layout
from curbcast.plans.evaluation import scan_error_reports
from curbcast.sources import files, schemas
from curbcast.sources.inputs import (
    scan_with_inferred_schema,
    scan_table,
    scan_zone_lookup,
)
from curbcast.sources.monthly import (
    Months,
    collect_months,
    filter_months,
    select_required_months,
)


def load_dataset(
    spark: SparkSession, predictions_path: str, lookup_path: str, months: Months = None
) -> DataFrame:
    """Load the validated, labelled hourly series of all zones, sorted by zone and time."""
    predictions = dashboard.validate_predictions(
        scan_with_inferred_schema(spark, predictions_path, months)
    )
    zones = normalize_zone_lookup(scan_zone_lookup(spark, lookup_path))
    return dashboard.sort_series(dashboard.build_labelled_series(predictions, zones))


def load_zone_chart(
    spark: SparkSession,
    predictions_path: str,
    lookup_path: str,
    month: str | None = None,
    zone_id: int | None = None,
) -> DataFrame:
    """Load one zone's chart points in time order, defaulting to all months and the zone picker's first zone."""
    months = None if month is None else [month]
    predictions = dashboard.validate_predictions(
        scan_with_inferred_schema(spark, predictions_path, months)
    )
    if zone_id is None:
        series = dashboard.get_default_zone_series(
            predictions, normalize_zone_lookup(scan_zone_lookup(spark, lookup_path))
        )
    else:
        series = dashboard.filter_zone_series(predictions, zone_id)
    return dashboard.unpivot_series(dashboard.sort_series(series))


def load_page(
    spark: SparkSession,
    run_path: str,
    lookup_path: str,
    month: str | None = None,
    zone_id: int | None = None,
    panel: str | None = None,
) -> DataFrame:
    """Load the dashboard page from a run's output: months, zone picker, tiles, chart and both error rankings.

    ``panel`` selects one of month, picker, overall, zone, chart, top_zones and worst_segments. The
    rankings come from the stored reports; a missing report leaves only its own panel empty.
    """
    if panel not in (None, *dashboard.PANELS):
        raise SettingError(f"panel must be one of {', '.join(dashboard.PANELS)}")
    path = files.join(run_path, layout.PREDICTIONS)
    has_partitions = bool(files.glob_paths(spark, path, "[^_.]*"))
    stored_df = (
        scan_with_inferred_schema(spark, path)
        if has_partitions
        else scan_table(spark, path, schemas.PREDICTIONS)
    )
    predictions = select_required_months(
        dashboard.validate_predictions(stored_df), None if month is None else [month]
    )
    selected_months = collect_months(predictions)
    zones = normalize_zone_lookup(scan_zone_lookup(spark, lookup_path))
    months_df = filter_months(dashboard.list_months(stored_df), selected_months)
    page = dashboard.page(
        months_df,
        predictions,
        zones,
        *scan_error_reports(spark, run_path, selected_months),
        zone_id,
    )
    return page.filter(col("panel") == panel) if panel else page
