"""End-to-end monthly pipeline: trip aggregation, feature engineering, training and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.models.boosted import DEFAULT_SETTINGS, TreeSettings
from curbcast.operators.cleaning import DEFAULT_LIMITS, TripLimits
from curbcast.operators.features import build_repartitioned_features
from curbcast.operators.zones import normalize_zone_lookup
from curbcast.plans import layout
from curbcast.plans.evaluation import write_error_reports
from curbcast.plans.pickups import build_pickups
from curbcast.plans.training import train_and_forecast
from curbcast.sources.files import join
from curbcast.sources.inputs import scan_trips, scan_zone_lookup
from curbcast.sources.monthly import Months, collect_months, write_stage_table


def run_months(
    spark: SparkSession,
    trips_path: str,
    lookup_path: str,
    output: str,
    months: Months = None,
    limits: TripLimits = DEFAULT_LIMITS,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the pipeline from raw trips to ranked zone errors. Each stage reads the previous stage's stored output.

    All stages overwrite the same month partitions, so a month that becomes empty leaves no stale data downstream.
    """
    target_months = months or collect_months(scan_trips(spark, trips_path))
    pickups = build_pickups(spark, trips_path, lookup_path, output, months, limits)
    features = write_stage_table(
        build_repartitioned_features(pickups),
        join(output, layout.FEATURES),
        target_months,
    )
    predictions = train_and_forecast(features, output, target_months, settings)
    zones = normalize_zone_lookup(scan_zone_lookup(spark, lookup_path))
    return write_error_reports(predictions, zones, output, target_months)
