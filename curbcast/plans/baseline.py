"""Batch jobs for the hour-of-week baseline model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.models.stored_baseline import load_baseline, save_baseline
from curbcast.operators.baseline import baseline_forecast, baseline_top_zones
from curbcast.operators.splits import TRAIN_FRACTION
from curbcast.plans import layout
from curbcast.sources.files import join
from curbcast.sources.inputs import scan_pickups
from curbcast.sources.monthly import Months, write_stage_table
from curbcast.sources.reports import write_csv_report


def run_baseline(
    spark: SparkSession,
    pickups_path: str,
    output: str,
    months: Months = None,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Write baseline forecasts and a monthly report of overall errors and the ten highest-error zones."""
    pickups = scan_pickups(spark, pickups_path, months)
    forecasts = baseline_forecast(pickups, train_fraction)
    stored_df = write_stage_table(
        forecasts, join(output, layout.BASELINE_PREDICTIONS), pickups
    )
    write_csv_report(
        baseline_top_zones(stored_df),
        join(output, layout.BASELINE_REPORT),
        pickups,
        order=["mae_rank"],
    )
    return stored_df


def fit_live_baseline(
    spark: SparkSession, pickups_path: str, output: str, months: Months = None
) -> DataFrame:
    """Fit one baseline on all rows of the given months, and save it for streaming inference."""
    path = join(output, layout.LIVE_BASELINE)
    save_baseline(scan_pickups(spark, pickups_path, months), path)
    return load_baseline(spark, path).profile
