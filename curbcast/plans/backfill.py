"""Resumable backfill of pickups, features and baseline forecasts across many months.

A step is one stage of one month. Its completion marker is written only after its data is committed,
so a step without a marker is rerun from scratch, and a step with one is skipped.
"""

from __future__ import annotations

import logging
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from curbcast.columns import MONTH
from curbcast.execution import run_concurrently, small_table
from curbcast.functions.expressions import named
from curbcast.operators.baseline import baseline_forecast
from curbcast.operators.cleaning import standardise_trip_columns
from curbcast.operators.demand import hourly_pickups
from curbcast.operators.features import feature_table
from curbcast.plans import layout
from curbcast.plans.pickups import join_labels_with_fallback
from curbcast.sources import files, schemas
from curbcast.sources.files import join
from curbcast.sources.inputs import scan_pickups, scan_trips
from curbcast.sources.monthly import (
    Months,
    collect_months,
    filter_months,
    scan_stage_table,
    write_stage_table,
)

log = logging.getLogger(__name__)

STAGE_TABLES = {
    "pickups": layout.PICKUPS,
    "features": layout.FEATURES,
    "baseline": layout.BASELINE_PREDICTIONS,
}

_DOWNSTREAM_STAGE_BUILDERS = {"features": feature_table, "baseline": baseline_forecast}


def backfill(
    spark: SparkSession,
    trips_path: str,
    output: str,
    months: Months = None,
    max_steps: int | None = None,
    lookup_path: str | None = None,
) -> DataFrame:
    """Run up to ``max_steps`` pending steps, and return row and pickup totals for all completed steps.

    All pending months of a stage are processed in one batch. Pickups get their zone labels from
    ``lookup_path`` if given, and otherwise keep the stored labels.
    """
    trips = standardise_trip_columns(scan_trips(spark, trips_path, months))
    months = collect_months(trips)
    progress_dir = join(output, layout.BACKFILL_PROGRESS)
    markers = set(files.glob_paths(spark, progress_dir, "*/*"))
    steps = [(stage, month) for stage in STAGE_TABLES for month in months]
    pending_steps = [step for step in steps if _get_marker_path(*step) not in markers][
        :max_steps
    ]
    log.info("doing %d of %d steps", len(pending_steps), len(steps))

    def run_stage(stage: str) -> None:
        pending_months = [
            month for pending_stage, month in pending_steps if pending_stage == stage
        ]
        if not pending_months:
            return
        if stage == "pickups":
            stage_df = join_labels_with_fallback(
                hourly_pickups(filter_months(trips, pending_months)),
                output,
                pending_months,
                lookup_path,
            )
        else:
            stage_df = _DOWNSTREAM_STAGE_BUILDERS[stage](
                filter_months(
                    scan_pickups(spark, join(output, layout.PICKUPS)), pending_months
                )
            )
        write_stage_table(stage_df, join(output, STAGE_TABLES[stage]), pending_months)
        for month in pending_months:
            files.write_text(
                spark, join(progress_dir, _get_marker_path(stage, month)), ""
            )

    run_stage("pickups")
    run_concurrently(
        spark, [partial(run_stage, stage) for stage in _DOWNSTREAM_STAGE_BUILDERS]
    )
    return _summarize_completed_steps(
        spark,
        output,
        [
            step
            for step in steps
            if step in pending_steps or _get_marker_path(*step) in markers
        ],
    )


def _get_marker_path(stage: str, month: str) -> str:
    return f"{stage}/month={quote(month, safe='')}"


def _scan_stage_output(
    spark: SparkSession, output: str, stage: str, months: list[str]
) -> DataFrame:
    return filter_months(
        scan_stage_table(
            spark, join(output, STAGE_TABLES[stage]), schemas.HOURLY_COUNTS
        ),
        months,
    )


def _summarize_completed_steps(
    spark: SparkSession, output: str, completed_steps: list[tuple[str, str]]
) -> DataFrame:
    """Total the stored rows and pickups per completed step; placeholder rows keep empty steps in the result."""
    placeholder_rows = [(month, stage, None) for stage, month in completed_steps]
    dfs = [
        small_table(
            spark, placeholder_rows, f"{MONTH} STRING, stage STRING, pickups BIGINT"
        )
    ]
    for stage in STAGE_TABLES:
        months = [
            month
            for completed_stage, month in completed_steps
            if completed_stage == stage
        ]
        if months:
            dfs.append(
                _scan_stage_output(spark, output, stage, months).selectExpr(
                    MONTH, f"'{stage}' AS stage", "pickups"
                )
            )
    agg_exprs = named(
        row_count="count(pickups)", pickups_total="coalesce(sum(pickups), 0)"
    )
    return reduce(DataFrame.union, dfs).groupBy(MONTH, "stage").agg(*agg_exprs)
