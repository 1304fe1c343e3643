"""Jobs that report errors on stored predictions and ingest external scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.columns import HOUR, MONTH, ZONE
from curbcast.execution import run_concurrently, small_table
from curbcast.functions.errors import pooled_mae_rmse_aggs
from curbcast.functions.expressions import named
from curbcast.operators import evaluation
from curbcast.operators.markdown import ReportSection, render_monthly_reports
from curbcast.operators.months import join_monthly_stats
from curbcast.operators.predictions import (
    validate_score_batches,
    resolve_prediction_columns,
)
from curbcast.operators.validation import coerce_timestamps, require_columns
from curbcast.operators.zones import normalize_zone_lookup
from curbcast.plans import layout
from curbcast.sources import schemas
from curbcast.sources.files import join
from curbcast.sources.inputs import scan_with_inferred_schema, scan_zone_lookup
from curbcast.sources.monthly import (
    Months,
    ProcessedMonths,
    filter_months,
    write_stage_table,
)
from curbcast.sources.reports import (
    scan_csv_report,
    write_markdown_reports,
    write_error_csv,
)


def evaluate_predictions(
    spark: SparkSession,
    predictions_path: str,
    lookup_path: str,
    output: str,
    months: Months = None,
) -> DataFrame:
    """Rank zones and weekday-hour segments by forecast error, and write both tables and a report.

    Predictions must be unique by zone and hour; for files with duplicate keys, see :func:`evaluate_scores`.
    """
    predictions = resolve_prediction_columns(
        scan_with_inferred_schema(spark, predictions_path, months)
    )
    zones = normalize_zone_lookup(scan_zone_lookup(spark, lookup_path))
    return write_error_reports(predictions, zones, output, predictions)


def write_error_reports(
    predictions: DataFrame,
    zones: DataFrame,
    output: str,
    processed_months: ProcessedMonths,
) -> DataFrame:
    """Write the zone and segment error CSVs and their Markdown report, and return the zone errors."""
    spark = predictions.sparkSession
    zone_errors, segment_errors = run_concurrently(
        spark,
        [
            lambda: evaluation.build_ranked_zone_errors(predictions, zones),
            lambda: write_segment_errors(predictions, output, processed_months),
        ],
    )
    stored_df, _ = run_concurrently(
        spark,
        [
            lambda: write_error_csv(
                zone_errors, join(output, layout.ZONE_ERRORS), processed_months
            ),
            lambda: write_markdown_reports(
                _render_error_report(zone_errors, segment_errors),
                join(output, layout.ERROR_REPORT),
                processed_months,
            ),
        ],
    )
    return stored_df


def write_zone_errors(
    predictions: DataFrame,
    zones: DataFrame,
    output: str,
    processed_months: ProcessedMonths,
) -> DataFrame:
    """Write each month's ranked zone errors as CSV."""
    zone_errors = evaluation.build_ranked_zone_errors(predictions, zones)
    return write_error_csv(
        zone_errors, join(output, layout.ZONE_ERRORS), processed_months
    )


def write_segment_errors(
    predictions: DataFrame, output: str, processed_months: ProcessedMonths
) -> DataFrame:
    """Write each month's ranked weekday-hour errors as CSV; a month without timestamps gets no file."""
    return write_error_csv(
        evaluation.compute_errors_by_segment(predictions),
        join(output, layout.SEGMENT_ERRORS),
        processed_months,
    )


def scan_error_reports(
    spark: SparkSession, output: str, months: Months = None
) -> tuple[DataFrame, DataFrame]:
    """Read the stored zone and segment error tables; a missing table is returned as an empty DataFrame."""
    return (
        scan_csv_report(
            spark, join(output, layout.ZONE_ERRORS), schemas.ZONE_ERRORS, months
        ),
        scan_csv_report(
            spark, join(output, layout.SEGMENT_ERRORS), schemas.SEGMENT_ERRORS, months
        ),
    )


def report_labelled_errors(
    spark: SparkSession, predictions_path: str, output: str, months: Months = None
) -> DataFrame:
    """Rank zones by error using the labels stored with the predictions, so no zone lookup is needed."""
    predictions = require_columns(
        scan_with_inferred_schema(spark, predictions_path, months),
        [MONTH, ZONE, "pickups", "pred"],
    )
    zone_errors = evaluation.compute_errors_by_labelled_zone(predictions)
    report_columns = [
        name for name in zone_errors.columns if name not in (MONTH, "mae_rank")
    ]
    section = ReportSection(
        "Largest errors",
        zone_errors.filter(f"mae_rank <= {evaluation.TOP_K_ZONES}"),
        report_columns,
        "mae_rank",
    )
    reports = render_monthly_reports("Forecast errors by labelled zone", [section])
    run_concurrently(
        spark,
        [
            lambda: write_error_csv(
                zone_errors, join(output, layout.LABELLED_ZONE_ERRORS), predictions
            ),
            lambda: write_markdown_reports(
                reports, join(output, layout.LABELLED_ERROR_REPORT), predictions
            ),
        ],
    )
    return zone_errors


def evaluate_scores(
    spark: SparkSession, scores_path: str, months: Months = None
) -> DataFrame:
    """Compute errors by zone for a score file, allowing alternative column names and duplicate hours."""
    return evaluation.compute_unkeyed_errors_by_zone(
        resolve_prediction_columns(
            scan_with_inferred_schema(spark, scores_path, months)
        )
    )


def load_score_batches(
    spark: SparkSession, scores_path: str, output: str, months: Months = None
) -> DataFrame:
    """Load external scores with parsed timestamps, rejecting an entire month if any timestamp is unparseable.

    Returns each month's validation results and loaded row count. Every month that is checked is
    overwritten, so a rejected month does not keep rows from an earlier load.
    """
    scores = scan_with_inferred_schema(spark, scores_path, months)
    validation_df = validate_score_batches(scores)
    validation_rows = validation_df.collect()
    accepted_months = [row[MONTH] for row in validation_rows if row["accepted"]]
    parsed_scores = coerce_timestamps(
        filter_months(scores, accepted_months), [HOUR], strict=True
    )
    stored_df = write_stage_table(
        parsed_scores,
        join(output, layout.EXTERNAL_SCORES),
        [row[MONTH] for row in validation_rows],
    )
    loaded_counts = stored_df.groupBy(MONTH).agg(*named(loaded_rows="count(*)"))
    return join_monthly_stats(
        small_table(spark, validation_rows, validation_df.schema),
        loaded_counts,
        how="left",
    ).fillna(0)


def _render_error_report(
    zone_errors: DataFrame, segment_errors: DataFrame
) -> DataFrame:
    zone_columns = (ZONE, "borough", "zone_name")
    overall_errors = zone_errors.groupBy(MONTH).agg(
        *named(n="sum(n)"), *pooled_mae_rmse_aggs()
    )
    sections = [
        ReportSection("All zones", overall_errors, ["n", "mae", "rmse"]),
        ReportSection(
            "Largest errors",
            zone_errors.filter(f"mae_rank <= {evaluation.TOP_K_ZONES}"),
            [*zone_columns, "n", "mae", "rmse", "avg_pickups", "p95_pickups"],
            rank="mae_rank",
        ),
        ReportSection(
            "Largest errors relative to demand",
            evaluation.get_top_zones_by_relative_error(zone_errors),
            [*zone_columns, "n", "mae", "avg_pickups", "mae_perc_of_avg"],
            rank="ratio_rank",
        ),
        ReportSection(
            "Hardest times of the week (day 0 is Monday)",
            segment_errors.filter(f"mae_rank <= {evaluation.TOP_K_SEGMENTS}"),
            ["day_of_week", "hour", "n", "mae", "rmse"],
            rank="mae_rank",
        ),
    ]
    return render_monthly_reports("Forecast errors", sections)
