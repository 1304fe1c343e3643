"""Tests that each query with reference SQL returns the same rows as running that SQL in DuckDB."""

import pytest

from curbcast.cli import get_named_queries
from curbcast.queries import (
    baseline,
    dashboard,
    demand,
    diagnostics,
    evaluation,
    features,
    feed,
    models,
    quality,
    streams,
    zones,
)
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    demand.build_pickups_table: demand.LABELLED_PICKUPS_SQL,
    demand.clean_trips: demand.CLEAN_TRIPS_SQL,
    demand.rerun_one_month: demand.RERUN_PICKUPS_SQL,
    demand.resume_monthly_backfill: demand.BACKFILL_SIZES_SQL,
    demand.dense_hourly_demand: demand.DENSE_GRID_SQL,
    demand.borough_demand_rollup: demand.BOROUGH_ROLLUP_SQL,
    demand.demand_spikes: demand.DEMAND_SPIKES_SQL,
    quality.profile_trips: quality.TRIP_PROFILE_SQL,
    quality.etl_summary: quality.ETL_SUMMARY_SQL,
    quality.trip_rejection_reasons: quality.REJECTION_REASONS_SQL,
    quality.duration_limit_sensitivity: quality.DURATION_LIMITS_SQL,
    quality.out_of_month_trips: quality.OUT_OF_MONTH_TRIPS_SQL,
    quality.duplicate_trip_impact: quality.DUPLICATE_IMPACT_SQL,
    quality.zone_lookup_coverage: quality.LOOKUP_COVERAGE_SQL,
    quality.series_gaps: quality.SERIES_GAPS_SQL,
    quality.zone_outages: quality.OUTAGES_SQL,
    quality.lag_correlations: quality.LAG_CORRELATIONS_SQL,
    features.build_feature_table: features.FEATURE_TABLE_SQL,
    features.append_continuous_features: features.CONTINUOUS_FEATURES_SQL,
    features.feature_retention: features.FEATURE_RETENTION_SQL,
    features.clock_hour_features: features.CLOCK_FEATURES_SQL,
    features.next_hour_features: features.NEXT_HOUR_FEATURES_SQL,
    features.holdout_split_summary: features.SPLIT_SUMMARY_SQL,
    features.encode_zone_categories: features.ZONE_CODES_SQL,
    features.model_input_drift: features.INPUT_DRIFT_SQL,
    baseline.baseline_forecast: baseline.BASELINE_FORECAST_SQL,
    baseline.seasonal_profile: baseline.SEASONAL_PROFILE_SQL,
    baseline.baseline_report: baseline.BASELINE_REPORT_SQL,
    baseline.trips_to_baseline_errors: baseline.BASELINE_ZONE_ERRORS_SQL,
    baseline.baseline_rolling_backtest: baseline.WEEKLY_BACKTEST_SQL,
    models.zone_hour_factor_model: models.FACTOR_MODEL_SQL,
    evaluation.evaluate_zone_errors: evaluation.RANKED_ZONE_ERRORS_SQL,
    evaluation.labelled_zone_error_report: evaluation.LABELLED_ZONE_ERRORS_SQL,
    evaluation.overall_error_metrics: evaluation.OVERALL_ERRORS_SQL,
    evaluation.errors_by_time_segment: evaluation.SEGMENT_ERRORS_SQL,
    evaluation.top_zones_by_mae: evaluation.TOP_ZONES_SQL,
    evaluation.top_zones_by_relative_error: evaluation.TOP_RELATIVE_ERRORS_SQL,
    evaluation.worst_time_segments: evaluation.WORST_SEGMENTS_SQL,
    evaluation.zone_error_display_table: evaluation.DISPLAY_TABLE_SQL,
    evaluation.evaluate_external_scores: evaluation.EXTERNAL_ZONE_ERRORS_SQL,
    evaluation.validate_score_batches: evaluation.SCORE_BATCHES_SQL,
    diagnostics.errors_by_area: diagnostics.AREA_ERRORS_SQL,
    diagnostics.errors_by_demand_tier: diagnostics.TIER_ERRORS_SQL,
    diagnostics.peak_hour_errors: diagnostics.PEAK_ERRORS_SQL,
    diagnostics.worst_misses_per_zone: diagnostics.WORST_MISSES_SQL,
    diagnostics.compare_two_models: diagnostics.MODEL_COMPARISON_SQL,
    diagnostics.forecast_skill_vs_naive: diagnostics.FORECAST_SKILL_SQL,
    diagnostics.zone_error_drift: diagnostics.ERROR_DRIFT_SQL,
    diagnostics.forecast_bias_runs: diagnostics.BIAS_RUNS_SQL,
    diagnostics.prediction_interval_coverage: diagnostics.INTERVAL_COVERAGE_SQL,
    dashboard.dashboard_dataset: dashboard.LABELLED_SERIES_SQL,
    dashboard.list_prediction_months: dashboard.PREDICTION_MONTHS_SQL,
    dashboard.zone_picker_options: dashboard.ZONE_OPTIONS_SQL,
    dashboard.dashboard_zone_view: dashboard.ZONE_CHART_SQL,
    dashboard.zone_kpis: dashboard.ZONE_KPIS_SQL,
    dashboard.dashboard_from_stored_run: dashboard.DASHBOARD_PAGE_SQL,
    zones.label_demand_as_of: zones.POINT_IN_TIME_LABELS_SQL,
    zones.load_zone_csv: zones.ZONE_LINES_SQL,
    zones.upsert_zone_lookup: zones.REVISED_DICTIONARY_SQL,
    zones.relabel_pickup_history: zones.LABEL_CHANGES_SQL,
    zones.distinct_zone_labels: zones.LABEL_VARIANTS_SQL,
    feed.ingest_trip_feed: feed.TYPED_MESSAGES_SQL,
    feed.apply_trip_corrections: feed.CURRENT_TRIPS_SQL,
    feed.merge_late_trips: feed.MERGED_PICKUPS_SQL,
    streams.stream_hourly_pickups: demand.LABELLED_PICKUPS_SQL,
    streams.stream_corrected_pickups: streams.CORRECTED_PICKUPS_SQL,
    streams.stream_late_arrivals: streams.LATE_ARRIVALS_SQL,
    streams.stream_lag_features: streams.LAG_FEATURES_SQL,
    streams.stream_baseline_scoring: streams.BASELINE_SCORES_SQL,
    streams.stream_error_monitor: streams.SLIDING_ERRORS_SQL,
    streams.stream_forecast_matching: streams.MATCHED_FORECASTS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(data_dir, SQL_BY_QUERY[query])
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize("query", get_named_queries().values())
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    expected = [("2024-01", 1, 0)] if query is dashboard.list_prediction_months else []
    assert query(spark, empty_dir).collect() == expected
