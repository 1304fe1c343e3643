"""Tests for the physical plan properties that determine whether jobs scale."""

import re

import pytest

from curbcast.operators import dashboard, evaluation
from curbcast.operators.baseline import baseline_forecast
from curbcast.operators.features import feature_table
from curbcast.queries import (
    baseline,
    demand,
    diagnostics,
    features,
    models,
    quality,
    tables,
)
from curbcast.sources.monthly import filter_months, write_stage_table
from tests.support import get_executed_plan, session_settings


def count_shuffles(df):
    return len(re.findall(r"(?<!Broadcast)Exchange ", get_executed_plan(df)))


@pytest.fixture(autouse=True)
def as_on_large_tables(spark):
    """Disable automatic broadcast joins to simulate large tables, and avoid truncating plan strings."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        yield


def test_predictions_are_shuffled_once_for_numbering_and_labelling(spark, sample_dir):
    labelled_df = dashboard.build_labelled_series(
        tables.predictions(spark, sample_dir), tables.zones(spark, sample_dir)
    )
    assert count_shuffles(labelled_df) == 2


def test_all_features_share_one_shuffle_and_one_sort(spark, sample_dir):
    features_df = feature_table(tables.load_pickup_history(spark, sample_dir))
    assert (
        count_shuffles(features_df),
        get_executed_plan(features_df).count("Sort ["),
    ) == (1, 1)


def test_baseline_fits_and_predicts_in_one_shuffle(spark, sample_dir):
    forecasts_df = baseline_forecast(tables.load_pickup_history(spark, sample_dir))
    assert (
        count_shuffles(forecasts_df),
        get_executed_plan(forecasts_df).count("Sort ["),
    ) == (1, 1)
    assert "Join" not in get_executed_plan(forecasts_df)


@pytest.mark.parametrize(
    "query",
    [
        baseline.seasonal_profile,
        demand.demand_spikes,
        diagnostics.forecast_bias_runs,
        diagnostics.forecast_skill_vs_naive,
        diagnostics.prediction_interval_coverage,
        diagnostics.worst_misses_per_zone,
        features.clock_hour_features,
        models.per_zone_autoregression,
        quality.lag_correlations,
        quality.series_gaps,
        quality.trip_rejection_reasons,
        quality.zone_outages,
    ],
)
def test_per_zone_queries_use_one_shuffle_and_no_python_udfs(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    assert count_shuffles(result_df) == 1
    assert re.search(
        r"Exchange hashpartitioning\([^)]*zone_id", get_executed_plan(result_df)
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_top_n_applies_partial_window_group_limit_before_shuffle(spark, sample_dir):
    errors_df = evaluation.compute_errors_by_zone(tables.predictions(spark, sample_dir))
    assert re.search(
        r"WindowGroupLimit .* 15, Partial",
        get_executed_plan(evaluation.get_top_zones_by_mae(errors_df)),
    )


def test_zone_filter_is_pushed_down_and_month_partitions_are_pruned(
    spark, sample_dir, output
):
    predictions_df = tables.predictions(spark, sample_dir)
    stored_df = write_stage_table(predictions_df, output, predictions_df)
    plan = get_executed_plan(
        dashboard.filter_zone_series(filter_months(stored_df, ["2023-05"]), 7)
    )
    assert "EqualTo(zone_id,7)" in plan
    assert re.search(r"PartitionFilters: \[[^]]*2023-05", plan)
