"""Test the boosted-tree model: holdout accuracy, persistence, feature importance and explanations."""

import math

import numpy as np
import pytest
from curbcast.execution import small_table
from curbcast.operators.features import feature_table
from curbcast.operators.splits import (
    split_last_days,
    get_train_test_sets,
    build_zone_codes,
)
from curbcast.plans.promotion import retrain_and_promote
from curbcast.queries import models, streams
from curbcast.queries import shared_sql as sql
from curbcast.sources import schemas
from tests.support import (
    JANUARY,
    to_pandas,
    assert_same_rows,
    at,
    get_data_dir,
    run_sql,
    session_settings,
    collect_sorted_tuples,
)

KEY_COLUMNS = ["batch_month", "zone_id", "datetime_hour"]
WEEK = np.timedelta64(7, "D")
SEASONAL_COUNTS = [
    (JANUARY, zone, at(hour), zone * (5 + hour % 24) + 10 * (hour % 168 >= 120))
    for zone in range(1, 5)
    for hour in range(28 * 24)
]


@pytest.fixture(scope="module")
def sides(spark):
    return get_train_test_sets(
        split_last_days(
            feature_table(small_table(spark, SEASONAL_COUNTS, schemas.HOURLY_COUNTS))
        )
    )


def get_rows_after_warmup(data_dir, counts_sql="FROM pickup_history"):
    """Return the rows after the warm-up period, with the naive (lag-1) forecast and train/test split flags."""
    pdf = run_sql(data_dir, counts_sql).to_pandas().sort_values(KEY_COLUMNS)
    zone_groups = pdf.groupby(["batch_month", "zone_id"])
    pdf = pdf.assign(naive=zone_groups.pickups.shift())[zone_groups.cumcount() >= 24]
    pdf["is_test"] = (
        pdf.datetime_hour
        >= pdf.groupby("batch_month").datetime_hour.transform("max") - WEEK
    )
    pdf["has_model"] = ~pdf.groupby("batch_month").is_test.transform("all")
    return pdf


def compute_model_and_naive_mae(forecasts_df, expected_pdf):
    """Assert that each expected row has exactly one finite forecast, then return the model and naive MAE."""
    joined_pdf = to_pandas(forecasts_df).merge(
        expected_pdf, on=[*KEY_COLUMNS, "pickups"], validate="one_to_one"
    )
    assert len(joined_pdf) == len(expected_pdf) == forecasts_df.count()
    assert np.isfinite(joined_pdf.pred).all()
    return (joined_pdf.pickups - joined_pdf.pred).abs().mean(), (
        joined_pdf.pickups - joined_pdf.naive
    ).abs().mean()


def test_holdout_forecasts_beat_naive_forecast(spark, sample_dir):
    forecasts_df = models.train_demand_model(spark, sample_dir)
    mae, naive_mae = compute_model_and_naive_mae(
        forecasts_df, get_rows_after_warmup(sample_dir).query("is_test")
    )
    assert mae < naive_mae


def test_next_hour_forecast_covers_every_known_zone(spark, odd_dir):
    statement = f"""WITH {sql.IN_MONTH_CTE}, ends AS (SELECT *, max(datetime_hour) OVER () AS latest FROM in_month)
        SELECT strftime(latest + INTERVAL 1 HOUR, '%Y-%m') AS batch_month, zone_id,
            latest + INTERVAL 1 HOUR AS datetime_hour,
            max(if(ends.datetime_hour = latest, pickups, 0)) AS last_pickups FROM ends GROUP BY zone_id, latest"""
    forecasts_df = models.next_hour_forecast(spark, odd_dir)
    expected = run_sql(odd_dir, statement)
    assert_same_rows(forecasts_df.drop("pred"), expected)
    assert np.isfinite(to_pandas(forecasts_df).pred).all()


def test_months_without_training_rows_get_no_forecasts(spark, odd_dir):
    compute_model_and_naive_mae(
        models.train_demand_model(spark, odd_dir),
        get_rows_after_warmup(odd_dir).query("is_test and has_model"),
    )
    scored_df = models.score_with_saved_model(spark, odd_dir)
    compute_model_and_naive_mae(
        scored_df, get_rows_after_warmup(odd_dir).query("batch_month == '2023-12'")
    )
    assert set(collect_sorted_tuples(scored_df, "model_month")) == {("2023-11",)}


def test_saved_models_beat_naive_forecast_in_following_month(spark, sample_dir):
    pdf = get_rows_after_warmup(sample_dir)
    later_months_pdf = pdf[pdf.batch_month > pdf.batch_month.min()]
    mae, naive_mae = compute_model_and_naive_mae(
        models.score_with_saved_model(spark, sample_dir), later_months_pdf
    )
    assert mae < naive_mae


def test_streaming_forecasts_beat_naive_forecast(spark, sample_dir):
    pdf = get_rows_after_warmup(sample_dir)
    latest_month_pdf = pdf[pdf.batch_month == pdf.batch_month.max()]
    mae, naive_mae = compute_model_and_naive_mae(
        streams.stream_model_scoring(spark, sample_dir), latest_month_pdf
    )
    assert mae < naive_mae


def test_monthly_run_beats_naive_forecast(spark, data_dir):
    test_pdf = get_rows_after_warmup(
        data_dir, f"WITH {sql.HOURLY_COUNTS_CTE} FROM hourly"
    ).query("is_test and has_model")
    pickups_by_zone = test_pdf.groupby(["batch_month", "zone_id"]).pickups
    metrics_pdf = (
        to_pandas(models.monthly_run_end_to_end(spark, data_dir))
        .set_index(KEY_COLUMNS[:2])
        .sort_index()
    )
    assert metrics_pdf.n.to_dict() == pickups_by_zone.size().to_dict()
    np.testing.assert_allclose(metrics_pdf.avg_pickups, pickups_by_zone.mean())
    np.testing.assert_allclose(metrics_pdf.p95_pickups, pickups_by_zone.quantile(0.95))
    assert (metrics_pdf.n * metrics_pdf.rmse**2).sum() < (
        (test_pdf.pickups - test_pdf.naive) ** 2
    ).sum()


def test_split_counts_sum_to_internal_node_count(spark, sample_dir):
    importance_pdf = to_pandas(models.feature_split_importance(spark, sample_dir))
    assert set(importance_pdf.batch_month) == set(
        get_rows_after_warmup(sample_dir).batch_month
    )
    for _, month_pdf in importance_pdf.groupby("batch_month"):
        assert set(month_pdf.leaves - month_pdf.trees) == {month_pdf.splits.sum()}
        assert (month_pdf.leaves <= 64 * month_pdf.trees).all()
        assert list(
            month_pdf.sort_values(
                ["splits", "feature"], ascending=[False, True]
            ).split_rank
        ) == list(range(1, 16))
        assert month_pdf.set_index("feature").splits["lag_1"] > 0


def test_model_baseline_and_naive_forecasts_are_evaluated_on_same_rows(spark, data_dir):
    pdf = get_rows_after_warmup(data_dir)
    pdf["slot"] = pdf.datetime_hour.dt.dayofweek * 24 + pdf.datetime_hour.dt.hour
    pdf["trained"] = pdf.pickups.mask(pdf.is_test)
    hour_of_week_mean, zone_mean = (
        pdf.groupby(keys).trained.transform("mean")
        for keys in ([*KEY_COLUMNS[:2], "slot"], KEY_COLUMNS[:2])
    )
    test_pdf = (
        pdf.assign(baseline=hour_of_week_mean.fillna(zone_mean))
        .query("is_test")
        .dropna(subset="baseline")
    )
    metrics_pdf = (
        to_pandas(models.model_vs_baseline(spark, data_dir))
        .set_index("batch_month")
        .sort_index()
    )
    assert metrics_pdf.n.to_dict() == test_pdf.groupby("batch_month").size().to_dict()
    for forecast_col in ("baseline", "naive"):
        error = test_pdf.pickups - test_pdf[forecast_col]
        np.testing.assert_allclose(
            metrics_pdf[f"{forecast_col}_mae"],
            error.abs().groupby(test_pdf.batch_month).mean(),
        )
        np.testing.assert_allclose(
            metrics_pdf[f"{forecast_col}_rmse"] ** 2,
            (error**2).groupby(test_pdf.batch_month).mean(),
        )
    assert (metrics_pdf.n * metrics_pdf.model_mae).sum() < (
        metrics_pdf.n * metrics_pdf.naive_mae
    ).sum()


def test_model_with_default_num_trees_beats_hour_of_week_baseline(spark):
    with session_settings(
        spark, {models.NUM_TREES_CONFIG_KEY: str(models.DEFAULT_NUM_TREES)}
    ):
        metrics_pdf = to_pandas(models.model_vs_baseline(spark, get_data_dir("sf0.1")))
    assert (metrics_pdf.model_mae < metrics_pdf.baseline_mae).all()


def test_full_feature_set_beats_naive_forecast(spark, data_dir):
    pdf = get_rows_after_warmup(data_dir)
    test_pdf = pdf[pdf.datetime_hour >= pdf.datetime_hour.max() - WEEK]
    results = {
        row.feature_set: row
        for row in models.feature_group_ablation(spark, data_dir).collect()
    }
    assert set(results) == {"calendar", "lags", "rolling", "all"}
    assert {(row.train_rows, row.test_rows) for row in results.values()} == {
        (len(pdf) - len(test_pdf), len(test_pdf))
    }
    assert (
        results["all"].mae
        < results["all"].naive_mae
        == pytest.approx((test_pdf.pickups - test_pdf.naive).abs().mean())
    )
