"""Tests that compare the lightweight models with NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest

from curbcast.functions.clock import hour_number
from curbcast.models.clusters import cluster_zones
from curbcast.models.day_ahead import day_ahead_forecast, fit_hourly_coefficients
from curbcast.operators.features import LAGS, ROLLING_WINDOW_SIZES
from curbcast.operators.months import filter_to_batch_month
from curbcast.queries import models, tables
from curbcast.queries import shared_sql as sql
from curbcast.sources import schemas
from tests.support import (
    JANUARY,
    to_pandas,
    assert_same_rows,
    at,
    run_sql,
    session_settings,
    collect_sorted_tuples,
)

IN_MONTH_SQL = f"WITH {sql.IN_MONTH_CTE} FROM in_month ORDER BY zone_id, datetime_hour"


def test_autoregression_matches_per_zone_ridge_regression(spark, data_dir):
    query = f"""WITH {sql.HOLDOUT_CTE}
        SELECT * FROM (SELECT *, {sql.build_history_columns("batch_month, zone_id")} FROM pickup_history)
        JOIN (SELECT batch_month, zone_id, datetime_hour, is_test FROM holdout)
            USING (batch_month, zone_id, datetime_hour)
        ORDER BY batch_month, zone_id, datetime_hour"""
    expected = []
    for _, zone_pdf in (
        run_sql(data_dir, query).to_pandas().groupby(["batch_month", "zone_id"])
    ):
        features = zone_pdf.assign(one=1.0)[
            ["one", "lag_1", "lag_2", "lag_24"]
        ].to_numpy()
        if not zone_pdf.is_test.all():
            design_matrix = np.vstack([features[~zone_pdf.is_test], np.eye(4)[1:]])
            weights = np.linalg.lstsq(
                design_matrix, np.r_[zone_pdf.pickups[~zone_pdf.is_test], 0, 0, 0]
            )[0]
            expected.extend(features[zone_pdf.is_test] @ weights)
    actual = [
        row[-1]
        for row in collect_sorted_tuples(
            models.per_zone_autoregression(spark, data_dir)
        )
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9)


def test_smoothing_matches_recurrence_across_arrow_batches(spark, data_dir):
    expected = []
    for zone_id, zone_pdf in (
        run_sql(data_dir, IN_MONTH_SQL).to_pandas().groupby("zone_id")
    ):
        hours = zone_pdf.datetime_hour.dt.hour.to_numpy()
        errors = np.zeros(len(zone_pdf))
        for i in range(1, len(zone_pdf)):
            pred = (
                zone_pdf.pickups.iloc[0]
                + 0.2 * errors.sum()
                + 0.1 * errors[hours == hours[i]].sum()
            )
            errors[i] = zone_pdf.pickups.iloc[i] - pred
            expected.append((zone_id, pred))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        actual = collect_sorted_tuples(
            models.seasonal_smoothing_forecast(spark, data_dir)
        )
    assert [row[0] for row in actual] == [zone_id for zone_id, _ in expected]
    np.testing.assert_allclose(
        [row[-1] for row in actual], [pred for _, pred in expected], atol=1e-8
    )


def test_clustering_has_low_inertia_and_assigns_nearest_centroid(spark, data_dir):
    history_pdf = run_sql(
        data_dir, f"SELECT *, {sql.HOUR_OF_WEEK} AS slot FROM pickup_history"
    ).to_pandas()
    history_pdf = history_pdf[
        history_pdf.groupby("zone_id").pickups.transform("size") >= 168
    ]
    totals = history_pdf.pivot_table("pickups", "zone_id", "slot", "sum", fill_value=0)
    profiles = totals.div(totals.sum(axis=1), axis=0)
    result = (
        to_pandas(models.zone_profile_clusters(spark, data_dir))
        .set_index("zone_id")
        .sort_index()
    )
    assert result.total_pickups.to_dict() == totals.sum(axis=1).to_dict()
    assert result.cluster_id.nunique() == min(4, len(profiles.drop_duplicates()))
    assert all(
        cluster_id == members.index.min()
        for cluster_id, members in result.groupby("cluster_id")
    )

    centroids = profiles.groupby(result.cluster_id).mean()
    distances = pd.DataFrame(
        {
            cluster_id: np.linalg.norm(profiles - centroid, axis=1)
            for cluster_id, centroid in centroids.iterrows()
        }
    )
    assert list(distances.idxmin(axis=1)) == list(result.cluster_id)
    np.testing.assert_allclose(result.distance, distances.min(axis=1), atol=1e-12)
    assert (result.distance**2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("shapes", [1, 2, 4])
def test_cluster_count_does_not_exceed_distinct_profiles(table, shapes):
    rows = [
        (JANUARY, zone_id, at(hour), (zone_id + 1) * (1 + (hour == zone_id % shapes)))
        for zone_id in range(8)
        for hour in range(168)
    ]
    ineligible_rows = [(JANUARY, 8, at(hour), 0) for hour in range(168)] + [
        (JANUARY, 9, at(hour), 1) for hour in range(167)
    ]
    result = collect_sorted_tuples(
        cluster_zones(table(rows + ineligible_rows, schemas.HOURLY_COUNTS)),
        "zone_id",
        "cluster_id",
        "distance",
    )
    assert result == [
        (zone_id, zone_id % shapes, pytest.approx(0)) for zone_id in range(8)
    ]


def test_day_ahead_forecast_covers_all_zones_and_beats_naive_forecast(
    spark, sample_dir
):
    history_pdf = run_sql(sample_dir, IN_MONTH_SQL).to_pandas()
    origin = history_pdf.datetime_hour.max() - pd.Timedelta(hours=24)
    counts = history_pdf.set_index(["zone_id", "datetime_hour"]).pickups
    zone_ids = sorted(set(history_pdf.zone_id[history_pdf.datetime_hour <= origin]))
    hours_by_step = {step: origin + pd.Timedelta(hours=step) for step in range(1, 25)}
    result = collect_sorted_tuples(
        models.recursive_day_ahead_forecast(spark, sample_dir)
    )
    assert [row[:4] for row in result] == [
        (zone_id, step, hour, counts.get((zone_id, hour), 0))
        for zone_id in zone_ids
        for step, hour in hours_by_step.items()
    ]
    assert all(0 <= row[4] < np.inf for row in result)
    naive_error = sum(abs(row[3] - counts.get((row[0], origin), 0)) for row in result)
    assert sum(abs(row[3] - row[4]) for row in result) < 0.6 * naive_error


def test_day_ahead_forecast_uses_previous_predictions_as_inputs(spark, odd_dir):
    counts_df = filter_to_batch_month(
        tables.load_pickup_history(spark, odd_dir)
    ).withColumn("hour_number", hour_number("datetime_hour"))
    counts_pdf = to_pandas(counts_df)
    first_hour = int(counts_pdf.hour_number.min())
    origin = int(counts_pdf.hour_number.max()) - 24
    coefficients = fit_hourly_coefficients(
        counts_df.where(f"hour_number <= {origin}"), first_hour, origin
    )
    expected = []
    for _, zone_pdf in counts_pdf.groupby("zone_id"):
        series = list(
            zone_pdf.set_index("hour_number").pickups.reindex(
                range(first_hour, origin + 1), fill_value=0
            )
        )
        for hour in range(origin + 1, origin + 25):
            features = [series[-k] for k in LAGS] + [
                np.mean(series[-k:]) for k in ROLLING_WINDOW_SIZES
            ]
            series.append(max(0, coefficients[hour % 168] @ features))
        expected += series[-24:]
    actual = [
        row[-1]
        for row in collect_sorted_tuples(
            models.recursive_day_ahead_forecast(spark, odd_dir)
        )
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-7)


def test_day_ahead_forecast_ignores_counts_after_origin(spark, odd_dir):
    history_df = tables.load_pickup_history(spark, odd_dir)
    perturbed_df = history_df.selectExpr(
        "* EXCEPT (pickups)",
        "if(datetime_hour >= '2024-03-31', 9999, pickups) AS pickups",
    )
    assert_same_rows(
        day_ahead_forecast(history_df).drop("pickups"),
        day_ahead_forecast(perturbed_df).drop("pickups"),
    )


@pytest.mark.parametrize(
    ("hours", "forecasts"), [(24, 0), (25, 24), (60, 24), (600, 24)]
)
def test_day_ahead_forecast_handles_short_and_constant_history(table, hours, forecasts):
    result = collect_sorted_tuples(
        day_ahead_forecast(
            table(
                [(JANUARY, 1, at(hour), 7) for hour in range(hours)],
                schemas.HOURLY_COUNTS,
            )
        ),
        "pred",
    )
    assert len(result) == forecasts
    assert np.isfinite(result).all()
    if hours >= 60:
        np.testing.assert_allclose(result, 7, rtol=1e-4)
