"""Tests that sketch and bootstrap estimates stay within their error bounds."""

import numpy as np
import pytest

from curbcast.operators import sketches, uncertainty
from curbcast.queries import demand, diagnostics, tables
from curbcast.queries import shared_sql as sql
from tests.support import assert_same_rows, run_sql


def assert_near_quantile(estimate, values, quantile, rank_error):
    sorted_values = np.sort(values)
    ranks = np.flatnonzero(sorted_values == estimate) + 1
    assert (
        np.abs(ranks - quantile * len(sorted_values)).min()
        <= rank_error * len(sorted_values) + 1
    )


@pytest.fixture(scope="module")
def crowded_trips(spark):
    """Skewed trips with more zones than any sketch has counters.

    Zone 0 has a third of the trips, and some other zones have 0.03% to 0.2%.
    """
    zone_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN floor(pow(id % 30011, 2) / 1500000) ELSE id END"
    return spark.range(0, 300_000, 1, 16).selectExpr(
        "'2024-01' AS batch_month",
        f"{zone_expr} AS zone_id",
        "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 SECOND * id AS pickup_time",
        "pickup_time + INTERVAL 1 MILLISECOND * (1 + pmod(hash(id), 999999)) AS dropoff_time",
        "1 + id / 7 AS trip_distance",
    )


def test_zone_percentiles(spark, data_dir):
    pickups_by_zone = (
        run_sql(data_dir, "FROM pickup_history").to_pandas().groupby("zone_id").pickups
    )
    estimates = demand.approx_zone_percentiles(spark, data_dir).collect()
    assert {row.zone_id: row.n for row in estimates} == pickups_by_zone.size().to_dict()
    for zone_id, _, *values in estimates:
        for value, quantile in zip(values, (0.5, 0.95, 0.99), strict=True):
            assert_near_quantile(
                value, pickups_by_zone.get_group(zone_id), quantile, 0.01
            )


def test_trip_percentiles(spark, data_dir):
    query = f"""WITH {sql.NAMED_TRIPS_CTE} SELECT *, {sql.DURATION_MINUTES} AS duration, trip_distance AS distance
        FROM named_trips
        WHERE duration IS NOT NULL AND zone_id IS NOT NULL AND NOT isnan(trip_distance)"""
    trip_groups = (
        run_sql(data_dir, query).to_pandas().groupby(["batch_month", "zone_id"])
    )
    estimates = demand.approx_trip_percentiles(spark, data_dir).collect()
    assert {row[:2]: row.n for row in estimates} == trip_groups.size().to_dict()
    for row in estimates:
        for metric in ("duration", "distance"):
            for percentile in (50, 99):
                assert_near_quantile(
                    row[f"{metric}_p{percentile}"],
                    trip_groups.get_group(row[:2])[metric],
                    percentile / 100,
                    0.001,
                )


def test_trip_percentiles_for_skewed_zone_across_partitions(crowded_trips):
    skewed_zone = (
        sketches.estimate_trip_percentiles(crowded_trips).where("zone_id = 0").first()
    )
    distances = 1 + np.arange(0, 300_000, 3) / 7
    assert_near_quantile(skewed_zone.distance_p50, distances, 0.5, 0.001)
    assert_near_quantile(skewed_zone.distance_p99, distances, 0.99, 0.001)


def test_active_zone_hours(spark, data_dir):
    query = f"""WITH {sql.CLEAN_TRIPS_CTE} SELECT batch_month, count(*) AS clean_rows, count(DISTINCT zone_id) AS zones,
        count(DISTINCT (zone_id, datetime_hour)) AS zone_hours FROM clean GROUP BY ROLLUP (batch_month)"""
    exact = {row["batch_month"]: row for row in run_sql(data_dir, query).to_pylist()}
    estimates = demand.approx_active_zone_hours(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        assert row.level == ("month" if row.batch_month else "all")
        assert row.clean_rows == exact[row.batch_month]["clean_rows"]
        for metric in ("zones", "zone_hours"):
            assert row[metric] == pytest.approx(
                exact[row.batch_month][metric], rel=0.05, abs=2
            )


def test_activity_sketch_size_is_bounded(crowded_trips):
    summary = sketches.activity_sketches(crowded_trips).first()
    assert len(summary.zone_sketch) + len(summary.zone_hour_sketch) < 40_000


def assert_busiest_zones(trips_df):
    exact = {
        row[:2]: row[2]
        for row in trips_df.groupBy("batch_month", "zone_id").count().collect()
    }
    totals = dict(trips_df.groupBy("batch_month").count().collect())
    estimates = {
        row[:2]: row for row in sketches.estimate_busiest_zones(trips_df).collect()
    }
    assert {
        key for key, count in exact.items() if count >= 0.001 * totals[key[0]]
    } <= set(estimates)
    for key, row in estimates.items():
        assert row.month_pickups == totals[row.batch_month]
        assert (
            abs(row.est_pickups - exact[key])
            <= 0.0005 * row.month_pickups
            <= exact[key]
        )


def test_busiest_zones_with_more_zones_than_counters(crowded_trips):
    assert_busiest_zones(crowded_trips)


def test_busiest_zones(spark, data_dir):
    clean_df = spark.createDataFrame(
        run_sql(
            data_dir,
            f"WITH {sql.CLEAN_TRIPS_CTE} SELECT batch_month, zone_id FROM clean",
        )
    )
    trips_df = clean_df.selectExpr(
        "*",
        "TIMESTAMP_NTZ '2024-01-01' AS pickup_time",
        "pickup_time + INTERVAL 1 HOUR AS dropoff_time",
        "1D AS trip_distance",
    )
    assert_busiest_zones(trips_df)
    assert_same_rows(
        demand.approx_busiest_zones(spark, data_dir),
        sketches.estimate_busiest_zones(trips_df),
    )


def test_bootstrap_interval_matches_normal_approximation(spark, data_dir):
    query = f"""WITH {sql.SCORED_CTE} SELECT batch_month, count(*) AS n, avg(abs(pickups - pred)) AS mae,
        1.96 * stddev_pop(abs(pickups - pred)) / sqrt(n) AS half FROM scored GROUP BY batch_month"""
    exact = {row["batch_month"]: row for row in run_sql(data_dir, query).to_pylist()}
    intervals = diagnostics.bootstrap_mae_interval(spark, data_dir).collect()
    assert len(intervals) == len(exact)
    for row in intervals:
        n, mae, half_width = (
            exact[row.batch_month][name] for name in ("n", "mae", "half")
        )
        assert (row.n, row.mae) == (n, pytest.approx(mae))
        assert (row.mae_low, row.mae_high) == pytest.approx(
            (mae - half_width, mae + half_width), abs=0.35 * half_width
        )


def test_bootstrap_interval_is_independent_of_partitioning(spark, sample_dir):
    predictions_df = tables.predictions(spark, sample_dir)
    assert_same_rows(
        uncertainty.bootstrap_mae(predictions_df),
        uncertainty.bootstrap_mae(predictions_df.repartition(7)),
    )


def test_bootstrap_interval_has_zero_width_for_single_row(spark, odd_dir):
    single_row_df = tables.predictions(spark, odd_dir).where(
        "zone_id = 30 AND batch_month = '2024-03'"
    )
    assert uncertainty.bootstrap_mae(single_row_df).collect() == [
        ("2024-03", 1, 0.125, 0.125, 0.125)
    ]
