"""Test the edge cases of each report against small hand-computed examples."""

import math
from datetime import date

import pytest

from curbcast.operators import diagnostics, quality
from curbcast.operators.baseline import weekly_backtest
from curbcast.operators.cleaning import standardise_trip_columns
from curbcast.operators.dashboard import compute_zone_kpis
from curbcast.operators.drift import compute_input_drift
from curbcast.operators.features import HISTORY_COLUMNS, feature_retention
from curbcast.operators.splits import split_by_fraction
from curbcast.operators.uncertainty import compute_interval_coverage
from curbcast.operators.zone_history import label_as_of, build_zone_versions
from curbcast.operators.zones import count_label_variants
from curbcast.sources import schemas
from tests.support import JANUARY, NAN, at, collect_sorted_tuples

FEBRUARY = "2024-02"
ZONES_SCHEMA = "zone_id BIGINT, borough STRING, zone_name STRING, service_zone STRING"


@pytest.fixture
def trips(table):
    """Return a factory that builds January batch trips from (zone, pickup hour, duration in minutes, fare) tuples."""

    def build_trips(*rows):
        raw_rows = [
            (at(hour), at(hour, minutes), zone, 1.0, JANUARY, fare)
            for zone, hour, minutes, fare in rows
        ]
        return standardise_trip_columns(
            table(raw_rows, f"{schemas.TRIPS}, fare_amount DOUBLE")
        )

    return build_trips


@pytest.fixture
def counts(table):
    """Return a factory that builds January hourly counts from (zone, hour, pickups) tuples."""
    return lambda rows: table(
        [(JANUARY, zone, at(hour), pickups) for zone, hour, pickups in rows],
        schemas.HOURLY_COUNTS,
    )


@pytest.fixture
def forecasts(table):
    """Return a factory that builds predictions from (zone, hour, pickups, forecast) tuples."""

    def build_forecasts(rows, month=JANUARY):
        rows = [
            (month, zone, at(hour), pickups, pred) for zone, hour, pickups, pred in rows
        ]
        return table(rows, f"{schemas.HOURLY_COUNTS}, pred DOUBLE")

    return build_forecasts


@pytest.fixture
def zones(table):
    return table(
        [(1, "South", "Quay", "Yellow"), (2, "South", "Hill", None)], ZONES_SCHEMA
    )


def test_duration_limit_is_exclusive(trips):
    trips_df = trips((1, 0, 29.9, 1), (1, 0, 30, 1), (1, 1, 30, 1), (1, 2, 60, 1))
    assert collect_sorted_tuples(
        quality.compare_duration_limits(trips_df, (30, 60))
    ) == [(JANUARY, 30, 1, 1), (JANUARY, 60, 3, 2)]


def test_null_and_nan_count_as_missing_but_not_as_duplicates_of_each_other(
    table, trips
):
    schema = "batch_month STRING, X DOUBLE, y STRING"
    raw_df = table(
        [(JANUARY, None, ""), (JANUARY, NAN, None), (JANUARY, 0, "a")], schema
    )
    assert collect_sorted_tuples(quality.profile_trips(raw_df)) == [
        (JANUARY, "x", 2, 3, 2),
        (JANUARY, "y", 2, 3, 1),
    ]
    rows = [(1, 0, 5, fare) for fare in (None, None, NAN, NAN, 1)] + [
        (2, 0, 5, None),
        (2, 0, 5, NAN),
    ]
    assert collect_sorted_tuples(quality.compute_duplicate_impact(trips(*rows))) == [
        (JANUARY, 1, at(0), 5, 3)
    ]


def test_out_of_month_trips_are_detected_with_no_boundary_tolerance(trips):
    out_of_month_df = quality.summarize_out_of_month_trips(
        trips(
            (1, -0.25, 30, 1),
            (1, -0.5, 5, 1),
            (2, -1, 5, 1),
            (1, 0, 5, 1),
            (1, 744, 5, 1),
        )
    )
    assert collect_sorted_tuples(out_of_month_df) == [
        (JANUARY, "2023-12", 3, 2, 2, at(-1), at(-0.25)),
        (JANUARY, FEBRUARY, 1, 1, 1, at(744), at(744)),
    ]


def test_series_gaps_counts_gaps_and_misaligned_rows(counts):
    counts_df = counts([(1, hour, 1) for hour in (-5, *range(26), 28, 33)])
    assert collect_sorted_tuples(quality.compute_series_gaps(counts_df)) == [
        (JANUARY, 1, 28, 28 / 744, 2, 4, 2)
    ]


def test_outage_detection_ignores_regular_closures_and_finds_injected_outage(counts):
    weekday_hours = [hour for hour in range(4 * 168) if hour % 168 < 120]
    rows = [(1, hour, 1) for hour in weekday_hours] + [
        (2, hour, 1) for hour in range(4 * 168) if 8 <= hour % 24 < 20
    ]
    rows += [(3, hour, 1) for hour in weekday_hours if not 200 <= hour < 208]
    assert collect_sorted_tuples(quality.detect_outages(counts(rows))) == [
        (JANUARY, 3, at(200), at(207), 8, pytest.approx(3 / 3.25))
    ]


def test_lag_correlation_flips_sign_for_alternating_series_and_is_null_for_constant_series(
    counts,
):
    counts_df = counts(
        [(1, hour, 1 + hour % 2) for hour in range(6)]
        + [(2, hour, 7) for hour in range(2)]
    )
    correlations = collect_sorted_tuples(
        quality.compute_lag_correlations(counts_df).drop("batch_month")
    )
    assert correlations == [
        (1, 1, 5, pytest.approx(-1)),
        (1, 2, 4, pytest.approx(1)),
        (2, 1, 1, None),
    ]


def test_feature_retention_at_warmup_and_first_week_boundaries(counts):
    counts_df = counts(
        [(length, hour, 1) for length in (24, 25, 168, 169) for hour in range(length)]
    )
    assert collect_sorted_tuples(feature_retention(counts_df)) == [
        (JANUARY, 386, 290, 290 / 386, 4, 3, 1)
    ]


def test_weekly_backtest_trains_on_earlier_weeks_only(counts):
    counts_df = counts([(1, 0, 2), (1, 167, 6), (1, 168, 5), (1, 169, 8), (2, 168, 9)])
    assert collect_sorted_tuples(weekly_backtest(counts_df)) == [
        (date(2024, 1, 1), 2, 0, 0, None, None),
        (date(2024, 1, 8), 3, 2, 1, 3.5, math.sqrt(12.5)),
    ]


def test_identical_rows_with_null_labels_count_as_duplicates(table):
    zones_df = table(
        [(1, "a", None, None), (1, "a", None, None), (1, "A", None, None)], ZONES_SCHEMA
    )
    assert collect_sorted_tuples(
        count_label_variants(zones_df), "borough", "copies", "variants"
    ) == [("A", 1, 2), ("a", 2, 2)]


def test_zone_kpis_and_area_errors_weight_scored_rows_equally(forecasts, zones):
    scored_df = forecasts(
        [(1, 0, 5, 6), (1, 1, 5, 4), (1, 2, 5, 6), (2, 0, 5, NAN), (3, 0, 5, 0)]
    )
    assert collect_sorted_tuples(compute_zone_kpis(scored_df).drop("batch_month")) == [
        (zone, 2, math.sqrt(7), error, error)
        for zone, error in ((1, 1), (2, None), (3, 5))
    ]
    assert collect_sorted_tuples(
        diagnostics.compute_errors_by_area(scored_df, zones),
        "dimension",
        "label",
        "zones",
        "n",
        "mae",
        "bias",
    ) == [
        ("all", None, 2, 4, 2, -1),
        ("borough", "South", 1, 3, 1, 1 / 3),
        ("borough", None, 1, 1, 5, -5),
        ("service_zone", "Yellow", 1, 3, 1, 1 / 3),
        ("service_zone", None, 1, 1, 5, -5),
    ]


def test_per_zone_prediction_interval_requires_nine_calibration_errors(forecasts):
    calibration_df = forecasts(
        [(8, n, 0, n) for n in range(1, 9)]
        + [(9, n, 0, n) for n in range(1, 10)]
        + [(7, 0, 0, 50)]
    )
    evaluation_df = forecasts(
        [(zone, n, 0, n) for zone in (8, 9) for n in (9, 10)], FEBRUARY
    )
    intervals = collect_sorted_tuples(
        compute_interval_coverage(calibration_df.union(evaluation_df))
    )
    assert intervals == [(FEBRUARY, 8, True, 50, 2, 1), (FEBRUARY, 9, False, 9, 2, 0.5)]


def test_demand_tiers_break_ties_by_zone_id(forecasts):
    tiers_df = diagnostics.compute_errors_by_demand_tier(
        forecasts([(3, 0, 0, 1), (2, 0, 4, 8), (1, 0, 4, 6)])
    )
    assert collect_sorted_tuples(tiers_df, "tier", "mae", "mae_perc_of_avg") == [
        (1, 1, math.inf),
        (4, 2, 0.5),
        (7, 4, 1),
    ]


def test_hours_tied_for_maximum_of_twenty_are_not_peaks(forecasts):
    rows = [(1, hour, hour, hour + 1) for hour in range(20)]
    rows += [(2, 120 + hour, min(hour, 18), min(hour, 18) + 4) for hour in range(20)]
    groups = collect_sorted_tuples(
        diagnostics.compute_peak_hour_errors(forecasts(rows)),
        "is_weekend",
        "is_peak",
        "n",
        "error_share",
    )
    assert groups == [(0, 0, 19, 0.19), (0, 1, 1, 0.01), (1, 0, 20, 0.8)]


def test_largest_errors_break_ties_by_timestamp(forecasts):
    scored_df = forecasts(
        [(1, 3, 5, 7), (1, 2, 5, 3), (1, 1, 5, 7), (1, 9, 5, 0), (1, 0, 5, NAN)]
    )
    largest_errors_df = diagnostics.get_largest_errors(scored_df)
    assert collect_sorted_tuples(
        largest_errors_df, "miss_rank", "datetime_hour", "sq_err"
    ) == [(1, at(9), 25), (2, at(1), 4), (3, at(2), 4)]


def test_external_forecasts_are_averaged_per_hour_and_ties_are_not_wins(forecasts):
    model_df = forecasts([(1, 0, 5, 7), (1, 1, 5, 7), (1, 2, 5, 99)])
    external_df = forecasts(
        [(1, 0, 0, 0), (1, 0, 0, 10), (1, 1, 0, 3)]
    ).withColumnRenamed("pred", "y_pred")
    assert collect_sorted_tuples(
        diagnostics.compare_forecasts(model_df, external_df)
    ) == [(JANUARY, 1, 2, 2, 1, 1)]


def test_naive_forecast_uses_pickups_from_unscored_hours(forecasts):
    scored_df = forecasts(
        [(1, 0, 1, 1), (1, 1, 3, None), (1, 5, 7, 6), (2, 0, 4, 4), (2, 1, 4, 5)]
    )
    assert collect_sorted_tuples(diagnostics.compute_skill_vs_naive(scored_df)) == [
        (JANUARY, 1, 1, 1, 4, 0.25),
        (JANUARY, 2, 1, 1, 0, None),
    ]


def test_error_drift_skips_months_without_scores(forecasts):
    scored_df = forecasts([(1, 0, 4, 6)]).union(forecasts([(1, 0, 4, None)], FEBRUARY))
    drift_df = diagnostics.compute_error_drift(
        scored_df.union(forecasts([(1, 0, 9, 6)], "2024-03"))
    )
    assert collect_sorted_tuples(drift_df) == [
        (JANUARY, 1, 2, 4, None, None, None, None),
        ("2024-03", 1, 3, 9, JANUARY, 2, 4, 1.5),
    ]


def test_bias_run_requires_six_consecutive_hours_of_nonzero_error(forecasts):
    rows = [(1, hour, 5, 3) for hour in range(6)] + [
        (2, hour, 5, 6) for hour in (0, 1, 2, 3, 4, 6)
    ]
    rows += [(3, hour, 5, 5 if hour == 5 else 6) for hour in range(11)]
    assert collect_sorted_tuples(diagnostics.find_bias_runs(forecasts(rows))) == [
        (JANUARY, 1, at(0), at(5), "under", 6, 12)
    ]


def test_input_drift_compares_all_rows_with_previous_month_training_rows(table):
    values_by_split = {
        ("a", False): (1, 2, 3, 4),
        ("a", True): (99,),
        ("b", False): (3, 4, None),
        ("b", True): (5, 6),
    }
    rows = [
        (*split_key, value)
        for split_key, values in (values_by_split | {("c", True): (4, 3, 3, 4)}).items()
        for value in values
    ]
    null_feature_exprs = (f"double(NULL) AS {name}" for name in HISTORY_COLUMNS[1:])
    split_df = table(
        rows, "batch_month STRING, is_test BOOLEAN, lag_1 DOUBLE"
    ).selectExpr("*", *null_feature_exprs)
    assert collect_sorted_tuples(
        compute_input_drift(split_df, "abc").filter("feature IN ('lag_1', 'lag_2')")
    ) == [
        ("b", "lag_1", "a", 4, 5, 0, 1, 2.5, 4.5, 0.5),
        ("b", "lag_2", "a", 4, 5, 4, 5, None, None, None),
        ("c", "lag_1", "b", 3, 4, 1, 0, 3.5, 3.5, 0),
        ("c", "lag_2", "b", 3, 4, 3, 4, None, None, None),
    ]


def test_as_of_join_uses_zone_version_valid_at_start_of_hour(table, counts, zones):
    revisions = [
        (1, 1, at(1)),
        (3, 1, at(2, 10)),
        (4, 1, at(2, 20)),
        (2, 1, at(2, 20)),
        (5, 3, at(0, 0, 1)),
    ]
    rows = [
        (zone, None, f"v{revision_id}", None, revision_id, published_at)
        for revision_id, zone, published_at in revisions
    ]
    versions_df = build_zone_versions(
        zones,
        table(rows, f"{ZONES_SCHEMA}, revision_id BIGINT, published_at TIMESTAMP_NTZ"),
    )
    labelled_df = label_as_of(
        counts([(1, 0, 1), (1, 1, 1), (1, 3, 1), (3, 0, 1)]), versions_df
    )
    assert collect_sorted_tuples(
        labelled_df, "zone_id", "zone_name", "source", "valid_from", "valid_to"
    ) == [
        (1, "Quay", "lookup", None, at(1)),
        (1, "v1", "revision", at(1), at(2, 10)),
        (1, "v4", "revision", at(2, 20), None),
        (3, None, "none", None, None),
    ]


def test_training_fraction_is_not_rounded(counts):
    split_df = split_by_fraction(
        counts([(1, hour, 1) for hour in range(4)]), 0.74999999
    )
    assert collect_sorted_tuples(split_df, "is_test") == [
        (False,),
        (False,),
        (True,),
        (True,),
    ]
