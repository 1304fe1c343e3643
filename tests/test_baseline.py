"""Tests for the two train/test split strategies and the hour-of-week baseline forecast."""

import pytest

from curbcast.operators import baseline, splits
from curbcast.sources import schemas
from tests.support import JANUARY, at, collect_sorted_tuples

SERIES = {
    1: [(0, 10), (1, 20), (2, 30), (3, 40), (168, 50), (169, 26)],
    2: [(0, 2), (1, 4), (2, 6), (3, 8), (168, 5)],
}
ROWS = [
    (JANUARY, zone_id, at(hour), pickups)
    for zone_id, points in SERIES.items()
    for hour, pickups in points
]


def test_split_can_divide_an_hour_and_forecast_falls_back_to_zone_mean(table):
    forecasts_df = baseline.baseline_forecast(
        table([*ROWS, (JANUARY, 2, at(172), 8)], schemas.HOURLY_COUNTS)
    )
    assert collect_sorted_tuples(forecasts_df, "zone_id", "datetime_hour", "pred") == [
        (1, at(169), 20),
        (2, at(168), 2),
        (2, at(172), 5),
    ]
    assert collect_sorted_tuples(
        baseline.baseline_top_zones(forecasts_df),
        "zone_id",
        "mae_rank",
        "mae",
        "overall_mae",
    ) == [
        (1, 1, 6, 4),
        (2, 2, 3, 4),
    ]


def test_zone_unseen_in_training_has_no_forecast_and_ranks_last(table):
    forecasts_df = baseline.baseline_forecast(
        table([*ROWS, (JANUARY, 0, at(172), 8)], schemas.HOURLY_COUNTS)
    )
    ranked_zones = collect_sorted_tuples(
        baseline.baseline_top_zones(forecasts_df),
        "zone_id",
        "mae_rank",
        "mae",
        "overall_mae",
    )
    assert ranked_zones[0] == (0, 3, None, 4.5)


@pytest.mark.parametrize(
    ("fraction", "train_rows"), [(0, 0), (0.29, 29), (0.755, 75), (1, 100)]
)
def test_train_set_contains_first_rows_ordered_by_hour_and_zone(
    table, fraction, train_rows
):
    rows = [(JANUARY, n % 40, at(n // 40), 1) for n in range(100)]
    train_df, test_df = splits.get_train_test_sets(
        splits.split_by_fraction(table(rows[::-1], schemas.HOURLY_COUNTS), fraction)
    )
    assert collect_sorted_tuples(train_df.drop("is_test")) == sorted(rows[:train_rows])
    assert collect_sorted_tuples(test_df.drop("is_test")) == sorted(rows[train_rows:])


def test_rejects_fraction_above_one(table):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.split_by_fraction(table(ROWS, schemas.HOURLY_COUNTS), 75)


def test_seven_day_holdout_spans_169_hours(table):
    split_df = splits.split_last_days(
        table([(JANUARY, 1, at(hour), 1) for hour in range(240)], schemas.HOURLY_COUNTS)
    )
    assert collect_sorted_tuples(splits.summarize_split(split_df)) == [
        (JANUARY, at(71), at(70), at(71), 71, 169)
    ]
