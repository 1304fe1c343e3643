"""Tests for the trip cleaning rules."""

from collections import Counter

import pytest

from curbcast.operators.cleaning import (
    TripLimits,
    is_clean,
    split_clean_trips,
    standardise_trip_columns,
    filter_valid_trips,
)
from curbcast.sources import schemas
from tests.support import JANUARY, NAN, at, collect_sorted_tuples

VALID_TRIPS = [
    (at(10, 5), at(10, 20), 1, 1.5),
    (at(10, 59, 59), at(11, 30), 1, 2.0),
    (at(11), at(11, 0, 0.5), 1, 0.1),
    (at(11), at(14, 59, 59), 1, 1.0),
    (at(0, -10), at(0, 5), 2, 3.0),
    (at(12), at(12, 10), 999, 1.0),
    (at(12), at(12, 10), 999, 1.0),
]
REJECTED_TRIPS = [
    (at(11), at(11), 1, 1.0, "too_short"),
    (at(11), at(10, 50), 1, -1.0, "too_short"),
    (at(11), at(15), 1, 1.0, "too_long"),
    (at(12), at(12, 10), 1, 0.0, "bad_distance"),
    (at(12), at(12, 11), 1, NAN, "bad_distance"),
    (at(12), at(12, 12), 1, None, "bad_distance"),
    (None, at(12, 10), 1, 1.0, "incomplete"),
    (at(12), None, 1, 1.0, "incomplete"),
    (at(12), at(12), None, 1.0, "incomplete"),
]


@pytest.fixture
def raw(table):
    return table(
        [(*trip[:4], JANUARY) for trip in VALID_TRIPS + REJECTED_TRIPS], schemas.TRIPS
    )


def test_splits_all_input_rows_into_clean_and_rejected(raw):
    clean_df, rejected_df = split_clean_trips(raw)
    timestamp_cols = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
    assert collect_sorted_tuples(
        clean_df, *timestamp_cols, "zone_id", "trip_distance"
    ) == sorted(VALID_TRIPS)
    assert rejected_df.columns == [*raw.columns, "reason"]
    assert Counter(
        collect_sorted_tuples(rejected_df, *timestamp_cols, "reason")
    ) == Counter((*row[:2], row[4]) for row in REJECTED_TRIPS)


@pytest.mark.parametrize(
    ("limits", "kept"),
    [
        (TripLimits(), 7),
        (TripLimits(max_minutes=15), 3),
        (TripLimits(min_minutes=10), 4),
        (TripLimits(min_miles=1.5), 2),
    ],
)
def test_filter_and_predicate_apply_same_exclusive_bounds(raw, limits, kept):
    trips_df = standardise_trip_columns(raw)
    assert filter_valid_trips(trips_df, limits).count() == kept
    assert collect_sorted_tuples(
        trips_df.filter(is_clean(limits))
    ) == collect_sorted_tuples(filter_valid_trips(trips_df, limits))
