"""Tests that compare scalar column functions with their plain Python equivalents."""

import math
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbcast.execution import small_table
from curbcast.functions import clock
from curbcast.functions.display import format_fixed_decimals, zone_label
from curbcast.functions.errors import relative_error
from curbcast.functions.missing import missing_label_to_null, nan_to_null
from tests.odd_tables import MALFORMED_TIMESTAMPS
from tests.support import NAN, session_settings

# DST transitions in New York: the first local time does not exist and the second is ambiguous.
SKIPPED = datetime(2024, 3, 10, 2, 30)
REPEATED = datetime(2023, 11, 5, 1, 30)


def values(spark, column, rows, schema):
    return [row[0] for row in small_table(spark, rows, schema).select(column).collect()]


def test_parse_time_parses_valid_timestamps_and_nulls_malformed(spark):
    valid = [
        "2024-03-10 02:30:00",
        "2024-02-29T23:59:59.5",
        "0001-01-01 00:00:00.000001",
    ]
    parsed = values(
        spark,
        clock.parse_time("text"),
        [(text,) for text in (*valid, *MALFORMED_TIMESTAMPS)],
        "text STRING",
    )
    assert parsed == [
        *map(datetime.fromisoformat, valid),
        *[None] * len(MALFORMED_TIMESTAMPS),
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(datetime(1600, 1, 1), datetime(9000, 1, 1)),
        min_size=30,
        max_size=30,
    )
)
def test_calendar_parts_are_independent_of_session_time_zone(spark, zone, timestamps):
    timestamps = [
        *timestamps,
        SKIPPED,
        REPEATED,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    functions = (
        clock.floor_hour,
        clock.hour_of_day,
        clock.day_of_week,
        clock.is_weekend,
        clock.hour_of_week,
    )
    columns = [
        function("time")
        for function in (*functions, clock.week_start, clock.calendar_month)
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        df = small_table(spark, [(ts,) for ts in timestamps], "time TIMESTAMP_NTZ")
        actual = (
            df.withColumn("n", clock.hour_number("time"))
            .select(*columns, clock.hour_from_number("n"))
            .collect()
        )
    for ts, parts in zip(timestamps, actual, strict=True):
        hour = ts.replace(minute=0, second=0, microsecond=0)
        weekday = ts.weekday()
        monday = ts.date() - timedelta(days=weekday)
        assert parts == (
            hour,
            ts.hour,
            weekday,
            weekday >= 5,
            weekday * 24 + ts.hour,
            monday,
            f"{ts:%Y-%m}",
            hour,
        )


def test_floor_hour_preserves_nulls(spark):
    assert values(spark, clock.floor_hour("time"), [(None,)], "time TIMESTAMP_NTZ") == [
        None
    ]


def test_duration_is_exact_signed_wall_clock_minutes(spark):
    trips = [
        (SKIPPED, SKIPPED + timedelta(seconds=seconds)) for seconds in (2400, 0.5, -90)
    ]
    minutes = values(
        spark,
        clock.trip_duration("a", "b"),
        [*trips, (SKIPPED, None)],
        "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ",
    )
    assert minutes == [40, 0.5 / 60, -1.5, None]


@pytest.mark.parametrize("decimals", [2, 3])
def test_format_fixed_decimals_matches_python_rounding_near_ties(spark, decimals):
    ties = [base + n / 2000 for base in (0, 1234, 10**7) for n in range(6000)]
    numbers = [
        value
        for tie in ties
        for value in (math.nextafter(tie, 0), tie, math.nextafter(tie, math.inf))
    ]
    numbers += [1e-300, 5e-5, -2.675, -0.0005, math.inf, -math.inf, NAN]
    formatted = values(
        spark,
        format_fixed_decimals("x", decimals),
        [(x,) for x in (*numbers, None)],
        "x DOUBLE",
    )
    assert formatted == [*(f"{x:.{decimals}f}" for x in numbers), None]


def test_zone_label_renders_nulls_as_nan(spark):
    rows = [(7, "Harbour", "Old Mill"), (8, None, None)]
    labels = values(
        spark, zone_label(), rows, "zone_id BIGINT, borough STRING, zone_name STRING"
    )
    assert labels == ["7 — Harbour — Old Mill", "8 — nan — nan"]


def test_relative_error_is_infinite_for_zero_demand(spark):
    rows = [(3.0, 12.0), (1.0, 0.0), (0.0, 0.0)]
    assert values(spark, relative_error(), rows, "mae DOUBLE, avg_pickups DOUBLE") == [
        0.25,
        math.inf,
        math.inf,
    ]


def test_missing_values_become_null(spark):
    labels = ["N/A", "", None, "n/a", " ", "Unknown"]
    assert (
        values(
            spark,
            missing_label_to_null("x"),
            [(label,) for label in labels],
            "x STRING",
        )
        == [None] * 3 + labels[3:]
    )
    assert values(spark, nan_to_null("x"), [(NAN,), (None,), (0.0,)], "x DOUBLE") == [
        None,
        None,
        0,
    ]
