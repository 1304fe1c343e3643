"""Data quality rules that determine which trips count as demand."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull

from curbcast.columns import HOUR, MONTH, ZONE
from curbcast.functions.clock import floor_hour, trip_duration
from curbcast.functions.expressions import named

# Maps column names in the raw trip files to the names used downstream.
COLUMN_RENAMES = {
    "tpep_pickup_datetime": "pickup_time",
    "tpep_dropoff_datetime": "dropoff_time",
    "pulocationid": ZONE,
}

REJECTION_REASONS = ("incomplete", "too_short", "too_long", "bad_distance")

_COMPLETE_TRIP_PREDICATE = (
    "pickup_time IS NOT NULL AND dropoff_time IS NOT NULL AND zone_id IS NOT NULL"
)


@dataclass(frozen=True)
class TripLimits:
    """Exclusive bounds on a valid trip's duration and distance. Distance has no upper bound."""

    min_minutes: float = 0
    max_minutes: float = 240
    min_miles: float = 0


DEFAULT_LIMITS = TripLimits()


def standardise_trip_columns(raw_trips: DataFrame) -> DataFrame:
    """Rename the raw trip columns to ``pickup_time``, ``dropoff_time`` and ``zone_id``."""
    return raw_trips.withColumnsRenamed(COLUMN_RENAMES)


def drop_incomplete_trips(trips: DataFrame) -> DataFrame:
    """Drop trips with a null pickup time, dropoff time or zone."""
    return trips.filter(_COMPLETE_TRIP_PREDICATE)


def filter_duration(
    trips: DataFrame, min_minutes: float = 0, max_minutes: float = 240
) -> DataFrame:
    """Keep trips whose duration is strictly between ``min_minutes`` and ``max_minutes``."""
    return trips.filter(
        f"dropoff_time > {_pickup_offset_expr(min_minutes)} AND dropoff_time < {_pickup_offset_expr(max_minutes)}"
    )


def filter_distance(trips: DataFrame, min_miles: float = 0) -> DataFrame:
    """Keep trips longer than ``min_miles``. Trips with a null or NaN distance are dropped."""
    return trips.filter(_min_distance_predicate(min_miles))


def filter_valid_trips(
    trips: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Keep trips that pass every rule. Duplicates, unknown zones and dates outside the batch month are not removed."""
    complete_trips = drop_incomplete_trips(trips)
    return filter_duration(
        filter_distance(complete_trips, limits.min_miles),
        limits.min_minutes,
        limits.max_minutes,
    )


def rejection_reason(limits: TripLimits = DEFAULT_LIMITS) -> Column:
    """Return the first of ``REJECTION_REASONS`` that applies to a trip, or null if the trip is valid."""
    return expr(f"""CASE
            WHEN NOT ({_COMPLETE_TRIP_PREDICATE}) THEN 'incomplete'
            WHEN dropoff_time <= {_pickup_offset_expr(limits.min_minutes)} THEN 'too_short'
            WHEN dropoff_time >= {_pickup_offset_expr(limits.max_minutes)} THEN 'too_long'
            WHEN ({_min_distance_predicate(limits.min_miles)}) IS NOT TRUE THEN 'bad_distance'
        END""")


def is_clean(limits: TripLimits = DEFAULT_LIMITS) -> Column:
    """Return a non-null boolean column indicating whether a trip passes every rule."""
    return isnull(rejection_reason(limits))


def split_clean_trips(
    raw_trips: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> tuple[DataFrame, DataFrame]:
    """Split raw trips into valid rows, with duration and pickup hour, and rejected rows, with all columns and a reason."""
    trips = standardise_trip_columns(raw_trips)
    valid_trips = filter_valid_trips(trips, limits).select(
        MONTH,
        ZONE,
        *named(
            tpep_pickup_datetime="pickup_time", tpep_dropoff_datetime="dropoff_time"
        ),
        "trip_distance",
        *named(duration_min=trip_duration(), datetime_hour=floor_hour("pickup_time")),
    )
    rejected_trips = trips.withColumn("reason", rejection_reason(limits)).filter(
        "reason IS NOT NULL"
    )
    return valid_trips, rejected_trips.toDF(*raw_trips.columns, "reason")


def with_pickup_hour(trips: DataFrame) -> DataFrame:
    """Add ``datetime_hour``, the pickup time truncated to the hour."""
    return trips.withColumn(HOUR, floor_hour("pickup_time"))


def _pickup_offset_expr(minutes: float) -> str:
    return (
        f"pickup_time + INTERVAL {round(minutes * 60_000_000)} MICROSECONDS"
        if minutes
        else "pickup_time"
    )


def _min_distance_predicate(miles: float) -> str:
    return f"trip_distance > {float(miles)}D AND NOT isnan(trip_distance)"
