"""Incremental updates to hourly counts from incoming trip messages.

Each message assigns its trip to a ``cell``: a (batch month, zone, hour) key, or null if the trip is
invalid. Its ``stamp`` is the version that orders the trip's messages. A trip is counted in one
zone-hour at a time, so an update moves it from ``old_cell`` to ``cell``, and updates are aggregated
into count deltas.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from curbcast.columns import HOUR, ZONE_HOUR_KEYS
from curbcast.functions.expressions import literal, named
from curbcast.operators.cleaning import is_clean, with_pickup_hour
from curbcast.operators.skew import join_group_stats_salted

_VERSION_TYPE = "STRUCT<received_at: TIMESTAMP_NTZ, message_id: BIGINT>"
_ZONE_HOUR_TYPE = (
    "STRUCT<batch_month: STRING, zone_id: BIGINT, datetime_hour: TIMESTAMP_NTZ>"
)
_VERSIONED_TIME_TYPE = f"STRUCT<time: TIMESTAMP_NTZ, stamp: {_VERSION_TYPE}>"

# Output schemas of get_trip_updates, apply_on_time_updates and flag_late_arrivals, respectively.
TRIP_STATE_SCHEMA = f"trip_id BIGINT, stamp {_VERSION_TYPE}, cell {_ZONE_HOUR_TYPE}, old_cell {_ZONE_HOUR_TYPE}"
FREEZABLE_TRIP_STATE_SCHEMA = f"{TRIP_STATE_SCHEMA}, frozen_at {_VERSIONED_TIME_TYPE}"
CLASSIFIED_ARRIVALS_SCHEMA = f"{FREEZABLE_TRIP_STATE_SCHEMA}, old_stamp {_VERSION_TYPE}, arrived_at TIMESTAMP_NTZ, in_time BOOLEAN"

_IS_NEWER_VERSION = "before.stamp IS NULL OR stamp > before.stamp"


def assign_zone_hours(messages: DataFrame) -> DataFrame:
    """Return each parsed message's trip ID, version (``stamp``) and zone-hour (``cell``). Supports streaming."""
    return (
        with_pickup_hour(messages)
        .withColumn("is_clean", is_clean())
        .selectExpr(
            "trip_id",
            "struct(received_at, message_id) AS stamp",
            f"if(is_clean, struct({', '.join(ZONE_HOUR_KEYS)}), NULL) AS cell",
        )
    )


def get_trip_updates(arrivals: DataFrame, trip_state: DataFrame) -> DataFrame:
    """Return trips that are new or have a newer version in ``arrivals``, with their ``cell`` and ``old_cell``."""
    latest_arrivals = arrivals.groupBy("trip_id").agg(
        *named(stamp="max(stamp)", cell="max_by(cell, stamp)")
    )
    return (
        _join_trip_state(latest_arrivals, trip_state)
        .filter(_IS_NEWER_VERSION)
        .selectExpr("trip_id", "stamp", "cell", "before.cell AS old_cell")
    )


def compute_count_deltas(trip_updates: DataFrame) -> DataFrame:
    """Compute the net change in ``pickups`` per zone-hour as trips move from ``old_cell`` to ``cell``."""
    return (
        trip_updates.selectExpr("stack(2, cell, 1L, old_cell, -1L) AS (cell, change)")
        .filter("cell IS NOT NULL")
        .selectExpr("cell.*", "change")
        .groupBy(*ZONE_HOUR_KEYS)
        .agg(*named(pickups="sum(change)"))
        .filter("pickups != 0")
    )


def window_close_time_sql(hour_col: str, allowed_lateness_minutes: int) -> str:
    """Return SQL for the time at which an hourly window closes and its count becomes final."""
    return f"{hour_col} + INTERVAL {60 + allowed_lateness_minutes:d} MINUTES"


def flag_late_arrivals(
    arrivals: DataFrame,
    trip_state: DataFrame,
    feed_time: datetime | None,
    allowed_lateness_minutes: int,
) -> DataFrame:
    """Flag unseen messages as on time (``in_time``) or late, so closed windows are never modified.

    A message's arrival time is the later of ``received_at`` and ``feed_time``. A trip is frozen
    (``frozen_at``) once a window it was assigned to closes, or a message assigns it to a closed
    window. Messages from then on are late, so a trip is never double-counted.
    """
    arrival_sql = f"struct(greatest(stamp.received_at, {literal(feed_time)}) AS time, stamp) AS arrival"
    window_close_sql = f"struct({window_close_time_sql(f'cell.{HOUR}', allowed_lateness_minutes)} AS time, NULL AS stamp)"
    freeze_time_sql = f"if(cell IS NULL, NULL, greatest(arrival, {window_close_sql}))"
    messages = arrivals.distinct().selectExpr("*", arrival_sql)
    trip_freeze_times = messages.groupBy("trip_id").agg(
        *named(freezes_at=f"min({freeze_time_sql})")
    )
    return (
        join_group_stats_salted(
            messages,
            _join_trip_state(trip_freeze_times, trip_state).hint("merge"),
            ["trip_id"],
        )
        .filter(_IS_NEWER_VERSION)
        .selectExpr(
            *arrivals.columns,
            "before.cell AS old_cell",
            "least(before.frozen_at, freezes_at) AS frozen_at",
            "before.stamp AS old_stamp",
            "arrival.time AS arrived_at",
            "frozen_at IS NULL OR arrival < frozen_at AS in_time",
        )
    )


def apply_on_time_updates(flagged_arrivals: DataFrame) -> DataFrame:
    """Return each trip's new state from its latest on-time message, falling back to its previous state."""
    candidate_state_sql = (
        "if(in_time, struct(stamp, cell), struct(old_stamp AS stamp, old_cell AS cell))"
    )
    return (
        flagged_arrivals.groupBy("trip_id")
        .agg(
            *named(
                accepted=f"max({candidate_state_sql})",
                frozen_at="min(frozen_at)",
                old_cell="max(old_cell)",
            )
        )
        .selectExpr("trip_id", "accepted.*", "frozen_at", "old_cell")
    )


def _join_trip_state(trips: DataFrame, trip_state: DataFrame) -> DataFrame:
    """Left-join each trip's previous state as the ``before`` struct.

    Both sides have one row per trip in the batch, so a sort-merge join is used to avoid
    broadcasting either through the driver.
    """
    return trips.join(
        trip_state.selectExpr("trip_id", "struct(*) AS before").hint("merge"),
        "trip_id",
        "left",
    )
