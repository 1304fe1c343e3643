"""Trip message parsing, deduplication, corrections and arrival delays.

A trip's latest message, ordered by ``received_at`` and then ``message_id``, holds the full trip
record. It is selected by aggregation rather than by sorting, so a trip with very many messages is
reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from curbcast.columns import HOUR, MONTH, ZONE
from curbcast.functions.clock import minutes_between, parse_time, trip_duration
from curbcast.functions.expressions import named
from curbcast.functions.missing import nan_to_null
from curbcast.operators.cleaning import is_clean, with_pickup_hour

TRIP_FIELDS = (MONTH, ZONE, "pickup_time", "dropoff_time", "trip_distance")
LATE_AFTER_MINUTES = 240


def parse_messages(feed: DataFrame) -> DataFrame:
    """Standardise column names and parse timestamps; unparseable timestamps and NaN become null."""
    return feed.select(
        "message_id",
        "trip_id",
        "received_at",
        MONTH,
        *named(
            zone_id="pulocationid",
            pickup_time=parse_time("tpep_pickup_datetime"),
            dropoff_time=parse_time("tpep_dropoff_datetime"),
            trip_distance=nan_to_null("trip_distance"),
        ),
    )


def deduplicate_and_validate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and add the trip duration and an ``is_clean`` flag."""
    validated_df = messages.distinct().withColumns(
        {"duration_min": trip_duration(), "is_clean": is_clean()}
    )
    return validated_df.selectExpr(
        "message_id",
        "trip_id",
        MONTH,
        ZONE,
        "pickup_time",
        "dropoff_time",
        "duration_min",
        "trip_distance",
        "is_clean",
    )


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return each trip's ``latest`` message as a struct sortable by recency, and its row count as ``versions``."""
    latest_message_sql = (
        f"max(struct(received_at, message_id, {', '.join(TRIP_FIELDS)}))"
    )
    return messages.groupBy("trip_id").agg(
        *named(latest=latest_message_sql, versions="count(*)")
    )


def current_trips(latest_messages: DataFrame) -> DataFrame:
    """Flatten the output of :func:`get_latest_messages` into one current record per trip."""
    return latest_messages.selectExpr("trip_id", "latest.*", "versions").drop(
        "received_at"
    )


def compute_message_delays(messages: DataFrame) -> DataFrame:
    """Compute minutes from the end of each message's pickup hour to its arrival, dropping null pickup times."""
    timestamped_df = with_pickup_hour(messages).filter(f"{HOUR} IS NOT NULL")
    delay = minutes_between(f"{HOUR} + INTERVAL 1 HOUR", "received_at")
    return timestamped_df.select("message_id", HOUR, delay.alias("delay_min"))


def aggregate_delay_stats(
    delays: DataFrame, late_after_minutes: float = LATE_AFTER_MINUTES
) -> DataFrame:
    """Compute the message count, late message count and maximum delay per pickup hour."""
    late_count_sql = f"count_if(delay_min > {float(late_after_minutes)}D)"
    return delays.groupBy(HOUR).agg(
        *named(
            messages="count(*)",
            late_messages=late_count_sql,
            max_delay_min="max(delay_min)",
        )
    )
