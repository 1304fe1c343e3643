"""Date and time functions for TIMESTAMP_NTZ (wall-clock) values.

``date_trunc``, ``timestampdiff`` and ``date_format`` convert their input through the session time
zone, which shifts timestamps around DST transitions. These functions do not depend on that time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def parse_time(text: str) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' (space or T separator, up to six fractional digits), or return null if invalid."""
    return expr(
        f"CASE WHEN {text} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({text} AS TIMESTAMP_NTZ) END"
    )


def minutes_between(start: str, end: str) -> Column:
    """Return the signed difference from ``start`` to ``end`` in fractional minutes."""
    return expr(f"((({end}) - ({start})) DIV INTERVAL 1 MICROSECOND) / 6e7")


def trip_duration(pickup: str = "pickup_time", dropoff: str = "dropoff_time") -> Column:
    """Return the trip duration in minutes. Sub-second durations are not truncated to zero."""
    return minutes_between(pickup, dropoff)


def floor_hour(time: str) -> Column:
    """Truncate a timestamp to the hour. Spark allows this for only one time column per ``select``.

    A tumbling window uses integer arithmetic, which is several times faster than rebuilding the timestamp
    from calendar fields. ``window`` drops rows with null timestamps, so its input is coalesced to the epoch.
    """
    return expr(
        f"CASE WHEN {time} IS NOT NULL THEN window(coalesce({time}, {_EPOCH}), '1 hour').start END"
    )


def hour_of_day(time: str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return expr(f"hour({time})")


def day_of_week(time: str) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return expr(f"weekday({time})")


def is_weekend(time: str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return expr(f"int(weekday({time}) >= 5)")


def hour_of_week(time: str) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return expr(f"weekday({time}) * {HOURS_PER_DAY} + hour({time})")


def hour_number(time: str) -> Column:
    """Return the number of whole hours since 1970-01-01 00:00, so that consecutive hours differ by one."""
    return expr(f"bigint(unix_date(date({time}))) * {HOURS_PER_DAY} + hour({time})")


def hour_from_number(epoch_hours: str) -> Column:
    """Convert hours since the epoch to a timestamp. Inverse of :func:`hour_number`."""
    return expr(f"{_EPOCH} + INTERVAL 1 HOUR * ({epoch_hours})")


def week_start(time: str) -> Column:
    """Return the date of the Monday that starts the week."""
    return expr(f"date_sub(date({time}), weekday({time}))")


def calendar_month(time: str) -> Column:
    """Format a timestamp as 'YYYY-MM'."""
    return expr(f"substring_index(string(date({time})), '-', 2)")
