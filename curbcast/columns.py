"""Key column names shared by all tables.

``batch_month`` identifies a row's monthly source file and is never derived from the row's timestamp.
A *series* is the set of rows for one zone in one batch. It has at most one row per hour, so its size
is bounded regardless of trip volume, which makes it safe to partition window functions by series.
"""

MONTH = "batch_month"
ZONE = "zone_id"
HOUR = "datetime_hour"

SERIES_KEYS = (MONTH, ZONE)
ZONE_HOUR_KEYS = (MONTH, ZONE, HOUR)
ZONE_LABEL_COLUMNS = ("borough", "zone_name", "service_zone")
