"""Batch ingestion queries for the trip feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.execution import create_scratch_dir
from curbcast.plans.feed import ingest_feed, load_corrections, merge_late_feed
from curbcast.plans.pickups import write_hourly_counts
from curbcast.queries import shared_sql as sql
from curbcast.queries import tables


def ingest_trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trip messages and load them into a typed table. Unparseable timestamps become null."""
    return ingest_feed(
        spark, tables.path(data_dir, "trip_feed"), create_scratch_dir(spark, "feed")
    )


TYPED_MESSAGES_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT message_id, trip_id, batch_month, zone_id, pickup_time, dropoff_time, {sql.DURATION_MINUTES} AS duration_min,
    trip_distance, {sql.IS_CLEAN} AS is_clean
FROM messages
"""


def apply_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in two chronological batches and return the latest version of each trip."""
    feed_path = tables.path(data_dir, "trip_feed")
    output_dir = create_scratch_dir(spark, "corrections")
    median_received_at = (
        tables.feed(spark, data_dir)
        .selectExpr("percentile_approx(received_at, 0.5, 100)")
        .first()[0]
    )
    load_corrections(spark, feed_path, output_dir, until=median_received_at)
    return load_corrections(spark, feed_path, output_dir, since=median_received_at)


CURRENT_TRIPS_SQL = f"""
WITH {sql.LATEST_MESSAGES_CTE}
SELECT trip_id, message_id, batch_month, zone_id, pickup_time, dropoff_time, trip_distance, versions FROM latest
"""


def merge_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly counts from the monthly files, then merge in late trips that appear only in the feed."""
    output_dir = create_scratch_dir(spark, "late-trips")
    write_hourly_counts(spark, tables.path(data_dir, "trips"), output_dir)
    return merge_late_feed(spark, tables.path(data_dir, "trip_feed"), output_dir).drop(
        "borough", "zone_name"
    )


MERGED_PICKUPS_SQL = f"""
WITH {sql.HOURLY_COUNTS_CTE}, {sql.FEED_HOURLY_CTE},
merged AS (
    SELECT batch_month, zone_id, datetime_hour, sum(pickups)::BIGINT AS pickups, sum(late)::BIGINT AS late_pickups
    FROM (SELECT *, 0 AS late FROM hourly UNION ALL SELECT *, pickups FROM feed_hourly) GROUP BY ALL)
SELECT *, CASE WHEN late_pickups = 0 THEN 'kept'
    WHEN late_pickups = pickups THEN 'inserted' ELSE 'updated' END AS outcome
FROM merged
"""
