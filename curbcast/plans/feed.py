"""Batch ingestion jobs for the trip feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from curbcast.functions.expressions import literal
from curbcast.operators.demand import (
    add_late_pickups,
    enrich_pickups,
    hourly_pickups,
    merge_outcomes,
)
from curbcast.operators.feed import (
    deduplicate_and_validate_messages,
    current_trips,
    get_latest_messages,
    parse_messages,
)
from curbcast.operators.zones import normalize_zone_lookup
from curbcast.plans import layout
from curbcast.sources import schemas
from curbcast.sources.files import join
from curbcast.sources.inputs import scan_trip_feed, scan_zone_lookup
from curbcast.sources.monthly import (
    Months,
    collect_months,
    filter_months,
    recover_stage_table,
    rewrite_stage_table,
    scan_stage_table,
    write_stage_table,
)
from curbcast.sources.upserts import MERGE_MAX, MERGE_SUM, UpsertTable

_MESSAGE_SCHEMA = (
    "received_at TIMESTAMP_NTZ, message_id BIGINT, batch_month STRING, zone_id BIGINT, "
    "pickup_time TIMESTAMP_NTZ, dropoff_time TIMESTAMP_NTZ, trip_distance DOUBLE"
)


def ingest_feed(
    spark: SparkSession, feed_path: str, output: str, months: Months = None
) -> DataFrame:
    """Parse, deduplicate and write trip messages. Invalid timestamps become null instead of failing the job."""
    feed = scan_trip_feed(spark, feed_path, months)
    return write_stage_table(
        deduplicate_and_validate_messages(parse_messages(feed)),
        join(output, layout.FEED_MESSAGES),
        feed,
    )


def load_corrections(
    spark: SparkSession,
    feed_path: str,
    output: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Upsert messages received in ``[since, until)`` into the current trips table.

    New messages are appended to a log, and pending log versions are then applied to the trips table
    in order. Loads are idempotent, so they can overlap, run out of order or be retried after a failure.
    """
    messages = parse_messages(scan_trip_feed(spark, feed_path))
    if since:
        messages = messages.filter(f"received_at >= {literal(since)}")
    if until:
        messages = messages.filter(f"received_at < {literal(until)}")
    log = UpsertTable(
        spark,
        join(output, layout.MESSAGE_LOG),
        f"trip_id BIGINT, {_MESSAGE_SCHEMA}",
        order=["message_id"],
    )
    log.upsert(
        messages.distinct().join(
            log.read(matching=messages.select("message_id")), "message_id", "left_anti"
        )
    )

    schema = f"trip_id BIGINT, latest STRUCT<{_MESSAGE_SCHEMA}>, versions BIGINT"
    merge_rules = {"latest": MERGE_MAX, "versions": MERGE_SUM}
    trips_table = UpsertTable(
        spark, join(output, layout.CURRENT_TRIPS), schema, ["trip_id"], merge_rules
    )
    for version in range(trips_table.next_version(), log.next_version()):
        trips_table.upsert(get_latest_messages(log.changes(version)), version)
    return current_trips(trips_table.read())


def merge_late_feed(
    spark: SparkSession, feed_path: str, output: str, lookup_path: str | None = None
) -> DataFrame:
    """Merge late-arriving trips from the feed into the pickups table and return the full table.

    ``feed_path`` must contain the full message history, so that a later merge can also retract the
    counts of corrected trips. Only months present in the feed are rewritten. Their zone labels are
    refreshed if ``lookup_path`` is given and preserved otherwise.
    """
    feed = scan_trip_feed(spark, feed_path)
    path = join(output, layout.PICKUPS)
    schema = f"{schemas.PICKUPS}, late_pickups BIGINT"
    months = collect_months(feed)
    recover_stage_table(spark, path)
    existing = filter_months(scan_stage_table(spark, path, schema), months)
    merged = add_late_pickups(
        existing,
        hourly_pickups(current_trips(get_latest_messages(parse_messages(feed)))),
    )
    if lookup_path:
        zones = normalize_zone_lookup(scan_zone_lookup(spark, lookup_path))
        merged = enrich_pickups(merged.drop("borough", "zone_name"), zones)
    rewrite_stage_table(merged, path, months)
    return merge_outcomes(scan_stage_table(spark, path, schema))
