"""Jobs that clean trips and aggregate them into pickup counts per zone and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.columns import HOUR, SERIES_KEYS
from curbcast.execution import checkpoint, run_concurrently
from curbcast.functions.expressions import named
from curbcast.operators.cleaning import (
    DEFAULT_LIMITS,
    TripLimits,
    split_clean_trips,
    standardise_trip_columns,
)
from curbcast.operators.demand import enrich_pickups, hourly_pickups
from curbcast.operators.quality import etl_summary
from curbcast.operators.sketches import estimate_distinct_activity, activity_sketches
from curbcast.operators.zones import normalize_zone_lookup
from curbcast.plans import layout
from curbcast.sources.files import exists, join
from curbcast.sources.inputs import (
    scan_with_inferred_schema,
    scan_pickups,
    scan_trips,
    scan_zone_lookup,
)
from curbcast.sources.monthly import (
    Months,
    collect_months,
    filter_months,
    scan_stage_table,
    write_stage_table,
)
from curbcast.sources.reports import write_csv_report


def build_pickups(
    spark: SparkSession,
    trips_path: str,
    lookup_path: str,
    output: str,
    months: Months = None,
    limits: TripLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Count valid trips per zone and hour, join zone labels, and write the result with a monthly ETL summary."""
    trips = standardise_trip_columns(scan_trips(spark, trips_path, months))
    zones = normalize_zone_lookup(scan_zone_lookup(spark, lookup_path))
    enriched = enrich_pickups(hourly_pickups(trips, limits), zones)
    path = join(output, layout.PICKUPS)
    # Only reruns need to collect the months, to clear partitions that no longer have any rows.
    target_months = months or (collect_months(trips) if exists(spark, path) else trips)
    pickups = write_stage_table(enriched, path, target_months)
    write_csv_report(
        etl_summary(trips, pickups), join(output, layout.ETL_SUMMARY), target_months
    )
    return pickups


def join_labels_with_fallback(
    counts: DataFrame, output: str, months: Months, lookup_path: str | None = None
) -> DataFrame:
    """Join zone labels from the lookup if given, otherwise from any existing partitions being overwritten."""
    spark = counts.sparkSession
    path = join(output, layout.PICKUPS)
    if lookup_path:
        return enrich_pickups(
            counts, normalize_zone_lookup(scan_zone_lookup(spark, lookup_path))
        )
    if not exists(spark, path):
        return counts
    latest_label_exprs = named(
        **{label: f"max_by({label}, {HOUR})" for label in ("borough", "zone_name")}
    )
    existing = filter_months(scan_pickups(spark, path), months).dropna(
        "all", subset=["borough", "zone_name"]
    )
    return counts.join(
        checkpoint(existing.groupBy(*SERIES_KEYS).agg(*latest_label_exprs)),
        list(SERIES_KEYS),
        "left",
    )


def write_hourly_counts(
    spark: SparkSession,
    trips_path: str,
    output: str,
    months: Months = None,
    limits: TripLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Write the pickups table without an ETL summary or a zone lookup, preserving existing labels."""
    trips = standardise_trip_columns(scan_trips(spark, trips_path, months))
    counts = join_labels_with_fallback(hourly_pickups(trips, limits), output, months)
    return write_stage_table(counts, join(output, layout.PICKUPS), months or trips)


def store_clean_trips(
    spark: SparkSession,
    trips_path: str,
    output: str,
    months: Months = None,
    limits: TripLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Write valid trips, and quarantine invalid ones with all their columns and a rejection reason."""
    raw = scan_with_inferred_schema(spark, trips_path, months)
    clean, rejected = split_clean_trips(raw, limits)
    stored, _ = run_concurrently(
        spark,
        [
            lambda: write_stage_table(clean, join(output, layout.CLEAN_TRIPS), raw),
            lambda: write_stage_table(
                rejected, join(output, layout.REJECTED_TRIPS), raw
            ),
        ],
    )
    return stored


def summarize_activity(
    spark: SparkSession, trips_path: str, output: str, months: Months = None
) -> DataFrame:
    """Write a compact sketch per processed month, and estimate distinct counts from all stored sketches."""
    trips = standardise_trip_columns(scan_trips(spark, trips_path, months))
    path = join(output, layout.ACTIVITY_SKETCHES)
    sketches = write_stage_table(activity_sketches(trips), path, trips)
    return estimate_distinct_activity(scan_stage_table(spark, path, sketches.schema))
