"""Approximate aggregations using mergeable sketches whose size is bounded regardless of group size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from curbcast.columns import HOUR, MONTH, SERIES_KEYS, ZONE
from curbcast.functions.clock import trip_duration
from curbcast.functions.expressions import named
from curbcast.operators.cleaning import (
    drop_incomplete_trips,
    filter_valid_trips,
    with_pickup_hour,
)

# 2**14 registers take about 8 KB and give a standard error of 0.8%.
HLL_PRECISION = 14


def estimate_zone_percentiles(
    pickups: DataFrame, rank_error: float = 0.01
) -> DataFrame:
    """Estimate p50, p95 and p99 of hourly pickups per zone, accurate to ``rank_error * n`` ranks."""
    percentiles_sql = f"percentile_approx(pickups, array(0.5, 0.95, 0.99), {_rank_error_to_accuracy(rank_error)})"
    return (
        pickups.groupBy(ZONE)
        .agg(*named(n="count(*)", q=percentiles_sql))
        .selectExpr(
            ZONE,
            "n",
            "q[0] AS p50_pickups",
            "q[1] AS p95_pickups",
            "q[2] AS p99_pickups",
        )
    )


def estimate_trip_percentiles(trips: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50 and p99 of trip duration and distance per month and zone, before range filtering."""
    percentile_args = f"array(0.5, 0.99), {_rank_error_to_accuracy(rank_error)}"
    return (
        drop_incomplete_trips(trips)
        .filter("trip_distance IS NOT NULL AND NOT isnan(trip_distance)")
        .withColumn("minutes", trip_duration())
        .groupBy(*SERIES_KEYS)
        .agg(
            *named(
                n="count(*)",
                duration=f"percentile_approx(minutes, {percentile_args})",
                distance=f"percentile_approx(trip_distance, {percentile_args})",
            )
        )
        .selectExpr(
            *SERIES_KEYS,
            "n",
            "duration[0] AS duration_p50",
            "duration[1] AS duration_p99",
            "distance[0] AS distance_p50",
            "distance[1] AS distance_p99",
        )
    )


def activity_sketches(trips: DataFrame) -> DataFrame:
    """Return each month's valid trip count and HyperLogLog sketches of its zones and zone-hours."""
    return (
        with_pickup_hour(filter_valid_trips(trips))
        .groupBy(MONTH)
        .agg(
            *named(
                clean_rows="count(*)",
                zone_sketch=f"hll_sketch_agg({ZONE}, {HLL_PRECISION})",
                zone_hour_sketch=f"hll_sketch_agg(xxhash64({ZONE}, {HOUR}), {HLL_PRECISION})",
            )
        )
    )


def estimate_distinct_activity(sketches: DataFrame) -> DataFrame:
    """Estimate distinct zones and zone-hours, per month and overall, by merging the sketches."""
    return (
        sketches.rollup(MONTH)
        .agg(
            *named(
                level=f"if(grouping({MONTH}) = 1, 'all', 'month')",
                clean_rows="sum(clean_rows)",
                zones="hll_sketch_estimate(hll_union_agg(zone_sketch))",
                zone_hours="hll_sketch_estimate(hll_union_agg(zone_hour_sketch))",
            )
        )
        .selectExpr("level", MONTH, "clean_rows", "zones", "zone_hours")
    )


def estimate_busiest_zones(trips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every zone with at least ``min_share`` of its month's valid trips, and none below half that.

    A frequent-items sketch with ``m`` counters has an error below ``3 / m`` of the total. The sketch
    is sized for an error of ``min_share / 4``, and the threshold is midway between the two bounds.
    """
    num_counters = math.ceil(12 / min_share)
    num_candidates = math.ceil(2 / min_share)
    return (
        filter_valid_trips(trips)
        .groupBy(MONTH)
        .agg(
            *named(
                month_pickups="count(*)",
                busiest=f"approx_top_k({ZONE}, {num_candidates}, {num_counters})",
            )
        )
        .selectExpr(MONTH, f"inline(busiest) AS ({ZONE}, est_pickups)", "month_pickups")
        .filter(f"est_pickups >= {0.75 * min_share}D * month_pickups")
    )


def _rank_error_to_accuracy(rank_error: float) -> int:
    """Convert a rank error to Spark's accuracy parameter, with a margin for the error added by merging."""
    return math.ceil(4 / rank_error)
