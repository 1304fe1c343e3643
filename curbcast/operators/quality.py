"""Data quality profiling for trip files, hourly series and the impact of cleaning rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from curbcast.columns import HOUR, MONTH, SERIES_KEYS, ZONE, ZONE_HOUR_KEYS
from curbcast.functions.clock import (
    HOURS_PER_WEEK,
    calendar_month,
    hour_number,
    trip_duration,
)
from curbcast.functions.expressions import named, quoted
from curbcast.operators.cleaning import (
    REJECTION_REASONS,
    TripLimits,
    is_clean,
    rejection_reason,
    filter_valid_trips,
    with_pickup_hour,
)
from curbcast.operators.features import LAGS, add_lag_features, series_window_sql
from curbcast.operators.months import filter_to_batch_month

DURATION_LIMITS = (30, 60, 120, 240, 480, 1440)
NEGLIGIBLE_CORRELATION = 1e-9

# Pseudocount added to an hour's empty weeks, so a few busy weeks do not give an empty one zero probability.
EMPTY_WEEKS_PRIOR = 0.25


def profile_trips(raw_trips: DataFrame) -> DataFrame:
    """Count null or NaN values per month and column, alongside the file's row and column counts."""
    column_types = {
        col_name: dtype for col_name, dtype in raw_trips.dtypes if col_name != MONTH
    }
    missing_counts_sql = ", ".join(
        (
            f"count_if({quoted(col_name)} IS NULL OR isnan({quoted(col_name)}))"
            if dtype in ("float", "double")
            else f"count_if({quoted(col_name)} IS NULL)"
        )
        for col_name, dtype in column_types.items()
    )
    return (
        raw_trips.groupBy(MONTH)
        .agg(*named(row_count="count(*)", missing=f"array({missing_counts_sql})"))
        .withColumn("names", lit([col_name.lower() for col_name in column_types]))
        .selectExpr(
            MONTH,
            "row_count",
            "inline(arrays_zip(names, missing)) AS (column_name, missing_rows)",
        )
        .selectExpr(
            MONTH,
            "column_name",
            f"{len(column_types)} AS column_count",
            "row_count",
            "missing_rows",
        )
    )


def etl_summary(trips: DataFrame, hourly_counts: DataFrame | None = None) -> DataFrame:
    """Count raw rows, clean rows, zone-hours and zones per month in a single scan of ``trips``.

    If precomputed ``hourly_counts`` are provided, the scan reads only the month column.
    """
    if hourly_counts is None:
        zone_hour_cols = [
            when(is_clean(), col(col_name)).alias(col_name) for col_name in (ZONE, HOUR)
        ]
        row_counts = (
            with_pickup_hour(trips)
            .select(MONTH, *zone_hour_cols)
            .groupBy(*ZONE_HOUR_KEYS)
            .agg(*named(raw_rows="count(*)"))
        )
        row_counts = row_counts.selectExpr(
            "*", f"if({ZONE} IS NULL, NULL, raw_rows) AS pickups"
        )
    else:
        raw_counts = trips.selectExpr(MONTH, "1L AS raw_rows")
        row_counts = hourly_counts.selectExpr(
            *SERIES_KEYS, "pickups", "0L AS raw_rows"
        ).unionByName(raw_counts, allowMissingColumns=True)
    return (
        row_counts.groupBy(*SERIES_KEYS)
        .agg(
            *named(
                raw_rows="sum(raw_rows)",
                pickups="coalesce(sum(pickups), 0)",
                hours="count(pickups)",
            )
        )
        .groupBy(MONTH)
        .agg(
            *named(
                raw_rows="sum(raw_rows)",
                clean_rows="sum(pickups)",
                share_kept="try_divide(sum(pickups), sum(raw_rows))",
                zone_hour_rows="sum(hours)",
                zones=f"count({ZONE})",
            )
        )
    )


def count_rejection_reasons(trips: DataFrame) -> DataFrame:
    """Count the trips each cleaning rule rejects per month and zone, and their share of the raw rows."""
    reason_counts_sql = ", ".join(
        f"'{reason}', count_if(reason = '{reason}')" for reason in REJECTION_REASONS
    )
    return (
        trips.withColumn("reason", rejection_reason())
        .groupBy(*SERIES_KEYS)
        .agg(*named(raw_rows="count(*)", by_reason=f"map({reason_counts_sql})"))
        .selectExpr(
            *SERIES_KEYS, "raw_rows", "explode(by_reason) AS (reason, rejected)"
        )
        .filter("rejected > 0")
        .selectExpr(*SERIES_KEYS, "reason", "rejected", "rejected / raw_rows AS share")
    )


def compare_duration_limits(
    trips: DataFrame, limits: Sequence[int] = DURATION_LIMITS
) -> DataFrame:
    """Count the trips and zone-hours retained per month under each maximum duration, in minutes.

    All limits are evaluated in one aggregation, so the trips are read and shuffled only once.
    """
    retained_counts_sql = ", ".join(
        f"{limit:d}, count_if(minutes < {limit:d})" for limit in limits
    )
    return (
        with_pickup_hour(filter_valid_trips(trips, TripLimits(max_minutes=max(limits))))
        .withColumn("minutes", trip_duration())
        .groupBy(*ZONE_HOUR_KEYS)
        .agg(*named(kept=f"map({retained_counts_sql})"))
        .selectExpr(MONTH, "explode(kept) AS (max_minutes, pickups)")
        .groupBy(MONTH, "max_minutes")
        .agg(*named(clean_rows="sum(pickups)", zone_hour_rows="count_if(pickups > 0)"))
    )


def summarize_out_of_month_trips(trips: DataFrame) -> DataFrame:
    """Summarise valid trips picked up outside their batch month, grouped by batch and pickup month."""
    out_of_month_trips = trips.withColumn(
        "pickup_month", calendar_month("pickup_time")
    ).filter(f"pickup_month != {MONTH}")
    return (
        with_pickup_hour(filter_valid_trips(out_of_month_trips))
        .groupBy("pickup_month", *ZONE_HOUR_KEYS)
        .agg(
            *named(
                trips="count(*)",
                first_pickup="min(pickup_time)",
                last_pickup="max(pickup_time)",
            )
        )
        .groupBy(MONTH, "pickup_month")
        .agg(
            *named(
                trip_count="sum(trips)",
                zones="count(DISTINCT zone_id)",
                zone_hours="count(*)",
                first_pickup="min(first_pickup)",
                last_pickup="max(last_pickup)",
            )
        )
    )


def compute_duplicate_impact(trips: DataFrame) -> DataFrame:
    """Return the zone-hours whose pickup count includes exact duplicate rows."""
    distinct_trips = (
        filter_valid_trips(trips)
        .groupBy(*map(quoted, trips.columns))
        .agg(*named(copies="count(*)"))
    )
    return (
        with_pickup_hour(distinct_trips)
        .groupBy(*ZONE_HOUR_KEYS)
        .agg(*named(pickups="sum(copies)", distinct_pickups="count(*)"))
        .filter("pickups > distinct_pickups")
    )


def compute_lookup_coverage(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Classify each zone as 'matched', 'unlisted' (trips but no lookup entry) or 'idle' (an entry but no trips)."""
    active_zones = (
        filter_valid_trips(trips)
        .groupBy(ZONE)
        .agg(
            *named(
                pickups="count(*)",
                active_months=f"count(DISTINCT {MONTH})",
                last_pickup="max(pickup_time)",
            )
        )
    )
    return active_zones.join(
        zones.selectExpr(ZONE, "true AS listed"), ZONE, "full"
    ).selectExpr(
        ZONE,
        "CASE WHEN pickups IS NULL THEN 'idle' WHEN listed THEN 'matched' ELSE 'unlisted' END AS status",
        "coalesce(pickups, 0) AS pickups",
        "coalesce(active_months, 0) AS active_months",
        "last_pickup",
    )


def compute_series_gaps(pickups: DataFrame) -> DataFrame:
    """Compute each series' coverage and gaps within its month, and how often a 24-row lag spans 24 hours."""
    over_clause = f"OVER ({series_window_sql()})"
    return (
        filter_to_batch_month(pickups)
        .withColumn("hour_number", hour_number(HOUR))
        .selectExpr(
            *ZONE_HOUR_KEYS,
            f"hour_number - lag(hour_number) {over_clause} - 1 AS absent_hours",
            f"hour_number - lag(hour_number, 24) {over_clause} = 24 AS aligned",
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            *named(
                observed_hours="count(*)",
                coverage=f"count(*) / (24 * day(last_day(date(min({HOUR})))))",
                gaps="count_if(absent_hours > 0)",
                longest_gap_hours="coalesce(max(absent_hours), 0)",
                aligned_rows="count_if(aligned)",
            )
        )
    )


def detect_outages(
    pickups: DataFrame, min_hours: int = 6, probability_threshold: float = 1e-6
) -> DataFrame:
    """Detect gaps too long to be explained by low demand, which suggest missing data and shift later lags.

    Coverage is estimated for each hour of the week as how often it has pickups in the series outside
    the gap. A gap of at least ``min_hours`` is flagged if, given those coverages, the probability of
    all its hours being empty is below ``probability_threshold``. Nights or weekends on which a zone
    is always closed are never flagged.
    """

    def count_slot_occurrences_sql(start_hour: str, end_hour: str) -> str:
        return f"floor(({end_hour} - slot) / {HOURS_PER_WEEK}) - floor(({start_hour} - 1 - slot) / {HOURS_PER_WEEK})"

    observed_hours = (
        filter_to_batch_month(pickups)
        .select(*ZONE_HOUR_KEYS, hour_number(HOUR).alias("number"))
        .repartition(*SERIES_KEYS)
    )
    weeks_outside_gap_sql = f"{count_slot_occurrences_sql('opened', 'closed')} - missed"
    return (
        observed_hours.selectExpr("*", f"pmod(number, {HOURS_PER_WEEK}) AS slot")
        .selectExpr(
            "*",
            f"lag({HOUR}) OVER ({series_window_sql()}) + INTERVAL 1 HOUR AS first_hour",
            f"{HOUR} - INTERVAL 1 HOUR AS last_hour",
            f"number - lag(number) OVER ({series_window_sql()}) - 1 AS hours",
            f"count(*) OVER (PARTITION BY {', '.join(SERIES_KEYS)}, slot) AS observed",
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            *named(
                opened="min(number)",
                closed="max(number)",
                slots="collect_set(struct(slot, observed))",
                gaps=f"collect_list(if(hours >= {min_hours:d}, struct(first_hour, last_hour, hours, number), NULL))",
            )
        )
        .selectExpr("*", "inline(gaps)")
        .selectExpr("*", "inline(slots)")
        .selectExpr(
            "*",
            f"{count_slot_occurrences_sql('number - hours', 'number - 1')} AS missed",
        )
        .selectExpr(
            "*",
            f"observed / ({weeks_outside_gap_sql} + {EMPTY_WEEKS_PRIOR}D) AS coverage",
        )
        .groupBy(*SERIES_KEYS, "first_hour", "last_hour", "hours")
        .agg(
            *named(
                usual_coverage="sum(missed * coverage) / hours",
                chance="exp(sum(missed * ln(1 - coverage)))",
            )
        )
        .filter(f"chance < {probability_threshold}D")
        .drop("chance")
    )


def compute_lag_correlations(pickups: DataFrame) -> DataFrame:
    """Compute each series' Pearson autocorrelation at each lag; null if either side is constant."""
    lag_stats_sql = ", ".join(
        f"struct({k} AS lag_rows, count(lag_{k}) AS pairs, try_divide(regr_sxy(pickups, lag_{k}), "
        f"sqrt(regr_sxx(pickups, lag_{k}) * regr_syy(pickups, lag_{k}))) AS r)"
        for k in LAGS
    )
    return (
        add_lag_features(pickups)
        .groupBy(*SERIES_KEYS)
        .agg(*named(lags=f"array({lag_stats_sql})"))
        .selectExpr(*SERIES_KEYS, "inline(lags)")
        .filter("pairs > 0")
        .selectExpr(
            *SERIES_KEYS,
            "lag_rows",
            "pairs",
            f"if(abs(r) <= {NEGLIGIBLE_CORRELATION}, 0D, r) AS correlation",
        )
    )
