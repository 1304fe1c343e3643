"""Feature engineering for hourly demand: calendar features, lags and rolling means.

Series are sparse, and lags count rows, not hours: ``lag_24`` is the 24th previous observation.
:func:`clock_features` is the time-based variant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from curbcast.columns import HOUR, MONTH, SERIES_KEYS, ZONE, ZONE_HOUR_KEYS
from curbcast.execution import compute_shuffle_partitions, repartition_by_row_count
from curbcast.functions.clock import (
    HOURS_PER_WEEK,
    calendar_month,
    day_of_week,
    hour_of_day,
    hour_of_week,
    is_weekend,
)
from curbcast.functions.expressions import named
from curbcast.operators.months import join_monthly_stats, filter_to_batch_month

# Lag offsets, rolling window sizes and the number of warm-up rows a series needs before it is used.
LAGS = (1, 2, 24, 168)
ROLLING_WINDOW_SIZES = (3, 6, 24, 168)
WARMUP_ROWS = 24
MAX_LOOKBACK_ROWS = max(*LAGS, *ROLLING_WINDOW_SIZES)

CALENDAR_COLUMNS = ("hour", "day_of_week", "is_weekend", "hour_of_week")
LAG_COLUMNS = tuple(f"lag_{k}" for k in LAGS)
ROLLING_COLUMNS = tuple(f"roll_mean_{k}" for k in ROLLING_WINDOW_SIZES)
FLAG_COLUMNS = ("has_lag_168", "has_roll_168")
HISTORY_COLUMNS = (*LAG_COLUMNS, *ROLLING_COLUMNS)
DERIVED_COLUMNS = (*CALENDAR_COLUMNS, *HISTORY_COLUMNS, *FLAG_COLUMNS)


def series_window_sql(by: Sequence[str] = SERIES_KEYS) -> str:
    """Return the window spec used by all per-series steps, so they share one shuffle and sort."""
    return f"PARTITION BY {', '.join(by)} ORDER BY {HOUR}"


def add_calendar_features(df: DataFrame) -> DataFrame:
    """Add ``hour``, ``day_of_week``, ``is_weekend`` and ``hour_of_week``."""
    return df.withColumns(
        {
            "hour": hour_of_day(HOUR),
            "day_of_week": day_of_week(HOUR),
            "is_weekend": is_weekend(HOUR),
            "hour_of_week": hour_of_week(HOUR),
        }
    )


def add_lag_features(
    pickups: DataFrame, lags: Sequence[int] = LAGS, by: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add ``lag_k``, the pickup count ``k`` rows earlier in the series."""
    return history_features(pickups, lags=lags, spans=(), by=by)


def add_rolling_means(
    pickups: DataFrame,
    spans: Sequence[int] = ROLLING_WINDOW_SIZES,
    by: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Add ``roll_mean_k``, the mean of the previous ``k`` rows; null until the window is full."""
    return history_features(pickups, lags=(), spans=spans, by=by)


def history_features(
    pickups: DataFrame,
    lags: Sequence[int] = LAGS,
    spans: Sequence[int] = ROLLING_WINDOW_SIZES,
    by: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Add lags and rolling means in one sorted pass over each series.

    Each mean is derived from the difference of two exact running sums, so its cost is independent
    of the window size. With a sliding frame, Spark would recompute the sum for every row.
    """
    over_clause = f"OVER ({series_window_sql(by)})"
    preceding_sum_sql = f"sum(pickups) OVER ({series_window_sql(by)} ROWS UNBOUNDED PRECEDING) - pickups AS _earlier"
    return pickups.selectExpr("*", preceding_sum_sql).selectExpr(
        *pickups.columns,
        *(f"double(lag(pickups, {k}) {over_clause}) AS lag_{k}" for k in lags),
        *(
            f"(_earlier - lag(_earlier, {k}) {over_clause}) / {k} AS roll_mean_{k}"
            for k in spans
        ),
    )


def add_history_flags(df: DataFrame) -> DataFrame:
    """Add 0/1 indicators for whether the weekly features are non-null."""
    return df.selectExpr(
        "*",
        "int(lag_168 IS NOT NULL) AS has_lag_168",
        "int(roll_mean_168 IS NOT NULL) AS has_roll_168",
    )


def drop_warmup(df: DataFrame) -> DataFrame:
    """Drop each series' first 24 rows, which lack daily history. Weekly history is not required."""
    return df.filter(f"lag_{WARMUP_ROWS} IS NOT NULL")


def feature_table(pickups: DataFrame) -> DataFrame:
    """Return hourly demand with all 14 derived columns, excluding warm-up rows."""
    post_warmup_df = drop_warmup(history_features(pickups))
    return add_history_flags(add_calendar_features(post_warmup_df)).selectExpr(
        *pickups.columns, *DERIVED_COLUMNS
    )


def build_repartitioned_features(pickups: DataFrame) -> DataFrame:
    """Build :func:`feature_table` from stored counts, repartitioned by row count so no task sorts millions of rows."""
    return feature_table(repartition_by_row_count(pickups, *SERIES_KEYS))


def feature_retention(pickups: DataFrame) -> DataFrame:
    """Count rows and zones per month before and after dropping warm-up rows, using only series lengths."""
    return (
        pickups.groupBy(*SERIES_KEYS)
        .agg(*named(rows="count(*)"))
        .selectExpr("*", f"greatest(rows - {WARMUP_ROWS}, 0) AS kept")
        .groupBy(MONTH)
        .agg(
            *named(
                rows_before="sum(rows)",
                rows_after="sum(kept)",
                share_kept="sum(kept) / sum(rows)",
                zones_before="count(*)",
                zones_after="count_if(kept > 0)",
                weekly_rows=f"sum(greatest(rows - {HOURS_PER_WEEK}, 0))",
            )
        )
    )


def build_next_hour_features(pickups: DataFrame) -> DataFrame:
    """Build features for the hour after each month's latest hour, for every series past the warm-up."""
    ranked_by_recency = pickups.selectExpr(
        *SERIES_KEYS,
        "pickups",
        f"row_number() OVER ({series_window_sql()} DESC) AS age",
    )
    lag_exprs = {
        f"lag_{k}": f"double(max(pickups) FILTER (WHERE age = {k}))" for k in LAGS
    }
    rolling_mean_exprs = {
        f"roll_mean_{k}": f"if(count(*) >= {k}, avg(pickups) FILTER (WHERE age <= {k}), NULL)"
        for k in ROLLING_WINDOW_SIZES
    }
    history = drop_warmup(
        ranked_by_recency.groupBy(*SERIES_KEYS).agg(
            *named(**lag_exprs, **rolling_mean_exprs)
        )
    )
    next_hours = pickups.groupBy(MONTH).agg(
        *named(datetime_hour=f"max({HOUR}) + INTERVAL 1 HOUR")
    )
    features = add_history_flags(
        add_calendar_features(join_monthly_stats(history, next_hours))
    )
    return features.selectExpr(*ZONE_HOUR_KEYS, *DERIVED_COLUMNS)


def clock_features(pickups: DataFrame) -> DataFrame:
    """Compute time-based lags and rolling means, treating missing hours as zero pickups.

    A feature is null if its lookback starts before the calendar month. Range frames read the
    sparse rows directly, so the zeros are never materialised.

    The month and elapsed hours can be derived from the timestamp, so they are excluded from the
    shuffle. Partitions are sized by row count; sizing by bytes would give each task more of these
    narrow rows to sort.
    """
    month_start_sql = f"trunc(date({HOUR}), 'MONTH')"

    def range_sum_sql(frame_start: str, frame_end: int) -> str:
        frame = f"ORDER BY elapsed RANGE BETWEEN {frame_start} PRECEDING AND {frame_end} PRECEDING"
        return (
            f"coalesce(sum(pickups) OVER (PARTITION BY {ZONE}, month_start {frame}), 0)"
        )

    lag_exprs = [
        f"if(elapsed >= {k}, double({range_sum_sql(str(k), k)}), NULL) AS lag_{k}"
        for k in LAGS
    ]
    rolling_mean_exprs = [
        f"if(elapsed >= {k}, ({range_sum_sql('UNBOUNDED', 1)} - {range_sum_sql('UNBOUNDED', k + 1)}) / {k}, NULL) AS roll_mean_{k}"
        for k in ROLLING_WINDOW_SIZES
    ]
    return (
        filter_to_batch_month(pickups)
        .select(ZONE, HOUR, "pickups")
        .repartition(compute_shuffle_partitions(pickups), ZONE, expr(month_start_sql))
        .selectExpr(
            "*",
            f"{month_start_sql} AS month_start",
            f"(day({HOUR}) - 1) * 24 + hour({HOUR}) AS elapsed",
        )
        .selectExpr(ZONE, HOUR, "pickups", *lag_exprs, *rolling_mean_exprs)
        .select(calendar_month(HOUR).alias(MONTH), "*")
    )


def compute_feature_upserts(
    stored_counts: DataFrame,
    count_deltas: DataFrame,
    by: Sequence[str] = SERIES_KEYS,
    **extra_cols: Column,
) -> DataFrame:
    """Return the feature rows to upsert after applying ``count_deltas`` to ``stored_counts``.

    A delta may insert a new hour anywhere in the series or increment an existing one. It affects
    that row and the next 168; only those are returned. Warm-up rows are included because later rows
    depend on their counts. ``extra_cols`` may use window functions over the whole series.
    """
    keys = [*by, HOUR]
    existing_df = stored_counts.selectExpr(*keys, "pickups", "0 AS touched")
    merged_df = (
        repartition_by_row_count(
            existing_df.unionByName(
                count_deltas.selectExpr(*keys, "pickups", "1 AS touched")
            ),
            *by,
        )
        .groupBy(*keys)
        .agg(*named(pickups="sum(pickups)", touched="max(touched)"))
        .selectExpr(
            "*",
            f"sum(touched) OVER ({series_window_sql(by)} ROWS UNBOUNDED PRECEDING) AS touches",
        )
    )
    return (
        history_features(merged_df, by=by)
        .select("*", *named(**extra_cols))
        .selectExpr(
            "*",
            f"touches > lag(touches, {MAX_LOOKBACK_ROWS + 1}, 0) OVER ({series_window_sql(by)}) AS changed",
        )
        .filter("changed")
        .selectExpr(*keys, "pickups", *HISTORY_COLUMNS, *extra_cols)
    )
