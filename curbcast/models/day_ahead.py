"""Day-ahead forecasts from a one-hour-ahead model applied recursively.

The model is linear in the clock-hour lags and rolling means, with separate coefficients for each
hour of the week. A linear model suits zones of any size and is cheap enough to compute all of a
zone's forecast steps within one row. Missing hours are treated as zero pickups. Hours before the
start of the data are unknown and are imputed with the zone's mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from curbcast.columns import HOUR, ZONE
from curbcast.execution import ship_library, small_table, repartition_by_row_count
from curbcast.functions.clock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    hour_from_number,
    hour_number,
)
from curbcast.functions.expressions import literal, named
from curbcast.operators.features import HISTORY_COLUMNS, LAGS, ROLLING_WINDOW_SIZES
from curbcast.operators.months import filter_to_batch_month

_FORECAST_SCHEMA = "zone_id BIGINT, horizon INT, datetime_hour TIMESTAMP_NTZ, pickups BIGINT, pred DOUBLE"
_LOOKBACK_HOURS = max(*LAGS, *ROLLING_WINDOW_SIZES)
_GRAM_SHAPE = (HOURS_PER_WEEK, len(HISTORY_COLUMNS) + 1, len(HISTORY_COLUMNS) + 1)
_HOURS_PER_MATMUL = 100_000

# Prior strength, in rows. Shrinks each hour of the week toward the pooled fit in case it has little data.
_PRIOR_ROWS = 100


def day_ahead_forecast(pickups: DataFrame, horizon: int = HOURS_PER_DAY) -> DataFrame:
    """Forecast the last ``horizon`` hours of the data for every previously seen zone, using only earlier hours."""
    counts = filter_to_batch_month(pickups).select(
        ZONE, "pickups", *named(hour_number=hour_number(HOUR))
    )
    first, last = counts.selectExpr("min(hour_number)", "max(hour_number)").first()
    if first is None or last - horizon < first:
        return small_table(pickups.sparkSession, [], _FORECAST_SCHEMA)
    origin = last - horizon
    coefficients = fit_hourly_coefficients(
        counts.filter(f"hour_number <= {origin}"), first, origin
    )
    step_coefficients = [
        coefficients[(origin + step) % HOURS_PER_WEEK] for step in range(1, horizon + 1)
    ]
    return _forecast_recursively(counts, first, origin, step_coefficients)


def fit_hourly_coefficients(counts: DataFrame, first: int, last: int) -> np.ndarray:
    """Fit weighted least squares per ``hour_number`` modulo 168, aggregating the normal equations once.

    Variance grows with the count, so each row is weighted by the inverse of its zone's recent level.
    Only observed counts are shuffled; each task zero-fills missing hours for a few zones at a time.
    """
    ship_library(counts.sparkSession)
    gram_entries = (
        repartition_by_row_count(counts, ZONE)
        .groupBy(ZONE)
        .agg(*named(counts=f"collect_list(struct(hour_number - {first}L, pickups))"))
        .mapInArrow(
            partial(_accumulate_normal_equations, first, last - first + 1),
            "cell BIGINT, product DOUBLE, rows BIGINT",
        )
        .groupBy("cell")
        .agg(*named(product="sum(product)", rows="sum(rows)"))
        .toArrow()
        .sort_by("cell")
    )
    gram = gram_entries["product"].to_numpy().reshape(_GRAM_SHAPE)
    gram = gram + gram.sum(axis=0) * _PRIOR_ROWS / gram_entries["rows"][0].as_py()
    return np.array(
        [
            np.linalg.lstsq(matrix[:-1, :-1], matrix[:-1, -1], rcond=1e-10)[0]
            for matrix in gram
        ]
    )


def _accumulate_normal_equations(
    first: int, hours: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's weighted Gram matrix of features and target per hour of the week, with its zone-hour count."""
    gram = np.zeros(_GRAM_SHAPE)
    row_count = 0
    chunk_size = max(_HOURS_PER_MATMUL // (_LOOKBACK_HOURS + hours), 1)
    slots = (first + np.arange(hours)) % HOURS_PER_WEEK
    for batch in batches:
        row_count += len(batch) * hours
        for start in range(0, len(batch), chunk_size):
            terms = _build_hourly_terms(
                batch["counts"][start : start + chunk_size], hours
            )
            weighted = terms / (
                1 + np.abs(terms[:, [HISTORY_COLUMNS.index("roll_mean_168")]])
            )
            for week in (
                slice(hour, hour + HOURS_PER_WEEK)
                for hour in range(0, hours, HOURS_PER_WEEK)
            ):
                gram[slots[week]] += weighted[week] @ terms[week].transpose(0, 2, 1)
    yield pa.record_batch(
        {
            "cell": np.arange(gram.size),
            "product": gram.ravel(),
            "rows": np.full(gram.size, row_count),
        }
    )


def _build_hourly_terms(zone_counts: pa.ListArray, hours: int) -> np.ndarray:
    """Return the lags, rolling means and target count as an array indexed by (hour, term, zone)."""
    hour_offsets, pickups = (
        field.fill_null(0).to_numpy() for field in zone_counts.flatten().flatten()
    )
    series = np.zeros((_LOOKBACK_HOURS + hours, len(zone_counts)))
    np.add.at(
        series,
        (
            _LOOKBACK_HOURS + hour_offsets,
            np.repeat(np.arange(len(zone_counts)), pc.list_value_length(zone_counts)),
        ),
        pickups,
    )
    series[:_LOOKBACK_HOURS] = series.sum(axis=0) / hours
    prefix_sums = series.cumsum(axis=0) - series
    lags = [series[_LOOKBACK_HOURS - k : -k] for k in LAGS]
    rolling_means = [
        (prefix_sums[_LOOKBACK_HOURS:] - prefix_sums[_LOOKBACK_HOURS - k : -k]) / k
        for k in ROLLING_WINDOW_SIZES
    ]
    return np.stack([*lags, *rolling_means, series[_LOOKBACK_HOURS:]], axis=1)


def _forecast_recursively(
    counts: DataFrame, first: int, origin: int, step_coefficients: list[np.ndarray]
) -> DataFrame:
    """Apply one coefficient vector per step, appending each forecast to the zone's recent history.

    The history is stored as prefix sums, so each lag and rolling mean needs only one subtraction.
    """
    feature_exprs = [
        f"(element_at(totals, -{k}) - element_at(totals, -{k + 1}))" for k in LAGS
    ]
    feature_exprs += [
        f"(element_at(totals, -1) - element_at(totals, -{k + 1})) / {k}"
        for k in ROLLING_WINDOW_SIZES
    ]
    forecast_sql = " + ".join(
        f"step[{i}] * {feature}" for i, feature in enumerate(feature_exprs)
    )
    append_total = "totals || array(element_at(totals, -1) + {})".format

    recent_sql = f"collect_list(struct(hour_number, pickups)) FILTER (WHERE hour_number > {origin - _LOOKBACK_HOURS})"
    hours_sql = f"sequence({origin - _LOOKBACK_HOURS + 1}L, {origin}L)"
    mean_sql = (
        f"sum(pickups) FILTER (WHERE hour_number <= {origin}) / {origin - first + 1}"
    )
    count_sql = f"if(hour < {first}, mean, coalesce(recent[hour], 0))"
    observed_totals_sql = f"aggregate({hours_sql}, array(0D), (totals, hour) -> {append_total(count_sql)})"
    coefficients_sql = (
        f"array({', '.join(literal(vector.tolist()) for vector in step_coefficients)})"
    )
    totals_sql = f"aggregate({coefficients_sql}, {observed_totals_sql}, (totals, step) -> {append_total(f'greatest({forecast_sql}, 0D)')})"
    return (
        counts.groupBy(ZONE)
        .agg(
            *named(
                first_seen="min(hour_number)",
                mean=mean_sql,
                recent=f"map_from_entries({recent_sql})",
            )
        )
        .filter(f"first_seen <= {origin}")
        .selectExpr(ZONE, "recent", f"{totals_sql} AS totals")
        .selectExpr("*", f"explode(sequence(1, {len(step_coefficients)})) AS horizon")
        .select(
            ZONE,
            "horizon",
            *named(
                datetime_hour=hour_from_number(f"{origin}L + horizon"),
                pickups=f"coalesce(recent[{origin}L + horizon], 0)",
                pred=f"totals[{_LOOKBACK_HOURS} + horizon] - totals[{_LOOKBACK_HOURS - 1} + horizon]",
            ),
        )
    )
