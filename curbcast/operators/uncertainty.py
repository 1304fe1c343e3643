"""Uncertainty estimates: prediction intervals for forecasts and confidence intervals for their error."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbcast.columns import HOUR, MONTH, SERIES_KEYS, ZONE, ZONE_HOUR_KEYS
from curbcast.functions.expressions import named
from curbcast.operators.months import join_monthly_stats, month_lookup_sql
from curbcast.operators.predictions import drop_unscored
from curbcast.operators.ranking import find_row_at_position


def compute_interval_coverage(
    predictions: DataFrame, coverage_percent: int = 90
) -> DataFrame:
    """Calibrate each zone's prediction interval on the previous month and measure its coverage.

    Uses split conformal prediction: given ``c`` calibration errors, the half-width is the error at
    rank ``ceil(coverage_percent / 100 * (c + 1))``. A zone with too few errors for that rank to
    exist falls back to the errors of all zones (``pooled``).
    """
    errors = _compute_absolute_errors(predictions)
    rank_sql = f"(({coverage_percent:d} * (total + 1) + 99) DIV 100)"
    binned_errors = errors.selectExpr("*", "floor(64 * log1p(abs_err)) AS band")
    pooled_quantiles = find_row_at_position(
        binned_errors, "band", ["abs_err", ZONE, HOUR], f"least({rank_sql}, total)"
    )
    months = sorted(pooled_quantiles)
    month_index_sql = month_lookup_sql(
        {month: index for index, month in enumerate(months)}
    )
    pooled_width_sql = month_lookup_sql(
        {
            month: pooled_quantiles[prev_month].abs_err
            for prev_month, month in pairwise(months)
        }
    )

    month_window = f"PARTITION BY {ZONE}, turn"
    prev_month_window = (
        f"PARTITION BY {ZONE} ORDER BY turn RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    return (
        errors.repartition(ZONE)
        .selectExpr("*", f"bigint({month_index_sql}) AS turn")
        .selectExpr(
            "*", f"row_number() OVER ({month_window} ORDER BY abs_err) AS place"
        )
        .selectExpr("*", f"count(*) OVER ({month_window}) AS total")
        .selectExpr(
            "*",
            f"max(if(place = {rank_sql}, abs_err, NULL)) OVER ({prev_month_window}) AS own_width",
        )
        .filter("turn > 0")
        .selectExpr(
            "*",
            "own_width IS NULL AS pooled",
            f"coalesce(own_width, {pooled_width_sql}) AS half_width",
        )
        .groupBy(*SERIES_KEYS, "pooled")
        .agg(
            *named(
                half_width="max(half_width)",
                n="count(*)",
                coverage="count_if(abs_err <= half_width) / count(*)",
            )
        )
    )


def bootstrap_mae(
    predictions: DataFrame,
    num_resamples: int = 400,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Compute each month's mean absolute error with a percentile bootstrap confidence interval.

    The Poisson bootstrap gives every row a Poisson(1) weight in every resample, so partitions are
    resampled independently and only partial sums are shuffled. The weights are derived from a hash
    of the row's key, which makes them deterministic across runs, retries and partitionings.
    """
    errors = _compute_absolute_errors(predictions).selectExpr(
        MONTH, "abs_err", f"xxhash64({', '.join(ZONE_HOUR_KEYS)}, {seed:d}) AS key"
    )
    partial_sums = errors.mapInArrow(
        _make_resampler(num_resamples),
        f"{MONTH} STRING, resample BIGINT, size DOUBLE, total DOUBLE",
    )
    tail_prob = (1 - confidence) / 2
    # Round to nine decimals to mask floating-point differences caused by summation order.
    bounds = (
        partial_sums.groupBy(MONTH, "resample")
        .agg(*named(mae="round(try_divide(sum(total), sum(size)), 9)"))
        .groupBy(MONTH)
        .agg(
            *named(
                mae_low=f"percentile(mae, {tail_prob}D)",
                mae_high=f"percentile(mae, {1 - tail_prob}D)",
            )
        )
    )
    return join_monthly_stats(
        errors.groupBy(MONTH).agg(*named(n="count(*)", mae="avg(abs_err)")), bounds
    )


def _compute_absolute_errors(predictions: DataFrame) -> DataFrame:
    return drop_unscored(predictions).selectExpr(
        *ZONE_HOUR_KEYS, "abs(pickups - pred) AS abs_err"
    )


def _make_resampler(num_resamples: int):
    """Build the ``mapInArrow`` function that sums weights and weighted errors per month and resample.

    The function is self-contained, so executors need NumPy and PyArrow but not this package.
    """
    poisson_cdf = np.array(
        list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))
    )
    chunk_size = 256

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        weight_lookup = np.searchsorted(
            poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
        ).astype(float)
        # SplitMix64 (Steele, Lea and Flood, 2014); each 64-bit output gives four 16-bit draws.
        offsets = np.arange(
            1, math.ceil(num_resamples / 4) + 1, dtype=np.uint64
        ) * np.uint64(0x9E3779B97F4A7C15)

        def draw_weights(keys: np.ndarray) -> np.ndarray:
            bits = keys.view(np.uint64)[:, None] + offsets
            bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            return weight_lookup[
                (bits ^ (bits >> np.uint64(31))).view(np.uint16)[:, :num_resamples]
            ]

        sums_by_month: dict[str, np.ndarray] = {}
        for batch in batches:
            encoded_months = batch[MONTH].dictionary_encode()
            for code, month in enumerate(encoded_months.dictionary.to_pylist()):
                month_mask = encoded_months.indices.to_numpy() == code
                keys, errors = (
                    batch["key"].to_numpy()[month_mask],
                    batch["abs_err"].to_numpy()[month_mask],
                )
                weight_sums, error_sums = sums_by_month.setdefault(
                    month, np.zeros((2, num_resamples))
                )
                for start in range(0, len(keys), chunk_size):
                    weights = draw_weights(keys[start : start + chunk_size])
                    weight_sums += weights.sum(axis=0)
                    error_sums += np.einsum(
                        "i,ij->j", errors[start : start + chunk_size], weights
                    )
        for month, (weight_sums, error_sums) in sums_by_month.items():
            yield pa.record_batch(
                {
                    MONTH: [month] * num_resamples,
                    "resample": np.arange(num_resamples),
                    "size": weight_sums,
                    "total": error_sums,
                }
            )

    return resample_partition
