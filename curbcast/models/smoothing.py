"""Additive exponential smoothing with a level and hour-of-day seasonality per zone."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbcast.columns import HOUR, ZONE
from curbcast.functions.clock import HOURS_PER_DAY
from curbcast.functions.expressions import named
from curbcast.operators.months import filter_to_batch_month


def smoothing_forecast(
    pickups: DataFrame, level_gain: float = 0.2, seasonal_gain: float = 0.1
) -> DataFrame:
    """Forecast each observed hour from the zone's earlier hours, across months. A zone's first hour is omitted.

    After each hour, the level and that hour of day's seasonal term are updated by their gain times
    the error. This recurrence cannot be expressed as a window function, so each zone's series is
    collected into one row (bounded by the date range) and each step is vectorised across all zones
    in an Arrow batch.
    """

    def forecast_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["series"].flatten()
            lengths = batch["series"].value_lengths().to_numpy()
            hours = rows.field("hour").to_numpy()
            actuals = rows.field("pickups").to_numpy()
            offsets = np.concatenate([[0], lengths.cumsum()]).astype(np.int32)
            levels = actuals[offsets[:-1]].astype(float)
            seasonals = np.zeros((len(batch), HOURS_PER_DAY))
            forecasts = np.zeros(len(rows))
            active_zones = np.arange(len(batch))
            for step in range(1, lengths.max(initial=0)):
                active_zones = active_zones[lengths[active_zones] > step]
                row_indices = offsets[active_zones] + step
                forecasts[row_indices] = (
                    levels[active_zones] + seasonals[active_zones, hours[row_indices]]
                )
                errors = actuals[row_indices] - forecasts[row_indices]
                levels[active_zones] += level_gain * errors
                seasonals[active_zones, hours[row_indices]] += seasonal_gain * errors
            yield batch.append_column(
                "pred", pa.ListArray.from_arrays(offsets, forecasts)
            )

    zone_series = (
        filter_to_batch_month(pickups)
        .groupBy(ZONE)
        .agg(
            *named(
                series=f"sort_array(collect_list(struct({HOUR}, pickups, hour({HOUR}) AS hour)))"
            )
        )
    )
    return (
        zone_series.mapInArrow(
            forecast_batches,
            zone_series.schema.toNullable().toDDL() + ", pred ARRAY<DOUBLE>",
        )
        .selectExpr(ZONE, "inline(slice(arrays_zip(series, pred), 2, size(pred)))")
        .select(ZONE, f"series.{HOUR}", "series.pickups", "pred")
    )
