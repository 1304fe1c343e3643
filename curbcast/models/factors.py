"""Multiplicative demand model: a zone level times an hour-of-week factor shared by all zones in a month."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame

from curbcast.columns import HOUR, MONTH, SERIES_KEYS
from curbcast.exceptions import SettingError
from curbcast.execution import checkpoint
from curbcast.functions.clock import HOURS_PER_WEEK, hour_of_week
from curbcast.functions.expressions import named
from curbcast.operators.months import month_lookup_sql


def factor_model(pickups: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit zone levels and hour factors by iterative proportional scaling on the hours with pickups.

    Factors are initialised to 1. Each zone's hour-of-week cells (at most 168) are collected into
    one row, so computing its level needs no shuffle. Each iteration is then a single scan that
    returns only 168 factors per month to the driver.
    """
    if iterations < 1:
        raise SettingError("at least one iteration is needed")
    zone_cells = checkpoint(
        pickups.filter("pickups > 0")
        .repartition(*SERIES_KEYS)
        .groupBy(*SERIES_KEYS, *named(hour_of_week=hour_of_week(HOUR)))
        .agg(*named(n="count(*)", pickups="sum(pickups)"))
        .groupBy(*SERIES_KEYS)
        .agg(
            *named(
                total="sum(pickups)",
                cells="sort_array(collect_list(struct(hour_of_week, n, pickups)))",
            )
        )
    )
    factors_sql = f"array_repeat(1D, {HOURS_PER_WEEK})"
    for _ in range(iterations):
        cells = _with_zone_levels(zone_cells, factors_sql)
        factors_sql = month_lookup_sql(_fit_hour_factors(cells))
    return cells.selectExpr(
        *SERIES_KEYS,
        "hour_of_week",
        "zone_level",
        f"CAST({factors_sql} AS ARRAY<DOUBLE>)[hour_of_week] AS hour_factor",
        "zone_level * hour_factor AS pred",
    )


def _with_zone_levels(zone_cells: DataFrame, factors_sql: str) -> DataFrame:
    """Compute each zone's level from the given factors and explode to one row per cell."""
    exposure_sql = "aggregate(cells, 0D, (so_far, cell) -> so_far + cell.n * factors[cell.hour_of_week])"
    return (
        zone_cells.selectExpr("*", f"CAST({factors_sql} AS ARRAY<DOUBLE>) AS factors")
        .selectExpr(*SERIES_KEYS, "cells", f"total / {exposure_sql} AS zone_level")
        .selectExpr(*SERIES_KEYS, "zone_level", "inline(cells)")
    )


def _fit_hour_factors(cells: DataFrame) -> dict[str, list[float]]:
    """Fit each month's 168 hour-of-week factors, holding the zone levels fixed."""
    ratios = cells.groupBy(MONTH, "hour_of_week").agg(
        *named(factor="sum(pickups) / sum(n * zone_level)")
    )
    factors_by_month = defaultdict(lambda: [1.0] * HOURS_PER_WEEK)
    for month, slot, factor in ratios.collect():
        factors_by_month[month][slot] = factor
    return factors_by_month
