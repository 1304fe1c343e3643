"""Forecast error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def row_errors(actual: str = "pickups", forecast: str = "pred") -> dict[str, Column]:
    """Return the per-row ``abs_err`` and ``sq_err`` columns for use with ``withColumns``."""
    error = f"({actual} - {forecast})"
    return {"abs_err": expr(f"abs{error}"), "sq_err": expr(f"{error} * {error}")}


def mae_rmse_aggs(forecast: str = "pred", prefix: str = "") -> list[Column]:
    """Return ``mae`` and ``rmse`` aggregates against ``pickups``, ignoring rows with a null forecast."""
    error = f"(pickups - {forecast})"
    return [
        expr(f"avg(abs{error}) AS {prefix}mae"),
        expr(f"sqrt(avg({error} * {error})) AS {prefix}rmse"),
    ]


def pooled_mae_rmse_aggs(prefix: str = "") -> list[Column]:
    """Return aggregates that pool per-group ``mae`` and ``rmse``, weighted by the row count ``n``."""
    return [
        expr(f"try_divide(sum(n * mae), sum(n)) AS {prefix}mae"),
        expr(f"sqrt(try_divide(sum(n * rmse * rmse), sum(n))) AS {prefix}rmse"),
    ]


def relative_error(mae: str = "mae", avg_demand: str = "avg_pickups") -> Column:
    """Return MAE divided by average demand (a ratio, not a percentage), or positive infinity if demand is zero."""
    return expr(
        f"CASE WHEN {avg_demand} = 0 THEN double('Infinity') ELSE {mae} / {avg_demand} END"
    )
