"""Joins, lookups and filters keyed on the batch month."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from curbcast.columns import HOUR, MONTH
from curbcast.functions.clock import calendar_month
from curbcast.functions.expressions import literal


def join_monthly_stats(
    df: DataFrame,
    monthly_stats: DataFrame,
    on: Sequence[str] = (MONTH,),
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join a table that has at most one row per monthly batch.

    Its size depends on the number of months rather than on data volume, so it is safe to broadcast.
    Shuffling on the month would send all of a month's rows to one task.
    """
    return df.join(broadcast(monthly_stats), list(on), how)


def month_lookup_sql(
    values_by_month: Mapping[str, str | float | datetime | list],
) -> str:
    """Return SQL that looks up a row's month in a map literal, avoiding a join. Unmapped months yield null."""
    map_entries = ", ".join(
        f"{literal(month)}, {literal(value)}"
        for month, value in values_by_month.items()
    )
    return f"map({map_entries})[{MONTH}]" if values_by_month else "NULL"


def filter_to_batch_month(df: DataFrame, time_col: str = HOUR) -> DataFrame:
    """Keep rows whose timestamp falls within their batch month."""
    return df.filter(calendar_month(time_col) == col(MONTH))
