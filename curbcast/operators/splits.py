"""Chronological train/test splits within each month.

A split adds a boolean ``is_test`` column, so both sets can be processed in a single pass.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from curbcast.columns import HOUR, MONTH, SERIES_KEYS, ZONE, ZONE_HOUR_KEYS
from curbcast.exceptions import SettingError
from curbcast.functions.expressions import named
from curbcast.operators.features import WARMUP_ROWS
from curbcast.operators.months import month_lookup_sql
from curbcast.operators.ranking import add_row_numbers, find_row_at_position

TRAIN_FRACTION = 0.75
HOLDOUT_DAYS = 7


def split_by_fraction(
    pickups: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Assign each month's first ``floor(train_fraction * N)`` rows, ordered by hour and zone, to training.

    The boundary may fall within an hour. Only the last training row has to be found; every other
    row is then compared with it without a shuffle.
    """
    if not 0 <= train_fraction <= 1:
        raise SettingError(
            f"the training fraction must be between 0 and 1, not {train_fraction}"
        )
    ratio = Fraction(train_fraction).limit_denominator(10**9)
    if float(ratio) != train_fraction:
        raise SettingError(
            f"the training fraction {train_fraction} has more than nine decimals"
        )
    position_sql = (
        f"CAST(total AS DECIMAL(20)) * {ratio.numerator} DIV {ratio.denominator}"
    )
    last_train_rows = find_row_at_position(
        pickups.selectExpr(*ZONE_HOUR_KEYS), HOUR, [ZONE], position_sql
    )
    hour_sql, zone_sql = (
        month_lookup_sql({month: row[name] for month, row in last_train_rows.items()})
        for name in (HOUR, ZONE)
    )
    is_train_sql = (
        f"{HOUR} < {hour_sql} OR ({HOUR} = {hour_sql} AND {ZONE} <= {zone_sql})"
    )
    return pickups.selectExpr("*", f"({is_train_sql}) IS NOT TRUE AS is_test")


def split_last_days(
    features: DataFrame, days: int = HOLDOUT_DAYS, hours: DataFrame | None = None
) -> DataFrame:
    """Hold out the rows at or after ``cutoff``, the month's latest hour minus ``days``.

    The cutoff is inclusive, so seven days span 169 hours. Each month's latest hour is collected
    once, from ``hours`` if given and otherwise from ``features``.
    """
    source_df = features if hours is None else hours
    cutoffs = dict(
        source_df.groupBy(MONTH)
        .agg(*named(cutoff=f"max({HOUR}) - INTERVAL {days:d} DAYS"))
        .collect()
    )
    cutoff_sql = f"CAST({month_lookup_sql(cutoffs)} AS TIMESTAMP_NTZ)"
    return features.selectExpr(
        "*", f"{cutoff_sql} AS cutoff", f"{HOUR} >= {cutoff_sql} AS is_test"
    )


def get_last_feature_hours(pickups: DataFrame) -> DataFrame:
    """Return the last hour of every series that is longer than the warm-up period.

    Pass the result as ``hours`` to :func:`split_last_days` to avoid recomputing unmaterialized features.
    """
    series_stats = pickups.groupBy(*SERIES_KEYS).agg(
        *named(rows="count(*)", datetime_hour=f"max({HOUR})")
    )
    return series_stats.filter(f"rows > {WARMUP_ROWS}")


def get_train_test_sets(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets of a split."""
    return split_df.filter("NOT is_test"), split_df.filter("is_test")


def summarize_split(split_df: DataFrame) -> DataFrame:
    """Return each month's cutoff, last training hour, first test hour and train/test row counts."""
    return split_df.groupBy(MONTH, "cutoff").agg(
        *named(
            train_last_hour=f"max({HOUR}) FILTER (WHERE NOT is_test)",
            test_first_hour=f"min({HOUR}) FILTER (WHERE is_test)",
            train_rows="count_if(NOT is_test)",
            test_rows="count_if(is_test)",
        )
    )


def build_zone_codes(split_df: DataFrame) -> DataFrame:
    """Index each month's training zones from 0 in id order; zones with only test rows get a null code.

    The tree model uses these codes as categorical feature values.
    """
    zone_counts = split_df.groupBy(*SERIES_KEYS).agg(
        *named(train_rows="count_if(NOT is_test)", test_rows="count_if(is_test)")
    )
    numbered = add_row_numbers(
        zone_counts.selectExpr("*", "train_rows = 0 AS unseen"),
        ["unseen", ZONE],
        "position",
    )
    return numbered.selectExpr(
        *SERIES_KEYS,
        "if(unseen, NULL, int(position - 1)) AS zone_code",
        "train_rows",
        "test_rows",
    )
