"""Salted joins between rows and their per-group aggregates, for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from curbcast.execution import small_table
from curbcast.functions.expressions import named

ROWS_PER_SALT = 10_000
MAX_SALTS = 100_000
MAX_HOT_KEYS = 10_000


def join_group_stats_salted(
    df: DataFrame,
    group_stats: DataFrame,
    join_keys: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner-join ``group_stats``, which has one row per key, to ``df``, whose rows must be distinct.

    Adaptive query execution does not split a skewed join whose other side comes directly from an
    aggregation, so hot keys are salted here. Only the ``MAX_HOT_KEYS`` most frequent keys are
    broadcast. Any other key has too small a share of the rows to cause skew and is joined unsalted.
    """
    join_keys = list(join_keys)
    num_salts_sql = f"least(ceil(count(*) / {rows_per_salt:d}), {MAX_SALTS})"
    salt_counts = (
        df.groupBy(*join_keys).agg(*named(_salts=num_salts_sql)).filter("_salts > 1")
    )
    hot_key_rows = salt_counts.orderBy(desc("_salts")).take(MAX_HOT_KEYS)
    if not hot_key_rows:
        return df.join(group_stats, join_keys)
    hot_keys_df = broadcast(
        small_table(df.sparkSession, hot_key_rows, salt_counts.schema)
    )
    salted_df = df.join(hot_keys_df, join_keys, "left").selectExpr(
        *df.columns,
        f"if(_salts IS NULL, 0L, pmod(xxhash64({', '.join(df.columns)}), _salts)) AS _salt",
    )
    replicated_stats = group_stats.join(hot_keys_df, join_keys, "left").selectExpr(
        *group_stats.columns, "explode(sequence(0L, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return salted_df.join(replicated_stats, [*join_keys, "_salt"]).drop("_salt")
