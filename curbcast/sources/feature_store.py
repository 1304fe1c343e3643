"""Incremental feature store for lags and rolling means. Update cost scales with the size of the new data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, least, lit
from pyspark.sql.types import StructType

from curbcast.columns import HOUR, ZONE
from curbcast.execution import checkpoint, repartition_by_row_count
from curbcast.functions.clock import hour_number, week_start
from curbcast.functions.expressions import named
from curbcast.operators.features import (
    MAX_LOOKBACK_ROWS,
    compute_feature_upserts,
    series_window_sql,
)
from curbcast.sources.upserts import UpsertTable

_TAIL_COLUMN_DDL = f"tail ARRAY<STRUCT<{HOUR}: TIMESTAMP_NTZ, pickups: BIGINT>>"


@dataclass(frozen=True)
class FeatureStore:
    """Feature table for time series keyed by ``by``, which must be the leading columns of ``schema``.

    A new hour needs only the last ``MAX_LOOKBACK_ROWS`` counts of its series (the tail), which a state
    table stores as one row. Only late-arriving counts require a lookup in the feature table, limited to
    the surrounding rows: each row records the start of its lookback window in ``reach_start``.
    """

    spark: SparkSession
    path: str
    schema: str
    by: Sequence[str]

    @property
    def table(self) -> UpsertTable:
        """The underlying feature table. Upsert the result of :meth:`changes` into it."""
        schema = f"{self.schema}, hour_number BIGINT, reach_start BIGINT"
        return UpsertTable(
            self.spark,
            self.path,
            schema,
            (*self.by, HOUR, "hour_number"),
            order=(ZONE, HOUR),
        )

    def read(self) -> DataFrame:
        """Return all current feature rows, including the warm-up period."""
        return self.table.read(split=self._split_off_single_versions).drop(
            "hour_number", "reach_start"
        )

    def changes(self, new_counts_df: DataFrame, version: int) -> DataFrame:
        """Compute the rows to upsert when hourly counts are added to the table state before ``version``."""
        history_df = (
            self._counts_near(new_counts_df, version)
            if version
            else new_counts_df.limit(0)
        )
        lookback_start = hour_number(
            f"lag({HOUR}, {MAX_LOOKBACK_ROWS}, TIMESTAMP_NTZ '0001-01-01') OVER ({series_window_sql(self.by)})"
        )
        return compute_feature_upserts(
            history_df,
            new_counts_df,
            self.by,
            hour_number=hour_number(HOUR),
            reach_start=lookback_start,
        )

    def _split_off_single_versions(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split stored rows into those guaranteed to have a single version and those that may need merging.

        Hours are never removed from a series, so recomputing a row never lowers its ``reach_start``. A row
        is therefore not superseded if all rows for its hour in later versions have a lower value. The check
        needs one aggregate per hour, which grows with the time range, not the data volume, so it is broadcast.
        """
        # This rule needs a fixed position in a series, which rows with a null key do not have.
        if not df.filter(
            " OR ".join(f"{key} IS NULL" for key in (*self.by, "hour_number"))
        ).isEmpty():
            return df.limit(0), df
        restated_hours_df = checkpoint(
            df.groupBy("hour_number", "version")
            .agg(*named(reach_start="max(reach_start)"))
            .selectExpr(
                "*",
                "version > min(version) OVER (PARTITION BY hour_number) AS is_later",
            )
            .filter("is_later")
            .groupBy("hour_number")
            .agg(*named(restated_up_to="max(reach_start)"))
        )
        joined_df = df.join(broadcast(restated_hours_df), "hour_number", "left")
        is_single_version = expr(
            "restated_up_to IS NULL OR reach_start > restated_up_to"
        )
        return joined_df.filter(is_single_version), joined_df.filter(~is_single_version)

    def _counts_near(self, new_counts_df: DataFrame, version: int) -> DataFrame:
        """Return a superset of the stored counts within ``MAX_LOOKBACK_ROWS`` rows before and after each new count."""
        # One row per series and week is enough to detect late data, and separates late hours from new ones.
        by_week = new_counts_df.groupBy(*self.by, week_start(HOUR))
        weekly_bounds_df = checkpoint(
            by_week.agg(*named(first_hour=f"min({HOUR})", last_hour=f"max({HOUR})"))
        )
        series_df = weekly_bounds_df.select(*self.by)
        tails_df = self._tails_of(
            series_df, self._tails_before(version, series_df), version
        )
        history_df = tails_df.selectExpr(*self.by, "inline(tail)")
        tail_bounds = named(
            tail_start=f"element_at(tail, 1).{HOUR}",
            tail_end=f"element_at(tail, -1).{HOUR}",
        )
        late_series_df = checkpoint(
            weekly_bounds_df.join(
                tails_df.filter(f"size(tail) = {MAX_LOOKBACK_ROWS}")
                .select(*self.by, *tail_bounds)
                .hint("shuffle_hash"),
                list(self.by),
            )
            .filter("first_hour <= tail_end")
            .groupBy(*self.by, "tail_start")
            .agg(
                *named(
                    earliest=hour_number("min(first_hour)"),
                    latest=hour_number("max(least(last_hour, tail_end))"),
                )
            )
        )
        return (
            history_df
            if late_series_df.isEmpty()
            else history_df.union(self._counts_before_tails(late_series_df, version))
        )

    def _counts_before_tails(
        self, late_series_df: DataFrame, version: int
    ) -> DataFrame:
        """Return the stored counts older than the tail that are needed to recompute series with late data."""
        join_keys = list(self.by)
        series_df = late_series_df.select(*self.by)
        bounds_df = late_series_df.select(
            F.min("earliest"), F.max("latest"), F.max(hour_number("tail_start"))
        )
        earliest, latest, max_tail_start = bounds_df.first()
        affected_ranges_df = (
            self.table.unmerged(version)
            .filter(self.table.near(series_df))
            .filter(f"hour_number >= {earliest} AND reach_start <= {latest}")
            .groupBy(*join_keys)
            .agg(*named(start="min(reach_start)", end="max(hour_number)"))
            .join(series_df.hint("shuffle_hash"), join_keys)
        )
        start, end = affected_ranges_df.select(
            F.min("start"), least(F.max("end"), lit(max_tail_start))
        ).first()
        in_range_df = self.table.read(version, series_df).filter(
            col("hour_number").between(start, end)
        )
        before_tails_df = in_range_df.join(
            late_series_df.hint("shuffle_hash"), join_keys
        ).filter(f"{HOUR} < tail_start")
        return checkpoint(before_tails_df.select(*join_keys, HOUR, "pickups"))

    def _tails_of(
        self, series_df: DataFrame, tails_table: UpsertTable, version: int
    ) -> DataFrame:
        """Return the tails of the given series before ``version``, possibly with extra rows from the latest version.

        The latest version of ``tails_table`` is current, so it is scanned without a merge. Only the series
        missing from it are looked up and merged from older versions.
        """
        if not version:
            return tails_table.read(version)
        latest_df = tails_table.changes(version - 1).filter(tails_table.near(series_df))
        missing_series_df = checkpoint(
            series_df.join(latest_df.hint("shuffle_hash"), list(self.by), "left_anti")
        )
        return (
            latest_df
            if missing_series_df.isEmpty()
            else latest_df.union(
                checkpoint(tails_table.read(version - 1, matching=missing_series_df))
            )
        )

    def _tails_before(self, version: int, incoming_series_df: DataFrame) -> UpsertTable:
        """Bring the tails table up to date using only committed feature rows, and return it.

        The tails of the incoming series (null for a new series) are written along with the changed ones,
        so each batch reads older versions only once.
        """
        schema = f"{StructType.fromDDL(self.schema)[: len(self.by)].toDDL()}, {_TAIL_COLUMN_DDL}"
        tails_table = UpsertTable(
            self.spark,
            f"{self.path}_tails",
            schema,
            self.by,
            order=[ZONE],
            compact_after=4,
        )
        for pending_version in range(tails_table.next_version(), version):
            changes_df = self.table.changes(pending_version).selectExpr(
                *self.by, HOUR, "pickups", "true AS is_new"
            )
            series_df = checkpoint(
                changes_df.select(*self.by).union(incoming_series_df).distinct()
            )
            previous_tails_df = self._tails_of(series_df, tails_table, pending_version)
            counts_df = (
                repartition_by_row_count(
                    changes_df.union(
                        previous_tails_df.selectExpr(*self.by, "inline(tail)", "false")
                    ),
                    *self.by,
                )
                .groupBy(*self.by, HOUR)
                .agg(*named(pickups="max_by(pickups, is_new)"))
            )
            newest_first_sql = (
                f"sort_array(collect_list(struct({HOUR}, pickups)), false)"
            )
            tail_agg = named(
                tail=f"reverse(slice({newest_first_sql}, 1, {MAX_LOOKBACK_ROWS}))"
            )
            updated_tails_df = counts_df.groupBy(*self.by).agg(*tail_agg)
            tails_table.upsert(
                updated_tails_df.join(
                    series_df.hint("shuffle_hash"), list(self.by), "right"
                ),
                pending_version,
            )
        return tails_table
