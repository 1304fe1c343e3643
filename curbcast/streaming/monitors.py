"""Streaming jobs that monitor feed latency and forecast errors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbcast.columns import HOUR, MONTH, ZONE
from curbcast.execution import is_local
from curbcast.functions.clock import hour_number
from curbcast.functions.errors import row_errors
from curbcast.functions.expressions import named
from curbcast.operators import feed
from curbcast.operators.predictions import (
    drop_unscored,
    parse_external_forecasts,
    match_new_forecasts_to_actuals,
)
from curbcast.sources import schemas
from curbcast.sources.upserts import MERGE_MAX, MERGE_SUM, UpsertTable
from curbcast.streaming.job import StreamJob

_ARRIVALS_SCHEMA = "batch_month STRING, zone_id BIGINT, datetime_hour TIMESTAMP_NTZ, y_pred DOUBLE, pickups BIGINT"


@dataclass
class LateArrivals(StreamJob):
    """Track message counts and delays per pickup hour, counting each message once.

    Redeliveries are deduplicated by a stateful aggregation of each message's first and last batch
    time. Unlike ``dropDuplicates``, it partially aggregates before the shuffle, so a heavily
    duplicated message does not skew a single task.
    """

    late_after_minutes: float = feed.LATE_AFTER_MINUTES

    def default_settings(self) -> dict[str, str]:
        """Use the RocksDB state store: a message may be redelivered at any time, so the state must keep all IDs."""
        prefix = "spark.sql.streaming.stateStore"
        settings = {
            f"{prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
            f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
            f"{prefix}.rocksdb.trackTotalNumberOfRows": "false",
        }
        if is_local(self.spark):
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        return settings

    def writer(self) -> DataStreamWriter:
        delays_df = feed.compute_message_delays(
            feed.parse_messages(self.arrivals(schemas.TRIP_FEED))
        )
        deduplicated_df = (
            delays_df.selectExpr("*", "current_timestamp() AS batch_time")
            .groupBy(*delays_df.columns)
            .agg(*named(is_new="min(batch_time) = max(batch_time)"))
            .filter("is_new")
        )
        return deduplicated_df.writeStream.outputMode("update").foreachBatch(
            self._store
        )

    def result(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> UpsertTable:
        schema = "datetime_hour TIMESTAMP_NTZ, messages BIGINT, late_messages BIGINT, max_delay_min DOUBLE"
        merge_rules = {
            "messages": MERGE_SUM,
            "late_messages": MERGE_SUM,
            "max_delay_min": MERGE_MAX,
        }
        return UpsertTable(self.spark, self.path("delays"), schema, [HOUR], merge_rules)

    def _store(self, delays_df: DataFrame, batch_id: int) -> None:
        if not self._table().upsert(
            feed.aggregate_delay_stats(delays_df, self.late_after_minutes), batch_id
        ):
            # Evaluate a retried batch even though it is already committed, or Spark would not save its state.
            delays_df.write.format("noop").mode("overwrite").save()


@dataclass
class ErrorMonitor(StreamJob):
    """Track each zone's forecast error over sliding windows of wall-clock time.

    The table stores running sums that each batch increments, so windows accept late rows at no extra cost.
    """

    period_hours: int = 24
    slide_hours: int = 6

    def writer(self) -> DataStreamWriter:
        errors_df = drop_unscored(self.arrivals(schemas.PREDICTIONS)).withColumns(
            row_errors()
        )
        return errors_df.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        sums_df = self._table().read()
        return sums_df.selectExpr(
            ZONE, "period_start", "n", "abs_err / n AS mae", "sqrt(sq_err / n) AS rmse"
        )

    def _table(self) -> UpsertTable:
        schema = "zone_id BIGINT, period_start TIMESTAMP_NTZ, n BIGINT, abs_err DOUBLE, sq_err DOUBLE"
        merge_rules = {"n": MERGE_SUM, "abs_err": MERGE_SUM, "sq_err": MERGE_SUM}
        return UpsertTable(
            self.spark, self.path("errors"), schema, [ZONE, "period_start"], merge_rules
        )

    def _store(self, errors_df: DataFrame, batch_id: int) -> None:
        window = F.window(
            HOUR, f"{self.period_hours} hours", f"{self.slide_hours} hours"
        )
        sums_df = (
            errors_df.withColumn("period_start", window["start"])
            .groupBy(ZONE, "period_start")
            .agg(*named(n="count(*)", abs_err="sum(abs_err)", sq_err="sum(sq_err)"))
        )
        self._table().upsert(sums_df, batch_id)


@dataclass
class ForecastMatching(StreamJob):
    """Join external forecasts from ``inbox`` with actual counts from ``actuals_inbox``, in any arrival order.

    Either side may be arbitrarily late, so a stream-stream join could never evict its state. Past
    arrivals are stored in a table instead, from which each batch reads only the hours it references.
    """

    actuals_inbox: str

    def writer(self) -> DataStreamWriter:
        forecasts_df = parse_external_forecasts(
            self.arrivals(schemas.EXTERNAL_FORECASTS)
        )
        actuals_df = self.arrivals(schemas.HOURLY_COUNTS, self.actuals_inbox)
        return forecasts_df.unionByName(
            actuals_df, allowMissingColumns=True
        ).writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self._matches().read()

    def _matches(self) -> UpsertTable:
        return UpsertTable(
            self.spark, self.path("matches"), f"{_ARRIVALS_SCHEMA}, abs_err DOUBLE"
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        history_table = UpsertTable(
            self.spark,
            self.path("arrivals"),
            f"{_ARRIVALS_SCHEMA}, hour_number BIGINT",
            order=["hour_number"],
        )
        batch_df = batch_df.withColumn("hour_number", hour_number(HOUR))
        history_df = history_table.read(
            before=batch_id, matching=batch_df.select(MONTH, "hour_number")
        )
        self.store_together(
            batch_id,
            [
                (history_table, batch_df),
                (self._matches(), match_new_forecasts_to_actuals(batch_df, history_df)),
            ],
        )
