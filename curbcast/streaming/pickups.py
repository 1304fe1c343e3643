"""Streaming jobs that compute hourly demand from incoming trip files and the live trip feed."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from curbcast.columns import HOUR, ZONE_HOUR_KEYS
from curbcast.functions.expressions import literal, named
from curbcast.operators import feed, live_counts
from curbcast.operators.cleaning import standardise_trip_columns
from curbcast.operators.demand import enrich_pickups, hourly_pickups
from curbcast.operators.zones import normalize_zone_lookup
from curbcast.sources import files, schemas
from curbcast.sources.inputs import scan_zone_lookup
from curbcast.sources.upserts import MERGE_EARLIEST, MERGE_SUM, UpsertTable
from curbcast.streaming.job import StreamJob

_HAS_PICKUPS_FILTER = "pickups > 0"


@dataclass
class HourlyPickups(StreamJob):
    """Incrementally update the enriched pickups table as trip files arrive, however late.

    Each batch adds its counts to the stored totals. No hour is ever final, so a streaming
    aggregation would have to keep every zone-hour in its state; this query is stateless.
    """

    lookup_path: str

    def writer(self) -> DataStreamWriter:
        return standardise_trip_columns(
            self.arrivals(schemas.TRIPS)
        ).writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            self.path("pickups"),
            schemas.PICKUPS,
            ZONE_HOUR_KEYS,
            {"pickups": MERGE_SUM},
        )

    def _store(self, trips_df: DataFrame, batch_id: int) -> None:
        zones_df = normalize_zone_lookup(scan_zone_lookup(self.spark, self.lookup_path))
        self._table().upsert(
            enrich_pickups(hourly_pickups(trips_df), zones_df), batch_id
        )


@dataclass
class CorrectedPickups(StreamJob):
    """Maintain accurate hourly counts from a feed with redelivered, corrected and voided trips.

    A state table stores each trip's current zone-hour, so a correction can retract its previous count.
    """

    def writer(self) -> DataStreamWriter:
        messages_df = live_counts.assign_zone_hours(
            feed.parse_messages(self.arrivals(schemas.TRIP_FEED))
        )
        return messages_df.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self._counts().read()

    def _counts(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            self.path("pickups"),
            schemas.HOURLY_COUNTS,
            ZONE_HOUR_KEYS,
            {"pickups": MERGE_SUM},
            _HAS_PICKUPS_FILTER,
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        state_table = UpsertTable(
            self.spark,
            self.path("trips"),
            live_counts.TRIP_STATE_SCHEMA,
            ["trip_id"],
            order=["trip_id"],
        )
        state_df = state_table.read(
            before=batch_id, matching=batch_df.select("trip_id")
        )
        state_table.upsert(live_counts.get_trip_updates(batch_df, state_df), batch_id)
        self._counts().upsert(
            live_counts.compute_count_deltas(state_table.changes(batch_id)), batch_id
        )


@dataclass
class ProvisionalPickups(StreamJob):
    """Publish provisional hourly counts, close each hour after the allowed lateness, and divert late messages.

    The feed clock is the maximum ``received_at`` seen so far. An hour closes when the clock reaches
    its end plus ``allowance_minutes``, after which its count is final. A Spark watermark would drop
    late messages; this job keeps them in :meth:`diverted`, for a batch merge to reconcile.
    """

    allowance_minutes: int = feed.LATE_AFTER_MINUTES

    def writer(self) -> DataStreamWriter:
        messages_df = live_counts.assign_zone_hours(
            feed.parse_messages(self.arrivals(schemas.TRIP_FEED))
        )
        return messages_df.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        """Return each zone-hour's status ('open' or 'closed'), early and current counts, and number of late trips.

        ``early_count`` is the first count published while the hour was open, or null if there was none.
        """
        next_batch_id = self._counts().next_version()
        status_sql = f"if({self._is_closed(self._clock_before(next_batch_id))}, 'closed', 'open') AS status"
        late_counts_df = (
            self.diverted()
            .filter(f"{HOUR} IS NOT NULL")
            .groupBy(*ZONE_HOUR_KEYS)
            .agg(*named(diverted_trips="count(DISTINCT trip_id)"))
        )
        return (
            replace(self._counts(), present="true")
            .read(before=next_batch_id)
            .join(late_counts_df, list(ZONE_HOUR_KEYS), "full")
            .fillna(0, ["pickups", "diverted_trips"])
            .selectExpr(
                *ZONE_HOUR_KEYS, status_sql, "early_count", "pickups", "diverted_trips"
            )
        )

    def diverted(self) -> DataFrame:
        """Return the late messages with their zone-hour, which is null for messages that void a trip."""
        late_df = self._journal().read().filter("NOT in_time")
        return late_df.selectExpr(
            "stamp.message_id", "trip_id", "stamp.received_at", "cell.*"
        ).distinct()

    def _counts(self) -> UpsertTable:
        schema = f"{schemas.HOURLY_COUNTS}, early_count BIGINT"
        merge_rules = {"pickups": MERGE_SUM, "early_count": MERGE_EARLIEST}
        return UpsertTable(
            self.spark,
            self.path("pickups"),
            schema,
            ZONE_HOUR_KEYS,
            merge_rules,
            _HAS_PICKUPS_FILTER,
        )

    def _journal(self) -> UpsertTable:
        return UpsertTable(
            self.spark, self.path("journal"), live_counts.CLASSIFIED_ARRIVALS_SCHEMA
        )

    def _is_closed(self, feed_clock: datetime | None) -> str:
        return f"{live_counts.window_close_time_sql(HOUR, self.allowance_minutes)} <= {literal(feed_clock)}"

    def _clock_file(self, batch_id: int) -> str:
        """Return the batch's clock file path. Only the latest batch can be retried, so two alternating files suffice."""
        return self.path(f"clock/{batch_id % 2}")

    def _clock_before(self, batch_id: int) -> datetime | None:
        text = (
            files.read_text(self.spark, self._clock_file(batch_id - 1))
            if batch_id
            else ""
        )
        return datetime.fromisoformat(text) if text else None

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        state_table = UpsertTable(
            self.spark,
            self.path("trips"),
            live_counts.FREEZABLE_TRIP_STATE_SCHEMA,
            ["trip_id"],
            order=["trip_id"],
        )
        journal = self._journal()
        feed_clock = self._clock_before(batch_id)
        state_df = state_table.read(
            before=batch_id, matching=batch_df.select("trip_id")
        )
        journal.upsert(
            live_counts.flag_late_arrivals(
                batch_df, state_df, feed_clock, self.allowance_minutes
            ),
            batch_id,
        )

        classified_df = journal.changes(batch_id)
        feed_clock = (
            classified_df.selectExpr("max(arrived_at)").first()[0] or feed_clock
        )
        files.write_text(
            self.spark,
            self._clock_file(batch_id),
            feed_clock.isoformat() if feed_clock else "",
        )
        updates_df = live_counts.apply_on_time_updates(classified_df)
        early_count_sql = (
            f"if({self._is_closed(feed_clock)}, NULL, pickups) AS early_count"
        )
        deltas_df = live_counts.compute_count_deltas(updates_df).selectExpr(
            "*", early_count_sql
        )
        self.store_together(
            batch_id, [(state_table, updates_df), (self._counts(), deltas_df)]
        )
