"""Test streaming jobs with out-of-order data, failures and restarts."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from curbcast.exceptions import InputError
from curbcast.operators.features import feature_table
from curbcast.plans import layout
from curbcast.plans.baseline import fit_live_baseline
from curbcast.queries import demand, streams, tables
from curbcast.queries import shared_sql as sql
from curbcast.sources import schemas
from curbcast.sources.upserts import UpsertTable
from curbcast.streaming.forecasts import BaselineScoring, LagFeatures
from curbcast.streaming.monitors import ErrorMonitor, ForecastMatching, LateArrivals
from curbcast.streaming.pickups import (
    CorrectedPickups,
    HourlyPickups,
    ProvisionalPickups,
)
from curbcast.streaming.replay import assign_deliveries_by_time, replay
from tests.support import (
    JANUARY,
    assert_same_rows,
    at,
    run_sql,
    collect_sorted_tuples,
    write_parquet,
)


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


def write_slice_to_inbox(data_dir, table_name, inbox, slice_index, num_slices=3):
    """Write one slice of a randomly ordered table to a stream's input directory."""
    arrow_table = pq.read_table(tables.path(data_dir, table_name))
    Path(inbox).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table.take(list(range(slice_index, arrow_table.num_rows, num_slices))),
        f"{inbox}/{slice_index}.parquet",
    )


def run_with_failure_before_commit(job, data_dir, table_by_inbox):
    """Process three slices, simulating a crash after the second micro-batch is written but before it is committed."""
    for slice_index in range(3):
        for inbox, table_name in table_by_inbox.items():
            write_slice_to_inbox(data_dir, table_name, inbox, slice_index)
        job.catch_up()
        if slice_index == 1:
            for filename in ("1", ".1.crc"):
                Path(job.path("checkpoint"), "commits", filename).unlink(
                    missing_ok=True
                )
    return job.result()


@pytest.mark.parametrize(
    ("job_type", "table_name", "statement"),
    [
        pytest.param(
            CorrectedPickups, "trip_feed", streams.CORRECTED_PICKUPS_SQL, id="corrected"
        ),
        pytest.param(
            LateArrivals, "trip_feed", streams.LATE_ARRIVALS_SQL, id="lateness"
        ),
        pytest.param(
            LagFeatures, "pickup_history", streams.LAG_FEATURES_SQL, id="features"
        ),
        pytest.param(
            ErrorMonitor, "model_predictions", streams.SLIDING_ERRORS_SQL, id="errors"
        ),
    ],
)
def test_out_of_order_data_and_batch_retry_do_not_change_result(
    spark, odd_dir, inbox, output, job_type, table_name, statement
):
    result_df = run_with_failure_before_commit(
        job_type(spark, inbox, output), odd_dir, {inbox: table_name}
    )
    assert_same_rows(result_df, run_sql(odd_dir, statement))


def test_hourly_pickups_are_idempotent_on_batch_retry(spark, odd_dir, inbox, output):
    job = HourlyPickups(spark, inbox, output, tables.path(odd_dir, "zone_lookup"))
    assert_same_rows(
        run_with_failure_before_commit(job, odd_dir, {inbox: "trips"}),
        run_sql(odd_dir, demand.LABELLED_PICKUPS_SQL),
    )


def test_matched_forecasts_are_appended_exactly_once(spark, odd_dir, inbox, output):
    job = ForecastMatching(spark, f"{inbox}/forecasts", output, f"{inbox}/actuals")
    result_df = run_with_failure_before_commit(
        job,
        odd_dir,
        {job.inbox: "external_scores", job.actuals_inbox: "model_predictions"},
    )
    assert_same_rows(result_df, run_sql(odd_dir, streams.MATCHED_FORECASTS_SQL))


def test_baseline_scores_are_appended_exactly_once(spark, odd_dir, inbox, output):
    fit_live_baseline(
        spark, tables.path(odd_dir, "pickup_history"), output, ["2023-11"]
    )
    job = BaselineScoring(spark, inbox, output, f"{output}/{layout.LIVE_BASELINE}")
    result_df = run_with_failure_before_commit(job, odd_dir, {inbox: "pickup_history"})
    assert_same_rows(result_df, run_sql(odd_dir, streams.BASELINE_SCORES_SQL))


@pytest.mark.parametrize("failing_table", ["pickups", "trips"])
def test_partially_written_batch_is_completed_on_restart(
    spark, odd_dir, inbox, output, monkeypatch, failing_table
):
    job = CorrectedPickups(spark, inbox, output, max_files_per_batch=1)
    original_upsert = UpsertTable.upsert

    def failing_upsert(table, changes, version):
        if version == 1 and table.path.endswith(failing_table):
            raise OSError("storage is gone")
        return original_upsert(table, changes, version)

    for slice_index in range(3):
        write_slice_to_inbox(odd_dir, "trip_feed", inbox, slice_index)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is gone"
    ):
        patch.setattr(UpsertTable, "upsert", failing_upsert)
        job.catch_up()
    job.catch_up()
    assert_same_rows(job.result(), run_sql(odd_dir, streams.CORRECTED_PICKUPS_SQL))


def test_start_raises_when_tables_exist_without_checkpoint(
    spark, odd_dir, inbox, output, tmp_path
):
    write_slice_to_inbox(odd_dir, "model_predictions", inbox, 0)
    ErrorMonitor(spark, inbox, output).catch_up()
    restored_dir = shutil.copytree(
        output, tmp_path / "restored", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(InputError, match="no checkpoint"):
        ErrorMonitor(spark, inbox, str(restored_dir)).start()


def test_hourly_window_emits_early_then_closes_and_diverts_late_messages(
    spark, inbox, output
):
    job = ProvisionalPickups(spark, inbox, output, allowance_minutes=60)

    def process_batch(*messages):
        rows = [
            (
                message_id,
                trip_id,
                at(received_hour),
                str(at(pickup_hour)),
                str(at(pickup_hour, 5)),
                1,
                miles,
                JANUARY,
            )
            for message_id, trip_id, received_hour, pickup_hour, miles in messages
        ]
        write_parquet(Path(inbox, f"{messages[0][0]}.parquet"), rows, schemas.TRIP_FEED)
        job.catch_up()
        return collect_sorted_tuples(
            job.result(),
            "hour(datetime_hour)",
            "status",
            "early_count",
            "pickups",
            "diverted_trips",
        )

    assert process_batch((1, 1, 0.5, 0, 1.0)) == [(0, "open", 1, 1, 0)]
    # Three more trips arrive within the allowed lateness, and one of them is then voided.
    assert process_batch(
        (2, 2, 1.2, 0, 1.0),
        (3, 3, 1.3, 0, 1.0),
        (4, 4, 1.4, 0, 1.0),
        (5, 4, 1.9, 0, 0.0),
    ) == [(0, "open", 1, 3, 0)]
    # The window closes at 02:00, so a new trip for it and a correction moving a trip out of it are both late.
    expected_after_close = [(0, "closed", 1, 3, 1), (2, "open", 1, 1, 1)]
    assert (
        process_batch(
            (6, 5, 2.0, 0, 1.0),
            (7, 6, 2.5, 2, 1.0),
            (8, 1, 2.6, 2, 1.0),
            (1, 1, 0.5, 0, 1.0),
        )
        == expected_after_close
    )
    # A message with an on-time timestamp but delayed delivery cannot reopen the window.
    assert process_batch((9, 7, 1.0, 0, 1.0), (6, 5, 2.0, 0, 1.0)) == [
        (0, "closed", 1, 3, 2),
        expected_after_close[1],
    ]
    # A window that opens and closes within one micro-batch has no early count.
    assert process_batch((10, 8, 3.5, 3, 1.0), (11, 9, 6.5, 6, 1.0))[2:] == [
        (3, "closed", None, 1, 0),
        (6, "open", 1, 1, 0),
    ]
    assert collect_sorted_tuples(job.diverted(), "message_id") == [(6,), (8,), (9,)]


def test_provisional_counts_match_sequential_processing(spark, data_dir):
    statement = f"""WITH {sql.MESSAGES_CTE} SELECT *, {sql.IS_CLEAN} AS ok, date_trunc('hour', pickup_time) AS hour,
        hour + INTERVAL 5 HOUR AS closes FROM messages ORDER BY received_at, message_id"""
    key_by_trip = {}
    deadline_by_trip = {}
    diverted = set()
    for message in run_sql(data_dir, statement).to_pylist():
        trip_id, group_key = message["trip_id"], (
            message["batch_month"],
            message["zone_id"],
            message["hour"],
        )
        if message["ok"]:
            deadline_by_trip[trip_id] = min(
                deadline_by_trip.get(trip_id, message["closes"]), message["closes"]
            )
        if (
            trip_id not in deadline_by_trip
            or message["received_at"] < deadline_by_trip[trip_id]
        ):
            key_by_trip[trip_id] = group_key if message["ok"] else None
        elif message["ok"]:
            diverted.add((trip_id, group_key))
    result = streams.stream_provisional_counts(spark, data_dir).collect()
    assert sorted(row[:3] for row in result for _ in range(row.pickups)) == sorted(
        filter(None, key_by_trip.values())
    )
    assert sorted(
        row[:3] for row in result for _ in range(row.diverted_trips)
    ) == sorted(group_key for _, group_key in diverted)


def test_provisional_counts_are_idempotent_on_batch_retry(
    spark, odd_dir, inbox, output
):
    retried_df = run_with_failure_before_commit(
        ProvisionalPickups(spark, inbox, f"{output}/a"), odd_dir, {inbox: "trip_feed"}
    )
    reference_job = ProvisionalPickups(
        spark, inbox, f"{output}/b", max_files_per_batch=1
    )
    reference_job.catch_up()
    assert_same_rows(retried_df, reference_job.result())


def test_provisional_counts_match_corrected_counts_with_unbounded_lateness(
    spark, odd_dir, inbox, output
):
    job = ProvisionalPickups(spark, inbox, output, allowance_minutes=10**8)
    result_df = replay(
        job,
        {inbox: assign_deliveries_by_time(tables.feed(spark, odd_dir), "received_at")},
    )
    assert set(collect_sorted_tuples(result_df, "status", "diverted_trips")) == {
        ("open", 0)
    }
    counts_df = result_df.filter("pickups > 0").select(
        "batch_month", "zone_id", "datetime_hour", "pickups"
    )
    assert_same_rows(counts_df, run_sql(odd_dir, streams.CORRECTED_PICKUPS_SQL))
