"""Tests for partition size, memory, disk usage and driver load as tables grow."""

from contextlib import suppress
from functools import partial
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from curbcast import execution
from curbcast.models.day_ahead import fit_hourly_coefficients
from curbcast.operators import live_counts
from curbcast.operators.features import (
    WARMUP_ROWS,
    compute_feature_upserts,
    clock_features,
    feature_table,
)
from curbcast.operators.splits import split_last_days
from curbcast.operators.zone_history import label_as_of
from curbcast.queries import models
from curbcast.sources import schemas
from curbcast.sources.upserts import UpsertTable
from tests.support import (
    JANUARY,
    at,
    get_executed_plan,
    session_settings,
    collect_stage_metrics,
)

ZONES, HOURS = 500, 400


@pytest.fixture
def counts(spark):
    return spark.range(ZONES * HOURS).selectExpr(
        f"'{JANUARY}' AS batch_month",
        f"id DIV {HOURS} AS zone_id",
        f"TIMESTAMP_NTZ '{at()}' + INTERVAL 1 HOUR * (id % {HOURS}) AS datetime_hour",
        "1 + id % 7 AS pickups",
    )


@pytest.fixture
def task_rows(monkeypatch):
    monkeypatch.setattr(execution, "ROWS_PER_TASK", 8_000)
    return execution.ROWS_PER_TASK


def get_max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_label_as_of_partition_size_is_bounded(counts, table, task_rows):
    label_schema = "zone_id BIGINT, borough STRING, zone_name STRING, service_zone STRING, source STRING"
    schema = f"{label_schema}, revision_id BIGINT, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
    versions_df = table(
        [(1, "North", "Harbour", "Yellow", "lookup", None, None, None)], schema
    )
    assert get_max_partition_rows(label_as_of(counts, versions_df)) <= 2 * task_rows


def test_day_ahead_fit_memory_does_not_grow_with_empty_hours(spark):
    def measure_peak_memory(num_hours):
        counts_df = spark.range(40).selectExpr(
            "id DIV 2 AS zone_id",
            "id AS pickups",
            f"id % 2 * {num_hours} AS hour_number",
        )
        stages = collect_stage_metrics(
            spark, lambda: fit_hourly_coefficients(counts_df, 0, num_hours)
        )
        return sum(stage.peakExecutionMemory() for stage in stages)

    assert measure_peak_memory(100_000) <= 1.1 * measure_peak_memory(200)


def test_feature_upserts_partition_size_is_bounded(counts, task_rows):
    assert (
        get_max_partition_rows(compute_feature_upserts(counts.limit(0), counts))
        <= 2 * task_rows
    )


def test_clock_features_partition_size_is_bounded(counts, task_rows):
    assert (
        get_max_partition_rows(clock_features(counts).filter("lag_1 IS NOT NULL"))
        <= 2 * task_rows
    )


def test_clock_features_shuffle_no_more_bytes_than_unlabelled_counts(spark, counts):
    def measure_shuffle_bytes(df):
        return sum(
            stage.shuffleWriteBytes()
            for stage in collect_stage_metrics(spark, df.toArrow)
        )

    labelled_df = counts.withColumn("zone_name", expr("md5(string(zone_id + pickups))"))
    assert measure_shuffle_bytes(
        clock_features(labelled_df)
    ) <= 1.05 * measure_shuffle_bytes(counts.repartition("batch_month", "zone_id"))


def test_merge_on_read_partition_size_is_bounded(counts, spark, output, task_rows):
    upsert_table = UpsertTable(
        spark, output, counts.schema.toNullable().toDDL(), counts.columns[:3]
    )
    upsert_table.upsert(counts)
    upsert_table.upsert(counts.limit(1))
    assert get_max_partition_rows(upsert_table.read()) <= 2 * task_rows


def test_flag_late_arrivals_does_not_broadcast_trips(spark, table, output):
    rows = [
        (trip_id, (at(), trip_id), (JANUARY, 1, at()), None, None)
        for trip_id in range(9)
    ]
    updates_df = table(rows, live_counts.FREEZABLE_TRIP_STATE_SCHEMA)
    state_table = UpsertTable(
        spark,
        output,
        live_counts.FREEZABLE_TRIP_STATE_SCHEMA,
        ["trip_id"],
        order=["trip_id"],
    )
    state_table.upsert(updates_df)
    existing_df = state_table.read(matching=updates_df.select("trip_id"))
    flagged_df = live_counts.flag_late_arrivals(
        updates_df.select("trip_id", "stamp", "cell"), existing_df, None, 240
    )
    assert flagged_df.collect() == []
    assert "Broadcast" not in get_executed_plan(flagged_df)


def measure_scratch_bytes_per_row(spark, action):
    scratch_dir = Path(urlsplit(execution.get_shared_dir(spark)).path)
    existing_files = set(scratch_dir.rglob("part-*"))
    action()
    total_bytes = 0
    for path in set(scratch_dir.rglob("part-*")) - existing_files:
        # Spark cleans up unreferenced checkpoints asynchronously, so the file may be gone.
        with suppress(FileNotFoundError):
            total_bytes += path.stat().st_size
    return total_bytes / (ZONES * HOURS)


def test_monthly_comparisons_store_features_compressed(spark, counts, output):
    counts.write.parquet(f"{output}/pickup_history.parquet")
    with session_settings(spark, {models.NUM_TREES_CONFIG_KEY: "1"}):
        assert (
            measure_scratch_bytes_per_row(
                spark, partial(models.feature_split_importance, spark, output)
            )
            < 50
        )


@pytest.fixture
def rows_per_feature_task(spark, counts, output):
    """Return a function that measures rows per task in the stage that writes a month's features.

    The query runs on ``counts`` with a single-tree model.
    """
    counts.write.parquet(f"{output}/pickup_history.parquet")

    def measure_rows_per_task(query):
        with session_settings(spark, {models.NUM_TREES_CONFIG_KEY: "1"}):
            stages = collect_stage_metrics(spark, partial(query, spark, output))
        num_rows = ZONES * (HOURS - WARMUP_ROWS)
        return max(
            num_rows / stage.numCompleteTasks()
            for stage in stages
            if stage.outputRecords() == num_rows
        )

    return measure_rows_per_task


def test_explanation_feature_rows_per_task_are_bounded(
    rows_per_feature_task, task_rows
):
    assert rows_per_feature_task(models.explain_forecasts) <= task_rows


def test_comparison_feature_rows_per_task_are_bounded(rows_per_feature_task, task_rows):
    assert rows_per_feature_task(models.model_vs_baseline) <= task_rows


def test_monthly_run_feature_rows_per_task_are_bounded(
    counts, table, output, rows_per_feature_task, task_rows
):
    time_exprs = [
        "datetime_hour AS tpep_pickup_datetime",
        "datetime_hour + INTERVAL 9 MINUTES AS tpep_dropoff_datetime",
    ]
    trips_df = counts.selectExpr(
        *time_exprs, "zone_id AS pulocationid", "2D AS trip_distance", "batch_month"
    )
    empty_trips_df = table([], schemas.TRIPS)
    empty_trips_df.unionByName(trips_df, allowMissingColumns=True).write.parquet(
        f"{output}/trips.parquet"
    )
    lookup_schema = (
        "locationid BIGINT, borough STRING, zone_name STRING, service_zone STRING"
    )
    table([(1, "North", "Harbour", "Yellow")], lookup_schema).write.parquet(
        f"{output}/zone_lookup.parquet"
    )
    assert rows_per_feature_task(models.monthly_run_end_to_end) <= task_rows


def test_retraining_feature_rows_per_task_are_bounded(rows_per_feature_task, task_rows):
    assert rows_per_feature_task(models.retrain_and_promote_model) <= task_rows


def test_tuning_feature_rows_per_task_are_bounded(rows_per_feature_task, task_rows):
    assert rows_per_feature_task(models.tune_demand_model) <= task_rows
