"""Tests that the read cost of a small batch with one very late row is roughly independent of history size."""

import pytest

from curbcast.operators.features import history_features
from curbcast.sources import schemas
from curbcast.sources.feature_store import FeatureStore
from curbcast.sources.upserts import UpsertTable
from tests.support import assert_same_rows, at

COUNTS_SCHEMA = "zone_id BIGINT, datetime_hour TIMESTAMP_NTZ, pickups BIGINT"


def get_input_records_by_stage(spark):
    """Return the number of input records read so far in this session, keyed by stage ID."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        jvm_context.statusStore()
        .stageList(None, False, False, empty_quantiles, None)
        .take(100)
    )
    return {
        stage.stageId(): stage.inputRecords()
        for stage in map(stages.apply, range(stages.size()))
    }


def measure_input_records(spark, action):
    prior_stages = get_input_records_by_stage(spark)
    action()
    return sum(
        num_records
        for stage_id, num_records in get_input_records_by_stage(spark).items()
        if stage_id > max(prior_stages)
    )


def test_lookup_of_recent_and_old_keys_reads_bounded_records(spark, table, output):
    records_read = []
    for size in (50_000, 500_000):
        upsert_table = UpsertTable(
            spark, f"{output}/{size}", "id BIGINT, value BIGINT", ["id"], order=["id"]
        )
        upsert_table.upsert(
            spark.range(0, size, numPartitions=2).selectExpr("id", "-id AS value")
        )
        keys_df = table(
            [(7,), *((key,) for key in range(size - 100, size))], "id BIGINT"
        )
        records_read.append(
            measure_input_records(spark, upsert_table.read(matching=keys_df).collect)
        )
    assert 101 <= min(records_read) <= max(records_read) <= 3 * 1024


def test_feature_upsert_with_late_row_does_not_scale_with_history(spark, table, output):
    def make_counts(start_hour, end_hour):
        hour_expr = (
            f"TIMESTAMP_NTZ '{at()}' + INTERVAL 1 HOUR * (id DIV 3) AS datetime_hour"
        )
        return spark.range(3 * start_hour, 3 * end_hour).selectExpr(
            "id % 3 AS zone_id", hour_expr, "id % 11 AS pickups"
        )

    def measure_upsert_reads(num_hours):
        store = FeatureStore(
            spark,
            f"{output}/{num_hours}",
            f"{COUNTS_SCHEMA}, {schemas.HISTORY_FEATURES}",
            ["zone_id"],
        )
        batches = [make_counts(0, num_hours), make_counts(num_hours, num_hours + 1)]
        batches.append(
            make_counts(num_hours + 1, num_hours + 2).union(
                table([(1, at(500), 5)], COUNTS_SCHEMA)
            )
        )
        for version, batch_df in enumerate(batches[:2]):
            store.table.upsert(store.changes(batch_df, version))
        records_read = measure_input_records(
            spark, lambda: store.table.upsert(store.changes(batches[2], 2))
        )
        totals_df = (
            make_counts(0, num_hours + 1)
            .union(batches[2])
            .groupBy("zone_id", "datetime_hour")
            .sum("pickups")
        )
        assert_same_rows(
            store.read(),
            history_features(totals_df.toDF(*batches[0].columns), by=["zone_id"]),
        )
        return records_read

    assert measure_upsert_reads(40_000) == pytest.approx(
        measure_upsert_reads(4_000), rel=0.6
    )
