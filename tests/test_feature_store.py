"""Tests for feature store shuffle volume and its handling of late data, gaps and nulls."""

import pytest
from pyspark.sql import functions as F

from curbcast.columns import SERIES_KEYS, ZONE_HOUR_KEYS
from curbcast.operators.features import history_features
from curbcast.sources import schemas
from curbcast.sources.feature_store import FeatureStore
from tests.support import (
    JANUARY,
    assert_same_rows,
    at,
    session_settings,
    collect_stage_metrics,
)


@pytest.fixture
def store(spark, output):
    """Yield an empty feature store with automatic broadcast joins disabled."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield FeatureStore(
            spark,
            output,
            f"{schemas.HOURLY_COUNTS}, {schemas.HISTORY_FEATURES}",
            SERIES_KEYS,
        )


@pytest.fixture
def add(store, table):
    """Return a function that upserts batches of rows into the store in order."""

    def upsert_batches(*batches):
        for rows in batches:
            store.table.upsert(
                store.changes(
                    table(rows, schemas.HOURLY_COUNTS), store.table.next_version()
                )
            )

    return upsert_batches


@pytest.fixture
def at_once(table):
    """Return a function that fully recomputes features over the combined batches."""

    def recompute_features(*batches):
        counts_df = table(
            [row for batch in batches for row in batch], schemas.HOURLY_COUNTS
        )
        return history_features(
            counts_df.groupBy(*ZONE_HOUR_KEYS).agg(F.sum("pickups").alias("pickups"))
        )

    return recompute_features


def counts(zone_ids, hours, month=JANUARY):
    return [
        (month, zone_id, at(hour), 1 + (hour * hour + (zone_id or 0)) % 23)
        for zone_id in zone_ids
        for hour in hours
    ]


def count_shuffled_rows(spark, action):
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def test_new_hours_are_shuffled_once(spark, add):
    add(counts(range(10), range(200)))
    batch = counts(range(10), range(200, 3000))
    assert count_shuffled_rows(spark, lambda: add(batch)) < 1.5 * len(batch)


def test_late_counts_do_not_shuffle_history_repeatedly(spark, store, add, at_once):
    history = counts(range(400), range(400))
    late_batch = counts(range(0, 400, 10), [100])
    add(history)
    assert count_shuffled_rows(spark, lambda: add(late_batch)) < 1.6 * len(history)
    assert_same_rows(store.read(), at_once(history, late_batch))


def test_matches_full_recompute_with_gaps_new_series_and_late_data(store, add, at_once):
    batches = [
        counts([1, 2, 3, 5], range(0, 800, 2)),
        counts([1, 5], range(800, 820)) + counts([3], [463, 464, 465]),
        [],
        counts([4], range(700, 900)) + counts([1], [-100_000, 819, 819, 820]),
        counts([1, 5], range(821, 830)) + counts([3], [5000]),
        counts([2, 3], range(830, 840)) + counts([5], [3, 840]),
        counts([1, 2, 4, 6], [900]),
    ]
    add(*batches)
    assert_same_rows(store.read(), at_once(*batches))


def test_null_series_keys_have_no_history_and_null_values_are_preserved(
    store, add, at_once
):
    def make_null_key_rows(hours):
        return counts([None], hours) + counts([1], hours, month=None)

    first_batch = counts([1, 2], range(200)) + [
        (JANUARY, 2, None, 4),
        (JANUARY, 1, at(200), None),
        (JANUARY, 3, None, 1),
    ]
    second_batch = (
        counts([1, 2], range(201, 230)) + counts([1], [5]) + [(JANUARY, 3, None, 2)]
    )
    add(
        first_batch + make_null_key_rows(range(200)),
        second_batch + make_null_key_rows(range(190, 230)),
    )
    early_null_key_df = at_once(make_null_key_rows(range(190)))
    assert_same_rows(
        store.read(),
        at_once(first_batch, second_batch, make_null_key_rows(range(190, 230))).union(
            early_null_key_df
        ),
    )


def test_read_shuffles_only_rows_affected_by_late_counts(spark, store, add, at_once):
    history = counts(range(40), range(1000)) + counts([40], range(0, 1000, 6))
    batch = (
        counts(range(40), range(1000, 1200))
        + counts([3, 40], [-100_000])
        + counts([4], [999])
    )
    add(history, batch)
    assert (
        count_shuffled_rows(spark, lambda: store.read().toArrow())
        < (len(history) + len(batch)) / 3
    )
    assert_same_rows(store.read(), at_once(history, batch))


def test_overlapping_batches_merge_to_one_row_per_zone_hour(store, add, at_once):
    batches = [
        counts([1], range(400)),
        counts([2], range(0, 400, 2)),
        counts([1, 2, 2], [0, 201, 398]),
    ]
    add(*batches)
    assert_same_rows(store.read(), at_once(*batches))


def test_null_hour_in_later_batch_does_not_duplicate_keys(store, add):
    add(counts([1], range(400)), [(JANUARY, 1, None, 7)])
    assert store.read().count() == 401
    assert_same_rows(
        store.read(), store.table.read().drop("hour_number", "reach_start")
    )
