"""Tests for lag features, rolling means, warm-up filtering and incremental updates."""

import pytest
from pyspark.sql import functions as F

from curbcast.columns import ZONE_HOUR_KEYS
from curbcast.operators import features
from curbcast.sources import schemas
from tests.support import JANUARY, assert_same_rows, at, collect_sorted_tuples


def make_linear_series(zone_id, length, month=JANUARY):
    """Build rows spaced two hours apart, where row ``i`` has ``i`` pickups."""
    return [(month, zone_id, at(2 * i), i) for i in range(1, length + 1)]


@pytest.fixture
def counts(table):
    return table(
        make_linear_series(1, 170)
        + make_linear_series(2, 25)
        + make_linear_series(3, 24)
        + make_linear_series(1, 24, "2024-02"),
        schemas.HOURLY_COUNTS,
    )


def test_lags_are_row_based_and_rolling_means_require_full_window(counts):
    for row in features.add_rolling_means(features.add_lag_features(counts)).collect():
        i = row.pickups
        assert [row[f"lag_{k}"] for k in features.LAGS] == [
            i - k if i > k else None for k in features.LAGS
        ]
        assert [row[f"roll_mean_{k}"] for k in features.ROLLING_WINDOW_SIZES] == [
            i - (k + 1) / 2 if i > k else None for k in features.ROLLING_WINDOW_SIZES
        ]


def test_warmup_drops_24_rows_and_flags_start_at_row_169(counts):
    actual = collect_sorted_tuples(
        features.feature_table(counts),
        "zone_id",
        "pickups",
        "has_lag_168",
        "has_roll_168",
    )
    assert actual == [
        *((1, i, i > 168, i > 168) for i in range(25, 171)),
        (2, 25, 0, 0),
    ]


@pytest.mark.parametrize("derive", [features.history_features, features.clock_features])
def test_count_affects_only_later_rows_in_same_series(counts, derive):
    predicate = f"batch_month = '{JANUARY}' AND zone_id = 1 AND datetime_hour {{}} TIMESTAMP_NTZ '{at(40)}'"
    modified_df = counts.selectExpr(
        "* EXCEPT (pickups)", f"if({predicate.format('=')}, 1000, pickups) AS pickups"
    )
    before_df, after_df = (derive(df).drop("pickups") for df in (counts, modified_df))
    assert_same_rows(
        before_df.filter(f"NOT ({predicate.format('>')})"),
        after_df.filter(f"NOT ({predicate.format('>')})"),
    )
    assert not after_df.exceptAll(before_df).isEmpty()


def test_clock_features_treat_missing_hours_as_zero(counts):
    row = features.clock_features(counts).filter("zone_id = 1 AND pickups = 13").first()
    assert (row.lag_1, row.lag_2, row.lag_24, row.lag_168, row.roll_mean_3) == (
        0,
        12,
        1,
        None,
        4,
    )


def test_clock_features_handle_duplicates_nulls_and_out_of_month_rows(table):
    rows = [
        (JANUARY, 1, at(0), 2),
        (JANUARY, 1, at(0), 2),
        (JANUARY, 1, at(1, minutes=30), 5),
        (JANUARY, 1, at(2), None),
        (JANUARY, 1, at(3), 1),
        (JANUARY, None, at(2), 6),
        (JANUARY, None, at(3), 7),
        (JANUARY, 1, None, 9),
        (JANUARY, 1, at(-1), 9),
        (None, 1, at(2), 9),
    ]
    features_df = features.clock_features(table(rows, schemas.HOURLY_COUNTS))
    assert collect_sorted_tuples(
        features_df,
        "zone_id",
        "datetime_hour",
        "pickups",
        "lag_1",
        "lag_2",
        "roll_mean_3",
    ) == [
        (1, at(0), 2, None, None, None),
        (1, at(0), 2, None, None, None),
        (1, at(1, minutes=30), 5, 4, None, None),
        (1, at(2), None, 5, 4, None),
        (1, at(3), 1, 0, 5, 3),
        (None, at(2), 6, 0, 0, None),
        (None, at(3), 7, 6, 0, 2),
    ]
    assert features.clock_features(table([], schemas.HOURLY_COUNTS)).isEmpty()


def test_next_hour_features_match_features_of_appended_row(counts, table):
    next_hour_df = table(
        [(JANUARY, zone_id, at(341), 0) for zone_id in (1, 2, 3)], schemas.HOURLY_COUNTS
    )
    expected_df = (
        features.feature_table(counts.union(next_hour_df))
        .filter("pickups = 0")
        .drop("pickups")
    )
    assert_same_rows(
        features.build_next_hour_features(counts).filter(f"batch_month = '{JANUARY}'"),
        expected_df,
    )


@pytest.mark.parametrize("hour", [20, 21, 400, 401])
def test_upsert_recomputes_changed_row_and_next_168_rows(table, hour):
    existing_df = table(
        make_linear_series(1, 400) + make_linear_series(2, 30), schemas.HOURLY_COUNTS
    )
    batch_df = table([(JANUARY, 1, at(hour), 5)], schemas.HOURLY_COUNTS)
    upserts_df = features.compute_feature_upserts(existing_df, batch_df)
    merged_df = (
        features.history_features(existing_df)
        .join(upserts_df, list(ZONE_HOUR_KEYS), "left_anti")
        .union(upserts_df)
    )
    totals_df = (
        existing_df.union(batch_df)
        .groupBy(*ZONE_HOUR_KEYS)
        .agg(F.sum("pickups").alias("pickups"))
    )
    assert upserts_df.count() == 169
    assert_same_rows(merged_df, features.history_features(totals_df))
