"""Tests for error metrics, column resolution and dashboard input validation."""

import math

import pytest
from pyspark.errors import SparkRuntimeException

from curbcast.exceptions import MissingColumnError
from curbcast.operators import dashboard, evaluation
from curbcast.operators.predictions import (
    validate_score_batches,
    resolve_prediction_columns,
)
from tests.support import JANUARY, NAN, at, collect_sorted_tuples

SCORES = [
    (1, 10, 7.0),
    (1, 20, 24.0),
    (2, 0, 1.0),
    (3, 0, 0.0),
    (4, 5, None),
    (4, 7, NAN),
]
ZONES_SCHEMA = "zone_id BIGINT, borough STRING, zone_name STRING, service_zone STRING"


@pytest.fixture
def predictions(table):
    return table(
        [(JANUARY, *row) for row in SCORES],
        "batch_month STRING, zone_id BIGINT, pickups BIGINT, pred DOUBLE",
    )


def test_errors_overall_and_by_zone(predictions, table):
    assert collect_sorted_tuples(evaluation.compute_overall_metrics(predictions)) == [
        (JANUARY, 6, 4, 2, math.sqrt(6.5))
    ]
    errors_df = evaluation.enrich_zone_errors(
        evaluation.compute_errors_by_zone(predictions),
        table([(1, "B", "Z", "S")], ZONES_SCHEMA),
    )
    assert collect_sorted_tuples(errors_df.drop("batch_month")) == [
        (1, 2, 3.5, math.sqrt(12.5), 15, 19.5, "B", "Z", "S", 3.5 / 15),
        (2, 1, 1, 1, 0, 0, None, None, None, math.inf),
        (3, 1, 0, 0, 0, 0, None, None, None, math.inf),
    ]
    assert collect_sorted_tuples(
        evaluation.get_top_zones_by_relative_error(errors_df), "zone_id", "ratio_rank"
    ) == [(1, 1)]


def test_labelled_report_groups_by_available_label_columns(predictions):
    unlabelled_df = evaluation.compute_errors_by_labelled_zone(predictions)
    assert collect_sorted_tuples(unlabelled_df, "zone_id", "n", "mae", "mae_rank") == [
        (1, 2, 3.5, 1),
        (2, 1, 1, 2),
        (3, 1, 0, 3),
        (4, 2, None, 4),
    ]
    labelled_df = evaluation.compute_errors_by_labelled_zone(
        predictions.selectExpr("*", "nullif(string(pickups), '0') AS zone_name")
    )
    assert collect_sorted_tuples(labelled_df, "zone_id", "zone_name", "mae_rank") == [
        (1, "10", 2),
        (1, "20", 1),
        (4, "5", 3),
        (4, "7", 4),
    ]


@pytest.mark.parametrize(
    "names",
    [
        ("PULocationID", "y_true", "prediction"),
        ("zone_id", "actual", "y_pred"),
        ("zone_id", "target", "pred"),
    ],
)
def test_column_aliases_produce_same_metrics(predictions, names):
    resolved_df = resolve_prediction_columns(predictions.toDF("batch_month", *names))
    assert collect_sorted_tuples(
        evaluation.compute_unkeyed_errors_by_zone(resolved_df)
    ) == [
        (*row, 0)
        for row in collect_sorted_tuples(evaluation.compute_errors_by_zone(predictions))
    ]
    assert evaluation.compute_errors_by_segment(resolved_df).isEmpty()


def test_first_matching_alias_takes_precedence_even_if_all_null(predictions):
    multi_alias_df = predictions.withColumnRenamed("pred", "prediction").selectExpr(
        "*", "double(NULL) AS y_pred"
    )
    assert evaluation.compute_unkeyed_errors_by_zone(
        resolve_prediction_columns(multi_alias_df)
    ).isEmpty()


@pytest.mark.parametrize(
    ("column", "accepted"),
    [
        ("zone_id", "zone_id, pulocationid"),
        ("pickups", "pickups, y_true, actual, target"),
        ("pred", "pred, y_pred, prediction"),
    ],
)
def test_unresolved_column_error_lists_accepted_aliases(predictions, column, accepted):
    with pytest.raises(MissingColumnError, match=accepted):
        resolve_prediction_columns(predictions.drop(column))


def test_validation_error_lists_all_missing_columns(predictions):
    with pytest.raises(MissingColumnError, match="absent: datetime_hour, pred;"):
        dashboard.validate_predictions(predictions.drop("pred"))
    with pytest.raises(
        MissingColumnError, match="absent: pulocationid, datetime_hour, y_true, y_pred;"
    ):
        validate_score_batches(predictions)


def test_dashboard_rejects_malformed_timestamps_but_allows_missing(predictions):
    def parse_timestamps(text):
        validated_df = dashboard.validate_predictions(
            predictions.selectExpr("*", f"'{text}' AS datetime_hour")
        )
        return set(collect_sorted_tuples(validated_df, "datetime_hour"))

    assert parse_timestamps("2024-01-01T03:00:00") == {(at(3),)}
    assert parse_timestamps("") == {(None,)}
    with pytest.raises(SparkRuntimeException, match="unreadable time: noon"):
        parse_timestamps("noon")


def test_unlabelled_predictions_use_zone_lookup_labels(predictions, table):
    zones_df = table([(1, "South", "Quay", "S"), (3, "North", None, "S")], ZONES_SCHEMA)
    options = collect_sorted_tuples(
        dashboard.build_zone_options(predictions, zones_df), "option_position", "label"
    )
    assert options == [
        (1, "3 — North — nan"),
        (2, "1 — South — Quay"),
        (3, "2 — nan — nan"),
        (4, "4 — nan — nan"),
    ]


def test_sort_series_by_zone_or_hour(table):
    rows = [(JANUARY, 2, at(0)), (JANUARY, 1, at(1)), (JANUARY, 1, at(0))]
    series_df = table(
        rows, "batch_month STRING, zone_id BIGINT, datetime_hour TIMESTAMP_NTZ"
    )
    assert dashboard.sort_series(series_df).collect() == [rows[2], rows[1], rows[0]]
    assert dashboard.sort_series(series_df, by_zone=False).collect() == [
        rows[2],
        rows[0],
        rows[1],
    ]
