"""Monthly retraining with champion/challenger model promotion."""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbcast.columns import MONTH
from curbcast.execution import run_concurrently, small_table
from curbcast.models import storage
from curbcast.models.boosted import DEFAULT_SETTINGS, TreeSettings, score_gbt, train_gbt
from curbcast.operators.splits import split_last_days, get_train_test_sets
from curbcast.sources import files
from curbcast.sources.inputs import scan_features
from curbcast.sources.monthly import Months, collect_months, filter_months

_MAE_EXPR = "avg(abs(pickups - pred))"
_DECISION_FILE = "decision.json"
_DECISION_SCHEMA = (
    "batch_month STRING, train_rows BIGINT, test_rows BIGINT, zone_categories BIGINT, naive_mae DOUBLE, "
    "candidate_mae DOUBLE, incumbent_month STRING, incumbent_mae DOUBLE, promoted BOOLEAN"
)


def retrain_and_promote(
    spark: SparkSession,
    features_path: str,
    models_path: str,
    months: Months = None,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a candidate model per month of stored features, and promote it if its MAE beats the incumbent's.

    Both are evaluated on the month's holdout set, and a tie keeps the incumbent. Each decision is saved
    alongside its candidate and never recomputed, so later runs skip months that already have one.
    Returns the decisions for the requested months that have training rows.
    """
    train, test = get_train_test_sets(
        split_last_days(scan_features(spark, features_path, months))
    )
    months, decisions = collect_months(train), _load_decisions(spark, models_path)
    pending_months = [month for month in months if month not in decisions]

    def train_candidate(month: str) -> dict:
        model = train_gbt(filter_months(train, [month]), settings)
        storage.save_model(spark, model, storage.month_folder(models_path, month))
        metrics = score_gbt(model, filter_months(test, [month])).selectExpr(
            "count(*) AS test_rows",
            "avg(abs(pickups - lag_1)) AS naive_mae",
            f"{_MAE_EXPR} AS candidate_mae",
        )
        training_stats = {
            "train_rows": model.categories.training_rows,
            "zone_categories": model.categories.count,
        }
        return {MONTH: month, **training_stats, **metrics.first().asDict()}

    for candidate in run_concurrently(
        spark, [partial(train_candidate, month) for month in pending_months]
    ):
        month, incumbent_mae = candidate[MONTH], None
        incumbent_month = max(
            (m for m in decisions if m < month and decisions[m]["promoted"]),
            default=None,
        )
        if incumbent_month is not None:
            model = storage.load_model(
                spark, storage.month_folder(models_path, incumbent_month)
            )
            incumbent_mae = (
                score_gbt(model, filter_months(test, [month]))
                .selectExpr(_MAE_EXPR)
                .first()[0]
            )
        promoted = incumbent_month is None or candidate["candidate_mae"] < incumbent_mae
        decisions[month] = dict(
            candidate,
            incumbent_month=incumbent_month,
            incumbent_mae=incumbent_mae,
            promoted=promoted,
        )
        files.write_text(
            spark,
            _get_decision_path(models_path, month),
            json.dumps(decisions[month], indent=2),
        )
    columns = StructType.fromDDL(_DECISION_SCHEMA).names
    return small_table(
        spark,
        ([decisions[month][name] for name in columns] for month in months),
        _DECISION_SCHEMA,
    )


def get_promoted_model_path(spark: SparkSession, models_path: str) -> str | None:
    """Return the directory of the latest promoted model, or None if no model has been promoted."""
    promoted_months = [
        month
        for month, decision in _load_decisions(spark, models_path).items()
        if decision["promoted"]
    ]
    return (
        storage.month_folder(models_path, max(promoted_months))
        if promoted_months
        else None
    )


def _get_decision_path(models_path: str, month: str) -> str:
    return files.join(storage.month_folder(models_path, month), _DECISION_FILE)


def _load_decisions(spark: SparkSession, models_path: str) -> dict[str, dict]:
    paths = {
        month: _get_decision_path(models_path, month)
        for month in storage.saved_months(spark, models_path)
    }
    json_by_month = {
        month: files.read_text(spark, path)
        for month, path in paths.items()
        if files.exists(spark, path)
    }
    return {month: json.loads(text) for month, text in json_by_month.items() if text}
