"""Training and scoring queries for the boosted tree model and alternative models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.columns import SERIES_KEYS, ZONE_HOUR_KEYS
from curbcast.execution import create_scratch_dir, materialize
from curbcast.models import experiments
from curbcast.models.autoregression import autoregression_forecast
from curbcast.models.boosted import TreeSettings, train_monthly
from curbcast.models.clusters import cluster_zones
from curbcast.models.day_ahead import day_ahead_forecast
from curbcast.models.factors import factor_model
from curbcast.models.inspection import feature_importance
from curbcast.models.smoothing import smoothing_forecast
from curbcast.operators.features import feature_table, build_repartitioned_features
from curbcast.operators.splits import (
    get_last_feature_hours,
    split_last_days,
    get_train_test_sets,
)
from curbcast.plans import layout, training
from curbcast.plans.features import build_features
from curbcast.plans.monthly_run import run_months
from curbcast.plans.promotion import retrain_and_promote
from curbcast.queries import shared_sql as sql
from curbcast.queries import tables
from curbcast.sources.files import join

NUM_TREES_CONFIG_KEY = "spark.curbcast.queries.trees"
DEFAULT_NUM_TREES = 60


def get_tree_settings(spark: SparkSession) -> TreeSettings:
    """Return default settings with the tree count from ``NUM_TREES_CONFIG_KEY``. Jobs fit only once and default to 800."""
    return TreeSettings(
        trees=int(spark.conf.get(NUM_TREES_CONFIG_KEY, str(DEFAULT_NUM_TREES)))
    )


def train_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per month, forecast the month's last seven days, and save the models, forecasts and reports."""
    history_path = tables.path(data_dir, "pickup_history")
    return training.train_models(
        spark,
        history_path,
        create_scratch_dir(spark, "training"),
        settings=get_tree_settings(spark),
    )


def monthly_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw trips through features and training to per-zone errors."""
    trips_path = tables.path(data_dir, "trips")
    lookup_path = tables.path(data_dir, "zone_lookup")
    zone_errors_df = run_months(
        spark,
        trips_path,
        lookup_path,
        create_scratch_dir(spark, "monthly-run"),
        settings=get_tree_settings(spark),
    )
    return zone_errors_df.selectExpr(
        *SERIES_KEYS,
        "n",
        "mae",
        "rmse",
        "avg_pickups",
        "p95_pickups",
        "borough",
        "zone_name",
    )


def feature_split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split-count importance for the 15 features of each monthly model."""
    train_df, _ = get_train_test_sets(_materialize_split_features(spark, data_dir))
    return feature_importance(spark, train_monthly(train_df, get_tree_settings(spark)))


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each month's model, then load it and score the following month."""
    history_path = tables.path(data_dir, "pickup_history")
    output_dir = create_scratch_dir(spark, "saved-models")
    training.fit_models(
        spark, history_path, output_dir, settings=get_tree_settings(spark)
    )
    return training.score_following_months(spark, history_path, output_dir)


def next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next hour for every zone with a model trained on all hours, including those with no pickups."""
    history_path = tables.path(data_dir, "pickup_history")
    output_dir = create_scratch_dir(spark, "next-hour")
    if training.fit_next_hour_model(
        spark, history_path, output_dir, settings=get_tree_settings(spark)
    ).isEmpty():
        columns = [*ZONE_HOUR_KEYS, "pickups AS last_pickups", "double(NULL) AS pred"]
        return tables.load_pickup_history(spark, data_dir).selectExpr(*columns).limit(0)
    return training.forecast_next_hour(spark, history_path, output_dir)


def retrain_and_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain monthly from stored features and promote the new model only if it outperforms the current one."""
    output_dir = create_scratch_dir(spark, "promotion")
    build_features(spark, tables.path(data_dir, "pickup_history"), output_dir)
    artifact_dirs = join(output_dir, layout.FEATURES), join(
        output_dir, layout.MONTHLY_MODELS
    )
    return retrain_and_promote(spark, *artifact_dirs, settings=get_tree_settings(spark))


def explain_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each holdout forecast into a base value and per-feature contributions."""
    output_dir = create_scratch_dir(spark, "explanations")
    training.fit_models(
        spark,
        tables.path(data_dir, "pickup_history"),
        output_dir,
        settings=get_tree_settings(spark),
    )
    return training.explain_holdout(spark, output_dir)


def model_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with the hour-of-week and last-value baselines on the same holdout rows."""
    split_df = _materialize_split_features(spark, data_dir)
    train_df, _ = get_train_test_sets(split_df)
    return experiments.against_simple_forecasts(
        split_df, train_monthly(train_df, get_tree_settings(spark))
    )


def tune_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune model size and learning rate, validating on the week before the holdout, and save the best model."""
    history_path = tables.path(data_dir, "pickup_history")
    return training.tune_model(
        spark,
        history_path,
        create_scratch_dir(spark, "tuning"),
        settings=get_tree_settings(spark),
    )


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the contribution of the calendar, lag and rolling feature groups by ablation."""
    return experiments.ablation(
        feature_table(tables.load_pickup_history(spark, data_dir)),
        get_tree_settings(spark),
    )


def recursive_day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast each zone's last day, one hour at a time, from data up to the previous evening."""
    return day_ahead_forecast(tables.load_pickup_history(spark, data_dir))


def per_zone_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout with a small linear autoregressive model per zone and month."""
    return autoregression_forecast(tables.load_pickup_history(spark, data_dir))


def seasonal_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one step ahead from level and hour-of-day seasonal components updated after each observation."""
    return smoothing_forecast(tables.load_pickup_history(spark, data_dir))


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by weekly demand profile."""
    return cluster_zones(tables.load_pickup_history(spark, data_dir))


def zone_hour_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model demand as a zone level times a shared hour-of-week factor, so sparse zones benefit from pooled data."""
    return factor_model(tables.load_pickup_history(spark, data_dir))


_SCALING_STEP_TEMPLATE = """
levels_{now} AS MATERIALIZED (
    SELECT batch_month, zone_id, sum(pickups) / sum(hour_factor) AS zone_level
    FROM used JOIN factors_{past} USING (batch_month, hour_of_week) GROUP BY ALL),
factors_{now} AS MATERIALIZED (
    SELECT batch_month, hour_of_week, sum(pickups) / sum(zone_level) AS hour_factor
    FROM used JOIN levels_{now} USING (batch_month, zone_id) GROUP BY ALL)"""
FACTOR_MODEL_SQL = f"""
WITH used AS (SELECT batch_month, zone_id, {sql.HOUR_OF_WEEK} AS hour_of_week, pickups FROM pickup_history
    WHERE pickups > 0),
factors_0 AS (SELECT DISTINCT batch_month, hour_of_week, 1::DOUBLE AS hour_factor FROM used),
{",".join(_SCALING_STEP_TEMPLATE.format(now=step + 1, past=step) for step in range(10))}
SELECT DISTINCT batch_month, zone_id, hour_of_week, zone_level, hour_factor, zone_level * hour_factor AS pred
FROM used JOIN levels_10 USING (batch_month, zone_id) JOIN factors_10 USING (batch_month, hour_of_week)
"""


def _materialize_split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    history_df = tables.load_pickup_history(spark, data_dir)
    return materialize(
        split_last_days(
            build_repartitioned_features(history_df),
            hours=get_last_feature_hours(history_df),
        ),
        "split-rows",
    )
