"""Loaders for the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.operators.cleaning import standardise_trip_columns
from curbcast.operators.zones import normalize_zone_lookup
from curbcast.sources import files, inputs, schemas


def path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table."""
    return files.join(data_dir, f"{table_name}.parquet")


def load_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trips with their source column names."""
    return inputs.scan_table(spark, path(data_dir, "trips"), schemas.TRIPS)


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trips with standard column names."""
    return standardise_trip_columns(load_raw_trips(spark, data_dir))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone lookup table, with missing labels normalized to null."""
    return normalize_zone_lookup(
        inputs.scan_zone_lookup(spark, path(data_dir, "zone_lookup"))
    )


def load_pickup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical hourly pickup counts, without zone labels."""
    return inputs.scan_table(
        spark, path(data_dir, "pickup_history"), schemas.HOURLY_COUNTS
    )


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical forecasts with their actuals."""
    return inputs.scan_table(
        spark, path(data_dir, "model_predictions"), schemas.PREDICTIONS
    )


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trip feed messages."""
    return inputs.scan_table(spark, path(data_dir, "trip_feed"), schemas.TRIP_FEED)


def external_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the external model's raw forecasts."""
    return inputs.scan_table(
        spark, path(data_dir, "external_scores"), schemas.EXTERNAL_FORECASTS
    )
