"""Readers for job input tables. Reading an upsert table returns its current rows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbcast.operators.validation import resolve_column_name, require_columns
from curbcast.sources import schemas
from curbcast.sources.monthly import Months, scan_stage_table, select_required_months
from curbcast.sources.upserts import UpsertTable

# Accepted aliases for each zone lookup column, in order of preference.
_LOOKUP_COLUMN_ALIASES = {
    "locationid": ("locationid", "zone_id"),
    "borough": ("borough",),
    "zone_name": ("zone_name", "zone"),
    "service_zone": ("service_zone",),
}


def scan_table(
    spark: SparkSession, path: str, schema: str, months: Months = None
) -> DataFrame:
    """Read Parquet with an explicit schema. Raise if a requested month has no rows."""
    upsert_table = UpsertTable.at(spark, path)
    df = (
        upsert_table.read_as(schema)
        if upsert_table
        else spark.read.schema(schema).parquet(str(path))
    )
    return select_required_months(df, months)


def scan_with_inferred_schema(
    spark: SparkSession, path: str, months: Months = None, merge_schemas: bool = False
) -> DataFrame:
    """Read Parquet with an inferred schema and lowercase column names, for jobs that inspect the columns.

    The schema is inferred from a single file, or merged across all files if ``merge_schemas`` is set.
    """
    upsert_table = UpsertTable.at(spark, path)
    df = (
        upsert_table.read()
        if upsert_table
        else spark.read.parquet(str(path), mergeSchema=merge_schemas)
    )
    return select_required_months(
        df.toDF(*(name.lower() for name in df.columns)), months
    )


def scan_trips(spark: SparkSession, path: str, months: Months = None) -> DataFrame:
    """Read the monthly trip files."""
    _require_stored_columns(spark, path, schemas.TRIPS)
    return scan_table(spark, path, schemas.TRIPS, months)


def scan_trip_feed(spark: SparkSession, path: str, months: Months = None) -> DataFrame:
    """Read trip messages, leaving the pickup and dropoff timestamps as unparsed strings."""
    _require_stored_columns(spark, path, schemas.TRIP_FEED)
    return scan_table(spark, path, schemas.TRIP_FEED, months)


def scan_pickups(spark: SparkSession, path: str, months: Months = None) -> DataFrame:
    """Read pickup counts per zone and hour. Missing zone label columns are read as null."""
    _require_stored_columns(spark, path, schemas.HOURLY_COUNTS)
    return select_required_months(
        scan_stage_table(spark, path, schemas.PICKUPS), months
    )


def scan_features(spark: SparkSession, path: str, months: Months = None) -> DataFrame:
    """Read the feature table. Raise if a model input is missing; missing zone label columns are read as null."""
    _require_stored_columns(
        spark, path, f"{schemas.HOURLY_COUNTS}, {schemas.DERIVED_FEATURES}"
    )
    return select_required_months(
        scan_stage_table(spark, path, schemas.FEATURES), months
    )


def scan_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup from a table or a ``.csv`` file with a header. CSV rows are deduplicated.

    Columns are resolved by name, regardless of order or case. A missing column raises an error.
    """
    is_csv = str(path).lower().rstrip("/").endswith(".csv")
    if is_csv:
        df = spark.read.csv(
            str(path),
            header=True,
            escape='"',
            multiLine=True,
            nullValue="N/A",
            mode="FAILFAST",
        )
    else:
        df = scan_with_inferred_schema(spark, path)
    available_cols = {name.lower() for name in df.columns}
    require_columns(
        df,
        [
            column
            for column, aliases in _LOOKUP_COLUMN_ALIASES.items()
            if available_cols.isdisjoint(aliases)
        ],
    )
    zone_col, *label_cols = (
        resolve_column_name(df, column, aliases)
        for column, aliases in _LOOKUP_COLUMN_ALIASES.items()
    )
    zone_col = f"nullif({zone_col}, '')" if is_csv else zone_col
    typed_df = df.selectExpr(
        f"bigint({zone_col})", *(f"string({label_col})" for label_col in label_cols)
    )
    return (typed_df.distinct() if is_csv else typed_df).toDF(*_LOOKUP_COLUMN_ALIASES)


def _require_stored_columns(spark: SparkSession, path: str, schema: str) -> None:
    """Check that a Parquet footer contains the required columns.

    A missing column would be read as null, and a job would overwrite valid partitions with empty output.
    """
    try:
        stored_df = spark.read.parquet(str(path))
    except AnalysisException as exc:
        # A table with no files has no footer to validate and no rows to misread.
        if exc.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    require_columns(stored_df, StructType.fromDDL(schema).names)
