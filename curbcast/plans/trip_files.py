"""Import the published monthly trip files and zone lookup into typed tables."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from curbcast.columns import ZONE_LABEL_COLUMNS, MONTH, ZONE
from curbcast.exceptions import InputError, MissingMonthError
from curbcast.functions.expressions import named
from curbcast.operators.validation import coerce_timestamps, require_columns
from curbcast.operators.zones import normalize_zone_lookup, join_zone_labels
from curbcast.plans import layout
from curbcast.sources import files
from curbcast.sources.inputs import scan_zone_lookup
from curbcast.sources.monthly import Months, write_stage_table

_FILENAME_MONTH_PATTERN = re.compile(r"(?<![0-9])[0-9]{4}-(?:0[1-9]|1[0-2])(?![0-9])")

_TIMESTAMP_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
_REQUIRED_COLUMN_TYPES = {"pulocationid": "BIGINT", "trip_distance": "DOUBLE"}
_OPTIONAL_COLUMN_TYPES = {
    "dolocationid": "BIGINT",
    "passenger_count": "INT",
    "fare_amount": "DOUBLE",
}


def import_trip_files(
    spark: SparkSession, folder: str, output: str, months: Months = None
) -> DataFrame:
    """Load Parquet files whose names contain the month, such as ``trips_2024-01.parquet``.

    Column name casing and types drift between months, so each month is read with its own schema and
    then cast to a common one. Values that cannot be cast become null; no rows are dropped.
    """
    paths = defaultdict(list)
    for filename in files.glob_paths(spark, folder, "*.parquet"):
        if month_match := _FILENAME_MONTH_PATTERN.search(filename):
            paths[month_match.group()].append(files.join(folder, filename))
    months = sorted(paths if months is None else set(months))
    missing_months = [month for month in months if month not in paths]
    if missing_months or not months:
        raise MissingMonthError(
            f"{folder} has no trip file for {', '.join(missing_months) or 'any month'}"
        )
    batches = (
        _cast_trip_columns(spark.read.parquet(*paths[month])).withColumn(
            MONTH, lit(month)
        )
        for month in months
    )
    return write_stage_table(
        reduce(DataFrame.union, batches), files.join(output, layout.TRIPS), months
    )


def import_published(
    spark: SparkSession, folder: str, output: str, months: Months = None
) -> DataFrame:
    """Load a directory's trip files and single ``.csv`` zone lookup, and return control totals per month and zone."""
    lookup_files = files.glob_paths(spark, folder, "*.csv")
    if len(lookup_files) != 1:
        raise InputError(
            f"{folder} must hold one zone dictionary as .csv, not {len(lookup_files)}"
        )
    zones = normalize_zone_lookup(
        scan_zone_lookup(spark, files.join(folder, lookup_files[0]))
    )
    trips = import_trip_files(spark, folder, output, months)
    lookup_path = files.join(output, layout.ZONE_LOOKUP)
    zones.withColumnRenamed(ZONE, "locationid").write.parquet(
        lookup_path, mode="overwrite"
    )
    return compute_control_totals(
        trips, normalize_zone_lookup(scan_zone_lookup(spark, lookup_path))
    )


def compute_control_totals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return raw trip counts and first and last pickup times per month and zone, with labels and a lookup match flag."""
    totals = trips.groupBy(MONTH, *named(zone_id="pulocationid")).agg(
        *named(
            row_count="count(*)",
            first_pickup=f"min({_TIMESTAMP_COLUMNS[0]})",
            last_pickup=f"max({_TIMESTAMP_COLUMNS[0]})",
        )
    )
    return join_zone_labels(
        totals, zones.selectExpr("*", "true AS listed"), ("listed", *ZONE_LABEL_COLUMNS)
    ).fillna(False, ["listed"])


def _cast_trip_columns(raw: DataFrame) -> DataFrame:
    require_columns(raw, [*_TIMESTAMP_COLUMNS, *_REQUIRED_COLUMN_TYPES])
    input_columns = {name.lower() for name in raw.columns}
    numeric_exprs = (
        f"try_cast({name if name in input_columns else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in (_REQUIRED_COLUMN_TYPES | _OPTIONAL_COLUMN_TYPES).items()
    )
    return coerce_timestamps(raw, _TIMESTAMP_COLUMNS).selectExpr(
        *(f"{name} AS {name}" for name in _TIMESTAMP_COLUMNS), *numeric_exprs
    )
