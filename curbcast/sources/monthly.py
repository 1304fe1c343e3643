"""Tables partitioned by ``batch_month``. Each job overwrites only the partitions it processes."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from curbcast.columns import MONTH
from curbcast.exceptions import InputError, MissingMonthError
from curbcast.functions.expressions import quoted
from curbcast.sources import files
from curbcast.sources.upserts import UpsertTable

log = logging.getLogger(__name__)

# The months requested for a job (None means all), and the months it overwrites (a list or its input DataFrame).
Months = Sequence[str] | None
ProcessedMonths = Sequence[str] | DataFrame

# Spark writes an empty-string month to this partition and would read it back as null.
_NULL_MONTH_PARTITION = f"{MONTH}=__HIVE_DEFAULT_PARTITION__"
_PENDING_FILE = "_pending.json"


def collect_months(rows: DataFrame) -> list[str]:
    """Return the distinct batch months in ``rows``, sorted lexicographically."""
    return sorted(row[0] for row in rows.select(MONTH).distinct().collect())


def select_required_months(rows: DataFrame, months: Months) -> DataFrame:
    """Filter to the requested months (all for ``None``) and raise if any of them has no rows."""
    if months is None:
        return rows
    filtered_df = filter_months(rows, months)
    missing_months = sorted(set(months) - set(collect_months(filtered_df)))
    if missing_months:
        raise MissingMonthError(f"no rows for {', '.join(missing_months)}")
    return filtered_df


def filter_months(rows: DataFrame, months: Months) -> DataFrame:
    """Filter to the given months (all for ``None``). On a partitioned table, other partitions are pruned."""
    return rows if months is None else rows.filter(col(MONTH).isin(list(months)))


def scan_stage_table(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a month-partitioned table with its columns in schema order. Raise if the table does not exist.

    For an upsert table, return its merged rows.
    """
    if upsert_table := UpsertTable.at(spark, path):
        return upsert_table.read_as(schema)
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = spark.read.load(str(path), file_format, struct_type, **options)
    if files.exists(spark, files.join(path, _NULL_MONTH_PARTITION)):
        df = df.fillna("", [MONTH])
    return df.selectExpr(*map(quoted, struct_type.names))


def write_stage_table(
    rows: DataFrame,
    path: str,
    processed: ProcessedMonths,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Overwrite the processed month partitions with ``rows`` and return the rows read back from storage.

    Dynamic partition overwrite replaces only partitions that receive rows, so any processed month that
    no longer has rows is then overwritten with an empty file.
    """
    spark = rows.sparkSession
    if UpsertTable.at(spark, path):
        raise InputError(
            f"{path} is kept by upserts and cannot be replaced by month; choose another output folder"
        )
    existing_partitions = _list_month_partitions(spark, path)
    months = None
    if existing_partitions:
        months = (
            collect_months(processed) if isinstance(processed, DataFrame) else processed
        )
    old_files = {
        partition_dir: files.find_data_file(spark, partition_dir)
        for month, partition_dir in existing_partitions.items()
        if month in months
    }

    rows.write.options(partitionOverwriteMode="dynamic", **options).save(
        str(path), file_format, "overwrite", MONTH
    )
    log.info("wrote %s", path)
    for partition_dir, old_file in old_files.items():
        if old_file and files.exists(spark, old_file):
            log.warning("%s has no rows any more", partition_dir)
            rows.drop(MONTH).limit(0).write.options(**options).save(
                partition_dir, file_format, "overwrite"
            )
    return filter_months(
        scan_stage_table(spark, path, rows.schema, file_format, **options), months
    )


def rewrite_stage_table(rows: DataFrame, path: str, months: Sequence[str]) -> None:
    """Overwrite month partitions with rows derived from those same partitions.

    The rows are first committed to a staging directory next to the table. If the job fails while a
    partition is being replaced, :func:`recover_stage_table` restores it from staging.
    """
    spark = rows.sparkSession
    staging_path = _get_staging_path(path)
    staged_df = write_stage_table(rows, staging_path, months)
    files.write_text(
        spark,
        files.join(staging_path, _PENDING_FILE),
        json.dumps({"months": months, "schema": rows.schema.toDDL()}),
    )
    write_stage_table(staged_df, path, months)
    files.write_text(spark, files.join(staging_path, _PENDING_FILE), "")


def recover_stage_table(spark: SparkSession, path: str) -> None:
    """Restore any partitions left missing by an interrupted :func:`rewrite_stage_table`."""
    marker_path = files.join(_get_staging_path(path), _PENDING_FILE)
    if files.exists(spark, marker_path) and (
        marker_json := files.read_text(spark, marker_path)
    ):
        pending = json.loads(marker_json)
        missing_months = sorted(
            set(pending["months"]) - set(_list_month_partitions(spark, path))
        )
        staged_df = scan_stage_table(spark, _get_staging_path(path), pending["schema"])
        write_stage_table(
            filter_months(staged_df, missing_months), path, missing_months
        )
        files.write_text(spark, marker_path, "")


def _get_staging_path(path: str) -> str:
    return f"{str(path).rstrip('/')}_rewritten"


def _list_month_partitions(spark: SparkSession, path: str) -> dict[str, str]:
    dir_names = files.glob_paths(spark, path, f"{MONTH}=*")
    months = (
        "" if name == _NULL_MONTH_PARTITION else unquote(name.partition("=")[2])
        for name in dir_names
    )
    return {
        month: files.join(path, name)
        for month, name in zip(months, dir_names, strict=True)
    }
