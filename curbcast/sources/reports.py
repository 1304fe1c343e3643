"""Month-partitioned reports: CSV that round-trips losslessly, and human-readable Markdown."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from curbcast.columns import MONTH
from curbcast.execution import small_table
from curbcast.sources import files
from curbcast.sources.monthly import (
    Months,
    ProcessedMonths,
    filter_months,
    scan_stage_table,
    write_stage_table,
)

# Use standard CSV quoting, preserve whitespace and allow line breaks inside labels.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "lineSep": "\n",
    "positiveInf": "inf",
    "mode": "FAILFAST",
}


def write_csv_report(
    df: DataFrame,
    path: str,
    processed_months: ProcessedMonths,
    order: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the processed months of a CSV report at full precision and return the stored rows."""
    return write_stage_table(
        df.sortWithinPartitions(MONTH, *order),
        path,
        processed_months,
        "csv",
        **_CSV_OPTIONS,
    )


def write_error_csv(
    errors_df: DataFrame, path: str, processed_months: ProcessedMonths
) -> DataFrame:
    """Write an error report sorted by MAE rank, highest error first."""
    return write_csv_report(errors_df, path, processed_months, order=["mae_rank"])


def scan_csv_report(
    spark: SparkSession, path: str, schema: str, months: Months = None
) -> DataFrame:
    """Read a CSV report. A missing report or month yields no rows."""
    if not files.exists(spark, path):
        return small_table(spark, [], schema)
    return filter_months(
        scan_stage_table(spark, path, schema, "csv", **_CSV_OPTIONS), months
    )


def write_markdown_reports(
    reports_df: DataFrame, path: str, processed_months: ProcessedMonths
) -> None:
    """Write each month's Markdown ``text`` as one text file."""
    write_stage_table(reports_df.select(MONTH, "text"), path, processed_months, "text")
