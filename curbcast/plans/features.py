"""Jobs that write feature tables, either per month or incrementally across months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.columns import ZONE
from curbcast.execution import run_concurrently
from curbcast.operators.features import (
    drop_warmup,
    feature_retention,
    build_repartitioned_features,
)
from curbcast.plans import layout
from curbcast.sources import files, schemas
from curbcast.sources.feature_store import FeatureStore
from curbcast.sources.files import join
from curbcast.sources.inputs import scan_pickups
from curbcast.sources.monthly import (
    Months,
    collect_months,
    filter_months,
    write_stage_table,
)
from curbcast.sources.reports import write_csv_report

_CONTINUOUS_FEATURES_SCHEMA = f"zone_id BIGINT, datetime_hour TIMESTAMP_NTZ, pickups BIGINT, {schemas.HISTORY_FEATURES}"


def build_features(
    spark: SparkSession, pickups_path: str, output: str, months: Months = None
) -> DataFrame:
    """Write each month's feature rows, and a report of how many warm-up rows were dropped."""
    pickups = scan_pickups(spark, pickups_path, months)
    features, _ = run_concurrently(
        spark,
        [
            lambda: write_stage_table(
                build_repartitioned_features(pickups),
                join(output, layout.FEATURES),
                pickups,
            ),
            lambda: write_csv_report(
                feature_retention(pickups),
                join(output, layout.FEATURE_RETENTION),
                pickups,
            ),
        ],
    )
    return features


def append_features(
    spark: SparkSession, pickups_path: str, output: str, months: Months = None
) -> DataFrame:
    """Upsert monthly batches, one at a time, into a feature table whose history carries across months.

    Each batch is committed as one table version, and a write-ahead log entry records its month.
    Reruns are idempotent: committed batches are skipped, and a batch that failed midway is retried.
    """
    pickups = scan_pickups(spark, pickups_path, months)
    store = FeatureStore(
        spark,
        join(output, layout.CONTINUOUS_FEATURES),
        _CONTINUOUS_FEATURES_SCHEMA,
        [ZONE],
    )
    table = store.table
    batch_log_dir = join(store.path, "_batches")
    committed_months = [
        files.read_text(spark, join(batch_log_dir, str(version)))
        for version in range(table.next_version())
    ]
    for month in collect_months(pickups):
        if month in committed_months:
            continue
        batch = filter_months(pickups, [month])
        files.write_text(spark, join(batch_log_dir, str(len(committed_months))), month)
        table.upsert(
            store.changes(batch, len(committed_months)), version=len(committed_months)
        )
        committed_months.append(month)
    return drop_warmup(store.read())
