"""Replay stored tables through a streaming job, for backfills and test runs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from curbcast.execution import run_concurrently, create_scratch_dir
from curbcast.functions.expressions import literal
from curbcast.sources import files
from curbcast.streaming.job import StreamJob

DELIVERY_COLUMN = "delivery"
NUM_DELIVERIES = 3


def assign_deliveries_by_day_of_month(
    df: DataFrame, time_col: str, num_deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Assign rows to deliveries by day-of-month range, so that every time series is split across deliveries."""
    day_sql = f"coalesce(day(try_cast({time_col} AS DATE)), 1)"
    return df.selectExpr(
        "*", f"int(({day_sql} - 1) * {num_deliveries:d} DIV 31) AS {DELIVERY_COLUMN}"
    )


def assign_deliveries_by_time(
    df: DataFrame, time_col: str, num_deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Assign rows to chronological deliveries of roughly equal size, using quantiles of ``time_col``."""
    timestamp_sql = f"try_cast({time_col} AS TIMESTAMP_NTZ)"
    quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    upper_bounds = (
        df.agg(percentile_approx(expr(timestamp_sql), quantiles, 100)).first()[0] or []
    )
    exceeds_bound_exprs = [
        f"int({timestamp_sql} > {literal(bound)})" for bound in upper_bounds[:-1]
    ]
    return df.selectExpr(
        "*",
        f"coalesce({' + '.join(['0', *exceeds_bound_exprs])}, 0) AS {DELIVERY_COLUMN}",
    )


def replay(job: StreamJob, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Write each table to its input directory, one ``delivery`` at a time, and return the job's result.

    The running job processes each delivery as a separate micro-batch. The last delivery arrives
    while the job is stopped, and is processed by resuming from the checkpoint.
    """
    spark = job.spark
    staging_dirs = {
        input_dir: files.join(create_scratch_dir(spark, "replay"), "waiting")
        for input_dir in tables
    }
    write_tasks = [
        partial(df.write.parquet, staging_dirs[input_dir], partitionBy=DELIVERY_COLUMN)
        for input_dir, df in tables.items()
    ]
    run_concurrently(spark, write_tasks)
    moves_by_delivery = defaultdict(list)
    for input_dir, staging_dir in staging_dirs.items():
        files.make_directory(spark, input_dir)
        for partition_dir in files.glob_paths(
            spark, staging_dir, f"{DELIVERY_COLUMN}=*"
        ):
            delivery_id = int(partition_dir.partition("=")[2])
            moves_by_delivery[delivery_id].append(
                (
                    files.join(staging_dir, partition_dir),
                    files.join(input_dir, f"replay-{delivery_id}"),
                )
            )

    def deliver(delivery_id: int) -> None:
        for source, target in moves_by_delivery[delivery_id]:
            files.rename(spark, source, target)

    *earlier_ids, last_id = sorted(moves_by_delivery) or [0]
    query = job.start(every="0 seconds")
    try:
        for delivery_id in earlier_ids:
            deliver(delivery_id)
            query.processAllAvailable()
    finally:
        query.stop()
    deliver(last_id)
    job.catch_up()
    return job.result()
