"""Spark execution utilities: checkpointing, materialization, partition sizing and concurrent actions."""

from __future__ import annotations

import io
import math
import re
import tempfile
import zipfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from importlib import resources
from threading import Lock
from typing import TypeVar
from urllib.parse import urlsplit
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbcast.sources import files

T = TypeVar("T")

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 4
ROWS_PER_TASK = 400_000

_PACKAGE = __name__.partition(".")[0]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="curbcast-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a temporary subdirectory of the shared directory that exists until the application exits."""
    return files.make_temp_directory(spark, get_shared_dir(spark), purpose)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    shared_dir = get_shared_dir(rows.sparkSession)
    checkpoint_dir = sc.getCheckpointDir()
    if (
        checkpoint_dir is None
        or urlsplit(shared_dir).path.rstrip("/") not in checkpoint_dir
    ):
        sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, so that executor loss cannot change the result."""
    spark = rows.sparkSession
    path = files.join(create_scratch_dir(spark, purpose), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def repartition_by_row_count(rows: DataFrame, *keys: str) -> DataFrame:
    """Count ``rows`` and repartition by ``keys``, averaging at most ``ROWS_PER_TASK`` rows per partition.

    Adaptive query execution (AQE) sizes partitions by compressed bytes. Hourly counts compress so well
    that a single task would otherwise have to sort or aggregate many millions of rows.
    """
    num_tasks = math.ceil(rows.count() / ROWS_PER_TASK)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(max(num_tasks, parallelism), *keys)
        if num_tasks > 1
        else rows.repartition(*keys)
    )


def compute_shuffle_partitions(rows: DataFrame) -> int:
    """Count ``rows`` and return the configured shuffle partition count, raised if needed to meet ``ROWS_PER_TASK``."""
    configured_partitions = int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(configured_partitions, math.ceil(rows.count() / ROWS_PER_TASK))


def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to all current and future executors, once per application."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            pending_dirs = [(resources.files(_PACKAGE), _PACKAGE)]
            while pending_dirs:
                directory, prefix = pending_dirs.pop()
                for entry in directory.iterdir():
                    if entry.is_dir():
                        pending_dirs.append((entry, f"{prefix}/{entry.name}"))
                    elif entry.name.endswith(".py"):
                        archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
        path = files.join(create_scratch_dir(spark, "code"), f"{_PACKAGE}-modules.zip")
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that the optimizer knows its size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
