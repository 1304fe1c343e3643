"""Shared Spark helpers for the corpus operators: materialisation, size-aware join hints and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    struct,
    xxhash64,
)

from curbcast.execution import ship_library, materialize

BROADCAST_LIMIT_CONFIG_KEY = "spark.curbcast.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 16 << 20
BATCH_BYTES = 4 << 20

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on current and future executors, once per application.

    Also limit the Arrow batch size unless the session already sets it, because a Python worker
    holds several copies of its batch outside Spark-managed memory.
    """
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, str(BATCH_BYTES))
    ship_library(spark)


def prepare_lookup_table(
    df: DataFrame, purpose: str, variable_bytes: Column | None = None
) -> DataFrame:
    """Materialise the smaller side of a join and broadcast it if it fits within the broadcast limit.

    A larger table gets a shuffle hash join hint, which avoids sorting the other side. Because it is
    read from files rather than from an aggregate, adaptive query execution can split skewed join keys.
    ``variable_bytes`` is the per-row size of any unbounded string and array columns.
    """
    lookup_df = materialize(df, purpose)
    row_bytes = lit(16 * len(lookup_df.columns)) + (
        0 if variable_bytes is None else coalesce(variable_bytes, lit(0))
    )
    total_bytes = lookup_df.agg(F.sum(row_bytes)).first()[0] or 0
    broadcast_limit = int(
        df.sparkSession.conf.get(
            BROADCAST_LIMIT_CONFIG_KEY, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    return (
        broadcast(lookup_df)
        if total_bytes <= broadcast_limit
        else lookup_df.hint("shuffle_hash")
    )


def sample_by_hash(df: DataFrame, hash_col: Column, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` rows by hash, prefiltering so that not every partition sends that many."""
    row_count = max(df.count(), 1)
    bucket = pmod(hash_col, row_count)
    candidates = df.filter(bucket < 2 * sample_size)
    # Heavily duplicated input has so few distinct hashes that the prefilter may drop every row.
    return (
        (df if candidates.isEmpty() else candidates)
        .orderBy(bucket, hash_col)
        .limit(sample_size)
    )


def row_key(*extra_cols: Column) -> Column:
    """Build a non-null join key that identifies a document across scans. Only duplicate rows share a key."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text", *extra_cols).alias("content"),
    )


ROW_KEY_TYPE = "struct<doc_id: bigint, content: bigint>"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def left_join_as_struct(
    docs: DataFrame, lookup_df: DataFrame, join_key: Column
) -> tuple[DataFrame, str]:
    """Left join ``lookup_df`` where its ``key`` column equals ``join_key``, adding the match as a nullable struct.

    Returns the joined DataFrame and the struct's column name, which does not collide with those of ``docs``.
    """
    key_name = unique_column_name(docs, "key")
    struct_name = unique_column_name(docs, "facts")
    struct_df = lookup_df.select(
        col("key").alias(key_name),
        struct(*lookup_df.drop("key").columns).alias(struct_name),
    )
    return (
        docs.withColumn(key_name, join_key)
        .join(struct_df, key_name, "left")
        .drop(key_name),
        struct_name,
    )


def in_fold(doc_id: Column, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids are in no fold."""
    return coalesce(crc32(doc_id.cast("string")) % num_folds == fold, lit(False))
