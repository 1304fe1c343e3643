"""Uniform random shuffle into shards of exact sizes, using a hypergeometric communication matrix.

Under a uniform permutation, the row counts that each source partition sends to each target follow
a multivariate hypergeometric distribution. Sampling those counts first, permuting each source,
exchanging rows, and permuting each target makes every order equally likely without a global sort
(Gustedt, "Efficient sampling of random permutations", 2008).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    xxhash64,
)

from curbcast.llm.runtime import ship_package, materialize

SLICE_BYTES = 64 << 20

# monotonically_increasing_id stores the row index in this many low bits and the partition id in the high bits.
_ROW_BITS = 33


def shuffle_into_shards(df: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Assign each row a random ``shard`` and a consecutive ``slot`` within it, both zero-based.

    Shard sizes differ by at most one row, with the larger shards first. Assignment ignores row
    values, so nulls, long texts and duplicates get no special treatment. Empty input gives empty
    output. The result is deterministic for a given seed and input partitioning.

    The input is materialised once with each row's position, so that a retried task sends the same
    rows to the same destinations. Each shard is split into slices, each permuted by a separate task
    and no larger than ``SLICE_BYTES`` or an average input partition.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    ship_package(df.sparkSession)
    payload = df.drop("shard", "slot")
    columns = [f"c{i}" for i in range(len(payload.columns))]
    indexed_df = materialize(
        payload.toDF(*columns).withColumn("position", monotonically_increasing_id()),
        "shard-input",
    )

    by_source = indexed_df.groupBy(shiftright("position", _ROW_BITS).alias("source"))
    source_stats = by_source.agg(
        count("*").alias("rows"), F.max("_metadata.file_size").alias("bytes")
    ).toArrow()
    source_rows = np.zeros(
        source_stats["source"].to_numpy().max(initial=0) + 1, np.int64
    )
    source_rows[source_stats["source"].to_numpy()] = source_stats["rows"].to_numpy()
    slices_per_shard = math.ceil(
        max(source_stats["bytes"].to_numpy().sum() / SLICE_BYTES, len(source_stats), 1)
        / shards
    )

    target = _target_position(
        indexed_df, CommunicationMatrix(source_rows, shards, slices_per_shard, seed)
    )
    slice_window = Window.partitionBy("slice").orderBy(
        xxhash64(lit(seed), "position"), "position"
    )
    return (
        indexed_df.select("*", target.alias("target"))
        .select(*columns, "position", "target.*")
        .repartitionById(slices_per_shard * shards, "slice")
        .select(
            *columns,
            expr(f"int(slice DIV {slices_per_shard})"),
            col("first_slot") + row_number().over(slice_window) - 1,
        )
        .toDF(*payload.columns, "shard", "slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``shuffle_into_shards`` output to a new path, partitioned by shard with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


@dataclass(frozen=True, eq=False)
class CommunicationMatrix:
    """Row counts that each source partition sends to each slice of each shard.

    The full matrix is never materialised. The sources are bisected recursively, with a separate
    seed for each split, so a task computes its matrix row in a logarithmic number of draws.
    """

    source_rows: np.ndarray
    shards: int
    slices: int
    seed: int

    def slice_rows(self) -> np.ndarray:
        """Return the exact row count of every slice, as an array of shape ``(shards, slices)``."""
        return _split_evenly(
            _split_evenly(self.source_rows.sum(), self.shards), self.slices
        )

    def row(self, source: int) -> np.ndarray:
        """Return the number of rows that ``source`` sends to each slice."""
        capacity = self.slice_rows().ravel()
        low = 0
        high = len(self.source_rows)
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            lower_half = sample_without_replacement(
                rng, capacity, int(self.source_rows[low:middle].sum())
            )
            capacity, low, high = (
                (lower_half, low, middle)
                if source < middle
                else (capacity - lower_half, middle, high)
            )
        return capacity

    def destinations(self, source: int) -> np.ndarray:
        """Return the target slice of each row of ``source``, by expanding and shuffling its matrix row."""
        counts = self.row(source)
        rng = np.random.default_rng([self.seed, source, source + 1])
        return rng.permutation(np.repeat(np.arange(len(counts)), counts))


def sample_without_replacement(
    rng: np.random.Generator, category_sizes: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample, without NumPy's limit of one billion items.

    Bernoulli sampling selects a uniform subset of approximately the right size. Randomly adding or
    removing a few items then corrects the size while preserving uniformity.
    """
    counts = rng.binomial(category_sizes, sample_size / max(category_sizes.sum(), 1))
    shortfall = sample_size - int(counts.sum())
    pool_ends = np.cumsum(category_sizes - counts if shortfall > 0 else counts)
    items = rng.choice(pool_ends[-1], abs(shortfall), replace=False)
    return counts + np.sign(shortfall) * np.bincount(
        np.searchsorted(pool_ends, items, "right"), minlength=len(category_sizes)
    )


def _split_evenly(totals: np.ndarray, num_parts: int) -> np.ndarray:
    base_size, remainder = np.divmod(np.expand_dims(totals, -1), num_parts)
    return base_size + (np.arange(num_parts) < remainder)


def _target_position(indexed_df: DataFrame, matrix: CommunicationMatrix) -> Column:
    broadcast_matrix = indexed_df.sparkSession.sparkContext.broadcast(matrix)

    @arrow_udf("slice int, first_slot bigint")
    def assign_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_matrix = broadcast_matrix.value
        slice_sizes = local_matrix.slice_rows()
        first_slots = (slice_sizes.cumsum(axis=1) - slice_sizes).ravel()
        get_destinations = lru_cache(maxsize=1)(local_matrix.destinations)
        for positions in batches:
            sources, row_indices = np.divmod(positions.to_numpy(), 1 << _ROW_BITS)
            slice_ids = np.empty(len(positions), np.int64)
            for source in np.unique(sources).tolist():
                source_mask = sources == source
                slice_ids[source_mask] = get_destinations(source)[
                    row_indices[source_mask]
                ]
            yield pa.StructArray.from_arrays(
                [slice_ids.astype(np.int32), first_slots[slice_ids]],
                ["slice", "first_slot"],
            )

    return assign_slices("position")
