"""Merge-on-read upserts on plain Parquet.

Each load writes only its own rows as a numbered version, and readers merge the versions of each
key. A version is visible only after Spark commits it, so a failed load has no effect and can be
retried. Once the changes approach the size of the base table, they are compacted into a snapshot
to keep reads fast. Directories older than the last two snapshots are no longer needed.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from curbcast.exceptions import InputError
from curbcast.execution import small_table, repartition_by_row_count
from curbcast.functions.expressions import named
from curbcast.sources import files

log = logging.getLogger(__name__)

# Merge strategies: SQL templates that aggregate a column across the versions of a key.
MERGE_LATEST = "max_by({}, version)"
MERGE_EARLIEST = "min_by({}, version)"
MERGE_SUM = "sum({})"
MERGE_MAX = "max({})"

# Splits stored rows, including their ``version`` column, into those guaranteed unique per key and the rest.
SplitFn = Callable[[DataFrame], tuple[DataFrame, DataFrame]]

_CHANGES, _SNAPSHOT = "changes", "snapshot"
_METADATA_FILE = "_table.json"
_MAX_LIVE_VERSIONS = 256

_ROWS_PER_PAGE = 1024
_KEY_BUCKETS = 4096
_MAX_KEY_RANGES = 32


@dataclass(frozen=True)
class UpsertTable:
    """A versioned table with one current row per key. Without keys, the table is append-only.

    Columns use ``MERGE_LATEST`` unless overridden in ``merge``. With ``MERGE_SUM``, a load increments
    a stored count without reading it. Merged rows that fail the ``present`` predicate are treated
    as deleted. Files are sorted by ``order``, which must start with an integer column because
    Spark cannot push TIMESTAMP_NTZ filters down to Parquet.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    merge: Mapping[str, str] = field(default_factory=dict)
    present: str = "true"
    order: Sequence[str] = ()
    compact_after: int = 16

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> UpsertTable | None:
        """Open the table at ``path`` from its metadata file, or return None if it is not an upsert table."""
        metadata_path = files.join(path, _METADATA_FILE)
        if not files.is_directory(spark, path) or not files.exists(
            spark, metadata_path
        ):
            return None
        return cls(
            spark, str(path), **json.loads(files.read_text(spark, metadata_path))
        )

    @cached_property
    def columns(self) -> list[str]:
        """The table's column names."""
        return StructType.fromDDL(self.schema).names

    def next_version(self) -> int:
        """Return the next version number. Versions are contiguous, so exponential search avoids a directory listing."""
        committed, uncommitted = -1, 0
        while self._is_committed(uncommitted, _CHANGES):
            committed = uncommitted
            uncommitted = 2 * uncommitted + 1
        while uncommitted - committed > 1:
            mid = (committed + uncommitted) // 2
            committed, uncommitted = (
                (mid, uncommitted)
                if self._is_committed(mid, _CHANGES)
                else (committed, mid)
            )
        return uncommitted

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        split: SplitFn | None = None,
    ) -> DataFrame:
        """Return the current rows, or the table state just before version ``before``.

        ``matching`` holds the key values to look up, for some or all key columns. If the files are sorted
        by one of those columns, the scan skips the files, row groups and pages between the values. Rows
        that ``split`` identifies as having a single version bypass the merge and its shuffle.
        """
        paths = self._live_folders(before)
        df = (
            self._merged(paths, matching, split)
            if len(paths) > 1
            else self._scan(paths, matching)
        )
        return df.selectExpr(*self.columns).filter(self.present)

    def read_as(self, schema: str | StructType) -> DataFrame:
        """Return the current rows projected to the columns of ``schema``, filling missing columns with null."""
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        projection = (
            col(f.name) if f.name in self.columns else lit(None).cast(f.dataType)
            for f in struct_type
        )
        return self.read().select(*projection).toDF(*struct_type.names)

    def unmerged(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return rows without merging, so older versions may appear. Filters on any column are pushed to the scan."""
        return self._scan(self._live_folders(before), matching).selectExpr(
            *self.columns
        )

    def near(self, keys_df: DataFrame) -> str:
        """Build a range predicate covering the values of the first ``order`` column in ``keys_df``.

        The predicate avoids a join but may also match other values.
        """
        return _build_range_predicate(keys_df, self.order[0])

    def changes(self, version: int) -> DataFrame:
        """Return the rows written in the given version."""
        return self.spark.read.schema(self.schema).parquet(
            self._folder(version, _CHANGES)
        )

    def upsert(self, changes_df: DataFrame, version: int | None = None) -> bool:
        """Write a new version from ``changes_df``, which must have at most one row per key.

        Replaying the latest version is a no-op and returns False. Any other out-of-sequence version raises
        an error: its writer is out of sync with the table, and its rows would otherwise be silently dropped.
        """
        expected_version = self.next_version()
        version = expected_version if version is None else version
        if not expected_version - 1 <= version <= expected_version:
            raise InputError(
                f"{self.path} is already at version {expected_version - 1}, and cannot take version {version}"
            )
        if version < expected_version:
            return False
        if version == 0:
            metadata = {
                name: getattr(self, name)
                for name in ("schema", "keys", "merge", "present", "compact_after")
            }
            files.write_text(
                self.spark,
                files.join(self.path, _METADATA_FILE),
                json.dumps(metadata, indent=2),
            )
        self._write(changes_df, self._folder(version, _CHANGES))
        if (
            version
            and version % self.compact_after == 0
            and self._is_worth_compacting()
        ):
            merged_df = self._merged(self._live_folders())
            snapshot_df = (
                merged_df.repartitionByRange(*self.order) if self.order else merged_df
            )
            self._write(snapshot_df, self._folder(version, _SNAPSHOT))
        return True

    def _is_committed(self, version: int, kind: str) -> bool:
        return files.exists(
            self.spark, files.join(self._folder(version, kind), "_SUCCESS")
        )

    def _live_folders(self, before: int | None = None) -> list[str]:
        """Return the paths of the latest snapshot and the changes committed after it."""
        end = (
            self.next_version() if before is None else min(before, self.next_version())
        )
        candidates = reversed(range(self.compact_after, end, self.compact_after))
        snapshot_version = next(
            (
                version
                for version in candidates
                if self._is_committed(version, _SNAPSHOT)
            ),
            -1,
        )
        change_paths = [
            self._folder(version, _CHANGES)
            for version in range(snapshot_version + 1, end)
        ]
        return (
            change_paths
            if snapshot_version < 0
            else [self._folder(snapshot_version, _SNAPSHOT), *change_paths]
        )

    def _is_worth_compacting(self) -> bool:
        paths = self._live_folders()
        base_size, *change_sizes = (files.size(self.spark, path) for path in paths)
        return 2 * sum(change_sizes) >= base_size or len(paths) >= _MAX_LIVE_VERSIONS

    def _folder(self, version: int, kind: str) -> str:
        return files.join(self.path, f"kind={kind}", f"version={version}")

    def _write(self, df: DataFrame, path: str) -> None:
        df = df.selectExpr(*self.columns)
        writer = df.write
        if self.order:
            writer = df.sortWithinPartitions(*self.order).write.option(
                "parquet.page.row.count.limit", _ROWS_PER_PAGE
            )
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path, mode="overwrite")
        log.info("wrote %s", path)

    def _scan(self, paths: list[str], matching: DataFrame | None = None) -> DataFrame:
        if not paths:
            return small_table(self.spark, [], self.schema)
        reader = self.spark.read.schema(f"{self.schema}, kind STRING, version BIGINT")
        df = reader.option("basePath", self.path).parquet(*paths)
        if matching is None:
            return df
        if self.order and self.order[0] in matching.columns:
            df = df.filter(_build_range_predicate(matching, self.order[0]))
        # The lookup keys grow with the load size, so shuffle them instead of broadcasting through the driver.
        return df.join(
            matching.distinct().hint("shuffle_hash"), matching.columns, "left_semi"
        )

    def _merged(
        self,
        paths: list[str],
        matching: DataFrame | None = None,
        split: SplitFn | None = None,
    ) -> DataFrame:
        """Merge the versions of each key into one row.

        Keys are unique within a file, so rows are shuffled first: map-side aggregation would only waste memory.
        """
        df = self._scan(paths, matching)
        if not self.keys:
            return df
        single_version_df, df = split(df) if split else (None, df)
        if matching is None:
            df = repartition_by_row_count(df, *self.keys)
        agg_exprs = {
            name: self.merge.get(name, MERGE_LATEST).format(name)
            for name in self.columns
            if name not in self.keys
        }
        merged_df = df.groupBy(*self.keys).agg(*named(**agg_exprs))
        return (
            merged_df
            if single_version_df is None
            else merged_df.union(single_version_df.select(merged_df.columns))
        )


def _build_range_predicate(keys_df: DataFrame, column: str) -> str:
    """Build a predicate of a few ranges covering all values of ``column``, for pruning with Parquet statistics.

    The ranges exclude the widest gaps between values, so one very old value does not force a scan of all later data.
    """
    non_null_df = keys_df.filter(f"{column} IS NOT NULL")
    min_value, max_value = non_null_df.selectExpr(
        f"coalesce(min({column}), 0)", f"coalesce(max({column}), 0)"
    ).first()
    bucket_width = (max_value - min_value) // _KEY_BUCKETS + 1
    bucket_bounds = named(low=f"min({column})", high=f"max({column})")
    buckets = sorted(
        non_null_df.groupBy(*named(bucket=f"{column} DIV {bucket_width}"))
        .agg(*bucket_bounds)
        .collect()
    )
    widest_gap_indices = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1].high - buckets[i].low
    )
    split_points = sorted({0, len(buckets), *widest_gap_indices[: _MAX_KEY_RANGES - 1]})
    ranges = (
        f"{column} >= {buckets[start].low} AND {column} <= {buckets[end - 1].high}"
        for start, end in pairwise(split_points)
    )
    return " OR ".join(ranges) or "false"
