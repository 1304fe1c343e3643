"""Base class for streaming jobs: file source, checkpointing and query lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbcast.exceptions import InputError
from curbcast.execution import run_concurrently
from curbcast.sources import files
from curbcast.sources.upserts import UpsertTable


@dataclass
class StreamJob(ABC):
    """A streaming job that reads from ``inbox`` and writes its tables and checkpoint under ``output``.

    On restart, Spark retries the unfinished micro-batch with the same batch ID. Every sink here
    commits a batch ID at most once, so no data is lost or double-counted.
    """

    spark: SparkSession
    inbox: str
    output: str
    max_files_per_batch: int | None = field(default=None, kw_only=True)

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the stream writer, without a checkpoint location or trigger."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def default_settings(self) -> dict[str, str]:
        """Return this job's default Spark settings. Values already set on the session take precedence."""
        return {}

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggered at the interval ``every`` (e.g. '1 minute') or else with ``availableNow``."""
        if not files.exists(self.spark, self.path("checkpoint")) and files.glob_paths(
            self.spark, self.output, "*/kind=*"
        ):
            raise InputError(
                f"{self.output} holds tables but no checkpoint; give the stream a new output folder"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.writer()
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(**trigger)
        )
        with _temporary_session_defaults(self.spark, self.default_settings()):
            return writer.start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def arrivals(self, schema: str, input_path: str | None = None) -> DataFrame:
        """Read all Parquet files under ``input_path`` (default: ``inbox``) as a streaming DataFrame."""
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", "true"
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(input_path or self.inbox)

    def store_together(
        self, batch_id: int, upserts: Sequence[tuple[UpsertTable, DataFrame]]
    ) -> None:
        """Upsert one micro-batch into several tables concurrently. A retry skips tables that already committed it."""
        run_concurrently(
            self.spark, [partial(table.upsert, df, batch_id) for table, df in upserts]
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` under this job's output directory."""
        return files.join(self.output, name)


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``defaults`` not set on the session, so that a query can copy them at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
