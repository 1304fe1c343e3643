"""Streaming feature computation and forecasting for hourly counts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from curbcast.columns import SERIES_KEYS, ZONE_HOUR_KEYS
from curbcast.execution import ship_library
from curbcast.models import storage
from curbcast.models.boosted import DemandModel, score_gbt
from curbcast.models.stored_baseline import load_baseline
from curbcast.operators.features import (
    add_calendar_features,
    drop_warmup,
    add_history_flags,
)
from curbcast.sources import schemas
from curbcast.sources.feature_store import FeatureStore
from curbcast.streaming.job import StreamJob

_FEATURES_SCHEMA = f"{schemas.HOURLY_COUNTS}, {schemas.HISTORY_FEATURES}"


@dataclass
class LagFeatures(StreamJob):
    """Incrementally update the lags and rolling means of each series.

    The feature table also serves as the series history. Late-arriving counts are inserted in event-time
    order, multiple counts for the same hour are summed, and the subsequent rows are recomputed.
    """

    schema = _FEATURES_SCHEMA

    def writer(self) -> DataStreamWriter:
        return self.arrivals(schemas.HOURLY_COUNTS).writeStream.foreachBatch(
            self._store
        )

    def result(self) -> DataFrame:
        return drop_warmup(self._features().read())

    def _features(self) -> FeatureStore:
        return FeatureStore(self.spark, self.path("features"), self.schema, SERIES_KEYS)

    def _changes(self, counts_df: DataFrame, batch_id: int) -> DataFrame:
        return self._features().changes(counts_df, batch_id)

    def _store(self, counts_df: DataFrame, batch_id: int) -> None:
        self._features().table.upsert(self._changes(counts_df, batch_id), batch_id)


@dataclass
class ModelScoring(LagFeatures):
    """Score incoming counts with a saved GBT model and store the predictions alongside their features."""

    model_path: str

    schema = f"{_FEATURES_SCHEMA}, pred DOUBLE"

    @cached_property
    def model(self) -> DemandModel:
        """The saved model, loaded on first access and cached."""
        return storage.load_model(self.spark, self.model_path)

    def writer(self) -> DataStreamWriter:
        ship_library(self.spark)
        return super().writer()

    def result(self) -> DataFrame:
        return super().result().selectExpr(*ZONE_HOUR_KEYS, "pickups", "pred")

    def _changes(self, counts_df: DataFrame, batch_id: int) -> DataFrame:
        return score_gbt(
            self.model,
            add_history_flags(
                add_calendar_features(super()._changes(counts_df, batch_id))
            ),
        )


@dataclass
class BaselineScoring(StreamJob):
    """Score incoming counts against a saved hour-of-week baseline, excluding its training months."""

    baseline_path: str

    def writer(self) -> DataStreamWriter:
        scored_df = load_baseline(self.spark, self.baseline_path).score(
            self.arrivals(schemas.HOURLY_COUNTS)
        )
        return scored_df.writeStream.format("parquet").option(
            "path", self.path("scores")
        )

    def result(self) -> DataFrame:
        schema = f"{schemas.HOURLY_COUNTS}, pred DOUBLE, source STRING, abs_err DOUBLE"
        return self.spark.read.schema(schema).parquet(self.path("scores"))
