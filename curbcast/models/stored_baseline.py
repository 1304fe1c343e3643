"""An hour-of-week baseline that is fitted once, saved, and used to score later counts."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbcast.columns import MONTH, ZONE, ZONE_HOUR_KEYS
from curbcast.exceptions import MissingModelError
from curbcast.execution import run_concurrently
from curbcast.operators import baseline
from curbcast.sources import files
from curbcast.sources.monthly import collect_months

_PROFILE = "profile"
_ZONE_MEANS = "zone_means"
_MONTHS = "fitted_months.json"


@dataclass(frozen=True)
class StoredBaseline:
    """A fitted baseline: means per zone and hour of the week, means per zone, and the training months."""

    profile: DataFrame
    zone_means: DataFrame
    fitted_months: list[str]

    def score(self, counts: DataFrame) -> DataFrame:
        """Return the forecast, its source and the absolute error for counts outside the training months.

        Supports streaming DataFrames.
        """
        df = counts.filter(~col(MONTH).isin(self.fitted_months))
        df = baseline.join_seasonal_profile(df, self.profile, by=[ZONE])
        df = baseline.fallback_prediction(
            baseline.join_zone_mean(df, self.zone_means, by=[ZONE])
        )
        return df.selectExpr(
            *ZONE_HOUR_KEYS,
            "pickups",
            "pred",
            "source",
            "abs(pickups - pred) AS abs_err",
        )


def save_baseline(train: DataFrame, path: str) -> None:
    """Fit the baseline on all of ``train``, pooling its months, and write it to ``path``."""
    spark = train.sparkSession
    *_, months = run_concurrently(
        spark,
        [
            lambda: baseline.fit_seasonal_profile(train, [ZONE]).write.parquet(
                files.join(path, _PROFILE), "overwrite"
            ),
            lambda: baseline.zone_mean(train, [ZONE]).write.parquet(
                files.join(path, _ZONE_MEANS), "overwrite"
            ),
            lambda: collect_months(train),
        ],
    )
    files.write_text(spark, files.join(path, _MONTHS), json.dumps(months))


def load_baseline(spark: SparkSession, path: str) -> StoredBaseline:
    """Load a baseline written by :func:`save_baseline`."""
    if not files.exists(spark, files.join(path, _MONTHS)):
        raise MissingModelError(f"no baseline at {path}")
    return StoredBaseline(
        spark.read.schema("zone_id BIGINT, hour_of_week INT, pred DOUBLE").parquet(
            files.join(path, _PROFILE)
        ),
        spark.read.schema("zone_id BIGINT, zone_mean DOUBLE").parquet(
            files.join(path, _ZONE_MEANS)
        ),
        json.loads(files.read_text(spark, files.join(path, _MONTHS))),
    )
