"""Training and inference for the toxicity model."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)

from curbcast.execution import small_table
from curbcast.llm.arrays import chunk_bounds, from_matrix, to_strings
from curbcast.llm.runtime import (
    prepare_lookup_table,
    ship_package,
    unique_column_name,
    materialize,
)
from curbcast.llm.toxicity.features import extract_dense_features
from curbcast.llm.toxicity.lexicon import (
    NUM_FOLDS,
    Lexicon,
    learn_lexicon,
    normalise_words,
)

_CALIBRATION_FOLD = 0
_ROWS_PER_TRAINING_TASK = 5000
# Low-weight pseudo-observations on y = x regularise the calibration in score ranges where the fold has no rows.
_CALIBRATION_PRIOR = [(i / 10, i / 10, 0.5) for i in range(11)]


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. ``max_training_rows`` caps the labelled sample, which is drawn by hashing ``doc_id``."""

    max_training_rows: int = 20_000
    max_terms: int = 50_000
    trees: int = 20
    depth: int = 3
    step: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Only the base rate ``toxic_share`` is set unless the training labels had both classes."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a lexicon, gradient-boosted trees and an isotonic calibration on ``labels`` (``doc_id``, ``toxic``).

    Labels that are null, have no id or match no document are ignored. An id with conflicting labels
    is treated as toxic, and an id with several texts uses the first in sort order. Near-duplicates are
    deduplicated to keep their neutral words out of the lexicon. The calibration is fitted on a fold
    held out from the trees.
    """
    spark = docs.sparkSession
    ship_package(spark)
    examples = _build_training_examples(docs, labels, settings)
    row_count, toxic_share = examples.agg(
        count("*"), coalesce(avg("label"), lit(0.0))
    ).first()
    if toxic_share in (0, 1):
        return ToxicityModel(toxic_share)

    lexicon = learn_lexicon(examples, toxic_share, settings.max_terms)
    features = _features(spark, lexicon, col("fold")).alias("features")
    features_df = materialize(
        examples.select("family", "fold", "label", features), "toxicity-features"
    )
    train_df = features_df.filter(col("fold") != _CALIBRATION_FOLD)
    if train_df.select("label").distinct().count() < 2:
        return ToxicityModel(toxic_share)
    estimator = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.step,
        maxBins=128,
        seed=settings.seed,
    )
    trees = estimator.fit(
        train_df.orderBy("family").coalesce(row_count // _ROWS_PER_TRAINING_TASK + 1)
    )

    holdout_df = _with_tree_score(
        features_df.filter(col("fold") == _CALIBRATION_FOLD), trees, "features"
    )
    observed = holdout_df.groupBy("features").agg(avg("label"), count("*"))
    prior = small_table(
        spark, _CALIBRATION_PRIOR, "features double, label double, weight double"
    )
    return ToxicityModel(
        toxic_share,
        lexicon,
        trees,
        IsotonicRegression(weightCol="weight").fit(prior.union(observed)),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column with the calibrated probability that the full ``text`` is toxic.

    Features cover a long text's most toxic passage as well as its averages. The score depends only
    on the text, so duplicates get the same score. Null text is scored as an empty string, empty input
    gives empty output, and a model without trees returns ``toxic_share`` for every row. No shuffle is needed.
    """
    if model.trees is None:
        return docs.withColumn("toxicity", lit(model.toxic_share))
    ship_package(docs.sparkSession)
    raw_col = unique_column_name(docs, "raw")
    calibrated_col = unique_column_name(docs, "calibrated")
    features_df = docs.withColumn(
        raw_col, _features(docs.sparkSession, model.lexicon, lit(NUM_FOLDS))
    )
    calibration = (
        model.calibration.copy()
        .setFeaturesCol(raw_col)
        .setPredictionCol(calibrated_col)
    )
    scored_df = calibration.transform(
        _with_tree_score(features_df, model.trees, raw_col)
    )
    return scored_df.withColumn("toxicity", col(calibrated_col)).drop(
        raw_col, calibrated_col
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``threshold``, with their columns unchanged."""
    nested_df = docs.select("text", struct("*").alias("document"))
    return (
        score_toxicity(nested_df, model)
        .filter(col("toxicity") < threshold)
        .select("document.*")
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    @arrow_udf("bigint")
    def compute_minhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in chunk_bounds(texts):
                offsets, shingles = normalise_words(
                    to_strings(texts[start:end])
                ).ngrams(5, whole_if_shorter=True)
                yield pa.array(
                    np.minimum.reduceat(shingles.view(np.int64), offsets[:-1])
                )

    sampled_labels = (
        labels.select(
            "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64(lit(settings.seed), "doc_id"), "doc_id")
        .limit(settings.max_training_rows)
    )
    deduplicated = (
        docs.select("doc_id", "text")
        .join(prepare_lookup_table(sampled_labels, "toxicity-labels"), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select(
            compute_minhash("text").alias("family"),
            struct("doc_id", "label", "text").alias("example"),
        )
        .groupBy("family")
        .agg(F.min("example").alias("example"))
    )
    fold = pmod("family", lit(NUM_FOLDS)).cast("int").alias("fold")
    return materialize(
        deduplicated.select("family", fold, "example.label", "example.text"),
        "toxicity-examples",
    )


def _features(spark: SparkSession, lexicon: Lexicon, lexicon_column: Column) -> Column:
    broadcast_lexicon = spark.sparkContext.broadcast(lexicon)

    @arrow_udf("array<double>")
    def extract_features(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, columns in batches:
            for start, end in chunk_bounds(texts):
                chunk = slice(start, end)
                yield from_matrix(
                    extract_dense_features(
                        to_strings(texts[chunk]),
                        broadcast_lexicon.value,
                        columns[chunk].to_numpy(),
                    )
                )

    return array_to_vector(
        extract_features.asNondeterministic()("text", lexicon_column)
    )


def _with_tree_score(
    df: DataFrame, trees: GBTClassificationModel, column: str
) -> DataFrame:
    """Replace the feature vector in ``column`` with the trees' uncalibrated probability."""
    probability_col = unique_column_name(df, "chances")
    scorer = (
        trees.copy()
        .setFeaturesCol(column)
        .setProbabilityCol(probability_col)
        .setRawPredictionCol("")
        .setPredictionCol("")
    )
    return (
        scorer.transform(df)
        .withColumn(column, vector_to_array(probability_col)[1])
        .drop(probability_col)
    )
