"""Corpus pipeline: toxicity filtering, boilerplate removal, near-deduplication, decontamination and tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the tables
``documents``, ``labels`` and ``benchmark``. Every stage except the last preserves the schema of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from curbcast.llm.decontamination import drop_contaminated
from curbcast.llm.jaccard_join import drop_near_duplicates
from curbcast.llm.line_dedup import drop_boilerplate_lines
from curbcast.llm.pieces.codec import encode_texts
from curbcast.llm.queries import piece_model_path, table, toxicity_model
from curbcast.llm.runtime import materialize
from curbcast.llm.toxicity.classifier import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null and empty texts are also scored."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source, keeping all rows and updating ``n_chars`` where the text changed."""
    cleaned_df = drop_boilerplate_lines(
        docs.select("doc_id", "source", "text", struct("*").alias("document"))
    )
    document = col("document")
    n_chars = when(col("lines_removed") > 0, length("text")).otherwise(
        document["n_chars"]
    )
    updated_document = document.withField("text", col("text")).withField(
        "n_chars", n_chars
    )
    return cleaned_df.select(updated_document.alias("document")).select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near-duplicates, repeated rows and empty texts, keeping the smallest id. Null texts are all kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with verified SentencePiece token ids: null for null text, an empty array for empty text."""
    return encode_texts(docs, piece_model_path(), verify=True).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
