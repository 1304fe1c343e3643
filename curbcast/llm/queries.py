"""Queries that run the corpus operators on a data directory, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from curbcast.llm.decontamination import flag_contaminated
from curbcast.llm.html.extraction import extract_main_text, fit_content_model
from curbcast.llm.html.labelling import label_pages
from curbcast.llm.jaccard_join import jaccard_join
from curbcast.llm.language_id import build_dictionaries, identify_languages
from curbcast.llm.line_dedup import drop_boilerplate_lines
from curbcast.llm.neighbours.graph import build_graph
from curbcast.llm.neighbours.search import nearest_neighbours
from curbcast.llm.pieces.codec import encode_texts
from curbcast.llm.pii.replacement import replace_personal_data
from curbcast.llm.runtime import in_fold
from curbcast.llm.sharding import shuffle_into_shards
from curbcast.llm.toxicity.classifier import ToxicityModel, fit_toxicity, score_toxicity
from curbcast.queries.tables import path

PIECE_MODEL = "piece_bpe_32k.model"
SURROGATE_SECRET_CONFIG_KEY = "spark.curbcast.surrogates.secret"
TRIAL_KEY = "public key for trial runs"

log = logging.getLogger(__name__)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(path(data_dir, name))


def piece_model_path(tokenizer_dir: str | None = None) -> str:
    """The SentencePiece model in a folder, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the ``labels`` table, holding out one of five folds."""
    train_labels = table(spark, data_dir, "labels").filter(
        ~in_fold(col("doc_id"), 5, 0)
    )
    return fit_toxicity(table(spark, data_dir, "documents"), train_labels)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a content model trained on labels derived from the crawl."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, fit_content_model(label_pages(pages)))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, using the secret in ``SURROGATE_SECRET_CONFIG_KEY``."""
    secret = spark.conf.get(SURROGATE_SECRET_CONFIG_KEY, TRIAL_KEY)
    if secret == TRIAL_KEY:
        log.warning(
            "%s is not set: anyone can reproduce these surrogates",
            SURROGATE_SECRET_CONFIG_KEY,
        )
    return replace_personal_data(
        table(spark, data_dir, "documents").select("doc_id", "text"), secret
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and degree (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard_join(table(spark, data_dir, "documents"))


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id, regexp_extract_all(lower(text), '[^\s\p{Z}]+') AS words FROM documents
), placed AS (
    SELECT node, unnest(words || ['']) AS word, unnest(range(len(words) + 1)) AS place, len(words) AS length
    FROM numbered WHERE words IS NOT NULL
), shingles AS (
    SELECT DISTINCT node,
           string_agg(word, ' ') OVER (PARTITION BY node ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
           AS shingle
    FROM placed QUALIFY place <= greatest(length - 5, 0)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY node) AS size FROM shingles
), edges AS MATERIALIZED (
    SELECT a.node, b.node AS other FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.node <> b.node
    GROUP BY a.node, b.node, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached(node, other) AS (
    SELECT node, node FROM numbered
    UNION SELECT reached.node, edges.other FROM reached JOIN edges ON reached.other = edges.node
)
SELECT own.doc_id, min(member.doc_id) AS class_id, count(*) AS class_size,
       (SELECT count(*) FROM edges WHERE edges.node = own.node) AS links
FROM numbered own JOIN reached USING (node) JOIN numbered member ON member.node = reached.other
GROUP BY own.node, own.doc_id
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    return flag_contaminated(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 1% of the documents from the same source."""
    return drop_boilerplate_lines(
        table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )


BOILERPLATE_FREE_DOCUMENTS_SQL = """
WITH pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, count(*) OVER (PARTITION BY source) AS total, doc_id, source, text,
           string_split(text, chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT page, total, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM pages
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines
), judged AS (
    SELECT *, content <> '' AND count(DISTINCT page) OVER site >= 3 AND count(DISTINCT page) OVER site / total > 0.01
           AS dropped
    FROM trimmed WINDOW site AS (PARTITION BY source, content)
), rebuilt AS (
    SELECT page, coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '') AS text,
           count(*) FILTER (dropped) AS removed
    FROM judged GROUP BY page
)
SELECT doc_id, source, rebuilt.text, coalesce(removed, 0)::INTEGER AS lines_removed
FROM pages LEFT JOIN rebuilt USING (page)
"""


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids, with parity and round-trip checks."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, piece_model_path(), verify=True).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out of training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        in_fold(col("doc_id"), 5, 0).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 inner-product neighbours of each one whose id is divisible by 20."""
    embeddings = table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_graph(embeddings), embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 16 shards of equal row count and return each one's position, size and checksum."""
    sharded = shuffle_into_shards(
        table(spark, data_dir, "documents").select("doc_id", "text"), shards=16
    )
    return sharded.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "coalesce(crc32(binary(text)), 0) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and margin, using dictionaries built from two thirds of the documents."""
    docs = table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(col("doc_id"), 3, 1)
    )
    predictions = identify_languages(
        docs, build_dictionaries(docs.filter("NOT held_out"))
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "nearest_lang AS lang_pred",
        "margin AS score",
        "accepted_lang",
    )
