"""Tests for the five-stage pipeline from raw documents to token IDs. The insults are synthetic test data."""

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from curbcast.llm.queries import piece_model_path, table
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_tuples, write_parquet

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
FOOTER = "\nAll pages end like this."


def write_tables(data_dir, texts, labels, benchmark_items):
    docs = [
        (doc_id, text, None, "site" if doc_id else None, text and len(text) or None)
        for doc_id, text in texts
    ]
    write_parquet(data_dir / "documents.parquet", docs, DOCUMENTS_SCHEMA)
    write_parquet(data_dir / "labels.parquet", labels, "doc_id BIGINT, toxic INT")
    write_parquet(
        data_dir / "benchmark.parquet", benchmark_items, "item_id BIGINT, text STRING"
    )
    return str(data_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    clean_docs = [(n, generate_text(n, 120)) for n in range(1, 81)] + [
        (81, generate_text(81, 30_000)),
        (82, None),
        (83, ""),
    ]
    raw_docs = [
        (doc_id, text + FOOTER if doc_id <= 80 else text) for doc_id, text in clean_docs
    ]
    toxic_docs = [
        (n, f"{generate_text(n, 60)} you stupid idiot {generate_text(-n, 60)}")
        for n in range(100, 130)
    ]
    duplicate_docs = [
        (200, replace_random_words(clean_docs[0][1], 0, 1)),
        raw_docs[1],
        (201, ""),
    ]
    contaminated_doc = (
        300,
        f"{generate_text(300, 50)} {generate_text('second half', 10)} {generate_text('first half', 10)}",
    )
    labels = [(doc_id, int(doc_id >= 100)) for doc_id, _ in raw_docs + toxic_docs]
    benchmark_items = [
        (1, f"{generate_text('first half', 10)} {generate_text('second half', 10)}")
    ]
    data_dir = write_tables(
        tmp_path,
        [*raw_docs, *toxic_docs, *duplicate_docs, contaminated_doc, (None, "no id")],
        labels,
        benchmark_items,
    )

    docs_df = with_clashing_columns(table(spark, data_dir, "documents"))
    row_counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        result_df = spark.read.parquet(str(tmp_path / name))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        row_counts.append(docs_df.count())
    assert row_counts == [88, 88, 85, 84]
    assert collect_sorted_tuples(docs_df, "doc_id", "text") == [
        *clean_docs,
        (None, "no id"),
    ]
    assert docs_df.filter("n_chars <> length(text)").isEmpty()
    assert_clashing_columns_survive(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    )

    encode = SentencePieceProcessor(model_file=piece_model_path()).encode
    expected = [
        (doc_id, None if text is None else encode(text))
        for doc_id, text in [*clean_docs, (None, "no id")]
    ]
    assert (
        collect_sorted_tuples(corpus_pipeline.run(spark, data_dir), "doc_id", "ids")
        == expected
    )


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(tmp_path, [], [], [])).collect() == []
    )
