"""Tests for compression-based language identification."""

from curbcast.llm import queries
from curbcast.llm.language_id import build_dictionaries, identify_languages
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_clashing_columns_survive,
    with_clashing_columns,
)
from tests.support import to_pandas, assert_same_rows, run_sql, collect_sorted_tuples

LABELLED_SCHEMA = "lang STRING, text STRING"
ENGLISH_TEXT = "the weather was cold and the children stayed at home with their mother while the rain kept falling"
RUSSIAN_TEXT = (
    "погода была холодная и дети остались дома со своей матерью пока шёл сильный дождь"
)


def test_dictionaries_exclude_shared_text_and_are_ordered_by_language_frequency(table):
    rows = [
        ("en", f"{ENGLISH_TEXT}\nshared footer"),
        *[("ru", f"{RUSSIAN_TEXT}\nshared footer")] * 2,
    ]
    rows += [(None, "nameless"), ("de", None), ("de", "123")]
    dictionaries = build_dictionaries(
        with_clashing_columns(table(rows, LABELLED_SCHEMA))
    )
    assert list(dictionaries.items()) == [
        ("ru", f" {RUSSIAN_TEXT}".encode()),
        ("en", f" {ENGLISH_TEXT}".encode()),
    ]


def test_handles_edge_case_rows_ties_and_narrow_margins(table):
    mostly_russian = f"{ENGLISH_TEXT} " * 200 + f"{RUSSIAN_TEXT} " * 5000
    texts = [
        None,
        "",
        "12 + 3!",
        "THE CHILDREN STAYED AT HOME.",
        "Дети остались дома.",
        mostly_russian,
        "ξψζ",
    ]
    docs_df = with_clashing_columns(
        table([*enumerate(texts), *[(None, texts[3])] * 2], DOCS_SCHEMA)
    )
    identified_df = identify_languages(
        docs_df, {"en": ENGLISH_TEXT.encode(), "ru": RUSSIAN_TEXT.encode()}
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            identified_df, "doc_id", "nearest_lang", "accepted_lang", "margin > 0"
        )
    ] == [
        *[("und", "und", False)] * 3,
        ("en", "en", True),
        *[("ru", "ru", True)] * 2,
        ("en", "und", False),
        *[("en", "en", True)] * 2,
    ]
    assert_clashing_columns_survive(identified_df)


def test_handles_empty_input_and_single_language(table):
    assert build_dictionaries(table([], LABELLED_SCHEMA)) == {}
    assert (
        identify_languages(
            table([], DOCS_SCHEMA), {"en": ENGLISH_TEXT.encode()}
        ).collect()
        == []
    )
    docs_df = table([(1, "word")], DOCS_SCHEMA)
    assert collect_sorted_tuples(
        identify_languages(docs_df, {}), "nearest_lang", "margin"
    ) == [("und", 0)]
    assert collect_sorted_tuples(
        identify_languages(docs_df, {"en": b" a"}), "nearest_lang", "margin"
    ) == [("en", 1)]


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    result_df = queries.document_languages(spark, sample_dir)
    labelled_pdf = to_pandas(result_df).merge(
        run_sql(sample_dir, "SELECT doc_id, lang FROM documents").to_pandas()
    )
    assert (labelled_pdf.lang == labelled_pdf.lang_pred)[
        labelled_pdf.held_out
    ].mean() >= 0.98
    assert labelled_pdf.score.between(0, 1).all()

    corrupted_label_sql = "if(crc32(string(doc_id)) % 3 = 1, 'xx', lang) AS lang"
    docs_df = queries.table(spark, sample_dir, "documents").selectExpr(
        "doc_id", "text", corrupted_label_sql
    )
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(queries.document_languages(spark, str(tmp_path)), result_df)
