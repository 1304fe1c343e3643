"""Tests for boilerplate line removal based on per-host line frequency."""

import pytest

from curbcast.llm import queries
from curbcast.llm.line_dedup import drop_boilerplate_lines, url_host
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    assert_clashing_columns_survive,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    run_sql,
    session_settings,
    collect_sorted_tuples,
    write_parquet,
)

PAGES_SCHEMA = "doc_id BIGINT, source STRING, text STRING"
EDGE_CASE_PAGES = [
    (1, "a", "menu\none\n\n menu\r\nend\n"),
    (2, "a", "menu"),
    (3, "a", "\n\ntwo\n\tmenu"),
    (4, "a", None),
    (5, "a", ""),
    (1, "b", "menu\none\n\n menu\r\nend\n"),
    *[(None, None, "same\n ")] * 3,
]


def test_drops_only_lines_above_max_ratio_per_host(table):
    rows = [
        (n, "big", f"page {n}" + "\nfive" * (n < 5) + "\nfour" * (n < 4))
        for n in range(10)
    ]
    rows += [(10, "small", "five\nfour"), (11, "small", "five")]
    text_by_doc_id = dict(
        collect_sorted_tuples(
            drop_boilerplate_lines(table(rows, PAGES_SCHEMA), max_ratio=0.4),
            "doc_id",
            "text",
        )
    )
    assert [text_by_doc_id[n] for n in (0, 4, 5, 10, 11)] == [
        "page 0\nfour",
        "page 4",
        "page 5",
        "five\nfour",
        "five",
    ]


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_handles_edge_case_rows(spark, table, settings):
    with session_settings(spark, settings):
        cleaned_df = drop_boilerplate_lines(
            with_clashing_columns(table(EDGE_CASE_PAGES, PAGES_SCHEMA))
        )
        assert collect_sorted_tuples(
            cleaned_df, "doc_id", "source", "text", "lines_removed"
        ) == [
            (1, "a", "one\n\nend\n", 2),
            (1, "b", EDGE_CASE_PAGES[0][2], 0),
            (2, "a", "", 1),
            (3, "a", "\n\ntwo", 1),
            (4, "a", None, 0),
            (5, "a", "", 0),
            *[(None, None, " ", 1)] * 3,
        ]
        assert_clashing_columns_survive(cleaned_df)
        assert "Python" not in get_executed_plan(cleaned_df)
        assert ("Broadcast" in get_executed_plan(cleaned_df)) == (not settings)


def test_removes_all_boilerplate_from_very_long_pages(table):
    boilerplate = "\n".join(f"línea {n}" for n in range(50_000))
    cleaned_df = drop_boilerplate_lines(
        table([(n, "a", f"{boilerplate}\nown {n}") for n in range(3)], PAGES_SCHEMA)
    )
    assert collect_sorted_tuples(cleaned_df, "text", "lines_removed") == [
        (f"own {n}", 50_000) for n in range(3)
    ]


def test_groups_by_host_parsed_from_url(table):
    urls = [
        "https://www.a.example/1",
        "http://A.example/2?x",
        "https://a.example:8/",
        "https://b.example/",
        "no url",
    ]
    pages_df = table(
        [(n, url, f"menu\n{n}") for n, url in enumerate(urls)],
        "doc_id BIGINT, url STRING, text STRING",
    )
    assert collect_sorted_tuples(
        drop_boilerplate_lines(pages_df, url_host("url")), "text"
    ) == [(text,) for text in ("0", "1", "2", "menu\n3", "menu\n4")]


def test_handles_empty_input(table):
    assert drop_boilerplate_lines(table([], PAGES_SCHEMA)).collect() == []


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    write_parquet(tmp_path / "documents.parquet", EDGE_CASE_PAGES, PAGES_SCHEMA)
    for input_dir in (sample_dir, str(tmp_path)):
        expected = run_sql(input_dir, queries.BOILERPLATE_FREE_DOCUMENTS_SQL)
        assert_same_rows(queries.boilerplate_free_documents(spark, input_dir), expected)
