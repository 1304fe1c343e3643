"""Tests for main text extraction: HTML parsing, exact inference and generalization to unseen synthetic pages."""

import html
import re
from itertools import product

import numpy as np
import pytest

from curbcast.llm import queries
from curbcast.llm.html import tree_crf
from curbcast.llm.html.dom import parse_pages
from curbcast.llm.html.extraction import extract_main_text, fit_content_model
from curbcast.llm.html.labelling import label_pages
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    generate_text,
    with_clashing_columns,
)
from tests.support import run_sql, collect_sorted_tuples

PAGES_SCHEMA = "page_id BIGINT, html STRING"
ARTICLE = [
    "A made-up title",
    f"{generate_text(1, 50)}.",
    "Short.",
    f"{generate_text(2, 70)}.",
    "A heading",
    f"{generate_text(3, 40)}.",
]
TITLE = f"<h1>{ARTICLE[0]}</h1>"
BODY = "<p>{}</p><p>{}</p><p>{}</p><h2>{}</h2><p>{}</p>".format(*ARTICLE[1:])
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a></li>' for n in range(6))
    + "</ul>"
)
OTHER_TEXT = f"{generate_text('other', 25)}."
COMMENTS_HTML = "".join(
    f"<div><b>{generate_text(n, 1)}</b><p>{generate_text(-n, 45)}.</p></div>"
    for n in range(1, 6)
)
LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">Site</a></h1><nav>{MENU_HTML}</nav></header><main><article>{TITLE}{BODY}
        <aside><p>{OTHER_TEXT}</p></aside></article><section id="comments">{COMMENTS_HTML}</section></main>
        <footer><p>{OTHER_TEXT}</p></footer>""",
    "named boxes": f"""<div id="cookieBanner"><p>{OTHER_TEXT}</p></div><div class="top-menu">{MENU_HTML}</div>
        <div class="layout with-sidebar"><div class="post">{TITLE}<div class="post-meta">by someone</div>
        <div class="entry-content">{BODY}<div class="ad-slot">{OTHER_TEXT}</div></div></div>
        <div class="sidebar"><h3>About</h3><p>{OTHER_TEXT}</p></div></div><div class="comment-list">{COMMENTS_HTML}</div>""",
    "nameless boxes": f"""<div class="a1">{MENU_HTML}</div><div class="b2">{OTHER_TEXT}</div><div class="c3"><div class="d4">
        {TITLE}{BODY}</div><div class="e5"><h3>More</h3>{MENU_HTML}<p>{OTHER_TEXT}</p></div></div><div class="f6">{COMMENTS_HTML}</div>
        <div class="g7">{OTHER_TEXT}</div>""",
    "table": f"""<table><tr><td colspan=2>Site<tr><td>{MENU_HTML}<td>{TITLE}{BODY}<tr><td colspan=2>{OTHER_TEXT}</table>
        <form><p>{OTHER_TEXT}</p><input><button>Send</button></form>""",
}


@pytest.fixture(scope="module")
def weights(spark, sample_dir):
    return fit_content_model(label_pages(queries.table(spark, sample_dir, "pages")))


def blocks(page):
    return [text for text in parse_pages([page]).texts if text]


def test_parser_strips_markup_and_normalizes_text():
    page = """<!DOCTYPE html><title>no</title><script>a = "</p>"</script><STYLE>p {}</STYLE><!-- <p>no -->
        <P title="a > b">one\n &amp;lt; <b>t</b>wo&nbsp;&#233;</div>1 < 2<br>three<li>four<li>five<p>six<!-- open"""
    assert blocks(page) == ["one &lt; two é", "1 < 2", "three", "four", "five", "six"]


@pytest.mark.parametrize(
    "piece", ["<div>", "<a ", "<!--", '<p a="', "</div>", "<script>"]
)
def test_parses_repeated_malformed_markup_in_linear_time(piece):
    assert blocks("text" + piece * 100_000) == ["text"]


def test_sum_product_matches_brute_force_marginals():
    parents = np.array([0, 0, 1, 1, 0, 5, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    potentials = 3 * np.random.default_rng(0).normal(size=(7, 3, 3))
    nodes = np.arange(7)
    expected = np.zeros((7, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        parent_states = np.where(depths == 0, tree_crf.WRAPPER, states[parents])
        expected[nodes, states] += np.exp(
            potentials[nodes, parent_states, states].sum()
        )
    np.testing.assert_allclose(
        tree_crf.sum_product(potentials, parents, depths)[1],
        expected / expected[0].sum(),
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layout(table, weights, layout):
    ((text,),) = collect_sorted_tuples(
        extract_main_text(table([(1, LAYOUTS[layout])], PAGES_SCHEMA), weights), "text"
    )
    assert text.split("\n") == ARTICLE


def test_training_labels_determine_extracted_content(table):
    pages = [
        (
            f"<article><p>{generate_text(n, 30)}</article><footer>{generate_text(-n, 5)}</footer>",
            generate_text(-n, 5),
        )
        for n in range(9)
    ]
    weights = fit_content_model(
        table([*pages[1:], (None, "x"), ("<p>x", None)], "html STRING, text STRING")
    )
    assert collect_sorted_tuples(
        extract_main_text(table([(1, pages[0][0])], PAGES_SCHEMA), weights), "text"
    ) == [(pages[0][1],)]


def test_handles_edge_case_pages(table, weights):
    lines = ["Title", *(f"{generate_text(n, 12)}." for n in range(20_000))]
    long_page = (
        f"<nav>{MENU_HTML}</nav><article><h1>Title</h1><p>{'<p>'.join(lines[1:])}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU_HTML}</nav>"),
        (4, long_page),
        *[(None, LAYOUTS["semantic"])] * 2,
    ]
    extracted_df = extract_main_text(
        with_clashing_columns(table(rows, PAGES_SCHEMA)), weights
    )
    expected = ["", "", "", "\n".join(lines), *["\n".join(ARTICLE)] * 2]
    assert [
        text for _, text in collect_sorted_tuples(extracted_df, "page_id", "text")
    ] == expected
    assert_clashing_columns_survive(extracted_df)


def test_handles_empty_input(table):
    pages_df = table([], PAGES_SCHEMA)
    assert (
        extract_main_text(pages_df, fit_content_model(label_pages(pages_df))).collect()
        == []
    )


def test_query_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in run_sql(sample_dir, "FROM pages ORDER BY page_id").to_pylist():
        paragraphs = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].split("<p>")
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", paragraph)).split())
            for paragraph in paragraphs
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(queries.page_main_texts(spark, sample_dir)) == expected
