"""Generate labelled training pages from an unlabelled crawl.

Pages with plain paragraphs in a single ``article`` element are labelled directly from their markup.
To generalise beyond such clean markup, the crawl's text is also rendered into synthetic layouts
whose main text is known by construction. The layouts use semantic elements, containers with
descriptive class names, containers with meaningless class names, and tables.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from html import escape
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from curbcast.llm.arrays import to_strings
from curbcast.llm.html.dom import (
    CONTENT_WORDS,
    BOILERPLATE_WORDS,
    Forest,
    Hint,
    Role,
    parse_pages,
)
from curbcast.llm.html.features import BOILERPLATE_PHRASES
from curbcast.llm.runtime import sample_by_hash, ship_package, materialize

_MAX_WORD_LENGTH = 40
_LABELLED_SCHEMA = pa.schema([("html", pa.string()), ("text", pa.string())])


def label_pages(
    pages_df: DataFrame, sample_size: int = 200, num_layouts: int = 1200
) -> DataFrame:
    """Return training examples (``html`` and main ``text``) from a sample of up to ``sample_size`` pages.

    The result contains the sampled pages that have clean article markup, plus about ``num_layouts``
    synthetic pages generated from the sample's text.
    """
    ship_package(pages_df.sparkSession)
    non_empty_df = pages_df.select("html").filter(
        col("html").rlike(r"(?:^|>)\s*+[^<\s]")
    )
    sample_df = materialize(
        sample_by_hash(non_empty_df, xxhash64("html"), sample_size), "page-sample"
    )
    layouts_per_page = math.ceil(num_layouts / max(sample_df.count(), 1))

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, page in enumerate(to_strings(batch["html"])):
                forest, rng = parse_pages([page]), Random(f"{row_index} {page}")
                words = [
                    word[:_MAX_WORD_LENGTH] for word in " ".join(forest.texts).split()
                ]
                examples = [
                    _SyntheticLayout(rng, words).page()
                    for _ in range(layouts_per_page if words else 0)
                ]
                if article := _extract_clean_article(forest):
                    examples.append({"html": page, "text": article})
                yield pa.RecordBatch.from_pylist(examples, _LABELLED_SCHEMA)

    return sample_df.mapInArrow(generate_examples, "html string, text string")


def _extract_clean_article(forest: Forest) -> str:
    articles = np.flatnonzero(forest.roles == Role.ARTICLE)
    if len(articles) != 1:
        return ""
    descendants = slice(articles[0] + 1, forest.ends[articles[0]])
    is_plain = (
        (forest.roles[descendants] <= Role.HEADING)
        & (forest.hints[descendants] == Hint.NONE)
        & (forest.linked[descendants] == 0)
    )
    return (
        "\n".join(filter(None, forest.texts[descendants]))
        if is_plain.all() and Role.TITLE in forest.roles[descendants]
        else ""
    )


class _SyntheticLayout:
    """Generates a page from spans of the given words, with one article surrounded by typical site boilerplate."""

    def __init__(self, rng: Random, words: list[str]) -> None:
        self._random, self._words = rng, words
        self._semantic = rng.choice((0, 0, 0.6, 1))
        self._named = rng.choice((0, 0, 0.6, 1, 1))
        self._punctuated = rng.choice((0, 0.9, 1, 1))
        self._article: list[str] = []

    def page(self) -> dict[str, str]:
        """Return a page's HTML and main text. A few pages have almost no boilerplate, and a few have only boilerplate."""
        title_tag = "h1" if self._chance(0.8) else "h2"
        title = (
            f"<{title_tag}>{self._content(2, 12, sentence=False)}</{title_tag}>"
            if self._chance(0.9)
            else ""
        )
        if self._chance(0.3):
            title += self._box(
                "div", ["byline", "meta", "author"], self._phrase(1, 4) + self._link()
            )
        if title and self._chance(0.2):
            title = self._box("header", ["header", "title"], title)
        body = self._body()
        if self._chance(0.5):
            body = self._box("div", CONTENT_WORDS, body)
            if self._chance(0.2):
                body += f'<div class="ad">{self._filler()}</div>' + self._box(
                    "div", CONTENT_WORDS, self._body()
                )
        if self._chance(0.05):
            menu, footer = (
                (self._links(), f"<footer>{self._filler()}</footer>")
                if self._chance(0.5)
                else ("", "")
            )
            return {
                "html": menu + title + body + footer,
                "text": "\n".join(self._article),
            }
        if self._chance(0.04):
            title, body, self._article = "", "", []
        return {"html": self._site(title + body), "text": "\n".join(self._article)}

    def _site(self, article: str) -> str:
        trailing_sections = [
            render()
            for render in (self._links, self._notice, self._comments, self._form)
            if self._chance(0.4)
        ]
        num_nested = self._random.choice(
            (0, 0, 0, 1, len(trailing_sections), len(trailing_sections))
        )
        main = article + "".join(trailing_sections[:num_nested])
        use_table_layout = self._chance(0.15)
        if not use_table_layout or self._chance(0.3):
            main = self._box("article", CONTENT_WORDS, main) + "".join(
                trailing_sections[num_nested:]
            )
            if self._chance(0.5):
                main = self._box("main", CONTENT_WORDS, main)

        columns = [
            main,
            *(self._sidebar() for _ in range(self._random.choice((0, 1, 1, 2)))),
        ]
        self._random.shuffle(columns)
        body = "".join(columns)
        if use_table_layout:
            top_row, bottom_row = (
                f"<tr><td>{self._filler()}" if self._chance(0.6) else ""
                for _ in range(2)
            )
            body = f"<table>{top_row}<tr><td>{'<td>'.join(columns)}{bottom_row}</table>"
        while self._chance(0.35):
            body = self._box(
                self._random.choice(("div", "section", "form")),
                ["page", "row", "has-sidebar"],
                body,
            )
        header = "".join(
            render()
            for render in (self._header, self._links, self._notice)
            if self._chance(0.6)
        )
        footer = self._box(
            "footer",
            BOILERPLATE_WORDS,
            self._filler() + self._links() * self._chance(0.4),
        )
        return header + body + footer + self._notice() * self._chance(0.2)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _run(self, min_words: int, max_words: int, sentence: bool = True) -> str:
        start = self._random.randrange(len(self._words))
        count = self._random.randint(min_words, max_words)
        text = " ".join(
            self._words[(start + offset) % len(self._words)] for offset in range(count)
        )
        return text + "." * (sentence and self._chance(self._punctuated))

    def _content(self, min_words: int, max_words: int, sentence: bool = True) -> str:
        self._article.append(self._run(min_words, max_words, sentence))
        first, space, rest = escape(self._article[-1]).partition(" ")
        return (
            f'<a href="/">{first}</a>{space}{rest}'
            if self._chance(0.15)
            else first + space + rest
        )

    def _box(self, semantic_tag: str, class_names: list[str], inner_html: str) -> str:
        tag = semantic_tag if self._chance(self._semantic) else "div"
        class_name = (
            self._random.choice(class_names) if self._chance(self._named) else "x1"
        )
        prefix = (
            "post-" if class_name in BOILERPLATE_WORDS and self._chance(0.15) else ""
        )
        return f'<{tag} class="{prefix}{class_name}">{inner_html}</{tag}>'

    def _several(self, render, min_count: int, max_count: int) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _body(self) -> str:
        paragraph_template = self._random.choice(
            ["<p>{}</p>"] * 6 + ["<div>{}</div>", "{}<br><br>", "<div><p>{}</p></div>"]
        )

        def render_paragraph() -> str:
            return paragraph_template.format(
                self._content(1, self._random.choice((4, 30, 60, 120)))
            )

        def render_heading() -> str:
            return f"<h2>{self._content(1, 8, sentence=False)}</h2>"

        def render_row() -> str:
            return f"<tr>{self._several(lambda: f'<td>{self._content(1, 4, sentence=False)}</td>', 2, 3)}</tr>"

        extra_renderers = (
            render_heading,
            render_heading,
            lambda: f"<ul>{self._several(lambda: f'<li>{self._content(1, 16, self._chance(0.5))}</li>', 2, 5)}</ul>",
            lambda: f"<blockquote>{self._random.choice(('{}', '<p>{}</p>')).format(self._content(4, 40))}</blockquote>",
            lambda: f"<figure><figcaption>{self._content(2, 14)}</figcaption></figure>",
            lambda: f"<table>{self._several(render_row, 2, 3)}</table>",
            lambda: f'<div class="{self._random.choice(BOILERPLATE_WORDS)}">{self._filler()}</div>',
            lambda: f'<p class="{self._random.choice(BOILERPLATE_WORDS)}">{self._phrase(2, 30)}</p>',
            lambda: "<{0}>{1}</{0}>".format(
                self._random.choice(("aside", "noscript", "form")), self._filler()
            ),
            lambda: "<{0} hidden>{1}</{0}>".format(
                self._random.choice(("div", "p")), self._phrase(2, 40)
            ),
            self._links,
        )

        def render_passage() -> str:
            return render_paragraph() + (
                self._random.choice(extra_renderers)() if self._chance(0.3) else ""
            )

        if self._chance(0.2):
            return self._several(
                lambda: self._box(
                    "section",
                    ["part"],
                    render_heading() + self._several(render_passage, 1, 3),
                ),
                2,
                4,
            )
        return self._several(render_passage, 1, self._random.choice((2, 6, 12)))

    def _phrase(self, min_words: int, max_words: int) -> str:
        prefix = (
            f"{self._random.choice(BOILERPLATE_PHRASES)} "
            if self._chance(0.25)
            else "· "
        )
        return prefix + escape(self._run(min_words, max_words, sentence=max_words > 8))

    def _filler(self) -> str:
        if self._chance(0.4):
            return self._phrase(2, 30)
        return self._several(lambda: f"<p>{self._phrase(3, 60)}</p>", 1, 2)

    def _link(self) -> str:
        return f'<a href="/">{self._phrase(1, self._random.choice((1, 2, 8)))}</a> '

    def _label(self) -> str:
        return f"<h3>{self._phrase(1, 3)}</h3>" if self._chance(0.5) else ""

    def _links(self) -> str:
        items = f"<ul>{self._several(lambda: f'<li>{self._link()}</li>', 2, 5)}</ul>"
        return self._box(
            "nav",
            BOILERPLATE_WORDS,
            self._label() + (items if self._chance(0.6) else self._link() * 3),
        )

    def _notice(self) -> str:
        action = self._random.choice(("", self._link(), "<button>OK</button>"))
        return self._box("div", BOILERPLATE_WORDS, self._filler() + action)

    def _header(self) -> str:
        site_name_template = self._random.choice(
            ("<div>{}</div>", "<p>{}</p>", '<h1><a href="/">{}</a></h1>', "<h1>{}</h1>")
        )
        menu = self._links() if self._chance(0.5) else ""
        return self._box(
            "header",
            BOILERPLATE_WORDS,
            site_name_template.format(self._phrase(1, 3)) + menu,
        )

    def _sidebar(self) -> str:
        def render_widget() -> str:
            return self._random.choice(
                (self._links, self._links, self._notice, self._filler)
            )()

        return self._box(
            "aside",
            BOILERPLATE_WORDS,
            self._label() + self._several(render_widget, 1, 3),
        )

    def _form(self) -> str:
        return f"<form>{self._filler()}<label>{self._phrase(1, 3)}</label><input><button>OK</button></form>"

    def _comments(self) -> str:
        tag = self._random.choice(("div", "div", "li", "article"))
        has_author_link = self._chance(0.5)
        byline_template = self._random.choice(("<div>{}</div>", "{}", "{}", ""))
        class_name = "comment" if self._chance(self._named) else "x1"

        def render_comment() -> str:
            author = byline_template.format(
                self._phrase(1, 3) + self._link() * has_author_link
            )
            return f'<{tag} class="{class_name}">{author}{self._filler()}</{tag}>'

        thread = self._several(render_comment, 1, 5)
        return self._box(
            "section",
            ["comments"],
            self._label() + (f"<ol>{thread}</ol>" if tag == "li" else thread),
        )
