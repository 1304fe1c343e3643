"""Parse HTML pages into trees of block elements and text blocks, stored as flat arrays."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html import unescape

import numpy as np

# Block-level tags grouped by role. All other elements are treated as inline text.
_TAGS_BY_ROLE = {
    "TEXT": "",
    "PARAGRAPH": "p pre address",
    "TITLE": "h1",
    "HEADING": "h2 h3 h4 h5 h6",
    "ITEM": "li dt dd",
    "CAPTION": "caption figcaption summary",
    "QUOTE": "blockquote figure",
    "LIST": "ul ol dl",
    "TABLE": "table thead tbody tfoot tr",
    "CELL": "td th",
    "DIVISION": "div center details hgroup hr",
    "SECTION": "section",
    "ARTICLE": "article",
    "MAIN": "main",
    "ROOT": "",
    "HEADER": "header",
    "FURNITURE": "nav menu aside footer dialog",
    "FORM": "form fieldset",
    "CONTROL": "button label legend select option noscript template svg iframe object canvas video audio",
}
Role = IntEnum("Role", list(_TAGS_BY_ROLE), start=0)
Hint = IntEnum("Hint", "NONE CONTENT FURNITURE MIXED HIDDEN", start=0)

# Common keywords in class, id and role attributes that indicate main content or boilerplate.
CONTENT_WORDS = "article body content entry main post prose story text".split()
BOILERPLATE_WORDS = """
    ad ads advert advertisement alert aside author banner breadcrumb breadcrumbs byline comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer
    gdpr header legal login masthead menu meta modal nav navbar navigation newsletter notice pager pagination
    popular popup promo rail recommended related replies reply responses search share side sidebar signup social
    sponsor sponsored subscribe tags teaser toolbar topbar trending widget
""".split()

_ROLE_BY_TAG = {
    tag: int(Role[role]) for role, tags in _TAGS_BY_ROLE.items() for tag in tags.split()
}
# Open elements that each start tag implicitly closes, in addition to an open <p>.
_IMPLIED_END_TAGS = {"li": ("li",), "option": ("option",), "tr": ("td", "th", "tr")}
_IMPLIED_END_TAGS |= dict.fromkeys(("dt", "dd"), ("dt", "dd")) | dict.fromkeys(
    ("td", "th"), ("td", "th")
)

_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(script|style|title|textarea)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)"
    r"""|(/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_HINT_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*|'[^']*|\S*)""", re.IGNORECASE
)
_ATTRIBUTE_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_PATTERN = re.compile(
    r"""[\s"']hidden(?![\w-])|display\s*:\s*none|visibility\s*:\s*hidden""",
    re.IGNORECASE,
)


@dataclass(frozen=True, eq=False)
class Forest:
    """DOM nodes of multiple pages in document order. A node's subtree is the index range ``[node, ends[node])``.

    A root is its own parent. ``texts`` is non-empty only for text blocks, and ``linked`` is the
    number of characters in each block that are link text.
    """

    parents: np.ndarray
    depths: np.ndarray
    roles: np.ndarray
    hints: np.ndarray
    linked: np.ndarray
    ends: np.ndarray
    texts: list[str]

    @property
    def roots(self) -> np.ndarray:
        """The root node index of each page."""
        return np.flatnonzero(self.depths == 0)

    @property
    def pages(self) -> np.ndarray:
        """The page index of each node."""
        return np.cumsum(self.depths == 0) - 1

    def below(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return whether ``mask`` is set for each node or any of its ancestors."""
        return (
            np.cumsum(mask - np.bincount(self.ends[mask], minlength=len(mask) + 1)[:-1])
            > 0
        )


def parse_pages(pages: Iterable[str]) -> Forest:
    """Parse HTML pages into a ``Forest``, tolerating malformed markup.

    Unclosed elements are closed with their parent, and unmatched end tags are ignored. Scripts,
    styles and comments are dropped. A text block is the text between two block tags or line
    breaks, with character references decoded and whitespace collapsed.
    """
    nodes: list[list[int]] = []
    texts: list[str] = []
    for page in pages:
        _PageParser(nodes, texts).read(page)
    return Forest(*np.array(nodes, np.int64).reshape(-1, 6).T.copy(), texts)


@lru_cache(maxsize=4096)
def _parse_hint(attributes: str) -> int:
    if _HIDDEN_PATTERN.search(attributes):
        return int(Hint.HIDDEN)
    words = {
        word.lower()
        for word in _ATTRIBUTE_WORD_PATTERN.findall(
            " ".join(_HINT_ATTRIBUTE_PATTERN.findall(attributes))
        )
    }
    has_content_word, has_boilerplate_word = (
        not words.isdisjoint(keywords)
        for keywords in (CONTENT_WORDS, BOILERPLATE_WORDS)
    )
    return Hint.CONTENT * has_content_word + Hint.FURNITURE * has_boilerplate_word


class _PageParser:
    """Parses one page and appends each node to ``nodes`` as a list of the numeric ``Forest`` fields."""

    def __init__(self, nodes: list[list[int]], texts: list[str]) -> None:
        self._nodes, self._texts = nodes, texts
        self._open = [("", len(nodes))]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._link_depth = 0
        nodes.append([len(nodes), 0, int(Role.ROOT), 0, 0, 0])
        texts.append("")

    def read(self, page: str) -> None:
        parts = _MARKUP_PATTERN.split(page)
        self._pieces.append(unescape(parts[0].removeprefix("\ufeff")))
        for tag, attributes, text in zip(
            parts[2::4], parts[3::4], parts[4::4], strict=True
        ):
            if tag:
                self._tag(tag.lower(), attributes)
            if text:
                self._pieces.append(unescape(text))
                if self._link_depth:
                    self._linked += len(self._pieces[-1].strip())
        self._end_text()
        while self._open:
            self._close()

    def _tag(self, tag: str, attributes: str) -> None:
        if tag in _ROLE_BY_TAG:
            self._end_text()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            if tag != "hr" and not (tag == "svg" and attributes.endswith("/")):
                self._add(_ROLE_BY_TAG[tag], _parse_hint(attributes), 0, "")
                self._open.append((tag, len(self._nodes) - 1))
                self._open_tags[tag] += 1
        elif tag[0] == "/" and tag[1:] in _ROLE_BY_TAG:
            self._end_text()
            remaining = self._open_tags[tag[1:]] - 1
            while self._open_tags[tag[1:]] > remaining >= 0:
                self._close()
        elif tag in ("a", "/a"):
            self._link_depth = len(self._open) if "href" in attributes.lower() else 0
        elif tag == "br":
            self._end_text()

    def _add(self, role: int, hint: int, link_chars: int, text: str) -> None:
        self._nodes.append(
            [
                self._open[-1][1],
                len(self._open),
                role,
                hint,
                link_chars,
                len(self._nodes) + 1,
            ]
        )
        self._texts.append(text)

    def _end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._add(0, 0, min(self._linked, len(text)), text)
            self._pieces, self._linked = [], 0

    def _close(self) -> None:
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        self._nodes[node][-1] = len(self._nodes)
        if len(self._open) < self._link_depth:
            self._link_depth = 0
