"""Extract a fixed number of categorical features for each DOM node."""

from __future__ import annotations

import re

import numpy as np

from curbcast.llm.html.dom import Forest, Hint, Role

# Each feature is a cross of two categorical values, both of which must be less than this.
_CATEGORY_VALUES = 20
VALUES_PER_FEATURE = _CATEGORY_VALUES**2
FEATURE_COUNT = 20

# Phrases commonly found in short boilerplate text blocks.
BOILERPLATE_PHRASES = (
    "advertisement",
    "all rights reserved",
    "comments",
    "cookies",
    "log in",
    "newsletter",
    "posted by",
    "privacy policy",
    "read more",
    "related",
    "reply",
    "says:",
    "share this",
    "sign up",
    "sponsored",
    "subscribe",
    "wrote:",
    "©",
)
_BOILERPLATE_PATTERN = re.compile("|".join(BOILERPLATE_PHRASES))
_SHORT_TEXT_LENGTH = 160
_LEAD_LENGTH = 40
_SENTENCE_ENDS = tuple('.!?…。！？"”')


def extract_node_features(forest: Forest) -> np.ndarray:
    """Return the indices of the ``FEATURE_COUNT`` active features of each node.

    The features describe the node's element, the amount and type of text in its subtree, and its
    position relative to the page title, explicit article markup, the container of the lead
    paragraph and the container with the most prose.
    """
    roles = forest.roles
    hints = forest.hints
    parents = forest.parents
    page_roots = forest.roots[forest.pages]
    is_text = roles == Role.TEXT
    role_group = np.digitize(
        roles, [Role.PARAGRAPH, Role.QUOTE, Role.CELL, Role.HEADER]
    )
    char_counts = np.fromiter(map(len, forest.texts), np.int64, len(roles))
    prose_chars = char_counts - forest.linked

    subtree_chars = forest.below(char_counts)
    subtree_blocks = forest.below(is_text)
    length_bin = np.digitize(subtree_chars, [1, 12, 30, 80, 200, 600, 2000])
    link_density_bin = np.digitize(
        forest.below(forest.linked) / np.maximum(subtree_chars, 1),
        [0.001, 0.2, 0.5, 0.8],
    )
    prose_share_bin = np.digitize(
        forest.below(prose_chars)
        / np.maximum(forest.below(prose_chars)[page_roots], 1),
        [0.02, 0.1, 0.3, 0.6, 0.9],
    )
    sentence_share_bin = _bin_block_fraction(
        forest, [text.endswith(_SENTENCE_ENDS) for text in forest.texts]
    )
    phrase_share_bin = _bin_block_fraction(
        forest, list(map(_has_boilerplate_phrase, forest.texts))
    )

    is_article_tag = np.isin(roles, [Role.ARTICLE, Role.MAIN])
    has_title = forest.below(roles == Role.TITLE) > 0
    subtree_flags = has_title + 2 * (forest.below(is_article_tag) > 0)
    is_boilerplate = ((roles > Role.HEADER) | (hints >= Hint.FURNITURE)) & ~has_title
    in_boilerplate = forest.within(
        is_boilerplate & (forest.below(roles == Role.MAIN) == 0)
    )
    is_record = (roles >= Role.ITEM) & (subtree_blocks > 1) & ~has_title
    record_counts = (
        np.minimum(_count_similar_siblings(forest, is_record), 3) * is_record
    )
    weighted_prose = (
        prose_chars
        * np.where(in_boilerplate, 0.01, 1)
        * np.where(forest.within(record_counts > 1), 0.5, 1)
    )

    is_banner = (roles == Role.HEADER) | (hints == Hint.FURNITURE)
    in_article = forest.within(is_article_tag | (hints == Hint.CONTENT))
    in_banner = forest.within(is_banner & (prose_share_bin < 3) & ~in_article)
    title_pos = _encode_relative_position(
        forest,
        _find_top_scoring_nodes(
            forest,
            forest.below(weighted_prose + 0.01 * char_counts)
            * (roles == Role.TITLE)
            * ~in_banner,
        ),
    )
    containers = np.where(roles[parents] < Role.CELL, parents[parents], parents)
    container_pos = _encode_relative_position(
        forest,
        _find_top_scoring_nodes(
            forest, _score_containers(forest, containers, weighted_prose, title_pos)
        ),
    )
    lead_nodes = _find_top_scoring_nodes(
        forest, (weighted_prose >= _LEAD_LENGTH) & np.isin(title_pos, [0, 4])
    )
    lead_pos = _encode_relative_position(
        forest, np.where(lead_nodes < 0, -1, containers[lead_nodes])
    )
    article_prose = forest.below(weighted_prose) * (
        is_article_tag | (hints == Hint.CONTENT)
    )
    article_pos = _encode_relative_position(
        forest,
        _find_top_scoring_nodes(forest, article_prose * np.where(has_title, 10, 1)),
    )
    first_child = np.minimum(np.arange(len(roles)) + 1, forest.ends - 1)

    feature_pairs = [
        (roles, 0),
        (roles, roles[parents]),
        (hints, role_group),
        (hints, subtree_flags * 2 + (prose_share_bin > 3)),
        (length_bin, role_group),
        (link_density_bin * 4 + length_bin // 2, role_group),
        (prose_share_bin, role_group),
        (container_pos, roles),
        (title_pos, roles),
        (article_pos, roles),
        (lead_pos, roles),
        (in_banner + 2 * in_boilerplate + 4 * title_pos, roles),
        (
            np.minimum(np.bincount(containers, is_text, len(roles)), 3).astype(int) * 5
            + container_pos,
            lead_pos * 4 + subtree_flags,
        ),
        (
            lead_pos * 4 + np.minimum(forest.below(is_record), 3),
            container_pos * 3 + np.minimum(link_density_bin, 2),
        ),
        (container_pos, title_pos * 2 + in_boilerplate),
        (sentence_share_bin * 5 + container_pos, role_group),
        (phrase_share_bin * 5 + container_pos, role_group),
        (record_counts * 5 + container_pos, roles[first_child]),
        (record_counts * 5 + link_density_bin[first_child], length_bin[first_child]),
        (
            np.minimum(np.bincount(parents, record_counts > 1, len(roles)), 3).astype(
                int
            )
            * 5
            + title_pos,
            roles[first_child],
        ),
    ]
    values = np.column_stack(
        [first * _CATEGORY_VALUES + second for first, second in feature_pairs]
    )
    return (values + np.arange(FEATURE_COUNT) * VALUES_PER_FEATURE).astype(np.int16)


def _has_boilerplate_phrase(text: str) -> bool:
    return 0 < len(text) < _SHORT_TEXT_LENGTH and bool(
        _BOILERPLATE_PATTERN.search(text.lower())
    )


def _bin_block_fraction(forest: Forest, mask: list[bool]) -> np.ndarray:
    block_counts = np.maximum(forest.below(forest.roles == Role.TEXT), 1)
    return np.digitize(forest.below(np.array(mask)) / block_counts, [0.01, 0.3, 0.9])


def _count_similar_siblings(forest: Forest, mask: np.ndarray) -> np.ndarray:
    """For each node, count the nodes in ``mask`` with the same parent, role and hint, including itself."""
    _, group_ids = np.unique(
        (forest.parents * len(Role) + forest.roles) * len(Hint) + forest.hints,
        return_inverse=True,
    )
    return np.bincount(group_ids, mask).astype(int)[group_ids]


def _score_containers(
    forest: Forest,
    containers: np.ndarray,
    weighted_prose: np.ndarray,
    title_pos: np.ndarray,
) -> np.ndarray:
    """Score each node as a candidate article container.

    Each paragraph contributes to its container and, at a lower weight, to the container's parent.
    Scores are tripled for the title's parent and that parent's children.
    """
    parents = forest.parents
    scores = np.bincount(containers, weighted_prose, len(weighted_prose)) + np.bincount(
        parents[containers], 0.6 * weighted_prose, len(weighted_prose)
    )
    title_nodes = np.flatnonzero((forest.roles == Role.TITLE) & (title_pos == 1))
    is_title_parent = np.zeros(len(weighted_prose), bool)
    is_title_parent[parents[title_nodes]] = True
    return scores * np.where(is_title_parent | is_title_parent[parents], 3, 1)


def _find_top_scoring_nodes(forest: Forest, scores: np.ndarray) -> np.ndarray:
    """For each node, return the first node on its page with the highest positive score, or -1 if there is none."""
    roots = forest.roots
    page_ids = forest.pages
    nodes = np.arange(len(scores))
    max_scores = np.maximum.reduceat(scores, roots)
    top_nodes = np.minimum.reduceat(
        np.where(scores == max_scores[page_ids], nodes, len(nodes)), roots
    )
    return np.where(max_scores > 0, top_nodes, -1)[page_ids]


def _encode_relative_position(
    forest: Forest, reference_nodes: np.ndarray
) -> np.ndarray:
    """Encode each node's position relative to its reference node.

    The codes are 0 (no reference node), 1 (same node or descendant), 2 (ancestor), 3 (before) and 4 (after).
    """
    nodes = np.arange(len(reference_nodes))
    in_subtree = (reference_nodes <= nodes) & (nodes < forest.ends[reference_nodes])
    ends_after_reference = reference_nodes < forest.ends
    return np.select(
        [
            reference_nodes < 0,
            in_subtree,
            (nodes < reference_nodes) & ends_after_reference,
            nodes < reference_nodes,
        ],
        [0, 1, 2, 3],
        4,
    )
