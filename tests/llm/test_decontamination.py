"""Tests for greedy string tiling and benchmark leak detection against brute-force references."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbcast.llm import queries
from curbcast.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from curbcast.llm.tiling import greedy_tiles
from tests.llm.corpus import (
    DOCS_SCHEMA,
    NO_BROADCAST_CONF,
    assert_clashing_columns_survive,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import run_sql, session_settings, collect_sorted_tuples

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
ITEM = generate_text("item", 40).split()
TOKENS_STRATEGY = st.lists(st.integers(1, 3), max_size=24)


def reference_greedy_tiling(pattern, text, min_length):
    """Compute tiles by brute force, rescanning all position pairs for the longest match after each tile."""
    pattern = [*pattern, "end of pattern"]
    text = [*text, "end of text"]
    tiles = []
    while True:
        best = (0, 0, 0)
        for left, right in product(range(len(pattern)), range(len(text))):
            length = 0
            while pattern[left + length] == text[right + length]:
                length += 1
            best = (left, right, length) if length > best[2] else best
        left, right, length = best
        if length < min_length:
            return tiles
        pattern[left : left + length], text[right : right + length] = [
            "marked here"
        ] * length, ["and there"] * length
        tiles.append(best)


@settings(deadline=None, max_examples=300)
@given(TOKENS_STRATEGY, TOKENS_STRATEGY, st.integers(1, 4))
def test_greedy_tiles_matches_reference(pattern, text, min_length):
    tiles = greedy_tiles(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_length
    )
    assert tiles == reference_greedy_tiling(pattern, text, min_length)


def test_find_leaks_returns_spans_of_reordered_passages(table):
    passages = [" ".join(ITEM[start : start + 10]) for start in (30, 0, 20)]
    text = f"Ünrelated {passages[0].upper()}! {generate_text(1, 9)}\n{passages[1]}, {passages[2]}."
    ((*leak, spans),) = find_leaks(
        table([(1, text)], DOCS_SCHEMA), table([(7, " ".join(ITEM))], ITEMS_SCHEMA)
    ).collect()
    assert leak == [1, 7, 0.75]
    assert [text[start:end].lower() for start, end in spans] == passages


@pytest.mark.parametrize("session", [{}, NO_BROADCAST_CONF])
def test_find_leaks_matches_brute_force_when_items_share_preamble(
    spark, table, session
):
    preamble = generate_text("preamble", 12)
    items = [(n, f"{preamble} {generate_text(n, 4 + 3 * n)}") for n in range(10)] + [
        (10, "a b " * 10)
    ]
    docs = [
        (
            n,
            f"{generate_text(-n, 5)} {replace_random_words(items[n % 10][1], n, n // 10)}",
        )
        for n in range(80)
    ]
    docs += [(80, preamble), (81, "a b " * 4), (82, "b a b a b x a b a b a")]
    coverage_by_pair = {
        (doc_id, item_id): sum(
            tile[2] for tile in reference_greedy_tiling(item.split(), text.split(), 4)
        )
        / len(item.split())
        for (doc_id, text), (item_id, item) in product(docs, items)
    }
    with session_settings(spark, session):
        actual = collect_sorted_tuples(
            find_leaks(table(docs, DOCS_SCHEMA), table(items, ITEMS_SCHEMA)).drop(
                "spans"
            )
        )
    assert actual == [
        (*pair, coverage)
        for pair, coverage in coverage_by_pair.items()
        if coverage >= 0.5
    ]


def test_handles_edge_case_rows(table):
    item_text = " ".join(ITEM)
    docs = [
        (1, None),
        (2, ""),
        (3, " ".join(ITEM[:20])),
        (4, " ".join(ITEM[:19] * 3)),
        (4, item_text),
        (None, item_text),
    ]
    docs += [
        (5, item_text),
        (5, item_text),
        (6, f"{generate_text(6, 80_000)} {item_text}"),
        (7, "too short"),
    ]
    docs = with_clashing_columns(table(docs, DOCS_SCHEMA))
    items = table(
        [
            (2, item_text),
            (1, item_text),
            (1, item_text),
            (3, None),
            (4, ""),
            (None, "too short"),
        ],
        ITEMS_SCHEMA,
    )
    clean = (False, 0, 0.0, None)
    leaked = (True, 2, 1.0, 1)
    assert collect_sorted_tuples(
        flag_contaminated(docs, with_clashing_columns(items))
    ) == [
        *((doc_id, *clean) for doc_id in (1, 2)),
        (3, True, 2, 0.5, 1),
        (4, *clean),
        *((doc_id, *leaked) for doc_id in (4, 5, 5, 6)),
        (7, *clean),
        (None, *leaked),
    ]
    decontaminated_df = drop_contaminated(docs, items)
    assert (
        decontaminated_df.columns,
        collect_sorted_tuples(decontaminated_df, "doc_id"),
    ) == (docs.columns, [(1,), (2,), (4,), (7,)])
    assert_clashing_columns_survive(decontaminated_df)


def test_handles_empty_input(table):
    assert (
        flag_contaminated(
            table([], DOCS_SCHEMA), table([(1, generate_text(1, 9))], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            table([(1, generate_text(1, 9))], DOCS_SCHEMA), table([], ITEMS_SCHEMA)
        ).count()
        == 1
    )


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    def load_normalized_texts(table_name, id_col):
        rows = run_sql(sample_dir, f"FROM {table_name}").to_pylist()
        return {
            row[id_col]: " ".join(re.findall(r"[^\W_]+", row["text"].lower()))
            for row in rows
        }

    items = load_normalized_texts("benchmark", "item_id").values()
    expected_ids = {
        doc_id
        for doc_id, text in load_normalized_texts("documents", "doc_id").items()
        if any(item in text for item in items)
    }
    flagged_df = queries.benchmark_contamination(spark, sample_dir).filter(
        "contaminated"
    )
    assert {row.doc_id for row in flagged_df.collect()} == expected_ids != set()
