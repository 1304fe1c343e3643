"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from curbcast.llm.arrays import lengths_to_offsets
from curbcast.llm.words import RollingHash


class Tile(NamedTuple):
    """A contiguous token sequence common to a pattern and a text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_length: int) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked tokens, down to ``min_length``, and return the tiles.

    Tokens are unsigned 64-bit hashes. Ties are broken by the earliest position in the pattern, then
    in the text. The search length is halved whenever no match of that length remains.
    """
    pattern_unmarked = np.ones(len(pattern), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles: list[Tile] = []
    search_length = min(len(pattern), len(text))
    while search_length >= min_length:
        heap = sorted(
            _find_maximal_matches(
                pattern, text, pattern_unmarked, text_unmarked, search_length
            )
        )
        while heap:
            neg_length, pattern_start, text_start = heapq.heappop(heap)
            pattern_span = slice(pattern_start, pattern_start - neg_length)
            text_span = slice(text_start, text_start - neg_length)
            unmarked = pattern_unmarked[pattern_span] & text_unmarked[text_span]
            if unmarked.all():
                pattern_unmarked[pattern_span] = text_unmarked[text_span] = False
                tiles.append(Tile(pattern_start, text_start, -neg_length))
                if pattern_unmarked.sum() < min_length:
                    return tiles
                continue
            for start, end in (
                np.flatnonzero(np.diff(unmarked, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            ):
                if end - start >= search_length:
                    heapq.heappush(
                        heap, (start - end, pattern_start + start, text_start + start)
                    )
        search_length = (
            max(search_length // 2, min_length) if search_length > min_length else 0
        )
    return tiles


def _find_maximal_matches(
    pattern: np.ndarray,
    text: np.ndarray,
    pattern_unmarked: np.ndarray,
    text_unmarked: np.ndarray,
    search_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, pattern_start, text_start)`` for unmarked matches of at least ``search_length`` tokens."""
    starts_by_hash = defaultdict(list)
    for window_hash, start in _hash_unmarked_windows(
        pattern, pattern_unmarked, search_length
    ):
        starts_by_hash[window_hash].append(start)
    masked_pattern = _mask_marked_tokens(pattern, pattern_unmarked)
    masked_text = _mask_marked_tokens(text, text_unmarked)
    for window_hash, text_start in _hash_unmarked_windows(
        text, text_unmarked, search_length
    ):
        for pattern_start in starts_by_hash.get(window_hash, ()):
            if masked_pattern[pattern_start - 1] != masked_text[text_start - 1]:
                length = 0
                while (
                    masked_pattern[pattern_start + length]
                    == masked_text[text_start + length]
                ):
                    length += 1
                if length >= search_length:
                    yield -length, pattern_start, text_start


def _hash_unmarked_windows(
    tokens: np.ndarray, unmarked: np.ndarray, window_size: int
) -> Iterator[tuple[int, int]]:
    marked_cumsum = lengths_to_offsets(~unmarked)
    starts = np.flatnonzero(marked_cumsum[window_size:] == marked_cumsum[:-window_size])
    return zip(
        RollingHash(tokens).of(starts, starts + window_size).tolist(),
        starts.tolist(),
        strict=True,
    )


def _mask_marked_tokens(tokens: np.ndarray, unmarked: np.ndarray) -> list:
    """Replace marked tokens with a sentinel that never matches the other sequence, and append it at the end."""
    sentinel = object()
    return [*np.where(unmarked, tokens.astype(object), sentinel), sentinel]
