"""Vectorised hashing of words and word n-grams over batches of texts, with no per-word Python loop."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import regex

from curbcast.llm.arrays import CHUNK_BYTES, mix64, lengths_to_offsets, concat_ranges

NON_SPACE = r"\S"
ALPHANUMERIC = r"[\p{L}\p{M}\p{N}]"

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_CACHED_POWERS = 2 * CHUNK_BYTES


@cache
def _all_characters() -> str:
    return (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )


@cache
def character_class(pattern: str) -> np.ndarray:
    """Return a boolean lookup table of the code points that match a single-character regex."""
    mask = np.zeros(sys.maxunicode + 1, bool)
    for match in regex.finditer(f"{pattern}+", _all_characters()):
        mask[match.start() : match.end()] = True
    return mask


@cache
def character_codes(pattern: str, read_as: tuple[str, ...] = ()) -> np.ndarray:
    """Return a lookup table mapping word characters to distinct case-insensitive codes and separators to 0.

    Each pair in ``read_as`` maps its first character to the code of its second.
    """
    case_folded = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for code_point in np.flatnonzero(character_class(r"\p{Changes_When_Lowercased}")):
        case_folded[code_point] = ord(chr(code_point).lower()[0])
    case_folded[ord("ς")] = ord("σ")
    codes = (
        (case_folded + np.uint32(1)) * np.uint32(_BASE >> 32) * character_class(pattern)
    )
    for alias, canonical in read_as:
        codes[ord(alias)] = codes[ord(canonical)]
    return codes


@cache
def _power_table(base: int) -> np.ndarray:
    return np.cumprod(np.full(_CACHED_POWERS, base, np.uint64))


def _powers(base: int, count: int) -> np.ndarray:
    return (
        _power_table(base)[:count]
        if count <= _CACHED_POWERS
        else np.cumprod(np.full(count, base, np.uint64))
    )


class RollingHash:
    """Computes the Karp-Rabin hash of any slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, len(values)), out=self._sums[1:])
        self._shifts = _powers(_INVERSE_BASE, len(values) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of ``values[start:end]`` for each start and end pair."""
        return mix64(
            (self._sums.take(ends) - self._sums.take(starts))
            * self._shifts.take(starts)
        )


class Words:
    """A batch of texts tokenised into words with case-insensitive hashes.

    ``points`` holds the concatenated code points, with a newline after each text. Text ``i`` starts
    at ``text_starts[i]`` and its word indices are ``offsets[i]:offsets[i + 1]``. Word ``w`` spans
    ``points[starts[w]:ends[w]]`` and has the 64-bit hash ``hashes[w]``.
    """

    def __init__(self, texts: Sequence[str], codes: np.ndarray) -> None:
        self.points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        self.text_starts = lengths_to_offsets(
            np.array([len(text) + 1 for text in texts])
        )
        values = codes.take(self.points)
        boundaries = np.flatnonzero(np.diff(values != 0, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self._characters = RollingHash(values)
        self.hashes = self._characters.of(self.starts, self.ends)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def stems(self, length: int) -> np.ndarray:
        """Return the hash of each word's first ``length`` characters."""
        return self._characters.of(
            self.starts, np.minimum(self.starts + length, self.ends)
        )

    def ngrams(
        self, n: int, whole_if_shorter: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and the hashes of all word n-grams, in order.

        A text with fewer than ``n`` words has no n-grams, or one covering all its words if ``whole_if_shorter`` is set.
        """
        counts = np.maximum(self.counts - n + 1, int(whole_if_shorter))
        starts = concat_ranges(self.offsets[:-1], counts)
        ends = starts + np.repeat(np.minimum(self.counts, n), counts)
        return lengths_to_offsets(counts), RollingHash(self.hashes).of(starts, ends)
