"""Tests for word hashing, validated against per-string regex tokenization."""

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from curbcast.llm.words import ALPHANUMERIC, NON_SPACE, Words, character_codes

TEXTS_STRATEGY = st.lists(
    st.text("abAB éÉ\n\t.,\0 ́дД語😀", max_size=30), min_size=1, max_size=5
)


def is_same_grouping(left, right):
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.sampled_from([NON_SPACE, ALPHANUMERIC]), st.booleans())
def test_hashes_match_iff_words_or_ngrams_match(texts, pattern, whole_if_shorter):
    words = Words(texts, character_codes(pattern))
    expected = [regex.findall(f"{pattern}+", text.lower()) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert is_same_grouping(words.hashes.tolist(), sum(expected, []))
    trigrams = [
        tuple(tokens[start : start + 3])
        for tokens in expected
        for start in range(max(len(tokens) - 2, whole_if_shorter))
    ]
    assert is_same_grouping(words.ngrams(3, whole_if_shorter)[1].tolist(), trigrams)


def test_word_hash_is_independent_of_position_in_long_text():
    words = Words(["word", "x " * 600_000 + "WORD"], character_codes(NON_SPACE))
    assert words.hashes[0] == words.hashes[-1] != words.hashes[-2]
