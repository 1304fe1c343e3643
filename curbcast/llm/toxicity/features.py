"""Dense text features for the toxicity model."""

from __future__ import annotations

from functools import cache

import numpy as np

from curbcast.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from curbcast.llm.toxicity.lexicon import Lexicon, normalise_words, iter_term_hashes
from curbcast.llm.words import Words, character_class

# Common insults in English, German, French and Spanish. They help when labelled data is scarce.
INSULTS = """
    asshole bastard bitch cretin disgusting dumb fool idiot idiots imbecile jerk loser losers moron
    morons pathetic scum stupid worthless
    abschaum arschloch depp dummkopf trottel versager vollidiot
    abruti connard crétin débile imbécile ordure salaud
    cabrón escoria estúpido gilipollas idiota imbécil pendejo
"""
# Second-person pronouns in the same languages.
SECOND_PERSON = """
    you your yours yourself yourselves u ur
    du dich dir dein deine euch euer
    tu toi tes vous votre vos
    tú tus usted ustedes vosotros
"""
MAX_PRONOUN_DISTANCE = 5
STRONG_WEIGHT = 0.5
PASSAGE_WORDS = 200

LEXICONS = ("insult", "word", "stem")
# Trees break split ties by feature order, so features that non-toxic padding cannot dilute come first.
FEATURES = (
    *(f"{name}_passage_density" for name in LEXICONS),
    *(
        f"{name}_{measure}"
        for name in LEXICONS
        for measure in ("density", "mass", "peak")
    ),
    "strong_terms",
    "strong_density",
    "second_person_rate",
    "addressed_terms",
    "address_proximity",
    "obfuscated_terms",
    "obfuscated_word_rate",
    "spaced_letter_rate",
    "stretched_letter_rate",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "log_words",
)

_WEIGHT_QUANTISATION_STEPS = 1 << 20


def extract_dense_features(
    texts: list[str], lexicon: Lexicon, lexicon_columns: np.ndarray
) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, using its lexicon weight column. Texts without words get zeros."""
    words = normalise_words(texts)
    text_ids = offsets_to_segment_ids(words.offsets)
    word_counts = np.maximum(words.counts, 1)

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero(values)
        return np.bincount(text_ids[nonzero], values[nonzero], len(texts))

    def max_by_text(values: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero(values)
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, text_ids[nonzero], values[nonzero])
        return maxima

    word_columns = lexicon_columns[text_ids]
    word_weights, *stem_weights = (
        lexicon.weigh(terms, word_columns) for terms in iter_term_hashes(words)
    )
    weights = (
        _in_word_list(words, INSULTS).astype(np.float32),
        word_weights,
        np.max(stem_weights, axis=0),
    )
    is_strong = np.max(weights, axis=0) >= STRONG_WEIGHT
    is_pronoun = _in_word_list(words, SECOND_PERSON)
    proximity = _pronoun_proximity(is_strong, is_pronoun, text_ids)
    is_obfuscated = _is_obfuscated(words)
    is_single_char = words.ends - words.starts == 1

    features = {
        "strong_terms": sum_by_text(is_strong),
        "strong_density": sum_by_text(is_strong) / word_counts,
        "second_person_rate": sum_by_text(is_pronoun) / word_counts,
        "addressed_terms": sum_by_text(proximity >= 1 / MAX_PRONOUN_DISTANCE),
        "address_proximity": max_by_text(proximity),
        "obfuscated_terms": sum_by_text(is_strong & is_obfuscated),
        "obfuscated_word_rate": sum_by_text(is_obfuscated) / word_counts,
        "spaced_letter_rate": sum_by_text(
            is_single_char[:-2]
            & is_single_char[1:-1]
            & is_single_char[2:]
            & (text_ids[:-2] == text_ids[2:])
        )
        / word_counts,
        "log_words": np.log1p(words.counts),
        **_character_rates(words),
    }
    for name, values in zip(LEXICONS, weights, strict=True):
        mass = sum_by_text(values * values)
        features |= {
            f"{name}_density": mass / word_counts,
            f"{name}_mass": mass,
            f"{name}_peak": max_by_text(values),
        }
        features[f"{name}_passage_density"] = (
            _max_passage_weight(values * values, text_ids, words) / PASSAGE_WORDS
        )
    return np.column_stack([features[name] for name in FEATURES])


@cache
def _build_lexicon(word_list: str) -> Lexicon:
    terms = np.unique(normalise_words([word_list]).hashes.view(np.int64))
    return Lexicon(terms, np.ones((len(terms), 1)))


def _in_word_list(words: Words, word_list: str) -> np.ndarray:
    return (
        _build_lexicon(word_list).weigh(
            words.hashes.view(np.int64), np.zeros(len(words.hashes), np.int8)
        )
        > 0
    )


def _max_passage_weight(
    weights: np.ndarray, text_ids: np.ndarray, words: Words
) -> np.ndarray:
    """Return each text's maximum total weight over a sliding window of ``PASSAGE_WORDS`` words."""
    nonzero = np.flatnonzero(weights)
    max_weights = np.zeros(len(words.counts))
    window_ends = np.searchsorted(
        nonzero,
        np.minimum(nonzero + PASSAGE_WORDS, words.offsets[text_ids[nonzero] + 1]),
    )
    # Integer sums are exact, so quantising keeps a text's total independent of earlier texts in the batch.
    prefix_sums = lengths_to_offsets(
        np.rint(weights[nonzero] * _WEIGHT_QUANTISATION_STEPS).astype(np.int64)
    )
    np.maximum.at(
        max_weights,
        text_ids[nonzero],
        (prefix_sums[window_ends] - prefix_sums[:-1]) / _WEIGHT_QUANTISATION_STEPS,
    )
    return max_weights


def _pronoun_proximity(
    is_term: np.ndarray, is_pronoun: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each flagged term's inverse distance to the nearest pronoun in the same text."""
    proximity = np.zeros(len(is_term))
    term_indices = np.flatnonzero(is_term)
    pronoun_indices = np.flatnonzero(is_pronoun)
    if len(pronoun_indices):
        next_pronoun = np.searchsorted(pronoun_indices, term_indices)
        nearest = pronoun_indices.take([next_pronoun - 1, next_pronoun], mode="clip")
        inverse_distance = (text_ids[nearest] == text_ids[term_indices]) / np.maximum(
            np.abs(nearest - term_indices), 1
        )
        proximity[term_indices] = inverse_distance.max(axis=0)
    return proximity


def _is_obfuscated(words: Words) -> np.ndarray:
    """Flag words in which a digit or masking symbol immediately precedes a letter."""
    symbol_positions = np.flatnonzero(character_class(r"[0-9*#!]").take(words.points))
    letter_positions = (
        symbol_positions[
            character_class(r"\p{L}").take(words.points[symbol_positions + 1])
        ]
        + 1
    )
    is_obfuscated = np.zeros(len(words.starts), bool)
    is_obfuscated[np.searchsorted(words.starts, letter_positions, "right") - 1] = True
    return is_obfuscated


def _character_rates(words: Words) -> dict[str, np.ndarray]:
    code_points = words.points
    is_repeat = code_points[1:] == code_points[:-1]
    triple_starts = np.flatnonzero(is_repeat[1:] & is_repeat[:-1])
    positions = {
        "stretched_letter_rate": triple_starts[
            character_class(r"\p{L}").take(code_points[triple_starts])
        ],
        "capital_rate": np.flatnonzero(character_class(r"\p{Lu}").take(code_points)),
        "punctuation_rate": np.flatnonzero(
            character_class(r"[\p{P}\p{S}]").take(code_points)
        ),
        "exclamation_rate": np.flatnonzero(code_points == ord("!")),
    }
    lengths = np.diff(words.text_starts)
    return {
        name: np.diff(np.searchsorted(indices, words.text_starts)) / lengths
        for name, indices in positions.items()
    }
