"""Learn a weighted lexicon of words and stems that indicate toxicity, in any language the labels cover."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, sqrt, try_divide, when

from curbcast.llm.arrays import (
    from_list_array,
    offsets_to_segment_ids,
    run_offsets,
    to_strings,
    iter_text_chunks,
)
from curbcast.llm.words import ALPHANUMERIC, Words, character_codes

NUM_FOLDS = 4
STEM_LENGTHS = (3, 4, 5, 6, 7)

# Leetspeak: digits and symbols substituted for letters to evade filters.
_LEET_SUBSTITUTIONS = ("0o", "1i", "3e", "4a", "5s", "7t")
_SYMBOL_TO_DIGIT = {"@": "4", "$": "5"}
_SYMBOL_BEFORE_LETTER_PATTERN = re.compile(r"[@$](?=[^\W\d_])")

_STANDARD_ERRORS = 3.0
_MIN_WEIGHT = 0.15
_PREFILTER_SIZE = 1 << 20
_COUNT_CHUNK_BYTES = 1 << 20


def normalise_words(texts: list[str]) -> Words:
    """Tokenise texts into words, mapping leetspeak characters to the letters they replace."""
    normalised_texts = [
        (
            _SYMBOL_BEFORE_LETTER_PATTERN.sub(
                lambda match: _SYMBOL_TO_DIGIT[match[0]], text
            )
            if "@" in text or "$" in text
            else text
        )
        for text in texts
    ]
    return Words(normalised_texts, character_codes(ALPHANUMERIC, _LEET_SUBSTITUTIONS))


def iter_term_hashes(words: Words) -> Iterator[np.ndarray]:
    """Yield the full-word hashes, then the stem hashes for each of ``STEM_LENGTHS``."""
    yield words.hashes.view(np.int64)
    for length in STEM_LENGTHS:
        yield words.stems(length).view(np.int64) + length


@dataclass(frozen=True, eq=False)
class Lexicon:
    """Sorted term hashes and their weights, which range from 0 to 1.

    Column ``f`` of ``weights`` is learned with fold ``f`` held out, and the last column from all folds.
    Training rows use their out-of-fold weights, so they are treated like unseen texts.
    """

    terms: np.ndarray
    weights: np.ndarray

    def weigh(self, terms: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Look up each term's weight in the corresponding column, returning 0 for unknown terms."""
        candidates = np.flatnonzero(self._screen.take(terms & (_PREFILTER_SIZE - 1)))
        indices = np.searchsorted(self.terms, terms[candidates]).clip(
            max=len(self.terms) - 1
        )
        weights = np.zeros(len(terms), np.float32)
        weights[candidates] = self.weights[indices, columns[candidates]] * (
            self.terms[indices] == terms[candidates]
        )
        return weights

    @cached_property
    def _screen(self) -> np.ndarray:
        prefilter = np.zeros(_PREFILTER_SIZE, bool)
        prefilter[self.terms & (_PREFILTER_SIZE - 1)] = True
        return prefilter


def learn_lexicon(examples: DataFrame, toxic_share: float, max_terms: int) -> Lexicon:
    """Learn the top ``max_terms`` terms by weight from ``examples`` (``text``, ``label``, ``fold``).

    Within a text, a term is counted once per distinct word that produces it. A term is included if
    the toxic fraction of its occurrences is at least halfway from the base rate ``toxic_share`` to 1.
    Its weight is the lower bound of the Wilson score interval for that fraction.
    """
    count_columns = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(NUM_FOLDS)
    ]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, limit=_COUNT_CHUNK_BYTES):
            words = normalise_words(to_strings(chunk["text"]))
            column_indices = (
                chunk["label"].to_numpy() * NUM_FOLDS + chunk["fold"].to_numpy()
            )
            vocab_ids = (
                pa.array(words.hashes)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
            pair_keys = np.sort(
                vocab_ids * len(chunk) + offsets_to_segment_ids(words.offsets)
            )
            pair_vocab_ids, pair_text_ids = np.divmod(
                pair_keys[run_offsets(pair_keys)[:-1]], len(chunk)
            )
            vocab_positions = np.empty_like(vocab_ids)
            vocab_positions[vocab_ids] = np.arange(len(vocab_ids))
            for hashes in iter_term_hashes(words):
                terms = pa.array(
                    hashes[vocab_positions[pair_vocab_ids]]
                ).dictionary_encode()
                counts = np.zeros((len(count_columns), len(terms.dictionary)), np.int32)
                np.add.at(
                    counts, (column_indices[pair_text_ids], terms.indices.to_numpy()), 1
                )
                yield pa.record_batch(
                    [terms.dictionary, *counts], ["term", *count_columns]
                )

    def compute_weight(held_out_fold: int) -> Column:
        clean, toxic = (
            sum(
                F.sum(f"{label}_{fold}")
                for fold in range(NUM_FOLDS)
                if fold != held_out_fold
            )
            for label in ("clean", "toxic")
        )
        toxic_rate = try_divide(toxic, toxic + clean)
        z = _STANDARD_ERRORS
        lower_bound = (toxic + z * z / 2 - z * sqrt(clean * toxic_rate + z * z / 4)) / (
            toxic + clean + z * z
        )
        return when(
            (toxic_rate >= (1 + toxic_share) / 2) & (lower_bound >= _MIN_WEIGHT),
            lower_bound,
        ).otherwise(0.0)

    top_terms = (
        examples.mapInArrow(
            count_terms,
            ", ".join(["term bigint", *(f"{name} int" for name in count_columns)]),
        )
        .groupBy("term")
        .agg(array(*map(compute_weight, range(NUM_FOLDS + 1))).alias("weights"))
        .filter(array_max("weights") > 0)
        .orderBy(array_max("weights").desc(), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    return Lexicon(
        top_terms["term"].to_numpy(),
        from_list_array(top_terms["weights"])[1].reshape(-1, NUM_FOLDS + 1),
    )
