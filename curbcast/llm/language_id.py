"""Language identification by compression: a text is smallest under its own language's dictionary."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    create_map,
    desc,
    explode,
    first,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    when,
    xxhash64,
)

from curbcast.llm.arrays import chunk_bounds, to_strings
from curbcast.llm.runtime import ship_package, unique_column_name

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_LETTER_PATTERN = regex.compile(r"\p{L}")
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_SNIPPET_CHARACTERS = 256
# Enough snippets are fetched to fill a dictionary even if they average only this many bytes.
_SHORT_LINE_BYTES = 66
# Long texts are compressed in pieces, or they would soon refer to themselves and not to the dictionary.
_SEGMENT_BYTES = 4096
# Zstandard stores a short piece raw unless it shrinks, which would hide what the dictionary saves.
_PADDING = bytes(64)


def build_dictionaries(
    docs: DataFrame, dictionary_bytes: int = 1 << 16, documents_per_language: int = 2000
) -> dict[str, bytes]:
    """Raw-content dictionaries from ``text`` and ``lang``, the most frequent language first.

    About ``documents_per_language`` documents of each language are drawn by a hash of their text.
    Their lines fill the dictionary, except those that occur under several languages. Rows with a
    null language or without a letter teach nothing, so an empty table gives no dictionary.
    """
    usable = docs.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN.pattern)
    )
    sizes = dict(
        usable.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not sizes:
        return {}
    size = create_map(*(lit(part) for pair in sizes.items() for part in pair))[
        col("lang")
    ]
    order = Window.partitionBy("lang").orderBy("shared", xxhash64("snippet"), "snippet")
    snippets = (
        usable.filter(pmod(xxhash64("text"), size) < documents_per_language)
        .select(
            "lang",
            explode(
                regexp_extract_all("text", lit(f".{{1,{_SNIPPET_CHARACTERS}}}"), 0)
            ),
        )
        .groupBy(col("col").alias("snippet"))
        .agg(collect_set("lang").alias("langs"))
        .select(
            "snippet",
            (F.size("langs") > 1).alias("shared"),
            explode("langs").alias("lang"),
        )
        .withColumn("place", row_number().over(order))
        .filter(col("place") <= dictionary_bytes // _SHORT_LINE_BYTES)
        .withColumn("last_resort", first("shared").over(order))
        .filter("last_resort OR NOT shared")
        .collect()
    )
    contents = {lang: bytearray() for lang in sizes}
    for row in sorted(snippets, key=lambda row: row.place):
        contents[row.lang] += _normalise_text(row.snippet)
    return {
        lang: bytes(content[:dictionary_bytes])
        for lang, content in contents.items()
        if content
    }


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    level: int = 5,
) -> DataFrame:
    """Every row with ``nearest_lang``, ``margin`` and ``accepted_lang`` added.

    The whole text, in lower case and without ASCII digits and punctuation, is compressed with each
    dictionary. The smallest wins, and the earlier dictionary in a tie. ``margin``, from 0 to 1, is
    the share of the runner-up's size that the winner saves; it is 1 if there is no runner-up. Below
    ``min_margin`` the answer is rejected, and ``accepted_lang`` is ``und``.

    A null text, one without a letter, and any text if there is no dictionary, is ``und`` with margin
    0. Repeated rows get the same answer, and an empty table stays empty. Nothing is shuffled.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))

    @arrow_udf("lang string, margin double")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _build_compressor(content, level)
            for lang, content in shared.value.items()
        }
        for texts in batches:
            for start, end in chunk_bounds(texts):
                langs, margins = zip(
                    *(
                        _find_nearest_language(text, compressors)
                        for text in to_strings(texts[start:end])
                    ),
                    strict=True,
                )
                yield pa.StructArray.from_arrays(
                    [pa.array(langs), np.array(margins)], ["lang", "margin"]
                )

    name = unique_column_name(docs, "nearest")
    lang = col(name)["lang"]
    margin = col(name)["margin"]
    accepted = when(margin >= min_margin, lang).otherwise(UNDETERMINED)
    # Marked as non-deterministic, the function is not run a second time for a filter on its result.
    answered = docs.withColumn(name, nearest.asNondeterministic()("text"))
    return answered.withColumns(
        {"nearest_lang": lang, "margin": margin, "accepted_lang": accepted}
    ).drop(name)


def _normalise_text(text: str) -> bytes:
    return b" " + b" ".join(
        text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()
    )


def _build_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        level,
        source_size=_SEGMENT_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content + b" " + _PADDING, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _find_nearest_language(
    text: str, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> tuple[str, float]:
    if not compressors or not _LETTER_PATTERN.search(text):
        return UNDETERMINED, 0.0
    data = _normalise_text(text) + b" "
    pieces = [
        data[start : start + _SEGMENT_BYTES] + _PADDING
        for start in range(0, len(data), _SEGMENT_BYTES)
    ]
    sizes = {
        lang: sum(len(each.compress(piece)) for piece in pieces)
        for lang, each in compressors.items()
    }
    best, *others = sorted(sizes, key=sizes.get)
    return best, 1 - sizes[best] / sizes[others[0]] if others else 1.0
