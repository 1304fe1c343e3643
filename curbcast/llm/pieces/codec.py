"""Encode a text column to SentencePiece token ids and decode ids back to text."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, arrow_udf, col

from curbcast.llm.arrays import chunk_bounds, to_strings
from curbcast.llm.pieces.backend import TokenizerBackend
from curbcast.llm.runtime import BATCH_BYTES, ship_package, unique_column_name

MAX_MODEL_BYTES = 64 << 20

_DECODE_BATCH_ROWS = 256
_VERIFY_CHECKS = ("parity", "round_trip")


def encode_texts(
    docs: DataFrame, model_path: str, verify: bool = False, threads: int = 2
) -> DataFrame:
    """Tokenize ``text`` without truncation, adding the token ``ids`` and their count, ``n_tokens``.

    ``model_path`` is a unigram or BPE model file on the driver. Each task encodes its batches on
    ``threads`` threads, and no shuffle is needed. No BOS or EOS token is added, and text that looks
    like one is encoded as ordinary text.

    ``verify`` adds two columns: ``parity``, whether the SentencePiece library produces the same ids
    for every segment of the text, and ``round_trip``, whether decoding restores the text. The round
    trip fails for text that the model's normalisation changes, and always for a literal U+2581.

    Null text yields nulls and empty text yields an empty id list. Duplicate rows get the same ids,
    and empty input produces empty output.
    """
    broadcast_model = _broadcast_model(docs.sparkSession, model_path)

    @arrow_udf("ids array<int>, parity boolean, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
        backend = _load_backend(broadcast_model.value)
        for batch in batches:
            for start, end in chunk_bounds(batch, BATCH_BYTES):
                texts = batch[start:end]
                ids, parity = backend.encode(texts, verify)
                for chunk in (slice(*bounds) for bounds in chunk_bounds(texts)):
                    round_trip = (
                        _check_round_trip(backend, ids[chunk], texts[chunk])
                        if verify
                        else parity[chunk]
                    )
                    fields = [ids[chunk], parity[chunk], round_trip]
                    yield pa.StructArray.from_arrays(
                        fields, ["ids", *_VERIFY_CHECKS], mask=texts[chunk].is_null()
                    )
                pa.default_memory_pool().release_unused()

    temp_col = unique_column_name(docs, "encoded")
    new_columns = {
        "ids": col(temp_col)["ids"],
        "n_tokens": array_size(col(temp_col)["ids"]),
    }
    if verify:
        new_columns |= {check: col(temp_col)[check] for check in _VERIFY_CHECKS}
    return (
        docs.withColumn(temp_col, encode.asNondeterministic()("text"))
        .withColumns(new_columns)
        .drop(temp_col)
    )


def decode_ids(df: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``ids`` column into a ``text`` column.

    A null list yields null and an empty list yields an empty string. Control tokens are dropped.
    Null and out-of-vocabulary ids decode as the unknown token, and invalid UTF-8 bytes as U+FFFD.
    """
    broadcast_model = _broadcast_model(df.sparkSession, model_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        backend = _load_backend(broadcast_model.value)
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                ids = batch[start : start + _DECODE_BATCH_ROWS]
                yield pa.array(
                    backend.decode(ids),
                    pa.string(),
                    mask=ids.is_null().to_numpy(zero_copy_only=False),
                )

    return df.withColumn("text", decode("ids"))


@lru_cache(maxsize=2)
def _load_backend(content: bytes) -> TokenizerBackend:
    return TokenizerBackend(content)


def _broadcast_model(spark: SparkSession, model_path: str) -> Broadcast:
    content = Path(model_path).read_bytes()
    if len(content) > MAX_MODEL_BYTES:
        raise ValueError(f"{model_path} is larger than {MAX_MODEL_BYTES} bytes")
    # Validate the model on the driver to fail fast instead of failing in every task.
    _load_backend(content)
    ship_package(spark)
    return spark.sparkContext.broadcast(content)


def _check_round_trip(
    backend: TokenizerBackend, ids: pa.Array, texts: pa.Array
) -> np.ndarray:
    return np.array(
        [
            decoded == text
            for decoded, text in zip(
                backend.decode(ids), to_strings(texts), strict=True
            )
        ]
    )
