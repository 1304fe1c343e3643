"""Parity tests between the reimplemented tokenizer and the SentencePiece library."""

import struct
from functools import cache
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from curbcast.llm import queries
from curbcast.llm.pieces.backend import TOKEN_IDS_TYPE, TokenizerBackend
from curbcast.llm.pieces.codec import decode_ids, encode_texts
from curbcast.llm.pieces.model import Algorithm, PieceType, PieceModel
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_clashing_columns_survive,
    generate_text,
    with_clashing_columns,
)
from tests.support import run_sql, collect_sorted_tuples

FRAGMENTS = [
    "a",
    "b",
    "c",
    "the",
    " ",
    " ",
    " " * 19,
    "\n",
    "\t",
    "é",
    "語",
    "😀",
    "ﬁ",
    "7",
    "<s>",
    "<0x41>",
    "[x]",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=4,
)
MODEL_CONFIGS = {
    "published": None,
    "unigram": (Algorithm.UNIGRAM, False, True, True, False),
    "unigram with bytes and NFKC": (Algorithm.UNIGRAM, True, True, True, True),
    "unigram without prefix": (Algorithm.UNIGRAM, True, False, False, False),
    "BPE without bytes": (Algorithm.BPE, False, True, False, False),
}


def field(field_number, value):
    """Encode a single field in protobuf wire format."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    if isinstance(value, bytes):
        return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    return encode_varint(field_number * 8) + encode_varint(int(value))


def build_synthetic_model(
    algorithm, byte_fallback, add_dummy_prefix, remove_extra_whitespaces, use_nfkc
):
    """Build a small serialised SentencePiece model with synthetic pieces and scores."""
    rng = Random(1)
    normal_pieces = "▁ a b c t h e f i ab bc abc ▁a ▁ab th he the ▁the fi < > s".split()
    normal_pieces += ["▁▁"] * (algorithm is Algorithm.BPE)
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("[x]", 0.0, PieceType.USER_DEFINED),
    ]
    pieces += [
        (text, -1 - 8 * rng.random(), PieceType.NORMAL) for text in normal_pieces
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    rules = (
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
        if use_nfkc
        else b""
    )
    vocabulary = (
        field(1, field(1, text.encode()) + field(2, score) + field(3, piece_type))
        for text, score, piece_type in pieces
    )
    trainer_spec = field(3, algorithm) + field(35, byte_fallback)
    normaliser_spec = (
        rules + field(3, add_dummy_prefix) + field(4, remove_extra_whitespaces)
    )
    return b"".join(vocabulary) + field(2, trainer_spec) + field(3, normaliser_spec)


@cache
def tokenizers_of(name):
    model_proto = (
        build_synthetic_model(*MODEL_CONFIGS[name])
        if MODEL_CONFIGS[name]
        else Path(queries.piece_model_path()).read_bytes()
    )
    return TokenizerBackend(model_proto), SentencePieceProcessor(
        model_proto=model_proto
    )


@pytest.mark.parametrize("name", MODEL_CONFIGS)
@settings(deadline=None, max_examples=200)
@given(TEXTS_STRATEGY)
def test_encode_and_decode_match_sentencepiece(name, texts):
    backend, reference = tokenizers_of(name)
    ids, parity = backend.encode(pa.array(texts), verify=True)
    assert ids.to_pylist() == reference.encode(texts)
    assert parity.all()
    assert backend.decode(ids) == [
        reference.decode(token_ids) if token_ids else ""
        for token_ids in ids.to_pylist()
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.text() | st.text(" ▁a"),
    st.lists(st.integers(0, 300) | st.integers(0, 31_999), min_size=1, max_size=8),
)
def test_published_model_matches_sentencepiece_on_arbitrary_text_and_ids(text, ids):
    backend, reference = tokenizers_of("published")
    assert backend.encode(pa.array([text]))[0].to_pylist() == [reference.encode(text)]
    assert backend.decode(pa.array([ids], TOKEN_IDS_TYPE)) == [reference.decode(ids)]


def test_parity_mismatch_is_reported_only_for_affected_texts(monkeypatch):
    backend, reference = tokenizers_of("published")
    monkeypatch.setattr(
        backend,
        "_encode_strings",
        lambda texts: reference.encode([text.lower() for text in texts]),
    )
    assert backend.encode(pa.array(["all lower", "one Upper", ""]), verify=True)[
        1
    ].tolist() == [True, False, True]


@pytest.mark.parametrize("content", [b"", b"{}", b"\x0a\x7fcut off"])
def test_rejects_invalid_model_files(content):
    with pytest.raises(ValueError, match="not a SentencePiece model"):
        PieceModel.parse(content)


def test_edge_case_rows_round_trip(table):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 60_000)),
        (4, "x" * 100_000),
        *[(5, " <s>\n 語 ")] * 2,
        (None, "a"),
    ]
    model_path = queries.piece_model_path()
    encoded_df = encode_texts(
        with_clashing_columns(table(rows, DOCS_SCHEMA)), model_path, verify=True
    )
    checks = collect_sorted_tuples(
        encoded_df,
        "doc_id",
        "least(n_tokens, 1) * sign(n_tokens)",
        "parity AND round_trip",
    )
    assert [row[1:] for row in checks] == [(None, None), (0, True), *[(1, True)] * 5]
    decoded_df = decode_ids(encoded_df.drop("text"), model_path)
    assert collect_sorted_tuples(decoded_df, "doc_id", "text") == rows
    assert_clashing_columns_survive(decoded_df)
    assert (
        decode_ids(
            encode_texts(table([], DOCS_SCHEMA), model_path), model_path
        ).collect()
        == []
    )


def test_flags_lossy_round_trip_and_decodes_invalid_ids_as_unknown(table):
    model_path = queries.piece_model_path()
    encoded_df = encode_texts(table([(1, "a▁b")], DOCS_SCHEMA), model_path, verify=True)
    assert collect_sorted_tuples(encoded_df, "parity", "round_trip") == [(True, False)]
    assert collect_sorted_tuples(
        decode_ids(table([([1, None, -1, 32_000, 2],)], "ids ARRAY<INT>"), model_path),
        "text",
    ) == [(" ⁇ " * 3,)]


def test_document_token_ids_query_matches_sentencepiece(spark, sample_dir):
    reference = tokenizers_of("published")[1]
    docs = run_sql(sample_dir, "FROM documents ORDER BY doc_id").to_pylist()
    expected = [
        (row["doc_id"], reference.encode(row["text"]), True, True) for row in docs
    ]
    assert (
        collect_sorted_tuples(
            queries.document_token_ids(spark, sample_dir).drop("n_tokens")
        )
        == expected
    )
