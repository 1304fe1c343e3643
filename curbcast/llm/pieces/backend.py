"""A SentencePiece model rebuilt from parts of the tokenizers library, applied to Arrow columns."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

from curbcast.llm.arrays import (
    chunk_bounds,
    from_list_array,
    lengths_to_offsets,
    to_strings,
    to_list_array,
)
from curbcast.llm.pieces.model import (
    SPACE_MARKER,
    Algorithm,
    PieceType,
    Piece,
    PieceModel,
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_BYTES_PER_CALL = 1 << 16
_CROSS_WORD_PATTERN = re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}")
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
# Splitting here prevents a unigram model from matching the literal text "<0x41>" as a byte piece.
_BYTE_TOKEN_END_PATTERN = "(?<=<0x[0-9A-F]{2})>"


class TokenizerBackend:
    """Batch encoder and decoder that matches the output of the SentencePiece library exactly."""

    def __init__(self, model_bytes: bytes) -> None:
        self._content = model_bytes
        self.model = model = PieceModel.parse(model_bytes)
        if model.algorithm not in (Algorithm.UNIGRAM, Algorithm.BPE):
            raise ValueError("only unigram and BPE models are supported")
        if model.marker_as_suffix or not model.escape_spaces:
            raise ValueError(
                "only models that mark a space at the start of a piece are supported"
            )
        self._tokenizer = Tokenizer(
            _build_bpe_model(model)
            if model.algorithm is Algorithm.BPE
            else _build_unigram_model(model)
        )
        if model.algorithm is Algorithm.UNIGRAM and model.byte_fallback:
            self._tokenizer.pre_tokenizer = pre_tokenizers.Split(
                Regex(_BYTE_TOKEN_END_PATTERN), "merged_with_next"
            )
        self._normaliser = _normaliser(model)
        self._symbols = [
            AddedToken(text, normalized=False)
            for text in model.ids(PieceType.USER_DEFINED)
        ]
        # With added tokens, tokenizers would normalise each span between them and prepend a dummy prefix to each.
        if self._symbols:
            self._tokenizer.add_tokens(self._symbols)
        else:
            self._tokenizer.normalizer = self._normaliser
        self._surfaces = pa.array(
            [_piece_to_bytes(piece, model) for piece in model.pieces], pa.large_binary()
        )
        self._words_are_independent = (
            model.add_dummy_prefix
            and (model.remove_extra_spaces or not model.character_map)
            and not any(
                _CROSS_WORD_PATTERN.search(piece.text) for piece in model.pieces
            )
        )

    def encode(
        self, texts: pa.Array, verify: bool = False
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return the token ids of each text and whether they match SentencePiece. Nulls are treated as empty.

        If no piece can span two words, words are deduplicated within the batch and each is encoded
        and verified once. Without ``verify``, the comparison is skipped and every text reports a match.
        """
        offsets, segments = self._segments(texts)
        distinct = segments.dictionary_encode()
        id_chunks = []
        mismatched = np.zeros(len(distinct.dictionary), bool)
        for start, end in chunk_bounds(distinct.dictionary, _BYTES_PER_CALL):
            chunk = to_strings(distinct.dictionary[start:end])
            actual = self._encode_strings(chunk)
            if verify and actual != (
                expected := self._original.encode(chunk, num_threads=1)
            ):
                mismatched[start:end] = [
                    left != right for left, right in zip(actual, expected, strict=True)
                ]
            id_chunks.append(pa.array(actual, TOKEN_IDS_TYPE))
        ids = pa.concat_arrays(id_chunks).take(distinct.indices)
        parity = ~np.logical_or.reduceat(
            mismatched[distinct.indices.to_numpy()], offsets[:-1]
        )
        return to_list_array(ids.offsets.to_numpy()[offsets], ids.values), parity

    def decode(self, ids: pa.Array) -> list[str]:
        """Decode each list of ids to text. Null and out-of-vocabulary ids decode as the unknown token."""
        offsets, flat_ids = from_list_array(ids)
        is_valid = (flat_ids >= 0) & (flat_ids < len(self._surfaces))
        if not is_valid.all():
            flat_ids = np.where(
                is_valid, flat_ids, min(self.model.ids(PieceType.UNKNOWN).values())
            ).astype(np.int32)
        texts = pc.binary_join(
            to_list_array(offsets, self._surfaces.take(flat_ids)),
            pa.scalar(b"", pa.large_binary()),
        )
        return [
            _decode_utf8(text[self._added_spaces(flat_ids[start:end]) :])
            for text, (start, end) in zip(
                texts.to_pylist(), pairwise(offsets), strict=True
            )
        ]

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    def _encode_strings(self, texts: Sequence[str]) -> list[list[int]]:
        if self._symbols:
            texts = [self._normaliser.normalize_str(text) for text in texts]
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _segments(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Split texts at the first space after each word. The next segment's dummy prefix replaces that space."""
        texts = texts.cast(pa.binary()).fill_null(b"")
        if not self._words_are_independent:
            return np.arange(len(texts) + 1), texts
        prefixed = pc.binary_join_element_wise(b" ", texts, b"")
        text_offsets = lengths_to_offsets(pc.binary_length(prefixed).to_numpy())
        buffer = prefixed.buffers()[2]
        data = np.frombuffer(buffer, np.uint8, text_offsets[-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == ord(" "))
            & (data[:-1] != ord(" "))
            & (data[:-1] != SPACE_MARKER.encode()[-1])
        )
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.Array.from_buffers(
            pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), buffer]
        )
        return np.searchsorted(starts, text_offsets.astype(np.int32)), pc.binary_slice(
            segments, 1, len(data)
        )

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that come from the dummy prefix or that normalisation would have removed."""
        model, count = self.model, 0
        if model.add_dummy_prefix or model.remove_extra_spaces:
            for piece in (model.pieces[token_id] for token_id in ids):
                if piece.kind is not PieceType.CONTROL:
                    count += piece.text.startswith(SPACE_MARKER)
                    if piece.text != SPACE_MARKER or not model.remove_extra_spaces:
                        break
        return count


def _normaliser(model: PieceModel) -> normalizers.Normalizer:
    steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    if model.remove_extra_spaces:
        steps.append(
            normalizers.Replace(
                Regex(rf"\A +|(?<= ) +|(?<![ {SPACE_MARKER}])[ {SPACE_MARKER}]+\z"), ""
            )
        )
    steps.append(normalizers.Replace(" ", SPACE_MARKER))
    if model.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE_MARKER))
    return normalizers.Sequence(steps)


def _build_bpe_model(model: PieceModel) -> models.BPE:
    """Build a BPE model with a merge for every split of a piece into two others, ranked by the piece's score.

    SentencePiece breaks score ties by taking the leftmost merge, so a run of spaces is merged from
    left to right. Ranking longer left parts first has the same effect.
    """
    normal_pieces = model.ids(PieceType.NORMAL)
    ranked_merges = sorted(
        (-model.pieces[token_id].score, -split_at, text[:split_at], text[split_at:])
        for text, token_id in normal_pieces.items()
        for split_at in range(1, len(text))
        if text[:split_at] in normal_pieces and text[split_at:] in normal_pieces
    )
    return models.BPE(
        vocab=model.ids(*PieceType),
        merges=[merge[2:] for merge in ranked_merges],
        unk_token=min(model.ids(PieceType.UNKNOWN)),
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
        cache_capacity=0,
    )


def _build_unigram_model(model: PieceModel) -> models.Unigram:
    def to_vocab_entry(piece: Piece) -> tuple[str, float]:
        # Normalised text has no spaces, so a leading space prevents a reserved piece from ever matching.
        return (
            " "
            * (piece.kind in (PieceType.UNKNOWN, PieceType.CONTROL, PieceType.UNUSED))
            + piece.text,
            piece.score,
        )

    return models.Unigram(
        list(map(to_vocab_entry, model.pieces)),
        min(model.ids(PieceType.UNKNOWN).values()),
        model.byte_fallback,
    )


def _piece_to_bytes(piece: Piece, model: PieceModel) -> bytes:
    match piece.kind:
        case PieceType.CONTROL:
            return b""
        case PieceType.UNKNOWN:
            return model.unknown_surface.encode()
        case PieceType.BYTE:
            return bytes.fromhex(piece.text[3:5])
    return piece.text.replace(SPACE_MARKER, " ").encode()


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\ufffd", data.decode(errors="surrogateescape")
        )
