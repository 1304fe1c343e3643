"""Reading a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

SPACE_MARKER = "▁"


class Algorithm(IntEnum):
    """Segmentation algorithm. Values match the protobuf schema."""

    UNIGRAM = 1
    BPE = 2
    WORD = 3
    CHARACTER = 4


class PieceType(IntEnum):
    """Type of a vocabulary piece. Values match the protobuf schema."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its index in the vocabulary is its token id."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The SentencePiece model fields needed for encoding and decoding."""

    pieces: tuple[Piece, ...]
    algorithm: Algorithm
    byte_fallback: bool
    marker_as_suffix: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool
    escape_spaces: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> PieceModel:
        """Parse a serialised ``ModelProto``. Field numbers and defaults follow its public schema."""
        try:
            fields = list(_iter_proto_fields(model_bytes))
            entries = (
                dict(_iter_proto_fields(value))
                for field_number, value in fields
                if field_number == 1
            )
            pieces = tuple(
                Piece(
                    entry[1].decode(),
                    struct.unpack("<f", entry.get(2, bytes(4)))[0],
                    PieceType(entry.get(3, 1)),
                )
                for entry in entries
            )
            trainer_spec, normaliser_spec = (
                dict(_iter_proto_fields(dict(fields).get(field_number, b"")))
                for field_number in (2, 3)
            )
        except (LookupError, TypeError, ValueError, struct.error) as error:
            raise ValueError("not a SentencePiece model") from error
        if not any(piece.kind is PieceType.UNKNOWN for piece in pieces):
            raise ValueError(
                "not a SentencePiece model: it has no piece for unknown text"
            )
        return cls(
            pieces=pieces,
            algorithm=Algorithm(trainer_spec.get(3, Algorithm.UNIGRAM)),
            byte_fallback=bool(trainer_spec.get(35, False)),
            marker_as_suffix=bool(trainer_spec.get(24, False)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
            character_map=normaliser_spec.get(2, b""),
            add_dummy_prefix=bool(normaliser_spec.get(3, True)),
            remove_extra_spaces=bool(normaliser_spec.get(4, True)),
            escape_spaces=bool(normaliser_spec.get(5, True)),
        )

    def ids(self, *piece_types: PieceType) -> dict[str, int]:
        """Return a mapping of piece text to token id for the given piece types."""
        return {
            piece.text: token_id
            for token_id, piece in enumerate(self.pieces)
            if piece.kind in piece_types
        }


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf wire-format message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            length, position = (
                _read_varint(message, position)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], position)
            )
            value = message[position : position + length]
            position = position + length
            if len(value) < length:
                raise ValueError("the message is cut off")
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
