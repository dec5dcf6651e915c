"""Parser for SentencePiece ``.model`` files (protobuf format)."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass

SPACE_MARK = "▁"
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6

# Field numbers and values from sentencepiece_model.proto.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. Its id is its index in the vocabulary."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and normaliser settings. Scores are BPE merge priorities if ``merges``, else log-probabilities."""

    pieces: tuple[Piece, ...]
    merges: bool
    byte_fallback: bool
    character_map: bytes
    leading_space: bool
    squeeze_spaces: bool
    unknown_surface: bytes

    def symbol_pattern(self, space: str = SPACE_MARK) -> re.Pattern | None:
        """Finds the longest user-defined piece in UTF-8 whose spaces are written ``space``; None if there are none."""
        symbols = [
            piece.text.replace(SPACE_MARK, space)
            for piece in self.pieces
            if piece.kind == USER_DEFINED
        ]
        return (
            re.compile("|".join(map(re.escape, sorted(symbols, reverse=True))).encode())
            if symbols
            else None
        )


def parse_model(content: bytes) -> PieceModel:
    """Parse a unigram or BPE model. Unsupported settings raise ``ValueError`` rather than produce incorrect ids."""
    fields = list(_iter_fields(content))
    pieces = tuple(
        _parse_piece(dict(_iter_fields(value)))
        for field_number, value in fields
        if field_number == _PIECE
    )
    trainer_spec, normaliser_spec = (
        _parse_settings(fields, field_number)
        for field_number in (_TRAINER, _NORMALISER)
    )
    algorithm = trainer_spec.get(_ALGORITHM, _UNIGRAM)
    symbols = [piece.text for piece in pieces if piece.kind == USER_DEFINED]
    unsupported_checks = {
        "a word or character vocabulary": algorithm not in (_UNIGRAM, _BPE),
        "unusual marking of spaces": trainer_spec.get(_SPACE_AS_SUFFIX)
        or not normaliser_spec.get(_MARK_SPACES, True),
        "unused pieces": any(piece.kind == UNUSED for piece in pieces),
        "user-defined pieces in a unigram vocabulary": symbols
        and algorithm == _UNIGRAM,
        "an unmarked space in a user-defined piece": any(
            " " in symbol for symbol in symbols
        ),
    }
    if unsupported := [name for name, present in unsupported_checks.items() if present]:
        raise ValueError(f"cannot use a model with {' and '.join(unsupported)}")
    return PieceModel(
        pieces,
        merges=algorithm == _BPE,
        byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK)),
        character_map=normaliser_spec.get(_CHARACTER_MAP, b""),
        leading_space=bool(normaliser_spec.get(_LEADING_SPACE, True)),
        squeeze_spaces=bool(normaliser_spec.get(_SQUEEZE_SPACES, True)),
        unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
    )


def _parse_settings(fields: list[tuple], target_field: int) -> dict:
    """Parse the fields of a nested message. If the message is repeated, later values override earlier ones."""
    return dict(
        _iter_fields(
            b"".join(
                value for field_number, value in fields if field_number == target_field
            )
        )
    )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(fields[_TEXT].decode(), score, fields.get(_KIND, NORMAL))


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size, start = (
                _read_varint(message, position)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, position)
            )
            value = message[start : start + size]
            position = start + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = message[position]
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        position = position + 1
        if byte < 0x80:
            return value, position
