"""Parse pieces, scores and normalisation rules from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

import numpy as np

# Model files encode spaces with this marker. Parsed pieces use plain spaces instead.
SPACE_MARK = "▁"

# Field numbers and enum values from the model's protobuf schema.
MODEL_PIECE = 1
MODEL_TRAINER = 2
MODEL_NORMALISER = 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
TRAINER_MODEL_TYPE = 3
TRAINER_SPACE_AS_SUFFIX = 24
TRAINER_BYTE_FALLBACK = 35
TRAINER_UNKNOWN_SURFACE = 44
NORMALISER_RULES = 2
NORMALISER_DUMMY_PREFIX = 3
NORMALISER_SQUEEZE_SPACES = 4
UNIGRAM, BPE = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """A BPE or unigram vocabulary. The lists are indexed by piece id."""

    pieces: list[str]
    scores: list[float]
    kinds: list[PieceType]
    is_bpe: bool
    byte_fallback: bool
    unknown_surface: bytes
    rewrites: dict[str, str]
    dummy_prefix: bool
    squeeze_spaces: bool

    def ids_of(self, piece_type: PieceType) -> dict[str, int]:
        """Return a piece-to-id mapping for pieces of the given type."""
        return {
            piece: i
            for i, (piece, kind) in enumerate(zip(self.pieces, self.kinds))
            if kind == piece_type
        }

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a serialized model, raising ``ValueError`` on unsupported features to avoid incorrect encodings."""
        entries = []
        sections = {MODEL_TRAINER: {}, MODEL_NORMALISER: {}}
        for field_number, value in _iter_protobuf_fields(content):
            if field_number == MODEL_PIECE:
                entries.append(dict(_iter_protobuf_fields(value)))
            elif field_number in sections:
                sections[field_number].update(_iter_protobuf_fields(value))
        trainer, normaliser = sections.values()
        kinds = [
            PieceType(entry.get(PIECE_KIND, PieceType.NORMAL)) for entry in entries
        ]
        if (
            trainer.get(TRAINER_MODEL_TYPE, UNIGRAM) not in (UNIGRAM, BPE)
            or PieceType.UNKNOWN not in kinds
        ):
            raise ValueError("This is not a BPE or unigram SentencePiece model.")
        if trainer.get(TRAINER_SPACE_AS_SUFFIX) or PieceType.UNUSED in kinds:
            raise ValueError(
                "Models with unused pieces, or spaces as suffixes, are not supported."
            )
        return cls(
            pieces=[
                entry[PIECE_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
            ],
            scores=[
                struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))[0]
                for entry in entries
            ],
            kinds=kinds,
            is_bpe=trainer.get(TRAINER_MODEL_TYPE) == BPE,
            byte_fallback=bool(trainer.get(TRAINER_BYTE_FALLBACK)),
            unknown_surface=trainer.get(TRAINER_UNKNOWN_SURFACE, " ⁇ ".encode()),
            rewrites=dict(_iter_charmap_rules(normaliser.get(NORMALISER_RULES, b""))),
            dummy_prefix=bool(normaliser.get(NORMALISER_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normaliser.get(NORMALISER_SQUEEZE_SPACES, True)),
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message. Values are ints for varints and bytes otherwise."""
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
                else (8 if wire_type == 1 else 4, position)
            )
            value = message[position : position + length]
            position = position + length
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1


def _iter_charmap_rules(charmap: bytes) -> Iterator[tuple[str, str]]:
    """Yield the rules of a precompiled character map (a UTF-8 double-array trie followed by replacement strings)."""
    if not charmap:
        return
    trie_bytes = int.from_bytes(charmap[:4], "little")
    units = np.frombuffer(charmap, "<u4", trie_bytes // 4, 4).tolist()
    replacements = charmap[4 + trie_bytes :]

    # A unit's index is its parent's base XOR its label. Units with the top bit set hold a value instead.
    children: dict[int, list[int]] = {}
    for index, unit in enumerate(units):
        if unit & 0xFF and not unit >> 31:
            children.setdefault(index ^ unit & 0xFF, []).append(index)

    stack = [(0, b"")]
    while stack:
        index, key = stack.pop()
        unit = units[index]
        base = index ^ (unit >> 10) << (8 if unit & 0x200 else 0)
        if unit & 0x100:
            start = units[base] & 0x7FFFFFFF
            yield key.decode(), replacements[
                start : replacements.index(0, start)
            ].decode()
        stack += [
            (child, key + bytes([units[child] & 0xFF]))
            for child in children.get(base, ())
        ]
