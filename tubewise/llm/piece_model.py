"""Reader of SentencePiece model files: the vocabulary and the settings that encoding needs."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
SPACE = "▁"


@dataclass(frozen=True)
class PieceModel:
    """``pieces`` holds (text, score, kind) by id."""

    pieces: list[tuple[str, float, int]]
    kind: int
    byte_fallback: bool
    charsmap: bytes
    dummy_prefix: bool
    trim_spaces: bool
    escape_spaces: bool


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 127) << shift
        shift += 7
        if byte < 128:
            return value, at


def _fields(data: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Number and value of each field of a protobuf message."""
    at = 0
    while at < len(data):
        key, at = _varint(data, at)
        number, wire = key >> 3, key & 7
        if wire == 0:
            value, at = _varint(data, at)
        elif wire == 2:
            size, at = _varint(data, at)
            value, at = data[at:at + size], at + size
        elif wire == 5:
            value, at = struct.unpack_from("<f", data, at)[0], at + 4
        elif wire == 1:
            value, at = struct.unpack_from("<d", data, at)[0], at + 8
        else:
            raise ValueError(f"not a SentencePiece model: wire type {wire}")
        yield number, value


def read_model(path: str) -> PieceModel:
    """Parse the model file at ``path``, which the calling process can open."""
    with open(path, "rb") as file:
        top = list(_fields(file.read()))
    pieces = []
    for number, value in top:
        if number == 1:
            piece = dict(_fields(value))
            pieces.append((piece[1].decode(), piece.get(2, 0.0), piece.get(3, NORMAL)))
    trainer, normaliser = (dict(_fields(dict(top).get(n, b""))) for n in (2, 3))
    return PieceModel(
        pieces, trainer.get(3, UNIGRAM), bool(trainer.get(35, 0)), normaliser.get(2, b""),
        bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1)), bool(normaliser.get(5, 1)))


def splits_at_spaces(model: PieceModel) -> bool:
    """Whether no piece continues over the start of a word, so that words can be encoded one by one."""
    return not any(SPACE in text.lstrip(SPACE) for text, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED))
