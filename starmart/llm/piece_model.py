"""Load the vocabulary from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from starmart.storage.files import Location

# Piece types and model types of the SentencePiece file format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2

SPACE_MARK = "▁"


@dataclass(frozen=True)
class Piece:
    text: str
    score: float = 0.0
    kind: int = NORMAL


@dataclass(frozen=True)
class PieceModel:
    """Pieces ordered by id, with space markers replaced by spaces, and the text normalization settings."""

    pieces: tuple[Piece, ...]
    kind: int = UNIGRAM
    add_leading_space: bool = True
    squeeze_spaces: bool = False


def load_piece_model(spark: SparkSession, path: str) -> PieceModel:
    """Load a unigram or BPE model from any file system that Spark supports.

    Models with character normalization rules, end-of-word markers or user-defined pieces are rejected.
    """
    fields = list(_iter_protobuf_fields(Location(spark, path).read_bytes()))
    trainer_spec, normalizer_spec = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (2, 3)
    )
    pieces = tuple(
        _parse_piece(dict(_iter_protobuf_fields(message)))
        for field_number, message in fields
        if field_number == 1
    )
    model = PieceModel(
        pieces,
        trainer_spec.get(3, UNIGRAM),
        bool(normalizer_spec.get(3, 1)),
        bool(normalizer_spec.get(4, 1)),
    )
    precompiled_charsmap = normalizer_spec.get(2)
    whitespace_as_suffix = trainer_spec.get(24)
    all_pieces_supported = all(
        piece.kind in (NORMAL, UNKNOWN, CONTROL, BYTE) for piece in pieces
    )
    if (
        precompiled_charsmap
        or whitespace_as_suffix
        or not all_pieces_supported
        or model.kind not in (UNIGRAM, BPE)
    ):
        raise ValueError(
            f"{path} is not a plain unigram or BPE model with identity normalization"
        )
    return model


def _parse_piece(fields: dict[int, int | bytes]) -> Piece:
    (score,) = struct.unpack("<f", fields.get(2, bytes(4)))
    return Piece(
        fields[1].decode().replace(SPACE_MARK, " "), score, fields.get(3, NORMAL)
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a Protocol Buffers message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            value |= (message[offset] & 0x7F) << shift
            offset, shift = offset + 1, shift + 7
            if message[offset - 1] < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
