"""SentencePiece encoding and decoding of a text column."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm.arrays import (
    to_code_points,
    to_list_array,
    sizes_to_offsets,
    strings,
    to_utf8_buffers,
)
from starmart.llm.frames import broadcast, with_arrow_columns
from starmart.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    Piece,
    PieceModel,
)
from starmart.llm.viterbi import Segmenter

# The text that SentencePiece emits when decoding the unknown piece.
_UNKNOWN_SURFACE = " ⁇ "


class PieceTokenizer:
    """Encodes batches of texts as piece ids and decodes them back to text."""

    def __init__(self, model: PieceModel):
        self._add_leading_space = model.add_leading_space
        self._squeeze_spaces = model.squeeze_spaces
        self._segmenter = Segmenter(model)
        surfaces = [_surface_bytes(piece) for piece in model.pieces]
        self._surfaces = pa.array(surfaces, pa.binary())
        self._byte_ids = np.full(256, -1, np.int32)
        # Two bytes belong to the same word if they are adjacent in any piece, or if the second is a UTF-8 continuation byte.
        self._adjoin = np.zeros((256, 256), bool)
        self._adjoin[:, 0x80:0xC0] = True
        for piece_id, (piece, surface) in enumerate(zip(model.pieces, surfaces)):
            if piece.kind == BYTE:
                self._byte_ids[surface[0]] = piece_id
            elif piece.kind == NORMAL:
                self._adjoin[list(surface[:-1]), list(surface[1:])] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split the texts at boundaries that no piece can span, and segment each distinct word once."""
        data, text_offsets = to_utf8_buffers(self._normalized(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._adjoin.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = strings(np.diff(boundaries), data).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        offsets = encoded.offsets.take(np.searchsorted(boundaries, text_offsets))
        return pa.ListArray.from_arrays(offsets, encoded.values, mask=texts.is_null())

    def decode(self, encoded: pa.ListArray) -> pa.StringArray:
        ids = encoded.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._segmenter.unknown
        )
        text_bytes = pc.binary_join(
            to_list_array(
                encoded.value_lengths().fill_null(0), self._surfaces.take(ids)
            ),
            b"",
        )
        texts = [content.decode(errors="replace") for content in text_bytes.to_pylist()]
        if self._add_leading_space:
            texts = [text.removeprefix(" ") for text in texts]
        return pa.array(texts, pa.string(), mask=np.asarray(encoded.is_null()))

    def _normalized(self, texts: pa.Array) -> pa.StringArray:
        texts = pc.replace_substring(
            texts.cast(pa.string()).fill_null(""), SPACE_MARK, " "
        )
        if self._squeeze_spaces:
            texts = pc.utf8_trim(pc.replace_substring_regex(texts, "  +", " "), " ")
        if self._add_leading_space:
            texts = pc.binary_join_element_wise(
                "", texts, pc.if_else(pc.equal(texts, ""), "", " ")
            )
        return texts

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words as piece ids. Unknown characters use byte fallback if available, otherwise the unknown piece."""
        data, offsets = to_utf8_buffers(words)
        lengths = pc.utf8_length(words).to_numpy()
        ids_by_end_char = self._segmenter.segment(
            to_code_points(data.tobytes().decode()), lengths
        )
        is_char_start = data & 0xC0 != 0x80
        ids = ids_by_end_char[np.cumsum(is_char_start) - 1]
        use_byte_fallback = (ids == self._segmenter.unknown) & (
            self._byte_ids[data] >= 0
        )
        ids = np.where(
            use_byte_fallback, self._byte_ids[data], np.where(is_char_start, ids, -1)
        )
        return to_list_array(
            np.diff(sizes_to_offsets(ids >= 0)[offsets]), ids[ids >= 0]
        )


def encode(
    docs: DataFrame,
    model: PieceModel,
    verify: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenize each row's full `text`, adding `token_ids` and their count `n_tokens`. Requires no shuffle.

    With `verify`, the ids are decoded again, and `round_trip` reports whether the result equals the input.
    It is false when encoding is lossy; for example, as in SentencePiece, "▁" is treated as a space.

    Rows are encoded independently, including duplicates. A null text gives null ids and an empty text an empty
    array; both have 0 tokens. Columns in `keep` (default: all) are retained unless a new column has the same name.
    """
    broadcast_tokenizer = broadcast(docs.sparkSession, PieceTokenizer(model))

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = broadcast_tokenizer.value.encode(texts)
        round_trip_cols = (
            [pc.equal(broadcast_tokenizer.value.decode(ids), texts).fill_null(True)]
            if verify
            else []
        )
        return [
            ids,
            ids.value_lengths().fill_null(0).cast(pa.int64()),
            *round_trip_cols,
        ]

    schema = "token_ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return with_arrow_columns(
        docs, ["text"], encode_batch, schema, keep, slice_size=1 << 23
    )


def decode(
    df: DataFrame, model: PieceModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode each row's `token_ids` into a `text` column.

    A null array gives null, and an empty array an empty string. Control pieces are dropped, null and unknown
    ids decode to " ⁇ ", and invalid UTF-8 bytes to "�". Columns in `keep` (default: all) are
    retained, except that an existing `text` is overwritten.
    """
    broadcast_tokenizer = broadcast(df.sparkSession, PieceTokenizer(model))
    return with_arrow_columns(
        df,
        ["token_ids"],
        lambda ids: [broadcast_tokenizer.value.decode(ids)],
        "text string",
        keep,
    )


def _surface_bytes(piece: Piece) -> bytes:
    if piece.kind == BYTE:
        return bytes([int(piece.text[1:-1], 16)])
    return {NORMAL: piece.text, UNKNOWN: _UNKNOWN_SURFACE, CONTROL: ""}[
        piece.kind
    ].encode()
