"""Vectorized word tokenization and hashing for batches of texts, without a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import (
    expand_indices,
    splitmix64,
    sizes_to_offsets,
    strings,
    to_utf8_buffers,
)

# Lookup tables of word bytes: all except ASCII whitespace, or all except ASCII non-alphanumerics.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
NOT_PUNCTUATION = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """Texts split into words, indexed across the batch. Null texts have no words; `lower` affects only A to Z."""

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        word_bytes: bytes = NOT_SPACE,
        lower: bool = False,
    ):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        # Append a space to each text so that words cannot span text boundaries.
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        self.data, self.text_offsets = to_utf8_buffers(
            pc.ascii_lower(padded_texts) if lower else padded_texts
        )
        self.in_word = np.frombuffer(self.data.tobytes().translate(word_bytes), bool)
        word_boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = word_boundaries[::2].copy()
        self.stops = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text."""
        return np.bincount(self.text[selection], minlength=len(self.counts))

    def strings(self) -> pa.StringArray:
        return strings(self.stops - self.starts, self.data[self.in_word])

    def spaced(self) -> tuple[memoryview, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and their byte offsets in it."""
        data = self.data.copy()
        keep_mask = self.in_word.copy()
        data[self.stops], keep_mask[self.stops] = ord(" "), True
        return data[keep_mask].data, sizes_to_offsets(self.stops - self.starts + 1)

    @cached_property
    def hashes(self) -> np.ndarray:
        """An unsigned 64-bit hash of each word, computed in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )

        def hash_chunk(start: np.ndarray, size: np.ndarray) -> np.ndarray:
            excess_bits = (64 - 8 * np.minimum(size, 8)).view(np.uint64)
            return splitmix64(
                splitmix64(uint64_view[start] << excess_bits) + size.view(np.uint64)
            )

        sizes = self.stops - self.starts
        hashes = hash_chunk(self.starts, sizes)
        long_word_idx = np.flatnonzero(sizes > 8)
        parent_idx, chunk_idx = expand_indices((sizes[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[parent_idx]
        offsets = 8 * (chunk_idx + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_chunk(self.starts[word_idx] + offsets, sizes[word_idx] - offsets),
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and 64-bit hash of every n-gram of `width` words within a text."""
        num_windows = max(len(self) - width + 1, 0)
        ngram_hashes = np.zeros(num_windows, np.uint64)
        for offset in range(width):
            ngram_hashes *= HASH_BASE
            ngram_hashes += self.hashes[offset : offset + num_windows]
        start_idx = np.flatnonzero(self.text[:num_windows] == self.text[width - 1 :])
        return start_idx, ngram_hashes[start_idx].view(np.int64)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every shingle. A text of 1 to `width - 1` words is a single shingle."""
        start_idx, ngram_hashes = self.windows(width)
        short_idx = np.flatnonzero((self.counts > 0) & (self.counts < width))
        short_hashes = np.zeros(len(short_idx), np.uint64)
        for offset in range(width - 1):
            has_word = self.counts[short_idx] > offset
            short_hashes[has_word] = (
                short_hashes[has_word] * HASH_BASE
                + self.hashes[self.bounds[short_idx[has_word]] + offset]
            )
        return np.concatenate([self.text[start_idx], short_idx]), np.concatenate(
            [ngram_hashes, short_hashes.view(np.int64)]
        )
