"""Vectorized word splitting and 64-bit hashing of the words and word windows in a batch of texts."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from procurelens.llm.arrays import (
    counts_to_bounds,
    mix64,
    make_hash_multipliers,
    concat_ranges,
    to_utf8_bytes,
)

_SPACE = ord(" ")
# Translation tables for `bytes.translate` that normalize text and map every word delimiter to a space.
CASE_SENSITIVE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE = CASE_SENSITIVE.lower()
WITHOUT_PUNCTUATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in LOWER_CASE
)

_LONG_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The hashed words of a batch of texts. Word w starts at byte `offsets[w] - text_offsets[t]` of its text t."""

    hashes: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    def window_counts(self, width: int) -> np.ndarray:
        """Return the number of windows of `width` consecutive words in each text."""
        return np.maximum(np.diff(self.bounds) - width + 1, 0)

    def window_hashes(
        self, starts: np.ndarray, width: int, seed: int = 0
    ) -> np.ndarray:
        """Hash the windows that begin at the word indices in `starts`."""
        total = np.zeros(len(starts), np.uint64)
        for offset, multiplier in enumerate(make_hash_multipliers(width, seed)):
            total += self.hashes[offset:].take(starts) * multiplier
        return mix64(total)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle hashes in order, and their bounds.

        A text with at least one word but fewer than `width` produces a single shingle.
        """
        word_counts = np.diff(self.bounds)
        bounds = counts_to_bounds(
            np.maximum(self.window_counts(width), word_counts > 0)
        )
        hashes = np.empty(bounds[-1], np.uint64)
        widths = np.minimum(word_counts, width)
        for shingle_width in np.unique(widths[widths > 0]):
            counts = np.diff(bounds) * (widths == shingle_width)
            hashes[concat_ranges(bounds[:-1], counts)] = self.window_hashes(
                concat_ranges(self.bounds[:-1], counts), shingle_width
            )
        return hashes, bounds

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and their bounds."""
        hashes, bounds = self.shingles(width)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_first_occurrence = np.ones(len(hashes) + 1, bool)
        is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
        is_first_occurrence[bounds] = True
        distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
        return hashes[distinct_indices], np.searchsorted(distinct_indices, bounds)


def split_words(texts: pa.Array | pa.ChunkedArray, translation_table: bytes) -> Words:
    """Normalize each text with `translation_table` and split it into hashed words. Null texts have no words."""
    utf8_texts = to_utf8_bytes(texts)
    buffer = b" ".join([b"", *utf8_texts, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(buffer, np.uint8) != _SPACE
    starts, ends = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    text_offsets = counts_to_bounds([len(text) + 1 for text in utf8_texts]) + 1
    hashes = _hash_words(buffer, starts, ends - starts)
    return Words(hashes, np.searchsorted(starts, text_offsets), starts, text_offsets)


def _hash_words(buffer: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash all words in vectorized 8-byte chunks, falling back to per-word xxHash for the few long words."""
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    hashes = lengths.astype(np.uint64) * make_hash_multipliers(1, 0)
    hashes = mix64(
        hashes ^ (uint64_view[starts] & _PREFIX_BYTE_MASKS.take(lengths, mode="clip"))
    )
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = np.flatnonzero(lengths > offset)
        chunk = uint64_view[starts[remaining] + offset] & _PREFIX_BYTE_MASKS.take(
            lengths[remaining] - offset, mode="clip"
        )
        hashes[remaining] = mix64(hashes[remaining] ^ chunk)
    for index in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[index] = xxhash.xxh3_64_intdigest(
            buffer[starts[index] : starts[index] + lengths[index]]
        )
    return hashes
