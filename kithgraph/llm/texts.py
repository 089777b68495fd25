"""Vectorised word splitting and hashing on a contiguous byte buffer, avoiding a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kithgraph.functions.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    pack_binary_rows,
    concat_ranges,
    slice_by_weight,
    unpacked,
)

# Bytes of text that a task processes per batch, sized so that the per-word arrays fit in the CPU caches.
BATCH_BYTES = 2**20

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORISED_WORD_BYTES = 32


def byte_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(column).fill_null(0).to_numpy()


def iter_batch_slices(
    column: pa.Array | pa.ChunkedArray, target_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield row slices of a text column, each of about ``target_bytes`` bytes. Individual texts are never split."""
    return slice_by_weight(byte_lengths(column) + 1, target_bytes)


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated byte strings, where string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Build a buffer from a string or binary column, treating nulls as empty."""
        return cls(*unpacked(column, np.uint8))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self, data_type: pa.DataType) -> pa.Array:
        return pack_binary_rows(self.data, self.offsets).view(data_type)

    def extract(self, starts: np.ndarray, stops: np.ndarray) -> TextBuffer:
        """Return a new buffer with one text per byte range."""
        return TextBuffer(
            self.data[concat_ranges(starts, stops - starts)],
            counts_to_offsets(stops - starts),
        )

    def load(self, starts: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian integer."""
        padded = np.concatenate([self.data, np.zeros(16, np.uint8)])
        strided_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        return strided_view[starts] & _LOW_BYTE_MASKS.take(byte_counts, mode="clip")


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space and the five control characters from tab to carriage return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


@dataclass(frozen=True)
class WordSpans:
    """The byte range of each word in ``texts``. The words of text ``i`` have indices ``offsets[i]:offsets[i + 1]``."""

    texts: TextBuffer
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> WordSpans:
        """Split each text into words on ASCII whitespace."""
        texts = TextBuffer.of(column)
        is_word_byte = np.append(~is_whitespace(texts.data), False)
        follows_word_byte = np.roll(is_word_byte, 1)
        continues_word = follows_word_byte & is_word_byte
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(is_word_byte ^ continues_word)
        stops = np.flatnonzero(follows_word_byte ^ continues_word)
        return cls(texts, starts, stops, np.searchsorted(starts, texts.offsets))

    def __len__(self) -> int:
        return len(self.starts)

    def spelled(self, start: int, stop: int) -> list[bytes]:
        return [
            self.texts.data[a:b].tobytes()
            for a, b in zip(self.starts[start:stop], self.stops[start:stop])
        ]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.stops - self.starts
        hashes = mix64(
            self.texts.load(self.starts, lengths)
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORISED_WORD_BYTES, 8):
            hashes[pending] = mix64(
                hashes[pending]
                + self.texts.load(
                    self.starts[pending] + offset, lengths[pending] - offset
                )
            )
            pending = pending[lengths[pending] > offset + 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.texts.data[self.starts[index] : self.stops[index]]
            )
        return hashes


class WindowHasher:
    """Polynomial rolling hash that hashes a word n-gram of any length in constant time."""

    def __init__(self, words: WordSpans):
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            words.hashes() * np.full(len(words), GOLDEN_RATIO_64, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._unshift = np.full(
            len(words), pow(GOLDEN_RATIO_64, -1, 2**64), np.uint64
        ).cumprod()

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[starts]
        )
