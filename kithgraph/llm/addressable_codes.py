"""A compressed token id file format that uses directly addressable codes for random access without block decoding.

Ids are replaced by their frequency rank and split into chunks. Level 0 stores the lowest 8 bits of every value, and
each subsequent level stores 4 more bits of the values that need them. A level's continuation bitmap marks the values
that continue, and the number of set bits before a value's bit is its index in the next level. A rank directory gives
that count in constant time (Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes").

The file consists of ``MAGIC`` followed by little-endian arrays, each prefixed with its 64-bit size in bytes and padded
to a multiple of eight bytes: document ids, their null mask, document token offsets, the rank-to-id mapping, and then
each level's chunks and, except for the last level, its bitmap and rank directory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa

from kithgraph.functions.arrays import counts_to_offsets

MAGIC = b"TOKDAC01"

# Called with (start offsets, size in bytes) to ensure those byte ranges are loaded before they are read.
FetchCallback = Callable[[np.ndarray, int], None]

_FIRST_BITS, _LATER_BITS = 8, 4
# One directory entry per eight 64-bit bitmap words, so a rank query reads one entry and one cache line.
_BLOCK_WORDS = 8


def _encode_levels(values: np.ndarray) -> Iterator[np.ndarray]:
    yield values.astype(np.uint8)
    values = values >> _FIRST_BITS
    while (has_more_bits := values > 0).any():
        bitmap = np.packbits(has_more_bits, bitorder="little")
        blocks = (
            np.pad(bitmap, (0, -len(bitmap) % (8 * _BLOCK_WORDS)))
            .view("<u8")
            .reshape(-1, _BLOCK_WORDS)
        )
        yield blocks
        yield counts_to_offsets(np.bitwise_count(blocks).sum(axis=1))[:-1].astype("<u4")
        values = values.compress(has_more_bits)
        nibbles = np.pad(values.astype(np.uint8) & 15, (0, len(values) % 2))
        yield nibbles[::2] | nibbles[1::2] << 4
        values = values >> _LATER_BITS


def write_token_file(
    sink, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
) -> None:
    """Write tokenized documents, given as the ragged array ``token_ids`` with ``offsets``, to a binary stream."""
    frequencies = np.bincount(token_ids)
    rank_to_id = np.argsort(-frequencies, kind="stable")
    id_to_rank = np.argsort(rank_to_id).astype(token_ids.dtype)
    arrays = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        offsets.astype("<i8"),
        rank_to_id[: np.count_nonzero(frequencies)].astype("<u4"),
        *_encode_levels(id_to_rank[token_ids]),
    ]
    sink.write(MAGIC)
    for array in arrays:
        sink.write(
            array.nbytes.to_bytes(8, "little")
            + array.tobytes()
            + bytes(-array.nbytes % 8)
        )


@dataclass(frozen=True)
class _LazyArray:
    """An array at byte offset ``start`` in a file, whose rows are fetched on access."""

    rows: np.ndarray
    start: int
    fetch: FetchCallback

    def __len__(self) -> int:
        return len(self.rows)

    def __getitem__(self, index: slice | np.ndarray) -> np.ndarray:
        row_bytes = self.rows.strides[0]
        if isinstance(index, slice):
            row_range = range(len(self))[index]
            self.fetch(
                np.array([self.start + row_range.start * row_bytes]),
                len(row_range) * row_bytes,
            )
        else:
            self.fetch(self.start + index.astype(np.int64) * row_bytes, row_bytes)
        return self.rows[index]

    def view(self, dtype: str, *row_shape: int) -> _LazyArray:
        return replace(self, rows=self.rows.view(dtype).reshape(-1, *row_shape))


def _iter_stored_arrays(file: _LazyArray) -> Iterator[_LazyArray]:
    if bytes(file[: len(MAGIC)]) != MAGIC:
        raise ValueError("this is not a token file")
    offset = len(MAGIC)
    while offset < len(file):
        size = int.from_bytes(file[offset : offset + 8], "little")
        yield _LazyArray(
            np.frombuffer(file.rows, np.uint8, size, offset + 8), offset + 8, file.fetch
        )
        offset += 8 + size + -size % 8


class TokenFile:
    """A zero-copy reader for a token file. Each lookup touches only a few pages.

    ``content`` may be a memory map or a buffer populated by ``fetch``, which is called before any bytes are read.
    """

    def __init__(self, content, fetch: FetchCallback = lambda starts, size: None):
        file = _LazyArray(np.frombuffer(content, np.uint8), 0, fetch)
        self._doc_ids, self._is_null, self._offsets, rank_to_id, *levels = (
            _iter_stored_arrays(file)
        )
        self._by_rank = rank_to_id.view("<u4")
        self._chunks = levels[::3]
        self._bitmaps = levels[1::3]
        self._directories = [directory.view("<u4") for directory in levels[2::3]]

    @cached_property
    def doc_ids(self) -> pa.Array:
        return pa.array(self._doc_ids[:].view("<i8"), mask=self._is_null[:].view(bool))

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start token offset of each document, followed by the end offset of the last one."""
        return self._offsets[:].view("<i8")

    def __len__(self) -> int:
        return len(self._chunks[0])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at arbitrary positions, using one rank query per level for each."""
        values = self._chunks[0][positions].astype(np.uint32)
        pending = np.arange(len(positions))
        for level, chunks in enumerate(self._chunks[1:]):
            has_more_bits = (
                self._bitmaps[level][positions >> 3] >> (positions & 7) & 1 == 1
            )
            positions = self._rank(level, positions[has_more_bits])
            pending = pending[has_more_bits]
            nibbles = chunks[positions >> 1] >> 4 * (positions & 1) & 15
            values[pending] |= (
                nibbles.astype(np.uint32) << _FIRST_BITS + level * _LATER_BITS
            )
        return self._by_rank[values]

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, using one rank query per level and then a sequential read."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(
                f"tokens {start} to {stop} are not among the file's {len(self)}"
            )
        return self._by_rank[:].take(self._values(0, int(start), int(stop)))

    def _values(self, level: int, start: int, stop: int) -> np.ndarray:
        if level:
            packed = self._chunks[level][start // 2 : (stop + 1) // 2]
            values = (
                np.column_stack([packed & 15, packed >> 4])
                .ravel()[start % 2 :][: stop - start]
                .astype(np.uint32)
            )
        else:
            values = self._chunks[0][start:stop].astype(np.uint32)
        if level < len(self._bitmaps) and start < stop:
            bitmap = self._bitmaps[level][start // 8 : stop // 8 + 1]
            pending = np.flatnonzero(
                np.unpackbits(bitmap, bitorder="little").view(bool)[start % 8 :][
                    : stop - start
                ]
            )
            next_start = int(self._rank(level, np.array([start]))[0])
            high_bits = self._values(level + 1, next_start, next_start + len(pending))
            values[pending] |= high_bits << (_LATER_BITS if level else _FIRST_BITS)
        return values

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Count the values before each position that continue to the next level."""
        block, bit_offset = np.divmod(positions, 64 * _BLOCK_WORDS)
        bits_before = np.clip(
            bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        words = self._bitmaps[level].view("<u8", _BLOCK_WORDS)[block]
        counts = np.bitwise_count(words) - np.bitwise_count(words >> bits_before)
        return self._directories[level][block] + counts.sum(axis=1, dtype=np.int64)
