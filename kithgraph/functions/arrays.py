"""NumPy helpers for executor-side code. A ragged array is stored as a flat values array plus row offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, the standard odd constant for multiplicative hashing.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged integer array. Empty rows sum to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def interval_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any interval. ``starts`` and ``stops`` must be ascending."""
    starts = np.maximum(starts, np.concatenate([[0], stops])[:-1])
    boundaries = np.concatenate([[0], np.column_stack([starts, stops]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``limit``. An element over the limit gets its own slice."""
    offsets, start = counts_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default
) -> np.ndarray:
    """Return the value for each query key, or ``default`` if it is missing. ``keys`` must be sorted."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def matches(
    keys: np.ndarray, query_keys: np.ndarray, limit: int = 2**16
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield equi-join indices into ``(query_keys, keys)``, about ``limit`` at a time. ``keys`` must be sorted."""
    starts = np.searchsorted(keys, query_keys)
    counts = np.searchsorted(keys, query_keys, "right") - starts
    for chunk in slice_by_weight(counts, limit):
        yield np.repeat(
            np.arange(chunk.start, chunk.stop), counts[chunk]
        ), concat_ranges(starts[chunk], counts[chunk])


def columns(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. The columns must not contain nulls."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    limit: int,
    weight_fn: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables, yielding each one as soon as its total weight reaches ``limit``."""
    buffered, total_weight = [], 0
    for batch in batches:
        buffered.append(batch)
        if (total_weight := total_weight + weight_fn(batch)) >= limit:
            yield pa.Table.from_batches(buffered)
            buffered, total_weight = [], 0
    if total_weight:
        yield pa.Table.from_batches(buffered)


def flatten_list_column(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of a list column, treating nulls as empty lists."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten(), counts_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def pack_binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row of a ragged array into a binary value, which is much cheaper for Spark to transfer than a list."""
    buffers = (offsets * values.itemsize).astype(np.int32), np.ascontiguousarray(
        values
    ).view(np.uint8)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def unpacked(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`pack_binary_rows` for a binary or string column, treating nulls as empty rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def compress_array(values: np.ndarray) -> bytes:
    """Compress a flat array with zstd. Bytes are grouped by significance, so unused high bytes take almost no space."""
    byte_planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.ravel()
    )
    return values.nbytes.to_bytes(8, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def decompress_array(data: bytes | pa.Buffer, dtype) -> np.ndarray:
    """Decompress the output of :func:`compress_array`."""
    nbytes = int.from_bytes(data[:8], "little")
    itemsize = np.dtype(dtype).itemsize
    byte_planes = np.frombuffer(
        pa.decompress(data[8:], nbytes, "zstd"), np.uint8
    ).reshape(itemsize, -1)
    return np.stack(byte_planes, axis=1).ravel().view(dtype)


def decompress_rows(column: pa.Array | pa.ChunkedArray, dtype) -> list[np.ndarray]:
    """Decompress each row of a binary column of :func:`compress_array` values."""
    return [decompress_array(data.as_buffer(), dtype) for data in column]
