"""Blocks of matrix rows stored in the narrowest lossless dtype, for algorithms that make many passes over the data.

Embeddings are usually float32 or quantised integers, so each pass reads only a half to an eighth of the bytes that
float64 would need. All arithmetic is still done in float64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_SCHEMA = "origin binary, kind string, entries binary"

# Sized so that a batch of doubles stays in the CPU cache between two matrix products.
_VALUES_PER_BATCH = 2**15


def _encode_with_offset(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(offset, encoded)`` such that ``encoded + offset`` equals ``rows`` exactly."""
    column_mins = rows.min(axis=0)
    zeros = np.zeros(rows.shape[1])
    # Casting changes any value that the dtype cannot represent, so the round-trip check rejects that dtype.
    with np.errstate(all="ignore"):
        for offset, dtype in (
            (column_mins, "<u1"),
            (column_mins, "<u2"),
            (zeros, "<f4"),
        ):
            encoded = (rows - offset).astype(dtype)
            if np.array_equal(encoded + offset, rows):
                return offset, encoded
    return zeros, rows


def pack_rows(rows: np.ndarray) -> pa.RecordBatch:
    """Serialize a non-empty matrix of finite doubles as a single ``BLOCK_SCHEMA`` row."""
    offset, encoded = _encode_with_offset(rows)
    return pa.record_batch(
        {
            "origin": [offset.tobytes()],
            "kind": [encoded.dtype.str],
            "entries": [encoded.tobytes()],
        }
    )


def iter_centred_rows(
    blocks: Iterable[pa.RecordBatch], scale: float, centre: np.ndarray
) -> Iterator[np.ndarray]:
    """Decode the packed rows and yield ``rows * scale - centre`` in small batches."""
    batch_size = max(1, _VALUES_PER_BATCH // max(len(centre), 1))
    for offset, dtype, packed in (
        block for batch in blocks for block in zip(*batch.columns)
    ):
        encoded = np.frombuffer(packed.as_buffer(), dtype.as_py()).reshape(
            -1, len(centre)
        )
        shift = np.frombuffer(offset.as_buffer()) * scale - centre
        for start in range(0, len(encoded), batch_size):
            rows = encoded[start : start + batch_size].astype(float)
            rows *= scale
            rows += shift
            yield rows
