"""Batch text encoding with a ``tokenizers`` tokenizer file, several times faster than encoding texts one by one.

Most tokenizers never emit a token that spans a word and the whitespace or punctuation after it. Texts can then be
split at word ends and the pieces cached. Words repeat often, so the library only has to encode the cache misses.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from kithgraph.functions.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    concat_ranges,
    slice_by_weight,
)
from kithgraph.llm.texts import TextBuffer, byte_lengths, is_whitespace

_CACHE_SLOTS = 2**21
_CACHE_IDS = 2**23
# The cache key is a piece's bytes plus its length, packed into two 64-bit integers.
_MAX_CACHED_PIECE_BYTES = 15
_BYTES_PER_CALL = 2**15
# The representation of a space in a byte-level vocabulary.
_SPACE_BYTE = "Ġ"
# Sample text for detecting tokenizers whose output depends on context across whitespace.
_PROBE_TEXT = (
    "It's one of the  two,\n\nand in the 3.14\t(x) été 中文\xa0 . \r\n end.\n "
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR to it"
        )
    return os.path.join(folder, name)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the offsets of ASCII whitespace after known non-whitespace, and of "," or "." after an ASCII letter."""
    spaces = np.flatnonzero(is_whitespace(data[1:]) & (data[:-1] > 32)) + 1
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    two_back = data.take(spaces - 2, mode="clip")
    three_back = data.take(spaces - 3, mode="clip")
    spaces = spaces[(two_back != 0xC2) & ((three_back < 0xE1) | (three_back > 0xE3))]
    punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    prev_lower = data[punctuation - 1] | 32
    return np.concatenate(
        [spaces, punctuation[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]]
    )


class _BatchTokenizer:
    """Wrapper around ``Tokenizer`` that encodes many pieces per call."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._bounds_a_word = np.zeros(self.vocabulary_size, bool)
        for token, token_id in vocabulary.items():
            self._bounds_a_word[token_id] = (
                token.endswith(self._suffix)
                if self._suffix
                else token[:1] == _SPACE_BYTE
            )

    def encode_each(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode each piece independently. Return the token ids and each piece's start offset and token count."""
        is_word = pc.match_substring_regex(
            pieces.view(pa.string()), r"^ \pL+$"
        ).to_numpy(zero_copy_only=False)
        ids = [np.empty(0, np.int64)]
        counts = [np.empty(0, np.int64)]
        order = np.argsort(is_word, kind="stable")
        for mask, encode in (
            (~is_word, self.encode_apart),
            (is_word, self._encode_words),
        ):
            subset = pieces.filter(mask)
            for part in slice_by_weight(byte_lengths(subset), _BYTES_PER_CALL):
                part_ids, part_counts = encode(
                    [
                        piece.decode(errors="replace")
                        for piece in subset[part].to_pylist()
                    ]
                )
                ids.append(part_ids)
                counts.append(part_counts)
        counts = np.concatenate(counts)
        inverse_order = np.argsort(order)
        return (
            np.concatenate(ids),
            counts_to_offsets(counts)[inverse_order],
            counts[inverse_order],
        )

    def encode_apart(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int64)
        piece_indices = np.array(encoding.word_ids, np.int64)
        return ids, np.bincount(piece_indices, minlength=len(pieces))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as one string, which is twice as fast. Fall back unless there is one boundary per word."""
        ids = np.array(
            self._tokenizer.encode_batch_fast(
                ["".join(words)], add_special_tokens=False
            )[0].ids,
            np.int64,
        )
        bounds = np.flatnonzero(self._bounds_a_word[ids])
        counts = (
            np.diff(bounds + 1, prepend=0)
            if self._suffix
            else np.diff(bounds, append=len(ids))
        )
        return (
            (ids, counts)
            if (len(counts), counts.sum()) == (len(words), len(ids))
            else self.encode_apart(words)
        )


class _PieceCache:
    """Direct-mapped cache of token ids per piece, about 60 MB. A hash collision evicts the previous entry."""

    def __init__(self, dtype: np.dtype):
        self.entries = np.zeros(
            _CACHE_SLOTS,
            [("head", "u8"), ("tail", "u8"), ("first", "i4"), ("count", "i4")],
        )
        self.ids, self.used = np.empty(2**16, dtype), 0

    def append(self, ids: np.ndarray) -> int:
        start, self.used = self.used, self.used + len(ids)
        if self.used > len(self.ids):
            self.ids = np.concatenate(
                [self.ids[:start], np.empty(self.used, self.ids.dtype)]
            )
        self.ids[start : self.used] = ids
        return start


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without padding or truncation.

    The tokenizer file is read on construction, so executors do not need a copy of it.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._library = _BatchTokenizer(self._definition)
        self._cache = None
        self.version = f"{Path(path).stem}@{hashlib.sha256(self._definition.encode()).hexdigest()[:12]}"
        self.dtype = np.dtype(
            "<u2" if self._library.vocabulary_size <= 2**16 else "<u4"
        )
        probe = TextBuffer.of(pa.array([_PROBE_TEXT]))
        pieces = TextBuffer(
            probe.data, np.union1d(probe.offsets, _find_word_ends(probe.data))
        ).to_arrow(pa.string())
        (unsplit_ids, _), (split_ids, _) = map(
            self._library.encode_apart, ([_PROBE_TEXT], pieces.to_pylist())
        )
        self.cuts_at_words = np.array_equal(unsplit_ids, split_ids)

    def __getstate__(self) -> dict:
        return {**vars(self), "_library": None, "_cache": None}

    def require_id(self, token_id: int) -> None:
        if not 0 <= token_id <= np.iinfo(self.dtype).max:
            raise ValueError(
                f"{token_id} does not fit the {8 * self.dtype.itemsize}-bit ids of {self.version}"
            )

    def encode(
        self, text: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids as a ragged array, appending ``end_id`` to each text if given. Nulls count as empty."""
        texts = TextBuffer.of(text)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[texts.offsets] = True
        if self.cuts_at_words:
            is_boundary[_find_word_ends(texts.data)] = True
        pieces = TextBuffer(texts.data, np.flatnonzero(is_boundary))
        ids, counts = self._encode_cached(pieces)
        offsets = counts_to_offsets(counts)[
            np.searchsorted(pieces.offsets, texts.offsets)
        ]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_cached(self, pieces: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        self._library = self._library or _BatchTokenizer(self._definition)
        if self._cache is None or self._cache.used > _CACHE_IDS:
            self._cache = _PieceCache(self.dtype)
        cache = self._cache
        starts = pieces.offsets[:-1]
        lengths = np.diff(pieces.offsets)
        head = pieces.load(starts, lengths)
        tail = pieces.load(starts + 8, lengths - 8) << 8 | np.minimum(
            lengths, 255
        ).view(np.uint64)
        slots = (mix64(head + tail * GOLDEN_RATIO_64) % _CACHE_SLOTS).view(np.int64)
        entries = cache.entries.take(slots)

        misses = np.flatnonzero((entries["head"] != head) | (entries["tail"] != tail))
        uncached = pieces.to_arrow(pa.binary()).take(misses).dictionary_encode()
        (ids, id_starts, counts), indices = (
            self._library.encode_each(uncached.dictionary),
            uncached.indices.to_numpy(),
        )
        fields = [
            head[misses],
            tail[misses],
            cache.append(ids) + id_starts[indices],
            counts[indices],
        ]
        entries[misses] = np.rec.fromarrays(fields, dtype=entries.dtype)
        cacheable = misses[lengths[misses] <= _MAX_CACHED_PIECE_BYTES]
        cache.entries[slots[cacheable]] = entries[cacheable]
        return (
            cache.ids[concat_ranges(entries["first"], entries["count"])],
            entries["count"],
        )
