"""Find passages within a small word-level edit distance of indexed items, using CGK embedding and bit sampling.

At each step, a CGK random walk emits the word at its pointer, then advances the pointer based on a random bit derived
from that word and step. After an edit, the walks over two texts diverge and soon resynchronize, so a small edit
distance becomes a small Hamming distance (Chakraborty, Goldenberg and Koucky, "Streaming algorithms for embedding and
computing edit distance in the low distance regime"). Sampling a few steps of a walk then gives an LSH key
(Zhang and Zhang, "EmbedJoin"). Windows of an item's length that share a key with it are verified exactly.

A match with deletions aligns with a window that starts before it or ends after it. Windows therefore extend past both
ends of a text, where they are padded.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Hashable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from kithgraph.functions.arrays import (
    GOLDEN_RATIO_64,
    interval_mask,
    mix64,
    concat_ranges,
    run_offsets,
)
from kithgraph.llm.key_table import KeyTable
from kithgraph.llm.texts import WordSpans

_STEPS_PER_KEY = 4
_MIN_KEYS_PER_WALK = 8
_WALKS_PER_ROUND = 4
# Trials per edit pattern when measuring a size band's recall. Fewer are used if they would exceed the word budget.
_CALIBRATION_TRIALS = 400
_CALIBRATION_WORDS = 2**20
_EMBEDDING_BATCH_SIZE = 2**20
# Pads positions outside the text and past the end of a window. Must be nonzero, as a walk never advances past a 0.
_PADDING = np.uint64(GOLDEN_RATIO_64)

_ASCII_PUNCTUATION = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)
# The Latin-1, general and CJK punctuation blocks.
_OTHER_PUNCTUATION = re.compile("[\x80-\xbf\u2000-\u206f\u3000-\u303f]")
# Scripts written without spaces between words: Thai, Lao, Tibetan, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    "([\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])"
)


def tokenize_normalized(texts: pa.Array) -> WordSpans:
    """Tokenize texts after NFKC normalization, case folding and punctuation removal. Unspaced scripts split by char."""

    def normalize(raw: bytes) -> bytes:
        if not raw.isascii():
            casefolded = unicodedata.normalize(
                "NFKC", raw.decode(errors="replace")
            ).casefold()
            raw = " ".join(
                _UNSPACED_SCRIPT_PATTERN.split(_OTHER_PUNCTUATION.sub(" ", casefolded))
            ).encode()
        return raw.lower().translate(_ASCII_PUNCTUATION)

    return WordSpans.of(
        pa.array(
            map(normalize, texts.cast(pa.large_binary()).fill_null(b"").to_pylist()),
            pa.large_binary(),
        )
    )


def substring_edit_distance(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text`` (Myers's bit-parallel method)."""
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) >> 1
    vert_pos, vert_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        min_distance = min(min_distance, distance)
    return min_distance


def size_band(size: int) -> int:
    """Round ``size`` up to three significant bits. Items in the same band use the same number of walks."""
    step = 1 << max(0, size.bit_length() - 3)
    return -(-size // step) * step


def allowed_edits(size: int, max_edit_ratio: float) -> int:
    return math.floor(max_edit_ratio * size + 1e-9)


class RandomWalks:
    """CGK random walks over windows of ``size`` word hashes, along with the steps sampled for each LSH key."""

    def __init__(self, size: int, seeds: range):
        rngs = [np.random.default_rng(seed) for seed in seeds]
        self._size = size
        # A walk advances every other step on average, so it takes 2 * size steps to cover its window. The longer the
        # walk, the cheaper an extra key is relative to an extra walk.
        step_count = 2 * size
        key_count = max(_MIN_KEYS_PER_WALK, size_band(size) // 4)
        self._sampled = np.stack(
            [rng.random((key_count, _STEPS_PER_KEY)) * step_count for rng in rngs]
        ).astype(int)
        self._coins = np.column_stack(
            [rng.integers(2**64, size=step_count, dtype=np.uint64) | 1 for rng in rngs]
        )
        self._weights = (
            mix64(np.arange(1, self._sampled.size + 1, dtype=np.uint64)).reshape(
                self._sampled.shape
            )
            | 1
        )
        self.windows_at_once = max(
            1, _EMBEDDING_BATCH_SIZE // max(self._coins.size, self._sampled.size)
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings as an array of word hashes with shape ``(steps, walks, windows)``."""
        padded = np.pad(
            windows, ((0, 0), (0, self._size)), constant_values=_PADDING
        ).ravel()
        pointers = np.tile(
            np.arange(0, len(padded), 2 * self._size), (self._coins.shape[1], 1)
        )
        embedded = np.empty((len(self._coins), *pointers.shape), np.uint64)
        for step_output, multipliers in zip(embedded, self._coins[:, :, None]):
            padded.take(pointers, out=step_output, mode="clip")
            pointers += (step_output * multipliers).view(np.int64) < 0
        return embedded

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of LSH keys per window. Different walks and samples produce different keys."""
        walk_indices = np.arange(len(self._sampled))[:, None, None]
        key_batches = []
        for batch_start in range(0, len(windows), self.windows_at_once):
            sampled = self.embed(
                windows[batch_start : batch_start + self.windows_at_once]
            )[self._sampled, walk_indices]
            key_batches.append(
                (sampled * self._weights[..., None])
                .sum(axis=2)
                .reshape(-1, sampled.shape[-1])
                .T
            )
        return np.concatenate(key_batches)


def _generate_edited_copies(
    items: np.ndarray, edit_count: int, rng: np.random.Generator
) -> Iterator[Sequence[np.ndarray]]:
    """Yield copies of the items per edit pattern: scattered, prefix deletion, middle deletion and middle insertion."""
    size = items.shape[1]
    random_words = rng.integers(1, 2**64, (len(items), edit_count), np.uint64)
    middle = (size - edit_count) // 2

    def apply_random_edits(item: np.ndarray, new_words: np.ndarray) -> np.ndarray:
        positions = rng.choice(size, edit_count, replace=False)
        ops = rng.integers(3, size=edit_count)
        # Each word is followed by an empty slot for a new word. Op 0 deletes, 1 substitutes and 2 inserts.
        slots = np.column_stack([item, np.zeros_like(item)])
        slots[positions[ops < 2], 0], slots[positions[ops > 0], 1] = (
            0,
            new_words[ops > 0],
        )
        return slots[slots > 0]

    yield list(map(apply_random_edits, items, random_words))
    yield items[:, edit_count:]
    yield np.hstack([items[:, :middle], items[:, middle + edit_count :]])
    yield np.hstack([items[:, :middle], random_words, items[:, middle:]])


def walks_for_recall(band: int, max_edit_ratio: float, recall: float) -> int:
    """Estimate the number of walks needed to reach ``recall`` for every edit pattern at the maximum edit count.

    Only the two windows aligned with a copy's start and end are checked. A real search also tries all those in between.
    """
    rng = np.random.default_rng(band)
    sizes = [size for size in range(band // 2 + 1, band + 1) if size_band(size) == band]
    max_edits = max(
        -(-allowed_edits(size, max_edit_ratio) * band // size) for size in sizes
    )
    items = rng.integers(
        1,
        2**64,
        (min(_CALIBRATION_TRIALS, 1 + _CALIBRATION_WORDS // band), band),
        np.uint64,
    )
    padding = np.full(max_edits, _PADDING, np.uint64)
    required_walks = 0
    for copies in _generate_edited_copies(items, max_edits, rng):
        start_aligned = [np.append(copy, padding)[:band] for copy in copies]
        end_aligned = [np.append(padding, copy)[-band:] for copy in copies]
        missed = np.stack([items, start_aligned, end_aligned], axis=1)
        walk_count = 0
        while len(missed) > (1 - recall) * len(items):
            new_walks = RandomWalks(
                band, range(walk_count, walk_count + _WALKS_PER_ROUND)
            )
            keys = new_walks.keys(missed.reshape(-1, band)).reshape(len(missed), 3, -1)
            missed = missed[(keys[:, :1] != keys[:, 1:]).all(axis=(1, 2))]
            walk_count = walk_count + _WALKS_PER_ROUND
        required_walks = max(required_walks, walk_count)
    return required_walks


class _FixedLengthIndex:
    """LSH index of all items with the same word count. Keys are computed lazily on the first lookup."""

    def __init__(
        self,
        item_indices: np.ndarray,
        hashes: np.ndarray,
        max_edit_ratio: float,
        walk_count: int,
    ):
        self.size = hashes.shape[1]
        self.max_edits = allowed_edits(self.size, max_edit_ratio)
        self._numbers = item_indices.astype(np.int32)
        self._hashes = hashes
        self._walk_count = walk_count
        self._table = None

    def possible_starts(self, bigram_hits: np.ndarray, word_count: int) -> np.ndarray:
        """Return the possible match start positions, given the positions of the bigrams that occur in these items.

        Each edit breaks at most two bigrams, so a window with fewer than ``min_hits`` bigram hits cannot match.
        """
        min_hits = self.size - 1 - 2 * self.max_edits
        if min_hits < 1:
            return np.arange(word_count)
        earliest_starts = np.maximum(bigram_hits[min_hits - 1 :] - (self.size - 2), 0)
        feasible = np.flatnonzero(
            earliest_starts <= bigram_hits[: len(earliest_starts)]
        )
        return (
            np.flatnonzero(
                interval_mask(
                    earliest_starts[feasible], bigram_hits[feasible] + 1, word_count
                )
            )
            if len(feasible)
            else feasible
        )

    def candidates(
        self, hashes: np.ndarray, offsets: np.ndarray, starts: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the ``(text index, item index)`` pairs where the item shares an LSH key with a window of the text.

        ``offsets`` delimits the texts. Windows begin at ``starts``, and also up to ``max_edits`` words before any start
        that is the first word of its text.
        """
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        pairs = set()
        left_padded_texts = text_indices[starts == offsets[text_indices]]
        padded_starts = (
            offsets[left_padded_texts, None] - np.arange(1, self.max_edits + 1)
        ).ravel()
        starts = np.append(starts, padded_starts)
        text_indices = np.append(
            text_indices, np.repeat(left_padded_texts, self.max_edits)
        )
        walks = RandomWalks(self.size, range(self._walk_count))
        if self._table is None:
            keys = walks.keys(self._hashes)
            self._table = KeyTable(
                keys.ravel(), np.repeat(self._numbers, keys.shape[1])
            )
        for batch_start in range(0, len(starts), walks.windows_at_once):
            batch = slice(batch_start, batch_start + walks.windows_at_once)
            positions = starts[batch, None] + np.arange(self.size)
            batch_texts = text_indices[batch]
            in_bounds = (positions >= offsets[batch_texts, None]) & (
                positions < offsets[batch_texts + 1, None]
            )
            keys = walks.keys(
                np.where(in_bounds, hashes.take(positions, mode="clip"), _PADDING)
            )
            for query_indices, item_indices in self._table.probe(keys.ravel()):
                pairs.update(
                    zip(
                        batch_texts[query_indices // keys.shape[1]].tolist(),
                        item_indices.tolist(),
                    )
                )
        return pairs


class ItemIndex:
    """Index of items for fuzzy substring search. An item matches if at most ``max_edit_ratio`` of its words are edited.

    ``walk_counts`` maps the :func:`size_band` of every item to the result of :func:`walks_for_recall`.
    """

    def __init__(
        self, items: pa.Array, max_edit_ratio: float, walk_counts: Mapping[int, int]
    ):
        self._items = tokenize_normalized(items)
        hashes = self._items.hashes()
        sizes = np.diff(self._items.offsets)
        self._by_size = []
        for size in np.unique(sizes[sizes > 0]).tolist():
            item_indices = np.flatnonzero(sizes == size)
            item_hashes = hashes[
                concat_ranges(self._items.offsets[item_indices], sizes[item_indices])
            ].reshape(-1, size)
            self._by_size.append(
                _FixedLengthIndex(
                    item_indices,
                    item_hashes,
                    max_edit_ratio,
                    walk_counts[size_band(size)],
                )
            )

        # Map each bigram hash to a bitmask of the sizes (modulo 64) of the items that contain it.
        self._pair_bits = max(16, (2 * len(hashes)).bit_length())
        self._pair_sizes = np.zeros(2**self._pair_bits, np.uint64)
        size_bits = np.uint64(1) << np.repeat(sizes % 64, sizes).astype(np.uint64)
        np.bitwise_or.at(self._pair_sizes, self._pair_slots(hashes), size_bits[:-1])

    def search(self, texts: pa.Array) -> list[dict[int, int]]:
        """Return one dict per text, mapping the index of each matching item to its exact edit distance."""
        words = tokenize_normalized(texts)
        matches = [{} for _ in range(len(texts))]
        hashes = words.hashes()
        size_masks = self._pair_sizes.take(self._pair_slots(hashes))
        bigram_hits = np.flatnonzero(size_masks)
        size_masks, bits = size_masks[bigram_hits], {
            subindex.size % 64 for subindex in self._by_size
        }
        hits_by_bit = {bit: bigram_hits[size_masks & (1 << bit) > 0] for bit in bits}
        for subindex in self._by_size:
            starts = subindex.possible_starts(
                hits_by_bit[subindex.size % 64], len(words)
            )
            for text_idx, item_idx in (
                subindex.candidates(hashes, words.offsets, starts)
                if len(starts)
                else ()
            ):
                text_starts = starts[
                    slice(
                        *np.searchsorted(starts, words.offsets[text_idx : text_idx + 2])
                    )
                ]
                distance = self._distance(
                    item_idx,
                    words,
                    text_starts,
                    words.offsets[text_idx + 1],
                    subindex.size + subindex.max_edits,
                )
                if distance <= subindex.max_edits:
                    matches[text_idx][item_idx] = distance
        return matches

    def _pair_slots(self, hashes: np.ndarray) -> np.ndarray:
        return (
            hashes[:-1] * GOLDEN_RATIO_64 + hashes[1:] >> 64 - self._pair_bits
        ).view(np.int64)

    def _distance(
        self,
        item_idx: int,
        words: WordSpans,
        starts: np.ndarray,
        text_stop: int,
        max_match_len: int,
    ) -> int:
        """Return the item's minimum edit distance to a text, over all runs of consecutive candidate start positions."""
        item_words = self._items.spelled(*self._items.offsets[item_idx : item_idx + 2])
        runs = run_offsets(starts - np.arange(len(starts)))
        spans = zip(
            starts[runs[:-1]],
            np.minimum(starts[runs[1:] - 1] + max_match_len, text_stop),
        )
        return min(
            substring_edit_distance(item_words, words.spelled(start, stop))
            for start, stop in spans
        )
