"""A hash table with batched lookups, used by the locality-sensitive hashing (LSH) searches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from kithgraph.functions.arrays import matches

_SLOTS_PER_KEY = 8


class KeyTable:
    """A multimap from unsigned integer ``keys`` to ``values``.

    Most lookups miss, so a bitmap indexed by the keys' low bits pre-filters them before the sorted keys are searched.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self._keys = keys[order]
        self._values = values[order]
        self._mask = 2 ** (_SLOTS_PER_KEY * len(keys)).bit_length() - 1
        self._is_occupied = np.zeros(self._mask + 1, bool)
        self._is_occupied[keys & self._mask] = True

    def probe(self, query_keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matches as indices into ``query_keys`` and the values stored under those keys."""
        candidates = np.flatnonzero(
            self._is_occupied[(query_keys & self._mask).astype(np.intp)]
        )
        for query_indices, match_indices in matches(self._keys, query_keys[candidates]):
            yield candidates[query_indices], self._values[match_indices]
