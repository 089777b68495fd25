"""The per-task stage of a set-similarity join, based on prefix filtering.

The elements of every set are sorted in one global order, rarest first. Two sets with enough overlap must then share a
prefix element, and the position of their first common element gives an upper bound on their overlap (Xiao, Wang, Lin
and Yu, "Efficient similarity joins for near duplicate detection").
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from kithgraph.functions.arrays import (
    columns,
    matches,
    counts_to_offsets,
    owners,
    flatten_list_column,
    concat_ranges,
    row_sums,
)
from kithgraph.llm.linking import UnionFind
from kithgraph.llm.texts import unpacked

# The suffix filter splits both suffixes at the same pivot elements into this many parts.
_SUFFIX_PARTS = 4


def prefix_length(size: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the prefix length that guarantees a set's prefix shares an element with every similar set."""
    return size + -size * threshold.numerator // threshold.denominator + 1


def can_reach_threshold(overlap, size, other_size, threshold: Fraction):
    """Check whether this overlap and these set sizes meet the Jaccard threshold. Accepts arrays or Spark columns."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= (size + other_size) * threshold.numerator
    )


class SetTile:
    """A tile of sets, each with its ``size``, sorted ``shared`` elements and the ``positions`` of its join keys there.

    Elements unique to one set would sort first and can never match, so they are omitted from ``shared``.
    """

    def __init__(self, tile: pa.Table, threshold: Fraction):
        self._threshold = threshold
        self._sizes, self._labels, self._probes, is_indexed = columns(
            tile, "size", "label", "probes", "indexed"
        )
        self._set_ids, self._probes_elsewhere = columns(tile, "set_id", "is_prober")
        elements, self._offsets = unpacked(tile["shared"], np.uint64)
        distinct_elements, self._elements = np.unique(elements, return_inverse=True)
        self._marks = np.zeros(len(distinct_elements), bool)
        # These (set, element) keys are sorted across the tile, so one binary search locates an element in many sets.
        self._by_set = owners(self._offsets) * len(distinct_elements) + self._elements

        positions, self._join_offsets = flatten_list_column(tile["positions"])
        set_idx = owners(self._join_offsets)
        self._join_places = self._offsets[set_idx] + positions.to_numpy()
        postings = np.flatnonzero(is_indexed[set_idx])
        postings = postings[np.argsort(self._elements[self._join_places[postings]])]
        self._posted_sets, self._posted_places = (
            set_idx[postings],
            self._join_places[postings],
        )
        self._posted_elements = self._elements[self._posted_places]

    def links(self) -> pa.Table:
        """Return ``(node, parent)`` links between labels that connect each probe set to its similar indexed sets."""
        labels, label_idx = np.unique(self._labels, return_inverse=True)
        union_find = UnionFind(len(labels))
        for probe in np.flatnonzero(self._probes):
            is_disconnected = (
                union_find.roots[label_idx] != union_find.roots[label_idx[probe]]
            )
            similar = self.similar_to(probe, self._is_open_to(probe) & is_disconnected)
            union_find.link(np.full(len(similar), label_idx[probe]), label_idx[similar])
        return pa.table({"node": labels, "parent": labels[union_find.roots]}).filter(
            labels != labels[union_find.roots]
        )

    def counted_links(self, copy_counts: np.ndarray) -> pa.Table:
        """Like :meth:`links`, with one row per linked ``set_id``. ``partners`` sums its similar sets' copy counts."""
        union_find = UnionFind(len(copy_counts))
        partner_counts = np.zeros(len(copy_counts), np.int64)
        for probe in np.flatnonzero(self._probes):
            similar = self.similar_to(probe, self._is_open_to(probe))
            union_find.link(np.full(len(similar), probe), similar)
            partner_counts[probe] += copy_counts[similar].sum()
            partner_counts[similar] += copy_counts[probe]
        links = {"node": self._labels, "parent": self._labels[union_find.roots]}
        return pa.table(
            {**links, "set_id": self._set_ids, "partners": partner_counts}
        ).filter(partner_counts > 0)

    def _is_open_to(self, probe: int) -> np.ndarray:
        """Return a mask of eligible sets. Two probe sets pair up twice, so only the smaller id probes the larger."""
        return ~self._probes_elsewhere | (self._set_ids > self._set_ids[probe])

    def similar_to(self, probe: int, is_eligible: np.ndarray) -> np.ndarray:
        """Return the eligible sets similar to the probe whose first element in common with it is a join key here."""
        probe_size = self._sizes[probe]
        probe_end = self._offsets[probe + 1]

        def meets_threshold(
            overlap: np.ndarray, candidates: np.ndarray | slice
        ) -> np.ndarray:
            return can_reach_threshold(
                overlap, probe_size, self._sizes[candidates], self._threshold
            )

        passes_length = meets_threshold(
            np.minimum(probe_size, self._sizes), slice(None)
        )
        candidates, probe_pos, candidate_pos = self._first_meetings(
            probe, is_eligible & passes_length
        )
        passes_position = meets_threshold(
            np.minimum(
                probe_end - probe_pos, self._offsets[candidates + 1] - candidate_pos
            ),
            candidates,
        )
        candidates, probe_pos, candidate_pos = (
            candidates[passes_position],
            probe_pos[passes_position],
            candidate_pos[passes_position],
        )
        if not len(candidates):
            return candidates
        passes_suffix = meets_threshold(
            self._suffix_bound(probe_pos, probe_end, candidates), candidates
        )
        candidates, candidate_pos = (
            candidates[passes_suffix],
            candidate_pos[passes_suffix],
        )

        probe_elements = self._elements[self._offsets[probe] : probe_end]
        self._marks[probe_elements] = True
        is_first_match = self._marked(self._offsets[candidates], candidate_pos) == 0
        candidates, candidate_pos = (
            candidates[is_first_match],
            candidate_pos[is_first_match],
        )
        overlaps = self._marked(candidate_pos, self._offsets[candidates + 1])
        self._marks[probe_elements] = False
        return candidates[meets_threshold(overlaps, candidates)]

    def _first_meetings(
        self, probe: int, is_eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the eligible sets that share a join key with the probe, and the first match's position in both."""
        join_key_pos = self._join_places[
            self._join_offsets[probe] : self._join_offsets[probe + 1]
        ]
        probe_pos, candidate_pos = np.full((2, len(is_eligible)), len(self._elements))
        for key_idx, posting_idx in matches(
            self._posted_elements, self._elements[join_key_pos]
        ):
            np.minimum.at(
                probe_pos, self._posted_sets[posting_idx], join_key_pos[key_idx]
            )
            np.minimum.at(
                candidate_pos,
                self._posted_sets[posting_idx],
                self._posted_places[posting_idx],
            )
        candidates = np.flatnonzero(is_eligible & (candidate_pos < len(self._elements)))
        return candidates, probe_pos[candidates], candidate_pos[candidates]

    def _suffix_bound(
        self, probe_pos: np.ndarray, probe_end: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on suffix overlap: parts covering the same range overlap by at most the smaller one."""
        probe_splits = (
            probe_pos[:, None]
            + (probe_end - probe_pos)[:, None]
            * np.arange(_SUFFIX_PARTS)
            // _SUFFIX_PARTS
        )
        candidate_splits = np.searchsorted(
            self._by_set,
            candidates[:, None] * len(self._marks) + self._elements[probe_splits],
        )
        probe_part_sizes = np.diff(probe_splits, append=probe_end)
        candidate_part_sizes = np.diff(
            candidate_splits, append=self._offsets[candidates + 1, None]
        )
        return np.minimum(probe_part_sizes, candidate_part_sizes).sum(axis=1)

    def _marked(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return row_sums(
            self._marks[self._elements[concat_ranges(starts, stops - starts)]],
            counts_to_offsets(stops - starts),
        )
