"""Binary codes for unit vectors using iterative quantisation (ITQ), with multi-index Hamming search.

ITQ learns a rotation that moves centred vectors as close as possible to the vertices of the hypercube, which balances
the bits (Gong and Lazebnik, "Iterative quantization"). Each code is split into substrings, one per hash table, and two
codes are a candidate pair if any substring differs in at most one bit (Norouzi, Punjani and Fleet, "Fast search in
Hamming space with multi-index hashing"). Once all bits are used, they are permuted and split again for further tables.

Pairs closer to the centre differ in more bits, so the number of tables is computed per vector from its distance to the
centre. This makes recall independent of the training sample, and only vectors near the centre need extra tables.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np

from kithgraph.llm.key_table import KeyTable

WORD_BITS = 64
CODE_BITS = 8 * WORD_BITS

IndexPairs = tuple[np.ndarray, np.ndarray]

_DISTANCES = np.arange(CODE_BITS + 1)
_ITERATIONS = 25
# The centre's norm is capped so that at most this fraction of hyperplanes separates a pair at the threshold.
_MAX_FLIP_RATE = 0.25
_MAX_CENTRE_NORM = 0.6
_SUBSTRING_BITS = range(8, 25, 2)
# Cost of reranking a pair and of building a table, relative to one probe.
_PAIR_COST = 25
_TABLE_COST = 10_000
# Number of tables to deduplicate against before reranking. These already retrieve nearly all very close pairs.
_EARLY_TABLES = 2


def learn_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the ITQ rotation by alternating between sign quantisation and an orthogonal Procrustes step."""
    rotation = np.linalg.qr(rng.standard_normal((WORD_BITS, WORD_BITS)))[0][
        : projected.shape[1]
    ]
    for _ in range(_ITERATIONS if len(projected) else 0):
        # Regularise towards the previous rotation to stabilise directions that a small sample leaves undetermined.
        cross_covariance = projected.T @ np.sign(projected @ rotation) + 1e-6 * rotation
        u, _, vt = np.linalg.svd(cross_covariance, full_matrices=False)
        rotation = u @ vt
    return rotation


@dataclass(frozen=True)
class BinaryCodes:
    """Codes indexed as ``bits[i, row]``. ``flips`` bounds each row's expected Hamming distance to a match."""

    bits: np.ndarray
    flips: np.ndarray


@dataclass(frozen=True)
class BinaryCodeModel:
    """Hyperplanes through a centre, one per bit, for finding unit vector pairs at cosine similarity ``threshold``."""

    centre: np.ndarray
    planes: np.ndarray
    threshold: float

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, threshold: float) -> BinaryCodeModel:
        """Learn one rotation per code word from a sample, which may be empty.

        Vectors with more dimensions than a word has bits are projected onto a random subspace for each word. Using the
        principal subspace (PCA) would discard directions that are missing from the sample.
        """
        rng = np.random.default_rng(0)
        dim = unit_vectors.shape[1]
        margin = math.sqrt((1 - threshold) / 2) / math.sin(math.pi * _MAX_FLIP_RATE / 2)
        centre, max_norm = unit_vectors.sum(axis=0) / max(
            len(unit_vectors), 1
        ), np.clip(1 - margin, 1e-9, _MAX_CENTRE_NORM)
        centre *= max_norm / max(max_norm, np.linalg.norm(centre))
        bases = (
            np.linalg.qr(rng.standard_normal((dim, WORD_BITS)))[0]
            for _ in range(CODE_BITS // WORD_BITS)
        )
        planes = [
            basis @ learn_rotation((unit_vectors - centre) @ basis, rng)
            for basis in bases
        ]
        return cls(centre, np.hstack(planes), threshold)

    def encode(self, unit_vectors: np.ndarray) -> BinaryCodes:
        """Encode vectors. If their dimension differs from the sample's, encode them in full with random rotations."""
        if unit_vectors.shape[1] != len(self.centre):
            return BinaryCodeModel.fit(unit_vectors[:0], self.threshold).encode(
                unit_vectors
            )
        centred = unit_vectors - self.centre
        max_dist_sq = 2 - 2 * self.threshold
        # The match at the widest angle lies where a line from the centre is tangent to the ball of all matches, or at
        # the minimum radius a unit vector can have. Matches further from the centre are covered by their own bounds.
        radius = np.linalg.norm(centred, axis=1)
        match_radius = np.sqrt(
            np.maximum(radius**2 - max_dist_sq, (1 - np.linalg.norm(self.centre)) ** 2)
        )
        angles = np.arccos(
            np.clip(
                (radius**2 + match_radius**2 - max_dist_sq)
                / (2 * radius * match_radius),
                -1,
                1,
            )
        )
        return BinaryCodes(
            self.planes.T @ centred.T > 0,
            np.ceil(angles / math.pi * CODE_BITS).astype(int),
        )


def _hamming_distance_pmf(flips: int) -> np.ndarray:
    """Return the binomial PMF of the Hamming distance between two codes that differ in ``flips`` bits on average."""
    coefficients = np.append(1, np.cumprod(_DISTANCES[:0:-1] / _DISTANCES[1:]))
    flip_rate = flips / CODE_BITS
    return (
        coefficients
        * flip_rate**_DISTANCES
        * (1 - flip_rate) ** (CODE_BITS - _DISTANCES)
    )


@dataclass(frozen=True)
class SubstringPlan:
    """A split of codes into substrings of ``bits`` bits, matched within ``radius``, with a target ``miss_rate``."""

    bits: int
    radius: Literal[0, 1]
    miss_rate: float

    def match_chances(self) -> np.ndarray:
        """Return the probability that two codes match in a given substring, indexed by their Hamming distance."""
        draws = np.arange(self.bits)
        p_equal = np.cumprod(
            np.maximum(1 - _DISTANCES[:, None] / (CODE_BITS - draws), 0), axis=1
        )
        return p_equal[:, -1] + self.radius * self.bits * p_equal[
            :, -2
        ] * _DISTANCES / (CODE_BITS - draws[-1])

    def count_for(self, flips: int) -> int:
        pmf = _hamming_distance_pmf(flips)
        p_miss = 1 - self.match_chances()
        return bisect_left(
            range(2**24), True, key=lambda count: pmf @ p_miss**count <= self.miss_rate
        )

    def needed(self, codes: BinaryCodes) -> np.ndarray:
        """Return the number of substrings each row needs to meet the target miss rate."""
        unique_flips, inverse = np.unique(codes.flips, return_inverse=True)
        return np.array([self.count_for(flips) for flips in unique_flips.tolist()])[
            inverse
        ]

    def substring(self, codes: BinaryCodes, table_index: int) -> np.ndarray:
        seed, slot = divmod(table_index, CODE_BITS // self.bits)
        bit_indices = np.random.default_rng([self.radius, seed]).permutation(CODE_BITS)[
            slot * self.bits :
        ][: self.bits]
        return sum(
            codes.bits[bit] * np.uint32(1 << shift)
            for shift, bit in enumerate(bit_indices)
        )

    def unmatched(
        self, pairs: IndexPairs, substrings: Sequence[np.ndarray]
    ) -> IndexPairs:
        """Return the pairs that do not match in any of the given substrings."""
        left, right = pairs
        for substring in substrings if len(left) else ():
            is_unmatched = (
                np.bitwise_count(substring[left] ^ substring[right]) > self.radius
            )
            left = left[is_unmatched]
            right = right[is_unmatched]
        return left, right


def _choose_substring_plan(
    codes: BinaryCodes, probes: np.ndarray, indexed: np.ndarray, miss_rate: float
) -> SubstringPlan:
    """Choose the substring length with the lowest cost, estimating the collision rate from random pairs.

    Longer substrings produce fewer false positives but require more tables.
    """
    left, right = (
        np.random.default_rng(side).choice(rows, 512)
        for side, rows in enumerate((probes, indexed))
    )
    distances = (codes.bits[:, left] != codes.bits[:, right]).sum(axis=0)
    flips = math.ceil(codes.flips.mean())

    def estimate_cost(plan: SubstringPlan) -> float:
        collision_rate = np.mean(plan.match_chances()[distances] * (left != right))
        cost_per_probe = plan.bits + 1 + _PAIR_COST * collision_rate * len(indexed) / 2
        return plan.count_for(flips) * (_TABLE_COST + len(probes) * cost_per_probe)

    return min(
        (SubstringPlan(bits, 1, miss_rate) for bits in _SUBSTRING_BITS),
        key=estimate_cost,
    )


def _probe_substring_table(
    substring: np.ndarray, bits: int, probes: np.ndarray, indexed: np.ndarray
) -> Iterator[IndexPairs]:
    """Yield pairs where the indexed row has the probe's key with one bit cleared, or the same key and a later index."""
    # Lookups are several times faster when the keys are in ascending order.
    probes = probes[np.argsort(substring[probes])]
    probe_keys = substring[probes]
    neighbour_keys = (
        probe_keys
        ^ np.array([0, *(1 << bit for bit in range(bits))], np.uint32)[:, None]
    )
    key_indices = np.flatnonzero(neighbour_keys <= probe_keys)
    for query_indices, right in KeyTable(substring[indexed], indexed).probe(
        neighbour_keys.ravel()[key_indices]
    ):
        left = probes[key_indices[query_indices] % len(probes)]
        is_ordered = (left < right) | (substring[left] != substring[right])
        yield left[is_ordered], right[is_ordered]


def search(
    codes: BinaryCodes,
    probes: np.ndarray,
    indexed: np.ndarray,
    miss_rate: float,
    rerank: Callable[[IndexPairs], IndexPairs],
) -> Iterator[IndexPairs]:
    """Yield batches of (probe row, indexed row) pairs that are retrieved by the tables and pass ``rerank``.

    Each pair is yielded once, regardless of how much the rest of the two codes differs. A pair is found in only one
    direction, so each row must probe the other, either in this call or in one with the sides swapped.
    """
    if not (len(probes) and len(indexed)):
        return
    # Sort the sides so that a search with the sides swapped chooses the same tables.
    plan = _choose_substring_plan(
        codes, *sorted((probes, indexed), key=np.min), miss_rate
    )
    previous = []
    table_counts = plan.needed(codes)
    for table_index in range(table_counts.max()):
        substring = plan.substring(codes, table_index)
        for pairs in _probe_substring_table(
            substring,
            plan.bits,
            *(rows[table_counts[rows] > table_index] for rows in (probes, indexed)),
        ):
            yield plan.unmatched(
                rerank(plan.unmatched(pairs, previous[:_EARLY_TABLES])),
                previous[_EARLY_TABLES:],
            )
        previous.append(substring)
