"""Plan how to pack sequences into context windows using only the histogram of sequence lengths.

All combinations of a few lengths that fill a window exactly are enumerated, and non-negative least squares finds the
repeat counts that best match the histogram (Krell, Kosec, Perez and Fitzgibbon, "Efficient sequence packing without
cross-contamination"). The counts are rounded, and the remaining pieces are packed greedily.

A histogram is an array of counts indexed by length, from 0 to the capacity. A pattern is a zero-padded row of lengths.
Time and memory depend on the capacity and the packing depth, not on the counts.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from kithgraph.functions.arrays import counts_to_offsets, owners, concat_ranges

# At depth 3, there are 350,000 patterns for 2,048 tokens and 5.6 million for 8,192 tokens.
_MAX_PATTERNS = 2**23
_MAX_WORKING_SET_UPDATES = 60
_STEPS_PER_UPDATE = 200
# The solver stops once no pattern's gain exceeds this. A gain sums residuals, each relative to its length's count.
_CONVERGENCE_TOLERANCE = 1e-3


class PackingStrategy(NamedTuple):
    """A pattern applied to ``repeats`` windows, each holding one piece per entry of ``lengths``."""

    lengths: list[int]
    repeats: int


def enumerate_exact_patterns(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Return all patterns of at most ``depth`` observed lengths that fill a window exactly, each longest first."""
    lengths = np.union1d(0, np.flatnonzero(histogram)).astype(np.int32)
    patterns = np.empty((1, 0), np.int32)
    free_space = last_length = np.array([len(histogram) - 1], np.int32)
    for slots_left in range(depth, 0, -1):
        starts = np.searchsorted(lengths, -(-free_space // slots_left))
        counts = np.maximum(
            np.searchsorted(lengths, np.minimum(free_space, last_length), "right")
            - starts,
            0,
        )
        if counts.sum() > _MAX_PATTERNS:
            raise ValueError(
                f"{depth} pieces fill {len(histogram) - 1} tokens in too many ways; lower the depth"
            )
        parent_rows = owners(counts_to_offsets(counts))
        last_length = lengths[concat_ranges(starts, counts)]
        patterns = np.column_stack([patterns[parent_rows], last_length])
        free_space = free_space[parent_rows] - last_length
    return patterns


def count_pieces_used(
    patterns: np.ndarray, repeats: np.ndarray, size: int
) -> np.ndarray:
    """Return a histogram, with ``size`` bins, of the pieces consumed by repeating each pattern."""
    used = np.bincount(patterns.ravel(), np.repeat(repeats, patterns.shape[1]), size)
    used[0] = 0
    return used


def _compute_pattern_gains(patterns: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    return sum(residuals.take(lengths) for lengths in patterns.T)


def _run_projected_gradient(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent. Each count's step size is the inverse of its Hessian row sum."""
    step_sizes = 1 / _compute_pattern_gains(
        patterns,
        weights * count_pieces_used(patterns, np.ones(len(patterns)), len(histogram)),
    )
    lookahead = repeats
    for step in range(_STEPS_PER_UPDATE):
        residuals = weights * (
            histogram - count_pieces_used(patterns, lookahead, len(histogram))
        )
        previous = repeats
        repeats = np.maximum(
            lookahead + step_sizes * _compute_pattern_gains(patterns, residuals), 0
        )
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats


def solve_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Find the non-negative counts that minimise the sum over lengths of ``(used - available)**2 / available``.

    Uses a working-set method. Each update removes unused patterns and, for every length, adds the pattern with the
    steepest gradient. This keeps the solution sparse, at a few patterns per length, so the rounding error stays
    small.
    """
    weights = 1 / np.maximum(histogram, 1)
    working_set = np.empty(0, np.int64)
    repeats = np.zeros(len(patterns))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_WORKING_SET_UPDATES):
        gains = _compute_pattern_gains(
            patterns,
            weights
            * (
                histogram
                - count_pieces_used(
                    patterns[working_set], repeats[working_set], len(weights)
                )
            ),
        )
        candidates = np.flatnonzero(gains > _CONVERGENCE_TOLERANCE)
        if not len(candidates):
            break
        # Add jitter, or every length would be paired with the same few lengths.
        ranked = candidates[
            np.argsort(gains[candidates] * rng.uniform(0.5, 1, len(candidates)))
        ]
        best_ranks = np.full(len(histogram), -1)
        np.maximum.at(
            best_ranks,
            patterns[ranked].ravel(),
            np.repeat(np.arange(len(ranked)), patterns.shape[1]),
        )
        working_set = np.union1d(working_set, ranked[best_ranks[best_ranks >= 0]])
        repeats[working_set] = _run_projected_gradient(
            patterns[working_set].astype(np.intp),
            repeats[working_set],
            histogram,
            weights,
        )
        working_set = working_set[repeats[working_set] > 0]
    return repeats


def _round_pattern_counts(
    patterns: np.ndarray, repeats: np.ndarray, remaining: np.ndarray
) -> Iterator[PackingStrategy]:
    """Round the counts to integers without exceeding ``remaining``, which is decremented in place.

    Counts that use more pieces of a length than are available are scaled down. All counts are rounded down, then
    rounded up while pieces remain, largest fractional part first.
    """
    patterns, repeats = patterns[repeats > 0], repeats[repeats > 0]
    used = count_pieces_used(patterns, repeats, len(remaining))
    repeats = repeats * np.divide(
        remaining, used, out=np.ones(len(remaining)), where=used > remaining
    )[patterns].min(axis=1)
    requirements = [Counter(filter(None, lengths)) for lengths in patterns.tolist()]
    rounded = [0] * len(patterns)
    for target in (np.floor(repeats), np.ceil(repeats)):
        for row in np.argsort(-(repeats % 1), kind="stable"):
            rounded[row] += _consume_pieces(
                requirements[row], int(target[row]) - rounded[row], remaining
            )
    return (
        PackingStrategy(list(required.elements()), count)
        for required, count in zip(requirements, rounded)
        if count
    )


def _consume_pieces(required: Counter, max_repeats: int, remaining: np.ndarray) -> int:
    """Deduct the pieces for up to ``max_repeats`` windows from ``remaining`` and return the number filled."""
    repeats = min(
        max_repeats,
        *(int(remaining[length]) // count for length, count in required.items()),
    )
    for length, count in required.items():
        remaining[length] -= repeats * count
    return repeats


def _pack_greedily(remaining: np.ndarray) -> Iterator[PackingStrategy]:
    """Pack all ``remaining`` pieces, taking the longest that fit and repeating each pattern as often as possible."""
    while lengths := np.flatnonzero(remaining).tolist():
        required = Counter()
        free_space = len(remaining) - 1
        upper_bound = len(lengths)
        while upper_bound := bisect_right(lengths, free_space, hi=upper_bound):
            length = lengths[upper_bound := upper_bound - 1]
            required[length] = min(free_space // length, int(remaining[length]))
            free_space -= required[length] * length
        yield PackingStrategy(
            list(required.elements()),
            _consume_pieces(required, int(remaining.max()), remaining),
        )


def plan_packing_strategies(
    histogram: np.ndarray, depth: int
) -> tuple[list[PackingStrategy], list[PackingStrategy]]:
    """Return the exact-fit least-squares strategies and the greedy ones. Together they cover every piece once."""
    patterns = enumerate_exact_patterns(histogram, depth)
    remaining = histogram.copy()
    exact_strategies = list(
        _round_pattern_counts(
            patterns, solve_pattern_counts(patterns, histogram), remaining
        )
    )
    return exact_strategies, list(_pack_greedily(remaining))
