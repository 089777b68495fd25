"""Matrix-free computation of the top singular values and right singular vectors of a tall matrix.

Golub-Kahan-Lanczos bidiagonalisation alternates ``alpha u = X v - beta u`` and ``beta v = X^T u - alpha v``, and the
singular values of the small bidiagonal matrix of those coefficients converge to the leading ones of X (Golub and Kahan,
"Calculating the singular values and pseudo-inverse of a matrix"). Every new u and v is reorthogonalised against all
earlier ones, since rounding error would otherwise reintroduce converged directions.

Each u has one entry per row of X, but equals ``X w`` for a w with one per column, so only w is stored. Both products in
a step then take one pass over the rows, and the inner products with all earlier u follow from it as ``w^T X^T u``.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

# Given w, returns ``X^T u`` and ``u^T u``, where ``u = X w``.
MatVecFn = Callable[[np.ndarray], tuple[np.ndarray, float]]

# Fraction of the total sum of squares below which a direction is indistinguishable from rounding error.
ZERO_TOLERANCE = 1e-11

# As in damped least squares, a multiple of the identity is stacked under X. This shifts every squared singular value
# by this amount without changing the singular vectors, and keeps w bounded when X is rank-deficient.
_DAMPING = 2.0**-24
_MACHINE_EPSILON = np.finfo(float).eps


def _orthogonalise(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector


class Bidiagonalisation:
    """A Lanczos iteration from one start vector, restricted to the orthogonal complement of ``converged_vectors``."""

    def __init__(
        self, matvec: MatVecFn, start: np.ndarray, converged_vectors: np.ndarray
    ):
        self._products = matvec
        self._right = converged_vectors
        self._rest = _orthogonalise(start, converged_vectors)
        self._left = self._left_images = converged_vectors[:0]
        self._alphas, self._betas = [], []

    @property
    def unexplored(self) -> int:
        """The number of dimensions not yet spanned by the right basis."""
        return self._right.shape[1] - len(self._right)

    def step(self) -> None:
        right = self._rest / np.linalg.norm(self._rest)
        left = right - self._betas[-1] * self._left[-1] if self._betas else right
        product, squared_norm = self._products(left)
        product = product + _DAMPING * left
        squared_norm = squared_norm + _DAMPING * left @ left

        projections = self._left @ product
        alpha = math.sqrt(squared_norm - projections @ projections)
        self._left = np.vstack([self._left, (left - projections @ self._left) / alpha])
        self._left_images = np.vstack(
            [self._left_images, (product - projections @ self._left_images) / alpha]
        )

        self._right = np.vstack([self._right, right])
        self._rest = _orthogonalise(self._left_images[-1] - alpha * right, self._right)
        self._alphas.append(alpha)
        self._betas.append(np.linalg.norm(self._rest) if self.unexplored else 0.0)

    def estimates(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the estimated squared singular values (descending), their vectors as rows, and the residual norms."""
        left, values, right = np.linalg.svd(
            np.diag(self._alphas) + np.diag(self._betas[:-1], 1)
        )
        return (
            values**2 - _DAMPING,
            right @ self._right[-len(values) :],
            values * self._betas[-1] * np.abs(left[-1]),
        )


def _top_k_threshold(squared_values: np.ndarray, k: int) -> float:
    """Return the cutoff for the ``k`` largest values, with ``ZERO_TOLERANCE`` as a lower bound."""
    return max(
        ZERO_TOLERANCE, np.sort(squared_values)[-k] if len(squared_values) >= k else 0
    )


def _iterate_until_converged(
    solver: Bidiagonalisation, converged_values: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate until the largest estimate converges, as do all in the top ``k`` when including ``converged_values``."""
    while True:
        solver.step()
        squared_values, vectors, residuals = solver.estimates()
        all_values = np.append(converged_values, squared_values)
        is_converged = residuals <= _MACHINE_EPSILON * (all_values.max() + _DAMPING)
        is_required = squared_values >= min(
            squared_values[0], _top_k_threshold(all_values, k)
        )
        # Once half the space is spanned, running to completion is cheaper than verifying with a restart.
        if is_converged.all() or (
            is_converged[is_required].all() and len(squared_values) < solver.unexplored
        ):
            return squared_values[is_converged], vectors[is_converged]


def compute_top_singular_vectors(
    matvec: MatVecFn, width: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` squared singular values and their vectors, as rows, for a matrix of unit Frobenius norm.

    Negligible values are omitted. One run finds only one vector of a repeated singular value, so the search restarts
    with deflation until a run adds nothing to the top ``k`` or the remaining sum of squares is too small to do so.
    """
    rng = np.random.default_rng(0)
    squared_values = np.empty(0)
    vectors = np.empty((0, width))
    while len(vectors) < width and 1 - squared_values.sum() > (
        cutoff := _top_k_threshold(squared_values, k)
    ):
        solver = Bidiagonalisation(matvec, rng.standard_normal(width), vectors)
        new_values, new_vectors = _iterate_until_converged(solver, squared_values, k)
        squared_values = np.append(squared_values, new_values)
        vectors = np.vstack([vectors, new_vectors])
        if new_values[0] <= cutoff + width * _MACHINE_EPSILON:
            break
    top_indices = np.argsort(-squared_values, kind="stable")[
        : min(k, np.count_nonzero(squared_values > ZERO_TOLERANCE))
    ]
    return squared_values[top_indices], vectors[top_indices]
