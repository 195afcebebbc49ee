"""Compute the leading eigenpairs of a symmetric matrix by tridiagonal reduction.

Householder reflections reduce the matrix to tridiagonal form. Sturm sequence bisection then locates
only the requested eigenvalues, and inverse iteration computes their eigenvectors.
"""

import math
from typing import NamedTuple

import numpy as np

EPSILON = np.finfo(float).eps
# Matrix entries are scaled to a magnitude of at most 1, so values this small are treated as zero.
ZERO_TOLERANCE = 1e-100
BISECTIONS, ITERATIONS = 110, 4
# Inverse iteration needs explicit reorthogonalisation when eigenvalues are this close.
CLUSTER_GAP = 1e-3


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix stored as its diagonal and off-diagonal (`beside`)."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def radius(self) -> float:
        """A positive upper bound on the spectral radius."""
        return (
            np.abs(self.diagonal).max() + 2 * np.abs(self.beside).max(initial=0) or 1.0
        )

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift from the negative pivots of the shifted matrix."""
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), np.int64)
        for diag_entry, off_diag_squared in zip(
            self.diagonal, [0, *self.beside**2], strict=True
        ):
            pivots = diag_entry - shifts - off_diag_squared / pivots
            pivots[np.abs(pivots) < ZERO_TOLERANCE] = -ZERO_TOLERANCE
            counts += pivots < 0
        return counts

    def leading_eigenvalues(self, k: int) -> np.ndarray:
        """Return the `k` largest eigenvalues in descending order, using vectorised bisection."""
        ranks = len(self.diagonal) - 1 - np.arange(k)
        low, high = np.outer([-2, 2], np.full(k, self.radius))
        for _ in range(BISECTIONS):
            mid = (low + high) / 2
            in_lower_half = self.count_below(mid) > ranks
            low = np.where(in_lower_half, low, mid)
            high = np.where(in_lower_half, mid, high)
        return high

    def eigenvectors(self, eigenvalues: np.ndarray) -> np.ndarray:
        """Return eigenvectors of descending `eigenvalues` as rows, orthogonal within clusters."""
        vectors = np.random.default_rng(0).normal(
            size=(len(eigenvalues), len(self.diagonal))
        )
        cluster_start, shift = 0, math.inf
        for i, eigenvalue in enumerate(eigenvalues):
            if shift - eigenvalue > CLUSTER_GAP * self.radius:
                cluster_start = i
            # Perturb equal shifts so repeated eigenvalues do not converge to the same eigenvector.
            shift = min(eigenvalue, shift - 10 * EPSILON * abs(eigenvalue))
            vector = vectors[i]
            cluster = vectors[cluster_start:i]
            for _ in range(ITERATIONS):
                vector = self._solve(shift, vector)
                for _ in range(2):
                    vector -= cluster.T @ (cluster @ vector)
                vector /= np.linalg.norm(vector)
            vectors[i] = vector
        return vectors

    def _solve(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve by Gaussian elimination with partial pivoting, clamping pivots away from zero."""
        min_pivot = EPSILON * self.radius
        off_diagonal = [*self.beside.tolist(), 0.0]
        diagonal = (self.diagonal - shift).tolist()
        rhs = rhs.tolist()
        remaining_rows = [
            *zip(off_diagonal, diagonal[1:], off_diagonal[1:], rhs[1:]),
            (0.0,) * 4,
        ]
        row, upper = (diagonal[0], off_diagonal[0], 0.0, rhs[0]), []
        for next_row in remaining_rows:
            if abs(next_row[0]) > max(abs(row[0]), min_pivot):
                row, next_row = next_row, row
            pivot = math.copysign(max(abs(row[0]), min_pivot), row[0])
            upper.append((pivot, *row[1:]))
            reduced = [
                y - next_row[0] / pivot * x for x, y in zip(row[1:], next_row[1:])
            ]
            row = reduced[0], reduced[1], 0.0, reduced[2]
        solution = [0.0, 0.0]
        for pivot, superdiag1, superdiag2, value in reversed(upper):
            solution.append(
                (value - superdiag1 * solution[-1] - superdiag2 * solution[-2]) / pivot
            )
        return np.array(solution[:1:-1])


def tridiagonalise(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a similar tridiagonal matrix and the unit Householder vectors of the reduction."""
    matrix, reflectors = matrix.astype(float), []
    for step in range(1, len(matrix) - 1):
        column = matrix[step:, step - 1]
        submatrix = matrix[step:, step:]
        if (norm := np.linalg.norm(column)) < ZERO_TOLERANCE:
            continue
        reflector = column.copy()
        subdiagonal = -math.copysign(norm, column[0])
        reflector[0] -= subdiagonal
        reflector /= np.linalg.norm(reflector)
        product = submatrix @ reflector
        rank2_factors = np.stack(
            [reflector, 2 * (product - (reflector @ product) * reflector)]
        )
        submatrix -= rank2_factors.T @ rank2_factors[[1, 0]]
        column[0] = subdiagonal
        reflectors.append(reflector)
    return Tridiagonal(matrix.diagonal().copy(), matrix.diagonal(-1).copy()), reflectors


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `k` leading eigenvalues in descending order, with unit eigenvectors as columns.

    Signs are chosen so that each eigenvector's largest-magnitude entry is positive.
    """
    if not (k := min(k, len(matrix))):
        return np.zeros(0), np.zeros((len(matrix), 0))
    scale = np.abs(matrix).max() or 1.0
    tridiagonal, reflectors = tridiagonalise(matrix / scale)
    values = tridiagonal.leading_eigenvalues(k)
    vectors = tridiagonal.eigenvectors(values).T
    for reflector in reversed(reflectors):
        vectors[-len(reflector) :] -= 2 * np.outer(
            reflector, reflector @ vectors[-len(reflector) :]
        )
    return values * scale, vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), range(k)]
    )
