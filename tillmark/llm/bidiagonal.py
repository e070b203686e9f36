"""Singular values and right singular vectors of a small square matrix, via bidiagonalization.

The differential qd algorithm with shifts (dqds; Fernando and Parlett, 1994) never subtracts two
entries, so small singular values have the same relative accuracy as large ones. Each vector is
then computed in linear time from a twisted factorization (Dhillon and Parlett, 2004).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

EPSILON = float(np.finfo(np.float64).eps)

# A squared off-diagonal entry this small relative to its neighbors affects no singular value.
_DEFLATION_TOLERANCE = (4 * EPSILON) ** 2


class Bidiagonal(NamedTuple):
    """``B`` in ``matrix = U @ B @ rotation.T``, stored as its diagonal and superdiagonal."""

    diagonal: np.ndarray
    upper: np.ndarray
    rotation: np.ndarray


def bidiagonalize(matrix: np.ndarray) -> Bidiagonal:
    """Reduce to upper bidiagonal form with alternating column and row Householder reflections."""
    work = np.array(matrix, np.float64)
    rotation = np.eye(len(matrix))
    for step in range(len(work) - 1):
        _apply_householder(work[step:, step:].T, _householder_vector(work[step:, step]))
        normal = _householder_vector(work[step, step + 1 :])
        _apply_householder(work[step:, step + 1 :], normal)
        _apply_householder(rotation[:, step + 1 :], normal)
    return Bidiagonal(work.diagonal().copy(), work.diagonal(1).copy(), rotation)


def squared_singular_values(matrix: Bidiagonal) -> np.ndarray:
    """Compute the eigenvalues of ``B.T @ B`` in descending order using dqds.

    Each sweep subtracts a shift safely below the smallest eigenvalue. The off-diagonal entries
    converge to zero, and the arrays are split at each negligible one until only 1x1 blocks remain.
    """
    pending = [((matrix.diagonal**2).tolist(), (matrix.upper**2).tolist(), 0.0)]
    eigenvalues = []
    while pending:
        q, e, total_shift = pending.pop()
        if not e:
            eigenvalues.append(q[0] + total_shift)
        elif len(pivots := _pivots_until_split(q, e, total_shift)) < len(q):
            split = len(pivots)
            pending += [
                (q[:split], e[: split - 1], total_shift),
                (q[split:], e[split:], total_shift),
            ]
        else:
            # The sum of the reciprocal pivots equals the sum of the reciprocal eigenvalues.
            shift = min(pivots) and (1 - 8 * len(q) * EPSILON) / sum(
                1 / p for p in pivots
            )
            while not (transformed := _dqds_sweep(q, e, shift)):
                shift /= 2
            pending.append((*transformed, total_shift + shift))
    return np.sort(eigenvalues)[::-1]


def right_singular_vectors(matrix: Bidiagonal, eigenvalues: np.ndarray) -> np.ndarray:
    """Return orthonormal right singular vectors as columns.

    ``eigenvalues`` must be positive values from ``squared_singular_values``. Nearly equal values
    would produce the same vector, so each uses its first candidate that lies outside the span of
    the previously computed vectors.
    """
    size = len(matrix.diagonal)
    vectors = np.zeros((len(eigenvalues), size))
    for index, eigenvalue in enumerate(eigenvalues):
        basis = vectors[:index]
        orthogonalized = (
            z - basis.T @ (basis @ z)
            for z in _iter_candidate_vectors(matrix, float(eigenvalue))
        )
        vector = next(z for z in orthogonalized if z @ z > 1 / (2 * size))
        vector -= basis.T @ (basis @ vector)
        vectors[index] = vector / np.linalg.norm(vector)
    return matrix.rotation @ vectors.T


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit normal reflecting ``vector`` onto the first axis, or zeros if already on it."""
    if not vector[1:].any():
        return np.zeros(len(vector))
    normal = vector / np.abs(vector).max()
    normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
    return normal / np.linalg.norm(normal)


def _apply_householder(rows: np.ndarray, normal: np.ndarray) -> None:
    rows -= np.outer(rows @ normal, 2 * normal)


def _pivots_until_split(
    q: list[float], e: list[float], total_shift: float
) -> list[float]:
    """Return the pivots of a zero-shift sweep, up to the first negligible entry of ``e``."""
    pivots = [q[0]]
    for next_q, off_diagonal in zip(q[1:], e):
        if off_diagonal <= _DEFLATION_TOLERANCE * (total_shift + pivots[-1]):
            return pivots
        pivots.append(next_q * (pivots[-1] / (pivots[-1] + off_diagonal)))
    return (
        pivots[:-1] if e[-1] <= _DEFLATION_TOLERANCE * (total_shift + q[-1]) else pivots
    )


def _dqds_sweep(
    q: list[float], e: list[float], shift: float
) -> tuple[list, list] | None:
    """Apply one dqds transform, or return ``None`` if the shift exceeds the smallest eigenvalue."""
    new_q, new_e, pivot = [], [], q[0] - shift
    for next_q, off_diagonal in zip(q[1:], e):
        if pivot < 0:
            return None
        total = pivot + off_diagonal
        new_q.append(total)
        new_e.append(next_q * (off_diagonal / total))
        pivot = next_q * (pivot / total) - shift
    return None if pivot < 0 else ([*new_q, pivot], new_e)


def _iter_candidate_vectors(
    matrix: Bidiagonal, eigenvalue: float
) -> Iterator[np.ndarray]:
    """Yield approximate unit eigenvectors, starting with the best twist index.

    Then tries every twist index at increasingly perturbed shifts, where clustered eigenvalues are
    indistinguishable and the candidates span the cluster's eigenvectors. Near a zero pivot,
    rounding error can make a poor twist index look best, so each vector's residual is checked.
    """
    size, perturbation = len(matrix.diagonal), 0.0
    dense = np.diag(matrix.diagonal) + np.diag(matrix.upper, 1)
    tolerance = 16 * EPSILON * np.sum(dense**2)
    while True:
        forward_multipliers, backward_multipliers, twist_pivots = _twisted_factors(
            matrix, eigenvalue * (1 + perturbation)
        )
        for twist in np.argsort(np.abs(twist_pivots), kind="stable")[
            : size if perturbation else 1
        ]:
            head = np.cumprod(-forward_multipliers[:twist][::-1])[::-1]
            tail = np.cumprod(-backward_multipliers[twist:])
            vector = np.concatenate([head, [1.0], tail])
            vector /= np.linalg.norm(vector)
            residual = np.linalg.norm(dense.T @ (dense @ vector) - eigenvalue * vector)
            if (
                residual <= size * (tolerance + perturbation * eigenvalue)
                or perturbation > 1
            ):
                yield vector
        perturbation = 4 * perturbation or 16 * EPSILON


def _twisted_factors(matrix: Bidiagonal, shift: float) -> tuple[np.ndarray, ...]:
    """Factor ``B.T @ B - shift`` top-down and bottom-up, both in differential form.

    Returns the multipliers of both factorizations and the pivot at each possible twist index.
    """
    q, e = matrix.diagonal**2, matrix.upper**2
    off_diagonal = matrix.diagonal[:-1] * matrix.upper
    fallback_pivot = EPSILON**2 * shift
    forward_aux = np.full(len(q), -shift)
    backward_aux = np.full(len(q), q[-1] - shift)
    forward_multipliers, backward_multipliers = np.zeros((2, len(e)))
    for row in range(len(e)):
        pivot = q[row] + forward_aux[row] or fallback_pivot
        forward_multipliers[row] = off_diagonal[row] / pivot
        forward_aux[row + 1] = forward_aux[row] * (e[row] / pivot) - shift
    for row in reversed(range(len(e))):
        pivot = e[row] + backward_aux[row + 1] or fallback_pivot
        backward_multipliers[row] = off_diagonal[row] / pivot
        backward_aux[row] = backward_aux[row + 1] * (q[row] / pivot) - shift
    return forward_multipliers, backward_multipliers, forward_aux + backward_aux + shift
