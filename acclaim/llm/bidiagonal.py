"""Right singular vectors of a small square matrix, computed without forming its Gram matrix.

Householder reflections reduce the matrix to bidiagonal form, dqds computes the singular values to high relative
accuracy (Fernando and Parlett, 1994), and a twisted factorisation yields each vector (Dhillon and Parlett, 2004).
Throughout, B is the bidiagonal matrix, and `q` and `e` are the squares of its diagonal and superdiagonal.
"""

from collections.abc import Sequence

import numpy as np

EPSILON = float(np.finfo(float).eps)

# Relative shift for repeated eigenvalues: well above rounding error, but small enough to isolate the cluster.
_TIE_TOLERANCE = 2.0**-42

Squares = list[float]


def compute_singular_vectors(
    matrix: np.ndarray, count: int, noise_floor: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return all squared singular values in descending order, and the top `count` unit singular vectors as columns.

    No vector is returned for singular values at or below `noise_floor` or the rounding error. Repeated values get
    orthogonal vectors, and signs are chosen so that each vector's largest-magnitude entry is positive.
    """
    scale = np.abs(matrix).max(initial=0.0)
    if not scale:
        return np.zeros(len(matrix)), np.zeros((len(matrix), 0))
    diagonal, superdiagonal, basis = bidiagonalise(matrix / scale)
    squares = squared_singular_values(diagonal, superdiagonal)
    cutoff = max(noise_floor / scale, len(matrix) * EPSILON * np.sqrt(squares[0]))
    vectors = basis @ compute_eigenvectors(
        diagonal, superdiagonal, squares[np.sqrt(squares) > cutoff][:count]
    )
    signs = np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])]
    )
    return squares * scale**2, vectors * signs


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return B's diagonal, B's superdiagonal and an orthogonal V such that `matrix` = U B V' for some orthogonal U."""
    work = matrix.astype(float)
    basis = np.eye(len(matrix))
    for step in range(len(work) - 1):
        left_reflector = _householder_vector(work[step:, step])
        work[step:, step:] -= np.outer(
            2 * left_reflector, left_reflector @ work[step:, step:]
        )
        right_reflector = _householder_vector(work[step, step + 1 :])
        for columns in (work[step:, step + 1 :], basis[:, step + 1 :]):
            columns -= np.outer(columns @ right_reflector, 2 * right_reflector)
    return work.diagonal().copy(), work.diagonal(1).copy(), basis


def squared_singular_values(
    diagonal: np.ndarray, superdiagonal: np.ndarray
) -> np.ndarray:
    """Return the eigenvalues of B'B in descending order, applying dqds steps until B deflates into 1x1 blocks."""
    eigenvalues = []
    blocks = [((diagonal**2).tolist(), (superdiagonal**2).tolist(), 0.0)]
    while blocks:
        q, e, total_shift = blocks.pop()
        pivots = [q[0]]
        for e_i, q_next in zip(e, q[1:]):
            if e_i <= EPSILON**2 * max(total_shift, pivots[-1]):
                blocks.append((q[len(pivots) :], e[len(pivots) :], total_shift))
                break
            pivots.append(q_next * (pivots[-1] / (pivots[-1] + e_i)))
        if len(pivots) == 1:
            eigenvalues.append(q[0] + total_shift)
            continue
        # These bounds bracket the smallest eigenvalue. A step only succeeds if the shift is below that eigenvalue.
        high = min(pivots)
        low = high and (1 - 4 * len(q) * EPSILON) / sum(1 / pivot for pivot in pivots)
        for shift in ((low + high) / 2, low, 0.0):
            if shifted_qe := _dqds_step(q[: len(pivots)], e[: len(pivots) - 1], shift):
                blocks.append((*shifted_qe, total_shift + shift))
                break
    return np.sort(eigenvalues)[::-1]


def compute_eigenvectors(
    diagonal: np.ndarray, superdiagonal: np.ndarray, eigenvalues: Sequence[float]
) -> np.ndarray:
    """Return orthonormal eigenvectors of B'B as columns, given its largest `eigenvalues` (positive, descending)."""
    vectors = np.zeros((len(diagonal), len(eigenvalues)))

    def orthogonalise(columns: np.ndarray) -> np.ndarray:
        return columns - vectors @ (vectors.T @ columns)

    for i, value in enumerate(eigenvalues):
        factorisation = _TwistedFactorisation(diagonal, superdiagonal, value)
        vector = orthogonalise(
            _normalise(factorisation.solution(np.abs(factorisation.residuals).argmin()))
        )
        if np.linalg.norm(vector) < 0.5:
            # For a repeated eigenvalue, every twist index gives a linear combination of its eigenvectors. Pick the
            # one with the largest component orthogonal to the vectors found so far.
            inverse = orthogonalise(
                _TwistedFactorisation(
                    diagonal, superdiagonal, value * (1 + _TIE_TOLERANCE)
                ).inverse()
            )
            vector = orthogonalise(
                inverse
                @ _normalise(inverse[:, np.linalg.norm(inverse, axis=0).argmax()])
            )
        vectors[:, i] = _normalise(vector)
    return vectors


class _TwistedFactorisation:
    """Top-down and bottom-up factorisations of B'B - shift I, with the residual of joining them at each twist index."""

    def __init__(self, diagonal: np.ndarray, superdiagonal: np.ndarray, shift: float):
        q = diagonal**2
        e = superdiagonal**2
        tiny_pivot = -(EPSILON**2) * shift
        top_aux = [-shift]
        bottom_aux = [q[-1] - shift]
        top_pivots = []
        bottom_pivots = []
        for q_i, e_i in zip(q, e):
            top_pivots.append(q_i + top_aux[-1] or tiny_pivot)
            top_aux.append(e_i * (top_aux[-1] / top_pivots[-1]) - shift)
        for q_i, e_i in zip(q[-2::-1], e[::-1]):
            bottom_pivots.append(e_i + bottom_aux[-1] or tiny_pivot)
            bottom_aux.append(
                q_i * (bottom_aux[-1] / bottom_pivots[-1] if e_i else 1) - shift
            )
        self.upwards, self.downwards = (
            -diagonal[:-1] * superdiagonal / d
            for d in (top_pivots, bottom_pivots[::-1])
        )
        self.residuals = np.add(top_aux, bottom_aux[::-1]) + shift
        self.residuals[self.residuals == 0] = EPSILON * shift

    def solution(self, twist: int) -> np.ndarray:
        """Solve (B'B - shift I) z = residuals[twist] * u for z, where u is the unit vector at `twist`; z[twist] = 1."""
        leading_entries = np.cumprod(self.upwards[:twist][::-1])[::-1]
        return np.concatenate(
            [leading_entries, [1.0], np.cumprod(self.downwards[twist:])]
        )

    def inverse(self) -> np.ndarray:
        """Return the inverse of the shifted matrix, computing one column per twist index."""
        return (
            np.column_stack(
                [self.solution(twist) for twist in range(len(self.residuals))]
            )
            / self.residuals
        )


def _dqds_step(q: Squares, e: Squares, shift: float) -> tuple[Squares, Squares] | None:
    """Apply one differential qd step, lowering all eigenvalues by `shift`. Return None if any would become negative."""
    pivot, new_q, new_e = q[0] - shift, [], []
    for e_i, q_next in zip(e, q[1:]):
        if pivot < 0:
            return None
        new_q.append(pivot + e_i)
        new_e.append(q_next * (e_i / new_q[-1]))
        pivot = q_next * (pivot / new_q[-1]) - shift
    return ([*new_q, pivot], new_e) if pivot >= 0 else None


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit Householder vector that reflects `vector` onto the first axis, or zeros if already aligned."""
    if not vector[1:].any():
        return np.zeros(len(vector))
    normal = _normalise(vector)
    normal[0] += np.copysign(1, normal[0])
    return _normalise(normal)


def _normalise(vector: np.ndarray) -> np.ndarray:
    scaled = vector / np.abs(vector).max()
    return scaled / np.linalg.norm(scaled)
