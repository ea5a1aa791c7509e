"""Leading eigenvectors of a symmetric matrix by slicing its spectrum.

The pivots of an LDLᵀ factorisation of the matrix, shifted by some number, tell how many
eigenvalues lie above that number.  Such counts close in on each leading eigenvalue until
it is alone in its interval; Rayleigh quotient iteration then converges to it cubically,
and counts on both sides of the result prove its place in the order.
"""

from __future__ import annotations

import numpy as np

# Bound of element growth in the choice between single and double pivots.
_PIVOT = (1 + 17**0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: positive pivots of LDLᵀ."""
    left, found = matrix - shift * np.eye(len(matrix)), 0
    while len(left):
        column = np.abs(left[1:, 0])
        largest = column.max(initial=0.0)
        double = False
        if largest > 0 and abs(left[0, 0]) < _PIVOT * largest:
            other = 1 + int(column.argmax())
            around = np.abs(np.delete(left[other], other)).max()
            if abs(left[0, 0]) * around < _PIVOT * largest**2:
                double = abs(left[other, other]) < _PIVOT * around
                _swap(left, int(double), other)
        if double:
            # Such a block has one eigenvalue of either sign.
            found += 1
            rest = left[2:, :2]
            left = left[2:, 2:] - rest @ np.linalg.solve(left[:2, :2], rest.T)
        else:
            pivot, rest = left[0, 0], left[1:, 0]
            found += pivot > 0
            left = left[1:, 1:] - (np.outer(rest, rest / pivot) if pivot else 0)
    return int(found)


def _swap(matrix: np.ndarray, i: int, j: int) -> None:
    matrix[[i, j]] = matrix[[j, i]]
    matrix[:, [i, j]] = matrix[:, [j, i]]


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``count`` largest eigenvalues above zero, falling, and their unit vectors as rows.

    Eigenvalues that rounding cannot tell from zero are left out.  Equal ones get
    orthogonal vectors.
    """
    size = np.abs(matrix).sum(1).max(initial=0.0)
    if not size:
        return np.zeros(0), np.zeros((0, len(matrix)))
    scaled = matrix / size
    rounding = 8 * len(matrix) * np.finfo(float).eps
    values, vectors = [], np.zeros((0, len(matrix)))
    for number in range(1, min(count, len(matrix)) + 1):
        low, high = rounding, values[-1] + rounding if values else 1 + rounding
        if eigenvalues_above(scaled, low) < number:
            break
        value, vector = _isolated(scaled, number, low, high, vectors, rounding)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values) * size, vectors


def _isolated(matrix: np.ndarray, number: int, low: float, high: float, before: np.ndarray, rounding: float) -> tuple[float, np.ndarray]:
    """The eigenvalue with ``number - 1`` larger ones, known to lie between the bounds, and its vector."""
    above_low, above_high = eigenvalues_above(matrix, low), eigenvalues_above(matrix, high)
    while high - low > rounding:
        middle = (low + high) / 2
        above = eigenvalues_above(matrix, middle)
        if above >= number:
            low, above_low = middle, above
        else:
            high, above_high = middle, above
        # Refined once the interval is short beside its place, so that the iteration stays in it.
        if above_low - above_high == 1 and high - low < 0.1 * high:
            value, vector = _refined(matrix, (low + high) / 2, before)
            if low <= value <= high and eigenvalues_above(matrix, value - rounding) >= number > eigenvalues_above(matrix, value + rounding):
                return value, vector
    return _refined(matrix, (low + high) / 2, before, steps=2, follow=False)


def _refined(matrix: np.ndarray, shift: float, before: np.ndarray, steps: int = 12, follow: bool = True) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, kept orthogonal to the vectors ``before``.

    Unless it may ``follow`` the quotient, the shift stays, as for equal eigenvalues.
    """
    vector, last = np.random.default_rng(0).normal(size=len(matrix)), np.inf
    value = shift
    for _ in range(steps + 2):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is the eigenvalue itself
            shift += np.finfo(float).eps
            continue
        for _ in range(2):
            vector = vector - before.T @ (before @ vector)
            vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        change = np.abs(matrix @ vector - value * vector).max()
        if change >= last and change < 1e-13:
            break
        last = change
        shift = value if follow else shift
    return value, vector
