"""Leading eigenvectors of a symmetric matrix.

The matrix is brought to tridiagonal form by Householder reflections. Counting
sign changes (a Sturm count) tells how many eigenvalues lie below a number, so
bisection finds each of them. Inverse iteration gives the eigenvectors, and those
of eigenvalues that lie close together are kept orthogonal.
"""

from __future__ import annotations

import numpy as np


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the reflections, one per column, that lead there."""
    a = np.array(matrix, np.float64)
    n = len(a)
    reflections = np.zeros((n, max(n - 2, 0)))
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        reflections[k + 1 :, k] = v
        a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix are smaller than each number."""
    smallest = np.finfo(np.float64).tiny / np.finfo(np.float64).eps
    below = np.zeros(len(at), np.int64)
    q = np.ones(len(at))
    for d, e in zip(diagonal, np.concatenate([[0.0], off])):
        q = d - at - e * e / q
        q = np.where(np.abs(q) < smallest, -smallest, q)
        below += q < 0
    return below


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, largest first, each bisected to the last bit."""
    n = len(diagonal)
    reach = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    # One range per eigenvalue; all are halved at the same time.
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    margin = np.finfo(np.float64).eps * n * max(abs(low[0]), abs(high[0]))
    low, high = low - margin, high + margin
    rank = n - 1 - np.arange(count)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, off, middle) <= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve ``(T - shift) x = right`` for the tridiagonal matrix T, by elimination with row exchanges."""
    n = len(diagonal)
    scale = max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0)) or 1.0
    least = np.finfo(np.float64).eps * scale
    # Rows of the upper triangle: the diagonal and two entries beside it.
    upper = np.zeros((n, 3))
    x = right.copy()
    row = np.array([diagonal[0] - shift, off[0] if n > 1 else 0.0, 0.0])
    for k in range(n - 1):
        below = np.array([off[k], diagonal[k + 1] - shift, off[k + 1] if k + 2 < n else 0.0])
        if abs(below[0]) > abs(row[0]):
            row, below = below, row
            x[k], x[k + 1] = x[k + 1], x[k]
        if abs(row[0]) < least:
            row[0] = least
        factor = below[0] / row[0]
        upper[k] = row
        x[k + 1] -= factor * x[k]
        row = np.array([below[1] - factor * row[1], below[2] - factor * row[2], 0.0])
    if abs(row[0]) < least:
        row[0] = least
    upper[n - 1] = row
    for k in range(n - 1, -1, -1):
        known = upper[k, 1 : n - k] @ x[k + 1 : k + 3] if k < n - 1 else 0.0
        x[k] = (x[k] - known) / upper[k, 0]
    return x


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues and, as rows, their unit eigenvectors.

    The same matrix always gives the same vectors, signs included.
    """
    size = np.abs(matrix).max(initial=0.0) or 1.0
    diagonal, off, reflections = tridiagonal(matrix / size)
    values = leading_values(diagonal, off, count)
    norm = max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0))
    # Vectors of eigenvalues this close lean towards each other.
    close = 1e-3 * norm
    rng = np.random.default_rng(0)
    vectors = np.zeros((count, len(diagonal)))
    first = 0
    for k in range(count):
        if k and values[k - 1] - values[k] > close:
            first = k
        x = rng.standard_normal(len(diagonal))
        for _ in range(4):
            x = solve_shifted(diagonal, off, values[k], x / np.linalg.norm(x))
            for _ in range(2):
                x -= (vectors[first:k] @ x) @ vectors[first:k]
        vectors[k] = x / np.linalg.norm(x)
    for k in range(reflections.shape[1] - 1, -1, -1):
        v = reflections[:, k]
        vectors -= 2 * np.outer(vectors @ v, v)
    return values * size, vectors
