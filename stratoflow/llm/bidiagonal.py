"""Singular values and right singular vectors of a small square matrix, through its bidiagonal form.

Householder reflections bring the matrix to upper bidiagonal form.  The quotient
difference algorithm with shifts (dqds) then finds all singular values to high
relative accuracy, small ones included, and a twisted factorisation gives the
vector of each value that is asked for.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(np.float64).eps
_TINY = np.finfo(np.float64).tiny


def _reflect(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection turns ``x`` into a multiple of the first unit vector."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of ``U' matrix V``, and ``V``."""
    a, right = matrix.astype(np.float64), np.eye(len(matrix))
    for k in range(len(a)):
        v = _reflect(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < len(a):
            v = _reflect(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float]:
    """One dqds step, and the smallest of its pivots; below zero the shift was too large."""
    new_q, new_e, d = [], [], q[0] - shift
    least = d
    for i, over in enumerate(e):
        if d < 0:
            return q, e, d
        total = d + over
        ratio = q[i + 1] / total if total else 0.0
        new_q.append(total)
        new_e.append(over * ratio)
        d = d * ratio - shift
        least = min(least, d)
    return [*new_q, d], new_e, least


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, in falling order."""
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if not scale:
        return np.zeros(len(diagonal))
    found: list[float] = []
    parts = [(list((diagonal / scale) ** 2), list((above / scale) ** 2), 0.0)]
    while parts:
        q, e, shifted = parts.pop()
        while len(q) > 1:
            split = next((i for i in reversed(range(len(e))) if e[i] <= (10 * _EPS) ** 2 * (shifted + q[i + 1]) or e[i] < _TINY), None)
            if split is not None:
                parts.append((q[: split + 1], e[:split], shifted))
                q, e = q[split + 1 :], e[split + 1 :]
                continue
            if q[-1] > 1.5 * q[0]:  # small values converge at the end
                q, e = q[::-1], e[::-1]
            # the smallest value lies below every pivot of an unshifted step; close in on it from below
            low, high = 0.0, _transform(q, e, 0.0)[2]
            for _ in range(10):
                middle = (low + high) / 2
                low, high = (middle, high) if _transform(q, e, middle)[2] > 0 else (low, middle)
            q, e, _ = _transform(q, e, low)
            shifted += low
        found.append(q[0] + shifted)
    return np.sort(found)[::-1] * scale**2


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of ``B'B - value`` from the top and from the bottom, and the pivot where both would meet at each place."""
    count = len(diagonal)
    d, ratio = diagonal**2, above / diagonal[:-1]
    down, up = np.zeros(count - 1), np.zeros(count - 1)
    top, bottom = np.full(count, -value), np.full(count, d[-1] - value)
    least = _EPS**4  # in place of pivots that are zero
    for i in range(count - 1):
        down[i] = d[i] * ratio[i] / ((top[i] + d[i]) or least)
        top[i + 1] = down[i] * ratio[i] * top[i] - value
    for i in range(count - 2, -1, -1):
        bottom[i + 1] = bottom[i + 1] or least
        kept = d[i] / ((d[i] * ratio[i] ** 2 + bottom[i + 1]) or least)
        up[i] = ratio[i] * kept
        bottom[i] = bottom[i + 1] * kept - value
    return down, up, top + bottom + value


def right_vectors(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Orthonormal right singular vectors of a bidiagonal matrix, a column for each of ``squares``."""
    scale = max(np.abs(diagonal).max(), np.abs(above).max(initial=0)) or 1.0
    diagonal, above = diagonal / scale, above / scale
    diagonal = np.where(np.abs(diagonal) < _EPS**2, _EPS**2, diagonal)
    found = np.zeros((len(diagonal), 0))
    for value in squares / scale**2:
        down, up, pivots = _twisted(diagonal, above, value)
        best, most = None, 0.0
        # equal values share their factors; another place to twist then gives another vector
        for place in np.argsort(np.abs(pivots)):
            z = np.zeros(len(diagonal))
            z[place] = 1
            for i in range(place - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(place, len(up)):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= found @ (found.T @ z)
            left = np.linalg.norm(z)
            if left > most:
                best, most = z / left, left
            if most > 0.1:
                break
        found = np.column_stack([found, best])
    return found


def principal_axes(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values, falling, and the right singular vectors of the first ``count`` as columns."""
    diagonal, above, right = bidiagonalise(matrix)
    squares = squared_singular_values(diagonal, above)
    return squares, right @ right_vectors(diagonal, above, squares[:count])
