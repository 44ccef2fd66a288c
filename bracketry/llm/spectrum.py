"""The largest eigenvalues of a symmetric matrix and their vectors, by contour integration.

The matrix is reduced to three diagonals once; the signs of its pivots at a shift then count the
eigenvalues below (Sylvester's law of inertia). By these counts the wanted part of the spectrum is
cut into intervals of a few eigenvalues. On a circle around each interval, complex shifted solves
sum up to the projection of random vectors onto the interval's eigenvectors, and Rayleigh-Ritz takes
them out. An interval is done when it has as many pairs as the counts say, all exact.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues that an interval has at most, unless they lie too close together to part.
SLICE = 10
#: Points of the quadrature on the upper half of the circle.
POINTS = 12
ROUNDS = 200
#: Relative to the largest eigenvalue: what is below counts as zero, what is closer as one.
ZERO = 1e-12


def three_diagonals(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The main and the second diagonal after Householder reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size > 0:
            v /= size
            rows = a[k + 1:, :]
            rows -= 2 * np.outer(v, v @ rows)
            columns = a[:, k + 1:]
            columns -= 2 * np.outer(columns @ v, v)
    return np.diagonal(a).copy(), np.diagonal(a, 1).copy()


def count_above(diagonals: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """How many eigenvalues are above ``shift``."""
    main, second = diagonals
    above, pivot = 0, 1.0
    for value, square in zip((main - shift).tolist(), [0.0, *(second ** 2).tolist()]):
        pivot = value - square / pivot
        if pivot == 0:
            pivot = -1e-300
        above += pivot > 0
    return above


def inside(matrix: np.ndarray, low: float, high: float, count: int
           ) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between two bounds, and their vectors as columns."""
    n = len(matrix)
    middle, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (1 + nodes))
    space = np.random.default_rng(count).standard_normal((n, min(n, 2 * count + 8)))
    exact = 8 * n * np.finfo(float).eps * np.abs(matrix).max()
    for _ in range(ROUNDS):
        projected = sum(weight / 2 * (radius * turn * np.linalg.solve(
            (middle + radius * turn) * np.eye(n) - matrix, space)).real
            for turn, weight in zip(turns, weights))
        basis = np.linalg.qr(projected)[0]
        values, vectors = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ vectors
        error = np.linalg.norm(matrix @ space - space * values, axis=0)
        found = (values > low) & (values <= high) & (error <= exact)
        if found.sum() == count:
            return values[found], space[:, found]
    raise ArithmeticError(f"{count} eigenvalues between {low} and {high}, {found.sum()} found")


def largest(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` positive eigenvalues, largest first, and their unit vectors as columns."""
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * (1 + 1e-9)  # no eigenvalue is above
    if not top:
        return np.empty(0), np.empty((len(matrix), 0))
    matrix = matrix / top
    diagonals = three_diagonals(matrix)
    wanted = min(wanted, count_above(diagonals, ZERO))

    low, high = ZERO, 1.0
    while high - low > ZERO and count_above(diagonals, low) != wanted:
        middle = (low + high) / 2
        if count_above(diagonals, middle) >= wanted:
            low = middle
        else:
            high = middle
    pairs, open_ = [], [(low, 1.0, count_above(diagonals, low))]
    while open_:
        low, high, count = open_.pop()
        middle = (low + high) / 2
        if count > SLICE and high - low > ZERO:
            above = count_above(diagonals, middle) - count_above(diagonals, high)
            open_ += [(low, middle, count - above), (middle, high, above)]
        elif count:
            pairs.append(inside(matrix, low, high, count))
    values = np.concatenate([v for v, _ in pairs])
    vectors = np.concatenate([v for _, v in pairs], axis=1)
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order] * top, vectors[:, order]
