"""Leading eigenvalues of a symmetric matrix, each with its place in the order proven.

Spectrum slicing: by Sylvester's law of inertia the signs of D in
``matrix - shift * I = L D Lᵀ`` tell how many eigenvalues lie above the shift.
"""

from __future__ import annotations

import numpy as np

_PIVOT = (1 + 17 ** 0.5) / 8  # the bound of Bunch and Parlett between single and paired pivots


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are larger than ``shift``: the positive ones of D.

    Pivots are the largest entries left.  Where the diagonal is too small, a
    pair of rows is taken at once, which always has one positive eigenvalue.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        size = np.abs(rest)
        single = int(size.diagonal().argmax())
        row, column = np.unravel_index(size.argmax(), size.shape)
        if size[row, column] == 0:
            break
        paired = size[single, single] < _PIVOT * size[row, column]
        pivot = [row, column] if paired else [single]
        above += 1 if paired else int(rest[single, single] > 0)
        kept = np.delete(np.arange(len(rest)), pivot)
        factor = rest[np.ix_(kept, pivot)]
        rest = rest[np.ix_(kept, kept)] - factor @ np.linalg.solve(rest[np.ix_(pivot, pivot)], factor.T)
    return above


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, error: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector, orthogonal to the rows
    of ``found``, by Rayleigh quotient iteration."""
    vector = np.cos(np.arange(1, len(matrix) + 1) ** 2)  # any start that isn't orthogonal to the answer
    value, near = shift, False
    for step in range(60):
        # a shift off by the rounding error keeps the equations solvable
        vector = np.linalg.solve(matrix - (value + error) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        if step >= 2:  # the first steps keep the shift, so that its nearest eigenvalue prevails
            value = vector @ matrix @ vector
        if near:  # one more step after the residual got small takes it to the last digit
            break
        near = np.linalg.norm(matrix @ vector - value * vector) <= error
    return float(vector @ matrix @ vector), vector


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues, falling, at most ``most`` of them, and
    their unit eigenvectors as rows.

    Bisection by inertia counts closes in on eigenvalue k until no other is
    near, and Rayleigh quotient iteration finishes it.  A result counts only
    if fewer than k eigenvalues lie above it and at least k above a point just
    below it; else bisection goes on.  Equal eigenvalues get any orthogonal vectors.
    Those that are zero within rounding are left out.
    """
    bound = float(np.abs(matrix).sum(axis=1).max()) if len(matrix) else 0.0
    error = 16 * len(matrix) * np.finfo(float).eps * bound
    values, vectors = np.empty(0), np.empty((0, len(matrix)))
    positive = eigenvalues_above(matrix, error) if bound else 0
    while len(values) < min(most, positive):
        k = len(values) + 1
        low, high = error, values[-1] + 2 * error if k > 1 else bound + error
        above_low, above_high = positive, eigenvalues_above(matrix, high)
        others = matrix - vectors.T * values @ vectors  # without the pairs found, which would draw the iteration
        while True:
            middle = (low + high) / 2
            above = eigenvalues_above(matrix, middle)
            if above >= k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
            if high - low > error and (above_low > k or above_high >= k):
                continue
            value, vector = _rayleigh(others, (low + high) / 2, vectors, error)
            if eigenvalues_above(matrix, value + error) < k <= eigenvalues_above(matrix, value - error):
                break
            if high - low <= error / 1024:
                raise ArithmeticError(f"eigenvalue {k} can't be told from its neighbours")
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors
