"""The leading eigenvectors of a symmetric matrix by spectrum slicing.

For any shift, the factors L D L' of the shifted matrix have as many positive entries
in D as there are eigenvalues above the shift.  Such counts enclose each leading
eigenvalue, Rayleigh quotient iteration then finds it to full precision, and two last
counts prove which number it has.
"""

from __future__ import annotations

import numpy as np

#: Pivots of one row are used while they are at least this share of the largest entry.
PIVOT = 0.64


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``, by the inertia of L D L' with pivots of one or two rows."""
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        diagonal = np.abs(np.diagonal(a))
        i = int(diagonal.argmax())
        row, column = divmod(int(np.abs(a).argmax()), len(a))
        largest = abs(a[row, column])
        if largest == 0:
            break
        chosen = [i] if diagonal[i] >= PIVOT * largest else [row, column]
        rest = np.setdiff1d(np.arange(len(a)), chosen)
        pivot, side = a[np.ix_(chosen, chosen)], a[np.ix_(rest, chosen)]
        # A pivot of two rows is only taken where its determinant is negative: one eigenvalue on either side.
        above += 1 if len(chosen) == 2 else int(pivot[0, 0] > 0)
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(pivot, side.T)
        a = (a + a.T) / 2
    return above


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its vector, at right angles to the rows of ``found``."""

    def unit(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - found.T @ (found @ v)
        return v / np.linalg.norm(v)

    vector = unit(np.random.default_rng(len(found)).standard_normal(len(matrix)))
    scale = np.abs(matrix).sum(1).max()
    value, least = shift, np.inf
    for step in range(50):
        try:
            following = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            following = np.linalg.solve(matrix - (value + scale * 1e-15) * np.eye(len(matrix)), vector)
        following = unit(following / np.abs(following).max())
        quotient = float(following @ matrix @ following)
        error = np.linalg.norm(matrix @ following - quotient * following)
        if step > 2 and error >= least:
            break
        vector, least = following, min(error, least)
        # The first steps keep the shift, so that they turn towards the eigenvalue enclosed.
        value = quotient if step > 1 else shift
    return float(vector @ matrix @ vector), vector


def leading(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest positive eigenvalues, falling, and their unit vectors as rows.

    Fewer are returned if no more are positive beyond rounding.  Equal eigenvalues get
    any vectors at right angles to each other.
    """
    size = np.abs(matrix).sum(1).max() if len(matrix) else 0.0
    tiny = size * len(matrix) * 1e-15
    values, vectors = [], np.zeros((0, len(matrix)))
    for number in range(1, min(count, count_above(matrix, tiny)) + 1):
        low, high = tiny, size * (1 + 1e-12)  # at least ``number`` eigenvalues lie above low, fewer above high
        n_low, n_high = count_above(matrix, low), 0
        while True:
            alone = n_low == number and n_high == number - 1
            if alone or high - low <= tiny:
                value, vector = _rayleigh(matrix, (low + high) / 2, vectors)
                # The counts on both sides of the value certify its number.
                if high - low <= tiny or (count_above(matrix, value + tiny) < number <= count_above(matrix, value - tiny)):
                    break
            middle = (low + high) / 2
            n = count_above(matrix, middle)
            if n >= number:
                low, n_low = middle, n
            else:
                high, n_high = middle, n
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors
