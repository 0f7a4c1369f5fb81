"""Largest eigenpairs of a symmetric matrix by contour integration (FEAST).

The matrix is small (one row per embedding dimension), so this runs where the
covariance was added up. An interval of the spectrum is enclosed by a circle;
quadrature of the resolvent around it projects vectors onto the eigenvectors
inside, and a Rayleigh-Ritz step reads them off. How many there must be is
known beforehand from the inertia of the shifted matrix.
"""

from __future__ import annotations

import numpy as np

# Quadrature nodes on the upper half circle.
NODES = 8
# Eigenvalues that one contour encloses at most, unless they are too close to be told apart.
PER_CONTOUR = 12
MAX_ROUNDS = 60


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above `shift`: by Sylvester's law, positive pivots of matrix - shift.

    The pivots of a symmetric elimination are single entries or, where the
    diagonal is too small, pairs of rows (Bunch and Parlett); a pair has one
    pivot of each sign.
    """
    rest = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(rest):
        size = np.abs(rest)
        diagonal = size.diagonal()
        at = int(diagonal.argmax())
        one, other = np.unravel_index(int(size.argmax()), size.shape)
        if size[one, other] == 0:
            break
        if diagonal[at] >= 0.64 * size[one, other]:
            rows = [at]
            positive += rest[at, at] > 0
        else:
            rows = [one, other]
            positive += 1
        kept = np.delete(np.arange(len(rest)), rows)
        side = rest[np.ix_(kept, rows)]
        rest = rest[np.ix_(kept, kept)] - side @ np.linalg.solve(rest[np.ix_(rows, rows)], side.T)
        rest = (rest + rest.T) / 2
    return int(positive)


def intervals(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """(low, high, count) from the top of the spectrum down, until `wanted` eigenvalues are enclosed."""
    reach = float(np.abs(matrix).sum(axis=1).max()) * 1.01
    finest = reach * 1e-12
    found, high, above = [], reach, 0
    while above < min(wanted, len(matrix)):
        low, least, count = -reach, high, len(matrix)
        # the lowest bound that leaves no more than a contour may hold, but at least one
        while count - above > PER_CONTOUR and least - low > finest:
            middle = (low + least) / 2
            here = count_above(matrix, middle)
            if here > above:
                low, count = middle, here
            else:
                least = middle
        found.append((low, high, count - above))
        high, above = low, count
    return found


def enclosed(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` eigenvalues between `low` and `high`, and their unit eigenvectors as columns."""
    size = len(matrix)
    middle, radius = (low + high) / 2, (high - low) / 2
    exact = 2 * np.finfo(float).eps * float(np.abs(matrix).sum(axis=1).max())
    places, weights = np.polynomial.legendre.leggauss(NODES)
    turn = np.exp(1j * np.pi / 2 * (places + 1))
    shifted = [(middle + radius * t) * np.eye(size) - matrix for t in turn]
    space = np.random.default_rng(0).standard_normal((size, min(size, count + count // 2 + 4)))
    best = np.inf
    for _ in range(MAX_ROUNDS):
        # both half circles give conjugate values, so twice the real part is their sum
        space = sum(w / 2 * radius * (t * np.linalg.solve(s, space)).real for w, t, s in zip(weights, turn, shifted))
        basis, _ = np.linalg.qr(space)
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ mix
        inside = (values > low) & (values <= high)
        error = np.linalg.norm(matrix @ space[:, inside] - space[:, inside] * values[inside], axis=0).max(initial=0)
        # done at double precision, or when further rounds no longer help
        if inside.sum() == count and (error <= exact or 0.9 * best <= error <= 100 * exact):
            return values[inside], space[:, inside]
        best = min(best, error) if inside.sum() == count else np.inf
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but {inside.sum()} were found")


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    wanted = min(wanted, len(matrix))
    if not matrix.any():
        return np.zeros(wanted), np.eye(len(matrix))[:, :wanted]
    parts = [enclosed(matrix, *interval) for interval in intervals(matrix, wanted)]
    values = np.concatenate([v for v, _ in parts])
    vectors = np.concatenate([q for _, q in parts], axis=1)
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order], vectors[:, order]
