"""K-means for one group of days, run inside a grouped Spark task.

Lloyd iterations from a k-means++ start, stopping when no centroid moves more
than ``tol`` (Euclidean) or after ``max_iter`` rounds, as MLlib does. The
silhouette uses squared Euclidean distance through per-cluster moments, as
:mod:`meterlens.operators.clustering` does in SQL.
"""

from __future__ import annotations

import numpy as np


def sq_distances(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    """Differences are squared one centre at a time: the expanded form loses the
    distance between days that differ only by rounding."""
    return np.stack([((X - c) ** 2).sum(1) for c in C], axis=1)


def kmeans_pp(X: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++ seeding: each next centre drawn with probability D(x)^2."""
    centres = [X[rng.integers(len(X))]]
    d2 = ((X - centres[0]) ** 2).sum(1)
    for _ in range(1, k):
        total = d2.sum()
        if total <= 0:
            break
        i = rng.choice(len(X), p=d2 / total)
        centres.append(X[i])
        d2 = np.minimum(d2, ((X - X[i]) ** 2).sum(1))
    return np.array(centres)


def assign(X: np.ndarray, C: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre (ties to the lowest index) and its squared distance."""
    D = sq_distances(X, C)
    a = D.argmin(1)
    return a, D[np.arange(len(X)), a]


def fit(X: np.ndarray, k: int, seed: int = 1, max_iter: int = 20, tol: float = 1e-4):
    """Centroids, assignment and squared distances of a k-means fit. A cluster left
    empty takes the day farthest from its centre."""
    rng = np.random.default_rng(seed)
    C = kmeans_pp(X, k, rng)
    for _ in range(max_iter):
        a, _ = assign(X, C)
        new = C.copy()
        for j in range(len(C)):
            members = a == j
            if members.any():
                new[j] = X[members].mean(0)
        moved = np.sqrt(((new - C) ** 2).sum(1)).max()
        C = new
        if moved <= tol:
            break
    a, d = assign(X, C)
    for _ in range(len(C)):
        empty = np.flatnonzero(np.bincount(a, minlength=len(C)) == 0)
        if not len(empty) or not d.max() > 0:
            break
        C[empty[0]] = X[d.argmax()]
        a, d = assign(X, C)
    return C, a, d


def silhouette(X: np.ndarray, a: np.ndarray) -> float | None:
    """Mean silhouette with squared Euclidean distance; None with fewer than
    two non-empty clusters."""
    labels = np.unique(a)
    if len(labels) < 2:
        return None
    idx = np.searchsorted(labels, a)
    n = np.bincount(idx).astype(float)
    Y = np.zeros((len(labels), X.shape[1]))
    np.add.at(Y, idx, X)
    xx = (X * X).sum(1)
    psi = np.bincount(idx, weights=xx)
    M = xx[:, None] + (psi / n)[None, :] - 2.0 * (X @ Y.T) / n[None, :]
    rows = np.arange(len(X))
    own_n = n[idx]
    with np.errstate(divide="ignore", invalid="ignore"):
        a_dist = M[rows, idx] * own_n / (own_n - 1)
        others = M.copy()
        others[rows, idx] = np.inf
        b_dist = others.min(1)
        s = (b_dist - a_dist) / np.maximum(a_dist, b_dist)
    s = np.where(own_n <= 1, 0.0, s)
    s = np.where((a_dist == 0) & (b_dist == 0), 0.0, s)
    return float(np.mean(s))


def sweep(X: np.ndarray, ks=range(2, 8), seed: int = 1, max_iter: int = 20, tol: float = 1e-4):
    """Fits for each k up to the number of distinct rows:
    a list of ``(k, cost, silhouette, centroids, assignment)``."""
    n_distinct = len(np.unique(X, axis=0))
    out = []
    for k in ks:
        if k > n_distinct:
            continue
        C, a, d = fit(X, k, seed, max_iter, tol)
        out.append((k, float(d.sum()), silhouette(X, a), C, a))
    return out


def choose(fits) -> tuple[int, float | None, int | None]:
    """Index into ``fits`` of the best k: highest positive silhouette, the
    smaller k on ties. Returns ``(k, silhouette, index)``; ``(1, None, None)``
    when no silhouette is positive."""
    best = None
    for i, (k, _, sil, _, _) in enumerate(fits):
        if sil is None or not sil > 0:
            continue
        if best is None or sil > fits[best][2] or (sil == fits[best][2] and k < fits[best][0]):
            best = i
    if best is None:
        return 1, None, None
    return fits[best][0], fits[best][2], best
