"""Principal components for one group of feature rows.

Components are the top eigenvectors of the centred covariance; rows are
projected without centring, as MLlib's PCA model does."""

from __future__ import annotations

import numpy as np


def fit(X: np.ndarray, k: int = 10, varying: bool = False) -> np.ndarray:
    """Components as a ``(d, k')`` matrix, ``k' = min(k, d)``. With ``varying``, directions
    in which the rows don't differ are left out, all but one."""
    if len(X) < 2:
        return np.eye(X.shape[1])[:, : min(k, X.shape[1])]
    cov = np.cov(X, rowvar=False)
    vals, vecs = np.linalg.eigh(np.atleast_2d(cov))
    order = np.argsort(vals)[::-1][: min(k, X.shape[1])]
    if varying:
        order = order[: max(1, int((vals[order] > 1e-12 * vals.max()).sum()))]
    comps = vecs[:, order]
    signs = np.sign(comps[np.argmax(np.abs(comps), axis=0), np.arange(comps.shape[1])])
    return comps * np.where(signs == 0, 1.0, signs)


def project(X: np.ndarray, comps: np.ndarray) -> np.ndarray:
    return X @ comps
