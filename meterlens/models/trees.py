"""Binary theft detectors for one group of samples: a decision tree, a random
forest and gradient-boosted trees, with MLlib's default settings.

Features are cut into at most ``max_bins`` bins (thresholds at quantiles, or
between distinct values when there are few), and each node's best split over
all features and thresholds is found from per-bin histograms in one pass.
A tree is a set of flat arrays, so it serialises to JSON and scores in a few
vectorised steps.
"""

from __future__ import annotations

import math

import numpy as np

MAX_DEPTH = 5
MAX_BINS = 32


def thresholds(X: np.ndarray, max_bins: int = MAX_BINS) -> list[np.ndarray]:
    out = []
    for f in range(X.shape[1]):
        u = np.unique(X[:, f])
        if len(u) <= max_bins:
            t = (u[:-1] + u[1:]) / 2.0
        else:
            t = np.unique(np.quantile(X[:, f], np.arange(1, max_bins) / max_bins))
        out.append(t)
    return out


def binned(X: np.ndarray, thr: list[np.ndarray]) -> np.ndarray:
    """Bin of each value: the number of thresholds below it."""
    return np.stack([np.searchsorted(t, X[:, f], side="left") for f, t in enumerate(thr)], axis=1)


def bins(X: np.ndarray, max_bins: int = MAX_BINS) -> tuple[list[np.ndarray], np.ndarray]:
    """Thresholds and bin numbers of ``X``, computed once per fit and shared
    by all the trees of an ensemble."""
    thr = thresholds(X, max_bins)
    return thr, binned(X, thr)


def _impurity(kind: str, w, s1, s2):
    with np.errstate(divide="ignore", invalid="ignore"):
        if kind == "gini":
            p = s1 / w
            return 1.0 - p * p - (1.0 - p) * (1.0 - p)
        mean = s1 / w
        return s2 / w - mean * mean


def grow(
    X: np.ndarray,
    y: np.ndarray,
    w: np.ndarray,
    kind: str = "gini",
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
    n_features: int | None = None,
    rng: np.random.Generator | None = None,
    binning: tuple[list[np.ndarray], np.ndarray] | None = None,
) -> dict:
    """Grow one tree. ``kind`` is 'gini' (y in {0, 1}, leaf = P(y = 1)) or
    'variance' (leaf = weighted mean of y). ``n_features`` random features are
    tried at each node when given. ``binning`` is :func:`bins` of ``X``."""
    thr, Xb = binning if binning is not None else bins(X, max_bins)
    n_feat = X.shape[1]
    n_bins = max(len(t) for t in thr) + 1
    offsets = np.arange(n_feat) * n_bins
    real_split = np.arange(n_bins - 1)[None, :] < np.array([len(t) for t in thr])[:, None]
    nodes = {"feature": [], "threshold": [], "left": [], "right": [], "value": []}

    def new_node(value):
        for key, v in zip(nodes, (-1, 0.0, -1, -1, value)):
            nodes[key].append(v)
        return len(nodes["value"]) - 1

    stack = []
    rows = np.flatnonzero(w > 0)
    wy = w * y
    wyy = w * y * y
    root = new_node(float(wy[rows].sum() / w[rows].sum()))
    stack.append((root, rows, 0))
    while stack:
        node, idx, depth = stack.pop()
        if depth >= max_depth or len(idx) < 2 or not real_split.any():
            continue
        flat = (Xb[idx] + offsets).ravel()
        size = n_feat * n_bins

        def hist(v):
            return np.bincount(flat, weights=np.repeat(v[idx], n_feat), minlength=size).reshape(n_feat, n_bins)

        cw, c1 = hist(w).cumsum(1), hist(wy).cumsum(1)
        c2 = hist(wyy).cumsum(1) if kind == "variance" else c1
        cnt = np.bincount(flat, minlength=size).reshape(n_feat, n_bins).cumsum(1)
        tw, t1, t2, tn = cw[:, -1:], c1[:, -1:], c2[:, -1:], cnt[:, -1:]
        parent = _impurity(kind, tw[0, 0], t1[0, 0], t2[0, 0])
        lw, l1, l2, ln = cw[:, :-1], c1[:, :-1], c2[:, :-1], cnt[:, :-1]
        rw, r1, r2, rn = tw - lw, t1 - l1, t2 - l2, tn - ln
        gain = parent - (lw / tw) * _impurity(kind, lw, l1, l2) - (rw / tw) * _impurity(kind, rw, r1, r2)
        ok = (ln >= 1) & (rn >= 1) & real_split
        if n_features is not None and n_features < n_feat:
            allowed = np.zeros(n_feat, dtype=bool)
            allowed[rng.choice(n_feat, n_features, replace=False)] = True
            ok &= allowed[:, None]
        gain = np.where(ok, gain, -np.inf)
        best = int(np.argmax(gain))
        f, b = divmod(best, n_bins - 1)
        if not gain[f, b] > 1e-12:
            continue
        go_left = Xb[idx, f] <= b
        li, ri = idx[go_left], idx[~go_left]
        left = new_node(float(wy[li].sum() / w[li].sum()))
        right = new_node(float(wy[ri].sum() / w[ri].sum()))
        nodes["feature"][node] = f
        nodes["threshold"][node] = float(thr[f][b])
        nodes["left"][node], nodes["right"][node] = left, right
        stack.append((left, li, depth + 1))
        stack.append((right, ri, depth + 1))
    return nodes


def predict_tree(tree: dict, X: np.ndarray) -> np.ndarray:
    feature = np.asarray(tree["feature"])
    threshold = np.asarray(tree["threshold"], dtype=float)
    left, right = np.asarray(tree["left"]), np.asarray(tree["right"])
    value = np.asarray(tree["value"], dtype=float)
    node = np.zeros(len(X), dtype=int)
    rows = np.arange(len(X))
    while True:
        inner = feature[node] >= 0
        if not inner.any():
            break
        f = np.where(inner, feature[node], 0)
        go_left = X[rows, f] <= threshold[node]
        node = np.where(inner, np.where(go_left, left[node], right[node]), node)
    return value[node]


def fit_decision_tree(X, y, seed: int = 0) -> dict:
    return {"kind": "dtc", "trees": [grow(X, y.astype(float), np.ones(len(y)))]}


def fit_random_forest(X, y, seed: int = 0, n_trees: int = 20) -> dict:
    """Trees on Poisson(1) bootstrap weights, ceil(sqrt(d)) features per node."""
    rng = np.random.default_rng(seed)
    k = int(math.ceil(math.sqrt(X.shape[1])))
    binning = bins(X)
    trees = []
    for _ in range(n_trees):
        w = rng.poisson(1.0, len(y)).astype(float)
        if w.sum() == 0:
            w[:] = 1.0
        trees.append(grow(X, y.astype(float), w, n_features=k, rng=rng, binning=binning))
    return {"kind": "rfc", "trees": trees}


def fit_gbt(X, y, seed: int = 0, rounds: int = 20, step: float = 0.1) -> dict:
    """Logistic-loss boosting on labels in {-1, 1}: the first tree fits the
    labels, each next one the negative gradient, added with weight ``step``."""
    signed = 2.0 * y.astype(float) - 1.0
    ones = np.ones(len(y))
    trees, weights = [], []
    margin = np.zeros(len(y))
    target = signed
    binning = bins(X)
    for r in range(rounds):
        tree = grow(X, target, ones, kind="variance", binning=binning)
        weight = 1.0 if r == 0 else step
        margin = margin + weight * predict_tree(tree, X)
        trees.append(tree)
        weights.append(weight)
        target = 4.0 * signed / (1.0 + np.exp(2.0 * signed * margin))
    return {"kind": "gbt", "trees": trees, "weights": weights}


def theft_probability(model: dict, X: np.ndarray) -> np.ndarray:
    if model["kind"] == "gbt":
        margin = sum(w * predict_tree(t, X) for t, w in zip(model["trees"], model["weights"]))
        return 1.0 / (1.0 + np.exp(-2.0 * margin))
    return np.mean([predict_tree(t, X) for t in model["trees"]], axis=0)
