"""Feed-forward theft detector for one group of samples: sigmoid hidden
layers, a softmax output and cross-entropy loss, trained with L-BFGS
(at most ``max_iter`` iterations, stopping when the relative loss change
falls below ``tol``), as MLlib's multilayer perceptron does."""

from __future__ import annotations

import numpy as np


def _unpack(theta: np.ndarray, layers):
    out, pos = [], 0
    for n_in, n_out in zip(layers[:-1], layers[1:]):
        W = theta[pos:pos + n_in * n_out].reshape(n_in, n_out)
        pos += n_in * n_out
        b = theta[pos:pos + n_out]
        pos += n_out
        out.append((W, b))
    return out


def _forward(params, X):
    acts = [X]
    for i, (W, b) in enumerate(params):
        z = acts[-1] @ W + b
        if i < len(params) - 1:
            acts.append(1.0 / (1.0 + np.exp(-np.clip(z, -500, 500))))
        else:
            z = z - z.max(1, keepdims=True)
            e = np.exp(z)
            acts.append(e / e.sum(1, keepdims=True))
    return acts


def _loss_grad(theta, layers, X, Y):
    params = _unpack(theta, layers)
    acts = _forward(params, X)
    n = len(X)
    loss = -np.sum(Y * np.log(np.maximum(acts[-1], 1e-300))) / n
    delta = (acts[-1] - Y) / n
    grads = []
    for i in range(len(params) - 1, -1, -1):
        W, _ = params[i]
        grads.append((acts[i].T @ delta, delta.sum(0)))
        if i > 0:
            delta = (delta @ W.T) * acts[i] * (1.0 - acts[i])
    grads.reverse()
    return loss, np.concatenate([np.concatenate([gW.ravel(), gb]) for gW, gb in grads])


def _lbfgs(f, x, max_iter: int, tol: float, memory: int = 10):
    loss, g = f(x)
    s_hist, y_hist = [], []
    for _ in range(max_iter):
        q = g.copy()
        alphas = []
        for s, yv in reversed(list(zip(s_hist, y_hist))):
            a = s @ q / (yv @ s)
            alphas.append(a)
            q -= a * yv
        if s_hist:
            q *= (s_hist[-1] @ y_hist[-1]) / (y_hist[-1] @ y_hist[-1])
        else:
            q /= max(np.linalg.norm(q), 1e-12)
        for (s, yv), a in zip(zip(s_hist, y_hist), reversed(alphas)):
            q += s * (a - yv @ q / (yv @ s))
        direction = -q
        slope = g @ direction
        if slope >= 0:
            direction, slope = -g, -(g @ g)
        step = 1.0
        for _ in range(30):
            new_x = x + step * direction
            new_loss, new_g = f(new_x)
            if new_loss <= loss + 1e-4 * step * slope:
                break
            step *= 0.5
        else:
            break
        s, yv = new_x - x, new_g - g
        if yv @ s > 1e-12:
            s_hist.append(s)
            y_hist.append(yv)
            if len(s_hist) > memory:
                s_hist.pop(0)
                y_hist.pop(0)
        change = abs(loss - new_loss) / max(abs(new_loss), 1e-12)
        x, loss, g = new_x, new_loss, new_g
        if change < tol:
            break
    return x


def fit_mlp(X, y, layers=(28, 50, 10, 2), seed: int = 1234, max_iter: int = 100, tol: float = 1e-6) -> dict:
    """Train on features ``X`` (unscaled) and labels ``y`` in {0, 1}. The input
    width is taken from ``X``."""
    layers = [X.shape[1], *list(layers)[1:]]
    rng = np.random.default_rng(seed)
    parts = []
    for n_in, n_out in zip(layers[:-1], layers[1:]):
        bound = np.sqrt(6.0 / (n_in + n_out))
        parts.append(rng.uniform(-bound, bound, n_in * n_out))
        parts.append(np.zeros(n_out))
    theta = np.concatenate(parts)
    Y = np.eye(layers[-1])[y.astype(int)]
    theta = _lbfgs(lambda t: _loss_grad(t, layers, X, Y), theta, max_iter, tol)
    return {"kind": "mlp", "layers": layers, "theta": theta.tolist()}


def theft_probability(model: dict, X: np.ndarray) -> np.ndarray:
    params = _unpack(np.asarray(model["theta"]), model["layers"])
    return _forward(params, X)[-1][:, 1]
