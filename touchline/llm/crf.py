"""A linear-chain conditional random field with two labels, for lines of text.

With two labels every message of the forward and backward passes is one
log-odds value, so whole batches of chains run as a few vectors.  The same
passes give marginals (with log-sum-exp) or the Viterbi labels (with maximum:
a line is on the best path if its best score with label 1 is the higher one).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Crf:
    """Weights of label 1 against label 0 (the last one is the constant) and scores of label pairs."""

    weights: np.ndarray
    pairs: np.ndarray

    def unary(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights[:-1] + self.weights[-1]

    def log_odds(self, x: np.ndarray, first: np.ndarray, best_path: bool = False) -> np.ndarray:
        """Log-odds of label 1 for every line; chain k has lines first[k] to first[k + 1]."""
        forward, backward = _messages(self.unary(x), first, self.pairs, np.maximum if best_path else np.logaddexp)
        return forward + backward


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def _messages(u: np.ndarray, first: np.ndarray, t: np.ndarray, join) -> tuple[np.ndarray, np.ndarray]:
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    start, size = first[:-1][order], size[order]
    forward, backward = u.astype(float), np.zeros(len(u))
    for step in range(1, int(size[0]) if len(size) else 0):
        live = np.searchsorted(-size, -step, "left")
        at = start[:live] + step
        a = forward[at - 1]
        forward[at] = u[at] + join(t[0, 1], a + t[1, 1]) - join(t[0, 0], a + t[1, 0])
        at = start[:live] + size[:live] - 1 - step
        b = u[at + 1] + backward[at + 1]
        backward[at] = join(t[1, 0], b + t[1, 1]) - join(t[0, 0], b + t[0, 1])
    return forward, backward


def fit(x: np.ndarray, first: np.ndarray, y: np.ndarray, rounds: int = 500, rate: float = 0.1, ridge: float = 1e-5) -> Crf:
    """Fit by gradient ascent (Adam) on the mean log-likelihood of the labelled chains."""
    n, d = x.shape
    theta, m, v = np.zeros(d + 5), np.zeros(d + 5), np.zeros(d + 5)
    follows = np.ones(n, bool)
    follows[first[:-1][np.diff(first) > 0]] = False
    at = np.flatnonzero(follows)
    seen = np.bincount(2 * y[at - 1] + y[at], minlength=4)
    for k in range(1, rounds + 1):
        model = Crf(theta[: d + 1], theta[d + 1 :].reshape(2, 2))
        u = model.unary(x)
        forward, backward = _messages(u, first, model.pairs, np.logaddexp)
        wrong = y - sigmoid(forward + backward)
        a, b, t = forward[at - 1], u[at] + backward[at], model.pairs
        joint = np.stack([np.full(len(at), t[0, 0]), t[0, 1] + b, t[1, 0] + a, t[1, 1] + a + b])
        joint = np.exp(joint - joint.max(0)) if len(at) else joint
        grad = np.concatenate([wrong @ x, [wrong.sum()], seen - (joint / joint.sum(0)).sum(1)]) / max(n, 1) - ridge * theta
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        theta = theta + rate * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-9)
    return Crf(theta[: d + 1], theta[d + 1 :].reshape(2, 2))
