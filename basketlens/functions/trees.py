"""Small binary classifiers on numpy arrays, for fits that run side by side in tasks.

A tree is grown level by level on binned inputs. Each split takes the cut that
most raises sum(pull)^2 / sum(weight) of the two sides, and a leaf's value is
sum(pull) / sum(weight). With pull = weight * label this is the Gini criterion
and the share of positives; with gradients and curvatures of the log loss it is
a boosting step. All trees have full depth: a node that isn't split sends every
row to the left.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 64
LOGISTIC_STEPS = 2000


@dataclass
class Fitted:
    """Trees as arrays in level order (`trees` of them), or a linear model in `value` if there are none."""

    trees: int = 0
    depth: int = 0
    base: float = 0.0
    split_on: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int8))
    cut: np.ndarray = field(default_factory=lambda: np.zeros(0))
    value: np.ndarray = field(default_factory=lambda: np.zeros(0))
    gains: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def raw(self, x: np.ndarray) -> np.ndarray:
        """`base` plus the sum of all trees' values, or the linear score."""
        if not self.trees:
            return self.base + x @ self.value
        total, rows, inner = np.full(len(x), self.base), np.arange(len(x)), (1 << self.depth) - 1
        for on, cut, value in zip(*[a.reshape(self.trees, -1) for a in (self.split_on, self.cut, self.value)]):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, on[node]] > cut[node])
            total += value[node - inner]
        return total


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _binned(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bin of every value, and per input the highest value of each bin but the last."""
    cuts = np.full((x.shape[1], BINS - 1), np.inf)
    bins = np.zeros(x.shape, np.int64)
    for j, column in enumerate(x.T):
        edges = np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1], method="lower"))
        cuts[j, : len(edges)] = edges
        bins[:, j] = np.searchsorted(edges, column)
    return bins, cuts


def _grow(bins, cuts, pull, weight, depth: int, least: float, penalty: float, choose):
    """One tree (inputs split on, cuts, values), the gain of each input, and every row's leaf.

    Sides have a weight of `least` or more; `choose(nodes)` says which inputs each node may use.
    """
    n, d = bins.shape
    node, gains = np.zeros(n, np.int64), np.zeros(d)
    split_on, cut = np.zeros((1 << depth) - 1, np.int8), np.full((1 << depth) - 1, np.inf)

    def worth(a, b):
        return a * a / np.maximum(b + penalty, 1e-12)

    for level in range(depth):
        nodes = 1 << level
        cell = ((node[:, None] * d + np.arange(d)) * BINS + bins).ravel()
        pulls, weights = [np.bincount(cell, np.repeat(v, d), nodes * d * BINS).reshape(nodes, d, BINS).cumsum(axis=2) for v in (pull, weight)]
        left, right = weights[:, :, :-1], weights[:, :, -1:] - weights[:, :, :-1]
        gain = worth(pulls[:, :, :-1], left) + worth(pulls[:, :, -1:] - pulls[:, :, :-1], right) - worth(pulls[:, :, -1:], weights[:, :, -1:])
        gain = np.where((left >= least) & (right >= least) & choose(nodes)[:, :, None], gain, 0).reshape(nodes, -1)
        best = gain.argmax(axis=1)
        most = gain[np.arange(nodes), best]
        on, at = np.divmod(best, BINS - 1)
        real = most > 1e-9
        here = slice(nodes - 1, 2 * nodes - 1)
        split_on[here], cut[here] = np.where(real, on, 0), np.where(real, cuts[on, at], np.inf)
        np.add.at(gains, on[real], most[real])
        node = 2 * node + (bins[np.arange(n), on[node]] > np.where(real, at, BINS)[node])
    leaves = 1 << depth
    value = np.bincount(node, pull, leaves) / np.maximum(np.bincount(node, weight, leaves) + penalty, 1e-12)
    return (split_on, cut, value), gains, node


def _together(grown: list, depth: int, base: float = 0.0) -> Fitted:
    split_on, cut, value = (np.concatenate(a) for a in zip(*[tree for tree, _ in grown]))
    return Fitted(len(grown), depth, base, split_on, cut, value, sum(gains for _, gains in grown))


def fit_forest(x, y, weight, trees: int, depth: int, seed: int, resample: bool = True) -> Fitted:
    """Trees on resampled rows that see the root of the number of inputs at each node; or on all rows and inputs."""
    rng, (bins, cuts), d = np.random.default_rng(seed), _binned(x), x.shape[1]
    seen = max(1, round(d ** 0.5)) if resample else d
    grown = []
    for _ in range(trees):
        drawn = weight * np.bincount(rng.integers(0, len(x), len(x)), minlength=len(x)) if resample else weight
        grown.append(_grow(bins, cuts, drawn * y, drawn, depth, 1e-9, 0.0, lambda nodes: rng.random((nodes, d)).argsort(axis=1) < seen)[:2])
    return _together(grown, depth)


def fit_boosted(x, y, weight, trees: int, depth: int, step: float, seed: int, rows: float = 1.0, inputs: float = 1.0) -> Fitted:
    """Trees that each correct the log loss of those before, on a share of the rows and inputs."""
    rng, (bins, cuts), d = np.random.default_rng(seed), _binned(x), x.shape[1]
    base = float(np.log(max((weight * y).sum(), 1e-3) / max((weight * (1 - y)).sum(), 1e-3)))
    raw, grown = np.full(len(x), base), []
    for _ in range(trees):
        p = sigmoid(raw)
        used = weight * (rng.random(len(x)) < rows)
        seen = rng.permutation(d) < max(1, round(inputs * d))
        (on, cut, value), gains, leaf = _grow(bins, cuts, used * (y - p), used * p * (1 - p), depth, 1.0, 1.0, lambda nodes: np.tile(seen, (nodes, 1)))
        raw += step * value[leaf]
        grown.append(((on, cut, step * value), gains))
    return _together(grown, depth, base)


def fit_logistic(x, y, weight, penalty: float = 1.0) -> Fitted:
    """Logistic regression on standardised inputs, given back for the inputs as they are.

    Every step uses an upper bound of the curvature, so the loss never rises.
    """
    mean, spread = x.mean(axis=0), x.std(axis=0)
    spread = np.where(spread > 0, spread, np.inf)
    z = np.c_[np.ones(len(x)), (x - mean) / spread]
    shrink = np.diag([0.0, *np.full(x.shape[1], penalty)])
    bound = np.linalg.inv(z.T @ (z * weight[:, None]) / 4 + shrink)
    beta = np.zeros(z.shape[1])
    for _ in range(LOGISTIC_STEPS):
        step = bound @ (z.T @ (weight * (y - sigmoid(z @ beta))) - shrink @ beta)
        beta += step
        if np.abs(step).max() < 1e-7:
            break
    slopes = beta[1:] / spread
    return Fitted(base=float(beta[0] - slopes @ np.where(np.isfinite(spread), mean, 0)), value=slopes)
