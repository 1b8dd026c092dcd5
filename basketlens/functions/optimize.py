"""Minimisation where each evaluation is one pass over distributed rows.

``evaluate(points)`` takes a few parameter vectors and returns the value and the
exact gradient at each, as sums over all rows. An iteration tries several step
lengths along its direction in one job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

STEPS = (1.0, 0.3, 0.1, 0.01, 3.0)


@dataclass(frozen=True)
class Minimum:
    x: np.ndarray
    value: float
    iterations: int
    converged: bool


def ln_gamma(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithm of the gamma function of positive values, and its derivative.

    Values are moved up to 8 or more, where a short series is exact to rounding.
    """
    x = np.array(x, float)
    log, slope = np.zeros_like(x), np.zeros_like(x)
    for _ in range(8):
        small = x < 8
        log[small] -= np.log(x[small])
        slope[small] -= 1 / x[small]
        x[small] += 1
    s = 1 / (x * x)
    log += (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + (1 / 12 - s * (1 / 360 - s * (1 / 1260 - s * (1 / 1680 - s / 1188)))) / x
    slope += np.log(x) - 0.5 / x - s * (1 / 12 - s * (1 / 120 - s * (1 / 252 - s * (1 / 240 - s / 132))))
    return log, slope


def minimise(evaluate: Callable[[list[np.ndarray]], list[tuple[float, np.ndarray]]], x0: Sequence[float],
             max_iter: int = 200, gtol: float = 1e-7) -> Minimum:
    """Quasi-Newton (BFGS) search; ``converged`` only where the slope is gone, up to rounding of the sums."""
    x = np.asarray(x0, dtype=float)
    (f, g), eye = evaluate([x])[0], np.eye(len(x))
    inverse, fresh = eye, True
    for it in range(1, max_iter + 1):
        slope = np.abs(g).max()
        if not np.isfinite(f) or slope < gtol:
            return Minimum(x, f, it, bool(np.isfinite(f)))
        p = -inverse @ g
        p *= min(1.0, 5.0 / np.abs(p).max())
        tried = [x + step * p for step in STEPS]
        found = evaluate(tried)
        values = [v if np.isfinite(v) else np.inf for v, _ in found]
        best = int(np.argmin(values))
        if not values[best] < f:
            if fresh:
                return Minimum(x, f, it, bool(slope < 1e-4))
            inverse, fresh = eye, True  # the curvature misleads: go on straight downhill
            continue
        moved, turned = tried[best] - x, found[best][1] - g
        x, f, g, fresh = tried[best], values[best], found[best][1], False
        along = moved @ turned
        if along > 1e-14:
            left = eye - np.outer(moved, turned) / along
            inverse = left @ inverse @ left.T + np.outer(moved, moved) / along
    return Minimum(x, f, max_iter, False)
