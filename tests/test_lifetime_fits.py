"""Lifetime models recover the parameters of customers simulated from them."""

from __future__ import annotations

import math

import numpy as np
import pytest

from basketlens.functions.optimize import ln_gamma, minimise
from basketlens.operators.lifetime import fit_bgnbd, fit_gamma_gamma, purchase_likelihood, spend_likelihood


def test_gamma_function():
    x = np.array([1e-3, 0.5, 1, 2.5, 7.99, 8, 60, 1e5])
    log, slope = ln_gamma(x)
    assert np.allclose(log, [math.lgamma(v) for v in x], rtol=1e-12, atol=1e-12)
    steps = 1e-6 * x
    assert np.allclose(slope, [(math.lgamma(v + h) - math.lgamma(v - h)) / (2 * h) for v, h in zip(x, steps)], rtol=1e-5, atol=1e-6)


@pytest.mark.parametrize("likelihood, rows, at", [
    (purchase_likelihood, [[0, 1, 7], [0, 3, 9], [5, 9, 10]], [0.4, 2.0, 0.7, 1.6]), (spend_likelihood, [[1, 2, 9], [5, 40, 7]], [3.0, 4.0, 15.0])])
def test_gradients_are_exact(likelihood, rows, at):
    rows = np.array(rows, float)
    for i, slope in enumerate(likelihood(rows, *at)[1]):
        h = np.eye(len(at))[i] * 1e-6
        assert np.allclose(slope, (likelihood(rows, *(at + h))[0] - likelihood(rows, *(at - h))[0]) / 2e-6, rtol=1e-5, atol=1e-7)


def test_search_says_when_it_is_stuck():
    valley = minimise(lambda ps: [(float(p @ p), 2 * p) for p in ps], [3.0, -2.0])
    assert valley.converged and np.allclose(valley.x, 0, atol=1e-6)
    assert not minimise(lambda ps: [(0.0, np.ones(2)) for _ in ps], [3.0, -2.0]).converged


def test_parameters_of_simulated_customers_are_recovered(spark):
    rng, rows = np.random.default_rng(5), []
    r, alpha, a, b, p, q, v = 0.8, 40.0, 0.9, 2.5, 6.0, 4.0, 30.0
    for i in range(6000):
        rate, leave, age, now, bought = rng.gamma(r, 1 / alpha), rng.beta(a, b), 600.0 + i % 100, 0.0, []
        while True:
            now += rng.exponential(1 / rate)
            if now > age:
                break
            bought.append(now)
            if rng.random() < leave:
                break
        x = len(bought)
        spend = rng.gamma(p * x, 1 / rng.gamma(q, 1 / v)) / x if x else 0.0
        rows.append((i, x, bought[-1] if x else 0.0, age, float(spend)))
    df = spark.createDataFrame(rows, "customer_id long, frequency int, recency double, t_age double, monetary double")
    found, search = fit_bgnbd(df, penalty=0.0)
    assert search.converged
    assert all(math.isclose(found[n], value, rel_tol=0.25) for n, value in (("r", r), ("alpha", alpha), ("a", a), ("b", b)))
    spend, search, n = fit_gamma_gamma(df, penalty=0.0)
    assert search.converged and n == sum(x[1] > 0 for x in rows)
    assert all(math.isclose(spend[name], value, rel_tol=0.25) for name, value in (("p", p), ("q", q), ("v", v)))
