"""Classification metrics and model comparisons against brute-force Python on built rows."""

from __future__ import annotations

import math
from itertools import product

import pytest
from pyspark.sql import functions as F
from basketlens.operators.metrics import binary_metrics, mcnemar_exact, pairwise_mcnemar

# Scores with ties across classes, a tie exactly at the 0.5 threshold and a null score.
ROWS = [(1, 0.9), (0, 0.9), (1, 0.8), (1, 0.5), (0, 0.5), (0, 0.3), (1, 0.3),
        (0, 0.1), (0, 0.1), (1, None), (0, 0.7)]


def brute_force(rows, threshold=0.5):
    rows = [(y, s) for y, s in rows if s is not None]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    tp = sum(1 for y, s in rows if y == 1 and s >= threshold)
    fp = sum(1 for y, s in rows if y == 0 and s >= threshold)
    fn = len(pos) - tp
    auc = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in product(pos, neg))
    auc /= len(pos) * len(neg)
    ap, prev = 0.0, 0.0
    for t in sorted({s for _, s in rows}, reverse=True):
        k_tp = sum(1 for y, s in rows if y == 1 and s >= t)
        k_all = sum(1 for _, s in rows if s >= t)
        rec = k_tp / len(pos)
        ap += (rec - prev) * (k_tp / k_all)
        prev = rec
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    return dict(tp=tp, fp=fp, fn=fn, precision=precision, recall=recall, f1=f1,
                roc_auc=auc, avg_precision=ap)


def test_binary_metrics_match_brute_force(spark):
    df = spark.createDataFrame(ROWS, "label int, score double")
    got = binary_metrics(df.filter(F.col("score").isNotNull())).collect()[0].asDict()
    want = brute_force(ROWS)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-12), k


def test_binary_metrics_by_group(spark):
    rows = [("a", y, s) for y, s in ROWS if s is not None] + [("b", 1, 0.2), ("b", 0, 0.6)]
    df = spark.createDataFrame(rows, "g string, label int, score double")
    got = {r["g"]: r for r in binary_metrics(df, by=["g"]).collect()}
    assert got["a"]["roc_auc"] == pytest.approx(brute_force(ROWS)["roc_auc"])
    assert got["b"]["roc_auc"] == 0.0
    assert got["b"]["precision"] == 0.0 and got["b"]["f1"] == 0.0


def test_single_class_has_no_auc(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.7)], "label int, score double")
    row = binary_metrics(df).collect()[0]
    assert row["roc_auc"] is None
    assert row["avg_precision"] == pytest.approx(1.0)


def exact_mcnemar(b, c):
    n = b + c
    if n == 0:
        return 1.0
    return min(1.0, 2 * sum(math.comb(n, i) for i in range(min(b, c) + 1)) / 2 ** n)


@pytest.mark.parametrize("b,c,p", [(20, 22, 0.87761433), (15, 25, 0.15385994),
                                   (27, 121, 2.0804837e-15), (0, 0, 1.0), (5, 5, 1.0),
                                   (0, 9, 0.00390625)])
def test_mcnemar_exact_values(spark, b, c, p):
    df = spark.createDataFrame([(b, c)], "b bigint, c bigint")
    got = mcnemar_exact(df).collect()[0]["p_value"]
    assert got == pytest.approx(p, rel=1e-6)
    assert got == pytest.approx(exact_mcnemar(b, c), rel=1e-9)


def test_pairwise_mcnemar_counts_and_symmetry(spark):
    # Three models on the same six customers; correct flags chosen by hand.
    flags = {"m1": [1, 1, 1, 0, 0, 1], "m2": [1, 0, 0, 0, 1, 1], "m3": [0, 0, 0, 0, 0, 0]}
    rows = [(m, i, bool(v)) for m, vs in flags.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "model string, customer_id bigint, correct boolean")
    got = {(r["model_a"], r["model_b"]): r for r in pairwise_mcnemar(df).collect()}
    assert len(got) == 6
    for (a, b_), r in got.items():
        fa, fb = flags[a], flags[b_]
        assert r["b"] == sum(1 for x, y in zip(fa, fb) if x and not y)
        assert r["c"] == sum(1 for x, y in zip(fa, fb) if y and not x)
        assert r["p_value"] == pytest.approx(got[(b_, a)]["p_value"])
        assert r["p_value"] == pytest.approx(exact_mcnemar(r["b"], r["c"]))
