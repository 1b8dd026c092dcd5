"""Silhouettes checked against their definition on built points."""

from __future__ import annotations

import math
import random

import pytest

from basketlens.operators import validity as V


def _silhouette(rows, label):
    groups = {}
    for r in rows:
        if label[r[0]] >= 0:
            groups.setdefault(label[r[0]], []).append(r)
    out = {}
    for own, members in groups.items():
        for r in members:
            def mean(others, n):
                return sum(math.dist(r[1:], o[1:]) for o in others) / n
            if len(members) == 1 or len(groups) == 1:
                out[r[0]] = 0.0
                continue
            a, b = mean(members, len(members) - 1), min(mean(o, len(o)) for g, o in groups.items() if g != own)
            out[r[0]] = (b - a) / max(a, b) if max(a, b) else 0.0
    return out


def test_silhouette_over_many_tasks(spark, monkeypatch):
    """Noise, a cluster of one, a labelling of one cluster, far and equal points."""
    monkeypatch.setattr(V, "HELD_SUMS", 100)
    rng = random.Random(3)
    rows = [(i, rng.gauss(0, 1), rng.choice([0.0, 1e3]), 5.0) for i in range(1, 120)] + [(i, 2.0, 2.0, 2.0) for i in range(200, 220)]
    labels = {"few": {r[0]: r[0] % 4 - 1 for r in rows}, "one": {r[0]: 7 for r in rows}, "single": {r[0]: 90 if r[0] == 1 else r[0] % 2 for r in rows}}
    long = spark.createDataFrame([(name, i, v) for name, of in labels.items() for i, v in of.items()], "labelling string, customer_id long, label int")
    got = V.silhouette_per_point(spark.createDataFrame(rows, "customer_id long, a double, b double, c double"), long, ["a", "b", "c"]).collect()
    for name, of in labels.items():
        want = _silhouette(rows, of)
        assert {r["customer_id"]: r["s"] for r in got if r["labelling"] == name} == pytest.approx(want, abs=1e-9), name
        assert all(r["label"] == of[r["customer_id"]] for r in got if r["labelling"] == name)


def test_clusters_on_one_spot_score_zero(spark):
    points = spark.createDataFrame([(i, 1.5) for i in range(6)], "customer_id long, a double")
    labels = points.selectExpr("'x' AS labelling", "customer_id", "int(customer_id % 2) AS label")
    assert [r["s"] for r in V.silhouette_per_point(points, labels, ["a"]).collect()] == [0.0] * 6
