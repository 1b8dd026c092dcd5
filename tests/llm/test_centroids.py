"""Centroid clustering against plain integer arithmetic on built vectors."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from basketlens.llm import centroids

R = random.Random(3)
SCHEMA = "id long, v array<double>, planes int, cluster string"


def plain(rows: dict[int, list[float]], k: int, rounds: int) -> tuple[dict, np.ndarray]:
    keys = list(rows)
    x = np.array([[int(np.floor(1024 * c)) for c in rows[i]] for i in keys])
    start = sorted(range(len(keys)), key=lambda i: hashlib.sha256(f"3:{keys[i]}".encode()).hexdigest())[:k]
    c = x[start]
    for _ in range(rounds):
        best = ((x[:, None] - c[None]) ** 2).sum(2).argmin(1)
        for j in set(best.tolist()):
            c[j] = x[best == j].sum(0) // (best == j).sum()
    far = ((x[:, None] - c[None]) ** 2).sum(2)
    return {i: (int(d.argmin()), int(d.min())) for i, d in zip(keys, far)}, c


def test_planes_keep_values_and_dot_products():
    x = np.random.default_rng(1).integers(-(1 << 20), 1 << 20, (50, 64))
    x[0], x[1] = -(1 << 20), (1 << 20) - 1
    packed = centroids.pack(x, 21)
    assert (centroids.unpack(packed) == x).all()
    assert (centroids.dots(packed, packed[3]) == x @ x[3]).all()
    assert (centroids.dots(packed, packed) == (x * x).sum(1)).all()


@pytest.mark.parametrize("scale", [0.3, 90.0])
def test_clusters_equal_plain_arithmetic(spark, scale):
    rows = {i: [R.uniform(-scale, scale) for _ in range(64)] for i in range(120)}
    rows |= {200 + i: rows[7] for i in range(60)}  # copies of one vector
    unusable = [(900, None), (901, []), (902, [0.1] * 63), (903, [None] + [0.1] * 63), (904, [float("nan")] * 64), (905, [float("inf")] * 64), (906, [1e30] * 64)]
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in [*rows.items(), *unusable]], SCHEMA).repartition(5)
    found = centroids.cluster(df, "id", "v", k=6, rounds=4)
    want, c = plain(rows, 6, 4)
    assert {r["key"]: (r["cluster"], r["distance"]) for r in found.assign().collect()} == want
    assert (found.centroids == c).all()
    assert sum(found.sizes) == len(rows) and sum(found.inertia) == sum(d for _, d in want.values())


def test_few_vectors_and_none(spark):
    same = spark.createDataFrame([(i, [0.5] * 64, 1, "x") for i in (1, 1, 2)], SCHEMA)
    found = centroids.cluster(same, "id", "v", k=8, rounds=2)
    # Three equal vectors start three centroids; ties go to the first, and the others stay empty.
    assert found.sizes == [3, 0, 0] and [r["cluster"] for r in found.assign().collect()] == [0, 0, 0]
    none = centroids.cluster(same.limit(0), "id", "v", k=8, rounds=2)
    assert none.assign().collect() == [] and none.sizes == []
