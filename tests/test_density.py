"""Density clustering and connected components checked against brute force on built points."""

from __future__ import annotations

import math
import random

from basketlens.operators.density import connected_components, dbscan

COLS = ["a", "b", "c", "d"]


def _points():
    rng = random.Random(5)
    rows = []
    key = 1
    # Two tight groups, a loose chain between nothing, scattered noise.
    for cx in (0.0, 3.0):
        for _ in range(40):
            rows.append((key, *[round(cx + rng.gauss(0, 0.15), 3) for _ in COLS]))
            key += 1
    for i in range(12):
        rows.append((key, round(-3 + 0.3 * i, 3), 5.0, 5.0, 5.0))
        key += 1
    for _ in range(20):
        rows.append((key, *[round(rng.uniform(-6, 6), 3) for _ in COLS]))
        key += 1
    # Repeated vectors: six identical customers form a core group on their own.
    for _ in range(6):
        rows.append((key, 8.0, 8.0, 8.0, 8.0))
        key += 1
    return rows


def _brute_dbscan(rows, eps, min_points):
    ids = [r[0] for r in rows]
    vec = {r[0]: r[1:] for r in rows}
    nb = {i: [j for j in ids if math.dist(vec[i], vec[j]) <= eps] for i in ids}
    core = {i for i in ids if len(nb[i]) >= min_points}
    comp = {}
    for i in sorted(core):
        if i in comp:
            continue
        stack, comp[i] = [i], i
        while stack:
            u = stack.pop()
            for v in nb[u]:
                if v in core and v not in comp:
                    comp[v] = i
                    stack.append(v)
    label = dict(comp)
    for i in ids:
        if i not in core:
            cands = [(math.dist(vec[i], vec[j]), comp[j]) for j in nb[i] if j in core]
            if cands:
                label[i] = min(cands)[1]
    order = {lab: n for n, lab in enumerate(sorted(set(label.values())))}
    return {i: (order[label[i]] if i in label else -1, i in core) for i in ids}


def test_dbscan_matches_brute_force(spark):
    rows = _points()
    df = spark.createDataFrame(rows, "customer_id long, a double, b double, c double, d double")
    got = {r["customer_id"]: (r["label"], r["is_core"]) for r in dbscan(df, COLS, 0.5, 5).collect()}
    assert got == _brute_dbscan(rows, 0.5, 5)


def test_components_of_a_long_path(spark):
    # A path of 400 vertices numbered so that the smallest id sits in the middle.
    order = list(range(200, 400)) + list(range(0, 200))
    edges = [(order[i], order[i + 1]) for i in range(len(order) - 1)] + [(1000, 1001)]
    verts = spark.createDataFrame([(v,) for v in order + [1000, 1001, 2000]], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["label"] for r in connected_components(verts, e).collect()}
    assert {v: got[v] for v in order} == {v: 0 for v in order}
    assert got[1000] == got[1001] == 1000 and got[2000] == 2000
