"""Exact neighbour search checked against brute force on built points."""

from __future__ import annotations

import math
import random

import pytest

from basketlens.operators import neighbors as N

COLS = ["a", "b", "c", "d"]


def _points():
    rng = random.Random(7)
    rows = []
    for i in range(1, 301):
        rows.append((i, *[round(rng.gauss(0, 1), 2) for _ in COLS]))
    # Repeated vectors (a group of identical customers) and exact distance ties.
    for i in range(301, 311):
        rows.append((i, 0.5, 0.5, 0.5, 0.5))
    rows.append((311, 1.0, 0.0, 0.0, 0.0))
    rows.append((312, -1.0, 0.0, 0.0, 0.0))
    rows.append((313, 0.0, 0.0, 0.0, 0.0))
    # A far outlier whose neighbours lie well outside its grid neighbourhood.
    rows.append((314, 40.0, -35.0, 25.0, 30.0))
    return rows


def _brute(rows, k):
    out = {}
    for q in rows:
        d = sorted((math.dist(q[1:], r[1:]), r[0]) for r in rows)
        out[q[0]] = [rid for _, rid in d[:k]]
    return out


@pytest.mark.parametrize("pairs,per_bucket,copies", [(0, 200_000, 200_000), (10**12, 37, 200_000),
                                                     (10**12, 37, 0)])
def test_knn_matches_brute_force(spark, monkeypatch, pairs, per_bucket, copies):
    # pairs=0 searches the grid round by round; a huge bound compares every
    # query with every reference over several buckets, with the query copies
    # broadcast or (copies=0) shuffled.
    monkeypatch.setattr(N, "BRUTE_FORCE_PAIRS", pairs)
    monkeypatch.setattr(N, "REFS_PER_BUCKET", per_bucket)
    monkeypatch.setattr(N, "BROADCAST_COPIES", copies)
    rows = _points()
    df = spark.createDataFrame(rows, "customer_id long, a double, b double, c double, d double")
    k = 6
    got = N.knn(df, df, k, COLS).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r["qid"], []).append((r["dist"], r["rid"]))
    expect = _brute(rows, k)
    assert set(by_q) == set(expect)
    for qid, cand in by_q.items():
        assert [rid for _, rid in sorted(cand)] == expect[qid], qid


def test_kth_neighbour_distance_counts_repeats(spark):
    rows = _points()
    df = spark.createDataFrame(rows, "customer_id long, a double, b double, c double, d double")
    got = {r["customer_id"]: r["kdist"] for r in N.kth_neighbour_distance(df, COLS, 5).collect()}
    for q in rows:
        d = sorted(math.dist(q[1:], r[1:]) for r in rows)
        assert got[q[0]] == pytest.approx(d[4], abs=1e-9), q[0]


def test_knn_queries_outside_reference_range(spark, monkeypatch):
    monkeypatch.setattr(N, "BRUTE_FORCE_PAIRS", 0)
    rng = random.Random(11)
    # A dense blob of references beside sparse ones; queries lie partly beyond them.
    refs = [(i, *[round(rng.gauss(0, 0.01), 4) for _ in COLS]) for i in range(1, 201)]
    refs += [(i, *[round(rng.uniform(-3, 3), 3) for _ in COLS]) for i in range(201, 261)]
    queries = [(1000 + i, *[round(rng.uniform(-6, 6), 3) for _ in COLS]) for i in range(40)]
    schema = "customer_id long, a double, b double, c double, d double"
    got = N.knn(spark.createDataFrame(queries, schema), spark.createDataFrame(refs, schema),
                4, COLS).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r["qid"], []).append((r["dist"], r["rid"]))
    for q in queries:
        expect = [rid for _, rid in sorted((math.dist(q[1:], r[1:]), r[0]) for r in refs)[:4]]
        assert [rid for _, rid in sorted(by_q[q[0]])] == expect, q[0]


def test_knn_over_many_blocks(spark, monkeypatch):
    """Points in small blocks, many of them equal, and weights: as brute force."""
    monkeypatch.setattr(N, "BRUTE_FORCE_PAIRS", 0)
    monkeypatch.setattr(N, "BLOCK_POINTS", 24)
    rng = random.Random(5)
    refs = [(i, *[float(rng.choice([0, 0, 1, 2, 5])) if i % 2 else rng.gauss(0, 2) for _ in COLS], rng.randrange(1, 4)) for i in range(500)]
    queries = [r[:5] for r in refs[:300]] + [(9000, 30.0, -20.0, 1.0, 2.0)]
    schema = "customer_id long, a double, b double, c double, d double"
    got = {}
    for r in N.knn(spark.createDataFrame(queries, schema), spark.createDataFrame(refs, schema + ", n long"), 5, COLS, weight="n").collect():
        got.setdefault(r["qid"], []).append((r["dist"], r["rid"], r["cum_w"]))
    for q in queries:
        want, total = [], 0
        for _, rid, n in sorted((math.sqrt(sum((x - y) ** 2 for x, y in zip(q[1:], r[1:5]))), r[0], r[5]) for r in refs):
            if total < 5:
                total += n
                want.append((rid, total))
        assert [x[1:] for x in sorted(got[q[0]])] == want, q
