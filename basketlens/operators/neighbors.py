"""Exact nearest-neighbour and radius search in feature space, as joins.

Reference points lie in blocks of neighbouring points, cut at quantiles so that
dense regions get small blocks. A query is compared with the nearest block first.
Its k-th distance there bounds the search: only blocks whose box is that close can
hold nearer points, and the query is sent to those. Comparisons stay inside the task
that holds the block; only the nearest few of each block travel on.

Reference points carry a weight: identical vectors are collapsed to one
weighted point before searching, so a group of identical customers (however
large) costs one candidate, not a quadratic number of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.functions.ranking import row_number_by
from basketlens.functions.stats import with_row
from basketlens.session import cut_lineage

# (Query, reference) comparisons up to which queries are compared with every
# reference point directly.
BRUTE_FORCE_PAIRS = 20_000_000
# Reference rows per bucket when queries are compared with all of them.
REFS_PER_BUCKET = 200_000
# Query copies (queries x buckets, a counted number) up to which the copies
# are broadcast to the reference partitions instead of shuffled.
BROADCAST_COPIES = 200_000
# Reference points per block, and the number of blocks above which they get larger.
BLOCK_POINTS = 2_000
MOST_BLOCKS = 2_000
# Distances that a task holds at once.
HELD_DISTANCES = 2_000_000


def _dist(cols: Sequence[str], left: str = "q_", right: str = "r_"):
    return F.sqrt(sum(((F.col(f"{left}{c}") - F.col(f"{right}{c}")) ** 2 for c in cols),
                      F.lit(0.0)))


def choose_grid_dims(points: DataFrame, cols: Sequence[str], n: int = 3) -> list[str]:
    """The ``n`` dimensions with the most distinct values (best spread for a grid)."""
    counts = points.agg(*[F.approx_count_distinct(c).alias(c) for c in cols]).collect()[0]
    ranked = sorted(cols, key=lambda c: (-counts[c], list(cols).index(c)))
    return ranked[:min(n, len(cols))]


def grid_bounds(refs: DataFrame, dims: Sequence[str], per_cell: float) -> list[list[float]]:
    """Cell boundaries of each grid dimension: equal-frequency bins of the reference points.

    About (n / per_cell) ** (1 / len(dims)) bins per dimension, cut at
    approximate quantiles, so a cell holds at most about one bin's share of
    the points along every dimension however dense the region (one repeated
    value aside). Boundaries run from -inf to +inf, so every point, reference
    or query, falls in a cell.
    """
    dims = list(dims)
    n = refs.count()
    bins = max(1, int(round((max(n, 1) / float(per_cell)) ** (1.0 / len(dims)))))
    probs = [i / bins for i in range(1, bins)]
    cuts = (refs.select(*[F.col(d).cast("double").alias(d) for d in dims])
            .approxQuantile(dims, probs, 0.25 / bins) if probs and n else [[] for _ in dims])
    out = []
    for vals in cuts:
        inner = sorted({float(v) for v in vals if v is not None and math.isfinite(v)})
        out.append([float("-inf"), *inner, float("inf")])
    return out


def _with_cells(df: DataFrame, bounds: Sequence[Sequence[float]], dims: Sequence[str],
                prefix: str) -> DataFrame:
    """Add the cell index ``{prefix}c{i}`` of every grid dimension (binary search on its bounds)."""
    split = [(i, d) for i, d in enumerate(dims) if len(bounds[i]) >= 3]
    out = df
    if split:
        out = Bucketizer(splitsArray=[list(bounds[i]) for i, _ in split],
                         inputCols=[f"{prefix}{d}" for _, d in split],
                         outputCols=[f"_cell{i}" for i, _ in split],
                         handleInvalid="keep").transform(out)
    for i, _ in enumerate(dims):
        cell = F.col(f"_cell{i}") if len(bounds[i]) >= 3 else F.lit(0)
        out = out.withColumn(f"{prefix}c{i}", cell.cast("long"))
    return out.drop(*[f"_cell{i}" for i, _ in split])


def in_blocks(points: DataFrame, cols: Sequence[str], size: int, apart: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """``points`` in numbered blocks (``block``, from 1) of about ``size`` neighbouring points, and the blocks' boxes.

    Grid cells with more points are cut by a hash of ``cols`` and of ``apart``, which
    tells equal points apart. Boxes have one row per
    block, with its ends ``min_*`` and ``max_*`` along every column.
    """
    dims = choose_grid_dims(points, cols)
    bounds = grid_bounds(points, dims, size)
    celled, cell = _with_cells(points, bounds, dims, ""), F.lit(0)
    for i, cuts in enumerate(bounds):
        cell = cell * (len(cuts) - 1) + F.col(f"c{i}")
    celled = celled.select(*points.columns, cell.cast("long").alias("cell"))
    sizes = celled.groupBy("cell").agg(F.count(F.lit(1)).alias("in_cell"))
    dealt = cut_lineage(celled.join(sizes, "cell").withColumn("chunk", F.pmod(F.xxhash64(*cols, *apart), F.ceil(F.col("in_cell") / size))).drop("in_cell"))
    boxes = dealt.groupBy("cell", "chunk").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in cols for f in (F.min, F.max)])
    boxes = cut_lineage(row_number_by(boxes, ["cell", "chunk"], "block"))
    return dealt.join(boxes.select("cell", "chunk", "block"), ["cell", "chunk"]).drop("cell", "chunk"), boxes.drop("cell", "chunk")


def box_pairs(left: DataFrame, right: DataFrame, cols: Sequence[str], condition: Column) -> DataFrame:
    """Pairs of blocks (``i``, ``j``) that meet ``condition`` on their numbers, their distance ``gap`` and
    other columns of the boxes, prefixed ``i_`` and ``j_``. Only boxes are compared, one row per block."""
    one = left.select(F.col("block").alias("i"), *[F.col(c).alias(f"i_{c}") for c in left.columns if c != "block"])
    other = right.select(F.col("block").alias("j"), *[F.col(c).alias(f"j_{c}") for c in right.columns if c != "block"])
    apart = [F.greatest(F.lit(0.0), F.col(f"i_min_{c}") - F.col(f"j_max_{c}"), F.col(f"j_min_{c}") - F.col(f"i_max_{c}")) for c in cols]
    return one.join(other, F.lit(True)).withColumn("gap", F.sqrt(sum(g * g for g in apart))).filter(condition).select("i", "j")


def _expand_cells(df: DataFrame, rho: int, ndim: int, prefix: str,
                  last: Sequence[int] | None = None) -> DataFrame:
    """One row per cell within ``rho`` cells of the row's own cell: target cells t0..t{ndim-1}.

    With ``last`` (the highest cell index of each dimension) the box is cut
    to the grid, so no empty cells outside it are generated.
    """
    out = df
    for i in range(ndim):
        lo = F.col(f"{prefix}c{i}") - rho
        hi = F.col(f"{prefix}c{i}") + rho
        if last is not None:
            lo, hi = F.greatest(lo, F.lit(0).cast("long")), F.least(hi, F.lit(int(last[i])).cast("long"))
        out = out.withColumn(f"t{i}", F.explode(F.sequence(lo, hi)))
    return out


def _against_every_ref(pending: DataFrame, refs: DataFrame, n_refs: int,
                       n_pending: int) -> tuple[DataFrame, int]:
    """Every (pending query, reference) pair, as an equi-join on a reference bucket.

    References are spread over hash buckets of about ``REFS_PER_BUCKET`` rows
    and each pending query is copied once per bucket. Few copies are
    broadcast, so the references stay where they are; many are shuffled with
    the references by bucket. The bucket column ``_b`` is kept so that nearest
    candidates can be taken per bucket first. Returns the pairs and the
    number of buckets.
    """
    buckets = max(1, -(-int(n_refs) // REFS_PER_BUCKET))
    refs = refs.withColumn("_b", F.pmod(F.xxhash64("rid"), F.lit(buckets)))
    copies = pending.withColumn("_b", F.explode(F.sequence(F.lit(0).cast("long"),
                                                           F.lit(buckets - 1).cast("long"))))
    if int(n_pending) * buckets <= BROADCAST_COPIES:
        copies = F.broadcast(copies)
    return copies.join(refs, "_b"), buckets


def _nearest_in_block(k: int, cols: Sequence[str]):
    """The nearest points of one block for each of its queries, none farther than the query's ``reach``."""
    def search(queries: pd.DataFrame, refs: pd.DataFrame) -> pd.DataFrame:
        refs = refs.sort_values("rid")
        q, r = (side[[f"{p}_{c}" for c in cols]].to_numpy(float) for side, p in ((queries, "q"), (refs, "r")))
        reach, weight, r2 = queries["reach"].to_numpy(float), refs["w"].to_numpy(np.int64), (r * r).sum(1)
        rows = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        step = max(1, HELD_DISTANCES // max(len(r), 1))
        for at in range(0, len(q) if len(r) else 0, step):
            some, far = q[at : at + step], reach[at : at + step]
            q2 = (some * some).sum(1)
            apart = r2 - 2 * some @ r.T  # squared distances less q2, but for rounding
            limit = far * far - q2
            if len(r) >= k and np.isinf(far).any():
                limit = np.minimum(limit, np.partition(apart, k - 1, axis=1)[:, k - 1])
            i, j = np.nonzero(apart <= (limit + 1e-9 * (q2 + r2.max()))[:, None])
            dist = np.sqrt(sum((some[i, c] - r[j, c]) ** 2 for c in range(len(cols))))
            order = np.lexsort((j, dist, i))
            i, j, dist = i[order], j[order], dist[order]
            before = np.cumsum(weight[j]) - weight[j]
            first = np.searchsorted(i, i)
            kept = (before - before[first] < k) & (dist <= far[i])
            rows.append((i[kept] + at, j[kept], dist[kept]))
        i, j, dist = map(np.concatenate, zip(*rows))
        return pd.DataFrame({"qid": queries["qid"].to_numpy()[i], "rid": refs["rid"].to_numpy()[j], "dist": dist, "w": weight[j]})
    return search


def _nearest_by_blocks(q: DataFrame, r: DataFrame, k: int, cols: Sequence[str], n_queries: int, n_refs: int) -> DataFrame:
    """(qid, rid, dist, w): for every query the nearest points of each block that can hold one of its k nearest."""
    spots = [f"r_{c}" for c in cols]
    placed = cut_lineage(in_blocks(r, spots, max(BLOCK_POINTS, 4 * k, -(-n_refs // MOST_BLOCKS)), ["rid"])[0])
    # A few thousand boxes at most, however many points there are.
    boxes = placed.groupBy("block").agg(F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{f.__name__}_{c}") for c in spots for f in (F.min, F.max)]).toPandas()
    shared = q.sparkSession.sparkContext.broadcast((boxes["block"].to_numpy(np.int64), boxes["n"].to_numpy() >= k, *[
        boxes[[f"{f}_{c}" for c in spots]].to_numpy(float) for f in ("min", "max")]))
    # Many queries for few points: each block is copied for as many parts of its queries.
    parts = max(1, -(-n_queries // max(n_refs, 1)))
    copies = placed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def sent(first: bool):
        def run(batches):
            blocks, full, low, high = shared.value
            for batch in batches:
                for at in range(0, len(batch), 1000):
                    some = batch.iloc[at : at + 1000]
                    x = some[[f"q_{c}" for c in cols]].to_numpy(float)
                    gap = np.sqrt(sum(np.maximum(np.maximum(low[:, c] - x[:, c, None], x[:, c, None] - high[:, c]), 0) ** 2 for c in range(len(cols))))
                    home = np.argmin(np.where(full, gap, np.inf) if full.any() else gap, axis=1)
                    if first:
                        yield some.assign(block=blocks[home])
                    else:
                        near = gap <= some["reach"].to_numpy(float)[:, None]
                        near[np.arange(len(some)), home] = False
                        i, j = np.nonzero(near)
                        yield some.iloc[i].assign(block=blocks[j])
        return run

    def search(queries: DataFrame, first: bool) -> DataFrame:
        queries = queries.select("qid", *[f"q_{c}" for c in cols], "reach", F.pmod(F.xxhash64("qid"), F.lit(parts)).cast("int").alias("part"), F.lit(0).cast("long").alias("block"))
        to_blocks = queries.mapInPandas(sent(first), queries.schema)
        schema = q.select("qid").schema.add("rid", r.schema["rid"].dataType).add("dist", "double").add("w", "long")
        return to_blocks.groupBy("block", "part").cogroup(copies.withColumn("block", F.col("block").cast("long")).groupBy("block", "part")).applyInPandas(
            _nearest_in_block(k, cols), schema)

    home = cut_lineage(search(q.withColumn("reach", F.lit(float("inf"))), True))
    reach = home.groupBy("qid").agg(F.when(F.sum("w") >= k, F.max("dist")).otherwise(float("inf")).alias("reach"))
    return home.unionByName(search(q.join(reach, "qid"), False))


def knn(queries: DataFrame, refs: DataFrame, k: int, cols: Sequence[str],
        qid: str = "customer_id", rid: str = "customer_id", weight: str | None = None) -> DataFrame:
    """The nearest reference points of every query, exactly.

    Returns (qid, rid, dist, w, cum_w): for each query the reference points in
    (dist, rid) order up to and including the one where the cumulative weight
    first reaches ``k`` (with unit weights: exactly the k nearest, ties by
    lower rid). Queries and references are separate tables; a query may
    appear among the references (it is then its own neighbour at distance 0).
    A point without a value in some column has no distance to others: among many
    points it is nobody's neighbour, and its own are those of lowest rid.
    """
    cols = list(cols)
    q = cut_lineage(queries.select(F.col(qid).alias("qid"), *[F.col(c).cast("double").alias(f"q_{c}") for c in cols]))
    r = cut_lineage(refs.select(F.col(rid).alias("rid"), *[F.col(c).cast("double").alias(f"r_{c}") for c in cols],
                                (F.col(weight) if weight else F.lit(1)).cast("long").alias("w")))
    n_queries, n_refs = q.count(), r.count()
    nearest = Window.partitionBy("qid").orderBy("dist", "rid")
    if n_queries * n_refs <= BRUTE_FORCE_PAIRS:
        cand, buckets = _against_every_ref(q, r, n_refs, n_queries)
        cand = cand.withColumn("dist", _dist(cols))
        if buckets > 1:
            # Nearest k per (query, bucket) first, so no window holds a
            # query's comparisons with every reference.
            wb = Window.partitionBy("qid", "_b").orderBy("dist", "rid")
            cand = cand.withColumn("_cw", F.sum("w").over(wb.rowsBetween(Window.unboundedPreceding, 0))).filter(F.col("_cw") - F.col("w") < k)
        cand = cand.select("qid", "rid", "dist", "w")
    else:
        def whole(prefix: str) -> Column:
            return F.coalesce(~F.isnan(sum((F.col(f"{prefix}_{c}") for c in cols), F.lit(0.0))), F.lit(False))
        lowest = r.orderBy("rid").limit(k).select("rid", F.lit(None).cast("double").alias("dist"), "w")
        cand = _nearest_by_blocks(q.filter(whole("q")), r.filter(whole("r")), k, cols, n_queries, n_refs).unionByName(
            q.filter(~whole("q")).select("qid").join(F.broadcast(lowest), F.lit(True)))
    ranked = cand.withColumn("cum_w", F.sum("w").over(nearest.rowsBetween(Window.unboundedPreceding, 0)))
    return cut_lineage(ranked.filter(F.col("cum_w") - F.col("w") < k).select("qid", "rid", "dist", "w", "cum_w"))


def distinct_points(points: DataFrame, cols: Sequence[str], key: str = "customer_id") -> tuple[DataFrame, DataFrame]:
    """Collapse identical vectors: (pid, cols..., w) and the (key, pid) map back.

    pid is the smallest key holding that vector.
    """
    cols = list(cols)
    grouped = points.groupBy(*cols).agg(F.min(key).alias("pid"), F.count(F.lit(1)).alias("w"))
    members = points.join(grouped.select(*cols, "pid"), cols).select(key, "pid")
    return grouped, members


def kth_neighbour_distance(points: DataFrame, cols: Sequence[str], k: int = 5,
                           key: str = "customer_id") -> DataFrame:
    """Distance from each point to its k-th nearest point, itself counted first.

    Identical points are neighbours at distance 0. Null when fewer than k
    points exist. Returns (key, kdist).
    """
    pts, members = distinct_points(points, cols, key)
    pts = cut_lineage(pts)
    n = points.count()
    if n < k:
        return points.select(key, F.lit(None).cast("double").alias("kdist"))
    nn = knn(pts, pts, k, cols, qid="pid", rid="pid", weight="w")
    kd = nn.groupBy("qid").agg(F.max("dist").alias("kdist"))
    return members.join(kd.withColumnRenamed("qid", "pid"), "pid").select(key, "kdist")


def knn_distance_curve(scaled: DataFrame, cols: Sequence[str], k: int = 5) -> DataFrame:
    """Fifth-neighbour distance of every customer, with its position in the sorted curve."""
    kd = kth_neighbour_distance(scaled, cols, k)
    return row_number_by(kd, ["kdist", "customer_id"], "position").select(
        "customer_id", "kdist", "position")


def knee_of_curve(curve: DataFrame) -> DataFrame:
    """Knee of the sorted curve: largest distance to the chord between its end points.

    Both axes are normalised to [0, 1] (distance axis with +1e-12); the lowest
    position wins ties. Returns (eps, knee_position, n).
    """
    ends = curve.agg(F.count(F.lit(1)).alias("_n"), F.min("kdist").alias("_lo"),
                     F.max("kdist").alias("_hi"),
                     F.min_by("kdist", "position").alias("_first"),
                     F.max_by("kdist", "position").alias("_last"))
    c = with_row(curve, ends)
    x = F.when(F.col("_n") > 1, (F.col("position") - 1) / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    norm = F.col("_hi") - F.col("_lo") + F.lit(1e-12)
    y = (F.col("kdist") - F.col("_lo")) / norm
    y1 = (F.col("_first") - F.col("_lo")) / norm
    yn = (F.col("_last") - F.col("_lo")) / norm
    dx = F.when(F.col("_n") > 1, F.lit(1.0)).otherwise(F.lit(0.0))
    dy = yn - y1
    dist = F.abs(dx * (y - y1) - dy * (x - 0.0)) / F.sqrt(dx * dx + dy * dy + F.lit(1e-300))
    best = c.withColumn("_d", dist).orderBy(F.col("_d").desc(), F.col("position")).limit(1)
    return best.select(F.col("kdist").alias("eps"), F.col("position").cast("bigint")
                       .alias("knee_position"), F.col("_n").cast("bigint").alias("n"))


def radius_pairs(points: DataFrame, cols: Sequence[str], eps: float, key: str = "pid",
                 weight: str = "w") -> DataFrame:
    """All pairs (src, dst, dist) of points within Euclidean distance eps, self pairs included.

    Grid cells of side eps over three dimensions: every pair within eps lies
    in the same or an adjacent cell, so one equi-join over the 27 neighbouring
    cells finds them all.
    """
    spark = points.sparkSession
    cols = list(cols)
    dims = choose_grid_dims(points, cols)
    h = max(float(eps), 1e-12)
    mins = points.agg(*[F.min(d).alias(d) for d in dims]).collect()[0]

    def cells(df, prefix):
        out = df.select(F.col(key).alias(f"{prefix}id"), F.col(weight).alias(f"{prefix}w"),
                        *[F.col(c).cast("double").alias(f"{prefix}{c}") for c in cols])
        for i, d in enumerate(dims):
            out = out.withColumn(f"{prefix}c{i}", F.floor((F.col(f"{prefix}{d}") - F.lit(mins[d]))
                                                          / F.lit(h)).cast("long"))
        return out

    q = cells(points, "q_")
    r = cells(points, "r_")
    # Each point is looked up in its own and the 26 adjacent cells.
    exp = _expand_cells(q, 1, len(dims), "q_")
    pairs = exp.join(r, [F.col(f"t{i}") == F.col(f"r_c{i}") for i in range(len(dims))])
    pairs = pairs.withColumn("dist", _dist(cols)).filter(F.col("dist") <= F.lit(float(eps)))
    return pairs.select(F.col("q_id").alias("src"), F.col("r_id").alias("dst"), "dist",
                        F.col("r_w").alias("dst_w"))


def knn_vote_scores(train: DataFrame, test: DataFrame, cols: Sequence[str], k: int = 15,
                    label: str = "churned", key: str = "customer_id") -> DataFrame:
    """Churn probability of test rows by inverse-distance vote of their k nearest training rows.

    Inputs are standardised with training means and population std (std 0
    gives 0). Neighbours are ordered by (distance, key). If some neighbours
    are at distance 0 only those vote, equally.
    """
    cols = list(cols)
    stats = train.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols],
                      *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])

    def standardise(df):
        z = with_row(df, stats)
        return z.select(key, *[F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}"))
                                      / F.col(f"_s_{c}")).otherwise(F.lit(0.0)).alias(c)
                               for c in cols], *[c for c in df.columns if c == label])

    tr, te = standardise(train), standardise(test)
    nn = knn(te, tr, k, cols, qid=key, rid=key)
    nn = nn.join(tr.select(F.col(key).alias("rid"), F.col(label).alias("_y")), "rid")
    zero = F.col("dist") == 0
    agg = nn.groupBy("qid").agg(
        F.count_if(zero).alias("_nz"),
        F.avg(F.when(zero, F.col("_y").cast("double"))).alias("_pz"),
        (F.sum(F.when(~zero, F.col("_y") / F.col("dist"))) /
         F.sum(F.when(~zero, 1.0 / F.col("dist")))).alias("_pw"))
    prob = F.when(F.col("_nz") > 0, F.col("_pz")).otherwise(F.col("_pw"))
    return agg.select(F.col("qid").alias(key), prob.alias("probability"))
