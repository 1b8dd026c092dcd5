"""Clusterings of scaled customers with Spark ML and DataFrame algorithms.

Centroid (k-means) models are Spark ML estimators, fitted from several seeded
starts in a small thread pool (independent Spark jobs run concurrently) with the
best kept. Gaussian mixtures of all sizes are fitted together. Spectral clustering runs power iteration
clustering on the symmetrised nearest-neighbour graph. Metrics of the
returned partitions are computed exactly by :mod:`basketlens.operators.validity`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans, PowerIterationClustering
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.config import ClusteringParams
from basketlens.functions import mixtures as MX
from basketlens.functions.stats import with_row
from basketlens.operators import validity as V
from basketlens.session import cut_lineage, stored

THREADS = 4


def vectors(scaled: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(customer_id, features vector, the columns) checkpointed for repeated fitting."""
    va = VectorAssembler(inputCols=list(cols), outputCol="features")
    return cut_lineage(va.transform(scaled.select("customer_id", *cols)))


def _best_kmeans(vec: DataFrame, k: int, params: ClusteringParams):
    best = None
    for s in range(params.kmeans_starts):
        model = KMeans(k=k, seed=params.seed + s, maxIter=100, tol=1e-6).fit(vec)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    return best[1]


def _labels_of(model, vec: DataFrame, labelling) -> DataFrame:
    return model.transform(vec).select(F.lit(labelling).alias("labelling"), "customer_id",
                                       F.col("prediction").cast("int").alias("label"))


def kmeans_sweep(scaled: DataFrame, cols: Sequence[str],
                 params: ClusteringParams = ClusteringParams()) -> tuple[DataFrame, dict]:
    """Per k: inertia, silhouette and Davies-Bouldin of the best of several seeded fits.

    Returns the table and the fitted models by k.
    """
    vec = vectors(scaled, cols)
    ks = list(range(params.k_min, params.k_max + 1))
    with ThreadPoolExecutor(THREADS) as pool:
        models = dict(zip(ks, pool.map(lambda k: _best_kmeans(vec, k, params), ks)))
    labels = None
    for k in ks:
        lab = _labels_of(models[k], vec, str(k))
        labels = lab if labels is None else labels.unionByName(lab)
    labels = cut_lineage(labels)
    pts = scaled.select("customer_id", *cols)
    sil = V.silhouette_per_point(pts, labels, cols).groupBy("labelling").agg(
        F.avg("s").alias("silhouette"))
    cent = V.centroid_indices(pts, labels, cols)
    inertia = _inertia(pts, labels, cols)
    table = (inertia.join(sil, "labelling").join(cent, "labelling")
             .select(F.col("labelling").cast("int").alias("k"), "inertia", "silhouette",
                     "davies_bouldin").orderBy("k"))
    return table, models


def _inertia(points: DataFrame, labels: DataFrame, cols) -> DataFrame:
    pts = labels.join(points, "customer_id")
    cents = pts.groupBy("labelling", "label").agg(*[F.avg(c).alias(f"c_{c}") for c in cols])
    d2 = sum(((F.col(c) - F.col(f"c_{c}")) ** 2 for c in cols), F.lit(0.0))
    # One centroid row per (labelling, cluster).
    return (pts.join(F.broadcast(cents), ["labelling", "label"])
            .groupBy("labelling").agg(F.sum(d2).alias("inertia")))


def choose_k(sweep: DataFrame, override: int | None = None) -> DataFrame:
    """best_k (highest silhouette, lowest k on ties, unless overridden), elbow_k, best_silhouette.

    The elbow is the point farthest from the chord joining the first and last
    points after normalising k and inertia to [0, 1]; lowest k on ties.
    """
    ends = sweep.agg(F.min("k").alias("_k0"), F.max("k").alias("_k1"),
                     F.min("inertia").alias("_i0"), F.max("inertia").alias("_i1"),
                     F.min_by("inertia", "k").alias("_ifirst"), F.max_by("inertia", "k").alias("_ilast"))
    s = with_row(sweep, ends)
    xn = (F.col("k") - F.col("_k0")) / (F.col("_k1") - F.col("_k0") + F.lit(1e-12))
    yn = (F.col("inertia") - F.col("_i0")) / (F.col("_i1") - F.col("_i0") + F.lit(1e-12))
    y1 = (F.col("_ifirst") - F.col("_i0")) / (F.col("_i1") - F.col("_i0") + F.lit(1e-12))
    y2 = (F.col("_ilast") - F.col("_i0")) / (F.col("_i1") - F.col("_i0") + F.lit(1e-12))
    x2 = (F.col("_k1") - F.col("_k0")) / (F.col("_k1") - F.col("_k0") + F.lit(1e-12))
    dist = F.abs((x2 - 0.0) * (y1 - yn) - (0.0 - xn) * (y2 - y1)) / F.sqrt(
        x2 * x2 + (y2 - y1) * (y2 - y1) + F.lit(1e-300))
    s = s.withColumn("_d", dist)
    # The sweep has one row per k (nine).
    elbow = s.orderBy(F.col("_d").desc(), "k").limit(1).select(F.col("k").alias("elbow_k"))
    best = sweep.orderBy(F.col("silhouette").desc_nulls_last(), "k").limit(1).select(
        F.col("k").alias("_bk"), F.col("silhouette").alias("_bs"))
    chosen = sweep.filter(F.col("k") == F.lit(override)).select(
        F.col("k").alias("_bk"), F.col("silhouette").alias("_bs")) if override else best
    return with_row(chosen, elbow).select(F.col("_bk").cast("int").alias("best_k"),
                                          F.col("elbow_k").cast("int"),
                                          F.col("_bs").alias("best_silhouette"))


def kmeans_segments(scaled: DataFrame, cols: Sequence[str], k: int,
                    params: ClusteringParams = ClusteringParams()) -> DataFrame:
    """Label of every customer: index of the nearest centre of the best seeded k-means fit."""
    vec = vectors(scaled, cols)
    model = _best_kmeans(vec, k, params)
    return _labels_of(model, vec, "kmeans").select("customer_id", "label")


def mixture_bic_sweep(scaled: DataFrame, cols: Sequence[str], params: ClusteringParams = ClusteringParams(),
                      steps: int = 100, tolerance: float = 1e-4) -> tuple[DataFrame, dict[int, MX.Mixture]]:
    """Per number of components: log-likelihood, parameter count, BIC and AIC (full covariance).

    Every size is fitted from several starts, and all fits take each step in one
    job over all customers; only sums per component leave the tasks. The starts
    are k-means groups of at most ``params.start_rows`` customers, drawn by a hash
    of their id. A fit ends when a step gains less than ``tolerance`` per customer.
    Returns the table and the likeliest mixture per size.
    """
    cols = list(cols)
    d, rows = len(cols), stored(scaled.select("customer_id", *cols))
    n = rows.count()
    first = rows.orderBy(F.xxhash64("customer_id", F.lit(params.seed)), "customer_id").limit(params.start_rows).select(*cols).toPandas().to_numpy(float)
    sizes = range(params.gmm_min, params.gmm_max + 1)
    fits = {(m, s): MX.start(first, m, np.random.default_rng([params.seed, s])) for m in sizes for s in range(params.gmm_starts)}
    reached = {key: -math.inf for key in fits}

    def step(moving: dict) -> dict:
        def sums(batches):
            out: dict = {}
            for pdf in batches:
                x = pdf.to_numpy(float)
                pairs = MX.products(x)
                for i, mixture in enumerate(moving.values()):
                    out[i] = out.get(i, 0.0) + MX.totals(x, mixture, pairs)
            for i, values in out.items():
                yield pd.DataFrame({"fit": i, "place": np.arange(len(values)), "value": values})

        parts = rows.select(*cols).mapInPandas(sums, "fit int, place int, value double")
        found = parts.groupBy("fit", "place").agg(F.sum("value").alias("value")).toPandas().sort_values(["fit", "place"])
        return dict(zip(moving, (own["value"].to_numpy() for _, own in found.groupby("fit"))))

    moving = dict(fits)
    for i in range(steps + 1):
        for key, sums in step(moving).items():
            gain, reached[key] = sums[0] - reached[key], float(sums[0])
            if i == steps or gain < tolerance * n:
                del moving[key]
            else:
                fits[key] = moving[key] = MX.refit(sums, key[0], d)
        if not moving:
            break
    best = {m: max((reached[m, s], s) for s in range(params.gmm_starts)) for m in sizes}
    table = []
    for m, (likelihood, _) in best.items():
        p = m * d + m * d * (d + 1) // 2 + m - 1
        table.append((m, likelihood, p, -2 * likelihood + p * math.log(n), -2 * likelihood + 2 * p))
    return (scaled.sparkSession.createDataFrame(table, "components int, log_lik double, params int, bic double, aic double"),
            {m: fits[m, s] for m, (_, s) in best.items()})


def best_mixture(sweep: DataFrame) -> int:
    """Number of components with the lowest BIC (the smallest on ties)."""
    return sweep.orderBy("bic", "components").first()["components"]


def mixture_segments(scaled: DataFrame, cols: Sequence[str], mixture: MX.Mixture) -> DataFrame:
    """Most probable component of every customer, and its probability."""
    cols = list(cols)

    def label(batches):
        for pdf in batches:
            log = MX.log_densities(pdf[cols].to_numpy(float), mixture)
            top = log.max(1)
            yield pd.DataFrame({"customer_id": pdf["customer_id"], "label": log.argmax(1), "probability": 1 / np.exp(log - top[:, None]).sum(1)})

    return scaled.select("customer_id", *cols).mapInPandas(label, "customer_id long, label int, probability double")


def pca_projection(scaled: DataFrame, cols: Sequence[str]) -> DataFrame:
    """First two principal components of the centred values, with explained variance shares.

    The covariance comes from one aggregate (d(d+1)/2 covariances); the
    eigen-decomposition of that d x d matrix is done locally. Each component
    is signed so that its largest-magnitude loading is positive.
    """
    cols = list(cols)
    d = len(cols)
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}") for i in range(d) for j in range(i, d)]
    row = scaled.agg(*aggs).collect()[0]
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    total = float(vals.sum()) or 1.0
    comps = []
    for j in range(2):
        v = vecs[:, j]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    means = [row[f"m{i}"] for i in range(d)]

    def project(v):
        return sum(((F.col(c) - F.lit(float(means[i]))) * F.lit(float(v[i])) for i, c in enumerate(cols)),
                   F.lit(0.0))
    return scaled.select("customer_id", project(comps[0]).alias("pc1"), project(comps[1]).alias("pc2"),
                         F.lit(float(vals[0] / total)).alias("explained_1"),
                         F.lit(float(vals[1] / total)).alias("explained_2"))


def spectral_segments(scaled: DataFrame, cols: Sequence[str], k: int, neighbours: int = 10,
                      params: ClusteringParams = ClusteringParams()) -> DataFrame:
    """Power iteration clustering on the symmetrised k-nearest-neighbour graph.

    Edges link each distinct vector to its ``neighbours`` nearest (itself
    included); affinity = 0.5 (A + A^T). Customers sharing a vector share its
    cluster.
    """
    from basketlens.operators.neighbors import distinct_points, knn
    pts, members = distinct_points(scaled, cols)
    pts = cut_lineage(pts)
    nn = knn(pts, pts, neighbours, cols, qid="pid", rid="pid", weight="w")
    a = nn.filter(F.col("qid") != F.col("rid")).select(F.col("qid").alias("src"),
                                                       F.col("rid").alias("dst"))
    both = (a.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
            .groupBy("src", "dst").agg((F.count(F.lit(1)) * 0.5).alias("weight")))
    pic = PowerIterationClustering(k=k, maxIter=30, initMode="degree", weightCol="weight")
    assign = pic.assignClusters(both)
    labelled = members.join(assign.select(F.col("id").alias("pid"), F.col("cluster").cast("int")
                                          .alias("label")), "pid", "left")
    return labelled.select("customer_id", F.coalesce("label", F.lit(-1)).cast("int").alias("label"))
