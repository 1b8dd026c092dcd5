"""Internal and external validity of clusterings.

Labellings are long tables (labelling, customer_id, label) with -1 for
noise, so every labelling is measured in one grouped plan. Indices use
non-noise points only and are null when fewer than two clusters exist.

Silhouette needs every pairwise distance (that is its definition). Points are
dealt over tasks. All points stream past each task, which keeps only a sum per
cluster for each of its own, so no pair and no partial sum is ever stored. For large
populations use :func:`silhouette_sampled`, whose sample bounds the work.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.ranking import row_number_by
from basketlens.functions.stats import with_row
from basketlens.session import cut_lineage

CHUNK = 2048
"""Points whose distances are computed together."""

TASKS = 48
"""Parts into which the points are dealt; each is rated in one task."""

HELD_SUMS = 16_000_000
"""Sums of distances (one per point and cluster) that a task holds at once."""


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of `x` to every row of `y`."""
    x2, y2 = (x * x).sum(1), (y * y).sum(1)
    far = np.c_[x, x2, np.ones(len(x))] @ np.c_[-2 * y, np.ones(len(y)), y2].T
    # Squares of near points come from differences of large numbers, so those few are computed afresh.
    near = np.flatnonzero(far.ravel() <= 1e-6 * (x2.max(initial=0) + y2.max(initial=0)))
    i, j = np.divmod(near, max(len(y), 1))
    far.ravel()[near] = sum((x[i, c] - y[j, c]) ** 2 for c in range(x.shape[1]))
    return np.sqrt(far, out=far)


def silhouette_per_point(points: DataFrame, labels: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Silhouette s(i) of every non-noise point: (labelling, customer_id, label, s).

    All distances are computed once for all labellings.
    """
    cols = list(cols)
    names = sorted(r["labelling"] for r in labels.select("labelling").distinct().collect())
    of = F.map_from_entries(F.collect_list(F.struct("labelling", "label")))
    rated = labels.filter(F.col("label") >= 0).groupBy("customer_id").agg(of.alias("_of"))
    own = [f"_l{i}" for i in range(len(names))]
    pts = cut_lineage(rated.select("customer_id", *[F.coalesce(F.col("_of")[name], F.lit(-1)).cast("int").alias(c) for name, c in zip(names, own)])
                      .join(points.select("customer_id", *[F.col(c).cast("double") for c in cols]), "customer_id"))
    # One row per cluster.
    found = pts.select(F.posexplode(F.array(*own)).alias("at", "label")).filter("label >= 0").groupBy("at", "label").count().orderBy("at", "label").toPandas() if names else None
    clusters = [found[found["at"] == i] for i in range(len(names))]
    first = np.cumsum([0, *map(len, clusters)])
    sizes = [c["count"].to_numpy(float) for c in clusters]
    clusters = [c["label"].to_numpy() for c in clusters]
    n = pts.count()
    tasks = max(1, min(TASKS, -(-n // CHUNK)), -(-n * int(first[-1]) // HELD_SUMS))

    def places(rows: pd.DataFrame) -> np.ndarray:
        """Column of every row's cluster per labelling, or -1."""
        label = rows[own].to_numpy()
        return np.stack([np.where(label[:, i] >= 0, first[i] + np.searchsorted(c, label[:, i]), -1) for i, c in enumerate(clusters)], 1)

    def silhouettes(one: pd.DataFrame, total: np.ndarray) -> pd.DataFrame:
        out, place = [], places(one)
        for i, name in enumerate(names):
            asks = np.flatnonzero(place[:, i] >= 0)
            row, at = np.arange(len(asks)), place[asks, i] - first[i]
            sums, size = total[asks, first[i] : first[i + 1]], sizes[i][at]
            inside = sums[row, at] / np.maximum(size - 1, 1)
            sums = sums / sizes[i]
            sums[row, at] = np.inf
            outside = np.fmin.reduce(sums, axis=1, initial=np.inf)
            most = np.maximum(inside, outside)
            alone = (size <= 1) | np.isinf(outside) | (most == 0)
            s = np.where(alone, 0.0, (np.where(alone, 0.0, outside) - inside) / np.where(alone, 1.0, most))
            out.append(pd.DataFrame({"labelling": name, "customer_id": one["customer_id"].to_numpy()[asks], "label": one[own[i]].to_numpy()[asks], "s": s}))
        return pd.concat(out, ignore_index=True)

    def rate(batches):
        """Rows arrive sorted by task, first those to be rated, then all others in turn."""
        task, asking, x, total = None, [], None, None
        for batch in batches:
            for (now, other), rows in batch.groupby(["_task", "_other"]):
                if now != task:
                    if task is not None:
                        yield silhouettes(asking, total)
                    task, asking, total = now, [], None
                if not other:
                    asking.append(rows)
                    continue
                if total is None:
                    asking = pd.concat(asking, ignore_index=True) if asking else rows[:0]
                    x, total = asking[cols].to_numpy(float), np.zeros((len(asking), first[-1]))
                y, place = rows[cols].to_numpy(float), places(rows)
                for at in range(0, len(y), CHUNK):
                    some = place[at : at + CHUNK]
                    here = np.unique(some[some >= 0])
                    member = np.zeros((len(some), len(here)))
                    i, j = np.nonzero(some >= 0)
                    member[i, np.searchsorted(here, some[i, j])] = 1
                    for start in range(0, len(x), CHUNK // 4):
                        total[start : start + CHUNK // 4, here] += _distances(x[start : start + CHUNK // 4], y[at : at + CHUNK]) @ member
        if task is not None:
            yield silhouettes(asking, total)

    asking = pts.withColumn("_task", F.pmod(F.xxhash64("customer_id"), F.lit(tasks)).cast("int")).withColumn("_other", F.lit(False))
    others = pts.withColumn("_task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1)))).withColumn("_other", F.lit(True))
    dealt = asking.unionByName(others).repartition(4 * tasks, "_task").sortWithinPartitions("_task", "_other")
    return dealt.mapInPandas(rate, "labelling string, customer_id long, label int, s double")


def centroid_indices(points: DataFrame, labels: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Davies-Bouldin and Calinski-Harabasz per labelling (non-noise points)."""
    cols = list(cols)
    pts = labels.filter(F.col("label") >= 0).join(points.select("customer_id", *cols), "customer_id")
    cents = pts.groupBy("labelling", "label").agg(
        F.count(F.lit(1)).alias("n_c"), *[F.avg(c).alias(f"c_{c}") for c in cols])
    # Centroid tables hold one row per cluster.
    withc = pts.join(F.broadcast(cents), ["labelling", "label"])
    d2 = sum(((F.col(c) - F.col(f"c_{c}")) ** 2 for c in cols), F.lit(0.0))
    scatter = withc.groupBy("labelling", "label").agg(
        F.avg(F.sqrt(d2)).alias("s"), F.sum(d2).alias("w"))
    grand = pts.groupBy("labelling").agg(F.count(F.lit(1)).alias("n"),
                                         *[F.avg(c).alias(f"g_{c}") for c in cols])
    cl = cents.join(scatter, ["labelling", "label"]).join(grand, "labelling")
    between = cl.groupBy("labelling").agg(
        F.sum(F.col("n_c") * sum(((F.col(f"c_{c}") - F.col(f"g_{c}")) ** 2 for c in cols),
                                 F.lit(0.0))).alias("B"),
        F.sum("w").alias("W"), F.count(F.lit(1)).alias("k"), F.first("n").alias("n"))
    a = cl.select("labelling", F.col("label").alias("i"), F.col("s").alias("si"),
                  *[F.col(f"c_{c}").alias(f"a_{c}") for c in cols])
    b = cl.select("labelling", F.col("label").alias("j"), F.col("s").alias("sj"),
                  *[F.col(f"c_{c}").alias(f"b_{c}") for c in cols])
    dc = F.sqrt(sum(((F.col(f"a_{c}") - F.col(f"b_{c}")) ** 2 for c in cols), F.lit(0.0)))
    r = (a.join(b, "labelling").filter(F.col("i") != F.col("j"))
         .withColumn("r", (F.col("si") + F.col("sj")) / dc)
         .groupBy("labelling", "i").agg(F.max("r").alias("r"))
         .groupBy("labelling").agg(F.avg("r").alias("davies_bouldin")))
    out = between.join(r, "labelling", "left")
    ch = F.when((F.col("k") >= 2) & (F.col("W") > 0),
                (F.col("B") / (F.col("k") - 1)) / (F.col("W") / (F.col("n") - F.col("k"))))
    return out.select("labelling", F.when(F.col("k") >= 2, F.col("davies_bouldin"))
                      .alias("davies_bouldin"), ch.alias("calinski_harabasz"))


def cluster_validity(points: DataFrame, labels: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per labelling: cluster count, noise share, silhouette, Davies-Bouldin, Calinski-Harabasz."""
    base = labels.groupBy("labelling").agg(
        F.count_distinct(F.when(F.col("label") >= 0, F.col("label"))).cast("int").alias("n_clusters"),
        F.avg((F.col("label") == -1).cast("double")).alias("noise_fraction"))
    sil = silhouette_per_point(points, labels, cols).groupBy("labelling").agg(
        F.avg("s").alias("silhouette"))
    cent = centroid_indices(points, labels, cols)
    out = base.join(sil, "labelling", "left").join(cent, "labelling", "left")
    ok = F.col("n_clusters") >= 2
    return out.select("labelling", "n_clusters", "noise_fraction",
                      F.when(ok, F.col("silhouette")).alias("silhouette"),
                      F.when(ok, F.col("davies_bouldin")).alias("davies_bouldin"),
                      F.when(ok, F.col("calinski_harabasz")).alias("calinski_harabasz"))


def silhouette_sampled(points: DataFrame, labels: DataFrame, cols: Sequence[str],
                       sample: int = 3000, seed: int = 42) -> DataFrame:
    """Silhouette on the ``sample`` non-noise customers with the smallest seeded hash."""
    nn = labels.filter(F.col("label") >= 0).withColumn(
        "_h", F.xxhash64("customer_id", F.lit(seed)).cast("double"))
    ranked = row_number_by(nn, ["_h", "customer_id"], "_rn", by=["labelling"])
    picked = ranked.filter(F.col("_rn") <= sample).drop("_h", "_rn")
    s = silhouette_per_point(points, picked, cols)
    size = picked.groupBy("labelling").agg(F.count(F.lit(1)).cast("bigint").alias("sample_size"))
    k = picked.groupBy("labelling").agg(F.count_distinct("label").alias("_k"))
    sil = s.groupBy("labelling").agg(F.avg("s").alias("_s"))
    return (size.join(k, "labelling").join(sil, "labelling", "left")
            .select("labelling", "sample_size",
                    F.when(F.col("_k") >= 2, F.col("_s")).alias("silhouette")))


def _c2(c):
    return c * (c - 1) / 2.0


def adjusted_rand_index(a: DataFrame, b: DataFrame, key: str = "customer_id") -> DataFrame:
    """ARI between two labellings (key, label) of the same customers; noise is a label.

    1.0 when the denominator is 0. One row: ari, n.
    """
    j = a.select(key, F.col("label").alias("la")).join(b.select(key, F.col("label").alias("lb")), key)
    cont = j.groupBy("la", "lb").agg(F.count(F.lit(1)).alias("nij"))
    rows = cont.groupBy("la").agg(F.sum("nij").alias("ai"))
    cols_ = cont.groupBy("lb").agg(F.sum("nij").alias("bj"))
    s_ij = cont.agg(F.sum(_c2(F.col("nij"))).alias("sij"), F.sum("nij").alias("n"))
    s_a = rows.agg(F.sum(_c2(F.col("ai"))).alias("sa"))
    s_b = cols_.agg(F.sum(_c2(F.col("bj"))).alias("sb"))
    t = with_row(with_row(s_ij, s_a), s_b)
    e = F.col("sa") * F.col("sb") / _c2(F.col("n"))
    den = 0.5 * (F.col("sa") + F.col("sb")) - e
    return t.select(F.when(den == 0, F.lit(1.0)).otherwise((F.col("sij") - e) / den).alias("ari"),
                    F.col("n").cast("bigint"))


def agreement(counts: DataFrame, by: Sequence[str], one: str, other: str) -> DataFrame:
    """Adjusted Rand index per group of ``by`` from counts ``n`` of pairs of labels; 1.0 when undefined."""
    by = list(by)
    pairs = counts.groupBy(*by, one, other).agg(F.sum("n").alias("n"))
    both = pairs.groupBy(*by).agg(F.sum(_c2(F.col("n"))).alias("_both"), F.sum("n").alias("_n"))
    for name, column in (("_one", one), ("_other", other)):
        sums = pairs.groupBy(*by, column).agg(F.sum("n").alias("n"))
        both = both.join(sums.groupBy(*by).agg(F.sum(_c2(F.col("n"))).alias(name)), by)
    chance = F.try_divide(F.col("_one") * F.col("_other"), _c2(F.col("_n")))
    ari = F.try_divide(F.col("_both") - chance, 0.5 * (F.col("_one") + F.col("_other")) - chance)
    return both.select(*by, F.coalesce(ari, F.lit(1.0)).alias("ari"))


def rank_methods(metrics: DataFrame, specs: Sequence[tuple[str, str, bool]], name: str = "method",
                 nulls_last_rank: bool = True) -> DataFrame:
    """Competition ranks per metric, mean rank (2 dp) and overall position.

    ``specs`` = (metric column, rank column, higher_is_better). With
    ``nulls_last_rank`` a null/NaN metric ranks after all values; otherwise it
    gets a null rank and the mean is over the non-null ranks. Overall rank
    orders by mean rank, ties by name. The table holds one row per method.
    """
    from pyspark.sql.window import Window
    out = metrics
    rank_cols = []
    for col, rcol, high in specs:
        v = F.nanvl(F.col(col).cast("double"), F.lit(None).cast("double"))
        order = v.desc_nulls_last() if high else v.asc_nulls_last()
        r = F.rank().over(Window.orderBy(order))
        if not nulls_last_rank:
            r = F.when(v.isNotNull(), r)
        out = out.withColumn(rcol, r.cast("int"))
        rank_cols.append(rcol)
    present = sum((F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in rank_cols), F.lit(0))
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in rank_cols), F.lit(0))
    out = out.withColumn("mean_rank", F.bround(F.try_divide(total.cast("double"), present), 2))
    out = out.withColumn("overall_rank", F.row_number().over(
        Window.orderBy(F.col("mean_rank").asc_nulls_last(), F.col(name))).cast("int"))
    return out.select(name, *rank_cols, "mean_rank", "overall_rank")


def clustering_ranking(metrics: DataFrame) -> DataFrame:
    """Rank methods on silhouette, Davies-Bouldin (low best), Calinski-Harabasz and mean ARI."""
    return rank_methods(metrics, [("silhouette", "silhouette_rank", True),
                                  ("davies_bouldin", "davies_bouldin_rank", False),
                                  ("calinski_harabasz", "calinski_harabasz_rank", True),
                                  ("mean_ari", "ari_rank", True)])


def best_clustering(metrics: DataFrame, max_noise: float = 0.30, stable_ari: float = 0.70) -> DataFrame:
    """Method driving segments: noise <= max_noise (else all), stable (else previous), best silhouette.

    One row: method, silhouette, reason ('stable' or 'fallback'). Ties by name.
    """
    m = metrics.withColumn("_quiet", F.coalesce(F.col("noise_fraction") <= max_noise, F.lit(False)))
    counts = m.agg(F.count_if("_quiet").alias("_nq"))
    m = with_row(m, counts).filter(F.col("_quiet") | (F.col("_nq") == 0))
    m = m.withColumn("_stable", F.coalesce(F.col("mean_ari") >= stable_ari, F.lit(False)))
    st = m.agg(F.count_if("_stable").alias("_ns"))
    m = with_row(m, st).filter(F.col("_stable") | (F.col("_ns") == 0))
    sil = F.nanvl(F.col("silhouette").cast("double"), F.lit(None).cast("double"))
    top = m.orderBy(sil.desc_nulls_last(), F.col("method")).limit(1)
    return top.select("method", F.col("silhouette").cast("double"),
                      F.when(F.col("_ns") > 0, F.lit("stable")).otherwise(F.lit("fallback"))
                      .alias("reason"))
