"""Centroid clustering of whole-number vectors through bit planes.

A vector of 64 components is kept as one 64-bit integer per binary digit: bit i
of plane b is digit b of component i, and the last plane holds the signs (two's
complement). The dot product of two vectors is then a weighted sum of bit counts
over pairs of planes joined by AND. All arithmetic is on integers, so distances
and centroids don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.tables import read_table
from basketlens.session import cut_lineage

WIDTH = 64
"""Components of a vector: one for each bit of a plane."""

LARGEST = 1 << 27
"""Components stay below this, so that squared distances fit 64 bits."""


def pack(values: np.ndarray, planes: int) -> np.ndarray:
    """Planes (rows x planes) of whole numbers (rows x 64) that fit `planes` binary digits with their sign."""
    digits = (values[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(digits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def weights(planes: int) -> np.ndarray:
    """What a digit of each plane counts; the sign's plane counts negative."""
    return np.array([1 << b for b in range(planes - 1)] + [-(1 << (planes - 1))], np.int64)


def unpack(planes: np.ndarray) -> np.ndarray:
    """The whole numbers that `pack` was given."""
    digits = np.unpackbits(np.ascontiguousarray(planes)[:, :, None].view(np.uint8), axis=2, bitorder="little")
    return np.einsum("rbi,b->ri", digits, weights(planes.shape[1]))


def dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products of packed rows: `right` holds either one row for all of `left` or one for each."""
    weight = weights(left.shape[1])
    out = np.zeros(len(left), np.int64)
    for a, wa in enumerate(weight):
        for b, wb in enumerate(weight):
            if right[..., b].any():
                out += wa * wb * np.bitwise_count(left[:, a] & right[..., b])
    return out


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each packed row's nearest centroid (the smaller one on ties) and the squared distance to it."""
    own = dots(rows, rows)
    far = np.stack([own - 2 * dots(rows, c) + dots(c[None], c[None]) for c in centroids])
    best = far.argmin(0)
    return best, far[best, np.arange(len(rows))]


@dataclass
class Clustering:
    """Packed vectors (`key`, `planes`) with the centroids found for them.

    `sizes` and `inertia` (summed squared distance) have one entry per centroid.
    """

    vectors: DataFrame
    planes: int
    centroids: np.ndarray
    sizes: list[int]
    inertia: list[int]

    def assign(self) -> DataFrame:
        """`key`, `cluster` (int) and squared `distance` (long) of every vector."""
        packed = pack(self.centroids, self.planes)

        def label(batches):
            for batch in batches:
                if len(batch):
                    best, distance = nearest(_rows(batch), packed)
                    yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(best.astype(np.int32)), pa.array(distance)], ["key", "cluster", "distance"])

        return self.vectors.mapInArrow(label, "key long, cluster int, distance long")


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    planes = batch.column("planes")
    return planes.flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(len(batch), -1)


def packed_vectors(df: DataFrame, key: str, vector: str, scale: int) -> tuple[DataFrame, int]:
    """`key` and bit `planes` of every vector, and the number of planes.

    Each component x counts as floor(scale * x).

    Vectors with other than 64 components, or with one that is null, not finite
    or too large for exact distances (`LARGEST`), are left out.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(vector) == WIDTH) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    rows = df.filter(usable).select(F.col(key).cast("long").alias("key"), whole.alias("whole"))
    ends = rows.agg(F.min(F.array_min("whole")), F.max(F.array_max("whole"))).first()
    planes = 1 + max(int(x).bit_length() if x >= 0 else int(-x - 1).bit_length() for x in (ends[0] or 0, ends[1] or 0))

    def to_planes(batches):
        for batch in batches:
            values = batch.column("whole").flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH)
            flat = pack(values, planes).view(np.int64).ravel()
            bounds = np.arange(len(values) + 1, dtype=np.int32) * planes
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.ListArray.from_arrays(bounds, flat)], ["key", "planes"])

    return cut_lineage(rows.mapInArrow(to_planes, "key long, planes array<long>")), planes


def cluster(df: DataFrame, key: str, vector: str, k: int, rounds: int, scale: int = 1024, seed: int = 3) -> Clustering:
    """Moves k centroids to the means of their nearest vectors, `rounds` times.

    They start at the k vectors whose keys have the smallest sha256 of
    `seed:key`. A centroid without vectors stays where it is; means are rounded
    down. Each round sends one row of sums per task and cluster through Spark, so
    copies of one vector, however many, weigh on no single task. Equal keys are
    vectors of their own. With fewer than k vectors there are fewer centroids,
    and an empty table has none. Other columns of `df` are not read.
    """
    vectors, planes = packed_vectors(df, key, vector, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "planes").limit(k).collect()
    if not first:
        return Clustering(vectors, planes, np.zeros((0, WIDTH), np.int64), [], [])
    centroids = unpack(np.array([r["planes"] for r in first], np.int64).view(np.uint64))

    def totals(centroids: np.ndarray) -> dict:
        packed = pack(centroids, planes)

        def sums(batches):
            size, inertia, total = np.zeros(len(packed), np.int64), np.zeros(len(packed), np.int64), np.zeros((len(packed), WIDTH), np.int64)
            for batch in batches:
                if not len(batch):
                    continue
                rows = _rows(batch)
                best, distance = nearest(rows, packed)
                values = unpack(rows)
                for c in np.unique(best):
                    own = best == c
                    size[c] += own.sum()
                    inertia[c] += distance[own].sum()
                    total[c] += values[own].sum(0)
            some = np.flatnonzero(size)
            yield pa.RecordBatch.from_pydict({"cluster": some, "size": size[some], "inertia": inertia[some], "total": list(total[some])})

        parts = vectors.mapInArrow(sums, "cluster long, size long, inertia long, total array<long>")
        exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("size", "inertia")]
        exact += [F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"t{i}") for i in range(WIDTH)]
        return {r["cluster"]: r for r in parts.groupBy("cluster").agg(*exact).collect()}

    for _ in range(rounds):
        for c, row in totals(centroids).items():
            centroids[c] = [int(row[f"t{i}"]) // int(row["size"]) for i in range(WIDTH)]
    last = totals(centroids)
    counts = [[int(last[c][name]) if c in last else 0 for c in range(len(centroids))] for name in ("size", "inertia")]
    return Clustering(vectors, planes, centroids, *counts)


def vector_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Eight clusters of all embeddings: each vector's cluster and distance, with the clusters' spread and centroids."""
    found = cluster(read_table(spark, source, "embeddings"), "vec_id", "embedding", k=8, rounds=10)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    table = spark.createDataFrame(list(zip(range(len(names)), found.inertia, names)), "cluster int, cluster_inertia long, centroid_sha256 string")
    return found.assign().join(F.broadcast(table), "cluster").select(
        F.col("key").alias("vec_id"), "cluster", "distance", "cluster_inertia", F.lit(sum(found.inertia)).cast("long").alias("inertia"), "centroid_sha256")
