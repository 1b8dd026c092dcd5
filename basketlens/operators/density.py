"""Density clustering (DBSCAN) of scaled customers.

A point is core when at least ``min_points`` points (itself included) lie
within ``eps``. Clusters are the connected components of core points linked
within ``eps``; a non-core point within ``eps`` of a core point is a border
point and joins the cluster of its nearest core neighbour; the rest is
noise (-1).

Plan: identical vectors are collapsed to weighted points; the eps-pairs come
from one grid equi-join (cells of side eps); components come from
large-star / small-star rounds, checkpointed every round so the lineage
stays short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.ranking import row_number_by
from basketlens.operators.neighbors import distinct_points, radius_pairs
from basketlens.session import cut_lineage


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label (smallest vertex id) of every vertex; edges (src, dst) undirected.

    The large-star / small-star rounds of Kiveris et al. (2014, "Connected
    Components in MapReduce and Beyond"): edges are kept once as (u, v) with
    u > v. Large star links every neighbour larger than a vertex to the
    smallest of the vertex and its neighbours; small star links a vertex and
    its smaller neighbours to the smallest of them. Each round is one grouped
    aggregate and one join, and the rounds stop when the edge set no longer
    changes, in O(log^2 n) rounds whatever the diameter. The fixed point is a
    star per component around its smallest vertex.
    """
    e = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    e = cut_lineage(e.filter(F.col("u") != F.col("v")).distinct())
    while True:
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.filter(F.col("v") > F.col("u")).join(low, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        large = cut_lineage(large.filter(F.col("u") != F.col("v")).distinct())
        # Stored edges (u, v) have v < u: v runs over the smaller neighbours of u.
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        linked = (large.join(low, "u").select(F.col("v").alias("a"), "m")
                  .unionByName(low.select(F.col("u").alias("a"), "m")))
        small = linked.select(F.greatest("a", "m").alias("u"), F.least("a", "m").alias("v"))
        small = cut_lineage(small.filter(F.col("u") != F.col("v")).distinct())
        changed = (e.subtract(small).limit(1).count() + small.subtract(e).limit(1).count()) > 0
        e = small
        if not changed:
            break
    labels = e.groupBy("u").agg(F.min("v").alias("label")).withColumnRenamed("u", "id")
    return (vertices.select("id").join(labels, "id", "left")
            .select("id", F.coalesce("label", "id").alias("label")))


def dbscan(points: DataFrame, cols: Sequence[str], eps: float, min_points: int = 5,
           key: str = "customer_id") -> DataFrame:
    """(key, label, is_core) for every point; labels 0.. numbered by smallest key, noise -1."""
    pts, members = distinct_points(points, cols, key)
    pts = cut_lineage(pts)
    pairs = cut_lineage(radius_pairs(pts, cols, eps))
    counts = pairs.groupBy("src").agg(F.sum("dst_w").alias("_nb"))
    core = cut_lineage(counts.filter(F.col("_nb") >= min_points).select(F.col("src").alias("id")))
    core_ids = core.withColumn("_core", F.lit(True))
    cc_edges = (pairs.join(core_ids.withColumnRenamed("id", "src"), "src")
                .drop("_core").join(core_ids.withColumnRenamed("id", "dst"), "dst")
                .select("src", "dst"))
    comp = connected_components(core, cc_edges)
    # Border points: nearest core neighbour, ties by smaller component label.
    border = (pairs.join(comp.withColumnRenamed("id", "dst"), "dst")
              .join(core_ids.withColumnRenamed("id", "src"), "src", "left_anti")
              .groupBy("src").agg(F.min_by("label", F.struct("dist", "label")).alias("label"))
              .withColumnRenamed("src", "id"))
    labelled = (comp.withColumn("is_core", F.lit(True))
                .unionByName(border.withColumn("is_core", F.lit(False))))
    # Dense numbering of components by their smallest member key.
    comps = labelled.select("label").distinct()
    numbered = row_number_by(comps, ["label"], "_n").withColumn("_n", (F.col("_n") - 1).cast("int"))
    labelled = labelled.join(numbered, "label").select(
        F.col("id").alias("pid"), F.col("_n").alias("label"), "is_core")
    out = members.join(labelled, "pid", "left")
    return out.select(key, F.coalesce("label", F.lit(-1)).cast("int").alias("label"),
                      F.coalesce("is_core", F.lit(False)).alias("is_core"))
