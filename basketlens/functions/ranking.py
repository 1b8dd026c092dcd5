"""Global ranks and running sums without a single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
These helpers split the order into value ranges first: approximate quantiles
give bucket boundaries, a small per-bucket table gives each bucket's offset
(running total of the buckets before it), and the window then runs within
each bucket in parallel. Results are exact; only the bucketing is
approximate, which affects balance, not correctness.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def pin(small: DataFrame) -> DataFrame:
    """Evaluate a small table once and return it as a local DataFrame.

    Approximate aggregates may differ between two evaluations of the same
    plan; a table that several branches of one plan depend on (bucket
    bounds, quantile brackets) is therefore computed once. Only for tables
    whose size is fixed by the call (groups x buckets), never by the data.
    """
    spark = small.sparkSession
    return spark.createDataFrame(small.collect(), small.schema)


def _bucketed(df: DataFrame, key: str, by: list[str], buckets: int) -> DataFrame:
    """Add ``_b``: the index of the value range of ``key`` (within each group of ``by``).

    Equal values always land in the same bucket.
    """
    probs = [i / buckets for i in range(1, buckets)]
    keys = by or ["_grp"]
    src = df if by else df.withColumn("_grp", F.lit(0))
    bounds = pin(src.groupBy(*keys).agg(
        F.percentile_approx(F.col(key).cast("double"), F.array(*[F.lit(p) for p in probs]),
                            10_000).alias("_bounds")))
    # One row per group; callers rank within a handful of groups.
    out = src.join(F.broadcast(bounds), keys)
    out = out.withColumn("_b", F.size(F.filter("_bounds", lambda b: b < F.col(key).cast("double"))))
    out = out.drop("_bounds")
    return out if by else out.drop("_grp").withColumn("_grp", F.lit(0))


def row_number_by(df: DataFrame, order: Sequence[str], out: str = "rn",
                  by: Sequence[str] = (), buckets: int = 64,
                  descending: bool = False) -> DataFrame:
    """Rank rows 1..n within each group of ``by`` by the columns ``order``.

    ``order`` should make the order total (end with a unique key). The first
    order column must be numeric; it defines the buckets, and ``descending``
    reverses it alone (later columns break ties ascending).
    """
    by = list(by)
    key = order[0]
    tmp = df.withColumn("_key", (-F.col(key)) if descending else F.col(key))
    b = _bucketed(tmp, "_key", by, buckets)
    keys = by or ["_grp"]
    sizes = b.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    before = F.sum("_cnt").over(Window.partitionBy(*keys).orderBy("_b")
                                .rowsBetween(Window.unboundedPreceding, -1))
    # The per-bucket table has groups x buckets rows.
    offsets = sizes.withColumn("_off", F.coalesce(before, F.lit(0))).drop("_cnt")
    cols = [F.col("_key")] + [F.col(c) for c in order[1:]]
    w = Window.partitionBy(*keys, "_b").orderBy(*cols)
    ranked = (b.join(F.broadcast(offsets), keys + ["_b"])
              .withColumn(out, (F.col("_off") + F.row_number().over(w)).cast("bigint")))
    return ranked.drop("_b", "_off", "_key", "_grp")


def running_sums(df: DataFrame, order: str, columns: Sequence[str], by: Sequence[str] = (),
                 buckets: int = 64, prefix: str = "cum_") -> DataFrame:
    """Inclusive running sums of ``columns`` in ascending ``order`` (unique per group)."""
    by = list(by)
    b = _bucketed(df, order, by, buckets)
    keys = by or ["_grp"]
    totals = b.groupBy(*keys, "_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in columns])
    prev = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_b", *[F.coalesce(F.sum(f"_t_{c}").over(prev), F.lit(0))
                                           .alias(f"_o_{c}") for c in columns])
    w = (Window.partitionBy(*keys, "_b").orderBy(order)
         .rowsBetween(Window.unboundedPreceding, 0))
    out = b.join(F.broadcast(offsets), keys + ["_b"])
    for c in columns:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_o_{c}") + F.sum(c).over(w))
    return out.drop("_b", "_grp", *[f"_o_{c}" for c in columns])
