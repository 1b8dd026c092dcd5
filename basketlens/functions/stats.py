"""Statistical column functions and small aggregate building blocks.

Everything here is built from Spark's own expressions so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end``, floored.

    Not calendar days: 10:00 on one day to 09:00 eleven days later is 10.
    """
    return F.timestamp_diff("DAY", F.col(start) if isinstance(start, str) else start,
                            F.col(end) if isinstance(end, str) else end)


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Calendar-day difference of the two dates (time of day ignored)."""
    return F.datediff(F.to_date(end) if isinstance(end, Column) else F.to_date(F.col(end)),
                      F.to_date(start) if isinstance(start, Column) else F.to_date(F.col(start)))


def round_half_even(c: Column, scale: int = 0) -> Column:
    """Banker's rounding as a double (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(c, scale).cast("double")


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` or null when the denominator is zero or null."""
    return F.try_divide(num, den)


def adjusted_skewness(c: Column | str) -> Column:
    """Aggregate: bias-adjusted Fisher-Pearson skewness G1.

    Spark's ``skewness`` is the population g1 = m3 / m2^1.5; G1 multiplies it
    by sqrt(n(n-1))/(n-2). Null when n < 3 or all values are equal.
    """
    col = F.col(c) if isinstance(c, str) else c
    n = F.count(col).cast("double")
    g1 = F.skewness(col)
    return (F.when((n >= 3) & (F.stddev_pop(col) > 0),
                   g1 * F.sqrt(n * (n - 1)) / (n - 2)))


SMALL_GROUP = 200_000


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float],
                      by: Sequence[str] = (), names: Sequence[str] | None = None,
                      accuracy: int = 10_000) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    Returns one row per group of ``by`` with a column per probability
    (``names`` or ``p{prob}``), matching numpy's default ``linear`` method:
    position (n-1)p, interpolated between its neighbouring order statistics.
    Nulls and NaN are ignored.

    Spark's exact ``percentile`` keeps a group's values in one aggregation
    buffer, which is fine for groups of up to ``SMALL_GROUP`` values and is
    used for them. Larger groups are answered exactly without such a buffer:
    a first pass takes approximate quantiles (rank error at most n/accuracy)
    on both sides of each wanted position, a bracket sure to contain its
    order statistics; a second pass counts the values below each bracket and
    counts each distinct value inside it, and only those bracketed distinct
    values (about 8n/accuracy, however skewed or tied the data) are ordered.
    """
    names = list(names or [f"p{p}".replace(".", "_") for p in probs])
    keys = list(by) or ["_g"]
    base = df.select(*by, F.col(value).cast("double").alias("_v"))
    if not by:
        base = base.withColumn("_g", F.lit(0))
    base = base.filter(F.col("_v").isNotNull() & ~F.isnan("_v"))

    # Group sizes: one row per group, and callers group by a handful of
    # labels (features, thresholds, measures), so these tables are broadcast.
    sizes = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    small_keys = F.broadcast(sizes.filter(F.col("_n") <= SMALL_GROUP).select(*keys))
    large_keys = F.broadcast(sizes.filter(F.col("_n") > SMALL_GROUP).select(*keys))

    small = base.join(small_keys, keys).groupBy(*keys).agg(
        *[F.percentile("_v", F.lit(float(p))).alias(n) for p, n in zip(probs, names)])
    large = _bracketed_percentiles(base.join(large_keys, keys), keys, probs, names, accuracy)
    wide = small.unionByName(large)
    if by:
        return wide
    # Without groups an empty input still yields one row of nulls.
    empty = df.sparkSession.range(1).select(
        F.lit(0).alias("_g"), *[F.lit(None).cast("double").alias(n) for n in names])
    return empty.unionByName(wide).groupBy("_g").agg(
        *[F.max(n).alias(n) for n in names]).drop("_g")


def _bracketed_percentiles(base: DataFrame, keys: list[str], probs, names,
                           accuracy: int) -> DataFrame:
    # Approximate quantile q returns the element of rank ceil(q*n); position
    # (n-1)p can sit up to (1+p)/n below it, which the margin covers for
    # every group larger than SMALL_GROUP.
    eps = 4.0 / accuracy + 2.0 / SMALL_GROUP
    lo_probs = [max(p - eps, 0.0) for p in probs]
    hi_probs = [min(p + eps, 1.0) for p in probs]
    first = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", F.array(*[F.lit(p) for p in lo_probs]), accuracy).alias("_lo"),
        F.percentile_approx("_v", F.array(*[F.lit(p) for p in hi_probs]), accuracy).alias("_hi"))
    brackets = first.select(
        *keys, "_n",
        F.explode(F.arrays_zip(
            F.array(*[F.lit(i) for i in range(len(probs))]).alias("i"),
            F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
            F.array(*[F.col("_min") if lp <= 0 else F.col("_lo")[i]
                      for i, lp in enumerate(lo_probs)]).alias("lo"),
            F.array(*[F.col("_max") if hp >= 1 else F.col("_hi")[i]
                      for i, hp in enumerate(hi_probs)]).alias("hi"))).alias("b"))
    from basketlens.functions.ranking import pin
    brackets = pin(brackets.select(*keys, "_n", "b.i", "b.p", "b.lo", "b.hi")
                   .withColumn("pos", (F.col("_n") - 1).cast("double") * F.col("p"))
                   .withColumn("k_lo", F.floor("pos").cast("bigint"))
                   .withColumn("k_hi", F.ceil("pos").cast("bigint")))

    # One bracket row per (group, probability): bounded by the call.
    joined = base.join(F.broadcast(brackets.select(*keys, "i", "lo", "hi")), keys)
    below = joined.groupBy(*keys, "i").agg(F.count_if(F.col("_v") < F.col("lo")).alias("below"))
    inside = (joined.filter((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
              .groupBy(*keys, "i", "_v").agg(F.count(F.lit(1)).alias("cnt")))
    w = Window.partitionBy(*keys, "i").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (inside.join(below, keys + ["i"])
              .withColumn("cum_end", F.col("below") + F.sum("cnt").over(w))
              .withColumn("cum_start", F.col("cum_end") - F.col("cnt"))
              .join(F.broadcast(brackets.select(*keys, "i", "pos", "k_lo", "k_hi")), keys + ["i"]))

    def holds(k):
        return (F.col("cum_start") <= F.col(k)) & (F.col(k) < F.col("cum_end"))

    picked = ranked.groupBy(*keys, "i").agg(
        F.first("pos").alias("pos"),
        F.max(F.when(holds("k_lo"), F.col("_v"))).alias("v_lo"),
        F.max(F.when(holds("k_hi"), F.col("_v"))).alias("v_hi"))
    frac = F.col("pos") - F.floor("pos")
    picked = picked.withColumn("q", F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * frac)
    return picked.groupBy(*keys).agg(*[
        F.max(F.when(F.col("i") == i, F.col("q"))).alias(name) for i, name in enumerate(names)])


def equal_width_bins(df: DataFrame, value: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Histogram with ``bins`` equal-width bins between each group's min and max.

    Bin b holds lower <= x < upper; the last bin also holds the maximum; when
    min = max every value is in bin 0. Empty bins are kept with n = 0.
    Returns (by..., bin, lower, upper, n). The per-group range table is one
    row per group and joins back by key.
    """
    keys = list(by) or ["_g"]
    base = df.select(*by, F.col(value).cast("double").alias("_v"))
    if not by:
        base = base.withColumn("_g", F.lit(0))
    base = base.filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    rng = base.groupBy(*keys).agg(F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    width = (F.col("_max") - F.col("_min")) / bins
    # One range row per group; groups are a handful of feature/measure names.
    # Division may round a value on a bound into the bin beside it; the reported bounds decide.
    near = F.floor((F.col("_v") - F.col("_min")) / width)
    exact = (near + (F.col("_v") >= F.col("_min") + (near + 1) * width).cast("int")
             - (F.col("_v") < F.col("_min") + near * width).cast("int"))
    counts = (base.join(F.broadcast(rng), keys)
              .withColumn("bin", F.when(F.col("_max") == F.col("_min"), F.lit(0)).otherwise(
                  F.greatest(F.least(exact, F.lit(bins - 1)), F.lit(0))).cast("int"))
              .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = rng.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = (grid.join(counts, keys + ["bin"], "left")
           .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
           .withColumn("lower", F.col("_min") + F.col("bin") * width)
           .withColumn("upper", F.when(F.col("bin") == bins - 1, F.col("_max"))
                       .otherwise(F.col("_min") + (F.col("bin") + 1) * width)))
    return out.select(*by, F.col("bin").cast("int"), "lower", "upper", "n")


def competition_rank(order: Column, partition: Sequence[str] = ()) -> Column:
    """Rank with ties sharing the lowest rank (1, 2, 2, 4)."""
    w = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    return F.rank().over(w)


def with_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row aggregate to every row of ``df``.

    The one-row side is broadcast and matched on a constant key, so ``df``
    keeps its partitioning and is never shuffled.
    """
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one")
            .drop("_one"))


def log_gamma(x: Column) -> Column:
    """ln Gamma(x) for x > 0 as a column expression.

    Shifts the argument up by 8 with the recurrence Gamma(x+1) = x Gamma(x)
    and applies Stirling's series, accurate to about 1e-15 relative.
    """
    z = x + F.lit(8.0)
    shift = F.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5) * (x + 6) * (x + 7))
    inv = F.lit(1.0) / z
    inv2 = inv * inv
    series = inv * (F.lit(1 / 12) - inv2 * (F.lit(1 / 360) - inv2 * (
        F.lit(1 / 1260) - inv2 * (F.lit(1 / 1680) - inv2 * F.lit(1 / 1188)))))
    return ((z - 0.5) * F.log(z) - z + F.lit(0.9189385332046728) + series) - shift
