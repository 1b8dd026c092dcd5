"""Cluster profiles and marketing segment names.

A labelling is a DataFrame (customer_id, label) with -1 for noise. Profiles
are grouped aggregates per label; segment names come from ordered rules on
a cluster's mean recency, frequency and monetary value relative to the means
over all customers (first match wins, all comparisons strict).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.config import FEATURES, NOISE_SEGMENT
from basketlens.functions.stats import with_row

# Naming rules, in the order they are tried: (segment, recency factor and
# comparison, frequency factor and comparison, monetary factor and
# comparison); None means the measure is not tested. Anything unmatched is
# 'general'.
NAMING_RULES = (
    ("top", ("<", 0.55), (">", 1.5), (">", 1.5)),
    ("loyal", None, (">", 1.2), (">", 1.2)),
    ("big_spender", None, None, (">", 2.0)),
    ("at_risk", (">", 1.5), (">", 0.8), None),
    ("lost", (">", 1.6), ("<", 0.8), None),
    ("potential", ("<", 0.8), ("<", 0.8), None),
)
DEFAULT_SEGMENT = "general"

PERCENTILE_FEATURES = ("recency", "frequency", "monetary", "tenure", "avg_order_value", "products")


def _test(value: Column, ref: Column, rule) -> Column:
    op, factor = rule
    bound = ref * F.lit(factor)
    return value < bound if op == "<" else value > bound


def segment_name(r: Column, f: Column, m: Column, r0: Column, f0: Column, m0: Column) -> Column:
    """Segment for means (r, f, m) against overall means (r0, f0, m0)."""
    out = None
    for name, rr, fr, mr in NAMING_RULES:
        conds = [_test(v, ref, rule) for v, ref, rule in
                 ((r, r0, rr), (f, f0, fr), (m, m0, mr)) if rule is not None]
        cond = conds[0]
        for c in conds[1:]:
            cond = cond & c
        cond = F.coalesce(cond, F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(DEFAULT_SEGMENT))


def segment_name_sql(r: str, f: str, m: str, r0: str, f0: str, m0: str) -> str:
    """The same rules as a SQL CASE expression (for reference queries)."""
    parts = []
    for name, rr, fr, mr in NAMING_RULES:
        conds = [f"{v} {rule[0]} {rule[1]} * {ref}" for v, ref, rule in
                 ((r, r0, rr), (f, f0, fr), (m, m0, mr)) if rule is not None]
        parts.append(f"WHEN {' AND '.join(conds)} THEN '{name}'")
    return "CASE " + " ".join(parts) + f" ELSE '{DEFAULT_SEGMENT}' END"


def overall_means(features: DataFrame) -> DataFrame:
    """One row: mean recency, frequency and monetary over all customers."""
    return features.agg(F.avg("recency").alias("overall_recency"),
                        F.avg("frequency").alias("overall_frequency"),
                        F.avg("monetary").alias("overall_monetary"))


def _pct_of_total(n: Column, total: Column) -> Column:
    return F.bround(F.lit(100.0) * n / total, 2).cast("double")


def cluster_sizes(labels: DataFrame) -> DataFrame:
    """Customers and share per label, noise included."""
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    return (with_row(counts, total)
            .select(F.col("label").cast("int"), F.col("n").cast("bigint"),
                    _pct_of_total(F.col("n"), F.col("_total")).alias("pct")))


def cluster_profiles(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Size, share and mean of each of the seven features per label.

    The share is of all customers in the feature table.
    """
    joined = features.join(labels.select("customer_id", "label"), "customer_id")
    prof = joined.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f) for f in FEATURES])
    total = features.agg(F.count(F.lit(1)).alias("_total"))
    return (with_row(prof, total)
            .select(F.col("label").cast("int"), F.col("n").cast("bigint"),
                    _pct_of_total(F.col("n"), F.col("_total")).alias("pct"),
                    *[F.col(f).cast("double") for f in FEATURES]))


def segment_naming(profiles: DataFrame, features: DataFrame) -> DataFrame:
    """Segment name per label; label -1 is the noise segment."""
    named = with_row(profiles, overall_means(features))
    name = segment_name(F.col("recency"), F.col("frequency"), F.col("monetary"),
                        F.col("overall_recency"), F.col("overall_frequency"),
                        F.col("overall_monetary"))
    return named.select(F.col("label").cast("int"),
                        F.when(F.col("label") == -1, F.lit(NOISE_SEGMENT)).otherwise(name)
                        .alias("segment"))


def segment_profile_report(profiles: DataFrame, naming: DataFrame, features: DataFrame) -> DataFrame:
    """Profiles with segment names and the overall means repeated on each row."""
    return (with_row(profiles.join(naming, "label"), overall_means(features))
            .select("label", "segment", "n", "pct", *FEATURES,
                    "overall_recency", "overall_frequency", "overall_monetary"))


def _profile_long(profiles: DataFrame, columns=FEATURES) -> DataFrame:
    return profiles.select("label", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("mean"))
        for c in columns])).alias("s")).select("label", "s.feature", "s.mean")


def segment_zscores(profiles: DataFrame) -> DataFrame:
    """Cluster feature means standardised across non-noise clusters, for a heat map.

    Reference mean and sample std per feature over label >= 0 rows; every
    label, noise included, is scored as (mean - ref) / (std + 1e-9).
    """
    long = _profile_long(profiles)
    ref = (long.filter(F.col("label") != -1).groupBy("feature")
           .agg(F.avg("mean").alias("ref_mean"), F.stddev_samp("mean").alias("ref_std")))
    # ref holds one row per feature (seven).
    return (long.join(F.broadcast(ref), "feature", "left")
            .select(F.col("label").cast("int"), "feature",
                    ((F.col("mean") - F.col("ref_mean")) / (F.col("ref_std") + F.lit(1e-9)))
                    .alias("z")))


def segment_percentiles(profiles: DataFrame, features: DataFrame) -> DataFrame:
    """Where each non-noise cluster's mean falls in the customer population.

    pct = share of all customers whose value is <= the cluster mean (1 - that
    for recency). Empty when fewer than two non-noise clusters exist.

    The cluster-means table (clusters x six features) is broadcast to the
    customer rows and the comparison is aggregated in the same stage, so the
    customer table is read once and never shuffled.
    """
    means = _profile_long(profiles, PERCENTILE_FEATURES).filter(F.col("label") >= 0)
    n_clusters = means.agg(F.countDistinct("label").alias("_k"))
    means = with_row(means, n_clusters).filter(F.col("_k") >= 2).drop("_k")
    values = features.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        for c in PERCENTILE_FEATURES])).alias("s")).select("s.feature", "s.value")
    total = features.agg(F.count(F.lit(1)).alias("_n"))
    share = (values.join(F.broadcast(means), "feature")
             .groupBy("label", "feature")
             .agg(F.count_if(F.col("value") <= F.col("mean")).alias("_le")))
    share = with_row(share, total)
    pct = F.col("_le") / F.col("_n")
    return share.select(F.col("label").cast("int"), "feature",
                        F.when(F.col("feature") == "recency", 1 - pct).otherwise(pct)
                        .cast("double").alias("pct"))
