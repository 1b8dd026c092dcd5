"""Churn labels, base rate, the stratified train/test split and class weights.

A customer has churned when their recency is strictly above a percentile of
recency over all customers (exact, linear interpolation); customers exactly
at the threshold are not churned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.config import ChurnParams
from basketlens.functions.ranking import row_number_by
from basketlens.functions.stats import exact_percentiles, with_row
from basketlens.operators.features import FEATURES_CTE


def churn_labels(features: DataFrame, pct: float = 90.0) -> DataFrame:
    """customer_id, recency, threshold (the recency percentile) and churned (0/1)."""
    thr = exact_percentiles(features, "recency", [pct / 100.0], names=["threshold"])
    return with_row(features.select("customer_id", "recency"), thr).select(
        "customer_id", F.col("recency").cast("int"), F.col("threshold").cast("double"),
        F.when(F.col("recency") > F.col("threshold"), 1).otherwise(0).cast("int").alias("churned"))


def churn_labels_by_pct(features: DataFrame, pcts=(85.0, 90.0, 95.0)) -> DataFrame:
    """Labels at several percentiles at once, with ``pct`` as a group key."""
    from basketlens.functions.stats import exact_percentiles as ep
    thr = ep(features, "recency", [p / 100.0 for p in pcts],
             names=[f"t{i}" for i in range(len(pcts))])
    wide = with_row(features.select("customer_id", "recency"), thr)
    return wide.select("customer_id", "recency", F.explode(F.array(*[
        F.struct(F.lit(int(p)).alias("pct"), F.col(f"t{i}").alias("threshold"))
        for i, p in enumerate(pcts)])).alias("t")).select(
        F.col("t.pct").alias("pct"), "customer_id", F.col("recency").cast("int"),
        F.col("t.threshold").cast("double").alias("threshold"),
        F.when(F.col("recency") > F.col("t.threshold"), 1).otherwise(0).cast("int")
        .alias("churned"))


def churn_base_rate(labels: DataFrame) -> DataFrame:
    """Customers, churned customers and their share."""
    return labels.agg(F.count(F.lit(1)).cast("bigint").alias("customers"),
                      F.count_if(F.col("churned") == 1).cast("bigint").alias("churned")
                      ).withColumn("rate", F.try_divide(F.col("churned").cast("double"),
                                                        F.col("customers")))


def seeded_order(seed: int) -> F.Column:
    """A per-customer pseudo-random order key from a seeded hash of the id."""
    return F.xxhash64(F.col("customer_id"), F.lit(seed)).cast("double")


def churn_split(labels: DataFrame, params: ChurnParams = ChurnParams(),
                by: tuple[str, ...] = ()) -> DataFrame:
    """Stratified split: exactly round-half-even(test_share * n_c) test customers per class.

    Customers are ordered within their class by a seeded hash of their id, so
    the same seed gives the same split on any partitioning; the first ones in
    that order go to 'test'. ``by`` adds further strata (e.g. a threshold).
    """
    keys = list(by) + ["churned"]
    ordered = labels.withColumn("_h", seeded_order(params.seed))
    ranked = row_number_by(ordered, ["_h", "customer_id"], "_rn", by=keys)
    sizes = labels.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    # One row per class (per stratum).
    ranked = ranked.join(F.broadcast(sizes), keys)
    n_test = F.bround(F.col("_n") * F.lit(params.test_share), 0)
    fold = F.pmod(F.col("_rn") - n_test - 1, F.lit(params.folds)).cast("int")
    return ranked.select(
        *labels.columns,
        F.when(F.col("_rn") <= n_test, F.lit("test")).otherwise(F.lit("train")).alias("split"),
        F.when(F.col("_rn") > n_test, fold).alias("fold"))


def churn_class_weights(split: DataFrame) -> DataFrame:
    """Balanced weights n/(2 n_c) per class of the training rows, and neg/pos ratio."""
    train = split.filter(F.col("split") == "train")
    per = train.groupBy("churned").agg(F.count(F.lit(1)).alias("n_c"))
    tot = train.agg(F.count(F.lit(1)).alias("_n"),
                    F.count_if(F.col("churned") == 0).alias("_neg"),
                    F.count_if(F.col("churned") == 1).alias("_pos"))
    return with_row(per, tot).select(
        F.col("churned").cast("int"), F.col("n_c").cast("bigint"),
        (F.col("_n") / (2.0 * F.col("n_c"))).alias("weight"),
        F.try_divide(F.col("_neg").cast("double"), F.col("_pos")).alias("positive_weight"))


# Reference SQL (DuckDB dialect) over invoice_lines.
LABELS_CTE = FEATURES_CTE + """,
labels AS (
    SELECT customer_id, recency, t AS threshold, CAST((recency > t) AS INTEGER) AS churned
    FROM features, (SELECT quantile_cont(recency, 0.9) AS t FROM features))"""

CHURN_LABELS_SQL = f"WITH {LABELS_CTE} SELECT * FROM labels"

CHURN_BASE_RATE_SQL = f"""WITH {LABELS_CTE}
SELECT count(*) AS customers, count(*) FILTER (WHERE churned = 1) AS churned,
       (count(*) FILTER (WHERE churned = 1))::DOUBLE / count(*) AS rate FROM labels"""
