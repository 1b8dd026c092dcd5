"""Binary classification metrics of a score against 0/1 labels.

Input: a DataFrame with a label column (0/1) and a score column, optionally
a group column (model, fold, threshold...) so many scorings are measured in
one grouped plan. Everything is computed from per-distinct-score counts:
a hot score value shared by millions of rows collapses to one row in the
map-side partial aggregation, and running sums over distinct scores use
bucketed offsets rather than one global window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.ranking import running_sums
from basketlens.functions.stats import log_gamma, with_row


def score_counts(scored: DataFrame, label: str = "label", score: str = "score",
                 by: Sequence[str] = ()) -> DataFrame:
    """Per (group, distinct score): positives, negatives, and tp/fp at threshold = score.

    tp and fp count rows with score >= the row's score; P and N are totals.
    """
    by = list(by)
    per = (scored.filter(F.col(score).isNotNull())
           .groupBy(*by, F.col(score).cast("double").alias("s"))
           .agg(F.count_if(F.col(label) == 1).alias("pos"),
                F.count_if(F.col(label) == 0).alias("neg"),
                F.lit(1).alias("one")))
    cum = running_sums(per, "s", ["pos", "neg", "one"], by=by)
    tot = per.groupBy(*by or []).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                                     F.count(F.lit(1)).alias("D"))
    # One totals row per group.
    cum = cum.join(F.broadcast(tot), by) if by else with_row(cum, tot)
    return (cum.withColumn("tp", F.col("P") - F.col("cum_pos") + F.col("pos"))
               .withColumn("fp", F.col("N") - F.col("cum_neg") + F.col("neg"))
               .withColumn("rank_desc", F.col("D") - F.col("cum_one") + 1))


def binary_metrics(scored: DataFrame, label: str = "label", score: str = "score",
                   by: Sequence[str] = (), threshold: float = 0.5) -> DataFrame:
    """Confusion counts at ``score >= threshold``, precision, recall, F1, ROC-AUC and AP.

    precision/recall/F1 are 0 when undefined; ROC-AUC is the probability a
    random positive outscores a random negative (ties half), null when a
    class is empty; AP is the step-wise sum over distinct scores of
    (recall_k - recall_(k-1)) * precision_k.
    """
    by = list(by)
    pred = F.col(score) >= threshold
    conf = scored.groupBy(*by).agg(
        F.count_if(pred & (F.col(label) == 1)).alias("tp"),
        F.count_if(pred & (F.col(label) == 0)).alias("fp"),
        F.count_if(~pred & (F.col(label) == 0)).alias("tn"),
        F.count_if(~pred & (F.col(label) == 1)).alias("fn"))
    c = score_counts(scored, label, score, by)
    neg_below = F.col("cum_neg") - F.col("neg")
    ranks = c.groupBy(*by).agg(
        F.first("P").alias("P"), F.first("N").alias("N"),
        F.sum(F.col("pos") * (neg_below + 0.5 * F.col("neg"))).alias("_u"),
        F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_ap"))
    joined = conf.join(ranks, by, "left") if by else with_row(conf, ranks)
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")), F.lit(0.0))
    return joined.select(
        *by, *[F.col(k).cast("bigint") for k in ("tp", "fp", "tn", "fn")],
        prec.alias("precision"), rec.alias("recall"),
        F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0)).alias("f1"),
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               F.col("_u") / (F.col("P") * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_ap") / F.col("P")).alias("avg_precision"))


def roc_curve_points(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """(point, threshold, fpr, tpr): a first (null, 0, 0) row, then one per distinct score descending."""
    c = score_counts(scored, label, score)
    pts = c.select(F.col("rank_desc").cast("int").alias("point"), F.col("s").alias("threshold"),
                   F.coalesce(F.try_divide(F.col("fp").cast("double"), F.col("N")), F.lit(0.0))
                   .alias("fpr"),
                   F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("P")), F.lit(0.0))
                   .alias("tpr"))
    first = scored.sparkSession.createDataFrame([(0, None, 0.0, 0.0)],
                                                "point int, threshold double, fpr double, tpr double")
    return first.unionByName(pts)


def pr_curve_points(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """(point, threshold, precision, recall) per distinct score ascending, then (null, 1, 0)."""
    c = score_counts(scored, label, score)
    pts = c.select(F.col("cum_one").cast("int").alias("point"), F.col("s").alias("threshold"),
                   F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")),
                              F.lit(0.0)).alias("precision"),
                   F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("P")), F.lit(0.0))
                   .alias("recall"), "D")
    last = pts.groupBy().agg(F.max("D").alias("D")).select(
        (F.coalesce(F.col("D"), F.lit(0)) + 1).cast("int").alias("point"),
        F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"))
    return pts.drop("D").unionByName(last)


def log_binomial(n, k):
    return log_gamma(n + 1.0) - log_gamma(k + 1.0) - log_gamma(n - k + 1.0)


def mcnemar_exact(pairs: DataFrame, b: str = "b", c: str = "c") -> DataFrame:
    """Add p_value = min(1, 2 * sum_{i<=min(b,c)} C(b+c, i) / 2^(b+c)); 1 when b + c = 0."""
    n = (F.col(b) + F.col(c)).cast("double")
    terms = pairs.withColumn("_i", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                        F.least(F.col(b), F.col(c)).cast("bigint"))))
    keys = [x for x in pairs.columns]
    tail = terms.groupBy(*keys).agg(
        F.sum(F.exp(log_binomial(n, F.col("_i").cast("double")) - n * F.log(F.lit(2.0))))
        .alias("_tail"))
    return tail.select(*keys, F.when((F.col(b) + F.col(c)) == 0, F.lit(1.0))
                       .otherwise(F.least(F.lit(1.0), 2 * F.col("_tail"))).alias("p_value"))


def pairwise_mcnemar(predictions: DataFrame, model: str = "model", key: str = "customer_id",
                     correct: str = "correct") -> DataFrame:
    """McNemar test for every ordered pair of models on the same test rows.

    ``predictions`` has one row per (model, key) with a boolean ``correct``.
    The self-join pairs rows of the same key only (models x models per key).
    """
    a = predictions.select(F.col(model).alias("model_a"), key, F.col(correct).alias("ca"))
    bb = predictions.select(F.col(model).alias("model_b"), key, F.col(correct).alias("cb"))
    pairs = (a.join(bb, key).filter(F.col("model_a") != F.col("model_b"))
             .groupBy("model_a", "model_b")
             .agg(F.count_if(F.col("ca") & ~F.col("cb")).cast("bigint").alias("b"),
                  F.count_if(~F.col("ca") & F.col("cb")).cast("bigint").alias("c")))
    return mcnemar_exact(pairs)
