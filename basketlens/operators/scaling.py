"""Skew-driven log transform and standardisation of the customer features.

Features whose bias-adjusted skewness exceeds a threshold in absolute value
are log-transformed (log1p); then every feature is standardised with its
mean and *population* standard deviation. The fitted transform is a small
parameter table (feature, position, use_log, mean, std) that is stored and
used to invert scaled values back to original units.

All moments of both the raw and the logged values come from one aggregate
pass; the seven-row parameter table is then attached to every customer row
by a broadcast join, so scaling never shuffles the customer table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.config import FEATURES, ScalingParams
from basketlens.functions.stats import adjusted_skewness, equal_width_bins, with_row
from basketlens.operators.features import FEATURES_CTE as _FEATURES_CTE


def _long(df: DataFrame, columns=FEATURES, keep=("customer_id",)) -> DataFrame:
    return df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("feature"),
                 F.col(c).cast("double").alias("value")) for i, c in enumerate(columns)
    ])).alias("s")).select(*keep, "s.position", "s.feature", "s.value")


def skewed_feature_selection(features: DataFrame, params: ScalingParams = ScalingParams()) -> DataFrame:
    """Bias-adjusted skewness G1 per feature and whether it gets log1p (|G1| > threshold)."""
    return (_long(features).groupBy("position", "feature")
            .agg(adjusted_skewness("value").alias("skewness"))
            .withColumn("use_log", F.coalesce(F.abs("skewness") > params.skew_threshold,
                                              F.lit(False)))
            .orderBy("position").select("feature", "skewness", "use_log"))


def scaler_parameters(features: DataFrame, params: ScalingParams = ScalingParams()) -> DataFrame:
    """Fitted transform: per feature use_log, and mean and population std used."""
    long = _long(features).withColumn("logged", F.log1p("value"))
    fitted = long.groupBy("position", "feature").agg(
        adjusted_skewness("value").alias("skewness"),
        F.avg("value").alias("mean_raw"), F.stddev_pop("value").alias("std_raw"),
        F.avg("logged").alias("mean_log"), F.stddev_pop("logged").alias("std_log"))
    use_log = F.coalesce(F.abs("skewness") > params.skew_threshold, F.lit(False))
    return (fitted.withColumn("use_log", use_log)
            .select("feature", F.col("position").cast("int"), "use_log",
                    F.when(F.col("use_log"), F.col("mean_log")).otherwise(F.col("mean_raw"))
                    .alias("mean"),
                    F.when(F.col("use_log"), F.col("std_log")).otherwise(F.col("std_raw"))
                    .alias("std"))
            .orderBy("position"))


def _wide_params(param_table: DataFrame) -> DataFrame:
    """The seven-row parameter table as one row: use_log_f, mean_f, std_f per feature."""
    return param_table.agg(*[
        F.max(F.when(F.col("feature") == f, F.col(k))).alias(f"{k}_{f}")
        for f in FEATURES for k in ("use_log", "mean", "std")])


def apply_scaler(features: DataFrame, param_table: DataFrame) -> DataFrame:
    """z = (x' - mean) / std with x' = log1p(x) where use_log; z = 0 when std is 0."""
    joined = with_row(features, _wide_params(param_table))
    cols = []
    for f in FEATURES:
        x = F.col(f).cast("double")
        x = F.when(F.col(f"use_log_{f}"), F.log1p(x)).otherwise(x)
        std = F.col(f"std_{f}")
        z = F.when(std > 0, (x - F.col(f"mean_{f}")) / std).otherwise(F.lit(0.0))
        cols.append(F.when(F.col(f).isNotNull(), z).alias(f))
    return joined.select("customer_id", *cols)


def scale_features(features: DataFrame, params: ScalingParams = ScalingParams()) -> DataFrame:
    """Scaled customer table: the seven features standardised under their own names."""
    return apply_scaler(features, scaler_parameters(features, params))


def unscale_features(scaled: DataFrame, param_table: DataFrame) -> DataFrame:
    """Invert scaled values: x = z*std + mean, then expm1 where the feature was logged."""
    joined = with_row(scaled, _wide_params(param_table))
    cols = []
    for f in FEATURES:
        x = F.col(f) * F.col(f"std_{f}") + F.col(f"mean_{f}")
        cols.append(F.when(F.col(f"use_log_{f}"), F.expm1(x)).otherwise(x).alias(f))
    return joined.select("customer_id", *cols)


def feature_histograms(features: DataFrame, scaled: DataFrame, bins: int = 20) -> DataFrame:
    """Twenty equal-width bins of every raw and scaled feature."""
    long = (_long(features).withColumn("form", F.lit("raw"))
            .unionByName(_long(scaled).withColumn("form", F.lit("scaled"))))
    return equal_width_bins(long, "value", bins, by=["form", "feature"]).select(
        "form", "feature", "bin", "lower", "upper", "n")


def value_histograms(customers: DataFrame, value_col: str = "clv",
                     probability_col: str = "churn_probability", bins: int = 20,
                     cap_quantile: float = 0.99) -> DataFrame:
    """Histograms of customer value (capped at its 99th percentile) and churn probability.

    Values above the cap are left out of the value histogram and counted in
    n_capped; the probability histogram keeps every value.
    """
    from basketlens.functions.stats import exact_percentiles
    cap = exact_percentiles(customers, value_col, [cap_quantile], names=["_cap"])
    vals = with_row(customers.select(F.col(value_col).cast("double").alias("v")), cap)
    capped = vals.agg(F.count_if(F.col("v") > F.col("_cap")).alias("n_capped"))
    kept = (vals.filter(~(F.col("v") > F.col("_cap")).eqNullSafe(True))
            .select(F.lit("value").alias("measure"), "v"))
    probs = customers.select(F.lit("churn_probability").alias("measure"),
                             F.col(probability_col).cast("double").alias("v"))
    hist = equal_width_bins(kept.unionByName(probs), "v", bins, by=["measure"])
    counts = (capped.select(F.lit("value").alias("measure"), "n_capped")
              .unionByName(customers.sparkSession.range(1).select(
                  F.lit("churn_probability").alias("measure"), F.lit(0).cast("bigint")
                  .alias("n_capped"))))
    return (hist.join(F.broadcast(counts), "measure", "left")
            .select("measure", "bin", "lower", "upper", "n",
                    F.coalesce("n_capped", F.lit(0)).cast("bigint").alias("n_capped")))


# Reference SQL (DuckDB dialect) over invoice_lines. DuckDB's skewness is
# already the bias-adjusted G1.

FEATURES_LONG_CTE = _FEATURES_CTE + """,
flong AS (
    SELECT customer_id, position, feature, value FROM features,
    (VALUES (1, 'recency'), (2, 'frequency'), (3, 'monetary'), (4, 'tenure'),
            (5, 'avg_order_value'), (6, 'avg_gap_days'), (7, 'products')) AS f(position, feature),
    LATERAL (SELECT CASE feature WHEN 'recency' THEN recency::DOUBLE
                                 WHEN 'frequency' THEN frequency::DOUBLE
                                 WHEN 'monetary' THEN monetary
                                 WHEN 'tenure' THEN tenure::DOUBLE
                                 WHEN 'avg_order_value' THEN avg_order_value
                                 WHEN 'avg_gap_days' THEN avg_gap_days
                                 ELSE products::DOUBLE END AS value)),
params AS (
    SELECT feature, position,
           coalesce(CASE WHEN count(value) >= 3 AND stddev_pop(value) > 0
                         THEN abs(skewness(value)) > 0.5 END, false) AS use_log,
           CASE WHEN count(value) >= 3 AND stddev_pop(value) > 0 THEN skewness(value) END AS skewness
    FROM flong GROUP BY feature, position),
fitted AS (
    SELECT p.feature, p.position, p.use_log,
           avg(CASE WHEN p.use_log THEN ln(1 + l.value) ELSE l.value END) AS mean,
           stddev_pop(CASE WHEN p.use_log THEN ln(1 + l.value) ELSE l.value END) AS std
    FROM flong l JOIN params p USING (feature, position) GROUP BY ALL),
zlong AS (
    SELECT l.customer_id, l.feature,
           CASE WHEN f.std > 0 THEN ((CASE WHEN f.use_log THEN ln(1 + l.value) ELSE l.value END)
                                     - f.mean) / f.std ELSE 0.0 END AS z
    FROM flong l JOIN fitted f USING (feature))"""

SKEWED_FEATURE_SELECTION_SQL = f"WITH {FEATURES_LONG_CTE} SELECT feature, skewness, use_log FROM params"

SCALER_PARAMETERS_SQL = f"""WITH {FEATURES_LONG_CTE}
SELECT feature, CAST(position AS INTEGER) AS position, use_log, mean, std FROM fitted"""

SCALED_CTE = FEATURES_LONG_CTE + """,
scaled AS (
    SELECT customer_id,
           max(z) FILTER (WHERE feature = 'recency') AS recency,
           max(z) FILTER (WHERE feature = 'frequency') AS frequency,
           max(z) FILTER (WHERE feature = 'monetary') AS monetary,
           max(z) FILTER (WHERE feature = 'tenure') AS tenure,
           max(z) FILTER (WHERE feature = 'avg_order_value') AS avg_order_value,
           max(z) FILTER (WHERE feature = 'avg_gap_days') AS avg_gap_days,
           max(z) FILTER (WHERE feature = 'products') AS products
    FROM zlong GROUP BY customer_id)"""

SCALE_FEATURES_SQL = f"WITH {SCALED_CTE} SELECT * FROM scaled"

UNSCALE_FEATURES_SQL = f"""WITH {_FEATURES_CTE}
SELECT customer_id, recency::DOUBLE AS recency, frequency::DOUBLE AS frequency, monetary,
       tenure::DOUBLE AS tenure, avg_order_value, avg_gap_days, products::DOUBLE AS products
FROM features"""

FEATURE_HISTOGRAMS_SQL = f"""WITH {FEATURES_LONG_CTE},
both_forms AS (
    SELECT 'raw' AS form, feature, value FROM flong
    UNION ALL SELECT 'scaled', feature, z FROM zlong),
rng AS (SELECT form, feature, min(value) AS mn, max(value) AS mx FROM both_forms
        WHERE value IS NOT NULL GROUP BY ALL),
binned AS (
    SELECT b.form, b.feature,
           CASE WHEN r.mx = r.mn THEN 0
                ELSE least(floor((b.value - r.mn) / ((r.mx - r.mn) / 20)), 19) END AS bin
    FROM both_forms b JOIN rng r USING (form, feature) WHERE b.value IS NOT NULL),
counts AS (SELECT form, feature, bin, count(*) AS n FROM binned GROUP BY ALL)
SELECT r.form, r.feature, CAST(g.bin AS INTEGER) AS bin,
       r.mn + g.bin * ((r.mx - r.mn) / 20) AS lower,
       CASE WHEN g.bin = 19 THEN r.mx ELSE r.mn + (g.bin + 1) * ((r.mx - r.mn) / 20) END AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM rng r CROSS JOIN (SELECT range AS bin FROM range(20)) g
LEFT JOIN counts c ON c.form = r.form AND c.feature = r.feature AND c.bin = g.bin"""
