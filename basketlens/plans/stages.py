"""Stage builders: each derives one stage table from the source folder.

A stage is a lazily composed DataFrame; nothing runs until a job writes or
collects it, so Catalyst sees the whole chain from the parquet scan on and
prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators.cleaning import clean_invoice_lines
from basketlens.operators.features import customer_features
from basketlens.session import cut_lineage, stored
from basketlens.sources.tables import read_invoice_lines, read_table

_MATERIALISED: dict[tuple, DataFrame] = {}


def _version(spark: SparkSession, source: str) -> tuple:
    """Names, sizes and modification times in the source folder: changed tables give new stages."""
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files))


def materialised(spark: SparkSession, source: str, name: str, build, keep=cut_lineage) -> DataFrame:
    """Build stage ``name`` once per session and source, checkpointed.

    Downstream stages read the checkpoint instead of re-deriving the stage in
    every branch of their plans; the checkpoint lives in the cluster's shared
    ``spark.checkpoint.dir``, so a lost executor does not lose it.
    """
    key = (id(spark), spark.sparkContext.applicationId, source, _version(spark, source), name)
    if key not in _MATERIALISED:
        _MATERIALISED[key] = keep(build())
    return _MATERIALISED[key]


def forget_materialised() -> None:
    """Drop references to materialised stages and results (each run then rebuilds them)."""
    _MATERIALISED.clear()
    _RESULTS.clear()


def raw_lines(spark: SparkSession, source: str) -> DataFrame:
    return read_invoice_lines(spark, source)


def clean_lines(spark: SparkSession, source: str) -> DataFrame:
    return materialised(spark, source, "clean_lines",
                        lambda: clean_invoice_lines(raw_lines(spark, source)), keep=stored)


def features(spark: SparkSession, source: str) -> DataFrame:
    return materialised(spark, source, "features",
                        lambda: customer_features(clean_lines(spark, source)))


def rule_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return read_table(spark, source, name)


def scaler_table(spark: SparkSession, source: str) -> DataFrame:
    from basketlens.operators.scaling import scaler_parameters
    return materialised(spark, source, "scaler_table",
                        lambda: scaler_parameters(features(spark, source)))


def scaled(spark: SparkSession, source: str) -> DataFrame:
    from basketlens.operators.scaling import apply_scaler
    return materialised(spark, source, "scaled",
                        lambda: apply_scaler(features(spark, source), scaler_table(spark, source)))


def period_segments(spark: SparkSession, source: str) -> DataFrame:
    from basketlens.operators.migration import period_segments as build
    return build(clean_lines(spark, source))


def churn_labels(spark: SparkSession, source: str, pct: float = 90.0) -> DataFrame:
    from basketlens.operators.churn_labels import churn_labels as build
    return materialised(spark, source, f"churn_labels_{pct}",
                        lambda: build(features(spark, source), pct))


def churn_split(spark: SparkSession, source: str) -> DataFrame:
    from basketlens.operators.churn_labels import churn_split as build
    return materialised(spark, source, "churn_split", lambda: build(churn_labels(spark, source)))


def lifetime_summary(spark: SparkSession, source: str) -> DataFrame:
    from basketlens.operators.lifetime import lifetime_summary as build
    return materialised(spark, source, "lifetime_summary", lambda: build(clean_lines(spark, source)))


def lifetime_holdout(spark: SparkSession, source: str) -> DataFrame:
    from basketlens.operators.lifetime import lifetime_holdout_summary as build
    return materialised(spark, source, "lifetime_holdout", lambda: build(clean_lines(spark, source)))


def lifetime_scores(spark: SparkSession, source: str) -> DataFrame:
    from basketlens.operators.lifetime import lifetime_value_scores as build
    return materialised(spark, source, "lifetime_scores",
                        lambda: build(lifetime_summary(spark, source)))


_RESULTS: dict[tuple, object] = {}


def remembered(spark: SparkSession, source: str, name: str, build):
    """Compute a non-table result (fitted models, a chosen radius) once per session and source."""
    key = (id(spark), spark.sparkContext.applicationId, source, _version(spark, source), name)
    if key not in _RESULTS:
        _RESULTS[key] = build()
    return _RESULTS[key]


def knn_curve(spark: SparkSession, source: str) -> DataFrame:
    from basketlens.config import FEATURES
    from basketlens.operators.neighbors import knn_distance_curve
    return materialised(spark, source, "knn_curve",
                        lambda: knn_distance_curve(scaled(spark, source), FEATURES, 5))


def knee(spark: SparkSession, source: str) -> DataFrame:
    from basketlens.operators.neighbors import knee_of_curve
    return materialised(spark, source, "knee", lambda: knee_of_curve(knn_curve(spark, source)))


def density_eps(spark: SparkSession, source: str) -> float:
    return remembered(spark, source, "eps", lambda: float(knee(spark, source).collect()[0]["eps"]))


def kmeans_sweep(spark: SparkSession, source: str):
    from basketlens.config import FEATURES
    from basketlens.operators.clustering import kmeans_sweep as build

    def run():
        table, models = build(scaled(spark, source), FEATURES)
        return cut_lineage(table), models
    return remembered(spark, source, "kmeans_sweep", run)


def best_k(spark: SparkSession, source: str) -> int:
    from basketlens.operators.clustering import choose_k
    return remembered(spark, source, "best_k",
                      lambda: int(choose_k(kmeans_sweep(spark, source)[0]).collect()[0]["best_k"]))


def mixture_sweep(spark: SparkSession, source: str):
    from basketlens.config import FEATURES
    from basketlens.operators.clustering import mixture_bic_sweep

    def run():
        table, models = mixture_bic_sweep(scaled(spark, source), FEATURES)
        return cut_lineage(table), models
    return remembered(spark, source, "mixture_sweep", run)


def churn_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Test-row probabilities of the six churn models (trained on the training rows)."""
    from basketlens.operators.churn_models import test_predictions
    return materialised(spark, source, "churn_predictions",
                        lambda: test_predictions(features(spark, source), churn_split(spark, source)))


def churn_comparison(spark: SparkSession, source: str) -> DataFrame:
    from basketlens.operators.churn_models import cross_validated_auc, model_comparison
    return materialised(spark, source, "churn_comparison", lambda: model_comparison(
        churn_predictions(spark, source),
        cross_validated_auc(features(spark, source), churn_split(spark, source))))


def churn_refit(spark: SparkSession, source: str, model: str | None = None):
    """Refit ``model`` (default: the best by test ROC-AUC) on all customers and score them all."""
    from basketlens.operators.churn_models import best_model, fit_and_score

    def run():
        name = model or best_model(churn_comparison(spark, source))
        rows = features(spark, source).join(
            churn_labels(spark, source).select("customer_id", "churned"), "customer_id")
        fit = fit_and_score(name, rows, rows)
        return fit.model, fit.fitted, cut_lineage(fit.scores)
    return remembered(spark, source, f"churn_refit_{model or 'best'}", run)


# The clusterings compared by the method comparison jobs, in a fixed order.
METHODS = ("kmeans", "gmm", "dbscan", "hdbscan", "ward", "spectral")


def mixture_labels(spark: SparkSession, source: str) -> DataFrame:
    """Most probable component of the mixture size with the lowest BIC."""
    from basketlens.config import FEATURES
    from basketlens.operators import clustering as CU
    table, mixtures = mixture_sweep(spark, source)
    return CU.mixture_segments(scaled(spark, source), FEATURES, mixtures[CU.best_mixture(table)])


def hierarchical_density(spark: SparkSession, source: str) -> DataFrame:
    from basketlens.config import FEATURES, ClusteringParams
    from basketlens.operators.hierarchy import hdbscan
    p = ClusteringParams()
    return materialised(spark, source, "hdbscan", lambda: hdbscan(
        scaled(spark, source), FEATURES, p.hdbscan_min_cluster_size, p.hdbscan_min_samples))


def method_settings(spark: SparkSession, source: str) -> dict[str, dict]:
    """What each clustering method is refitted with."""
    from basketlens.config import ClusteringParams
    from basketlens.operators.clustering import best_mixture
    k, p = best_k(spark, source), ClusteringParams()
    return {
        "kmeans": {"k": k}, "gmm": {"k": best_mixture(mixture_sweep(spark, source)[0])},
        "dbscan": {"eps": density_eps(spark, source), "min_points": p.min_points},
        "hdbscan": {"min_cluster_size": p.hdbscan_min_cluster_size, "min_samples": p.hdbscan_min_samples},
        "ward": {"k": k}, "spectral": {"k": k, "neighbours": p.spectral_neighbours},
    }


def method_labels(spark: SparkSession, source: str) -> DataFrame:
    """(method, customer_id, label) of every clustering on all customers."""
    from functools import reduce

    from pyspark.sql import functions as F

    from basketlens.config import FEATURES
    from basketlens.operators import clustering as CU
    from basketlens.operators.density import dbscan
    from basketlens.operators.ward import ward_segments

    def build():
        pts, k = scaled(spark, source), best_k(spark, source)
        parts = {
            "kmeans": CU.kmeans_segments(pts, FEATURES, k),
            "gmm": mixture_labels(spark, source),
            "dbscan": dbscan(pts, FEATURES, density_eps(spark, source)),
            "hdbscan": hierarchical_density(spark, source),
            "ward": ward_segments(pts, FEATURES, k),
            "spectral": CU.spectral_segments(pts, FEATURES, k),
        }
        return reduce(DataFrame.unionByName, [parts[m].select(F.lit(m).alias("method"), "customer_id", F.col("label").cast("int")) for m in METHODS])
    return materialised(spark, source, "method_labels", build)


def method_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Per method: validity indices of its labels and bootstrap agreement."""
    from basketlens.config import FEATURES, ValidationParams
    from basketlens.operators.stability import bootstrap_stability
    from basketlens.operators.validity import cluster_validity

    def build():
        labels, p = method_labels(spark, source), ValidationParams()
        v = cluster_validity(scaled(spark, source), labels.withColumnRenamed("method", "labelling"),
                             FEATURES).withColumnRenamed("labelling", "method")
        stab = bootstrap_stability(scaled(spark, source), labels, FEATURES, method_settings(spark, source),
                                   p.bootstrap_rounds, p.stable_ari, p.seed, p.bootstrap_rows)
        return v.join(stab, "method", "left")
    return materialised(spark, source, "method_metrics", build)
