"""Jobs: each reads the source tables under ``source`` and returns one result.

Every job takes ``(spark, source)`` where ``source`` is the folder holding the
input parquet tables (``invoice_lines``, ``segment_playbook``, ...). Jobs
whose result is a stage other jobs build on also store it (see
:class:`basketlens.sources.store.TableStore`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import campaign as CP
from basketlens.operators import churn_labels as CL
from basketlens.operators import churn_models as CM
from basketlens.operators import cleaning as C
from basketlens.operators import clustering as CU
from basketlens.operators import density as DN
from basketlens.operators import features as FT
from basketlens.operators import lifetime as LV
from basketlens.operators import migration as MG
from basketlens.operators import scaling as SC
from basketlens.operators import ward as WD
from basketlens.config import FEATURES
from basketlens.plans import stages as S
from basketlens.sources.store import TableStore, default_root


def _store(spark: SparkSession, store: TableStore | None) -> TableStore:
    return store or TableStore(spark, default_root(spark))


# --- loading and cleaning -------------------------------------------------

def load_invoice_lines(spark: SparkSession, source: str, store: TableStore | None = None) -> DataFrame:
    """Raw lines under the declared schema, stored partitioned by period."""
    return _store(spark, store).write(S.raw_lines(spark, source), "raw_invoice_lines", partition_by=("period",))


def clean_invoice_lines(spark: SparkSession, source: str, store: TableStore | None = None) -> DataFrame:
    """Clean lines, stored together with the cleaning audit."""
    st = _store(spark, store)
    raw = S.raw_lines(spark, source)
    clean = st.write(C.clean_invoice_lines(raw), "clean_invoice_lines")
    st.write(C.cleaning_audit(raw), "cleaning_audit")
    return clean


def cleaning_audit(spark: SparkSession, source: str) -> DataFrame:
    return C.cleaning_audit(S.raw_lines(spark, source))


def cleaning_audit_total(spark: SparkSession, source: str) -> DataFrame:
    return C.cleaning_audit_total(S.raw_lines(spark, source))


def rejected_lines(spark: SparkSession, source: str, store: TableStore | None = None) -> DataFrame:
    """Quarantined lines with the first rule they failed, stored."""
    st = _store(spark, store)
    return st.write(C.rejected_lines(S.raw_lines(spark, source)), "rejected_lines")


# --- features -------------------------------------------------------------

def snapshot_time(spark: SparkSession, source: str) -> DataFrame:
    return FT.snapshot_time(S.clean_lines(spark, source))


def customer_features(spark: SparkSession, source: str, store: TableStore | None = None) -> DataFrame:
    """The seven-feature customer table, stored."""
    st = _store(spark, store)
    return st.write(S.features(spark, source), "customer_features")


def feature_summary(spark: SparkSession, source: str) -> DataFrame:
    return FT.feature_summary(S.features(spark, source))


def row_and_customer_counts(spark: SparkSession, source: str) -> DataFrame:
    raw = S.raw_lines(spark, source)
    return FT.row_and_customer_counts(raw, C.clean_invoice_lines(raw))


# --- scaling --------------------------------------------------------------

def skewed_feature_selection(spark: SparkSession, source: str) -> DataFrame:
    return SC.skewed_feature_selection(S.features(spark, source))


def scaler_parameters(spark: SparkSession, source: str) -> DataFrame:
    return S.scaler_table(spark, source)


def scale_features(spark: SparkSession, source: str, store: TableStore | None = None) -> DataFrame:
    """Scaled customer table, stored with its parameter table."""
    st = _store(spark, store)
    params = st.write(S.scaler_table(spark, source), "scaler_parameters")
    return st.write(SC.apply_scaler(S.features(spark, source), params), "scaled_features")


def unscale_features(spark: SparkSession, source: str) -> DataFrame:
    return SC.unscale_features(S.scaled(spark, source), S.scaler_table(spark, source))


def feature_histograms(spark: SparkSession, source: str) -> DataFrame:
    return SC.feature_histograms(S.features(spark, source), S.scaled(spark, source))


# --- migration ------------------------------------------------------------

def period_segments(spark: SparkSession, source: str) -> DataFrame:
    return S.period_segments(spark, source)


def segment_migration(spark: SparkSession, source: str) -> DataFrame:
    return MG.segment_migration(S.period_segments(spark, source))


def migration_cohorts(spark: SparkSession, source: str) -> DataFrame:
    return MG.migration_cohorts(S.period_segments(spark, source))


def segment_retention(spark: SparkSession, source: str) -> DataFrame:
    return MG.segment_retention(MG.segment_migration(S.period_segments(spark, source)))


# --- churn labels ---------------------------------------------------------

def churn_labels(spark: SparkSession, source: str) -> DataFrame:
    return S.churn_labels(spark, source)


def churn_base_rate(spark: SparkSession, source: str) -> DataFrame:
    return CL.churn_base_rate(S.churn_labels(spark, source))


def churn_split(spark: SparkSession, source: str) -> DataFrame:
    return S.churn_split(spark, source).drop("recency", "threshold", "fold")


def churn_class_weights(spark: SparkSession, source: str) -> DataFrame:
    return CL.churn_class_weights(S.churn_split(spark, source))


# --- churn models ---------------------------------------------------------

def churn_model_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Six churn classifiers compared on held-out customers and 5-fold cross-validation."""
    return S.churn_comparison(spark, source)


def churn_model_ranking(spark: SparkSession, source: str) -> DataFrame:
    return CM.model_ranking(S.churn_comparison(spark, source))


def churn_pairwise_tests(spark: SparkSession, source: str) -> DataFrame:
    return CM.pairwise_tests(S.churn_predictions(spark, source))


def churn_scores(spark: SparkSession, source: str, store: TableStore | None = None) -> DataFrame:
    """The best model refitted on all customers; every customer's churn probability.

    The score table is written to the store and the fitted model saved beside it.
    """
    st = _store(spark, store)
    model, fitted, scores = S.churn_refit(spark, source)
    st.write(fitted, "churn_model")
    out = scores.select("customer_id", F.col("probability").alias("churn_probability"),
                        F.lit(model).alias("model"))
    return st.write(out, "churn_scores")


def churn_feature_importance(spark: SparkSession, source: str) -> DataFrame:
    """Impurity share per input of the best model if tree-based, else of the refitted forest."""
    model, fitted, _ = S.churn_refit(spark, source)
    if model not in CM.TREE_MODELS:
        model, fitted, _ = S.churn_refit(spark, source, "forest")
    return CM.feature_importance(fitted)


def churn_calibration(spark: SparkSession, source: str) -> DataFrame:
    """How far each model's predicted churn lies from the actual share, per decile of test customers."""
    return CM.calibration(S.churn_predictions(spark, source))


def score_with_stored_churn_model(spark: SparkSession, source: str, store: TableStore | None = None) -> DataFrame:
    """Customers of the second period scored by the best model as stored after the first.

    Features and labels come from each period's own lines.
    """
    st = _store(spark, store)
    clean = S.clean_lines(spark, source)
    name = CM.best_model(S.churn_comparison(spark, source))
    first, second = [FT.customer_features(clean.filter(F.col("period") == p)) for p in MG.first_two_periods(clean)]
    known = first.join(CL.churn_labels(first).select("customer_id", "churned"), "customer_id")
    st.write(CM.fit_model(name, known), "first_period_churn_model")
    scores = CM.score_stored(name, st.read("first_period_churn_model"), second)
    return st.write(scores.join(CL.churn_labels(second).select("customer_id", "churned"), "customer_id")
                    .select("customer_id", F.col("probability").alias("churn_probability"), "churned"), "second_period_churn_scores")


def churn_threshold_sensitivity(spark: SparkSession, source: str) -> DataFrame:
    """Labels at the 85th, 90th and 95th recency percentiles; the six models ranked per threshold."""
    return CM.threshold_sensitivity(S.features(spark, source))


# --- lifetime value ---------------------------------------------------------


def lifetime_summary(spark: SparkSession, source: str) -> DataFrame:
    return S.lifetime_summary(spark, source)


def lifetime_holdout_summary(spark: SparkSession, source: str) -> DataFrame:
    return S.lifetime_holdout(spark, source)


def purchase_model_fit(spark: SparkSession, source: str) -> DataFrame:
    return LV.purchase_model_fit(S.lifetime_summary(spark, source))


def spend_model_fit(spark: SparkSession, source: str) -> DataFrame:
    return LV.spend_model_fit(S.lifetime_summary(spark, source))


def spend_frequency_correlation(spark: SparkSession, source: str) -> DataFrame:
    return LV.spend_frequency_correlation(S.lifetime_summary(spark, source))


def lifetime_value_scores(spark: SparkSession, source: str, store: TableStore | None = None) -> DataFrame:
    """Scores per customer, stored, and stored again joined to the feature table."""
    st = _store(spark, store)
    scores = st.write(S.lifetime_scores(spark, source), "lifetime_value_scores")
    st.write(S.features(spark, source).join(scores, "customer_id", "left"),
             "customer_features_with_value")
    return scores


def lifetime_value_portfolio(spark: SparkSession, source: str) -> DataFrame:
    return LV.lifetime_value_portfolio(S.lifetime_scores(spark, source))


def lifetime_value_describe(spark: SparkSession, source: str) -> DataFrame:
    return LV.lifetime_value_describe(S.lifetime_scores(spark, source))


def top_value_customers(spark: SparkSession, source: str) -> DataFrame:
    return CP.top_value_customers(S.lifetime_scores(spark, source))


def lifetime_holdout_validation(spark: SparkSession, source: str) -> DataFrame:
    return LV.lifetime_holdout_validation(S.lifetime_holdout(spark, source))


def holdout_by_frequency(spark: SparkSession, source: str) -> DataFrame:
    return LV.holdout_by_frequency(S.lifetime_holdout(spark, source))


def holdout_decile_reliability(spark: SparkSession, source: str) -> DataFrame:
    return LV.holdout_decile_reliability(S.lifetime_holdout(spark, source))


# --- neighbours, density and clusterings -------------------------------------

def knn_distance_curve(spark: SparkSession, source: str) -> DataFrame:
    return S.knn_curve(spark, source)


def density_radius_knee(spark: SparkSession, source: str) -> DataFrame:
    return S.knee(spark, source)


def density_segments(spark: SparkSession, source: str, store: TableStore | None = None) -> DataFrame:
    """DBSCAN labels at the knee radius, stored."""
    labels = DN.dbscan(S.scaled(spark, source), FEATURES, S.density_eps(spark, source))
    return _store(spark, store).write(labels, "density_labels")


def kmeans_sweep(spark: SparkSession, source: str) -> DataFrame:
    return S.kmeans_sweep(spark, source)[0]


def kmeans_choose_k(spark: SparkSession, source: str) -> DataFrame:
    return CU.choose_k(S.kmeans_sweep(spark, source)[0])


def kmeans_segments(spark: SparkSession, source: str, store: TableStore | None = None) -> DataFrame:
    """Labels of the best-k centroid clustering, stored."""
    labels = CU.kmeans_segments(S.scaled(spark, source), FEATURES, S.best_k(spark, source))
    return _store(spark, store).write(labels, "kmeans_labels")


def mixture_bic_sweep(spark: SparkSession, source: str) -> DataFrame:
    return S.mixture_sweep(spark, source)[0]


def mixture_segments(spark: SparkSession, source: str, store: TableStore | None = None) -> DataFrame:
    """Most probable component of the lowest-BIC mixture, stored."""
    return _store(spark, store).write(S.mixture_labels(spark, source), "mixture_labels")


def pca_projection(spark: SparkSession, source: str) -> DataFrame:
    return CU.pca_projection(S.scaled(spark, source), FEATURES)


def hierarchical_density_segments(spark: SparkSession, source: str, store: TableStore | None = None) -> DataFrame:
    """Clusters that persist over a wide range of densities (HDBSCAN), stored; noise is -1."""
    return _store(spark, store).write(S.hierarchical_density(spark, source), "hierarchical_density_labels")


def ward_segments(spark: SparkSession, source: str) -> DataFrame:
    return WD.ward_segments(S.scaled(spark, source), FEATURES, S.best_k(spark, source))


def spectral_segments(spark: SparkSession, source: str) -> DataFrame:
    return CU.spectral_segments(S.scaled(spark, source), FEATURES, S.best_k(spark, source))


# --- comparing clustering methods -------------------------------------------

def all_clusterings(spark: SparkSession, source: str, store: TableStore | None = None) -> DataFrame:
    """Customer features with one label column per clustering method, stored."""
    labels = S.method_labels(spark, source)
    wide = (labels.groupBy("customer_id").pivot("method", list(S.METHODS))
            .agg(F.first("label")))
    out = S.features(spark, source).join(wide, "customer_id", "left").select(
        "customer_id", *FEATURES, *[F.col(m).alias(f"label_{m}") for m in S.METHODS])
    return _store(spark, store).write(out, "all_clusterings")


def bootstrap_stability(spark: SparkSession, source: str) -> DataFrame:
    """Mean, spread and stable flag of bootstrap agreement per method."""
    return S.method_metrics(spark, source).select(
        "method", "mean_ari", "std_ari", "min_ari", "max_ari", "rounds", "stable")


def clustering_ranking(spark: SparkSession, source: str) -> DataFrame:
    from basketlens.operators.validity import clustering_ranking as rank
    return rank(S.method_metrics(spark, source))


def best_clustering(spark: SparkSession, source: str) -> DataFrame:
    from basketlens.operators.validity import best_clustering as best
    return best(S.method_metrics(spark, source))

