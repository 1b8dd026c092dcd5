"""The two whole runs: the batch analytics run and the validation suite.

The analytics run goes from raw lines to a costed campaign plan, storing
every stage table under one store root so reports, the validation suite and
later runs read them instead of recomputing. The plan's inputs are the
learned ones: segments from the chosen clustering, churn probabilities from
the best churn model refitted on all customers, and model-based lifetime
value.

Each function returns a small manifest (stage, rows, path) of what it stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.config import PlanParams
from basketlens.operators import campaign as CP
from basketlens.operators import churn_models as CM
from basketlens.operators import lifetime as LV
from basketlens.operators import migration as MG
from basketlens.operators import returns as RT
from basketlens.operators.segments import cluster_profiles, segment_naming
from basketlens.operators.validity import best_clustering, clustering_ranking
from basketlens.plans import stages as S
from basketlens.session import stored as stored_table
from basketlens.sources.store import TableStore, default_root
from basketlens.sources.tables import read_table


def segment_of_customers(spark: SparkSession, source: str) -> DataFrame:
    """(customer_id, method, label, segment) from the clustering chosen to drive segments."""
    feats = S.features(spark, source)
    method = best_clustering(S.method_metrics(spark, source)).first()["method"]
    labels = (S.method_labels(spark, source).filter(F.col("method") == method)
              .select("customer_id", "label"))
    names = segment_naming(cluster_profiles(feats, labels), feats)
    # One naming row per cluster label (at most a few dozen).
    return (labels.join(F.broadcast(names.select("label", "segment")), "label", "left")
            .select("customer_id", F.lit(method).alias("method"), "label",
                    F.coalesce("segment", F.lit(PlanParams().fallback_segment)).alias("segment")))


def plan_customers(spark: SparkSession, source: str) -> DataFrame:
    """Per customer: segment, churn probability, lifetime value and the ordering habits."""
    _, _, churn = S.churn_refit(spark, source)
    clv = S.lifetime_scores(spark, source).select("customer_id", "clv")
    return (S.features(spark, source).select("customer_id", "avg_order_value", "avg_gap_days")
            .join(segment_of_customers(spark, source).select("customer_id", "segment"),
                  "customer_id", "left")
            .join(churn.select("customer_id", F.col("probability").alias("churn_probability")),
                  "customer_id", "left")
            .join(clv, "customer_id", "left")
            .withColumn("clv", F.coalesce("clv", F.lit(0.0))))


def full_analytics_run(spark: SparkSession, source: str, store: TableStore | None = None) -> DataFrame:
    """Run and store every stage from raw lines to the expected return of the plan."""
    st = store or TableStore(spark, default_root(spark))
    stored: list[tuple[str, DataFrame]] = []

    def keep(name: str, df: DataFrame) -> DataFrame:
        out = st.write(df, name)
        stored.append((name, out))
        return out

    keep("clean_invoice_lines", S.clean_lines(spark, source))
    feats = keep("customer_features", S.features(spark, source))
    keep("scaled_features", S.scaled(spark, source))
    labels = S.method_labels(spark, source)
    keep("all_clusterings", feats.join(
        labels.groupBy("customer_id").pivot("method", list(S.METHODS)).agg(F.first("label")),
        "customer_id", "left"))
    metrics = keep("clustering_validation", S.method_metrics(spark, source))
    keep("clustering_ranking", clustering_ranking(metrics))
    keep("segments", segment_of_customers(spark, source))
    keep("lifetime_value_scores", S.lifetime_scores(spark, source))
    comparison = keep("churn_model_comparison", S.churn_comparison(spark, source))
    keep("churn_model_ranking", CM.model_ranking(comparison))
    model, fitted, churn = S.churn_refit(spark, source)
    keep("churn_model", fitted)
    keep("churn_scores", churn.select("customer_id", F.col("probability").alias("churn_probability"),
                                      F.lit(model).alias("model")))
    keep("segment_migration", MG.segment_migration(S.period_segments(spark, source)))
    plan = keep("campaign_plan", CP.campaign_plan(CP.value_tiers(plan_customers(spark, source)),
                                                  read_table(spark, source, "segment_playbook")))
    costs = read_table(spark, source, "channel_costs")
    scen = read_table(spark, source, "roi_scenarios")
    camp = keep("campaign_table", RT.campaign_table(plan, feats, costs,
                                                    read_table(spark, source, "response_priors")))
    blanket = keep("blanket_baseline", RT.blanket_baseline(plan, feats, costs, scen))
    keep("expected_return", RT.expected_return(camp, blanket, scen))
    return _manifest(spark, st, stored)


def validation_suite_run(spark: SparkSession, source: str, store: TableStore | None = None) -> DataFrame:
    """Lifetime-value holdout check, scenario return stress test and churn threshold sensitivity."""
    st = store or TableStore(spark, default_root(spark))
    stored: list[tuple[str, DataFrame]] = []

    def keep(name: str, df: DataFrame) -> DataFrame:
        out = st.write(df, name)
        stored.append((name, out))
        return out

    keep("lifetime_holdout_validation", LV.lifetime_holdout_validation(S.lifetime_holdout(spark, source)))
    feats = S.features(spark, source)
    # Every scenario reads these tables, so they are computed once.
    plan = stored_table(CP.campaign_plan(CP.value_tiers(plan_customers(spark, source)),
                                         read_table(spark, source, "segment_playbook")))
    costs = read_table(spark, source, "channel_costs")
    scen = read_table(spark, source, "roi_scenarios")
    camp = stored_table(RT.campaign_table(plan, feats, costs, read_table(spark, source, "response_priors")))
    blanket = stored_table(RT.blanket_baseline(plan, feats, costs, scen))
    keep("scenario_simulation", RT.scenario_simulation(camp, blanket, scen))
    keep("churn_threshold_sensitivity", CM.threshold_sensitivity(feats))
    return _manifest(spark, st, stored)


def _manifest(spark: SparkSession, st: TableStore, stored) -> DataFrame:
    # One row per stored stage; counts read the stored parquet footers.
    rows = [(name, int(df.count()), st.path(name)) for name, df in stored]
    return spark.createDataFrame(rows, "stage string, rows bigint, path string")
