"""Return on the campaign plan: campaign tables, expected return, simulation.

The plan is reduced to one row per campaign (size, mean order value, contact
cost, response prior, total cost) plus an untargeted baseline: one e-mail to
every plan customer. Expected return is exact closed-form arithmetic over
those rows; the Monte Carlo draws response rate, conversions and basket
noise per iteration.

Simulation plan: iterations are cut into fixed-size blocks; each (scenario,
block) row carries the campaign parameters and is expanded by a vectorised
numpy step in ``mapInPandas``. Seeds derive from (seed, scenario, block), so
results do not depend on how Spark partitions the blocks. Summaries are
grouped aggregates with exact percentiles.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.config import ReturnParams
from basketlens.functions.stats import exact_percentiles, with_row

CAMPAIGN_COLUMNS = ("action", "n_customers", "mean_aov", "cost_per_contact", "response_prior",
                    "total_cost")


def campaign_table(plan: DataFrame, order_values: DataFrame, channel_costs: DataFrame,
                   priors: DataFrame, params: ReturnParams = ReturnParams()) -> DataFrame:
    """One row per action: size, mean order value, mean contact cost, prior, total cost.

    A customer's contact cost is the sum of the costs of the channels in
    their list (an unknown channel costs 0). Customers are first grouped by
    (action, channel list): the few distinct channel lists are priced once.
    """
    joined = plan.select("customer_id", "action", "channels").join(
        order_values.select("customer_id", "avg_order_value"), "customer_id", "left")
    groups = joined.groupBy("action", "channels").agg(
        F.count(F.lit(1)).alias("n"), F.sum("avg_order_value").alias("aov_sum"),
        F.count("avg_order_value").alias("aov_n"))
    lists = groups.select("channels").distinct()
    priced = (lists.select("channels", F.explode_outer("channels").alias("channel"))
              .join(F.broadcast(channel_costs), "channel", "left")
              .groupBy("channels").agg(F.coalesce(F.sum("cost_per_contact"), F.lit(0.0))
                                       .alias("list_cost")))
    per_action = (groups.join(priced, "channels", "left")
                  .groupBy("action").agg(
                      F.sum("n").alias("n_customers"),
                      F.try_divide(F.sum("aov_sum"), F.sum("aov_n")).alias("mean_aov"),
                      (F.sum(F.col("n") * F.coalesce("list_cost", F.lit(0.0))) / F.sum("n"))
                      .alias("cost_per_contact")))
    return (per_action.join(F.broadcast(priors), "action", "left")
            .select("action", F.col("n_customers").cast("bigint"), "mean_aov", "cost_per_contact",
                    F.coalesce("response_prior", F.lit(params.default_prior)).alias("response_prior"),
                    (F.col("n_customers") * F.col("cost_per_contact")).alias("total_cost")))


def blanket_baseline(plan: DataFrame, order_values: DataFrame, channel_costs: DataFrame,
                     scenarios: DataFrame, params: ReturnParams = ReturnParams(),
                     scenario: str = "baseline") -> DataFrame:
    """The untargeted comparison: one e-mail with one offer to every plan customer."""
    agg = (plan.select("customer_id").join(order_values.select("customer_id", "avg_order_value"),
                                           "customer_id", "left")
           .agg(F.count(F.lit(1)).alias("n_customers"), F.avg("avg_order_value").alias("mean_aov")))
    cost = channel_costs.filter(F.col("channel") == params.blanket_channel).agg(
        F.first("cost_per_contact").alias("cost_per_contact"))
    prior = scenarios.filter(F.col("scenario") == scenario).agg(
        F.first("blanket_response").alias("response_prior"))
    out = with_row(with_row(agg, cost), prior)
    return out.select(F.lit("blanket").alias("action"), F.col("n_customers").cast("bigint"),
                      "mean_aov", "cost_per_contact", "response_prior",
                      (F.col("n_customers") * F.col("cost_per_contact")).alias("total_cost"))


def _arm_totals(campaigns: DataFrame, margin, discount, by=()) -> DataFrame:
    n, p, aov = F.col("n_customers"), F.col("response_prior"), F.col("mean_aov")
    agg = campaigns.groupBy(*by, "arm").agg(
        F.sum(n * p).alias("conversions"),
        F.sum(n * p * F.coalesce(aov, F.lit(0.0))).alias("revenue"),
        F.sum("total_cost").alias("cost"),
        F.first(margin).alias("_m"), F.first(discount).alias("_d"))
    agg = agg.withColumn("contribution", F.col("revenue") * (F.col("_m") - F.col("_d")))
    agg = agg.withColumn("profit", F.col("contribution") - F.col("cost"))
    return agg.withColumn("roi", F.when(F.col("cost") != 0, F.col("profit") / F.col("cost"))
                          .otherwise(F.lit(0.0)))


def expected_return(campaigns: DataFrame, blanket: DataFrame, scenarios: DataFrame,
                    scenario: str = "baseline") -> DataFrame:
    """Closed-form expected conversions, revenue, contribution, cost, profit and ROI per arm."""
    both = (campaigns.select(*CAMPAIGN_COLUMNS).withColumn("arm", F.lit("targeted"))
            .unionByName(blanket.select(*CAMPAIGN_COLUMNS).withColumn("arm", F.lit("blanket"))))
    sc = scenarios.filter(F.col("scenario") == scenario).select(
        F.col("gross_margin").alias("margin"), F.col("offer_discount").alias("discount"))
    arms = _arm_totals(with_row(both, sc), F.col("margin"), F.col("discount"))
    ref = arms.agg(F.max(F.when(F.col("arm") == "targeted", F.col("profit"))).alias("_tp"),
                   F.max(F.when(F.col("arm") == "blanket", F.col("profit"))).alias("_bp"))
    out = with_row(arms, ref)
    uplift = F.col("_tp") - F.col("_bp")
    return out.select("arm", "conversions", "revenue", "contribution", "cost", "profit", "roi",
                      uplift.alias("uplift"),
                      F.try_divide(100.0 * uplift, F.abs(F.col("_bp"))).alias("uplift_pct"))


def scenario_campaigns(campaigns: DataFrame, blanket: DataFrame, scenarios: DataFrame,
                       params: ReturnParams = ReturnParams()) -> DataFrame:
    """Campaign rows of both arms under every scenario's assumptions.

    Targeted priors are scaled and capped at 0.99; the blanket prior is the
    scenario's blanket response; contact costs are scaled. Both inputs are
    tiny fixed tables (campaigns x scenarios rows).
    """
    sc = scenarios.select("scenario", "response_scale", "blanket_response", "cost_scale",
                          F.col("gross_margin").alias("margin"),
                          F.col("offer_discount").alias("discount"))
    both = (campaigns.select(*CAMPAIGN_COLUMNS).withColumn("arm", F.lit("targeted"))
            .unionByName(blanket.select(*CAMPAIGN_COLUMNS).withColumn("arm", F.lit("blanket"))))
    x = both.withColumn("_k", F.lit(1)).join(F.broadcast(sc.withColumn("_k", F.lit(1))), "_k")
    prior = F.when(F.col("arm") == "targeted",
                   F.least(F.col("response_prior") * F.col("response_scale"),
                           F.lit(params.max_prior))).otherwise(F.col("blanket_response"))
    return x.select("scenario", "arm", "action", "n_customers", "mean_aov",
                    (F.col("cost_per_contact") * F.col("cost_scale")).alias("cost_per_contact"),
                    prior.alias("response_prior"),
                    (F.col("total_cost") * F.col("cost_scale")).alias("total_cost"),
                    "margin", "discount")


def scenario_expected_return(campaigns: DataFrame, blanket: DataFrame, scenarios: DataFrame,
                             params: ReturnParams = ReturnParams()) -> DataFrame:
    """Expected profit and ROI of plan and baseline under each scenario, with uplift."""
    rows = scenario_campaigns(campaigns, blanket, scenarios, params)
    arms = _arm_totals(rows, F.col("margin"), F.col("discount"), by=("scenario",))
    out = arms.groupBy("scenario").agg(
        F.max(F.when(F.col("arm") == "targeted", F.col("profit"))).alias("targeted_profit"),
        F.max(F.when(F.col("arm") == "targeted", F.col("roi"))).alias("targeted_roi"),
        F.max(F.when(F.col("arm") == "blanket", F.col("profit"))).alias("blanket_profit"),
        F.max(F.when(F.col("arm") == "blanket", F.col("roi"))).alias("blanket_roi"))
    return out.withColumn("uplift", F.col("targeted_profit") - F.col("blanket_profit"))


_SIM_SCHEMA = T.StructType([
    T.StructField("scenario", T.StringType()), T.StructField("iteration", T.LongType()),
    T.StructField("targeted_profit", T.DoubleType()), T.StructField("targeted_roi", T.DoubleType()),
    T.StructField("blanket_profit", T.DoubleType()), T.StructField("blanket_roi", T.DoubleType()),
])


def _simulate_blocks(params: ReturnParams):
    conc, sd, base_seed = params.concentration, params.basket_noise_sd, params.seed

    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                key = zlib.crc32(row.scenario.encode()) if row.scenario else 0
                rng = np.random.default_rng([base_seed, key, int(row.block)])
                m = int(row.size)
                res = {}
                for arm in ("targeted", "blanket"):
                    idx = [i for i, a in enumerate(row.arms) if a == arm]
                    n = np.array([row.n[i] for i in idx], dtype=np.int64)
                    p = np.clip(np.array([row.p[i] for i in idx], dtype=float), 1e-9, 1 - 1e-9)
                    aov = np.nan_to_num(np.array([row.aov[i] for i in idx], dtype=float))
                    cost = float(sum(row.cost[i] for i in idx))
                    k = len(idx)
                    rate = rng.beta(p * conc, (1 - p) * conc, size=(m, k))
                    conv = rng.binomial(n, rate)
                    mult = np.maximum(0.0, rng.normal(1.0, sd, size=(m, k)))
                    revenue = (conv * aov * mult).sum(axis=1)
                    profit = revenue * (row.margin - row.discount) - cost
                    roi = profit / cost if cost != 0 else np.zeros(m)
                    res[arm] = (profit, roi)
                out.append(pd.DataFrame({
                    "scenario": row.scenario,
                    "iteration": np.arange(row.start, row.start + m, dtype=np.int64),
                    "targeted_profit": res["targeted"][0], "targeted_roi": res["targeted"][1],
                    "blanket_profit": res["blanket"][0], "blanket_roi": res["blanket"][1]}))
            if out:
                yield pd.concat(out, ignore_index=True)
    return run


def simulate(rows: DataFrame, params: ReturnParams = ReturnParams()) -> DataFrame:
    """Per (scenario, iteration): simulated profit and ROI of both arms.

    ``rows`` are scenario campaign rows (see :func:`scenario_campaigns`).
    """
    spark = rows.sparkSession
    # Sorted, so that the random numbers meet the same campaigns however the rows arrive.
    campaigns = F.sort_array(F.collect_list(F.struct(
        "arm", "n_customers", "response_prior", "mean_aov", "total_cost")))
    packed = rows.groupBy("scenario").agg(
        campaigns.alias("c"), F.max("margin").alias("margin"), F.max("discount").alias("discount")
    ).select("scenario", F.col("c.arm").alias("arms"), F.col("c.n_customers").alias("n"),
             F.col("c.response_prior").alias("p"), F.col("c.mean_aov").alias("aov"),
             F.col("c.total_cost").alias("cost"), "margin", "discount")
    block = max(1, -(-params.iterations // params.blocks))
    blocks = spark.range(params.blocks).select(
        F.col("id").alias("block"), (F.col("id") * block).alias("start"),
        F.least(F.lit(block), F.lit(params.iterations) - F.col("id") * block).alias("size")
    ).filter(F.col("size") > 0)
    # campaigns x scenarios x blocks: a few hundred parameter rows.
    tasks = packed.withColumn("_k", F.lit(1)).join(
        F.broadcast(blocks.withColumn("_k", F.lit(1))), "_k").drop("_k")
    tasks = tasks.repartition(max(1, params.blocks), "scenario", "block")
    return tasks.mapInPandas(_simulate_blocks(params), _SIM_SCHEMA)


def _summaries(sims: DataFrame, by=("scenario",)) -> DataFrame:
    by = list(by)
    long = sims.select(*by, F.explode(F.array(
        F.struct(F.lit("targeted").alias("arm"), F.col("targeted_profit").alias("profit"),
                 F.col("targeted_roi").alias("roi")),
        F.struct(F.lit("blanket").alias("arm"), F.col("blanket_profit").alias("profit"),
                 F.col("blanket_roi").alias("roi")))).alias("a"),
        (F.col("targeted_profit") - F.col("blanket_profit")).alias("uplift")).select(
        *by, "a.arm", "a.profit", "a.roi", "uplift")
    moments = long.groupBy(*by, "arm").agg(
        F.avg("profit").alias("mean_profit"), F.avg("roi").alias("mean_roi"),
        F.avg((F.col("roi") > 0).cast("double")).alias("p_roi_pos"),
        F.avg((F.col("roi") > 1).cast("double")).alias("p_roi_above_1"),
        F.avg("uplift").alias("mean_uplift"),
        F.avg((F.col("uplift") > 0).cast("double")).alias("p_uplift_pos"))
    qp = exact_percentiles(long, "profit", [0.5, 0.025, 0.975], by=by + ["arm"],
                           names=["median_profit", "lo_profit", "hi_profit"])
    qr = exact_percentiles(long, "roi", [0.5, 0.025, 0.975], by=by + ["arm"],
                           names=["median_roi", "lo_roi", "hi_roi"])
    return moments.join(qp, by + ["arm"]).join(qr, by + ["arm"])


def return_simulation(campaigns: DataFrame, blanket: DataFrame, scenarios: DataFrame,
                      params: ReturnParams = ReturnParams(), scenario: str = "baseline") -> DataFrame:
    """Distribution of profit and ROI per arm under one scenario, with uplift."""
    rows = scenario_campaigns(campaigns, blanket, scenarios.filter(F.col("scenario") == scenario),
                              params)
    s = _summaries(simulate(rows, params))
    return s.select("arm", "mean_profit", "median_profit", "lo_profit", "hi_profit", "mean_roi",
                    "median_roi", "lo_roi", "hi_roi", "p_roi_pos", "p_roi_above_1",
                    "mean_uplift", "p_uplift_pos")


def scenario_simulation(campaigns: DataFrame, blanket: DataFrame, scenarios: DataFrame,
                        params: ReturnParams = ReturnParams()) -> DataFrame:
    """Simulated ROI of plan and baseline under each scenario, with uplift."""
    s = _summaries(simulate(scenario_campaigns(campaigns, blanket, scenarios, params), params))
    return s.groupBy("scenario").agg(
        F.max(F.when(F.col("arm") == "targeted", F.col("mean_roi"))).alias("mean_roi"),
        F.max(F.when(F.col("arm") == "targeted", F.col("lo_roi"))).alias("lo_roi"),
        F.max(F.when(F.col("arm") == "targeted", F.col("hi_roi"))).alias("hi_roi"),
        F.max(F.when(F.col("arm") == "blanket", F.col("mean_roi"))).alias("blanket_mean_roi"),
        F.max(F.when(F.col("arm") == "targeted", F.col("mean_uplift"))).alias("mean_uplift"),
        F.max(F.when(F.col("arm") == "targeted", F.col("p_uplift_pos"))).alias("p_uplift_pos"))
