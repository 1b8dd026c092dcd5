"""Rule-based campaign plan from segments, lifetime value and churn risk.

Each customer gets the playbook row of their segment (an unknown segment
uses the general row), escalated by churn risk and value tier: high churn
risk raises priority by two and swaps in a retention campaign (high or
medium value) or a low-cost one (low value); medium risk raises priority by
one; high value adds one more; priority is capped at 5. Contact timing is a
share of the customer's usual gap between orders.

The playbook and other rule tables are fixed, tiny tables and are broadcast;
the customer table is never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.config import PlanParams
from basketlens.functions.ranking import row_number_by
from basketlens.functions.stats import exact_percentiles, with_row

PLAN_COLUMNS = ("customer_id", "segment", "churn_risk", "clv_tier", "clv", "action", "channels",
                "offer", "priority", "contact_days", "plan_order")


def value_tiers(customers: DataFrame, params: PlanParams = PlanParams()) -> DataFrame:
    """Value tier by lifetime-value quantiles and churn-risk band by churn probability.

    High if clv >= q80, Low if clv < q40, else Medium. Risk High if p >= 0.50,
    Medium if >= 0.25, else Low; a null or NaN probability counts as 0.
    Extra input columns are kept.
    """
    q = exact_percentiles(customers, "clv", [params.clv_high_q, params.clv_low_q],
                          names=["_q_hi", "_q_lo"])
    p = F.coalesce(F.nanvl(F.col("churn_probability").cast("double"), F.lit(None)), F.lit(0.0))
    out = with_row(customers, q)
    return out.withColumn(
        "clv_tier", F.when(F.col("clv") >= F.col("_q_hi"), "High")
        .when(F.col("clv") < F.col("_q_lo"), "Low").otherwise("Medium")).withColumn(
        "churn_risk", F.when(p >= params.churn_high, "High")
        .when(p >= params.churn_medium, "Medium").otherwise("Low")).drop("_q_hi", "_q_lo")


def contact_days(gap, params: PlanParams = PlanParams()):
    """max(1, round-half-even(0.6 * gap)) when gap > 0, else the default (null/NaN/0)."""
    g = F.nanvl(gap.cast("double"), F.lit(None))
    return F.when(g > 0, F.greatest(F.lit(1), F.bround(g * params.cadence_factor, 0).cast("int"))
                  ).otherwise(F.lit(params.default_contact_days)).cast("int")


def recommend(tiers: DataFrame, playbook: DataFrame, params: PlanParams = PlanParams()) -> DataFrame:
    """Per-customer recommendation columns: action, channels, offer, priority, contact_days.

    ``tiers`` needs customer_id, segment, churn_risk, clv_tier, clv and
    avg_gap_days.
    """
    pb = playbook.select("segment", "action", "channels", "offer", "base_priority")
    # An aggregate has a row even where the playbook lacks one.
    rows = {name: pb.filter(F.col("segment") == name).agg(
        *[F.first(c).alias(f"{tag}_{c}") for c in ("action", "channels", "offer", "base_priority")])
        for name, tag in ((params.fallback_segment, "gen"), (params.retention_row, "ret"),
                          (params.low_cost_row, "low"))}
    own = pb.select(F.col("segment"), *[F.col(c).alias(f"own_{c}") for c in
                                        ("action", "channels", "offer", "base_priority")])
    x = tiers.join(F.broadcast(own), "segment", "left")
    for r in rows.values():
        x = with_row(x, r)
    known = F.col("own_action").isNotNull()

    def base(c):
        return F.when(known, F.col(f"own_{c}")).otherwise(F.col(f"gen_{c}"))

    high_value = F.col("clv_tier").isin("High", "Medium")
    risk = F.col("churn_risk")

    def escalate(c):
        return (F.when(risk == "High", F.when(high_value, F.col(f"ret_{c}"))
                       .otherwise(F.col(f"low_{c}"))).otherwise(base(c)))

    bp = base("base_priority")
    prio = (F.when(risk == "High", F.least(bp + 2, F.lit(params.max_priority)))
            .when(risk == "Medium", F.least(bp + 1, F.lit(params.max_priority))).otherwise(bp))
    prio = F.when(F.col("clv_tier") == "High", F.least(prio + 1, F.lit(params.max_priority))
                  ).otherwise(prio)
    return x.select(*tiers.columns, escalate("action").alias("action"),
                    escalate("channels").alias("channels"), escalate("offer").alias("offer"),
                    prio.cast("int").alias("priority"),
                    contact_days(F.col("avg_gap_days"), params).alias("contact_days"))


def order_plan(recs: DataFrame) -> DataFrame:
    """plan_order = 1..n by priority desc, clv desc, customer_id.

    Ranked within each priority level (a handful) by value, then offset by
    the sizes of the higher levels, so no single task sorts the whole plan.
    """
    ranked = row_number_by(recs, ["clv", "customer_id"], "_rn", by=["priority"], descending=True)
    sizes = recs.groupBy("priority").agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql.window import Window
    above = F.sum("_n").over(Window.orderBy(F.col("priority").desc())
                             .rowsBetween(Window.unboundedPreceding, -1))
    # At most five priority levels.
    offsets = sizes.select("priority", F.coalesce(above, F.lit(0)).alias("_off"))
    return (ranked.join(F.broadcast(offsets), "priority")
            .withColumn("plan_order", (F.col("_off") + F.col("_rn")).cast("bigint"))
            .drop("_off", "_rn"))


def campaign_plan(tiers: DataFrame, playbook: DataFrame, params: PlanParams = PlanParams()) -> DataFrame:
    """One plan row per customer, ordered by urgency."""
    return order_plan(recommend(tiers, playbook, params)).select(*PLAN_COLUMNS)


def plan_distribution(plan: DataFrame) -> DataFrame:
    """Customers and share by action, by priority and by segment."""
    long = plan.select(F.explode(F.array(
        F.struct(F.lit("action").alias("dimension"), F.col("action").alias("value")),
        F.struct(F.lit("priority").alias("dimension"),
                 F.col("priority").cast("string").alias("value")),
        F.struct(F.lit("segment").alias("dimension"), F.col("segment").alias("value")))
    ).alias("d")).select("d.*")
    counts = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))
    total = plan.agg(F.count(F.lit(1)).alias("_total"))
    return with_row(counts, total).select(
        "dimension", "value", F.col("n").cast("bigint"),
        F.bround(100.0 * F.col("n") / F.col("_total"), 2).cast("double").alias("pct"))


def recommendation_lookup(requests: DataFrame, plan: DataFrame) -> DataFrame:
    """One row per request with the requested customer's planned campaign, if any.

    Requests repeat popular customers; the join keeps every request and the
    adaptive skew-join split handles a customer asked for very often.
    """
    hits = plan.select("customer_id", F.lit(True).alias("_found"), "segment", "action",
                       "priority", "contact_days")
    return (requests.select("request_id", "customer_id")
            .join(hits, "customer_id", "left")
            .select("request_id", "customer_id",
                    F.coalesce("_found", F.lit(False)).alias("found"),
                    "segment", "action", "priority", "contact_days"))


def plan_page_by_action(plan: DataFrame, action: str = "all", size: int = 500) -> DataFrame:
    """The first ``size`` plan rows in plan order for one action, or all ('all')."""
    rows = plan if action == "all" else plan.filter(F.col("action") == action)
    return rows.orderBy("plan_order").limit(size)


def top_value_customers(scores: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the highest clv (ties by customer_id)."""
    top = scores.select("customer_id", "clv", "p_alive").orderBy(
        F.col("clv").desc(), F.col("customer_id")).limit(n)
    from pyspark.sql.window import Window
    # At most n rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(F.col("clv").desc(), "customer_id"))
                      .cast("int").alias("position"), "customer_id", "clv", "p_alive")


def overview_indicators(customers: DataFrame, plan: DataFrame,
                        params: PlanParams = PlanParams()) -> DataFrame:
    """Customers, total value, churn rate, plan size and urgent (priority 5) plan rows."""
    c = customers.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("clv").cast("double").alias("total_clv"),
        F.try_divide(F.count_if(F.col("churn_probability") >= params.churn_high).cast("double"),
                     F.count(F.lit(1))).alias("churn_rate"))
    p = plan.agg(F.count(F.lit(1)).cast("bigint").alias("plan_customers"),
                 F.count_if(F.col("priority") == params.max_priority).cast("bigint").alias("urgent"))
    return with_row(c, p)
