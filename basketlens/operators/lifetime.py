"""Customer lifetime value: repeat-purchase and spend models.

Purchases are counted on calendar days. The beta-geometric / negative
binomial (BG/NBD) model gives each customer's probability of still being
active and expected future purchases; the gamma-gamma model gives expected
spend per purchase; lifetime value is twelve 30-day months of expected spend
discounted at 1 % a month.

Fitting plan: the summary is grouped by (x, tx, T) into weighted sufficient
statistics - their number is bounded by the time span, not by the number of
customers. Each step of the optimiser is one pass over that table, from which only
the sums of the log-likelihood and its exact gradient return.
Scoring is column arithmetic plus one vectorised Arrow UDF for the Gauss
hypergeometric function.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.config import LifetimeParams
from basketlens.functions.optimize import Minimum, ln_gamma, minimise
from basketlens.functions.ranking import row_number_by
from basketlens.functions.stats import exact_percentiles, with_row
from basketlens.operators.cleaning import CLEAN_LINES_CTE as _CLEAN_CTE
from basketlens.operators.features import describe_columns, money_sum
from basketlens.session import cut_lineage

SCORE_COLUMNS = ("p_alive", "exp_purchases_90", "exp_purchases_180", "exp_purchases_365",
                 "exp_spend", "clv")


# --- summaries ------------------------------------------------------------

def _purchase_days(clean: DataFrame) -> DataFrame:
    return clean.groupBy("customer_id", F.to_date("invoice_ts").alias("day")).agg(
        money_sum("total_price").alias("spend"))


def _end_day(clean: DataFrame) -> DataFrame:
    return clean.agg(F.to_date(F.max("invoice_ts")).alias("end_day"),
                     F.max("invoice_ts").alias("end_ts"))


def lifetime_summary(clean: DataFrame) -> DataFrame:
    """Per customer: repeat days (frequency), recency, age t_age and mean repeat-day spend.

    frequency = purchase days - 1; recency = days from first to last purchase
    day; t_age = days from first purchase day to the last day of data;
    monetary = mean spend of the purchase days after the first (0 if none).
    """
    days = _purchase_days(clean)
    per = days.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"), F.sum("spend").alias("total"),
        F.min_by("spend", "day").alias("first_spend"))
    per = with_row(per, _end_day(clean).select("end_day"))
    freq = F.col("n_days") - 1
    return per.select(
        "customer_id", freq.cast("int").alias("frequency"),
        F.datediff("last_day", "first_day").cast("int").alias("recency"),
        F.datediff("end_day", "first_day").cast("int").alias("t_age"),
        F.when(freq > 0, (F.col("total") - F.col("first_spend")) / freq)
        .otherwise(F.lit(0.0)).cast("double").alias("monetary"))


def lifetime_holdout_summary(clean: DataFrame, params: LifetimeParams = LifetimeParams()) -> DataFrame:
    """Calibration summary up to a cut ``holdout_days`` before the end, and holdout days after it.

    Only customers with a calibration day are kept.
    """
    days = _purchase_days(clean)
    ends = _end_day(clean).select(
        "end_day", F.to_date(F.col("end_ts") - F.make_dt_interval(F.lit(params.holdout_days)))
        .alias("cut_day"))
    d = with_row(days, ends)
    cal = F.col("day") <= F.col("cut_day")
    hold = (F.col("day") > F.col("cut_day")) & (F.col("day") <= F.col("end_day"))
    per = d.groupBy("customer_id").agg(
        F.count_if(cal).alias("n_cal"), F.min(F.when(cal, F.col("day"))).alias("first_day"),
        F.max(F.when(cal, F.col("day"))).alias("last_day"),
        F.count_if(hold).alias("n_hold"),
        F.first("cut_day").alias("cut_day"), F.first("end_day").alias("end_day"))
    return per.filter(F.col("n_cal") > 0).select(
        "customer_id", (F.col("n_cal") - 1).cast("int").alias("frequency_cal"),
        F.datediff("last_day", "first_day").cast("int").alias("recency_cal"),
        F.datediff("cut_day", "first_day").cast("int").alias("t_age_cal"),
        F.col("n_hold").cast("int").alias("frequency_holdout"),
        F.datediff("end_day", "cut_day").cast("int").alias("duration_holdout"))


def spend_frequency_correlation(summary: DataFrame) -> DataFrame:
    """Pearson correlation of repeat count and mean spend among repeat buyers."""
    rep = summary.filter(F.col("frequency") > 0)
    c = F.corr(F.col("frequency").cast("double"), F.col("monetary"))
    return rep.agg(F.count(F.lit(1)).cast("bigint").alias("n"), c.alias("_c")).select(
        "n", F.when((F.col("n") >= 2) & ~F.isnan("_c"), F.col("_c")).alias("correlation"))


# --- BG/NBD --------------------------------------------------------------

def purchase_likelihood(rows: np.ndarray, r: float, alpha: float, a: float, b: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """Log-likelihood of each (x, tx, T) under BG/NBD, and its derivatives by r, alpha, a and b."""
    x, tx, t = rows
    rx, bx, ab, abx = ln_gamma(r + x), ln_gamma(b + x), ln_gamma(np.full(1, a + b)), ln_gamma(a + b + x)
    r0, b0 = ln_gamma(np.full(1, r)), ln_gamma(np.full(1, b))
    again = np.maximum(x, 1) + b - 1
    alive = -(r + x) * np.log(alpha + t)
    gone = np.where(x > 0, np.log(a) - np.log(again) - (r + x) * np.log(alpha + tx), -np.inf)
    either = np.logaddexp(alive, gone)
    q = np.exp(gone - either)
    log = rx[0] - r0[0] + r * np.log(alpha) + ab[0] + bx[0] - b0[0] - abx[0] + either
    return log, [rx[1] - r0[1] + np.log(alpha) - (1 - q) * np.log(alpha + t) - q * np.log(alpha + tx),
                 r / alpha - (r + x) * ((1 - q) / (alpha + t) + q / (alpha + tx)),
                 ab[1] - abx[1] + q / a,
                 ab[1] + bx[1] - b0[1] - abx[1] - q / again]


def spend_likelihood(rows: np.ndarray, p: float, q: float, v: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """Log-likelihood of each (x, m) under gamma-gamma, and its derivatives by p, q and v."""
    x, m = rows
    both, own, rest = ln_gamma(p * x + q), ln_gamma(p * x), ln_gamma(np.full(1, q))
    total = np.log(x * m + v)
    log = both[0] - own[0] - rest[0] + q * np.log(v) + (p * x - 1) * np.log(m) + p * x * np.log(x) - (p * x + q) * total
    return log, [x * (both[1] - own[1] + np.log(m) + np.log(x) - total), both[1] - rest[1] + np.log(v) - total, q / v - (p * x + q) / (x * m + v)]


def _objective(stats: DataFrame, columns: Sequence[str], likelihood, penalty: float):
    """Minus the mean log-likelihood plus ``penalty`` times the squared parameters, by the parameters' logarithms.

    Every task sums value and gradient over its rows, so only these sums leave it.
    """
    def evaluate(points):
        tried = [np.exp(p) for p in points]

        def sums(batches):
            out = np.zeros((len(tried), 2 + len(tried[0])))
            for pdf in batches:
                rows, w = pdf[list(columns)].to_numpy(float).T, pdf["w"].to_numpy(float)
                for i, values in enumerate(tried):
                    with np.errstate(all="ignore"):
                        log, slopes = likelihood(rows, *values)
                    out[i] += [w.sum(), w @ log, *(w @ s for s in slopes)]
            yield pd.DataFrame({"point": np.arange(len(tried)), **{f"s{i}": v for i, v in enumerate(out.T)}})

        names = [f"s{i}" for i in range(2 + len(tried[0]))]
        parts = stats.mapInPandas(sums, "point int, " + ", ".join(f"{n} double" for n in names))
        found = {row["point"]: np.array(row[1:]) for row in parts.groupBy("point").agg(*[F.sum(n).alias(n) for n in names]).collect()}
        out = []
        for i, values in enumerate(tried):
            total = found.get(i, np.zeros(len(names)))
            if not total[0] > 0:
                out.append((math.inf, np.zeros(len(values))))
                continue
            out.append((float(penalty * values @ values - total[1] / total[0]), values * (2 * penalty * values - total[2:] / total[0])))
        return out
    return evaluate


def bgnbd_statistics(summary: DataFrame, x="frequency", tx="recency", t="t_age") -> DataFrame:
    """Weighted sufficient statistics (x, tx, T, w) of the repeat-purchase summary."""
    return (summary.groupBy(F.col(x).cast("double").alias("x"), F.col(tx).cast("double").alias("tx"),
                            F.col(t).cast("double").alias("t"))
            .agg(F.count(F.lit(1)).cast("double").alias("w")))


def fit_bgnbd(summary: DataFrame, penalty: float = 0.001, x="frequency", tx="recency",
              t="t_age") -> tuple[dict, Minimum]:
    """Fit (r, alpha, a, b) by penalised maximum likelihood.

    Times are divided by max(T)/10 before fitting (the penalty applies to the
    rescaled parameters); alpha is returned in days.
    """
    stats = bgnbd_statistics(summary, x, tx, t)
    scale_row = stats.agg(F.max("t").alias("m")).collect()[0]["m"]
    scale = (scale_row or 10.0) / 10.0
    scale = scale if scale > 0 else 1.0
    scaled = stats.select((F.col("x")).alias("x"), (F.col("tx") / scale).alias("tx"),
                          (F.col("t") / scale).alias("t"), "w")
    ev = _objective(cut_lineage(scaled), ["x", "tx", "t"], purchase_likelihood, penalty)
    res = minimise(ev, [0.0, 0.0, 0.0, 0.0])
    r, alpha, a, b = (float(v) for v in np.exp(res.x))
    return {"r": r, "alpha": alpha * scale, "a": a, "b": b, "mean_ll": -(res.value - penalty * (
        r * r + alpha * alpha + a * a + b * b))}, res


def purchase_model_fit(summary: DataFrame, penalty: float = 0.001) -> DataFrame:
    """One row: fitted r, alpha (days), a, b and the mean log-likelihood at the fit."""
    p, _ = fit_bgnbd(summary, penalty)
    return summary.sparkSession.createDataFrame(
        [(p["r"], p["alpha"], p["a"], p["b"], p["mean_ll"])],
        "r double, alpha double, a double, b double, mean_ll double")


# --- gamma-gamma -----------------------------------------------------------

def fit_gamma_gamma(summary: DataFrame, penalty: float = 0.001) -> tuple[dict, Minimum, int]:
    """Fit (p, q, v) on repeat buyers (frequency > 0) by penalised maximum likelihood."""
    rep = (summary.filter((F.col("frequency") > 0) & (F.col("monetary") > 0))
           .groupBy(F.col("frequency").cast("double").alias("x"),
                    F.col("monetary").cast("double").alias("m"))
           .agg(F.count(F.lit(1)).cast("double").alias("w")))
    rep = cut_lineage(rep)
    n = int(rep.agg(F.sum("w")).collect()[0][0] or 0)
    ev = _objective(rep, ["x", "m"], spend_likelihood, penalty)
    res = minimise(ev, [0.0, 0.0, 0.0])
    p, q, v = (float(z) for z in np.exp(res.x))
    return {"p": p, "q": q, "v": v}, res, n


def spend_model_fit(summary: DataFrame, penalty: float = 0.001) -> DataFrame:
    """One row: fitted p, q, v and the number of repeat buyers used."""
    g, _, n = fit_gamma_gamma(summary, penalty)
    return summary.sparkSession.createDataFrame(
        [(g["p"], g["q"], g["v"], n)], "p double, q double, v double, n_repeat bigint")


# --- scoring ---------------------------------------------------------------

def _hyp2f1(a, b, c, z, max_terms: int = 20000, tol: float = 1e-15):
    """Gauss 2F1(a, b; c; z) for arrays with 0 <= z < 1 by its power series."""
    a, b, c, z = (np.asarray(v, dtype=float) for v in (a, b, c, z))
    term = np.ones_like(z)
    total = np.ones_like(z)
    active = np.isfinite(z) & (z != 0)
    k = 0
    while active.any() and k < max_terms:
        idx = np.nonzero(active)[0]
        term[idx] = term[idx] * (a[idx] + k) * (b[idx] + k) / ((c[idx] + k) * (k + 1)) * z[idx]
        total[idx] += term[idx]
        k += 1
        done = np.abs(term[idx]) <= tol * np.abs(total[idx])
        active[idx[done]] = False
    total[~np.isfinite(z)] = np.nan
    return total


def _conditional_purchases(x, tx, t_age, r, alpha, a, b, horizon):
    """E[purchases in (T, T + horizon)] under BG/NBD, numpy arrays.

    Uses Euler's transform 2F1(A, B; C; z) = (1-z)^(C-A-B) 2F1(C-A, C-B; C; z)
    so the series parameters do not grow with x and nothing overflows:
    ((alpha+T)/(alpha+T+t))^(r+x) 2F1(r+x, b+x; a+b+x-1; z)
      = u^(a-1) 2F1(a+b-1-r, a-1; a+b+x-1; z),  u = 1 - z.
    """
    a_safe = np.where(np.abs(a - 1) < 1e-8, 1 + 1e-8, a)
    z = horizon / (alpha + t_age + horizon)
    u = 1 - z
    f = _hyp2f1(a_safe + b - 1 - r, a_safe - 1, a_safe + b + x - 1, z)
    head = (a_safe + b + x - 1) / (a_safe - 1)
    p_alive = 1.0 / (1.0 + np.where(x > 0, a_safe / (b + x - 1), 0.0)
                     * np.power((alpha + t_age) / (alpha + tx), r + x))
    out = head * (1 - np.power(u, a_safe - 1) * f) * p_alive
    return np.where(horizon == 0, 0.0, out)


def _purchases_udf(horizons):
    hs = [float(h) for h in horizons]

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def purchases(x: pd.Series, tx: pd.Series, t_age: pd.Series, r: pd.Series, alpha: pd.Series,
                  a: pd.Series, b: pd.Series) -> pd.Series:
        arrs = [s.to_numpy(dtype=float) for s in (x, tx, t_age, r, alpha, a, b)]
        cols = [_conditional_purchases(*arrs, horizon=np.full(len(x), h)) for h in hs]
        return pd.Series(list(np.column_stack(cols)) if cols else [[]] * len(x))
    return purchases


def p_alive_expr(x, tx, t_age, r, alpha, a, b):
    """P(active) = 1 / (1 + [x>0] a/(b+x-1) ((alpha+T)/(alpha+tx))^(r+x))."""
    ratio = F.pow((alpha + t_age) / (alpha + tx), r + x)
    return F.lit(1.0) / (1.0 + F.when(x > 0, a / (b + x - 1) * ratio).otherwise(F.lit(0.0)))


def _finite_or_zero(c):
    return F.when(F.isnan(c) | c.isNull() | (F.abs(c) == float("inf")), F.lit(0.0)).otherwise(c)


def score_lifetime_value(summary: DataFrame, bg: dict, gg: dict,
                         params: LifetimeParams = LifetimeParams()) -> DataFrame:
    """Per customer: p_alive, expected purchases at 90/180/365 days, expected spend, clv."""
    months = [30 * i for i in range(params.months + 1)]
    horizons = list(params.horizons) + months[1:]
    lit = {k: F.lit(float(v)) for k, v in {**bg, **gg}.items() if k != "mean_ll"}
    x = F.col("frequency").cast("double")
    tx = F.col("recency").cast("double")
    ta = F.col("t_age").cast("double")
    udf = _purchases_udf(horizons)
    s = summary.withColumn("_e", udf(x, tx, ta, lit["r"], lit["alpha"], lit["a"], lit["b"]))
    p, q, v = lit["p"], lit["q"], lit["v"]
    w = p * x / (p * x + q - 1)
    spend = F.greatest(F.lit(0.0), (1 - w) * p * v / (q - 1) + w * F.col("monetary"))
    nh = len(params.horizons)
    value = None
    for i in range(1, params.months + 1):
        prev = F.lit(0.0) if i == 1 else F.col("_e")[nh + i - 2]
        step = (F.col("_e")[nh + i - 1] - prev) / F.lit((1 + params.monthly_discount) ** i)
        value = step if value is None else value + step
    s = s.withColumn("exp_spend", _finite_or_zero(spend))
    clv = F.greatest(F.lit(0.0), F.col("exp_spend") * value)
    return s.select(
        "customer_id",
        _finite_or_zero(p_alive_expr(x, tx, ta, lit["r"], lit["alpha"], lit["a"], lit["b"]))
        .alias("p_alive"),
        *[_finite_or_zero(F.col("_e")[i]).alias(f"exp_purchases_{h}") for i, h in enumerate(params.horizons)],
        "exp_spend", _finite_or_zero(clv).alias("clv"))


def lifetime_value_scores(summary: DataFrame, params: LifetimeParams = LifetimeParams()) -> DataFrame:
    bg, _ = fit_bgnbd(summary, params.penalty)
    gg, _, _ = fit_gamma_gamma(summary, params.penalty)
    return score_lifetime_value(summary, bg, gg, params)


def lifetime_value_portfolio(scores: DataFrame) -> DataFrame:
    """Customers, total/mean/median value, top-decile share and mean P(active)."""
    q = exact_percentiles(scores, "clv", [0.5, 0.9], names=["median_clv", "_q90"])
    s = with_row(scores, q)
    return s.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"), F.sum("clv").alias("total_clv"),
        F.avg("clv").alias("mean_clv"), F.first("median_clv").alias("median_clv"),
        F.try_divide(F.sum(F.when(F.col("clv") >= F.col("_q90"), F.col("clv"))), F.sum("clv"))
        .alias("top_decile_share"),
        F.avg("p_alive").alias("mean_p_alive"))


def lifetime_value_describe(scores: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each score column."""
    return describe_columns(scores, SCORE_COLUMNS, "column_name")


# --- holdout validation ------------------------------------------------------

def holdout_predictions(holdout: DataFrame, params: LifetimeParams = LifetimeParams()):
    """Fit on the calibration columns down the penalty ladder; predict holdout purchases.

    Returns (per-customer rows with finite predictions, dropped count, penalty).
    """
    fitted = None
    for pen in params.penalty_ladder:
        bg, res = fit_bgnbd(holdout, pen, "frequency_cal", "recency_cal", "t_age_cal")
        if res.converged and all(np.isfinite(v) for v in bg.values()):
            fitted = (bg, pen)
            break
    if fitted is None:
        fitted = (bg, params.penalty_ladder[-1])
    bg, pen = fitted

    @F.pandas_udf(T.DoubleType())
    def predict(x: pd.Series, tx: pd.Series, ta: pd.Series, h: pd.Series) -> pd.Series:
        n = len(x)
        out = _conditional_purchases(x.to_numpy(float), tx.to_numpy(float), ta.to_numpy(float),
                                     np.full(n, bg["r"]), np.full(n, bg["alpha"]),
                                     np.full(n, bg["a"]), np.full(n, bg["b"]), h.to_numpy(float))
        return pd.Series(out)

    pred = holdout.withColumn("predicted", predict(
        F.col("frequency_cal").cast("double"), F.col("recency_cal").cast("double"),
        F.col("t_age_cal").cast("double"), F.col("duration_holdout").cast("double")))
    finite = ~F.isnan("predicted") & F.col("predicted").isNotNull() & \
        (F.abs(F.col("predicted")) != float("inf"))
    pred = cut_lineage(pred.withColumn("_finite", finite))
    return pred, pen


def lifetime_holdout_validation(holdout: DataFrame, params: LifetimeParams = LifetimeParams()) -> DataFrame:
    """n, dropped, penalty, MAE, RMSE, Pearson r, totals and bias of holdout forecasts."""
    pred, pen = holdout_predictions(holdout, params)
    err = F.col("predicted") - F.col("frequency_holdout")
    ok = pred.filter("_finite")
    dropped = pred.agg(F.count_if(~F.col("_finite")).cast("bigint").alias("dropped"))
    m = ok.agg(F.count(F.lit(1)).cast("bigint").alias("n"),
               F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
               F.corr("predicted", F.col("frequency_holdout").cast("double")).alias("r"),
               F.sum("frequency_holdout").cast("bigint").alias("actual_total"),
               F.sum("predicted").alias("predicted_total"))
    out = with_row(m, dropped)
    return out.select("n", "dropped", F.lit(float(pen)).alias("penalty"), "mae", "rmse", "r",
                      "actual_total", "predicted_total",
                      F.try_divide(100.0 * (F.col("predicted_total") - F.col("actual_total")),
                                   F.col("actual_total")).alias("bias_pct"))


def holdout_by_frequency(holdout: DataFrame, params: LifetimeParams = LifetimeParams(),
                         cap: int = 7) -> DataFrame:
    """Mean actual and predicted holdout purchases by calibration repeat count (7 = 7+)."""
    pred, _ = holdout_predictions(holdout, params)
    return (pred.filter("_finite")
            .groupBy(F.least(F.col("frequency_cal"), F.lit(cap)).cast("int").alias("bucket"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                 F.avg("frequency_holdout").alias("mean_actual"),
                 F.avg("predicted").alias("mean_predicted")))


def holdout_decile_reliability(holdout: DataFrame, params: LifetimeParams = LifetimeParams()) -> DataFrame:
    """Mean predicted and actual holdout purchases per decile of predictions.

    Rows are ranked 1..n by prediction (ties by customer_id) and
    decile = max(ceil((rank-1)*10/(n-1)) - 1, 0), in integer arithmetic.
    """
    pred, _ = holdout_predictions(holdout, params)
    ok = pred.filter("_finite")
    ranked = row_number_by(ok, ["predicted", "customer_id"], "_rank")
    n = ok.agg(F.count(F.lit(1)).alias("_n"))
    r = with_row(ranked, n)
    num = (F.col("_rank") - 1) * 10
    den = F.col("_n") - 1
    ceil_div = F.floor((num + den - 1) / den)
    decile = F.when(F.col("_n") <= 1, F.lit(0)).otherwise(
        F.greatest(ceil_div - 1, F.lit(0))).cast("int")
    return (r.withColumn("decile", decile).groupBy("decile")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                 F.avg("predicted").alias("mean_predicted"),
                 F.avg("frequency_holdout").alias("mean_actual")))


# Reference SQL (DuckDB dialect) over invoice_lines for the exact summaries.

DAYS_CTE = _CLEAN_CTE + """,
pdays AS (SELECT customer_id, CAST(invoice_ts AS DATE) AS day, sum(total_price) AS spend
          FROM clean GROUP BY ALL),
endd AS (SELECT CAST(max(invoice_ts) AS DATE) AS e,
                CAST(max(invoice_ts) - INTERVAL 365 DAY AS DATE) AS cut FROM clean)"""

LIFETIME_SUMMARY_SQL = f"""WITH {DAYS_CTE},
per AS (SELECT customer_id, count(*) AS n, min(day) AS f, max(day) AS l, sum(spend) AS tot,
               arg_min(spend, day) AS fs FROM pdays GROUP BY customer_id)
SELECT customer_id, CAST(n - 1 AS INTEGER) AS frequency, CAST(l - f AS INTEGER) AS recency,
       CAST(e - f AS INTEGER) AS t_age,
       CASE WHEN n > 1 THEN (tot - fs) / (n - 1) ELSE 0.0 END AS monetary
FROM per, endd"""

LIFETIME_HOLDOUT_SUMMARY_SQL = f"""WITH {DAYS_CTE},
per AS (
    SELECT customer_id, count(*) FILTER (WHERE day <= cut) AS nc,
           min(day) FILTER (WHERE day <= cut) AS f, max(day) FILTER (WHERE day <= cut) AS l,
           count(*) FILTER (WHERE day > cut AND day <= e) AS nh, any_value(cut) AS cut,
           any_value(e) AS e
    FROM pdays, endd GROUP BY customer_id)
SELECT customer_id, CAST(nc - 1 AS INTEGER) AS frequency_cal, CAST(l - f AS INTEGER) AS recency_cal,
       CAST(cut - f AS INTEGER) AS t_age_cal, CAST(nh AS INTEGER) AS frequency_holdout,
       CAST(e - cut AS INTEGER) AS duration_holdout
FROM per WHERE nc > 0"""

SPEND_FREQUENCY_CORRELATION_SQL = f"""WITH s AS ({LIFETIME_SUMMARY_SQL})
SELECT count(*) AS n, CASE WHEN count(*) >= 2 THEN corr(frequency, monetary) END AS correlation
FROM s WHERE frequency > 0"""
