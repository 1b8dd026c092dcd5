"""Per-customer purchase-behaviour features and table-level descriptions.

Seven features per customer, computed by one grouped aggregate over the clean
lines: recency, frequency, monetary, tenure, average order value, average
gap between orders and distinct products. Day counts are whole elapsed
24-hour periods, not calendar days.

At scale the grouped aggregate shuffles one partial row per (customer,
invoice) and (customer, product) for the two distinct counts; a customer
holding a tenth of all lines contributes only its distinct invoices and
products to its reducer, never its raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.config import FEATURES
from basketlens.functions.stats import elapsed_days, exact_percentiles, with_row
from basketlens.operators.cleaning import CLEAN_LINES_CTE, sql_is_nan



def _one_day():
    return F.make_dt_interval(F.lit(1))


def snapshot_time(clean: DataFrame) -> DataFrame:
    """Reference time for recency, overall (scope 'all') and per period.

    snapshot_ts = latest sale + 24 hours; first_ts = earliest sale; n_lines =
    clean lines in scope. The period scopes come from one grouped aggregate;
    the overall row rolls them up.
    """
    per_period = clean.groupBy(F.col("period").alias("scope")).agg(
        F.min("invoice_ts").alias("first_ts"), F.max("invoice_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_lines"))
    overall = per_period.agg(
        F.lit("all").alias("scope"), F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"), F.sum("n_lines").alias("n_lines"))
    both = overall.unionByName(per_period)
    return both.select(
        "scope", "first_ts", (F.col("last_ts") + _one_day()).alias("snapshot_ts"),
        F.col("n_lines").cast("bigint"))


def money_sum(column: str):
    """Exact, order-independent sum of a money column, returned as double.

    Double sums depend on the order rows arrive in; a plan that evaluates
    the same revenue twice (e.g. once for a quantile, once per customer)
    must see the same value both times, so money is summed as DECIMAL.
    """
    return F.sum(F.col(column).cast("decimal(38,10)")).cast("double")


def customer_aggregates(clean: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """First and last sale, distinct invoices, revenue and distinct products per customer."""
    return clean.groupBy(*by, "customer_id").agg(
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.count_distinct("invoice").alias("n_invoices"),
        money_sum("total_price").alias("monetary"),
        F.count_distinct("stock_code").alias("n_products"))


def features_from_aggregates(agg: DataFrame, snapshot_col: str = "snapshot_ts") -> DataFrame:
    """The seven features from :func:`customer_aggregates` plus a snapshot column."""
    freq = F.col("n_invoices")
    return agg.select(
        "customer_id",
        elapsed_days("last_ts", snapshot_col).cast("int").alias("recency"),
        freq.cast("int").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
        elapsed_days("first_ts", "last_ts").cast("int").alias("tenure"),
        F.try_divide(F.col("monetary"), freq).cast("double").alias("avg_order_value"),
        F.try_divide(elapsed_days("first_ts", "last_ts").cast("double"), freq)
        .alias("avg_gap_days"),
        F.col("n_products").cast("int").alias("products"))


def customer_features(clean: DataFrame, snapshot_ts=None) -> DataFrame:
    """One row of seven features per customer.

    ``snapshot_ts`` defaults to the latest clean sale plus one day; pass a
    value to score against another reference time.
    """
    agg = customer_aggregates(clean)
    if snapshot_ts is None:
        snap = agg.agg((F.max("last_ts") + _one_day()).alias("snapshot_ts"))
        agg = with_row(agg, snap)
    else:
        agg = agg.withColumn("snapshot_ts", F.lit(snapshot_ts).cast("timestamp_ntz"))
    return features_from_aggregates(agg)


def describe_columns(df: DataFrame, columns, name_col: str = "feature") -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per numeric column.

    Nulls are ignored; std is null when fewer than two values exist.
    Quartiles interpolate linearly between order statistics.
    """
    columns = list(columns)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("s")).select(F.col("s.k").alias(name_col), F.col("s.v").alias("value"))
    moments = long.groupBy(name_col).agg(
        F.count("value").cast("bigint").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quart = exact_percentiles(long, "value", [0.25, 0.5, 0.75], by=[name_col],
                              names=["p25", "p50", "p75"])
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col(name_col))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], f"{name_col} string")
    return (F.broadcast(names).join(moments, name_col, "left").join(quart, name_col, "left")
            .select(name_col, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"),
                    "min", "p25", "p50", "p75", "max")
            .orderBy(order))


def feature_summary(features: DataFrame) -> DataFrame:
    """Description of each of the seven customer features."""
    return describe_columns(features, FEATURES, "feature")


def row_and_customer_counts(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Raw rows, clean rows, distinct clean customers and invoices, distinct raw customers."""
    raw_side = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct(F.when(~F.isnan("customer_id"), F.col("customer_id")))
        .alias("raw_customers"))
    clean_side = clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice").alias("invoices"))
    return with_row(raw_side, clean_side).select(
        *[F.col(c).cast("bigint") for c in
          ("raw_rows", "clean_rows", "customers", "invoices", "raw_customers")])


# Reference SQL (DuckDB dialect) over invoice_lines. date_sub('day', a, b)
# counts whole elapsed days, matching timestamp_diff above.
FEATURES_CTE = f"""{CLEAN_LINES_CTE},
agg AS (
    SELECT customer_id, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
           count(DISTINCT invoice) AS n_inv, sum(total_price) AS monetary,
           count(DISTINCT stock_code) AS n_prod
    FROM clean GROUP BY customer_id),
snap AS (SELECT max(last_ts) + INTERVAL 1 DAY AS s FROM agg),
features AS (
    SELECT customer_id,
           CAST(date_sub('day', last_ts, s) AS INTEGER) AS recency,
           CAST(n_inv AS INTEGER) AS frequency,
           CAST(monetary AS DOUBLE) AS monetary,
           CAST(date_sub('day', first_ts, last_ts) AS INTEGER) AS tenure,
           CASE WHEN n_inv > 0 THEN monetary / n_inv END AS avg_order_value,
           CASE WHEN n_inv > 0 THEN date_sub('day', first_ts, last_ts)::DOUBLE / n_inv END
               AS avg_gap_days,
           CAST(n_prod AS INTEGER) AS products
    FROM agg, snap)"""

CUSTOMER_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM features"

SNAPSHOT_TIME_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT 'all' AS scope, min(invoice_ts) AS first_ts, max(invoice_ts) + INTERVAL 1 DAY AS snapshot_ts,
       count(*) AS n_lines FROM clean
UNION ALL
SELECT period, min(invoice_ts), max(invoice_ts) + INTERVAL 1 DAY, count(*) FROM clean GROUP BY period"""

FEATURE_SUMMARY_SQL = f"""
WITH {FEATURES_CTE},
long AS (
    UNPIVOT (SELECT customer_id, recency::DOUBLE AS recency, frequency::DOUBLE AS frequency,
                    monetary, tenure::DOUBLE AS tenure, avg_order_value, avg_gap_days,
                    products::DOUBLE AS products FROM features)
    ON recency, frequency, monetary, tenure, avg_order_value, avg_gap_days, products
    INTO NAME feature VALUE value)
SELECT feature, count(value) AS n, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY feature"""

ROW_AND_CUSTOMER_COUNTS_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT (SELECT count(*) FROM invoice_lines) AS raw_rows,
       (SELECT count(*) FROM clean) AS clean_rows,
       (SELECT count(DISTINCT customer_id) FROM clean) AS customers,
       (SELECT count(DISTINCT invoice) FROM clean) AS invoices,
       (SELECT count(DISTINCT customer_id) FROM invoice_lines WHERE NOT {sql_is_nan('customer_id')})
           AS raw_customers"""
