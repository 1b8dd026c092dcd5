"""Per-period segmentation and migration of customers between periods.

Each period is segmented against its own snapshot and its own means, with
the period as a group key throughout (no loop over periods). Migration
compares the first two periods in sorted order over the fixed seven-segment
domain, zeros kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.config import SEGMENTS
from basketlens.functions.stats import elapsed_days
from basketlens.operators.cleaning import CLEAN_LINES_CTE
from basketlens.operators.features import customer_aggregates
from basketlens.operators.segments import segment_name, segment_name_sql


def period_segments(clean: DataFrame) -> DataFrame:
    """Recency, frequency, monetary and segment per (period, customer).

    Snapshot = the period's latest sale + 1 day; the segment compares the
    customer's own R, F, M with the period's means. The per-period tables
    (snapshot, means) hold one row per period and are broadcast.
    """
    agg = customer_aggregates(clean, by=("period",))
    snap = agg.groupBy("period").agg(
        (F.max("last_ts") + F.make_dt_interval(F.lit(1))).alias("snapshot_ts"))
    rfm = (agg.join(F.broadcast(snap), "period")
           .select("period", "customer_id",
                   elapsed_days("last_ts", "snapshot_ts").cast("int").alias("recency"),
                   F.col("n_invoices").cast("int").alias("frequency"),
                   F.col("monetary").cast("double").alias("monetary")))
    means = rfm.groupBy("period").agg(F.avg("recency").alias("r0"),
                                      F.avg("frequency").alias("f0"),
                                      F.avg("monetary").alias("m0"))
    out = rfm.join(F.broadcast(means), "period")
    return out.select("period", "customer_id", "recency", "frequency", "monetary",
                      segment_name(F.col("recency"), F.col("frequency"), F.col("monetary"),
                                   F.col("r0"), F.col("f0"), F.col("m0")).alias("segment"))


def first_two_periods(segments: DataFrame) -> tuple[str, str]:
    """The first two period labels in sorted order; an error when fewer exist.

    Only the distinct period labels reach the driver (a handful of strings).
    """
    periods = [r[0] for r in segments.select("period").distinct().orderBy("period").limit(2)
               .collect()]
    if len(periods) < 2:
        raise ValueError(f"migration needs two periods, found {len(periods)}")
    return periods[0], periods[1]


def _pair(segments: DataFrame, first: str, second: str) -> DataFrame:
    a = segments.filter(F.col("period") == first).select(
        "customer_id", F.col("segment").alias("from_segment"))
    b = segments.filter(F.col("period") == second).select(
        "customer_id", F.col("segment").alias("to_segment"))
    return a.join(b, "customer_id", "full_outer")


def segment_migration(segments: DataFrame) -> DataFrame:
    """Counts and row-normalised rates over the 7 x 7 segment domain, zeros kept."""
    first, second = first_two_periods(segments)
    both = _pair(segments, first, second).filter(
        F.col("from_segment").isNotNull() & F.col("to_segment").isNotNull())
    counts = both.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("n"))
    spark = segments.sparkSession
    domain = spark.createDataFrame(
        [(i, a, j, b) for i, a in enumerate(SEGMENTS) for j, b in enumerate(SEGMENTS)],
        "fi int, from_segment string, ti int, to_segment string")
    # 49 domain rows; the row totals window runs over that small table only.
    grid = (F.broadcast(domain).join(counts, ["from_segment", "to_segment"], "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint")))
    row_total = F.sum("n").over(Window.partitionBy("from_segment"))
    return (grid.withColumn("rate", F.when(row_total > 0, F.bround(F.col("n") / row_total, 4))
                            .otherwise(F.lit(0.0)).cast("double"))
            .orderBy("fi", "ti").select("from_segment", "to_segment", "n", "rate"))


def migration_cohorts(segments: DataFrame) -> DataFrame:
    """Retained, lapsed and new customers between the first two periods."""
    first, second = first_two_periods(segments)
    pair = _pair(segments, first, second)
    a, b = F.col("from_segment").isNotNull(), F.col("to_segment").isNotNull()
    return pair.agg(
        F.lit(first).alias("first_period"), F.lit(second).alias("second_period"),
        F.count_if(a & b).cast("bigint").alias("retained"),
        F.count_if(a & ~b).cast("bigint").alias("lapsed"),
        F.count_if(~a & b).cast("bigint").alias("new_customers"),
        F.count_if(a).cast("bigint").alias("first_total"),
        F.count_if(b).cast("bigint").alias("second_total"))


def segment_retention(migration: DataFrame) -> DataFrame:
    """Share of each segment's retained customers who stayed in it; non-empty rows only."""
    return (migration.groupBy("from_segment").agg(
        F.max(F.when(F.col("to_segment") == F.col("from_segment"), F.col("rate")))
        .alias("stay_rate"),
        F.sum("n").cast("bigint").alias("n_from"))
        .filter(F.col("n_from") > 0)
        .select(F.col("from_segment").alias("segment"), "stay_rate", "n_from"))


# Reference SQL (DuckDB dialect) over invoice_lines.

PERIOD_SEGMENTS_CTE = f"""{CLEAN_LINES_CTE},
pagg AS (
    SELECT period, customer_id, max(invoice_ts) AS last_ts, count(DISTINCT invoice) AS n_inv,
           sum(total_price) AS monetary
    FROM clean GROUP BY period, customer_id),
psnap AS (SELECT period, max(last_ts) + INTERVAL 1 DAY AS s FROM pagg GROUP BY period),
prfm AS (
    SELECT a.period, a.customer_id, CAST(date_sub('day', a.last_ts, p.s) AS INTEGER) AS recency,
           CAST(a.n_inv AS INTEGER) AS frequency, CAST(a.monetary AS DOUBLE) AS monetary
    FROM pagg a JOIN psnap p USING (period)),
pmeans AS (SELECT period, avg(recency) AS r0, avg(frequency) AS f0, avg(monetary) AS m0
           FROM prfm GROUP BY period),
pseg AS (
    SELECT r.period, r.customer_id, r.recency, r.frequency, r.monetary,
           {segment_name_sql('r.recency', 'r.frequency', 'r.monetary', 'm.r0', 'm.f0', 'm.m0')}
               AS segment
    FROM prfm r JOIN pmeans m USING (period)),
firsts AS (SELECT period, row_number() OVER (ORDER BY period) AS k
           FROM (SELECT DISTINCT period FROM pseg)),
pair AS (
    SELECT coalesce(a.customer_id, b.customer_id) AS customer_id,
           a.segment AS from_segment, b.segment AS to_segment
    FROM (SELECT * FROM pseg WHERE period = (SELECT period FROM firsts WHERE k = 1)) a
    FULL OUTER JOIN (SELECT * FROM pseg WHERE period = (SELECT period FROM firsts WHERE k = 2)) b
    ON a.customer_id = b.customer_id),
dom AS (
    SELECT * FROM (VALUES {", ".join(f"({i}, '{s}')" for i, s in enumerate(SEGMENTS))}) AS d(i, seg)),
mig AS (
    SELECT f.seg AS from_segment, t.seg AS to_segment, f.i AS fi, t.i AS ti,
           (SELECT count(*) FROM pair p WHERE p.from_segment = f.seg AND p.to_segment = t.seg) AS n
    FROM dom f, dom t),
migr AS (
    SELECT from_segment, to_segment, CAST(n AS BIGINT) AS n,
           CASE WHEN sum(n) OVER (PARTITION BY from_segment) > 0
                THEN round_even(n / sum(n) OVER (PARTITION BY from_segment), 4) ELSE 0.0 END
                ::DOUBLE AS rate
    FROM mig)"""

PERIOD_SEGMENTS_SQL = f"WITH {PERIOD_SEGMENTS_CTE} SELECT * FROM pseg"

SEGMENT_MIGRATION_SQL = f"WITH {PERIOD_SEGMENTS_CTE} SELECT * FROM migr"

MIGRATION_COHORTS_SQL = f"""WITH {PERIOD_SEGMENTS_CTE}
SELECT (SELECT period FROM firsts WHERE k = 1) AS first_period,
       (SELECT period FROM firsts WHERE k = 2) AS second_period,
       count(*) FILTER (WHERE from_segment IS NOT NULL AND to_segment IS NOT NULL) AS retained,
       count(*) FILTER (WHERE from_segment IS NOT NULL AND to_segment IS NULL) AS lapsed,
       count(*) FILTER (WHERE from_segment IS NULL AND to_segment IS NOT NULL) AS new_customers,
       count(*) FILTER (WHERE from_segment IS NOT NULL) AS first_total,
       count(*) FILTER (WHERE to_segment IS NOT NULL) AS second_total
FROM pair"""

SEGMENT_RETENTION_SQL = f"""WITH {PERIOD_SEGMENTS_CTE}
SELECT from_segment AS segment,
       max(rate) FILTER (WHERE to_segment = from_segment) AS stay_rate,
       CAST(sum(n) AS BIGINT) AS n_from
FROM migr GROUP BY from_segment HAVING sum(n) > 0"""
