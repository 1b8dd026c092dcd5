"""Cleaning of raw invoice lines, with an audit of every rule.

Four rules apply in order: (1) a line needs a customer, (2) cancellation
invoices go, (3) quantity and unit price must reach their minimums, (4) exact
repeats collapse to one copy. A line failing several rules is counted once,
at the first rule it fails.

Repeats are judged over every input column, period label and load time
included, so the same sale exported under two periods stays twice.

Plan shape: rules 1-3 are one projected predicate evaluated in the scan's
codegen stage; rule 4 is one hash aggregate over the surviving lines whose
map-side partial aggregation collapses copies before the shuffle, so even a
hot group of identical rows reaches its reducer as one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.config import CleaningRules
from basketlens.sources.tables import INVOICE_COLUMNS

RULE_NAMES = ("missing_customer", "cancelled_invoice", "min_quantity_price", "duplicate_rows")

CLEAN_COLUMNS = INVOICE_COLUMNS + ("total_price",)


def first_failed_rule(rules: CleaningRules = CleaningRules()) -> Column:
    """Step (1, 2 or 3) of the first row-level rule a line fails, else null.

    Spark orders NaN above every number, so ``NaN >= 0.01`` is true; the price
    rule therefore tests ``isnan`` explicitly. Null quantity or price fails.
    """
    missing_customer = F.col("customer_id").isNull() | F.isnan("customer_id")
    cancelled = F.coalesce(F.col("invoice").startswith(rules.cancel_prefix), F.lit(False))
    meets_minimums = F.coalesce(
        (F.col("quantity") >= rules.min_quantity)
        & (F.col("price") >= rules.min_price)
        & ~F.isnan("price"),
        F.lit(False))
    return (F.when(missing_customer, F.lit(1))
            .when(cancelled, F.lit(2))
            .when(~meets_minimums, F.lit(3)))


def _passing(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    return raw.select(*INVOICE_COLUMNS).filter(first_failed_rule(rules).isNull())


def _distinct_passing(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """One copy of each line that passes rules 1-3.

    Lines are dealt out first and compared then. Few lines repeat, so looking for
    repeats while reading would hold nearly all lines of a task, and spill them,
    without making them fewer. The lines of an invoice stay together, so a later
    count of invoices or purchase days per customer starts with few groups.
    """
    return _passing(raw, rules).repartition("invoice", "invoice_ts").dropDuplicates(list(INVOICE_COLUMNS))


def clean_invoice_lines(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Clean lines: rules 1-4 applied, integer customer key, line revenue.

    Idempotent: cleaning clean lines changes nothing.
    """
    return (_distinct_passing(raw, rules)
            .withColumn("customer_id", F.col("customer_id").cast("bigint"))
            .withColumn("total_price", F.col("quantity") * F.col("price"))
            .select(*CLEAN_COLUMNS))


def _step_counts(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """One row of counts: rows failing each rule, rows passing 1-3, distinct passing rows."""
    tagged = raw.select(*INVOICE_COLUMNS).withColumn("_step", first_failed_rule(rules))
    by_rule = tagged.agg(
        F.count(F.lit(1)).alias("initial"),
        F.count_if(F.col("_step") == 1).alias("failed_1"),
        F.count_if(F.col("_step") == 2).alias("failed_2"),
        F.count_if(F.col("_step") == 3).alias("failed_3"),
        F.count_if(F.col("_step").isNull()).alias("passing"),
        F.lit(1).alias("_k"))
    distinct = (_distinct_passing(raw, rules)
                .agg(F.count(F.lit(1)).alias("distinct_passing"), F.lit(1).alias("_k")))
    # Both sides are single-row aggregates; the join key only pairs them.
    return by_rule.join(F.broadcast(distinct), "_k").drop("_k")


def _pct(removed: Column, before: Column) -> Column:
    return F.when(before > 0, F.bround(F.lit(100.0) * removed / before, 2)).otherwise(F.lit(0.0))


def cleaning_audit(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Rows before and after each rule, rows removed and their share of the step's input.

    Rule 4 removes the rows beyond one copy of each group of identical
    lines that passed rules 1-3.
    """
    c = _step_counts(raw, rules)
    c = (c.withColumn("after_1", F.col("initial") - F.col("failed_1"))
          .withColumn("after_2", F.col("after_1") - F.col("failed_2"))
          .withColumn("after_3", F.col("after_2") - F.col("failed_3")))
    def step(n, before, after):
        return F.struct(F.lit(n).alias("step"), F.lit(RULE_NAMES[n - 1]).alias("rule"),
                        F.col(before).alias("rows_before"), F.col(after).alias("rows_after"))

    steps = F.explode(F.array(
        step(1, "initial", "after_1"), step(2, "after_1", "after_2"),
        step(3, "after_2", "after_3"), step(4, "after_3", "distinct_passing"))).alias("s")
    out = c.select(steps).select("s.*")
    removed = F.col("rows_before") - F.col("rows_after")
    return out.select(
        F.col("step").cast("int"), "rule",
        F.col("rows_before").cast("bigint"), F.col("rows_after").cast("bigint"),
        removed.cast("bigint").alias("removed"),
        _pct(removed, F.col("rows_before")).cast("double").alias("pct_removed"))


def cleaning_audit_total(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Initial rows, rows removed by all rules, that share, and the final row count."""
    c = _step_counts(raw, rules)
    removed = F.col("initial") - F.col("distinct_passing")
    return c.select(
        F.col("initial").cast("bigint").alias("initial_rows"),
        removed.cast("bigint").alias("removed"),
        _pct(removed, F.col("initial")).cast("double").alias("pct_removed"),
        F.col("distinct_passing").cast("bigint").alias("final_rows"))


def rejected_lines(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Every removed raw line, unchanged, tagged with the first rule it failed.

    Lines failing rules 1-3 stream straight through (no shuffle). For rule 4
    every copy but one of each group of identical lines is emitted. Copies
    are first counted per (line, input partition), so a group of identical
    rows as large as a third of the table is split across as many tasks as
    it spans input partitions; only one (line, partition) cell keeps a copy
    back, and each cell re-emits at most its own partition's copies.
    """
    cols = list(INVOICE_COLUMNS)
    tagged = raw.select(*cols).withColumn("step", first_failed_rule(rules))
    failed = tagged.filter(F.col("step").isNotNull())
    cells = (tagged.filter(F.col("step").isNull())
             .withColumn("_part", F.spark_partition_id())
             .groupBy(*cols, "_part").agg(F.count(F.lit(1)).alias("_copies")))
    # The window groups the per-partition cells of one line: at most one row
    # per input partition, never the copies themselves.
    from pyspark.sql.window import Window
    keeper = F.min("_part").over(Window.partitionBy(*cols))
    extra = (cells.withColumn("_extra", F.col("_copies")
                              - F.when(F.col("_part") == keeper, 1).otherwise(0))
             .filter(F.col("_extra") > 0)
             .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_extra"))))
             .select(*cols, F.lit(4).alias("step")))
    return failed.unionByName(extra).withColumn("step", F.col("step").cast("int"))


# Reference SQL (DuckDB dialect) over a view named invoice_lines; used by the
# test-suite to check the Spark plans above. DuckDB also orders NaN above
# every number, hence the explicit NaN guards; its isnan misses NaN values
# stored with the sign bit set, so NaN is tested as "neither finite nor
# infinite".
def sql_is_nan(column: str) -> str:
    return f"(NOT isfinite({column}) AND NOT isinf({column}))"


ROW_RULES_SQL = f"""
    CASE WHEN customer_id IS NULL OR {sql_is_nan('customer_id')} THEN 1
         WHEN coalesce(starts_with(invoice, 'C'), false) THEN 2
         WHEN NOT coalesce(quantity >= 1 AND price >= 0.01 AND NOT {sql_is_nan('price')}, false)
              THEN 3
    END"""

CLEAN_LINES_CTE = f"""clean AS (
    SELECT DISTINCT invoice, stock_code, description, quantity, invoice_ts, price,
           CAST(customer_id AS BIGINT) AS customer_id, country, period, loaded_at,
           quantity * price AS total_price
    FROM invoice_lines
    WHERE ({ROW_RULES_SQL}) IS NULL)"""

CLEAN_INVOICE_LINES_SQL = f"WITH {CLEAN_LINES_CTE} SELECT * FROM clean"

CLEANING_AUDIT_SQL = f"""
WITH tagged AS (SELECT *, {ROW_RULES_SQL} AS step FROM invoice_lines),
c AS (
    SELECT count(*) AS initial,
           count(*) FILTER (WHERE step = 1) AS f1,
           count(*) FILTER (WHERE step = 2) AS f2,
           count(*) FILTER (WHERE step = 3) AS f3,
           (SELECT count(*) FROM (SELECT DISTINCT invoice, stock_code, description, quantity,
                   invoice_ts, price, customer_id, country, period, loaded_at
                   FROM tagged WHERE step IS NULL)) AS d
    FROM tagged),
s AS (
    SELECT 1 AS step, 'missing_customer' AS rule, initial AS rows_before, initial - f1 AS rows_after FROM c
    UNION ALL SELECT 2, 'cancelled_invoice', initial - f1, initial - f1 - f2 FROM c
    UNION ALL SELECT 3, 'min_quantity_price', initial - f1 - f2, initial - f1 - f2 - f3 FROM c
    UNION ALL SELECT 4, 'duplicate_rows', initial - f1 - f2 - f3, d FROM c)
SELECT CAST(step AS INTEGER) AS step, rule, CAST(rows_before AS BIGINT) AS rows_before,
       CAST(rows_after AS BIGINT) AS rows_after, CAST(rows_before - rows_after AS BIGINT) AS removed,
       CASE WHEN rows_before > 0
            THEN round_even(100.0 * (rows_before - rows_after) / rows_before, 2) ELSE 0.0 END
            ::DOUBLE AS pct_removed
FROM s"""

CLEANING_AUDIT_TOTAL_SQL = f"""
WITH a AS ({CLEANING_AUDIT_SQL})
SELECT max(rows_before) AS initial_rows, CAST(sum(removed) AS BIGINT) AS removed,
       CASE WHEN max(rows_before) > 0
            THEN round_even(100.0 * sum(removed) / max(rows_before), 2) ELSE 0.0 END
            ::DOUBLE AS pct_removed,
       min(rows_after) AS final_rows
FROM a"""

REJECTED_LINES_SQL = f"""
WITH tagged AS (SELECT *, {ROW_RULES_SQL} AS step FROM invoice_lines),
dups AS (
    SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id,
           country, period, loaded_at, count(*) - 1 AS extra
    FROM tagged WHERE step IS NULL
    GROUP BY ALL HAVING count(*) > 1)
SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country,
       period, loaded_at, CAST(step AS INTEGER) AS step
FROM tagged WHERE step IS NOT NULL
UNION ALL
SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country,
       period, loaded_at, 4
FROM dups, range(extra)"""
