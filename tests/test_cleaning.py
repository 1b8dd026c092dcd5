"""How cleaning deals out lines, on made-up invoices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from basketlens.operators.cleaning import clean_invoice_lines
from basketlens.sources.tables import INVOICE_LINES_SCHEMA

T = dt.datetime(2023, 1, 5, 10, 30)


def test_lines_of_an_invoice_stay_together(spark):
    rows = [(str(i), f"P{p}", "mug", 1, T, 1.5, float(i % 3), "Spain", "2023", T) for i in range(20) for p in range(10)]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that small partitions are not joined
    try:
        clean = clean_invoice_lines(spark.createDataFrame(rows + rows[:30], INVOICE_LINES_SCHEMA))
        places = clean.select("invoice", F.spark_partition_id().alias("part")).toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(places) == 200 and places["part"].nunique() > 1
    assert places.groupby("invoice")["part"].nunique().max() == 1
