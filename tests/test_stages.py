"""Stages follow their source within one session."""

from __future__ import annotations

import datetime as dt

from basketlens.operators.cleaning import clean_invoice_lines
from basketlens.plans import stages
from basketlens.sources.tables import INVOICE_LINES_SCHEMA


def test_changed_source_gives_changed_stage(spark, tmp_path):
    at = dt.datetime(2021, 12, 1, 9)
    lines = [(str(i), "A", "item", 1, at, 2.0, 10.0 + i, "UK", "p", at) for i in range(3)]
    source = str(tmp_path)
    for n in (3, 1):
        spark.createDataFrame(lines[:n], INVOICE_LINES_SCHEMA).write.mode("overwrite").parquet(f"{source}/invoice_lines.parquet")
        assert stages.features(spark, source).count() == n
    plan = stages.clean_lines(spark, source).select("customer_id")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<customer_id:bigint>" in plan


def test_lines_are_dealt_out_before_repeats_are_sought(spark, capsys):
    """Otherwise each reading task holds all of its lines."""
    raw = spark.createDataFrame([], INVOICE_LINES_SCHEMA)
    clean_invoice_lines(raw).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange"):]
