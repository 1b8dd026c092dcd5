"""Streaming cleaning, incremental features and period loads on small built loads.

Each test lands lines in several loads, stops and restarts the job, and
compares the end state with the batch job over all lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from basketlens.operators.cleaning import clean_invoice_lines
from basketlens.operators.features import customer_features
from basketlens.sources.store import TableStore, load_period_export
from basketlens.sources.tables import INVOICE_LINES_SCHEMA
from basketlens.streaming.clean_stream import clean_line_stream, raw_line_stream, run_clean_stream
from basketlens.streaming.feature_state import FeatureState, run_feature_stream

from frames import mismatch

T0 = dt.datetime(2011, 1, 3, 9, 0)


def _line(inv, cust, qty, price, day, load_day, code="A", period="2011-01"):
    return (inv, code, "item", qty, T0 + dt.timedelta(days=day), price, cust, "UK", period,
            T0 + dt.timedelta(days=load_day))


# Three loads in load-time order; odd rows: a repeat inside a load, a repeat
# in the next load with the same load time, a cancellation, a missing
# customer, a zero price, and a sale loaded weeks after it happened.
LOADS = [
    [_line("1", 10.0, 2, 1.5, 0, 1), _line("1", 10.0, 2, 1.5, 0, 1), _line("2", 11.0, 1, 3.0, 1, 1),
     _line("C3", 10.0, -1, 1.5, 1, 1), _line("4", None, 1, 2.0, 1, 1)],
    [_line("1", 10.0, 2, 1.5, 0, 1), _line("5", 10.0, 3, 0.0, 5, 9), _line("6", 12.0, 1, 9.0, 6, 9),
     _line("7", 11.0, 4, 2.5, 7, 9, code="B")],
    [_line("8", 10.0, 1, 4.0, 2, 40), _line("9", 13.0, 2, 2.0, 30, 40, period="2011-02")],
]


def _frame(spark, rows):
    return spark.createDataFrame(rows, INVOICE_LINES_SCHEMA)


def _land(spark, landing, i):
    _frame(spark, LOADS[i]).coalesce(1).write.parquet(f"{landing}/load={i:02d}")


def test_clean_stream_restart_equals_batch(spark, tmp_path):
    landing, target, ckpt = str(tmp_path / "landing"), str(tmp_path / "clean"), str(tmp_path / "ck")
    _land(spark, landing, 0)
    run_clean_stream(spark, f"{landing}/*", target, ckpt, files_per_batch=1)
    _land(spark, landing, 1)
    _land(spark, landing, 2)
    got = run_clean_stream(spark, f"{landing}/*", target, ckpt, files_per_batch=1)
    # A restart with nothing new adds nothing.
    again = run_clean_stream(spark, f"{landing}/*", target, ckpt, files_per_batch=1)
    want = clean_invoice_lines(_frame(spark, [r for load in LOADS for r in load]))
    assert mismatch(got.toPandas(), want.toPandas()) is None
    assert again.count() == want.count() == 6


def test_clean_stream_keeps_late_lines(spark, tmp_path):
    landing, target, ckpt = str(tmp_path / "landing"), str(tmp_path / "clean"), str(tmp_path / "ck")
    # The second load has new lines with a load time already seen and with an older one.
    loads = [[_line("1", 10.0, 1, 2.0, 0, 5)], [_line("2", 10.0, 1, 2.0, 0, 5), _line("1", 10.0, 1, 2.0, 0, 5)],
             [_line("3", 11.0, 1, 2.0, 0, 1)]]
    for i, rows in enumerate(loads):
        _frame(spark, rows).coalesce(1).write.parquet(f"{landing}/load={i:02d}")
        got = run_clean_stream(spark, f"{landing}/*", target, ckpt, files_per_batch=1)
    want = clean_invoice_lines(_frame(spark, [r for rows in loads for r in rows]))
    assert mismatch(got.toPandas(), want.toPandas()) is None
    assert got.count() == 3


def test_feature_stream_restart_equals_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    state = FeatureState(spark, str(tmp_path / "state"), buckets=4)

    def go():
        clean = clean_line_stream(raw_line_stream(spark, f"{landing}/*", files_per_batch=1))
        return run_feature_stream(spark, clean, state, str(tmp_path / "ck"))
    _land(spark, landing, 0)
    go()
    _land(spark, landing, 1)
    _land(spark, landing, 2)
    got = go()
    want = customer_features(clean_invoice_lines(_frame(spark, [r for load in LOADS for r in load])))
    assert mismatch(got.toPandas(), want.toPandas()) is None


def test_feature_upsert_rerun_is_harmless(spark, tmp_path):
    state = FeatureState(spark, str(tmp_path / "state"), buckets=4)
    for i, rows in enumerate(LOADS):
        state.merge(clean_invoice_lines(_frame(spark, rows)), f"load{i}")
    state.merge(clean_invoice_lines(_frame(spark, LOADS[1])), "load1")
    got = state.features()
    want = customer_features(clean_invoice_lines(_frame(spark, [r for load in LOADS for r in load])))
    assert mismatch(got.toPandas(), want.toPandas()) is None
    # Customer 10 bought 1.5 * 2 once (its repeats collapse) and 4.0 later.
    row = got.filter(F.col("customer_id") == 10).collect()[0]
    assert row["monetary"] == 7.0 and row["frequency"] == 2


def test_period_load_replaces_only_its_period(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    all_rows = [r for load in LOADS for r in load]
    jan = [r for r in all_rows if r[8] == "2011-01"]
    feb = [r for r in all_rows if r[8] == "2011-02"]
    load_period_export(store, _frame(spark, jan))
    load_period_export(store, _frame(spark, feb))
    table = load_period_export(store, _frame(spark, jan))
    assert mismatch(table.toPandas(), _frame(spark, all_rows).toPandas()) is None
    assert sorted(p.name for p in (tmp_path / "store" / "invoice_lines").iterdir()
                  if p.name.startswith("period=")) == ["period=2011-01", "period=2011-02"]


def test_empty_period_export_empties_the_period(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    rows = [r for load in LOADS for r in load]
    load_period_export(store, _frame(spark, rows))
    table = load_period_export(store, _frame(spark, []), period="2011-02")
    assert mismatch(table.toPandas(), _frame(spark, [r for r in rows if r[8] != "2011-02"]).toPandas()) is None
