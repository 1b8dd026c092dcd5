"""CSV exports with awkward text and misfits, and corrected periods, on made-up lines."""

from __future__ import annotations

import datetime as dt

import pytest
from frames import mismatch

from basketlens.operators.cleaning import clean_invoice_lines
from basketlens.operators.features import customer_features
from basketlens.plans.corrections import current_features, replace_period
from basketlens.sources.csv_exports import FORMAT, load_csv_export, read_csv_export
from basketlens.sources.store import TableStore
from basketlens.sources.tables import INVOICE_LINES_SCHEMA, SchemaMismatch, read_period_export

T = dt.datetime(2023, 1, 5, 10, 30, 0, 123456)
AWKWARD = ["", None, " outer blanks ", "two\nlines", 'a "quoted", word', "back\\slash\\", "#1", "NaN", "null", "Größe 漢字", '"', "'", "\\N", "007"]


def line(invoice, customer, period="2023", description="mug", quantity=2, product="A1", day=0):
    return (invoice, product, description, quantity, T + dt.timedelta(days=day), 1.5, customer, "Spain", period, T)


def frame(spark, rows):
    return spark.createDataFrame(rows, INVOICE_LINES_SCHEMA)


def test_text_survives_and_misfits_are_set_aside(spark, tmp_path):
    good = [line("0012", customer, description=text) for text in AWKWARD for customer in (None, float("nan"), 7.0)]
    df = frame(spark, good + [line("bad", 1.0, description="sold\nto order")])
    as_text = df.selectExpr("*", "if(invoice = 'bad', 'n/a', string(quantity)) AS q").drop("quantity").withColumnRenamed("q", "quantity")
    as_text.coalesce(1).write.options(**FORMAT).csv(str(tmp_path / "csv"))  # the columns' order differs from the schema's
    rows, rejected = read_csv_export(spark, str(tmp_path / "csv"))
    want = frame(spark, good)
    assert rows.exceptAll(want).count() == want.exceptAll(rows).count() == 0
    texts = [r["original_text"] for r in rejected.collect()]
    assert len(texts) == 1 and "sold\nto order" in texts[0] and "n/a" in texts[0]


def test_export_without_a_column_leaves_the_table_alone(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    rows = frame(spark, [line("1", 7.0), line("1", 7.0)])
    rows.write.options(**FORMAT).csv(str(tmp_path / "whole"))
    rows.drop("price").write.options(**FORMAT).csv(str(tmp_path / "part"))
    for _ in range(2):
        assert load_csv_export(store, str(tmp_path / "whole"), "2023").count() == 2
    with pytest.raises(SchemaMismatch, match="price"):
        load_csv_export(store, str(tmp_path / "part"), "2023")
    assert len(store.versions("invoice_lines/period=2023")) == 2


def test_period_label_is_added_to_an_export_without_it(spark, tmp_path):
    rows = frame(spark, [line("1", 7.0, period="2022")])
    rows.drop("period").write.parquet(str(tmp_path / "export"))
    assert read_period_export(spark, str(tmp_path / "export"), "2022").collect() == rows.collect()
    with pytest.raises(SchemaMismatch, match="period"):
        read_period_export(spark, str(tmp_path / "export"))


def test_corrected_period_leaves_nothing_of_the_old_one(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    old = [line("1", 1.0, "2022"), line("2", 2.0, "2022", day=3)]
    first = [line("3", 2.0, day=20), line("4", 3.0, day=40), line("4", 3.0, day=40), line("5", 4.0, day=9)]
    second = [line("3", 2.0, quantity=5, day=20), line("6", 5.0, day=11)]  # customers 3 and 4 are gone, and the last sale is earlier

    def same(rows):
        want = customer_features(clean_invoice_lines(frame(spark, rows)))
        return mismatch(current_features(store).toPandas(), want.toPandas()) is None

    replace_period(store, frame(spark, old), "2022")
    replace_period(store, frame(spark, first), "2023")
    assert same(old + first)
    for _ in range(2):
        replace_period(store, frame(spark, second), "2023")
        assert same(old + second)
    replace_period(store, frame(spark, first), "2023")
    assert same(old + first)
