"""Corrected exports: everything derived from a period's lines follows when the period is replaced.

Raw and clean lines are stored by period, and exact repeats are removed within a
period, so a correction cleans that period alone. Customer features need lines of
all periods, so only customers with lines in an old or new version of the period
are computed again.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.stats import with_row
from basketlens.operators.cleaning import clean_invoice_lines
from basketlens.operators.features import customer_aggregates, features_from_aggregates
from basketlens.sources.store import TableStore, load_period_export


def replace_period(store: TableStore, export: DataFrame, period: str) -> DataFrame:
    """Make ``export`` the lines of ``period`` and return the features of all customers.

    Customers without any line left disappear, and every recency follows the new
    snapshot time. Loading an export twice changes nothing. After a failure
    half-way, loading it again completes the tables: customers are taken from all
    stored versions of the period, so none that has vanished is missed.
    """
    spark, name = store.spark, f"clean_lines/period={quote(period, safe='')}"
    load_period_export(store, export, "raw_lines", period)
    store.write(clean_invoice_lines(export), name)
    lines = spark.read.parquet(*[store.path(f"clean_lines/{p}") for p in store.parts("clean_lines")])
    if store.versions("customer_totals"):
        touched = spark.read.parquet(*store.versions(name)).select("customer_id").distinct()
        fresh = customer_aggregates(lines.join(touched, "customer_id", "left_semi"))
        totals = store.read("customer_totals").join(touched, "customer_id", "left_anti").unionByName(fresh)
    else:
        totals = customer_aggregates(lines)
    return current_features(store, store.write(totals, "customer_totals"))


def current_features(store: TableStore, totals: DataFrame | None = None) -> DataFrame:
    """The seven features of every customer from the stored totals."""
    totals = totals or store.read("customer_totals")
    latest = totals.agg((F.max("last_ts") + F.make_dt_interval(F.lit(1))).alias("snapshot_ts"))
    return features_from_aggregates(with_row(totals, latest))
