"""Stored tables keep earlier results readable and survive failed writes."""

from __future__ import annotations

import os
import tempfile
import time
from glob import glob

from basketlens.session import DROP_SHUFFLES, OPEN_FILES, cut_lineage, stored
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from basketlens.sources.store import TableStore


def test_earlier_results_stay_readable(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = store.write(spark.range(3), "numbers")
    second = store.write(first.select((F.col("id") + 10).alias("id")), "numbers")
    assert sorted(r["id"] for r in first.collect()) == [0, 1, 2]
    assert sorted(r["id"] for r in second.collect()) == sorted(r["id"] for r in store.read("numbers").collect()) == [10, 11, 12]
    assert len(store.versions("numbers")) == 2


def test_failed_write_changes_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.range(3), "numbers")
    with pytest.raises(Exception):
        store.write(spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("long").alias("id")), "numbers")
    assert store.read("numbers").count() == 3
    with pytest.raises(FileNotFoundError):
        store.read("letters")


def test_partition_values_keep_their_type(spark, tmp_path):
    rows = spark.createDataFrame([("2021", 1), ("01", 2), (None, 3)], "period string, n int")
    stored = TableStore(spark, str(tmp_path)).write(rows, "periods", partition_by=("period",))
    assert {tuple(r) for r in stored.collect()} == {("2021", 1), ("01", 2), (None, 3)}


def test_written_steps_leave_no_shuffle_files(spark):
    local = os.environ.get("SPARK_LOCAL_DIRS") or spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir())
    files = lambda: set(glob(f"{local}/**/blockmgr-*/*/shuffle_*") + glob(f"{local}/blockmgr-*/*/shuffle_*"))
    known, rows = files(), spark.range(1000).repartition(7, "id")
    assert rows.collect() and files() - known  # Spark keeps those of a query that may run again
    known, setting = files(), spark.conf.get(DROP_SHUFFLES, None)
    assert cut_lineage(spark.range(1000).repartition(7, "id")).count() == stored(spark.range(1000).repartition(7, "id")).count() == 1000
    for _ in range(50):
        # The two counts shuffle one row per partition each.
        if len(left := {f.split("shuffle_")[1].split("_")[0] for f in files() - known}) <= 2:
            break
        time.sleep(0.1)
    assert len(left) <= 2 and spark.conf.get(DROP_SHUFFLES, None) == setting


def test_partitioned_tables_are_written_without_sorting(spark, tmp_path, monkeypatch):
    seen, write = [], DataFrameWriter.parquet

    def parquet(self, *args, **kwargs):
        seen.append(int(spark.conf.get(OPEN_FILES)))
        return write(self, *args, **kwargs)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    before = spark.conf.get(OPEN_FILES)
    rows = spark.range(200).select("id", (F.col("id") % 40).alias("period"))  # more periods than open files
    table = TableStore(spark, str(tmp_path)).write(rows, "periods", partition_by=("period",))
    assert rows.exceptAll(table).count() == 0 and table.count() == 200
    assert seen[0] > 0 and spark.conf.get(OPEN_FILES) == before
