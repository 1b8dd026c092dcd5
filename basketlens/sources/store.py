"""Stored tables in versions: a new result never disturbs readers of the last one.

A table is a folder of versions, each a Parquet folder of its own. A version
counts once Spark has put its ``_SUCCESS`` file there, so the switch to it is one
step: jobs that are reading, or that write the same table at the same time, go on
undisturbed, and a failed write changes nothing.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.session import partitions_unsorted, shuffles_dropped
from basketlens.sources.tables import INVOICE_COLUMNS, INVOICE_LINES_SCHEMA

VERSION = re.compile(r"v(\d+)-[0-9a-f]{32}")


def default_root(spark: SparkSession) -> str:
    """Store root under the session's warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/basketlens"


@dataclass(frozen=True)
class TableStore:
    spark: SparkSession
    root: str

    def _folders(self, path: str) -> list[str]:
        """Names of the folders in ``path``; none if it does not exist."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return [f.getPath().getName() for f in files.listStatus(folder) if f.isDirectory()] if files.exists(folder) else []

    def parts(self, name: str) -> list[str]:
        """Names of the tables stored side by side under ``name``, such as one per period."""
        return sorted(self._folders(f"{self.root.rstrip('/')}/{name}"))

    def _complete(self, path: str) -> bool:
        mark = self.spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        return mark.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(mark)

    def versions(self, name: str) -> list[str]:
        """Paths of the complete versions of table ``name``, oldest first."""
        found = [f for f in self._folders(f"{self.root.rstrip('/')}/{name}") if VERSION.fullmatch(f)]
        ordered = sorted(found, key=lambda f: (int(VERSION.fullmatch(f)[1]), f))
        return [p for p in (f"{self.root.rstrip('/')}/{name}/{f}" for f in ordered) if self._complete(p)]

    def path(self, name: str) -> str:
        """Where the current version of table ``name`` lies."""
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"{self.root} holds no table {name}")
        return versions[-1]

    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Make ``df`` the current version of table ``name`` and return that version.

        The returned rows stay readable when later versions follow.
        """
        numbers = [int(m[1]) for m in map(VERSION.fullmatch, self._folders(f"{self.root.rstrip('/')}/{name}")) if m]
        path = f"{self.root.rstrip('/')}/{name}/v{max(numbers, default=0) + 1}-{uuid.uuid4().hex}"
        with shuffles_dropped(self.spark), partitions_unsorted(self.spark):
            df.write.partitionBy(*partition_by).parquet(path)
        # Under the schema of the rows, partition values keep their type.
        return self.spark.read.schema(T.StructType([T.StructField(f.name, f.dataType) for f in df.schema])).parquet(path).select(*df.columns)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def load_period_export(store: TableStore, export: DataFrame, name: str = "invoice_lines",
                       period: str | None = None) -> DataFrame:
    """Load one period's export into raw table ``name`` and return all periods.

    Each period is a stored table of its own, so loading it again switches all of
    its rows at once, costs nothing for other periods, and keeps repeats inside
    the export. ``period`` names the exported period, so that an export without
    lines empties it; without it, every period found in the rows is replaced.
    """
    rows = export.select(*INVOICE_COLUMNS)
    if period is not None:
        store.write(rows, f"{name}/period={quote(period, safe='')}")
        return raw_lines(store, name)
    for found in [r["period"] for r in rows.select("period").distinct().collect()]:
        folder = "no-period" if found is None else f"period={quote(found, safe='')}"
        store.write(rows.filter(F.col("period").eqNullSafe(F.lit(found))), f"{name}/{folder}")
    return raw_lines(store, name)


def raw_lines(store: TableStore, name: str = "invoice_lines") -> DataFrame:
    """The current rows of every period loaded into raw table ``name``."""
    return store.spark.read.schema(INVOICE_LINES_SCHEMA).parquet(*[store.path(f"{name}/{p}") for p in store.parts(name)])
