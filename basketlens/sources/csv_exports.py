"""Invoice exports delivered as CSV text.

Text comes back as it was written: outer blanks, quotes, line breaks and leading
zeros stay, and an empty value differs from a missing one (``""`` against
nothing). A record that doesn't fit the declared schema never becomes a row with
missing values; it is set aside with its original text.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.session import stored
from basketlens.sources.store import TableStore, load_period_export
from basketlens.sources.tables import INVOICE_LINES_SCHEMA, SchemaMismatch

ORIGINAL = "original_text"

FORMAT = {
    "header": True, "escape": '"', "multiLine": True, "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
"""Values may hold line breaks, so a file is read by one task: large exports come in several files."""

MISSING = {"nullValue": "\u0000"}
"""What the reader takes a missing value for, so that ``""`` stays an empty text."""


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType = INVOICE_LINES_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """Typed rows of an export, and the ``original_text`` of the records that don't fit.

    Columns are found by their names in the header, in any order; others are left
    out. A missing column fails with :class:`SchemaMismatch`.
    """
    header = spark.read.options(**FORMAT).csv(path).columns
    missing = [f.name for f in schema if f.name not in header]
    if missing:
        raise SchemaMismatch(f"{path}: missing column(s) {', '.join(missing)}")
    types = {f.name: f.dataType for f in schema}
    found = T.StructType([T.StructField(name, types.get(name, T.StringType())) for name in header]).add(ORIGINAL, "string")
    # All columns are parsed once: Spark checks only those that a query reads.
    records = stored(spark.read.options(**FORMAT, **MISSING, enforceSchema=False, columnNameOfCorruptRecord=ORIGINAL).schema(found).csv(path))
    return records.filter(F.col(ORIGINAL).isNull()).select(*schema.names), records.filter(F.col(ORIGINAL).isNotNull()).select(ORIGINAL)


def load_csv_export(store: TableStore, path: str, period: str, name: str = "invoice_lines") -> DataFrame:
    """Load one period's CSV export into raw table ``name``, and its misfits into ``{name}_rejected``.

    Loading a period again replaces both. Returns all periods' typed rows. An
    export that can't be read leaves the tables as they were.
    """
    rows, rejected = read_csv_export(store.spark, path)
    store.write(rejected, f"{name}_rejected/period={quote(period, safe='')}")
    return load_period_export(store, rows, name, period)
