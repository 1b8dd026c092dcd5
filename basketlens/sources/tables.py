"""Declared schemas and readers for the input tables.

Raw invoice exports carry text codes that look numeric (invoice numbers,
stock codes); the schema is always declared, never inferred. Before a read
the file's own schema is compared with the declared one, so a missing or
mistyped column fails the job instead of silently producing nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INVOICE_LINES_SCHEMA = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_ts", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.DoubleType()),
    T.StructField("country", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

INVOICE_COLUMNS = tuple(f.name for f in INVOICE_LINES_SCHEMA.fields)

LOOKUP_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("requested_ts", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
])

CHANNEL_COSTS_SCHEMA = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("cost_per_contact", T.DoubleType()),
])

SEGMENT_PLAYBOOK_SCHEMA = T.StructType([
    T.StructField("segment", T.StringType()),
    T.StructField("segment_rank", T.IntegerType()),
    T.StructField("action", T.StringType()),
    T.StructField("channels", T.ArrayType(T.StringType())),
    T.StructField("offer", T.StringType()),
    T.StructField("base_priority", T.IntegerType()),
])

RESPONSE_PRIORS_SCHEMA = T.StructType([
    T.StructField("action", T.StringType()),
    T.StructField("response_prior", T.DoubleType()),
])

ROI_SCENARIOS_SCHEMA = T.StructType([
    T.StructField("scenario", T.StringType()),
    T.StructField("response_scale", T.DoubleType()),
    T.StructField("blanket_response", T.DoubleType()),
    T.StructField("cost_scale", T.DoubleType()),
    T.StructField("gross_margin", T.DoubleType()),
    T.StructField("offer_discount", T.DoubleType()),
])

SCHEMAS = {
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "lookup_requests": LOOKUP_REQUESTS_SCHEMA,
    "channel_costs": CHANNEL_COSTS_SCHEMA,
    "segment_playbook": SEGMENT_PLAYBOOK_SCHEMA,
    "response_priors": RESPONSE_PRIORS_SCHEMA,
    "roi_scenarios": ROI_SCENARIOS_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it under another type."""


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return _same_type(found.elementType, declared.elementType)
    return type(found) is type(declared)


def validate_schema(found: T.StructType, declared: T.StructType, source: str = "source") -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is present with its type."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in by_name:
            problems.append(f"missing column {f.name}")
        elif not _same_type(by_name[f.name], f.dataType):
            problems.append(f"column {f.name} is {by_name[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read ``path`` under ``schema``, failing on a missing or mistyped column.

    The schema in the file footers is checked, so no data is scanned for it.
    """
    validate_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.parquet`` under its declared schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return read_declared(spark, path, schema)


def read_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw invoice lines of every period under the declared schema."""
    return read_table(spark, root, "invoice_lines").select(*INVOICE_COLUMNS)


def read_period_export(spark: SparkSession, path: str, period: str | None = None) -> DataFrame:
    """One period's export; ``period`` labels rows when the export lacks the column."""
    if period is None:
        return read_declared(spark, path, INVOICE_LINES_SCHEMA).select(*INVOICE_COLUMNS)
    without = T.StructType([f for f in INVOICE_LINES_SCHEMA.fields if f.name != "period"])
    return (read_declared(spark, path, without)
            .withColumn("period", F.lit(period)).select(*INVOICE_COLUMNS))
