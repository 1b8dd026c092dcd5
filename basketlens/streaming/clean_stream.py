"""Continuous cleaning of invoice lines arriving as parquet files in a landing folder.

The stream applies the same four cleaning rules as the batch job. Rules 1-3
are row filters. For rule 4 (exact repeats collapse to one copy) each batch is
compared with the stored clean lines of the same load times. Lines may arrive
in any order and any time late: none is dropped for its age, and no state grows
with the history.

Every batch writes a folder of its own, named after its number. A batch that
is run again after a failure overwrites that folder, and a stopped job
restarted on the same folders resumes at the first uncommitted batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from basketlens.config import CleaningRules
from basketlens.operators.cleaning import CLEAN_COLUMNS, first_failed_rule
from basketlens.sources.tables import INVOICE_COLUMNS, INVOICE_LINES_SCHEMA


def raw_line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """Raw lines as a stream under the declared schema (files are read in arrival order)."""
    reader = spark.readStream.schema(INVOICE_LINES_SCHEMA).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing).select(*INVOICE_COLUMNS)


def clean_line_stream(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Lines of a raw line stream that pass the row rules; exact repeats are still in it."""
    return (raw.filter(first_failed_rule(rules).isNull())
            .withColumn("customer_id", F.col("customer_id").cast("bigint"))
            .withColumn("total_price", F.col("quantity") * F.col("price"))
            .select(*CLEAN_COLUMNS))


def _new_lines(batch: DataFrame, target: str, batch_id: int) -> DataFrame:
    """Distinct lines of ``batch`` that no earlier batch has stored."""
    lines = batch.distinct()
    if batch_id == 0:
        return lines
    stored = (batch.sparkSession.read.schema(StructType([*batch.schema.fields, StructField("batch", LongType())])).parquet(target)
              .filter(F.col("batch") < batch_id))
    span = batch.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    if span["lo"] is not None:
        # A repeat has the same load time, so only those load times are read back.
        stored = stored.filter(F.col("loaded_at").isNull()
                               | F.col("loaded_at").between(F.lit(span["lo"]), F.lit(span["hi"])))
    return lines.subtract(stored.select(*CLEAN_COLUMNS))


def run_clean_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                     files_per_batch: int | None = None,
                     rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Clean every line now in ``landing`` into the parquet table ``target``, then stop.

    Runs as an available-now trigger (all pending files, in batches of
    ``files_per_batch``); call again when new files land, or run the same
    query with a processing-time trigger to keep it going. Returns the table.
    """
    stream = clean_line_stream(raw_line_stream(spark, landing, files_per_batch), rules)

    def store(batch: DataFrame, batch_id: int) -> None:
        _new_lines(batch, target, batch_id).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    query = (stream.writeStream.foreachBatch(store)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(target).select(*CLEAN_COLUMNS)
