"""A per-customer feature table kept current as lines arrive, by stream or by load.

The stored state is the per-customer aggregate (first and last sale,
distinct invoices, revenue, distinct products), bucketed by a hash of the
customer key. Recency is not stored: it depends on the snapshot time (the
latest sale seen plus a day), which moves with every load, so it is
computed when the table is read. That makes "restate every row's recency"
free and lets a merge rewrite only the buckets its lines touch.

Each merge
  1. stores the incoming clean lines under ``lines/bucket=B/load=L``,
     replacing that load's earlier copy if it is re-run (idempotent);
  2. recomputes the aggregates of every customer in the touched buckets
     from all stored lines of those buckets (partition pruning reads only
     them), collapsing exact repeats across loads, and
  3. replaces just those bucket partitions of the state table.
Step 2 reads whole buckets, so a load touching a few customers costs a few
buckets, and one touching all of them costs one batch recompute.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from basketlens.operators.cleaning import CLEAN_COLUMNS
from basketlens.operators.features import customer_aggregates, features_from_aggregates
from basketlens.functions.stats import with_row
from basketlens.sources.tables import INVOICE_COLUMNS

STATE_COLUMNS = ("customer_id", "first_ts", "last_ts", "n_invoices", "monetary", "n_products")


@dataclass(frozen=True)
class FeatureState:
    spark: SparkSession
    root: str
    buckets: int = 64

    @property
    def lines_path(self) -> str:
        return f"{self.root.rstrip('/')}/lines"

    @property
    def state_path(self) -> str:
        return f"{self.root.rstrip('/')}/state"

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("customer_id"), F.lit(self.buckets)).cast("int")

    @staticmethod
    def _replace(df: DataFrame, path: str, partition_by: list[str]) -> None:
        """Replace only the partitions present in ``df`` (the write option, not the session
        setting, so it also holds inside ``foreachBatch``, which runs on a cloned session)."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(path))

    def merge(self, clean: DataFrame, load: str) -> None:
        """Merge the clean lines of one load (a batch id or load name) into the state."""
        tagged = clean.select(*CLEAN_COLUMNS).withColumn("bucket", self._bucket()) \
            .withColumn("load", F.lit(str(load)))
        # The lines are evaluated once, by this write.
        self._replace(tagged, self.lines_path, ["bucket", "load"])
        try:
            stored = self.spark.read.parquet(self.lines_path)
        except AnalysisException:  # nothing stored yet: every batch so far was empty
            return
        touched = stored.filter(F.col("load") == str(load)).select("bucket").distinct()
        # At most ``buckets`` values; the list drives partition pruning of the recompute.
        hit = [r["bucket"] for r in touched.collect()]
        if not hit:
            return
        lines = stored.filter(F.col("bucket").isin(hit)).dropDuplicates(list(INVOICE_COLUMNS))
        agg = customer_aggregates(lines, by=("bucket",)).select("bucket", *STATE_COLUMNS)
        self._replace(agg, self.state_path, ["bucket"])

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` hook: a replayed batch id rewrites the same partitions."""
        self.merge(batch, f"b{batch_id:012d}")

    def features(self) -> DataFrame:
        """The seven customer features over every line merged so far."""
        state = self.spark.read.parquet(self.state_path).select(*STATE_COLUMNS)
        snap = state.agg((F.max("last_ts") + F.make_dt_interval(F.lit(1))).alias("snapshot_ts"))
        return features_from_aggregates(with_row(state, snap))


def run_feature_stream(spark: SparkSession, clean: DataFrame, state: FeatureState,
                       checkpoint: str, on_batch=None) -> DataFrame:
    """Merge every pending batch of the clean-line stream ``clean`` into ``state``, then stop.

    ``on_batch(state)`` runs after each merged batch (e.g. to rebuild a plan
    from the current features). Returns the current feature table.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        state.merge_batch(batch, batch_id)
        if on_batch is not None:
            on_batch(state)

    query = (clean.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return state.features()
