"""Spark session helpers.

The library never picks a machine-local folder on its own: lineage is cut
with ``DataFrame.checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_held: dict[tuple[int, str], list] = {}
_settings = threading.Lock()


def build_session(master: str | None = None, app_name: str = "basketlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the operators assume.

    UTC session time zone (timestamps are stored without a zone), adaptive
    query execution with partition coalescing and skew-join splitting, and
    Arrow for the few vectorised Python steps.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Folder for checkpoints, as named by the cluster.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the
    context) and registers it with the context. When neither is set, uses a
    ``_checkpoints`` folder under the session's warehouse folder, which is
    where the stage tables are stored too and so is shared by the cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


@contextmanager
def _held_setting(spark: SparkSession, name: str, value: str, default: str):
    """``name`` is ``value`` inside, for all threads that ask for it at the same time."""
    with _settings:
        # The last one to end restores the setting.
        held = _held.setdefault((id(spark), name), [0, spark.conf.get(name, default)])
        held[0] += 1
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings:
            held[0] -= 1
            if not held[0]:
                spark.conf.set(name, held[1])
                del _held[id(spark), name]


def partitions_unsorted(spark: SparkSession):
    """Tables written inside keep a file open per partition value.

    Otherwise every task first sorts all of its lines by partition, in memory.
    Only a task with more than 16 values sorts what is left.
    """
    return _held_setting(spark, OPEN_FILES, "16", "0")


def shuffles_dropped(spark: SparkSession):
    """Queries built and run inside leave no shuffle files behind.

    Once a result is written out, nothing reads the shuffles behind it again.
    Otherwise Spark keeps them until the JVM happens to collect their query,
    and a job of many steps holds the shuffles of all of them on disk.
    """
    return _held_setting(spark, DROP_SHUFFLES, "true", "false")


def cut_lineage(df):
    """Materialise ``df`` into the shared checkpoint folder and return it.

    Used inside iterative algorithms so plans stay short and a lost executor
    only recomputes from the last checkpoint.
    """
    checkpoint_dir(df.sparkSession)
    with shuffles_dropped(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


def stored(df):
    """Write ``df`` as Parquet into the shared checkpoint folder and return it read back.

    Later jobs read only the columns and rows they need, and Spark knows the
    table's real size. After a checkpoint it goes on estimating from the old plan,
    and over dozens of joins in a loop those estimates grow without bound.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/stored-{uuid.uuid4().hex}"
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
