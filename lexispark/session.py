"""Session settings and shared folders.

Jobs that cut lineage or write result tables need a folder every executor can
reach.  That folder comes from the session: ``spark.checkpoint.dir`` when the
cluster names one, otherwise a folder under the SQL warehouse.  Nothing here
uses a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_FALLBACK_SUBDIR = "lexispark-work"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(master: str = "local[*]", app_name: str = "lexispark", **conf: str) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins at run time (broadcasting a side that
    turns out small, splitting skewed partitions) and merges small shuffle
    partitions; the session time zone is UTC so dates cut from timestamps do
    not depend on the machine.  Streaming state lives in RocksDB, off the JVM
    heap, since the review stream keeps one entry per review.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir``.  Where it is unset, a folder under the SQL
    warehouse is used and registered as the checkpoint folder, so that
    ``DataFrame.checkpoint`` works too.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext._jsc.sc().conf().get("spark.checkpoint.dir", "") or None
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = warehouse.rstrip("/") + "/" + _FALLBACK_SUBDIR
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base.rstrip("/") + "/checkpoints")
    return base.rstrip("/")


def bound_text_batches(spark: SparkSession) -> None:
    """Let texts reach Python in batches of about 8 MB, unless the session names a size.

    Spark's own limit is a number of rows, whatever their length.  A batch is
    held several times over, by the executor and by its Python worker, so
    long texts would take hundreds of megabytes a task.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "8m")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output tables, under the shared folder."""
    return f"{shared_dir(spark)}/tables/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared folder and continue from the stored copy.

    Used where one costly intermediate (a token count table, say) feeds
    several branches of a plan: Spark would otherwise tokenize the text once
    per branch.  The stored copy also cuts the lineage, so a lost executor
    never reaches back to the raw text.  Checkpoint files are removed when
    the frame is garbage-collected (``cleanCheckpoints``).
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
