"""A keyed table fed by batches, where the newest row of a key wins.

A merge writes its batches' rows once and makes them part of the table by one
commit marker, which is created at once or not at all: no batch is ever seen in
part.  The table is the newest row per key over all committed merges, so a
merge writes its own rows only, and merging a batch again, or late, changes
nothing.  ``compact`` writes the current table anew; later reads start there.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lexispark.operators.cleaning import latest_per_key


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, jvm = _fs(spark, folder)
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def commits(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of the committed merges in their order, from the latest compacted table on."""
    found = [name.split("@")[1:] for name in _names(spark, f"{table_dir}/commits")]
    start = max((k for k, (_, kind) in enumerate(found) if kind == "table"), default=0)
    return [f"{table_dir}/runs/{run}" for run, _ in found[start:]]


def _write(spark: SparkSession, table_dir: str, rows: DataFrame, kind: str) -> None:
    """Write ``rows`` and create their marker, numbered after those that are there."""
    run = uuid.uuid4().hex
    rows.write.parquet(f"{table_dir}/runs/{run}")
    fs, jvm = _fs(spark, table_dir)
    number = len(_names(spark, f"{table_dir}/commits"))
    fs.createNewFile(jvm.org.apache.hadoop.fs.Path(f"{table_dir}/commits/{number:010d}@{run}@{kind}"))


def merge_batches(spark: SparkSession, table_dir: str, rows: DataFrame) -> None:
    """Merge ``rows``, one batch or several; which came first does not matter."""
    _write(spark, table_dir, rows, "batches")


def read_latest(spark: SparkSession, table_dir: str, key: Sequence[str], order: str) -> DataFrame:
    """The table as it stands: per key the row with the greatest ``order`` of all committed batches.

    Rows equal in key and order must be copies of each other.
    """
    return latest_per_key(spark.read.parquet(*commits(spark, table_dir)), list(key), order)


def compact(spark: SparkSession, table_dir: str, key: Sequence[str], order: str) -> None:
    """Write the current table as one batch; later reads start from it."""
    _write(spark, table_dir, read_latest(spark, table_dir, key, order), "table")
