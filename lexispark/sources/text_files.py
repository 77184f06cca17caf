"""Raw text files as book lines: one row per line with its file and 1-based line number.

Spark reads a large text file as several splits, in parallel, and keeps the
order of lines inside each split.  A line's number is therefore its split's
offset (the lines of earlier splits of the same file) plus its place inside
the split.  The place comes from ``monotonically_increasing_id``, which
counts rows in scan order within a task; the offsets come from a small table
of per-split line counts.  No file is ever read whole by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str, id_pattern: str = r"(\d+)[^/]*$") -> DataFrame:
    """``(file, book_id, line_no, text)`` for every line of the text files under ``path``.

    ``book_id`` is the first capture group of ``id_pattern`` in the file path,
    as a long (NULL when it does not match); ``line_no`` counts the file's
    lines from 1, empty lines included.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("__row"),
        F.col("value").alias("text"),
    )
    splits = raw.groupBy("file", "split").agg(F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__first"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file", "split", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    numbered = raw.join(offsets, ["file", "split"]).select(
        "file",
        F.regexp_extract("file", id_pattern, 1).try_cast("long").alias("book_id"),
        (F.col("__offset") + F.col("__row") - F.col("__first") + 1).alias("line_no"),
        "text",
    )
    return numbered
