"""Readers for the raw tables, lexicons and stop lists.

Each reader prunes to the columns an analysis needs, so the Parquet scan reads
only those, and takes care of the documented dirt (re-ingested copies) once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lexicons and stop lists are small, fixed tables; a broadcast of them is
# checked against this many rows before it is hinted.
SMALL_TABLE_ROWS = 2_000_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one Parquet table of a data folder, keeping only ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a narrow input over the cluster before heavy per-row work.

    A table stored as one large row group is read by one task; tokenizing it
    there would leave every other core idle.  Inputs that already have enough
    partitions are returned untouched, so large scans never pay an extra
    shuffle.
    """
    spark = df.sparkSession
    target = min_partitions or max(spark.sparkContext.defaultParallelism, 2) * 2
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def bounded_broadcast(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` only after checking that it is small.

    Beyond ``max_rows`` the frame is returned without a hint and Spark plans a
    shuffle join (or broadcasts at run time if adaptive execution finds it
    small after all).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def book_lines(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("book_id", "line_no", "text"),
    distinct: bool = True,
) -> DataFrame:
    """Book lines; with ``distinct`` (the default) re-ingested copies count once.

    Rows equal in book_id and line_no are copies of each other, so a plain
    ``distinct`` over the selected columns removes them.  It is a hash
    aggregate with a map-side partial step (no sort), and the explicit
    not-NULL filter on the keys (which never are NULL) keeps every use of the
    table in one plan identical.  Analyses that remove copies themselves
    more cheaply (see ``number_rows``) ask for ``distinct=False``.
    """
    df = read_table(spark, data_dir, "book_lines", columns)
    keys = F.col("book_id").isNotNull() & F.col("line_no").isNotNull()
    df = df.filter(keys)
    return df.distinct() if distinct else df


def book_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_catalog", ["book_id", "title", "author", "language", "release_year"])


def lexicon(spark: SparkSession, data_dir: str, name: str, labels: Sequence[str] | None = None) -> DataFrame:
    """One lexicon of ``lexicon_words`` as distinct rows.

    ``scored`` gives ``(word, value)``; ``binary`` and ``emotions`` give
    ``(word, sentiment)``, optionally restricted to ``labels``.
    """
    df = read_table(spark, data_dir, "lexicon_words", ["word", "lexicon", "sentiment", "value"]).filter(
        F.col("lexicon") == name
    )
    if name == "scored":
        df = df.select("word", F.col("value").cast("int").alias("value"))
    else:
        df = df.select("word", "sentiment")
        if labels is not None:
            df = df.filter(F.col("sentiment").isin(list(labels)))
    return df.distinct()


def stop_words(spark: SparkSession, data_dir: str, lists: Sequence[str] | None = None) -> DataFrame:
    """Distinct stop words of ``stop_lists``, from every list or the named ones."""
    df = read_table(spark, data_dir, "stop_lists", ["word", "lexicon"])
    if lists is not None:
        df = df.filter(F.col("lexicon").isin(list(lists)))
    return df.select("word").distinct()


def extend_stop_words(stop: DataFrame, words: Sequence[str]) -> DataFrame:
    """Add caller-chosen words to a stop list (kept distinct)."""
    spark = stop.sparkSession
    extra = spark.createDataFrame([(w,) for w in words], "word string")
    return stop.select("word").unionByName(extra).distinct()


def default_stop_words(spark: SparkSession, language: str = "english") -> DataFrame:
    """Spark ML's built-in stop list for ``language``, for corpora that bring no stop list of their own."""
    from pyspark.ml.feature import StopWordsRemover

    return spark.createDataFrame([(w,) for w in StopWordsRemover.loadDefaultStopWords(language)], "word string")
