"""Analyses of dated speeches given as document-term counts (``speech_terms``).

Rows are ``(document, term, count)``; the same cell can arrive again as
another row, whose count adds to the first.  Terms match exactly and
case-sensitively.  Document names start with their year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.operators import frequency as fq
from lexispark.operators import matrix as mx
from lexispark.operators.trends import first_number, period_shares, smooth_series
from lexispark.session import new_output_dir
from lexispark.sources.tables import read_table


def speech_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "speech_terms", ["document", "term", "count"])


def speech_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(document, term, n)``: repeated cells added, sums of 0 or less dropped."""
    return mx.summed_cells(speech_counts(spark, data_dir))


def speech_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf, idf and tf-idf of every term of every speech."""
    weighted = fq.tf_idf(speech_cells(spark, data_dir), ["document"], "term")
    return weighted.select("document", "term", "n", "tf", "idf", "tf_idf")


def top_terms(counts: DataFrame, k: int) -> list[str]:
    """The k terms with the largest summed count (ties by term): a bounded top-k brought to the driver."""
    top = counts.groupBy("term").agg(F.sum("count").alias("total")).orderBy(F.col("total").desc(), F.col("term").asc()).limit(k)
    return [r["term"] for r in top.collect()]


def speech_term_trends(spark: SparkSession, data_dir: str, terms: Sequence[str] | None = None, k: int = 6) -> DataFrame:
    """Yearly share of chosen terms (default: the k commonest), zero-filled over every year present."""
    counts = speech_counts(spark, data_dir)
    chosen = list(terms) if terms is not None else top_terms(counts, k)
    dated = counts.select(first_number("document").alias("year"), "term", "count").filter(F.col("year").isNotNull())
    out = period_shares(dated, "year", "term", "count", chosen)
    return out.select(
        F.col("year").cast("int").alias("year"),
        "term",
        F.col("count").cast("double").alias("count"),
        F.col("period_total").cast("double").alias("year_total"),
        "share",
    )


def term_trend_smoothing(spark: SparkSession, data_dir: str, span: float = 0.75) -> DataFrame:
    """Each chosen term's yearly share smoothed by a local quadratic fit of the given span."""
    trends = speech_term_trends(spark, data_dir).select("year", "term", "share")
    return smooth_series(trends, "term", "year", "share", "fitted", span).select("year", "term", "share", "fitted")


def speech_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the sparse document-term matrix and its vocabulary; return both as stored."""
    out_dir = out_dir or new_output_dir(spark, "document_term_matrix")
    cells = speech_cells(spark, data_dir)
    vocab = mx.vocabulary(cells)
    vocab.write.mode("overwrite").parquet(f"{out_dir}/vocabulary")
    stored_vocab = spark.read.parquet(f"{out_dir}/vocabulary")
    matrix = mx.to_matrix(cells, stored_vocab, mx.document_index(cells))
    matrix.write.mode("overwrite").parquet(f"{out_dir}/matrix")
    return spark.read.parquet(f"{out_dir}/matrix"), stored_vocab


def document_term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sparse row per document: term indexes ascending and their summed counts."""
    matrix, _ = speech_matrix(spark, data_dir)
    return matrix.select("document", "doc_index", "size", "indices", "values")


def matrix_to_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored matrix turned back into one row per non-zero cell."""
    matrix, vocab = speech_matrix(spark, data_dir)
    return mx.matrix_to_cells(matrix, vocab).select("document", "term", "count")


def matrix_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix's terms with their column index and document count."""
    return mx.vocabulary(speech_cells(spark, data_dir)).select("term", "index", "documents")


def matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, terms, non-zero cells and sparsity of the speech matrix."""
    return mx.matrix_summary(speech_cells(spark, data_dir))
