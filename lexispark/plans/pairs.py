"""Word co-occurrence in 10-line sections of one book, and the graphs built on it.

Lines of the book are numbered 1.. by line_no; ``section = floor(linenumber /
10)`` and section 0 (lines 1-9) is dropped.  Stop words are removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.operators import pairs as pr
from lexispark.operators.frequency import top_k_per_group
from lexispark.operators.graph import connected_components, write_graph
from lexispark.operators.positions import DEFAULT_ROWS_PER_BLOCK, number_rows, sections
from lexispark.operators.stopwords import remove_stop_words
from lexispark.operators.tokens import words
from lexispark.session import materialize, new_output_dir
from lexispark.sources.tables import book_lines, stop_words


def section_tokens(spark: SparkSession, data_dir: str, book_id: int = 7, size: int = 10, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``(section, word)`` for every non-stop word of one book, section 0 dropped."""
    lines = book_lines(spark, data_dir, distinct=False).filter(F.col("book_id") == F.lit(book_id))
    numbered = sections(number_rows(lines, ["book_id"], "line_no", rows_per_block=rows_per_block, copies=True), size, drop_first=True)
    toks = words(numbered.select("section", "text"), "text")
    return materialize(remove_stop_words(toks, stop_words(spark, data_dir)))


def _kept_words(toks: DataFrame, min_n: int) -> DataFrame:
    return toks.groupBy(F.col("word").alias("item")).agg(F.count(F.lit(1)).alias("occurrences")).filter(
        F.col("occurrences") >= F.lit(min_n)
    )


def section_pair_counts(spark: SparkSession, data_dir: str, book_id: int = 7) -> DataFrame:
    """Sections of one book holding both words, for every ordered pair of words that meet."""
    return pr.pair_counts(pr.presence(section_tokens(spark, data_dir, book_id))).select("item1", "item2", "n")


def section_pair_correlation(spark: SparkSession, data_dir: str, book_id: int = 7, min_n: int = 20) -> DataFrame:
    """Phi correlation of section presence for every ordered pair of words with at least ``min_n`` occurrences."""
    toks = section_tokens(spark, data_dir, book_id)
    return pr.pair_correlation(pr.presence(toks), _kept_words(toks, min_n)).select("item1", "item2", "correlation")


def top_word_associations(
    spark: SparkSession, data_dir: str, items: Sequence[str] | None = None, book_id: int = 7, min_n: int = 20, k: int = 6
) -> DataFrame:
    """The k most correlated partners of chosen words, ties kept.

    By default the chosen words are the 4 kept words with most occurrences.
    Only pairs whose first word is chosen are formed.
    """
    toks = section_tokens(spark, data_dir, book_id)
    kept = _kept_words(toks, min_n)
    if items is None:
        chosen = kept.orderBy(F.col("occurrences").desc(), F.col("item").asc()).limit(4).select("item")
    else:
        chosen = spark.createDataFrame([(w,) for w in items], "item string")
    corr = pr.pair_correlation(pr.presence(toks), kept, items1=chosen).filter(F.col("correlation").isNotNull())
    return top_k_per_group(corr, ["item1"], "correlation", k).select("item1", "item2", "correlation")


def _correlation_edges(spark: SparkSession, data_dir: str, book_id: int, min_n: int, above: float) -> DataFrame:
    toks = section_tokens(spark, data_dir, book_id)
    corr = pr.pair_correlation(pr.presence(toks), _kept_words(toks, min_n), only_meeting=above >= 0)
    return corr.filter(F.col("correlation") > F.lit(above)).select("item1", "item2", "correlation")


def correlation_graph(
    spark: SparkSession, data_dir: str, above: float = 0.15, book_id: int = 7, min_n: int = 20, out_dir: str | None = None
) -> DataFrame:
    """Edges between words whose section-presence correlation exceeds ``above``; writes edges and vertices."""
    edges = _correlation_edges(spark, data_dir, book_id, min_n, above)
    return write_graph(edges, "item1", "item2", out_dir or new_output_dir(spark, "correlation_graph"))


def word_clusters(spark: SparkSession, data_dir: str, above: float = 0.15, book_id: int = 7, min_n: int = 20) -> DataFrame:
    """Connected components of the correlation graph, each labelled by its smallest word."""
    edges = _correlation_edges(spark, data_dir, book_id, min_n, above)
    return connected_components(edges, "item1", "item2")
