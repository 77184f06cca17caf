"""N-gram analyses of books and earnings calls, and the bigram networks built from them.

Stop words are removed after n-grams are formed: an n-gram holding a stop
word is dropped whole, so removing a word never joins its neighbours into a
new pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.functions.text import iso_date
from lexispark.operators import frequency as fq
from lexispark.operators.graph import write_graph
from lexispark.operators.stopwords import remove_stop_words
from lexispark.operators.tokens import ngrams, words
from lexispark.session import new_output_dir
from lexispark.sources.tables import book_lines, read_table, spread, stop_words


def book_ngrams(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """``(book_id, word1..wordN)`` of every distinct line, n-grams holding a stop word removed."""
    cols = [f"word{i + 1}" for i in range(n)]
    grams = ngrams(book_lines(spark, data_dir, ["book_id", "line_no", "text"]), "text", n).drop("line_no")
    return remove_stop_words(grams, stop_words(spark, data_dir), cols)


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each non-stop-word bigram over all books."""
    return fq.term_counts(book_ngrams(spark, data_dir, 2).select("word1", "word2"), ["word1"], "word2").select("word1", "word2", "n")


def trigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each non-stop-word trigram over all books."""
    grams = book_ngrams(spark, data_dir, 3)
    return grams.groupBy("word1", "word2", "word3").agg(F.count(F.lit(1)).alias("n"))


def word_neighbours(spark: SparkSession, data_dir: str, word: str | None = None, side: str = "before") -> DataFrame:
    """Per book, the words right before (or after) a chosen word in non-stop-word bigrams.

    The default word is the commonest second word of all kept bigrams (ties
    by word), found by a distributed top-1 and used as a scalar.
    """
    grams = book_ngrams(spark, data_dir, 2)
    if word is None:
        target = (
            grams.groupBy("word2").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("word2").asc()).limit(1).select("word2").scalar()
        )
    else:
        target = F.lit(word)
    if side == "before":
        hits = grams.filter(F.col("word2") == target).select("book_id", F.col("word1").alias("neighbour"))
    elif side == "after":
        hits = grams.filter(F.col("word1") == target).select("book_id", F.col("word2").alias("neighbour"))
    else:
        raise ValueError("side must be 'before' or 'after'")
    return hits.groupBy("book_id", "neighbour").agg(F.count(F.lit(1)).alias("n"))


def bigram_tf_idf(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Top k non-stop-word bigrams per book by tf-idf (books as documents), ties kept."""
    grams = book_ngrams(spark, data_dir, 2).select("book_id", F.concat_ws(" ", "word1", "word2").alias("bigram"))
    weighted = fq.tf_idf(fq.term_counts(grams, ["book_id"], "bigram"), ["book_id"], "bigram")
    return fq.top_k_per_group(weighted, ["book_id"], "tf_idf", k).select("book_id", "bigram", "n", "tf", "idf", "tf_idf")


def book_bigram_graph(
    spark: SparkSession, data_dir: str, above: int = 20, out_dir: str | None = None, drop_digits: bool = False
) -> DataFrame:
    """Directed graph of bigrams seen more than ``above`` times; writes edges and vertices, returns edges.

    With ``drop_digits``, bigrams holding a word with a digit are left out.
    """
    edges = bigram_counts(spark, data_dir).filter(F.col("n") > F.lit(above))
    if drop_digits:
        edges = edges.filter(~F.col("word1").rlike(r"\d") & ~F.col("word2").rlike(r"\d"))
    return write_graph(edges, "word1", "word2", out_dir or new_output_dir(spark, "book_bigram_graph"))


def frequent_bigrams_approx(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    """Heavy-hitter bigrams: those making up at least ``support`` of all kept bigram occurrences.

    Counts are exact (a partial aggregate per task, then one shuffle of the
    per-task distinct bigrams), which is within any stated error; the cut is
    applied against the total as a scalar.
    """
    counts = bigram_counts(spark, data_dir)
    total = counts.select(F.sum("n")).scalar()
    return counts.filter(F.col("n") >= total * F.lit(support)).select("word1", "word2", "n")


def selected_calls(
    spark: SparkSession,
    data_dir: str,
    date_range: tuple[str, str] = ("2019-03-01", "2021-04-01"),
    word_range: tuple[int, int] = (25, 5400),
    columns: tuple[str, ...] = ("call_id", "call_date", "speaker", "company", "wc", "aggregated_text"),
) -> DataFrame:
    """Calls whose ISO date and word count (``wc``) lie in the inclusive windows."""
    calls = read_table(spark, data_dir, "call_transcripts", list(columns))
    day = iso_date("call_date")
    lo, hi = date_range
    return calls.filter(
        day.between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
        & F.col("wc").between(F.lit(word_range[0]), F.lit(word_range[1]))
    )


def call_bigram_network(
    spark: SparkSession,
    data_dir: str,
    threshold: int = 400,
    date_range: tuple[str, str] = ("2019-03-01", "2021-04-01"),
    word_range: tuple[int, int] = (25, 5400),
    out_dir: str | None = None,
    drop_digits: bool = False,
) -> DataFrame:
    """Directed network of frequent non-stop-word bigrams of calls in a date and length window.

    With ``drop_digits``, bigrams holding a word with a digit (figures,
    years, quarter labels) are dropped too.  Writes the edge and vertex
    tables; returns the edges.
    """
    calls = spread(selected_calls(spark, data_dir, date_range, word_range, ("call_id", "call_date", "wc", "aggregated_text")))
    grams = ngrams(calls.select("aggregated_text"), "aggregated_text", 2)
    if drop_digits:
        grams = grams.filter(~F.col("word1").rlike(r"\d") & ~F.col("word2").rlike(r"\d"))
    kept = remove_stop_words(grams, stop_words(spark, data_dir), ["word1", "word2"])
    edges = kept.groupBy("word1", "word2").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > F.lit(threshold))
    return write_graph(edges, "word1", "word2", out_dir or new_output_dir(spark, "call_bigram_network"))


def call_content_words(spark: SparkSession, data_dir: str, above: int = 1000) -> DataFrame:
    """Non-stop words of all calls used more than ``above`` times."""
    calls = spread(read_table(spark, data_dir, "call_transcripts", ["aggregated_text"]))
    kept = remove_stop_words(words(calls, "aggregated_text"), stop_words(spark, data_dir))
    return fq.term_counts(kept, [], above=above).select("word", "n")


def call_trigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each non-stop-word trigram over all earnings calls."""
    calls = spread(read_table(spark, data_dir, "call_transcripts", ["aggregated_text"]))
    grams = remove_stop_words(ngrams(calls, "aggregated_text", 3), stop_words(spark, data_dir), ["word1", "word2", "word3"])
    return grams.groupBy("word1", "word2", "word3").agg(F.count(F.lit(1)).alias("n"))
