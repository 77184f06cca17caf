"""Analyses of books stored one line per row (``book_lines``, ``book_catalog``).

Every analysis starts from the distinct lines of ``book_lines`` (re-ingested
copies count once).  Words are the maximal matches of the word pattern in the
lower-cased line; lines never join, so words and n-grams stay within a line.
Only the context that a concordance shows runs on from line to line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.functions.patterns import BLANK, CHAPTER, CHAPTER_SPLIT, EMPHASIS
from lexispark.functions.text import remove_marks, word_count
from lexispark.operators import frequency as fq
from lexispark.operators.concordance import concordance
from lexispark.operators.positions import DEFAULT_ROWS_PER_BLOCK, number_rows
from lexispark.operators.stopwords import remove_stop_words
from lexispark.operators.tokens import character_counts, ngrams, segment_counts, sentences, words
from lexispark.session import new_output_dir
from lexispark.sources.tables import book_catalog, book_lines, bounded_broadcast, extend_stop_words, stop_words


def numbered_lines(lines: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, chapter_pattern: str = CHAPTER) -> DataFrame:
    """Distinct lines with ``linenumber`` (1-based position in the book by line_no) and ``chapter``.

    ``lines`` may still hold re-ingested copies; each line is kept once.
    ``chapter`` counts the book's lines up to and including this one that
    start with a chapter heading; lines before the first heading are chapter 0.
    """
    heading = F.coalesce(F.col("text").rlike(chapter_pattern), F.lit(False))
    return number_rows(
        lines, ["book_id"], "line_no", out="linenumber", flag=heading, flag_out="chapter", rows_per_block=rows_per_block,
        copies=True,
    )


def book_line_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
    rows_per_file: int = 2_000_000,
) -> DataFrame:
    """Load raw lines with their catalogue entry and number lines and chapters.

    Writes two tables under ``out_dir`` (a fresh folder in the shared folder
    by default): ``lines``, partitioned by book, and ``orphan_lines``, the
    lines whose book has no catalogue row.  Returns the numbered line table
    as read back from storage.
    """
    out_dir = out_dir or new_output_dir(spark, "book_line_ingest")
    lines = book_lines(spark, data_dir, distinct=False)
    catalog = bounded_broadcast(book_catalog(spark, data_dir).select("book_id", "title", "author", "language"))
    known = lines.join(catalog, "book_id", "inner")
    orphans = lines.join(catalog.select("book_id"), "book_id", "left_anti").distinct()
    orphans.write.mode("overwrite").parquet(f"{out_dir}/orphan_lines")
    numbered = numbered_lines(known, rows_per_block).select(
        "book_id", "line_no", "linenumber", "chapter", "title", "author", "language", "text"
    )
    # One shuffle groups each book's lines into chunks of neighbouring lines, so every task writes a
    # few large files; a book's chunks spread over tasks, so a large book is written in parallel.
    chunk = F.floor(F.col("linenumber") / F.lit(int(rows_per_file))).cast("long")
    (
        numbered.repartition(F.col("book_id"), chunk)
        .sortWithinPartitions("book_id", "linenumber")
        .write.mode("overwrite")
        .partitionBy("book_id")
        .parquet(f"{out_dir}/lines")
    )
    stored = spark.read.parquet(f"{out_dir}/lines")
    return stored.select(
        F.col("book_id").cast("long").alias("book_id"),
        "line_no", "linenumber", "chapter", "title", "author", "language", "text",
    )


def book_words(spark: SparkSession, data_dir: str, pos: str | None = None) -> DataFrame:
    """``(book_id, line_no, word)`` for every word of every distinct line."""
    return words(book_lines(spark, data_dir), "text", "word", pos=pos)


def book_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per book with the book's total and ``tf = n / total``."""
    counts = fq.term_counts(book_words(spark, data_dir), ["book_id"])
    return fq.term_frequency(counts, ["book_id"]).select("book_id", "word", "n", "total", "tf")


def book_distinctive_terms(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Top k words per book by tf-idf (books as documents, stop words kept), ties kept."""
    counts = fq.term_counts(book_words(spark, data_dir), ["book_id"])
    weighted = fq.tf_idf(counts, ["book_id"], "word")
    return fq.top_k_per_group(weighted, ["book_id"], "tf_idf", k).select("book_id", "word", "n", "tf", "idf", "tf_idf")


def book_word_ranks(spark: SparkSession, data_dir: str, top: int | None = None) -> DataFrame:
    """Every word of each book, or its ``top`` words, ranked by count (ties by word), with its term frequency."""
    counts = fq.term_frequency(fq.term_counts(book_words(spark, data_dir), ["book_id"]), ["book_id"])
    return fq.word_ranks(counts, ["book_id"], top=top).select("book_id", "word", "rank", "n", "tf")


def zipf_fit(spark: SparkSession, data_dir: str, lo: int = 10, hi: int = 500) -> DataFrame:
    """One power law of tf on rank, pooled over all books, fitted on ranks strictly between lo and hi."""
    return fq.zipf_fit(book_word_ranks(spark, data_dir, top=hi - 1), lo, hi)


def book_vocabulary_estimate(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct words per book, estimated with HyperLogLog++ sketches.

    Sketches merge map-side, so a book's vocabulary is never gathered in one
    place.  With ``rsd = 0.01`` a 5% error is five standard errors away.  A
    sketch ignores repeats, so re-ingested copies of a line need not be
    removed first, and the text is never shuffled.
    """
    raw = book_lines(spark, data_dir, distinct=False)
    return (
        words(raw, "text")
        .groupBy("book_id")
        .agg(F.approx_count_distinct("word", rsd).cast("long").alias("distinct_words"))
    )


def line_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word of each distinct line, with its 1-based position in the line."""
    out = book_words(spark, data_dir, pos="word_pos")
    return out.select("book_id", "line_no", F.col("word_pos").cast("int").alias("word_pos"), "word")


def line_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping two-word sequences of each distinct line, never crossing lines."""
    grams = ngrams(book_lines(spark, data_dir), "text", 2, joined="bigram", pos="pos")
    return grams.select("book_id", "line_no", F.col("pos").cast("int").alias("pos"), "bigram")


def line_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased sentences of each distinct line, punctuation kept."""
    return sentences(book_lines(spark, data_dir), "text").select("book_id", "line_no", "sentence_pos", "sentence")


def chapters_per_book(spark: SparkSession, data_dir: str, pattern: str = CHAPTER_SPLIT) -> DataFrame:
    """Chapter segments of each book's full text, split on case-sensitive headings."""
    return segment_counts(book_lines(spark, data_dir), ["book_id"], "line_no", pattern, out="chapters")


def book_paragraphs(spark: SparkSession, data_dir: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Paragraphs: maximal runs of non-blank lines, numbered per book.

    All lines of one paragraph have seen the same number of blank lines
    before them, and two paragraphs never have, so that running count is the
    paragraph key; no line has to look at its neighbour.
    """
    lines = book_lines(spark, data_dir, distinct=False)
    blank = F.col("text").isNull() | F.col("text").rlike(BLANK)
    counted = number_rows(
        lines, ["book_id"], "line_no", out="linenumber", flag=blank, flag_out="blanks_before", rows_per_block=rows_per_block, copies=True
    )
    runs = (
        counted.filter(~blank)
        .groupBy("book_id", "blanks_before")
        .agg(
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(word_count("text")).alias("n_words"),
        )
    )
    numbered = number_rows(runs, ["book_id"], "blanks_before", out="paragraph", rows_per_block=rows_per_block)
    return numbered.select("book_id", "paragraph", "first_line", "last_line", "n_lines", F.col("n_words").cast("long").alias("n_words"))


def emphasis_line_search(spark: SparkSession, data_dir: str, pattern: str = EMPHASIS) -> DataFrame:
    """Distinct raw lines whose text matches ``pattern`` (case-sensitive, as stored)."""
    lines = book_lines(spark, data_dir)
    return lines.filter(F.col("text").rlike(pattern)).select("book_id", "line_no", "text")


def word_cloud_weights(
    spark: SparkSession, data_dir: str, max_words: int = 100, extra_stop_words: tuple[str, ...] = ()
) -> DataFrame:
    """The commonest non-stop words over all books and their size relative to the commonest.

    ``extra_stop_words`` adds the caller's own words (such as a form of
    address that dominates a novel) to the stop lists for this cloud.
    """
    stop = stop_words(spark, data_dir)
    if extra_stop_words:
        stop = extend_stop_words(stop, extra_stop_words)
    kept = remove_stop_words(book_words(spark, data_dir), stop)
    counts = fq.term_counts(kept, [])
    return fq.cloud_weights(counts, "word", "n", max_words)


def book_terms_custom_stops(
    spark: SparkSession, data_dir: str, extra_stop_words: tuple[str, ...] | None = None, k: int = 15
) -> DataFrame:
    """Top k words per book by tf-idf after removing a caller's own stop words, emphasis marks stripped.

    By default these are the data folder's ``domain`` list.  Only they are
    removed (the general stop lists are not), so
    the totals and document counts of tf-idf exclude exactly those words.
    Underscores are deleted from each word after scoring, so ``_any_`` is
    shown as ``any``; scores are not merged, so a word can appear twice in a
    book's list, once as written and once stripped.
    """
    if extra_stop_words is None:
        stop = stop_words(spark, data_dir, ["domain"])
    else:
        stop = spark.createDataFrame([(w,) for w in extra_stop_words], "word string")
    kept = remove_stop_words(book_words(spark, data_dir), stop)
    weighted = fq.tf_idf(fq.term_counts(kept, ["book_id"]), ["book_id"], "word")
    top = fq.top_k_per_group(weighted, ["book_id"], "tf_idf", k)
    return top.select("book_id", remove_marks("word").alias("word"), F.col("word").alias("token"), "n", "tf_idf")


def book_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every character of each book with its code point, its occurrences and the lines that hold it.

    Shows encoding faults and stray symbols before texts are split into words.
    Occurrences are added up per line, then per task, before anything moves.
    """
    counts = character_counts(book_lines(spark, data_dir).select("book_id", "text"))
    found = counts.groupBy("book_id", "character").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_lines"))
    return found.select("book_id", "character", F.ascii("character").alias("code_point"), "n", "n_lines")


def book_concordance(
    spark: SparkSession, data_dir: str, wanted: Sequence[str] = ("not", "no", "never", "without"), width: int = 5
) -> DataFrame:
    """Every use of chosen words in all books, with the words around it across line ends."""
    return concordance(book_lines(spark, data_dir, distinct=False), "book_id", "line_no", "text", wanted, width)
