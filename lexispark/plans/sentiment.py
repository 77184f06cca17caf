"""Lexicon sentiment of books, speeches and earnings calls.

Lexicons come from ``lexicon_words``: ``scored`` (value -5..5), ``binary``
(positive/negative) and ``emotions`` (polarities plus eight emotions).  Stop
words are kept unless an analysis says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.functions.text import iso_date, word_array
from lexispark.operators import frequency as fq
from lexispark.operators import sentiment as st
from lexispark.operators.positions import DEFAULT_ROWS_PER_BLOCK
from lexispark.operators.stopwords import remove_stop_words
from lexispark.operators.tokens import ngrams, words
from lexispark.plans.books import book_words, numbered_lines
from lexispark.sources.tables import book_lines, bounded_broadcast, extend_stop_words, lexicon, read_table, spread, stop_words

NEGATORS = ("not", "no", "never", "without")


def _section_words(spark: SparkSession, data_dir: str, size: int, rows_per_block: int) -> DataFrame:
    """``(book_id, section, word)`` with ``section = floor(linenumber / size)``."""
    lines = numbered_lines(book_lines(spark, data_dir, distinct=False), rows_per_block)
    lines = lines.select("book_id", F.floor(F.col("linenumber") / F.lit(size)).cast("long").alias("section"), "text")
    return words(lines, "text")


def book_sentiment_arc(spark: SparkSession, data_dir: str, size: int = 80, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Positive, negative and net binary-lexicon matches per section of every book."""
    toks = _section_words(spark, data_dir, size, rows_per_block)
    out = st.net_sentiment(toks, lexicon(spark, data_dir, "binary"), ["book_id", "section"])
    return out.select("book_id", "section", "positive", "negative", "sentiment")


def section_sentiment_scores(spark: SparkSession, data_dir: str, size: int = 80, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Sum of scored-lexicon values per section of every book."""
    toks = _section_words(spark, data_dir, size, rows_per_block)
    return st.score_sentiment(toks, lexicon(spark, data_dir, "scored"), ["book_id", "section"]).select("book_id", "section", "score")


def lexicon_comparison(spark: SparkSession, data_dir: str, size: int = 80, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Section sentiment of every book under the scored, binary and emotions lexicons, stacked by method."""
    toks = _section_words(spark, data_dir, size, rows_per_block)
    weights = st.method_weights(
        lexicon(spark, data_dir, "scored"), lexicon(spark, data_dir, "binary"), lexicon(spark, data_dir, "emotions")
    )
    return st.compare_lexicons(toks, weights, ["book_id", "section"]).select("method", "book_id", "section", "sentiment")


def emotion_word_counts(spark: SparkSession, data_dir: str, book_id: int = 7, label: str = "joy") -> DataFrame:
    """Occurrences of each word of one book listed under one emotion label."""
    toks = book_words(spark, data_dir).filter(F.col("book_id") == F.lit(book_id))
    chosen = bounded_broadcast(lexicon(spark, data_dir, "emotions", labels=[label]).select("word").distinct())
    return fq.term_counts(toks.join(chosen, "word", "left_semi"), []).select("word", "n")


def net_sentiment_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive, negative and net binary-lexicon word counts per book."""
    out = st.net_sentiment(book_words(spark, data_dir), lexicon(spark, data_dir, "binary"), ["book_id"])
    return out.select("book_id", "positive", "negative", "sentiment")


def lexicon_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per polarity in the binary and emotions lexicons."""
    rows = read_table(spark, data_dir, "lexicon_words", ["lexicon", "word", "sentiment"])
    return st.lexicon_balance(rows).select("lexicon", "sentiment", "words")


def sentiment_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k words contributing most to each binary sentiment over all books, ties kept."""
    counts = st.label_counts(book_words(spark, data_dir), lexicon(spark, data_dir, "binary"))
    return fq.top_k_per_group(counts, ["sentiment"], "n", k).select("sentiment", "word", "n")


def most_negative_chapter(spark: SparkSession, data_dir: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Per book, the chapter (front matter left out) with the largest share of negative words, ties kept."""
    lines = numbered_lines(book_lines(spark, data_dir, distinct=False), rows_per_block).filter(F.col("chapter") > 0)
    toks = words(lines.select("book_id", "chapter", "text"), "text")
    negative = bounded_broadcast(
        lexicon(spark, data_dir, "binary", labels=["negative"]).select(F.col("word").alias("__neg")).distinct()
    )
    flagged = toks.join(negative, toks["word"] == negative["__neg"], "left")
    per_chapter = flagged.groupBy("book_id", "chapter").agg(
        F.count(F.col("__neg")).alias("negativewords"), F.count(F.lit(1)).alias("words")
    )
    ratio = per_chapter.withColumn("ratio", F.col("negativewords") / F.col("words"))
    return fq.top_k_per_group(ratio, ["book_id"], "ratio", 1).select("book_id", "chapter", "negativewords", "words", "ratio")


def comparison_cloud_weights(spark: SparkSession, data_dir: str, max_words: int = 100) -> DataFrame:
    """Frequent sentiment words, each given to the sentiment where it is most over-represented."""
    toks = remove_stop_words(book_words(spark, data_dir), stop_words(spark, data_dir))
    counts = st.label_counts(toks, lexicon(spark, data_dir, "binary"))
    return st.comparison_weights(counts, max_words).select("word", "sentiment", "n", "excess")


def negated_word_contributions(spark: SparkSession, data_dir: str, negators: Sequence[str] = NEGATORS, k: int = 20) -> DataFrame:
    """Scored words that follow a negator, ranked by the size of their misleading contribution."""
    grams = ngrams(book_lines(spark, data_dir), "text", 2)
    return st.negated_contributions(grams, lexicon(spark, data_dir, "scored"), negators, k).select(
        "word1", "word2", "value", "n", "contribution"
    )


def signed_term_contributions(spark: SparkSession, data_dir: str, min_n: float = 200) -> DataFrame:
    """Summed counts of binary-lexicon terms in speech document-term counts, negatives negated."""
    terms = read_table(spark, data_dir, "speech_terms", ["term", "count"])
    lex = bounded_broadcast(lexicon(spark, data_dir, "binary").withColumnRenamed("word", "term"))
    summed = terms.join(lex, "term", "inner").groupBy("sentiment", "term").agg(F.sum("count").alias("n"))
    kept = summed.filter(F.col("n") >= F.lit(min_n))
    return kept.select(
        "sentiment",
        "term",
        "n",
        F.when(F.col("sentiment") == "negative", -F.col("n")).otherwise(F.col("n")).alias("contribution"),
    )


def call_sentiment_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net binary sentiment of each company's calls per quarter, per word spoken.

    Words are counted per (company, quarter, word) first, then matched, so
    the lexicon join sees one row per distinct word, not per occurrence.
    """
    calls = spread(read_table(spark, data_dir, "call_transcripts", ["company", "quarter", "aggregated_text"]))
    counts = fq.term_counts(words(calls, "aggregated_text"), ["company", "quarter"])
    flags = bounded_broadcast(st.polarity_flags(lexicon(spark, data_dir, "binary")))
    per_group = (
        counts.join(flags, "word", "left")
        .groupBy("company", "quarter")
        .agg(
            F.sum("n").cast("long").alias("words"),
            F.coalesce(F.sum(F.col("n") * F.col("positive")), F.lit(0)).cast("long").alias("positive"),
            F.coalesce(F.sum(F.col("n") * F.col("negative")), F.lit(0)).cast("long").alias("negative"),
        )
    )
    return per_group.select(
        "company", "quarter", "words", "positive", "negative",
        ((F.col("positive") - F.col("negative")) / F.col("words")).alias("net"),
    )


def _speaker_words(spark: SparkSession, data_dir: str, speakers: Sequence[str] | None) -> DataFrame:
    """``(speaker, word)`` for the non-stop words of the chosen speakers' calls (default: all speakers)."""
    from lexispark.plans.calls import speaker_calls

    return remove_stop_words(words(speaker_calls(spark, data_dir, speakers), "aggregated_text"), stop_words(spark, data_dir))


def speaker_net_sentiment(spark: SparkSession, data_dir: str, speakers: Sequence[str] | None = None) -> DataFrame:
    """Positive, negative and net binary-lexicon words per chosen speaker (default: all), stop words removed."""
    toks = _speaker_words(spark, data_dir, speakers)
    out = st.net_sentiment(toks, lexicon(spark, data_dir, "binary"), ["speaker"])
    return out.select("speaker", "positive", "negative", "sentiment")


def speaker_lexicon_comparison(spark: SparkSession, data_dir: str, speaker: str | None = None) -> DataFrame:
    """Total sentiment of every speaker's calls, or of one speaker's only, under each of the three lexicons."""
    toks = _speaker_words(spark, data_dir, [speaker] if speaker is not None else None)
    weights = st.method_weights(
        lexicon(spark, data_dir, "scored"), lexicon(spark, data_dir, "binary"), lexicon(spark, data_dir, "emotions")
    )
    return st.compare_lexicons(toks, weights, ["speaker"]).select("method", "speaker", "sentiment")


def call_negated_words(spark: SparkSession, data_dir: str, negators: Sequence[str] = NEGATORS, k: int = 20) -> DataFrame:
    """Scored words right after a negator in earnings calls, by how much they mislead a naive score.

    Bigrams run over each call's whole text with stop words kept (negators
    are stop words); the k rows with the largest |n * value| come back.
    """
    calls = spread(read_table(spark, data_dir, "call_transcripts", ["aggregated_text"]))
    grams = ngrams(calls, "aggregated_text", 2)
    return st.negated_contributions(grams, lexicon(spark, data_dir, "scored"), negators, k).select(
        "word1", "word2", "value", "n", "contribution"
    )


def call_negation_sentiment(spark: SparkSession, data_dir: str, negators: Sequence[str] = NEGATORS) -> DataFrame:
    """Every earnings call's summed word values, plain and with negated words turned round."""
    calls = read_table(spark, data_dir, "call_transcripts", ["call_id", "speaker", "company", "aggregated_text"])
    entries = read_table(spark, data_dir, "lexicon_words", ["word", "lexicon", "value"]).filter("lexicon = 'scored'")
    scores = st.negation_scores(spread(calls.select("call_id", "aggregated_text")), entries, "call_id", "aggregated_text", negators)
    return calls.select("call_id", "speaker", "company").join(scores, "call_id")


def _call_words(spark: SparkSession, data_dir: str, columns: Sequence[str] = (), extra_stops: Sequence[str] = ()) -> DataFrame:
    """The non-stop words of all earnings calls, with the given columns of the call."""
    calls = spread(read_table(spark, data_dir, "call_transcripts", [*columns, "aggregated_text"]))
    stop = extend_stop_words(stop_words(spark, data_dir), [w.lower() for w in extra_stops])
    return remove_stop_words(words(calls, "aggregated_text"), stop)


def call_sentiment_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k words that add most to each binary sentiment over all earnings calls, ties kept."""
    lex = lexicon(spark, data_dir, "binary", labels=["positive", "negative"])
    counts = st.label_counts(_call_words(spark, data_dir), lex)
    return fq.top_k_per_group(counts, ["sentiment"], "n", k).select("sentiment", "word", "n")


def call_emotion_words(
    spark: SparkSession, data_dir: str, speakers: Sequence[str] | None = None, labels: Sequence[str] | None = None
) -> DataFrame:
    """How often each speaker uses each word of every emotion label; a word with several labels counts under each.

    ``speakers`` and ``labels`` pick rows of that result.
    """
    toks = _call_words(spark, data_dir, ["speaker"])
    if speakers is not None:
        toks = toks.filter(F.col("speaker").isin(list(speakers)))
    lex = lexicon(spark, data_dir, "emotions", labels).filter("sentiment IS NOT NULL")
    return st.label_counts(toks, lex, ["speaker"]).select("speaker", F.col("sentiment").alias("label"), "word", "n")


def call_comparison_cloud(spark: SparkSession, data_dir: str, extra_stops: Sequence[str] = ("cloud",), max_words: int = 100) -> DataFrame:
    """Frequent sentiment words of earnings calls, each given to the sentiment where it is most over-represented.

    ``extra_stops``, in any letter case, are left out like stop words: terms
    of a trade, such as cloud, that a general lexicon misreads.
    """
    lex = lexicon(spark, data_dir, "binary", labels=["positive", "negative"])
    counts = st.label_counts(_call_words(spark, data_dir, extra_stops=extra_stops), lex)
    return st.comparison_weights(counts, max_words).select("word", "sentiment", "n", "excess")


def daily_tone(articles: DataFrame, lex: DataFrame, by: Sequence[str], text: str = "text") -> DataFrame:
    """``(by, articles, words, net)``: articles, their words, and positive less negative words, per group.

    Words are counted per group before they meet the lexicon.  Articles
    without words count as articles.
    """
    toks = articles.select(*by, F.posexplode_outer(word_array(text)).alias("place", "word"))
    counts = toks.groupBy(*by, "word").agg(F.count("word").alias("n"), F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("articles"))
    flags = bounded_broadcast(st.polarity_flags(lex))
    net = F.col("n") * F.coalesce(F.col("positive") - F.col("negative"), F.lit(0))
    return counts.join(flags, "word", "left").groupBy(*by).agg(F.sum("articles").alias("articles"), F.sum("n").alias("words"), F.sum(net).alias("net"))


def call_news_tone(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """The tone of a company's news in the days before and after each of its earnings calls.

    News is summed per company and day first.  Each call then looks up its
    ``days`` days on either side by company and day, so a company with much
    news costs no more than another.
    """
    calls = read_table(spark, data_dir, "call_transcripts", ["call_id", "company", "call_date"])
    calls = calls.withColumn("call_date", iso_date("call_date")).filter("call_date IS NOT NULL")
    news = read_table(spark, data_dir, "news_archive", ["company", "published", "text"]).filter("company IS NOT NULL")
    day = F.to_date(F.to_utc_timestamp("published", F.current_timezone()))
    tone = daily_tone(spread(news).withColumn("day", day), lexicon(spark, data_dir, "binary"), ["company", "day"])
    away = F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("away")
    near = calls.select("*", away).filter("away != 0").withColumn("day", F.date_add("call_date", F.col("away")))

    def total(column: str, side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col(column))), F.lit(0))

    before, after = F.col("away") < 0, F.col("away") > 0
    return near.join(tone, ["company", "day"], "left").groupBy("call_id", "company", "call_date").agg(
        total("articles", before).alias("news_before"), total("articles", after).alias("news_after"),
        F.try_divide(total("net", before), total("words", before)).alias("tone_before"),
        F.try_divide(total("net", after), total("words", after)).alias("tone_after"),
    )
