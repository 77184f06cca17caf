"""Lexicon sentiment: label counts, net scores, contributions.

Lexicons are small fixed tables, so every lexicon join is a broadcast hash
join applied to the token stream in place, followed by a partial aggregate.
A binary lexicon is first folded to one row per word with 0/1 flags, so a
word listed under both polarities counts on both sides without fanning the
token stream out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexispark.functions.text import word_array
from lexispark.session import materialize
from lexispark.sources.tables import bounded_broadcast


def polarity_flags(lexicon: DataFrame, positive: str = "positive", negative: str = "negative") -> DataFrame:
    """``(word, positive, negative)`` with 0/1 flags, one row per word of a labelled lexicon."""
    return (
        lexicon.filter(F.col("sentiment").isin(positive, negative))
        .groupBy("word")
        .agg(
            F.max((F.col("sentiment") == positive).cast("int")).alias("positive"),
            F.max((F.col("sentiment") == negative).cast("int")).alias("negative"),
        )
    )


def net_sentiment(tokens: DataFrame, lexicon: DataFrame, by: Sequence[str], word: str = "word") -> DataFrame:
    """Positive, negative and ``sentiment = positive - negative`` per group.

    Each token counts once per polarity its word is listed under; groups
    without any match are absent and a missing side counts 0.
    """
    flags = bounded_broadcast(polarity_flags(lexicon).withColumnRenamed("word", "__w"))
    matched = tokens.join(flags, tokens[word] == flags["__w"], "inner")
    return (
        matched.groupBy(*by)
        .agg(F.sum("positive").cast("long").alias("positive"), F.sum("negative").cast("long").alias("negative"))
        .withColumn("sentiment", F.col("positive") - F.col("negative"))
    )


def score_sentiment(tokens: DataFrame, scored: DataFrame, by: Sequence[str], word: str = "word", out: str = "score") -> DataFrame:
    """Sum of lexicon values of the scored tokens per group; groups without a scored token are absent."""
    values = bounded_broadcast(scored.select(F.col("word").alias("__w"), "value"))
    matched = tokens.join(values, tokens[word] == values["__w"], "inner")
    return matched.groupBy(*by).agg(F.sum("value").cast("long").alias(out))


def method_weights(scored: DataFrame, binary: DataFrame, emotions: DataFrame) -> DataFrame:
    """One ``(method, word, weight)`` table for three lexicons.

    ``scored`` weighs a word by its value; ``binary`` and ``emotions`` (cut to
    its positive and negative labels) by +1 or -1 per listed polarity.
    """
    def signed(lex: DataFrame, method: str) -> DataFrame:
        return lex.filter(F.col("sentiment").isin("positive", "negative")).select(
            F.lit(method).alias("method"),
            "word",
            F.when(F.col("sentiment") == "positive", 1).otherwise(-1).alias("weight"),
        )

    return (
        scored.select(F.lit("scored").alias("method"), "word", F.col("value").alias("weight"))
        .unionByName(signed(binary, "binary"))
        .unionByName(signed(emotions, "emotions"))
    )


def compare_lexicons(tokens: DataFrame, weights: DataFrame, by: Sequence[str], word: str = "word") -> DataFrame:
    """Sentiment per (method, group): the sum of the matched tokens' weights under each lexicon."""
    w = bounded_broadcast(weights.withColumnRenamed("word", "__w"))
    matched = tokens.join(w, tokens[word] == w["__w"], "inner")
    return matched.groupBy("method", *by).agg(F.sum("weight").cast("long").alias("sentiment"))


def label_counts(tokens: DataFrame, lexicon: DataFrame, by: Sequence[str] = (), word: str = "word") -> DataFrame:
    """Occurrences per (group, word, sentiment) for every lexicon match (one per listed label)."""
    lex = bounded_broadcast(lexicon.select(F.col("word").alias("__w"), "sentiment"))
    matched = tokens.join(lex, tokens[word] == lex["__w"], "inner")
    return matched.groupBy(*by, "sentiment", word).agg(F.count(F.lit(1)).alias("n"))


def lexicon_balance(lexicon_rows: DataFrame, lexicons: Sequence[str] = ("binary", "emotions"), labels: Sequence[str] = ("positive", "negative")) -> DataFrame:
    """Number of distinct entries per (lexicon, polarity)."""
    return (
        lexicon_rows.filter(F.col("lexicon").isin(list(lexicons)) & F.col("sentiment").isin(list(labels)))
        .select("lexicon", "word", "sentiment")
        .distinct()
        .groupBy("lexicon", "sentiment")
        .agg(F.count(F.lit(1)).alias("words"))
    )


def comparison_weights(counts: DataFrame, max_words: int = 100, first: str = "negative", second: str = "positive") -> DataFrame:
    """Give each word to the label where its rate most exceeds its mean rate.

    ``counts`` holds ``(word, sentiment, n)``; a missing (word, label) is 0.
    ``rate = n / all matched occurrences of the label``, 0 for a label without
    any; the excess over the
    word's mean rate decides, ties going to ``first``.  Returns the
    ``max_words`` words with the largest n in their label (ties by word).
    """
    counts = materialize(counts)
    wide = counts.groupBy("word").pivot("sentiment", [first, second]).agg(F.sum("n")).fillna(0, [first, second])
    tot_first = counts.filter(F.col("sentiment") == first).select(F.sum("n")).scalar()
    tot_second = counts.filter(F.col("sentiment") == second).select(F.sum("n")).scalar()
    r1 = F.coalesce(F.try_divide(F.col(first).cast("double"), tot_first), F.lit(0.0))
    r2 = F.coalesce(F.try_divide(F.col(second).cast("double"), tot_second), F.lit(0.0))
    mean = (r1 + r2) / 2
    e1, e2 = r1 - mean, r2 - mean
    pick_second = e2 > e1
    assigned = wide.select(
        "word",
        F.when(pick_second, F.lit(second)).otherwise(F.lit(first)).alias("sentiment"),
        F.when(pick_second, F.col(second)).otherwise(F.col(first)).cast("long").alias("n"),
        F.when(pick_second, e2).otherwise(e1).alias("excess"),
    )
    return assigned.orderBy(F.col("n").desc(), F.col("word").asc()).limit(max_words)


def negated_contributions(bigrams: DataFrame, scored: DataFrame, negators: Sequence[str], k: int = 20) -> DataFrame:
    """Scored words right after a negator, by how much they mislead a naive score.

    ``contribution = n * value`` per (negator, word); the k rows with the
    largest absolute contribution, ties by word1 then word2.
    """
    values = bounded_broadcast(scored.select(F.col("word").alias("word2"), "value"))
    hits = bigrams.filter(F.col("word1").isin(list(negators))).join(values, "word2", "inner")
    counted = hits.groupBy("word1", "word2", "value").agg(F.count(F.lit(1)).alias("n"))
    out = counted.select("word1", "word2", F.col("value").cast("int").alias("value"), "n", (F.col("n") * F.col("value")).cast("long").alias("contribution"))
    return out.orderBy(F.abs(F.col("contribution")).desc(), F.col("word1").asc(), F.col("word2").asc()).limit(k)


def negation_scores(docs: DataFrame, scored: DataFrame, doc: str, text: str, negators: Sequence[str]) -> DataFrame:
    """``(doc, words, scored, negated, naive, adjusted)`` for every document, those without a match included.

    ``naive`` sums the values of a document's scored words; in ``adjusted``
    those right after a negator count with the opposite sign.  Case does not
    matter, and marks between the two words change nothing.  A word listed
    several times matches once per entry.  Each word is paired with the one
    before it inside the text's own word array, so nothing is sorted or
    shuffled but one partial sum per document and task.
    """
    entries = scored.filter("value IS NOT NULL").groupBy(F.lower("word").alias("__w"))
    values = bounded_broadcast(entries.agg(F.count(F.lit(1)).alias("entries"), F.sum("value").alias("value")))
    found = docs.select(doc, F.coalesce(word_array(text), F.array().cast("array<string>")).alias("__words"))
    # One slot more than there are words, so that a text without words has a row too.
    earlier = F.concat(F.array(F.lit("")), F.col("__words"))
    tokens = found.select(doc, F.inline(F.arrays_zip(F.col("__words").alias("word"), earlier.alias("earlier"))))
    turned = F.col("earlier").isin([w.lower() for w in negators])
    matched = tokens.join(values, tokens["word"] == values["__w"], "left")

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name)

    return matched.groupBy(doc).agg(
        F.count("word").alias("words"), total(F.col("entries"), "scored"), total(F.when(turned, F.col("entries")), "negated"),
        total(F.col("value"), "naive"), total(F.when(turned, -F.col("value")).otherwise(F.col("value")), "adjusted"),
    )
