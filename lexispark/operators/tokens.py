"""Tokenizers: one row per word, n-gram, sentence or feature.

The word array of a row is computed once into a column and every later step
(slicing for n-grams, exploding) reads that column, so the regex runs once per
row.  All tokenizers are narrow transformations: no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexispark.functions.patterns import SENTENCE, WORD, WORD_OR_MARK
from lexispark.functions.text import word_array


def _keep(df: DataFrame, text: str, drop_text: bool) -> list[str]:
    return [c for c in df.columns if not (drop_text and c == text)]


def words(
    df: DataFrame,
    text: str = "text",
    out: str = "word",
    pos: str | None = None,
    to_lower: bool = True,
    drop_text: bool = True,
    pattern: str = WORD,
) -> DataFrame:
    """One row per word occurrence, other columns repeated.

    Words are the maximal matches of ``pattern`` in the (lower-cased) text.
    NULL or empty text gives no row.  With ``pos``, add the 1-based position of
    the word in its text.
    """
    keep = _keep(df, text, drop_text)
    arr = word_array(text, pattern, to_lower)
    if pos:
        return df.select(*keep, F.posexplode(arr).alias("__p", out)).select(
            *keep, (F.col("__p") + 1).alias(pos), out
        )
    return df.select(*keep, F.explode(arr).alias(out))


def features(df: DataFrame, text: str = "text", out: str = "feature", drop_text: bool = True) -> DataFrame:
    """One row per word or stand-alone punctuation/symbol character."""
    return words(df, text, out, drop_text=drop_text, pattern=WORD_OR_MARK)


def _gram_slices(arr: Column, n: int) -> Column:
    """Array of structs (w1..wn) of the overlapping n-grams of a word array."""
    count = F.greatest(F.size(arr) - F.lit(n - 1), F.lit(0))
    parts = [F.slice(arr, F.lit(i + 1), count).alias(f"w{i + 1}") for i in range(n)]
    return F.arrays_zip(*parts)


def ngrams(
    df: DataFrame,
    text: str = "text",
    n: int = 2,
    word_cols: Sequence[str] | None = None,
    joined: str | None = None,
    pos: str | None = None,
    to_lower: bool = True,
    drop_text: bool = True,
    pattern: str = WORD,
) -> DataFrame:
    """One row per overlapping n-gram of consecutive words within one text.

    A text with k words gives ``max(k - n + 1, 0)`` n-grams, none NULL, and
    n-grams never cross from one row to the next.  The words land in
    ``word_cols`` (default ``word1..wordN``); with ``joined``, also as one
    space-joined string.  With ``pos``, add the 1-based position of the first
    word.
    """
    keep = _keep(df, text, drop_text)
    word_cols = list(word_cols or [f"word{i + 1}" for i in range(n)])
    staged = df.select(*keep, word_array(text, pattern, to_lower).alias("__words"))
    grams = staged.select(*keep, F.posexplode(_gram_slices(F.col("__words"), n)).alias("__p", "__g"))
    cols = [F.col(f"__g.w{i + 1}").alias(word_cols[i]) for i in range(n)]
    select = list(keep)
    if pos:
        select.append((F.col("__p") + 1).alias(pos))
    select.extend(cols)
    out = grams.select(*select)
    if joined:
        out = out.withColumn(joined, F.concat_ws(" ", *[F.col(c) for c in word_cols]))
    return out


def sentences(
    df: DataFrame,
    text: str = "text",
    out: str = "sentence",
    pos: str | None = "sentence_pos",
    to_lower: bool = True,
    drop_text: bool = True,
    boundary: str = SENTENCE,
) -> DataFrame:
    """One row per sentence: the text is cut at white space after ``.``, ``!`` or ``?``.

    Punctuation stays with its sentence; empty pieces are dropped.
    """
    keep = _keep(df, text, drop_text)
    c = F.lower(F.col(text)) if to_lower else F.col(text)
    pieces = F.filter(F.split(c, F.lit(boundary), -1), lambda s: s != F.lit(""))
    exploded = df.select(*keep, F.posexplode(pieces).alias("__p", out))
    if pos:
        return exploded.select(*keep, (F.col("__p") + 1).cast("int").alias(pos), out)
    return exploded.drop("__p")


def segment_counts(
    df: DataFrame,
    by: Sequence[str],
    order_by: str,
    pattern: str,
    text: str = "text",
    out: str = "chapters",
) -> DataFrame:
    """Count the pieces of each group's text when split on ``pattern``.

    The group's text is its non-NULL rows joined with newlines in ``order_by``
    order; it is split at every match of ``pattern`` (the match removed), and
    empty pieces are dropped.  The pattern must not match across a newline.

    The joined text is never built.  Since a match never spans a line break,
    an empty piece can only sit between two matches that touch inside a line,
    before a match that opens the first line, or after one that closes the
    last.  So the count is ``matches + 1`` minus those empty pieces, summed
    line by line with a partial aggregate: no task holds a whole group.
    """
    by = list(by)
    lines = df.filter(F.col(text).isNotNull())
    pieces = F.split(F.col(text), F.lit(pattern), -1)
    per_line = lines.select(*by, order_by, text, pieces.alias("__pieces")).select(
        *by,
        order_by,
        (F.size("__pieces") - 1).alias("__matches"),
        F.size(F.filter(F.slice("__pieces", 2, F.greatest(F.size("__pieces") - 2, F.lit(0))), lambda s: s == F.lit(""))).alias("__touching"),
        ((F.size("__pieces") > 1) & (F.element_at("__pieces", 1) == F.lit(""))).alias("__opens"),
        ((F.size("__pieces") > 1) & (F.element_at("__pieces", -1) == F.lit(""))).alias("__closes"),
        (F.col(text) == F.lit("")).alias("__empty"),
    )
    agg = per_line.groupBy(*by).agg(
        F.sum("__matches").alias("__matches"),
        F.sum("__touching").alias("__touching"),
        F.min_by("__opens", order_by).alias("__first_opens"),
        F.max_by("__closes", order_by).alias("__last_closes"),
        F.count(F.lit(1)).alias("__lines"),
        F.max_by("__empty", order_by).alias("__only_empty"),
    )
    n = (
        F.col("__matches")
        + 1
        - F.col("__touching")
        - F.col("__first_opens").cast("long")
        - F.col("__last_closes").cast("long")
        - ((F.col("__lines") == 1) & F.col("__only_empty")).cast("long")
    )
    return agg.select(*by, n.cast("long").alias(out))


def characters(df: DataFrame, text: str = "text", out: str = "character", to_lower: bool = True, drop_text: bool = True) -> DataFrame:
    """One row per letter or digit of the text, in order; punctuation and spaces give no row."""
    keep = _keep(df, text, drop_text)
    return df.select(*keep, F.explode(word_array(text, r"[\p{L}\p{N}]", to_lower)).alias(out))


def lines(
    df: DataFrame,
    text: str = "text",
    out: str = "line",
    pos: str | None = "line_pos",
    to_lower: bool = True,
    drop_text: bool = True,
    boundary: str = r"\r?\n",
    blank: str = "^$",
) -> DataFrame:
    """One row per line of a text cut at ``boundary`` (a regex, by default line breaks).

    Lines that match ``blank``, by default the empty ones, are dropped before
    the rest are numbered.
    """
    keep = _keep(df, text, drop_text)
    c = F.lower(F.col(text)) if to_lower else F.col(text)
    pieces = F.filter(F.split(c, F.lit(boundary), -1), lambda s: ~s.rlike(blank))
    exploded = df.select(*keep, F.posexplode(pieces).alias("__p", out))
    if pos:
        return exploded.select(*keep, (F.col("__p") + 1).cast("int").alias(pos), out)
    return exploded.drop("__p")


def character_counts(df: DataFrame, text: str = "text", out: str = "character", n: str = "n") -> DataFrame:
    """One row per distinct character of each text, with how often it occurs there; other columns repeated.

    A character is one code point as stored: case, spaces, marks and accents
    stay apart.  Null and empty texts give no row.
    """
    keep = _keep(df, text, drop_text=True)
    found = df.select(*keep, text, F.explode(F.array_distinct(F.split(F.col(text), ""))).alias(out)).filter(F.col(out) != "")
    others = F.length(F.replace(F.col(text), F.col(out), F.lit("")))
    return found.select(*keep, out, (F.length(text) - others).cast("long").alias(n))
