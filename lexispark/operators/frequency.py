"""Term counts, term frequency, tf-idf, top-k and Zipf statistics.

Counting is a hash aggregate with a map-side partial aggregate, so a word that
fills a third of the corpus is combined inside each task before the shuffle.
Document totals and document frequencies are separate small aggregates joined
back on their keys; adaptive execution broadcasts them at run time when they
turn out small and splits skewed partitions when they do not.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexispark.operators.positions import global_index
from lexispark.session import materialize
from lexispark.sources.tables import bounded_broadcast

# A table with one row per document is sent to every task up to this many
# documents, a few megabytes; beyond it, the join shuffles.
_FEW_DOCUMENTS = 100_000


def term_counts(tokens: DataFrame, by: Sequence[str], term: str = "word", out: str = "n", above: int | None = None) -> DataFrame:
    """Occurrences of each term, overall (``by=[]``) or per group; ``above`` keeps ``n > above``."""
    counts = tokens.filter(F.col(term).isNotNull()).groupBy(*by, term).agg(F.count(F.lit(1)).alias(out))
    if above is not None:
        counts = counts.filter(F.col(out) > F.lit(above))
    return counts


def term_frequency(counts: DataFrame, doc: Sequence[str], n: str = "n", total: str = "total", tf: str = "tf") -> DataFrame:
    """Add each document's total and ``tf = n / total``.

    The totals of few documents are broadcast, so that the counts, which are
    many times longer, are not shuffled to meet them.
    """
    doc = list(doc)
    counts = materialize(counts)
    totals = materialize(counts.groupBy(*doc).agg(F.sum(n).alias(total)))
    return counts.join(bounded_broadcast(totals, _FEW_DOCUMENTS), on=doc, how="inner").withColumn(tf, F.col(n) / F.col(total))


def tf_idf(counts: DataFrame, doc: Sequence[str], term: str, n: str = "n") -> DataFrame:
    """Add ``tf``, ``idf`` and ``tf_idf`` to a table of one row per (document, term).

    ``tf = n / total of the document``; ``idf = ln(documents / documents with
    the term)``, natural log and unsmoothed, so a term in every document
    scores 0.  Documents are those present in ``counts``; the weights use
    exactly the rows given, so filter before calling if totals should exclude
    something.  The counts are materialized once (see ``materialize``) since
    three branches read them.  So are both aggregates: Spark splits a skewed
    join partition only if neither side is an aggregate on the join key, and a
    term in every document, or a long document, is such a skewed key.
    """
    doc = list(doc)
    counts = materialize(counts)
    totals = materialize(counts.groupBy(*doc).agg(F.sum(n).alias("__total")))
    doc_freq = materialize(counts.groupBy(term).agg(F.count(F.lit(1)).alias("__docs")))
    n_docs = totals.select(F.count(F.lit(1))).scalar()
    return (
        counts.join(totals, on=doc, how="inner")
        .join(doc_freq, on=term, how="inner")
        .withColumn("tf", F.col(n) / F.col("__total"))
        .withColumn("idf", F.ln(n_docs.cast("double") / F.col("__docs")))
        .withColumn("tf_idf", F.col("tf") * F.col("idf"))
        .drop("__total", "__docs")
    )


def top_k_per_group(df: DataFrame, by: Sequence[str], value: str | Column, k: int) -> DataFrame:
    """Rows whose value is among the k largest of their group, ties at the cut kept.

    A row is kept when fewer than k rows of its group have a strictly larger
    value.  Spark plans ``rank() <= k`` as a group limit that trims each task's
    rows before the shuffle, so even a huge group ships only its top rows.
    """
    v = F.col(value) if isinstance(value, str) else value
    w = Window.partitionBy(*by).orderBy(v.desc())
    return df.withColumn("__rank", F.rank().over(w)).filter(F.col("__rank") <= k).drop("__rank")


def top_k_overall(df: DataFrame, value: str, k: int) -> DataFrame:
    """Rows whose value is among the k largest overall, ties at the cut kept.

    The k-th largest value is found by a distributed top-k (each task keeps
    its k best) and used as a filter, so no single task ranks the whole table.
    """
    kth = df.select(value).orderBy(F.col(value).desc()).limit(k).select(F.min(value)).scalar()
    return df.filter(F.col(value) >= kth)


def word_ranks(
    counts: DataFrame, doc: Sequence[str], term: str = "word", n: str = "n", out: str = "rank", top: int | None = None
) -> DataFrame:
    """Rank terms within each document by descending count, ties by term, so ranks are distinct.

    With ``top``, only that many ranks are made, and each task sends only its
    own first ``top`` terms of a document.  All ranks come from one distributed
    numbering of all documents' terms, less the number of each document's
    first term, so no task ranks a whole vocabulary.
    """
    if top is not None:
        place = F.row_number().over(Window.partitionBy(*doc).orderBy(F.col(n).desc(), F.col(term).asc()))
        return counts.withColumn(out, place).filter(F.col(out) <= top).withColumn(out, F.col(out).cast("long"))
    placed = materialize(global_index(counts.withColumn("__less", -F.col(n)), [*doc, "__less", term], "__place").drop("__less"))
    firsts = materialize(placed.groupBy(F.struct(*doc).alias("__doc")).agg(F.min("__place").alias("__first")))
    ranked = placed.join(bounded_broadcast(firsts, _FEW_DOCUMENTS), F.struct(*doc).eqNullSafe(F.col("__doc")))
    return ranked.select(*counts.columns, (F.col("__place") - F.col("__first") + 1).alias(out))


def zipf_fit(ranks: DataFrame, lo: int = 10, hi: int = 500, rank: str = "rank", tf: str = "tf") -> DataFrame:
    """Least-squares fit of ``log10(tf)`` on ``log10(rank)`` over ``lo < rank < hi``, pooled.

    One row: points used, intercept and slope (NULL without two distinct ranks).
    """
    pts = ranks.filter((F.col(rank) > lo) & (F.col(rank) < hi)).select(
        F.log10(F.col(rank).cast("double")).alias("x"), F.log10(F.col(tf)).alias("y")
    )
    distinct_x = F.count_distinct("x") >= 2
    return pts.agg(
        F.count(F.lit(1)).alias("points"),
        F.when(distinct_x, F.regr_intercept("y", "x")).alias("intercept"),
        F.when(distinct_x, F.regr_slope("y", "x")).alias("slope"),
    )


def frequency_histogram(
    counts: DataFrame, by: Sequence[str], n: str = "n", total: str = "total", upper: float = 0.0009, bins: int = 30
) -> DataFrame:
    """Equal-width histogram of the term frequencies ``n / total`` in ``[0, upper]``, per group.

    Bin b holds ``(b-1)*w <= tf < b*w`` with ``w = upper / bins``; ``tf = upper``
    falls in the last bin; larger values are left out.  Bins are found in whole
    numbers, so a frequency on an edge never slips below it.  Returns the
    number of distinct terms per (group, bin) that is not empty.
    """
    top, bottom = Fraction(str(upper)).as_integer_ratio()
    binned = counts.filter(F.col(n) * bottom <= F.col(total) * top).withColumn(
        "bin", F.least(F.expr(f"(`{n}` * {bins * bottom}L) div (`{total}` * {top}L)") + 1, F.lit(bins)).cast("int")
    )
    return binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("words"))


def cloud_weights(counts: DataFrame, term: str = "word", n: str = "n", max_words: int = 100) -> DataFrame:
    """The ``max_words`` commonest terms (ties by term) and their size relative to the commonest."""
    top = counts.orderBy(F.col(n).desc(), F.col(term).asc()).limit(max_words)
    biggest = counts.select(F.max(n)).scalar()
    return top.select(term, n, (F.col(n) / biggest.cast("double")).alias("weight"))


def label_order(df: DataFrame, label: str, value: str, stat: str = "mean", out: str = "order") -> DataFrame:
    """``(label, stat, order)``: each label with the mean or median of ``value`` and its 1-based rank, ascending.

    Ties in the statistic go to the label in ascending order, so orders are
    distinct.  Labels are numbered by a distributed global index, so a long
    list of labels (every word of a corpus, say) is never ranked in one task.
    """
    agg = F.avg(value) if stat == "mean" else F.median(value) if stat == "median" else None
    if agg is None:
        raise ValueError("stat must be 'mean' or 'median'")
    stats = df.groupBy(label).agg(agg.cast("double").alias(stat))
    ranked = global_index(stats, [stat, label], "__i")
    return ranked.select(label, stat, (F.col("__i") + 1).alias(out))
