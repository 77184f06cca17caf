"""Earnings-call analyses: selection, ingest of CSV exports, speaker word shares.

Speakers are matched as exact strings, so a name stored with a stray leading
space is another speaker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexispark.functions.stats import pearson_aggs, pearson_test
from lexispark.functions.text import iso_date, keep_letters, word_count
from lexispark.operators import frequency as fq
from lexispark.operators.positions import global_index
from lexispark.operators.stopwords import remove_stop_words
from lexispark.operators.tokens import ngrams, words
from lexispark.session import materialize, new_output_dir
from lexispark.sources.tables import read_table, spread, stop_words

CALL_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("call_date", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("speaker", T.StringType()),
        T.StructField("quarter", T.StringType()),
        T.StructField("wc", T.IntegerType()),
        T.StructField("tone", T.DoubleType()),
        T.StructField("aggregated_text", T.StringType()),
    ]
)


def call_selection(
    spark: SparkSession,
    data_dir: str,
    date_range: tuple[str, str] = ("2019-03-01", "2021-04-01"),
    word_range: tuple[int, int] = (25, 5400),
) -> DataFrame:
    """Calls inside an inclusive date window and word-count range.

    ``words`` is the exported ``wc``, or the counted words of the text when
    ``wc`` is missing; unparsable dates fail the date test.
    """
    calls = read_table(spark, data_dir, "call_transcripts", ["call_id", "call_date", "speaker", "company", "wc", "aggregated_text"])
    filled = calls.select(
        "call_id",
        iso_date("call_date").alias("call_date"),
        "speaker",
        "company",
        F.coalesce(F.col("wc").cast("long"), word_count("aggregated_text")).alias("words"),
    )
    lo, hi = date_range
    return filled.filter(
        F.col("call_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
        & F.col("words").between(F.lit(word_range[0]), F.lit(word_range[1]))
    )


def read_call_export(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV call exports with a header, quoted multi-line fields and the declared schema."""
    return (
        spark.read.schema(CALL_EXPORT_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def ingest_calls(exports: DataFrame, out_dir: str) -> DataFrame:
    """Validate call rows, quarantine the bad ones with a reason, write the typed call table.

    A row is valid when ``call_date`` is an existing ISO date and the text is
    present.  Valid rows are written partitioned by quarter under
    ``out_dir/calls``; the rest go to ``out_dir/quarantine`` with ``reason``.
    Returns the stored call table.
    """
    spark = exports.sparkSession
    day = iso_date("call_date")
    reason = (
        F.when(day.isNull(), F.lit("call_date is not an ISO date"))
        .when(F.col("aggregated_text").isNull(), F.lit("aggregated_text is missing"))
    )
    checked = exports.withColumn("reason", reason)
    checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    valid = checked.filter(F.col("reason").isNull()).select(
        "call_id", day.alias("call_date"), "company", "ticker", "speaker", "quarter", "wc", "tone", "aggregated_text"
    )
    valid.write.mode("overwrite").partitionBy("quarter").parquet(f"{out_dir}/calls")
    stored = spark.read.schema(
        "call_id bigint, call_date date, company string, ticker string, speaker string, wc int, tone double, aggregated_text string, quarter string"
    ).parquet(f"{out_dir}/calls")
    return stored.select("call_id", "call_date", "company", "ticker", "speaker", "quarter", "wc", "tone", "aggregated_text")


def call_ingest_from_export(spark: SparkSession, export_path: str, out_dir: str | None = None) -> DataFrame:
    """Read CSV exports at ``export_path`` and ingest them (see :func:`ingest_calls`)."""
    return ingest_calls(read_call_export(spark, export_path), out_dir or new_output_dir(spark, "call_ingest"))


def default_speakers(calls: DataFrame, k: int = 3) -> list[str]:
    """The k speakers with most calls (ties by name); a bounded top-k brought to the driver."""
    top = (
        calls.filter(F.col("speaker").isNotNull())
        .groupBy("speaker").agg(F.count(F.lit(1)).alias("calls"))
        .orderBy(F.col("calls").desc(), F.col("speaker").asc()).limit(k)
    )
    return [r["speaker"] for r in top.collect()]


def speaker_shares(
    spark: SparkSession, data_dir: str, speakers: Sequence[str] | None = None, baseline: str | None = None
) -> tuple[DataFrame, list[str]]:
    """``(speaker, word, share)`` for the chosen speakers and the baseline speaker, and the list of the chosen.

    Stop words are removed first; each remaining word is then cut to its first
    run of lower-case letters and apostrophes (NULL when it has none, which
    still counts).  share = occurrences / the speaker's counted occurrences.
    """
    calls = read_table(spark, data_dir, "call_transcripts", ["speaker", "aggregated_text"])
    chosen = list(speakers) if speakers is not None else default_speakers(calls)
    picked = spread(calls.filter(F.col("speaker").isin(chosen if baseline is None else [*chosen, baseline])))
    toks = remove_stop_words(words(picked, "aggregated_text"), stop_words(spark, data_dir))
    normal = toks.select("speaker", keep_letters("word").alias("word"))
    counts = normal.groupBy("speaker", "word").agg(F.count(F.lit(1)).alias("n"))
    shares = fq.term_frequency(counts, ["speaker"], tf="share").select("speaker", "word", "share")
    return shares, chosen


def compare_to_baseline(shares: DataFrame, speakers: Sequence[str], baseline: str) -> DataFrame:
    """Each word used by any chosen speaker, beside the baseline's share, for every other speaker."""
    others = [s for s in speakers if s != baseline]
    vocab = shares.filter(F.col("speaker").isin(list(speakers))).select("word").distinct()
    grid = vocab.select("word", F.explode(F.array(*[F.lit(s) for s in others]) if others else F.array().cast("array<string>")).alias("speaker"))
    mine = shares.select(F.col("speaker").alias("__s"), F.col("word").alias("__w"), "share")
    base = shares.filter(F.col("speaker") == F.lit(baseline)).select(F.col("word").alias("__bw"), F.col("share").alias("baseline_share"))
    out = grid.join(mine, (grid["speaker"] == mine["__s"]) & grid["word"].eqNullSafe(mine["__w"]), "left").join(
        base, grid["word"].eqNullSafe(base["__bw"]), "left"
    )
    return out.select(
        "word", "speaker", "share", "baseline_share", F.abs(F.col("baseline_share") - F.col("share")).alias("gap")
    )


def speaker_frequency_comparison(
    spark: SparkSession, data_dir: str, speakers: Sequence[str] | None = None, baseline: str | None = None
) -> DataFrame:
    """Each chosen speaker's word shares beside the baseline speaker's, with the gap."""
    shares, chosen = speaker_shares(spark, data_dir, speakers, baseline)
    base = baseline if baseline is not None else chosen[0]
    return compare_to_baseline(shares, chosen, base)


def speaker_frequency_correlation(
    spark: SparkSession, data_dir: str, speakers: Sequence[str] | None = None, baseline: str | None = None
) -> DataFrame:
    """Pearson correlation of each speaker's word shares with the baseline's, over words both use."""
    comp = speaker_frequency_comparison(spark, data_dir, speakers, baseline)
    stats = comp.groupBy("speaker").agg(*pearson_aggs("baseline_share", "share"))
    cols = pearson_test()
    return stats.select("speaker", *[cols[c].alias(c) for c in ("n", "r", "t", "df", "p", "conf_low", "conf_high")])


def speaker_share_table(
    spark: SparkSession, data_dir: str, speakers: Sequence[str] | None = None, baseline: str | None = None
) -> DataFrame:
    """Wide table: one row per word, the baseline's share, then one share column per other speaker.

    Columns are named ``share_<n>`` in speaker order (speaker names may hold
    spaces); pivoting only on the listed speakers keeps the width fixed.
    """
    shares, chosen = speaker_shares(spark, data_dir, speakers, baseline)
    base = baseline if baseline is not None else chosen[0]
    others = [s for s in chosen if s != base]
    wide = shares.groupBy("word").pivot("speaker", [base, *others]).agg(F.first("share"))
    renamed = [F.col(f"`{base}`").alias("baseline_share")] + [F.col(f"`{s}`").alias(f"share_{i + 1}") for i, s in enumerate(others)]
    return wide.select("word", *renamed)


def speaker_tf_histogram(spark: SparkSession, data_dir: str, upper: float = 0.0009, bins: int = 30) -> DataFrame:
    """Histogram of per-speaker word frequencies up to ``upper`` in equal bins."""
    calls = spread(read_table(spark, data_dir, "call_transcripts", ["speaker", "aggregated_text"]).filter(F.col("speaker").isNotNull()))
    counts = fq.term_counts(words(calls, "aggregated_text"), ["speaker"])
    tf = fq.term_frequency(counts, ["speaker"])
    return fq.frequency_histogram(tf, ["speaker"], upper=upper, bins=bins).select("speaker", "bin", "words")


def speaker_calls(spark: SparkSession, data_dir: str, speakers: Sequence[str] | None = None) -> DataFrame:
    """``(speaker, aggregated_text)`` of the calls of every named speaker, or of the chosen ones only."""
    calls = read_table(spark, data_dir, "call_transcripts", ["speaker", "aggregated_text"])
    return spread(calls.filter(F.col("speaker").isNotNull() if speakers is None else F.col("speaker").isin(list(speakers))))


def speaker_word_counts(spark: SparkSession, data_dir: str, speakers: Sequence[str] | None = None) -> DataFrame:
    """``(speaker, word, n)`` over all calls of the chosen speakers (default: all); stop words kept."""
    return fq.term_counts(words(speaker_calls(spark, data_dir, speakers), "aggregated_text"), ["speaker"])


def speaker_distinctive_terms(spark: SparkSession, data_dir: str, speakers: Sequence[str] | None = None, k: int = 15) -> DataFrame:
    """Top k words per chosen speaker (default: all) by tf-idf, speakers as documents, ties kept."""
    weighted = fq.tf_idf(speaker_word_counts(spark, data_dir, speakers), ["speaker"], "word")
    return fq.top_k_per_group(weighted, ["speaker"], "tf_idf", k).select("speaker", "word", "n", "tf", "idf", "tf_idf")


def speaker_zipf_fit(spark: SparkSession, data_dir: str, speakers: Sequence[str] | None = None, lo: int = 10, hi: int = 500) -> DataFrame:
    """One power law of term frequency on rank, pooled over the chosen speakers (default: all), on ranks strictly between lo and hi."""
    counts = fq.term_frequency(speaker_word_counts(spark, data_dir, speakers), ["speaker"])
    return fq.zipf_fit(fq.word_ranks(counts, ["speaker"], top=hi - 1), lo, hi)


def speaker_bigram_tf_idf(spark: SparkSession, data_dir: str, speakers: Sequence[str] | None = None, k: int = 15) -> DataFrame:
    """Top k non-stop-word bigrams per chosen speaker (default: all) by tf-idf, ties kept.

    Bigrams are consecutive words of one call; a bigram holding a stop word
    is dropped whole before counting.  Speakers are the documents.
    """
    grams = remove_stop_words(ngrams(speaker_calls(spark, data_dir, speakers), "aggregated_text", 2), stop_words(spark, data_dir), ["word1", "word2"])
    joined = grams.select("speaker", F.concat_ws(" ", "word1", "word2").alias("bigram"))
    weighted = fq.tf_idf(fq.term_counts(joined, ["speaker"], "bigram"), ["speaker"], "bigram")
    return fq.top_k_per_group(weighted, ["speaker"], "tf_idf", k).select("speaker", "bigram", "n", "tf", "idf", "tf_idf")


def speaker_word_neighbours(spark: SparkSession, data_dir: str, word: str | None = None) -> DataFrame:
    """Per speaker, the words right before a chosen word in non-stop-word bigrams of calls.

    The default word is the commonest second word of all kept call bigrams
    (ties by word), found by a distributed top-1 used as a scalar.
    """
    calls = spread(read_table(spark, data_dir, "call_transcripts", ["speaker", "aggregated_text"]))
    grams = remove_stop_words(ngrams(calls, "aggregated_text", 2), stop_words(spark, data_dir), ["word1", "word2"])
    if word is None:
        target = (
            grams.groupBy("word2").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("word2").asc()).limit(1).select("word2").scalar()
        )
    else:
        target = F.lit(word)
    hits = grams.filter(F.col("word2") == target).select("speaker", F.col("word1").alias("neighbour"))
    return hits.groupBy("speaker", "neighbour").agg(F.count(F.lit(1)).alias("n"))


def change_from_previous(counts: DataFrame, docs: DataFrame, doc: str, series: str, order: str, term: str = "word", n: str = "n") -> DataFrame:
    """How far each document's words differ from those of the document before it in its series.

    ``counts`` has one row per document and term, ``docs`` one per document
    with its series and its place in ``order`` (ties go by ``doc``); documents
    without terms are left out.  Adds ``previous``, ``similarity`` (cosine of
    the two rows of counts) and ``new_share`` (share of a document's distinct
    terms that the previous one lacks), all null for the first of a series.

    Neighbours come from one numbering of all documents, and counts meet by
    document and term, so that no task holds a whole series.
    """
    square = F.col(n).cast("double") * F.col(n)
    sizes = counts.groupBy(doc).agg(F.sum(square).alias("squares"), F.count(F.lit(1)).alias("terms"))
    numbered = materialize(global_index(docs.join(sizes, doc), [series, order, doc], "place"))
    before = numbered.select(
        (F.col("place") + 1).alias("place"), F.col(series).alias("__series"), F.col(doc).alias("previous"), F.col("squares").alias("previous_squares")
    )
    linked = materialize(
        numbered.join(before, "place", "left").withColumn("__same", F.col(series).eqNullSafe(F.col("__series")))
        .withColumn("previous", F.when(F.col("__same"), F.col("previous"))).drop("place", "__series", "__same")
    )
    wanted = counts.join(linked.filter("previous IS NOT NULL").select(doc, "previous"), doc)
    held = counts.select(F.col(doc).alias("previous"), term, F.col(n).alias("__earlier"))
    shared = wanted.join(held, ["previous", term]).groupBy(doc).agg(
        F.sum(F.col(n).cast("double") * F.col("__earlier")).alias("product"), F.count(F.lit(1)).alias("common")
    )
    similarity = F.coalesce("product", F.lit(0.0)) / F.sqrt(F.col("squares") * F.col("previous_squares"))
    new_share = (F.col("terms") - F.coalesce("common", F.lit(0))) / F.col("terms")
    compared = F.col("previous").isNotNull()
    return linked.join(shared, doc, "left").select(
        *docs.columns, "previous", F.when(compared, similarity).alias("similarity"), F.when(compared, new_share).alias("new_share")
    )


def call_language_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each company's non-stop words change from one earnings call to its next."""
    calls = read_table(spark, data_dir, "call_transcripts", ["call_id", "company", "call_date", "aggregated_text"])
    dated = spread(calls.withColumn("call_date", iso_date("call_date")).filter("call_date IS NOT NULL"))
    tokens = remove_stop_words(words(dated.select("call_id", "aggregated_text"), "aggregated_text"), stop_words(spark, data_dir))
    counts = materialize(fq.term_counts(tokens, ["call_id"]))
    changes = change_from_previous(counts, dated.select("call_id", "company", "call_date"), "call_id", "company", "call_date")
    return changes.withColumnRenamed("previous", "previous_call_id")
