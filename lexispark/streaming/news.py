"""Word counts per company and article day, kept up to date as news feeds stream in.

Feeds repeat articles.  A keyed state per article id remembers which fetch
of the article currently counts: the earliest (ties: lower feed_id).  A
first sighting emits the article with sign +1.  A copy from an earlier fetch
of another company moves the article: -1 under the old company, +1 under the
new one; copies of an article carry the same content, so the new copy's text
stands for both.  Any other copy emits nothing.  The words of emitted
articles are counted per micro-batch, signs included, into per-batch delta
folders, and the counts are their sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lexispark.operators.stopwords import remove_stop_words
from lexispark.operators.tokens import words
from lexispark.plans.news import FEED_SCHEMA
from lexispark.streaming.deltas import delta_writer, run_until_caught_up, summed_deltas

ARTICLE_SCHEMA = "sign int, company string, datetimestamp timestamp, text string"
STATE_SCHEMA = "fetched_at timestamp, feed_id bigint, company string"
DELTA_SCHEMA = "company string, day date, word string, n bigint"


def feed_articles(feeds: DataFrame) -> DataFrame:
    """One row per article copy in a feed: id, fetch, company, time and text."""
    return feeds.select("feed_id", "company", "fetched_at", F.inline("articles")).select(
        "id", "feed_id", "company", "fetched_at", "datetimestamp", "text"
    )


def _order(fetched_at, feed_id) -> tuple:
    """Puts earlier fetches first, then lower feed ids; missing values come last."""
    return (fetched_at is None, fetched_at, feed_id is None, feed_id)


def first_fetch_articles(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit an article the first time it is seen, and move it when an earlier fetch turns up."""
    copies = [copy for rows in batches for copy in rows["copy"]]
    first = min(copies, key=lambda copy: _order(copy["fetched_at"], copy["feed_id"]))
    signs = [(1, first["company"])]
    if state.exists:
        old_ts, old_feed, old_company = state.get
        if _order(first["fetched_at"], first["feed_id"]) >= _order(old_ts, old_feed):
            return
        signs = [(-1, old_company), *signs] if old_company != first["company"] else []
    state.update((first["fetched_at"], first["feed_id"], first["company"]))
    if signs:
        out = [(*sign, first["datetimestamp"] or pd.NaT, first["text"]) for sign in signs]
        yield pd.DataFrame(out, columns=["sign", "company", "datetimestamp", "text"])


def article_changes(stream: DataFrame) -> DataFrame:
    """Signed article rows from a stream of feed rows.

    Most articles come alone, and pandas takes a fixed time per article and
    column, longest for timestamps.  So a copy goes to Python as one struct.
    """
    copy = F.struct("fetched_at", "feed_id", "company", "datetimestamp", "text").alias("copy")
    return feed_articles(stream).select("id", copy).groupBy("id").applyInPandasWithState(
        first_fetch_articles, ARTICLE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def _counter(stop: DataFrame):
    def count(batch: DataFrame) -> DataFrame:
        dated = batch.filter(F.col("datetimestamp").isNotNull()).select(
            "sign", "company", F.to_date("datetimestamp").alias("day"), "text"
        )
        toks = remove_stop_words(words(dated, "text"), stop)
        return toks.groupBy("company", "day", "word").agg(F.sum("sign").cast("long").alias("n"))

    return count


def update_word_counts(spark: SparkSession, source_dir: str, stop: DataFrame, state_dir: str, files_per_batch: int = 1):
    """Process every feed file now in ``source_dir``; resumable from ``state_dir`` after a stop."""
    stream = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = article_changes(stream).writeStream.outputMode("append").foreachBatch(
        delta_writer(f"{state_dir}/deltas", _counter(stop.cache()))
    )
    return run_until_caught_up(writer, f"{state_dir}/checkpoint")


def word_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(company, day, word, n)`` as of the last processed batch."""
    sums = summed_deltas(spark, f"{state_dir}/deltas", DELTA_SCHEMA, ["company", "day", "word"], ["n"])
    return sums.filter(F.col("n") > 0).select("company", "day", "word", F.col("n").cast("long").alias("n"))
