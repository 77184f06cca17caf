"""Merging batches into stored tables: replays, late and stale rows, time zones, and late news feeds."""

from __future__ import annotations

import datetime
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lexispark.plans.reviews import review_upsert
from lexispark.session import new_output_dir
from lexispark.sources.snapshots import commits, compact, merge_batches, read_latest

KEY = ["review_id"]


def stored(spark, table) -> pd.DataFrame:
    rows = read_latest(spark, table, KEY, "scraped_at").toPandas()
    return rows.sort_values(KEY).reset_index(drop=True)


def test_replayed_and_stale_batches_change_nothing(spark, odd_dir):
    table, day = new_output_dir(spark, "merge-test"), F.to_date("scraped_at")
    raw = spark.read.parquet(f"{odd_dir}/resto_reviews.parquet")
    merge_batches(spark, table, raw)
    first = stored(spark, table)
    assert len(first) == raw.select("review_id").distinct().count()
    merge_batches(spark, table, raw.filter(day == raw.select(F.min(day)).scalar()))
    stale = raw.withColumn("scraped_at", F.col("scraped_at") - F.expr("INTERVAL 1 DAY")).withColumn("review_text", F.lit("stale"))
    merge_batches(spark, table, stale)
    pd.testing.assert_frame_equal(first, stored(spark, table))
    compact(spark, table, KEY, "scraped_at")
    assert len(commits(spark, table)) == 1
    pd.testing.assert_frame_equal(first, stored(spark, table))


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_no_review_is_lost_in_any_time_zone(spark, small_dir, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        raw = spark.read.parquet(f"{small_dir}/resto_reviews.parquet")
        assert review_upsert(spark, small_dir).count() == raw.select("review_id").distinct().count()
    finally:
        monkeypatch.undo()
        time.tzset()


def test_news_stream_moves_an_article_when_an_earlier_copy_arrives_late(spark, tmp_path_factory):
    from lexispark.streaming import news as news_stream

    # Made-up feeds: article a1 first arrives from a later fetch of company B, then from an earlier fetch of A.
    schema = news_stream.FEED_SCHEMA
    ts = datetime.datetime
    late = [(2, "B", "BB", ts(2021, 1, 2), [("a1", "h", ts(2020, 12, 31, 10), "alpha beta")])]
    early = [(1, "A", "AA", ts(2021, 1, 1), [("a1", "h", ts(2020, 12, 31, 10), "alpha beta"), ("a2", None, None, "gamma")])]
    landing = new_output_dir(spark, "news_landing_test")
    state = new_output_dir(spark, "news_state_test")
    stop = spark.createDataFrame([("beta",)], "word string")
    spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(landing)
    news_stream.update_word_counts(spark, landing, stop, state)
    spark.createDataFrame(early, schema).coalesce(1).write.mode("append").parquet(landing)
    news_stream.update_word_counts(spark, landing, stop, state)
    got = sorted(tuple(r) for r in news_stream.word_counts(spark, state).collect())
    assert got == [("A", datetime.date(2020, 12, 31), "alpha", 1)]
