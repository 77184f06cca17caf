"""The streams on made-up scrapes and feeds: which copy of a review or article counts, and what stale copies change."""

from __future__ import annotations

import datetime
import re

from lexispark.session import new_output_dir
from lexispark.streaming import reviews as review_stream

TS = datetime.datetime


def scrape(review_id, resto_id, text, date, overall, scraped_at):
    # Made-up scraped review rows in the raw export layout.
    return (review_id, resto_id, text, date, None, None, None, None, None, None, overall, None, scraped_at)


def land(spark, rows, folder):
    spark.createDataFrame(rows, review_stream.RAW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_newer_copy_moves_a_review_and_stale_copy_is_ignored(spark):
    landing = new_output_dir(spark, "review_landing_test")
    state = new_output_dir(spark, "review_state_test")
    land(spark, [
        scrape(1, 10, "b'Lekker gegeten'", "3-12-2019", "8,0", TS(2019, 12, 5)),
        scrape(2, 10, "b'Prima avond'", "4-12-2019", "6,0", TS(2019, 12, 6)),
        scrape(3, 11, "b'Nee'", "4-12-2019", "2,0", TS(2019, 12, 6)),
    ], landing)
    review_stream.update_monthly_counts(spark, landing, state)
    first = sorted(tuple(r) for r in review_stream.monthly_counts(spark, state).collect())
    assert first == [(10, "201912", 2, 7.0)]

    land(spark, [scrape(1, 10, "b'Lekker gegeten'", "3 jan 2020", "9,0", TS(2020, 1, 10))], landing)
    land(spark, [scrape(1, 10, "b'Oud'", "3-11-2019", "1,0", TS(2019, 12, 1))], landing)
    review_stream.update_monthly_counts(spark, landing, state)
    second = sorted(tuple(r) for r in review_stream.monthly_counts(spark, state).collect())
    assert second == [(10, "201912", 1, 6.0), (10, "202001", 1, 9.0)]


def test_scrapes_of_one_file_are_cleaned_by_many_tasks_without_python(spark):
    raw = spark.createDataFrame([scrape(1, 10, "b'Lekker'", "3-12-2019", "8,0", TS(2019, 12, 5))], review_stream.RAW_SCHEMA).coalesce(1)
    plan = review_stream.current_reviews(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("regexp_replace") < plan.index("RepartitionByExpression") and "Python" not in plan
    assert "regexp_replace" not in plan[plan.index("RepartitionByExpression") :]


def feed(feed_id, company, fetched_at, *articles):
    # Made-up news feeds with made-up articles: (id, heading, time, text).
    return (feed_id, company, None, fetched_at, list(articles))
