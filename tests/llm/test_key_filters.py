"""Filters hold all their keys and little else, and dropping near copies with them loses no row."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from lexispark.llm import key_filters
from lexispark.llm.key_filters import may_be_in
from lexispark.llm.near_duplicates import near_duplicates, without_near_copies


def test_all_keys_and_few_others_pass(spark, monkeypatch):
    table = spark.range(6000).withColumn("key", F.xxhash64("id"))
    keys = table.filter("id % 3 = 0")
    found = table.filter(may_be_in(keys, F.col("key")))
    assert found.filter("id % 3 = 0").count() == 2000 and found.count() < 2200
    assert table.filter(may_be_in(keys.limit(0), F.col("key"))).count() == 0
    monkeypatch.setattr(key_filters, "MOST_BITS", 64)
    assert table.filter(may_be_in(keys, F.col("key"))).count() == 6000


def test_one_row_of_each_class_stays(spark):
    long = " ".join(f"word{k}" for k in range(100))
    texts = [long, long, long + " more", "alone", None, "", "alone too", "alone", "twice", "twice"]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(8, "twice", "y"), (None, "no id", "x"), (None, "no id", "x"), (None, "alone", "x"), (6, "other text", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    kept = near_duplicates(docs).filter("kept").select("doc_id", "digest").collect()
    found = without_near_copies(docs)
    assert found.columns == docs.columns
    assert Counter(map(tuple, found.select("doc_id", F.md5(F.coalesce("text", F.lit("")))).collect())) == Counter(map(tuple, kept))
    assert without_near_copies(docs.limit(0)).count() == 0
