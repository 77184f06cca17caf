"""Analyses without a SQL statement: checked against exact answers, their stated error, or held-out data."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lexispark.plans import books, calls, ngrams, pairs, reviews


@pytest.fixture(scope="module")
def mid_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_vocabulary_estimate_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    est = {r.book_id: r.distinct_words for r in books.book_vocabulary_estimate(spark, data_dir).collect()}
    exact = {
        r.book_id: r.n
        for r in books.book_words(spark, data_dir).groupBy("book_id").agg(F.count_distinct("word").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for book, n in exact.items():
        assert abs(est[book] - n) <= 0.05 * n


def test_length_quantiles_within_one_percent_of_rank(spark, odd_dir):
    got = reviews.review_length_quantiles(spark, odd_dir).toPandas()
    prepared = reviews.review_preparation(spark, odd_dir).filter(F.col("review_day").isNotNull())
    lengths = prepared.select(F.year("review_day").alias("year"), "length").toPandas()
    assert set(got.year) == set(lengths.year)
    for row in got.itertuples():
        values = np.sort(lengths[lengths.year == row.year].length.dropna().to_numpy())
        n = len(lengths[lengths.year == row.year])
        assert row.reviews == n
        m = len(values)
        lo = np.searchsorted(values, row.value, "left")
        hi = np.searchsorted(values, row.value, "right")
        target = row.p * m
        assert lo - 0.01 * m <= target <= hi + 0.01 * m


def test_heavy_hitters_meet_their_guarantee(spark, small_dir):
    exact = ngrams.bigram_counts(spark, small_dir).toPandas()
    total = exact.n.sum()
    got = ngrams.frequent_bigrams_approx(spark, small_dir, support=0.0005).toPandas()
    merged = got.merge(exact, on=["word1", "word2"], suffixes=("", "_exact"))
    assert len(merged) == len(got)
    assert (merged.n_exact >= 0.00025 * total).all()
    assert (abs(merged.n - merged.n_exact) <= 0.0001 * total).all()
    must = exact[exact.n >= 0.0005 * total]
    assert set(zip(must.word1, must.word2)) <= set(zip(got.word1, got.word2))


def test_review_sample_is_exact_and_repeatable(spark, odd_dir):
    a = reviews.review_sample(spark, odd_dir, n=7, seed=11).toPandas()
    b = reviews.review_sample(spark.newSession(), odd_dir, n=7, seed=11).toPandas()
    c = reviews.review_sample(spark, odd_dir, n=7, seed=12).toPandas()
    assert len(a) == 7 and a.review_id.is_unique
    assert sorted(a.review_id) == sorted(b.review_id)
    assert sorted(a.review_id) != sorted(c.review_id)
    raw = spark.read.parquet(f"{odd_dir}/resto_reviews.parquet").toPandas()
    latest = raw.sort_values("scraped_at").groupby("review_id").tail(1).set_index("review_id").review_text
    for row in a.itertuples():
        assert (row.review_text is None and latest[row.review_id] is None) or row.review_text == latest[row.review_id]


def test_speaker_analyses_cover_all_speakers_unless_some_are_chosen(spark, mid_dir):
    spoken = calls.speaker_calls(spark, mid_dir).filter("aggregated_text RLIKE '[a-z]'")
    everyone = {r.speaker for r in spoken.select("speaker").distinct().collect()}
    assert len(everyone) > 4 and None not in everyone
    found = calls.speaker_distinctive_terms(spark, mid_dir)
    assert {r.speaker for r in found.select("speaker").distinct().collect()} == everyone
    some = sorted(everyone)[:2]
    chosen = calls.speaker_distinctive_terms(spark, mid_dir, some)
    assert {r.speaker for r in chosen.select("speaker").distinct().collect()} == set(some)


def test_speaker_share_table_is_the_comparison_pivoted(spark, small_dir):
    comp = calls.speaker_frequency_comparison(spark, small_dir).toPandas()
    wide = calls.speaker_share_table(spark, small_dir).toPandas()
    speakers = sorted(comp.speaker.unique())
    assert len(wide) == comp.word.nunique(dropna=False)
    base = comp.drop_duplicates("word").set_index("word").baseline_share
    for row in wide.itertuples():
        want = base.get(row.word) if row.word is not None else comp[comp.word.isna()].baseline_share.iloc[0]
        assert (pd.isna(row.baseline_share) and pd.isna(want)) or math.isclose(row.baseline_share, want)
    assert len(wide.columns) == 2 + len(speakers)


def test_speaker_correlation_matches_numpy(spark, mid_dir):
    comp = calls.speaker_frequency_comparison(spark, mid_dir).toPandas()
    got = calls.speaker_frequency_correlation(spark, mid_dir).toPandas().set_index("speaker")
    checked = 0
    for speaker, rows in comp.groupby("speaker"):
        both = rows.dropna(subset=["share", "baseline_share"])
        assert got.loc[speaker, "n"] == len(both)
        if len(both) > 3 and both.share.std() > 0 and both.baseline_share.std() > 0:
            checked += 1
            r = np.corrcoef(both.share, both.baseline_share)[0, 1]
            assert got.loc[speaker, "r"] == pytest.approx(r)
            t = r * math.sqrt((len(both) - 2) / (1 - r * r))
            assert got.loc[speaker, "t"] == pytest.approx(t)
            assert 0 <= got.loc[speaker, "p"] <= 1
        elif len(both) < 2:
            assert pd.isna(got.loc[speaker, "r"])
    assert checked > 0


def test_word_clusters_are_the_components_of_the_graph(spark, odd_dir):
    edges = pairs.correlation_graph(spark, odd_dir, above=0.1, book_id=7, min_n=5).toPandas()
    clusters = pairs.word_clusters(spark, odd_dir, above=0.1, book_id=7, min_n=5).toPandas()
    assert len(edges) > 0
    label = dict(zip(clusters.word, clusters.cluster))
    assert set(label) == set(edges.item1) | set(edges.item2)
    for a, b in zip(edges.item1, edges.item2):
        assert label[a] == label[b]
    for cluster, group in clusters.groupby("cluster"):
        assert cluster == min(group.word) and (group["size"] == len(group)).all()

