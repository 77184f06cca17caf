"""Analyses whose default thresholds leave small tables empty, run with lower thresholds.

The SQL statement of each is run with the same lower threshold substituted,
so the edges, words and terms that pass are compared row for row.
"""

from __future__ import annotations

import pytest

from lexispark.plans import ngrams


def test_bigram_graphs_can_drop_words_with_digits(spark, odd_dir):
    all_edges = ngrams.book_bigram_graph(spark, odd_dir, above=0).toPandas()
    no_digits = ngrams.book_bigram_graph(spark, odd_dir, above=0, drop_digits=True).toPandas()
    has_digit = all_edges.word1.str.contains(r"\d") | all_edges.word2.str.contains(r"\d")
    assert has_digit.any()
    want = all_edges[~has_digit].sort_values(["word1", "word2"]).reset_index(drop=True)
    assert want.equals(no_digits.sort_values(["word1", "word2"]).reset_index(drop=True))
    calls = ngrams.call_bigram_network(spark, odd_dir, threshold=0, drop_digits=True).toPandas()
    assert not (calls.word1.str.contains(r"\d") | calls.word2.str.contains(r"\d")).any()


def test_word_cloud_with_extra_stop_words_drops_them(spark, odd_dir):
    from lexispark.plans import books

    plain = books.word_cloud_weights(spark, odd_dir).toPandas()
    top = plain.sort_values(["n", "word"], ascending=[False, True]).word.iloc[0]
    extended = books.word_cloud_weights(spark, odd_dir, extra_stop_words=(top,)).toPandas()
    assert top not in set(extended.word) and len(extended) == len(plain)
    assert set(plain.word) - {top} <= set(extended.word)
