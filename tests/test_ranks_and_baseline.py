"""Ranks within documents, and word shares beside a baseline speaker who is not among the chosen ones."""

from __future__ import annotations

import pytest

from lexispark.operators import frequency
from lexispark.operators.frequency import term_frequency, word_ranks
from lexispark.plans import calls


@pytest.mark.parametrize("top", [None, 2])
def test_ranks_are_distinct_and_start_anew_in_each_document(spark, top):
    rows = [("a", "x", 3), ("a", "y", 3), ("a", "z", 9), ("b", "x", 1), (None, "y", 2), (None, "x", 4)]
    got = word_ranks(spark.createDataFrame(rows, "doc string, word string, n long"), ["doc"], top=top)
    want = {("a", "z", 9, 1), ("a", "x", 3, 2), ("a", "y", 3, 3), ("b", "x", 1, 1), (None, "x", 4, 1), (None, "y", 2, 2)}
    assert {tuple(r) for r in got.collect()} == {r for r in want if top is None or r[3] <= top}


@pytest.mark.parametrize("few", [3, 2])
def test_only_few_documents_are_sent_to_every_task(spark, monkeypatch, few):
    monkeypatch.setattr(frequency, "_FEW_DOCUMENTS", few)
    rows = [("a", "x", 1), ("a", "y", 3), ("b", "x", 2), (None, "x", 5)]
    counts = spark.createDataFrame(rows, "doc string, word string, n long")
    shares, ranks = term_frequency(counts, ["doc"]), word_ranks(counts, ["doc"])
    assert {tuple(r) for r in shares.collect()} == {("a", "x", 1, 4, 0.25), ("a", "y", 3, 4, 0.75), ("b", "x", 2, 2, 1.0)}
    assert {tuple(r) for r in ranks.collect()} == {("a", "y", 3, 1), ("a", "x", 1, 2), ("b", "x", 2, 1), (None, "x", 5, 1)}
    for joined in (shares, ranks):
        assert ("strategy=broadcast" in joined._jdf.queryExecution().optimizedPlan().toString()) == (few == 3)


def test_a_baseline_outside_the_chosen_speakers_has_its_shares(spark, odd_dir):
    first, second, third = calls.default_speakers(calls.read_table(spark, odd_dir, "call_transcripts", ["speaker"]))
    both = calls.speaker_frequency_comparison(spark, odd_dir, [first, second, third], third).filter("share IS NOT NULL").toPandas()
    apart = calls.speaker_frequency_comparison(spark, odd_dir, [first, second], third).filter("share IS NOT NULL").toPandas()
    assert apart.baseline_share.notna().any()
    keys = ["speaker", "word"]
    assert both.sort_values(keys, ignore_index=True).equals(apart.sort_values(keys, ignore_index=True))
