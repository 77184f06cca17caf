"""Physical plans: no Python on the token path, lexicon joins broadcast, scans pruned and filtered."""

from __future__ import annotations

import pytest

from lexispark.plans import books, ngrams, sentiment


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "build",
    [books.book_distinctive_terms, sentiment.book_sentiment_arc, ngrams.bigram_counts, sentiment.call_sentiment_by_quarter],
)
def test_token_paths_stay_in_the_jvm(spark, small_dir, build):
    text = plan_text(build(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_lexicon_and_stop_word_joins_are_broadcast(spark, small_dir):
    arc = plan_text(sentiment.book_sentiment_arc(spark, small_dir))
    assert "BroadcastHashJoin" in arc
    grams = plan_text(ngrams.bigram_counts(spark, small_dir))
    assert "BroadcastHashJoin" in grams and "LeftAnti" in grams
    assert "SortMergeJoin" not in grams


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan_text(sentiment.call_sentiment_by_quarter(spark, small_dir))
    assert "ReadSchema: struct<company:string,quarter:string,aggregated_text:string>" in text
    lines = plan_text(books.emphasis_line_search(spark, small_dir))
    pushed = lines.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert {"IsNotNull(text)", "IsNotNull(book_id)", "IsNotNull(line_no)"} <= {f.strip() for f in pushed.split(",")}
