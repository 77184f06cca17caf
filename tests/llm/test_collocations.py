"""Mined phrases against counting every run of words with plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexispark.llm import collocations as mining
from lexispark.llm import key_filters
from lexispark.llm.collocations import collocations

PIECES, WORDS = re.compile("[.,;:!?\n\v\f\r]"), re.compile("[^ \t]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows, max_words: int, min_count: int, covered: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in (("und" if lang is None else lang, text) for lang, text in rows):
        for piece in PIECES.split((text or "").translate(LOWER)):
            words = WORDS.findall(piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, n in counts.items():
        phrases = {p: a for p, a in n.items() if len(p) > 1 and a >= min_count}
        longest = Counter()
        for p, a in phrases.items():
            for inner in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                longest[inner] = max(longest[inner], a)
        found = []
        for p, a in phrases.items():
            if not longest[p] or 100 * longest[p] < covered * a:
                score, k = min((1_000_000 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, r, p.decode(), -a, left, right, totals[lang], -s) for r, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple[str | None, str | None]]:
    draw = random.Random(5)
    words = ["New", "York", "city", "the", "THE", "é\u00a0b", "Ünder", "a\x01", '"q"', "red", "tape", "of", "of"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", " - "]) for _ in range(60)) for _ in range(120)]
    made = [(draw.choice(["en", "en", "de", "", None]), t) for t in texts]
    return [*made, *made[:9], ("en", None), (None, None), ("en", ""), ("xx", " \t.\n"), ("en", "New York city " * 5000)]


@pytest.mark.parametrize("max_words, covered, block", [(3, 50, 1_000_000), (4, 90, 500)])
def test_phrases_match_counting_all_runs(spark, rows, monkeypatch, max_words, covered, block):
    monkeypatch.setattr(mining, "BLOCK_WORDS", block)
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, phrase string").repartition(3)
    found = collocations(table, max_words=max_words, min_count=5, covered_percent=covered, top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain(rows, max_words, 5, covered, 40)


def test_a_full_filter_costs_time_but_changes_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(key_filters, "MOST_BITS", 64)
    found = collocations(spark.createDataFrame(rows, "lang string, text string"), min_count=5)
    assert sorted(map(tuple, found.collect())) == plain(rows, 3, 5, 50, 2000)


def test_no_texts_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_007, 4_000_000_019, 5_000_000_029
    counts = [[("en", "x", 1, left), ("en", "y", 1, right)], [("en", "x y", 2, a)]]
    tables = [spark.createDataFrame(c, "lang string, phrase string, size int, n long") for c in counts]
    assert mining._scored(tables, 50).first()["score"] == 1_000_000 * a * a // (left * right)


def test_filters_let_all_counted_phrases_pass(spark):
    phrases = [("en", f"word{k} w{k % 7}") for k in range(500)]
    held = mining._filter(spark.createDataFrame(phrases, "lang string, phrase string").withColumn("n", F.lit(10)), 2)
    words = [np.concatenate([mining.word_hashes(p.split()[k].encode()) for _, p in phrases]) for k in (0, 1)]
    assert key_filters.passes(held, mining.phrase_hashes(["en"], words)).all()
    assert key_filters.passes(held, mining.phrase_hashes(["de"], words)).mean() < 0.1


def test_files_of_occurrences_hold_few_blocks(spark, rows, monkeypatch, tmp_path):
    monkeypatch.setattr(mining, "new_output_dir", lambda *_: f"{tmp_path}/words")
    collocations(spark.createDataFrame(rows, "lang string, text string").coalesce(1), min_count=5)
    held = spark.read.parquet(f"{tmp_path}/words").groupBy(F.input_file_name()).count().agg(F.sum("count"), F.max("count")).first()
    assert tuple(held) == (len({lang for lang, _ in rows}), 4)
