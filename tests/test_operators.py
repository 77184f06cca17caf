"""Operators on small hand-built rows, checked against brute-force Python."""

from __future__ import annotations

import datetime
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lexispark.functions.text import clean_review, parse_day_first_date, review_validity, word_array
from lexispark.operators import frequency as fq
from lexispark.operators import pairs as pr
from lexispark.operators.graph import connected_components
from lexispark.operators.matrix import document_index, matrix_to_cells, summed_cells, to_matrix, vocabulary
from lexispark.operators.positions import global_index, number_rows
from lexispark.operators.tokens import ngrams, segment_counts, sentences, words
from lexispark.operators.trends import loess_fit


def test_words_keep_apostrophes_numbers_and_underscores(spark):
    rows = [(1, "Don't stop_ 3.14, well-worn _emphasis_ café’s"), (2, None), (3, ""), (4, "   ")]
    df = spark.createDataFrame(rows, "id int, text string")
    got = words(df, pos="pos").orderBy("id", "pos").collect()
    assert [(r.id, r.pos, r.word) for r in got] == [
        (1, 1, "don't"), (1, 2, "stop_"), (1, 3, "3.14"), (1, 4, "well"), (1, 5, "worn"),
        (1, 6, "_emphasis_"), (1, 7, "café’s"),
    ]


def test_long_token_does_not_blow_the_regex_stack(spark):
    text = "a1" * 50_000
    df = spark.createDataFrame([(1, text)], "id int, text string")
    assert words(df).count() == 1


def test_ngrams_stay_within_a_row(spark):
    df = spark.createDataFrame([(1, "a b c"), (2, "d"), (3, None), (4, "e f")], "id int, text string")
    got = sorted((r.id, r.word1, r.word2) for r in ngrams(df, n=2).collect())
    assert got == [(1, "a", "b"), (1, "b", "c"), (4, "e", "f")]
    tri = ngrams(df, n=3, joined="gram").collect()
    assert [r.gram for r in tri] == ["a b c"]


def test_sentences_keep_punctuation(spark):
    df = spark.createDataFrame([(1, "Hi there. How are you?  Fine!"), (2, None)], "id int, text string")
    got = [r.sentence for r in sentences(df).orderBy("sentence_pos").collect()]
    assert got == ["hi there.", "how are you?", "fine!"]


def test_segment_counts_match_joining_and_splitting(spark):
    rng = random.Random(3)
    pieces = ["Chapter", "CHAPTER 1", "CHAPTER X", "text", "", "Chapter Chapter", "chapter 2", "x CHAPTER I y"]
    rows = []
    for book in range(5):
        for line in range(rng.randint(1, 12)):
            rows.append((book, line * 2, rng.choice(pieces + [None])))
    df = spark.createDataFrame(rows, "book int, line_no int, text string")
    got = {r.book: r.chapters for r in segment_counts(df, ["book"], "line_no", r"Chapter|CHAPTER [\dIVXLC]").collect()}
    want = {}
    for book in {r[0] for r in rows}:
        texts = [t for b, _, t in sorted(rows) if b == book and t is not None]
        if not texts:
            continue
        joined = "\n".join(texts)
        want[book] = len([p for p in re.split(r"Chapter|CHAPTER [\dIVXLC]", joined) if p != ""])
    assert got == want


@pytest.mark.parametrize("rows_per_block", [1, 3, 1000])
def test_number_rows_equals_a_plain_row_number(spark, rows_per_block):
    rng = random.Random(rows_per_block)
    rows = [(g, k, rng.random() < 0.3) for g in range(3) for k in rng.sample(range(200), 40 if g else 5)]
    df = spark.createDataFrame(rows, "g int, k long, flag boolean")
    got = number_rows(df, ["g"], "k", out="pos", flag=F.col("flag"), flag_out="running", rows_per_block=rows_per_block)
    got = {(r.g, r.k): (r.pos, r.running) for r in got.collect()}
    want = {}
    for g in {r[0] for r in rows}:
        running = 0
        for i, (_, k, flag) in enumerate(sorted(r for r in rows if r[0] == g), start=1):
            running += flag
            want[(g, k)] = (i, running)
    assert got == want


def test_global_index_numbers_in_code_point_order(spark):
    terms = ["b", "a", "Z", "é", "ab", "", "zz", "Ä"]
    df = spark.createDataFrame([(t,) for t in terms], "term string")
    got = {r["term"]: r["index"] for r in global_index(df, "term", partitions=3).collect()}
    assert got == {t: i for i, t in enumerate(sorted(terms))}


def test_tf_idf_and_top_k_keep_ties(spark):
    rows = [("d1", "x", 2), ("d1", "y", 2), ("d1", "z", 1), ("d2", "x", 1), ("d2", "w", 3)]
    df = spark.createDataFrame(rows, "doc string, term string, n long")
    weighted = {(r.doc, r.term): r.tf_idf for r in fq.tf_idf(df, ["doc"], "term").collect()}
    assert weighted[("d1", "x")] == 0.0
    assert weighted[("d1", "y")] == pytest.approx(2 / 5 * np.log(2))
    top = fq.top_k_per_group(fq.tf_idf(df, ["doc"], "term"), ["doc"], "tf_idf", 1).collect()
    assert sorted((r.doc, r.term) for r in top) == [("d1", "y"), ("d2", "w")]
    counts = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1)], "w string, n long")
    assert sorted(r.w for r in fq.top_k_overall(counts, "n", 1).collect()) == ["a", "b"]


@pytest.mark.parametrize("only_meeting, chosen", [(False, None), (True, None), (False, ["w3", "w17", "none"])])
def test_grouped_pairs_match_brute_force_without_shuffling_pairs(spark, only_meeting, chosen):
    rng = random.Random(7)
    vocab = [f"w{k}" for k in range(40)]
    sections = [set(rng.sample(vocab, rng.randint(1, 6))) for _ in range(60)] + [set(vocab[:30])]
    pres = spark.createDataFrame([(s, w) for s, ws in enumerate(sections) for w in ws], "feature long, item string")
    items1 = chosen and spark.createDataFrame([(w,) for w in chosen], "item string")
    pairs = pr.grouped_pairs(pres, items1, only_meeting, group_items=3)
    holds = {w: {s for s, ws in enumerate(sections) if w in ws} for w in vocab}
    every = [(x, y, len(holds[x]), len(holds[y]), len(holds[x] & holds[y])) for x in chosen or vocab if x in holds for y in vocab if x != y]
    assert sorted(map(tuple, pairs.collect())) == sorted(p for p in every if p[-1] or not only_meeting)
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan[: plan.index("FlatMapGroupsInArrow")]


def test_two_groups_are_counted_once_for_both_orders(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, "a"), (2, "b"), (2, "c"), (3, "c"), (None, "a")]
    pairs = pr.grouped_pairs(spark.createDataFrame(rows, "feature long, item string"), group_items=1)
    met = {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1}
    holds = {"a": 3, "b": 2, "c": 2}
    want = [(*p, holds[p[0]], holds[p[1]], n) for (x, y), n in met.items() for p in ((x, y), (y, x))]
    assert sorted(map(tuple, pairs.collect())) == sorted(want)
    assert "(group1" in (plan := pairs._jdf.queryExecution().optimizedPlan().toString()) and " <= group2" in plan


def test_pair_counts_and_phi_match_brute_force(spark):
    rng = random.Random(5)
    vocab = list("abcdefg")
    sections = {s: set(rng.sample(vocab, rng.randint(1, 5))) for s in range(30)}
    rows = [(s, w) for s, ws in sections.items() for w in ws for _ in range(rng.randint(1, 2))]
    toks = spark.createDataFrame(rows, "section long, word string")
    pres = pr.presence(toks)
    got = {(r.item1, r.item2): r.n for r in pr.pair_counts(pres).collect()}
    split = {(r.item1, r.item2): r.n for r in pr.pair_counts(pres, pairs_per_task=2).collect()}
    assert split == got
    want = {}
    for ws in sections.values():
        for a in ws:
            for b in ws:
                if a != b:
                    want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want
    kept = spark.createDataFrame([(w,) for w in vocab], "item string")
    corr = {(r.item1, r.item2): r.correlation for r in pr.pair_correlation(pres, kept).collect()}
    n = len(sections)
    for a in vocab:
        for b in vocab:
            if a == b:
                continue
            x = np.array([a in sections[s] for s in sections], dtype=float)
            y = np.array([b in sections[s] for s in sections], dtype=float)
            if x.std() == 0 or y.std() == 0:
                assert corr[(a, b)] is None
            else:
                assert corr[(a, b)] == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert len(corr) == len(vocab) * (len(vocab) - 1)
    assert n == 30


def test_connected_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "g"), ("g", "h"), ("h", "f"), ("x", "y"), ("y", "z"), ("z", "w")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.word: (r.cluster, r.size) for r in connected_components(df, "src", "dst").collect()}
    parent = {}

    def find(v):
        parent.setdefault(v, v)
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in {x for e in edges for x in e}:
        members.setdefault(find(v), []).append(v)
    want = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    assert got == want


def test_matrix_round_trip_loses_nothing(spark):
    rows = [("d1", "b", 1.0), ("d1", "a", 2.0), ("d1", "a", 1.0), ("d2", "c", 5.0), ("d2", "b", -1.0), ("d3", "a", 0.0)]
    cells = summed_cells(spark.createDataFrame(rows, "document string, term string, count double"))
    vocab = vocabulary(cells)
    matrix = to_matrix(cells, vocab, document_index(cells)).collect()
    by_doc = {r.document: (r.doc_index, r.size, list(r.indices), list(r.values)) for r in matrix}
    assert by_doc == {"d1": (0, 3, [0, 1], [3.0, 1.0]), "d2": (1, 3, [2], [5.0])}
    back = sorted(tuple(r) for r in matrix_to_cells(spark.createDataFrame(matrix), vocab).collect())
    assert back == [("d1", "a", 3.0), ("d1", "b", 1.0), ("d2", "c", 5.0)]


def test_loess_reproduces_a_quadratic_and_flags_thin_series():
    x = np.arange(1990, 2010, dtype=float)
    y = 0.5 + 0.01 * (x - 2000) + 0.002 * (x - 2000) ** 2
    assert np.allclose(loess_fit(x, y), y)
    assert np.isnan(loess_fit(np.array([1.0, 2.0, 3.0]), np.array([1.0, 2.0, 1.0]))).all()


# Made-up scraped review texts and dates, including odd rows, for the cleaning rules.
REVIEWS = [
    ("b'Lekker gegeten!\\nSnel'", "lekker gegeten snel", 1),
    ("b'Ok'", "ok", 1),
    ("b'Nee'", "nee", 0),
    ("b'Top!'", "top", 1),
    ("b'- Recensie is momenteel in behandeling -'", " recensie is momenteel in behandeling ", 0),
    ("b''", "", 0),
    ("b'-'", "", 0),
    ("b'caf\\xc3\\xa9 :)'", "cafxc3xa9 ", 1),
    (None, None, 1),
]


def test_review_cleaning_and_validity(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in REVIEWS], "review_text string")
    got = df.select(clean_review("review_text").alias("c")).select("c", review_validity("c").alias("v")).collect()
    assert [(r.c, r.v) for r in got] == [(c, v) for _, c, v in REVIEWS]


@pytest.mark.parametrize(
    "text,want",
    [
        ("3-12-2019", datetime.date(2019, 12, 3)),
        ("03/12/2019", datetime.date(2019, 12, 3)),
        ("3 mrt 2019", datetime.date(2019, 3, 3)),
        ("12 okt 2020", datetime.date(2020, 10, 12)),
        (" 12 okt 2020 ", None),
        ("3-12/2019", None),
        ("3/12-2019", None),
        ("31-02-2019", None),
        ("3-12-19", None),
        ("3 xyz 2019", None),
        ("", None),
        (None, None),
    ],
)
def test_day_first_dates(spark, text, want):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(parse_day_first_date("d").alias("x")).first().x == want


def test_word_array_of_null_is_null(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(word_array("t").alias("w")).first().w is None


def test_characters_and_lines(spark):
    from lexispark.operators.tokens import characters, lines

    df = spark.createDataFrame([(1, "Ab, c1!\nSecond line\n\nthird"), (2, None)], "id int, text string")
    assert [r.character for r in characters(df).collect()] == list("abc1secondlinethird")
    assert [(r.line_pos, r.line) for r in lines(df).orderBy("line_pos").collect()] == [(1, "ab, c1!"), (2, "second line"), (3, "third")]


def test_emphasis_marks_are_stripped(spark):
    from lexispark.functions.text import keep_letters, remove_marks

    df = spark.createDataFrame([("_any_",), ("2019",), ("don't",), (None,)], "w string")
    got = df.select(keep_letters("w").alias("a"), remove_marks("w").alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [("any", "any"), (None, "2019"), ("don't", "don't"), (None, None)]


def test_text_files_become_numbered_lines(spark):
    from lexispark.session import new_output_dir
    from lexispark.sources.text_files import read_text_lines

    # Made-up books written as plain text files; the second is read in several splits.
    folder = new_output_dir(spark, "text_files_test")
    import os

    os.makedirs(folder, exist_ok=True)
    books = {11: ["CHAPTER I", "", "It was a dark night.", "  indented"], 12: [f"line {i}" for i in range(5000)]}
    for book, rows in books.items():
        with open(f"{folder}/book-{book}.txt", "w", encoding="utf-8") as fh:
            fh.write("\n".join(rows) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, folder).select("book_id", "line_no", "text").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {(b, i + 1, t) for b, rows in books.items() for i, t in enumerate(rows)}
    assert {tuple(r) for r in got} == want


def test_default_stop_words_remove_common_words(spark):
    from lexispark.operators.stopwords import remove_stop_words
    from lexispark.sources.tables import default_stop_words

    toks = spark.createDataFrame([("the",), ("whale",), ("and",), ("sea",)], "word string")
    assert sorted(r.word for r in remove_stop_words(toks, default_stop_words(spark)).collect()) == ["sea", "whale"]


def test_number_rows_counts_copies_once(spark):
    rng = random.Random(9)
    base = [(g, k, f"t{k % 4}") for g in range(2) for k in rng.sample(range(100), 30)]
    rows = base + rng.sample(base, 12)
    df = spark.createDataFrame(rows, "g int, k long, text string")
    flag = F.col("text") == "t0"
    got = number_rows(df, ["g"], "k", out="pos", flag=flag, flag_out="running", rows_per_block=7, copies=True)
    got = sorted((r.g, r.k, r.pos, r.running) for r in got.collect())
    want = []
    for g in range(2):
        running = 0
        for i, (_, k, text) in enumerate(sorted(r for r in base if r[0] == g), start=1):
            running += text == "t0"
            want.append((g, k, i, running))
    assert got == sorted(want)


def test_chapter_headings_follow_the_heading_rule(spark):
    from lexispark.plans.books import numbered_lines

    # Made-up lines: headings in several styles, and lines that only look like headings.
    texts = [
        "Front matter",
        "CHAPTER XII",
        "text",
        "Chapter 4",
        "  CHAPTER 1",
        "CHAPTER IX.",
        "chapter 3 was a lower-case sentence start",
        "Chapters of a life",
        "chapter x",
        None,
        "CHAPTER Z",
    ]
    rows = [(1, i * 3, t) for i, t in enumerate(texts)]
    rows.append(rows[2])  # a re-ingested copy
    df = spark.createDataFrame(rows, "book_id long, line_no long, text string")
    got = [(r.linenumber, r.chapter) for r in numbered_lines(df, rows_per_block=4).orderBy("line_no").collect()]
    assert got == [(1, 0), (2, 1), (3, 1), (4, 2), (5, 2), (6, 3), (7, 4), (8, 4), (9, 5), (10, 5), (11, 5)]


def test_global_index_with_more_partitions_than_rows(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "term string")
    got = {r["term"]: r["index"] for r in global_index(df, "term", partitions=20).collect()}
    assert got == {"a": 0, "b": 1, "c": 2}
    empty = spark.createDataFrame([], "term string")
    assert global_index(empty, "term", partitions=4).count() == 0


def test_label_order_and_level_index(spark):
    from lexispark.functions.text import level_index
    from lexispark.operators.frequency import label_order

    rows = [("b", 1.0), ("b", 3.0), ("a", 2.0), ("c", 5.0), ("c", 0.0), ("c", 1.0), ("d", 2.0)]
    df = spark.createDataFrame(rows, "label string, x double")
    got = {r.label: (r.mean, r.order) for r in label_order(df, "label", "x").collect()}
    assert got == {"a": (2.0, 1), "b": (2.0, 2), "c": (2.0, 3), "d": (2.0, 4)}
    med = {r.label: r.order for r in label_order(df, "label", "x", stat="median").collect()}
    assert med == {"c": 1, "a": 2, "b": 3, "d": 4}
    idx = df.select("label", level_index("label", ["c", "a"]).alias("i")).distinct().collect()
    assert {r.label: r.i for r in idx} == {"a": 2, "b": None, "c": 1, "d": None}


def test_lines_split_windows_line_ends_and_keep_inner_spaces(spark):
    from lexispark.operators.tokens import lines

    df = spark.createDataFrame([(1, "First  line\r\nSecond\r\n\r\n  third  ")], "id int, text string")
    got = [(r.line_pos, r.line) for r in lines(df, to_lower=False).orderBy("line_pos").collect()]
    assert got == [(1, "First  line"), (2, "Second"), (3, "  third  ")]


def test_histogram_edges_belong_to_the_upper_bin(spark):
    df = spark.createDataFrame([("s", "a", 15, 100_000), ("s", "b", 90, 100_000), ("s", "c", 91, 100_000)], "g string, w string, n long, total long")
    assert {(r.bin, r.words) for r in fq.frequency_histogram(df, ["g"]).collect()} == {(6, 1), (30, 1)}


def test_joins_of_tf_idf_split_a_term_that_every_document_has(spark):
    """200,000 documents share one term; made-up counts."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        docs = spark.range(200_000).selectExpr("id AS doc", "explode(array('all', concat('w', id))) AS word", "1L AS n")
        weighted = fq.tf_idf(docs, ["doc"], "word")
        weighted.toArrow()
        assert "skew=true" in weighted._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
