"""Properties of the operators on generated rows (Hypothesis, few examples: each runs Spark jobs)."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexispark.operators import frequency as fq
from lexispark.operators import pairs as pr
from lexispark.operators.matrix import document_index, matrix_to_cells, summed_cells, to_matrix, vocabulary
from lexispark.operators.tokens import ngrams, words

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

word = st.sampled_from(["a", "b", "c", "d", "e", "don't", "x1", "_y_"])
line = st.lists(word, min_size=0, max_size=8).map(" ".join)


@SETTINGS
@given(st.lists(line, min_size=1, max_size=6), st.integers(min_value=1, max_value=4))
def test_ngram_count_per_line(spark, texts, n):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = dict(ngrams(df, n=n).groupBy("id").count().collect())
    for i, t in enumerate(texts):
        k = len(t.split())
        assert got.get(i, 0) == max(k - n + 1, 0)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), line), min_size=1, max_size=10))
def test_tf_sums_to_one_and_survives_repartitioning(spark, rows):
    df = spark.createDataFrame(rows, "doc int, text string")
    counts = fq.term_counts(words(df), ["doc"])
    tf = fq.term_frequency(counts, ["doc"])
    for total in tf.groupBy("doc").agg(F.sum("tf").alias("s")).collect():
        assert abs(total.s - 1) < 1e-9
    again = fq.term_frequency(fq.term_counts(words(df.repartition(3)), ["doc"]), ["doc"])
    assert sorted(map(tuple, tf.collect())) == sorted(map(tuple, again.collect()))


@SETTINGS
@given(st.lists(word, min_size=1, max_size=12), st.sets(word, max_size=4))
def test_semi_and_anti_joins_partition_the_input(spark, tokens, chosen):
    df = spark.createDataFrame([(i, w) for i, w in enumerate(tokens)], "pos int, word string")
    small = spark.createDataFrame([(w,) for w in chosen], "word string")
    semi = {r.pos for r in df.join(small, "word", "left_semi").collect()}
    anti = {r.pos for r in df.join(small, "word", "left_anti").collect()}
    assert semi | anti == set(range(len(tokens))) and not semi & anti


@SETTINGS
@given(st.lists(st.sets(st.sampled_from("abcde"), min_size=1, max_size=4), min_size=3, max_size=12))
def test_phi_is_symmetric_and_equals_pearson(spark, sections):
    rows = [(s, w) for s, ws in enumerate(sections) for w in ws]
    pres = pr.presence(spark.createDataFrame(rows, "section long, word string"))
    items = sorted({w for ws in sections for w in ws})
    kept = spark.createDataFrame([(w,) for w in items], "item string")
    corr = {(r.item1, r.item2): r.correlation for r in pr.pair_correlation(pres, kept).collect()}
    for (a, b), c in corr.items():
        assert (c is None and corr[(b, a)] is None) or abs(c - corr[(b, a)]) < 1e-12
        x = np.array([a in ws for ws in sections], dtype=float)
        y = np.array([b in ws for ws in sections], dtype=float)
        if c is not None:
            assert abs(c - np.corrcoef(x, y)[0, 1]) < 1e-9


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["d1", "d2", "d3"]), word, st.integers(-2, 5)), min_size=1, max_size=15))
def test_matrix_round_trip_undoes_the_matrix(spark, cells):
    df = spark.createDataFrame([(d, t, float(c)) for d, t, c in cells], "document string, term string, count double")
    kept = summed_cells(df)
    vocab = vocabulary(kept)
    back = matrix_to_cells(to_matrix(kept, vocab, document_index(kept)), vocab)
    want = sorted((r.document, r.term, float(r.n)) for r in kept.collect())
    assert sorted(tuple(r) for r in back.collect()) == want


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(-50, 500), st.booleans()), min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1])),
    st.integers(1, 60),
    st.booleans(),
)
def test_block_numbering_equals_a_plain_row_number(spark, rows, block, with_copies):
    from lexispark.operators.positions import number_rows

    data = rows + (rows[: len(rows) // 2] if with_copies else [])
    df = spark.createDataFrame(data, "g int, k long, flag boolean")
    got = number_rows(df, ["g"], "k", out="pos", flag=F.col("flag"), flag_out="running", rows_per_block=block, copies=with_copies)
    got = sorted((r.g, r.k, r.pos, r.running) for r in got.collect())
    want = []
    for g in {r[0] for r in rows}:
        running = 0
        for i, (_, k, flag) in enumerate(sorted(r for r in rows if r[0] == g), start=1):
            running += flag
            want.append((g, k, i, running))
    assert got == sorted(want)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 5)), min_size=1, max_size=30), st.integers(1, 4))
def test_top_k_keeps_rows_with_fewer_than_k_larger_values(spark, rows, k):
    data = [(g, i, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g int, id int, v int")
    got = sorted(r.id for r in fq.top_k_per_group(df, ["g"], "v", k).collect())
    want = sorted(i for g, i, v in data if sum(1 for g2, _, v2 in data if g2 == g and v2 > v) < k)
    assert got == want
