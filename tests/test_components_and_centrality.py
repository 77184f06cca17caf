"""Principal components and graph centrality against solving the whole matrices with NumPy."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from lexispark.functions.patterns import WORD
from lexispark.operators.components import leading_components
from lexispark.operators.graph import centrality
from lexispark.operators.matrix import to_vectors


def article_words(data_dir: str) -> list[list[str]]:
    """The words of every archived article, with None for stop words."""
    pattern = WORD.replace("*+", "*").replace("++", "+")
    con = duckdb.connect()
    stop = {w for (w,) in con.execute(f"SELECT DISTINCT word FROM '{data_dir}/stop_lists.parquet'").fetchall()}
    texts = con.execute(f"SELECT regexp_extract_all(lower(coalesce(text, '')), $1) FROM '{data_dir}/news_archive.parquet'", [pattern]).fetchall()
    return [[None if w in stop else w for w in words] for (words,) in texts]


def test_components_of_few_and_of_equal_columns(spark):
    rows = spark.createDataFrame([([0, 1],), ([0, 1, 2],), ([2],), ([],)], "indices array<int>")
    values, vectors = leading_components(rows, "indices", np.array([0.5, 0.5, 0.5]), 4)
    assert np.allclose(values, [2, 1, 0], atol=1e-9) and np.allclose(vectors.T @ vectors, np.eye(3))


def test_vectors_ignore_unlisted_words(spark):
    rows = spark.createDataFrame([(["b", "x", "b"],), ([],), (["a", "b"],)], "words array<string>")
    assert [r.features.toArray().tolist() for r in to_vectors(rows, "words", ["a", "b"]).collect()] == [[0, 1], [0, 0], [1, 1]]


def exact_centrality(edges: dict[tuple[str, str], int], damping: float = 0.85) -> dict[str, float]:
    names = sorted({w for e in edges for w in e})
    at = {w: k for k, w in enumerate(names)}
    n = np.zeros((len(names), len(names)))
    for (a, b), count in edges.items():
        n[at[b], at[a]] = count
    out = n.sum(axis=0)
    walk = np.where(out > 0, n / np.where(out > 0, out, 1), 1 / len(names))
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - damping * walk, np.full(len(names), (1 - damping) / len(names)))))


def check_centrality(found, edges: dict[tuple[str, str], int]) -> None:
    rows, exact = {r.word: r for r in found.collect()}, exact_centrality(edges)
    assert rows.keys() == exact.keys()
    assert sum(r.centrality for r in rows.values()) == pytest.approx(1)
    for word, r in rows.items():
        assert r.centrality == pytest.approx(exact[word], rel=1e-3)
        assert (r.in_n, r.out_n) == (sum(n for (_, b), n in edges.items() if b == word), sum(n for (a, _), n in edges.items() if a == word))


@pytest.mark.parametrize(
    "edges",
    [
        {("a", "b"): 1}, {("a", "a"): 3}, {("a", "b"): 2, ("b", "a"): 1, ("b", "c"): 7, ("c", "c"): 1, ("d", "a"): 5, ("c", "e"): 1},
        {(f"w{k}", f"w{k + 1}"): k + 1 for k in range(30)}, {(f"w{k}", "hub"): 1 for k in range(40)} | {("hub", "w1"): 1, ("hub", "end"): 9},
    ],
)
def test_centrality_matches_the_solved_equations(spark, edges):
    table = spark.createDataFrame([(*e, n) for e, n in edges.items()], "a string, b string, n long")
    check_centrality(centrality(table, "a", "b"), edges)


def test_no_edges_have_no_vertices(spark):
    assert centrality(spark.createDataFrame([], "a string, b string, n long"), "a", "b").count() == 0
