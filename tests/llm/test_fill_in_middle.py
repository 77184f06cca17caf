"""Fill-in-the-middle examples against cutting with a regular expression, and back to the text."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from lexispark.llm import fill_in_middle as fim
from lexispark.llm.fill_in_middle import UnitTree, fill_in_middle, restored

UNITS = re.compile("[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
TEXTS = ["", " ", "a", " a", "a ", "\n\na  b\tc\r\n", "é\u00a0ü 漢字 🙂🙂 x", "one <S> two", "ends <", "S> starts", "word " * 3000, "x" * 9000 + " y", "á" * 5000, None]


@pytest.mark.parametrize("block", [1, 7, 4096])
@pytest.mark.parametrize("text", [t or "" for t in TEXTS])
def test_cuts_lie_between_units(monkeypatch, text, block):
    monkeypatch.setattr(fim, "BLOCK_BYTES", block)
    units, tree = UNITS.findall(text), UnitTree(text.encode())
    assert tree.n_units == len(units)
    for k in {0, 1, len(units) // 3, len(units) // 2, len(units) - 1, len(units)} & set(range(len(units) + 1)):
        assert tree.code_points(k) == len("".join(units[:k]))


def example(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units, digest = UNITS.findall(text), hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[x:y]) for x, y in ((0, a), (a, b), (b, None)))
    if d % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_plain_ones_and_give_the_text_back(spark):
    rows = [(k, t, "old", 1) for k, t in enumerate(TEXTS * 12)]
    rows += [(None, "a text without an id", "old", 1), rows[2], rows[2]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fim string, form int")
    made = fill_in_middle(docs)
    assert sorted(made.columns) == sorted(docs.columns)
    found = made.withColumn("back", restored(F.col("fim.output"), F.col("fim.form"))).collect()
    assert len(found) == len(rows) and {r.fim.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r.fim) == example(r.doc_id, r.text) and r.back == (r.text or "")
    assert fill_in_middle(docs.limit(0)).count() == 0
