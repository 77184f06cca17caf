"""Which lines move when repeated ones are looked for."""

from __future__ import annotations

import numpy as np

from lexispark.llm import line_dedup
from lexispark.llm.key_filters import passes
from lexispark.session import materialize


def test_only_repeated_lines_are_looked_up(spark, monkeypatch):
    stored = {}

    def noted(df):
        kept = materialize(df)
        stored[tuple(kept.columns)] = kept.count()
        return kept

    monkeypatch.setattr(line_dedup, "materialize", noted)
    rows = [(k, f"line {k} a{k} b{k} c{k} d{k}\nmore of {k} e{k} f{k} g{k}" + "\nthe same line ends some texts" * (k % 50 == 0)) for k in range(200)]
    cleaned = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.line_dedup.removed for r in cleaned.collect() if r.line_dedup.removed} == {50: [2], 100: [2], 150: [2]}
    assert stored["a", "b", "first", "near"] == 1


def test_wanted_edit_keys_are_those_that_the_filter_holds():
    lines = ["one two three four five six", "", "short", "seven eight nine ten eleven"]
    every = line_dedup.edit_keys(lines).to_pylist()
    held = np.zeros(16, np.uint64)
    for key in (every[0][3]["key"], every[3][0]["key"]):
        for shift in (0, 32):
            bit = (key % 2**64 >> shift) & 1023
            held[bit >> 6] |= np.uint64(1 << (bit & 63))
    wanted = [[k for k in keys if passes(held, np.array([k["key"]], np.int64).view(np.uint64))[0]] for keys in every]
    assert line_dedup.edit_keys(lines, held).to_pylist() == wanted
    assert every[0][3] in wanted[0] and every[3][0] in wanted[3]
