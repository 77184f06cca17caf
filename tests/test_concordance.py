"""Words in context against a plain reading of the joined lines."""

from __future__ import annotations

import pytest

from lexispark.operators.concordance import concordance

LINES = [
    (1, 10, "No, a b"), (1, 11, None), (1, 12, "never"), (1, 12, "never"), (1, 15, ""), (1, 20, "c d NO e f g h i no no"),
    (2, 1, "no"), (3, 1, "a b c"), (4, 1, " ".join(["x"] * 50 + ["no"] + ["y"] * 50)), (4, 2, "..."), (4, 3, "z no"),
]


def plain(width: int) -> set[tuple]:
    books: dict[int, list[tuple]] = {}
    for book, line, text in sorted(set(LINES), key=lambda r: r[:2]):
        books.setdefault(book, []).extend((line, w.strip(",.").lower()) for w in (text or "").split() if w.strip(",."))
    rows = set()
    for book, found in books.items():
        words = [w for _, w in found]
        for i, (line, word) in enumerate(found):
            if word in ("no", "never"):
                rows.add((book, i + 1, line, " ".join(words[max(i - width, 0) : i]), word, " ".join(words[i + 1 : i + 1 + width])))
    return rows


@pytest.mark.parametrize("width,piece_words,rows_per_block", [(0, 4, 3), (2, 1, 1), (5, 3, 5), (5, 1000, 1000)])
def test_context_crosses_lines_pieces_and_blocks(spark, width, piece_words, rows_per_block):
    lines = spark.createDataFrame(LINES, "book long, line long, text string")
    got = concordance(lines, "book", "line", "text", ["No", "never"], width, piece_words, rows_per_block).collect()
    assert len(got) == len(plain(width)) and {tuple(r) for r in got} == plain(width)
