"""Line-first cleaning: judge every line, drop the failing ones, then judge what is left of the document.

Web pages mix prose with menus, link lists and legal footers.  Rules on whole
documents either miss those or reject good prose around them.  Here each line
is tested on its own; a document is rejected only when it loses too much.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.llm.text_arrays import WHITE_BYTES, repeated_run_words, word_hashes

WHITE = " \t\n\v\f\r"
# Marks that end a sentence or a clause, and closing marks that may follow them.
SENTENCE_ENDS = ".!?:;…。！？؟।"
CLOSING_MARKS = "\"'”’»)]"
# Marks between the entries of menus, breadcrumbs and tables.
MENU_MARKS = re.compile(r"[|»›•·→]|\s[/>]\s")
SYMBOLS = "#*$%&|<>"
BOILERPLATE = re.compile(
    r"all rights reserved|cookie (?:policy|settings)|accept (?:all )?cookies|privacy policy|terms of (?:use|service)"
    r"|enable javascript|sign (?:in|up)\b.{0,20}$|log ?in\b.{0,20}$|click here|read more$|share (?:this|on)\b"
    r"|subscribe to|follow us|powered by|back to top|skip to content|©|licen[sc]ed under|lorem ipsum",
    re.IGNORECASE,
)
LONG_LINE_WORDS = 20

_SYMBOL_BYTES = np.zeros(256, bool)
_SYMBOL_BYTES[[ord(c) for c in SYMBOLS]] = True

MEASURES = pa.struct(
    [
        ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
        ("n_repeat_words", pa.int64()), ("n_failed_lines", pa.int64()), ("n_clean_words", pa.int64()), ("clean_text", pa.string()),
    ]
)
_SPARK_MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_failed_lines long, n_clean_words long, clean_text string"
)


def line_fails(line: str, n_words: int) -> bool:
    """Whether a line with words is a menu, a legal footer, symbol noise, shouting, or a fragment without an end."""
    symbols = sum(map(line.count, SYMBOLS))
    if 10 * symbols > 3 * n_words and symbols > 1:
        return True
    if len(MENU_MARKS.findall(line)) * 4 > n_words and n_words > 3:
        return True
    if n_words >= 5 and line.isupper():
        return True
    if n_words <= 3 * LONG_LINE_WORDS and BOILERPLATE.search(line):
        return True
    ended = line.rstrip(WHITE + CLOSING_MARKS)[-1:] in SENTENCE_ENDS
    return not ended and n_words < LONG_LINE_WORDS


def measure(text: str | None) -> tuple:
    """The counts of ``MEASURES`` for one text, and the text without its failing lines."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    raw = np.frombuffer(data, np.uint8)
    words = word_hashes(data)
    seen: set[str] = set()
    kept, n_copies, n_failed, n_clean = [], 0, 0, 0
    for line in text.split("\n"):
        # Bytes split at ASCII white space only, as words do here; a no-break space is part of a word.
        n = len(line.encode("utf-8", "replace").split())
        if n:
            n_copies += line in seen
            seen.add(line)
            if line_fails(line, n):
                n_failed += 1
                continue
            n_clean += n
        kept.append(line)
    return (
        len(words), len(text) - int(np.count_nonzero(WHITE_BYTES[raw])), int(np.count_nonzero(_SYMBOL_BYTES[raw])),
        n_copies, repeated_run_words(words), n_failed, n_clean, "\n".join(kept),
    )


def judge_lines(docs: DataFrame, text: str = "text", max_loss: float = 0.5) -> DataFrame:
    """Add ``quality``, a struct of counts, the cleaned text and the verdicts, to every row.

    ``base_failed``: under 10 words, or over a fifth of the words in repeated
    five-word runs.  ``kept``: not ``base_failed``, and the lines that pass
    hold more than ``1 - max_loss`` of the words.  Null and empty texts have
    zero counts and are rejected.  Rows are judged one by one where they lie,
    so copies, ties and further columns pass through unchanged.
    """

    @F.arrow_udf(_SPARK_MEASURES)
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([measure(t) for t in texts.to_pylist()], MEASURES)

    q = F.col("quality")
    failed = (q["n_words"] < 10) | (100 * q["n_repeat_words"] > 20 * q["n_words"])
    return (
        docs.withColumn("quality", measured(F.col(text)))
        .withColumn("quality", q.withField("base_failed", failed))
        .withColumn("quality", q.withField("kept", ~q["base_failed"] & (q["n_clean_words"] > (1 - max_loss) * q["n_words"])))
    )
