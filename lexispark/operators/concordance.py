"""Words in context, read across the rows that a text is stored in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.functions.text import word_array
from lexispark.operators.positions import DEFAULT_ROWS_PER_BLOCK, number_rows


def concordance(
    lines: DataFrame, doc: str, line: str, text: str, wanted: Sequence[str], width: int = 5,
    piece_words: int = 1000, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """``(doc, position, line, before, word, after)``: every use of the wanted words with up to ``width`` words around it.

    ``position`` counts all words of the document from 1; letter case does not
    matter.  Copies of a line count once; null and empty lines have no words.

    Each document's run of words is cut anew into pieces of ``piece_words``,
    which also hold the ``width`` words on either side.  So context never has
    to be looked up, and no task holds a whole document.
    """
    found = word_array(text)
    numbered = number_rows(lines, [doc], line, flag=F.array_size(found), flag_out="__end", rows_per_block=rows_per_block, copies=True)
    n, start, piece = F.size("words"), F.col("start"), F.col("piece")
    placed = numbered.select(F.col(doc).alias("doc"), F.col(line).alias("line"), found.alias("words"), "__end").filter(n > 0)
    placed = placed.withColumn("start", F.col("__end") - n)
    first, last = F.greatest(F.floor((start - width) / piece_words), F.lit(0)), F.floor((start + n - 1 + width) / piece_words)
    skipped = F.greatest(piece * piece_words - width - start, F.lit(0)).cast("int")
    end = F.least((piece + 1) * piece_words + width - start, n).cast("int")
    part = F.struct((start + skipped).alias("start"), "line", F.slice("words", skipped + 1, end - skipped).alias("words"))
    pieces = (
        placed.withColumn("piece", F.explode(F.sequence(first, last)))
        .groupBy("doc", "piece").agg(F.sort_array(F.collect_list(part)).alias("parts"))
        .select(
            "doc", "piece", F.col("parts")[0]["start"].alias("start"), F.flatten("parts.words").alias("words"),
            F.flatten(F.transform("parts", lambda p: F.array_repeat(p["line"], F.size(p["words"])))).alias("lines"),
        )
    )
    chosen = [w.lower() for w in wanted]
    here = F.filter(
        F.sequence(F.lit(0), n - 1), lambda i: F.get("words", i).isin(chosen) & (F.floor((start + i) / piece_words) == piece)
    )

    def use(i):
        before = F.slice("words", F.greatest(i - width, F.lit(0)) + 1, F.least(i, F.lit(width)))
        return F.struct(
            (start + i + 1).alias("position"), F.get("lines", i).alias(line), F.array_join(before, " ").alias("before"),
            F.get("words", i).alias("word"), F.array_join(F.slice("words", i + 2, width), " ").alias("after"),
        )

    return pieces.select(F.col("doc").alias(doc), F.inline(F.transform(here, use)))
