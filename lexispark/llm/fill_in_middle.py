"""Turning texts into fill-in-the-middle examples: the model sees both ends and learns to write the middle.

A text is cut at two places between words, drawn from its id.  To find them
without keeping every word's place, a text is seen as blocks of fixed length.
A Fenwick tree holds how many words end and how many code points start in each
block; walking down the tree finds the block of a cut, and only that block is
searched for the place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexispark.llm.text_arrays import WHITE_BYTES

BLOCK_BYTES = 4096
# Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

_CUTS = pa.struct([("n", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])


class UnitTree:
    """Places of cuts in a text of UTF-8 bytes.

    A unit is a word with the white space before it; white space at the end
    of the text is a unit of its own.
    """

    def __init__(self, text: bytes) -> None:
        self.raw = np.frombuffer(text, np.uint8)
        white = WHITE_BYTES[self.raw]
        self.ends = ~white
        self.ends[:-1] &= white[1:]
        self.ends[-1:] = True
        starts = np.arange(0, len(text), BLOCK_BYTES)
        in_blocks = np.zeros((len(starts) + 1, 2), np.int64)
        if len(starts):
            in_blocks[1:, 0] = np.add.reduceat(self.ends, starts, dtype=np.int64)
            in_blocks[1:, 1] = np.add.reduceat(self._code_points(0, len(text)), starts, dtype=np.int64)
        before = np.cumsum(in_blocks, axis=0)
        node = np.arange(len(before))
        self.tree = before - before[node - (node & -node)]
        self.n_units = int(before[-1, 0])

    def _code_points(self, start: int, stop: int) -> np.ndarray:
        return (self.raw[start:stop] & 0xC0) != 0x80

    def code_points(self, units: int) -> int:
        """How many code points the first ``units`` units have."""
        if not units:
            return 0
        block, points, step = 0, 0, 1 << len(self.tree).bit_length()
        while step:
            if block + step < len(self.tree) and self.tree[block + step, 0] < units:
                block += step
                units -= int(self.tree[block, 0])
                points += int(self.tree[block, 1])
            step >>= 1
        start = block * BLOCK_BYTES
        end = start + int(np.flatnonzero(self.ends[start : start + BLOCK_BYTES])[units - 1]) + 1
        return points + int(np.count_nonzero(self._code_points(start, end)))


def cut(text: bytes, first: int, second: int) -> tuple[int, int, int]:
    """Units of a text, and code points before and between the cuts that two drawn numbers give."""
    tree = UnitTree(text)
    a, b = sorted((first % (tree.n_units + 1), second % (tree.n_units + 1)))
    prefix = tree.code_points(a)
    return tree.n_units, prefix, tree.code_points(b) - prefix


def fill_in_middle(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", out: str = "fim",
    seed: int = 42, percent: int = 50, suffix_first_percent: int = 80,
) -> DataFrame:
    """Add ``out``, a struct of ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, to every row.

    ``percent`` of the texts are cut and rearranged.  ``psm`` is prefix,
    suffix, middle; ``spm``, the form of ``suffix_first_percent`` of those,
    has the suffix first.  The rest stay ``plain``, without lengths, as do
    empty texts and those that hold one of ``MARKS``.  Everything drawn comes
    from the SHA-256 of seed and id, so reruns agree and rows that share an id
    draw alike.  A null text counts as empty and a null id as the empty
    string.  A column named ``out`` is replaced; others pass through.
    """

    @F.arrow_udf("n long, prefix_chars long, middle_chars long")
    def cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array([cut(t.as_py(), a, b) for t, a, b in zip(texts, first.to_pylist(), second.to_pylist())], _CUTS)

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    whole = F.coalesce(F.col(text), F.lit(""))
    plain = (whole == "") | (drawn[2] % 100 >= percent)
    for mark in MARKS:
        plain = plain | F.contains(whole, F.lit(mark))
    form = F.when(plain, "plain").when(drawn[3] % 100 < suffix_first_percent, "spm").otherwise("psm")

    found = docs.select(
        *[c for c in docs.columns if c != out], whole.alias("__text"), form.alias("__form"), cuts(whole.cast("binary"), drawn[0], drawn[1]).alias("__cuts")
    )
    prefix, middle = F.col("__cuts.prefix_chars").cast("int"), F.col("__cuts.middle_chars").cast("int")
    rest = F.lit(2**31 - 1)
    parts = [F.substring("__text", F.lit(1), prefix), F.substring("__text", prefix + middle + 1, rest), F.substring("__text", prefix + 1, middle)]
    p, s, m = (F.concat(F.lit(mark), part) for mark, part in zip(MARKS, parts))
    output = F.when(F.col("__form") == "plain", F.col("__text")).when(F.col("__form") == "psm", F.concat(p, s, m)).otherwise(F.concat(s, p, m))
    is_cut = F.col("__form") != "plain"
    made = F.struct(
        F.col("__cuts.n").alias("n"), F.col("__form").alias("form"), F.when(is_cut, F.col("__cuts.prefix_chars")).alias("prefix_chars"),
        F.when(is_cut, F.col("__cuts.middle_chars")).alias("middle_chars"), output.alias("output"),
    )
    return found.withColumn(out, made).drop("__text", "__form", "__cuts")


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, "|".join(MARKS))
    psm = F.concat(parts[1], parts[3], parts[2])
    spm = F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
