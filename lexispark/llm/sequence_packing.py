"""Packing documents into training sequences of equal length.

Each document goes to the open window whose new fill level keeps the sum of
squared counts of windows per level smallest.  That spreads windows over many
levels, so later documents of any length find one that they fill exactly.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.llm.batches import bounded
from lexispark.llm.word_tokenizer import tokenizer
from lexispark.session import bound_text_batches

_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
    ]
)
_SPARK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# A piece is (doc_id, start in its document, ids, tokens of the document); ids take 4 bytes each.
Piece = tuple[int | None, int, bytes, int]


class WindowPacker:
    """Packs pieces online into windows of ``size`` tokens; ``add`` and ``finish`` give the windows that are done."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.open: dict[int, list[list[Piece]]] = {}
        self.counts = np.zeros(size + 1, np.int64)

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list[Piece]]:
        """Whole windows are cut from a long document first; the rest is placed by the sum of squares."""
        total, step = len(ids) // 4, 4 * self.size
        for at in range(0, len(ids) - step + 1, step):
            yield [(doc_id, at // 4, ids[at : at + step], total)]
        rest = total % self.size
        if not rest:
            return
        level = self._level_for(rest)
        window = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append((doc_id, total - rest, ids[4 * (total - rest) :], total))
        if level + rest == self.size:
            yield window
        else:
            self.open.setdefault(level + rest, []).append(window)
            self.counts[level + rest] += 1

    def _level_for(self, length: int) -> int:
        """The fill level to add ``length`` tokens to; 0 is a new window.  Of equal choices, the fullest."""
        levels = np.flatnonzero(self.counts[: self.size - length + 1])
        after = np.where(levels + length == self.size, -1, 2 * self.counts[levels + length])
        change = after - 2 * self.counts[levels] + 2
        best = len(levels) - 1 - int(np.argmin(change[::-1])) if len(levels) else -1
        return int(levels[best]) if best >= 0 and change[best] <= 2 * self.counts[length] + 1 else 0

    def finish(self) -> Iterator[list[Piece]]:
        """Cut the pieces of the emptiest windows to fill the others; one window at most stays short."""
        windows = deque((level, w) for level in sorted(self.open) for w in self.open[level])
        while windows:
            level, window = windows.pop()
            while level < self.size and windows:
                spare_level, spare = windows.popleft()
                doc_id, start, ids, total = spare.pop()
                moved = ids[: 4 * (self.size - level)]
                window.append((doc_id, start, moved, total))
                if len(ids) > len(moved):
                    spare.append((doc_id, start + len(moved) // 4, ids[len(moved) :], total))
                level += len(moved) // 4
                if spare:
                    windows.appendleft((spare_level - len(moved) // 4, spare))
            yield window
        self.open.clear()


def pack_documents(
    docs: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence, and its ids.

    Every task packs its own share of the documents where it reads them, so
    nothing is shuffled; at most one sequence per task is shorter than
    ``size``.  ``ids`` holds little-endian unsigned 32-bit numbers.  A null or
    empty text has the end id alone.  Rows that share an id are packed each.
    """

    def packed(batches):
        encoder, packer = tokenizer(tokenizer_path), WindowPacker(size)
        end = np.array([end_id], "<u4").tobytes()
        number = TaskContext.get().partitionId() << 33
        done: list[list[Piece]] = []

        def rows(windows: list[list[Piece]], first: int) -> pa.RecordBatch:
            columns = [[], [], [], [], [], [], []]
            for k, window in enumerate(windows, first):
                offset = 0
                for owner, start, ids, total in window:
                    n = len(ids) // 4
                    for column, value in zip(columns, (owner, start, n, total, k, offset, ids)):
                        column.append(value)
                    offset += n
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)

        for batch in bounded(batches, "text", 2_000_000):
            for owner, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                done.extend(packer.add(owner, ids + end))
            yield rows(done, number)
            number += len(done)
            done = []
        yield rows(list(packer.finish()), number)

    bound_text_batches(docs.sparkSession)
    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(packed, _SPARK_SCHEMA)
