"""Cutting Arrow batches so that a task holds few megabytes of text at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def bounded(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose ``column`` holds about ``max_bytes``; a longer value gets a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def groups(texts: list[str | None], max_chars: int = 500_000) -> Iterator[list[str | None]]:
    """The same texts in lists of about ``max_chars`` characters; a longer text gets a list of its own."""
    held, chars = [], 0
    for text in texts:
        if held and chars + len(text or "") > max_chars:
            yield held
            held, chars = [], 0
        held.append(text)
        chars += len(text or "")
    if held:
        yield held
