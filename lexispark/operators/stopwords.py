"""Stop-word removal as broadcast anti-joins.

The stop list is a small fixed table, so each anti-join is a broadcast hash
join that never shuffles the token stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.sources.tables import bounded_broadcast


def remove_stop_words(tokens: DataFrame, stop: DataFrame, cols: Sequence[str] = ("word",)) -> DataFrame:
    """Drop every row in which any of ``cols`` is a stop word (exact match)."""
    small = bounded_broadcast(stop.select(F.col("word").alias("__stop")).distinct())
    out = tokens
    for c in cols:
        out = out.join(small, out[c] == small["__stop"], "left_anti")
    return out
