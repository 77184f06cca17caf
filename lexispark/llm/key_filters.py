"""Filters that tell which rows of a large table may have a partner in another one.

A join of whole texts with a few wanted keys would shuffle every text.  A
filter (a Bloom filter with two bits a key) goes to all executors instead, so
that only texts which may be wanted move.  Its size is bounded whatever the
number of keys: beyond some 16 million it lets more of the others pass, which
costs time, and the join after it still decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A filter has some 16 bits a key, and 32 MB at most.
MOST_BITS = 1 << 28


def passes(held: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit keys the filter may hold; all that it holds are among them."""
    last, found = np.uint64(64 * len(held) - 1), np.ones(len(keys), bool)
    for shift in (0, 32):
        bit = keys >> np.uint64(shift) & last
        found &= (held[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def key_filter(keys: DataFrame, key: str = "key") -> np.ndarray:
    """The filter of a column of long keys, which should be hashes and are read twice."""
    n_bits = min(MOST_BITS, 1 << max(10, (16 * keys.count()).bit_length()))
    bits = F.array(*(F.shiftrightunsigned(key, shift).bitwiseAND(n_bits - 1) for shift in (0, 32)))
    slots = (
        keys.select(F.explode(bits).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("slot"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit & 63 AS INT))")).alias("bits"))
        .toArrow()
    )
    held = np.zeros(n_bits // 64, np.uint64)
    held[slots["slot"].to_numpy()] = slots["bits"].to_numpy().view(np.uint64)
    return held


def may_be_in(keys: DataFrame, own: Column, key: str = "key") -> Column:
    """Whether a row's long key ``own`` may be among ``keys``; true for all that are."""
    sent = keys.sparkSession.sparkContext.broadcast(key_filter(keys, key))

    @F.arrow_udf("boolean")
    def found(own: pa.Array) -> pa.Array:
        return pa.array(passes(sent.value, own.to_numpy(zero_copy_only=False).view(np.uint64)))

    return found(own)
