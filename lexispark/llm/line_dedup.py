"""Removing lines that an earlier line repeats, word for word or with one word changed, added or left out.

A deletion neighbourhood finds such pairs without comparing lines: two lines
are one edit apart exactly when taking one word out of them, at the same place
or from the longer one only, leaves the same words.  Every way to take out a
word gives a hashed key, and lines meet in equal keys.  A line of n words has
n ways, so a cheaper test goes first: lines one edit apart share their first or
their last few words.  Only lines with such company get the full set of keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.llm.batches import groups
from lexispark.llm.key_filters import key_filter, may_be_in, passes
from lexispark.llm.text_arrays import located_words, mix, powers, word_hashes
from lexispark.session import bound_text_batches, materialize

_STEP = np.uint64(0x9E3779B97F4A7C15)
# An edit of one word keeps four fifths of a line from this length on.
LEAST_WORDS = 5
# How a line has a key: as the whole line, with a word taken out for a shorter line, or for an equally long one.
WHOLE, SHORTENED, CHANGED = 0, 1, 2

_LINES = pa.list_(pa.struct([("line", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("ends", pa.list_(pa.int64()))]))
_KEYS = pa.list_(pa.struct([("key", pa.int64()), ("role", pa.int8())]))


def line_words(line: str) -> np.ndarray:
    return word_hashes(line.lower().encode("utf-8", "replace"))


def _numbers(n: np.ndarray) -> np.ndarray:
    return mix(n.astype(np.uint64) * _STEP)


def _sums(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = powers(len(words) + 1)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:-1])]), down


def _joined(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts, one text after the other, and the line that it is in, counted over all of them."""
    data = "\n".join(t or "" for t in texts).lower().encode("utf-8", "replace")
    words, starts = located_words(data)
    return words, np.searchsorted(np.flatnonzero(np.frombuffer(data, np.uint8) == 10), starts)


def edit_keys(lines: list[str], wanted: np.ndarray | None = None) -> pa.Array:
    """For each line, keys and roles of the line and of all its variants with one word taken out.

    With a filter of ``wanted`` keys, only those that it may hold.
    """
    words, line_of = _joined(lines)
    n = np.bincount(line_of, minlength=len(lines))
    last = np.cumsum(n)
    first = last - n
    sums, down = _sums(words)
    offsets = np.append(0, np.cumsum(np.where(n < LEAST_WORDS, 1, 1 + 2 * n)))
    keys, roles = np.empty(offsets[-1], np.uint64), np.full(offsets[-1], WHOLE, np.int8)
    keys[offsets[:-1]] = mix((sums[last] - sums[first]) * down[first] ^ _numbers(n))

    out = np.flatnonzero(n[line_of] >= LEAST_WORDS)
    own = line_of[out]
    place, size, to = out - first[own], n[own], offsets[own] + 1 + out - first[own]
    without = (sums[out] - sums[first[own]] + (sums[last[own]] - sums[out + 1]) * down[1]) * down[first[own]]
    keys[to], roles[to] = mix(without ^ _numbers(size - 1)), SHORTENED
    keys[to + size], roles[to + size] = mix(without ^ mix(place.astype(np.uint64) * _STEP + _numbers(size))), CHANGED
    if wanted is not None:
        open_ = passes(wanted, keys)
        keys, roles, offsets = keys[open_], roles[open_], np.append(0, np.cumsum(open_))[offsets]
    columns = [pa.array(keys.view(np.int64)), pa.array(roles)]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pa.StructArray.from_arrays(columns, fields=list(_KEYS.value_type)))


def one_edit(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two different lines differ by one word changed, added or left out."""
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or len(long) < LEAST_WORDS:
        return False
    same = short == long[: len(short)]
    if same.all():
        return len(short) < len(long)
    first = int(np.argmin(same))
    return bool(np.array_equal(short[first + (len(long) == len(short)) :], long[first + 1 :]))


def line_summaries(texts: list[str | None]) -> pa.Array:
    """For each text's lines with words: the number, two hashes of the words, and keys of the first and last few words.

    Lines one edit apart have one of the latter keys in common: their length
    is the greatest power of two that fits in half of either line.
    """
    words, line_of = _joined(texts)
    a = np.flatnonzero(np.diff(line_of, prepend=-1))
    b = np.append(a, len(words))[1:]
    sums, down = _sums(words)
    plain, crossed = (np.append(np.zeros(1, np.uint64), np.cumsum(x)) for x in (mix(words), mix(words) * np.arange(1, len(words) + 1, dtype=np.uint64)))

    def span(start: np.ndarray, stop: np.ndarray, kind: int) -> np.ndarray:
        return mix((sums[stop] - sums[start]) * down[start] ^ mix((stop - start).astype(np.uint64) * _STEP + np.uint64(kind)))

    n = b - a
    second = crossed[b] - crossed[a] - (plain[b] - plain[a]) * a.astype(np.uint64)
    size = 1 << np.maximum(0, np.frexp(np.maximum(1, n // 2))[1] - 1)
    half = np.where((n == 2 * size) & (n >= LEAST_WORDS), size // 2, size)
    ends = np.stack([span(a, a + size, 1), span(b - size, b, 2), span(a, a + half, 1), span(b - half, b, 2)], axis=1)
    used = (n >= LEAST_WORDS - 1)[:, None] & np.stack([n > 0, n > 0, half != size, half != size], axis=1)
    ends = pa.ListArray.from_arrays(np.append(0, np.cumsum(used.sum(axis=1))).astype(np.int32), ends[used].view(np.int64))

    first_lines = np.cumsum([0, *((t or "").count("\n") + 1 for t in texts)])
    offsets = np.searchsorted(line_of[a], first_lines)
    numbers = (line_of[a] - np.repeat(first_lines[:-1], np.diff(offsets))).astype(np.int32)
    columns = [pa.array(numbers), pa.array(span(a, b, 0).view(np.int64)), pa.array(second.view(np.int64)), ends]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pa.StructArray.from_arrays(columns, fields=list(_LINES.value_type)))


def _line_summaries(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays([pa.array([], _LINES), *map(line_summaries, groups(texts.to_pylist()))])


def _edit_keys(lines: pa.Array, wanted: np.ndarray | None = None) -> pa.Array:
    return pa.concat_arrays([pa.array([], _KEYS), *(edit_keys(held, wanted) for held in groups(lines.to_pylist()))])


def _one_edit(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([one_edit(line_words(x), line_words(y)) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.bool_())


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", out: str = "line_dedup") -> DataFrame:
    """Add ``out``, a struct of the numbers of removed lines and the text without them, to every row.

    A line goes if an earlier line, by document id and then by place, has the
    same words, or all but one of at least five.  Case and white space do not
    count; lines without words stay.  Rows that share an id and a text are one
    document and keep the same lines; rows that share an id only follow each
    other in a fixed order, and null ids come first.  A null text stays null.
    Other columns pass through.  Documents that lose no line stay where they
    are read; only the others move, to meet the numbers of their lines.
    """
    bound_text_batches(docs.sparkSession)
    version = F.xxhash64(F.col(text))
    summaries = F.arrow_udf(_line_summaries, "array<struct<line int, a long, b long, ends array<long>>>")
    lines = materialize(
        docs.select(F.col(doc_id).alias("doc_id"), version.alias("version"), F.explode(summaries(F.col(text))).alias("l"))
        .select(F.struct("doc_id", "version", "l.line").alias("at"), "l.a", "l.b", "l.ends")
    )
    distinct = materialize(
        lines.groupBy("a", "b").agg(F.min("at").alias("first"), F.min_by("ends", "a").alias("ends"), (F.count("*") > 1).alias("again"))
    )
    near = materialize(
        _near_earlier(docs.select(F.col(doc_id).alias("doc_id"), version.alias("version"), F.col(text).alias("text")), distinct)
    )
    # Most lines occur once and resemble no other; they stay, so neither they nor their places move again.
    place = F.xxhash64("first.doc_id", "first.version", "first.line")
    doubtful = distinct.drop("ends").filter(F.col("again") | may_be_in(near.select(place.alias("key")), place))
    judged = materialize(
        doubtful.join(near.withColumn("near", F.lit(True)), "first", "left").filter("again OR near").select("a", "b", "first", "near")
    )
    removed = materialize(
        lines.drop("ends").filter(may_be_in(judged, F.col("a"), "a")).join(judged, ["a", "b"])
        .filter(F.col("near") | (F.col("at") != F.col("first")))
        .groupBy("at.doc_id", "at.version").agg(F.sort_array(F.collect_set("at.line")).alias("removed"))
        .select(F.struct("doc_id", "version").alias("__doc"), F.col("removed").alias("__removed"))
    )
    shortened = removed.select(F.xxhash64("__doc.doc_id", "__doc.version").alias("key"))
    marked = docs.withColumn("__open", may_be_in(shortened, F.xxhash64(F.col(doc_id), version)))
    same = F.col(doc_id).eqNullSafe(F.col("__doc.doc_id")) & version.eqNullSafe(F.col("__doc.version"))
    shorter = marked.filter("__open").join(removed, same, "left")
    whole = marked.filter("NOT __open").withColumn("__removed", F.lit(None).cast("array<int>"))
    numbers = F.coalesce("__removed", F.array().cast("array<int>"))
    kept = F.filter(F.split(F.col(text), "\n"), lambda _, k: ~F.array_contains(numbers, k))
    clean = F.when(F.size(numbers) == 0, F.col(text)).otherwise(F.array_join(kept, "\n"))
    columns = [*[c for c in docs.columns if c != out], F.struct(numbers.alias("removed"), clean.alias("text")).alias(out)]
    return whole.select(*columns).unionByName(shorter.select(*columns))


def _near_earlier(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """``first`` of each distinct line that an earlier, different line is one edit away from."""
    ends = distinct.select("first", F.explode("ends").alias("end"))
    shared = materialize(
        ends.groupBy("end").agg(F.min("first").alias("least"), F.max("first").alias("most")).filter("least != most").select("end")
    )
    wanted = materialize(ends.filter(may_be_in(shared, F.col("end"), "end")).join(shared, "end").select("first").distinct())
    # Only lines with company leave their texts.
    found = texts.select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("line", "words"))
    found = found.filter(may_be_in(wanted.select(F.xxhash64("first.*").alias("key")), F.xxhash64("doc_id", "version", "line")))
    # Numbers in order of document and line stand for the lines from here on; a line of repeated rows has one number.
    companions = materialize(
        found.select(F.struct("doc_id", "version", "line").alias("at"), "words").join(wanted, F.col("at").eqNullSafe(F.col("first")), "left_semi")
        .repartitionByRange("at").dropDuplicates(["at"]).sortWithinPartitions("at")
    )
    companions = materialize(companions.withColumn("id", F.monotonically_increasing_id()))
    met = materialize(
        _keys_of(companions).groupBy("key").agg(
            F.min(F.when(F.col("role") != SHORTENED, F.col("id"))).alias("whole"),
            F.min(F.when(F.col("role") != WHOLE, F.col("id"))).alias("cut"),
            F.max("id").alias("most"),
        ).filter("most != least(whole, cut) AND whole IS NOT NULL AND cut IS NOT NULL").select("key", "whole", "cut")
    )
    earlier = F.when(F.col("role") == WHOLE, F.col("cut")).otherwise(F.col("whole"))
    pairs = _keys_of(companions, met).join(met, "key").select("id", earlier.alias("earlier")).filter("earlier < id").distinct()
    first = companions.select(F.col("id").alias("earlier"), F.col("words").alias("earlier_words"))
    both = materialize(pairs).join(companions, "id").join(first, "earlier")
    return both.filter(F.arrow_udf(_one_edit, "boolean")("words", "earlier_words")).select(F.col("at").alias("first")).distinct()


def _keys_of(lines: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """``(id, key, role)`` for all edit keys of lines ``(id, words)``, or for those that may be among the keys of ``wanted``."""
    sent = None if wanted is None else lines.sparkSession.sparkContext.broadcast(key_filter(wanted))

    def keys(words: pa.Array) -> pa.Array:
        return _edit_keys(words, sent and sent.value)

    found = F.arrow_udf(keys, "array<struct<key long, role tinyint>>")("words")
    return lines.select("id", F.explode(found).alias("k")).select("id", "k.key", "k.role")
