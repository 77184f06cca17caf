"""Mining phrases whose words belong together, length by length over sorted occurrences.

The words of a corpus are kept once as a table of occurrences: for each block
of texts of one language, its distinct words and, place after place, which of
them stands there, with an empty place between pieces.  Every length then takes
one pass.  Occurrences of shorter frequent phrases at neighbouring places are
merged into longer ones, counted per block, and summed over all blocks; the
frequent ones thin out the occurrences that the next length starts from.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexispark.llm.key_filters import key_filter, passes
from lexispark.llm.text_arrays import mix, word_hashes
from lexispark.session import materialize, new_output_dir

# Marks that end a piece; no phrase goes across them.
MARKS = b".,;:!?\n\v\f\r"
UNKNOWN_LANGUAGE = "und"
_BREAKS = bytes.maketrans(MARKS + b"\t", b"\n" * len(MARKS) + b" ")
_GAP = b"."
BLOCK_WORDS = 500_000
# A block is a row of some megabytes.  Readers decode thousands of rows at once but stop at the end of a file.
FILE_BLOCKS = 4

_OCCURRENCES = pa.schema([("lang", pa.string()), ("size", pa.int64()), ("words", pa.list_(pa.binary())), ("places", pa.list_(pa.int32()))])
_COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("n", pa.int64())])


def piece_words(text: bytes) -> list[bytes]:
    """The words of a text, A to Z in lower case, with a full stop for every mark between pieces."""
    return text.lower().translate(_BREAKS).replace(b"\n", b" . ").split()


class _Block:
    """Texts of one language: distinct words, and the number of the word at each place; 0 is an empty place."""

    def __init__(self) -> None:
        self.words: defaultdict[bytes, int] = defaultdict()
        self.words.default_factory = self.words.__len__
        self.words[_GAP]
        self.places = [np.zeros(1, np.int32)]

    def add(self, text: bytes) -> int:
        found = piece_words(text)
        self.places += [np.fromiter(map(self.words.__getitem__, found), np.int32, len(found)), np.zeros(1, np.int32)]
        return len(found)


def occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``_OCCURRENCES`` for rows of language and text, about ``BLOCK_WORDS`` words at a time."""
    held, size = defaultdict(_Block), 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            size += held[lang].add(text.as_py() or b"")
            if size >= BLOCK_WORDS:
                yield from map(_row, held, held.values())
                held, size = defaultdict(_Block), 0
    yield from map(_row, held, held.values())


def _row(lang: str, block: _Block) -> pa.RecordBatch:
    places = np.concatenate(block.places)
    words = pa.ListArray.from_arrays([0, len(block.words)], pa.array(list(block.words), pa.binary()))
    row = [pa.array([lang]), pa.array([np.count_nonzero(places)]), words, pa.ListArray.from_arrays([0, len(places)], pa.array(places))]
    return pa.RecordBatch.from_arrays(row, schema=_OCCURRENCES)


def phrase_hashes(langs: list[str], words: Iterable[np.ndarray]) -> np.ndarray:
    """A hash for each phrase, given the hashes of its words and one language for all phrases or one for each."""
    found = np.fromiter((zlib.crc32(lang.encode()) for lang in langs), np.uint64, len(langs))
    for own in words:
        found = mix(found + own)
    return found


def count_phrases(batches: Iterable[pa.RecordBatch], size: int, frequent: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """How often each block has each phrase of ``size`` words, if all shorter phrases in it may be frequent."""
    for batch in batches:
        for row in range(batch.num_rows):
            lang, words, places = batch["lang"][row].as_py(), batch["words"][row].values, batch["places"][row].values.to_numpy()
            hashes = word_hashes(b" ".join(words.to_pylist())) if frequent else None
            at = np.flatnonzero(places)
            for length, held in enumerate(frequent, 1):
                at = at[passes(held, phrase_hashes([lang], [hashes[places[at + k]] for k in range(length)]))]
                # Phrases at neighbouring places share all but their outer words, and so make one that is longer by a word.
                at = at[:-1][np.diff(at) == 1]
            yield _counted(lang, words, [places[at + k] for k in range(size)])


def _counted(lang: str, words: pa.Array, own: list[np.ndarray]) -> pa.RecordBatch:
    order = np.lexsort(own[::-1])
    own = np.stack(own)[:, order]
    first = np.flatnonzero((np.diff(own, axis=1, prepend=-1) != 0).any(axis=0))
    parts = [words.take(pa.array(numbers)) for numbers in own[:, first]]
    phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary()))
    counts = np.diff(np.append(first, len(order)))
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(first), pa.string()), phrases, pa.array(counts, pa.int64())], schema=_COUNTS)


def _filter(counts: DataFrame, size: int) -> np.ndarray:
    """A filter of the counted phrases of ``size`` words."""

    @F.arrow_udf("long")
    def key(langs: pa.Array, phrases: pa.Array) -> pa.Array:
        words = word_hashes(b" ".join(phrases.to_pylist())).reshape(-1, size)
        return pa.array(phrase_hashes(langs.to_pylist(), words.T).view(np.int64))

    return key_filter(counts.select(key("lang", F.col("phrase").cast("binary")).alias("key")))


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang",
    max_words: int = 3, min_count: int = 10, covered_percent: int = 50, top: int = 2000,
) -> DataFrame:
    """The best phrases of 2 to ``max_words`` words in each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    ``a`` is how often the phrase occurs, ``min_count`` times at least, and
    ``n`` the number of words of its language.  A phrase can be cut after any
    of its words; ``l`` and ``r`` count the two parts, and ``score`` is a
    million times ``a * a / (l * r)``, rounded down, of the cut where that is
    lowest, the first of equal ones.  A phrase goes if one that is longer by
    a word holds it and is at least ``covered_percent`` as frequent.  Equal
    scores rank by ``a``, then by the phrase.  A null text has no words and a
    null language is ``und``; repeated rows count again.

    What is sent to all executors is a filter of bounded size per length.  It
    lets all frequent phrases pass; a rare one that slips through only fails
    the count later on.
    """
    spark = docs.sparkSession
    path = new_output_dir(spark, "word-occurrences")
    texts = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text).cast("binary"))
    texts.mapInArrow(occurrences, "lang string, size long, words array<binary>, places array<int>").write.option("maxRecordsPerFile", FILE_BLOCKS).parquet(path)
    found = spark.read.parquet(path)

    frequent, counts = [], []
    for size in range(1, max_words + 1):
        sent = spark.sparkContext.broadcast(frequent)
        counted = found.select("lang", "words", "places").mapInArrow(
            lambda batches, size=size, sent=sent: count_phrases(batches, size, sent.value), "lang string, phrase binary, n long"
        )
        summed = counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
        counts.append(materialize(summed.select("lang", F.col("phrase").cast("string").alias("phrase"), F.lit(size).alias("size"), "n")))
        if size < max_words:
            frequent = [*frequent, _filter(counts[-1], size)]
    return _ranked(_scored(counts, covered_percent), found.groupBy("lang").agg(F.sum("size").alias("n")), top)


def _scored(counts: list[DataFrame], covered_percent: int) -> DataFrame:
    """Phrases of several words that no longer one covers, with the counts of their parts and their score."""
    every = counts[0]
    for more in counts[1:]:
        every = every.unionByName(more)
    phrases = every.filter("size > 1").withColumnRenamed("n", "a").withColumn("own", F.split("phrase", " "))

    def part(first: Column, size: Column) -> Column:
        return F.array_join(F.slice("own", first, size), " ")

    inner = phrases.filter("size > 2").select("lang", "a", F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    open_ = phrases.join(longer, ["lang", "phrase"], "left").filter(f"longer IS NULL OR 100 * longer < {covered_percent} * a")

    cuts = open_.select("lang", "phrase", "a", "size", "own", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    left, right = (every.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)) for side, name in (("left", "l"), ("right", "r")))
    a, l, r = (f"CAST({c} AS DECIMAL(15, 0))" for c in "alr")
    score = F.expr(f"(CAST(1000000 AS DECIMAL(7, 0)) * {a} * {a}) DIV ({l} * {r})")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).select("lang", "phrase", "a", F.struct(score.alias("score"), "cut", "l", "r").alias("least"))
    return scored.groupBy("lang", "phrase", "a").agg(F.min("least").alias("least")).select("lang", "phrase", "a", "least.l", "least.r", "least.score")


def _ranked(scored: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language; shares of a language are cut first, so that none is sorted whole."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shares = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64("phrase"), F.lit(shares))
    for by in (["lang", share], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    return scored.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
