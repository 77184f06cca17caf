"""Near copies among documents by weighted MinHash.

A text is a set of five-word runs, each weighted by how often it occurs.  In
ProbMinHash every run sends a stream of arrivals, faster the heavier it is,
to random registers; a register keeps the run that arrives first.  Two texts
agree in a register with their probability Jaccard similarity.  A run's stream
ends as soon as it is later than every register, so long texts cost little
more than one arrival per run.  Texts that agree in a whole band of registers
are compared in full.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.llm.key_filters import may_be_in
from lexispark.llm.text_arrays import mix, shingle_hashes, word_hashes
from lexispark.operators.graph import connected_components
from lexispark.session import bound_text_batches, materialize

_STEP = np.uint64(0x9E3779B97F4A7C15)
# Texts and characters, about, that one block of a large band holds.
BLOCK_TEXTS, BLOCK_CHARS = 1000, 2_000_000


def runs(text: str, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words, lower case."""
    return shingle_hashes(word_hashes(text.lower().encode("utf-8", "replace")), size)


def prob_minhash(texts: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """For each text and register, the element that arrives first; the more weight, the earlier its arrivals.

    ``texts`` has the number of the text that each element belongs to.  Every
    text needs an element.
    """
    first, owner = np.full(n_texts * registers, np.inf), np.zeros(n_texts * registers, np.uint64)
    time, state = np.zeros(len(elements)), elements
    while len(elements):
        state = mix(state + _STEP)
        time = time - np.log1p(-((state >> np.uint64(11)) / 2.0**53)) / weights
        place = texts * registers + (mix(state ^ _STEP) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = time == first[place]
        owner[place[won]] = elements[won]
        open_ = time < first.reshape(n_texts, registers).max(axis=1)[texts]
        texts, elements, weights, time, state = texts[open_], elements[open_], weights[open_], time[open_], state[open_]
    return owner.reshape(n_texts, registers)


@lru_cache(maxsize=64)
def weighted_runs(text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of a text in order, and their weights, which grow slowly with repetition."""
    found, counts = np.unique(runs(text, size), return_counts=True)
    return found, 1 + np.log(counts)


def band_keys(texts: list[str | None], run_words: int, bands: int, rows: int) -> list[list[int]]:
    """For each text, a key per band of ``rows`` registers; equal keys make two texts candidates.  No words, no keys."""
    keys: list[list[int]] = [[] for _ in texts]
    for start in range(0, len(texts), 200):
        sets = [(k, *weighted_runs.__wrapped__(texts[k] or "", run_words)) for k in range(start, min(start + 200, len(texts)))]
        sets = [x for x in sets if len(x[1])]
        if not sets:
            continue
        own = np.repeat(np.arange(len(sets)), [len(x[1]) for x in sets])
        elements, weights = (np.concatenate([x[i] for x in sets]) for i in (1, 2))
        registers = prob_minhash(own, elements, weights, len(sets), bands * rows).reshape(len(sets), bands, rows)
        found = np.tile(np.arange(1, bands + 1, dtype=np.uint64) * _STEP, (len(sets), 1))
        for k in range(rows):
            found = mix(found ^ registers[:, :, k]) + _STEP
        for (k, *_), own_keys in zip(sets, found.view(np.int64).tolist()):
            keys[k] = own_keys
    return keys


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Probability Jaccard similarity of two texts' weighted runs; with equal weights, plain Jaccard.

    That is the sum over shared runs i of 1 / sum_j max(a_j / a_i, b_j / b_i).
    In order of a_j / b_j, the first term is the greater one for all j from
    some place on, so two running sums give every inner sum.
    """
    (runs_a, weights_a), (runs_b, weights_b) = a, b
    _, at_a, at_b = np.intersect1d(runs_a, runs_b, assume_unique=True, return_indices=True)
    if not len(at_a):
        return 0.0
    x, y = weights_a[at_a], weights_b[at_b]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    only_a, only_b = weights_a.sum() - x.sum(), weights_b.sum() - y.sum()
    above = only_a + np.cumsum(x[::-1])[::-1] - x
    below = only_b + np.cumsum(y)
    return float(np.sum(1 / (above / x + below / y)))


def similar_across(texts: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, blocks: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Pairs of similar texts that link all classes with such a pair; texts of one class, or of one of two blocks, are not compared.

    If shared runs hold a share p of one text's weight and q of the other's,
    the similarity is 1 / (1/p + 1/q - 1) at most, and just that with equal
    weights.  Only pairs that may reach the threshold are compared in full.
    """
    n = len(texts)
    own = np.repeat(np.arange(n), [len(x[0]) for x in texts])
    share = np.concatenate([w / w.sum() for _, w in texts])
    _, run, count = np.unique(np.concatenate([x[0] for x in texts]), return_inverse=True, return_counts=True)
    common = count[run] > 1
    own, share, run = own[common], share[common], run[common]
    ends = np.searchsorted(own, np.arange(n + 1))
    held, here = np.zeros((n, n)), np.zeros(len(count))
    for k in range(n):
        mine = slice(ends[k], ends[k + 1])
        here[run[mine]] = share[mine]
        held[k] = np.bincount(own, here[run], n)
        here[run[mine]] = 0
    apart = classes[:, None] != classes
    if len(np.unique(blocks)) > 1:
        apart &= blocks[:, None] != blocks
    with np.errstate(divide="ignore"):
        most = 1 / (1 / held + 1 / held.T - 1)
    group, links = classes.copy(), []
    for a, b in np.argwhere(np.triu(apart & (most >= threshold - 1e-9))).tolist():
        if group[a] != group[b] and similarity(texts[a], texts[b]) >= threshold:
            group[group == group[b]] = group[a]
            links.append((a, b))
    return links


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
    threshold: float = 0.8, run_words: int = 5, bands: int = 24, rows: int = 7,
) -> DataFrame:
    """``(doc_id, digest, class_id, class_size, kept)`` for every row.

    Rows are in one class when a chain of texts links them, each with at least
    ``threshold`` of its weighted five-word runs in common with the next.  Equal texts
    are compared once, as one.  ``class_id`` is the smallest id of the class,
    and one row with that id is ``kept``.  Texts without words are near copies
    of equal texts only; null counts as empty.  ``digest`` is the text's MD5,
    which with the id finds a row again.

    A pair at 0.8 shares a band with probability 0.997, a pair at 0.5 with
    0.17.  In each band, all members are first compared with the one that has
    most company over all bands, mostly the text that the others were made
    from.  Where that leaves members in different classes, every pair across
    classes is compared, so no pair that shares a band goes untested.
    """

    @F.arrow_udf("array<long>")
    def keys(texts: pa.Array) -> pa.Array:
        return pa.array(band_keys(texts.to_pylist(), run_words, bands, rows), pa.list_(pa.int64()))

    bound_text_batches(docs.sparkSession)
    digest = F.md5(F.coalesce(F.col(text), F.lit("")))
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), digest.alias("digest"))
    size = F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("size")
    members = materialize(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "digest", size, keys("text").alias("keys")))
    texts = materialize(
        members.groupBy("digest").agg(
            F.coalesce(F.min_by("row", "doc_id"), F.min("row")).alias("node"), F.min("doc_id").alias("first_id"), F.count("*").alias("n")
        )
    )
    bands_of = members.join(texts.select(F.col("node").alias("row")), "row", "left_semi").select(
        F.col("row").alias("node"), "size", F.explode("keys").alias("key")
    )
    met = _met_in_bands(bands_of)
    links = _similar_to_centres(docs, members, met, threshold, run_words)
    labels = connected_components(links, "a", "b").select(F.col("word").alias("node"), "cluster")
    more = _similar_across_classes(docs, members, met, labels, threshold, run_words)
    if not more.isEmpty():
        joined = connected_components(more, "a", "b").select(F.col("word").alias("old"), F.col("cluster").alias("new"))
        labels = texts.select("node").join(labels, "node", "left").withColumn("old", F.coalesce("cluster", "node"))
        labels = labels.join(joined, "old", "left").select("node", F.coalesce("new", "old").alias("cluster"))

    nodes = materialize(texts.join(labels, "node", "left").withColumn("cluster", F.coalesce("cluster", "node")))
    classes = materialize(
        nodes.groupBy("cluster").agg(
            F.min("first_id").alias("class_id"), F.sum("n").alias("class_size"),
            F.coalesce(F.min_by("node", "first_id"), F.min("node")).alias("kept_row"),
        )
    )
    of_text = materialize(nodes.join(classes, "cluster").select("digest", "class_id", "class_size", "kept_row"))
    return members.join(of_text, "digest").select(
        "doc_id", "digest", "class_id", "class_size", (F.col("row") == F.col("kept_row")).alias("kept")
    )


def without_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: one of each class stays (see ``near_duplicates``).

    Of rows that share an id and a text, one stays at most.  Rows that are
    surely alone stay where they are read; the others move to be looked up.
    """
    digest = F.md5(F.coalesce(F.col(text), F.lit("")))
    judged = near_duplicates(docs, doc_id, text).groupBy("doc_id", "digest").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    open_ = materialize(judged.filter("NOT kept OR n > 1").select(F.struct("doc_id", "digest", "kept").alias("__judged")))
    keys = open_.select(F.xxhash64("__judged.digest", "__judged.doc_id").alias("key"))
    marked = docs.withColumn("__digest", digest).withColumn("__open", may_be_in(keys, F.xxhash64("__digest", F.col(doc_id))))
    same = (F.col("__digest") == F.col("__judged.digest")) & F.col(doc_id).eqNullSafe(F.col("__judged.doc_id"))
    found = marked.filter("__open").join(open_, same, "left").filter("__judged IS NULL OR __judged.kept").dropDuplicates([doc_id, "__digest"])
    return marked.filter("NOT __open").select(*docs.columns).unionByName(found.select(*docs.columns))


def _met_in_bands(bands_of: DataFrame) -> DataFrame:
    """``(key, node, size, centre)`` for the texts in every band key that several texts have."""
    several = materialize(bands_of.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"))
    met = materialize(bands_of.join(several, "key"))
    company = met.groupBy("node").agg(F.sum("n").alias("company"))
    centres = met.join(company, "node").groupBy("key").agg(F.max_by("node", F.struct("company", "node")).alias("centre"))
    return materialize(met.drop("n").join(centres, "key"))


def _similar_to_centres(docs: DataFrame, members: DataFrame, met: DataFrame, threshold: float, run_words: int) -> DataFrame:
    """Pairs ``(a, b)`` of a text and the centre of one of its bands that are similar in full."""
    others = met.filter("node != centre")
    pairs = materialize(others.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct())
    return materialize(_compared(docs, members, pairs, run_words).filter(F.col("similarity") >= threshold).select("a", "b"))


def _similar_across_classes(
    docs: DataFrame, members: DataFrame, met: DataFrame, labels: DataFrame, threshold: float, run_words: int
) -> DataFrame:
    """Pairs ``(a, b)`` of classes with similar texts that share a band, centres aside.

    Bands with the same texts are compared once.  The texts of a large band are
    dealt into blocks, and each pair of blocks is compared on its own.
    """
    others = met.filter("node != centre").join(labels, "node", "left").select("key", "node", "size", F.coalesce("cluster", "node").alias("cluster"))
    open_ = (
        others.groupBy("key").agg(
            F.min("cluster").alias("least"), F.max("cluster").alias("most"), F.count("*").alias("n"),
            F.sum("size").alias("chars"), F.bit_xor(F.xxhash64("node")).alias("texts"),
        )
        .filter("least != most").dropDuplicates(["texts", "n", "least", "most"])
        .select("key", F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("chars") / BLOCK_CHARS)).alias("blocks"))
    )
    rows = materialize(others.join(materialize(open_), "key").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")))
    held = _texts_of(docs, members, rows.select(F.col("node").alias("row")).distinct())
    dealt = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node", "cluster"
    )

    def compared(rows: pa.Table) -> pa.Table:
        classes, blocks = rows["cluster"].to_numpy(), rows["block"].to_numpy()
        links = []
        if rows["i"][0] == rows["j"][0] or len(np.unique(blocks)) > 1:
            texts = [weighted_runs.__wrapped__(t, run_words) for t in rows["text"].to_pylist()]
            links = similar_across(texts, classes, blocks, threshold)
        a, b = (pa.array([classes[x[k]] for x in links], pa.int64()) for k in (0, 1))
        return pa.table({"a": a, "b": b})

    return materialize(dealt.join(held, "node").groupBy("key", "i", "j").applyInArrow(compared, "a long, b long").distinct())


def _texts_of(docs: DataFrame, members: DataFrame, rows: DataFrame) -> DataFrame:
    """``(node, text)`` for the given rows, stored, so that joins can split a text that many pairs name.

    Only texts that may be wanted leave the place where they are read.
    """
    wanted = materialize(members.join(rows, "row", "left_semi").select(F.col("row").alias("node"), F.col("doc_id").alias("id"), "digest"))
    near = docs.filter(may_be_in(wanted.select(F.xxhash64("digest").alias("key")), F.xxhash64("digest")))
    held = near.join(wanted, "digest").filter(F.col("doc_id").eqNullSafe(F.col("id"))).select("node", "text")
    return materialize(held.dropDuplicates(["node"]))


def _compared(docs: DataFrame, members: DataFrame, pairs: DataFrame, run_words: int) -> DataFrame:
    """Add to each pair the share of runs that its two whole texts have in common."""

    @F.arrow_udf("double")
    def compared(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([similarity(weighted_runs(x, run_words), weighted_runs(y, run_words)) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    held = _texts_of(docs, members, pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct())
    a, b = (held.select(F.col("node").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", compared("text_a", "text_b").alias("similarity"))
