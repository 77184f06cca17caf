"""Word co-occurrence within sections: pair counts and phi correlation.

Pairs are formed inside each section only (a self-join on the section key),
from distinct (section, word) rows, so a word repeated in a section adds
nothing.  Sections are short by construction (a few lines), but a few very
long lines can still give one section millions of pairs; such sections are
split over several join keys (see ``pair_counts``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.operators.positions import global_index
from lexispark.session import materialize

# Pairs handled in one step, which bounds a task's memory.
_STEP = 1 << 20


def presence(tokens: DataFrame, item: str = "word", feature: str = "section") -> DataFrame:
    """Distinct ``(feature, item)`` rows: which items each section holds."""
    return tokens.select(F.col(feature).alias("feature"), F.col(item).alias("item")).distinct()


def pair_counts(pres: DataFrame, pairs_per_task: int = 4_000_000) -> DataFrame:
    """``(item1, item2, n)``: sections holding both items, for every pair that meets.

    Each unordered pair is formed once per section (``item1 < item2``),
    counted with a partial aggregate, then mirrored, so both orders appear
    with the same n and no item pairs with itself.

    A section with d items makes about d*d/2 pairs, all from one join key.
    The skew is in the join's output, which adaptive execution cannot see, so
    each section is cut up front: a section expected to make more than
    ``pairs_per_task`` pairs is split into that many parts by a hash of the
    first item, and its rows on the second side are copied to every part.
    Each part is its own join key, so the pairs of one huge section spread
    over many tasks; ordinary sections stay one part and are not copied.
    """
    sizes = pres.groupBy("feature").agg(F.count(F.lit(1)).alias("__d"))
    parts = F.greatest(F.lit(1), F.ceil(F.col("__d") * F.col("__d") / F.lit(2.0 * pairs_per_task))).cast("int")
    sized = pres.join(sizes.select("feature", parts.alias("__parts")), "feature")
    a = sized.select("feature", F.col("item").alias("item1"), F.pmod(F.xxhash64("item"), F.col("__parts")).cast("int").alias("__part"))
    b = sized.select(
        "feature", F.col("item").alias("item2"), F.explode(F.sequence(F.lit(0), F.col("__parts") - 1)).alias("__part")
    )
    once = (
        a.join(b, ["feature", "__part"])
        .filter(F.col("item1") < F.col("item2"))
        .groupBy("item1", "item2")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return once.unionByName(once.select(F.col("item2").alias("item1"), F.col("item1").alias("item2"), "n"))


def _add_meetings(met: np.ndarray, first: pa.ListArray, second: pa.ListArray) -> None:
    """Add one to ``met`` for every pair of a place in ``first`` and one in ``second`` of the same row."""
    rows, sizes = first.value_parent_indices(), second.value_lengths().to_numpy(zero_copy_only=False)
    rows, own, other = rows.to_numpy(), first.flatten().to_numpy(), second.flatten().to_numpy()
    partners, starts = sizes[rows].astype(np.int64), (np.cumsum(sizes, dtype=np.int64) - sizes)[rows]
    steps = np.cumsum(partners) // _STEP
    for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(steps)) + 1):
        n = partners[part]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        np.add.at(met, (np.repeat(own[part], n), other[np.repeat(starts[part], n) + within]), 1)


def _listed(met: np.ndarray, one: pa.Table, two: pa.Table, only_meeting: bool) -> Iterator[pa.RecordBatch]:
    """Every pair of an item of ``one`` and an item of ``two``, with its count in ``met``, a few items at a time."""
    place1, place2 = one["place"].to_numpy(), two["place"].to_numpy()
    rows = max(1, _STEP // 8 // len(met))
    for start in range(0, len(place1), rows):
        n = met[np.ix_(place1[start : start + rows], place2)]
        i, j = np.nonzero(n) if only_meeting else np.indices(n.shape).reshape(2, -1)
        left, right = one.take(pa.array(i + start)), two.take(pa.array(j))
        columns = [left["item"], right["item"], left["sections"], right["sections"], pa.chunked_array([n[i, j]])]
        yield from pa.table(columns, ["item1", "item2", "a", "b", "n11"]).combine_chunks().to_batches()


def _counted_pairs(width: int, only_meeting: bool, both_orders: bool) -> Callable[[tuple[pa.Scalar, ...], Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts all pairs between two groups of at most ``width`` items, given the items and where they meet.

    With ``both_orders``, the pairs of two different groups come in both orders.
    """

    def count(groups: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met, named = np.zeros((width, width), np.int64), []
        for batch in batches:
            is_item = pc.is_valid(batch["side"])
            named.append(batch.select(["side", "place", "item", "sections"]).filter(is_item))
            places = batch.filter(pc.invert(is_item))
            if places.num_rows:
                _add_meetings(met, places["places1"], places["places2"])
        items = pa.Table.from_batches(named).combine_chunks()
        one, two = (items.filter(pc.equal(items["side"], side)).combine_chunks() for side in (1, 2))
        yield from _listed(met, one, two, only_meeting)
        if both_orders and groups[0] != groups[1]:
            yield from _listed(met.T, two, one, only_meeting)

    return count


def grouped_pairs(pres: DataFrame, items1: DataFrame | None = None, only_meeting: bool = False, group_items: int = 2000) -> DataFrame:
    """``(item1, item2, a, b, n11)`` for ordered pairs of items: the sections holding each and both.

    All pairs are returned, or with ``only_meeting`` those that share a
    section; ``items1`` restricts the first item.  Items are numbered and cut
    into groups of at most ``group_items``, and one task counts all pairs of
    two groups in an array.  So what is shuffled grows with the sections,
    not with the square of the number of items, and neither a common item nor
    a long section makes a task larger than two groups.  Without ``items1``
    the pairs of two groups are counted once for both orders.
    """
    sizes = global_index(pres.groupBy("item").agg(F.count(F.lit(1)).alias("sections")), "item", "number")
    n_items = sizes.count()
    width = max(1, min(group_items, -(-n_items // 8)))
    groups = max(1, -(-n_items // width))
    items = materialize(sizes.select("item", "sections", F.expr(f"CAST(number DIV {width} AS INT)").alias("group"), F.expr(f"CAST(number % {width} AS INT)").alias("place")))
    chosen = items if items1 is None else items.join(items1.select("item").distinct(), "item", "left_semi")
    once = items1 is None

    def places(of: DataFrame, side: int) -> DataFrame:
        found = pres.join(of.select("item", "group", "place"), "item").repartition("feature").groupBy("feature", "group")
        return found.agg(F.collect_list("place").alias(f"places{side}")).withColumnRenamed("group", f"group{side}")

    def named(of: DataFrame, side: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias(f"group{3 - side}")
        return of.select(F.col("group").alias(f"group{side}"), every, F.lit(side).alias("side"), "place", "item", "sections")

    meetings = places(chosen, 1).join(places(items, 2), "feature").drop("feature")
    item = pres.schema["item"].dataType.simpleString()
    counted = (
        named(chosen, 1)
        .unionByName(named(items, 2))
        .unionByName(meetings, allowMissingColumns=True)
        .filter(F.col("group1") <= F.col("group2") if once else F.lit(True))
        .groupBy("group1", "group2")
        .applyInArrow(_counted_pairs(width, only_meeting, both_orders=once), f"item1 {item}, item2 {item}, a long, b long, n11 long")
    )
    return counted.filter(F.col("item1") != F.col("item2"))


def phi(n_sections, a: str = "a", b: str = "b", n11: str = "n11"):
    """Phi coefficient of presence, in doubles; NULL when the denominator is 0."""
    N = n_sections.cast("double") if hasattr(n_sections, "cast") else F.lit(float(n_sections))
    A, B, C = F.col(a).cast("double"), F.col(b).cast("double"), F.col(n11).cast("double")
    den = F.sqrt(A * (N - A) * B * (N - B))
    return F.when(den != 0, (N * C - A * B) / den)


def pair_correlation(
    pres: DataFrame,
    kept: DataFrame,
    items1: DataFrame | None = None,
    only_meeting: bool = False,
) -> DataFrame:
    """Phi correlation of section presence for ordered pairs of kept items.

    ``kept`` holds the items allowed in pairs (``item``).  N is the number of
    sections still holding a kept item.  By default every ordered pair of
    different kept items is returned, including pairs that never meet; with
    ``items1`` the first item is restricted to those.  With ``only_meeting``
    only pairs that share a section are formed, which is enough whenever the
    caller keeps positive correlations only (pairs that never meet score at
    most 0).
    """
    p = materialize(pres.join(kept.select("item"), "item", "left_semi"))
    n_sections = p.select(F.count_distinct("feature")).scalar()
    return grouped_pairs(p, items1, only_meeting).select("item1", "item2", phi(n_sections).alias("correlation"))
