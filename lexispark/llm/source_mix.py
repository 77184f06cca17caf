"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the number of times it should enter the mix,
between 0 and ``MOST_COPIES``.  Of all rates that give every source its target
number of words, those of greatest entropy tilt exponentially: the odds of a
document's rate are ``exp(tilt * length)``, with one tilt per source and length
on a log scale.  The tilts solve a convex dual problem, one equation per
source, by Newton steps whose sums Spark takes over all documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexispark.session import materialize
from lexispark.sources.tables import bounded_broadcast

MOST_COPIES = 2
WORD = "[^\\x20\\x09-\\x0D]+"
_CELLS = 4096


def n_words(text: str | Column) -> Column:
    """Words of a whole text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.5, weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """``(source, source_size, target)`` from one row per source.

    Sources in order of their name, null last, weigh ``weights`` in turn and
    share ``share`` times all words.  No source gets more than
    ``MOST_COPIES`` times its size; what is over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    most = F.col("source_size") * F.lit(float(MOST_COPIES))
    # In order of most / weight, those before a source are full; what they leave, by weight, is the source's level.
    order = Window.orderBy("full_at", F.col("source").isNull(), "source")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = (
        sizes.withColumn("weight", weight).withColumn("full_at", most / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(Window.partitionBy()) * share - F.coalesce(F.sum(most).over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(after))
    )
    level = F.min(F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "level"))).over(Window.partitionBy())
    return levels.select("source", "source_size", F.least(most, level["level"] * F.col("weight")).alias("target"))


def _rate(tilt: Column, size: Column) -> Column:
    return MOST_COPIES / (1 + F.exp(-tilt * F.log1p(size)))


def solve_tilts(lengths: DataFrame, targets: DataFrame, tolerance: float = 1e-6, max_steps: int = 60) -> DataFrame:
    """Add ``tilt`` to ``targets``, so that rates times sizes sum to each target.

    ``lengths`` has ``(source, size, n)``, the number of documents of each
    size.  A full source has no finite tilt and keeps null.
    """
    full = F.col("target") >= F.col("source_size") * MOST_COPIES * (1 - 1e-9)
    state = materialize(targets.withColumn("tilt", F.when(~full, F.lit(0.0))))
    for _ in range(max_steps):
        size, rate = F.col("size"), _rate(F.col("tilt"), F.col("size"))
        step = F.col("missing") / F.greatest(F.col("slope"), F.lit(1e-9))
        sums = (
            lengths.join(bounded_broadcast(state.select("source", "tilt")).alias("s"), lengths["source"].eqNullSafe(F.col("s.source")))
            .groupBy(lengths["source"])
            .agg(F.sum(F.col("n") * size * rate).alias("taken"),
                 F.sum(F.col("n") * size * F.log1p(size) * rate * (1 - rate / MOST_COPIES)).alias("slope"))
            .withColumnRenamed("source", "at")
        )
        state = materialize(
            state.join(sums, F.col("source").eqNullSafe(F.col("at")))
            .withColumn("missing", F.col("target") - F.col("taken"))
            .select(*targets.columns, (F.col("tilt") + F.greatest(F.lit(-0.5), F.least(F.lit(0.5), step))).alias("tilt"),
                    (F.abs("missing") / F.greatest(F.col("target"), F.lit(1.0))).alias("error"))
        )
        if (state.agg(F.max("error")).first()[0] or 0.0) < tolerance:
            break
    return state.drop("error")


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", out: str = "mix", **targets) -> DataFrame:
    """Add the struct ``out`` to every row: size, source_size, target and copies (0 to ``MOST_COPIES``).

    Rates are rounded up or down to whole copies: within a source, documents
    are rounded up in a random but repeatable order, likelier ones first, until
    the source has its target.  That order's cut is found by two counts over
    classes of the order, so no source is ever sorted or gathered.  Empty texts
    have size 0 and no effect on the targets; rows that share an id and size
    are rounded alike.  Other columns pass through.
    """
    sized = materialize(docs.select(F.col(source).alias("source"), F.col(doc_id).alias("doc_id"), n_words(text).alias("size")))
    lengths = materialize(sized.groupBy("source", "size").agg(F.count("*").alias("n")))
    totals = lengths.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    plan = solve_tilts(lengths, source_targets(totals, **targets))

    def with_plan(rows: DataFrame, plan: DataFrame, size: Column, key: Column, name: Column) -> DataFrame:
        """Add the source's plan, the whole copies and the place in the order of rounding up, from 0 to 1."""
        joined = rows.join(bounded_broadcast(plan.select(F.struct(*plan.columns).alias("__plan"))), name.eqNullSafe(F.col("__plan.source")))
        rate = F.coalesce(_rate(F.col("__plan.tilt"), size), F.lit(float(MOST_COPIES)))
        draw = F.pmod(F.xxhash64(key, size), F.lit(1 << 40)) / float(1 << 40)
        return (
            joined.withColumn("__whole", F.floor(rate))
            .withColumn("__order", draw / (draw + rate - F.floor(rate)))
            .withColumn("__order", F.when(rate < MOST_COPIES, F.least(F.col("__order"), F.lit(1 - 1e-12))))
        )

    placed = materialize(
        with_plan(sized, plan, F.col("size"), F.col("doc_id"), F.col("source")).select("source", "size", "__whole", "__order")
    )
    whole = placed.groupBy("source").agg(F.sum(F.col("size") * F.col("__whole")).alias("whole")).withColumnRenamed("source", "at")
    plan = materialize(
        plan.join(whole, F.col("source").eqNullSafe(F.col("at")))
        .select(*plan.columns, (F.col("target") - F.col("whole")).alias("gap"), F.lit(0.0).alias("cut"))
    )
    for width in (1 / _CELLS, 1 / _CELLS**2):
        plan = materialize(_advance_cut(placed, plan, width))

    size = n_words(text)
    applied = with_plan(docs.withColumn("__size", size), plan, F.col("__size"), F.col(doc_id), F.col(source))
    copies = F.col("__whole") + F.coalesce(F.col("__order") < F.col("__plan.cut"), F.lit(False)).cast("long")
    mix = F.struct(F.col("__size").alias("size"), F.col("__plan.source_size"), F.col("__plan.target"), copies.alias("copies"))
    return applied.select(*[c for c in docs.columns if c != out], mix.alias(out))


def _advance_cut(placed: DataFrame, plan: DataFrame, width: float) -> DataFrame:
    """Move each source's cut up by whole cells of ``width`` while the documents below it fit in the gap.

    The last pass may take one cell more, if that ends nearer to the target.
    """
    last = width < 1 / _CELLS
    p = bounded_broadcast(plan.select(F.col("source").alias("at"), "cut", "gap"))
    cell = F.floor((F.col("__order") - F.col("cut")) / width)
    cells = (
        placed.join(p, F.col("source").eqNullSafe(F.col("at")))
        .filter((F.col("__order") >= F.col("cut")) & (cell < _CELLS))
        .groupBy("source", "gap", cell.alias("cell")).agg(F.sum("size").alias("words"))
        .withColumn("total", F.sum("words").over(Window.partitionBy("source").orderBy("cell")))
    )
    room = F.col("gap") + (F.col("words") / 2 if last else 0)
    passed = (
        cells.groupBy("source")
        .agg(F.min(F.when(F.col("total") > room, F.col("cell"))).alias("stop"),
             F.max(F.when(F.col("total") <= room, F.col("total"))).alias("used"))
        .withColumnRenamed("source", "at")
    )
    return plan.join(passed, F.col("source").eqNullSafe(F.col("at")), "left").select(
        *[c for c in plan.columns if c not in ("gap", "cut")],
        (F.col("gap") - F.coalesce("used", F.lit(0))).alias("gap"),
        (F.col("cut") + F.coalesce("stop", F.lit(_CELLS)) * width).alias("cut"),
    )
