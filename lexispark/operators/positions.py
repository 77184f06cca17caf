"""Positions within ordered groups: line numbers, running counts, sections.

A plain ``row_number().over(Window.partitionBy(book))`` sends a whole book to
one task.  When one book holds a third of all lines that task alone reads a
third of the data.  ``number_rows`` instead cuts each group into blocks of
neighbouring order keys, numbers rows inside each block, and adds the block's
offset, found from a small table of per-block counts.  No task ever sees more
than ``rows_per_block`` rows of one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BLOCK = 1_000_000


def number_rows(
    df: DataFrame,
    by: Sequence[str],
    order_by: str,
    out: str = "linenumber",
    flag: Column | None = None,
    flag_out: str | None = None,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
    copies: bool = False,
) -> DataFrame:
    """Add the 1-based position of each row within its group, by ``order_by``.

    ``order_by`` must be a whole-number column that is unique within a group
    (such as a line number).  With ``flag``, also add ``flag_out``: how many
    rows of the group up to and including this one have ``flag`` true (a
    running count, such as the chapter number of a line).

    Blocks are ranges of ``rows_per_block`` consecutive key values, so a
    block never holds more rows than that, whatever the size of its group.
    Two passes over the input: one aggregate of block sizes (partial per
    task), then the numbering, which joins the per-block offsets back.

    With ``copies``, the input may hold exact copies of a row; the result
    holds each row once.  The block sizes then count distinct
    ``(group, order_by, flag)`` keys, a shuffle of a few numbers per row, so
    only the numbering pass shuffles whole rows (a ``distinct``).  Copies
    must agree on ``flag``, which holds when it is computed from the row.
    """
    by = list(by)
    o = F.col(order_by)
    flag_val = F.coalesce(flag.cast("int"), F.lit(0)) if flag is not None else F.lit(0)
    blocked = df.withColumn("__flag", flag_val).withColumn(
        "__block", F.floor(o / F.lit(int(rows_per_block))).cast("long")
    )

    keyed = blocked.select(*by, "__block", order_by, "__flag")
    if copies:
        keyed = keyed.distinct()
        blocked = blocked.distinct()
    block_sizes = keyed.groupBy(*by, "__block").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("__flag").alias("__f")
    )
    before = Window.partitionBy(*by).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_sizes.select(
        *by,
        "__block",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__row_offset"),
        F.coalesce(F.sum("__f").over(before), F.lit(0)).alias("__flag_offset"),
    )

    within = Window.partitionBy(*by, "__block").orderBy(o)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out_df = blocked.join(offsets, on=[*by, "__block"], how="inner").withColumn(
        out, (F.row_number().over(within) + F.col("__row_offset")).cast("long")
    )
    if flag is not None:
        out_df = out_df.withColumn(
            flag_out or "running", (F.sum("__flag").over(running) + F.col("__flag_offset")).cast("long")
        )
    return out_df.drop("__flag", "__block", "__row_offset", "__flag_offset")


def sections(df: DataFrame, size: int, position: str = "linenumber", out: str = "section", drop_first: bool = False) -> DataFrame:
    """Bucket rows by ``floor(position / size)``; bucket 0 is one row short.

    With ``drop_first`` the rows of bucket 0 are removed.
    """
    out_df = df.withColumn(out, F.floor(F.col(position) / F.lit(size)).cast("long"))
    if drop_first:
        out_df = out_df.filter(F.col(out) > 0)
    return out_df


def global_index(df: DataFrame, order_by: str | Sequence[str], out: str = "index", partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in the whole table, by ``order_by`` (one or more columns, unique together).

    A window without a partition key would pull every row into one task.
    Instead the rows are range-partitioned on the key, sorted inside each
    partition and checkpointed to the shared folder, so their placement is
    fixed; each row's place inside its partition comes from
    ``monotonically_increasing_id`` and the partition's offset from a table of
    per-partition counts (one row per partition).  Every step is distributed.
    """
    from lexispark.session import shared_dir

    spark = df.sparkSession
    shared_dir(spark)
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(max(1, n), *[F.col(k) for k in keys]).sortWithinPartitions(*keys).checkpoint()
    tagged = placed.select(
        "*",
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__mid"),
    )
    local = F.col("__mid") - F.shiftleft(F.col("__part").cast("long"), 33)
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    return (
        tagged.join(F.broadcast(offsets), "__part")
        .withColumn(out, (F.col("__offset") + local).cast("long"))
        .drop("__part", "__mid", "__offset")
    )
