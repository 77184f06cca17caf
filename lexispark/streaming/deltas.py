"""Exactly-once sinks for streaming aggregates: one delta folder per micro-batch.

Each micro-batch's partial aggregate is written to ``<dir>/batch=<id>``,
overwriting whatever an earlier attempt of the same batch left there.  After
a failure Structured Streaming runs the unfinished batch again with the same
id and the same input, so the folder ends up holding that batch exactly once.
A reader sums all batch folders; the cost of a micro-batch is the size of the
batch, not of the accumulated result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def delta_writer(out_dir: str, prepare: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``prepare(batch)`` to the batch's own folder."""
    out_dir = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        prepare(batch).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return write


def summed_deltas(spark: SparkSession, out_dir: str, schema: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Sum every committed batch folder of ``out_dir`` per key."""
    deltas = spark.read.schema(schema).parquet(f"{out_dir.rstrip('/')}/batch=*")
    return deltas.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def run_until_caught_up(writer, checkpoint: str):
    """Start a stream that processes everything available now, in as many batches as its source allows, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
