"""Token ids of documents in ORC files, in order of the document id.

ORC packs runs of whole numbers tightly, keeps the least and greatest id of
every 10,000 rows and of every stripe, and a Bloom filter of document ids: a
reader that wants some documents skips the other stripes, and many tasks can
read the stripes of one file side by side.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lexispark.llm.batches import bounded
from lexispark.llm.word_tokenizer import tokenizer

_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("part", pa.int32()), ("start_in_part", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))]
)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text, append ``end_id`` and write new ORC files to ``path``.

    Documents are dealt to files by ranges of their id and sorted inside them,
    then encoded, so each row can hold its start within the file.  A null text
    counts as empty and has the end id alone.  Rows that share an id each get
    their own place, in order of their text; null ids come first.

    The ids go to ``ids`` under ``path``.  ``starts`` beside it has one row per
    file: how many ids all files before it hold.
    """
    ordered = (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )

    def encoded(batches):
        encoder, part, start = tokenizer(tokenizer_path), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in bounded(batches, "text"):
            found = [ids + end for ids in encoder.encode(batch.column("text").to_pylist())]
            sizes = np.array([len(x) // 4 for x in found], np.int64)
            ends = np.cumsum(sizes)
            ids = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), np.frombuffer(b"".join(found), "<i4"))
            parts = np.full(len(found), part, np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), parts, start + ends - sizes, sizes, ids], schema=_SCHEMA)
            start += int(ends[-1])

    writer = ordered.mapInArrow(encoded, "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>").write
    writer.option("compression", "zstd").option("orc.create.index", "true").option("orc.bloom.filter.columns", "doc_id").orc(f"{path}/ids")
    sizes = docs.sparkSession.read.orc(f"{path}/ids").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")).write.parquet(f"{path}/starts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)``: each document's ids, and how many ids all documents before it have.

    A filter on ``doc_id`` reads only the stripes, and in them the groups of
    rows, that can hold it.
    """
    # One row per file.
    starts = F.broadcast(spark.read.parquet(f"{path}/starts"))
    return spark.read.orc(f"{path}/ids").join(starts, "part").select(
        "doc_id", (F.col("offset") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"
    )


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """The CRC-32 of ids written as little-endian unsigned 32-bit numbers."""
    values = ids.values.to_numpy().astype("<u4", copy=False)
    ends = ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
