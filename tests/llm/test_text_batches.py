"""How much text reaches Python at once."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lexispark.llm.near_duplicates import near_duplicates

LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def unset_limit(spark):
    before = spark.conf.get(LIMIT, None)
    spark.conf.unset(LIMIT)
    yield
    spark.conf.unset(LIMIT) if before is None else spark.conf.set(LIMIT, before)


def test_long_texts_reach_python_in_bounded_batches(spark, unset_limit):
    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    near_duplicates(spark.createDataFrame([(1, "one short text")], "doc_id long, text string"))
    texts = spark.range(1200, numPartitions=1).select(F.repeat(F.lit("0123456789"), 2000).alias("text"))
    assert texts.select(F.max(batch_bytes("text"))).first()[0] < 10_000_000


def test_a_chosen_batch_size_stays(spark, unset_limit):
    spark.conf.set(LIMIT, "3m")
    near_duplicates(spark.createDataFrame([(1, "one short text")], "doc_id long, text string"))
    assert spark.conf.get(LIMIT) == "3m"
