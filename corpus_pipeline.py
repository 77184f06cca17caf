"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept, as a table in the shared folder, so
a lost executor costs one stage's tasks at most and a stage can be run again on
its own.  All stages but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.llm.line_dedup import remove_repeated_lines
from lexispark.llm.near_duplicates import without_near_copies
from lexispark.llm.queries import tokenizer_file
from lexispark.llm.sequence_packing import pack_documents
from lexispark.llm.source_mix import mix_sources
from lexispark.llm.toxicity import score_toxicity
from lexispark.session import new_output_dir
from lexispark.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are likelier harmless than toxic, judged by what all labels teach.

    Null and empty texts count as harmless text; of repeated rows all stay or none.
    """
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "toxic"]).withColumnRenamed("toxic", "label")
    return score_toxicity(docs, labels, out="__toxicity").filter("__toxicity < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier line repeats, and documents of which no word is left.

    Documents that had no words before stay as they are.
    """
    cleaned = remove_repeated_lines(docs, out="__lines")
    text = F.col("__lines.text")
    emptied = (F.size("__lines.removed") > 0) & ~text.rlike("[^\\x20\\x09-\\x0D]")
    own = {"text": text, "n_chars": F.length(text).cast("long")}
    return cleaned.filter(~F.coalesce(emptied, F.lit(False))).select(*[own[c].alias(c) if c in own else c for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies.

    Null counts as empty, and texts without words are near copies of equal
    texts only.  Of repeated rows one stays; of a class the smallest id stays.
    """
    return without_near_copies(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that sources have their target weights.

    Documents without words, which cannot change a weight, stay once.  A null
    source is a source of its own, and repeated rows are documents like others.
    """
    mixed = mix_sources(docs, out="__mix").filter("__mix.copies > 0 OR __mix.size = 0")
    times = F.sequence(F.lit(1), F.greatest("__mix.copies", F.lit(1)))
    return mixed.withColumn("__copy", F.explode(times)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 4,096, one row per piece of a document.

    A null or empty text is its end token alone; repeated rows are packed each.
    """
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table ``documents``; each result is written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
