"""Queries that run the operators of this package on the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.llm.chunk_dedup import exact_copies
from lexispark.llm.collocations import collocations
from lexispark.llm.fill_in_middle import fill_in_middle, restored
from lexispark.llm.line_dedup import remove_repeated_lines
from lexispark.llm.line_quality import judge_lines
from lexispark.llm.near_duplicates import near_duplicates
from lexispark.llm.quality_classifier import score_quality
from lexispark.llm.sequence_packing import pack_documents
from lexispark.llm.source_mix import mix_sources
from lexispark.llm.token_files import ids_crc32, read_token_files, write_token_files
from lexispark.llm.toxicity import score_toxicity
from lexispark.llm.url_filter import judge_urls
from lexispark.llm.web_archives import read_archives, write_archives
from lexispark.session import new_output_dir
from lexispark.sources.tables import read_table

# Whole top-level domains, sites and language editions that are let in or kept out.
SITE_RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_share(parts: int):
    """A document's share of the corpus, from 0 to ``parts - 1``, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts of line-first cleaning for every document."""
    judged = judge_lines(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return judged.select("doc_id", "quality.*").drop("clean_text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix by source weights takes from every document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents", ["doc_id", "text", "source"]))
    taken = (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken, "mix.copies")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that earlier lines repeat, and the numbers of those lines."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return cleaned.select("doc_id", "line_dedup.removed", "line_dedup.text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"]).filter(id_share(5) != 0)
    scored = score_toxicity(read_table(spark, data_dir, "documents", ["doc_id", "text"]), labels.withColumnRenamed("toxic", "label"))
    return scored.select("doc_id", *_verdict(id_share(5) == 0, F.col("toxicity"), 0.5))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"]).filter(id_share(4) != 2)
    scored = score_quality(read_table(spark, data_dir, "documents", ["doc_id", "text"]), labels.withColumnRenamed("quality", "label"))
    return scored.select("doc_id", *_verdict(id_share(4) == 2, F.col("score"), 0.7))


def _verdict(held_out, score, threshold: float) -> list:
    return [
        F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"), (score >= threshold).cast("int").alias("predicted")
    ]


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and list the records read back from them."""
    folder = new_output_dir(spark, "web-archives")
    index = write_archives(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]), folder)
    return read_archives(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and give each one's place and checksum as read back."""
    path = new_output_dir(spark, "token-ids")
    write_token_files(read_table(spark, data_dir, "documents", ["doc_id", "text"]), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"])).drop("digest")


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to."""
    return exact_copies(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4,096 tokens."""
    packed = pack_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]), tokenizer_file("word_bpe_49k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its cuts, and checksums of the example and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    output, form = F.col("fim.output"), F.col("fim.form")
    return made.select(
        "doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
        F.sha2(output, 256).alias("output_sha256"), F.sha2(restored(output, form), 256).alias("restored_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's address is let in, and the rule or the terms that decide."""
    return judge_urls(read_table(spark, data_dir, "pages", ["page_id", "url"]), SITE_RULES).select("page_id", "url_filter.*")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents", ["text", "lang"]))
