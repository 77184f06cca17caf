"""Exact copies among documents, found by comparing short lists of chunk identifiers.

Each text is cut where its own content says so, so equal passages give equal
chunks wherever they stand.  Every distinct chunk gets one identifier, backed
by its SHA-256 digest, and a document becomes its recipe: the ordered list of
its chunks' identifiers.  Documents are equal when their recipes are.  Long
texts stay where they are read; only digests and identifiers move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.session import materialize

WHITE_RUN = "[\\x20\\x09-\\x0D]+"
# A sentence end after one of some letters, before one of some capitals: every few hundred to few thousand characters.
CHUNK_CUT = "(?<=[a-h][.!?] )(?=[A-F])"


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    Texts are compared after each run of white space became one space; null
    counts as empty, and empty texts are copies of each other.  Of equal texts
    the row with the smallest id stays; of repeated rows with that id, one of
    them.  A group whose ids are all null keeps one row too.
    """
    normal = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_RUN, " ")
    rows = materialize(
        docs.select(F.col(doc_id).alias("doc_id"), normal.alias("text")).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.sha2("text", 256).alias("text_sha256"),
            F.transform(F.split("text", CHUNK_CUT), lambda c: F.unhex(F.sha2(c, 256))).alias("chunks"),
        )
    )

    uses = rows.select("row", F.posexplode("chunks").alias("place", "digest"))
    identifiers = materialize(uses.select("digest").distinct().withColumn("chunk", F.monotonically_increasing_id()))
    recipes = materialize(
        uses.join(identifiers, "digest")
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("place", "chunk"))).alias("steps"))
        .select("row", F.col("steps.chunk").alias("recipe"))
        .join(rows.select("row", "doc_id", "text_sha256"), "row")
    )
    groups = materialize(
        recipes.groupBy("recipe").agg(
            F.min("doc_id").alias("keep_id"),
            F.coalesce(F.min_by("row", "doc_id"), F.min("row")).alias("keep_row"),
            F.count("*").alias("group_size"),
        )
    )
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )
