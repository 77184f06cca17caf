"""Sparse document-term matrices: cells, vocabulary, rows, and the way back.

A matrix row is one document: its term indexes ascending and the matching
values.  Terms and documents get 0-based indexes in code point order (Spark
compares strings by their UTF-8 bytes, which is the same order).  Indexes
come from a distributed global numbering, never from a window over the whole
table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.operators.positions import global_index


def summed_cells(counts: DataFrame, doc: str = "document", term: str = "term", value: str = "count", out: str = "n") -> DataFrame:
    """One row per (document, term): repeated rows added, sums of 0 or less dropped."""
    return counts.groupBy(doc, term).agg(F.sum(value).alias(out)).filter(F.col(out) > 0)


def vocabulary(cells: DataFrame, term: str = "term", doc: str = "document") -> DataFrame:
    """``(term, index, documents)``: each distinct term, its 0-based index and its document count."""
    terms = cells.groupBy(term).agg(F.count(F.lit(1)).alias("documents"))
    return global_index(terms, term, "index").select(term, F.col("index").cast("int").alias("index"), "documents")


def document_index(cells: DataFrame, doc: str = "document") -> DataFrame:
    """``(document, doc_index)``: each distinct document and its 0-based index."""
    docs = cells.select(doc).distinct()
    return global_index(docs, doc, "doc_index").select(doc, F.col("doc_index").cast("int").alias("doc_index"))


def to_matrix(cells: DataFrame, vocab: DataFrame, docs: DataFrame, doc: str = "document", term: str = "term", value: str = "n") -> DataFrame:
    """``(document, doc_index, size, indices, values)``: one sparse row per document.

    Cells are joined to the vocabulary (a shuffle join on the term, or a
    broadcast that adaptive execution picks when the vocabulary is small),
    then gathered per document; a row holds only that document's non-zero
    cells.
    """
    size = vocab.select(F.count(F.lit(1)).cast("int")).scalar()
    indexed = cells.join(vocab.select(term, "index"), term).select(doc, F.struct(F.col("index"), F.col(value).cast("double").alias("v")).alias("cell"))
    rows = indexed.groupBy(doc).agg(F.sort_array(F.collect_list("cell")).alias("cells"))
    return rows.join(docs, doc).select(
        doc,
        "doc_index",
        size.alias("size"),
        F.transform("cells", lambda c: c["index"]).alias("indices"),
        F.transform("cells", lambda c: c["v"]).alias("values"),
    )


def to_vectors(rows: DataFrame, words: str, terms: Sequence[str], out: str = "features") -> DataFrame:
    """Add a column of Spark ML vectors: 1 where a row's array ``words`` holds the term, in the order of ``terms``.

    The terms go to every executor, so pass a vocabulary of bounded size.
    Words that are not among them are ignored.
    """
    from pyspark.ml.feature import CountVectorizerModel

    return CountVectorizerModel.from_vocabulary(list(terms), inputCol=words, outputCol=out, binary=True).transform(rows)


def matrix_to_cells(matrix: DataFrame, vocab: DataFrame, doc: str = "document", term: str = "term", out: str = "count") -> DataFrame:
    """One row per non-zero cell of a sparse matrix, the term looked up by its index."""
    cells = matrix.select(doc, F.inline(F.arrays_zip(F.col("indices").alias("index"), F.col("values").alias(out))))
    return cells.filter(F.col(out) != 0).join(vocab.select(term, "index"), "index").select(doc, term, out)


def matrix_summary(cells: DataFrame, doc: str = "document", term: str = "term") -> DataFrame:
    """One row: documents, terms, non-zero cells and sparsity = 1 - cells / (documents * terms).

    Distinct documents and terms are counted by two separate aggregates used
    as scalar subqueries, so neither needs the other's shuffle.
    """
    documents = cells.groupBy(doc).agg(F.lit(1).alias("__one")).select(F.count(F.lit(1))).scalar()
    terms = cells.groupBy(term).agg(F.lit(1).alias("__one")).select(F.count(F.lit(1))).scalar()
    out = cells.agg(F.count(F.lit(1)).alias("cells")).select(
        documents.alias("documents"), terms.alias("terms"), "cells"
    )
    return out.select(
        "documents",
        "terms",
        "cells",
        F.when(F.col("cells") > 0, 1 - F.col("cells") / (F.col("documents").cast("double") * F.col("terms"))).alias("sparsity"),
    )
