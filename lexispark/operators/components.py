"""Principal components of which columns of a sparse 0/1 matrix occur together.

The matrix of correlations is never built.  Its product with a few vectors is
a sum over the matrix's rows, which every task adds up for its own rows.  From
such products a growing orthogonal basis catches the leading eigenvectors.
Only that basis, a few hundred numbers per column, lies on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _added_rows(batches: Iterable[pa.RecordBatch], vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The task's part of X'X times ``vectors``, one row per column of the 0/1 matrix X; X comes as lists of column numbers."""
    total = np.zeros(vectors.shape)
    for batch in batches:
        lists = batch.column(0)
        sizes, columns = lists.value_lengths().to_numpy(zero_copy_only=False), lists.flatten().to_numpy()
        sizes = sizes[sizes > 0]
        if len(sizes):
            sums = np.add.reduceat(vectors[columns], np.cumsum(sizes) - sizes, axis=0)
            for k, own in enumerate(np.repeat(sums, sizes, axis=0).T):
                total[:, k] += np.bincount(columns, own, len(total))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total), pa.list_(pa.float64()))], ["i", "part"])


def correlation_product(rows: DataFrame, indices: str, share: np.ndarray, n_rows: int, vectors: np.ndarray) -> np.ndarray:
    """The matrix of correlations between the columns times ``vectors``; ``share`` is the share of rows that hold each column."""
    spread = np.sqrt(share * (1 - share))[:, None]
    scaled = vectors / spread
    parts = rows.select(indices).mapInArrow(lambda batches: _added_rows(batches, scaled), "i long, part array<double>")
    sums = [F.sum(F.col("part")[k]).alias(f"s{k}") for k in range(vectors.shape[1])]
    table = parts.groupBy("i").agg(*sums).toArrow()
    met = np.zeros(vectors.shape)
    met[table["i"].to_numpy()] = np.column_stack([table[f"s{k}"].to_numpy() for k in range(vectors.shape[1])])
    return (met / n_rows - np.outer(share, share @ scaled)) / spread


def leading_components(
    rows: DataFrame, indices: str, share: np.ndarray, n_rows: int, k: int = 10, tolerance: float = 1e-4, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of the correlations between columns, and their eigenvectors as columns of length 1.

    ``rows`` holds each row's distinct column numbers in ``indices`` and is
    read once per step.  Every column must be held by some rows and not by
    all.  Steps go on until the correlations times each vector differ from the
    eigenvalue times it by at most ``tolerance`` of the eigenvalue, which a
    basis as large as the number of columns meets in any case.
    """
    size = len(share)
    k = min(k, size)
    width = min(size, k + 6)
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, width)))[0]
    basis, images = np.zeros((size, 0)), np.zeros((size, 0))
    while True:
        image = correlation_product(rows, indices, share, n_rows, block)
        basis, images = np.hstack([basis, block]), np.hstack([images, image])
        inner = basis.T @ images
        values, inside = np.linalg.eigh((inner + inner.T) / 2)
        values, inside = values[::-1][:k], inside[:, ::-1][:, :k]
        vectors = basis @ inside
        if basis.shape[1] == size or (np.linalg.norm(images @ inside - vectors * values, axis=0) <= tolerance * np.abs(values)).all():
            return values, vectors
        for _ in range(2):
            image = image - basis @ (basis.T @ image)
        left, length, _ = np.linalg.svd(image, full_matrices=False)
        block = left[:, length > 1e-10][:, : size - basis.shape[1]]
        if not block.shape[1]:
            return values, vectors
