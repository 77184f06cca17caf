"""Least squares over tables of any size, from sums per combination of category codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_squares(
    rows: DataFrame, target: str, numbers: Sequence[str], codes: Mapping[str, int]
) -> list[tuple[str, int | None, float | None, float | None]]:
    """``(column, code, effect, standard error)`` of a linear fit, the constant (named ``constant``) first.

    ``codes`` names columns of category codes, each with its base code; every
    other code that occurs is a 0/1 column.  Effects and errors are None if
    the fit is not unique, errors also if no row is left to estimate them.
    Rows need a value in every column.

    Tasks add up products of the numbers per combination of codes.  Only these
    sums reach the driver: one row per combination, whatever the table's size.
    """
    terms = [F.lit(1.0), *(F.col(c).cast("double") for c in (*numbers, target))]
    k = len(terms)
    upper = [(i, j) for i in range(k) for j in range(i, k)]
    sums = rows.groupBy(*codes).agg(*(F.sum(terms[i] * terms[j]).alias(f"p{i}_{j}") for i, j in upper)).collect()
    dummies = [(c, code) for c, base in codes.items() for code in sorted({r[c] for r in sums} - {base})]
    columns = [("constant", None), *((c, None) for c in numbers), *dummies]

    m = len(columns)
    products = np.zeros((m + 1, m + 1))
    for r in sums:
        own = np.zeros((k, k))
        for i, j in upper:
            own[i, j] = own[j, i] = r[f"p{i}_{j}"]
        # What each column of the fit, and the target last, is made from in these rows.
        made = np.zeros((m + 1, k))
        made[: k - 1, : k - 1], made[m, k - 1] = np.eye(k - 1), 1
        made[k - 1 : m, 0] = [r[c] == code for c, code in dummies]
        products += made @ own @ made.T

    n, size = products[0, 0], np.sqrt(np.diag(products)[:m])
    if n < m or not size.all():
        return [(*c, None, None) for c in columns]
    scaled = products[:m, :m] / np.outer(size, size)
    if np.linalg.eigvalsh(scaled)[0] < 1e-11:
        return [(*c, None, None) for c in columns]
    inverse = np.linalg.inv(scaled)
    effects = inverse @ (products[:m, m] / size) / size
    if n == m:
        return [(*c, float(e), None) for c, e in zip(columns, effects)]
    full = np.append(-effects, 1.0)
    variance = max(float(full @ products @ full), 0.0) / (n - m)
    errors = np.sqrt(variance * np.diag(inverse)) / size
    return [(*c, float(e), float(s)) for c, e, s in zip(columns, effects, errors)]
