"""Term trends over periods and their local quadratic smoothing.

Trends are shares of chosen terms per period, zero-filled.  Smoothing is a
local quadratic regression (LOESS, degree 2, tricube weights) of each term's
series: a term's points are its periods, so a group never grows with the
corpus, only with the number of periods.  The fit runs per term with
``applyInPandas``, each term's few points solved with numpy in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_number(text: Column | str) -> Column:
    """The first run of digits of a text as an int; NULL when there is none or it does not fit."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_substr(c, F.lit(r"\d+")).try_cast("int")


def period_shares(counts: DataFrame, period: str, term: str, value: str, terms: Sequence[str]) -> DataFrame:
    """``(period, term, count, period_total, share)`` for every period and every chosen term.

    ``period_total`` sums all terms of the period; a chosen term absent from a
    period gets count 0.  Terms are a short caller list, so each period row is
    widened by an ``explode`` of that list, not by a join.
    """
    totals = counts.groupBy(period).agg(F.sum(value).alias("period_total"))
    chosen = counts.filter(F.col(term).isin(list(terms))).groupBy(period, term).agg(F.sum(value).alias("__count"))
    grid = totals.select(period, "period_total", F.explode(F.array(*[F.lit(t) for t in terms])).alias(term))
    out = grid.join(chosen, [period, term], "left").withColumn("count", F.coalesce(F.col("__count"), F.lit(0.0)))
    return out.select(period, term, "count", "period_total", F.try_divide(F.col("count"), F.col("period_total")).alias("share"))


def loess_fit(x: np.ndarray, y: np.ndarray, span: float = 0.75) -> np.ndarray:
    """Local quadratic fit at each x, tricube weights over the nearest ``floor(span * m)`` points.

    NaN where fewer than 3 neighbours are used, the bandwidth is 0, or fewer
    than 3 distinct x carry weight (the quadratic is then not unique).
    """
    m = len(x)
    q = int(np.floor(span * m))
    fitted = np.full(m, np.nan)
    if q < 3:
        return fitted
    for i in range(m):
        d = np.abs(x - x[i])
        h = np.sort(d)[q - 1]
        if h <= 0:
            continue
        w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0)
        use = w > 0
        if np.unique(x[use]).size < 3:
            continue
        dx = x[use] - x[i]
        design = np.column_stack([np.ones(dx.size), dx, dx * dx])
        sw = np.sqrt(w[use])
        coef, *_ = np.linalg.lstsq(design * sw[:, None], y[use] * sw, rcond=None)
        fitted[i] = coef[0]
    return fitted


def smooth_series(df: DataFrame, by: str, x: str, y: str, out: str = "fitted", span: float = 0.75) -> DataFrame:
    """Add ``out``: the LOESS value of ``y`` at each ``x`` within each ``by`` series."""
    fields = df.schema
    out_schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in fields)}, `{out}` double"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(x, kind="stable").reset_index(drop=True)
        xs = pdf[x].to_numpy(dtype=float)
        ys = pdf[y].to_numpy(dtype=float)
        pdf[out] = loess_fit(xs, ys, span)
        return pdf

    return df.groupBy(by).applyInPandas(fit, out_schema)


def turning_points(rows: DataFrame, series: str, day: str, value: str, min_rows: int = 10) -> DataFrame:
    """The day on which the mean of each series shifts most, one row per series that can be split.

    A split puts earlier days before and the day itself and later ones after,
    with ``min_rows`` rows or more on either side.  The best one explains most
    of the squared deviations from the mean; gains equal to nine digits tie,
    and the earliest day wins.  ``explained`` is null if all values are equal.

    Rows are summed per day first, so a window holds one row per day of a
    series, however many rows it has.
    """
    v = F.col(value)
    per_day = rows.groupBy(series, F.col(day).alias("day")).agg(
        F.count(v).alias("n"), F.sum(v).alias("total"), (F.var_pop(v) * F.count(v)).alias("within"), F.min(v).alias("least"), F.max(v).alias("most")
    )
    whole = Window.partitionBy(series)
    earlier = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = per_day.select(
        "*", F.sum("n").over(whole).alias("rows"),
        (F.sum("total").over(whole) / F.sum("n").over(whole)).alias("mean"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n1"),
        F.sum("total").over(earlier).alias("total1"), F.sum("total").over(whole).alias("all"),
        (F.min("least").over(whole) == F.max("most").over(whole)).alias("flat"),
    )
    off = F.col("total") / F.col("n") - F.col("mean")
    n2 = F.col("rows") - F.col("n1")
    split = (
        sums.withColumn("squares", F.sum(F.col("within") + F.col("n") * off * off).over(whole))
        .filter((F.col("n1") >= min_rows) & (n2 >= min_rows))
        .withColumns({"n2": n2, "m1": F.try_divide("total1", "n1"), "m2": F.try_divide(F.col("all") - F.col("total1"), n2)})
        .withColumn("gain", F.when(F.col("flat"), 0.0).otherwise(F.col("n1") * F.col("n2") / F.col("rows") * F.pow(F.col("m1") - F.col("m2"), 2)))
    )
    best = split.withColumn("best", F.max("gain").over(whole)).filter("gain >= best * (1 - 1e-9)")
    found = F.struct("n1", "n2", "m1", "m2", F.when(~F.col("flat"), F.col("gain") / F.col("squares")).alias("explained"))
    return best.groupBy(series).agg(F.min("day").alias("turning_day"), F.min_by(found, "day").alias("at")).select(series, "turning_day", "at.*")
