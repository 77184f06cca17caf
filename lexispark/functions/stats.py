"""Statistics as column expressions over aggregated moments.

Pearson's test is computed from ``regr_count`` and the centred sums
``regr_sxx``, ``regr_syy`` and ``regr_sxy``, which Spark aggregates
partially per task and merges, so a group of any size is tested without
gathering its rows.  The p-value uses the regularized incomplete beta
function of Apache Commons Math, which ships with Spark, through ``reflect``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 97.5% quantile of the standard normal, for 95% Fisher intervals.
Z_975 = 1.959963984540054


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b); NULL when any argument is NULL."""
    return F.when(
        x.isNotNull() & a.isNotNull() & b.isNotNull(),
        F.reflect(
            F.lit("org.apache.commons.math3.special.Beta"),
            F.lit("regularizedBeta"),
            x.cast("double"),
            a.cast("double"),
            b.cast("double"),
        ).cast("double"),
    )


def pearson_aggs(x: str, y: str) -> list[Column]:
    """Aggregates needed by :func:`pearson_test`, over rows where both values are non-NULL."""
    return [
        F.regr_count(y, x).alias("__n"),
        F.regr_sxx(y, x).alias("__sxx"),
        F.regr_syy(y, x).alias("__syy"),
        F.regr_sxy(y, x).alias("__sxy"),
    ]


def pearson_test() -> dict[str, Column]:
    """Columns n, r, t, df, p, conf_low, conf_high from the aggregates of :func:`pearson_aggs`.

    r is NULL with fewer than two pairs or a constant side; t and p are NULL
    when r is NULL, |r| = 1 or df < 1; the 95% interval needs n > 3 and
    |r| < 1.
    """
    n = F.col("__n")
    sxx, syy, sxy = F.col("__sxx"), F.col("__syy"), F.col("__sxy")
    r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    r = F.when(r > 1, F.lit(1.0)).when(r < -1, F.lit(-1.0)).otherwise(r)
    df = n - 2
    ok_t = r.isNotNull() & (F.abs(r) < 1) & (df >= 1)
    t = F.when(ok_t, r * F.sqrt(df / (1 - r * r)))
    p = F.when(ok_t, regularized_beta(1 - r * r, df / 2.0, F.lit(0.5)))
    ok_ci = r.isNotNull() & (n > 3) & (F.abs(r) < 1)
    z = F.atanh(r)
    half = F.lit(Z_975) / F.sqrt(n - 3)
    return {
        "n": n.cast("long"),
        "r": r,
        "t": t,
        "df": df.cast("long"),
        "p": p,
        "conf_low": F.when(ok_ci, F.tanh(z - half)),
        "conf_high": F.when(ok_ci, F.tanh(z + half)),
    }
