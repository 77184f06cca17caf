"""A quality score from document statistics: kernel ridge regression by random Fourier features, then calibration.

A Gaussian kernel separates regions of the statistics that no straight line
does, but its matrix grows with the square of the rows.  Random cosines of the
statistics approximate it with a fixed number of columns; the normal equations
of the ridge fit are then plain sums over rows, added up by Spark.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.llm.line_quality import SENTENCE_ENDS, SYMBOLS, WHITE
from lexispark.llm.text_arrays import repeated_run_words, word_hashes
from lexispark.session import materialize

STATISTICS = [
    "log words", "word length", "symbols per word", "capital letters", "digits", "letters", "distinct words",
    "words in repeated runs", "repeated lines", "lines with an end mark", "words per line", "exclamation marks per word",
]


def statistics(text: str | None) -> list[float]:
    """The values named by ``STATISTICS`` for one text; all zero for a text without words."""
    text = text or ""
    words = word_hashes(text.encode("utf-8", "replace"))
    n = len(words)
    if not n:
        return [0.0] * len(STATISTICS)
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    plain = np.bincount(codes[codes < 128], minlength=128)
    lines = [x for x in text.split("\n") if x.strip(WHITE)]
    letters = max(1, int(plain[65:91].sum() + plain[97:123].sum() + np.count_nonzero(codes >= 128)))
    spaces = int(plain[[9, 10, 11, 12, 13, 32]].sum())
    return [
        math.log1p(n),
        math.log((len(codes) - spaces) / n),
        min(2.0, plain[[ord(c) for c in SYMBOLS]].sum() / n),
        sum(map(str.isupper, text)) / letters if not text.islower() else 0.0,
        plain[48:58].sum() / len(codes),
        letters / len(codes),
        len(np.unique(words)) / n ** 0.9,
        repeated_run_words(words) / n,
        1 - len(set(lines)) / len(lines),
        sum(x.rstrip(WHITE)[-1] in SENTENCE_ENDS for x in lines) / len(lines),
        math.log1p(n / len(lines)),
        min(2.0, plain[ord("!")] / n),
    ]


@dataclass
class QualityModel:
    """Scaling, random directions, ridge weights and calibration points of a fitted score."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    raw_scores: np.ndarray | None = None
    calibrated: np.ndarray | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.centre) / self.scale, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * math.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.raw_scores, self.calibrated)


def _stats_array(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(STATISTICS))


def with_statistics(docs: DataFrame, text: str = "text", out: str = "stats") -> DataFrame:
    """Add the statistics of each row's whole text as an array column."""

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    return docs.withColumn(out, measured(F.col(text)))


# Tasks that the labelled rows are gathered in for the fit.
FIT_TASKS = 16


def fit_quality(labelled: DataFrame, n_features: int = 160, width: float = 4.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Fit to rows of ``stats`` (array) and ``label`` (0 or 1).

    Each task adds up its rows' share of the normal equations; Spark sums the
    shares entry by entry, so the driver gets one matrix of ``n_features``
    squared, whatever the number of rows or tasks.  Calibration is an isotonic
    fit to mean labels in 1,000 classes of raw score.  Rows without a label
    are left out; with no labelled rows at all every score is 0.5.
    """
    rows = labelled.filter(F.col("label").isNotNull()).select("stats", F.col("label").cast("double").alias("label"))
    # The labelled rows are few, but lie scattered over all tasks that read texts; a few tasks then send a matrix each.
    rows = materialize(rows.repartition(FIT_TASKS))
    moments = rows.select(
        F.count("*").alias("n"),
        *[f(F.col("stats")[k]).alias(f"{f.__name__}{k}") for k in range(len(STATISTICS)) for f in (F.avg, F.stddev_pop)],
    ).first()
    rng = np.random.default_rng(seed)
    k = len(STATISTICS)
    values = np.array([moments[i + 1] or 0.0 for i in range(2 * k)]).reshape(k, 2)
    model = QualityModel(
        centre=values[:, 0], scale=np.maximum(values[:, 1], 1e-3),
        directions=rng.normal(size=(k, n_features)) / width, phases=rng.uniform(0, 2 * math.pi, n_features),
    )
    if not moments["n"]:
        model.weights, model.raw_scores, model.calibrated = np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5)
        return model

    size = n_features + 1

    def share(batches):
        total = np.zeros((size, size + 1))
        for batch in batches:
            x = model.features(_stats_array(batch.column(0)))
            total[:, :size] += x.T @ x
            total[:, size] += x.T @ batch.column(1).to_numpy()
        if total[-1, -2]:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    summed = rows.mapInArrow(share, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    equations = np.zeros(size * (size + 1))
    equations[summed["cell"]] = summed["value"]
    equations = equations.reshape(size, size + 1)
    model.weights = np.linalg.solve(equations[:, :size] + ridge * moments["n"] * np.eye(size) / size, equations[:, size])

    @F.arrow_udf("double")
    def raw(stats: pa.Array) -> pa.Array:
        return pa.array(model.raw(_stats_array(stats)))

    classes = (
        rows.select(F.round(raw("stats"), 3).alias("raw"), "label")
        .groupBy("raw").agg(F.sum("label").alias("ones"), F.count("*").alias("n")).toPandas().sort_values("raw")
    )
    model.raw_scores = classes["raw"].to_numpy()
    model.calibrated = isotonic(classes["ones"].to_numpy(float), classes["n"].to_numpy(float))
    return model


def isotonic(ones: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Rising label shares for classes in order of raw score: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for a, b in zip(ones, n):
        pools.append([a, b, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [x + y for x, y in zip(pools[-1], last)]
    return np.repeat([a / b for a, b, _ in pools], [int(k) for _, _, k in pools])


def score_quality(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", max_labelled: int = 200_000
) -> DataFrame:
    """``(doc_id, score)`` for every row, learned from ``labels(doc_id, label)``.

    Statistics are taken once from every whole text.  The fit uses all labels,
    or about ``max_labelled`` of them, chosen by a hash of the id, where there
    are more.  Null and empty texts have zero statistics and are scored like
    any other; repeated rows are scored each.
    """
    stats = materialize(with_statistics(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))).drop("text"))
    model = fit_quality(stats.join(bounded_labels(labels, max_labelled), "doc_id"))

    @F.arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        return pa.array(model.score(_stats_array(values)))

    return stats.select("doc_id", score("stats").alias("score"))


def bounded_labels(labels: DataFrame, max_labelled: int) -> DataFrame:
    """At most about ``max_labelled`` labels, chosen by a hash of the id; small enough to broadcast."""
    known = labels.filter(F.col("label").isNotNull() & F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
    share = min(1.0, max_labelled / max(1, labels.count()))
    return F.broadcast(known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)))
