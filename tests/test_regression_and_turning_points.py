"""Least squares from sums against NumPy on the rows themselves, and turning points against every split."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from lexispark.operators.regression import least_squares
from lexispark.operators.trends import turning_points
from lexispark.plans import reviews

ROWS = "y double, a double, b double, colour int"


def plain_fit(columns: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    effects, *_ = np.linalg.lstsq(columns, y, rcond=None)
    left = y - columns @ effects
    variance = left @ left / (len(y) - columns.shape[1])
    return effects, np.sqrt(variance * np.diag(np.linalg.inv(columns.T @ columns)))


def test_fit_equals_a_fit_of_all_rows(spark, small_dir):
    names = ["waiting", "value", "noise"]
    rows = reviews.prepared_reviews(reviews.raw_reviews(spark, small_dir)).select(
        "review_score_overall", "score_food", "score_service", "score_decor", *names
    ).dropna().toPandas()
    dummies = [(c, k) for c in names for k in sorted(set(rows[c]) - {1})]
    columns = np.column_stack([np.ones(len(rows)), rows.score_food, rows.score_service, rows.score_decor, *(rows[c] == k for c, k in dummies)])
    effects, errors = plain_fit(columns.astype(float), rows.review_score_overall.to_numpy())
    got = reviews.review_score_drivers(spark, small_dir).toPandas().sort_values("position")
    assert got.term.tolist() == ["constant", "food", "service", "decor", *(f"{c} {k}" for c, k in dummies)]
    assert np.allclose(got.effect, effects, rtol=1e-7, atol=1e-9) and np.allclose(got.std_error, errors, rtol=1e-7)
    assert got.set_index("term").label[["waiting 5", "noise 2"]].tolist() == ["Lang", "Precies goed"]
    assert got.set_index("term").label[["constant", "waiting 0"]].isna().all()


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1.0, 2.0, 3.0, 1)],
        # b is twice a.
        [(float(i * i), float(i), 2.0 * i, 1) for i in range(9)],
        # The base colour never occurs, so the colours add up to the constant.
        [(float(i), float(i % 3), float(i % 5), 2 + i % 2) for i in range(30)],
    ],
)
def test_no_unique_fit_gives_nulls(spark, rows):
    fitted = least_squares(spark.createDataFrame(rows, ROWS), "y", ["a", "b"], {"colour": 1})
    assert [x[0] for x in fitted[:3]] == ["constant", "a", "b"]
    assert all(x[2] is None and x[3] is None for x in fitted)


def test_exact_fit_without_rows_to_spare_has_no_errors(spark):
    rows = [(1.0, 0.0, 0.0, 1), (3.0, 1.0, 0.0, 1), (0.0, 0.0, 1.0, 1)]
    fitted = least_squares(spark.createDataFrame(rows, ROWS), "y", ["a", "b"], {"colour": 1})
    assert np.allclose([x[2] for x in fitted], [1, 2, -1]) and all(x[3] is None for x in fitted)


def test_turning_points_with_ties_flat_and_short_series(spark):
    start = datetime.date(2020, 1, 1)

    def series(name: str, values: list[float | None]) -> list[tuple]:
        return [(name, start + datetime.timedelta(k), v) for k, v in enumerate(values)]

    rows = [
        *series("step", [1.0, 1.0, 1.0, 5.0, 5.0]), *series("tie", [1.0, 2.0, 2.0, 1.0]),
        *series("flat", [7.3] * 6), *series("short", [1.0]), *series("one day", [1.0]) * 4,
    ]
    found = turning_points(spark.createDataFrame(rows, "s string, d date, v double"), "s", "d", "v", min_rows=1)
    got = {r.s: r for r in found.collect()}
    assert set(got) == {"step", "tie", "flat"}
    assert (got["step"].turning_day.day, got["step"].n1, got["step"].m2) == (4, 3, 5.0)
    assert got["step"].explained == pytest.approx(1)
    assert got["tie"].turning_day.day == 2 and got["tie"].explained == pytest.approx(1 / 3)
    assert got["flat"].turning_day.day == 2 and got["flat"].explained is None
