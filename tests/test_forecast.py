"""Forecast design, least squares and cross-validation against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from reviewlens.functions.dates import shift_month
from reviewlens.operators import forecast as FC
from reviewlens.operators import sampling as P
from reviewlens.sources.tables import Tables

DESIGN_SCHEMA = "business_id string, month string, x1 long, x2 long, x3 long, x4 long, x5 long, y long"


def _xy(rows):
    X = np.array([[1.0, r.x1, r.x2, r.x3, r.x4, r.x5] for r in rows])
    y = np.array([float(r.y) for r in rows])
    return X, y


def test_fit_matches_numpy_on_real_design(spark, sf001):
    from reviewlens.plans.forecast_jobs import fit_volume_regression_job, forecast_design_job

    X, y = _xy(forecast_design_job(spark, sf001).collect())
    want = np.linalg.lstsq(X, y, rcond=None)[0]
    got = {r.term: r.coefficient for r in fit_volume_regression_job(spark, sf001).collect()}
    assert np.allclose([got[t] for t in FC.TERMS], want, atol=1e-8)


def test_minimum_norm_with_collinear_columns(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(60):
        a, b = int(rng.integers(0, 9)), int(rng.integers(0, 9))
        rows.append((f"b{i}", "2015-12", a, 0, a, b, 2 * b, int(3 + a + rng.integers(0, 3))))
    df = spark.createDataFrame(rows, DESIGN_SCHEMA)
    X, y = _xy(df.collect())
    want = np.linalg.lstsq(X, y, rcond=None)[0]
    got = FC.fit_volume_regression(df)
    assert np.allclose(got, want, atol=1e-8)


def test_regression_diagnostics_match_numpy(spark, sf001):
    from reviewlens.plans.forecast_jobs import histogram, regression_diagnostics_by_month_job

    got = {r.month: r for r in regression_diagnostics_by_month_job(spark, sf001).collect()}
    hist = histogram(spark, sf001)
    for month in ("2015-03", "2015-12"):
        X, y = _xy(FC.forecast_design(hist, month).collect())
        beta = np.linalg.lstsq(X, y, rcond=None)[0]
        n, p = len(y), np.linalg.matrix_rank(X) - 1
        r2 = 1 - np.sum((y - X @ beta) ** 2) / np.sum((y - y.mean()) ** 2)
        row = got[month]
        assert row.n == n
        assert np.allclose([row.b1, row.b2, row.b3, row.b4, row.b5], beta[1:], atol=1e-8)
        assert abs(row.r2 - r2) < 1e-9
        assert abs(row.adj_r2 - (1 - (1 - r2) * (n - 1) / (n - p - 1))) < 1e-9
        assert abs(row.f_stat - (r2 / p) / ((1 - r2) / (n - p - 1))) < 1e-6


def test_cross_validation_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [(f"b{i:03d}", "2015-12", *[int(v) for v in rng.integers(0, 6, 5)], int(rng.integers(0, 20))) for i in range(57)]
    design = spark.createDataFrame(rows, DESIGN_SCHEMA)
    folded = P.assign_folds(design, "business_id", 10, 42)
    got = {r.business_id: (r.fold, r.prediction) for r in FC.cross_validate_volume(folded, 10).collect()}
    data = {r.business_id: r for r in folded.collect()}
    for fold in range(1, 11):
        train = [r for r in data.values() if r.fold != fold]
        X, y = _xy(train)
        beta = np.linalg.lstsq(X, y, rcond=None)[0]
        for r in (r for r in data.values() if r.fold == fold):
            Xr, _ = _xy([r])
            assert got[r.business_id][0] == fold
            assert abs(got[r.business_id][1] - float(Xr[0] @ beta)) < 1e-8


def test_fold_errors_null_when_mean_is_zero(spark):
    preds = spark.createDataFrame([("a", 1, 0, 0.5), ("b", 1, 0, -0.5), ("c", 2, 2, 1.0)], "business_id string, fold int, y long, prediction double")
    got = {r.fold: (r.mse, r.rel_rmse) for r in FC.fold_errors(preds).collect()}
    assert got[1] == (0.25, None)
    assert got[2] == pytest.approx((1.0, 0.5))


def test_trailing_counts_hand_fixture(spark):
    hist = spark.createDataFrame(
        [("b1", "2015-09", 2, 1, 0, 0, 1, 0), ("b1", "2015-11", 1, 0, 0, 1, 0, 0), ("b1", "2015-12", 1, 0, 1, 0, 0, 0)],
        "business_id string, month string, total long, star5 long, star4 long, star3 long, star2 long, star1 long",
    )
    got = [(r.month, r.total3) for r in FC.trailing_star_counts(hist).orderBy("month").collect()]
    assert got == [("2015-09", 0), ("2015-10", 2), ("2015-11", 2), ("2015-12", 3)]
    filled = FC.fill_months(hist, "2015-08", "2016-01")
    assert filled.count() == 6 and filled.where("total = 0").count() == 3


def test_forecast_next_month_uses_fitted_coefficients(spark, odd_dir):
    from reviewlens.plans.forecast_jobs import forecast_design_job, forecast_next_month_volume_job, histogram

    X, y = _xy(forecast_design_job(spark, odd_dir).collect())
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    latest = max(r.date for r in Tables(spark, odd_dir).reviews.where("stars is not null and try_to_date(date) is not null").collect())
    month = latest[:7] if latest[-2:] in ("30", "31") and latest[5:7] != "02" else shift_month(latest[:7], -1)
    assert month not in ("2015-11", "2015-12")  # so the fit's own months would be seen
    scoring = {r.business_id: r for r in FC.forecast_design(histogram(spark, odd_dir), shift_month(month, 1)).collect()}
    for r in forecast_next_month_volume_job(spark, odd_dir).collect():
        s = scoring[r.business_id]
        assert (r.x1, r.x2, r.x3, r.x4, r.x5) == (s.x1, s.x2, s.x3, s.x4, s.x5)
        assert abs(r.predicted - float(np.array([1, s.x1, s.x2, s.x3, s.x4, s.x5]) @ beta)) < 1e-8


def test_months_without_reviews_are_neither_grouped_nor_sorted(spark):
    rows = [("b", "2014-11", 2, 1, 0, 0, 0, 1), ("b", "2015-04", 1, 0, 1, 0, 0, 0)]
    hist = spark.createDataFrame(rows, "business_id string, month string, total long, star5 long, star4 long, star3 long, star2 long, star1 long")
    found = FC.trailing_star_counts(hist)
    assert [(r.month, r.total3) for r in found.orderBy("month").collect()] == [
        ("2014-11", 0), ("2014-12", 2), ("2015-01", 2), ("2015-02", 2), ("2015-03", 0), ("2015-04", 0)
    ]
    after = found._jdf.queryExecution().optimizedPlan().toString().partition("Generate explode")
    assert after[1] and not any(step in after[0] for step in ("Aggregate", "Window", "Sort", "Repartition"))
