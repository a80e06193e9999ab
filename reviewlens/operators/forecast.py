"""Next-month review-volume forecast from the monthly star histogram.

The design matrix is built by conditional aggregation over the histogram (one
shuffle keyed by business). Least squares is solved from sufficient statistics:
the cross-products ``X'X`` and ``X'y`` are summed by Spark in one distributed
pass (as exact integers), and only the resulting 6 x 6 system reaches the driver.
The minimum-norm solution ``pinv(X'X) X'y`` equals ``pinv(X) y``, which handles
collinear or all-zero columns. Cross-validation uses one grouped pass for all
folds: each fold's training statistics are the totals minus the fold's own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.dates import month_index, month_range, month_start, shift_month
from reviewlens.operators.reviews import STAR_COLUMNS

COUNTERS = ("total", *STAR_COLUMNS)
X_COLUMNS = ("x1", "x2", "x3", "x4", "x5")
TERMS = ("intercept", *X_COLUMNS)


def forecast_slices(hist: DataFrame, target: str, lookback: int = 3) -> DataFrame:
    """Histogram rows of the ``lookback`` months before ``target`` (role ``x``) and of ``target`` (``y``)."""
    predictors = month_range(shift_month(target, -lookback), shift_month(target, -1))
    role = F.when(F.col("month").isin(*predictors), "x").when(F.col("month") == target, "y")
    return hist.withColumn("role", role).where(F.col("role").isNotNull()).select(
        "business_id", "month", "role", *COUNTERS
    )


def fill_months(hist: DataFrame, start: str, end: str) -> DataFrame:
    """Every business with a histogram row gets a row for every month in ``[start, end]``, zero-filled.

    Zero rows are generated per business and merged by a grouped sum, so no
    join is needed and a busy business adds only its own few rows.
    """
    months = month_range(start, end)
    zeros = hist.select("business_id").distinct().select(
        "business_id", F.explode(F.array(*[F.lit(m) for m in months])).alias("month"),
        *[F.lit(0).cast("long").alias(c) for c in COUNTERS],
    )
    in_range = hist.where(F.col("month").isin(*months)).select("business_id", "month", *COUNTERS)
    return zeros.unionByName(in_range).groupBy("business_id", "month").agg(
        *[F.sum(c).cast("long").alias(c) for c in COUNTERS]
    )


def trailing_star_counts(hist: DataFrame, months: int = 3) -> DataFrame:
    """Per business and month from its first to its last, counters summed over the preceding ``months``.

    Sums are taken at months with reviews only: one for each of the ``months`` after it that the month still counts in.
    The rows up to the next month with reviews follow from these, and are neither grouped nor sorted.
    """
    indexed = hist.select("business_id", month_index("month").alias("_m"), *COUNTERS).repartition("business_id")
    seen = indexed.groupBy("business_id", "_m").agg(*[F.sum(c).alias(c) for c in COUNTERS])
    order = Window.partitionBy("business_id").orderBy("_m")
    after = F.array(*[F.struct(*[F.sum(c).over(order.rangeBetween(i - months, 0)).alias(c) for c in COUNTERS]) for i in range(1, months + 1)])
    begin = F.when(F.lag("_m").over(order).isNull(), 0).otherwise(1)
    end = F.coalesce(F.lead("_m").over(order) - F.col("_m"), F.lit(0))
    spans = seen.select("business_id", "_m", after.alias("_after"), begin.alias("_begin"), end.alias("_end"))
    steps = F.explode(F.when(F.col("_begin") <= F.col("_end"), F.sequence("_begin", "_end"))).alias("_step")
    rows = spans.select("business_id", "_m", "_after", steps).select("business_id", (F.col("_m") + F.col("_step")).alias("_m"), F.get("_after", F.col("_step") - 1).alias("_sums"))
    month = F.format_string("%04d-%02d", F.floor(F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int"))
    names = {"total": "total3", "star5": "star5_3", "star4": "star4_3", "star3": "star3_3", "star2": "star2_3", "star1": "star1_3"}
    return rows.select("business_id", month.alias("month"), *[F.coalesce(f"_sums.{c}", F.lit(0)).cast("long").alias(names[c]) for c in COUNTERS])


def _design_aggs(target: str, lookback: int, suffix: str = "") -> list:
    predictors = month_range(shift_month(target, -lookback), shift_month(target, -1))
    in_window = F.col("month").isin(*predictors)
    aggs = [
        F.coalesce(F.sum(F.when(in_window, F.col(f"star{s}"))), F.lit(0)).cast("long").alias(f"x{s}{suffix}") for s in range(1, 6)
    ]
    aggs.append(F.coalesce(F.sum(F.when(F.col("month") == target, F.col("total"))), F.lit(0)).cast("long").alias(f"y{suffix}"))
    return aggs


def forecast_design(hist: DataFrame, target: str, lookback: int = 3) -> DataFrame:
    """``(business_id, month, x1..x5, y)``: star sums of the months before ``target`` and its total."""
    return hist.groupBy("business_id").agg(*_design_aggs(target, lookback)).select(
        "business_id", F.lit(target).alias("month"), *X_COLUMNS, "y"
    )


def forecast_designs(hist: DataFrame, targets: Sequence[str], lookback: int = 3) -> DataFrame:
    """``forecast_design`` for several targets in one grouped pass, stacked by ``month``."""
    aggs = [a for i, t in enumerate(targets) for a in _design_aggs(t, lookback, f"_{i}")]
    wide = hist.groupBy("business_id").agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(t).alias("month"), *[F.col(f"{c}_{i}").alias(c) for c in (*X_COLUMNS, "y")])
        for i, t in enumerate(targets)
    ])).alias("_r")
    return wide.select("business_id", rows).select("business_id", "_r.*")


def sufficient_statistics(design: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact integer sums of ``x_i x_j``, ``x_i y`` and ``y^2`` (with the intercept term ``1``)."""
    terms = [F.lit(1).cast("long")] + [F.col(c).cast("long") for c in X_COLUMNS]
    y = F.col("y").cast("long")
    aggs = []
    for i in range(len(terms)):
        for j in range(i, len(terms)):
            aggs.append(F.sum(terms[i] * terms[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(terms[i] * y).alias(f"xy_{i}"))
    aggs.append(F.sum(y * y).alias("yy"))
    return design.groupBy(*by).agg(*aggs)


def _matrices(row) -> tuple[np.ndarray, np.ndarray, float]:
    p = len(TERMS)
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i in range(p):
        for j in range(i, p):
            v = float(row[f"xx_{i}_{j}"] or 0)
            xtx[i, j] = xtx[j, i] = v
        xty[i] = float(row[f"xy_{i}"] or 0)
    return xtx, xty, float(row["yy"] or 0)


def solve_least_squares(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Minimum-norm least-squares coefficients from the normal equations."""
    return np.linalg.pinv(xtx, rcond=1e-12, hermitian=True) @ xty


def fit_quality(xtx: np.ndarray, xty: np.ndarray, yy: float, beta: np.ndarray) -> dict:
    """``n``, ``r2``, ``p``, ``adj_r2`` and ``f_stat`` of a fit; ratios are None when undefined."""
    n = int(round(xtx[0, 0]))
    sum_y = xty[0]
    ss_tot = yy - (sum_y * sum_y / n if n else 0.0)
    ss_res = max(yy - 2 * beta @ xty + beta @ xtx @ beta, 0.0)
    rank = int(np.linalg.matrix_rank(xtx, hermitian=True)) if n else 0
    p = rank - 1
    r2 = adj = f = None
    if n and ss_tot > 1e-12 * max(yy, 1.0) and p > 0 and n - p - 1 > 0:
        r2 = 1.0 - ss_res / ss_tot
        adj = 1.0 - (1.0 - r2) * (n - 1) / (n - p - 1)
        f = (r2 / p) / ((1.0 - r2) / (n - p - 1)) if r2 < 1.0 else None
    return {"n": n, "r2": r2, "p": p, "adj_r2": adj, "f_stat": f}


def fit_volume_regression(design: DataFrame) -> np.ndarray:
    """Coefficients ``[intercept, b1..b5]`` of ``y`` on ``x1..x5``."""
    row = sufficient_statistics(design).first()
    xtx, xty, _ = _matrices(row)
    return solve_least_squares(xtx, xty)


def coefficients_frame(spark: SparkSession, beta: np.ndarray) -> DataFrame:
    """``(term, coefficient)`` rows."""
    return spark.createDataFrame([(t, float(b)) for t, b in zip(TERMS, beta)], "term string, coefficient double")


def predict_volume(design: DataFrame, beta: np.ndarray) -> F.Column:
    """``intercept + b . x``, not clipped or rounded."""
    expr = F.lit(float(beta[0]))
    for b, c in zip(beta[1:], X_COLUMNS):
        expr = expr + F.lit(float(b)) * F.col(c).cast("double")
    return expr


def cross_validate_volume(design_with_folds: DataFrame, k: int) -> DataFrame:
    """``(business_id, fold, y, prediction)``: each fold predicted by a fit on the other folds.

    One grouped pass gives every fold's statistics; the ``k`` small solves run on
    the driver and their coefficients (``k`` rows) are broadcast back.
    """
    spark = design_with_folds.sparkSession
    stats = {r["fold"]: _matrices(r) for r in sufficient_statistics(design_with_folds, by=("fold",)).collect()}
    total_xtx = sum(s[0] for s in stats.values())
    total_xty = sum(s[1] for s in stats.values())
    coef_rows = []
    for fold in range(1, k + 1):
        xtx, xty, _ = stats.get(fold, (np.zeros_like(total_xtx), np.zeros_like(total_xty), 0.0))
        beta = solve_least_squares(total_xtx - xtx, total_xty - xty)
        coef_rows.append((fold, *[float(b) for b in beta]))
    schema = T.StructType([T.StructField("fold", T.IntegerType())] + [T.StructField(f"b_{t}", T.DoubleType()) for t in TERMS])
    coefs = spark.createDataFrame(coef_rows, schema)
    pred = F.col("b_intercept")
    for c in X_COLUMNS:
        pred = pred + F.col(f"b_{c}") * F.col(c).cast("double")
    return design_with_folds.join(F.broadcast(coefs), "fold").select(
        "business_id", "fold", F.col("y").cast("long").alias("y"), pred.alias("prediction")
    )


def fold_errors(predictions: DataFrame) -> DataFrame:
    """``(fold, n, mse, rel_rmse)``: rel_rmse is sqrt(mse) over the fold's mean y, null when that is 0."""
    return predictions.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("y") - F.col("prediction"), 2)).alias("mse"),
        F.avg("y").alias("mean_y"),
    ).select("fold", "n", "mse", F.try_divide(F.sqrt("mse"), F.col("mean_y")).alias("rel_rmse"))


def error_summary(errors: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of ``rel_rmse`` over folds."""
    return errors.agg(F.avg("rel_rmse").alias("mean_rel_rmse"), F.stddev_samp("rel_rmse").alias("sd_rel_rmse"))


def regression_diagnostics(spark: SparkSession, designs: DataFrame) -> DataFrame:
    """Per target month: ``n``, ``r2``, ``adj_r2``, ``f_stat`` and slopes ``b1..b5``."""
    rows = []
    for r in sufficient_statistics(designs, by=("month",)).collect():
        xtx, xty, yy = _matrices(r)
        beta = solve_least_squares(xtx, xty)
        q = fit_quality(xtx, xty, yy, beta)
        ratios = [None if q[k] is None else float(q[k]) for k in ("r2", "adj_r2", "f_stat")]
        rows.append((r["month"], q["n"], *ratios, *[float(b) for b in beta[1:]]))
    schema = "month string, n bigint, r2 double, adj_r2 double, f_stat double, b1 double, b2 double, b3 double, b4 double, b5 double"
    return spark.createDataFrame(rows, schema)


def fold_diagnostics(designs: DataFrame) -> DataFrame:
    """Per ``month`` and ``fold`` of ``designs``: errors on the fold of a fit on the month's other folds, and that fit.

    The driver gets one row of sums for each month and fold and solves as many small systems.
    """
    sums = {(r["month"], r["fold"]): _matrices(r) for r in sufficient_statistics(designs, by=("month", "fold")).collect()}
    rows = []
    for (month, fold), own in sums.items():
        xtx, xty, yy = (sum(s[i] for (m, f), s in sums.items() if m == month and f != fold) for i in range(3))
        beta = solve_least_squares(xtx, xty)
        q = fit_quality(xtx, xty, yy, beta)
        rows.append((month, fold, *[None if q[k] is None else float(q[k]) for k in ("adj_r2", "f_stat")], *[float(b) for b in beta]))
    slopes = [f"b{i}" for i in range(1, len(TERMS))]
    columns = ", ".join(f"{c} double" for c in ("adj_r2", "f_stat", "b0", *slopes))
    fits = designs.sparkSession.createDataFrame(rows, f"month string, fold int, {columns}")
    predicted = sum((F.col(b) * F.col(x) for b, x in zip(slopes, X_COLUMNS)), F.col("b0"))
    errors = (
        designs.join(F.broadcast(fits), ["month", "fold"])
        .groupBy("month", "fold")
        .agg(F.count("*").alias("n_test"), F.avg(F.pow(F.col("y") - predicted, 2)).alias("mse"), F.avg("y").alias("mean_y"))
    )
    relative = F.try_divide(F.sqrt("mse"), F.col("mean_y")).alias("rel_rmse")
    return errors.join(F.broadcast(fits), ["month", "fold"]).select("month", "fold", "n_test", "mse", relative, "adj_r2", "f_stat", *slopes)


def _solve_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for r in batch.to_dict("records"):
            xtx, xty, _ = _matrices(r)
            beta = solve_least_squares(xtx, xty)
            coming = np.array([r["xx_0_0"], *[r[f"next{i}"] for i in range(1, 6)]], float)
            rows.append((r["category"], int(r["xx_0_0"]), *beta.tolist(), float(beta @ coming)))
        yield pd.DataFrame(rows, columns=["category", "n", "intercept", "b1", "b2", "b3", "b4", "b5", "predicted"])


def category_volume_forecast(hist: DataFrame, categories: DataFrame, fit_target: str, next_month: str) -> DataFrame:
    """A volume regression per category, with the category's predicted reviews in ``next_month``.

    ``categories`` has a row for each ``business_id`` and ``category``. Sums of a category are
    made by Spark; its small system is solved in the task that holds them.
    """
    wide = hist.groupBy("business_id").agg(*_design_aggs(fit_target, 3), *_design_aggs(next_month, 3, "_next"))
    rows = wide.join(categories, "business_id")
    coming = rows.groupBy("category").agg(*[F.sum(f"x{i}_next").alias(f"next{i}") for i in range(1, 6)])
    sums = sufficient_statistics(rows, by=("category",)).join(coming, "category")
    return sums.mapInPandas(
        _solve_each, "category string, n long, intercept double, b1 double, b2 double, b3 double, b4 double, b5 double, predicted double"
    )


def smoothed_volumes(histogram: DataFrame, until: str) -> DataFrame:
    """``(business_id, alpha, smoothed)``: the exponentially smoothed monthly total of each business at month ``until``.

    ``alpha``, the weight of the newest month, is the least of 0.1 to 0.9 that foretells each month
    from those before it with the smallest squared error. Businesses without an earlier month have no row.
    """
    known = histogram.where(F.col("month") <= until).groupBy("business_id").agg(
        F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "total"))).alias("totals")
    )
    months = F.sequence(month_start("first"), month_start(F.lit(until)), F.expr("interval 1 month"))
    total = F.transform(months, lambda m: F.coalesce(F.try_element_at("totals", F.date_format(m, "yyyy-MM")), F.lit(0)).cast("double"))
    series = known.select("business_id", total.alias("series"))

    def fit(alpha: float) -> Column:
        start = F.struct(F.get("series", F.lit(0)).alias("level"), F.lit(0.0).alias("errors"))
        later = F.slice("series", F.lit(2), F.array_size("series") - 1)
        end = F.aggregate(later, start, lambda s, y: F.struct(
            (alpha * y + (1 - alpha) * s["level"]).alias("level"), (s["errors"] + F.pow(y - s["level"], 2)).alias("errors")
        ))
        return F.struct(F.lit(alpha).alias("alpha"), end.alias("end"))

    fits = series.select("business_id", F.array(*[fit(i / 10) for i in range(1, 10)]).alias("fits"))
    least = F.array_min(F.transform("fits", lambda f: f["end"]["errors"]))
    best = fits.select("business_id", "fits", least.alias("least")).select(
        "business_id", F.get(F.filter("fits", lambda f: f["end"]["errors"] <= F.col("least") + 1e-6), F.lit(0)).alias("best")
    )
    return best.select("business_id", "best.alpha", F.col("best.end.level").alias("smoothed"))
