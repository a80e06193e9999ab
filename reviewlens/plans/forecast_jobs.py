"""Review-volume forecast jobs: slices, filled and trailing histograms, design, folds and fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.dates import month_of, month_range, shift_month
from reviewlens.operators import business as B
from reviewlens.operators import forecast as FC
from reviewlens.operators import sampling as P
from reviewlens.operators.cohort import cohort_subset
from reviewlens.operators.reviews import monthly_star_histogram
from reviewlens.plans.common import materialize, open_job
from reviewlens.sources.reports import write_tsv_report
from reviewlens.sources.tables import Tables

_MONTH = (
    "CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL "
    "THEN substr(date, 1, 7) END"
)

_HISTOGRAM_CTE = f"""
r AS (SELECT DISTINCT ON (review_id) review_id, business_id, stars, {_MONTH} AS month FROM reviews),
h AS (SELECT business_id, month, count(*) AS total,
             count(*) FILTER (WHERE stars = 5) AS star5, count(*) FILTER (WHERE stars = 4) AS star4,
             count(*) FILTER (WHERE stars = 3) AS star3, count(*) FILTER (WHERE stars = 2) AS star2,
             count(*) FILTER (WHERE stars NOT IN (2, 3, 4, 5)) AS star1
      FROM r WHERE stars IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2)
"""

FORECAST_SLICES_SQL = f"""
WITH {_HISTOGRAM_CTE}
SELECT business_id, month, CASE WHEN month = '2015-12' THEN 'y' ELSE 'x' END AS role,
       total, star5, star4, star3, star2, star1
FROM h WHERE month IN ('2015-09', '2015-10', '2015-11', '2015-12')
"""

FILL_MONTHS_SQL = f"""
WITH {_HISTOGRAM_CTE},
m AS (SELECT unnest(['2015-09', '2015-10', '2015-11', '2015-12']) AS month),
b AS (SELECT DISTINCT business_id FROM h)
SELECT b.business_id, m.month, coalesce(h.total, 0) AS total, coalesce(h.star5, 0) AS star5, coalesce(h.star4, 0) AS star4,
       coalesce(h.star3, 0) AS star3, coalesce(h.star2, 0) AS star2, coalesce(h.star1, 0) AS star1
FROM b CROSS JOIN m LEFT JOIN h ON h.business_id = b.business_id AND h.month = m.month
"""

FORECAST_DESIGN_SQL = f"""
WITH {_HISTOGRAM_CTE}
SELECT business_id, '2015-12' AS month,
  CAST(coalesce(sum(star1) FILTER (WHERE month IN ('2015-09', '2015-10', '2015-11')), 0) AS BIGINT) AS x1,
  CAST(coalesce(sum(star2) FILTER (WHERE month IN ('2015-09', '2015-10', '2015-11')), 0) AS BIGINT) AS x2,
  CAST(coalesce(sum(star3) FILTER (WHERE month IN ('2015-09', '2015-10', '2015-11')), 0) AS BIGINT) AS x3,
  CAST(coalesce(sum(star4) FILTER (WHERE month IN ('2015-09', '2015-10', '2015-11')), 0) AS BIGINT) AS x4,
  CAST(coalesce(sum(star5) FILTER (WHERE month IN ('2015-09', '2015-10', '2015-11')), 0) AS BIGINT) AS x5,
  CAST(coalesce(sum(total) FILTER (WHERE month = '2015-12'), 0) AS BIGINT) AS y
FROM h GROUP BY 1
"""

TRAILING_STAR_COUNTS_SQL = f"""
WITH {_HISTOGRAM_CTE},
hi AS (SELECT *, CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) - 1 AS m FROM h),
span AS (SELECT business_id, min(m) AS lo, max(m) AS hi FROM hi GROUP BY 1),
grid AS (SELECT business_id, unnest(range(lo, hi + 1)) AS m FROM span)
SELECT g.business_id, printf('%04d-%02d', g.m // 12, g.m % 12 + 1) AS month,
  CAST(coalesce(sum(hi.total), 0) AS BIGINT) AS total3, CAST(coalesce(sum(hi.star5), 0) AS BIGINT) AS star5_3,
  CAST(coalesce(sum(hi.star4), 0) AS BIGINT) AS star4_3, CAST(coalesce(sum(hi.star3), 0) AS BIGINT) AS star3_3,
  CAST(coalesce(sum(hi.star2), 0) AS BIGINT) AS star2_3, CAST(coalesce(sum(hi.star1), 0) AS BIGINT) AS star1_3
FROM grid g LEFT JOIN hi ON hi.business_id = g.business_id AND hi.m BETWEEN g.m - 3 AND g.m - 1
GROUP BY 1, 2
"""

ASSIGN_FOLDS_SQL = f"""
WITH d AS ({FORECAST_DESIGN_SQL}),
r AS (SELECT business_id,
             row_number() OVER (ORDER BY CAST(('0x' || substr(md5('fold:42:' || business_id), 1, 8)) AS BIGINT), business_id) AS rk
      FROM d)
SELECT business_id, CAST(least(10, (rk - 1) // ((SELECT count(*) FROM d) // 10) + 1) AS INTEGER) AS fold FROM r
"""


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly star histogram of every distinct, dated, rated review."""
    return monthly_star_histogram(Tables(spark, data_dir).reviews)


def forecast_slices_job(spark: SparkSession, data_dir: str, target: str = "2015-12") -> DataFrame:
    """Histogram rows of the three predictor months (``x``) and the target month (``y``)."""
    return FC.forecast_slices(histogram(spark, data_dir), target)


def fill_months_job(spark: SparkSession, data_dir: str, start: str = "2015-09", end: str = "2015-12") -> DataFrame:
    """Zero-filled histogram of every business over a month range."""
    return FC.fill_months(histogram(spark, data_dir), start, end)


def trailing_star_counts_job(spark: SparkSession, data_dir: str, months: int = 3) -> DataFrame:
    """Counters summed over the three months before each month of each business."""
    return FC.trailing_star_counts(histogram(spark, data_dir), months)


def forecast_design_job(spark: SparkSession, data_dir: str, target: str = "2015-12") -> DataFrame:
    """Design matrix of next-month volume for one target month."""
    return FC.forecast_design(histogram(spark, data_dir), target)


def assign_folds_job(spark: SparkSession, data_dir: str, target: str = "2015-12", k: int = 10, seed: int = 42) -> DataFrame:
    """Seeded folds of near-equal size over the design rows."""
    design = materialize(FC.forecast_design(histogram(spark, data_dir), target))
    return P.assign_folds(design, "business_id", k, seed).select("business_id", "fold")


def fit_volume_regression_job(spark: SparkSession, data_dir: str, target: str = "2015-12") -> DataFrame:
    """``(term, coefficient)`` of the least-squares volume model."""
    beta = FC.fit_volume_regression(FC.forecast_design(histogram(spark, data_dir), target))
    return FC.coefficients_frame(spark, beta)


def review_volume_forecast_cv_job(
    spark: SparkSession, data_dir: str, target: str = "2015-12", k: int = 10, seed: int = 42,
    n: int = 1000, category: str = "Restaurants", city: str = "Port Averly",
) -> DataFrame:
    """Ten-fold cross-validated forecast over the restaurant cohort; writes the fold errors."""
    t, out = open_job(spark, data_dir, "review_volume_forecast_cv")
    cohort = materialize(B.top_business_cohort(t.businesses, n, category, city).select("business_id"))
    hist = monthly_star_histogram(cohort_subset(t.reviews, cohort))
    design = FC.forecast_design(hist, target)
    empty = F.lit(0).cast("long")
    zero_rows = cohort.join(design.select("business_id"), "business_id", "left_anti").select(
        "business_id", F.lit(target).alias("month"), *[empty.alias(c) for c in (*FC.X_COLUMNS, "y")]
    )
    full = materialize(design.unionByName(zero_rows))
    folded = materialize(P.assign_folds(full, "business_id", k, seed))
    predictions = materialize(FC.cross_validate_volume(folded, k))
    errors = materialize(FC.fold_errors(predictions))
    write_tsv_report(errors, f"{out}/fold_errors", order_by=["fold"])
    write_tsv_report(FC.error_summary(errors), f"{out}/summary")
    return predictions


def regression_diagnostics_by_month_job(spark: SparkSession, data_dir: str, year: int = 2015) -> DataFrame:
    """Fit quality and slopes of the volume model for each target month of a year."""
    targets = month_range(f"{year:04d}-01", f"{year:04d}-12")
    designs = FC.forecast_designs(histogram(spark, data_dir), targets)
    return FC.regression_diagnostics(spark, designs)


def forecast_next_month_volume_job(spark: SparkSession, data_dir: str, fit_target: str = "2015-12") -> DataFrame:
    """Predicted volume of the month after the last full one, by the regression fitted to ``fit_target``."""
    reviews = Tables(spark, data_dir).reviews
    hist = materialize(monthly_star_histogram(reviews))
    beta = FC.fit_volume_regression(FC.forecast_design(hist, fit_target))
    scoring = FC.forecast_design(hist, shift_month(last_full_month(reviews) or fit_target, 1))
    return scoring.select("business_id", *FC.X_COLUMNS, FC.predict_volume(scoring, beta).alias("predicted"))


def regression_diagnostics_by_fold_job(spark: SparkSession, data_dir: str, year: int = 2015, k: int = 10, seed: int = 42) -> DataFrame:
    """Cross-validates the volume model for each target month of a year; writes each month's mean errors."""
    t, out = open_job(spark, data_dir, "regression_diagnostics_by_fold")
    hist = materialize(monthly_star_histogram(t.reviews))
    folds = P.assign_folds(materialize(hist.select("business_id").distinct()), "business_id", k, seed)
    designs = FC.forecast_designs(hist, month_range(f"{year:04d}-01", f"{year:04d}-12"))
    result = materialize(FC.fold_diagnostics(materialize(designs.join(folds.select("business_id", "fold"), "business_id"))))
    spread = [f(c).alias(f"{name}_{c}") for c in ("mse", "rel_rmse") for name, f in (("mean", F.avg), ("sd", F.stddev_samp))]
    write_tsv_report(result.groupBy("month").agg(*spread), f"{out}/months", order_by=["month"])
    return result


def last_full_month(reviews: DataFrame) -> str | None:
    """The month of the latest dated, rated review if that is its last day, else the month before."""
    counted = reviews.where(F.col("stars").isNotNull() & month_of("date").isNotNull())
    latest = F.to_date(F.max("date"))
    return counted.agg(F.date_format(F.add_months(F.date_add(latest, 1), -1), "yyyy-MM")).first()[0]


def smoothed_volume_forecast_job(spark: SparkSession, data_dir: str, target: str = "2015-12") -> DataFrame:
    """Each business's volume in ``target`` beside two forecasts from earlier months; writes the mean squared errors."""
    t, out = open_job(spark, data_dir, "smoothed_volume_forecast")
    hist = materialize(monthly_star_histogram(t.reviews))
    before = shift_month(target, -1)
    design = FC.forecast_design(hist, target)
    beta = FC.fit_volume_regression(FC.forecast_design(hist, before))
    smooth = FC.smoothed_volumes(hist, before)
    result = materialize(design.join(smooth, "business_id", "left").select(
        "business_id", "y", "alpha", F.coalesce("smoothed", F.lit(0.0)).alias("smoothed"), FC.predict_volume(design, beta).alias("regression")
    ))
    errors = [F.avg(F.pow(F.col("y") - F.col(c), 2)).alias(f"mse_{c}") for c in ("smoothed", "regression")]
    write_tsv_report(result.agg(*errors), f"{out}/errors")
    return result


def category_rating_trend_forecast_job(spark: SparkSession, data_dir: str, fit_target: str = "2015-12") -> DataFrame:
    """A volume regression per business category and the category's forecast for the month after the last full one."""
    t = Tables(spark, data_dir)
    last = last_full_month(t.reviews) or fit_target
    categories = B.category_assignments(t.businesses, "business_id").distinct()
    return FC.category_volume_forecast(monthly_star_histogram(t.reviews), categories, fit_target, shift_month(last, 1))
