"""Review and tip reports: lengths, monthly trends, histograms, audits and reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import approx as A
from reviewlens.operators import business as B
from reviewlens.operators import reviews as R
from reviewlens.plans.common import materialize, open_job
from reviewlens.sources.reports import partition_label, write_tsv_report
from reviewlens.sources.tables import Tables

_STRIP = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
_MONTH = (
    "CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL "
    "THEN substr(date, 1, 7) END"
)

ATTACH_BUSINESS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (review_id) review_id, business_id FROM reviews)
SELECT r.review_id, r.business_id, trim(b.city, {_STRIP}) AS city, b.categories
FROM r JOIN businesses b USING (business_id)
"""

JOIN_AUDIT_SQL = f"""
WITH r AS (SELECT DISTINCT ON (review_id) review_id, business_id FROM reviews),
located AS (SELECT business_id FROM businesses WHERE city IS NOT NULL AND trim(city, {_STRIP}) <> '')
SELECT (SELECT count(*) FROM r) AS n_facts, (SELECT count(*) FROM businesses) AS n_business,
       (SELECT count(*) FROM r WHERE business_id IN (SELECT business_id FROM located)) AS n_matched,
       (SELECT count(*) FROM r) - (SELECT count(*) FROM r WHERE business_id IN (SELECT business_id FROM located)) AS n_unmatched
"""

REVIEW_LENGTH_BY_CITY_SQL = f"""
WITH r AS (SELECT DISTINCT ON (review_id) review_id, business_id, text FROM reviews)
SELECT trim(b.city, {_STRIP}) AS city, avg(length(r.text)) AS avg_chars
FROM r JOIN businesses b USING (business_id)
WHERE b.city IS NOT NULL AND trim(b.city, {_STRIP}) <> '' AND r.text IS NOT NULL
GROUP BY 1
"""

REVIEW_LENGTH_BY_CATEGORY_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id) review_id, business_id, text FROM reviews),
c AS (SELECT business_id, unnest(categories) AS category FROM businesses)
SELECT c.category, avg(length(r.text)) AS avg_chars
FROM r JOIN c USING (business_id)
WHERE c.category IS NOT NULL AND r.text IS NOT NULL
GROUP BY 1
"""

TIP_LENGTH_BY_CITY_SQL = f"""
SELECT trim(b.city, {_STRIP}) AS city, avg(length(t.text)) AS avg_chars
FROM tips t JOIN businesses b USING (business_id)
WHERE b.city IS NOT NULL AND trim(b.city, {_STRIP}) <> '' AND t.text IS NOT NULL
GROUP BY 1
"""

TIP_LENGTH_BY_CATEGORY_SQL = """
WITH c AS (SELECT business_id, unnest(categories) AS category FROM businesses)
SELECT c.category, avg(length(t.text)) AS avg_chars
FROM tips t JOIN c USING (business_id)
WHERE c.category IS NOT NULL AND t.text IS NOT NULL
GROUP BY 1
"""

MONTHLY_REVIEW_TREND_SQL = f"""
WITH top AS (SELECT business_id FROM businesses ORDER BY review_count DESC, business_id ASC LIMIT 3),
r AS (SELECT DISTINCT ON (review_id) review_id, business_id, stars, {_MONTH} AS month FROM reviews
      WHERE business_id IN (SELECT business_id FROM top))
SELECT business_id, month, count(*) AS total, count(*) FILTER (WHERE stars > 3) AS good,
       count(*) FILTER (WHERE stars <= 3) AS bad, avg(stars) AS avg_stars
FROM r WHERE stars IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_STAR_HISTOGRAM_SQL = f"""
WITH r AS (SELECT DISTINCT ON (review_id) review_id, business_id, stars, {_MONTH} AS month FROM reviews)
SELECT business_id, month, count(*) AS total,
       count(*) FILTER (WHERE stars = 5) AS star5, count(*) FILTER (WHERE stars = 4) AS star4,
       count(*) FILTER (WHERE stars = 3) AS star3, count(*) FILTER (WHERE stars = 2) AS star2,
       count(*) FILTER (WHERE stars NOT IN (2, 3, 4, 5)) AS star1
FROM r WHERE stars IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2
"""

REVIEW_COUNT_RECONCILIATION_SQL = """
WITH n AS (SELECT business_id, count(DISTINCT review_id) AS n_reviews FROM reviews GROUP BY 1)
SELECT b.business_id, b.review_count, coalesce(n.n_reviews, 0) AS n_reviews,
       b.review_count - coalesce(n.n_reviews, 0) AS diff
FROM businesses b LEFT JOIN n USING (business_id)
"""

CITY_CATEGORY_RATING_SUMMARY_SQL = f"""
WITH b AS (SELECT business_id, trim(city, {_STRIP}) AS city, stars,
                  list_distinct(list_filter(categories, lambda x: x IS NOT NULL)) AS cats FROM businesses),
bc AS (SELECT business_id, city, stars, unnest(cats) AS category FROM b
       WHERE city IS NOT NULL AND city <> '' AND len(cats) > 0),
r AS (SELECT DISTINCT ON (review_id) review_id, business_id, stars FROM reviews),
rb AS (SELECT business_id, count(*) AS n, sum(stars) AS s FROM r WHERE stars BETWEEN 1 AND 5 GROUP BY 1)
SELECT city, category, count(*) AS n_businesses, CAST(coalesce(sum(rb.n), 0) AS BIGINT) AS n_reviews,
       sum(rb.s) / nullif(sum(rb.n), 0) AS avg_review_stars, avg(bc.stars) AS avg_business_stars
FROM bc LEFT JOIN rb USING (business_id) GROUP BY 1, 2
"""

ENTITY_QUALITY_AUDIT_SQL = f"""
WITH r AS (SELECT DISTINCT ON (review_id) review_id, business_id, user_id, stars, date FROM reviews)
SELECT 'review_rows' AS "check", (SELECT count(*) FROM reviews) AS n
UNION ALL SELECT 'review_ids', (SELECT count(*) FROM r)
UNION ALL SELECT 'review_repeats', (SELECT count(*) FROM reviews) - (SELECT count(*) FROM r)
UNION ALL SELECT 'bad_stars', (SELECT count(*) FROM r WHERE stars IS NULL OR stars NOT BETWEEN 1 AND 5)
UNION ALL SELECT 'bad_date', (SELECT count(*) FROM r WHERE ({_MONTH}) IS NULL)
UNION ALL SELECT 'orphan_business', (SELECT count(*) FROM r WHERE business_id NOT IN (SELECT business_id FROM businesses))
UNION ALL SELECT 'orphan_user', (SELECT count(*) FROM r WHERE user_id NOT IN (SELECT user_id FROM reviewers))
UNION ALL SELECT 'tip_orphan_business', (SELECT count(*) FROM tips WHERE business_id NOT IN (SELECT business_id FROM businesses))
UNION ALL SELECT 'blank_city', (SELECT count(*) FROM businesses WHERE city IS NULL OR trim(city, {_STRIP}) = '')
UNION ALL SELECT 'no_category', (SELECT count(*) FROM businesses WHERE categories IS NULL OR len(categories) = 0)
"""

CATEGORY_MONTHLY_STAR_HISTOGRAM_SQL = f"""
WITH r AS (SELECT DISTINCT ON (review_id) review_id, business_id, stars, {_MONTH} AS month FROM reviews),
h AS (SELECT business_id, month, count(*) AS total,
             count(*) FILTER (WHERE stars = 5) AS star5, count(*) FILTER (WHERE stars = 4) AS star4,
             count(*) FILTER (WHERE stars = 3) AS star3, count(*) FILTER (WHERE stars = 2) AS star2,
             count(*) FILTER (WHERE stars NOT IN (2, 3, 4, 5)) AS star1
      FROM r WHERE stars IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2),
c AS (SELECT business_id, unnest(list_distinct(list_filter(categories, lambda x: x IS NOT NULL))) AS category FROM businesses)
SELECT category, month, count(*) AS n_businesses, CAST(sum(total) AS BIGINT) AS total,
       CAST(sum(star5) AS BIGINT) AS star5, CAST(sum(star4) AS BIGINT) AS star4, CAST(sum(star3) AS BIGINT) AS star3,
       CAST(sum(star2) AS BIGINT) AS star2, CAST(sum(star1) AS BIGINT) AS star1
FROM h JOIN c USING (business_id) GROUP BY 1, 2
"""

TIP_MONTHLY_COUNTS_SQL = f"""
SELECT business_id, {_MONTH} AS month, count(*) AS n_tips, count(DISTINCT user_id) AS n_users,
       CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes
FROM tips WHERE ({_MONTH}) IS NOT NULL GROUP BY 1, 2
"""

REVIEW_LENGTH_QUANTILES_BY_CITY_SQL = f"""
WITH r AS (SELECT DISTINCT ON (review_id) review_id, business_id, text FROM reviews),
j AS (SELECT trim(b.city, {_STRIP}) AS city, length(r.text) AS len FROM r JOIN businesses b USING (business_id)
      WHERE r.text IS NOT NULL AND b.city IS NOT NULL AND trim(b.city, {_STRIP}) <> ''),
k AS (SELECT city, len, row_number() OVER (PARTITION BY city ORDER BY len) AS rk, count(*) OVER (PARTITION BY city) AS n FROM j)
SELECT city, CAST(min(len) FILTER (WHERE rk >= ceil(0.5 * n)) AS DOUBLE) AS p50,
       CAST(min(len) FILTER (WHERE rk >= ceil(0.9 * n)) AS DOUBLE) AS p90
FROM k GROUP BY 1
"""

DEDUPE_REVIEWS_SQL = """
SELECT DISTINCT ON (review_id) review_id, business_id, user_id, stars, date, text, votes, type FROM reviews
"""


def attach_business_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct review of a known business with its stripped city and categories."""
    t = Tables(spark, data_dir)
    return R.attach_business(t.reviews, t.businesses)


def join_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters of the review-to-city join."""
    t = Tables(spark, data_dir)
    return R.join_audit(t.reviews, t.businesses)


def review_length_by_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review length in characters per city."""
    t = Tables(spark, data_dir)
    return R.review_length_by_city(t.reviews, t.businesses)


def review_length_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review length in characters per category."""
    t = Tables(spark, data_dir)
    return R.review_length_by_category(t.reviews, t.businesses)


def tip_length_by_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip length in characters per city."""
    t = Tables(spark, data_dir)
    return R.tip_length_by_city(t.tips, t.businesses)


def tip_length_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip length in characters per category."""
    t = Tables(spark, data_dir)
    return R.tip_length_by_category(t.tips, t.businesses)


def monthly_review_trend_report(spark: SparkSession, data_dir: str, n_businesses: int = 3) -> DataFrame:
    """Monthly trend of the most-reviewed businesses; one report per business, months ascending."""
    t, out = open_job(spark, data_dir, "monthly_review_trend")
    top = B.top_businesses(t.businesses, n_businesses).select("business_id")
    result = materialize(R.monthly_review_trend(t.reviews, top))
    write_tsv_report(result, out, order_by=["month"], partition_by=partition_label("business_id", "business"))
    return result


def monthly_star_histogram_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly star histogram per business; writes the TSV ordered by business and month."""
    t, out = open_job(spark, data_dir, "monthly_star_histogram")
    result = materialize(R.monthly_star_histogram(t.reviews))
    write_tsv_report(result, out, order_by=["business_id", "month"])
    return result


def review_count_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored review counts against the reviews present, per business."""
    t = Tables(spark, data_dir)
    return R.review_count_reconciliation(t.businesses, t.reviews)


def city_category_rating_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses, reviews and mean ratings per city and category."""
    t = Tables(spark, data_dir)
    return R.city_category_rating_summary(t.businesses, t.reviews)


def entity_quality_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten data-quality counters over reviews, tips and businesses."""
    t = Tables(spark, data_dir)
    return R.entity_quality_audit(t.reviews, t.tips, t.businesses, t.reviewers)


def dedupe_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review; repeated deliveries collapse."""
    return R.dedupe_reviews(Tables(spark, data_dir).reviews)


def approx_distinct_reviewers_by_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per city from HyperLogLog sketches."""
    t = Tables(spark, data_dir)
    return A.approx_distinct_reviewers_by_city(t.reviews, t.businesses)


def approx_review_length_quantiles_by_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of review length per city."""
    t = Tables(spark, data_dir)
    return A.review_length_quantiles_by_city(t.reviews, t.businesses)


def category_monthly_star_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly star histogram rolled up to business categories."""
    t = Tables(spark, data_dir)
    return R.category_monthly_star_histogram(R.monthly_star_histogram(t.reviews), t.businesses)


def tip_monthly_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips, distinct tipping users and likes per business and month."""
    return R.tip_monthly_counts(Tables(spark, data_dir).tips)
