"""Reports on how businesses, users and their reviews relate in place and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import history, recommend, related
from reviewlens.plans.common import open_job
from reviewlens.sources.reports import write_tsv_report
from reviewlens.sources.tables import Tables

_REAL_DATE = "regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({0}, '%Y-%m-%d') IS NOT NULL"
_DATED = f"r AS (SELECT DISTINCT review_id, business_id, user_id, stars, date FROM reviews WHERE {_REAL_DATE.format('date')})"

BUSINESSES_SHARING_REVIEWERS_SQL = """
WITH s AS (SELECT DISTINCT business_id, user_id FROM reviews),
n AS (SELECT business_id, count(*) AS n FROM s GROUP BY 1),
p AS (SELECT a.business_id, b.business_id AS other_id, count(*) AS shared
      FROM s a JOIN s b USING (user_id) WHERE a.business_id <> b.business_id GROUP BY 1, 2),
q AS (SELECT p.*, shared / (n.n + o.n - shared) AS similarity
      FROM p JOIN n USING (business_id) JOIN n o ON o.business_id = p.other_id)
SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, other_id) AS rank FROM q QUALIFY rank <= 10
"""

NEAREST_COMPETITORS_SQL = """
WITH s AS (SELECT business_id, categories[1] AS category, radians(latitude) AS lat, radians(longitude) AS lon, stars FROM businesses
           WHERE categories[1] IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
p AS (SELECT a.business_id, b.business_id AS other_id, b.stars AS other_stars,
             round(2 * 6371 * asin(least(1, sqrt(pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))), 6)
             AS distance_km
      FROM s a JOIN s b USING (category) WHERE a.business_id <> b.business_id)
SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY distance_km, other_id) AS rank FROM p QUALIFY rank <= 10
"""

REVIEW_BURSTS_SQL = f"""
WITH {_DATED},
g AS (SELECT *, CASE WHEN CAST(date AS DATE) - lag(CAST(date AS DATE)) OVER (PARTITION BY business_id ORDER BY date) <= 2
                     THEN 0 ELSE 1 END AS begins FROM r),
b AS (SELECT *, sum(begins) OVER (PARTITION BY business_id ORDER BY date, begins DESC ROWS UNBOUNDED PRECEDING) AS burst FROM g)
SELECT business_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_reviews,
       avg(stars) FILTER (WHERE stars BETWEEN 1 AND 5) AS avg_stars
FROM b GROUP BY business_id, burst
"""

TIPS_WITH_LAST_REVIEW_SQL = f"""
WITH {_DATED},
t AS (SELECT row_number() OVER () AS tip, user_id, business_id, date FROM tips)
SELECT t.user_id, t.business_id, t.date, r.review_id, r.business_id AS review_business_id, r.date AS review_date, r.stars AS review_stars
FROM t LEFT JOIN r ON r.user_id = t.user_id AND r.date < t.date AND {_REAL_DATE.format('t.date')}
QUALIFY row_number() OVER (PARTITION BY t.tip ORDER BY r.date DESC, r.review_id) = 1
"""

REVIEW_HISTORY_FEATURES_SQL = f"""
WITH {_DATED},
b AS (SELECT a.review_id, count(e.review_id) AS n, avg(e.stars) FILTER (WHERE e.stars BETWEEN 1 AND 5) AS stars
      FROM r a LEFT JOIN r e ON e.business_id = a.business_id AND e.date < a.date GROUP BY 1),
u AS (SELECT a.review_id, count(e.review_id) AS n, avg(e.stars) FILTER (WHERE e.stars BETWEEN 1 AND 5) AS stars
      FROM r a LEFT JOIN r e ON e.user_id = a.user_id AND e.date < a.date GROUP BY 1)
SELECT r.review_id, r.stars, b.n AS business_reviews, b.stars AS business_stars, u.n AS user_reviews, u.stars AS user_stars,
       coalesce(list_contains(w.elite, CAST(substr(r.date, 1, 4) AS INTEGER)), false) AS elite
FROM r JOIN b USING (review_id) JOIN u USING (review_id) LEFT JOIN reviewers w USING (user_id)
"""

REVIEWER_RETENTION_SQL = f"""
WITH {_DATED},
c AS (SELECT user_id, yelping_since AS cohort FROM reviewers
      WHERE regexp_full_match(yelping_since, '[0-9]{{4}}-[0-9]{{2}}') AND try_strptime(yelping_since || '-01', '%Y-%m-%d') IS NOT NULL),
a AS (SELECT DISTINCT user_id, substr(date, 1, 7) AS month FROM r),
n AS (SELECT cohort, count(*) AS n_users FROM c GROUP BY 1)
SELECT cohort, datediff('month', CAST(cohort || '-01' AS DATE), CAST(month || '-01' AS DATE)) AS months_later,
       any_value(n_users) AS n_users, count(*) AS n_active, count(*) / any_value(n_users) AS share
FROM a JOIN c USING (user_id) JOIN n USING (cohort) WHERE month >= cohort GROUP BY 1, 2
"""


def businesses_sharing_reviewers_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each business, the others that its reviewers reviewed most: "people also reviewed"."""
    return related.sharing_reviewers(Tables(spark, data_dir).reviews, n)


def suggest_businesses_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Businesses that each user may like, learned from who reviewed what.

    Writes how often the lists hold the business that a user reviewed last, which was held out,
    beside how often lists of the most reviewed businesses do.
    """
    t, out = open_job(spark, data_dir, "suggest_businesses")
    listed, hits = recommend.suggest(*recommend.hold_out_last(t.reviews), n)
    write_tsv_report(hits, f"{out}/hit_shares")
    return listed


def ratings_without_reviewer_bias_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's rating as if its reviewers were neither harsh nor generous, beside the plain mean."""
    return recommend.ratings_without_reviewer_bias(Tables(spark, data_dir).reviews)


def nearest_competitors_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each business, the nearest others of its main category with distance and rating."""
    return related.nearest_competitors(Tables(spark, data_dir).businesses, n)


def review_bursts_job(spark: SparkSession, data_dir: str, gap: int = 2) -> DataFrame:
    """Each business's runs of reviews without a longer pause than ``gap`` days."""
    return history.review_bursts(Tables(spark, data_dir).reviews, gap)


def tips_with_last_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tip with the last review that its author had written before that day."""
    t = Tables(spark, data_dir)
    return history.tips_with_last_review(t.tips, t.reviews)


def review_history_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known about each review's business and author before its day, for rating models."""
    t = Tables(spark, data_dir)
    return history.review_history_features(t.reviews, t.reviewers)


def reviewer_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each sign-up month write reviews in the months after."""
    t = Tables(spark, data_dir)
    return history.reviewer_retention(t.reviewers, t.reviews)
