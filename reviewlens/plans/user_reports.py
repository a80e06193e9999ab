"""User reports: home cities, sign-ups, elite years, active users and activity profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import users as U
from reviewlens.plans.common import materialize, open_job
from reviewlens.sources.reports import write_tsv_report
from reviewlens.sources.tables import Tables

_STRIP = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"

USER_HOME_CITY_SQL = f"""
WITH r AS (SELECT DISTINCT ON (review_id) review_id, user_id, business_id FROM reviews),
j AS (SELECT r.user_id, trim(b.city, {_STRIP}) AS city FROM r JOIN businesses b USING (business_id) WHERE b.city IS NOT NULL),
c AS (SELECT user_id, city, count(*) AS n_reviews FROM j GROUP BY 1, 2)
SELECT user_id, city, n_reviews FROM c
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n_reviews DESC, city ASC) = 1
"""

USERS_BY_HOME_CITY_SQL = f"""
WITH r AS (SELECT DISTINCT ON (review_id) review_id, user_id, business_id FROM reviews),
j AS (SELECT r.user_id, trim(b.city, {_STRIP}) AS city FROM r JOIN businesses b USING (business_id) WHERE b.city IS NOT NULL),
c AS (SELECT user_id, city, count(*) AS n_reviews FROM j GROUP BY 1, 2),
h AS (SELECT user_id, city FROM c QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n_reviews DESC, city ASC) = 1)
SELECT city, count(*) AS n_users FROM h GROUP BY 1
"""

SIGNUPS_BY_MONTH_SQL = """
SELECT yelping_since AS month, count(*) AS n FROM reviewers WHERE yelping_since IS NOT NULL GROUP BY 1
"""

SIGNUPS_BY_YEAR_SQL = """
WITH y AS (SELECT CAST(substr(yelping_since, 1, 4) AS INTEGER) AS year, count(*) AS n
           FROM reviewers WHERE yelping_since IS NOT NULL GROUP BY 1)
SELECT year, n FROM y WHERE year < (SELECT max(year) FROM y)
"""

CUMULATIVE_USERS_BY_YEAR_SQL = """
WITH y AS (SELECT CAST(substr(yelping_since, 1, 4) AS INTEGER) AS year, count(*) AS n
           FROM reviewers WHERE yelping_since IS NOT NULL GROUP BY 1),
k AS (SELECT year, n FROM y WHERE year < (SELECT max(year) FROM y))
SELECT year, CAST(sum(n) OVER (ORDER BY year) AS BIGINT) AS n_users FROM k
"""

ELITE_USERS_BY_YEAR_SQL = """
SELECT year, count(*) AS n FROM (SELECT unnest(elite) AS year FROM reviewers) WHERE year IS NOT NULL GROUP BY 1
"""

ACTIVE_USER_IDS_SQL = """
SELECT user_id FROM reviews WHERE user_id IS NOT NULL UNION SELECT user_id FROM tips WHERE user_id IS NOT NULL
"""

USER_ACTIVITY_PROFILE_SQL = f"""
WITH r AS (SELECT DISTINCT ON (review_id) review_id, user_id, business_id, stars, date FROM reviews),
rs AS (SELECT user_id, count(*) AS n_reviews,
              min(CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
                       THEN substr(date, 1, 7) END) AS first_month,
              max(CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
                       THEN substr(date, 1, 7) END) AS last_month,
              avg(CASE WHEN stars BETWEEN 1 AND 5 THEN stars END) AS avg_stars
       FROM r GROUP BY 1),
ts AS (SELECT user_id, count(*) AS n_tips FROM tips GROUP BY 1),
el AS (SELECT user_id, CAST(coalesce(len(list_distinct(list_filter(elite, lambda x: x IS NOT NULL))), 0) AS INTEGER) AS n_elite_years
       FROM reviewers),
j AS (SELECT r.user_id, trim(b.city, {_STRIP}) AS city FROM r JOIN businesses b USING (business_id) WHERE b.city IS NOT NULL),
c AS (SELECT user_id, city, count(*) AS n FROM j GROUP BY 1, 2),
h AS (SELECT user_id, city FROM c QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, city ASC) = 1),
ids AS (SELECT user_id FROM reviewers UNION SELECT user_id FROM r UNION SELECT user_id FROM tips)
SELECT ids.user_id, coalesce(rs.n_reviews, 0) AS n_reviews, coalesce(ts.n_tips, 0) AS n_tips,
       rs.first_month, rs.last_month, rs.avg_stars, coalesce(el.n_elite_years, 0) AS n_elite_years, h.city AS home_city
FROM ids LEFT JOIN rs USING (user_id) LEFT JOIN ts USING (user_id) LEFT JOIN el USING (user_id) LEFT JOIN h USING (user_id)
"""


USER_CITY_YEAR_ACTIVITY_SQL = f"""
WITH r AS (SELECT DISTINCT ON (review_id) review_id, user_id, business_id, date FROM reviews
           WHERE regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)
SELECT r.user_id, CAST(substr(r.date, 1, 4) AS INTEGER) AS year, trim(b.city, {_STRIP}) AS city, count(*) AS n_reviews
FROM r JOIN businesses b USING (business_id) WHERE b.city IS NOT NULL GROUP BY 1, 2, 3
"""


def user_home_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's home city: the stripped city of most of their reviews."""
    t = Tables(spark, data_dir)
    return U.user_home_city(t.reviews, t.businesses)


def users_by_home_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per home city, largest first; writes the TSV report."""
    t, out = open_job(spark, data_dir, "users_by_home_city")
    result = materialize(U.users_by_home_city(U.user_home_city(t.reviews, t.businesses)))
    write_tsv_report(result, out, order_by=U.home_city_report_order())
    return result


def signups_by_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups per month; writes the report in month order."""
    t, out = open_job(spark, data_dir, "signups_by_month")
    result = materialize(U.signups_by_month(t.reviewers))
    write_tsv_report(result, out, order_by=["month"])
    return result


def signups_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups per year, the latest (incomplete) year dropped."""
    return U.signups_by_year(Tables(spark, data_dir).reviewers)


def cumulative_users_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of sign-ups by year."""
    return U.cumulative_users_by_year(U.signups_by_year(Tables(spark, data_dir).reviewers))


def elite_users_by_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elite user-years per year; writes the report in year order."""
    t, out = open_job(spark, data_dir, "elite_users_by_year")
    result = materialize(U.elite_users_by_year(t.reviewers))
    write_tsv_report(result, out, order_by=["year"])
    return result


def active_user_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user id that wrote a review or a tip."""
    t = Tables(spark, data_dir)
    return U.active_user_ids(t.reviews, t.tips)


def user_activity_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per user seen in reviewers, reviews or tips."""
    t = Tables(spark, data_dir)
    return U.user_activity_profile(t.reviewers, t.reviews, t.tips, t.businesses).where(F.col("user_id").isNotNull())


def user_city_year_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per user, year and stripped city."""
    t = Tables(spark, data_dir)
    return U.user_city_year_activity(t.reviews, t.businesses)
