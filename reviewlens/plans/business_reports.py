"""Business reports: counts by city and category, top businesses and the restaurant cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import business as B
from reviewlens.operators import users as U
from reviewlens.operators.cohort import cohort_extract, cohort_summary
from reviewlens.plans.common import file_label, materialize, open_job
from reviewlens.sources.reports import partition_label, write_json_lines, write_tsv_report
from reviewlens.sources.tables import Tables, read_entity

BUSINESS_COUNT_BY_CITY_SQL = """
SELECT trim(city, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS city, count(*) AS n
FROM businesses GROUP BY 1
"""

CATEGORY_COUNTS_SQL = """
SELECT category, count(*) AS n
FROM (SELECT unnest(categories) AS category FROM businesses) WHERE category IS NOT NULL
GROUP BY 1
"""

CATEGORY_COUNTS_IN_CITY_SQL = """
SELECT category, count(*) AS n
FROM (SELECT unnest(categories) AS category FROM businesses
      WHERE trim(city, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = 'Port Averly')
WHERE category IS NOT NULL GROUP BY 1
"""

CATEGORY_COUNTS_TOP_CITIES_SQL = """
WITH b AS (SELECT trim(city, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS city, categories FROM businesses),
top AS (SELECT city FROM b WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city ASC LIMIT 5)
SELECT city, category, count(*) AS n_assignments
FROM (SELECT city, unnest(categories) AS category FROM b WHERE city IN (SELECT city FROM top))
WHERE category IS NOT NULL GROUP BY 1, 2
"""

TOP_BUSINESSES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY review_count DESC, business_id ASC) AS INTEGER) AS rank,
       business_id, name, city, categories[1] AS first_category, stars, review_count
FROM businesses ORDER BY review_count DESC, business_id ASC LIMIT 20
"""

TOP_BUSINESSES_IN_CATEGORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY review_count DESC, business_id ASC) AS INTEGER) AS rank,
       business_id, name, city, categories[1] AS first_category, stars, review_count
FROM businesses WHERE list_contains(categories, 'Restaurants')
ORDER BY review_count DESC, business_id ASC LIMIT 20
"""

FILTER_BUSINESSES_SQL = """
SELECT business_id,
       coalesce(contains(city, 'Port Averly'), false) AS city_substring,
       coalesce(trim(city, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = 'Port Averly', false) AS city_equal
FROM businesses WHERE coalesce(list_contains(categories, 'Restaurants'), false)
"""

TOP_BUSINESS_COHORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY review_count DESC, business_id ASC) AS INTEGER) AS rank,
       business_id, name, stars, review_count
FROM businesses
WHERE coalesce(list_contains(categories, 'Restaurants'), false) AND coalesce(contains(city, 'Port Averly'), false)
ORDER BY review_count DESC, business_id ASC LIMIT 1000
"""

RESTAURANT_COHORT_EXTRACT_SQL = """
WITH cohort AS (
  SELECT business_id FROM businesses
  WHERE coalesce(list_contains(categories, 'Restaurants'), false) AND coalesce(contains(city, 'Port Averly'), false)
  ORDER BY review_count DESC, business_id ASC LIMIT 1000),
r AS (SELECT * FROM reviews WHERE business_id IN (SELECT business_id FROM cohort)),
t AS (SELECT * FROM tips WHERE business_id IN (SELECT business_id FROM cohort))
SELECT 'business' AS entity, count(*) AS n FROM businesses WHERE business_id IN (SELECT business_id FROM cohort)
UNION ALL SELECT 'review', count(*) FROM r
UNION ALL SELECT 'tip', count(*) FROM t
UNION ALL SELECT 'user', count(*) FROM reviewers
  WHERE user_id IN (SELECT user_id FROM r UNION SELECT user_id FROM t)
"""


def business_count_by_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses per stripped city, largest first; writes the TSV report."""
    t, out = open_job(spark, data_dir, "business_count_by_city")
    result = materialize(B.business_count_by_city(t.businesses))
    write_tsv_report(result, out, order_by=B.city_report_order())
    return result


def category_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category assignments over all businesses, largest first; writes the TSV report."""
    t, out = open_job(spark, data_dir, "category_counts")
    result = materialize(B.category_counts(t.businesses))
    write_tsv_report(result, out, order_by=B.category_report_order())
    return result


def category_counts_in_city_report(spark: SparkSession, data_dir: str, city: str = "Port Averly") -> DataFrame:
    """Category counts in one city; writes one report named after the city."""
    t, out = open_job(spark, data_dir, "category_counts_in_city")
    result = materialize(B.category_counts_in_city(t.businesses, city))
    write_tsv_report(result, f"{out}/{file_label(city)}", order_by=B.category_report_order())
    return result


def category_counts_top_cities_report(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Category counts for the ``n`` largest cities; one report folder per city."""
    t, out = open_job(spark, data_dir, "category_counts_top_cities")
    result = materialize(B.category_counts_top_cities(t.businesses, n))
    write_tsv_report(
        result, out, order_by=[F.col("n_assignments").desc(), F.col("category").asc()],
        partition_by=partition_label("city", "city"),
    )
    return result


def top_businesses_report(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` businesses with the largest stored review count; writes the ranked report."""
    t, out = open_job(spark, data_dir, "top_businesses")
    result = materialize(B.top_businesses(t.businesses, n))
    write_tsv_report(result, out, order_by=["rank"])
    return result


def top_businesses_in_category_report(spark: SparkSession, data_dir: str, category: str = "Restaurants", n: int = 20) -> DataFrame:
    """Top businesses within one category; writes the ranked report."""
    t, out = open_job(spark, data_dir, "top_businesses_in_category")
    result = materialize(B.top_businesses(t.businesses, n, category=category))
    write_tsv_report(result, f"{out}/{file_label(category)}", order_by=["rank"])
    return result


def report_head_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the city report with ASCII-folded labels, for charts."""
    t = Tables(spark, data_dir)
    return B.report_head(B.business_count_by_city(t.businesses), n)


def chart_report_heads_job(spark: SparkSession, data_dir: str, n: int = 10, n_cities: int = 5) -> DataFrame:
    """The first ``n`` rows of the category, home-city and largest cities' category reports, labels folded to ASCII."""
    t = Tables(spark, data_dir)
    categories = B.report_head(B.category_counts(t.businesses), n, "category")
    homes = B.report_head(U.users_by_home_city(U.user_home_city(t.reviews, t.businesses)), n, "city", "n_users")
    cities = B.report_heads(B.category_counts_top_cities(t.businesses, n_cities), "city", n, "category", "n_assignments")
    return (
        categories.select(F.lit("categories").alias("report"), "*")
        .unionByName(homes.select(F.lit("home_cities").alias("report"), "*"))
        .unionByName(cities.select(F.concat(F.lit("city_"), "city").alias("report"), "rank", "label", "n"))
    )


def filter_businesses_job(spark: SparkSession, data_dir: str, category: str = "Restaurants", city: str = "Port Averly") -> DataFrame:
    """Businesses of a category with substring and exact city flags."""
    return B.filter_businesses(Tables(spark, data_dir).businesses, category, city)


def top_business_cohort_report(
    spark: SparkSession, data_dir: str, n: int = 1000, category: str = "Restaurants", city: str = "Port Averly"
) -> DataFrame:
    """The cohort of top businesses of a category in a city; writes the cohort list."""
    t, out = open_job(spark, data_dir, "top_business_cohort")
    result = materialize(B.top_business_cohort(t.businesses, n, category, city))
    write_tsv_report(result, out, order_by=["rank"])
    return result


def restaurant_cohort_extract_job(
    spark: SparkSession, data_dir: str, n: int = 1000, category: str = "Restaurants", city: str = "Port Averly"
) -> DataFrame:
    """Writes the cohort list and its business, review, tip and user subsets as JSON lines.

    Returns ``(entity, n)``: the number of rows written per subset, counted from
    the written files.
    """
    t, out = open_job(spark, data_dir, "restaurant_cohort_extract")
    cohort = materialize(B.top_business_cohort(t.businesses, n, category, city))
    write_tsv_report(cohort, f"{out}/cohort", order_by=["rank"])
    subsets = cohort_extract(cohort, t.businesses, t.reviews, t.tips, t.reviewers)
    counts = []
    for entity, rows in subsets.items():
        path = write_json_lines(rows, f"{out}/{entity}")
        counts.append((entity, spark.read.text(path).count()))
    return spark.createDataFrame(counts, "entity string, n bigint")


def cohort_report_from_dumps_job(
    spark: SparkSession, data_dir: str, n: int = 1000, category: str = "Restaurants", city: str = "Port Averly"
) -> DataFrame:
    """Dumps the cohort's businesses, reviews, tips and users as JSON lines and reports on the dumps alone."""
    t, out = open_job(spark, data_dir, "cohort_report_from_dumps")
    cohort = materialize(B.top_business_cohort(t.businesses, n, category, city))
    for entity, rows in cohort_extract(cohort, t.businesses, t.reviews, t.tips, t.reviewers).items():
        write_json_lines(rows, f"{out}/{entity}")
    return cohort_summary(*[read_entity(spark, f"{out}/{entity}", entity) for entity in ("business", "review", "tip", "user")])
