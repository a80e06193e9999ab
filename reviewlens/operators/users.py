"""User statistics: home cities, sign-ups, elite years and activity profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.dates import month_of, valid_date
from reviewlens.functions.text import strip_ascii
from reviewlens.operators.reviews import distinct_reviews


def user_home_city(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """``(user_id, city, n_reviews)``: the stripped city with most of the user's reviews.

    Reviews are folded to ``(user, business)`` counts before the join with the
    business cities; ties go to the smallest city. The joined rows are
    partitioned by user once, which serves both the per-city count and the
    per-user ranking window. That window holds one row per city the user wrote
    in, which is small even for prolific users.
    """
    pairs = distinct_reviews(reviews, ["user_id", "business_id"]).groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    cities = businesses.select("business_id", strip_ascii("city").alias("city")).where(F.col("city").isNotNull())
    joined = pairs.join(cities, "business_id", "inner").repartition("user_id")
    per_city = joined.groupBy("user_id", "city").agg(F.sum("n").alias("n_reviews"))
    best = Window.partitionBy("user_id").orderBy(F.col("n_reviews").desc(), F.col("city").asc())
    return (
        per_city.withColumn("_rank", F.row_number().over(best))
        .where(F.col("_rank") == 1)
        .select("user_id", "city", F.col("n_reviews").cast("long").alias("n_reviews"))
    )


def users_by_home_city(home: DataFrame) -> DataFrame:
    """``(city, n_users)`` from ``user_home_city``."""
    return home.groupBy("city").agg(F.count(F.lit(1)).alias("n_users"))


def home_city_report_order() -> tuple[Column, ...]:
    """Report order: users descending, then city."""
    return (F.col("n_users").desc(), F.col("city").asc())


def signups_by_month(reviewers: DataFrame) -> DataFrame:
    """``(month, n)``: users per sign-up month as stored; null months are not counted."""
    return (
        reviewers.where(F.col("yelping_since").isNotNull())
        .groupBy(F.col("yelping_since").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def signups_by_year(reviewers: DataFrame, drop_last: bool = True) -> DataFrame:
    """``(year, n)``; the greatest year present is dropped when ``drop_last``.

    The yearly table holds one row per year, so the global ``max`` window over
    it is tiny.
    """
    yearly = (
        reviewers.where(F.col("yelping_since").isNotNull())
        .groupBy(F.substring("yelping_since", 1, 4).cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    if not drop_last:
        return yearly
    latest = F.max("year").over(Window.partitionBy())
    return yearly.withColumn("_latest", latest).where(F.col("year") < F.col("_latest")).drop("_latest")


def cumulative_users_by_year(yearly: DataFrame) -> DataFrame:
    """``(year, n_users)``: running total of ``signups_by_year``."""
    running = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return yearly.select("year", F.sum("n").over(running).cast("long").alias("n_users"))


def elite_users_by_year(reviewers: DataFrame) -> DataFrame:
    """``(year, n)``: one count per element of ``elite``; repeats within a user count again."""
    years = reviewers.select(F.explode("elite").alias("year")).where(F.col("year").isNotNull())
    return years.groupBy("year").agg(F.count(F.lit(1)).alias("n"))


def active_user_ids(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Distinct authors of reviews or tips."""
    return reviews.select("user_id").unionByName(tips.select("user_id")).where(F.col("user_id").isNotNull()).distinct()


def user_activity_profile(reviewers: DataFrame, reviews: DataFrame, tips: DataFrame, businesses: DataFrame) -> DataFrame:
    """One row per user seen in any table: review, tip and elite activity and home city."""
    month = month_of("date")
    review_stats = distinct_reviews(reviews, ["user_id", "stars", month.alias("month")]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.avg(F.when(F.col("stars").between(1, 5), F.col("stars"))).alias("avg_stars"),
    )
    tip_stats = tips.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_tips"))
    elite = reviewers.select(
        "user_id",
        F.coalesce(F.array_size(F.array_distinct(F.filter("elite", lambda y: y.isNotNull()))), F.lit(0)).alias("n_elite_years"),
    )
    home = user_home_city(reviews, businesses).select("user_id", F.col("city").alias("home_city"))
    joined = (
        elite.join(review_stats, "user_id", "full")
        .join(tip_stats, "user_id", "full")
        .join(home, "user_id", "left")
    )
    return joined.select(
        "user_id",
        F.coalesce(F.col("n_reviews"), F.lit(0)).cast("long").alias("n_reviews"),
        F.coalesce(F.col("n_tips"), F.lit(0)).cast("long").alias("n_tips"),
        "first_month",
        "last_month",
        "avg_stars",
        F.coalesce(F.col("n_elite_years"), F.lit(0)).cast("int").alias("n_elite_years"),
        "home_city",
    )


def user_city_year_activity(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """``(user_id, year, city, n_reviews)``: distinct dated reviews per user, year and stripped city.

    Reviews of unknown businesses or of businesses with a null city are left
    out. Reviews are folded to ``(user, business, year)`` counts before the
    join, so a busy business adds one row per reviewer and year.
    """
    dated = distinct_reviews(reviews, ["user_id", "business_id", F.year(valid_date("date")).alias("year")])
    counts = dated.where(F.col("year").isNotNull()).groupBy("user_id", "business_id", "year").agg(F.count(F.lit(1)).alias("n"))
    cities = businesses.select("business_id", strip_ascii("city").alias("city")).where(F.col("city").isNotNull())
    return counts.join(cities, "business_id", "inner").groupBy("user_id", "year", "city").agg(
        F.sum("n").cast("long").alias("n_reviews")
    )
