"""Cohort extraction: the rows of the chosen businesses, their reviews, tips and authors.

A cohort is a top-``n`` list; the planner chooses how it is joined from its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cohort_subset(table: DataFrame, cohort: DataFrame, key: str = "business_id") -> DataFrame:
    """Rows of ``table`` whose ``key`` is in the cohort, copied as they are (repeats kept)."""
    return table.join(cohort.select(key).distinct(), key, "left_semi")


def cohort_users(reviewers: DataFrame, reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Reviewers rows of every author of the given (already subset) reviews and tips."""
    authors = reviews.select("user_id").unionByName(tips.select("user_id")).distinct()
    return reviewers.join(authors, "user_id", "left_semi")


def cohort_extract(
    cohort: DataFrame, businesses: DataFrame, reviews: DataFrame, tips: DataFrame, reviewers: DataFrame
) -> dict[str, DataFrame]:
    """The four subsets, keyed ``business``, ``review``, ``tip`` and ``user``."""
    review = cohort_subset(reviews, cohort)
    tip = cohort_subset(tips, cohort)
    return {
        "business": cohort_subset(businesses, cohort),
        "review": review,
        "tip": tip,
        "user": cohort_users(reviewers, review, tip),
    }


def cohort_summary(businesses: DataFrame, reviews: DataFrame, tips: DataFrame, users: DataFrame) -> DataFrame:
    """Per business: distinct reviews and their characters, tips, and authors found in ``users``, elite ones apart."""
    length = F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars")
    review = reviews.select("business_id", "review_id", length).distinct().groupBy("business_id")
    authors = reviews.select("business_id", "user_id").unionByName(tips.select("business_id", "user_id")).distinct()
    is_elite = F.coalesce(F.exists("elite", lambda year: year.isNotNull()), F.lit(False))
    known = users.groupBy("user_id").agg(F.max(is_elite).alias("elite"))
    parts = (
        review.agg(F.count("*").alias("n_reviews"), F.sum("n_chars").alias("n_chars")),
        tips.groupBy("business_id").agg(F.count("*").alias("n_tips")),
        authors.join(known, "user_id").groupBy("business_id").agg(F.count("*").alias("n_users"), F.count_if("elite").alias("n_elite")),
    )
    result = businesses.select("business_id", "name", "city")
    for part in parts:
        result = result.join(part, "business_id", "left")
    return result.na.fill(0, ["n_reviews", "n_chars", "n_tips", "n_users", "n_elite"])
