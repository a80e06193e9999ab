"""What came before: bursts of reviews, a user's last review, earlier ratings and returning users.

Reviews are distinct review ids with a real ``yyyy-MM-dd`` date. They are folded to one row per
day before any window orders them, so a busy business has as many rows there as days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.dates import month_index, month_of, valid_date
from reviewlens.operators.reviews import distinct_reviews


def dated(reviews: DataFrame, *columns: str) -> DataFrame:
    """Distinct reviews with a real date, and ``columns``."""
    return distinct_reviews(reviews, ["date", *columns]).where(valid_date("date").isNotNull())


def per_day(reviews: DataFrame, key: str) -> DataFrame:
    """``(key, date, n, rated, stars)``: the day's reviews, those rated 1 to 5 and the sum of these ratings."""
    rating = F.when(F.col("stars").between(1, 5), F.col("stars"))
    return reviews.groupBy(key, "date").agg(F.count("*").alias("n"), F.count(rating).alias("rated"), F.sum(rating).alias("stars"))


def review_bursts(reviews: DataFrame, gap: int = 2) -> DataFrame:
    """``(business_id, first_date, last_date, n_reviews, avg_stars)`` per run of reviews at most ``gap`` days apart."""
    days = per_day(dated(reviews, "business_id", "stars"), "business_id")
    order = Window.partitionBy("business_id").orderBy("date")
    pause = F.datediff("date", F.lag("date").over(order))
    begun = days.withColumn("begins", F.when(pause <= gap, 0).otherwise(1)).withColumn("burst", F.sum("begins").over(order))
    return begun.groupBy("business_id", "burst").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.sum("n").alias("n_reviews"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_stars"),
    ).drop("burst")


def tips_with_last_review(tips: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each tip with its author's last review of an earlier day, of any business; nulls if there is none.

    Of several reviews on that day, the one with the smallest id counts. Tips and reviews of a
    user are put in one order and each tip takes the last review it has seen, so they are never paired.
    """
    written = dated(reviews, "user_id", "business_id", "stars").groupBy("user_id", "date").agg(
        F.min(F.struct("review_id", F.col("business_id").alias("review_business_id"), F.col("date").alias("review_date"), F.col("stars").alias("review_stars"))).alias("review")
    )
    day = F.when(valid_date("date").isNotNull(), F.col("date")).alias("day")
    asked = tips.select("user_id", day, F.lit(0).alias("kind"), F.struct("business_id", "date").alias("tip"), F.lit(None).cast(written.schema["review"].dataType).alias("review"))
    known = written.select("user_id", F.col("date").alias("day"), F.lit(1).alias("kind"), F.lit(None).cast(asked.schema["tip"].dataType).alias("tip"), "review")
    # On one day, tips come first: a review of the same day is not before them.
    seen = Window.partitionBy("user_id").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = asked.unionByName(known).withColumn("last", F.last("review", ignorenulls=True).over(seen))
    return last.where("kind = 0").select("user_id", "tip.*", "last.*")


def before_each_day(listed: DataFrame, unlisted: DataFrame, key: str, name: str) -> DataFrame:
    """``(key, date, <name>_reviews, <name>_stars)`` for the days of ``listed``: reviews of earlier days in both inputs and their mean rating."""
    days = per_day(listed, key).withColumn("listed", F.lit(True)).unionByName(per_day(unlisted, key).withColumn("listed", F.lit(False)))
    before = Window.partitionBy(key).orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -1)
    total = {c: F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("n", "rated", "stars")}
    past = days.select(key, "date", "listed", total["n"].alias(f"{name}_reviews"), F.try_divide(total["stars"], total["rated"]).alias(f"{name}_stars"))
    return past.where("listed").drop("listed")


def review_history_features(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Per dated review: earlier reviews and mean rating of its business and of its author, and whether they were elite.

    Only days before the review's own count, so later reviews change nothing. Reviews that lack one of the ids have no row, but
    count for the other id.
    """
    rows = dated(reviews, "business_id", "user_id", "stars").withColumn("date", valid_date("date"))
    # With these filters in each of its three uses, the shuffle that drops copies is made once.
    listed = rows.where("business_id IS NOT NULL AND user_id IS NOT NULL")
    of_business = before_each_day(listed, rows.where("business_id IS NOT NULL AND user_id IS NULL"), "business_id", "business")
    of_user = before_each_day(listed, rows.where("business_id IS NULL AND user_id IS NOT NULL"), "user_id", "user")
    elite = reviewers.select("user_id", "elite").where(F.array_size("elite") > 0)
    is_elite = F.coalesce(F.array_contains("elite", F.year("date")), F.lit(False))
    # A user's days are fewer and slimmer than the reviews, so the elite years are looked up for them.
    of_user = of_user.join(elite, "user_id", "left").withColumn("elite", is_elite)
    return listed.join(of_business, ["business_id", "date"]).join(of_user, ["user_id", "date"]).select(
        "review_id", "stars", "business_reviews", "business_stars", "user_reviews", "user_stars", "elite"
    )


def reviewer_retention(reviewers: DataFrame, reviews: DataFrame) -> DataFrame:
    """``(cohort, months_later, n_users, n_active, share)``: who of those who joined in a month reviews later on."""
    since = F.when(F.length("yelping_since") == 7, month_of(F.concat("yelping_since", F.lit("-01"))))
    users = reviewers.select("user_id", since.alias("cohort")).where(F.col("cohort").isNotNull())
    active = reviews.select("user_id", month_of("date").alias("month")).where(F.col("month").isNotNull()).distinct()
    later = (month_index("month") - month_index("cohort")).alias("months_later")
    counts = active.join(users, "user_id").where("month >= cohort").groupBy("cohort", later).agg(F.count("*").alias("n_active"))
    sizes = users.groupBy("cohort").agg(F.count("*").alias("n_users"))
    return counts.join(sizes, "cohort").select("cohort", "months_later", "n_users", "n_active", (F.col("n_active") / F.col("n_users")).alias("share"))
