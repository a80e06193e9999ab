"""Review and tip statistics joined to business attributes.

Reviews may be delivered more than once; rows sharing a ``review_id`` are exact
copies. Every review statistic therefore starts from ``distinct_reviews``, which
projects the needed columns first so that only those are shuffled by the
de-duplication. Per-review facts are folded to one row per business before the
join, so a very busy business contributes one row to the join, not millions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.dates import month_of
from reviewlens.functions.text import char_length, strip_ascii


def distinct_reviews(reviews: DataFrame, cols: Sequence[str | Column] = ()) -> DataFrame:
    """One row per ``review_id`` with ``cols``.

    Rows sharing a ``review_id`` are exact copies, so de-duplicating the whole
    projected row gives one row per review. Grouping on every column keeps the
    aggregation hash-based and lets filters on any of these columns run before
    the shuffle, so only the rows and columns a job needs are moved.
    """
    return reviews.select("review_id", *cols).distinct()


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """Every column of each review once."""
    return reviews.distinct()


def business_cities(businesses: DataFrame, strip_city: bool = True, drop_blank: bool = True) -> DataFrame:
    """``(business_id, city)``; blank (null or empty after stripping) cities dropped by default."""
    city = strip_ascii("city") if strip_city else F.col("city")
    out = businesses.select("business_id", city.alias("city"))
    if drop_blank:
        out = out.where(F.col("city").isNotNull() & (strip_ascii("city") != ""))
    return out


def attach_business(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """``(review_id, business_id, city, categories)`` for reviews of known businesses."""
    facts = distinct_reviews(reviews, ["business_id"])
    attrs = businesses.select("business_id", strip_ascii("city").alias("city"), "categories")
    return facts.join(attrs, "business_id", "inner").select("review_id", "business_id", "city", "categories")


def join_audit(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """One row of join counters: facts, businesses, matched and unmatched reviews."""
    per_business = distinct_reviews(reviews, ["business_id"]).groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    located = business_cities(businesses).select("business_id", F.lit(1).alias("located"))
    joined = per_business.join(located, "business_id", "left")
    facts = joined.select(
        F.col("n").alias("n_facts"),
        F.when(F.col("located").isNotNull(), F.col("n")).otherwise(0).alias("n_matched"),
        F.lit(0).alias("n_business"),
    )
    rows = businesses.select(F.lit(0).alias("n_facts"), F.lit(0).alias("n_matched"), F.lit(1).alias("n_business"))
    totals = facts.unionByName(rows).agg(
        F.coalesce(F.sum("n_facts"), F.lit(0)).cast("long").alias("n_facts"),
        F.coalesce(F.sum("n_business"), F.lit(0)).cast("long").alias("n_business"),
        F.coalesce(F.sum("n_matched"), F.lit(0)).cast("long").alias("n_matched"),
    )
    return totals.withColumn("n_unmatched", F.col("n_facts") - F.col("n_matched"))


def _length_sums(facts: DataFrame) -> DataFrame:
    """Per business: total characters and number of non-null texts."""
    return facts.groupBy("business_id").agg(
        F.sum("chars").alias("chars"), F.count("chars").alias("texts")
    )


def _mean_length_by_city(sums: DataFrame, businesses: DataFrame, strip_city: bool = True) -> DataFrame:
    joined = sums.join(business_cities(businesses, strip_city=strip_city), "business_id", "inner")
    return (
        joined.groupBy("city")
        .agg(F.sum("chars").alias("chars"), F.sum("texts").alias("texts"))
        .where(F.col("texts") > 0)
        .select("city", (F.col("chars") / F.col("texts")).alias("avg_chars"))
    )


def _mean_length_by_category(sums: DataFrame, businesses: DataFrame) -> DataFrame:
    cats = businesses.select("business_id", F.explode("categories").alias("category")).where(F.col("category").isNotNull())
    joined = sums.join(cats, "business_id", "inner")
    return (
        joined.groupBy("category")
        .agg(F.sum("chars").alias("chars"), F.sum("texts").alias("texts"))
        .where(F.col("texts") > 0)
        .select("category", (F.col("chars") / F.col("texts")).alias("avg_chars"))
    )


def review_length_sums(reviews: DataFrame) -> DataFrame:
    """Per business, characters and non-null texts over distinct reviews."""
    return _length_sums(distinct_reviews(reviews, ["business_id", char_length("text").alias("chars")]))


def tip_length_sums(tips: DataFrame) -> DataFrame:
    """Per business, characters and non-null texts over all tip rows, repeats included."""
    return _length_sums(tips.select("business_id", char_length("text").alias("chars")))


def review_length_by_city(reviews: DataFrame, businesses: DataFrame, strip_city: bool = True) -> DataFrame:
    """``(city, avg_chars)``: true mean review length per non-blank city, stripped by default."""
    return _mean_length_by_city(review_length_sums(reviews), businesses, strip_city)


def review_length_by_category(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """``(category, avg_chars)``: a review counts once per element of its business's categories."""
    return _mean_length_by_category(review_length_sums(reviews), businesses)


def tip_length_by_city(tips: DataFrame, businesses: DataFrame, strip_city: bool = True) -> DataFrame:
    """``(city, avg_chars)`` over tips."""
    return _mean_length_by_city(tip_length_sums(tips), businesses, strip_city)


def tip_length_by_category(tips: DataFrame, businesses: DataFrame) -> DataFrame:
    """``(category, avg_chars)`` over tips."""
    return _mean_length_by_category(tip_length_sums(tips), businesses)


def dated_reviews(reviews: DataFrame, cols: Sequence[str | Column] = ()) -> DataFrame:
    """Distinct reviews with a rating and a valid date, with ``month`` (``yyyy-MM``)."""
    facts = distinct_reviews(reviews, ["business_id", "stars", month_of("date").alias("month"), *cols])
    return facts.where(F.col("stars").isNotNull() & F.col("month").isNotNull())


def monthly_review_trend(reviews: DataFrame, business_ids: DataFrame | None = None) -> DataFrame:
    """``(business_id, month, total, good, bad, avg_stars)``; good is above 3 stars.

    ``business_ids`` restricts the businesses.
    """
    src = reviews
    if business_ids is not None:
        src = reviews.join(business_ids.select("business_id"), "business_id", "left_semi")
    facts = dated_reviews(src)
    return facts.groupBy("business_id", "month").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("stars") > 3).alias("good"),
        F.count_if(F.col("stars") <= 3).alias("bad"),
        F.avg("stars").alias("avg_stars"),
    )


STAR_COLUMNS = ("star5", "star4", "star3", "star2", "star1")


def star_bucket_counts(stars: Column) -> list[Column]:
    """``star5`` .. ``star1`` counters; any rating other than 2 to 5 lands in ``star1``."""
    return [
        F.count_if(stars == 5).alias("star5"),
        F.count_if(stars == 4).alias("star4"),
        F.count_if(stars == 3).alias("star3"),
        F.count_if(stars == 2).alias("star2"),
        F.count_if(~stars.isin(2, 3, 4, 5)).alias("star1"),
    ]


def monthly_star_histogram(reviews: DataFrame) -> DataFrame:
    """``(business_id, month, total, star5 .. star1)``; empty months are absent."""
    return dated_reviews(reviews).groupBy("business_id", "month").agg(
        F.count(F.lit(1)).alias("total"), *star_bucket_counts(F.col("stars"))
    )


def merged_histograms(hist: DataFrame, more: DataFrame) -> DataFrame:
    """The sums of two monthly star histograms, with a row for each business and month of either."""
    columns = ("total", *STAR_COLUMNS)
    return hist.unionByName(more).groupBy("business_id", "month").agg(*[F.sum(c).alias(c) for c in columns])


def review_count_reconciliation(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Stored ``review_count`` against distinct reviews present, per business."""
    present = distinct_reviews(reviews, ["business_id"]).groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    joined = businesses.select("business_id", "review_count").join(present, "business_id", "left")
    n = F.coalesce(F.col("n_reviews"), F.lit(0)).cast("long")
    return joined.select("business_id", "review_count", n.alias("n_reviews"), (F.col("review_count") - n).alias("diff"))


def city_category_rating_summary(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per (city, category): businesses, rated reviews and mean review and business ratings."""
    located = businesses.select(
        "business_id", strip_ascii("city").alias("city"), "stars",
        F.array_distinct(F.filter("categories", lambda c: c.isNotNull())).alias("cats"),
    ).where(F.col("city").isNotNull() & (F.col("city") != "") & (F.array_size("cats") > 0))
    rated = (
        distinct_reviews(reviews, ["business_id", "stars"])
        .where(F.col("stars").between(1, 5))
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("stars").alias("star_sum"))
    )
    per_business = located.join(rated, "business_id", "left").select(
        "business_id", "city", F.col("stars").alias("business_stars"), F.explode("cats").alias("category"),
        F.coalesce(F.col("n_reviews"), F.lit(0)).alias("n_reviews"), F.coalesce(F.col("star_sum"), F.lit(0)).alias("star_sum"),
    )
    return per_business.groupBy("city", "category").agg(
        F.count(F.lit(1)).alias("n_businesses"),
        F.sum("n_reviews").cast("long").alias("n_reviews"),
        F.try_divide(F.sum("star_sum").cast("double"), F.sum("n_reviews")).alias("avg_review_stars"),
        F.avg("business_stars").alias("avg_business_stars"),
    )


def entity_quality_audit(reviews: DataFrame, tips: DataFrame, businesses: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Ten ``(check, n)`` data-quality counters over the entity tables.

    Orphan checks join per-business and per-user review counts, not review
    rows, to the id lists, so a very busy business or user is one row there.
    """
    business_ids = businesses.select("business_id").distinct().select("business_id", F.lit(True).alias("known"))
    user_ids = reviewers.select("user_id").distinct().select("user_id", F.lit(True).alias("known"))
    facts = distinct_reviews(reviews, ["business_id", "user_id", "stars", "date"])
    per_review = facts.agg(
        F.count(F.lit(1)).alias("review_ids"),
        F.count_if(~F.coalesce(F.col("stars").between(1, 5), F.lit(False))).alias("bad_stars"),
        F.count_if(month_of("date").isNull()).alias("bad_date"),
    )

    def orphans(counts: DataFrame, ids: DataFrame, key: str, name: str) -> DataFrame:
        joined = counts.join(ids, key, "left")
        return joined.agg(F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)).alias(name))

    by_business = facts.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    by_user = facts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    tip_counts = tips.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    rows = reviews.agg(F.count(F.lit(1)).alias("review_rows"))
    stripped = strip_ascii("city")
    business_checks = businesses.agg(
        F.count_if(F.col("city").isNull() | (stripped == "")).alias("blank_city"),
        F.count_if(F.coalesce(F.array_size("categories"), F.lit(0)) == 0).alias("no_category"),
    )
    checks = [
        ("review_rows", rows, "review_rows"),
        ("review_ids", per_review, "review_ids"),
        ("bad_stars", per_review, "bad_stars"),
        ("bad_date", per_review, "bad_date"),
        ("orphan_business", orphans(by_business, business_ids, "business_id", "orphan_business"), "orphan_business"),
        ("orphan_user", orphans(by_user, user_ids, "user_id", "orphan_user"), "orphan_user"),
        ("tip_orphan_business", orphans(tip_counts, business_ids, "business_id", "tip_orphan_business"), "tip_orphan_business"),
        ("blank_city", business_checks, "blank_city"),
        ("no_category", business_checks, "no_category"),
    ]
    parts = [df.select(F.lit(name).alias("check"), F.col(col).cast("long").alias("n")) for name, df, col in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    review_repeats = out.where(F.col("check").isin("review_rows", "review_ids")).agg(
        F.sum(F.when(F.col("check") == "review_rows", F.col("n")).otherwise(-F.col("n"))).cast("long").alias("n")
    ).select(F.lit("review_repeats").alias("check"), "n")
    return out.unionByName(review_repeats)


def category_monthly_star_histogram(hist: DataFrame, businesses: DataFrame) -> DataFrame:
    """``(category, month, n_businesses, total, star5 .. star1)`` from the per-business histogram.

    A business counts once in each distinct category of its array. The
    histogram is already one row per business and month, so the join moves
    no review rows.
    """
    cats = businesses.select(
        "business_id", F.explode(F.array_distinct(F.filter("categories", lambda c: c.isNotNull()))).alias("category")
    )
    joined = hist.join(cats, "business_id", "inner")
    return joined.groupBy("category", "month").agg(
        F.count(F.lit(1)).alias("n_businesses"),
        *[F.sum(c).cast("long").alias(c) for c in ("total", *STAR_COLUMNS)],
    )


def tip_monthly_counts(tips: DataFrame) -> DataFrame:
    """``(business_id, month, n_tips, n_users, likes)`` over dated tips, repeated rows included."""
    dated = tips.select("business_id", "user_id", "likes", month_of("date").alias("month")).where(F.col("month").isNotNull())
    return dated.groupBy("business_id", "month").agg(
        F.count(F.lit(1)).alias("n_tips"),
        F.count_distinct("user_id").alias("n_users"),
        F.coalesce(F.sum("likes"), F.lit(0)).cast("long").alias("likes"),
    )
