"""Business statistics: counts by city and category, top businesses, cohorts.

All counts are ordinary grouped aggregations: Spark aggregates each partition
before the shuffle, so a city holding a fifth of all businesses costs one
partial row per partition, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.fold import ascii_fold
from reviewlens.functions.text import strip_ascii


def city_column(strip_city: bool = True) -> Column:
    """The business city used for grouping: stripped of ASCII whitespace by default."""
    return strip_ascii("city") if strip_city else F.col("city")


def has_category(category: str) -> Column:
    """Exact, case-sensitive membership of a whole element in ``categories``."""
    return F.coalesce(F.array_contains("categories", F.lit(category)), F.lit(False))


def city_matches(city: str, how: str = "equal") -> Column:
    """City test: ``equal`` after stripping, or ``substring`` of the raw value.

    An empty parameter in substring mode matches every business, null city included.
    """
    if how == "substring":
        if city == "":
            return F.lit(True)
        return F.coalesce(F.col("city").contains(F.lit(city)), F.lit(False))
    if how == "equal":
        return F.coalesce(strip_ascii("city") == F.lit(city), F.lit(False))
    raise ValueError("city match must be 'equal' or 'substring'")


def business_count_by_city(businesses: DataFrame, strip_city: bool = True) -> DataFrame:
    """``(city, n)``; the empty string and null are cities of their own."""
    return businesses.groupBy(city_column(strip_city).alias("city")).agg(F.count(F.lit(1)).alias("n"))


def city_report_order() -> tuple[Column, ...]:
    """Report order: count descending, then city by code point, null last."""
    return (F.col("n").desc(), F.col("city").asc_nulls_last())


def category_assignments(businesses: DataFrame, *cols: str) -> DataFrame:
    """One row per non-null element of ``categories`` (repeats kept), with ``cols``."""
    return businesses.select(*cols, F.explode("categories").alias("category")).where(F.col("category").isNotNull())


def category_counts(businesses: DataFrame) -> DataFrame:
    """``(category, n)``: number of category assignments; empty or null arrays add nothing."""
    return category_assignments(businesses).groupBy("category").agg(F.count(F.lit(1)).alias("n"))


def category_report_order() -> tuple[Column, ...]:
    """Report order: count descending, then category."""
    return (F.col("n").desc(), F.col("category").asc())


def category_counts_in_city(businesses: DataFrame, city: str) -> DataFrame:
    """Category counts over businesses whose stripped city equals ``city`` exactly."""
    return category_counts(businesses.where(city_matches(city, "equal")))


def top_cities(businesses: DataFrame, n: int) -> DataFrame:
    """The ``n`` stripped, non-null cities with most businesses, ties by city."""
    counts = business_count_by_city(businesses).where(F.col("city").isNotNull())
    return counts.orderBy(F.col("n").desc(), F.col("city").asc()).limit(n).select("city")


def category_counts_top_cities(businesses: DataFrame, n: int = 5) -> DataFrame:
    """``(city, category, n_assignments)`` for the ``n`` largest cities.

    The chosen cities are at most ``n`` rows, so they are broadcast to the join.
    """
    chosen = F.broadcast(top_cities(businesses, n))
    located = businesses.select(strip_ascii("city").alias("city"), "categories")
    return (
        category_assignments(located.join(chosen, "city", "left_semi"), "city")
        .groupBy("city", "category")
        .agg(F.count(F.lit(1)).alias("n_assignments"))
    )


def filter_businesses(businesses: DataFrame, category: str, city: str) -> DataFrame:
    """Businesses of ``category`` with both city tests as flags."""
    return businesses.where(has_category(category)).select(
        "business_id",
        F.coalesce(F.col("city").contains(F.lit(city)), F.lit(False)).alias("city_substring"),
        city_matches(city, "equal").alias("city_equal"),
    )


def top_order() -> tuple[Column, ...]:
    """Stored review count descending, then business id."""
    return (F.col("review_count").desc_nulls_last(), F.col("business_id").asc())


def _ranked(top: DataFrame) -> DataFrame:
    """Number rows of an already-limited frame by the top-business order.

    The input holds at most ``n`` rows, so the global window is bounded.
    """
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*top_order())).cast("int"))


def top_businesses(businesses: DataFrame, n: int = 20, category: str | None = None) -> DataFrame:
    """The ``n`` businesses with the largest stored ``review_count``.

    ``first_category`` is element 0 of the array even when a category filter is
    given, and null for a null or empty array.
    """
    src = businesses.where(has_category(category)) if category is not None else businesses
    top = src.select(
        "business_id", "name", "city", F.get("categories", 0).alias("first_category"), "stars", "review_count"
    ).orderBy(*top_order()).limit(n)
    return _ranked(top).select("rank", "business_id", "name", "city", "first_category", "stars", "review_count")


def top_business_cohort(businesses: DataFrame, n: int = 1000, category: str = "Restaurants", city: str = "") -> DataFrame:
    """``(rank, business_id, name, stars, review_count)``: the cohort of a category and city substring."""
    src = businesses.where(has_category(category) & city_matches(city, "substring"))
    top = src.select("business_id", "name", "stars", "review_count").orderBy(*top_order()).limit(n)
    return _ranked(top).select("rank", "business_id", "name", "stars", "review_count")


def report_head(report: DataFrame, n: int = 10, label: str = "city", count: str = "n") -> DataFrame:
    """``(rank, label, n)``: the first ``n`` rows of a count report, labels folded to ASCII.

    Works for any report of a label and a count (cities, categories, home
    cities). Order: count descending, label ascending, null last. The fold is a
    Python function, applied only to the ``n`` rows after the limit.
    """
    order = (F.col(count).desc(), F.col(label).asc_nulls_last())
    head = report.orderBy(*order).limit(n)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", ascii_fold(label).alias("label"), F.col(count).cast("long").alias("n"))


def report_heads(reports: DataFrame, by: str, n: int = 10, label: str = "category", count: str = "n") -> DataFrame:
    """``(by, rank, label, n)``: as ``report_head``, for each value of ``by``."""
    order = Window.partitionBy(by).orderBy(F.col(count).desc(), F.col(label).asc_nulls_last())
    head = reports.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    return head.select(by, "rank", ascii_fold(label).alias("label"), F.col(count).cast("long").alias("n"))
