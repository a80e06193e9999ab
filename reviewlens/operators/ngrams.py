"""N-gram counting over review text, by polarity and by category.

Tokens are projected in their own ``select`` and the n-gram array is passed
straight to ``explode_outer``: naming the gram array first lets the optimiser
copy the tokenizer into an inferred filter several times over. Counting is a
grouped aggregation with map-side combining, so a frequent gram such as
"the" is summed per partition before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import ngram_count, ngrams, tokens
from reviewlens.operators.business import has_category
from reviewlens.operators.reviews import distinct_reviews


def polarity(stars: Column | str = "stars", good_min: int = 4, bad_max: int = 2) -> Column:
    """``good`` for ratings at or above ``good_min``, ``bad`` at or below ``bad_max``, else null."""
    s = F.col(stars) if isinstance(stars, str) else stars
    return F.when(s >= good_min, F.lit("good")).when(s <= bad_max, F.lit("bad"))


def review_polarity(reviews: DataFrame) -> DataFrame:
    """``(review_id, polarity)`` for distinct reviews rated other than 3 (and not null)."""
    labelled = distinct_reviews(reviews, ["stars"]).select("review_id", polarity().alias("polarity"))
    return labelled.where(F.col("polarity").isNotNull())


def review_texts(reviews: DataFrame, cols: Sequence[str] = ("stars",)) -> DataFrame:
    """Distinct reviews with non-null text."""
    return distinct_reviews(reviews, [*cols, "text"]).where(F.col("text").isNotNull())


def polarity_texts(reviews: DataFrame) -> DataFrame:
    """``(review_id, polarity, text)`` for good and bad reviews with text."""
    texts = review_texts(reviews).select("review_id", polarity().alias("polarity"), "text")
    return texts.where(F.col("polarity").isNotNull())


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """``(review_id, words, spaces, alpha)``: the three token modes per distinct review."""
    facts = distinct_reviews(reviews, ["text"])
    return facts.select(
        "review_id",
        tokens("text", "words").alias("words"),
        tokens("text", "spaces").alias("spaces"),
        tokens("text", "alpha").alias("alpha"),
    )


def gram_counts(texts: DataFrame, length: int, mode: str = "words", by: Sequence[str] = ()) -> DataFrame:
    """``(*by, gram, n)``: occurrences of each n-gram of the ``text`` column."""
    tok = texts.select(*by, tokens("text", mode).alias("_tokens"))
    grams = tok.select(*by, F.explode_outer(ngrams("_tokens", length)).alias("gram")).where(F.col("gram").isNotNull())
    return grams.groupBy(*by, "gram").agg(F.count(F.lit(1)).alias("n"))


def ngram_counts(reviews: DataFrame, length: int = 2, mode: str = "words") -> DataFrame:
    """``(gram, n)`` over every distinct review with text, whatever its rating."""
    return gram_counts(review_texts(reviews, ()), length, mode)


def top_k_per_polarity(counts: DataFrame, k: int, key: str = "gram") -> DataFrame:
    """The ``k`` largest ``n`` of each polarity, ties by ``key``, with ``rank`` from 1.

    Each side is a separate ``orderBy().limit(k)`` (a bounded top-k per
    partition, then a merge of at most ``k`` rows per partition), so the
    whole vocabulary is never sorted in one task.
    """
    order = (F.col("n").desc(), F.col(key).asc())
    sides = []
    for side in ("good", "bad"):
        top = counts.where(F.col("polarity") == side).orderBy(*order).limit(k)
        sides.append(top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")))
    return sides[0].unionByName(sides[1]).select("polarity", key, F.col("n").cast("long").alias("n"), "rank")


def polarity_ngram_counts(reviews: DataFrame, length: int = 2, mode: str = "words") -> DataFrame:
    """``(polarity, gram, n)`` of good and bad reviews; save it where several lists or totals are taken from it."""
    return gram_counts(polarity_texts(reviews), length, mode, by=("polarity",))


def top_ngrams_by_polarity(reviews: DataFrame, k: int = 2000, length: int = 2, mode: str = "words") -> DataFrame:
    """``(polarity, gram, n, rank)``: the ``k`` most frequent grams of good and of bad reviews."""
    return top_k_per_polarity(polarity_ngram_counts(reviews, length, mode), k)


def ngram_totals(reviews: DataFrame, length: int = 2, mode: str = "words") -> DataFrame:
    """``(polarity, total)``: all gram occurrences per polarity before any cut."""
    texts = polarity_texts(reviews)
    tok = texts.select("polarity", tokens("text", mode).alias("_tokens"))
    return tok.groupBy("polarity").agg(F.sum(ngram_count("_tokens", length)).cast("long").alias("total"))


def reviews_in_category(reviews: DataFrame, businesses: DataFrame, category: str) -> DataFrame:
    """Reviews of businesses whose categories contain ``category``; ``All`` keeps every review."""
    if category == "All":
        return reviews
    members = businesses.where(has_category(category)).select("business_id")
    return reviews.join(members, "business_id", "left_semi")


def category_ngram_counts(
    reviews: DataFrame, businesses: DataFrame, category: str = "Restaurants", k: int = 1000, length: int = 1, mode: str = "words"
) -> DataFrame:
    """``top_ngrams_by_polarity`` restricted to the reviews of one category."""
    return top_ngrams_by_polarity(reviews_in_category(reviews, businesses, category), k, length, mode)


def exclusive_ngram_counts(top: DataFrame) -> DataFrame:
    """``(polarity, gram, n)``: grams on only one of the good and bad top lists.

    Both lists hold at most ``k`` rows, so the anti-joins are small.
    """
    good = top.where(F.col("polarity") == "good").select("gram", "n")
    bad = top.where(F.col("polarity") == "bad").select("gram", "n")
    only_good = good.join(bad.select("gram"), "gram", "left_anti").select(F.lit("good").alias("polarity"), "gram", "n")
    only_bad = bad.join(good.select("gram"), "gram", "left_anti").select(F.lit("bad").alias("polarity"), "gram", "n")
    return only_good.unionByName(only_bad)


def phrases_by_association(counts: DataFrame, k: int = 2000) -> DataFrame:
    """``(gram, n, score, rank)``: the ``k`` bigrams whose words stand together more often than chance would have it.

    ``counts`` has every bigram's ``n``; it is read several times, so save it first. ``score`` is the log-likelihood
    ratio of the four cells that count a phrase's words together, each without the other, and neither.
    """
    words = F.split("gram", " ")
    pairs = counts.select("gram", "n", F.get(words, F.lit(0)).alias("one"), F.get(words, F.lit(1)).alias("two"))
    firsts, seconds = (pairs.groupBy(c).agg(F.sum("n").alias(total)) for c, total in (("one", "r"), ("two", "c")))
    total = F.lit(counts.agg(F.sum("n")).first()[0] or 0)
    whole = pairs.join(firsts, "one").join(seconds, "two").select("gram", "n", "r", "c")

    def exact(c: Column) -> Column:
        return c.cast("decimal(19,0)")

    n, r, c = F.col("n"), F.col("r"), F.col("c")
    size = total.cast("double")
    cells = (
        (n, r * (c / size)), (r - n, r * ((total - c) / size)), (c - n, (total - r) * (c / size)),
        (total - r - c + n, (total - r) * ((total - c) / size)),
    )
    score = F.lit(0.0)
    for seen, expected in cells:
        score += F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    scored = whole.where(exact(n) * exact(total) > exact(r) * exact(c)).select("gram", "n", F.round(2 * score, 3).alias("score"))
    order = (F.desc("score"), F.asc("gram"))
    return scored.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
