"""Lexicon features of reviews, learned lexicons and sentiment summaries.

Scoring needs, per token, whether it is a lexicon word and whether one of the
three tokens before it is a negator. The second is decided inside each review's
token array; the tokens are then joined to the lexicon and summed per review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.dates import month_of
from reviewlens.functions.text import NEGATORS, tokens
from reviewlens.operators.ngrams import polarity, top_k_per_polarity
from reviewlens.operators.reviews import distinct_reviews
from reviewlens.sources.storage import ensure_checkpoint_dir

FEATURE_COLUMNS = ("pos", "neg", "total")


def _negated(t: Column, i: Column) -> Column:
    """True when token ``i`` (0-based) is at least the fourth and a negator precedes it within three."""
    return (i >= 3) & (F.get(t, i - 1).isin(*NEGATORS) | F.get(t, i - 2).isin(*NEGATORS) | F.get(t, i - 3).isin(*NEGATORS))


def lexicon_features(reviews: DataFrame, lexicon: DataFrame, extra: tuple[str | Column, ...] = ()) -> DataFrame:
    """``(review_id, stars, *extra, pos, neg, total)`` per distinct review.

    A null text has no tokens. The negation rule: a positive word counts as
    negative when it is at least the fourth token and one of the three tokens
    before it is a negator; a negative word always counts as negative; a word
    on both lists is counted under both rules.
    """
    words = lexicon.groupBy("word").agg(
        F.bool_or(F.col("polarity") == "positive").alias("is_pos"), F.bool_or(F.col("polarity") == "negative").alias("is_neg")
    )
    # Dealt out by review once, the rows need no second shuffle for the sums per review.
    facts = distinct_reviews(reviews.repartition("review_id"), ["stars", *extra, "text"])
    keep = [c for c in facts.columns if c != "text"]
    split = facts.select(*keep, tokens("text", "words").alias("_t"))
    marked = F.transform("_t", lambda w, i: F.struct(w.alias("word"), _negated(F.col("_t"), i).alias("negated")))
    each = split.select(*keep, F.explode_outer(marked).alias("_w")).select(*keep, "_w.word", "_w.negated")
    return each.join(words, "word", "left").groupBy(*keep).agg(
        F.count_if(F.col("is_pos") & ~F.col("negated")).cast("int").alias("pos"),
        (F.count_if(F.col("is_pos") & F.col("negated")) + F.count_if("is_neg")).cast("int").alias("neg"),
        F.count("word").cast("int").alias("total"),
    )


def positive_ratio(pos: Column, total: Column) -> Column:
    """``pos / total`` rounded half-up to 5 decimals: ``floor((200000 pos + total) / (2 total)) / 1e5``.

    Both operands are integers far below 2**53 and a non-integral quotient is
    at least ``1 / (2 total)`` from the next integer, so the floor of the
    correctly rounded double quotient is the exact integer quotient.
    """
    p, t = pos.cast("long"), total.cast("long")
    return F.floor((F.lit(200000) * p + t) / (F.lit(2) * t)).cast("double") / F.lit(100000.0)


def star_mix_by_positive_ratio(features: DataFrame) -> DataFrame:
    """``(ratio, n, share1 .. share5)`` over reviews with tokens and a 1-5 rating."""
    rows = features.where((F.col("total") > 0) & F.col("stars").between(1, 5))
    grouped = rows.groupBy(positive_ratio(F.col("pos"), F.col("total")).alias("ratio"))
    n = F.count(F.lit(1))
    return grouped.agg(
        n.alias("n"), *[(F.count_if(F.col("stars") == s) / n).alias(f"share{s}") for s in range(1, 6)]
    )


def learned_vocabulary(texts: DataFrame, n_sample: int = 5000, n_words: int = 500, mode: str = "alpha") -> DataFrame:
    """``(polarity, word, n, rank)``: words frequent in one polarity and absent from the other's sample.

    ``texts`` has ``polarity`` and ``text``. Each polarity's ``n_sample`` most
    frequent tokens form its sample; tokens in both samples are removed; the
    ``n_words`` most frequent remaining ones are kept. Empty tokens are ignored.
    """
    tok = texts.select("polarity", F.explode(tokens("text", mode)).alias("word")).where(F.col("word") != "")
    # Both polarities' samples come from the counts, and three steps below from the samples (at
    # most 2 * n_sample rows); saving each once keeps the text from being tokenized again.
    ensure_checkpoint_dir(texts.sparkSession)
    counts = tok.groupBy("polarity", "word").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    sample = top_k_per_polarity(counts, n_sample, key="word").checkpoint(eager=True)
    good = sample.where(F.col("polarity") == "good").select("word")
    bad = sample.where(F.col("polarity") == "bad").select("word")
    shared = good.join(bad, "word", "left_semi")
    remaining = sample.join(shared, "word", "left_anti").drop("rank")
    return top_k_per_polarity(remaining, n_words, key="word").select("polarity", "word", "n", "rank")


def polarity_word_texts(reviews: DataFrame) -> DataFrame:
    """``(polarity, text)`` of distinct good and bad reviews with text."""
    texts = distinct_reviews(reviews, ["stars", "text"]).where(F.col("text").isNotNull())
    return texts.select(polarity().alias("polarity"), "text").where(F.col("polarity").isNotNull())


def vocabulary_as_lexicon(vocabulary: DataFrame) -> DataFrame:
    """Good words as positive and bad words as negative lexicon entries."""
    return vocabulary.select(
        "word", F.when(F.col("polarity") == "good", "positive").otherwise("negative").alias("polarity")
    ).distinct()


def business_monthly_sentiment(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(business_id, month, n_reviews, pos, neg, net)`` from per-review lexicon features."""
    features = lexicon_features(reviews, lexicon, extra=("business_id", month_of("date").alias("month")))
    dated = features.where(F.col("month").isNotNull())
    agg = dated.groupBy("business_id", "month").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum("pos").cast("long").alias("pos"), F.sum("neg").cast("long").alias("neg")
    )
    return agg.withColumn("net", F.try_divide((F.col("pos") - F.col("neg")).cast("double"), F.col("pos") + F.col("neg")))
