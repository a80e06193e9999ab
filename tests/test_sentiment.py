"""Lexicon features, learned vocabularies and sentiment summaries against plain-Python versions."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

import brute
from reviewlens.operators import sentiment as S
from reviewlens.sources.lexicon import load_lexicon
from reviewlens.sources.tables import read_table


def _clean(v):
    return None if v is None or (isinstance(v, float) and v != v) else v


def _lexicon(data_dir):
    rows = duckdb.sql(f"SELECT word, polarity FROM '{data_dir}/sentiment_words.parquet'").fetchall()
    pos = {w.strip() for w, p in rows if p == "positive" and w.strip()}
    neg = {w.strip() for w, p in rows if p == "negative" and w.strip()}
    return pos, neg


def _reviews(data_dir):
    rows = duckdb.sql(f"SELECT * FROM '{data_dir}/reviews.parquet'").df().to_dict("records")
    return brute.distinct_reviews(rows)


# Made-up reviews covering the negation window and the both-lists rule.
HAND = [
    ("r1", 5, "Great food, top-notch!"),
    ("r2", 2, "The food was not good."),
    ("r3", 3, "not good"),
    ("r4", 4, "Great  food"),
    ("r5", 1, "It is really not bad"),
    ("r6", 5, "A+ café"),
    ("r7", 1, "!!!"),
    ("r8", 4, None),
    ("r9", 4, "never ever really good and mixed mixed"),
]
HAND_LEXICON = [("great", "positive"), ("good", "positive"), ("top-notch", "positive"), ("a+", "positive"),
                ("bad", "negative"), ("mixed", "positive"), ("mixed", "negative"), ("Good", "positive")]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_hand_features_in_both_ansi_modes(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    reviews = spark.createDataFrame(HAND, "review_id string, stars int, text string")
    lexicon = spark.createDataFrame(HAND_LEXICON, "word string, polarity string")
    got = {r.review_id: (r.pos, r.neg, r.total) for r in S.lexicon_features(reviews, lexicon).collect()}
    spark.conf.unset("spark.sql.ansi.enabled")
    assert got == {
        "r1": (2, 0, 3), "r2": (0, 1, 5), "r3": (1, 0, 2), "r4": (1, 0, 2), "r5": (0, 1, 5),
        "r6": (0, 0, 2), "r7": (0, 0, 0), "r8": (0, 0, 0), "r9": (2, 3, 7),
    }


def test_features_match_plain_python(spark, odd_dir):
    pos, neg = _lexicon(odd_dir)
    lexicon = load_lexicon(read_table(spark, odd_dir, "sentiment_words"))
    got = {r.review_id: (r.stars, r.pos, r.neg, r.total)
           for r in S.lexicon_features(read_table(spark, odd_dir, "reviews"), lexicon).collect()}
    want = {}
    for r in _reviews(odd_dir):
        want[r["review_id"]] = (_clean(r["stars"]), *brute.features(_clean(r["text"]), pos, neg))
    assert got == want


def test_star_mix_shares(spark, sf001):
    from reviewlens.plans.text_reports import star_mix_by_positive_ratio_job

    pos, neg = _lexicon(sf001)
    groups: dict[float, Counter] = {}
    for r in _reviews(sf001):
        stars = _clean(r["stars"])
        p, _, total = brute.features(_clean(r["text"]), pos, neg)
        if total == 0 or stars is None or not 1 <= stars <= 5:
            continue
        ratio = ((200000 * p + total) // (2 * total)) / 100000
        groups.setdefault(ratio, Counter())[stars] += 1
    got = {r.ratio: r for r in star_mix_by_positive_ratio_job(spark, sf001).collect()}
    assert set(got) == set(groups)
    for ratio, c in groups.items():
        n = sum(c.values())
        row = got[ratio]
        assert row.n == n
        for s in range(1, 6):
            assert abs(getattr(row, f"share{s}") - c[s] / n) < 1e-12
        assert abs(sum(getattr(row, f"share{s}") for s in range(1, 6)) - 1.0) < 1e-9


def _vocabulary(texts_by_side, mode, n_sample, n_words):
    counts = {side: Counter() for side in ("good", "bad")}
    for side, text in texts_by_side:
        counts[side].update(t for t in brute.tokens(text, mode) if t != "")
    sample = {side: {g for g, _, _ in brute.top_k(counts[side], n_sample)} for side in counts}
    shared = sample["good"] & sample["bad"]
    out = {}
    for side in counts:
        rest = Counter({g: counts[side][g] for g in sample[side] - shared})
        for g, n, k in brute.top_k(rest, n_words):
            out[(side, g)] = (n, k)
    return out


def test_cohort_vocabulary_match_plain_python(spark, sf001):
    from reviewlens.plans.text_reports import cohort_vocabulary_job

    biz = duckdb.sql(
        f"SELECT business_id FROM '{sf001}/businesses.parquet' WHERE list_contains(categories, 'Restaurants') "
        "ORDER BY review_count DESC, business_id LIMIT 1000"
    ).fetchall()
    cohort = {b for (b,) in biz}
    texts = [(brute.polarity(_clean(r["stars"])), r["text"]) for r in _reviews(sf001)
             if r["business_id"] in cohort and _clean(r["text"]) is not None and brute.polarity(_clean(r["stars"]))]
    want = _vocabulary(texts, "alpha", 5000, 500)
    got = {(r.polarity, r.word): (r.n, r.rank) for r in cohort_vocabulary_job(spark, sf001).collect()}
    assert got == want


def test_learned_lexicon_features_match_plain_python(spark, odd_dir):
    from reviewlens.plans.text_reports import learned_lexicon_features_job

    rows = _reviews(odd_dir)
    texts = [(brute.polarity(_clean(r["stars"])), r["text"]) for r in rows
             if _clean(r["text"]) is not None and brute.polarity(_clean(r["stars"]))]
    vocab = _vocabulary(texts, "words", 5000, 500)
    pos = {w for (side, w) in vocab if side == "good"}
    neg = {w for (side, w) in vocab if side == "bad"}
    got = {r.review_id: (r.pos, r.neg, r.total) for r in learned_lexicon_features_job(spark, odd_dir).collect()}
    assert got == {r["review_id"]: brute.features(_clean(r["text"]), pos, neg) for r in rows}


def test_business_monthly_sentiment_net(spark):
    reviews = spark.createDataFrame(
        [("r1", "b1", 5, "2015-01-02", "good good"), ("r1", "b1", 5, "2015-01-02", "good good"),
         ("r2", "b1", 1, "2015-01-20", "bad"), ("r3", "b1", 3, "2015-13-01", "good"), ("r4", "b2", None, "2015-02-01", "meh")],
        "review_id string, business_id string, stars int, date string, text string",
    )
    lexicon = spark.createDataFrame([("good", "positive"), ("bad", "negative")], "word string, polarity string")
    got = {(r.business_id, r.month): (r.n_reviews, r.pos, r.neg, r.net) for r in S.business_monthly_sentiment(reviews, lexicon).collect()}
    assert got == {("b1", "2015-01"): (2, 2, 1, 1 / 3), ("b2", "2015-02"): (1, 0, 0, None)}
