"""Tokenizers, n-grams and n-gram reports against plain-Python versions."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

import brute
from reviewlens.functions.text import ngrams, strip_ascii, tokens
from reviewlens.operators import ngrams as N
from reviewlens.operators.business import has_category

# Made-up review texts with awkward spacing, punctuation, case and scripts.
ODD_TEXTS = [
    "Don't  stop",
    "a  b",
    "",
    " ",
    "!!!",
    None,
    "Tab\there\nnew line\x1cseparator nbsp em",
    "Café CRÈME -- top-notch; a+ b",
    "naïve 😀 emoji ß STRASSE",
    "  leading and trailing  ",
    "İstanbul ǅ",
]


@pytest.fixture(scope="module")
def odd_texts(spark):
    return spark.createDataFrame([(f"r{i}", t) for i, t in enumerate(ODD_TEXTS)], "review_id string, text string")


@pytest.mark.parametrize("mode", ["words", "spaces", "alpha"])
def test_tokens_match_plain_python_on_odd_texts(odd_texts, mode):
    got = {r.review_id: r.t for r in odd_texts.select("review_id", tokens("text", mode).alias("t")).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert got[f"r{i}"] == brute.tokens(text, mode), (mode, text)


def test_token_examples(odd_texts):
    rows = {r.review_id: r for r in odd_texts.select(
        "review_id", tokens("text", "words").alias("w"), tokens("text", "spaces").alias("s"), tokens("text", "alpha").alias("a")
    ).collect()}
    assert rows["r0"].w == ["dont", "stop"]
    assert rows["r1"].s == ["a", "", "b"]
    assert rows["r2"].w == [] and rows["r2"].s == [""] and rows["r2"].a == [""]
    assert rows["r5"].w is None and rows["r5"].s is None and rows["r5"].a is None


def test_ngrams_guard_short_arrays(spark):
    df = spark.createDataFrame([(["a"],), ([],), (None,), (["a", "b", "c"],)], "t array<string>")
    got = [r.g for r in df.select(ngrams("t", 2).alias("g")).collect()]
    assert got == [[], [], None, ["a b", "b c"]]


def test_strip_ascii_keeps_inner_and_unicode_space(spark):
    df = spark.createDataFrame([(" \tPort Averly \n",), (" x ",), ("",), (None,)], "c string")
    assert [r.s for r in df.select(strip_ascii("c").alias("s")).collect()] == ["Port Averly", " x ", "", None]


def _reviews(data_dir):
    return duckdb.sql(f"SELECT * FROM '{data_dir}/reviews.parquet'").df().to_dict("records")


def _clean(v):
    return None if v is None or (isinstance(v, float) and v != v) else v


def test_tokenize_reviews_match_plain_python(spark, odd_dir):
    from reviewlens.plans.text_reports import tokenize_reviews_job

    got = {r.review_id: r for r in tokenize_reviews_job(spark, odd_dir).collect()}
    rows = brute.distinct_reviews(_reviews(odd_dir))
    assert len(got) == len(rows)
    for r in rows:
        text = _clean(r["text"])
        for mode in ("words", "spaces", "alpha"):
            assert getattr(got[r["review_id"]], mode) == brute.tokens(text, mode), (r["review_id"], mode)


def _polarity_counts(data_dir, length, mode, keep=None):
    counts = {"good": Counter(), "bad": Counter()}
    for r in brute.distinct_reviews(_reviews(data_dir)):
        text, stars = _clean(r["text"]), _clean(r["stars"])
        side = brute.polarity(stars)
        if text is None or side is None or (keep is not None and r["business_id"] not in keep):
            continue
        counts[side].update(brute.grams(brute.tokens(text, mode), length))
    return counts


def test_category_ngram_counts_match_plain_python(spark, sf001):
    from reviewlens.plans.text_reports import category_ngram_counts_report

    biz = duckdb.sql(f"SELECT business_id, categories FROM '{sf001}/businesses.parquet'").fetchall()
    keep = {b for b, cats in biz if cats is not None and "Restaurants" in cats}
    counts = _polarity_counts(sf001, 1, "words", keep)
    got = {(r.polarity, r.gram): (r.n, r.rank) for r in category_ngram_counts_report(spark, sf001).collect()}
    want = {(side, g): (n, k) for side in counts for g, n, k in brute.top_k(counts[side], 1000)}
    assert got == want


def test_exclusive_ngram_counts_match_plain_python(spark, odd_dir):
    from reviewlens.plans.text_reports import exclusive_ngram_counts_report

    counts = _polarity_counts(odd_dir, 1, "spaces")
    good = {g: n for g, n, _ in brute.top_k(counts["good"], 1000)}
    bad = {g: n for g, n, _ in brute.top_k(counts["bad"], 1000)}
    want = {("good", g, n) for g, n in good.items() if g not in bad} | {("bad", g, n) for g, n in bad.items() if g not in good}
    got = {(r.polarity, r.gram, r.n) for r in exclusive_ngram_counts_report(spark, odd_dir).collect()}
    assert got == want


def test_tsv_round_trip_keeps_grams_exactly(spark, odd_dir):
    from reviewlens.plans.text_reports import tsv_report_round_trip_job

    counts = _polarity_counts(odd_dir, 2, "spaces")
    want = {(side, g, n, k) for side in counts for g, n, k in brute.top_k(counts[side], 1000)}
    got = {(r.polarity, r.gram, r.n, r.rank) for r in tsv_report_round_trip_job(spark, odd_dir).collect()}
    assert got == want
    assert any(g.startswith(" ") or "\n" in g or g == " " for _, g, _, _ in got)


def test_reviews_in_category_all_keeps_unknown_businesses(spark):
    reviews = spark.createDataFrame([("r1", "b1"), ("r2", "zz")], "review_id string, business_id string")
    businesses = spark.createDataFrame([("b1", ["Food"])], "business_id string, categories array<string>")
    assert N.reviews_in_category(reviews, businesses, "All").count() == 2
    assert [r.review_id for r in N.reviews_in_category(reviews, businesses, "Food").collect()] == ["r1"]
    assert businesses.where(has_category("food")).count() == 0
