"""Operators on a small hand-built set of businesses, reviews, users and tips."""

from __future__ import annotations

import pytest

from reviewlens.operators import business as B
from reviewlens.operators import cohort as K
from reviewlens.operators import forecast as FC
from reviewlens.operators import reviews as R
from reviewlens.operators import sentiment as S
from reviewlens.operators import users as U

BUSINESSES = [
    ("b1", "Alpha", "Las Vegas", ["Buffets", "Restaurants"], 4.0, 50),
    ("b2", "Beta", "Las Vegas ", ["Restaurants"], 3.5, 50),
    ("b3", "Gamma", "North Las Vegas", ["Food", "Restaurants"], 4.5, 20),
    ("b4", "Delta", "Montréal", [], 2.0, 70),
    ("b5", "Epsilon", "", ["Food"], 3.0, 5),
]
# Made-up review texts.
REVIEWS = [
    ("r1", "b1", "u1", "2015-09-03", 5, "Great food, top-notch!"),
    ("r2", "b1", "u2", "2015-09-20", 2, "The food was not good."),
    ("r3", "b1", "u1", "2015-11-01", 3, "not good"),
    ("r4", "b1", "u3", "2015-12-09", 4, "Great  food"),
    ("r5", "b2", "u2", "2015-10-10", 1, "It is really not bad"),
    ("r6", "b4", "u3", "2015-12-31", 5, "A+ café"),
    ("r7", "b5", "u2", "2015-08-01", 1, "!!!"),
    ("r8", "b9", "u1", "2015-12-01", 4, "good"),
]
USERS = [("u1", "2013-05", [2014, 2015]), ("u2", "2013-05", []), ("u3", "2014-01", [2015]), ("u4", "2016-01", []), ("u5", "2014-07", [])]
TIPS = [("b1", "u4", "Go early"), ("b3", "u5", "Cash only"), ("b1", "u1", "Yum")]


@pytest.fixture(scope="module")
def t(spark):
    class Hand:
        businesses = spark.createDataFrame(
            BUSINESSES, "business_id string, name string, city string, categories array<string>, stars double, review_count long"
        )
        reviews = spark.createDataFrame(
            REVIEWS + REVIEWS[:2], "review_id string, business_id string, user_id string, date string, stars int, text string"
        )
        reviewers = spark.createDataFrame(USERS, "user_id string, yelping_since string, elite array<int>")
        tips = spark.createDataFrame(TIPS, "business_id string, user_id string, text string")
        lexicon = spark.createDataFrame(
            [("good", "positive"), ("great", "positive"), ("top-notch", "positive"), ("a+", "positive"), ("bad", "negative")],
            "word string, polarity string",
        )

    return Hand


def _pairs(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_business_counts(t):
    assert _pairs(B.business_count_by_city(t.businesses), "city", "n") == [("", 1), ("Las Vegas", 2), ("Montréal", 1), ("North Las Vegas", 1)]
    assert _pairs(B.category_counts(t.businesses), "category", "n") == [("Buffets", 1), ("Food", 2), ("Restaurants", 3)]
    assert _pairs(B.category_counts_in_city(t.businesses, "Las Vegas"), "category", "n") == [("Buffets", 1), ("Restaurants", 2)]
    assert _pairs(B.category_counts_top_cities(t.businesses, 1), "city", "category", "n_assignments") == [
        ("Las Vegas", "Buffets", 1), ("Las Vegas", "Restaurants", 2)]


def test_filters_and_top_lists(t):
    flags = {r.business_id: (r.city_substring, r.city_equal) for r in B.filter_businesses(t.businesses, "Restaurants", "Las Vegas").collect()}
    assert flags == {"b1": (True, True), "b2": (True, True), "b3": (True, False)}
    assert [(r.business_id, r.first_category) for r in B.top_businesses(t.businesses, 3).orderBy("rank").collect()] == [
        ("b4", None), ("b1", "Buffets"), ("b2", "Restaurants")]
    assert [(r.business_id, r.first_category) for r in B.top_businesses(t.businesses, 20, "Restaurants").orderBy("rank").collect()] == [
        ("b1", "Buffets"), ("b2", "Restaurants"), ("b3", "Food")]
    assert [r.business_id for r in B.top_business_cohort(t.businesses, 1000, "Restaurants", "Las Vegas").orderBy("rank").collect()] == ["b1", "b2", "b3"]
    head = B.report_head(B.business_count_by_city(t.businesses), 3).orderBy("rank").collect()
    assert [(r.rank, r.label, r.n) for r in head] == [(1, "Las Vegas", 2), (2, "", 1), (3, "Montreal", 1)]
    cats = B.report_head(B.category_counts(t.businesses), 2, label="category").orderBy("rank").collect()
    assert [(r.label, r.n) for r in cats] == [("Restaurants", 3), ("Food", 2)]


def test_users(t):
    home = U.user_home_city(t.reviews, t.businesses)
    assert _pairs(home, "user_id", "city", "n_reviews") == [("u1", "Las Vegas", 2), ("u2", "Las Vegas", 2), ("u3", "Las Vegas", 1)]
    assert _pairs(U.users_by_home_city(home), "city", "n_users") == [("Las Vegas", 3)]
    assert _pairs(U.signups_by_month(t.reviewers), "month", "n") == [("2013-05", 2), ("2014-01", 1), ("2014-07", 1), ("2016-01", 1)]
    yearly = U.signups_by_year(t.reviewers)
    assert _pairs(yearly, "year", "n") == [(2013, 2), (2014, 2)]
    assert _pairs(U.cumulative_users_by_year(yearly), "year", "n_users") == [(2013, 2), (2014, 4)]
    assert _pairs(U.elite_users_by_year(t.reviewers), "year", "n") == [(2014, 1), (2015, 2)]
    assert _pairs(U.active_user_ids(t.reviews, t.tips), "user_id") == [("u1",), ("u2",), ("u3",), ("u4",), ("u5",)]


def test_review_statistics(t):
    assert [tuple(r) for r in R.join_audit(t.reviews, t.businesses).collect()] == [(8, 5, 6, 2)]
    assert _pairs(R.attach_business(t.reviews, t.businesses), "review_id") == [(f"r{i}",) for i in range(1, 8)]
    assert _pairs(R.review_length_by_city(t.reviews, t.businesses), "city", "avg_chars") == [("Las Vegas", 16.6), ("Montréal", 7.0)]
    assert _pairs(R.review_length_by_city(t.reviews, t.businesses, strip_city=False), "city", "avg_chars") == [
        ("Las Vegas", 15.75), ("Las Vegas ", 20.0), ("Montréal", 7.0)]
    assert _pairs(R.review_length_by_category(t.reviews, t.businesses), "category", "avg_chars") == [
        ("Buffets", 15.75), ("Food", 3.0), ("Restaurants", 16.6)]
    assert _pairs(R.tip_length_by_city(t.tips, t.businesses), "city", "avg_chars") == [("Las Vegas", 5.5), ("North Las Vegas", 9.0)]
    got = dict(_pairs(R.tip_length_by_category(t.tips, t.businesses), "category", "avg_chars"))
    assert got == pytest.approx({"Buffets": 5.5, "Food": 9.0, "Restaurants": 20 / 3})


def test_monthly_trend_and_histogram(t):
    b1 = t.businesses.where("business_id = 'b1'").select("business_id")
    trend = _pairs(R.monthly_review_trend(t.reviews, b1), "month", "total", "good", "bad", "avg_stars")
    assert trend == [("2015-09", 2, 1, 1, 3.5), ("2015-11", 1, 0, 1, 3.0), ("2015-12", 1, 1, 0, 4.0)]
    hist = R.monthly_star_histogram(t.reviews).where("business_id = 'b1'")
    assert _pairs(hist, "month", "total", "star5", "star4", "star3", "star2", "star1") == [
        ("2015-09", 2, 1, 0, 0, 1, 0), ("2015-11", 1, 0, 0, 1, 0, 0), ("2015-12", 1, 0, 1, 0, 0, 0)]


def test_forecast_design_and_fill(t):
    hist = R.monthly_star_histogram(t.reviews)
    design = {r.business_id: (r.x1, r.x2, r.x3, r.x4, r.x5, r.y) for r in FC.forecast_design(hist, "2015-12").collect()}
    assert design == {"b1": (0, 1, 1, 0, 1, 1), "b2": (1, 0, 0, 0, 0, 0), "b4": (0, 0, 0, 0, 0, 1),
                      "b9": (0, 0, 0, 0, 0, 1), "b5": (0, 0, 0, 0, 0, 0)}
    filled = FC.fill_months(hist, "2015-09", "2015-12")
    assert filled.count() == 20 and filled.where("total = 0").count() == 14
    slices = _pairs(FC.forecast_slices(hist, "2015-12"), "business_id", "month", "role")
    assert [s for s in slices if s[2] == "x"] == [("b1", "2015-09", "x"), ("b1", "2015-11", "x"), ("b2", "2015-10", "x")]
    assert sorted(s[0] for s in slices if s[2] == "y") == ["b1", "b4", "b9"]


def test_cohort_subsets(t):
    cohort = t.businesses.where("business_id = 'b1'").select("business_id")
    subsets = K.cohort_extract(cohort, t.businesses, t.reviews, t.tips, t.reviewers)
    assert subsets["review"].count() == 6
    assert subsets["tip"].count() == 2
    assert _pairs(subsets["user"], "user_id") == [("u1",), ("u2",), ("u3",), ("u4",)]


def test_lexicon_features_and_star_mix(t):
    features = S.lexicon_features(t.reviews, t.lexicon)
    assert {r.review_id: (r.pos, r.neg, r.total) for r in features.collect()} == {
        "r1": (2, 0, 3), "r2": (0, 1, 5), "r3": (1, 0, 2), "r4": (1, 0, 2),
        "r5": (0, 1, 5), "r6": (0, 0, 2), "r7": (0, 0, 0), "r8": (1, 0, 1)}
    mix = {r.ratio: (r.n, r.share1, r.share2, r.share3, r.share4, r.share5) for r in S.star_mix_by_positive_ratio(features).collect()}
    assert mix[0.0] == pytest.approx((3, 1 / 3, 1 / 3, 0, 0, 1 / 3))
    assert mix[0.5] == pytest.approx((2, 0, 0, 0.5, 0.5, 0))
    assert mix[0.66667] == pytest.approx((1, 0, 0, 0, 0, 1))
    assert mix[1.0] == pytest.approx((1, 0, 0, 0, 1, 0))
