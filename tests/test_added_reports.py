"""Reports checked against values worked out by hand or by plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import forecast as FC
from reviewlens.operators.cohort import cohort_summary
from reviewlens.operators.frequent import frequent_phrases
from reviewlens.plans import business_reports, forecast_jobs, model_jobs, text_reports
from reviewlens.plans.text_reports import review_features
from reviewlens.sources import feed
from reviewlens.sources.tables import RAW_LINES, Tables, read_entity


def test_checkins_count_distinct_lines_and_valid_entries(spark):
    # Feed lines made up for the test.
    record = {"type": "checkin", "business_id": "b1", "checkin_info": {"9-1": 2, "23-6": 4.0, "09-1": 5, "24-0": 1, "7-7": 1, "8-2": "3", "8-3": 0, "8-4": 1.5}}
    lines = [
        json.dumps(record), json.dumps(record), json.dumps(record) + " ", json.dumps(record) + " x",
        '{"type":"checkin","business_id":7,"checkin_info":{"1-1":1}}', '{"type":"checkin","business_id":"b2","checkin_info":null}',
    ]
    raw = spark.createDataFrame([(i, dt.datetime(2016, 1, 1), line) for i, line in enumerate(lines)], RAW_LINES)
    found = {tuple(r) for r in feed.checkin_counts(feed.parse_feed(raw)).collect()}
    assert found == {("b1", 1, 9, 4), ("b1", 6, 23, 8)}


def test_cohort_summary_by_hand(spark):
    businesses = spark.createDataFrame([("b1", " A\n", None), ("b2", "B", "")], "business_id string, name string, city string")
    reviews = spark.createDataFrame(
        [("b1", "r1", "u1", "héy"), ("b1", "r1", "u1", "héy"), ("b1", "r2", "u2", None)], "business_id string, review_id string, user_id string, text string"
    )
    tips = spark.createDataFrame([("b1", "u1"), ("b1", "u1"), ("b1", "gone")], "business_id string, user_id string")
    users = spark.createDataFrame([("u1", [None, 2014]), ("u2", None)], "user_id string, elite array<int>")
    found = {tuple(r) for r in cohort_summary(businesses, reviews, tips, users).collect()}
    assert found == {("b1", " A\n", None, 2, 3, 3, 2, 1), ("b2", "B", "", 0, 0, 0, 0, 0)}


def test_cohort_report_from_dumps_equals_the_tables(spark, sf001):
    t = Tables(spark, sf001)
    ids = business_reports.B.top_business_cohort(t.businesses, 1000, "Restaurants", "Port Averly").select("business_id")
    expected = cohort_summary(t.businesses.join(ids, "business_id", "left_semi"), t.reviews, t.tips, t.reviewers)
    found = business_reports.cohort_report_from_dumps_job(spark, sf001)
    assert found.count() == ids.count() > 0
    assert found.exceptAll(expected).isEmpty()


def test_a_broken_dump_line_fails(spark, scratch_dir):
    spark.createDataFrame([('{"user_id": "u1", "business_id": "b',)], "value string").write.text(f"{scratch_dir}/tip")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_entity(spark, f"{scratch_dir}/tip", "tip").collect()


def test_chart_heads_keep_report_order(spark, sf001):
    rows = business_reports.chart_report_heads_job(spark, sf001).collect()
    by = defaultdict(list)
    for r in rows:
        by[r.report].append((r["rank"], r.n))
        assert r.label.isascii()
    assert len(by) == 7 and {"categories", "home_cities"} < set(by)
    for head in by.values():
        head.sort()
        assert [x[0] for x in head] == list(range(1, len(head) + 1)) and len(head) <= 10
        assert [x[1] for x in head] == sorted((x[1] for x in head), reverse=True)


def test_exclusive_phrases_cut_each_side(spark, sf001):
    k, good_limit = 50, 20
    rows = text_reports.exclusive_phrases_by_length_report(spark, sf001, k, good_limit, None, (1, 3)).collect()
    for length in (1, 3):
        top = text_reports.N.top_ngrams_by_polarity(Tables(spark, sf001).reviews, k, length, "words").collect()
        good = {r.gram: r.n for r in top if r.polarity == "good" and r["rank"] <= good_limit}
        bad = {r.gram: r.n for r in top if r.polarity == "bad"}
        expected = {("good", g, n) for g, n in good.items() if g not in bad} | {("bad", g, n) for g, n in bad.items() if g not in good}
        found = [r for r in rows if r.length == length]
        assert {(r.polarity, r.gram, r.n) for r in found} == expected
        for side in ("good", "bad"):
            ordered = sorted((r for r in found if r.polarity == side), key=lambda r: (-r.n, r.gram))
            assert [r["rank"] for r in ordered] == list(range(1, len(ordered) + 1))


def test_dense_points_keep_every_row(spark, sf001):
    found = Counter(tuple(r) for r in model_jobs.dense_points_conversion_job(spark, sf001).collect())
    rated = review_features(spark, sf001).where("stars is not null").select("stars", "pos", "neg", "total")
    assert found == Counter(tuple(float(x) for x in r) for r in rated.collect())


def _fit(rows):
    x = np.array([[1, *(r[f"x{i}"] for i in range(1, 6))] for r in rows], float)
    return np.linalg.pinv(x) @ np.array([r["y"] for r in rows], float)


def test_fold_diagnostics_match_numpy(spark):
    rng = np.random.default_rng(5)
    rows = [("2015-03", int(i % 3) + 1, *map(int, rng.integers(0, 9, 5)), int(rng.integers(0, 20))) for i in range(40)]
    designs = spark.createDataFrame(rows, "month string, fold int, x1 long, x2 long, x3 long, x4 long, x5 long, y long")
    data = designs.collect()
    for r in FC.fold_diagnostics(designs).collect():
        beta = _fit([d for d in data if d.fold != r.fold])
        test = [d for d in data if d.fold == r.fold]
        errors = [d.y - beta @ [1, d.x1, d.x2, d.x3, d.x4, d.x5] for d in test]
        assert r.n_test == len(test)
        assert r.mse == pytest.approx(np.mean(np.square(errors)))
        assert r.rel_rmse == pytest.approx(np.sqrt(r.mse) / np.mean([d.y for d in test]))
        assert [r.b1, r.b2, r.b3, r.b4, r.b5] == pytest.approx(beta[1:].tolist())


def test_fold_diagnostics_job_has_a_row_per_month_and_fold(spark, sf001):
    found = forecast_jobs.regression_diagnostics_by_fold_job(spark, sf001)
    assert found.count() == 120 and found.select("month", "fold").distinct().count() == 120


@pytest.mark.parametrize("latest, month", [("2015-12-31", "2015-12"), ("2015-12-30", "2015-11"), ("2016-01-05", "2015-12"), ("2015-01-30", "2014-12")])
def test_last_full_month(spark, latest, month):
    rows = spark.createDataFrame([(4, latest), (None, "2019-01-01"), (3, "2020-02-31"), (3, "2001-05-05")], "stars int, date string")
    assert forecast_jobs.last_full_month(rows) == month


def test_category_forecast_matches_numpy(spark, sf001):
    t = Tables(spark, sf001)
    hist = forecast_jobs.histogram(spark, sf001).cache()
    fit = {r.business_id: r for r in FC.forecast_design(hist, "2015-12").collect()}
    last = forecast_jobs.last_full_month(t.reviews)
    coming = {r.business_id: r for r in FC.forecast_design(hist, forecast_jobs.shift_month(last, 1)).collect()}
    members = defaultdict(set)
    for b in t.businesses.select("business_id", "categories").collect():
        for c in b.categories or []:
            if c is not None and b.business_id in fit:
                members[c].add(b.business_id)
    found = {r.category: r for r in forecast_jobs.category_rating_trend_forecast_job(spark, sf001).collect()}
    assert set(found) == set(members)
    for category, ids in members.items():
        beta = _fit([fit[i] for i in ids])
        predicted = sum(beta @ [1, *(coming[i][f"x{s}"] for s in range(1, 6))] for i in ids)
        r = found[category]
        assert r.n == len(ids)
        assert [r.intercept, r.b1, r.b5, r.predicted] == pytest.approx([beta[0], beta[1], beta[5], predicted], rel=1e-5, abs=1e-5)


def test_scoring_without_a_saved_model_fails(spark, odd_dir):
    with pytest.raises(FileNotFoundError):
        model_jobs.score_with_saved_model_job(spark, odd_dir)


def test_top_ngram_files_start_with_the_total(spark, sf001):
    before = {r.polarity: r.total for r in text_reports.ngram_totals_job(spark, sf001).collect()}
    text_reports.top_ngrams_by_polarity_report(spark, sf001, k=5)
    root = spark.conf.get("spark.reviewlens.output.dir")
    lines = spark.read.text(f"{root}/top_ngrams_by_polarity/*/report=*").where(F.col("value").startswith("Total\t"))
    assert {r.value for r in lines.collect()} == {f"Total\t{n}" for n in before.values()}


def test_rare_phrases_are_not_counted_one_by_one(spark):
    rng, k = np.random.default_rng(3), 5
    texts = []
    for i in range(2000):  # made-up words; of their phrases only a few occur often
        often = [f"set{i % 7} phrase{i % 7} here"] * (i % 7)
        texts.append(("good" if i % 3 else "bad", " ".join([*often, *(f"w{x}" for x in rng.integers(0, 300, 20))])))
    counts = Counter()
    for side, text in texts:
        words = text.split()
        counts.update((n, side, " ".join(words[j : j + n])) for n in (2, 3) for j in range(len(words) - n + 1))
    found = {(r.length, r.polarity, r.gram): r.n for r in frequent_phrases(spark.createDataFrame(texts, "polarity string, text string"), (2, 3), k).collect()}
    assert len(found) < len(counts) / 10 and all(counts[x] == n for x, n in found.items())
    for part in ((n, side) for n in (2, 3) for side in ("good", "bad")):
        rows = [sorted(((-n, x) for x, n in c.items() if x[:2] == part))[:k] for c in (counts, found)]
        assert rows[0] == rows[1]
