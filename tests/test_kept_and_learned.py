"""The kept histogram, the word classifier, smoothed forecasts and relations, on rows made for each test."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import forecast as FC
from reviewlens.operators import history, related
from reviewlens.plans import feed_jobs, model_jobs
from reviewlens.sources import feed, versions
from reviewlens.sources.tables import BUSINESSES, RAW_LINES, REVIEWERS, REVIEWS


def write_tables(spark, folder, reviews, lines):
    """Reviews as (id, business, stars, date) and feed lines, all made up."""
    spark.createDataFrame([(i, b, "u", s, d, "t", None, "review") for i, b, s, d in reviews], REVIEWS).write.parquet(f"{folder}/reviews.parquet")
    rows = [(i, dt.datetime(2016, 1, 1), json.dumps(line)) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, RAW_LINES).coalesce(1).write.mode("append").parquet(f"{folder}/raw_lines.parquet")


def arrived(review_id, business, stars, date):
    return {"type": "review", "review_id": review_id, "business_id": business, "user_id": "u", "stars": stars, "date": date}


def test_histogram_is_refreshed_once_for_each_review(spark, scratch_dir):
    lines = [arrived("n1", "b1", 5, "2015-01-09"), arrived("n1", "b1", 1, "2015-02-09"), arrived("r2", "b1", 5, "2015-01-09"), arrived("n2", "b2", 3.0, "2014-12-31")]
    write_tables(spark, scratch_dir, [("r1", "b1", 4, "2015-01-01"), ("r2", "b1", None, "2015-01-02")], lines)
    table = f"{scratch_dir}/kept"

    def refreshed():
        rows = feed_jobs.refresh_star_histogram_job(spark, scratch_dir, table).collect()
        return {(r.business_id, r.month): (r.total, r.star5, r.star4, r.star3, r.star2, r.star1) for r in rows}

    want = {("b1", "2015-01"): (2, 1, 1, 0, 0, 0), ("b2", "2014-12"): (1, 0, 0, 1, 0, 0)}
    assert refreshed() == want
    kept = versions.complete_versions(spark, table, "histogram")
    assert refreshed() == want and versions.complete_versions(spark, table, "histogram") == kept
    # A job that stopped after its first step leaves a version that doesn't count.
    spark.createDataFrame([("n3",)], "review_id string").write.parquet(f"{versions.new_version(table, kept)}/added")
    spark.createDataFrame([(9, dt.datetime(2016, 1, 2), json.dumps(arrived("n3", "b1", 2, "2015-01-31")))], RAW_LINES).write.mode("append").parquet(
        f"{scratch_dir}/raw_lines.parquet"
    )
    want["b1", "2015-01"] = (3, 1, 1, 0, 1, 0)
    assert refreshed() == want and refreshed() == want


def test_a_line_may_repeat_a_key(spark):
    raw = spark.createDataFrame([(1, dt.datetime(2016, 1, 1), '{"type":"tip","user_id":"u","a":1,"a":2}')], RAW_LINES)
    assert [tuple(r) for r in feed.feed_status(feed.parse_feed(raw)).collect()] == [(1, "tip", "u", "ok")]


def test_reviews_are_told_apart_by_words(spark, sf001):
    rows = model_jobs.classify_reviews_by_words_job(spark, sf001).agg(
        F.avg((F.col("label") != F.col("prediction")).cast("double")).alias("error"), F.avg("label").alias("good"), F.count("*").alias("n"),
        F.avg(F.when(F.col("label") == 0, 1 - F.col("prediction"))).alias("found"), F.avg(F.when(F.col("label") == 1, 1 - F.col("prediction"))).alias("false"),
    ).first()
    assert rows.n >= 800 and rows.error <= min(rows.good, 1 - rows.good) and rows.found >= rows.false + 0.1


def test_smoothing_equals_a_plain_loop(spark):
    rng, rows, want = random.Random(5), [], {}
    months = [f"{2014 + i // 12}-{i % 12 + 1:02d}" for i in range(24)]
    for b in range(20):
        totals = {m: rng.randint(1, 30) for m in months if rng.random() < 0.6}
        rows += [(f"b{b}", m, n) for m, n in totals.items()]
        series = [totals.get(m, 0) for m in months if min(totals) <= m <= "2015-10"]
        fits = []
        for a in range(1, 10):
            level, errors = series[0], 0.0
            for y in series[1:]:
                errors += (y - level) ** 2
                level = a / 10 * y + (1 - a / 10) * level
            fits.append((errors, a / 10, level))
        want[f"b{b}"] = next(f[1:] for f in fits if f[0] <= min(fits)[0] + 1e-6)
    found = FC.smoothed_volumes(spark.createDataFrame([*rows, ("late", "2015-12", 4)], "business_id string, month string, total long"), "2015-10")
    assert {r.business_id: (r.alpha, pytest.approx(r.smoothed)) for r in found.collect()} == want


def test_competitors_across_poles_and_date_line(spark):
    rng = random.Random(2)
    places = [(0.0, 179.999), (0.0, -179.999), (89.9, 0.0), (89.9, 180.0), (-90.0, 5.0), *[(40.0, 8.0)] * 15]
    places += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(30)] + [(40 + rng.gauss(0, 0.01), 8 + rng.gauss(0, 0.01)) for _ in range(150)]
    empty = dict.fromkeys(BUSINESSES.fieldNames())
    rows = [empty | {"business_id": f"b{i:03d}", "latitude": a, "longitude": o, "categories": ["Food"], "stars": 1.0} for i, (a, o) in enumerate(places)]
    odd = [(math.nan, 1.0, ["Food"]), (1.0, None, ["Food"]), (1.0, 1.0, []), (1.0, 1.0, ["Alone"])]
    rows += [empty | {"business_id": f"x{i}", "latitude": a, "longitude": o, "categories": c} for i, (a, o, c) in enumerate(odd)]
    found = related.nearest_competitors(spark.createDataFrame([tuple(r.values()) for r in rows], BUSINESSES))

    def km(p, q):
        (a, b), (c, d) = (map(math.radians, x) for x in (p, q))
        return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2)))

    lists = {}
    for r in found.orderBy("business_id", "rank").collect():
        lists.setdefault(r.business_id, []).append((pytest.approx(r.distance_km, abs=2e-6), r.other_id))
    assert len(lists) == len(places)
    for i, p in enumerate(places):
        want = sorted((round(km(p, q), 6), f"b{j:03d}") for j, q in enumerate(places) if j != i)[:10]
        assert [d for d, _ in want] == [d for d, _ in lists[f"b{i:03d}"]]
        assert len({other for _, other in lists[f"b{i:03d}"]}) == 10


def test_long_lists_are_paired_in_blocks(spark, monkeypatch):
    rng = random.Random(4)
    seen = {(f"b{rng.randint(0, 40)}", f"u{int(rng.random() ** 3 * 12)}") for _ in range(300)}
    rows = spark.createDataFrame(sorted(seen), "business_id string, user_id string")
    whole = {tuple(r) for r in related.sharing_reviewers(rows).collect()}
    monkeypatch.setattr(related, "BLOCK", 3)
    assert {tuple(r) for r in related.sharing_reviewers(rows).collect()} == whole != set()


@pytest.mark.parametrize("by_share", [True, False])
def test_only_the_most_alike_of_two_blocks_are_kept(by_share):
    rng = random.Random(8)
    lists = {u: rng.sample(range(60), 50 if u < 3 else 4) for u in range(30)}
    users = {b: {u for u, known in lists.items() if b in known} for b in range(60)}
    rows = pd.DataFrame([(u, b, len(users[b])) for u, known in lists.items() for b in known], columns=["user", "business", "n_users"])
    one, two = rows[rows["business"] < 25], rows[rows["business"] >= 25]
    found = related.most_alike(one, two, 3, by_share)
    assert len(found) <= 3 * 25  # of some 800 pairs with a user in common
    for b in range(25):
        shared = {o: len(users[b] & users[o]) for o in range(25, 60) if users[b] & users[o]}
        score = {o: n / len(users[b] | users[o]) if by_share else n for o, n in shared.items()}
        want = sorted(shared, key=lambda o: (-score[o], o))[:3]
        mine = found[found["business"] == b]
        assert dict(zip(mine["other"], mine["shared"], strict=True)) == {o: shared[o] for o in want}


def test_asked_cells_are_not_sent_to_every_task(spark, monkeypatch):
    rows = [dict.fromkeys(BUSINESSES.names) | {"business_id": f"b{i:02d}", "latitude": i / 9, "longitude": i / 7, "categories": ["Food"]} for i in range(30)]
    businesses, saved = spark.createDataFrame([tuple(r.values()) for r in rows], BUSINESSES), []
    checkpoint = type(businesses).checkpoint
    monkeypatch.setattr(type(businesses), "checkpoint", lambda self, *a, **b: saved.append(self) or checkpoint(self, *a, **b))
    assert related.nearest_competitors(businesses).count() == 300
    plans = [x._jdf.queryExecution().executedPlan().toString() for x in saved if "distance_km" in x.columns]
    assert plans and not any("Broadcast" in plan for plan in plans)


def sites_of(spark, places):
    """Businesses of one category as (id, latitude, longitude), all made up."""
    rows = [dict.fromkeys(BUSINESSES.names) | {"business_id": i, "latitude": a, "longitude": o, "categories": ["Food"]} for i, a, o in places]
    return spark.createDataFrame([tuple(r.values()) for r in rows], BUSINESSES)


def test_competitors_are_not_looked_for_where_too_few_can_be(spark, monkeypatch):
    looked, distance = [], related.distance_km
    monkeypatch.setattr(related, "distance_km", lambda *a: looked.append(1) or distance(*a))
    found = related.nearest_competitors(sites_of(spark, [(f"b{i:03d}", i // 15 / 100, i % 15 / 100) for i in range(225)]))
    assert found.count() == 2250
    assert len(looked) <= 3  # some 1.1 km lie between neighbours, and five of the reaches are shorter than needed


def test_competitors_of_repeated_and_missing_ids(spark):
    found = related.nearest_competitors(sites_of(spark, [("a", 1.0, 1.0), ("a", 1.0, 1.0), ("b", 1.0, 1.0), (None, 1.0, 1.0)]))
    assert sorted((r.business_id, r.other_id, r.rank) for r in found.collect()) == [("a", "b", 1), ("a", "b", 2), ("b", "a", 1), ("b", "a", 2)]
    assert related.nearest_competitors(sites_of(spark, [])).count() == 0


def test_history_of_reviews_without_an_id_and_shuffles(spark):
    rng = random.Random(6)
    made = [
        (f"r{i}", rng.choice(["b1", "b2", "b3", "", None]), rng.choice(["u1", "u2", "u3", "", None]), rng.choice([1, 3, 5, 9, None]), rng.choice(["2015-01-01", "2015-01-02", "2016-02-29", "2015-02-29", None]))
        for i in range(200)
    ]
    rows = [(i, b, u, s, d, "t", None, "review") for i, b, u, s, d in [*made, *made[:50]]]
    authors = [dict.fromkeys(REVIEWERS.names) | {"user_id": u, "elite": e} for u, e in (("u1", [2015]), ("u2", None), ("u3", [2015]), ("u3", [2016]), (None, [2015]))]
    found = history.review_history_features(spark.createDataFrame(rows, REVIEWS), spark.createDataFrame([tuple(r.values()) for r in authors], REVIEWERS))

    def before(at, key, day):
        stars = [r[3] for r in made if r[at] == key and r[4] in ("2015-01-01", "2015-01-02", "2016-02-29") and r[4] < day]
        rated = [s for s in stars if s in (1, 3, 5)]
        return len(stars), sum(rated) / len(rated) if rated else None

    want = []
    for i, b, u, s, d in made:
        if b is not None and u is not None and d not in ("2015-02-29", None):
            years = {"u1": [[2015]], "u3": [[2015], [2016]]}.get(u, [[]])  # an author who comes twice gives two rows
            want += [(i, s, *before(1, b, d), *before(2, u, d), int(d[:4]) in e) for e in years]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))
    plan = found._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert len(re.findall(r"- ReusedExchange.*hashpartitioning\(review_id", plan)) == 2  # the rows without copies serve three times


def test_reviews_are_dealt_out_by_user_once(spark, monkeypatch):
    rows = spark.createDataFrame(
        [("b1", "u1"), ("b2", "u1"), ("b1", "u1"), (None, "u1"), ("b2", "u2"), ("b1", None), ("b3", None), ("b3", "u3")], "business_id string, user_id string"
    )
    saved, checkpoint = [], type(rows).checkpoint
    monkeypatch.setattr(type(rows), "checkpoint", lambda self, *a, **b: saved.append(self) or checkpoint(self, *a, **b))
    found = {tuple(r) for r in related.sharing_reviewers(rows).collect()}
    assert found == {("b1", "b2", 1, 1 / 3, 1), ("b2", "b1", 1, 1 / 3, 1)}  # a missing user counts, but isn't shared
    assert related.sharing_reviewers(rows.limit(0)).count() == 0
    plans = [x._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0] for x in saved[: len(saved) // 2]]
    assert sum(len(re.findall(r"- Exchange hashpartitioning\([^)]*user_id", plan)) for plan in plans) == 1
