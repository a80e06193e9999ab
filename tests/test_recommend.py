"""Suggestions and adjusted ratings against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from reviewlens.operators import recommend
from reviewlens.plans import relation_reports as relations
from reviewlens.sources.tables import Tables

COLUMNS = "review_id string, business_id string, user_id string, stars int, date string"


def test_suggestions_are_new_and_beat_half_of_the_most_reviewed(spark, sf001):
    reviews = Tables(spark, sf001).reviews
    learned, users = recommend.hold_out_last(reviews)
    listed, hits = recommend.suggest(learned, users)
    own, held = defaultdict(set), {r.user_id: r.held_out for r in users.collect()}
    for r in learned.collect():
        own[r.user_id].add(r.business_id)
    popular = sorted(Counter(b for some in own.values() for b in some).items(), key=lambda p: (-p[1], p[0]))
    lists = defaultdict(list)
    for r in listed.orderBy("user_id", "rank").collect():
        lists[r.user_id].append(r.business_id)
        assert r.rank == len(lists[r.user_id]) and r.hit == (r.business_id == held[r.user_id])
    assert set(lists) == set(held) == {r.user_id for r in reviews.select("user_id").distinct().collect() if r.user_id is not None}
    expected = 0
    for user, some in lists.items():
        assert len(set(some)) == min(10, len(popular) - len(own[user])) == len(some) and not own[user] & set(some)
        new = []
        for b, _ in popular:
            if b not in own[user]:
                new.append(b)
                if len(new) == 10:
                    break
        expected += held[user] in new
    found = {r.list: r for r in hits.collect()}
    assert found["most_reviewed"].hits == expected
    assert found["suggested"].hits >= expected / 2


def test_suggestions_follow_shared_taste(spark):
    """Two made-up circles of users with ten businesses each; everyone lacks a few of their circle's."""
    rows = [
        (f"{u}-{b}", f"{'xy'[u % 2]}{b}", f"u{u}", 5, f"2015-01-{(b * 7 + u) % 28 + 1:02d}") for u in range(60) for b in range(10) if (u // 2 + b) % 4
    ]
    listed, hits = recommend.suggest(*recommend.hold_out_last(spark.createDataFrame(rows, COLUMNS)), 3)
    assert all(r.business_id[0] == "xy"[int(r.user_id[1:]) % 2] for r in listed.collect())
    found = {r.list: r.hits for r in hits.collect()}
    assert found["suggested"] > found["most_reviewed"]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_adjusted_ratings_solve_the_equations(spark, folder, request):
    """At the least total, each offset equals its ratings' mean remaining error, shrunk by the penalty."""
    data_dir = request.getfixturevalue(folder)
    rows = {
        (r.review_id, r.business_id, r.user_id, r.stars)
        for r in Tables(spark, data_dir).reviews.select("review_id", "business_id", "user_id", "stars").collect()
        if r.stars in (1, 2, 3, 4, 5)
    }
    found = {r.business_id: r for r in relations.ratings_without_reviewer_bias_job(spark, data_dir).collect()}
    by_business, by_user = defaultdict(list), defaultdict(list)
    for _, b, u, s in rows:
        by_business[b].append((u, s))
        by_user[u].append((b, s))
    assert set(found) == set(by_business)
    mean = np.mean([s for *_, s in rows])
    users = {u: sum(s - found[b].adjusted_stars for b, s in some) / (len(some) + 5) for u, some in by_user.items()}
    for b, some in by_business.items():
        assert found[b].n_reviews == len(some) and found[b].avg_stars == pytest.approx(np.mean([s for _, s in some]))
        assert found[b].adjusted_stars - mean == pytest.approx(sum(s - mean - users[u] for u, s in some) / (len(some) + 5), abs=1e-8)


def test_no_reviews(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert recommend.suggest(*recommend.hold_out_last(none))[0].count() == 0
    assert recommend.ratings_without_reviewer_bias(none).count() == 0
