"""Approximate statistics stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

import brute
from reviewlens.operators import approx as A
from reviewlens.sources.tables import read_table

_STRIP = " \t\n\r\x0b\x0c"


def _clean(v):
    return None if v is None or (isinstance(v, float) and v != v) else v


def test_distinct_reviewers_within_five_percent(spark, sf001):
    exact = dict(duckdb.sql(
        f"SELECT trim(b.city, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS city, count(DISTINCT r.user_id) "
        f"FROM '{sf001}/reviews.parquet' r JOIN '{sf001}/businesses.parquet' b USING (business_id) "
        "WHERE b.city IS NOT NULL GROUP BY 1"
    ).fetchall())
    reviews = read_table(spark, sf001, "reviews")
    businesses = read_table(spark, sf001, "businesses")
    got = {r.city: r.users_estimate for r in A.approx_distinct_reviewers_by_city(reviews, businesses).collect()}
    doubled = {r.city: r.users_estimate for r in A.approx_distinct_reviewers_by_city(reviews.unionByName(reviews), businesses).collect()}
    assert set(got) == set(exact)
    for city, n in exact.items():
        assert got[city] >= 0 and abs(got[city] - n) <= 0.05 * n
    assert doubled == got


def test_length_quantiles_are_exact_ranks(spark, odd_dir):
    rows = brute.distinct_reviews(duckdb.sql(f"SELECT * FROM '{odd_dir}/reviews.parquet'").df().to_dict("records"))
    cities = {b: c for b, c in duckdb.sql(f"SELECT business_id, city FROM '{odd_dir}/businesses.parquet'").fetchall()}
    by_city: dict[str, list[int]] = {}
    for r in rows:
        city, text = cities.get(r["business_id"]), _clean(r["text"])
        if r["business_id"] not in cities or city is None or text is None or city.strip(_STRIP) == "":
            continue
        by_city.setdefault(city.strip(_STRIP), []).append(len(text))
    got = {r.city: (r.p50, r.p90) for r in A.review_length_quantiles_by_city(
        read_table(spark, odd_dir, "reviews"), read_table(spark, odd_dir, "businesses")).collect()}
    assert set(got) == set(by_city)
    for city, lengths in by_city.items():
        lengths.sort()
        n = len(lengths)
        assert got[city] == (lengths[math.ceil(0.5 * n) - 1], lengths[math.ceil(0.9 * n) - 1])


def _exact_bigrams(data_dir):
    counts = {"good": Counter(), "bad": Counter()}
    rows = brute.distinct_reviews(duckdb.sql(f"SELECT * FROM '{data_dir}/reviews.parquet'").df().to_dict("records"))
    for r in rows:
        side = brute.polarity(_clean(r["stars"]))
        if side and _clean(r["text"]) is not None:
            counts[side].update(brute.grams(brute.tokens(r["text"], "words"), 2))
    return counts


def test_approx_top_ngrams_bounds_with_evictions(spark, sf001):
    k, capacity = 200, 400
    exact = _exact_bigrams(sf001)
    reviews = read_table(spark, sf001, "reviews").repartition(4)
    got = A.approx_top_ngrams_by_polarity(reviews, k=k, capacity=capacity).collect()
    for side, counts in exact.items():
        n_total = sum(counts.values())
        err = n_total / (capacity + 1)
        rows = [r for r in got if r.polarity == side]
        assert len(rows) == min(k, len(counts))
        assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
        for r in rows:
            assert 0 <= counts[r.gram] - r.n <= err
        kth = sorted(counts.values(), reverse=True)[k - 1]
        returned = {r.gram for r in rows}
        assert all(g in returned for g, c in counts.items() if c > kth + 2 * err)


def test_approx_top_ngrams_default_bound(spark, odd_dir):
    exact = _exact_bigrams(odd_dir)
    got = A.approx_top_ngrams_by_polarity(read_table(spark, odd_dir, "reviews"), k=1000).collect()
    for side, counts in exact.items():
        e = 0.001 * sum(counts.values())
        for r in (r for r in got if r.polarity == side):
            assert abs(counts[r.gram] - r.n) <= e
