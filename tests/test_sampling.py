"""Seeded sampling, splitting and folds: exact sizes, repeatability, independence of partitioning."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import sampling as P


def _hash(salt, seed, key):
    return int(hashlib.md5(f"{salt}:{seed}:{key}".encode()).hexdigest()[:8], 16)


@pytest.fixture(scope="module")
def points(spark):
    rows = [(f"k{i:05d}", float(i % 3 == 0)) for i in range(3000)]
    return spark.createDataFrame(rows, "review_id string, label double")


def test_hash_rank_equals_global_rank(spark, points):
    ranked = {r.review_id: r._rank for r in P.hash_rank(points.repartition(7), "review_id", 42, "fold", bucket_bits=6).collect()}
    order = sorted(ranked, key=lambda k: (_hash("fold", 42, k), k))
    assert [ranked[k] for k in order] == list(range(1, len(order) + 1))


def test_balance_classes(spark, points):
    out = P.balance_classes(points, "review_id", 42)
    again = P.balance_classes(points.repartition(5), "review_id", 42)
    n0 = points.where("label = 0").count()
    n1 = points.where("label = 1").count()
    got = {r.review_id: r.label for r in out.collect()}
    assert sum(1 for v in got.values() if v == 0) == n0
    assert sum(1 for v in got.values() if v == 1) == min(n0, n1)
    assert got == {r.review_id: r.label for r in again.collect()}
    ones = sorted((k for k, v in got.items() if v == 1))
    want = sorted(sorted((k for k in (r.review_id for r in points.where("label = 1").collect())),
                         key=lambda k: (_hash("balance", 42, k), k))[:min(n0, n1)])
    assert ones == want


def test_balance_drops_other_labels_and_never_samples_class_zero(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", 1.0), ("c", 1.0), ("d", 1.0), ("e", None), ("f", 2.0)], "review_id string, label double")
    got = sorted((r.review_id, r.label) for r in P.balance_classes(df).collect())
    assert [g for g in got if g[1] == 0.0] == [("a", 0.0)]
    assert len(got) == 2


def test_split_share_and_stability(spark, points):
    a = {r.review_id: r.split for r in P.train_test_split(points, "review_id", 0.3, 42).collect()}
    b = {r.review_id: r.split for r in P.train_test_split(points.repartition(3), "review_id", 0.3, 42).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.3) <= 3 / math.sqrt(len(a))
    assert all((v == "test") == (_hash("split", 42, k) < int(0.3 * 2**32)) for k, v in a.items())


def test_folds_sizes_and_stability(spark, points):
    k = 10
    folds = {r.review_id: r.fold for r in P.assign_folds(points, "review_id", k, 42).collect()}
    again = {r.review_id: r.fold for r in P.assign_folds(points.repartition(9), "review_id", k, 42).collect()}
    assert folds == again
    n = len(folds)
    sizes = [sum(1 for f in folds.values() if f == i) for i in range(1, k + 1)]
    assert sizes[:-1] == [n // k] * (k - 1) and sizes[-1] == n - (k - 1) * (n // k)


def test_folds_reject_too_few_rows(spark):
    with pytest.raises(ValueError):
        P.assign_folds(spark.range(5).select(F.col("id").cast("string").alias("business_id")), "business_id", 10, 42)


def test_class_shares_sum_to_one(spark, points):
    shares = {r.label: r.share for r in P.class_shares(points).collect()}
    assert abs(sum(shares.values()) - 1) < 1e-12 and abs(shares[1.0] - 1000 / 3000) < 1e-12
