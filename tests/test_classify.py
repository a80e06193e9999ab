"""Classifiers beat the majority class, survive a save and reload, and meet their quality bars."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import classify as C


@pytest.fixture(scope="module")
def separable(spark):
    rng = random.Random(5)
    rows = []
    for i in range(1500):
        pos, neg = rng.randint(0, 9), rng.randint(0, 9)
        total = pos + neg + rng.randint(0, 20)
        label = 1.0 if pos > neg else 0.0
        rows.append((f"r{i}", label, pos, neg, total, "test" if i % 4 == 0 else "train"))
    return spark.createDataFrame(rows, "review_id string, label double, pos int, neg int, total int, split string")


@pytest.mark.parametrize("trainer", ["forest", "boosted", "svm"])
def test_models_beat_majority_and_reload(spark, separable, scratch_dir, trainer):
    train, test = separable.where("split = 'train'"), separable.where("split = 'test'")
    fit = {
        "forest": lambda d: C.train_random_forest(d),
        "boosted": lambda d: C.train_boosted_trees(d, max_iter=20),
        "svm": lambda d: C.train_linear_svm(d, max_iter=50),
    }[trainer]
    model = fit(train)
    before = C.predict(model, test, keep=("review_id",))
    row = C.evaluation(before, C.majority_label(train)).first()
    assert row.test_error < row.majority_error
    path = C.save_model(model, f"{scratch_dir}/{trainer}")
    after = C.predict(C.load_model(path), test, keep=("review_id",))
    assert sorted(before.collect()) == sorted(after.collect())


def test_folded_rows_keep_weights(spark, separable):
    folded = C.fold_training_rows(separable)
    assert folded.agg(F.sum("weight")).first()[0] == separable.count()
    assert folded.count() == separable.select("label", "pos", "neg", "total").distinct().count()


def test_each_tree_sees_both_of_two_common_vectors(spark):
    rows = spark.range(2000).selectExpr("cast(id % 2 as double) as label", "id % 2 as pos", "id % 2 as neg", "id % 2 as total")
    model = C.train_random_forest(rows, num_trees=30)
    assert {tree.numNodes for tree in model.stages[-1].trees} == {3}


def test_classification_error_on_fixed_predictions(spark):
    preds = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0), (1.0, 1.0), (0.0, 0.0)], "label double, prediction double")
    assert C.classification_error(preds).first()[0] == 0.25


def test_random_forest_job_quality(spark, sf001):
    from reviewlens.plans.model_jobs import train_random_forest_job

    row = train_random_forest_job(spark, sf001).first()
    assert row.n_train > 0 and row.n_test > 0
    assert row.test_error <= row.majority_error + 0.01


def test_linear_svm_job_quality(spark, sf001):
    from reviewlens.plans.model_jobs import train_linear_svm_job

    row = train_linear_svm_job(spark, sf001).first()
    assert row.test_error <= row.majority_error + 0.01


def test_boosted_trees_job_and_saved_model_scoring(spark, sf001):
    from reviewlens.plans.model_jobs import labelled_points, score_with_saved_model_job, train_boosted_trees_job
    from reviewlens.operators.sampling import balance_classes, train_test_split

    row = train_boosted_trees_job(spark, sf001).first()
    assert row.test_error <= row.majority_error - 0.05
    scored = score_with_saved_model_job(spark, sf001)
    assert scored.count() == labelled_points(spark, sf001).count()
    test_ids = train_test_split(balance_classes(labelled_points(spark, sf001)), "review_id", 0.3, 42).where("split = 'test'")
    err = scored.join(test_ids.select("review_id"), "review_id", "left_semi").agg(
        F.avg((F.col("label") != F.col("prediction")).cast("double"))
    ).first()[0]
    assert abs(err - row.test_error) < 1e-12
