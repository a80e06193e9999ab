"""Star classifiers on lexicon features, with saving, reloading and evaluation.

Models are ``pyspark.ml`` pipelines (feature assembly plus estimator), so a
saved model scores a new table with one ``transform``. The three features are
small counts, so many reviews share a feature vector: for boosted trees and the
linear SVM, training rows are first folded to distinct ``(label, features)`` with
a weight, which gives the same weighted loss as the repeated rows and shrinks
every pass of the iterative fits. A random forest draws its rows at random for
each tree, so it is trained on the reviews themselves. The training data is
persisted because the estimators pass over it many times; boosted trees also
checkpoint their internal state into the session's checkpoint folder, so a lost
executor costs a recomputation from the last checkpoint, not the whole fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("pos", "neg", "total")


def _pipeline(estimator, features: Sequence[str] = FEATURES) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[assembler, estimator])


WEIGHT = "weight"


def training_rows(train: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """``label`` and features of each row as doubles."""
    return train.select(*[F.col(c).cast("double").alias(c) for c in ("label", *features)])


def fold_training_rows(train: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Distinct ``(label, features)`` rows with ``weight``, the number of rows folded into each."""
    return training_rows(train, features).groupBy("label", *features).agg(F.count(F.lit(1)).cast("double").alias(WEIGHT))


def _fit(estimator, rows: DataFrame, features: Sequence[str]) -> PipelineModel:
    """Fits on ``rows``, kept for the many passes and spread over all of the cluster's cores."""
    data = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _pipeline(estimator, features).fit(data)
    finally:
        data.unpersist()


def train_random_forest(
    train: DataFrame, num_trees: int = 3, max_depth: int = 4, max_bins: int = 32, seed: int = 42, features: Sequence[str] = FEATURES
) -> PipelineModel:
    """Random forest predicting the rating: Gini impurity, automatic feature subsets."""
    rf = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, impurity="gini",
        featureSubsetStrategy="auto", seed=seed, labelCol="label", featuresCol="features",
    )
    return _fit(rf, training_rows(train, features), features)


def train_boosted_trees(
    train: DataFrame, max_iter: int = 300, step_size: float = 0.05, max_depth: int = 5, max_bins: int = 32,
    seed: int = 42, features: Sequence[str] = FEATURES,
) -> PipelineModel:
    """Gradient-boosted trees for a binary label."""
    gbt = GBTClassifier(
        maxIter=max_iter, stepSize=step_size, maxDepth=max_depth, maxBins=max_bins, seed=seed,
        checkpointInterval=10, labelCol="label", featuresCol="features", weightCol=WEIGHT,
    )
    return _fit(gbt, fold_training_rows(train, features), features)


def train_linear_svm(
    train: DataFrame, max_iter: int = 100, reg_param: float = 0.01, features: Sequence[str] = FEATURES
) -> PipelineModel:
    """Linear SVM without intercept on unscaled features."""
    svm = LinearSVC(
        maxIter=max_iter, regParam=reg_param, fitIntercept=False, standardization=False,
        labelCol="label", featuresCol="features", weightCol=WEIGHT,
    )
    return _fit(svm, fold_training_rows(train, features), features)


def train_word_classifier(train: DataFrame, n_features: int = 1 << 18, max_iter: int = 50, reg_param: float = 0.01) -> PipelineModel:
    """Logistic regression for a binary ``label`` on the weighted frequencies of the ``words`` of each row."""
    words = HashingTF(inputCol="words", outputCol="counts", numFeatures=n_features)
    weighted = IDF(inputCol="counts", outputCol="features")
    regression = LogisticRegression(maxIter=max_iter, regParam=reg_param, labelCol="label", featuresCol="features")
    data = train.select("label", "words").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=[words, weighted, regression]).fit(data)
    finally:
        data.unpersist()


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``(*keep, label, prediction)`` for each row."""
    return model.transform(df).select(*keep, F.col("label").cast("double").alias("label"), F.col("prediction").cast("double"))


def classification_error(predictions: DataFrame) -> DataFrame:
    """One row: ``error``, the share of rows whose prediction differs from the label."""
    return predictions.agg(F.avg((F.col("label") != F.col("prediction")).cast("double")).alias("error"))


def majority_label(train: DataFrame) -> float:
    """Most common training label (ties to the smaller label)."""
    row = train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col("label").asc()).first()
    return float(row["label"]) if row is not None else 0.0


def evaluation(predictions: DataFrame, majority: float) -> DataFrame:
    """One row: ``n_test``, ``test_error``, ``test_share1`` and ``majority_error``."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("label") != F.col("prediction")).cast("double")).alias("test_error"),
        F.avg((F.col("label") == 1.0).cast("double")).alias("test_share1"),
        F.avg((F.col("label") != F.lit(majority)).cast("double")).alias("majority_error"),
    )


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline (never over an existing path)."""
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline."""
    return PipelineModel.load(path)


def describe_trees(model: PipelineModel) -> str:
    """Text dump of a tree-based model's trees."""
    return model.stages[-1].toDebugString
