"""Classifier jobs: labelled points, class balance, splits, training, saving and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import tokens
from reviewlens.operators import classify as C
from reviewlens.operators import sampling as P
from reviewlens.operators.ngrams import polarity_texts
from reviewlens.plans.common import materialize, open_job
from reviewlens.plans.text_reports import REVIEW_LEXICON_FEATURES_SQL, review_features
from reviewlens.sources.libsvm import libsvm_as_columns, read_dense_points, read_libsvm, write_libsvm
from reviewlens.sources.reports import write_tsv_report
from reviewlens.sources.storage import output_root


_LABELLED_CTE = f"""
feat AS ({REVIEW_LEXICON_FEATURES_SQL}),
lp AS (SELECT review_id, CASE WHEN stars >= 4 THEN 1.0 ELSE 0.0 END AS label, pos, neg, total FROM feat WHERE stars IS NOT NULL)
"""


def _hash_sql(salt: str, key: str, seed: int = 42) -> str:
    """The seeded hash of ``functions.hashing`` in DuckDB: md5 prefix as an unsigned 32-bit number."""
    return f"CAST(('0x' || substr(md5('{salt}:{seed}:' || {key}), 1, 8)) AS BIGINT)"


LABELLED_POINTS_EXPORT_SQL = f"WITH {_LABELLED_CTE} SELECT * FROM lp"

CLASS_SHARES_SQL = f"WITH {_LABELLED_CTE} SELECT label, count(*) / (SELECT count(*) FROM lp) AS share FROM lp GROUP BY label"

LIBSVM_ROUND_TRIP_SQL = f"""
WITH {_LABELLED_CTE}
SELECT label, CAST(pos AS DOUBLE) AS f1, CAST(neg AS DOUBLE) AS f2, CAST(total AS DOUBLE) AS f3 FROM lp
"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH {_LABELLED_CTE}
SELECT review_id, CASE WHEN {_hash_sql('split', 'review_id')} < floor(0.3 * 4294967296) THEN 'test' ELSE 'train' END AS split
FROM lp
"""

BALANCE_CLASSES_SQL = f"""
WITH {_LABELLED_CTE},
ones AS (SELECT *, row_number() OVER (ORDER BY {_hash_sql('balance', 'review_id')}, review_id) AS rk FROM lp WHERE label = 1)
SELECT review_id, label, pos, neg, total FROM lp WHERE label = 0
UNION ALL
SELECT review_id, label, pos, neg, total FROM ones
WHERE rk <= least((SELECT count(*) FROM lp WHERE label = 0), (SELECT count(*) FROM lp WHERE label = 1))
"""


def labelled_points(spark: SparkSession, data_dir: str, threshold: int = 4) -> DataFrame:
    """``(review_id, label, pos, neg, total)`` for reviews with a rating."""
    features = review_features(spark, data_dir).where(F.col("stars").isNotNull())
    return P.binarize_label(features, threshold).select("review_id", "label", "pos", "neg", "total")


def class_shares_job(spark: SparkSession, data_dir: str, threshold: int = 4) -> DataFrame:
    """Share of reviews per binary label."""
    return P.class_shares(labelled_points(spark, data_dir, threshold))


def labelled_points_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binarised lexicon features; writes them as LIBSVM with features 1 to 3."""
    _, out = open_job(spark, data_dir, "labelled_points_export")
    result = materialize(labelled_points(spark, data_dir))
    write_libsvm(result, "label", C.FEATURES, out)
    return result


def libsvm_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes labelled points as LIBSVM and returns ``(label, f1, f2, f3)`` as read back."""
    _, out = open_job(spark, data_dir, "libsvm_round_trip")
    write_libsvm(labelled_points(spark, data_dir), "label", C.FEATURES, out)
    return libsvm_as_columns(read_libsvm(spark, out, len(C.FEATURES)), len(C.FEATURES))


def dense_points_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes star-labelled features as dense text, converts those files to LIBSVM and returns what they hold."""
    _, out = open_job(spark, data_dir, "dense_points_conversion")
    rated = review_features(spark, data_dir).where(F.col("stars").isNotNull())
    rated.select(F.concat_ws(" ", *[F.col(c).cast("string") for c in ("stars", *C.FEATURES)]).alias("value")).write.text(f"{out}/dense")
    read_dense_points(spark, f"{out}/dense").write.format("libsvm").save(f"{out}/libsvm")
    return libsvm_as_columns(read_libsvm(spark, f"{out}/libsvm", len(C.FEATURES)), len(C.FEATURES))


def balance_classes_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every label-0 review and an equal-sized seeded sample of label-1 reviews."""
    return P.balance_classes(materialize(labelled_points(spark, data_dir)), "review_id", seed)


def train_test_split_job(spark: SparkSession, data_dir: str, test: float = 0.3, seed: int = 42) -> DataFrame:
    """Seeded 70/30 split of the labelled points."""
    return P.train_test_split(labelled_points(spark, data_dir), "review_id", test, seed).select("review_id", "split")


def _split(df: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    marked = materialize(P.train_test_split(df, "review_id", 0.3, seed))
    return marked.where(F.col("split") == "train"), marked.where(F.col("split") == "test")


def _summary(spark: SparkSession, train: DataFrame, predictions: DataFrame, with_share: bool) -> DataFrame:
    majority = C.majority_label(train)
    ev = C.evaluation(predictions, majority)
    cols = [F.lit(train.count()).cast("long").alias("n_train"), F.col("n_test").cast("long"), "test_error"]
    if with_share:
        cols.append("test_share1")
    cols.append("majority_error")
    return ev.select(*cols)


def train_random_forest_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Random forest of the 1-5 rating; saves, reloads and scores the model and prints its trees."""
    _, out = open_job(spark, data_dir, "train_random_forest")
    rated = review_features(spark, data_dir).where(F.col("stars").between(1, 5))
    rows = rated.select("review_id", F.col("stars").cast("double").alias("label"), "pos", "neg", "total")
    train, test = _split(rows, seed)
    model = C.train_random_forest(train, seed=seed)
    C.save_model(model, f"{out}/model")
    reloaded = C.load_model(f"{out}/model")
    print(C.describe_trees(reloaded))
    spark.createDataFrame([(C.describe_trees(reloaded),)], "value string").write.text(f"{out}/trees")
    predictions = materialize(C.predict(reloaded, test, keep=("review_id",)))
    return _summary(spark, train, predictions, with_share=False)


def boosted_trees_run(spark: SparkSession, data_dir: str, out: str, seed: int = 42, max_iter: int = 300) -> tuple[str, DataFrame]:
    """Trains boosted trees on balanced labels; returns the saved model path and the metrics row."""
    balanced = P.balance_classes(materialize(labelled_points(spark, data_dir)), "review_id", seed)
    train, test = _split(balanced, seed)
    model = C.train_boosted_trees(train, max_iter=max_iter, seed=seed)
    path = C.save_model(model, f"{out}/model")
    predictions = materialize(C.predict(model, test, keep=("review_id",)))
    write_tsv_report(predictions, f"{out}/test_predictions", order_by=["review_id"])
    summary = materialize(_summary(spark, train, predictions, with_share=True))
    spark.createDataFrame([(data_dir,)], "value string").write.text(f"{out}/{_SOURCE_MARKER}")
    return path, summary


def train_boosted_trees_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Boosted trees on balanced binary labels: held-out error beside the class share."""
    _, out = open_job(spark, data_dir, "train_boosted_trees")
    return boosted_trees_run(spark, data_dir, out, seed)[1]


def train_linear_svm_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Linear SVM on the unbalanced binary labels; saves the model."""
    _, out = open_job(spark, data_dir, "train_linear_svm")
    train, test = _split(labelled_points(spark, data_dir), seed)
    model = C.train_linear_svm(train)
    C.save_model(model, f"{out}/model")
    predictions = materialize(C.predict(model, test, keep=("review_id",)))
    return _summary(spark, train, predictions, with_share=False)


def classify_reviews_by_words_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Tells good reviews from bad ones by their words alone: the held-out reviews with label and prediction.

    Saves the model, scores with the reloaded one and writes the error beside the class shares.
    """
    t, out = open_job(spark, data_dir, "classify_reviews_by_words")
    texts = polarity_texts(t.reviews).select(
        "review_id", (F.col("polarity") == "good").cast("double").alias("label"), tokens("text", "words").alias("words")
    )
    train, test = _split(texts, seed)
    C.save_model(C.train_word_classifier(train), f"{out}/model")
    predictions = materialize(C.predict(C.load_model(f"{out}/model"), test, keep=("review_id",)))
    write_tsv_report(_summary(spark, train, predictions, with_share=True), f"{out}/summary")
    return predictions


_SOURCE_MARKER = "source"


def find_saved_model(spark: SparkSession, data_dir: str) -> str | None:
    """The newest complete boosted-tree model trained on ``data_dir``, or None.

    A training run writes its source marker only after the model is saved, so a
    run with a marker holds a whole model.
    """
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{output_root(spark)}/train_boosted_trees/*/{_SOURCE_MARKER}/_SUCCESS")
    statuses = pattern.getFileSystem(conf).globStatus(pattern) or []
    runs = [str(st.getPath().getParent().getParent().toString()) for st in statuses]
    for run in sorted(runs, key=lambda r: r.rsplit("/", 1)[-1], reverse=True):
        marker = spark.read.text(f"{run}/{_SOURCE_MARKER}").first()
        if marker is not None and marker["value"] == data_dir:
            return f"{run}/model"
    return None


def score_with_saved_model(spark: SparkSession, model_path: str, points: DataFrame) -> DataFrame:
    """``(review_id, label, prediction)`` from a saved pipeline; nothing is refitted."""
    return C.predict(C.load_model(model_path), points, keep=("review_id",))


def score_with_saved_model_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Scores every labelled review with the boosted-tree model at ``model_path``.

    Without a path, the newest model that ``train_boosted_trees_job`` saved for ``data_dir``
    is loaded. Nothing is trained here: if there is no model, FileNotFoundError is raised.
    """
    path = model_path or find_saved_model(spark, data_dir)
    if path is None:
        raise FileNotFoundError(f"no boosted-tree model has been saved for {data_dir} below {output_root(spark)}")
    return score_with_saved_model(spark, path, labelled_points(spark, data_dir))
