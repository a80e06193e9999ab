"""LIBSVM export and import of labelled lexicon features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def to_labelled_points(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """``(label double, features vector)`` rows, features in the given order."""
    cast = df.select(F.col(label).cast("double").alias("label"), *[F.col(c).cast("double").alias(c) for c in features])
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(cast).select("label", "features")


def write_libsvm(df: DataFrame, label: str, features: Sequence[str], path: str) -> str:
    """Write LIBSVM text: the label, then features numbered 1 to ``len(features)``.

    Zero features may be left out of a line, as the format allows.
    """
    to_labelled_points(df, label, features).write.mode("errorifexists").format("libsvm").save(path)
    return path


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Read LIBSVM files declaring the feature count, so omitted zeros read as 0.0."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)


def libsvm_as_columns(points: DataFrame, num_features: int, prefix: str = "f") -> DataFrame:
    """``(label, f1 .. fn)`` doubles from a LIBSVM frame."""
    arr = vector_to_array("features")
    return points.select("label", *[arr[i].alias(f"{prefix}{i + 1}") for i in range(num_features)])


def read_dense_points(spark: SparkSession, path: str, sep: str = r"\s+") -> DataFrame:
    """Read rows of a label followed by its feature values into ``(label, features)``."""
    values = F.split(F.btrim(F.col("value")), sep)
    numbers = F.transform(values, lambda v: v.cast("double"))
    rows = spark.read.text(path).where(F.btrim(F.col("value")) != "").select(numbers.alias("_v"))
    return rows.select(
        F.get("_v", 0).alias("label"), array_to_vector(F.slice("_v", 2, F.size("_v") - 1)).alias("features")
    )
