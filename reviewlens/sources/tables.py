"""Entity tables of the review site and how to read them.

The Parquet tables are read with a declared schema, so a column is fetched only
when a job uses it (column pruning reaches the scan) and filters are pushed into
the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VOTES = T.StructType(
    [
        T.StructField("funny", T.IntegerType()),
        T.StructField("useful", T.IntegerType()),
        T.StructField("cool", T.IntegerType()),
    ]
)

BUSINESSES = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("full_address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("open", T.BooleanType()),
        T.StructField("type", T.StringType()),
    ]
)

REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("stars", T.IntegerType()),
        T.StructField("date", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("votes", VOTES),
        T.StructField("type", T.StringType()),
    ]
)

REVIEWERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("yelping_since", T.StringType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("average_stars", T.DoubleType()),
        T.StructField("elite", T.ArrayType(T.IntegerType())),
        T.StructField("fans", T.IntegerType()),
        T.StructField("votes", VOTES),
        T.StructField("type", T.StringType()),
    ]
)

TIPS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("likes", T.IntegerType()),
        T.StructField("type", T.StringType()),
    ]
)

SENTIMENT_WORDS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("polarity", T.StringType()),
    ]
)

RAW_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "businesses": BUSINESSES,
    "reviews": REVIEWS,
    "reviewers": REVIEWERS,
    "tips": TIPS,
    "sentiment_words": SENTIMENT_WORDS,
    "raw_lines": RAW_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one entity table from ``data_dir/<name>.parquet`` with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


ENTITY_TABLES = {"business": "businesses", "review": "reviews", "user": "reviewers", "tip": "tips"}


def read_entity(spark: SparkSession, path: str, entity: str, fmt: str = "json") -> DataFrame:
    """Read one entity (``business``, ``review``, ``user`` or ``tip``) from JSON lines or Parquet.

    JSON lines are read with the entity's declared schema in ``FAILFAST`` mode,
    so a malformed line fails the job instead of becoming an empty row.
    """
    schema = SCHEMAS[ENTITY_TABLES[entity]]
    if fmt == "json":
        return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    raise ValueError("format must be 'json' or 'parquet'")


class Tables:
    """Lazy accessor for the entity tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
