"""From raw documents to token ids for training.

Each stage reads what the one before has written. In order: drop documents of low
quality, keep one of each group of near copies, replace personal data, even out the
sources, and encode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import bpe, mixing, near_duplicates, private_data, quality
from reviewlens.llm.common import saved


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality rules keep."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def replace_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets."""
    return private_data.replace_private(docs, private_data.DEFAULT_KEY)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice."""
    return mixing.mixed(docs).select(docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's id, source and token ids (packed as 32-bit little-endian integers)."""
    encoded = bpe.encode(docs.select("doc_id", "source", "text"), bpe.default_tokenizer())
    return encoded.select("doc_id", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality", drop_low_quality),
    ("near copies", drop_near_copies),
    ("private data", replace_private_data),
    ("mixing", mix_sources),
    ("encoding", encode_text),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir))
    return docs
