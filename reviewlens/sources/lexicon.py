"""The sentiment lexicon as the scoring jobs use it: distinct ``(word, polarity)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F, as removed around a word.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def strip_word(c: Column | str) -> Column:
    """Remove leading and trailing whitespace; nothing else changes."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, _EDGE_SPACE, "")


def load_lexicon(sentiment_words: DataFrame) -> DataFrame:
    """Distinct ``(word, polarity)`` pairs with stripped words; empty words dropped.

    Case and characters such as ``+`` are kept, so some entries can never match a
    token; a word on both lists gives two rows.
    """
    return (
        sentiment_words.select(strip_word("word").alias("word"), F.col("polarity"))
        .where((F.col("word") != "") & F.col("word").isNotNull() & F.col("polarity").isNotNull())
        .distinct()
    )


def read_lexicon_files(spark: SparkSession, positive_path: str, negative_path: str) -> DataFrame:
    """Lexicon from two word-per-line files, one per polarity."""

    def one(path: str, polarity: str) -> DataFrame:
        return spark.read.text(path).select(F.col("value").alias("word"), F.lit(polarity).alias("polarity"))

    return load_lexicon(one(positive_path, "positive").unionByName(one(negative_path, "negative")))
