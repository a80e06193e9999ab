"""Splits documents into shards of limited size by extendible hashing.

A shard holds the documents whose hash starts with the same bits. It is split on one
more bit only if it is too large, so shards have prefixes of different lengths and
growing data splits a few shards without moving the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import saved

#: Bits of a hash, and how many of them one pass over the sizes can split on.
BITS, STEP = 60, 12


def without_last(number: Column, bits: Column) -> Column:
    """``number`` without its last ``bits`` bits."""
    return F.call_function("shiftright", number, bits.cast("int"))


def directory(sized: DataFrame, most_bytes: int) -> DataFrame:
    """The shards for rows with ``hash`` and ``bytes``: ``depth`` (bits used), ``prefix`` (their value), ``bytes``.

    Each pass sums sizes for twelve more bits, only where a shard is still too large.
    Rows with equal hashes cannot be parted: if they, or one row alone, exceed the limit,
    their shard does.
    """
    shards, rest, done = None, sized, 0
    while True:
        deepest = min(done + STEP, BITS)
        cells = rest.groupBy(without_last(F.col("hash"), F.lit(BITS - deepest)).alias("cell"))
        cells = saved(cells.agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n")))
        each = cells.withColumn("depth", F.explode(F.sequence(F.lit(done), F.lit(deepest))))
        each = each.withColumn("prefix", without_last(F.col("cell"), deepest - F.col("depth")))
        buckets = each.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
        fits = (F.col("bytes") <= most_bytes) | (F.col("n") == 1) | (F.col("depth") == BITS)
        buckets = saved(buckets.withColumn("fits", fits))
        # A bucket exists if the one that it is half of had to be split.
        split = buckets.filter("not fits").select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("half_of"))
        halves = buckets.withColumn("half_of", without_last(F.col("prefix"), F.lit(1))).join(split, ["depth", "half_of"], "left_semi")
        found = buckets.filter(F.col("depth") == 0).unionByName(halves.drop("half_of")).filter("fits").select("depth", "prefix", "bytes")
        shards = found if shards is None else shards.unionByName(found)
        large = buckets.filter((F.col("depth") == deepest) & ~F.col("fits")).select(F.col("prefix").alias("large"))
        if large.isEmpty():
            return saved(shards)
        rest = rest.withColumn("large", without_last(F.col("hash"), F.lit(BITS - deepest)))
        rest = rest.join(large, "large", "left_semi").drop("large")
        done = deepest


def with_shards(docs: DataFrame, most_bytes: int) -> DataFrame:
    """``doc_id``, ``bytes`` (of the text in UTF-8, 0 for null) and ``shard`` (its bits, "" if one shard holds all)."""
    sized = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"),
        F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << BITS) - 1)).alias("hash"),
    )
    sized = saved(sized)
    shards = directory(sized, most_bytes)
    depths = [r.depth for r in shards.select("depth").distinct().collect()] or [0]
    tried = sized.withColumn("depth", F.explode(F.array(*[F.lit(d) for d in sorted(depths)])))
    tried = tried.withColumn("prefix", without_last(F.col("hash"), BITS - F.col("depth")))
    bits = F.when(F.col("depth") == 0, "").otherwise(F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0")))
    return tried.join(shards.select("depth", "prefix"), ["depth", "prefix"]).select("doc_id", "bytes", bits.alias("shard"))


def write_shards(docs: DataFrame, most_bytes: int, path: str) -> None:
    """Write ``docs``, whose ids are unique, as one Parquet folder ``shard=<bits>`` for each shard below ``path``."""
    placed = docs.join(with_shards(docs, most_bytes).select("doc_id", F.concat(F.lit("b"), "shard").alias("shard")), "doc_id")
    placed.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, most_bytes: int = 32 << 20) -> DataFrame:
    """The shard of every document, with shards of up to 32 MiB of text."""
    return with_shards(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), most_bytes)
