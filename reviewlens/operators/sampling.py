"""Labels, class shares and seeded, repeatable sampling, splitting and folds.

A row's fate depends only on a seeded hash of its key (see
``functions.hashing``), never on partitioning or arrival order. Exact-size
selections need a global rank by hash; a single global ``row_number`` would run
in one task, so rows are bucketed by the hash's leading bits, ranked inside
their bucket, and offset by the sizes of the buckets before theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.hashing import HASH_RANGE, seeded_hash

BUCKET_BITS = 12


def binarize_label(df: DataFrame, threshold: int = 4, stars: str = "stars") -> DataFrame:
    """Adds ``label``: 1.0 for ratings at or above ``threshold``, else 0.0 (null stays null)."""
    return df.withColumn("label", (F.col(stars) >= threshold).cast("double"))


def class_shares(df: DataFrame, label: str = "label") -> DataFrame:
    """``(label, share)``: fraction of rows per label; the grouped table has one row per label."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    return counts.select(F.col(label).alias("label"), (F.col("_n") / F.sum("_n").over(Window.partitionBy())).alias("share"))


def hash_rank(df: DataFrame, key: str, seed: int, salt: str, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Adds ``_rank``: 1-based global rank by (seeded hash, key), computed without a global sort.

    The per-bucket counts table has at most ``2**bucket_bits`` rows, so it is
    broadcast to attach each bucket's offset.
    """
    shift = 32 - bucket_bits
    hashed = df.withColumn("_h", seeded_hash(key, seed, salt)).withColumn("_bucket", F.shiftright("_h", shift))
    sizes = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy("_h", key)
    return (
        hashed.join(F.broadcast(offsets), "_bucket")
        .withColumn("_rank", F.col("_offset") + F.row_number().over(within))
        .drop("_bucket", "_offset")
    )


def balance_classes(df: DataFrame, key: str = "review_id", seed: int = 42, label: str = "label") -> DataFrame:
    """Every label-0 row and ``min(n0, n1)`` seeded-random label-1 rows; other labels dropped."""
    counts = df.agg(
        F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1")
    ).first()
    keep = min(counts["n0"], counts["n1"])
    zeros = df.where(F.col(label) == 0)
    ones = hash_rank(df.where(F.col(label) == 1), key, seed, "balance").where(F.col("_rank") <= keep)
    return zeros.unionByName(ones.drop("_h", "_rank"))


def train_test_split(df: DataFrame, key: str | None = "review_id", test: float = 0.3, seed: int = 42) -> DataFrame:
    """Adds ``split``: ``test`` when the seeded hash falls below ``test * 2**32``, else ``train``.

    Without a key the split falls back to Spark's seeded ``rand``, which is
    repeatable only for the same partitioning of the input.
    """
    if key is None:
        return df.withColumn("split", F.when(F.rand(seed) < test, "test").otherwise("train"))
    cut = int(test * HASH_RANGE)
    return df.withColumn("split", F.when(seeded_hash(key, seed, "split") < F.lit(cut), "test").otherwise("train"))


def assign_folds(df: DataFrame, key: str = "business_id", k: int = 10, seed: int = 42) -> DataFrame:
    """Adds ``fold``: folds 1..k-1 get ``N div k`` seeded-random rows each, fold k the rest."""
    n = df.count()
    if n < k:
        raise ValueError(f"cannot make {k} folds from {n} rows")
    size = n // k
    ranked = hash_rank(df, key, seed, "fold")
    fold = F.least(F.lit(k), F.floor((F.col("_rank") - 1) / F.lit(size)).cast("int") + 1)
    return ranked.withColumn("fold", fold.cast("int")).drop("_h", "_rank")
