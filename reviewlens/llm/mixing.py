"""Mixes sources of very different sizes to even weights.

A source's weight is its share of all tokens raised to an exponent between 0 (all
sources alike) and 1 (as they are), then normalised. The exponent is bisected until
the weights are as even as asked for, while no source is repeated more than allowed.
The weights are met exactly to within one document: each source is read as often as its
budget of tokens lasts, every time in another keyed random order of its blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.common import saved, words

#: Halvings of the exponent's range, and how many are decided in one pass over the sources.
HALVINGS, AT_ONCE = 20, 4


def _weight(exponent: Column) -> Column:
    return F.pow(F.col("share"), exponent)


def exponent_for(sources: DataFrame, entropy: float | None, most_repeats: float) -> float:
    """The largest exponent whose weights have at least ``entropy``, or the least that keeps to ``most_repeats``.

    ``sources`` has each source's ``share`` of all tokens. ``entropy`` is a fraction of
    that of equal weights; None asks for equal weights. Repeats count against the
    source that is repeated least, which is read once.
    """
    low, high = 0.0, 1.0
    for _ in range(HALVINGS // AT_ONCE):
        steps = 1 << AT_ONCE
        tried = F.explode(F.array(*[F.lit(low + (high - low) * i / steps) for i in range(1, steps)])).alias("exponent")
        weighed = sources.select("share", tried).withColumn("w", _weight(F.col("exponent")))
        results = weighed.groupBy("exponent").agg(
            (F.log(F.sum("w")) - F.sum(F.col("w") * F.log("w")) / F.sum("w")).alias("entropy"),
            (F.max(F.col("w") / F.col("share")) / F.min(F.col("w") / F.col("share"))).alias("repeats"),
            F.count("*").alias("n"),
        )
        # Evenness falls and repeats fall as the exponent rises: it must be high enough for the limit, then even enough.
        for r in sorted(results.collect(), key=lambda r: r.exponent):
            too_many = r.repeats > most_repeats
            uneven = entropy is not None and r.n > 1 and r.entropy < entropy * math.log(r.n)
            if too_many or (entropy is not None and not uneven):
                low = r.exponent
            else:
                high = r.exponent
                break
    return high


def mixed(
    docs: DataFrame, entropy: float | None = 0.97, most_repeats: float = 2.0, blocks: int = 1024, seed: int = 0
) -> DataFrame:
    """The rows of ``docs`` as often as the weights of their ``source`` ask for, with ``epoch`` and ``block``.

    Tokens are counted as words of ``text``. The budget is the smallest that holds every
    document once, so nothing is lost: the largest source appears once, the others up to
    ``most_repeats`` times. ``block`` is a block's place in its epoch, which differs from epoch
    to epoch. The last, unfinished epoch of a source takes whole blocks in their order and cuts only the
    block in which the budget ends; exact repeats of the last document there come with it. Null is a
    source of its own. Documents without words come once. To train in mixed order, sort by ``epoch``
    and ``block``.
    """
    sized = docs.select(
        F.struct(*docs.columns).alias("doc"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.col("source").isNull().alias("unnamed"),
        F.array_size(words(F.col("text"))).cast("long").alias("tokens"),
        F.xxhash64(F.lit(seed), *[F.col(c) for c in ("doc_id", "text") if c in docs.columns]).alias("place"),
    ).withColumn("block", F.pmod("place", F.lit(blocks)).cast("int"))
    key = ["source", "unnamed"]
    budget = saved(sized.groupBy(*key, "block").agg(F.sum("tokens").alias("tokens")))
    sources = budget.groupBy(*key).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0")
    total = sources.agg(F.sum("tokens")).first()[0] or 1
    sources = saved(sources.withColumn("share", F.col("tokens") / F.lit(total)).coalesce(1))
    exponent = exponent_for(sources, entropy, most_repeats)
    least = sources.agg(F.min(_weight(F.lit(exponent)) / F.col("share"))).first()[0] or 1.0
    epochs = sources.select(*key, (_weight(F.lit(exponent)) / F.col("share") / least).alias("epochs"), F.col("tokens").alias("all"))

    # The blocks of every epoch in its own order, and how many tokens of the budget are left at each.
    each = F.explode(F.sequence(F.lit(1), F.greatest(F.ceil(F.col("epochs") - 1e-9), F.lit(1)).cast("int"))).alias("epoch")
    plan = budget.join(epochs, key).select(*key, "block", F.col("tokens").alias("of_block"), "epochs", "all", each)
    order = Window.partitionBy(*key, "epoch").orderBy(F.xxhash64(F.lit(seed), "epoch", "block"), "block")
    before = F.coalesce(F.sum("of_block").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    full = F.col("epoch") <= F.col("epochs") + 1e-9
    left = F.when(~full, (F.col("epochs") - F.col("epoch") + 1) * F.col("all") - before)
    plan = plan.select(*key, "block", "epoch", "of_block", F.row_number().over(order).alias("turn"), left.alias("left"))
    plan = saved(plan.filter("left is null or left > 0"))

    # Where the budget ends within a block: only places and sizes are sorted, no texts.
    cut = plan.filter("left < of_block").select(*key, "block", "epoch", "left")
    sizes = sized.filter("tokens > 0").select(*key, "block", "place", "tokens").join(cut, [*key, "block"])
    sizes = sizes.groupBy(*key, "block", "epoch", "left", "place").agg(F.sum("tokens").alias("tokens"))
    ahead = Window.partitionBy(*key, "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("tokens").over(ahead), F.lit(0))).filter("before < left")
    ends = sizes.groupBy(*key, "block", "epoch").agg(F.max("place").alias("until"))
    plan = saved(plan.join(ends, [*key, "block", "epoch"], "left").drop("of_block", "left"))

    placed = sized.join(plan, [*key, "block"], "left")
    taken = F.when(F.col("tokens") == 0, F.coalesce("epoch", F.lit(1)) == 1).otherwise(F.col("until").isNull() | (F.col("place") <= F.col("until")))
    own = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("epoch", "block")]
    return placed.filter(taken).select(*own, F.coalesce("epoch", F.lit(1)).alias("epoch"), F.coalesce("turn", F.lit(1)).alias("block"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, smaller sources repeated up to twice for more even weights."""
    return mixed(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "source", "epoch", "block")
