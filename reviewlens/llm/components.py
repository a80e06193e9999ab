"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it is connected with) of every id in columns ``a`` and ``b``.

    Links are rewired in turns until each leads from an id straight to the smallest
    one. In the first turn all larger neighbours of an id, in the second all smaller
    ones are linked to the smallest neighbour. The number of links never grows and
    the turns needed grow with the logarithm of the longest chain.
    """
    edges = saved(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = edges.unionByName(least.filter("a > least").select("a", F.col("least").alias("b")))
        edges = saved(edges.distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        rewired = edges.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = saved(rewired.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
