"""Approximate statistics with stated error bounds.

* Distinct reviewers per city: a HyperLogLog sketch per business, merged per
  city. The sketches are built before the join with the business table, so the
  join moves one small sketch per business instead of every review.
* Length quantiles per city: lengths are folded to ``(city, length, count)``,
  whose size per city is bounded by the number of distinct lengths, and the
  quantiles are read off a cumulative count. The result is exact, which meets
  any rank-error bound.
* Frequent n-grams: a mergeable Misra-Gries summary of ``capacity`` counters
  per partition, built in one pass over the grams, then merged by a grouped
  sum. Each reported count is a lower bound within ``N / (capacity + 1)`` of
  the true count, where ``N`` is the polarity's number of grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import char_length, ngrams, strip_ascii, tokens
from reviewlens.operators.ngrams import polarity_texts, top_k_per_polarity
from reviewlens.operators.reviews import distinct_reviews
from reviewlens.sources.storage import ensure_checkpoint_dir

HLL_LG_CONFIG_K = 14


def approx_distinct_reviewers_by_city(reviews: DataFrame, businesses: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """``(city, users_estimate)``: HyperLogLog estimate of distinct reviewers per stripped city.

    ``lg_config_k = 14`` gives a relative standard error of about 0.8%, and
    small cities are counted exactly by the sketch's list mode.
    """
    per_business = reviews.select("business_id", "user_id").groupBy("business_id").agg(
        F.hll_sketch_agg("user_id", lg_config_k).alias("sketch")
    )
    cities = businesses.select("business_id", strip_ascii("city").alias("city")).where(F.col("city").isNotNull())
    merged = per_business.join(cities, "business_id", "inner").groupBy("city").agg(
        F.hll_union_agg("sketch", True).alias("sketch")
    )
    return merged.select("city", F.hll_sketch_estimate("sketch").cast("double").alias("users_estimate"))


def review_length_quantiles_by_city(reviews: DataFrame, businesses: DataFrame, quantiles=(0.5, 0.9)) -> DataFrame:
    """``(city, p50, p90)``: the lengths at ranks ``ceil(q N)`` of each city's review lengths."""
    lengths = distinct_reviews(reviews, ["business_id", char_length("text").alias("len")]).where(F.col("len").isNotNull())
    per_business = lengths.groupBy("business_id", "len").agg(F.count(F.lit(1)).alias("cnt"))
    cities = businesses.select("business_id", strip_ascii("city").alias("city")).where(
        F.col("city").isNotNull() & (F.col("city") != "")
    )
    per_city = per_business.join(cities, "business_id", "inner").groupBy("city", "len").agg(F.sum("cnt").alias("cnt"))
    ordered = Window.partitionBy("city").orderBy("len").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = Window.partitionBy("city")
    cum = per_city.withColumn("cum", F.sum("cnt").over(ordered)).withColumn("n", F.sum("cnt").over(totals))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    aggs = [F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * F.lit(q)), F.col("len"))).cast("double").alias(name)
            for q, name in zip(quantiles, names)]
    return cum.groupBy("city").agg(*aggs)


SUMMARY_SCHEMA = "polarity string, gram string, n bigint, delta bigint"


def _truncate(counts: pd.Series, capacity: int) -> tuple[pd.Series, int]:
    """Keep the ``capacity`` largest counters, each reduced by the next largest count.

    The cut is found by selection rather than a full sort. Which of several
    counters tied at the cut survive does not affect the error bound.
    """
    values = counts.to_numpy()
    pivot = len(values) - capacity - 1
    order = np.argpartition(values, pivot)
    cut = int(values[order[pivot]])
    keep = order[pivot + 1:]
    return pd.Series(values[keep] - cut, index=counts.index.to_numpy()[keep]), cut


def _misra_gries(capacity: int):
    """Per-partition mergeable frequent-items summary over ``(polarity, gram)`` batches."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, pd.Series] = {}
        deltas: dict[str, int] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for side, grams in pdf.groupby("polarity")["gram"]:
                batch = grams.value_counts()
                current = counts.get(side)
                merged = batch if current is None else current.add(batch, fill_value=0)
                if len(merged) > capacity:
                    merged, cut = _truncate(merged, capacity)
                    deltas[side] = deltas.get(side, 0) + cut
                counts[side] = merged.astype("int64")
        for side, series in counts.items():
            yield pd.DataFrame({
                "polarity": side, "gram": series.index.astype(str), "n": series.to_numpy(dtype="int64"),
                "delta": deltas.get(side, 0),
            })

    return run


def approx_top_ngrams_by_polarity(
    reviews: DataFrame, k: int = 1000, length: int = 2, mode: str = "words", capacity: int = 4000
) -> DataFrame:
    """``(polarity, gram, n, rank)``: approximate top-``k`` grams per polarity in one pass.

    ``capacity`` counters per partition bound each count's error by
    ``N / (capacity + 1)``; the default keeps it under 0.001 N. The gram stream
    is produced by JVM expressions; only the counting runs in Python, on
    Arrow batches, one summary per partition.
    """
    if capacity < k:
        raise ValueError("capacity must be at least k")
    texts = polarity_texts(reviews)
    tok = texts.select("polarity", tokens("text", mode).alias("_t"))
    grams = tok.select("polarity", F.explode_outer(ngrams("_t", length)).alias("gram")).where(F.col("gram").isNotNull())
    summaries = grams.mapInPandas(_misra_gries(capacity), SUMMARY_SCHEMA)
    merged = summaries.groupBy("polarity", "gram").agg(F.sum("n").alias("n"))
    # At most 2 * capacity rows per partition; saved once so that both polarity
    # branches of the top-k read it instead of re-running the summaries.
    ensure_checkpoint_dir(reviews.sparkSession)
    return top_k_per_polarity(merged.checkpoint(eager=True), k)
