"""Finds documents whose sets of 5-word shingles overlap by a Jaccard similarity of 0.8 or more.

Equal sets are one class. If every set is put in one order, two similar sets share
one of their first elements, their prefix. Classes with the same prefix and size
form a group, and only groups whose prefixes meet are compared.

What is asked for are the connected documents, not all pairs, so large clusters need
few comparisons. First each class is compared with one other for each element of its
prefix. Then only pairs that are not connected yet are left to compare, and in a
cluster of near copies there are hardly any.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.common import saved
from reviewlens.llm.components import components

WORDS = 5
#: Two documents are linked when the intersection is at least this many hundredths of the union.
PERCENT = 80
#: Bits of a shingle's hash by which shingles are counted to find the common ones.
BUCKET_BITS = 20
#: How many elements ahead of one are kept beside it, to tell whether two sets already share an earlier one.
AHEAD = 4
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


class WordHashes(dict):
    """Hashes by word; remembers short words only, and forgets all when it holds 300,000."""

    def __missing__(self, word: bytes) -> int:
        h = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 32:
            if len(self) >= 300_000:
                self.clear()
            self[word] = h
        return h


def shingle_set(text: str | None, known: WordHashes) -> np.ndarray:
    """The sorted 64-bit hashes of the text's distinct shingles; a shorter text is one shingle, an empty one none."""
    each = (text or "").encode().lower().split()  # of bytes, both deal with ASCII only
    if not each:
        return np.empty(0, np.uint64)
    h = np.array([known[w] for w in each], np.uint64)
    n = min(WORDS, h.size)
    mixed = sum(h[i : h.size - n + 1 + i] * MIXERS[i] for i in range(n))
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def commonness(texts: DataFrame) -> np.ndarray:
    """A level from 0 for each bucket of hashes, higher for shingles that many documents share.

    Buckets are counted over all texts before any is called common, so the levels don't
    depend on how the texts are spread over tasks. Counts and levels have a fixed size. The levels
    only serve to put common shingles at the end of the common order, and any order gives right results.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, total = WordHashes(), np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, (shingle_set(text, known) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), 1)
        found = np.flatnonzero(total)
        for some in np.array_split(found, 1 + found.size // 100_000):
            yield pd.DataFrame({"bucket": some, "n": total[some]})

    counts = saved(texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")))
    mean = (counts.agg(F.sum("n")).first()[0] or 0) / (1 << BUCKET_BITS)
    found = counts.filter(F.col("n") > 2 * mean + 8).toArrow()
    levels = np.zeros(1 << BUCKET_BITS, np.uint8)
    levels[found["bucket"].to_numpy()] = 4 * np.log2(found["n"].to_numpy())
    return levels


def parity_marks(s: np.ndarray) -> bytes:
    """A bit for each value of the elements' low bits: whether an odd number of them has it.

    There are about as many bits as elements. Each bit in which two sets differ stands for at
    least one element that only one of them has.
    """
    n_bits = max(64, 1 << int(s.size - 1).bit_length()) if s.size else 64
    counts = np.bincount((s & np.uint64(n_bits - 1)).astype(np.int64), minlength=n_bits)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def differing_marks(x: bytes, y: bytes) -> int:
    """In how many bits two sets' marks differ, the longer marks folded to the shorter ones' length."""
    a, b = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    return int(np.bitwise_count(a ^ np.bitwise_xor.reduce(b.reshape(-1, a.size))).sum())


def may_be_similar(x: bytes, y: bytes, x_size: int, y_size: int) -> bool:
    """False only if the marks prove that the sets have too many elements that the other lacks."""
    return (100 + PERCENT) * differing_marks(x, y) <= (100 - PERCENT) * (x_size + y_size)


def are_similar(x: bytes, y: bytes, x_size: int, y_size: int) -> bool:
    """Whether two sets of 64-bit elements overlap enough."""
    both = np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True).size
    return 100 * both >= PERCENT * (x_size + y_size - both)


def with_prefixes(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """``doc_id`` with ``n`` (set size), ``digest``, ``prefix`` (first elements) and ``marks`` of each text's set."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    @F.pandas_udf("n int, digest binary, prefix array<long>, marks binary")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            rows = []
            for text in batch:
                s = shingle_set(text, known)
                order = np.argsort(shared.value[(s >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)], kind="stable")
                length = s.size - -(-PERCENT * s.size // 100) + 1 if s.size else 0
                prefix = s[order[:length]].view(np.int64)
                rows.append((s.size, xxhash.xxh3_128_digest(s.tobytes()), prefix, parity_marks(s)))
            yield pd.DataFrame(rows, columns=["n", "digest", "prefix", "marks"])

    return docs.select("doc_id", describe("text").alias("s")).select("doc_id", "s.*")


def passing(pairs: DataFrame, sets: DataFrame, test: Callable[[bytes, bytes, int, int], bool]) -> DataFrame:
    """Those of ``pairs`` (``a`` and ``b``) whose ``set`` and ``n`` in ``sets``, by ``doc_id``, pass the test."""

    @F.pandas_udf("boolean")
    def passes(x: pd.Series, y: pd.Series, x_size: pd.Series, y_size: pd.Series) -> pd.Series:
        return pd.Series([test(*row) for row in zip(x, y, x_size, y_size)], dtype=bool)

    left, right = (sets.select(F.col("doc_id").alias(c), F.col("set").alias(f"{c}_set"), F.col("n").alias(f"{c}_n")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").filter(passes("a_set", "b_set", "a_n", "b_n")).select("a", "b")


def similar(pairs: DataFrame, described: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (document ids ``a`` and ``b``) whose whole shingle sets are similar enough.

    The marks rule most others out, so that few texts are read again.
    """

    @F.pandas_udf("n int, set binary")
    def whole(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            sets = [shingle_set(text, known) for text in batch]
            yield pd.DataFrame([(s.size, s.tobytes()) for s in sets], columns=["n", "set"])

    def of_pairs(some: DataFrame, rows: DataFrame) -> DataFrame:
        # At most a million buckets of ids are broadcast, so that most other rows are dropped before any is moved.
        bucket = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)).alias("bucket")
        ids = saved(some.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
        near = rows.withColumn("bucket", bucket).join(F.broadcast(ids.select(bucket).distinct()), "bucket", "left_semi")
        return near.drop("bucket").join(ids, "doc_id").dropDuplicates(["doc_id"])

    pairs = saved(pairs)
    marks = of_pairs(pairs, described.select("doc_id", "n", F.col("marks").alias("set")))
    likely = saved(passing(pairs, saved(marks), may_be_similar))
    texts = of_pairs(likely, docs.select("doc_id", "text"))
    return passing(likely, saved(texts.select("doc_id", whole("text").alias("s")).select("doc_id", "s.*")), are_similar)


def enough_shared(pairs: DataFrame) -> DataFrame:
    """Drops pairs that cannot be similar by their sizes and by what their prefixes share.

    ``pairs`` has a row for each shared element with ids ``a`` and ``b``, sizes ``a_n``
    and ``b_n`` and places ``a_at`` and ``b_at`` (from 0) of the element in both sets.
    Up to the last shared element all that is shared has been counted; behind it
    there is at most what remains of the smaller rest.
    """
    needed = PERCENT * (F.col("a_n") + F.col("b_n")) / (100 + PERCENT)
    rest = F.least(F.col("a_n") - F.col("a_last"), F.col("b_n") - F.col("b_last")) - 1
    return (
        pairs.filter((100 * F.least("a_n", "b_n") >= PERCENT * F.greatest("a_n", "b_n")) & (F.col("a") != F.col("b")))
        .groupBy("a", "b", "a_n", "b_n")
        .agg(F.count("*").alias("shared"), F.max("a_at").alias("a_last"), F.max("b_at").alias("b_last"))
        .filter(F.col("shared") + rest >= needed - 1e-6)
        .select("a", "b")
    )


def by_rarity(met: DataFrame) -> DataFrame:
    """``met`` (``head``, ``element`` and in how many ``groups`` it is) with what ``may_begin_alike`` needs.

    A prefix's elements are put in order from rare to common: ``left`` says how many there are from each one on,
    ``last`` has the ones just ahead of it.
    """
    whole = Window.partitionBy("head")
    order = whole.orderBy("groups", "element")
    left = F.count("*").over(whole) - F.row_number().over(order) + 1
    return met.withColumns({"left": left.cast("int"), "last": F.collect_list("element").over(order.rowsBetween(-AHEAD, -1))})


def may_begin_alike() -> Column:
    """Whether an element can be the rarest that the prefixes of two similar sets share.

    The set whose prefix ends first in the common order has all it shares with the other one either in
    both prefixes or behind its own. That gives the least number of elements that the prefixes of similar sets share, and
    the rarest of these has the others behind it. So one rare passage in two otherwise different texts
    makes no pair. If the elements just ahead have one in common, this isn't the rarest. So two long texts are paired
    once or a few times, not for each element that they share.
    """
    behind = F.greatest(*[F.ceil(PERCENT * F.col(n) / 100) - 1 for n in ("a_n", "b_n")])
    enough = (100 + PERCENT) * (F.least("a_left", "b_left") + behind) >= PERCENT * (F.col("a_n") + F.col("b_n"))
    near = 100 * F.least("a_n", "b_n") >= PERCENT * F.greatest("a_n", "b_n")
    return near & enough & ~F.arrays_overlap("a_last", "b_last")


def unconnected(rows: DataFrame, by: str, fit: Column | None = None) -> DataFrame:
    """Pairs of ``rows`` with equal ``by`` that lie in different components, each column as ``a_`` and ``b_``.

    ``fit`` is a condition on these columns that doesn't depend on which of the two is ``a``.

    ``rows`` has ``rep`` and ``component``. Those of the most frequent component need no
    comparison among themselves, so they are only paired with the others. The smaller
    ``rep`` is always ``a``, so a pair is the same for everything that its two have in common.
    """
    sizes = rows.groupBy(by, "component").agg(F.count("*").alias("size"))
    most = sizes.groupBy(by).agg(F.max_by("component", "size").alias("main"), F.count("*").alias("kinds"))
    rows = saved(rows.join(most.filter("kinds > 1").drop("kinds"), by))
    a, b = (rows.select(by, "main", *[F.col(c).alias(f"{x}_{c}") for c in rows.columns if c not in (by, "main")]) for x in "ab")
    pairs = a.filter("a_component != main").join(b.drop("main"), by)
    pairs = pairs.filter("a_component != b_component and (b_component = main or a_rep < b_rep)").filter(F.lit(True) if fit is None else fit)
    ordered, columns = F.col("a_rep") < F.col("b_rep"), [c for c in rows.columns if c not in (by, "main")]
    ends = [F.when(ordered, F.col(f"{x}_{c}")).otherwise(F.col(f"{y}_{c}")).alias(f"{x}_{c}") for x, y in ("ab", "ba") for c in columns]
    return pairs.select(by, *ends)


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id it is linked with, directly or not) of each row.

    Links are between all rows of ``docs``, which needs ``doc_id`` (its own for each
    text) and ``text``. A document without words has no links. A row without an id
    stands for no document: it gets the component of its equals, or null.
    """
    described = saved(with_prefixes(docs, commonness(docs)).withColumn("key", F.xxhash64("n", "prefix")))
    full = described.filter("n > 0 and doc_id is not null")
    classes = full.groupBy("digest", "key").agg(F.min("doc_id").alias("rep"))
    groups = full.groupBy("key", "n").agg(F.min("doc_id").alias("head"), F.first("prefix").alias("prefix"))
    member = saved(classes.join(groups.select("key", "head"), "key").select("digest", "rep", "head"))
    # A group has an element once, so two rows of an element are two groups. What differs from row to
    # row is kept side by side and constants apart, which makes the shuffled rows compress better.
    places = groups.select("head", "n", F.posexplode("prefix").alias("at", "element")).select("head", "n", "element", "at")
    meeting = places.groupBy("element").agg(F.min("head").alias("first"), F.count("*").alias("groups")).filter("groups > 1")
    met = saved(places.join(meeting, "element"))

    # One comparison for each element: with the first group that has it; and with the head of the own group.
    first = met.filter("head = first").select("element", F.col("n").alias("b_n"), F.col("at").alias("b_at"))
    to_first = met.filter("head != first").join(first, "element").select(
        F.col("head").alias("a"), F.col("n").alias("a_n"), F.col("at").alias("a_at"), F.col("first").alias("b"), "b_n", "b_at"
    )
    to_head = member.filter("rep != head").select(F.col("rep").alias("a"), F.col("head").alias("b"))
    links = saved(similar(enough_shared(to_first).unionByName(to_head), described, docs))
    joined = components(links)

    # The rest: classes that share an element or a group and are not connected yet. Groups are
    # equal in prefix, not in their members' other elements, so members are compared one by one.
    labelled = member.join(joined.withColumnRenamed("id", "rep"), "rep", "left")
    labelled = saved(labelled.select("rep", "head", F.coalesce("component", "rep").alias("component")))
    ends = [F.col("a_rep").alias("a"), F.col("b_rep").alias("b")]
    placed = by_rarity(met.select("head", "element", "n", "groups")).drop("groups")
    rest = unconnected(placed.join(labelled, "head").drop("head"), "element", may_begin_alike()).select(*ends)
    within = unconnected(labelled, "head").select(*ends)
    more = similar(rest.unionByName(within).distinct(), described, docs)
    final = components(links.unionByName(more))

    of_class = member.select("digest", "rep").join(final.withColumnRenamed("id", "rep"), "rep", "left")
    of_class = saved(of_class.select("digest", F.coalesce("component", "rep").alias("component")))
    return described.join(of_class, "digest", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document for each group of near copies, that with the smallest id."""
    found = near_duplicate_components(docs.select("doc_id", "text"))
    copies = found.filter("component_id != doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicate_components(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
