"""Shows how text filters interact, by what each removes in every order of applying them.

A filter that runs late finds less to remove, as earlier ones have taken what it would
have found. What becomes of a document depends only on which filters it fails, so
documents are first counted by part of the corpus and set of failed filters. The fold over all orders
then runs on these few counts, however large the corpus is.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.common import saved, words

#: The filter that removes texts which an earlier document has.
COPIES = "E"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> dict[str, Column]:
    """Which filters a text fails on its own: too short, repetitive, many capitals, or odd symbols."""
    each = words(text)
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    return {
        "A": F.array_size(each) < 200,
        "B": 100 * F.array_size(F.array_distinct(each)) < 50 * F.array_size(each),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``fails`` (letters of the failed filters), and how many documents, ``good`` and ``toxic`` ones these are.

    ``part`` is the document's ``lang``. Null counts as empty in ``lang`` and ``text``. Of equal
    texts, the one with the smallest id is no copy; a missing id counts as the largest,
    and of equal ids only one is the first. Several labels of an id count as one
    that has what any of them says.
    """
    text = F.coalesce("text", F.lit(""))
    failed = F.concat(*[F.when(fails, letter).otherwise("") for letter, fails in text_failures(text).items()])
    marked = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed.alias("fails"), F.unhex(F.sha2(text, 256)).alias("digest"))
    known = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("long")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    marked = saved(marked.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]))

    # All are counted as copies at first, then the first of each text is moved: no group of equal texts is ever gathered.
    of = ["part", "fails", "good", "toxic"]
    first = marked.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *of)).alias("first")).select("first.*")
    copy = F.concat("fails", F.lit(COPIES)).alias("fails")
    parts = (
        marked.select("part", copy, "good", "toxic", F.lit(1).alias("n")),
        first.select("part", copy, "good", "toxic", F.lit(-1).alias("n")),
        first.select(*of, F.lit(1).alias("n")),
    )
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    sums = [F.sum("n").alias("docs"), *[F.sum(F.col(c) * F.col("n")).alias(c) for c in ("good", "toxic")]]
    return rows.groupBy("part", "fails").agg(*sums).filter("docs > 0")


def effects(orders: Column, fails: Column, docs: Column, good: Column, toxic: Column) -> Column:
    """What becomes of a cell's documents at each step of each order: an array of structs, order by order."""

    def steps(order: Column) -> Column:
        kind = "array<struct<filter_order:string,step:int,filter:string," + ",".join(f"{c}:bigint" for c in COUNTS) + ">>"
        start = F.struct(F.lit(True).alias("left"), F.array().cast(kind).alias("steps"))

        def apply(done: Column, step: Column) -> Column:
            letter = F.substr(order, step, F.lit(1))
            failed, left = F.contains(fails, letter), done["left"]

            def count(when: Column, n: Column = docs) -> Column:
                return F.when(when, n).otherwise(F.lit(0)).cast("long")

            values = (
                count(left & ~failed), count(left & failed), count(~left & failed), count(fails == letter),
                count(left & failed, good), count(left & failed, toxic),
            )
            effect = F.struct(
                order.alias("filter_order"), step.alias("step"), letter.alias("filter"), *[v.alias(c) for c, v in zip(COUNTS, values)]
            )
            return F.struct((left & ~failed).alias("left"), F.concat(done["steps"], F.array(effect)).alias("steps"))

        return F.aggregate(F.sequence(F.lit(1), F.length(order)), start, apply, lambda done: done["steps"])

    return F.flatten(F.transform(orders, steps))


def interactions(counted: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """For each part, order of ``filters`` and step: what the step's filter keeps, removes and loses.

    ``counted`` is as ``cells`` returns it. ``redundant`` are documents that the filter would have removed, had
    not an earlier one; ``unique_fails`` fail no other filter. ``shapley`` sums what the
    filter removes over all orders, its share of the work whatever the order. Orders
    grow with the factorial of the filters: five have 120, seven 5,040.
    """
    orders = F.array(*[F.lit("".join(p)) for p in permutations(filters)])
    folded = counted.select("part", effects(orders, *[F.col(c) for c in ("fails", "docs", "good", "toxic")]).alias("steps"))

    def added(a: Column, b: Column) -> Column:
        return F.struct(*[b[c].alias(c) for c in ("filter_order", "step", "filter")], *[(F.coalesce(a[c], F.lit(0)) + b[c]).alias(c) for c in COUNTS])

    # A part has at most one cell for each set of filters.
    lists = folded.groupBy("part").agg(F.collect_list("steps").alias("lists"))
    total = F.aggregate(F.slice("lists", 2, 1 << len(filters)), F.get("lists", F.lit(0)), lambda total, each: F.zip_with(total, each, added))
    summed = lists.select("part", F.explode(total).alias("s")).select("part", "s.*")
    share = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return summed.select("part", "filter_order", "step", *COUNTS, share.alias("shapley"))


def filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters do to the documents of each language, in every order."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality", "toxic")
    return interactions(cells(docs, labels))
