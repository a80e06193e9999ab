"""Judges page addresses by rules and, where none fits, by the words in them.

Names such as ``bestcasinobonus`` are split into the likeliest words with the word
frequencies of the pages' own text (a unigram model, solved by dynamic programming).
A multinomial naive Bayes model over the words of host and path then tells blocked
from allowed addresses. It learns from all pages: those with an unsafe term are examples
to block, the others to allow, so it also finds words that go along with such terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import saved

#: Verdict by host and start of the path. A rule holds for subdomains too; the longest that fits decides.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
UNSAFE = ("adult", "bet", "bets", "betting", "casino", "escort", "gambling", "nude", "poker", "porn", "sex", "slots", "xxx")
#: Longest word of the language model, and what the classifier adds to each count.
LONGEST, SMOOTHING = 24, 0.01


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest of ``rules`` that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # the longest is asked first
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def word_counts(pages: DataFrame) -> DataFrame:
    """``word`` and ``n`` of all words in the pages' text; unsafe terms have a fixed count."""
    text = F.lower(F.regexp_replace(F.coalesce("html", F.lit("")), r"<[^>]*>", " "))
    each = pages.select(F.explode(F.regexp_extract_all(text, F.lit(rf"\b[a-z]{{2,{LONGEST}}}\b"), F.lit(0))).alias("word"))
    counts = each.groupBy("word").agg(F.count("*").alias("n")).filter(~F.col("word").isin(*UNSAFE))
    return counts.unionByName(pages.sparkSession.createDataFrame([(w, 1_000) for w in UNSAFE], "word string, n long"))


class Splitter:
    """Splits runs of letters into the words that make them likeliest.

    ``counts`` needs only words that are in those letters if ``total`` has the sum of all counts.
    """

    def __init__(self, counts: dict[str, int], total: int | None = None) -> None:
        self.total = math.log(total or sum(counts.values()))
        self.log = {w: math.log(n) - self.total for w, n in counts.items()}

    def cost(self, word: str) -> float:
        """An unknown word is the less likely the longer it is."""
        return self.log.get(word, -self.total - 2.3 * len(word))

    def split(self, letters: str) -> list[str]:
        best = [(0.0, 0)]
        for end in range(1, len(letters) + 1):
            starts = range(max(0, end - LONGEST), end)
            best.append(max((best[start][0] + self.cost(letters[start:end]), start) for start in starts))
        found, end = [], len(letters)
        while end:
            start = best[end][1]
            found.append(letters[start:end])
            end = start
        return found[::-1]


def with_words(addresses: DataFrame, counts: DataFrame) -> DataFrame:
    """``addresses`` (``at`` is their key) with the words of ``host`` and ``path`` in column ``words``.

    Each distinct run of letters is split once, with the counts of the words that it contains.
    """
    counts = saved(counts)
    total = counts.agg(F.sum("n")).first()[0]

    def split(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for runs, known in batches:
            yield pd.Series(
                [Splitter({} if k is None else {w["word"]: w["n"] for w in k}, total).split(run) for run, k in zip(runs, known)], dtype=object
            )

    split.__annotations__ = {"batches": Iterator[tuple[pd.Series, pd.Series]], "return": Iterator[pd.Series]}
    letters = F.regexp_extract_all(F.lower(F.concat_ws(" ", "host", "path")), F.lit("[a-z]+"), F.lit(0))
    each = addresses.select("at", F.explode(letters).alias("run")).withColumn("key", F.unhex(F.md5("run")))
    runs = saved(each.select("key", "run").dropDuplicates(["key"]))
    # A long run is not repeated for each of its parts: only its key is.
    from_each = F.transform(F.sequence(F.lit(1), F.length("run")), lambda i: F.substr("run", i, F.lit(LONGEST)))
    starts = runs.select("key", F.explode(from_each).alias("rest")).filter(F.length("rest") > 1)
    parts = F.transform(F.sequence(F.lit(2), F.length("rest")), lambda n: F.left("rest", n))
    inside = starts.select("key", F.explode(parts).alias("word")).join(counts, "word")
    known = inside.groupBy("key").agg(F.collect_set(F.struct("word", "n")).alias("known"))
    divided = saved(runs.join(known, "key", "left").select("key", F.pandas_udf(split, "array<string>")("run", "known").alias("words")))
    found = each.select("at", "key").join(divided, "key").groupBy("at").agg(F.flatten(F.collect_list("words")).alias("words"))
    return addresses.join(found, "at", "left").withColumn("words", F.coalesce("words", F.array().cast("array<string>")))


def classify(addresses: DataFrame) -> DataFrame:
    """``addresses`` (``at`` is their key) with ``blocked``, the classifier's verdict on ``words``.

    Every word has its own counts. Without words an address is allowed. Each unsafe term is an example too, so that there always are some.
    """
    spark = addresses.sparkSession
    unsafe = F.arrays_overlap("words", F.array(*[F.lit(w) for w in UNSAFE]))
    terms = spark.createDataFrame([([w], 1.0) for w in UNSAFE] + [(["home"], 0.0)], "words array<string>, label double")
    examples = addresses.select("words", F.coalesce(unsafe, F.lit(False)).cast("double").alias("label")).unionByName(terms)
    n = examples.agg(F.count("*").alias("all"), F.sum("label").alias("block")).first()
    bad, good = F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good")
    counts = saved(examples.select("label", F.explode("words").alias("word")).groupBy("word").agg(bad, good))
    total = counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count("*").alias("words")).first()

    def rate(of: str) -> Column:
        return (F.col(of) + SMOOTHING) / (total[of] + SMOOTHING * total["words"])

    odds = counts.select("word", F.log(rate("bad") / rate("good")).alias("odds"))
    before = math.log((n["block"] + SMOOTHING) / (n["all"] - n["block"] + SMOOTHING))
    each = addresses.select("at", F.explode("words").alias("word")).join(odds, "word")
    scored = addresses.join(each.groupBy("at").agg(F.sum("odds").alias("odds")), "at", "left")
    return scored.withColumn("blocked", F.coalesce(F.col("odds") + before > 0, F.lit(False))).drop("odds")


def judge_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` (allow or block) of each page.

    Null addresses and those without ``://`` have an empty host and path and are allowed.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parts = saved(parts.withColumn("at", F.monotonically_increasing_id()))
    judged = classify(saved(with_words(parts, word_counts(pages))))
    rule = rule_for(F.col("host"), F.col("path"))
    by_rule = F.create_map(*[F.lit(x) for pair in RULES.items() for x in pair])
    verdict = F.coalesce(F.element_at(by_rule, F.col("rule")), F.when(F.col("blocked"), "block").otherwise("allow"))
    return judged.withColumn("rule", rule).select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
