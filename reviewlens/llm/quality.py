"""Document quality from rules that vote, weighed by their estimated accuracy.

No rule decides alone. Each votes good or bad, or abstains; expectation
maximisation over all documents estimates how often each rule votes which way on
good and on bad text, and a document is kept when that makes it more likely good
than bad. Only documents with too few or almost only repeated words fail outright.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import NOT_WORD, saved, words

#: A text with fewer words fails.
LEAST_WORDS = 50
#: A text fails when more than this share of its words lies in repeated 3-word windows.
MOST_REPEATED = 0.5

#: name: two counts whose quotient the rule looks at, the range that is good and that outside which it is bad;
#: between them it abstains.
RULES = {
    "word_length": ("word_chars", "n_words", (3.5, 7.0), (3.0, 10.0)),
    "symbols": ("n_symbols", "n_words", (0.0, 0.02), (0.0, 0.1)),
    "repeated_lines": ("n_dup_lines", "n_lines", (0.0, 0.1), (0.0, 0.35)),
    "repeated_words": ("n_repeat_words", "n_words", (0.0, 0.15), (0.0, 0.3)),
    "capitals": ("n_capitals", "word_chars", (0.0, 0.15), (0.0, 0.4)),
    "sentence_marks": ("n_marks", "n_words", (0.01, 0.4), (0.0, 0.8)),
    "letters": ("n_letters", "word_chars", (0.9, 1.0), (0.8, 1.0)),
    "plain_words": ("n_plain_words", "n_words", (0.85, 1.0), (0.7, 1.0)),
}
#: A plain word: letters, joined by hyphens or apostrophes, with punctuation around them.
PLAIN_WORD = r"^[\p{Ps}\p{Pi}\"'¿¡]*+\p{L}[\p{L}\p{M}'’-]*+[\p{Pe}\p{Pf}\"'.,;:!?…]*+$"

#: First guess of how often a rule with a verdict votes good, on good and on bad text.
GUESS = {"good": 0.95, "bad": 0.5}
#: The guesses weigh as much as this many documents, however large the corpus is. So the votes set the rates.
#: Each kind of bad text must show in two rules or more: one that speaks alone is taken to be mistaken.
GUESS_WEIGHT = 10


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_window_words(of: Column) -> Column:
    """How many words of array ``of`` lie in a 3-word window that occurs twice or more.

    Windows are compared by a 64-bit hash of their words.
    """

    def windows(w: Column) -> Column:
        last = F.array_size(w) - 3
        at = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(at, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def placed(h: Column) -> Column:
        return F.array_sort(F.transform(h, lambda each, i: F.struct(each.alias("h"), i.alias("at"))))

    def same(s: Column, i: Column, j: Column) -> Column:
        return F.coalesce(F.get(s, i)["h"] == F.get(s, j)["h"], F.lit(False))

    def repeated(s: Column) -> Column:
        twice = F.filter(s, lambda g, i: same(s, i, i - 1) | same(s, i, i + 1))
        return F.sort_array(F.transform(twice, lambda g: g["at"]))

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda a, i: F.least(F.coalesce(F.get(at, i + 1) - a, F.lit(3)), F.lit(3)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, n: total + n)

    def count(h: Column) -> Column:
        none = F.array_size(F.array_distinct(h)) == F.array_size(h)  # so for most texts, which then need no sorting
        return F.when(none, F.lit(0).cast("long")).otherwise(let(let(placed(h), repeated), covered))

    return let(let(of, windows), count)


def signals(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules look at; null text counts as empty.

    ``n_words`` and ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_lines`` and ``n_dup_lines`` (lines with a word, and those equal
    to an earlier one), ``n_repeat_words``, ``n_plain_words`` (see ``PLAIN_WORD``),
    ``n_letters``, ``n_capitals`` and ``n_marks`` (of ``.!?``). Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    full_lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, NOT_WORD, "")) > 0)

    def counts(w: Column) -> Column:
        return F.struct(
            F.array_size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_window_words(w).alias("n_repeat_words"),
            F.array_size(F.filter(w, lambda word: word.rlike(PLAIN_WORD))).cast("long").alias("n_plain_words"),
        )

    def lines(each: Column) -> Column:
        n = F.array_size(each).cast("long")
        return F.struct(n.alias("n_lines"), (n - F.array_size(F.array_distinct(each))).alias("n_dup_lines"))

    def number(of: str) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, of, ""))).cast("long")

    return (
        docs.withColumns({"_words": let(words(F.col("text")), counts), "_lines": let(full_lines, lines)})
        .withColumns(
            {f"{c}": F.col(f"_words.{c}") for c in ("n_words", "word_chars", "n_repeat_words", "n_plain_words")}
            | {f"{c}": F.col(f"_lines.{c}") for c in ("n_lines", "n_dup_lines")}
            | {"n_symbols": number(r"[#*$%&|<>]"), "n_letters": number(r"[\p{L}\p{M}]+"), "n_capitals": number(r"\p{Lu}"), "n_marks": number(r"[.!?]")}
        )
        .drop("_words", "_lines")
    )


def vote(rule: str) -> Column:
    """1 for good, -1 for bad, 0 for an abstention; a text without words gets no vote."""
    part, whole, good, fair = RULES[rule]
    share = F.try_divide(part, whole)
    return F.when(share.between(*good), 1).when(~share.between(*fair), -1).otherwise(0)


@dataclass
class Accuracies:
    """What is believed of the rules: how often each votes good, by the true class, and the share of good texts."""

    share_good: float = 0.8
    good_vote_if_good: dict[str, float] = field(default_factory=lambda: dict.fromkeys(RULES, GUESS["good"]))
    good_vote_if_bad: dict[str, float] = field(default_factory=lambda: dict.fromkeys(RULES, GUESS["bad"]))

    def probability(self) -> Column:
        """That a text with the vote columns is good."""
        odds = F.lit(math.log(self.share_good / (1 - self.share_good)))
        for rule in RULES:
            p, q = self.good_vote_if_good[rule], self.good_vote_if_bad[rule]
            odds += F.when(F.col(rule) == 1, math.log(p / q)).when(F.col(rule) == -1, math.log((1 - p) / (1 - q))).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def estimate(counted: DataFrame) -> Accuracies:
    """Fit the rules' accuracies to their votes on all rows of ``counted`` (see ``signals``)."""
    return fit(counted.select(*[vote(r).alias(r) for r in RULES]))


def fit(votes: DataFrame, most_steps: int = 50, enough: float = 1e-3) -> Accuracies:
    """Expectation maximisation over ``votes``, with a column for each rule.

    Rows enter as counts of equal vote patterns, of which there are at most 3 to the
    number of rules, so each step is a small aggregation. The first guesses keep
    every rate within (0, 1), and stand if there are no rows.
    """
    patterns = saved(votes.groupBy(*RULES).count().coalesce(1))
    belief = Accuracies()
    for _ in range(most_steps):
        good, n = F.col("good"), F.col("count")
        sums = {"all": F.sum(n), "good": F.sum(good)}
        for rule in RULES:
            for name, weight in (("good", good), ("bad", n - good)):
                sums[f"{rule}_{name}"] = F.sum(F.when(F.col(rule) != 0, weight).otherwise(0.0))
                sums[f"{rule}_{name}_up"] = F.sum(F.when(F.col(rule) == 1, weight).otherwise(0.0))
        of = patterns.withColumn("good", belief.probability() * n).agg(*[c.alias(k) for k, c in sums.items()]).first()
        if not of["all"]:
            break
        rate = {
            (r, c): (of[f"{r}_{c}_up"] + GUESS_WEIGHT * guess) / (of[f"{r}_{c}"] + GUESS_WEIGHT)
            for r in RULES
            for c, guess in GUESS.items()
        }
        fitted = Accuracies(
            (of["good"] + 1) / (of["all"] + 2), {r: rate[r, "good"] for r in RULES}, {r: rate[r, "bad"] for r in RULES}
        )
        moved = max(abs(fitted.good_vote_if_good[r] - belief.good_vote_if_good[r]) for r in RULES)
        moved = max(moved, *(abs(fitted.good_vote_if_bad[r] - belief.good_vote_if_bad[r]) for r in RULES))
        belief = fitted
        if moved < enough:
            break
    return belief


def judge(counted: DataFrame, belief: Accuracies) -> DataFrame:
    """``counted`` with ``quality`` (probability of being good), ``base_failed`` and ``kept``."""
    base_failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    voted = counted.withColumns({r: vote(r) for r in RULES})
    return (
        voted.withColumns({"quality": belief.probability(), "base_failed": base_failed})
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
        .drop(*RULES)
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with their own columns only.

    The counts are made twice, once to fit and once to filter: that is cheaper
    than moving or storing whole texts.
    """
    belief = estimate(signals(docs.select("text")))
    kept = judge(signals(docs.select(F.struct(*docs.columns).alias("doc"), "text")), belief)
    return kept.filter("kept").select("doc.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, whether it fails outright, its quality and whether it is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    counted = saved(signals(docs).drop("text"))
    return judge(counted, estimate(counted)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
