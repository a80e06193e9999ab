"""Text and sentiment jobs: tokens, n-gram reports, learned vocabularies and lexicon features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.operators import approx as A
from reviewlens.operators import business as B
from reviewlens.operators import ngrams as N
from reviewlens.operators import sentiment as S
from reviewlens.operators.cohort import cohort_subset
from reviewlens.operators.frequent import frequent_phrases
from reviewlens.plans.common import file_label, materialize, open_job
from reviewlens.sources.lexicon import load_lexicon
from reviewlens.sources.reports import partition_label, read_tsv_report, write_lines, write_tsv_report
from reviewlens.sources.tables import Tables

# Tokenizer of the 'words' mode in DuckDB: delete ASCII punctuation except '-',
# lower-case, split on runs of Unicode whitespace and U+001C..U+001F.
_WORDS = (
    "regexp_extract_all(lower(translate({t}, '!\"#$%&''()*+,./:;<=>?@[\\]^_`{{|}}~', '')), "
    "'[^\\t\\n\\x0b\\x0c\\r\\x{{85}}\\p{{Z}}\\x{{1c}}-\\x{{1f}}]+')"
)


def _words(text: str) -> str:
    return _WORDS.format(t=text)


# Tokenizer of the 'spaces' mode: delete all 32 ASCII punctuation characters,
# lower-case, split at every single space.
_SPACES = "string_split(lower(translate({t}, '!\"#$%&''()*+,-./:;<=>?@[\\]^_`{{|}}~', '')), ' ')"


def _spaces(text: str) -> str:
    return _SPACES.format(t=text)


REVIEW_POLARITY_SQL = """
SELECT review_id, CASE WHEN stars >= 4 THEN 'good' ELSE 'bad' END AS polarity
FROM (SELECT DISTINCT ON (review_id) review_id, stars FROM reviews)
WHERE stars IS NOT NULL AND stars <> 3
"""

NGRAM_TOTALS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (review_id) review_id, stars, text FROM reviews),
p AS (SELECT CASE WHEN stars >= 4 THEN 'good' WHEN stars <= 2 THEN 'bad' END AS polarity, {_words('text')} AS t
      FROM r WHERE text IS NOT NULL)
SELECT polarity, CAST(sum(greatest(len(t) - 1, 0)) AS BIGINT) AS total FROM p WHERE polarity IS NOT NULL GROUP BY 1
"""

NGRAM_COUNTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (review_id) review_id, text FROM reviews),
t AS (SELECT {_words('text')} AS t FROM r WHERE text IS NOT NULL),
g AS (SELECT unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS gram FROM t WHERE len(t) >= 2)
SELECT gram, count(*) AS n FROM g GROUP BY 1
"""

TOP_NGRAMS_BY_POLARITY_SQL = f"""
WITH r AS (SELECT DISTINCT ON (review_id) review_id, stars, text FROM reviews),
p AS (SELECT CASE WHEN stars >= 4 THEN 'good' WHEN stars <= 2 THEN 'bad' END AS polarity, {_words('text')} AS t
      FROM r WHERE text IS NOT NULL),
g AS (SELECT polarity, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS gram
      FROM p WHERE polarity IS NOT NULL AND len(t) >= 2),
c AS (SELECT polarity, gram, count(*) AS n FROM g GROUP BY 1, 2)
SELECT polarity, gram, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY polarity ORDER BY n DESC, gram ASC) AS rank FROM c)
WHERE rank <= 2000
"""

# Leading or trailing whitespace of a lexicon word, as stripped when loading.
_EDGE_WS = "'^[\\t\\n\\x0b\\x0c\\r\\x{85}\\p{Z}\\x{1c}-\\x{1f}]+|[\\t\\n\\x0b\\x0c\\r\\x{85}\\p{Z}\\x{1c}-\\x{1f}]+$'"

LEXICON_LOAD_SQL = f"""
SELECT DISTINCT regexp_replace(word, {_EDGE_WS}, '', 'g') AS word, polarity
FROM sentiment_words WHERE regexp_replace(word, {_EDGE_WS}, '', 'g') <> ''
"""

_NEGATORS_SQL = "['not', 'no', 'never', 'seldom', 'nothing', 'hardly']"

REVIEW_LEXICON_FEATURES_SQL = f"""
WITH lex AS ({LEXICON_LOAD_SQL}),
words AS (SELECT list(word) FILTER (WHERE polarity = 'positive') AS pw,
                 list(word) FILTER (WHERE polarity = 'negative') AS nw FROM lex),
r AS (SELECT DISTINCT ON (review_id) review_id, stars, text FROM reviews),
t AS (SELECT review_id, stars, coalesce({_words('text')}, []) AS t FROM r),
f AS (SELECT review_id, stars, t, pw, nw,
        list_transform(range(1, len(t) + 1), lambda i: i >= 4 AND (list_contains({_NEGATORS_SQL}, t[i - 1])
            OR list_contains({_NEGATORS_SQL}, t[i - 2]) OR list_contains({_NEGATORS_SQL}, t[i - 3]))) AS negated
      FROM t CROSS JOIN words)
SELECT review_id, stars,
  CAST(len(list_filter(range(1, len(t) + 1), lambda i: coalesce(list_contains(pw, t[i]), false) AND NOT negated[i])) AS INTEGER) AS pos,
  CAST(len(list_filter(range(1, len(t) + 1), lambda i: coalesce(list_contains(pw, t[i]), false) AND negated[i]))
     + len(list_filter(t, lambda x: coalesce(list_contains(nw, x), false))) AS INTEGER) AS neg,
  CAST(len(t) AS INTEGER) AS total
FROM f
"""


_MONTH = (
    "CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL "
    "THEN substr(date, 1, 7) END"
)

TOKENIZE_REVIEWS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (review_id) review_id, text FROM reviews)
SELECT review_id, {_words('text')} AS words, {_spaces('text')} AS spaces,
       list_transform(string_split(text, ' '), lambda p: regexp_replace(p, '[^\\p{{L}}]', '', 'g')) AS alpha
FROM r
"""

STAR_MIX_BY_POSITIVE_RATIO_SQL = f"""
WITH feat AS ({REVIEW_LEXICON_FEATURES_SQL})
SELECT CAST((200000 * CAST(pos AS BIGINT) + total) // (2 * CAST(total AS BIGINT)) AS DOUBLE) / 100000 AS ratio,
       count(*) AS n,
       count(*) FILTER (WHERE stars = 1) / count(*) AS share1, count(*) FILTER (WHERE stars = 2) / count(*) AS share2,
       count(*) FILTER (WHERE stars = 3) / count(*) AS share3, count(*) FILTER (WHERE stars = 4) / count(*) AS share4,
       count(*) FILTER (WHERE stars = 5) / count(*) AS share5
FROM feat WHERE total > 0 AND stars BETWEEN 1 AND 5 GROUP BY 1
"""

BUSINESS_MONTHLY_SENTIMENT_SQL = f"""
WITH feat AS ({REVIEW_LEXICON_FEATURES_SQL}),
r AS (SELECT DISTINCT ON (review_id) review_id, business_id, {_MONTH} AS month FROM reviews)
SELECT r.business_id, r.month, count(*) AS n_reviews, CAST(sum(pos) AS BIGINT) AS pos, CAST(sum(neg) AS BIGINT) AS neg,
       CASE WHEN sum(pos) + sum(neg) = 0 THEN NULL ELSE (sum(pos) - sum(neg)) / (sum(pos) + sum(neg)) END AS net
FROM feat JOIN r USING (review_id) WHERE r.month IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_NGRAM_COUNTS_SQL = f"""
WITH b AS (SELECT business_id FROM businesses WHERE coalesce(list_contains(categories, 'Restaurants'), false)),
r AS (SELECT DISTINCT ON (review_id) review_id, stars, text FROM reviews WHERE business_id IN (SELECT business_id FROM b)),
p AS (SELECT CASE WHEN stars >= 4 THEN 'good' WHEN stars <= 2 THEN 'bad' END AS polarity, {_words('text')} AS t
      FROM r WHERE text IS NOT NULL),
c AS (SELECT polarity, gram, count(*) AS n FROM (SELECT polarity, unnest(t) AS gram FROM p WHERE polarity IS NOT NULL) GROUP BY 1, 2)
SELECT polarity, gram, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY polarity ORDER BY n DESC, gram ASC) AS rank FROM c)
WHERE rank <= 1000
"""

COHORT_VOCABULARY_SQL = """
WITH b AS (SELECT business_id FROM businesses WHERE coalesce(list_contains(categories, 'Restaurants'), false)
           ORDER BY review_count DESC, business_id ASC LIMIT 1000),
r AS (SELECT DISTINCT ON (review_id) review_id, stars, text FROM reviews
      WHERE business_id IN (SELECT business_id FROM b) AND text IS NOT NULL),
p AS (SELECT CASE WHEN stars >= 4 THEN 'good' WHEN stars <= 2 THEN 'bad' END AS polarity,
             list_transform(string_split(text, ' '), lambda x: regexp_replace(x, '[^\\p{L}]', '', 'g')) AS t FROM r),
c AS (SELECT polarity, word, count(*) AS n FROM (SELECT polarity, unnest(t) AS word FROM p WHERE polarity IS NOT NULL)
      WHERE word <> '' GROUP BY 1, 2),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY polarity ORDER BY n DESC, word ASC) AS rk FROM c) WHERE rk <= 5000),
x AS (SELECT * FROM s WHERE word NOT IN (SELECT a.word FROM s a JOIN s b2 ON a.word = b2.word AND a.polarity <> b2.polarity))
SELECT polarity, word, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT polarity, word, n, row_number() OVER (PARTITION BY polarity ORDER BY n DESC, word ASC) AS rank FROM x)
WHERE rank <= 500
"""

LEARNED_LEXICON_FEATURES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (review_id) review_id, stars, text FROM reviews),
p AS (SELECT CASE WHEN stars >= 4 THEN 'good' WHEN stars <= 2 THEN 'bad' END AS polarity, {_words('text')} AS t
      FROM r WHERE text IS NOT NULL),
c AS (SELECT polarity, word, count(*) AS n FROM (SELECT polarity, unnest(t) AS word FROM p WHERE polarity IS NOT NULL)
      GROUP BY 1, 2),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY polarity ORDER BY n DESC, word ASC) AS rk FROM c) WHERE rk <= 5000),
x AS (SELECT * FROM s WHERE word NOT IN (SELECT a.word FROM s a JOIN s b2 ON a.word = b2.word AND a.polarity <> b2.polarity)),
v AS (SELECT polarity, word FROM (
        SELECT polarity, word, row_number() OVER (PARTITION BY polarity ORDER BY n DESC, word ASC) AS rank FROM x)
      WHERE rank <= 500),
words AS (SELECT list(word) FILTER (WHERE polarity = 'good') AS pw, list(word) FILTER (WHERE polarity = 'bad') AS nw FROM v),
tk AS (SELECT review_id, stars, coalesce({_words('text')}, []) AS t FROM r),
f AS (SELECT review_id, stars, t, pw, nw,
        list_transform(range(1, len(t) + 1), lambda i: i >= 4 AND (list_contains({_NEGATORS_SQL}, t[i - 1])
            OR list_contains({_NEGATORS_SQL}, t[i - 2]) OR list_contains({_NEGATORS_SQL}, t[i - 3]))) AS negated
      FROM tk CROSS JOIN words)
SELECT review_id, stars,
  CAST(len(list_filter(range(1, len(t) + 1), lambda i: coalesce(list_contains(pw, t[i]), false) AND NOT negated[i])) AS INTEGER) AS pos,
  CAST(len(list_filter(range(1, len(t) + 1), lambda i: coalesce(list_contains(pw, t[i]), false) AND negated[i]))
     + len(list_filter(t, lambda x: coalesce(list_contains(nw, x), false))) AS INTEGER) AS neg,
  CAST(len(t) AS INTEGER) AS total
FROM f
"""

_SPACES_TOP_CTE = f"""
r AS (SELECT DISTINCT ON (review_id) review_id, stars, text FROM reviews),
p AS (SELECT CASE WHEN stars >= 4 THEN 'good' WHEN stars <= 2 THEN 'bad' END AS polarity, {_spaces('text')} AS t
      FROM r WHERE text IS NOT NULL)
"""

EXCLUSIVE_NGRAM_COUNTS_SQL = f"""
WITH {_SPACES_TOP_CTE},
c AS (SELECT polarity, gram, count(*) AS n FROM (SELECT polarity, unnest(t) AS gram FROM p WHERE polarity IS NOT NULL) GROUP BY 1, 2),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY polarity ORDER BY n DESC, gram ASC) AS rk FROM c) WHERE rk <= 1000)
SELECT t1.polarity, t1.gram, t1.n FROM top t1
WHERE NOT EXISTS (SELECT 1 FROM top t2 WHERE t2.polarity <> t1.polarity AND t2.gram = t1.gram)
"""

TSV_REPORT_ROUND_TRIP_SQL = f"""
WITH {_SPACES_TOP_CTE},
g AS (SELECT polarity, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS gram
      FROM p WHERE polarity IS NOT NULL AND len(t) >= 2),
c AS (SELECT polarity, gram, count(*) AS n FROM g GROUP BY 1, 2)
SELECT polarity, gram, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY polarity ORDER BY n DESC, gram ASC) AS rank FROM c)
WHERE rank <= 1000
"""


def review_polarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and bad labels of distinct reviews; 3-star and unrated reviews absent."""
    return N.review_polarity(Tables(spark, data_dir).reviews)


def tokenize_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three token modes of every distinct review."""
    return N.tokenize_reviews(Tables(spark, data_dir).reviews)


def ngram_counts_job(spark: SparkSession, data_dir: str, length: int = 2, mode: str = "words") -> DataFrame:
    """Occurrences of every n-gram over all review text."""
    return N.ngram_counts(Tables(spark, data_dir).reviews, length, mode)


def ngram_totals_job(spark: SparkSession, data_dir: str, length: int = 2, mode: str = "words") -> DataFrame:
    """All n-gram occurrences per polarity."""
    return N.ngram_totals(Tables(spark, data_dir).reviews, length, mode)


def _write_polarity_reports(top: DataFrame, totals: DataFrame | None, path: str) -> None:
    """One folder per polarity: an optional ``Total`` line, then ``gram, n`` in rank order."""
    body = top.select("polarity", "gram", F.col("n").cast("long").alias("n"), F.col("rank").alias("_order"))
    if totals is not None:
        head = totals.select("polarity", F.lit("Total").alias("gram"), F.col("total").alias("n"), F.lit(0).alias("_order"))
        body = head.unionByName(body)
    write_tsv_report(body, path, order_by=["_order"], partition_by=partition_label("polarity", "polarity"), columns=["gram", "n"])


def top_ngrams_by_polarity_report(
    spark: SparkSession, data_dir: str, k: int = 2000, length: int = 2, mode: str = "words"
) -> DataFrame:
    """Top grams of good and bad reviews; one report per polarity headed by the ``Total`` line."""
    t, out = open_job(spark, data_dir, "top_ngrams_by_polarity")
    counts = materialize(N.polarity_ngram_counts(t.reviews, length, mode))
    top = materialize(N.top_k_per_polarity(counts, k))
    _write_polarity_reports(top, counts.groupBy("polarity").agg(F.sum("n").alias("total")), out)
    return top


def category_ngram_counts_report(
    spark: SparkSession, data_dir: str, category: str = "Restaurants", k: int = 1000, length: int = 1, mode: str = "words"
) -> DataFrame:
    """Top words of good and bad reviews of one category; one file per polarity."""
    t, out = open_job(spark, data_dir, "category_ngram_counts")
    members = N.reviews_in_category(t.reviews, t.businesses, category)
    top = materialize(N.top_k_per_polarity(materialize(N.polarity_ngram_counts(members, length, mode)), k))
    _write_polarity_reports(top, None, f"{out}/{file_label(category)}_{length}")
    return top


def exclusive_ngram_counts_report(
    spark: SparkSession, data_dir: str, k: int = 1000, length: int = 1, mode: str = "spaces"
) -> DataFrame:
    """Grams on only one of the good and bad top lists; one filtered file per polarity."""
    t, out = open_job(spark, data_dir, "exclusive_ngram_counts")
    counts = materialize(N.polarity_ngram_counts(t.reviews, length, mode))
    result = materialize(N.exclusive_ngram_counts(materialize(N.top_k_per_polarity(counts, k))))
    write_tsv_report(
        result, out, order_by=[F.col("n").desc(), F.col("gram").asc()],
        partition_by=partition_label("polarity", "polarity"), columns=["gram", "n"],
    )
    return result


def exclusive_phrases_by_length_report(
    spark: SparkSession, data_dir: str, k: int = 2000, good_limit: int | None = 1000, bad_limit: int | None = None,
    lengths: tuple[int, ...] = (1, 2, 3, 4), mode: str = "words",
) -> DataFrame:
    """Phrases that only good or only bad reviews use often, per phrase length.

    For each length the ``k`` most frequent phrases of either side are listed and cut to
    that side's limit; phrases on both lists drop out. Writes a file of ``phrase:count``
    lines for each length and side.
    """
    t, out = open_job(spark, data_dir, "exclusive_phrases_by_length")
    counts = frequent_phrases(materialize(N.polarity_texts(t.reviews).select("polarity", "text")), lengths, k, mode)
    limit = F.when(F.col("polarity") == "good", F.lit(k if good_limit is None else good_limit)).otherwise(k if bad_limit is None else bad_limit)
    found = None
    for length in lengths:
        top = materialize(N.top_k_per_polarity(counts.where(F.col("length") == length), k).where(F.col("rank") <= limit))
        only = N.exclusive_ngram_counts(top).select(F.lit(length).alias("length"), "*")
        found = only if found is None else found.unionByName(only)
    order = Window.partitionBy("length", "polarity").orderBy(F.col("n").desc(), F.col("gram").asc())
    result = materialize(found.withColumn("rank", F.row_number().over(order).cast("int")))
    report = F.concat_ws("-", "polarity", F.col("length").cast("string")).alias("report")
    lines = result.select(report, "rank", F.concat("gram", F.lit(":"), F.col("n").cast("string")).alias("value"))
    lines.repartition("report").sortWithinPartitions("report", "rank").select("report", "value").write.partitionBy("report").text(out)
    return result


def cohort_vocabulary_job(
    spark: SparkSession, data_dir: str, n: int = 1000, category: str = "Restaurants", city: str = "",
    n_sample: int = 5000, n_words: int = 500,
) -> DataFrame:
    """Good-only and bad-only words of the top restaurants' reviews; writes both word lists."""
    t, out = open_job(spark, data_dir, "cohort_vocabulary")
    cohort = B.top_business_cohort(t.businesses, n, category, city)
    texts = S.polarity_word_texts(cohort_subset(t.reviews, cohort))
    result = materialize(S.learned_vocabulary(texts, n_sample, n_words, mode="alpha"))
    for side in ("good", "bad"):
        write_lines(result.where(F.col("polarity") == side), "word", f"{out}/{side}_words", order_by=["rank"])
    return result


def learned_lexicon(reviews: DataFrame, n_sample: int = 5000, n_words: int = 500) -> DataFrame:
    """Lexicon learned from all reviews in 'words' mode: good-only words positive, bad-only negative."""
    return S.vocabulary_as_lexicon(S.learned_vocabulary(S.polarity_word_texts(reviews), n_sample, n_words, mode="words"))


def learned_lexicon_features_job(spark: SparkSession, data_dir: str, n_sample: int = 5000, n_words: int = 500) -> DataFrame:
    """Lexicon features of every review scored with a lexicon learned from the reviews."""
    t = Tables(spark, data_dir)
    lexicon = materialize(learned_lexicon(t.reviews, n_sample, n_words))
    return S.lexicon_features(t.reviews, lexicon)


def lexicon_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stripped ``(word, polarity)`` pairs of the sentiment lexicon."""
    return load_lexicon(Tables(spark, data_dir).sentiment_words)


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon features of every distinct review with the supplied lexicon."""
    t = Tables(spark, data_dir)
    return S.lexicon_features(t.reviews, load_lexicon(t.sentiment_words))


def review_lexicon_features_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-review lexicon features; writes the headerless TSV feature file."""
    _, out = open_job(spark, data_dir, "review_lexicon_features")
    result = materialize(review_features(spark, data_dir))
    write_tsv_report(result, out)
    return result


def star_mix_by_positive_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each rating per rounded positive-word ratio."""
    return S.star_mix_by_positive_ratio(review_features(spark, data_dir))


def business_monthly_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly lexicon sentiment per business."""
    t = Tables(spark, data_dir)
    return S.business_monthly_sentiment(t.reviews, load_lexicon(t.sentiment_words))


def approx_top_ngrams_by_polarity_job(spark: SparkSession, data_dir: str, k: int = 1000, length: int = 2) -> DataFrame:
    """Approximate top bigrams per polarity from one-pass frequent-item summaries."""
    return A.approx_top_ngrams_by_polarity(Tables(spark, data_dir).reviews, k, length, "words")


TOP_NGRAMS_SCHEMA = T.StructType(
    [
        T.StructField("polarity", T.StringType()),
        T.StructField("gram", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("rank", T.IntegerType()),
    ]
)


def tsv_report_round_trip_job(spark: SparkSession, data_dir: str, k: int = 1000, length: int = 2, mode: str = "spaces") -> DataFrame:
    """Writes the spaces-mode bigram report per polarity as TSV and returns it as read back."""
    t, out = open_job(spark, data_dir, "tsv_report_round_trip")
    top = N.top_k_per_polarity(materialize(N.polarity_ngram_counts(t.reviews, length, mode)), k)
    write_tsv_report(top, out, order_by=["rank"], partition_by=partition_label("polarity", "polarity"))
    return read_tsv_report(spark, out, TOP_NGRAMS_SCHEMA)


PHRASES_BY_ASSOCIATION_SQL = f"""
WITH g AS ({NGRAM_COUNTS_SQL}),
p AS (SELECT gram, n, sum(n) OVER () AS t, sum(n) OVER (PARTITION BY split_part(gram, ' ', 1)) AS r,
             sum(n) OVER (PARTITION BY split_part(gram, ' ', 2)) AS c FROM g),
e AS (SELECT gram, n, list_zip([n, r - n, c - n, t - r - c + n], [r * c / t, r * (t - c) / t, (t - r) * c / t, (t - r) * (t - c) / t]) AS cells
      FROM p WHERE n * t > r * c),
s AS (SELECT gram, n, round(2 * list_sum([CASE WHEN x[1] > 0 THEN x[1] * ln(x[1] / x[2]) ELSE 0 END FOR x IN cells]), 3) AS score FROM e)
SELECT *, row_number() OVER (ORDER BY score DESC, gram) AS rank FROM s QUALIFY rank <= 2000
"""


def phrases_by_association_job(spark: SparkSession, data_dir: str, k: int = 2000) -> DataFrame:
    """The two-word phrases of all reviews that are set ones rather than chance neighbours."""
    return N.phrases_by_association(materialize(N.ngram_counts(Tables(spark, data_dir).reviews)), k)
