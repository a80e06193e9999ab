"""Properties of the physical plans: pruned scans, no Python in hot paths, one tokenizer copy."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from reviewlens.operators import approx as A
from reviewlens.operators import business as B
from reviewlens.operators import ngrams as N
from reviewlens.operators import reviews as R
from reviewlens.operators import sentiment as S
from reviewlens.operators import users as U
from reviewlens.sources.lexicon import load_lexicon
from reviewlens.sources.tables import Tables


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return Tables(spark, sf001)


def test_scans_read_only_needed_columns(tables):
    plan = _plan(R.review_length_by_city(tables.reviews, tables.businesses))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert "struct<review_id:string,business_id:string,text:string>" in schemas
    assert "struct<business_id:string,city:string>" in schemas
    assert all("votes" not in s and "user_id" not in s for s in schemas)


def test_polarity_filter_reaches_the_scan(tables):
    executed = _executed(N.top_ngrams_by_polarity(tables.reviews, 100, 2, "words"))
    assert re.search(r"DataFilters: \[isnotnull\(text", executed)


def test_one_tokenizer_copy_per_polarity_branch(tables):
    optimized = _optimized(N.top_ngrams_by_polarity(tables.reviews, 100, 2, "words"))
    assert optimized.count("regexp_extract_all") == 2


def test_lexicon_scoring_tokenizes_once_and_stays_in_the_jvm(tables):
    features = S.lexicon_features(tables.reviews, load_lexicon(tables.sentiment_words))
    executed = _executed(features)
    assert _optimized(features).count("regexp_extract_all") == 1
    assert "EvalPython" not in executed
    # The reviews are moved once; the other shuffle merges the lexicon's repeated words.
    assert re.findall(r" Exchange (\w+\(\w+)", executed) == ["hashpartitioning(review_id", "hashpartitioning(word"]


@pytest.mark.parametrize(
    "build",
    [
        lambda t: U.users_by_home_city(U.user_home_city(t.reviews, t.businesses)),
        lambda t: R.monthly_star_histogram(t.reviews),
        lambda t: R.city_category_rating_summary(t.businesses, t.reviews),
        lambda t: N.ngram_counts(t.reviews, 2),
        lambda t: A.approx_distinct_reviewers_by_city(t.reviews, t.businesses),
        lambda t: B.category_counts_top_cities(t.businesses, 5),
    ],
)
def test_no_python_evaluation(tables, build):
    executed = _executed(build(tables))
    assert "EvalPython" not in executed and "MapInPandas" not in executed


def test_reviews_fold_to_businesses_before_the_join(tables):
    executed = _executed(R.review_length_by_category(tables.reviews, tables.businesses))
    join = executed.index("Join")
    assert "HashAggregate(keys=[business_id" in executed[join:]


def test_home_city_partitions_by_user_once(tables):
    executed = _executed(U.user_home_city(tables.reviews, tables.businesses))
    assert len(re.findall(r"Exchange hashpartitioning\(user_id#\d+, \d+\)", executed)) == 1
    assert "WindowGroupLimit" in executed
