"""Property tests on generated review rows: counters add up and results ignore partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import rows_of
from reviewlens.operators import ngrams as N
from reviewlens.operators import reviews as R

_WORDS = st.sampled_from(["good", "bad", "not", "the", "Food", "café", "-", "a+", "", "  ", "ok!"])
_TEXT = st.one_of(st.none(), st.lists(_WORDS, max_size=8).map(" ".join))
_DATE = st.one_of(st.none(), st.sampled_from(["2015-01-03", "2015-02-28", "2015-02-30", "2015-1-03", "2016-12-31"]))
_ROW = st.tuples(
    st.sampled_from([f"r{i}" for i in range(12)]),
    st.sampled_from(["b1", "b2", "b3"]),
    st.one_of(st.none(), st.integers(0, 6)),
    _DATE,
    _TEXT,
)
SCHEMA = "review_id string, business_id string, stars int, date string, text string"
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _consistent(rows):
    """Repeated review ids carry identical rows, as in delivered data."""
    first = {}
    for r in rows:
        first.setdefault(r[0], r)
    return [first[r[0]] for r in rows]


@SETTINGS
@given(st.lists(_ROW, min_size=1, max_size=30))
def test_histogram_counters_sum_to_total_and_ignore_partitioning(spark, rows):
    df = spark.createDataFrame(_consistent(rows), SCHEMA)
    hist = R.monthly_star_histogram(df)
    for r in hist.collect():
        assert r.star5 + r.star4 + r.star3 + r.star2 + r.star1 == r.total
    assert rows_of(R.monthly_star_histogram(df.repartition(3))) == rows_of(hist)
    trend = R.monthly_review_trend(df)
    for r in trend.collect():
        assert r.good + r.bad == r.total


@SETTINGS
@given(st.lists(_ROW, min_size=1, max_size=30))
def test_exclusive_lists_are_disjoint(spark, rows):
    df = spark.createDataFrame(_consistent(rows), SCHEMA)
    top = N.top_ngrams_by_polarity(df, 5, 1, "spaces")
    out = N.exclusive_ngram_counts(top).collect()
    good = {r.gram for r in out if r.polarity == "good"}
    bad = {r.gram for r in out if r.polarity == "bad"}
    assert not good & bad
    assert rows_of(N.top_ngrams_by_polarity(df.repartition(4), 5, 1, "spaces")) == rows_of(top)
