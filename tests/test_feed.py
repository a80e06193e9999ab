"""Raw feed parsing, routing and the continuous ingest with stops and restarts."""

from __future__ import annotations

import json
import os

import duckdb
import pyarrow.parquet as pq

import brute
from reviewlens.sources import feed
from reviewlens.sources.tables import RAW_LINES, read_table
from reviewlens.streaming import feed_stream as FS

# Made-up feed lines: valid records, wrong field kinds, truncation and other types.
LINES = [
    '{"type": "review", "review_id": "R1", "business_id": "B1", "user_id": "U1", "stars": 4.0, "date": "2015-01-02", "text": "ok"}',
    '{"type": "review", "review_id": "R2", "business_id": "B1", "user_id": "U1", "stars": "4", "date": "2015-01-02"}',
    '{"type": "review", "review_id": "R3", "business_id": "B1", "stars": 4.5, "votes": {"funny": "x", "useful": 2, "cool": 1}}',
    '{"type": "review", "review_id": "R4", "business_id": 7, "stars": 5, "text": 12}',
    '{"type": "business", "business_id": "B1", "name": "N", "review_count": 3.0, "categories": ["A", 1, null], "open": true, "stars": 4}',
    '{"type": "user", "user_id": "U1", "elite": [2015, "2016"], "yelping_since": "2014-01"}',
    '{"type": "tip", "user_id": "U1", "business_id": "B1", "text": "t", "likes": 0}',
    '{"type": "checkin", "business_id": "B1", "checkin_info": {"1-2": 3}}',
    '{"type": "other"}',
    '{"type": 5, "review_id": "R9"}',
    '{"review_id": "R10"}',
    '{"type": "review", "review_id": "R11"',
    "[1, 2]",
    '  {"type": "tip", "user_id": "U2", "business_id": "B2"}  ',
    '{"type": "review", "review_id": "R12", "business_id": "B1", "stars": null, "date": null}',
]


def _raw(spark, lines, start=1):
    return spark.createDataFrame(
        [(start + i, None, line) for i, line in enumerate(lines)], RAW_LINES
    )


def test_status_match_plain_python(spark):
    got = {r.line_id: (r.status, r.type, r.entity_id) for r in feed.feed_status(feed.parse_feed(_raw(spark, LINES))).collect()}
    assert got == {i + 1: brute.parse_line(line) for i, line in enumerate(LINES)}


def test_a_line_is_exactly_one_object(spark):
    tip = '{"type": "tip", "user_id": "U1"}'
    # Made-up line ends and trailing content.
    lines = {tip + "\r": "ok", "\t" + tip + "\t\n": "ok", tip + ' {"x": 1}': "malformed", tip + "}": "malformed",
             tip + ", 1": "malformed", tip + "] [": "malformed", tip + ", 1] ": "malformed", "": "malformed", "5": "malformed"}
    got = {r.line_id: r.status for r in feed.parse_feed(_raw(spark, [*lines, None])).collect()}
    assert [got[i + 1] for i in range(len(got))] == [*lines.values(), "malformed"]


def test_an_empty_feed_gives_empty_tables(spark, scratch_dir):
    feed.routed_lines(feed.parse_feed(_raw(spark, []))).write.partitionBy("route").parquet(f"{scratch_dir}/lines")
    lines = feed.read_routed(spark, f"{scratch_dir}/lines")
    assert all(feed.routed_table(lines, name).count() == 0 for name in ("status", "quarantine", *feed.ROUTED_TYPES))


def test_field_kinds_and_review_stars(spark):
    parsed = feed.parse_feed(_raw(spark, LINES))
    reviews = {r.review_id: r for r in feed.entity_rows(parsed, "review").collect()}
    assert reviews["R1"].stars == 4 and reviews["R2"].stars is None and reviews["R3"].stars is None
    assert reviews["R4"].business_id is None and reviews["R4"].text is None and reviews["R4"].stars == 5
    assert reviews["R3"].votes.funny is None and reviews["R3"].votes.useful == 2
    assert reviews["R12"].stars is None and reviews["R12"].date is None
    biz = feed.entity_rows(parsed, "business").first()
    assert biz.review_count is None and biz.categories == ["A", None, None] and biz.open is True and biz.stars == 4.0
    user = feed.entity_rows(parsed, "user").first()
    assert user.elite == [2015, None]
    assert feed.quarantine_rows(parsed).count() == sum(1 for line in LINES if brute.parse_line(line)[0] != "ok")


def test_real_feed_status_match_plain_python(spark, odd_dir):
    lines = duckdb.sql(f"SELECT line_id, line FROM '{odd_dir}/raw_lines.parquet'").fetchall()
    got = {r.line_id: (r.status, r.type, r.entity_id) for r in feed.feed_status(feed.parse_feed(read_table(spark, odd_dir, "raw_lines"))).collect()}
    assert got == {i: brute.parse_line(line) for i, line in lines}


def test_real_review_stars_match_plain_python(spark, odd_dir):
    lines = duckdb.sql(f"SELECT line FROM '{odd_dir}/raw_lines.parquet'").fetchall()
    want = {}
    for (line,) in lines:
        status, typ, rid = brute.parse_line(line)
        if status == "ok" and typ == "review":
            want.setdefault(rid, set()).add(brute.review_stars(json.loads(line).get("stars")))
    parsed = feed.parse_feed(read_table(spark, odd_dir, "raw_lines"))
    for r in feed.entity_rows(parsed, "review").collect():
        assert r.stars in want[r.review_id]


def _split_feed(data_dir, folder, parts):
    table = pq.read_table(f"{data_dir}/raw_lines.parquet").sort_by("line_id")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i:02d}.parquet"
        paths.append((path, table.slice(i * size, size)))
    return paths


def _batch_histogram(spark, data_dir):
    from pyspark.sql import functions as F

    from reviewlens.functions.dates import month_of
    from reviewlens.operators.reviews import star_bucket_counts

    parsed = feed.parse_feed(read_table(spark, data_dir, "raw_lines"))
    rows = FS.review_records(parsed).select("business_id", "review_id", "stars", month_of("date").alias("month"))
    rows = rows.where(F.col("stars").isNotNull() & F.col("month").isNotNull()).dropDuplicates(["review_id"])
    return rows.groupBy("business_id", "month").agg(F.count(F.lit(1)).alias("total"), *star_bucket_counts(F.col("stars")))


def test_stream_restart_gives_batch_results(spark, sf001, scratch_dir):
    from pyspark.sql import functions as F

    source = f"{scratch_dir}/feed"
    os.makedirs(source)
    parts = _split_feed(sf001, source, 4)
    for path, part in parts[:2]:
        pq.write_table(part, path)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"

    def run():
        FS.start_feed_ingest(spark, source, f"{out}/tables", f"{ckpt}/ingest", max_files_per_trigger=1).awaitTermination()
        FS.await_all(FS.start_business_review_counts(spark, source, f"{out}/counts", f"{ckpt}/counts", max_files_per_trigger=1))
        FS.start_monthly_star_histogram(spark, source, f"{out}/hist", f"{ckpt}/hist", max_files_per_trigger=1).awaitTermination()

    run()
    first = FS.read_feed_output(spark, f"{out}/tables", "status").count()
    assert 0 < first < read_table(spark, sf001, "raw_lines").count()
    for path, part in parts[2:]:
        pq.write_table(part, path)
    run()
    run()

    batch = feed.parse_feed(read_table(spark, sf001, "raw_lines"))
    status = FS.read_feed_output(spark, f"{out}/tables", "status")
    assert sorted(status.collect()) == sorted(feed.feed_status(batch).collect())
    for entity in feed.ROUTED_TYPES:
        assert sorted(FS.read_feed_output(spark, f"{out}/tables", entity).collect()) == sorted(feed.entity_rows(batch, entity).collect())
    assert FS.read_feed_output(spark, f"{out}/tables", "quarantine").count() == feed.quarantine_rows(batch).count()

    reviews = FS.review_records(batch)
    want_counts = reviews.groupBy("business_id").agg(
        F.countDistinct("review_id").alias("n_reviews"), F.max("received_at").alias("last_received")
    )
    assert sorted(FS.business_review_counts_result(spark, f"{out}/counts").collect()) == sorted(want_counts.collect())
    got_hist = FS.monthly_star_histogram_result(spark, f"{out}/hist")
    assert sorted(got_hist.collect()) == sorted(_batch_histogram(spark, sf001).select(*got_hist.columns).collect())


def test_stream_jobs_on_whole_feed(spark, odd_dir):
    from reviewlens.plans import feed_jobs

    batch = feed_jobs.ingest_raw_feed_job(spark, odd_dir)
    streamed = feed_jobs.stream_ingest_raw_feed_job(spark, odd_dir)
    assert sorted(batch.collect()) == sorted(streamed.collect())
    hist = feed_jobs.stream_monthly_star_histogram_job(spark, odd_dir)
    assert sorted(hist.collect()) == sorted(_batch_histogram(spark, odd_dir).select(*hist.columns).collect())
    assert feed_jobs.stream_business_review_counts_job(spark, odd_dir).count() > 0
