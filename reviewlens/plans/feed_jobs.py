"""Raw-feed jobs: the batch ingest and its continuous counterparts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.dates import month_of
from reviewlens.operators import reviews as R
from reviewlens.plans.common import open_job
from reviewlens.sources import feed, versions
from reviewlens.sources.storage import output_root
from reviewlens.sources.tables import Tables, table_path
from reviewlens.streaming import feed_stream as FS


# Status of each raw line in DuckDB: a line is read when it is one JSON object;
# type and entity id count only when they are JSON strings.
INGEST_RAW_FEED_SQL = """
WITH l AS (SELECT line_id, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
           FROM raw_lines),
o AS (SELECT line_id, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j FROM l),
t AS (SELECT line_id, j, CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN j ->> '$.type' END AS type FROM o),
k AS (SELECT *, CASE type WHEN 'review' THEN '$.review_id' WHEN 'business' THEN '$.business_id'
                          WHEN 'checkin' THEN '$.business_id' WHEN 'user' THEN '$.user_id' WHEN 'tip' THEN '$.user_id' END AS key
      FROM t)
SELECT line_id, type,
       CASE WHEN key IS NOT NULL AND json_type(j, key) = 'VARCHAR' THEN json_extract_string(j, key) END AS entity_id,
       CASE WHEN j IS NULL OR type IS NULL THEN 'malformed'
            WHEN type IN ('business', 'user', 'review', 'tip') THEN 'ok' ELSE 'unknown_type' END AS status
FROM k
"""


# Routed review lines with string business and review ids, in DuckDB.
_REVIEW_LINES_CTE = f"""
s AS ({INGEST_RAW_FEED_SQL}),
rv AS (SELECT s.line_id, CAST(r.received_at AS TIMESTAMP) AS received_at, CAST(r.line AS JSON) AS j
       FROM s JOIN raw_lines r USING (line_id) WHERE s.status = 'ok' AND s.type = 'review'),
ids AS (SELECT *, CASE WHEN json_type(j, '$.business_id') = 'VARCHAR' THEN j ->> '$.business_id' END AS business_id,
               CASE WHEN json_type(j, '$.review_id') = 'VARCHAR' THEN j ->> '$.review_id' END AS review_id FROM rv)
"""

STREAM_BUSINESS_REVIEW_COUNTS_SQL = f"""
WITH {_REVIEW_LINES_CTE}
SELECT business_id, count(DISTINCT review_id) AS n_reviews, max(received_at) AS last_received
FROM ids WHERE business_id IS NOT NULL AND review_id IS NOT NULL GROUP BY 1
"""

# Rated and dated reviews of the feed, the first line of each, in DuckDB.
_STAR_RECORDS_CTE = f"""{_REVIEW_LINES_CTE},
v AS (SELECT line_id, business_id, review_id,
             CASE WHEN json_type(j, '$.stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       AND CAST(j -> '$.stars' AS DOUBLE) = floor(CAST(j -> '$.stars' AS DOUBLE))
                  THEN CAST(CAST(j -> '$.stars' AS DOUBLE) AS INTEGER) END AS stars,
             CASE WHEN json_type(j, '$.date') = 'VARCHAR' THEN j ->> '$.date' END AS date
      FROM ids WHERE business_id IS NOT NULL AND review_id IS NOT NULL),
d AS (SELECT DISTINCT ON (review_id) business_id, review_id, stars,
             CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
                  THEN substr(date, 1, 7) END AS month
      FROM v WHERE stars IS NOT NULL
        AND regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
      ORDER BY review_id, line_id)
"""

_STAR_COUNTS = """
SELECT business_id, month, count(*) AS total,
       count(*) FILTER (WHERE stars = 5) AS star5, count(*) FILTER (WHERE stars = 4) AS star4,
       count(*) FILTER (WHERE stars = 3) AS star3, count(*) FILTER (WHERE stars = 2) AS star2,
       count(*) FILTER (WHERE stars NOT IN (2, 3, 4, 5)) AS star1
"""

STREAM_MONTHLY_STAR_HISTOGRAM_SQL = f"WITH {_STAR_RECORDS_CTE} {_STAR_COUNTS} FROM d GROUP BY 1, 2"

REFRESH_STAR_HISTOGRAM_SQL = f"""
WITH {_STAR_RECORDS_CTE},
old AS (SELECT DISTINCT business_id, review_id, stars, substr(date, 1, 7) AS month FROM reviews
        WHERE stars IS NOT NULL AND regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL),
f AS (SELECT * FROM old UNION ALL SELECT business_id, review_id, stars, month FROM d WHERE review_id NOT IN (SELECT review_id FROM reviews))
{_STAR_COUNTS} FROM f GROUP BY 1, 2
"""


def ingest_raw_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses the feed once, writes each line to its entity's folder or the quarantine; returns line statuses."""
    t, out = open_job(spark, data_dir, "ingest_raw_feed")
    feed.routed_lines(feed.parse_feed(t.raw_lines)).write.partitionBy("route").parquet(f"{out}/lines")
    return feed.routed_table(feed.read_routed(spark, f"{out}/lines"), "status")


def stream_ingest_raw_feed_job(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the continuous ingest over the feed until it is consumed; returns line statuses."""
    _, out = open_job(spark, data_dir, "stream_ingest_raw_feed")
    return FS.ingest_feed_stream(spark, table_path(data_dir, "raw_lines"), f"{out}/tables", f"{out}/checkpoint", max_files_per_trigger)


def stream_business_review_counts_job(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running distinct-review counts and latest arrival per business from the feed."""
    _, out = open_job(spark, data_dir, "stream_business_review_counts")
    FS.await_all(FS.start_business_review_counts(
        spark, table_path(data_dir, "raw_lines"), f"{out}/state", f"{out}/checkpoint", max_files_per_trigger
    ))
    return FS.business_review_counts_result(spark, f"{out}/state")


def stream_monthly_star_histogram_job(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly star histogram maintained from the feed's review records."""
    _, out = open_job(spark, data_dir, "stream_monthly_star_histogram")
    FS.start_monthly_star_histogram(
        spark, table_path(data_dir, "raw_lines"), f"{out}/state", f"{out}/checkpoint", max_files_per_trigger
    ).awaitTermination()
    return FS.monthly_star_histogram_result(spark, f"{out}/state")


def checkins_by_weekday_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins per business, weekday and hour, from the feed's check-in records."""
    return feed.checkin_counts(feed.parse_feed(Tables(spark, data_dir).raw_lines))


def first_star_records(raw: DataFrame) -> DataFrame:
    """``(review_id, business_id, month, stars)`` of the feed's rated and dated reviews, from the first line of each."""
    rows = FS.review_records(feed.parse_feed(raw)).select("review_id", "line_id", "business_id", month_of("date").alias("month"), "stars")
    rows = rows.where(F.col("stars").isNotNull() & F.col("month").isNotNull())
    first = rows.groupBy("review_id").agg(F.min(F.struct("line_id", "business_id", "month", "stars")).alias("r"))
    return first.select("review_id", "r.business_id", "r.month", "r.stars")


def refresh_star_histogram_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Adds the feed's new reviews to the saved monthly star histogram and returns what is saved now.

    The histogram is kept at ``table``, by default in a folder of its own for each ``data_dir`` below the output
    root; the first run builds it from the reviews table. A version keeps the ids of the feed reviews that it added.
    A review is new if neither the reviews table nor a version has its id, so a second run adds nothing, and
    then no version is written. Large tables are only searched for the feed's ids, never sorted by them.
    """
    t = Tables(spark, data_dir)
    table = table or f"{output_root(spark)}/star_histogram/{hashlib.sha256(data_dir.encode()).hexdigest()[:20]}"
    done = versions.complete_versions(spark, table, "histogram")
    if not done:
        done = [versions.new_version(table, [])]
        R.monthly_star_histogram(t.reviews).write.parquet(f"{done[0]}/histogram")
    saved = spark.read.parquet(f"{done[-1]}/histogram")
    _, out = open_job(spark, data_dir, "refresh_star_histogram")
    first_star_records(t.raw_lines).write.parquet(f"{out}/feed_reviews")
    arrived = spark.read.parquet(f"{out}/feed_reviews")
    known = t.reviews.select("review_id").join(arrived.select("review_id"), "review_id", "left_semi")
    if len(done) > 1:
        known = known.unionByName(spark.read.parquet(*[f"{v}/added" for v in done[1:]]).select("review_id"))
    version = versions.new_version(table, done)
    arrived.join(known, "review_id", "left_anti").write.parquet(f"{out}/new_reviews")
    new = spark.read.schema(arrived.schema).parquet(f"{out}/new_reviews")
    if new.isEmpty():
        return saved
    new.select("review_id").write.parquet(f"{version}/added")
    counts = new.groupBy("business_id", "month").agg(F.count("*").alias("total"), *R.star_bucket_counts(F.col("stars")))
    R.merged_histograms(saved, counts).write.parquet(f"{version}/histogram")
    return spark.read.parquet(f"{version}/histogram")
