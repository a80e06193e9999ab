"""Continuous ingest of the raw feed and running aggregates over its review records.

Sources are Structured Streaming file sources over the feed's Parquet files.
Sinks are restartable without loss or duplication:

* The ingest parses each line once and appends it to the folder of its route with
  the file sink, whose commit log makes each micro-batch appear exactly once. The
  entity tables, the quarantine and the per-line status are read from there.
* Running aggregates (update mode) go through ``foreachBatch``: every batch
  writes its changed rows into a folder named by batch id and a fresh attempt
  id. A batch replayed after a restart writes a second, identical attempt;
  readers keep the latest batch per key, so replays never double count and
  nothing is ever deleted.

State lives in the checkpoint folder; aggregate state is keyed by business
(and, for de-duplication, by review), so it is spread over all tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.dates import month_of
from reviewlens.operators.reviews import star_bucket_counts
from reviewlens.sources import feed
from reviewlens.sources.tables import RAW_LINES


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the streaming file source accepts: folders as they are, a single file as a glob."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/{{{name}}}"


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed as a stream of ``(line_id, received_at, line)`` rows."""
    reader = spark.readStream.schema(RAW_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def start_feed_ingest(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the query that parses each line once and appends it to its route's folder."""
    lines = feed.routed_lines(feed.parse_feed(read_feed_stream(spark, source, max_files_per_trigger)))
    writer = lines.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append").partitionBy("route")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start(out)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for every query to finish (``availableNow`` queries stop when caught up)."""
    for q in queries:
        q.awaitTermination()


def read_feed_output(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A committed output table of the feed ingest: ``status``, ``quarantine`` or an entity type."""
    return feed.routed_table(feed.read_routed(spark, out), name)


def ingest_feed_stream(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest until the feed is consumed; returns the per-line status table."""
    start_feed_ingest(spark, source, out, checkpoint, max_files_per_trigger).awaitTermination()
    return read_feed_output(spark, out, "status")


def review_records(parsed: DataFrame) -> DataFrame:
    """Routed review lines with non-null business and review ids, plus the arrival time."""
    rows = feed.entity_rows(parsed, "review", keep=("line_id", "received_at"))
    return rows.where(F.col("business_id").isNotNull() & F.col("review_id").isNotNull())


def _versioned_sink(out: str):
    """``foreachBatch`` writer of changed rows into ``batch_id=N/attempt=<uuid>`` folders."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(
            f"{out}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        )

    return write


def latest_versions(spark: SparkSession, out: str, keys: Sequence[str]) -> DataFrame:
    """Latest committed row per key from a versioned sink (replayed attempts are identical)."""
    rows = spark.read.option("recursiveFileLookup", "true").parquet(out)
    latest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).drop("_r", "batch_id")


def _start_update_query(rows: DataFrame, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_versioned_sink(out))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def start_business_review_counts(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Two stateful queries: distinct reviews per business, and latest arrival per business."""
    reviews = review_records(feed.parse_feed(read_feed_stream(spark, source, max_files_per_trigger)))
    counts = reviews.dropDuplicates(["business_id", "review_id"]).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews")
    )
    latest = reviews.groupBy("business_id").agg(F.max("received_at").alias("last_received"))
    return [
        _start_update_query(counts, f"{out}/counts", f"{checkpoint}/counts", available_now),
        _start_update_query(latest, f"{out}/latest", f"{checkpoint}/latest", available_now),
    ]


def business_review_counts_result(spark: SparkSession, out: str) -> DataFrame:
    """``(business_id, n_reviews, last_received)`` from the committed running state."""
    counts = latest_versions(spark, f"{out}/counts", ["business_id"])
    latest = latest_versions(spark, f"{out}/latest", ["business_id"])
    return counts.join(latest, "business_id", "inner").select(
        "business_id", F.col("n_reviews").cast("long"), "last_received"
    )


def monthly_star_records(parsed: DataFrame) -> DataFrame:
    """Review records with an integral rating and a real ``yyyy-MM-dd`` date, with ``month``."""
    rows = review_records(parsed).select("business_id", "review_id", "stars", month_of("date").alias("month"))
    return rows.where(F.col("stars").isNotNull() & F.col("month").isNotNull())


def start_monthly_star_histogram(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stateful query keeping the monthly star histogram; each review id counts once."""
    records = monthly_star_records(feed.parse_feed(read_feed_stream(spark, source, max_files_per_trigger)))
    hist = records.dropDuplicates(["review_id"]).groupBy("business_id", "month").agg(
        F.count(F.lit(1)).alias("total"), *star_bucket_counts(F.col("stars"))
    )
    return _start_update_query(hist, out, checkpoint, available_now)


def monthly_star_histogram_result(spark: SparkSession, out: str) -> DataFrame:
    """The committed histogram rows."""
    rows = latest_versions(spark, out, ["business_id", "month"])
    return rows.select("business_id", "month", *[F.col(c).cast("long") for c in ("total", "star5", "star4", "star3", "star2", "star1")])
