"""Streaming queries: each runs its streaming job over the table as a
stream until everything available is processed, then returns the table the
job maintains."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.session import work_dir
from newsflow.sources import merge
from newsflow.sources.tables import Tables, table_path
from newsflow.streaming import jobs

# Files of a micro-batch.  Each batch has fixed costs (state of every partition,
# task results, commits), so their number must follow the data, not its files.
BATCH_SIZE = 1 << 30


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_feed_ingest(spark: SparkSession, base: str, resource: str = "articles") -> DataFrame:
    root = work_dir(spark, "stream-ingest")
    target = os.path.join(root, "landed")
    stream = jobs.table_stream(spark, table_path(base, "feed_pages"), max_bytes_per_trigger=BATCH_SIZE)
    _run(jobs.feed_ingest(stream, target, os.path.join(root, "checkpoint"), resource))
    return merge.read(spark, target).select(
        "id", "title", "news_site", "summary", "published_at", "updated_at", "type", "page_id", "position"
    )


def stream_dedup_articles(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "stream-dedup")
    target = os.path.join(root, "firsts")
    stream = jobs.table_stream(spark, table_path(base, "articles"), max_bytes_per_trigger=BATCH_SIZE)
    _run(jobs.dedup_articles(stream, target, os.path.join(root, "checkpoint")))
    return merge.read(spark, target).select(
        "id", "run_id", "page_offset", "position", "title", "summary", "updated_at"
    )


def stream_upsert_landing(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "stream-upsert")
    target = os.path.join(root, "landed")
    stream = jobs.table_stream(spark, table_path(base, "articles"), max_bytes_per_trigger=BATCH_SIZE)
    _run(jobs.upsert_landing(stream, target, os.path.join(root, "runs"), os.path.join(root, "checkpoint")))
    return merge.read(spark, target).select(
        "id", "title", "news_site", "summary", "published_at", "updated_at", "type", "run_id"
    )


def stream_site_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "stream-daily")
    target = os.path.join(root, "counts")
    stream = jobs.table_stream(spark, table_path(base, "articles"), max_bytes_per_trigger=BATCH_SIZE)
    _run(jobs.site_daily_counts(stream, target, os.path.join(root, "checkpoint")))
    return merge.read(spark, target).select("day", "news_site", "n")


def stream_late_rows(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "stream-late")
    late = os.path.join(root, "late")
    stream = jobs.table_stream(spark, table_path(base, "articles"), max_bytes_per_trigger=BATCH_SIZE)
    _run(jobs.late_rows(stream, late, os.path.join(root, "timely"), os.path.join(root, "checkpoint")))
    columns = "id bigint, run_id bigint, page_offset bigint, position int, lateness_days double"
    if not merge.exists(spark, late):
        return spark.createDataFrame([], columns)
    rows = spark.read.schema(columns).parquet(late)  # without late rows there is no file to take a schema from
    return rows.select("id", "run_id", "page_offset", "position", "lateness_days")  # not the batch that wrote them


def stream_topic_trend(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "stream-trend")
    firsts, trend = os.path.join(root, "firsts"), os.path.join(root, "trend")
    stream = jobs.table_stream(spark, table_path(base, "articles"), max_bytes_per_trigger=BATCH_SIZE)
    taxonomy = Tables(spark, base).taxonomy
    _run(jobs.topic_trend(stream, taxonomy, firsts, trend, os.path.join(root, "checkpoint")))
    return spark.read.parquet(trend).select("month", "category", F.col("n").cast("long").alias("n"))
