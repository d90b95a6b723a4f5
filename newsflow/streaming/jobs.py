"""Streaming jobs.

Every job reads a streaming DataFrame, keeps its source progress in a
checkpoint folder and writes through ``foreachBatch`` into tables whose
writes are idempotent per micro-batch: keyed merges where the best version
wins (re-merging a batch changes nothing), or per-batch partitions that a
replay overwrites.  A restart from the checkpoint therefore neither loses
nor repeats records, whichever micro-batches the rows fell into.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsflow.functions.times import month_start, parse_instant
from newsflow.operators.current import FEED_ORDER
from newsflow.operators.topics import with_topic
from newsflow.operators.upsert import LANDED, VERSION_ORDER
from newsflow.sources import merge
from newsflow.session import configure
from newsflow.sources.feed import RESOURCE_TYPES, parse_pages, unnest

BATCH = "_batch"


def table_stream(spark: SparkSession, path: str, schema=None, max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder, or one file), a
    number of files or a size at a time.  The session is pinned to UTC first,
    as for batch reads."""
    configure(spark)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if path.endswith(".parquet") and not os.path.isdir(path):
        # A single file is streamed through a one-file glob.
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def _start(stream: DataFrame, fn, checkpoint: str, trigger: dict | None, name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def feed_ingest(pages: DataFrame, target: str, checkpoint: str, resource: str = "articles",
                trigger: dict | None = None) -> StreamingQuery:
    """Land each record id of ``resource`` once: its first occurrence in feed
    order (requested_at, page_id, position) over everything seen so far."""
    kind = RESOURCE_TYPES.get(resource, resource)

    def land(batch: DataFrame, epoch: int) -> None:
        recs = unnest(parse_pages(batch.where(F.col("resource") == resource)), ["page_id", "requested_at"])
        recs = recs.where(F.col("id").isNotNull()).withColumn("type", F.lit(kind)).select(
            "id", "title", "news_site", "summary", "published_at", "updated_at", "type",
            "page_id", "position", "requested_at",
        )
        merge.merge(target, recs, ["id"], ["requested_at", "page_id", "position"], keep="min")

    return _start(pages, land, checkpoint, trigger)


def dedup_articles(articles: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the first delivery of each id in feed order; an id delivered
    again later never replaces it."""

    def land(batch: DataFrame, epoch: int) -> None:
        rows = batch.select("id", *[c for c in FEED_ORDER], "title", "summary", "updated_at")
        merge.merge(target, rows, ["id"], FEED_ORDER, keep="min")

    return _start(articles, land, checkpoint, trigger)


def upsert_landing(articles: DataFrame, target: str, runs: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Keep every id at the version of the last run that delivered it.

    Run starts (earliest fetched_at) are merged into a small ``runs`` table
    first, so a run spread over several micro-batches keeps one start.
    """

    def land(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        starts = batch.groupBy("run_id").agg(F.min("fetched_at").alias("run_start"))
        merge.merge(runs, starts, ["run_id"], ["run_start"], keep="min")
        known = merge.read(spark, runs)
        rows = batch.join(known, "run_id").select(
            *[c for c in LANDED if c != "run_id"], "run_id", "run_start",
            (-F.col("page_offset")).alias("neg_offset"), (-F.col("position").cast("long")).alias("neg_position"),
        )
        merge.merge(target, rows, ["id"], VERSION_ORDER, keep="max")

    return _start(articles, land, checkpoint, trigger)


def site_daily_counts(articles: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running count of delivered rows per (arrival day, news site).

    A streaming aggregation in update mode keeps the counts in the state
    store (one row per day and site); each micro-batch merges the changed
    counts into the target, where the larger count wins.
    """
    counts = articles.groupBy(F.to_date("fetched_at").alias("day"), "news_site").agg(F.count(F.lit(1)).alias("n"))

    def land(batch: DataFrame, epoch: int) -> None:
        merge.merge(target, batch, ["day", "news_site"], ["n"], keep="max")

    writer = counts.writeStream.outputMode("update").foreachBatch(land).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def late_rows(articles: DataFrame, late: str, timely: str, checkpoint: str, days: float = 30.0,
              trigger: dict | None = None) -> StreamingQuery:
    """Divert rows fetched more than ``days`` after publication to ``late``;
    pass the others on to ``timely``.  Each micro-batch writes its own
    partition, so a replayed batch overwrites instead of duplicating."""
    pub = parse_instant("published_at")
    lateness = (F.unix_micros("fetched_at") - F.unix_micros(pub)) / F.lit(86_400_000_000.0)

    def land(batch: DataFrame, epoch: int) -> None:
        tagged = batch.withColumn("lateness_days", lateness).withColumn(BATCH, F.lit(epoch))
        is_late = F.coalesce(F.col("lateness_days") > days, F.lit(False))
        writer_opts = {"partitionOverwriteMode": "dynamic"}
        tagged.where(is_late).select("id", "run_id", "page_offset", "position", "lateness_days", BATCH).write.mode(
            "overwrite").options(**writer_opts).partitionBy(BATCH).parquet(late)
        tagged.where(~is_late).drop("lateness_days").write.mode("overwrite").options(**writer_opts).partitionBy(
            BATCH).parquet(timely)

    return _start(articles, land, checkpoint, trigger)


def topic_trend(articles: DataFrame, taxonomy: DataFrame, firsts: str, trend: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Count each id once, at its first delivery, labelled by the topic rule
    on that delivery's summary, per calendar month of publication.

    The first deliveries are merged by id (first in feed order wins) and the
    trend is re-derived from them after each micro-batch, so late rows move
    counts to their old month and replays change nothing.
    """
    from newsflow.operators.dictionaries import compile_taxonomy

    cats = compile_taxonomy(taxonomy)

    def land(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        rows = with_topic(batch.select("id", *FEED_ORDER, "summary", "published_at"), cats)
        rows = rows.select("id", *FEED_ORDER, month_start(parse_instant("published_at")).alias("month"), "category")
        merge.merge(firsts, rows, ["id"], FEED_ORDER, keep="min")
        trend_from(spark, firsts).write.mode("overwrite").parquet(trend)

    return _start(articles, land, checkpoint, trigger)


def trend_from(spark: SparkSession, firsts: str) -> DataFrame:
    return merge.read(spark, firsts).groupBy("month", "category").agg(F.count(F.lit(1)).alias("n"))
